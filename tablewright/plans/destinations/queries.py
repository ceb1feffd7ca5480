"""Named destination queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.partitions import repartition_small_scan
from tablewright.plans.destinations import streams
from tablewright.plans.destinations.tables import (
    API_RESPONSES,
    HOTEL_PAGES,
    SEARCH_PAGES,
)
from tablewright.workspace import new_scratch_path


def _page_paths(data_dir: str) -> tuple[str, str]:
    return SEARCH_PAGES.path_in(data_dir), HOTEL_PAGES.path_in(data_dir)


def _load_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(SEARCH_PAGES.load(spark, data_dir), "search_id")


def city_weather_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast per city, maintained by a streaming upsert."""
    return streams.track_weather(
        spark,
        API_RESPONSES.path_in(data_dir),
        new_scratch_path(spark, "weather-stream"),
    )


def hotel_feed_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotel feed, maintained by a streaming merge of result and detail pages."""
    return streams.track_hotel_feed(
        spark, *_page_paths(data_dir), new_scratch_path(spark, "feed-stream")
    )
