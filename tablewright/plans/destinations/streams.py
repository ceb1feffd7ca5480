"""Streaming upserts of weather and the hotel feed from API responses and pages that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.keys import get_latest_per_key
from tablewright.plans.destinations import crawl
from tablewright.plans.destinations.cities import weather_weeks
from tablewright.plans.destinations.crawl import DETAIL_RECENCY, PAGE_KEY, PAGE_RECENCY
from tablewright.plans.destinations.tables import (
    API_RESPONSES,
    FEED_SCHEMA,
    HOTEL_PAGES,
    SEARCH_PAGES,
)
from tablewright.session import run_concurrently
from tablewright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_batches,
)
from tablewright.streaming.tables import DELETED, ChangeTable, stage_batch

WEATHER_SCHEMA = "city string, response_id bigint, day_count int, avg_temperature double, avg_pop double, avg_wind_speed double"
PAGE_SCHEMA = (
    "location string, page_no int, fetched_at timestamp_ntz, search_id bigint, "
    "cards array<struct<name: string, url: string, score_text: string, description: string>>"
)
DETAIL_SCHEMA = "url string, fetched_at timestamp_ntz, fetch_id bigint, position string"
LINK_SCHEMA = "url string, location string, page_no int"


def track_weather(
    spark: SparkSession,
    responses: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each city's latest forecast into ``<output>/city_weather``, ignoring stale responses."""
    table = ChangeTable(spark, f"{output}/city_weather", WEATHER_SCHEMA, ["city"])
    weekly_forecasts = weather_weeks(
        read_stream(spark, API_RESPONSES, responses, pace)
    ).select(*table.columns)
    run_batches(
        weekly_forecasts, table.merge, f"{output}/checkpoint", pace, large_state=True
    )
    return table.read()


def track_hotel_feed(
    spark: SparkSession,
    search_pages: str,
    hotel_pages: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally merge crawled pages into ``<output>/feed``.

    A newer fetch can update or delete hotel cards, and a detail page can arrive long before or after its
    card, which a stream-stream join cannot express. Instead, two tables store the latest parsed version
    of every page, and each micro-batch rebuilds the feed rows of only the affected result pages. A third
    table maps each URL to the result pages that have linked to it, so every lookup uses a table's own key.
    """
    pages = ChangeTable(spark, f"{output}/result_pages", PAGE_SCHEMA, PAGE_KEY)
    details = ChangeTable(spark, f"{output}/detail_pages", DETAIL_SCHEMA, ["url"])
    links = ChangeTable(
        spark, f"{output}/links", LINK_SCHEMA, ["url"], append_only=True
    )
    feed = ChangeTable(spark, f"{output}/feed", FEED_SCHEMA, PAGE_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch contains both result and detail pages; only detail pages have a non-null url.
        latest = get_latest_per_key(
            batch, [*PAGE_KEY, "url"], ["fetched_at", "search_id", "fetch_id"]
        )
        staged = stage_batch(spark, latest, f"{output}/arrived")
        new_pages, new_details = run_concurrently(
            spark,
            lambda: pages.merge_newer(
                staged.filter("url IS NULL"), PAGE_RECENCY, batch_id
            ),
            lambda: details.merge_newer(
                staged.filter("url IS NOT NULL"), DETAIL_RECENCY, batch_id
            ),
        )
        affected_page_keys = links.matching(new_details, batch_id).select(*PAGE_KEY)
        existing_pages = pages.matching(
            affected_page_keys.join(new_pages, PAGE_KEY, "left_anti"), batch_id
        )
        cards = crawl.card_rows(
            new_pages.unionByName(existing_pages), keep_empty_pages=True
        )
        existing_details = details.matching(
            cards.select("url").distinct().join(new_details, "url", "left_anti"),
            batch_id,
        )
        feed_updates = crawl.feed_rows(
            cards, crawl.coordinates(new_details.unionByName(existing_details))
        )
        run_concurrently(
            spark,
            lambda: feed.merge(
                feed_updates.withColumn(DELETED, F.isnull("card_no")), batch_id
            ),
            lambda: links.merge(
                crawl.card_rows(new_pages).dropna(subset="url"), batch_id
            ),
        )

    result_stream = crawl.parse_result_pages(
        read_stream(spark, SEARCH_PAGES, search_pages, pace, spread=True)
    )
    detail_stream = crawl.parse_detail_pages(
        read_stream(spark, HOTEL_PAGES, hotel_pages, pace)
    )
    run_batches(
        result_stream.unionByName(detail_stream, allowMissingColumns=True),
        process_batch,
        f"{output}/checkpoint",
        pace,
    )
    return feed.read()
