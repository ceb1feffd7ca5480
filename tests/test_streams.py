"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from tablewright.plans.destinations.streams import track_hotel_feed, track_weather
from tablewright.plans.destinations.tables import (
    API_RESPONSES,
    HOTEL_PAGES,
    SEARCH_PAGES,
)
from tablewright.plans.pricing.jobs import MODEL_NAME, train_and_register
from tablewright.plans.pricing.streams import answer_requests, track_daily_requests
from tablewright.plans.pricing.tables import PRICE_REQUESTS
from tablewright.plans.rentals.streams import report_late_cancellations, track_figures
from tablewright.plans.rentals.tables import RENTALS
from tablewright.sources.tables import create_literal_table
from tablewright.streaming import tables
from tablewright.streaming.runner import TriggerConfig
from tablewright.streaming.tables import ChangeTable
from tests.odd_tables import at
from tests.support import assert_same_rows

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1, state_partitions=2)
NUM_PARTS = 4

# Query name -> (job, streaming source tables, whether the job must be idempotent for redelivered rows).
STREAMS = {
    "rental_stream_figures": (track_figures, [RENTALS], False),
    "late_cancellation_stream": (report_late_cancellations, [RENTALS], True),
    "city_weather_stream_upsert": (track_weather, [API_RESPONSES], True),
    "hotel_feed_stream_merge": (track_hotel_feed, [SEARCH_PAGES, HOTEL_PAGES], True),
    "price_request_stream_scoring": (answer_requests, [PRICE_REQUESTS], True),
    "price_request_stream_daily": (track_daily_requests, [PRICE_REQUESTS], True),
}


def test_change_table_is_consistent_across_compactions_and_replayed_batches(
    spark, tmp_path
):
    table = ChangeTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.merge(spark.range(0, 600, 1, 1).selectExpr("id", "xxhash64(id) AS value"), 0)
    expected = dict(table.read().collect())
    for batch_id in range(1, 10):
        changes = [
            (batch_id, -batch_id, False),
            (batch_id - 1, None, True),
            (1000 + batch_id, 0, False),
        ]
        for _ in range(1 + batch_id % 2):
            table.merge(
                create_literal_table(
                    spark, changes, "id bigint, value bigint, _deleted boolean"
                ).coalesce(1),
                batch_id,
            )
        assert_same_rows(table.read(before=batch_id), expected.items())
        expected |= {batch_id: -batch_id, 1000 + batch_id: 0}
        del expected[batch_id - 1]
    assert_same_rows(table.read(), expected.items())
    assert 1 < len(list((tmp_path / "parts").iterdir())) < 7


@pytest.mark.parametrize("append_only", [False, True])
def test_key_lookup_prunes_files_in_large_table(
    spark, tmp_path, monkeypatch, append_only
):
    def get_input_bytes(df):
        return sum(
            Path(urlparse(file_uri).path).stat().st_size for file_uri in df.inputFiles()
        )

    monkeypatch.setattr(tables, "BUCKET_BYTES", 50_000)
    table = ChangeTable(
        spark, str(tmp_path), "id bigint, value string", ["id"], append_only
    )
    for batch_id, (start, end) in enumerate(
        [(0, 50_000), (50_000, 70_000), (70_000, 70_010)]
    ):
        table.merge(
            spark.range(start, end, 1, 2).selectExpr("id", "md5(string(id)) AS value"),
            batch_id,
        )
    lookup_keys = [(7,), (60_000,), (70_005,)]
    matched_df = table.matching(
        create_literal_table(spark, [*lookup_keys, (None,)], "id bigint"), before=3
    )
    assert_same_rows(matched_df.select("id"), lookup_keys)
    assert (
        table.read().count() == 70_010
        and get_input_bytes(matched_df) < get_input_bytes(table.read()) / 8
    )
