import math

import pytest

from tablewright.plans.rentals import jobs, queries, sql
from tablewright.plans.rentals.tables import RENTALS
from tablewright.sources.workbooks import write_workbooks
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb, store


def test_threshold_is_interpolated_at_configurable_percentile(spark, tmp_path):
    rows = [
        (i, 1, "mobile", "ended", delay, None, None)
        for i, delay in enumerate([1.0, 2.0, 3.0, 10.0])
    ]
    rows += [(10 + i, 1, "mobile", "canceled", None, i, 0.0) for i in range(4)]
    rows += [
        (20 + i, 1, "mobile", "ended", None, 0, gap)
        for i, gap in enumerate([4.75, 4.7, None, 2.5])
    ]
    source = store(RENTALS, rows, RENTALS.path_in(tmp_path))
    assert_same_rows(
        queries.rental_threshold_impact(spark, str(tmp_path)), [(4.75, 4, 3, 75.0)]
    )
    assert_same_rows(
        jobs.assess_threshold(spark, source, str(tmp_path), 0.5, "parquet"),
        [(2.5, 4, 1, 25.0)],
    )


def test_report_from_workbooks_writes_chart_tables(spark, supplied_dir, tmp_path):
    write_workbooks(
        RENTALS.load(spark, supplied_dir).repartition(4), f"{tmp_path}/export"
    )
    jobs.report_delays(spark, f"{tmp_path}/export", str(tmp_path))
    reference_queries = {
        "headline": sql.RENTAL_DELAY_REPORT,
        "shares": sql.RENTAL_OVERALL_SHARES,
        "shares_by_checkin": sql.RENTAL_SHARES_BY_CHECKIN,
        "delay_histogram": sql.RENTAL_DELAY_HISTOGRAM,
        "cancellation_gap_shares": sql.CANCELLATION_GAP_SHARES,
        "cancellation_breakdown": sql.CANCELLATION_BREAKDOWN,
        "cancellation_delay_histogram": sql.CANCELLATION_DELAY_HISTOGRAM,
    }
    for table, query in reference_queries.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{table}"),
            connect_duckdb(supplied_dir),
            query,
        )
