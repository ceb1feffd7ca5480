"""Test query plan properties that affect scalability on a large cluster."""

import platform
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablewright.catalog import get_queries
from tablewright.operators.joins import (
    FILTER_WORDS_SETTING,
    lookup_join,
    apply_bloom_filter,
    predecessor_join,
    semi_join,
)
from tablewright.plans.pricing.requests import validate
from tablewright.plans.pricing.tables import PRICE_REQUESTS
from tablewright.plans.rentals.pairs import aggregate_pair_counts
from tablewright.session import session_settings
from tablewright.workspace import (
    checkpoint,
    new_scratch_path,
    get_shared_folder,
    trim_native_memory,
)
from tests.support import assert_same_rows, get_executed_plan

QUERIES = get_queries()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_join_to_aggregated_lookup_splits_skewed_partition(spark, how):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(90_000).groupBy(F.expr("id div 2 AS key")).count()
    with session_settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, lookup_df, ["key"], how)
        )


def test_salting_mitigates_skew_on_either_side_without_aqe(spark):
    def count_rows_per_partition(df):
        return [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]

    ids_df = spark.range(0, 60_000, 1, 32)
    predecessors_df = ids_df.selectExpr("if(id % 3 = 0, 3, id) AS id")
    successors_df = ids_df.selectExpr("id", "int(if(id % 3 = 1, 4, id)) AS previous")
    with session_settings(
        spark, NO_BROADCAST | SMALL_PARTITIONS | {"spark.sql.adaptive.enabled": "false"}
    ):
        predecessor_join_counts = count_rows_per_partition(
            predecessor_join(
                predecessors_df, successors_df, "id", "previous", salted=True
            )
        )
        semi_join_counts = count_rows_per_partition(semi_join(predecessors_df, ids_df))
    assert (
        sum(predecessor_join_counts) == sum(semi_join_counts) == 60_000
        and max(*predecessor_join_counts, *semi_join_counts) < 6000
    )


@pytest.mark.parametrize(("words", "most"), [(1, 100_000), (1000, 1200)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most):
    with session_settings(spark, {FILTER_WORDS_SETTING: str(words)}):
        candidate_ids = {
            row.id
            for row in apply_bloom_filter(
                spark.range(100_000), spark.range(0, 100_000, 100)
            ).collect()
        }
    assert candidate_ids >= set(range(0, 100_000, 100)) and len(candidate_ids) <= most


def test_counts_ten_billion_pairs_without_materializing_them(spark):
    rentals_df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS rental_id",
        "'mobile' AS checkin_type",
        "if(id % 2 = 0, 'ended', 'canceled') AS state",
        "5D AS delay",
        "if(id % 2 = 0, NULL, 0L) AS previous_id",
        "30D AS gap",
    )
    for settings in ({}, NO_BROADCAST):
        with session_settings(spark, settings):
            assert_same_rows(
                aggregate_pair_counts(rentals_df),
                [("mobile", 5.0, "canceled", 30.0, 10**10)],
            )


def test_filtering_validated_requests_parses_json_once(spark, supplied_dir):
    plan = get_executed_plan(
        validate(PRICE_REQUESTS.load(spark, supplied_dir)).filter(
            "is_valid AND mileage > 0"
        )
    )
    assert plan.count("from_json(") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "rental_delay_histogram",
            "checkin_type:string,delay_at_checkout_in_minutes:double",
            "IsNotNull(checkin_type)",
        ),
        ("theme_file_sample", "path:string", "IsNotNull(path)"),
        ("post_class_balance", "target:int", "IsNotNull(target)"),
        (
            "trio_segments",
            "seq_id:bigint,theme:string,track:int,start_sec:double,pitch:int",
            "EqualTo(theme,dance)",
        ),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, supplied_dir, name, columns, pushed
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES[name](spark, supplied_dir))
    assert (
        set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {columns}
        and pushed in plan
    )


def test_scratch_data_uses_shared_folder(spark):
    assert new_scratch_path(spark, "trial").startswith(get_shared_folder(spark))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        checkpoint(checkpointed_df) is checkpointed_df and checkpointed_df.count() == 3
    )


def test_native_memory_is_trimmed_on_glibc(spark):
    assert trim_native_memory(spark) or platform.libc_ver()[0] != "glibc"


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
