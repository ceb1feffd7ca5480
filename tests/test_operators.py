import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import (
    counts,
    joins,
    ordering,
    profile,
    sampling,
    sequences,
    tokens,
)
from tablewright.operators.columns import select_existing
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.distributions import density_curve, density_histogram
from tablewright.operators.frequent import frequent_values
from tablewright.operators.outliers import filter_sigma_outliers
from tablewright.operators.partitions import repartition_small_scan
from tablewright.session import session_settings
from tablewright.sources.tables import create_literal_table
from tests.support import assert_same_rows, collect_records

TINY_ARROW_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "in_memory_values", [10**6, 3], ids=["in memory", "ranked in blocks"]
)
@pytest.mark.parametrize("by", [["g"], []])
def test_exact_quantiles_match_numpy(spark, in_memory_values, by):
    rng = random.Random(0)
    rows = [("hot", round(rng.paretovariate(0.5) - 5, 1)) for _ in range(3000)]
    rows += [(None, value) for value in (1.0, 2.0, 3.0, 10.0)] + [("one", 7.0)]
    probabilities = {"low": 0.0, "q": 0.75, "odd": 0.123, "high": 1.0}
    counts_df = counts.value_counts(
        create_literal_table(spark, rows, "g string, x double"), "x", by
    )
    groups = {
        (g,) if by else (): [x for row_group, x in rows if row_group == g or not by]
        for g in ("hot", None, "one")
    }
    expected = [
        (*key, len(values), *np.quantile(values, list(probabilities.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(
        counts.exact_quantiles(counts_df, "x", probabilities, by, in_memory_values),
        expected,
    )


@pytest.mark.parametrize("probability", [0.1, 0.5, 0.75, 0.99])
def test_approximate_quantile_respects_weights(spark, probability):
    rng = random.Random(2)
    rows = [(float(x), rng.choice([1, 1, 1, 2, 7, 10**6 + x**2])) for x in range(5000)]
    counts_df = create_literal_table(spark, rows, "x double, n bigint")
    total, estimate = counts.approximate_quantile(counts_df, "x", probability).first()
    assert total == sum(n for _, n in rows)
    assert sum(n for x, n in rows if x < estimate) / total <= probability + 0.002
    assert sum(n for x, n in rows if x <= estimate) / total >= probability - 0.002


def test_value_shares_include_null_group_key(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "a"), (1, None)]
    shares_df = counts.value_shares(
        create_literal_table(spark, rows, "g int, x string"), "x", ["g"]
    )
    assert_same_rows(
        shares_df, [(None, "a", 2, 50.0), (None, "b", 2, 50.0), (1, "a", 1, 100.0)]
    )


def test_densities_integrate_to_one(spark):
    counts_df = create_literal_table(
        spark,
        [(0, 1.0, 50), (0, 2.5, 30), (0, 9.0, 20), (1, 4.0, 5)],
        "g int, x double, n bigint",
    )
    areas_df = (
        density_histogram(counts_df, "x", 7, ["g"])
        .groupBy("g")
        .agg(F.expr("sum(density * (bin_end - bin_start))"))
    )
    assert_same_rows(areas_df, [(0, 1.0), (1, 1.0)])
    curve = density_curve(counts_df, "x", ["g"]).orderBy("point_no").toPandas()
    assert set(curve.g) == {0} and np.trapezoid(
        curve.density, curve.x
    ) == pytest.approx(1, abs=0.002)


def test_correlations_match_pandas_across_batches_and_partitions(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(900, 3)), columns=["a", "b c", "d.e"])
    pdf["far"] = 1e9 + pdf.a + rng.normal(size=900)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    # "level" is constant and "tiny" has a small magnitude only on rows where "a" is not null.
    pdf["level"] = np.where(pdf.a.isna(), rng.normal(size=900), 0.1)
    pdf["tiny"] = np.where(pdf.a.isna(), 1e12, pdf.a * 1e-3)
    expected_corr = pdf.corr().astype(object).where(pdf.corr().notna(), None)
    expected_corr.loc["a", "level"] = expected_corr.loc["level", "a"] = None
    expected_rows = [
        (a, b, len(pdf[[a, b]].dropna()), expected_corr.loc[a, b])
        for a in pdf
        for b in pdf
    ]
    with session_settings(spark, TINY_ARROW_BATCHES):
        assert_same_rows(
            correlation_matrix(spark.createDataFrame(pdf).repartition(5)),
            expected_rows,
            1e-6,
        )


def test_sigma_filter_is_strict_and_sequential(spark):
    def collect_inliers(rows, columns, k):
        return sorted(
            map(
                tuple,
                filter_sigma_outliers(
                    create_literal_table(spark, rows, "a double, b double"), columns, k
                ).collect(),
            )
        )

    assert collect_inliers([(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)], ["a"], 1.0) == [
        (0.0, 0.0)
    ]
    assert collect_inliers([(0.1, 1.0)] * 50, ["a"], 3.0) == []
    rows = [(0.0, 0.0), (0.1, 0.1), (0.2, 0.2), (0.3, 5.0), (9.0, 50.0)]
    assert (
        len(collect_inliers(rows, ["a", "b"], 1.4)),
        len(collect_inliers(rows, ["b", "a"], 1.4)),
    ) == (3, 4)


def test_profiling_supports_arbitrary_column_names_and_types(spark):
    df = create_literal_table(
        spark, [(1, True), (3, None)], "`a.b c` int, `x``y` boolean"
    )
    assert select_existing(df, ["absent", "a.b c"]).columns == ["a.b c"]
    assert_same_rows(
        profile.rank_columns_by_missing(df),
        [("x`y", 1, False, 1), ("a.b c", 0, False, 2)],
    )
    summary_df = profile.describe(df).select("column_name", "q50", "top_value")
    assert_same_rows(summary_df, [("a.b c", 2.0, None), ("x`y", None, "true")])
    assert profile.describe(select_existing(df, ["x`y"])).count() == 1


@pytest.mark.parametrize("blocks", [1, 7, 500])
def test_successors_are_found_across_blocks(spark, blocks):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaabc"), key)
        for key in sorted(rng.sample(range(-(10**6), 10**6), 300))
    ]
    successors_df = ordering.with_successor(
        create_literal_table(spark, rows, "g string, id bigint"),
        ["g"],
        "id",
        "next",
        blocks,
    )
    expected = [
        (g, a, b)
        for g in "abc"
        for a, b in pairwise(key for row_group, key in rows if row_group == g)
    ]
    assert_same_rows(successors_df.select("g", "id", "next.id").collect(), expected)


@pytest.mark.parametrize("block_size", [1, 3, 128])
def test_contiguous_windows_are_independent_of_block_size(spark, block_size):
    steps = [step for step in range(60) if step not in (9, 13, 40)]
    df = create_literal_table(
        spark, [("a", step, -step) for step in steps], "g string, step bigint, x int"
    )
    windows_df = sequences.build_contiguous_windows(
        df, ["g"], "step", 4, block_size
    ).select("step", "steps.x")
    starts = [step for step in steps if all(step + i in steps for i in range(4))]
    assert_same_rows(
        windows_df, [(start, [-start - i for i in range(4)]) for start in starts]
    )


def test_samples_are_independent_and_uniform_over_distinct_items(spark):
    df = spark.range(3000).selectExpr(
        "id AS g", "explode(array(0, 1, 2, 2, 2, 2)) AS item"
    )
    samples = (
        sampling.sample_with_replacement(df, ["g"], "item", 2, seed=1)
        .orderBy("g", "draw_no")
        .toPandas()
    )
    outcomes = Counter(map(tuple, samples.item.to_numpy().reshape(-1, 2)))
    assert len(outcomes) == 9 and all(
        abs(count - 3000 / 9) < 70 for count in outcomes.values()
    )
    pairs_df = sampling.sample_without_replacement(
        df.distinct(), ["g"], ["item"], 2, seed=1
    )
    outcomes = Counter(row[1] for row in pairs_df.groupBy("g").sum("item").collect())
    assert set(outcomes) == {1, 2, 3} and all(
        abs(count - 1000) < 100 for count in outcomes.values()
    )


def test_frequent_values_finds_heavy_hitters_in_long_tailed_data(spark):
    word_expr = "CASE WHEN id % 10 = 0 THEN 'often' WHEN id < 112 THEN 'early' "
    word_expr += "WHEN id % 203 = 1 THEN 'rare' ELSE string(id) END"
    with session_settings(spark, TINY_ARROW_BATCHES):
        rows = collect_records(
            frequent_values(
                spark.range(0, 10_000, 1, 3).selectExpr(f"{word_expr} AS word"),
                "word",
                0.01,
            )
        )
    assert {row["word"]: row["n"] for row in rows} == pytest.approx(
        {"often": 1000, "early": 100}, abs=50
    )
    assert {row["total"] for row in rows} == {10_000}


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["looked up", "joined"])
def test_lemmas_and_token_ids_match_with_and_without_broadcast(spark, settings):
    texts_df = create_literal_table(
        spark,
        [(1, " the  fires burn fires"), (2, ""), (3, "thee")],
        "id int, text string",
    )
    lexicon_rows = [
        ("the", "the", True),
        ("thee", "the", False),
        ("fires", "fire", False),
        ("fire", "flame", False),
    ]
    with session_settings(spark, settings):
        lexicon_df = create_literal_table(
            spark, lexicon_rows, "word string, lemma string, is_stop boolean"
        )
        lemmas_df = tokens.lemmatize(texts_df, "text", lexicon_df)
        assert_same_rows(
            lemmas_df, [(1, "fire burn fire", 3, 1), (2, "", 0, 0), (3, "", 0, 1)]
        )
        lemmas_df = lemmas_df.select("id", "lemma_text")
        encoded_df = tokens.encode(
            lemmas_df,
            "lemma_text",
            tokens.fit_vocabulary(lemmas_df, "id", "lemma_text", size=2),
        )
        assert_same_rows(encoded_df, [(1, [1, 1]), (2, []), (3, [])])


def test_padding_appends_zeros_without_truncating(spark):
    df = create_literal_table(spark, [([],), ([4],), ([4, 5, 6],)], "ids array<int>")
    assert_same_rows(
        df.select(tokens.padded("ids", 2)), [([0, 0],), ([4, 0],), ([4, 5, 6],)]
    )


def test_broadcast_check_uses_actual_data_size(spark):
    wide_df = spark.range(10).selectExpr("repeat('x', 1000) AS text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        assert joins.fits_broadcast(spark.range(10)) and not joins.fits_broadcast(
            wide_df
        )


def test_repartitions_only_small_scans(spark):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = spark.range(0, 100, 1, parallelism + 1)
    assert repartition_small_scan(large_df) is large_df
    assert (
        repartition_small_scan(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == parallelism
    )
