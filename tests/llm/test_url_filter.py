import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries, sql, url_filter
from tablewright.llm.recipes import URL_RULES
from tablewright.llm.url_filter import filter_urls, fit_url_model
from tablewright.sources.tables import create_literal_table
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    collect_records,
)

# All URLs in this module are synthetic.
EDGE_CASE_URLS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.net/en/": ("", "", None),
    "http://A.Example.NET/en/X?q=://b#c": ("a.example.net", "/en/X", "example.net/en/"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "http://example.net?x=/": ("example.net", "", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "://net/": ("net", "/", "net/"),
    "x://É.org/fr/😀\n#": ("É.org", "/fr/😀\n", "org/fr/"),
    "http://long.test/" + "ab" * 20_000: ("long.test", "/" + "ab" * 20_000, None),
}


def generate_labeled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)
    words_by_label = {
        True: "library museum science recipe garden".split(),
        False: "casino pills bonus xxx win4u".split(),
    }
    labels = [rng.random() < 0.6 for _ in range(count)]
    format_url = "http://{}-{}.test/{}/{}".format
    return [
        (
            format_url(*rng.choices(words_by_label[label], k=3), rng.randrange(999)),
            label,
        )
        for label in labels
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        create_literal_table(
            spark, generate_labeled_urls(0, 300), "url string, ok boolean"
        ),
        F.col("ok"),
        order=3,
    )


def test_rules_match_sql_and_every_url_is_classified(spark, supplied_dir):
    verdicts_df = queries.url_verdicts(spark, supplied_dir)
    assert_matches_sql(
        verdicts_df.select("page_id", "host", "path", "rule"),
        connect_duckdb(supplied_dir),
        sql.URL_RULE_MATCHES,
    )
    expected = {(str(rule), "allow" if rule.allow else "block") for rule in URL_RULES}
    assert {(row.rule, row.verdict) for row in verdicts_df.collect()} == expected | {
        (None, "allow"),
        (None, "block"),
    }
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(verdicts_df))


def test_classifies_held_out_urls_with_calibrated_probabilities(spark, model):
    rows = filter_urls(
        create_literal_table(
            spark, generate_labeled_urls(1, 200), "url string, ok boolean"
        ),
        [],
        model,
    ).collect()
    assert all(
        (row.verdict == "allow") == row.ok
        and abs(row.accept_probability - row.ok) < 0.1
        for row in rows
    )


def test_scores_match_brute_force_with_partial_ngram_broadcast(
    spark, model, monkeypatch
):
    next_symbol_counts = defaultdict(Counter)
    for row in model.counts.collect():
        for label in ("accepted", "rejected"):
            next_symbol_counts[label, row.context] += Counter({row.symbol: row[label]})

    def mean_log_likelihood(label: str, address: str) -> float:
        padded, total = f"\x02\x02\x02{address}\x03", 0.0
        for pos in range(3, len(padded)):
            prob = 1 / 256
            for context_length in range(4):
                if counts := next_symbol_counts[
                    label, padded[pos - context_length : pos]
                ]:
                    prob = (counts[padded[pos]] + len(counts) * prob) / (
                        counts.total() + len(counts)
                    )
            total += math.log(prob)
        return total / (len(address) + 1)

    addresses = ["", "😀.test/casino", "garden-pills.test/x/1", "aaaaaaaa"]
    expected = [
        (
            f"x://{a}",
            mean_log_likelihood("accepted", a) - mean_log_likelihood("rejected", a),
        )
        for a in addresses
    ]
    monkeypatch.setattr(url_filter, "_BROADCAST_GRAMS", 5)
    scored_df = filter_urls(
        create_literal_table(spark, expected, "url string, wanted double"), [], model
    )
    assert_same_rows(scored_df.select("url", "score"), expected, 1e-6)


def test_rare_contexts_are_pruned(model):
    totals = dict(
        model.counts.groupBy("context")
        .agg(F.expr("sum(accepted + rejected)"))
        .collect()
    )
    assert min(totals.values()) >= 3 and set(map(len, totals)) == {0, 1, 2, 3}


def test_handles_edge_case_and_duplicate_urls(spark):
    pages_df = with_conflicting_columns(
        create_literal_table(
            spark, [(url,) for url in EDGE_CASE_URLS] * 2, "url string"
        )
    )
    rows = collect_records(filter_urls(pages_df, URL_RULES))
    assert (
        len(rows)
        == 2 * len({(row["url"], row["verdict"]) for row in rows})
        == 2 * len(EDGE_CASE_URLS)
    )
    assert {
        row["url"]: (row["host"], row["path"], row["rule"]) for row in rows
    } == EDGE_CASE_URLS
    assert_columns_preserved(rows, {"host", "rule"})


@pytest.mark.parametrize(
    "verdicts", [{}, {"http://a.net/": "block", "http://a.test/": "allow"}]
)
def test_only_rules_block_urls_when_training_data_lacks_a_class(spark, verdicts):
    result_df = filter_urls(
        create_literal_table(spark, [(url,) for url in verdicts], "url string"),
        URL_RULES,
    )
    assert_same_rows(result_df.select("url", "verdict"), verdicts.items())
