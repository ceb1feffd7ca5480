"""URL filtering with explicit rules, falling back to the likelihood ratio of two character-level models.

One variable-order Markov model describes accepted URLs and the other rejected URLs. Both are stored as n-gram counts
in a Spark DataFrame, and URLs are scored by joining against it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.hashing import seeded_hash
from tablewright.llm.budget import compute_frequency_cutoff
from tablewright.llm.columns import nest_columns, text_or_empty, unnest_columns
from tablewright.operators.joins import salted_join
from tablewright.workspace import checkpoint

_CLASSES = ("accepted", "rejected")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_BROADCAST_GRAMS = 50_000
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path``, on a host and all its subdomains."""

    allow: bool
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, text: str, allow: bool) -> "UrlRule":
        """Parse a rule such as ``example.org/docs/``."""
        host, slash, path = text.partition("/")
        return cls(allow, host, slash + path)

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for both models, and the linear calibration from a score to the log odds of acceptance.

    ``counts`` has a row for each ``context`` of up to ``order`` characters and each ``symbol`` observed after it.
    """

    counts: DataFrame
    order: int
    slope: float = 0.0
    threshold: float = 0.0


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path. Both are empty without ``://``."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return {"host": F.translate(host, _CAPITALS, _CAPITALS.lower()), "path": path}


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``allowed`` flag (both null if no rule matches).

    Null URLs have an empty host and path. Block rules win ties between rules of equal length.
    """
    host, path = F.col("host"), F.col("path")
    match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, allowed: boolean>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.allow, str(rule))
    ):
        is_match = (
            (host == rule.host) | host.endswith("." + rule.host)
        ) & path.startswith(rule.path)
        match = match.when(
            is_match,
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.allow).alias("allowed")
            ),
        )
    parsed = nest_columns(pages, **parse_host_and_path(text_or_empty(url_column)))
    return unnest_columns(
        parsed, "host", "path", rule=match.rule, allowed=match.allowed
    )


def fit_url_model(
    examples: DataFrame,
    accepted: Column,
    order: int = 5,
    min_context_count: int = 3,
    url_column: str = "url",
) -> UrlModel:
    """Fit both models to the distinct hosts and paths of all examples for which ``accepted`` is not null.

    Contexts seen fewer than ``min_context_count`` times are pruned, which makes the order variable. A fifth of the
    examples is held out to calibrate the score: the threshold is the midpoint of the two class means, and the slope
    assumes normally distributed classes with equal priors and a pooled variance. If the held-out set is missing a
    class, all examples are used for calibration. If a class is still missing, the model predicts 0.5 for every URL.
    """
    labelled = (
        examples.select(
            _address(url_column).alias("address"), accepted.alias("accepted")
        )
        .dropna()
        .distinct()
    )
    labelled = checkpoint(labelled)
    held_out = F.pmod(seeded_hash(0, "calibration", "address"), F.lit(5)) == 0
    model = UrlModel(
        checkpoint(_count_ngrams(labelled.filter(~held_out), order, min_context_count)),
        order,
    )
    for calibration_df in (labelled.filter(held_out), labelled):
        scored = calibration_df.join(_score_addresses(calibration_df, model), "address")
        moments = sorted(
            scored.groupBy("accepted").agg(F.avg("score"), F.var_pop("score")).collect()
        )
        if len(moments) == len(_CLASSES):
            (_, rejected_mean, rejected_variance), (
                _,
                accepted_mean,
                accepted_variance,
            ) = moments
            variance = max((rejected_variance + accepted_variance) / 2, _MIN_VARIANCE)
            return replace(
                model,
                slope=max(accepted_mean - rejected_mean, 0.0) / variance,
                threshold=(rejected_mean + accepted_mean) / 2,
            )
    return model


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``score`` and ``accept_probability``.

    A matching rule takes precedence. Other URLs are allowed if their calibrated probability is at least
    ``min_probability``. ``score`` is the per-character log-likelihood ratio. If no ``model`` is given, one is fitted
    to the URLs that match a rule.

    Null, empty and malformed URLs are scored as an empty host and path, and long URLs are not truncated. Duplicate
    rows are preserved and get the same verdict. An uncalibrated model predicts 0.5, and ties are allowed. Empty input
    produces empty output. Input columns are preserved unless an output column has the same name. They are shuffled,
    so drop large columns first.
    """
    rule_results = checkpoint(
        apply_url_rules(
            nest_columns(
                pages, url=text_or_empty(url_column), address=_address(url_column)
            ),
            rules,
        )
    )
    model = model or fit_url_model(rule_results, F.col("allowed"))
    probability = 1 / (1 + F.exp(model.slope * (model.threshold - F.col("score"))))
    verdict = F.when(
        F.coalesce("allowed", probability >= min_probability), "allow"
    ).otherwise("block")
    scored = salted_join(rule_results, _score_addresses(rule_results, model), "address")
    return unnest_columns(
        scored,
        "host",
        "path",
        "rule",
        verdict=verdict,
        score=F.col("score"),
        accept_probability=probability,
    )


def _address(url_column: str) -> Column:
    return F.concat(*parse_host_and_path(text_or_empty(url_column)).values())


def _explode_ngrams(order: int) -> Column:
    """Explode ``address`` into one n-gram per character and end marker, each with ``order`` preceding characters."""
    padded = F.concat(F.lit(_START * order), "address", F.lit(_END))
    # After a zero-width match, Java can advance into the middle of a surrogate pair, where no n-gram may start.
    pattern = rf"(?s)(?![\uDC00-\uDFFF])(?=(.{{{order + 1}}}))"
    return F.explode(F.regexp_extract_all(padded, F.lit(pattern), 1)).alias("gram")


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``context`` length, with its last character as ``symbol``."""
    contexts = F.array(
        *[F.substring("gram", order + 1 - depth, depth) for depth in range(order + 1)]
    )
    symbol = F.substring("gram", -1, 1).alias("symbol")
    return ngrams.select("*", F.posexplode(contexts).alias("depth", "context"), symbol)


def _count_ngrams(labelled: DataFrame, order: int, min_context_count: int) -> DataFrame:
    accepted = F.col("accepted")
    ngrams = labelled.select(accepted, _explode_ngrams(order)).groupBy("gram")
    ngram_counts = ngrams.agg(
        F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("rejected")
    )
    counts = (
        _explode_contexts(ngram_counts, order)
        .groupBy("context", "symbol")
        .agg(*[F.sum(c).alias(c) for c in _CLASSES])
    )
    context_count = F.sum(accepted + F.col("rejected")).over(
        Window.partitionBy("context")
    )
    return (
        counts.withColumn("seen", context_count)
        .filter(F.col("seen") >= min_context_count)
        .drop("seen")
    )


def _with_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Add each distinct n-gram's ``log_ratio``, interpolating from the empty context upwards (Witten and Bell 1991)."""
    context_stats = model.counts.groupBy("context").agg(
        *[F.sum(name).alias(f"{name}_total") for name in _CLASSES],
        *[F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES],
    )
    ngram_contexts = _explode_contexts(ngrams, model.order)
    stats = (
        ngram_contexts.select("context", "symbol")
        .distinct()
        .join(context_stats, "context")
    )
    stats = stats.join(model.counts, ["context", "symbol"], "left").fillna(0)
    levels = F.sort_array(F.collect_list(F.struct("depth", *stats.columns[2:])))

    def log_probability(class_name: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            total = level[f"{class_name}_total"]
            n_distinct = level[f"{class_name}_kinds"]
            return F.when(
                total > 0,
                (level[class_name] + n_distinct * lower_order_prob)
                / (total + n_distinct),
            ).otherwise(lower_order_prob)

        return F.log(F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate))

    stats_by_ngram = salted_join(
        ngram_contexts, stats, ["context", "symbol"], "left"
    ).groupBy(*ngrams.columns)
    log_ratio = log_probability("accepted") - log_probability("rejected")
    # Cast to decimal so that scores do not depend on summation order.
    return stats_by_ngram.agg(levels.alias("levels")).select(
        *ngrams.columns, log_ratio.cast("decimal(12, 8)").alias("log_ratio")
    )


def _score_addresses(rows: DataFrame, model: UrlModel) -> DataFrame:
    """Score each distinct ``address``, broadcasting a bounded set of the most frequent n-grams to avoid join skew."""
    addresses = (
        rows.select("address").distinct().withColumn("key", F.unhex(F.md5("address")))
    )
    ngrams = addresses.select("key", _explode_ngrams(model.order))
    log_ratios = checkpoint(
        _with_log_ratios(
            checkpoint(ngrams.groupBy("gram").agg(F.count("*").alias("uses"))), model
        )
    )
    hot_ngrams = F.broadcast(
        log_ratios.filter(
            F.col("uses") > compute_frequency_cutoff(log_ratios, _BROADCAST_GRAMS)
        )
    )
    scored_ngrams = ngrams.join(hot_ngrams, "gram").unionByName(
        ngrams.join(hot_ngrams, "gram", "left_anti").join(log_ratios, "gram")
    )
    scores = scored_ngrams.groupBy("key").agg(
        F.avg("log_ratio").cast("double").alias("score")
    )
    return addresses.join(scores, "key").drop("key")
