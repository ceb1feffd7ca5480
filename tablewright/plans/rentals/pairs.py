"""Analysis of consecutive rental pairs: delays preceding cancellations and the impact of a minimum gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import is_finite, percent, sign_label
from tablewright.operators.columns import stack_measures
from tablewright.operators.counts import (
    approximate_quantile,
    exact_quantiles,
    value_counts,
    value_shares,
)
from tablewright.operators.distributions import histogram
from tablewright.operators.joins import (
    fits_broadcast,
    lookup_join,
    predecessor_join,
    semi_join,
)
from tablewright.operators.keys import deduplicate_with_count
from tablewright.plans.rentals.tables import (
    CANCELED,
    ENDED,
    IN_TIME,
    LATE,
    MAX_GAP_MINUTES,
    SCOPES,
    explode_scopes,
    fill_missing_scopes,
)
from tablewright.sources.tables import create_literal_table
from tablewright.workspace import checkpoint

COVERAGE_QUANTILE = 0.75
_PAIR_COLUMNS = ("prev_checkin_type", "prev_delay", "next_state", "next_gap")


def join_consecutive_rentals(rentals: DataFrame) -> DataFrame:
    """Self-join rentals, pairing each rental with every successor that references it in ``previous_id``."""
    predecessors = rentals.select("rental_id", "car_id", "checkin_type", "delay")
    successors = rentals.select(
        "rental_id", "previous_id", "checkin_type", "state", "gap"
    )
    return predecessor_join(
        predecessors, successors, "rental_id", "previous_id", salted=True
    ).select(
        "prev_rental_id",
        "next_rental_id",
        "prev_car_id",
        "prev_checkin_type",
        "prev_delay",
        sign_label("prev_delay", LATE, IN_TIME).alias("prev_late"),
        "next_checkin_type",
        "next_state",
        "next_gap",
    )


def filter_before_cancellation(rentals: DataFrame) -> DataFrame:
    """Return rentals referenced by the ``previous_id`` of at least one cancelled rental."""
    predecessor_ids = rentals.filter(F.col("state") == CANCELED).selectExpr(
        "previous_id AS rental_id"
    )
    return semi_join(
        rentals.selectExpr(
            "rental_id", "car_id", "checkin_type", "delay AS delay_minutes"
        ),
        predecessor_ids,
    )


def build_weighted_pairs(
    rentals: DataFrame, next_states: Sequence[str] = (CANCELED, ENDED)
) -> DataFrame:
    """Return ``prev_checkin_type``, ``prev_delay``, ``next_state`` and ``next_gap``, weighted by pair count ``n``.

    Successors are pre-aggregated before the join. If the result is small enough to broadcast, the rentals
    are not shuffled. Otherwise duplicate rentals are also aggregated and the counts multiplied, so
    a skewed key with many duplicates or successors is shuffled as only a few rows.
    """
    successors = rentals.filter(
        F.col("state").isin(*next_states) & F.isnotnull("previous_id")
    )
    successor_counts = checkpoint(
        successors.groupBy("previous_id", "state", "gap").count()
    )
    predecessors = rentals.select("rental_id", "checkin_type", "delay")
    if fits_broadcast(successor_counts):
        predecessors = predecessors.withColumn("copies", F.lit(1))
        successor_counts = F.broadcast(successor_counts)
    else:
        predecessors = deduplicate_with_count(predecessors, "rental_id")
    joined = predecessor_join(
        predecessors, successor_counts, "rental_id", "previous_id"
    )
    return joined.selectExpr(*_PAIR_COLUMNS, "prev_copies * next_count AS n")


def aggregate_pair_counts(
    rentals: DataFrame, next_states: Sequence[str] = (CANCELED, ENDED)
) -> DataFrame:
    """Sum the ``build_weighted_pairs`` counts by pair attributes into a small table that several analyses can reuse."""
    return (
        build_weighted_pairs(rentals, next_states)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("n").alias("n"))
    )


def build_late_cancellation_pairs(rentals: DataFrame) -> DataFrame:
    """Build weighted cancellation pairs, pre-filtering to late or cancelled rentals to avoid shuffling the rest."""
    return build_weighted_pairs(
        rentals.filter((F.col("delay") > 0) | (F.col("state") == CANCELED)), [CANCELED]
    )


def propagate_sibling_cancellations(rentals: DataFrame) -> DataFrame:
    """Mark a rental as cancelled if any with the same predecessor was, giving an upper bound on late-return impact."""
    canceled_successors = rentals.filter(
        (F.col("state") == CANCELED) & F.isnotnull("previous_id")
    )
    cancellation_lookup = canceled_successors.selectExpr(
        "previous_id", "state AS sibling_state"
    ).distinct()
    joined = lookup_join(
        rentals.filter(F.isnotnull("previous_id")), cancellation_lookup, ["previous_id"]
    )
    return (
        joined.withColumn("state", F.coalesce("sibling_state", "state"))
        .drop("sibling_state")
        .unionByName(rentals.filter(F.isnull("previous_id")))
    )


def cancellation_breakdown(pairs: DataFrame) -> DataFrame:
    """Break down cancellations by the previous rental's check-in type and lateness. Null delays count as on time."""
    measures = {
        "checkin_type": {"category": "prev_checkin_type"},
        "lateness": {"category": sign_label("prev_delay", LATE, IN_TIME)},
    }
    unpivoted = stack_measures(
        pairs.filter(F.col("next_state") == CANCELED), "measure", measures, "n"
    )
    return value_shares(unpivoted, "category", ["measure"], "pairs", weight="n")


def compute_late_delay_histogram(pairs: DataFrame, bins: int = 250) -> DataFrame:
    """Compute a delay histogram for late returns preceding a cancellation."""
    delay_counts = value_counts(
        _filter_late_before_cancellation(pairs).filter(is_finite("prev_delay")),
        "prev_delay",
        weight="n",
    )
    return histogram(delay_counts, "prev_delay", bins).selectExpr(
        "bin_no", "bin_start", "n AS pairs"
    )


def compute_delay_threshold(
    pairs: DataFrame, quantile: float = COVERAGE_QUANTILE
) -> DataFrame:
    """Compute the minimum gap per scope as the exact delay ``quantile`` of late returns preceding a cancellation."""
    late_pairs = _filter_late_before_cancellation(pairs).select(
        explode_scopes("prev_checkin_type"), "prev_delay", "n"
    )
    delay_counts = value_counts(late_pairs, "prev_delay", ["scope"], weight="n")
    thresholds = exact_quantiles(
        delay_counts, "prev_delay", {"threshold_minutes": quantile}, ["scope"]
    )
    return fill_missing_scopes(thresholds.withColumnRenamed("total", "pairs"), "pairs")


def approximate_delay_threshold(
    pairs: DataFrame, quantile: float = COVERAGE_QUANTILE
) -> DataFrame:
    """Estimate the overall threshold with sketches whose size is fixed regardless of delay cardinality."""
    estimate = approximate_quantile(
        _filter_late_before_cancellation(pairs), "prev_delay", quantile
    )
    return estimate.toDF("pairs", "threshold_minutes")


def threshold_impact(
    pairs: DataFrame, quantile: float = COVERAGE_QUANTILE
) -> DataFrame:
    """Compute the overall threshold and count the completed successor rentals whose gap does not meet it."""
    delay_counts = value_counts(
        _filter_late_before_cancellation(pairs), "prev_delay", weight="n"
    )
    threshold_minutes = (
        exact_quantiles(delay_counts, "prev_delay", {"minutes": quantile})
        .first()
        .minutes
    )
    threshold = F.lit(threshold_minutes).cast("double")
    affected_count = F.when(F.col("next_gap") >= threshold, 0).otherwise(F.col("n"))
    return (
        pairs.filter(F.col("next_state") == ENDED)
        .agg(
            threshold.alias("threshold_minutes"),
            F.sum("n").alias("ended_pairs"),
            F.sum(affected_count).alias("affected"),
        )
        .fillna(0, ["ended_pairs", "affected"])
        .withColumn("affected_pct", percent("affected", "ended_pairs"))
    )


def compute_threshold_tradeoff(pairs: DataFrame, step_minutes: int = 30) -> DataFrame:
    """Compare late returns covered with completed rentals blocked for each scope and candidate threshold.

    Pairs are binned by the smallest threshold that covers or blocks them. A cumulative sum over
    the bins then gives the totals for each threshold.
    """
    last_step = MAX_GAP_MINUTES // step_minutes
    is_canceled = F.col("next_state") == CANCELED

    def to_clamped_steps(minutes_col: str) -> Column:
        return F.greatest(
            F.least(F.col(minutes_col) / step_minutes, F.lit(last_step + 1)), F.lit(-1)
        )

    first_step = (
        F.when(
            is_canceled, F.greatest(F.ceil(to_clamped_steps("prev_delay")), F.lit(1))
        )
        .when(F.col("next_gap").isNull(), 0)
        .otherwise(F.floor(to_clamped_steps("next_gap")) + 1)
    )
    binned_pairs = pairs.filter(
        (is_canceled & (F.col("prev_delay") > 0)) | (F.col("next_state") == ENDED)
    ).select(
        explode_scopes("prev_checkin_type"),
        first_step.alias("step"),
        F.when(is_canceled, F.col("n")).otherwise(0).alias("late"),
        F.when(is_canceled, 0).otherwise(F.col("n")).alias("ended"),
    )
    candidates = [
        (scope, step, 0, 0) for scope in SCOPES for step in range(last_step + 1)
    ]
    return (
        binned_pairs.unionByName(
            create_literal_table(pairs.sparkSession, candidates, binned_pairs.schema)
        )
        .groupBy("scope", "step")
        .agg(F.sum("late").alias("late"), F.sum("ended").alias("ended"))
        .selectExpr(
            "scope",
            f"int(step * {step_minutes}) AS threshold_minutes",
            "sum(late) OVER (PARTITION BY scope) AS late_cancellations",
            "sum(late) OVER (PARTITION BY scope ORDER BY step) AS covered",
            "sum(ended) OVER (PARTITION BY scope) AS ended_pairs",
            "sum(ended) OVER (PARTITION BY scope ORDER BY step) AS affected",
        )
        .filter(F.col("threshold_minutes") <= MAX_GAP_MINUTES)
    )


def _filter_late_before_cancellation(pairs: DataFrame) -> DataFrame:
    return pairs.filter((F.col("next_state") == CANCELED) & (F.col("prev_delay") > 0))
