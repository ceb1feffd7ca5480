"""Return delay and cancellation metrics. All functions expect rentals prepared by ``normalize_rentals``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import floor_text, percent, sign_label
from tablewright.operators.columns import stack_measures
from tablewright.operators.counts import (
    exact_quantiles,
    value_counts,
    value_shares,
    with_share,
)
from tablewright.plans.rentals.tables import (
    CANCELED,
    CHECKIN_TYPES,
    IN_TIME,
    LATE,
    MAX_GAP_MINUTES,
    explode_scopes,
    fill_missing_scopes,
)

SKETCH_BITS = 14


def headline(rentals: DataFrame) -> DataFrame:
    """Return the dashboard's headline metrics in one row. A null ``car_id`` counts as one distinct car."""

    def mean_delay(condition: Column) -> Column:
        return F.bround(F.avg(F.when(condition, F.col("delay")))).try_cast("bigint")

    checkin_type = F.col("checkin_type")
    canceled_count = F.count_if(F.col("state") == CANCELED)
    metrics = rentals.agg(
        F.count("delay").alias("effective_rentals"),
        canceled_count.alias("canceled_rentals"),
        mean_delay(F.lit(True)).alias("mean_delay"),
        *[
            mean_delay(checkin_type == type_name).alias(f"mean_delay_{type_name}")
            for type_name in CHECKIN_TYPES
        ],
        percent(F.count_if(checkin_type == "connect"), F.count(checkin_type)).alias(
            "connect_pct"
        ),
        percent(F.count_if(F.col("delay") > 0), F.count("delay")).alias("late_pct"),
        percent(canceled_count, F.count("state")).alias("canceled_pct"),
    )
    # As subqueries, the distinct counts each scan and shuffle one column; in the main aggregation they would triple the rows.
    distinct_counts = [
        rentals.select(key).distinct().agg(F.count("*")).scalar().alias(name)
        for name, key in (("cars", "car_id"), ("rentals", "rental_id"))
    ]
    return metrics.select(*distinct_counts, "*")


def approximate_counts(rentals: DataFrame) -> DataFrame:
    """Estimate distinct car and rental counts per scope with HyperLogLog sketches, typically within 1%."""
    known_type = F.when(
        F.col("checkin_type").isin(*CHECKIN_TYPES), F.col("checkin_type")
    )
    keys = {"cars": "car_id", "rentals": "rental_id"}
    sketches_by_type = rentals.groupBy(known_type.alias("checkin_type")).agg(
        F.count("*").alias("row_count"),
        *[F.hll_sketch_agg(key, SKETCH_BITS).alias(name) for name, key in keys.items()],
    )
    sketches_by_scope = (
        sketches_by_type.select(explode_scopes("checkin_type"), "row_count", *keys)
        .groupBy("scope")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[F.hll_union_agg(name).alias(name) for name in keys],
        )
    )
    # Union each sketch with itself, because a merged sketch's estimate is independent of row order.
    estimates = [
        F.hll_sketch_estimate(F.hll_union(name, name)).alias(name) for name in keys
    ]
    return fill_missing_scopes(
        sketches_by_scope.select("scope", "row_count", *estimates), "row_count", *keys
    )


def preaggregate_rentals(rentals: DataFrame) -> DataFrame:
    """Count rentals by every dimension used in the share and histogram tables, so they need only one scan."""
    gap = F.when(F.col("state") == CANCELED, F.col("gap")).alias("gap")
    return rentals.groupBy("checkin_type", "state", "delay", gap).agg(
        F.sum("n").alias("n")
    )


def compute_overall_shares(rentals: DataFrame) -> DataFrame:
    """Compute the share of all rentals by check-in type, lateness and state."""
    return _compute_shares(rentals, ["checkin_type", "lateness", "state"], by=[])


def shares_by_checkin(rentals: DataFrame) -> DataFrame:
    """Compute the share of rentals by lateness and state within each check-in type."""
    return _compute_shares(
        rentals.filter("checkin_type IS NOT NULL"),
        ["lateness", "state"],
        by=["checkin_type"],
    )


def _compute_shares(
    rentals: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    labelled = rentals.withColumn(
        "lateness", sign_label("delay", LATE, IN_TIME, label_missing=False)
    )
    counts = labelled.groupBy("checkin_type", "lateness", "state").agg(
        F.sum("n").alias("n")
    )
    unpivoted = stack_measures(
        counts, "measure", {name: {"category": name} for name in measures}, *by, "n"
    )
    return value_shares(
        unpivoted, "category", ["measure", *by], "row_count", weight="n"
    )


def delay_histogram(rentals: DataFrame, bin_minutes: int = 10) -> DataFrame:
    """Compute a delay histogram per check-in type for returns less than 12 hours early or late."""
    within_range = (F.col("delay") > -MAX_GAP_MINUTES) & (
        F.col("delay") < MAX_GAP_MINUTES
    )
    bin_start = (F.floor(F.floor("delay") / bin_minutes) * bin_minutes).cast("int")
    return (
        rentals.filter(F.col("checkin_type").isNotNull() & within_range)
        .groupBy("checkin_type", bin_start.alias("bin_start"))
        .agg(F.sum("n").alias("row_count"))
    )


def cancellation_gap_shares(rentals: DataFrame) -> DataFrame:
    """Compute cancellation shares by planned gap to the previous rental, overall and among those with a known gap."""
    unknown_label = f"> {MAX_GAP_MINUTES} minutes"
    label = F.coalesce(floor_text("gap"), F.lit(unknown_label))
    labelled = rentals.filter(F.col("state") == CANCELED).select(
        label.alias("gap_label"), "n"
    )
    counts = value_counts(labelled, "gap_label", name="cancellations", weight="n")
    counts = counts.withColumn(
        "known", F.when(F.col("gap_label") != unknown_label, F.col("cancellations"))
    )
    shares = with_share(
        counts, {"share_of_all_pct": "cancellations", "share_of_known_pct": "known"}
    )
    return shares.drop("known")


def compute_checkin_metrics(rentals: DataFrame) -> DataFrame:
    """Compute counts and the mean delay per check-in type. Supports batch and streaming DataFrames."""
    return (
        rentals.filter("checkin_type IS NOT NULL")
        .groupBy("checkin_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("state") == CANCELED).alias("canceled"),
            F.count("delay").alias("with_delay"),
            F.count_if(F.col("delay") > 0).alias("late"),
            F.avg("delay").alias("mean_delay"),
        )
    )


def summarize_by_car(rentals: DataFrame) -> DataFrame:
    """Compute dashboard metrics per car, including the exact 75th percentile of its late-return delays."""
    rentals = rentals.filter("car_id IS NOT NULL")
    is_late = F.col("delay") > 0
    metrics = rentals.groupBy("car_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("rental_id").alias("rentals"),
        F.count_if(F.col("state") == CANCELED).alias("canceled"),
        F.avg("delay").alias("mean_delay"),
        percent(F.count_if(is_late), F.count("delay")).alias("late_pct"),
    )
    late_delay_counts = value_counts(rentals.filter(is_late), "delay", ["car_id"])
    percentiles = exact_quantiles(
        late_delay_counts, "delay", {"late_p75": 0.75}, ["car_id"]
    ).drop("total")
    return metrics.join(percentiles, "car_id", "left")
