"""Schema, constants and normalization helpers for the rentals table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.sources.tables import Table, create_literal_table

RENTALS = Table(
    "rentals",
    "rental_id bigint, car_id bigint, checkin_type string, state string, delay_at_checkout_in_minutes double, "
    "previous_ended_rental_id bigint, time_delta_with_previous_rental_in_minutes double",
)

CANCELED, ENDED = "canceled", "ended"
LATE, IN_TIME = "late", "in time"
ALL_SCOPE = "all"
CHECKIN_TYPES = ("mobile", "connect")
SCOPES = (ALL_SCOPE, *CHECKIN_TYPES)

# The export links a rental to the previous one only if they are at most 12 hours apart.
MAX_GAP_MINUTES = 720


def normalize_rentals(rentals: DataFrame) -> DataFrame:
    """Shorten column names, replace NaN with null and add a row weight ``n`` of 1.

    Downstream analyses sum ``n``, so they return the same results on pre-aggregated rows.
    """
    return rentals.selectExpr(
        "rental_id",
        "car_id",
        "checkin_type",
        "state",
        "nanvl(delay_at_checkout_in_minutes, NULL) AS delay",
        "previous_ended_rental_id AS previous_id",
        "nanvl(time_delta_with_previous_rental_in_minutes, NULL) AS gap",
        "1L AS n",
    )


def explode_scopes(checkin_col: str) -> Column:
    """Explode each row into the ``all`` scope and, if recognized, the scope of its check-in type."""
    is_known = F.col(checkin_col).isin(*CHECKIN_TYPES)
    return F.explode(
        F.when(is_known, F.array(F.lit(ALL_SCOPE), checkin_col)).otherwise(
            F.lit([ALL_SCOPE])
        )
    ).alias("scope")


def fill_missing_scopes(metrics_df: DataFrame, *count_cols: str) -> DataFrame:
    """Add a row for each missing scope, filling ``count_cols`` with 0."""
    scopes_df = create_literal_table(
        metrics_df.sparkSession, [(scope,) for scope in SCOPES], "scope string"
    )
    return scopes_df.join(F.broadcast(metrics_df), "scope", "left").fillna(
        0, count_cols
    )
