"""Match rate and correlation analyses for the dating study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import floor_text, sign_label
from tablewright.operators.columns import select_existing, stack_measures
from tablewright.operators.correlation import correlation_matrix, rank_correlates
from tablewright.operators.counts import with_share
from tablewright.plans.dating.tables import INTERESTS, RATINGS
from tablewright.workspace import checkpoint

DECISION_AND_RATINGS = ("decision", *RATINGS)


def match_report(dates: DataFrame) -> DataFrame:
    """Compute counts, percentages and match rates by outcome, by gender and age, and by age gap, in one scan."""
    all_genders = F.lit("all")
    sections = {
        "success": {
            "gender": all_genders,
            "bucket": sign_label("is_match", "Yes", "No"),
        },
        "age": {"gender": F.col("gender").cast("string"), "bucket": floor_text("age")},
        "age_gap": {
            "gender": all_genders,
            "bucket": floor_text(F.abs(F.col("age") - F.col("age_o"))),
        },
    }
    bucket_stats = (
        stack_measures(dates, "section", sections, "is_match")
        .dropna(subset=["gender", "bucket"])
        .groupBy("section", "gender", "bucket")
        .agg(F.count("*").alias("dates"), F.avg("is_match").alias("match_rate"))
    )
    report = with_share(checkpoint(bucket_stats), {"share_pct": "dates"}, ["section"])
    return report.select(
        "section", "gender", "bucket", "dates", "share_pct", "match_rate"
    )


def interest_correlations(dates: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the interests."""
    return correlation_matrix(select_existing(dates, INTERESTS))


def rating_correlations(
    dates: DataFrame, columns: Sequence[str] = DECISION_AND_RATINGS
) -> DataFrame:
    """Compute the correlation matrix of the decision and the ratings, skipping missing columns."""
    return correlation_matrix(select_existing(dates, columns))


def decision_factors(rating_matrix: DataFrame) -> DataFrame:
    """Rank the ratings by absolute correlation with ``decision``."""
    return rank_correlates(rating_matrix, "decision", len(DECISION_AND_RATINGS))
