"""Named queries for the weekly sales analysis over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.distributions import scatter_grids
from tablewright.operators.partitions import repartition_small_scan
from tablewright.operators.profile import (
    approximate_quartiles,
    profile_columns,
    describe,
    preview,
)
from tablewright.plans.stores import jobs
from tablewright.plans.stores.models import SalesStudy
from tablewright.plans.stores.preparation import clean_sales, split_sales
from tablewright.plans.stores.tables import LABEL, NUMERIC_FEATURES, STORE_WEEKS
from tablewright.sources.text_files import write_csv
from tablewright.workspace import new_scratch_path


def store_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales data as CSV and ingest it into a typed table."""
    scratch_dir = new_scratch_path(spark, "store-csv")
    write_csv(
        repartition_small_scan(STORE_WEEKS.load(spark, data_dir)),
        f"{scratch_dir}/export",
    )
    return jobs.ingest_export(spark, f"{scratch_dir}/export", scratch_dir).drop(
        "errors"
    )


def store_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales rows by ``row_id``."""
    return preview(STORE_WEEKS.load(spark, data_dir), "row_id")


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the table's shape and each column's type, missing-value rate, mean and standard deviation."""
    return profile_columns(STORE_WEEKS.load(spark, data_dir))


def store_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every column, with exact quartiles."""
    return describe(STORE_WEEKS.load(spark, data_dir))


def store_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the continuous columns in a single pass."""
    return approximate_quartiles(
        STORE_WEEKS.load(spark, data_dir), [LABEL, *NUMERIC_FEATURES]
    )


def store_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of weekly sales and the other numeric columns, before cleaning."""
    return correlation_matrix(STORE_WEEKS.load(spark, data_dir).drop("row_id"))


def store_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin weekly sales against each numeric feature on a 50x50 grid."""
    return scatter_grids(
        STORE_WEEKS.load(spark, data_dir), NUMERIC_FEATURES, LABEL, bins=50
    )


def store_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows after removing three-sigma outliers in each numeric feature."""
    return clean_sales(STORE_WEEKS.load(spark, data_dir))


def store_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's 80/20 train/test assignment and cross-validation fold."""
    return split_sales(STORE_WEEKS.load(spark, data_dir).select("row_id"))


def store_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and one-hot encode the cleaned rows using encoders fitted on the training set."""
    output = new_scratch_path(spark, "store-features")
    features_df = jobs.build_features(
        spark, STORE_WEEKS.path_in(data_dir), output, source_format="parquet"
    )
    return features_df.drop("features", "label")


def store_sales_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS prediction for every cleaned row that can be encoded."""
    return SalesStudy(STORE_WEEKS.load(spark, data_dir)).predictions()


def store_coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the absolute value of their OLS coefficients."""
    return SalesStudy(STORE_WEEKS.load(spark, data_dir)).coefficient_ranking()


def store_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10-fold cross-validation on the OLS model."""
    return SalesStudy(STORE_WEEKS.load(spark, data_dir)).cross_validation()


def store_ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge regression coefficients for ``alpha=1``."""
    return SalesStudy(STORE_WEEKS.load(spark, data_dir)).ridge_coefficients()


def store_lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso regression coefficients for ``alpha=1``."""
    return SalesStudy(STORE_WEEKS.load(spark, data_dir)).lasso_coefficients()


def store_ridge_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the ridge penalty with 10-fold cross-validation."""
    output = new_scratch_path(spark, "ridge-search")
    return jobs.tune_penalty(
        spark, STORE_WEEKS.path_in(data_dir), output, "ridge", source_format="parquet"
    )


def store_lasso_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the lasso penalty with 10-fold cross-validation."""
    output = new_scratch_path(spark, "lasso-search")
    return jobs.tune_penalty(
        spark, STORE_WEEKS.path_in(data_dir), output, "lasso", source_format="parquet"
    )


def store_sales_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the OLS model with the tuned ridge and lasso models."""
    output = new_scratch_path(spark, "sales-models")
    return jobs.compare_models(
        spark, STORE_WEEKS.path_in(data_dir), output, source_format="parquet"
    )
