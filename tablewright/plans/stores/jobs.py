"""Job entry points for the weekly sales analysis.

For CSV sources, ``names`` maps source headers to table column names. Disable ``line_breaks`` if there are
no multiline fields, so that Spark can split a large file across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import is_finite
from tablewright.plans.stores.models import METHODS, SalesStudy
from tablewright.plans.stores.preparation import EncodedSales, typed_lines
from tablewright.plans.stores.tables import LABEL, NUMERIC_FEATURES, STORE_WEEKS
from tablewright.sources.exports import CsvExport, ColumnMapping
from tablewright.sources.tables import read_source, write_tables

CSV_EXPORT = CsvExport(STORE_WEEKS, names={"Date": "week_date"}, line_number="row_id")


def ingest_export(
    spark: SparkSession,
    source: str,
    output: str,
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Write the CSV export as a typed table to ``<output>/store_weeks``, with error counts in ``rejected_values``."""
    return CSV_EXPORT.adapted(names, line_breaks).ingest(
        spark, source, output, prepare=typed_lines
    )


def build_features(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int = 0,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Write labelled feature vectors, feature names and rejected test rows; return the features."""
    dataset = EncodedSales(
        _read_store_weeks(spark, source, source_format, names, line_breaks), seed
    )
    features_df = dataset.accepted.select(
        "row_id",
        "split",
        *[F.col(f"{name}_scaled").alias(name) for name in NUMERIC_FEATURES],
        "store_slot",
        F.col("holiday_flag_slot").alias("holiday_slot"),
        F.lit(dataset.encoder.width).alias("width"),
        dataset.encoder.vector().alias("features"),
        F.col(LABEL).alias("label"),
    )
    tables = {
        "features": features_df,
        "feature_names": dataset.encoder.feature_table(spark),
        "rejected": dataset.rejected,
    }
    return write_tables(tables, output)["features"]


def tune_penalty(
    spark: SparkSession,
    source: str,
    output: str,
    model: str = "ridge",
    seed: int = 0,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Grid-search the ``ridge`` or ``lasso`` penalty, write the trials and refitted coefficients; return the trials."""
    study = SalesStudy(
        _read_store_weeks(spark, source, source_format, names, line_breaks), seed
    )
    tuned_model = study.tune(model)
    return write_tables(
        {
            "trials": study.trials(tuned_model),
            "coefficients": study.coefficients([tuned_model]),
        },
        output,
    )["trials"]


def compare_models(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int = 0,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Compare the OLS, ridge and lasso models; write scores, coefficients, row counts and rejected rows."""
    sales_df = _read_store_weeks(spark, source, source_format, names, line_breaks)
    study = SalesStudy(sales_df, seed)
    models = [study.tune(name) for name in METHODS]
    row_counts = sales_df.agg(
        F.count("*").alias("read"), F.count_if(is_finite(LABEL)).alias("labelled")
    ).withColumns(
        {
            "without_outliers": study.lines.clean.agg(F.count("*")).scalar(),
            "encoded": F.lit(study.training.rows + study.test.rows).cast("bigint"),
        }
    )
    tables = {
        "scores": study.comparison(models),
        "coefficients": study.coefficients(models),
        "row_counts": row_counts,
        "rejected": study.lines.rejected,
    }
    return write_tables(tables, output)["scores"]


def _read_store_weeks(
    spark: SparkSession,
    source: str,
    source_format: str,
    names: ColumnMapping | None,
    line_breaks: bool,
) -> DataFrame:
    return read_source(
        spark,
        STORE_WEEKS,
        source,
        source_format,
        csv=CSV_EXPORT.adapted(names, line_breaks).read,
    )
