"""Sales data preprocessing: type casting, cleaning, train/test splitting and feature encoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import is_finite, whole_number
from tablewright.ml.encoding import Encoder
from tablewright.operators.columns import replace_nan_with_null
from tablewright.operators.outliers import filter_sigma_outliers
from tablewright.operators.sampling import TRAIN, with_split
from tablewright.plans.stores.tables import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
)

TEST_FRACTION = 0.2
NUM_FOLDS = 10


def typed_lines(lines: DataFrame) -> DataFrame:
    """Cast store IDs and holiday flags to integers and parse ``dd-MM-yyyy`` dates; invalid values become null."""
    date_str = F.regexp_extract(
        "week_date", r"\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z", 0
    )
    return replace_nan_with_null(lines).withColumns(
        {
            "week_date": F.try_to_date(date_str, "dd-MM-yyyy"),
            **{name: whole_number(name) for name in CATEGORICAL_FEATURES},
        }
    )


def clean_sales(lines: DataFrame) -> DataFrame:
    """Drop rows without a finite label, then filter three-sigma outliers sequentially for each numeric feature."""
    filtered_df = filter_sigma_outliers(
        lines.filter(is_finite(LABEL)), NUMERIC_FEATURES
    )
    return replace_nan_with_null(
        filtered_df.select("row_id", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL)
    )


def split_sales(lines: DataFrame, seed: int = 0) -> DataFrame:
    """Add an 80/20 train/test ``split`` column and a cross-validation ``fold`` for training rows."""
    return with_split(lines, "row_id", TEST_FRACTION, seed, folds=NUM_FOLDS)


class EncodedSales:
    """Cleaned, split and encoded sales data, with the encoder fitted on the training set only.

    Test rows with a store or holiday flag unseen in training cannot be encoded and go to ``rejected``.
    """

    def __init__(self, lines: DataFrame, seed: int = 0):
        self.clean = split_sales(clean_sales(lines), seed)
        train_df = self.clean.filter(F.col("split") == TRAIN)
        self.encoder = Encoder.fit(
            train_df,
            [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES],
            CATEGORICAL_FEATURES,
            LABEL,
        )
        encoded_df = self.encoder.transform(self.clean)
        self.accepted = encoded_df.filter("unseen_fields = 0")
        self.rejected = encoded_df.filter("unseen_fields > 0").select(
            *self.clean.columns
        )
