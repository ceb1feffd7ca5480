"""Sample labelled documents for classifier training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted
from tablewright.functions.hashing import seeded_hash
from tablewright.llm.columns import text_or_empty


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash, returning ``id``, ``text`` and ``labels``.

    The ``labels`` array holds 0, 1 or null for each of ``label_columns``. Null ids and ids without any label are
    excluded. Duplicate ids resolve to the maximum value of each label and the first text in sort order.
    """
    join_key = F.col(quoted(id_column)).alias("id")
    max_labels = F.array(
        *[
            F.max((F.col(quoted(name)).cast("int") > 0).cast("int"))
            for name in label_columns
        ]
    )
    sampled_labels = (
        labels.groupBy(join_key)
        .agg(max_labels.alias("labels"))
        .filter(F.array_max("labels").isNotNull())
        .join(docs.select(join_key).distinct(), "id")
        .orderBy(seeded_hash(0, "example", "id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(join_key, text_or_empty(text_column).alias("text")).join(
        F.broadcast(sampled_labels), "id"
    )
    return texts.groupBy("id").agg(
        F.min("text").alias("text"), F.first("labels").alias("labels")
    )
