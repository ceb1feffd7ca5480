"""Toxicity scoring with a classifier chain of logistic regressions (Read, Pfahringer, Holmes and Frank 2011).

Each model's features are a text's terms and the probabilities of all earlier categories. Training uses out-of-fold
probabilities, so each model learns how reliable they are on unseen texts.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import nested_literal
from tablewright.functions.hashing import seeded_hash
from tablewright.llm.columns import (
    let,
    nest_columns,
    text_or_empty,
    unnest_columns,
    with_struct_fields,
)
from tablewright.llm.labelled import sample_labelled_documents
from tablewright.session import run_concurrently
from tablewright.sources.folders import Location
from tablewright.workspace import checkpoint, release_finished_shuffles

_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+|[^\s\p{L}\p{N}\p{M}]+"
_STEM_LENGTH = 4
# Critical value of the G-test at the 0.01 significance level.
_MIN_G_STATISTIC = 6.63
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class CategoryModel:
    """The model for one category. ``weights`` covers the vocabulary, followed by the earlier probabilities."""

    category: str
    weights: list[float]
    intercept: float

    def probability(self, earlier: Sequence[str]) -> Column:
        """Predict the probability from ``term_ids`` and the probability columns named in ``earlier``."""
        weights = nested_literal(self.weights, "array<double>")
        margin = F.aggregate(
            "term_ids",
            F.lit(self.intercept),
            lambda acc, term_id: acc + weights[term_id],
        )
        for name, weight in zip(reversed(earlier), reversed(self.weights)):
            margin += weight * F.col(name)
        return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain, stored as plain coefficients so that scoring needs no shuffle."""

    vocabulary: list[str]
    links: list[CategoryModel]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain to a new JSON file."""
        Location(spark, path).publish_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityChain":
        """Load a saved chain."""
        payload = json.loads(Location(spark, path).read_text())
        return cls(
            payload["vocabulary"],
            [CategoryModel(**params) for params in payload["links"]],
        )


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 3,
    max_examples: int = 40_000,
    terms_per_model: int = 1000,
    penalty: float = 0.03,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityChain:
    """Fit one model per category, in order, on at most ``max_examples`` texts.

    ``categories`` names the 0/1 columns of ``labels``. Each model uses the ``terms_per_model`` terms most strongly
    associated with its category, selected without its held-out fold. ``penalty`` is the L2 regularization strength:
    it scales half the sum of squared weights relative to the summed loss. Duplicate texts share a fold. A null label
    excludes the example for that category only. A category without examples of both classes gets a constant
    probability, which is near 0 if it has no examples at all.
    """
    sample = sample_labelled_documents(
        docs, labels, categories, max_examples, id_column, text_column
    )
    fold = F.pmod(seeded_hash(0, "fold", "text"), F.lit(n_folds)).alias("fold")
    examples = checkpoint(
        sample.select(
            "id", "labels", fold, _extract_terms(F.col("text")).alias("terms")
        )
    )

    # Each model spec is (category index, held-out fold); fold -1 denotes the final model.
    last_index = len(categories) - 1
    specs = [
        (index, held_out)
        for index in range(last_index + 1)
        for held_out in range(-1, n_folds if index < last_index else 0)
    ]
    selected_terms = dict(
        zip(
            specs,
            _select_discriminative_terms(
                examples, [_training_label(*spec) for spec in specs], terms_per_model
            ),
        )
    )
    vocabulary = sorted(
        {term for terms in selected_terms.values() for term in terms}
    ) or [""]
    term_to_id = {term: i for i, term in enumerate(vocabulary)}

    n_partitions = examples.count() // _EXAMPLES_PER_TASK + 1
    train_df = (
        _vectorize(examples, vocabulary)
        .drop("terms")
        .repartition(n_partitions)
        .sortWithinPartitions("id")
    )
    models, earlier = [], []
    for index, category in enumerate(categories):
        train_df = checkpoint(train_df)
        release_finished_shuffles(docs.sparkSession)
        fit = partial(
            _fit_category_model,
            category,
            train_df,
            width=len(vocabulary),
            earlier=earlier,
            penalty=penalty,
        )
        category_specs = [spec for spec in specs if spec[0] == index]
        fit_jobs = [
            partial(
                fit,
                _training_label(*spec),
                [term_to_id[term] for term in selected_terms[spec]],
            )
            for spec in category_specs
        ]
        final_model, *fold_models = run_concurrently(docs.sparkSession, *fit_jobs)
        models.append(final_model)
        if fold_models:
            out_of_fold = [
                F.when(F.col("fold") == i, model.probability(earlier))
                for i, model in enumerate(fold_models)
            ]
            earlier = [*earlier, f"probability_{index}"]
            train_df = train_df.withColumn(earlier[-1], F.coalesce(*out_of_fold))
    return ToxicityChain(vocabulary, models)


def score_toxicity(
    docs: DataFrame,
    chain: ToxicityChain,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """For each category, add ``<category>_probability`` and a ``<category>`` flag for values above ``threshold``.

    Rows are scored independently on all terms of their full text, so duplicate rows get equal scores and empty input
    produces empty output. Null and empty texts are scored as having no in-vocabulary terms. A probability equal to
    the threshold is not flagged. Input columns are preserved unless an output column has the same name.
    """
    df = _vectorize(
        nest_columns(docs, terms=_extract_terms(text_or_empty(text_column))),
        chain.vocabulary,
    )
    earlier = []
    outputs = {}
    for index, model in enumerate(chain.links):
        name = f"probability_{index}"
        df = df.withColumn(name, model.probability(earlier))
        earlier = [*earlier, name]
        outputs |= {
            f"{model.category}_probability": F.col(name),
            model.category: F.col(name) > threshold,
        }
    return unnest_columns(df, **outputs)


def _extract_terms(text: Column) -> Column:
    """Extract a text's distinct words and symbol sequences, plus their prefixes as language-agnostic stems."""

    def with_stems(tokens: Column) -> Column:
        stems = F.transform(
            tokens, lambda token: F.concat(token.substr(1, _STEM_LENGTH), F.lit(" "))
        )
        return F.array_union(tokens, stems)

    return let(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)),
        with_stems,
    )


def _vectorize(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "vector", binary=True
    ).transform(rows)
    return with_struct_fields(
        vectors, F.struct(F.unwrap_udt("vector").indices.alias("term_ids"))
    )


def _training_label(category_index: int, held_out_fold: int) -> Column:
    return F.when(F.col("fold") != held_out_fold, F.col("labels")[category_index])


def _select_discriminative_terms(
    examples: DataFrame, labels: Sequence[Column], max_terms: int
) -> list[list[str]]:
    """Select the terms most overrepresented in each label's positive examples, using the G-test (Dunning 1993)."""
    class_counts = F.array(
        *[F.array(F.count_if(label == 1), F.count_if(label == 0)) for label in labels]
    ).alias("tallies")
    (totals,) = examples.agg(class_counts).first()
    term_counts = (
        examples.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(class_counts, F.count("*").alias("uses"))
    )
    candidates = checkpoint(term_counts.filter("uses > 1"))

    def select_top_terms(label_index: int) -> list[str]:
        n_positives, n_negatives = totals[label_index]
        term_positives = F.col("tallies")[label_index][0]
        term_negatives = F.col("tallies")[label_index][1]
        g_statistic = 2 * (
            _log_likelihood(term_positives, term_negatives)
            + _log_likelihood(
                n_positives - term_positives, n_negatives - term_negatives
            )
            - _log_likelihood(F.lit(n_positives), F.lit(n_negatives))
        )
        significant_terms = candidates.filter(
            (term_positives * n_negatives > term_negatives * n_positives)
            & (g_statistic >= _MIN_G_STATISTIC)
        )
        return [
            row.term
            for row in significant_terms.orderBy(g_statistic.desc(), "term")
            .limit(max_terms)
            .collect()
        ]

    return run_concurrently(
        examples.sparkSession,
        *[partial(select_top_terms, i) for i in range(len(labels))],
    )


def _log_likelihood(positives: Column, negatives: Column) -> Column:
    return sum(
        F.when(n > 0, n * F.log(n / (positives + negatives))).otherwise(0.0)
        for n in (positives, negatives)
    )


def _fit_category_model(
    category: str,
    rows: DataFrame,
    label: Column,
    terms: list[int],
    width: int,
    earlier: list[str],
    penalty: float,
) -> CategoryModel:
    rows = rows.withColumn("label", label).dropna(subset="label")
    summary = rows.agg(
        F.count("*"), F.count_if(F.col("label") == 1), *map(F.var_pop, earlier)
    )
    n_rows, n_positives, *variances = summary.first()
    weights = [0.0] * (width + len(earlier))
    # Drop near-constant probabilities: they are uninformative, and MLlib's internal scaling would stall the optimizer.
    feature_indices = sorted(terms) + [
        i
        for i, variance in enumerate(variances, width)
        if n_rows and n_rows * variance >= 1
    ]
    if not feature_indices or n_positives in (0, n_rows):
        return CategoryModel(
            category,
            weights,
            math.log((n_positives + 1e-3) / (n_rows - n_positives + 1)),
        )
    rows = VectorAssembler(
        inputCols=["vector", *earlier], outputCol="inputs"
    ).transform(rows)
    rows = VectorSlicer(
        inputCol="inputs", outputCol="features", indices=feature_indices
    ).transform(rows)
    model = LogisticRegression(
        regParam=penalty / n_rows, standardization=False, maxIter=40
    ).fit(rows)
    for i, weight in zip(feature_indices, model.coefficients.toArray().tolist()):
        weights[i] = weight
    return CategoryModel(category, weights, model.intercept)
