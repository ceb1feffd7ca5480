"""Quality filtering with two fixed rules and a learned decision list, applied as Spark expressions in one scan."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import seeded_hash
from tablewright.llm.columns import (
    WHITESPACE_CHARS,
    index_range,
    let,
    nest_columns,
    text_or_empty,
    unnest_columns,
    with_struct_fields,
    split_words,
)
from tablewright.llm.decision_list import DecisionList, learn_decision_list
from tablewright.llm.labelled import sample_labelled_documents

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to the learned rules, each as its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class BaseRules:
    """Fixed thresholds that reject texts with too few words, or too high a share of words in repeated trigrams."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        """Return a predicate over the ``COUNTS`` columns that is true when a text fails either rule."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    base_rules: BaseRules = BaseRules(),
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DecisionList:
    """Learn rules that reject low-quality documents (label 0), training on those that pass ``base_rules``.

    Spark computes features for at most ``max_examples`` labelled documents, and the rules are learned on the driver.
    A third of the sample is held out for pruning, with duplicate texts assigned to the same split. Unless both
    classes have examples, the decision list is empty and rejects nothing.
    """
    sample = sample_labelled_documents(
        docs, labels, [label_column], max_examples, id_column, text_column
    )
    is_holdout = F.pmod(seeded_hash(0, "prune", "text"), F.lit(3)) == 0
    rows = (
        _with_statistics(sample)
        .filter(~base_rules.failed())
        .select(F.col("labels")[0] == 0, is_holdout, *RATIOS)
        .collect()
    )
    is_low_quality, is_holdout, *features = (
        np.array(rows, float).reshape(-1, 2 + len(RATIOS)).T
    )
    return learn_decision_list(
        dict(zip(RATIOS, features)), is_low_quality > 0, is_holdout > 0
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    base_rules: BaseRules = BaseRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add each document's ``COUNTS``, ``base_failed``, the learned ``rule`` that rejects it (or null) and ``kept``.

    A document is kept if it passes ``base_rules`` and matches no learned rule.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and empty input
    yields empty output. Null and empty texts have all-zero counts and fail. Input columns are preserved unless an
    output column has the same name.
    """
    stats = _with_statistics(nest_columns(docs, text=text_or_empty(text_column)))
    failed = base_rules.failed()
    rule = rules.first_match()
    return unnest_columns(
        stats, *COUNTS, base_failed=failed, rule=rule, kept=~failed & rule.isNull()
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    text = F.col("text")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    counts = with_struct_fields(
        df,
        let(
            split_words(text),
            lambda words: let(lines, lambda lines: _counts(text, words, lines)),
        ),
    )
    return counts.withColumns(
        {
            name: F.col(num) / F.greatest(denom, F.lit(1))
            for name, (num, denom) in RATIOS.items()
        }
    )


def _counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(
            text, F.lit(rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]")
        ),
    }
    return F.struct(
        *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting 64-bit n-gram hashes finds duplicates in O(n log n)."""
    starts = index_range(F.size(words) - (_NGRAM_SIZE - 1))
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *[words[start + offset] for offset in range(_NGRAM_SIZE)]
        ),
    )

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.hash == F.get(ngrams, i - 1).hash) | (
                ngram.hash == F.get(ngrams, i + 1).hash
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda start, i: F.least(
                start - F.get(positions, i - 1), F.lit(_NGRAM_SIZE)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(F.sort_array(ngrams), find_repeated_starts), count_covered_words)
        )

    return let(hashes, count_repeated_words)
