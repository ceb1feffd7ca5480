"""Queries that run each corpus operator on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import recipes
from tablewright.llm.columns import text_or_empty
from tablewright.llm.jaccard_join import near_duplicate_components
from tablewright.llm.line_dedup import drop_common_lines
from tablewright.llm.order_minhash import with_fingerprints
from tablewright.llm.page_differencing import extract_main_text
from tablewright.llm.piece_coding import decode_pieces, encode_pieces
from tablewright.llm.piece_model import PieceModel
from tablewright.llm.quality_rules import COUNTS
from tablewright.llm.tables import DOCUMENTS, LABELS, PAGES, load_repartitioned
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.tokenizer import TokenizerFile, get_tokenizer_path
from tablewright.llm.url_filter import filter_urls
from tablewright.workspace import new_scratch_path


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the base and learned rules."""
    predictions = recipes.with_quality_predictions(
        _texts(spark, data_dir), LABELS.load(spark, data_dir)
    )
    return predictions.select("doc_id", *COUNTS, "base_failed", "kept", "rule")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to character models trained on the rule-matched URLs."""
    return filter_urls(
        PAGES.load(spark, data_dir).select("page_id", "url"), recipes.URL_RULES
    ).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a hash of the remaining text."""
    cleaned = drop_common_lines(_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Order MinHash signature."""
    return with_fingerprints(_texts(spark, data_dir)).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and the classifier chain's probabilities."""
    scored = recipes.with_toxicity_predictions(
        _texts(spark, data_dir), LABELS.load(spark, data_dir)
    )
    return scored.select("doc_id", "toxic", "toxic_probability", "spam_probability")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into as few 2048-token sequences as possible and return each piece's position."""
    return recipes.build_packing_manifest(_texts(spark, data_dir))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = PieceModel.read(get_tokenizer_path(recipes.PIECE_MODEL))
    round_trip = decode_pieces(F.col("ids"), model) == text_or_empty("text")
    encoded = encode_pieces(_texts(spark, data_dir), model)
    return encoded.withColumns(
        {"n_tokens": F.size("ids").cast("bigint"), "round_trip": round_trip}
    ).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return near_duplicate_components(_texts(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens using a fresh cache, and flag documents over 512 tokens."""
    tokenizer = TokenizerFile.read(get_tokenizer_path(recipes.COUNTING_TOKENIZER))
    counts = count_tokens(
        _texts(spark, data_dir), tokenizer, new_scratch_path(spark, "token-counts")
    )
    return counts.withColumn(
        "over_limit", F.col("n_tokens") > recipes.TOKEN_LIMIT
    ).drop("cached")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(load_repartitioned(spark, PAGES, data_dir))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, DOCUMENTS, data_dir).select("doc_id", "text")
