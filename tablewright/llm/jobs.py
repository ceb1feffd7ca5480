"""Job entry points, one per operator. Each reads a Parquet table at ``source`` and writes under ``output``.

Document tables require ``doc_id`` and ``text`` columns; page tables require ``url`` and ``html``. ``labels`` is the path
to a Parquet table with ``doc_id`` and 0/1 label columns, and ``tokenizer`` is the path to a tokenizer file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tablewright.llm.line_dedup import drop_common_lines
from tablewright.llm.order_minhash import OrderMinHash, with_fingerprints
from tablewright.llm.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tablewright.llm.page_differencing import extract_main_text
from tablewright.llm.piece_coding import decode_pieces, encode_pieces
from tablewright.llm.piece_model import PieceModel
from tablewright.llm.quality_rules import fit_quality_rules, apply_quality_rules
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.tokenizer import TokenizerFile
from tablewright.llm.toxicity import fit_toxicity_chain, score_toxicity
from tablewright.llm.url_filter import UrlRule, filter_urls
from tablewright.sources.tables import write_table


def extract_pages(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each page's main text to ``<output>/texts``."""
    return write_table(extract_main_text(spark.read.parquet(source)), f"{output}/texts")


def judge_urls(
    spark: SparkSession, source: str, output: str, allow: str, block: str
) -> DataFrame:
    """Write the filter result for each URL to ``<output>/urls``.

    ``allow`` and ``block`` are space-separated lists of rules such as ``example.org/docs/``.
    """
    rules = [UrlRule.parse(rule, allow=True) for rule in allow.split()]
    rules += [UrlRule.parse(rule, allow=False) for rule in block.split()]
    return write_table(
        filter_urls(spark.read.parquet(source).drop("html"), rules), f"{output}/urls"
    )


def judge_documents(
    spark: SparkSession, source: str, labels: str, output: str
) -> DataFrame:
    """Fit rules on the ``quality`` label and write the classified documents to ``<output>/quality``."""
    docs = spark.read.parquet(source)
    return write_table(
        apply_quality_rules(docs, fit_quality_rules(docs, spark.read.parquet(labels))),
        f"{output}/quality",
    )


def score_documents(
    spark: SparkSession, source: str, labels: str, output: str, categories: str
) -> DataFrame:
    """Fit a classifier chain on the space-separated ``categories`` and write scored documents to ``<output>/toxicity``."""
    docs = spark.read.parquet(source)
    chain = fit_toxicity_chain(docs, spark.read.parquet(labels), categories.split())
    return write_table(score_toxicity(docs, chain), f"{output}/toxicity")


def remove_lines(
    spark: SparkSession, source: str, output: str, min_documents: int = 10
) -> DataFrame:
    """Remove lines shared by many documents and write the result to ``<output>/without_common_lines``."""
    return write_table(
        drop_common_lines(spark.read.parquet(source), min_documents),
        f"{output}/without_common_lines",
    )


def remove_copies(
    spark: SparkSession,
    source: str,
    output: str,
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Write one document per cluster of exact or near duplicates to ``<output>/without_copies``."""
    deduplicated = drop_near_duplicates(
        spark.read.parquet(source), SimilarityConfig(width, threshold)
    )
    return write_table(deduplicated, f"{output}/without_copies")


def fingerprint_documents(
    spark: SparkSession, source: str, output: str, k: int = 5, tuples: int = 32
) -> DataFrame:
    """Replace each document's text with its Order MinHash signature and write to ``<output>/fingerprints``."""
    fingerprinted = with_fingerprints(
        spark.read.parquet(source), OrderMinHash(k, tuples=tuples)
    )
    return write_table(fingerprinted.drop("text"), f"{output}/fingerprints")


def count_document_tokens(
    spark: SparkSession, source: str, tokenizer: str, cache: str, output: str
) -> DataFrame:
    """Write each document's token count to ``<output>/token_counts``, reading and updating the ``cache`` directory."""
    token_counts = count_tokens(
        spark.read.parquet(source), TokenizerFile.read(tokenizer), cache
    )
    return write_table(token_counts, f"{output}/token_counts")


def encode_documents(
    spark: SparkSession, source: str, tokenizer: str, output: str
) -> DataFrame:
    """Replace each document's text with its SentencePiece ``ids`` and write to ``<output>/encoded``."""
    encoded = encode_pieces(spark.read.parquet(source), PieceModel.read(tokenizer))
    return write_table(encoded.drop("text"), f"{output}/encoded")


def decode_documents(
    spark: SparkSession, source: str, tokenizer: str, output: str
) -> DataFrame:
    """Replace each document's SentencePiece ``ids`` with the decoded text and write to ``<output>/decoded``."""
    text = decode_pieces(F.col("ids"), PieceModel.read(tokenizer))
    return write_table(
        spark.read.parquet(source).withColumn("text", text).drop("ids"),
        f"{output}/decoded",
    )


def pack_documents(
    spark: SparkSession,
    source: str,
    tokenizer: str,
    output: str,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Write packed token sequences to ``<output>/sequences`` and the document-to-sequence mapping to ``<output>/pieces``."""
    pieces = tokenize_into_pieces(
        spark.read.parquet(source), TokenizerFile.read(tokenizer), capacity, end_id
    )
    packed = pack_pieces(pieces, capacity)
    write_table(packed.drop("ids"), f"{output}/pieces")
    return write_table(assemble_sequences(packed), f"{output}/sequences")


JOBS = {
    "extract": extract_pages,
    "urls": judge_urls,
    "quality": judge_documents,
    "toxicity": score_documents,
    "lines": remove_lines,
    "copies": remove_copies,
    "fingerprints": fingerprint_documents,
    "count": count_document_tokens,
    "encode": encode_documents,
    "decode": decode_documents,
    "pack": pack_documents,
}
