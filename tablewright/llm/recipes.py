"""Operators configured with production settings, shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.packing import pack_pieces, tokenize_into_pieces
from tablewright.llm.quality_rules import fit_quality_rules, apply_quality_rules
from tablewright.llm.tokenizer import TokenizerFile, get_tokenizer_path
from tablewright.llm.toxicity import fit_toxicity_chain, score_toxicity
from tablewright.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule(allow=False, host="net"),
    UrlRule(allow=True, host="example.net", path="/en/"),
    UrlRule(allow=False, host="example.com", path="/de/"),
    UrlRule(allow=True, host="org", path="/fr/"),
)
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def with_quality_predictions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit quality rules on the labelled documents and apply them to all documents."""
    return apply_quality_rules(docs, fit_quality_rules(docs, labels))


def with_toxicity_predictions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and apply a classifier chain over two labels: ``spam`` (quality 0), then ``toxic``."""
    chain_labels = labels.withColumn("spam", 1 - F.col("quality"))
    return score_toxicity(
        docs, fit_toxicity_chain(docs, chain_labels, ["spam", "toxic"])
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        docs, TokenizerFile.read(get_tokenizer_path(PACKING_TOKENIZER)), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
