"""Word segmentation with a relational lattice: explode substrings, join the piece table, then run Viterbi.

For a unigram model, the best path maximizes the sum of log probabilities. Summing a BPE model's scores would not
reproduce its segmentation, so a BPE path's cost is the sorted list of merges that build its pieces. BPE always
applies the earliest available merge, so its result is the path with the lexicographically smallest list.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import nested_literal
from tablewright.llm.columns import let
from tablewright.llm.piece_model import POSITION_STEP, PieceModel
from tablewright.sources.tables import create_literal_table

_UNKNOWN_PENALTY = 10.0
_MAX_MERGE_RANK = 2**31 - 1


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` of each distinct ``word``, which must be 1 to 1,023 characters long.

    If ``words`` is partitioned by word, the lattice is built, grouped and searched without a shuffle. The piece
    table is broadcast; its size is bounded by the vocabulary.
    """
    start = F.col("start")
    size = F.col("size")
    max_piece_length = max(map(len, model.pieces))
    substrings = (
        words.withColumn("chars", F.length("word"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("chars") - 1)))
        .withColumn("rest", F.substring("word", start + 1, max_piece_length))
        .withColumn(
            "size",
            F.explode(
                F.sequence(
                    F.lit(1), F.least(F.col("chars") - start, F.lit(max_piece_length))
                )
            ),
        )
        .withColumn("piece", F.substring("rest", 1, size))
    )
    pieces, unknown_cost = _build_piece_table(words.sparkSession, model)
    # An out-of-vocabulary character still gets an edge, with a negative id that encodes its position.
    edge = F.struct(
        start,
        (start + size).alias("end"),
        F.coalesce("id", -1 - start).alias("id"),
        F.coalesce("cost", unknown_cost).alias("cost"),
    )
    edges = substrings.join(F.broadcast(pieces), "piece", "left").filter(
        F.isnotnull("id") | (size == 1)
    )
    lattices = edges.groupBy(*words.columns).agg(F.collect_list(edge).alias("edges"))
    ids = let(
        _viterbi(F.col("edges"), F.length("word"), model),
        lambda path: _apply_byte_fallback(path, model),
    )
    return lattices.select(*words.columns, ids.alias("ids"))


def _build_piece_table(
    spark: SparkSession, model: PieceModel
) -> tuple[DataFrame, Column]:
    """Return a table of pieces with their ids and costs, and the cost of an unknown character."""
    if model.is_bpe:
        costs, cost_type, unknown_cost = model.merges(), "array<int>", F.array()
    else:
        costs, cost_type = {
            piece: -score for piece, (_, score) in model.pieces.items()
        }, "double"
        unknown_cost = F.lit(max(costs.values()) + _UNKNOWN_PENALTY)
    rows = [(piece, model.pieces[piece][0], cost) for piece, cost in costs.items()]
    return create_literal_table(
        spark, rows, f"piece string, id int, cost {cost_type}"
    ), unknown_cost.cast(cost_type)


def _viterbi(edges: Column, length: Column, model: PieceModel) -> Column:
    """Return the ids on the lowest-cost path through a word's lattice. Ties go to the longer final piece."""

    def add_edge_cost(path: Column, edge: Column) -> Column:
        if not model.is_bpe:
            return path.cost + edge.cost
        shifted_merges = F.transform(
            edge.cost, lambda merge: merge + edge.start * POSITION_STEP
        )
        combined_cost = F.sort_array(F.concat(path.cost, shifted_merges))
        return F.when(F.size(edge.cost) == 0, path.cost).otherwise(combined_cost)

    def append_best_path(best_paths: Column, end: Column) -> Column:
        def build_candidate(edge: Column) -> Column:
            cost = add_edge_cost(best_paths[edge.start], edge)
            return F.struct(
                cost.alias("cost"), edge.start.alias("start"), edge.id.alias("id")
            )

        def extend_path(candidate: Column) -> Column:
            ids = F.concat(best_paths[candidate.start].ids, F.array(candidate.id))
            return F.struct(candidate.cost.alias("cost"), ids.alias("ids"))

        best_candidate = F.array_min(
            F.transform(F.filter(edges, lambda edge: edge.end == end), build_candidate)
        )
        return F.concat(best_paths, F.transform(F.array(best_candidate), extend_path))

    initial_cost, cost_type = (
        (F.array(F.lit(_MAX_MERGE_RANK)), "array<int>")
        if model.is_bpe
        else (F.lit(0.0), "double")
    )
    initial_paths = F.array(F.struct(initial_cost, F.array())).cast(
        f"array<struct<cost: {cost_type}, ids: array<int>>>"
    )
    return F.aggregate(
        F.sequence(F.lit(1), length),
        initial_paths,
        append_best_path,
        lambda paths: F.element_at(paths, -1).ids,
    )


def _apply_byte_fallback(path: Column, model: PieceModel) -> Column:
    """Replace unknown characters with their byte ids, or with the unknown id if the model has no byte fallback."""

    def encode_unknown(piece_id: Column) -> Column:
        if not model.byte_ids:
            return F.array(F.lit(model.processor.unk_id()))
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substring("word", -piece_id, 1)), F.lit(".."), 0
        )
        byte_ids = nested_literal(model.byte_ids, "array<int>")
        return F.transform(
            hex_bytes, lambda byte: byte_ids[F.conv(byte, 16, 10).cast("int")]
        )

    expanded_ids = F.transform(
        path,
        lambda piece_id: F.when(piece_id >= 0, F.array(piece_id)).otherwise(
            encode_unknown(piece_id)
        ),
    )
    return F.when(F.array_min(path) >= 0, path).otherwise(F.flatten(expanded_ids))
