"""Optimal subword segmentation, implemented as a join and a fold with built-in Spark functions.

Every substring up to the maximum piece length is joined to the piece table. At each position, the
longest match holds all edges that end there, so a word's lattice has one row per character. The
rows are grouped by word and folded with ``aggregate``: a forward pass picks the best edge into each
position, and backtracking follows those edges from the end of the word.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    explode,
    get,
    least,
    lit,
    lpad,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    startswith,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from reelpulse.functions.columns import let
from reelpulse.llm.piece_model import MERGE_EDGE, SCORED_EDGE
from reelpulse.operators.sizing import with_join_hint, can_broadcast
from reelpulse.session import defaults

_CHARACTERS_PER_TASK = 300_000
# Very long words are processed in chunks, since each fold step copies the whole accumulator.
_CHUNK_LENGTH = 256


def segment_words(words: DataFrame, piece_table: pa.Table) -> DataFrame:
    """Add ``codes``, each word's piece ids packed as 32-bit integers, to materialized ``words``.

    ``word_id`` must be unique, and is dropped. A ``word`` is either a run of characters that are
    pieces themselves, or a single unknown character, which has no edges and is filtered out.
    """
    spark = words.sparkSession
    edge_values = pc.list_flatten(piece_table["edges"])
    is_unigram = pa.types.is_floating(edge_values.type)
    fields = SCORED_EDGE if is_unigram else MERGE_EDGE
    max_piece_length = int(
        edge_values.to_numpy()[fields.index("length") :: len(fields)].max()
    )
    # Avoid a local relation, which would embed the table in the query plan and slow down planning.
    with defaults(spark, {"spark.sql.execution.arrow.localRelationThreshold": "0"}):
        pieces = with_join_hint(
            spark.createDataFrame(piece_table),
            can_broadcast(spark, 4 * piece_table.nbytes),
        )
    n_chars = words.agg(F.sum(F.length("word"))).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_chars // _CHARACTERS_PER_TASK
    )
    partitioned_words = words.repartition(n_partitions, "word_id")

    preceding = substring("behind", col("length") + 1, 1)
    is_longest = (col("length") == F.length("behind")) | ~contains(
        col("goes_on"), preceding
    )
    # A numeric hash is a much faster join key than bytes, which are then compared only once.
    same_hash = xxhash64("substring") == xxhash64("backwards")
    same_bytes = startswith("substring", "backwards") & startswith(
        "backwards", "substring"
    )
    positions = sort_array(collect_list(struct("from_end", "edges")), asc=False)
    backpointers = _forward_pass(col("positions"), is_unigram, max_piece_length)
    paths = (
        _extract_substrings(partitioned_words, max_piece_length)
        .join(pieces, same_hash & is_longest & same_bytes)
        .groupBy("word_id")
        .agg(positions.alias("positions"))
        .select("word_id", _backtrack(backpointers).alias("codes"))
    )
    return partitioned_words.join(paths.hint("merge"), "word_id").drop("word_id")


def _extract_substrings(words: DataFrame, max_piece_length: int) -> DataFrame:
    """Explode words into reversed, UTF-8 encoded substrings, each a prefix of ``behind``."""
    chunk_starts = sequence(lit(0), F.length("word") - 1, lit(_CHUNK_LENGTH))
    positions = sequence(lit(1), least(F.length("stretch"), lit(_CHUNK_LENGTH)))
    return (
        words.select("word_id", reverse("word").alias("word"))
        .withColumn("skipped", explode(chunk_starts))
        .withColumn(
            "stretch",
            substring("word", col("skipped") + 1, _CHUNK_LENGTH + max_piece_length),
        )
        .withColumn("place", explode(positions))
        .withColumn("from_end", col("skipped") + col("place"))
        .withColumn(
            "behind",
            substring("stretch", col("place"), max_piece_length).cast("binary"),
        )
        .withColumn("length", explode(sequence(lit(1), F.length("behind"))))
        .withColumn("substring", substring("behind", 1, col("length")))
    )


def _forward_pass(positions: Column, is_unigram: bool, max_piece_length: int) -> Column:
    """Return the best edge into each position, as one array per chunk, all in reverse order.

    A chunk depends only on the last ``max_piece_length`` positions of the previous one. A fold
    copies its accumulator at every step, so only these tails are carried, and each chunk's full
    backpointer array (``trail``) is recomputed from them.
    """
    chunk_length = max(_CHUNK_LENGTH, max_piece_length)
    select_edge, state_field = (
        (_best_unigram_edge, "score float")
        if is_unigram
        else (_best_bpe_edge, "state int")
    )

    def prepend_best_edge(trail: Column, idx: Column) -> Column:
        best_edge = let(positions[idx].edges, lambda edges: select_edge(trail, edges))
        return array_prepend(trail, best_edge)

    def process_chunk(prev_tail: Column, start: Column) -> Column:
        length = least(size(positions) - start, lit(chunk_length))
        return F.slice(
            aggregate(
                sequence(start, start + length - 1), prev_tail, prepend_best_edge
            ),
            1,
            length,
        )

    def prepend_prev_tail(tails: Column, start: Column) -> Column:
        return array_prepend(
            tails,
            F.slice(process_chunk(tails[0], start - chunk_length), 1, max_piece_length),
        )

    chunk_starts = sequence(lit(0), size(positions) - 1, lit(chunk_length))
    empty_tail = array().cast(f"array<struct<{state_field}, length int, id int>>")
    tails = aggregate(
        array_remove(chunk_starts, 0), array(empty_tail), prepend_prev_tail
    )
    return zip_with(tails, reverse(chunk_starts), process_chunk)


def _best_unigram_edge(trail: Column, edges: Column) -> Column:
    """Return the last edge and total score of the highest-scoring path. Longer edges win ties."""

    def score_edge(offset: Column) -> Column:
        edge = _unpack_edge(edges, offset, SCORED_EDGE)
        prev_score = coalesce(
            get(trail, edge["length"] - 1).score, lit(0).cast("float")
        )
        return struct(
            (prev_score + edge["score"]).alias("score"), edge["length"], edge["id"]
        )

    return array_max(transform(_edge_offsets(edges, SCORED_EDGE), score_edge))


def _best_bpe_edge(trail: Column, edges: Column) -> Column:
    """Return the longest edge whose merge is valid given the best path to its split point."""

    def update_best(best_offset: Column, offset: Column) -> Column:
        edge = _unpack_edge(edges, offset, MERGE_EDGE)
        state = get(trail, edge["middle"]).state
        return when(
            (state >= edge["least"]) & (state < edge["beyond"]), offset
        ).otherwise(best_offset)

    def build_edge_struct(offset: Column) -> Column:
        edge = _unpack_edge(edges, offset, MERGE_EDGE)
        return struct(edge["state"], edge["length"], edge["id"])

    return aggregate(
        _edge_offsets(edges, MERGE_EDGE), lit(0), update_best, build_edge_struct
    )


def _edge_offsets(edges: Column, fields: tuple[str, ...]) -> Column:
    """Return the start offset of each edge in a position's flattened ``edges`` array."""
    return sequence(lit(0), size(edges) - 1, lit(len(fields)))


def _unpack_edge(
    edges: Column, offset: Column, fields: tuple[str, ...]
) -> dict[str, Column]:
    return {
        name: edges[offset + idx]
        .cast("float" if name == "score" else "int")
        .alias(name)
        for idx, name in enumerate(fields)
    }


def _pack_piece_id(piece_id: Column) -> Column:
    """Encode a piece id as four little-endian bytes."""
    id_bytes = (
        shiftright(piece_id, 8 * n).bitwiseAND(255).cast("bigint") for n in range(4)
    )
    swapped = sum(shiftleft(byte, 24 - 8 * n) for n, byte in enumerate(id_bytes))
    return unhex(lpad(F.hex(swapped), 8, "0"))


def _backtrack(backpointers: Column) -> Column:
    """Backtrack from the end of the word and return the packed piece ids of the best path."""

    def build_state(skip: Column, codes: Column) -> Column:
        return struct(skip.alias("skip"), codes.alias("codes"))

    def visit_edge(acc: Column, edge: Column) -> Column:
        next_state = build_state(
            edge.length - 1, concat(_pack_piece_id(edge.id), acc.codes)
        )
        return when(acc.skip == 0, next_state).otherwise(
            build_state(acc.skip - 1, acc.codes)
        )

    def backtrack_chunk(acc: Column, trail: Column) -> Column:
        def prepend_chunk(chunk_state: Column) -> Column:
            return build_state(chunk_state.skip, concat(chunk_state.codes, acc.codes))

        return aggregate(
            trail, build_state(acc.skip, lit(b"")), visit_edge, prepend_chunk
        )

    return aggregate(backpointers, build_state(lit(0), lit(b"")), backtrack_chunk).codes
