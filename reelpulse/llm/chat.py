"""Convert a chat event log into training text with a loss mask.

The log is partitioned by conversation, each message's events are sorted by sequence number and
reduced to a final state, and the messages are rendered with a template, all in a single shuffle.
Conversations are split into parts with a fixed number of turns, so very long ones are distributed
across tasks and rows. Concatenating the parts in order gives the full conversation text.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelpulse.functions.columns import floor_div
from reelpulse.llm.arrays import Batches, map_batches

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

# ChatML template: each turn consists of the start token, role, newline, text and end token.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_PART_KEY = ("conv_id", "part")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def resolve_message_events(
    events_df: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Reduce events to ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Messages are keyed by ``conv_id``, ``turn`` and ``message_id``; ``message_id`` orders messages
    within a turn. Each event has a ``seq`` number, a ``kind``, and optional ``role`` and ``text``:

    - ``message``, ``edit`` and ``regenerate`` overwrite the message text;
    - ``delta`` appends to the text, as in a streamed response;
    - ``delete`` removes the message until its text is overwritten again.

    The latest non-null role is used. A missing role or text is treated as empty, unknown kinds are
    ignored, and redelivered events are deduplicated. Events with the same ``seq`` are ordered with
    deltas last, then by content. Null IDs are valid keys and sort first.
    """
    is_delta = (col("kind") == DELTA).alias("is_delta")
    history = sort_array(collect_set(struct("seq", is_delta, "kind", "role", "text")))

    def build_state(role: Column, deleted: Column, n_fragments: Column) -> Column:
        return struct(
            role.alias("role"), deleted.alias("deleted"), n_fragments.alias("pieces")
        )

    def apply_event(state: Column, event: Column) -> Column:
        role = coalesce(event.role, state.role)
        delta_state = build_state(role, state.deleted, state.pieces + 1)
        return when(event.is_delta, delta_state).otherwise(
            build_state(role, event.kind == DELETE, lit(1))
        )

    # The aggregate counts the trailing events that form the text, which is then concatenated once.
    fragments = F.slice("history.text", -col("final.pieces"), col("final.pieces"))
    return (
        events_df.where(col("kind").isin(*KINDS))
        .select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .withColumn("part", floor_div(col("turn"), turns_per_part))
        .repartition(*_PART_KEY)
        .groupBy(*_PART_KEY, "turn", "message_id")
        .agg(history.alias("history"))
        .withColumn(
            "final",
            aggregate("history", build_state(lit(""), lit(False), lit(0)), apply_event),
        )
        .where("NOT final.deleted")
        .select(
            *_PART_KEY,
            "turn",
            "message_id",
            "final.role",
            array_join(fragments, "").alias("text"),
        )
    )


def render_conversations(
    messages_df: DataFrame, target_role: str = "assistant"
) -> DataFrame:
    """Render messages as ChatML, returning ``conv_id``, ``part``, ``formatted`` and ``loss_mask``.

    The mask holds zero-based ``[start, end)`` code point offsets for the text of each message from
    ``target_role``. Text and roles are escaped to prevent injection of forged turns.
    """
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    cumulative_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "message_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = struct((col("end") - length("text")).alias("start"), "end")
    blocks = sort_array(collect_list(struct("end", "block"))).block
    loss_mask = sort_array(collect_list(when(col("role") == target_role, span)))
    return (
        messages_df.select(
            *_PART_KEY,
            "turn",
            "message_id",
            "role",
            escape_special_tokens(col("text")).alias("text"),
        )
        .withColumn("block", concat(header, "text", lit(TURN_END)))
        .withColumn(
            "end", F.sum(length("block")).over(cumulative_window) - len(TURN_END)
        )
        .groupBy(*_PART_KEY)
        .agg(array_join(blocks, "").alias("formatted"), loss_mask.alias("loss_mask"))
    )


def escape_special_tokens(text: Column) -> Column:
    """Escape ``<|`` and its already escaped forms by adding a backslash between ``<`` and ``|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_special_tokens(text: Column) -> Column:
    """Reverse the escaping applied by ``escape_special_tokens``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse ChatML text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(block: Column) -> Column:
        header = substring_index(block, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"),
            unescape_special_tokens(substr(block, length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Extract, unescape and concatenate the text spans covered by a loss mask."""
    texts = transform(
        loss_mask,
        lambda span: unescape_special_tokens(
            substr(formatted, span.start + 1, span.end - span.start)
        ),
    )
    return array_join(texts, "")


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute counts and digests of rendered conversations for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the masked text. Digests are updated incrementally, one part at a time.
    """
    turns = parse_turns(col("formatted"))
    serialized_turns = transform(
        turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_df = (
        parts_df.repartition("conv_id")
        .sortWithinPartitions(*_PART_KEY)
        .select(
            "conv_id",
            serialized_turns.alias("turns"),
            extract_masked_text(col("formatted"), col("loss_mask")).alias("masked"),
            length("formatted").alias("chars"),
        )
    )
    return map_batches(
        parsed_df, _digest_batches, from_arrow_schema(_DIGEST_SCHEMA).toDDL()
    )


def _digest_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    results = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(results, 1000)):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["masked"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["masked"])
        formatted_chars += part["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
