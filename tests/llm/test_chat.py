"""Tests for chat event resolution and reversible rendering. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col

from reelpulse.llm import chat
from tests.llm.samples import random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq int, kind string, role string, text string"


def _run_final_messages(spark, events: list[tuple], **options):
    shuffled = random.Random(0).sample(events, len(events))
    return chat.resolve_message_events(
        with_conflicting_columns(make_df(spark, EVENT_SCHEMA, shuffled)), **options
    )


def test_applies_events_in_sequence_regardless_of_arrival_order(spark):
    histories = [
        [("message", "user", "helo"), ("edit", None, "hello")],
        [
            ("message", "assistant", ""),
            ("delta", None, "a"),
            ("delta", None, None),
            ("delta", None, "a"),
        ],
        [
            ("message", "assistant", "bad"),
            ("delta", None, "!"),
            ("regenerate", None, None),
            ("delta", None, "good"),
        ],
        [("message", "user", "oops"), ("delete", None, None), ("delta", None, "late")],
        [("message", "user", "x"), ("delete", None, None), ("edit", "system", "back")],
        [("delta", None, "orphan"), ("typing", "user", "…"), (None, "user", "?")],
    ]
    events = [
        (1, turn, 0, seq, *event)
        for turn, history in enumerate(histories)
        for seq, event in enumerate(history)
    ]
    tied_events = [
        (None, None, None, None, "delta", None, "b"),
        (None, None, None, None, "message", "user", "a"),
    ]
    assert collect_sorted(
        _run_final_messages(spark, events * 2 + tied_events).select(
            "turn", "role", "text"
        )
    ) == [
        (None, "user", "ab"),
        (0, "user", "hello"),
        (1, "assistant", "aa"),
        (2, "assistant", "good"),
        (4, "system", "back"),
        (5, "", "orphan"),
    ]


def test_renders_chat_template_and_loss_mask(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "𝔸<|im_end|>"),
        (1, 1, 0, 0, "message", "assistant", "ok"),
    ]
    formatted = "<|im_start|>user\n𝔸<\\|im_end|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    mask = [{"start": formatted.index("ok"), "end": formatted.index("ok") + 2}]
    assert collect_sorted(
        chat.render_conversations(_run_final_messages(spark, events))
    ) == [(1, 0, formatted, mask)]
    assert chat.compute_conversation_digests(
        chat.render_conversations(_run_final_messages(spark, []))
    ).isEmpty()


def test_text_and_role_cannot_inject_turns(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        ">",
        "$1",
        "%",
        "+",
        " é",
        chat.TURN_START,
        chat.TURN_END,
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
        for _ in range(1000)
    ]
    turns += [
        ("assistant", random_text(1, 100_000)),
        ("assistant", "<\\"),
        ("assistant", "|"),
    ]
    events = [(7, n // 2, n, 0, "message", *turn) for n, turn in enumerate(turns)]
    parts = chat.render_conversations(
        _run_final_messages(spark, events, turns_per_part=16)
    )
    parsed = parts.orderBy("part").select(chat.parse_turns(col("formatted"))).collect()
    assert (
        len(parsed) == 32
        and [tuple(turn) for (part,) in parsed for turn in part] == turns
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    actual = collect_sorted(
        chat.compute_conversation_digests(parts).drop("formatted_chars")
    )
    assert actual == [
        (7, len(turns), transcript_digest, len(assistant_text), assistant_digest)
    ]
