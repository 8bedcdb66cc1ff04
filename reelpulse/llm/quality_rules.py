"""Quality rules as a ledger of bits, in built-in functions only.

The texts are read once, for their measurements and one failure bit per rule. Which rules count is
a policy, a mask over those bits. A new policy, or the question of what one rule costs, is therefore
answered from the small ledger and never from the texts.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    bit_and,
    bit_or,
    btrim,
    coalesce,
    col,
    concat_ws,
    create_map,
    expr,
    get,
    inline,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from reelpulse.functions.columns import prevent_inlining, let
from reelpulse.llm.documents import split_on_whitespace, sanitize_text

WINDOW_WORDS = 5
# Common English insults, as the default for the words that a corpus should not be full of.
BLOCKED_WORDS = (
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "worthless",
)

# When a document fails each rule. A rule's bit is its place here, so new ones go at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols > 2 AND 10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "bullet_lines": "n_bullet_lines > 2 AND 10 * n_bullet_lines > 9 * n_lines",
    "cut_off_lines": "n_ellipsis_lines > 2 AND 10 * n_ellipsis_lines > 3 * n_lines",
    "broken_encoding": "100 * n_replacements > word_chars",
    "unfinished_lines": "10 * n_finished_lines < n_lines",
    "blocked_words": "n_blocked > 0",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {rule: 1 << place for place, rule in enumerate(RULES)}

_BASE_RULES = ("too_few_words", "repeated_words")
_JUNK_RULES = (
    "symbols",
    "duplicate_lines",
    "odd_word_length",
    "few_letters",
    "shouting",
    "bullet_lines",
    "cut_off_lines",
    "broken_encoding",
)
# The rules that each version enforces. A version is never changed once it has been used.
POLICIES = {
    1: _BASE_RULES,
    2: (*_BASE_RULES, *_JUNK_RULES),
    3: (
        *_BASE_RULES,
        *_JUNK_RULES,
        "unfinished_lines",
        "blocked_words",
        "too_many_words",
    ),
}
BASE_POLICY, DEFAULT_POLICY, STRICT_POLICY = POLICIES


def evaluate_quality_rules(
    docs: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """For every row, repeated or without an id: ``doc_id``, the measurements and ``failed_bits``.

    Words lie between ASCII white space, and only lines with a word count. A null or empty text
    measures zero throughout, and so has too few words.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")

    def characters(character_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"[{character_class}]+", ""))

    def lines_where(condition) -> Column:
        return size(F.filter(lines, lambda line: condition(btrim(line, lit(" \t\r")))))

    blocked = "|".join(map(re.escape, blocked_words)) or "(?!)"
    measurements = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": characters("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_letters": characters(r"\p{L}\p{M}"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_replacements": characters(r"\uFFFD"),
        "n_bullet_lines": lines_where(lambda line: left(line, lit(1)).isin(*"-*•‣◦")),
        "n_ellipsis_lines": lines_where(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
        "n_finished_lines": lines_where(
            lambda line: right(line, lit(1)).isin(*'.!?"”。！？')
        ),
        "n_blocked": regexp_count(
            text, lit(rf"(?iu)(?<!\p{{L}})(?:{blocked})(?!\p{{L}})")
        ),
    }
    measured = struct(
        *(value.cast("bigint").alias(name) for name, value in measurements.items())
    )
    failed_bits = " | ".join(
        f"IF({RULES[rule]}, {bit}L, 0L)" for rule, bit in RULE_BITS.items()
    )
    with_a_word = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return (
        docs.select("doc_id", sanitize_text())
        .withColumn("words", prevent_inlining(split_on_whitespace(text)))
        .withColumn("lines", prevent_inlining(with_a_word))
        .select("doc_id", inline(array(measured)))
        .withColumn("failed_bits", expr(failed_bits))
    )


def enforced_bits(policy: int) -> Column:
    """A ledger's bits for the failed rules that a version of the policy enforces."""
    return col("failed_bits").bitwiseAND(
        sum(RULE_BITS[rule] for rule in POLICIES[policy])
    )


def apply_policy(entries: DataFrame, policy: int = DEFAULT_POLICY) -> DataFrame:
    """A ledger with ``policy``, ``kept`` and, if just one rule rejects a row, ``sole_reason``."""
    reasons = create_map(
        *(lit(part) for rule in RULES for part in (RULE_BITS[rule], rule))
    )
    return entries.withColumns(
        {
            "policy": lit(policy),
            "kept": enforced_bits(policy) == 0,
            "sole_reason": try_element_at(
                reasons.cast("map<bigint, string>"), enforced_bits(policy)
            ),
        }
    )


def compute_rule_ablation(
    entries: DataFrame, policy: int = DEFAULT_POLICY
) -> DataFrame:
    """What each ``rule`` of a policy does to a ledger.

    ``n_failed`` documents fail it. Without it ``n_regained`` documents with ``words_regained``
    words would be kept. ``ever_with`` and ``always_with`` have the bits of the rules that some and
    that all of its failures fail too. Rules that nothing fails are left out.
    """
    patterns = entries.groupBy(enforced_bits(policy).alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(rule).alias("rule"), lit(RULE_BITS[rule]).alias("bit"))
        for rule in RULES
    ]
    others = col("bits").bitwiseXOR(col("bit"))
    return (
        patterns.select("*", inline(array(*rules)))
        .filter("bits & bit != 0")
        .groupBy("rule")
        .agg(
            F.sum("documents").alias("n_failed"),
            F.sum(when(others == 0, col("documents")).otherwise(0)).alias("n_regained"),
            F.sum(when(others == 0, col("words")).otherwise(0)).alias("words_regained"),
            bit_or(others).alias("ever_with"),
            bit_and(others).alias("always_with"),
        )
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Hashes find the windows that may occur twice, and their words then decide."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def window_hashes(hashes: Column) -> Column:
        return transform(
            starts, lambda at: xxhash64(*(hashes[at + n] for n in range(WINDOW_WORDS)))
        )

    def confirmed(suspects: Column) -> Column:
        windows = transform(
            suspects, lambda at: concat_ws(" ", F.slice(words, at + 1, WINDOW_WORDS))
        )
        return sort_array(_values_with_duplicate_keys(windows, suspects))

    def covered(repeats: Column) -> Column:
        new_words = transform(
            repeats, lambda at, n: least(at - get(repeats, n - 1), lit(WINDOW_WORDS))
        )
        return aggregate(new_words, lit(0), lambda total, more: total + more)

    def count(hashes: Column) -> Column:
        repeats = let(_values_with_duplicate_keys(hashes, starts), confirmed)
        return when(size(array_distinct(hashes)) < size(hashes), let(repeats, covered))

    hashes = let(transform(words, lambda word: xxhash64(word)), window_hashes)
    return coalesce(when(size(words) > WINDOW_WORDS, let(hashes, count)), lit(0))


def _values_with_duplicate_keys(keys: Column, values: Column) -> Column:
    """The values whose key occurs more than once."""

    def beside_its_twin(pairs: Column) -> Column:
        return F.filter(
            pairs,
            lambda pair, n: (pair.key == get(pairs, n - 1).key)
            | (pair.key == get(pairs, n + 1).key),
        )

    pairs = arrays_zip(keys.alias("key"), values.alias("value"))
    return let(sort_array(pairs), beside_its_twin).getField("value")
