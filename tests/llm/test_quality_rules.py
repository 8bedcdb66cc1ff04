"""Test quality metrics against a Python reference, and policies and ablations on fixed cases."""

import re
from collections import Counter

from reelpulse.llm import jobs
from reelpulse.llm.quality_rules import (
    RULE_BITS,
    POLICIES,
    compute_rule_ablation,
    apply_policy,
    evaluate_quality_rules,
)
from tests.llm.samples import documents, random_text, table, read_corpus_texts
from tests.support import make_df, sort_rows, collect_sorted

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def _expected_metrics(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_metrics_match_reference_without_udfs_or_shuffles(spark, capsys):
    edge_cases = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a\xa0b 𝔸#",
        "x " * 5,
        "x " * 6,
        "a\n\na\n a\n \n \na\r\na",
    ]
    rows = [
        *enumerate(edge_cases),
        *[(8, "a b c d e\nf a b c d\te")] * 2,
        (None, "<>"),
        (9, random_text(1, 100_000, "ab")),
    ]
    metrics_df = evaluate_quality_rules(documents(spark, rows))
    assert collect_sorted(metrics_df.select("doc_id", *METRIC_COLUMNS)) == sort_rows(
        (doc_id, *_expected_metrics(text)) for doc_id, text in rows
    )
    metrics_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_each_rule_sets_a_distinct_failure_bit(spark):
    words = random_text(1, 40).split()
    lines = [random_text(n, 8) for n in range(5)]
    sentence = " ".join(words) + "."
    failing_texts = {
        "too_few_words": " ".join(words[:9]) + ".",
        "repeated_words": f"{' '.join(words[:5])} {sentence}",
        "symbols": f"{sentence} #a #b #c #d #e.",
        "duplicate_lines": "".join(f"{line}.\nMore.\n" for line in lines),
        "odd_word_length": " ".join(word * 5 for word in words) + ".",
        "few_letters": " ".join(f"{word}123456" for word in words) + ".",
        "shouting": sentence.upper(),
        "bullet_lines": "".join(f" - {line}.\n" for line in lines),
        "cut_off_lines": "".join(f"{line}...\n" for line in lines),
        "broken_encoding": f"��� {sentence}",
        "unfinished_lines": "\n".join(lines),
        "blocked_words": f"Idiot {sentence}",
        "too_many_words": random_text(2, 100_001) + ".",
    }
    rows = [
        (0, sentence),
        *((RULE_BITS[rule], text) for rule, text in failing_texts.items()),
    ]
    actual = collect_sorted(
        evaluate_quality_rules(documents(spark, rows)).select("doc_id", "failed_bits")
    )
    assert actual == [(bits, bits) for bits in (0, *RULE_BITS.values())]


def test_policies_and_ablations_need_only_failure_bits_and_word_counts(spark):
    too_few_bit, shouting_bit, blocked_bit = (
        RULE_BITS[rule] for rule in ("too_few_words", "shouting", "blocked_words")
    )
    rows = [
        (0, 50),
        (blocked_bit, 40),
        (shouting_bit, 30),
        (shouting_bit | blocked_bit, 20),
        (too_few_bit | shouting_bit, 5),
    ]
    metrics_df = make_df(spark, "failed_bits bigint, n_words bigint", rows)
    assert [
        apply_policy(metrics_df, policy).filter("kept").count() for policy in POLICIES
    ] == [4, 2, 1]
    assert (
        collect_sorted(apply_policy(metrics_df).select("sole_reason").dropna())
        == [("shouting",)] * 2
    )
    assert collect_sorted(compute_rule_ablation(metrics_df)) == [
        ("shouting", 3, 2, 50, too_few_bit, 0),
        ("too_few_words", 1, 0, 0, shouting_bit, shouting_bit),
    ]


def test_filters_low_quality_documents_from_sample_corpus(spark, sample_dir):
    actual = collect_sorted(jobs.rule_verdicts(spark, sample_dir))
    assert [row[:6] for row in actual] == [
        (n, *_expected_metrics(text)) for n, text in read_corpus_texts(sample_dir)
    ]
    verdicts = {}
    for doc_id, n_words, *_, n_repeat_words, base_failed, kept in (
        row[:8] for row in actual
    ):
        assert base_failed == (
            n_words < 10 or 100 * n_repeat_words > 20 * n_words
        ) and not (base_failed and kept)
        verdicts[doc_id] = None if base_failed else kept
    evaluated_labels = [
        row
        for row in table(sample_dir, "labels")
        if verdicts[row["doc_id"]] is not None
    ]
    assert sum(
        verdicts[row["doc_id"]] != row["quality"] for row in evaluated_labels
    ) <= 0.01 * len(evaluated_labels)
