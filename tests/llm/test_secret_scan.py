"""Test secret scanning against a regex reference. All credentials are fake test data."""

import hashlib
import re

import pytest

from reelpulse.llm import jobs, secret_scan
from reelpulse.llm.documents import SCHEMAS
from tests.llm.samples import random_text, read_corpus_texts, with_conflicting_columns
from tests.support import make_df, collect_sorted

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
HEX = "9f3b07c2d41e86a5"
OWN = "madeUp7Qz41LmXw92RtB"
COPIED = "fromAManual83KdP05vYq"
EDGE_CASE_TEXTS = [
    *(None, "", HEX[1:], f"𝔸é{HEX}G{HEX}0", "AKIA" + "Q" * 13, "AKIAKIA" + "Q" * 11),
    *(
        f"token=secret: {OWN}",
        f'API_KEY\'  = "{HEX}" pAssWd:{OWN[:11]} apikey={OWN[:12]}',
    ),
    *(f"toKen={OWN}", f"{random_text(1, 100_000)} {HEX}", f"{HEX} " * 5000),
]


def _reference_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    ]
    formatted_spans = [span[2] for span in spans]
    return (
        *counts,
        hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        formatted_spans,
    )


@pytest.mark.parametrize("corpus", ["odd", "sample"])
def test_reports_all_base_pattern_spans(spark, tmp_path, sample_dir, corpus):
    data_dir = sample_dir if corpus == "sample" else str(tmp_path)
    rows = [
        (n, text, None, None, None)
        for n, text in [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3])]
    ]
    make_df(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted(jobs.document_secrets(spark, data_dir))
    for row, (doc_id, text) in zip(actual, read_corpus_texts(data_dir), strict=True):
        base_spans = [
            span for span in row[5].split(",") if span.split(":")[0] in PATTERNS
        ]
        assert (*row[:5], base_spans) == (doc_id, *_reference_scan(text))
    assert any("live:" in row[5] for row in actual)


def test_owner_count_distinguishes_examples_from_live_secrets(spark, either_join):
    rows = [
        *(
            (n, f"Bearer {COPIED} token={COPIED}", f"repo {n}", f"owner {n % 3}")
            for n in range(10)
        ),
        *((n, f"Bearer {OWN}", f"repo {n}", "one owner") for n in range(10, 30)),
        *[(30, "password: your_password_here", None, None)] * 2,
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, repo string, account string", rows
    )
    findings_df = secret_scan.find_secrets(
        with_conflicting_columns(docs_df), repository="repo", owner="account"
    )
    counts_df = findings_df.groupBy(
        "kind", "verdict", "n_repositories", "n_owners", "reported"
    ).count()
    assert collect_sorted(counts_df) == [
        ("assign", "example", 10, 3, True, 10),
        ("assign", "weak", 1, 1, True, 1),
        ("bearer", "example", 10, 3, False, 10),
        ("bearer", "live", 20, 1, True, 20),
    ]


def test_redaction_replaces_only_secret_values(spark, either_join):
    cases = {
        1: ('é𝔸 token = "{}" é', HEX + "Z"),
        2: ("https://user:{}@host.invalid/", OWN),
        3: ("{} and more", "ghp" + "_" + OWN),
        4: ("({})", f"eyJ{OWN}.eyJ{OWN}.{OWN}"),
        5: ("BEGIN PRIVATE KEY-----\n{}\n-----END", "\n".join([OWN] * 4)),
        6: ("nothing here", ""),
    }
    rows = [
        (doc_id, template.format(secret))
        for doc_id, (template, secret) in cases.items()
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", [*rows, (1, "other"), (7, None)])
    )
    redacted_df = secret_scan.redacted(
        docs_df, secret_scan.find_secrets(docs_df, "doc_id", "owner").filter("reported")
    )
    assert redacted_df.columns == docs_df.columns
    expected = [
        (doc_id, template.format("[SECRET]")) for doc_id, (template, _) in cases.items()
    ]
    assert collect_sorted(redacted_df.select("doc_id", "text")) == [
        (1, "other"),
        *expected,
        (7, None),
    ]


def test_redacts_url_credentials_of_any_length(spark):
    # The usernames and passwords are fake test data.
    credentials = [("user", OWN * 10), ("u" * 65, OWN), ("u" * 5000, OWN * 5000)]
    format_url = "https://{}:{}@host.invalid/".format
    row_without_credentials = (3, "https://host.invalid:" + f"{OWN}:" * 5000)
    rows = [
        (doc_id, format_url(user, password))
        for doc_id, (user, password) in enumerate(credentials)
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string", [*rows, row_without_credentials]
    )
    findings_df = secret_scan.find_secrets(docs_df, "doc_id", "doc_id").filter(
        "reported"
    )
    expected = [
        (doc_id, format_url(user, "[SECRET]"))
        for doc_id, (user, _) in enumerate(credentials)
    ]
    assert collect_sorted(secret_scan.redacted(docs_df, findings_df)) == [
        *expected,
        row_without_credentials,
    ]
