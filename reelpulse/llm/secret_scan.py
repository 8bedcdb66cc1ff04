"""Finding credentials, and telling an owner's own from widely copied examples.

Patterns find candidates, which leave the scan only as hashes. Each hash is then counted over the
whole corpus by distinct repositories and owners: what many unrelated owners have is an example from
some manual, while a random-looking value with few owners is probably live. Only built-in functions
are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    count,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from reelpulse.functions.columns import ColumnOrName, to_column, let
from reelpulse.llm.documents import drop_null_doc_ids, sanitize_text
from reelpulse.llm.spans import join_spans, replace_spans
from reelpulse.operators.skew import broadcast_or_salted_join
from reelpulse.session import stored

LIVE, EXAMPLE, WEAK = "live", "example", "weak"


@dataclass(frozen=True)
class Detector:
    """A pattern whose ``group`` ends the match and is the value, if that is long enough."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# The matches of these are reported whoever else has them.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
# Published formats of tokens and keys, whose matches are reported only if they seem live.
EXTRA_DETECTORS = (
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[\w-]{20,}",
    ),
    Detector("web_token", r"eyJ(?<![\w-]...)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", r"Bearer ([\w.~+/=-]{20,})", group=1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{8,}+)(?=@)", group=1),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{63,}[A-Za-z0-9+/=])",
        group=1,
    ),
)
BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|123456|abcdef"
)
_MIN_DISTINCT_CHARS = 8


def find_secrets(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    example_repositories: int = 10,
    example_owners: int = 3,
) -> DataFrame:
    """One row per match, leftmost and without overlap for each ``kind``.

    ``start`` and ``end`` place the match in code points from zero, and ``value_start_byte`` and
    ``value_end_byte`` its value; ends are left out. ``value_sha256`` is in ``n_repositories`` of
    ``n_owners``. With enough of both, the ``verdict`` is ``example``. Otherwise it is ``live`` if
    the value looks random, and else ``weak``. Base kinds and live values are ``reported``.

    Unknown owners count as one owner, and an owner's unknown repositories as one. Repeated rows
    count once, and rows without an id are left out.
    """
    found = stored(
        _find_candidates(docs, to_column(repository), to_column(owner)),
        "secret-candidates",
    )
    ownership = stored(
        found.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners")),
        "secret-ownership",
    )
    copied = (col("n_repositories") >= example_repositories) & (
        col("n_owners") >= example_owners
    )
    verdict = when(copied, EXAMPLE).when(col("looks_live"), LIVE).otherwise(WEAK)
    return (
        broadcast_or_salted_join(found, ownership, "value_sha256", lit(128))
        .withColumn("verdict", verdict)
        .withColumn("reported", col("kind").isin(BASE_KINDS) | (col("verdict") == LIVE))
        .drop("looks_live")
    )


def redacted(docs: DataFrame, found: DataFrame, filler: str = "[SECRET]") -> DataFrame:
    """The documents with ``filler`` for the value of each of the findings.

    All other columns, and texts without findings, stay as they are. Rows without an id are left
    out, as they have not been scanned.
    """
    values = found.selectExpr(
        "doc_id", "version", "value_start_byte AS start", "value_end_byte AS end"
    )
    joined, spans = join_spans(docs, values)
    cleaned = replace_spans(sanitize_text(), spans, filler).cast("string")
    text = when(size(spans) > 0, cleaned).otherwise(col("text"))
    return joined.withColumn("text", text).drop(joined.columns[-1])


def _find_candidates(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Matches carry their distance from the one before, and a running sum makes that a position."""
    origin = ["doc_id", "version", "repository", "owner"]
    matches = concat(*map(_extract_matches, BASE_DETECTORS + EXTRA_DETECTORS))
    so_far = Window.partitionBy(*origin, "kind").orderBy("number")
    return (
        drop_null_doc_ids(docs)
        .select(
            "doc_id",
            F.hash(sanitize_text()).alias("version"),
            repository.alias("repository"),
            owner.alias("owner"),
            sanitize_text(),
        )
        .select(*origin, inline(matches))
        .repartition("doc_id", "version")
        .distinct()
        .withColumn("end", F.sum("chars_on").over(so_far))
        .withColumn("value_end_byte", F.sum("bytes_on").over(so_far))
        .filter("long_enough")
        .selectExpr(
            *origin,
            "kind",
            "end - chars AS start",
            "end",
            "value_end_byte - value_bytes AS value_start_byte",
            "value_end_byte",
            "value_sha256",
            "looks_live",
        )
    )


def _extract_matches(detector: Detector) -> Column:
    text = col("text")
    pattern = lit(detector.pattern)

    def describe(hit: Column, number: Column) -> Column:
        return struct(
            lit(detector.kind).alias("kind"),
            number.alias("number"),
            (length(hit.gap) + length(hit.whole)).alias("chars_on"),
            (octet_length(hit.gap) + octet_length(hit.whole)).alias("bytes_on"),
            length(hit.whole).alias("chars"),
            octet_length(hit.value).alias("value_bytes"),
            (length(hit.value) >= detector.min_length).alias("long_enough"),
            unhex(sha2(hit.value, 256)).alias("value_sha256"),
            _is_likely_secret(hit.value).alias("looks_live"),
        )

    def with_gaps(whole: Column) -> Column:
        hits = arrays_zip(
            whole.alias("whole"),
            regexp_extract_all(text, pattern, detector.group).alias("value"),
            F.slice(split(text, pattern), 1, size(whole)).alias("gap"),
        )
        return when(size(whole) > 0, transform(hits, describe)).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), with_gaps)


def _is_likely_secret(value: Column) -> Column:
    """Whether a value has many different characters, of two classes, and no placeholder's words."""
    classes = sum(
        value.rlike(members).cast("int") for members in ("[a-z]", "[A-Z]", "[0-9]")
    )
    varied = size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS
    return (
        varied
        & ((classes >= 2) | value.startswith("AKIA"))
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )
