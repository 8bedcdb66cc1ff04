"""Helpers for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "version",
        "words",
        "lines",
        "spans",
        "start",
        "end",
        "key",
        "score",
        "ids",
        "rank",
    ),
    *(
        "fingerprint",
        "owner",
        "kind",
        "label",
        "part",
        "count",
        "hash",
        "word",
        "codes",
        "kept",
    ),
)


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghé") -> str:
    """Generate random words deterministically from ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns to test for name collisions with an operator's internal columns."""
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def table(data_dir: str, name: str = "documents") -> list[dict]:
    """Read a corpus table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_corpus_texts(data_dir: str) -> list[tuple[int, str]]:
    """Return the sorted ``(doc_id, text)`` pairs of a corpus."""
    return sorted((row["doc_id"], row["text"]) for row in table(data_dir))
