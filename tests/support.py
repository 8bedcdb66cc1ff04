"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelpulse.sources.tables import SCHEMAS
from reelpulse.statements import build_statement

START = datetime(2025, 4, 12, 19, 0, tzinfo=UTC)


def at(minutes: float = 0, seconds: float = 0, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def rating(city="Aldmoor", **overrides) -> str:
    """Build a JSON rating message from valid defaults and optional field overrides."""
    defaults = {
        "movieId": "7",
        "rating": "4.0",
        "datetime": "2025-04-12 19:00:00",
        "longitude": 1.5,
        "latitude": 1.5,
    }
    return json.dumps(defaults | {"city": city} | overrides)


def count(city, minute: float, rating_count) -> str:
    """Build a JSON count message for the window starting ``minute`` minutes after ``START``."""
    start, end = (f"{at(minute + offset):%Y-%m-%dT%H:%M:%S}.000Z" for offset in (0, 1))
    fields = dict(
        window_start=start, window_end=end, city=city, ratings_per_minute=rating_count
    )
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Return a closed rectangular ring with the given bounds."""
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings) -> str:
    """Serialize rings as a GeoJSON Polygon."""
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons) -> str:
    """Serialize polygons as a GeoJSON MultiPolygon."""
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples. Parsing the DDL schema requires an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples; ``schema`` is a DDL string or a source table name."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def add_rows(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows), table_dir / f"_{file_name}"
    )
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps in UTC."""
    table = _as_arrow(result)
    columns = [
        [_to_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return sort_rows(zip(*columns, strict=True))


def count_shuffled_rows(df: DataFrame) -> float:
    """Run a query and sum its shuffle row counts, each accurate to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return pa.table(connection.sql(sql))


def run_statement(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return query(data_dir, build_statement(name))


@cache
def known_ratings(data_dir: str) -> list[dict]:
    """Return the deduplicated archived ratings that have an ingest timestamp and a known city."""
    return [
        row | {"ingest_ts": _to_utc(row["ingest_ts"])}
        for row in run_statement(data_dir, "archived_ratings").to_pylist()
        if row["ingest_ts"] and row["city"] not in (None, "Unknown")
    ]


def has_movie(row: dict) -> bool:
    """Return whether a rating's ``movie_id`` is a non-empty string of ASCII digits."""
    return (
        bool(row["movie_id"])
        and row["movie_id"].isascii()
        and row["movie_id"].isdigit()
    )


def assert_results_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, comparing floats to nine significant digits."""
    actual = _as_arrow(actual)
    assert actual.column_names == expected.column_names
    actual_rows = collect_sorted(actual)
    expected_rows = collect_sorted(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _to_utc(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
