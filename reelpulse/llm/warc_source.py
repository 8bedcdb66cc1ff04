"""The ``warc`` data source, which reads and writes directories of web archives.

Each column maps to the WARC header of the same name, with underscores in place of hyphens, and is
a string or a bigint. The exceptions are ``file``, ``offset``, ``headers``, ``http_status`` and
``payload``. Header filters are pushed down to the scan, which reads a record's content block only
if the record passes the filters and the schema includes the payload or the status.

Small files are packed into shared partitions. Large files are split at the record offsets in the
sidecar index created by the writer. Without an index, a file is unsplittable, like a gzip file.
"""

import io
import json
import operator
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import isnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelpulse.llm.warc_records import (
    Headers,
    build_gzip_member,
    parse_http_payload,
    serialize_record,
    scan_records,
)
from reelpulse.session import set_defaults

HEADER_COLUMNS = (
    "file string, offset bigint, warc_type string, warc_record_id string, warc_date string,"
    " warc_target_uri string, warc_payload_digest string, warc_refers_to string,"
    " content_type string, content_length bigint, headers map<string, string>"
)
ALL_COLUMNS = f"{HEADER_COLUMNS}, http_status int, payload binary"

_BLOCK_COLUMNS = ("http_status", "payload")
_NON_HEADER_COLUMNS = ("file", "offset", "headers", *_BLOCK_COLUMNS)
_NO_HEADER = "__no_header"
_INDEX_SUFFIX, _INDEX_STEP = ".offsets", 2**20
_BATCH_BYTES, _OPEN_COST = 2**22, 2**18
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession, path: str, schema: str = ALL_COLUMNS, **options
) -> DataFrame:
    """Read records from one archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Missing headers and non-numeric values in bigint columns are null. The payload is the body for
    HTTP records and the content block for all others. Corrupt data fails the job unless
    ``ignoreCorruptFiles`` is set, which skips the rest of the split. ``maxPartitionBytes`` defaults
    to 128 MiB.

    Spark 4.1 keeps one set of pushed filters per loaded Python source, so call this separately for
    each side of a join or union that has its own filters.
    """
    _register_data_source(spark)
    options = {"minPartitions": spark.sparkContext.defaultParallelism} | options
    reader = spark.read.format("warc").schema(f"{schema}, {_NO_HEADER} string")
    # Push an always-true filter so that a query never inherits the previous query's filters.
    return reader.load(path, **options).where(isnull(_NO_HEADER)).drop(_NO_HEADER)


def write_warc(records_df: DataFrame, path: str, **options) -> None:
    """Append archives to a directory, writing one record per row.

    ``block`` holds the record content, and all other columns become headers. Files are committed
    only after the whole job succeeds, so task retries do not duplicate records. The options are
    ``maxFileBytes`` (default 1 GB) and ``compressionLevel`` (default 4; 0 disables compression).
    """
    _register_data_source(records_df.sparkSession)
    records_df.write.format("warc").options(**options).mode("append").save(path)


def _register_data_source(spark: SparkSession) -> None:
    set_defaults(spark, {"spark.sql.python.filterPushdown.enabled": "true"})
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    """Data source for web archives on any file system supported by pyarrow."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ALL_COLUMNS

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(to_arrow_schema(schema), self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives can only be added to a folder")
        return WarcWriter(self.options)


@dataclass
class FileRanges(ds.InputPartition):
    """An input partition of ``(file, start, end)`` byte ranges, each starting at a record."""

    ranges: list[tuple[str, int, int]]


class WarcReader(ds.DataSourceReader):
    """Plans and reads input partitions, filtering on headers before reading record content."""

    def __init__(self, schema: pa.Schema, options):
        self.schema = schema
        self.options = options
        self.filters = []
        self.header_types = {
            field.name: field.type
            for field in schema
            if field.name not in _NON_HEADER_COLUMNS
        }
        if not set(self.header_types.values()) <= {pa.string(), pa.int64()}:
            raise ValueError("a header's column must be a string or a bigint")

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [
            predicate for predicate in filters if self._on_a_header(predicate)
        ]
        return [predicate for predicate in filters if not self._on_a_header(predicate)]

    def partitions(self) -> list[FileRanges]:
        filesystem, path = _resolve_filesystem(self.options["path"])
        sizes = _list_file_sizes(filesystem, path)
        archives = sorted(name for name in sizes if name == path or _is_archive(name))
        bytes_per_partition = sum(sizes[name] for name in archives) // int(
            self.options.get("minPartitions", 1)
        )
        target_bytes = min(
            int(self.options.get("maxPartitionBytes", 2**27)),
            max(bytes_per_partition, _INDEX_STEP),
        )
        partitions = [FileRanges([])]
        remaining_bytes = target_bytes
        for name in archives:
            split_offsets = [0]
            if sizes[name] > target_bytes and name + _INDEX_SUFFIX in sizes:
                with filesystem.open_input_stream(name + _INDEX_SUFFIX) as index:
                    for offset in json.load(index):
                        split_offsets += [offset] * (
                            offset - split_offsets[-1] >= target_bytes
                        )
            for start, end in pairwise([*split_offsets, sizes[name]]):
                if partitions[-1].ranges and end - start > remaining_bytes:
                    partitions.append(FileRanges([]))
                    remaining_bytes = target_bytes
                partitions[-1].ranges.append((name, start, end))
                remaining_bytes -= end - start + _OPEN_COST
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self.options["path"])
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, *split) for split in partition.ranges
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 2**10
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict]:
        needs_block = any(column in self.schema.names for column in _BLOCK_COLUMNS)
        with io.BufferedReader(filesystem.open_input_file(path), 2**18) as file:
            try:
                for offset, headers, read_block in scan_records(file, start, end):
                    row = self._header_values(headers)
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        row |= {"file": path, "offset": offset, "headers": headers}
                        yield (
                            row | _read_block_columns(headers, read_block)
                            if needs_block
                            else row
                        )
            except ValueError as error:
                if self.options.get("ignoreCorruptFiles", "false").lower() != "true":
                    raise ValueError(
                        f"{path} is not a readable archive: {error}"
                    ) from error

    def _header_values(self, headers: Headers) -> dict:
        row = {}
        for column, dtype in self.header_types.items():
            value = headers.get(column.lower().replace("_", "-"))
            row[column] = (
                _parse_bigint(value)
                if value is not None and dtype == pa.int64()
                else value
            )
        return row

    def _on_a_header(self, predicate: ds.Filter) -> bool:
        if isinstance(predicate, ds.Not):
            return self._on_a_header(predicate.child)
        is_supported = isinstance(
            predicate, (*_COMPARISONS, ds.In, ds.EqualNullSafe, ds.IsNull, ds.IsNotNull)
        )
        return is_supported and predicate.attribute[0] in self.header_types


@dataclass
class StagedFiles(ds.WriterCommitMessage):
    """Commit message with the final names of the files staged by a task."""

    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files and renames them on commit. Never deletes files."""

    def __init__(self, options):
        self.path = options["path"]
        self.file_bytes = int(options.get("maxFileBytes", 10**9))
        self.level = int(options.get("compressionLevel", 4))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        filesystem, output_dir = _resolve_filesystem(self.path)
        records = (record for batch in iterator for record in self._records(batch))
        names = []
        for first_record in records:
            filesystem.create_dir(output_dir)
            name = f"{uuid.uuid4().hex}.warc" + ".gz" * bool(self.level)
            offsets, bytes_written = [0], 0
            with filesystem.open_output_stream(
                f"{output_dir}/_{name}", None, 2**20
            ) as archive:
                for record in chain([first_record], records):
                    offsets += [bytes_written] * (
                        bytes_written - offsets[-1] >= _INDEX_STEP
                    )
                    bytes_written += archive.write(record)
                    if bytes_written >= self.file_bytes:
                        break
            with filesystem.open_output_stream(
                f"{output_dir}/_{name}{_INDEX_SUFFIX}"
            ) as index:
                index.write(json.dumps(offsets).encode())
            names += [name + _INDEX_SUFFIX, name]
        return StagedFiles(names)

    def commit(self, messages: list[StagedFiles]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def _records(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        headers = batch.drop_columns("block")
        headers = headers.rename_columns(
            [_to_header_name(name) for name in headers.column_names]
        )
        for header_values, block in zip(
            headers.to_pylist(), batch["block"], strict=True
        ):
            record = serialize_record(header_values, block.as_py() or b"")
            yield build_gzip_member(record, self.level) if self.level else record


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    filesystem, fs_path = fs.FileSystem.from_uri(
        path if ":/" in path else os.path.abspath(path)
    )
    return filesystem, fs_path.rstrip("/")


def _list_file_sizes(filesystem: fs.FileSystem, path: str) -> dict[str, int]:
    entries = [filesystem.get_file_info(path)]
    if not entries[0].is_file:
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return {entry.path: entry.size for entry in entries if entry.is_file}


def _is_archive(path: str) -> bool:
    name = posixpath.basename(path)
    return name.endswith((".warc", ".warc.gz")) and not name.startswith(("_", "."))


def _to_header_name(column: str) -> str:
    parts = column.lower().split("_")
    return "-".join(
        part.upper() if part in ("warc", "id", "ip", "uri") else part.title()
        for part in parts
    )


def _parse_bigint(text: str) -> int | None:
    is_valid = (
        text.removeprefix("-").isdecimal()
        and len(text) <= 20
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None


def _read_block_columns(headers: Headers, read_block: Callable[[], bytes]) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    status, payload = (
        parse_http_payload(read_block()) if is_http else (None, read_block())
    )
    return {"http_status": status, "payload": payload}


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, ds.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
