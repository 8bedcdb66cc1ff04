"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses data if the job fails mid-write, and appending duplicates any
batch replayed after a restart. Each write therefore goes to a new folder and is committed by a
small version file, written last, that lists the folders making up the table.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelpulse.sources.batches import Batch, write_noop
from reelpulse.sources.storage import Folder

Combine = Callable[[DataFrame], DataFrame]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# When a partition exceeds this many folders, its newest and smallest are compacted into one.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    # Data folders by partition value. An unpartitioned table uses the single key "".
    folders: dict[str, list[str]] = field(default_factory=dict)
    # The last micro-batch ID committed by each streaming query.
    batches: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        return (
            batch is not None and self.batches.get(batch.query_id, -1) >= batch.number
        )


class VersionedTable:
    """A single-writer table, optionally partitioned by a date or integer column.

    Micro-batch writes are idempotent: replaying a committed batch leaves the table unchanged.
    Upserts require a ``combine`` function that merges rows into one per key and gives the same
    result however the writes are grouped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        combine: Combine | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._combine = combine
        self._written_here: dict[str, str] = {}

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        return self._folder.last_number(_version_file)

    def partitions(self) -> list[str]:
        """List the current partition values as strings, without scanning any data."""
        return sorted(self._load().folders)

    def holds(self, batch: Batch) -> bool:
        """Return whether a micro-batch has already been committed."""
        return self._load().includes(batch)

    def read(
        self, version: int | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the current or an earlier version, optionally pruned to the given partitions."""
        snapshot = self._load(version)
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        selected = (
            snapshot.folders
            if partitions is None
            else map(_format_partition_value, partitions)
        )
        path_groups = [snapshot.folders.get(value, []) for value in selected]
        paths = [
            path
            for group in path_groups
            for path in group
            if not version or self._folder.has(path)
        ]
        return self._scan(
            snapshot, paths, combined=any(len(group) > 1 for group in path_groups)
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows without a shuffle. Best for input roughly ordered by partition."""
        self._write(df, batch, keep=lambda value, path, has_new_data: True)
        self._tidy()

    def upsert(self, changes_df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert by writing only the changes (one row per key), which are merged on read."""
        self.append(self._gathered(changes_df), batch)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Replace all rows."""
        self._write(
            self._gathered(df), batch, keep=lambda value, path, has_new_data: False
        )

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable = (), batch: Batch | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` or listed in ``emptied``."""
        df = self._gathered(df)
        dropped = set(map(_format_partition_value, emptied))
        self._write(
            df,
            batch,
            keep=lambda value, path, has_new_data: not has_new_data
            and value not in dropped,
        )

    def drop_partitions(self, values: Iterable) -> None:
        """Commit a version without the given partitions. This is a metadata-only operation."""
        snapshot = self._load()
        dropped = set(map(_format_partition_value, values))
        retained = {
            value: paths
            for value, paths in snapshot.folders.items()
            if value not in dropped
        }
        if retained != snapshot.folders:
            self._save(replace(snapshot, number=snapshot.number + 1, folders=retained))

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for manual cleanup."""
        return [
            self._folder / path
            for path in sorted(self._on_storage().keys() - self._in_use())
        ]

    def partitions_on_storage(self) -> list[str]:
        """List the partition values that still have files in storage, across all versions."""
        return sorted(set(self._on_storage().values()))

    def purge(self, should_purge: Callable[[str], bool] = lambda value: True) -> None:
        """Delete unreferenced folders in the partitions matching ``should_purge``.

        Earlier versions lose the deleted data. Only folders written by this instance are deleted.
        Folders from previous runs are never touched, regardless of the version files, and remain
        in ``unused_folders``.
        """
        for path in self._written_here.keys() - self._in_use():
            if should_purge(self._written_here[path]):
                self._folder.remove(path)
                del self._written_here[path]

    def _in_use(self) -> set[str]:
        return {path for paths in self._load().folders.values() for path in paths}

    def _on_storage(self) -> dict[str, str]:
        write_dirs = [f"data/{name}" for name in self._folder.names("data")]
        return {
            path: value
            for write_dir in write_dirs
            for value, path in self._folders_of(write_dir).items()
        }

    def _scan(
        self, snapshot: _Version, paths: Iterable[str], combined: bool
    ) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", self._folder / "data"
        )
        df = reader.parquet(*(self._folder / path for path in paths)).select(
            *schema.names
        )
        return (
            self._combine(df).select(*schema.names)
            if combined and self._combine
            else df
        )

    def _tidy(self) -> None:
        """Compact partitions that have more than ``MAX_FOLDERS`` folders.

        Compaction starts at the oldest folder that is no larger than all newer ones combined,
        falling back to the two newest folders.
        """
        snapshot, paths_to_compact = self._load(), set()
        for paths in snapshot.folders.values():
            if len(paths) > MAX_FOLDERS:
                sizes = [self._folder.size(path) for path in paths]
                start_indices = (
                    i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
                )
                paths_to_compact.update(paths[next(start_indices, -2) :])
        if paths_to_compact:
            df = self._gathered(self._scan(snapshot, paths_to_compact, combined=True))
            self._write(
                df,
                None,
                keep=lambda value, path, has_new_data: path not in paths_to_compact,
            )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to limit small files while splitting large partitions across tasks."""
        return df.hint("rebalance", self._partition_by) if self._partition_by else df

    def _write(
        self, df: DataFrame, batch: Batch | None, keep: Callable[[str, str, bool], bool]
    ) -> None:
        snapshot = self._load()
        if snapshot.includes(batch):
            write_noop(df)
            return
        write_dir = f"data/write=w{uuid.uuid4().hex}"
        df.write.parquet(self._folder / write_dir, partitionBy=self._partition_by)
        new_folders = self._folders_of(write_dir)
        self._written_here |= {path: value for value, path in new_folders.items()}
        folders = {
            value: retained
            for value, paths in snapshot.folders.items()
            if (
                retained := [
                    path for path in paths if keep(value, path, value in new_folders)
                ]
            )
        }
        folders |= {
            value: [*folders.get(value, []), path]
            for value, path in new_folders.items()
        }
        batches = snapshot.batches | ({batch.query_id: batch.number} if batch else {})
        self._save(
            _Version(snapshot.number + 1, df.schema.jsonValue(), folders, batches)
        )

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        if not self._partition_by:
            return {"": write_dir}
        prefix = f"{self._partition_by}="
        names = [
            name for name in self._folder.names(write_dir) if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{write_dir}/{name}" for name in names}

    def _load(self, version: int | None = None) -> _Version:
        number = self.version() if version is None else version
        if number == 0:
            return _Version()
        return _Version(**json.loads(self._folder.read_text(_version_file(number))))

    def _save(self, snapshot: _Version) -> None:
        staging_name = self._folder.draft_name()
        self._folder.write_text(staging_name, json.dumps(asdict(snapshot)))
        self._folder.release(staging_name, _version_file(snapshot.number))


def _version_file(number: int) -> str:
    return f"version-{number:09d}.json"


def _format_partition_value(value: object) -> str:
    """Format a partition value as Spark writes it in a folder name."""
    return _NULL_PARTITION_VALUE if value is None else str(value)
