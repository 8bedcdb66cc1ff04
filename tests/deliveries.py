"""Test harness for running a streaming job one micro-batch at a time."""

import shutil
from collections.abc import Callable
from datetime import datetime
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.sources.topics import RECORD_SCHEMA, FolderTopic
from reelpulse.streaming.runner import BACKLOG_TRIGGER, start
from tests.support import make_df


class StreamJobHarness:
    """Run ``job`` on a source topic, restarting it from its checkpoint for each delivery."""

    job: Callable[[DataFrame], DataStreamWriter]
    state_rows: int

    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self._topic = FolderTopic(spark, f"{folder}/source")
        self._progress = folder / "progress"
        self._offsets = count()
        self._last_batch = 0

    def deliver(self, *messages: tuple[datetime | None, str | bytes | None]) -> None:
        """Append ``(timestamp, value)`` messages and run the job until it has caught up."""
        values = (
            value.encode() if isinstance(value, str) else value for _, value in messages
        )
        records = [
            (0, next(self._offsets), timestamp, None, value, None)
            for (timestamp, _), value in zip(messages, values, strict=True)
        ]
        if records:
            self._topic.mirror(make_df(self._spark, RECORD_SCHEMA, records).coalesce(2))
            self._last_batch = len(list(self._progress.glob("offsets/[0-9]*")))
        query = start(
            self._spark,
            self.job(self._topic.stream()),
            str(self._progress),
            BACKLOG_TRIGGER,
        )
        query.awaitTermination()
        self.state_rows = sum(
            state.numRowsTotal for state in query.lastProgress.stateOperators
        )

    def redo_last_delivery(self) -> None:
        """Restart as if the job crashed after writing output but before committing the batch."""
        first_excluded_batch = {
            "commits": self._last_batch,
            "offsets": self._last_batch + 1,
        }

        def get_excluded_files(folder: str, names: list[str]) -> list[str]:
            cutoff = first_excluded_batch.get(Path(folder).name)
            if cutoff is None:
                return []
            return [
                name for name in names if int(name.lstrip(".").split(".")[0]) >= cutoff
            ]

        rewound_checkpoint = self._progress.with_name(f"{self._progress.name}-rewound")
        self._progress = shutil.copytree(
            self._progress, rewound_checkpoint, ignore=get_excluded_files
        )
        self.deliver()
