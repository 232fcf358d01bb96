"""Versioned snapshots of job state, committed atomically and persisted across runs."""

import json
import re
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankfactor.plans.lineage import remove_scratch_dir
from rankfactor.sources.files import HadoopFileSystem

_COMMIT_NAME = re.compile(r"(-?\d+)\.json")
# Commits are bucketed into subdirectories so finding the latest stays fast after many batches.
_COMMITS_PER_BUCKET = 250
_RETAINED_COMMITS = 2


@dataclass(frozen=True)
class Snapshot:
    """A committed snapshot: its version number and metadata, such as its table names."""

    number: int
    notes: dict[str, Any]


class SnapshotStore:
    """Stores snapshots under ``root``. Supports only one writer at a time.

    Tables are written under unique names and become visible only when a commit file references
    them. Orphaned files from a crashed run are therefore ignored, and nothing is ever overwritten.

    A writer deletes the tables it wrote once neither of its last two commits references them.
    A reader of the latest snapshot must therefore finish before the second subsequent commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._commits = f"{root}/commits"
        self._files = HadoopFileSystem(spark)
        # For each table this writer created, the number of consecutive commits not referencing it.
        self._unnamed_for: dict[str, int] = {}

    def latest(self) -> Snapshot | None:
        """Return the committed snapshot with the highest number, if any."""
        for bucket in sorted(map(int, self._files.names(self._commits)), reverse=True):
            matches = map(
                _COMMIT_NAME.fullmatch, self._files.names(f"{self._commits}/{bucket}")
            )
            if numbers := [int(match[1]) for match in matches if match]:
                metadata_json = self._files.read_text(self._commit_path(max(numbers)))
                return Snapshot(max(numbers), json.loads(metadata_json))
        return None

    def latest_of(self, run: dict[str, Any]) -> Snapshot | None:
        """Return the latest snapshot, raising if its ``run`` metadata does not match."""
        latest = self.latest()
        if latest and latest.notes.get("run") != run:
            raise ValueError(
                f"{self._root} holds a run with {latest.notes.get('run')}, not {run}"
            )
        return latest

    def write(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write a table and return its name for a commit to reference."""
        name = uuid.uuid4().hex
        df.write.parquet(self._table_path(name), partitionBy=partition_by)
        self._unnamed_for[name] = 0
        return name

    def commit(self, number: int, **metadata: Any) -> Snapshot:
        """Commit snapshot ``number`` with a single atomic rename."""
        metadata_json = json.dumps(metadata)
        self._files.publish(
            self._commit_path(number),
            lambda path: self._files.write_text(path, metadata_json),
        )
        self._expire(metadata_json)
        return Snapshot(number, metadata)

    def read(self, schema: StructType | str, *names: str) -> DataFrame:
        """Return the union of the named tables, or an empty DataFrame if no names are given."""
        reader = self._spark.read.schema(schema)
        tables = [reader.parquet(self._table_path(name)) for name in names]
        return reduce(DataFrame.unionByName, tables) if tables else reader.parquet()

    def _expire(self, metadata_json: str) -> None:
        for name, n_commits in list(self._unnamed_for.items()):
            self._unnamed_for[name] = 0 if name in metadata_json else n_commits + 1
            if self._unnamed_for[name] == _RETAINED_COMMITS:
                remove_scratch_dir(self._spark, self._table_path(name))
                del self._unnamed_for[name]

    def _table_path(self, name: str) -> str:
        return f"{self._root}/tables/{name}"

    def _commit_path(self, number: int) -> str:
        return f"{self._commits}/{number // _COMMITS_PER_BUCKET}/{number}.json"
