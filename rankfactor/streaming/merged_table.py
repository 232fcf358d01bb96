"""A merge-on-read table of per-key aggregates that appends batches without a full rewrite."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankfactor.sources.snapshots import SnapshotStore


class MergeOnReadTable:
    """A table with one row per key, stored as a few parts that are merged on read.

    ``merge_exprs`` maps each value column to an aggregate that can be reapplied to its own
    results, such as ``sum(n)``; the other columns form the key. Each new part is compacted with
    the most recent parts that contain no more batches than it does. After ``n`` batches there are
    therefore at most ``log2(n) + 1`` parts, and write amplification has the same bound.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_exprs: Mapping[str, str],
        partition_by: str | None = None,
    ):
        self._snapshots = SnapshotStore(spark, root)
        self._schema = StructType.fromDDL(schema)
        self._merges = merge_exprs
        self._partition_by = partition_by

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch, if any."""
        latest = self._snapshots.latest()
        return latest.number if latest else None

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge in rows that have the table's columns, unless this batch is already committed."""
        latest = self._snapshots.latest()
        if latest and latest.number >= batch_id:
            return
        parts = latest.notes["parts"] if latest else []
        n_batches = 1
        df = df.select(self._schema.names)
        while parts and parts[-1]["batches"] <= n_batches:
            last_part = parts.pop()
            n_batches += last_part["batches"]
            df = df.unionByName(self._snapshots.read(self._schema, last_part["table"]))
        table = self._snapshots.write(self._merge(df), self._partition_by)
        self._snapshots.commit(
            batch_id, parts=[*parts, {"table": table, "batches": n_batches}]
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        tables = self._tables()
        df = self._snapshots.read(self._schema, *tables)
        return self._merge(df) if len(tables) > 1 else df.select(self._schema.names)

    def read_some(self, keys: DataFrame, predicate: Column) -> DataFrame:
        """Read and merge only the rows matching ``keys``, which must all satisfy ``predicate``."""
        df = self._snapshots.read(self._schema, *self._tables()).filter(predicate)
        return self._merge(df.join(keys, keys.columns, "left_semi"))

    def _tables(self) -> list[str]:
        latest = self._snapshots.latest()
        return [part["table"] for part in latest.notes["parts"]] if latest else []

    def _merge(self, df: DataFrame) -> DataFrame:
        key_columns = [name for name in self._schema.names if name not in self._merges]
        aggregates = [F.expr(f"{sql} AS {name}") for name, sql in self._merges.items()]
        merged = (
            df.groupBy(key_columns).agg(*aggregates) if aggregates else df.distinct()
        )
        return merged.select(self._schema.names)
