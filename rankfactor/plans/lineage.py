"""Truncate lineage using shared storage, so that executor loss recomputes at most one step."""

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rankfactor.plans.sessions import SHUFFLE_CLEANUP_CONF, moved, clone_session

CHECKPOINT_DIR = "spark.checkpoint.dir"

Metrics = dict[str, Any]

# Scratch directory of the innermost ``temporary_tables`` block.
_TEMPORARY: ContextVar[str | None] = ContextVar("temporary_tables", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="rankfactor-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def remove_scratch_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Use only on uniquely named directories created by this run."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, *metrics: Column, keep: Sequence[str] = ()
) -> tuple[DataFrame, Metrics]:
    """Checkpoint ``frame``, or its ``keep`` columns, and compute named aggregates in the same job.

    The aggregates run in the job's last stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    observed = frame.observe(observation, *metrics)
    return checkpoint(observed.selectExpr(*keep) if keep else observed), observation.get


class RollingCheckpointer:
    """Manage a loop's checkpoints, retaining only the latest two to keep storage use constant."""

    def __init__(self) -> None:
        self._written: deque[tuple[SparkSession, str]] = deque()

    def add(self, frame: DataFrame) -> DataFrame:
        """Checkpoint the loop's next state."""
        return self._keep(checkpoint(frame))

    def add_and_measure(
        self, frame: DataFrame, *metrics: Column, keep: Sequence[str] = ()
    ) -> tuple[DataFrame, Metrics]:
        """Like :meth:`add`, but also compute named aggregates."""
        frame, metric_values = checkpoint_with_metrics(frame, *metrics, keep=keep)
        return self._keep(frame), metric_values

    def discard(self) -> None:
        """Delete the remaining checkpoints. Call only once nothing needs to read them."""
        while self._written:
            remove_scratch_dir(*self._written.popleft())

    def _keep(self, frame: DataFrame) -> DataFrame:
        checkpoint_path = frame._jdf.logicalPlan().rdd().getCheckpointFile().get()
        self._written.append((frame.sparkSession, checkpoint_path))
        if len(self._written) > 2:
            remove_scratch_dir(*self._written.popleft())
        return frame


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``frame`` as a new Parquet table, by default in the shared directory, and read it back.

    A checkpoint inherits its plan's size estimate, which squares with every self-join in a loop.
    A table has accurate size statistics for planning later joins, and supports column pruning.
    """
    spark = frame.sparkSession
    path = path or _table_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def store_and_measure(frame: DataFrame, *metrics: Column) -> tuple[DataFrame, Metrics]:
    """Materialize ``frame`` and compute named aggregates over it in the same job."""
    observation = Observation()
    return materialize(frame.observe(observation, *metrics)), observation.get


def materialize_and_release_shuffles(
    frame: DataFrame, path: str | None = None
) -> DataFrame:
    """Materialize ``frame`` and have Spark clean up the shuffle files used to compute it."""
    spark = frame.sparkSession
    return moved(
        materialize(moved(frame, clone_session(spark, SHUFFLE_CLEANUP_CONF)), path),
        spark,
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized inside the block without an explicit path."""
    scratch_dir = new_scratch_path(spark, "temporary")
    token = _TEMPORARY.set(scratch_dir)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        remove_scratch_dir(spark, scratch_dir)


def materialize_and_drop_intermediates(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    path = _table_path(spark)
    with temporary_tables(spark):
        return materialize_and_release_shuffles(compute(), path)


def _table_path(spark: SparkSession) -> str:
    return f"{_TEMPORARY.get() or get_shared_root(spark)}/table-{uuid.uuid4().hex}"
