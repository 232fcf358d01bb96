"""Training jobs that read a text matrix and write factors to ``<prefix>W`` and ``<prefix>H``."""

import logging
import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankfactor.functions.update_rules import GradientStep
from rankfactor.model import COLUMNS, DEFAULT_K, ROWS, SIDES_SCHEMA, Model
from rankfactor.operators.blocked import blocked
from rankfactor.operators.matrix import REG, matched_entries
from rankfactor.operators.nmf import (
    ITERATIONS,
    LEARN_RATE,
    SEED,
    fold_in,
    nmf,
    upsert_factors,
)
from rankfactor.options import require_positive
from rankfactor.plans.lineage import temporary_tables
from rankfactor.plans.parallel import run_concurrently
from rankfactor.sources import text
from rankfactor.sources.files import HadoopFileSystem
from rankfactor.sources.models import save_model
from rankfactor.sources.snapshots import SnapshotStore
from rankfactor.sources.tables import EDGE_SCHEMA

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """The mean weight of the entries, the trained ``vectors``, and the training time.

    ``vectors`` includes id 0, which is trained but belongs in neither folder.
    """

    mean_weight: float
    vectors: DataFrame
    seconds: float


@dataclass(frozen=True)
class ResumeReport:
    """The number of completed iterations, and whether the model has been written."""

    iterations: int
    finished: bool


def train_from_files(
    spark: SparkSession,
    source: str,
    prefix: str,
    *,
    k: int = DEFAULT_K,
    max_iter: int = ITERATIONS,
    learn_rate: float = LEARN_RATE,
    reg: float = REG,
    partitions: int | None = None,
    seed: int = SEED,
    strict: bool = False,
    rejects: str | None = None,
) -> TrainingReport:
    """Factorise the matrix stored as ``src dst weight`` lines under ``source``.

    Row ids are positive and column ids are negative. Malformed lines are written to ``rejects`` (by
    default ``<prefix>.rejects``), or fail the job in ``strict`` mode.
    """
    require_positive(
        k=k, max_iter=max_iter, learn_rate=learn_rate, reg=reg, partitions=partitions
    )
    HadoopFileSystem(spark).refuse_existing(prefix + ROWS, prefix + COLUMNS)
    rejects = None if strict else rejects or text.default_rejects_path(prefix)
    with temporary_tables(spark):
        entries = text.well_formed(
            text.read_weighted_edges(spark, source, strict), rejects
        )
        mean_weight = entries.selectExpr("coalesce(avg(weight), 0)").first()[0]
        start_time = time.monotonic()
        vectors = nmf(
            entries, k, max_iter, learn_rate, reg, seed=seed, partitions=partitions
        )
        seconds = time.monotonic() - start_time
    _log.info("trained for %.1f seconds", seconds)

    text.write_factors(Model.split_by_sign(vectors, k), prefix)
    return TrainingReport(mean_weight, vectors, seconds)


def continue_training(
    spark: SparkSession,
    model_prefix: str,
    source: str,
    prefix: str,
    state: str,
    *,
    k: int | None = None,
    max_iter: int = ITERATIONS,
    learn_rate: float = LEARN_RATE,
    reg: float = REG,
    halt_after: int | None = None,
    strict: bool = False,
    rejects: str | None = None,
) -> ResumeReport:
    """Continue training a saved model, snapshotting every iteration; rerun to resume.

    The first run parses the text input into ``state``. A run stops once ``halt_after`` iterations
    are committed. The run that reaches ``max_iter`` writes the new model and leaves the original
    intact. The vector length is inferred from the saved model unless ``k`` is given.
    """
    require_positive(k=k, max_iter=max_iter, learn_rate=learn_rate, reg=reg)
    fs = HadoopFileSystem(spark)
    snapshots = SnapshotStore(spark, state)
    run = {
        "model": model_prefix,
        "source": source,
        "k": k,
        "learn_rate": learn_rate,
        "reg": reg,
    }
    snapshot = snapshots.latest_of(run)
    if not snapshot or snapshot.number < max_iter:
        fs.refuse_existing(prefix + ROWS, prefix + COLUMNS)
    if not snapshot:
        rejects = None if strict else rejects or text.default_rejects_path(prefix)
        with temporary_tables(spark):
            model, entries = run_concurrently(
                spark,
                lambda: text.read_model(spark, model_prefix, k, rejects),
                lambda: text.well_formed(
                    text.read_weighted_edges(spark, source, strict), rejects
                ),
            )
            initial, k = snapshots.write(model.sides()), model.k or DEFAULT_K
            model = Model.from_sides(snapshots.read(SIDES_SCHEMA, initial), k)
            entries = entries.select("src", "dst", "weight")
            matched = snapshots.write(matched_entries(entries, model))
        snapshot = snapshots.commit(
            0, run=run, k=k, entries=matched, start=initial, vectors=initial
        )

    k = snapshot.notes["k"]
    limit = max_iter if halt_after is None else min(max_iter, halt_after)
    vectors = snapshots.read(SIDES_SCHEMA, snapshot.notes["vectors"])
    if snapshot.number < limit:
        with blocked(
            snapshots.read(EDGE_SCHEMA, snapshot.notes["entries"]), k
        ) as matrix:
            vectors = matrix.start_from(vectors)
            while snapshot.number < limit:
                vectors = matrix.iterate(vectors, GradientStep(k, learn_rate, reg))
                table = snapshots.write(vectors)
                snapshot = snapshots.commit(
                    snapshot.number + 1, **{**snapshot.notes, "vectors": table}
                )
                vectors = snapshots.read(vectors.schema, table)
    if snapshot.number < max_iter:
        return ResumeReport(snapshot.number, finished=False)

    merged_factors = upsert_factors(
        snapshots.read(SIDES_SCHEMA, snapshot.notes["start"]), vectors
    )
    writers = text.factor_writers(Model.from_sides(merged_factors, k))
    missing = [side for side in writers if not fs.exists(prefix + side)]
    run_concurrently(
        spark, *(partial(fs.publish, prefix + side, writers[side]) for side in missing)
    )
    return ResumeReport(snapshot.number, finished=True)


def extend_model(
    entries: DataFrame, model: Model, output: str, reg: float = REG
) -> DataFrame:
    """Fold new ids into ``model``, save the result as Parquet, and return the added rows."""
    HadoopFileSystem(entries.sparkSession).refuse_existing(output)
    added = fold_in(entries, model, reg)
    save_model(
        model.sides().union(added.select("side", "id", "factors")),
        output,
        model.k,
        reg=reg,
    )
    return added
