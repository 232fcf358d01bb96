"""Promote a newly trained model only if it outperforms the current one."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.jobs.evaluation import read_sets
from rankfactor.jobs.training import train_from_files
from rankfactor.model import COLUMNS, ROWS
from rankfactor.operators.evaluation import compare_models
from rankfactor.plans.lineage import checkpoint, temporary_tables
from rankfactor.plans.parallel import run_concurrently
from rankfactor.sources import text
from rankfactor.sources.files import HadoopFileSystem

SELECTION_SET = "validation"


def retrain_and_promote(
    spark: SparkSession,
    current_prefix: str,
    source: str,
    sets: Mapping[str, str],
    candidate_prefix: str,
    prefix: str,
    *,
    k: int,
    partitions: int | None = None,
    strict: bool = False,
    rejects: str | None = None,
) -> DataFrame:
    """Train a rank-``k`` candidate on ``source``, and publish either it or the current model.

    Both models are loaded from their text directories and evaluated on the entries of ``sets`` that
    both can predict. The candidate is promoted only if its ``validation`` error is lower. The
    selected model is written to ``<prefix>W`` and ``<prefix>H``; all other directories are kept.
    Returns one row per split.
    """
    if SELECTION_SET not in sets:
        raise ValueError(f"the sets must include one named {SELECTION_SET}")
    fs = HadoopFileSystem(spark)
    fs.refuse_existing(prefix + ROWS, prefix + COLUMNS)
    rejects = None if strict else rejects or text.default_rejects_path(prefix)
    options = {"k": k, "partitions": partitions, "strict": strict, "rejects": rejects}
    with temporary_tables(spark):
        current, held_out = run_concurrently(
            spark,
            partial(text.read_model, spark, current_prefix, rejects=rejects),
            partial(read_sets, spark, sets, rejects),
        )
        train_from_files(spark, source, candidate_prefix, **options)
        candidate = text.read_model(spark, candidate_prefix, rejects=rejects)
        report = checkpoint(compare_models(current, candidate, held_out))

        validation_metrics = report.filter(F.col("split") == SELECTION_SET)
        promoted = not validation_metrics.filter(
            "candidate_stars < current_stars"
        ).isEmpty()
        writers = text.factor_writers(candidate if promoted else current)
        run_concurrently(
            spark, *(partial(fs.publish, prefix + s, w) for s, w in writers.items())
        )
    return report.withColumn("promoted", F.lit(promoted))
