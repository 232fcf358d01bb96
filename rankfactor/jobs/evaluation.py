"""Jobs that evaluate a trained model on held-out files and export its predictions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankfactor.model import Model
from rankfactor.operators.evaluation import evaluate_model
from rankfactor.operators.recommend import predict_all
from rankfactor.plans.lineage import checkpoint, new_scratch_path, temporary_tables
from rankfactor.plans.parallel import run_concurrently
from rankfactor.sources import text


def evaluate_saved_model(
    spark: SparkSession,
    prefix: str,
    sets: Mapping[str, str],
    *,
    k: int | None = None,
    baseline: float | None = None,
    strict: bool = False,
    rejects: str | None = None,
) -> DataFrame:
    """Evaluate the model in ``<prefix>W`` and ``<prefix>H``, returning one row per split.

    ``sets`` maps names, such as ``validation`` and ``test``, to paths of ``src dst weight`` lines.
    The vector length is inferred from the model unless ``k`` is given. Malformed lines and vectors
    of the wrong length are written to ``rejects`` (by default a new shared directory), or fail the
    job in ``strict`` mode.
    """
    rejects = None if strict else rejects or new_scratch_path(spark, "rejects")
    with temporary_tables(spark):
        model, entries = run_concurrently(
            spark,
            partial(text.read_model, spark, prefix, k, rejects),
            partial(read_sets, spark, sets, rejects),
        )
        return checkpoint(evaluate_model(model, entries, baseline))


def read_sets(
    spark: SparkSession, sets: Mapping[str, str], rejects: str | None
) -> dict[str, DataFrame]:
    """Read the entries of each split. Malformed lines fail the job if ``rejects`` is ``None``."""

    def read_set(path: str) -> DataFrame:
        return text.well_formed(
            text.read_weighted_edges(spark, path, rejects is None), rejects
        )

    entries = run_concurrently(
        spark, *(partial(read_set, path) for path in sets.values())
    )
    return dict(zip(sets, entries))


def export_product(model: Model, prefix: str, compress: bool = False) -> str:
    """Write a prediction for every matrix cell to ``<prefix>product``, and return that path."""
    return text.write_predictions(predict_all(model.signed()), prefix, compress)
