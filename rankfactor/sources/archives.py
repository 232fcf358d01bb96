"""Export archive tables of raw lines as text files for the jobs to read."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.plans.lineage import new_scratch_path
from rankfactor.plans.parallel import run_concurrently


def export_lines(lines: DataFrame) -> str:
    """Write the ``line`` column, unordered, to a new shared scratch directory; return its path."""
    path = new_scratch_path(lines.sparkSession, "lines")
    lines.select("line").write.text(path)
    return path


def export_lines_by_column(
    lines: DataFrame, column: str, values: list[str], ordered: bool = False
) -> str:
    """Write the lines for each given ``column`` value to ``<prefix><value>``; return the prefix.

    If ``ordered`` is true, the lines are sorted by ``line_id``.
    """
    spark = lines.sparkSession
    prefix = new_scratch_path(spark, "lines") + "/"

    def export_subset(value: str) -> None:
        subset = lines.filter(F.col(column) == value)
        (subset.orderBy("line_id") if ordered else subset).select("line").write.text(
            prefix + value
        )

    run_concurrently(spark, *(partial(export_subset, value) for value in values))
    return prefix
