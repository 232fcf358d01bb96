"""Ranking and row numbering without shuffling an entire group or table into a single task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.plans.lineage import checkpoint
from rankfactor.plans.skew import lookup_join

# monotonically_increasing_id() stores the row position in the low bits and the partition ID above.
_POSITION_BITS = 33


def top_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most
    ``n`` rows per task (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def top_overall(df: DataFrame, order_by: list[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based rank in ``place``.

    The limit is applied first, so the unpartitioned window processes at most ``n`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("place", row_number)


def with_row_number(
    df: DataFrame, order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. The sort order should have few ties.

    Rows are range-partitioned and sorted, and cumulative row counts give each partition's offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright({output_col}, {_POSITION_BITS}))"
    row_counts = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (row_counts.get(p, 0) for p in range(max(row_counts, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{offset_expr} + {output_col} % {2**_POSITION_BITS}")
    )


def with_global_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add a global 1-based rank by descending score. Ties share a rank, as in SQL ``RANK()``."""
    numbered_df = with_row_number(df, [F.desc(score_col), "id"], output_col)
    rank_by_score = numbered_df.groupBy(score_col).agg(
        F.min(output_col).alias(output_col)
    )
    return lookup_join(numbered_df.drop(output_col), {score_col: rank_by_score})
