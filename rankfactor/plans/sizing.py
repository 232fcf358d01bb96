"""Choose partition counts and broadcast joins based on data size."""

import math

from pyspark.sql import DataFrame, SparkSession

# Session config keys, in order: the row count below which task startup overhead dominates, the
# maximum rows per task, and the maximum vector values a NumPy task should hold in memory.
MIN_TASK_ROWS = "spark.rankfactor.minTaskRows"
MAX_TASK_ROWS = "spark.rankfactor.maxTaskRows"
MAX_TASK_VALUES = "spark.rankfactor.maxTaskValues"
# Minimum edge count at which ranking algorithms pack the graph into arrays.
MIN_PACKED_EDGES = "spark.rankfactor.minPackedEdges"
_DEFAULTS = {
    MIN_TASK_ROWS: 50_000,
    MAX_TASK_ROWS: 5_000_000,
    MAX_TASK_VALUES: 32_000_000,
    MIN_PACKED_EDGES: 2_000_000,
}

# More partitions than this overload the scheduler. At the cap, tasks spill or process several
# blocks sequentially instead.
MAX_PARTITIONS = 100_000
# Processing this many vector values takes about as long as passing one row through Spark.
_VALUES_PER_PLAIN_ROW = 20


def setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for one of the config keys above, or its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def choose_num_partitions(
    spark: SparkSession, num_rows: int, values_per_row: int = 0
) -> int:
    """Choose a partition count that keeps tasks small and uses as many cores as the data warrants.

    ``values_per_row`` is the number of values a NumPy task holds in memory per row. Unlike a Spark
    operator, a NumPy task cannot spill to disk.
    """
    effective_rows = num_rows * max(1, values_per_row / _VALUES_PER_PLAIN_ROW)
    max_useful_tasks = math.ceil(effective_rows / setting(spark, MIN_TASK_ROWS))
    min_partitions = max(
        min(math.ceil(num_rows / setting(spark, MAX_TASK_ROWS)), MAX_PARTITIONS),
        math.ceil(num_rows * values_per_row / setting(spark, MAX_TASK_VALUES)),
    )
    num_cores = spark.sparkContext.defaultParallelism
    if min_partitions > num_cores:
        # Round up to a multiple of the core count so no core is idle in the last wave of tasks.
        return math.ceil(min_partitions / num_cores) * num_cores
    return max(2, min_partitions, min(max_useful_tasks, num_cores))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes, based on its source files.

    Filters and aggregates are not assumed to shrink it, and input of unknown size counts as huge.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``frame`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
