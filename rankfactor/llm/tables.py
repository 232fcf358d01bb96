"""Read the corpus tables and take bounded samples for training classifiers."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.plans.sizing import estimate_size_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Text processing is expensive, so even this much input justifies a separate task.
_MIN_TASK_BYTES = 1 << 19
# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 1 << 22
_MIN_HASH_VALUE = -(2**63)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioning it if it is too small for one split per core."""
    df = read_table(spark, data_dir, name)
    size_bytes = estimate_size_bytes(df)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def bounded_sample(
    df: DataFrame,
    key: str,
    max_rows: int,
    size: Column | None = None,
    max_size: int = 0,
) -> DataFrame:
    """Sample rows by lowest key hash, up to ``max_rows`` and a total ``size`` of ``max_size``.

    The sample does not depend on partitioning or row order.
    """
    key_hash = F.xxhash64(key)
    sizes_df = df.select(
        key_hash.alias("draw"), (F.lit(0) if size is None else size).alias("size")
    )
    # Only about 2 * max_rows rows fall below this cutoff, regardless of the number of tasks.
    cutoff = _MIN_HASH_VALUE + min(2**64 - 1, 2**65 * max_rows // max(df.count(), 1))
    rows = sizes_df.filter(F.col("draw") <= cutoff).orderBy("draw").take(max_rows + 1)
    running_totals = accumulate(row["size"] or 0 for row in rows)
    n_selected = min(max_rows, sum(total <= max_size for total in running_totals))
    return df.filter(
        key_hash <= cutoff
        if n_selected == len(rows)
        else key_hash < rows[n_selected]["draw"]
    )
