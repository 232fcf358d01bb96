"""Backfill a streaming job by replaying a stored table in arrival order."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankfactor.plans.lineage import new_scratch_path
from rankfactor.sources.files import HadoopFileSystem
from rankfactor.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

_QUANTILES_PER_BATCH = 100
# Multiples of the golden ratio spread even a few rows evenly over [0, 1).
_TIE_BREAKER = "monotonically_increasing_id() % 1000003 * 0.6180339887498949D % 1"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories.

    A backlog is read in micro-batches of at most ``max_batch_bytes``. A file above that limit
    forms its own batch.
    """
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def replay(
    df: DataFrame,
    arrival_col: str,
    job_factory: Callable[[SparkSession, str], Job],
    deliveries: int = 3,
) -> Job:
    """Replay ``df`` through a job in ``arrival_col`` order and return the job.

    Rows are split into ``deliveries`` batches of roughly equal size. After each batch's files are
    moved to the input directory, a new job instance resumes from the stored state, processes the
    batch and stops, as a scheduled job would.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(spark)
    root = new_scratch_path(spark, "replay")
    staging_dir = f"{root}/outbox"
    input_dir = f"{root}/inbox"
    state_dir = f"{root}/state"

    batched_df = _assign_replay_batches(
        df, F.col(arrival_col).cast("double"), deliveries
    )
    batched_df.write.parquet(staging_dir, partitionBy="delivery")

    fs.make_folder(input_dir)
    for partition in (f"delivery={number}" for number in range(1, deliveries + 1)):
        if fs.exists(f"{staging_dir}/{partition}"):
            fs.move(f"{staging_dir}/{partition}", f"{input_dir}/{partition}")
            job_factory(spark, state_dir).start(
                read_file_stream(spark, input_dir, df.schema)
            ).awaitTermination()
    job = job_factory(spark, state_dir)
    job.flush()
    return job


def _assign_replay_batches(
    df: DataFrame, arrival: Column, deliveries: int
) -> DataFrame:
    """Assign rows to batches by ``arrival`` quantile, splitting boundary ties proportionally."""
    n = deliveries * _QUANTILES_PER_BATCH
    probabilities = F.expr(f"array({', '.join(f'{(i + 0.5) / n}D' for i in range(n))})")
    quantiles = df.agg(F.percentile_approx(arrival, probabilities)).first()[0] or []
    batch_number = F.lit(1)
    for index in range(_QUANTILES_PER_BATCH, len(quantiles), _QUANTILES_PER_BATCH):
        boundary = quantiles[index]
        tie_cutoff = quantiles[:index].count(boundary) / quantiles.count(boundary)
        is_after = (arrival > boundary) | (arrival == boundary) & (
            F.col("delivery") >= tie_cutoff
        )
        batch_number += F.when(is_after, 1).otherwise(0)
    return df.withColumn("delivery", F.expr(_TIE_BREAKER)).withColumn(
        "delivery", batch_number
    )
