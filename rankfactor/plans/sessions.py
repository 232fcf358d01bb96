"""Run queries with isolated Spark configuration, without modifying the caller's session."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Once a result is on shared storage, its shuffle files can be deleted without waiting for GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides. The clone shares the SparkContext and the cache."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def moved(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind the logical plan of ``df`` to ``session``, whose config then applies downstream."""
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


def create_iteration_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create an isolated session in which every shuffle uses ``num_partitions`` partitions.

    Adaptive query execution is disabled because it makes checkpoints lose their output
    partitioning, so each iteration would reshuffle its state to join with the edges. Automatic
    broadcast joins are also disabled, since co-partitioned tables join without a shuffle.
    """
    overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Let identical stages share one generated class, so it is compiled only once.
        "spark.sql.codegen.useIdInClassName": "false",
        # Arrow batches are still bounded by row count. Checking their byte size per row is slow.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    }
    return clone_session(spark, overrides | SHUFFLE_CLEANUP_CONF)
