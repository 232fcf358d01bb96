"""Connected components by iterative graph contraction.

In each pass, every task runs union-find on its edges and assigns a root to each local component.
A vertex assigned different roots by different tasks connects those roots, and these edges form the
much smaller graph for the next pass. The number of passes is independent of path length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.functions.union_find import LOCAL_ROOTS_SCHEMA, local_roots
from rankfactor.operators.graph import explode_edge_endpoints
from rankfactor.plans.lineage import materialize, store_and_measure
from rankfactor.plans.sessions import create_iteration_session, moved
from rankfactor.plans.sizing import (
    MAX_PARTITIONS,
    MIN_TASK_ROWS,
    choose_num_partitions,
    setting,
)
from rankfactor.plans.skew import HotKeys, lookup_join

# NumPy values a task holds per edge endpoint during sorting and union-find, assuming distinct ids.
_VALUES_PER_ENDPOINT = 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component, component_size`` for each vertex, ignoring edge direction.

    Each component is labeled with its minimum vertex id.
    """
    spark = edges.sparkSession
    blocks = _choose_block_count(spark, 2 * edges.count())
    labels_by_pass = []
    while True:
        session = create_iteration_session(spark, min(blocks, MAX_PARTITIONS))
        labeled, metrics = store_and_measure(
            _contract_edges(moved(edges, session), blocks),
            F.expr("count_if(size(roots) > 1) AS n_split"),
        )
        labeled = moved(labeled, spark)
        labels_by_pass.append(labeled.select("id", "label"))
        if not metrics["n_split"]:
            break
        root_edges = labeled.selectExpr("label AS src", "explode(roots) AS dst").filter(
            "src != dst"
        )
        edges, metrics = store_and_measure(
            root_edges.distinct(), F.expr("2 * count(*) AS n_ends")
        )
        blocks = _choose_block_count(spark, metrics["n_ends"])

    labels = labels_by_pass.pop()
    for previous_labels in reversed(labels_by_pass):
        relabeled = lookup_join(
            previous_labels, {"label": labels.toDF("label", "final")}, "left"
        )
        labels = materialize(
            relabeled.selectExpr("id", "coalesce(final, label) AS label")
        )
    components = labels.groupBy("label").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, {"label": components}).drop("label")


def _choose_block_count(spark: SparkSession, n_endpoints: int) -> int:
    fits_single_task = n_endpoints <= setting(spark, MIN_TASK_ROWS)
    return (
        1
        if fits_single_task
        else choose_num_partitions(spark, n_endpoints, _VALUES_PER_ENDPOINT)
    )


def _contract_edges(edges: DataFrame, blocks: int) -> DataFrame:
    """Collect each vertex's local ``roots`` (at most one per block) and pick one as ``label``."""
    endpoints = explode_edge_endpoints(edges).select("id", "neighbor")
    hot_keys = HotKeys.sampled(endpoints, "id", blocks) if blocks > 1 else HotKeys()
    return (
        hot_keys.salted(endpoints, "id", "salt")
        .selectExpr("id", "neighbor", f"pmod(hash(id, salt), {blocks}) AS block")
        .repartitionById(min(blocks, MAX_PARTITIONS), "block")
        .groupBy("block")
        .applyInArrow(local_roots, LOCAL_ROOTS_SCHEMA)
        .groupBy("id")
        .agg(
            F.min_by("root", "priority").alias("label"),
            F.collect_set("root").alias("roots"),
        )
    )
