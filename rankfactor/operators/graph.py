"""Core operators for a directed multigraph stored as a ``src, dst`` edge list.

Vertices are derived from the edge endpoints. Duplicate edges and self-loops are counted.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.functions.scalars import is_finite_sql
from rankfactor.plans.skew import lookup_join

IS_EDGE = "src IS NOT NULL AND dst IS NOT NULL"
IS_WEIGHTED_EDGE = f"{IS_EDGE} AND {is_finite_sql('weight')}"

OPPOSITE_ENDPOINT = {"src": "dst", "dst": "src"}

MergeFunction = Callable[[Column], Column]


def valid_edges(df: DataFrame) -> DataFrame:
    """Keep rows with non-null endpoints, regardless of weight."""
    return df.filter(IS_EDGE)


def weighted_edges(df: DataFrame) -> DataFrame:
    """Keep rows with non-null endpoints and a finite weight (a matrix's observed entries)."""
    return df.filter(IS_WEIGHTED_EDGE)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse every edge by swapping ``src`` and ``dst``."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def explode_edge_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit one row per edge endpoint, with ``id, neighbor, outgoing`` and any ``extra_cols``."""
    return edges.selectExpr(
        "inline(array(struct(src AS id, dst AS neighbor, true AS outgoing),"
        " struct(dst AS id, src AS neighbor, false AS outgoing)))",
        *extra_cols,
    )


def graph_vertices(edges: DataFrame, initial_score: float = 1.0) -> DataFrame:
    """Return every distinct endpoint as ``id``, with a constant initial ``score``."""
    return (
        explode_edge_endpoints(edges)
        .select("id")
        .distinct()
        .withColumn("score", F.lit(float(initial_score)))
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Compute ``id, out_degree, in_degree`` per vertex in one shuffle with map-side aggregation."""
    return (
        explode_edge_endpoints(edges)
        .groupBy("id")
        .agg(
            F.expr("count_if(outgoing) AS out_degree"),
            F.expr("count_if(NOT outgoing) AS in_degree"),
        )
    )


def transition_weights(edges: DataFrame) -> DataFrame:
    """Set each edge's ``weight`` to the reciprocal of its source's out-degree."""
    weights = edges.groupBy("src").agg(F.expr("1D / count(*) AS weight"))
    return lookup_join(edges.select("src", "dst"), {"src": weights})


def rename_for_endpoint(vertices: DataFrame, endpoint: str) -> DataFrame:
    """Rename vertex columns for a join on ``src`` or ``dst``, e.g. ``score`` to ``src_score``."""
    return vertices.toDF(
        *(
            endpoint if name == "id" else f"{endpoint}_{name}"
            for name in vertices.columns
        )
    )


def edge_triplets(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Join both endpoints' vertex columns onto each edge, as ``src_<name>`` and ``dst_<name>``.

    Edges with an endpoint missing from ``vertices`` are dropped.
    """
    return lookup_join(
        edges,
        {
            endpoint: rename_for_endpoint(vertices, endpoint)
            for endpoint in ("dst", "src")
        },
    )


def send_messages(
    triplets: DataFrame, to_src: Column | None = None, to_dst: Column | None = None
) -> DataFrame:
    """Evaluate each triplet's messages as ``id, direction, message``, dropping null messages.

    ``direction`` is the edge's direction relative to the receiving vertex: ``in`` or ``out``.
    """
    routes = [("dst", "in", to_dst), ("src", "out", to_src)]
    messages = [
        F.struct(
            F.col(endpoint).alias("id"),
            F.lit(direction).alias("direction"),
            message.alias("message"),
        )
        for endpoint, direction, message in routes
        if message is not None
    ]
    if not messages:
        raise ValueError("give a message for at least one end: to_src or to_dst")
    return triplets.select(F.inline(F.array(*messages))).filter("message IS NOT NULL")


def aggregate_neighbors(
    edges: DataFrame,
    vertices: DataFrame,
    to_src: Column | None = None,
    to_dst: Column | None = None,
    merge: MergeFunction | Mapping[str, MergeFunction] = F.sum,
    by_direction: bool = False,
) -> DataFrame:
    """Aggregate the messages each vertex receives from its neighbors.

    ``to_src`` and ``to_dst`` are expressions over :func:`edge_triplets`. ``merge`` is either a Spark
    aggregate function, producing the column ``message``, or a mapping of output column names to
    aggregate functions. Vertices that receive no messages are omitted.
    """
    agg_funcs = merge if isinstance(merge, Mapping) else {"message": merge}
    messages = send_messages(edge_triplets(edges, vertices), to_src, to_dst)
    return messages.groupBy(["id", "direction"] if by_direction else ["id"]).agg(
        *(
            agg_func(F.col("message")).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )


def update_vertices(
    vertices: DataFrame, updates: DataFrame, **column_exprs: Column
) -> DataFrame:
    """Apply sparse ``updates`` to ``vertices``, returning ``id`` and one column per expression.

    Expressions can reference the vertex columns, and the update columns as ``new_<name>`` (null if
    there is no update). Updates for unknown ids are dropped, so the vertex set never changes.
    """
    prefixed_updates = updates.toDF(
        *(name if name == "id" else f"new_{name}" for name in updates.columns)
    )
    return vertices.join(prefixed_updates, "id", "left").select(
        "id", *(expr.alias(name) for name, expr in column_exprs.items())
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Count vertices by direction and degree, with the fraction having at least that degree."""
    counts = (
        degrees(edges)
        .selectExpr(
            "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_vertices"))
    )
    # E edges yield at most sqrt(2E) + 1 distinct degrees, which bounds the window partition size.
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("n_vertices").over(
        direction_window.orderBy(F.desc("degree"))
    )
    return counts.withColumn(
        "share_at_least", cumulative_count / F.sum("n_vertices").over(direction_window)
    )


def graph_profile(df: DataFrame) -> DataFrame:
    """Compute one row of size and data quality metrics for an edge table in a single scan."""
    # Rows with a null endpoint are grouped into one (null, null) pair, then into one null vertex.
    pairs = df.groupBy(
        F.expr(f"IF({IS_EDGE}, src, NULL) AS src"),
        F.expr(f"IF({IS_EDGE}, dst, NULL) AS dst"),
    ).agg(F.count("*").alias("n"))
    vertices = (
        explode_edge_endpoints(pairs, "n")
        .groupBy("id")
        .agg(
            F.expr("sum(IF(outgoing, n, 0)) AS out_degree"),
            F.expr("sum(IF(outgoing, 0, n)) AS in_degree"),
            F.expr("count_if(outgoing) AS targets"),
            F.expr("sum(IF(outgoing AND id = neighbor, n, 0)) AS loops"),
        )
    )
    non_null_filter = "FILTER (WHERE id IS NOT NULL)"
    metric_exprs = {
        "n_edges": f"sum(out_degree) {non_null_filter}",
        "n_skipped": "sum(out_degree) FILTER (WHERE id IS NULL)",
        "n_pairs": f"sum(targets) {non_null_filter}",
        "n_self_loops": "sum(loops)",
        "n_vertices": "count(id)",
        "n_dead_ends": "count_if(out_degree = 0)",
        "n_unlinked": "count_if(in_degree = 0)",
        "max_out_degree": f"max(out_degree) {non_null_filter}",
        "max_in_degree": f"max(in_degree) {non_null_filter}",
    }
    return vertices.selectExpr(
        *(f"coalesce({sql}, 0) AS {name}" for name, sql in metric_exprs.items())
    )


def approx_distinct_neighbors(edges: DataFrame, log_sketch_size: int = 13) -> DataFrame:
    """Estimate each vertex's distinct in-neighbor and out-neighbor counts with theta sketches.

    A sketch retains the ``2 ** log_sketch_size`` smallest hashes. It is exact up to that many
    neighbors (about 1% error above that by default) and is unaffected by row order or duplicates.
    """

    def estimate_sql(condition: str) -> str:
        sketch = f"theta_sketch_agg(IF({condition}, neighbor, NULL), {log_sketch_size})"
        return f"theta_sketch_estimate({sketch})"

    return (
        explode_edge_endpoints(edges)
        .groupBy("id")
        .agg(
            F.expr(f"{estimate_sql('NOT outgoing')} AS est_sources"),
            F.expr(f"{estimate_sql('outgoing')} AS est_targets"),
        )
    )
