"""Strongly connected components (SCCs): groups of vertices within which score can circulate.

A pivot's SCC is the intersection of its forward and backward reachable sets. No SCC crosses the
boundary of either set, so edges that do can be pruned. In a link graph, the first pivot removes the
giant component, leaving small subgraphs that can each be solved within one task. Subgraphs that are
still large each get a pivot, plus random anchors whose searches partition them further.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.cycles import LOCAL_CYCLES_SCHEMA, local_cycles
from rankfactor.functions.scalars import uniform_sql
from rankfactor.operators.components import connected_components
from rankfactor.operators.graph import degrees, edge_triplets, reverse_edges
from rankfactor.operators.reach import anchor_distances
from rankfactor.plans.lineage import materialize
from rankfactor.plans.parallel import run_concurrently
from rankfactor.plans.sizing import MIN_TASK_ROWS, setting
from rankfactor.plans.skew import lookup_join

_PIVOT_SQL = "max_by(id, struct(least(in_degree, out_degree), xxhash64(id))) AS id"
_PIVOT_TOPIC = 0
# Search ``t`` samples its anchor vertices with probability ``1 / _THINNING ** t``.
_RANDOM_SEARCHES, _THINNING = 6, 4


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component, component_size, region``, labeling each SCC with its minimum id.

    The largest component is the ``core`` region, with ties broken by lowest id. Other vertices are
    ``in`` if they can reach the core, ``out`` if they are reachable from it, or else ``other``.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    vertices = materialize(degrees(edges))
    pivot = vertices.selectExpr(_PIVOT_SQL).first()[0]
    reachability = _compute_reachability(edges, vertices.filter(F.col("id") == pivot))
    label_dfs = [
        reachability.filter("with_pivot").select(
            "id", F.lit(pivot).cast("long").alias("label")
        )
    ]
    label_dfs += _label_remaining_components(
        _prune_edges(edges, vertices, reachability)
    )

    labels = vertices.join(reduce(DataFrame.unionByName, label_dfs), "id", "left")
    labels = materialize(labels.selectExpr("id", "coalesce(label, id) AS label"))
    components = labels.groupBy("label").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    core = components.orderBy(F.desc("component_size"), "component").first()
    if core and core.label != pivot:
        reachability = _compute_reachability(
            edges, vertices.filter(F.col("id") == core.label)
        )
    region_sql = "CASE WHEN with_pivot THEN 'core' WHEN upstream > 0 THEN 'in'"
    region_sql += " WHEN downstream > 0 THEN 'out' ELSE 'other' END AS region"
    enriched = lookup_join(labels, {"label": components}).join(
        reachability, "id", "left"
    )
    return enriched.selectExpr("id", "component", "component_size", region_sql)


def _label_remaining_components(edges: DataFrame) -> list[DataFrame]:
    """Return ``id, label`` DataFrames covering every SCC with more than one vertex."""
    label_dfs = []
    rows_per_task = setting(edges.sparkSession, MIN_TASK_ROWS)
    while n_edges := edges.count():
        subgraphs = connected_components(edges).selectExpr(
            "id AS src", "component AS piece"
        )
        edges = materialize(lookup_join(edges, {"src": subgraphs}))
        edges = lookup_join(
            edges, {"piece": materialize(edges.groupBy("piece").count())}
        )
        block = F.pmod(F.xxhash64("piece"), F.lit(1 + n_edges // rows_per_task))
        small_subgraphs = edges.filter(F.col("count") <= rows_per_task).withColumn(
            "block", block
        )
        label_dfs.append(
            small_subgraphs.groupBy("block").applyInArrow(
                local_cycles, LOCAL_CYCLES_SCHEMA
            )
        )

        large_subgraphs = edges.filter(F.col("count") > rows_per_task).select(
            "src", "dst"
        )
        if large_subgraphs.isEmpty():
            break
        vertices = materialize(
            degrees(large_subgraphs).join(subgraphs.toDF("id", "piece"), "id")
        )
        pivots = materialize(vertices.groupBy("piece").agg(F.expr(_PIVOT_SQL)))
        candidate_anchors = vertices.selectExpr(
            "id", f"explode(sequence(1, {_RANDOM_SEARCHES})) AS topic"
        )
        random_sql = uniform_sql("id", "topic", str(len(label_dfs)))
        reachability = _compute_reachability(
            large_subgraphs,
            pivots,
            candidate_anchors.filter(f"{random_sql} < pow({_THINNING}, -topic)"),
        )
        members = reachability.filter("with_pivot").join(vertices, "id")
        members = lookup_join(members, {"piece": pivots.toDF("piece", "label")})
        label_dfs.append(members.select("id", "label"))
        edges = _prune_edges(large_subgraphs, vertices, reachability)
    return label_dfs


def _compute_reachability(
    edges: DataFrame, pivots: DataFrame, extra_anchors: DataFrame | None = None
) -> DataFrame:
    """Return ``downstream`` and ``upstream`` bitmasks per visited vertex, one bit per topic."""
    anchors = pivots.selectExpr("id", f"{_PIVOT_TOPIC} AS topic")
    anchors = anchors if extra_anchors is None else anchors.union(extra_anchors)
    forward, backward = (
        visited.groupBy("id").agg(F.expr("bit_or(shiftleft(1, topic))"))
        for visited in run_concurrently(
            edges.sparkSession,
            *(
                partial(anchor_distances, search_edges, anchors)
                for search_edges in (edges, reverse_edges(edges))
            ),
        )
    )
    bitmasks = forward.toDF("id", "downstream").join(
        backward.toDF("id", "upstream"), "id", "full"
    )
    in_pivot_component = F.expr(f"getbit(downstream & upstream, {_PIVOT_TOPIC}) = 1")
    return materialize(bitmasks.fillna(0).withColumn("with_pivot", in_pivot_component))


def _prune_edges(
    edges: DataFrame, vertices: DataFrame, reachability: DataFrame
) -> DataFrame:
    """Keep only edges that may still be on a cycle outside the pivots' components."""
    candidates = vertices.filter("in_degree > 0 AND out_degree > 0").join(
        reachability, "id", "left"
    )
    reachability_key = F.struct("downstream", "upstream").alias("side")
    vertex_keys = candidates.filter("with_pivot IS NOT TRUE").select(
        "id", reachability_key
    )
    triplets = edge_triplets(edges.filter("src != dst"), vertex_keys)
    return materialize(triplets.filter("src_side <=> dst_side").select("src", "dst"))
