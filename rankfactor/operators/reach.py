"""Multi-source breadth-first search with no depth limit.

Link graphs are shallow except for long, sparse chains, such as sequences of pages. Every few steps,
the search therefore prunes edges it no longer needs and, if the remaining graph is sparse enough,
adds shortcuts by path doubling. Traversing a chain then takes a logarithmic number of steps.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.scalars import per_step_literal_sql
from rankfactor.operators.graph import degrees, explode_edge_endpoints, reverse_edges
from rankfactor.operators.pinned import CachedGraph, pinned
from rankfactor.plans.lineage import checkpoint, checkpoint_with_metrics, materialize
from rankfactor.plans.parallel import run_concurrently
from rankfactor.plans.sessions import create_iteration_session, moved
from rankfactor.plans.sizing import MAX_TASK_ROWS, choose_num_partitions, setting
from rankfactor.plans.skew import lookup_join

_KEY = ["topic", "id"]
_STEPS_BETWEEN_PRUNINGS = 6
_DOUBLINGS_PER_PRUNING = 3
# Above this many active topics, few vertices have been visited by all of them and can be pruned.
_MAX_TOPICS_TO_PRUNE = 1000


def anchor_distances(edges: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return ``topic, id, hops, anchor`` for every vertex reachable from a topic's anchors.

    ``anchors`` has columns ``id, topic``; ids not in the graph are ignored. ``hops`` is the
    shortest path length, and ``anchor`` is the nearest anchor, with ties broken by lowest id.
    """
    # ``paths`` holds every shortest path of up to ``radius`` edges that the search may still need.
    paths = edges.selectExpr("src", "dst", "1 AS length")
    radius = 1
    spark = edges.sparkSession
    search = None
    max_new_paths = setting(spark, MAX_TASK_ROWS)
    while True:
        with pinned(paths) as graph:
            search, max_new_paths = search or _SearchState(graph, anchors), max(
                max_new_paths, graph.n_edges
            )
            for _ in range(_STEPS_BETWEEN_PRUNINGS):
                if not search.step(graph, radius):
                    return moved(reduce(DataFrame.union, search.levels), spark)
            paths, n_paths = search.prune(graph, paths)
        paths, radius = _add_shortcuts(
            moved(paths, spark), n_paths, radius, max_new_paths
        )


def rank_traps(edges: DataFrame) -> DataFrame:
    """Return ``id, out_degree, n_feeding`` for the vertices with no path to a dead end.

    These vertices form spider traps: score that enters one never leaves. ``n_feeding`` counts a
    vertex's incoming edges from outside all traps.
    """
    edges = edges.select("src", "dst")
    vertices = checkpoint(degrees(edges).withColumn("topic", F.lit(0)))
    dead_end_distances = anchor_distances(
        reverse_edges(edges), anchors=vertices.filter("out_degree = 0")
    )
    trap_vertices = materialize(
        vertices.join(dead_end_distances, "id", "left_anti").select("id", "out_degree")
    )
    incoming_edges = lookup_join(
        edges, {"dst": trap_vertices.selectExpr("id AS dst")}, "left_semi"
    )
    external_in_degrees = (
        lookup_join(
            incoming_edges, {"src": trap_vertices.selectExpr("id AS src")}, "left_anti"
        )
        .groupBy(F.expr("dst AS id"))
        .count()
    )
    return trap_vertices.join(external_in_degrees, "id", "left").selectExpr(
        "id", "out_degree", "coalesce(count, 0) AS n_feeding"
    )


class _SearchState:
    """BFS state, with results stored as checkpointed ``levels`` of ``topic, id, hops, anchor``."""

    def __init__(self, graph: CachedGraph, anchors: DataFrame):
        seeds = moved(anchors, graph.session).select(_KEY).dropna().distinct()
        seeds = seeds.join(graph.vertices, "id", "left_semi")
        seeds = checkpoint(
            seeds.selectExpr(*_KEY, "0 AS hops", "id AS anchor").repartition(*_KEY)
        )
        self.levels = [seeds]
        self._frontier = seeds
        self._known = seeds.select(_KEY)
        self._depth = 0

    def step(self, graph: CachedGraph, radius: int) -> bool:
        """Expand the frontier by ``radius`` hops and return whether the search should continue."""
        # At radius 1 all paths have equal length, so plain min works and allows a faster hash aggregate.
        anchor_sql = (
            "min(anchor)" if radius == 1 else "min_by(anchor, struct(length, anchor))"
        )
        reached = (
            graph.join_edges(self._frontier.withColumnRenamed("id", "src"))
            .groupBy("topic", F.expr("dst AS id"))
            .agg(
                F.expr("min(hops + length) AS hops"), F.expr(f"{anchor_sql} AS anchor")
            )
        )
        newly_visited, metrics = checkpoint_with_metrics(
            reached.join(self._known, _KEY, "left_anti"),
            F.expr("max(hops) AS farthest"),
        )
        self.levels.append(newly_visited)
        self._depth += radius
        self._frontier = newly_visited.filter(
            f"hops = {per_step_literal_sql(str(self._depth))}"
        )
        self._known = self._known.unionByName(newly_visited.select(_KEY))
        return metrics["farthest"] == self._depth

    def prune(self, graph: CachedGraph, paths: DataFrame) -> tuple[DataFrame, int]:
        """Prune vertices visited by all active topics; return remaining paths and their count."""
        visited = self._known
        active_topics = (
            self._frontier.select("topic").distinct().take(_MAX_TOPICS_TO_PRUNE + 1)
        )
        if len(active_topics) <= _MAX_TOPICS_TO_PRUNE:
            visited = visited.filter(
                F.col("topic").isin([row.topic for row in active_topics])
            )
            visited_by_all = checkpoint(
                visited.groupBy("id").count().filter(f"count = {len(active_topics)}")
            )
            visited = visited.join(visited_by_all, "id", "left_anti")
            paths = graph.hubs("dst").join(
                paths, visited_by_all.toDF("dst", "n"), "dst", "left_anti"
            )
        paths_and_count, self._known = run_concurrently(
            paths.sparkSession,
            partial(_checkpoint_shortest_paths, paths),
            partial(checkpoint, visited),
        )
        return paths_and_count


def _add_shortcuts(
    paths: DataFrame, n_paths: int, radius: int, max_new_paths: int
) -> tuple[DataFrame, int]:
    """Run a few rounds of path doubling, as long as each adds at most ``max_new_paths`` paths."""
    spark = paths.sparkSession
    max_task_rows = setting(spark, MAX_TASK_ROWS)
    for _ in range(_DOUBLINGS_PER_PRUNING):
        n_new_paths = largest_key_rows = n_paths**2
        if n_new_paths > max_task_rows:
            n_new_paths, largest_key_rows = _estimate_self_join_size(paths, radius)
        if (
            not n_new_paths
            or n_new_paths > max_new_paths
            or largest_key_rows > max_task_rows
        ):
            break
        longest_paths = paths.filter(f"length = {radius}").selectExpr(
            "src AS origin", "dst AS src"
        )
        shortcuts = longest_paths.join(paths, "src").selectExpr(
            "origin", "dst", f"length + {radius}"
        )
        session = create_iteration_session(
            spark,
            choose_num_partitions(spark, n_paths) + int(n_new_paths // max_task_rows),
        )
        paths, n_paths = _checkpoint_shortest_paths(
            moved(paths.union(shortcuts), session)
        )
        radius *= 2
    return paths, radius


def _estimate_self_join_size(paths: DataFrame, radius: int) -> tuple[float, float]:
    """Estimate the path self-join's output rows and the rows processed for its largest join key."""
    path_counts = (
        explode_edge_endpoints(paths, "length")
        .groupBy("id")
        .agg(
            F.expr(f"double(count_if(NOT outgoing AND length = {radius})) AS arriving"),
            F.expr("double(count_if(outgoing)) AS leaving"),
        )
    )
    sizes = path_counts.selectExpr(
        "sum(arriving * leaving)", "max((arriving + 1) * (leaving + 1))"
    )
    return sizes.first()


def _checkpoint_shortest_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    """Keep the shortest path per pair of distinct vertices, then checkpoint and count them."""
    shortest = (
        paths.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )
    shortest, metrics = checkpoint_with_metrics(shortest, F.expr("count(*) AS n"))
    return shortest, metrics["n"]
