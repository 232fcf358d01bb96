"""Partition and cache a graph's edges once, so that iterations shuffle only vertex values."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.operators.graph import OPPOSITE_ENDPOINT, explode_edge_endpoints
from rankfactor.plans.lineage import checkpoint_with_metrics
from rankfactor.plans.sessions import create_iteration_session, moved
from rankfactor.plans.sizing import choose_num_partitions
from rankfactor.plans.skew import SALT, HotKeys, hot_key_threshold

DEGREE_COLUMN_BY_ENDPOINT = {"src": "out_degree", "dst": "in_degree"}


class ProfiledGraph:
    """Graph statistics used to plan partitioning: sizes, hot keys and a partition count.

    ``vertices`` has columns ``id, out_degree, in_degree, out_weight, in_weight``. The weights are
    sums of the SQL expression ``weight`` over the edges. ``partitions`` is only a lower bound.
    """

    def __init__(
        self,
        edges: DataFrame,
        weight: str,
        partitions: int | None = None,
        values_per_edge: int = 0,
    ):
        self._spark = edges.sparkSession
        endpoints = explode_edge_endpoints(edges, f"double({weight}) AS weight")
        self.vertices, self._sizes = checkpoint_with_metrics(
            endpoints.groupBy("id").agg(
                F.expr("count_if(outgoing) AS out_degree"),
                F.expr("count_if(NOT outgoing) AS in_degree"),
                F.expr("sum(IF(outgoing, weight, 0)) AS out_weight"),
                F.expr("sum(IF(outgoing, 0, weight)) AS in_weight"),
            ),
            F.expr("count(*) AS vertices"),
            F.expr("count(id) AS ids"),
            F.expr("coalesce(sum(out_degree), 0) AS edges"),
            F.expr("coalesce(sum(out_weight), 0) AS weight"),
            F.expr("coalesce(max(out_degree), 0) AS out_degree"),
            F.expr("coalesce(max(in_degree), 0) AS in_degree"),
        )
        self.n_vertices: int = self._sizes["vertices"]
        self.has_null_id: bool = self._sizes["ids"] < self.n_vertices
        self.n_edges: int = self._sizes["edges"]
        self.total_weight: float = self._sizes["weight"]
        required_partitions = choose_num_partitions(
            self._spark, self.n_edges, values_per_edge
        )
        self.min_partitions = partitions or 0
        self.partitions = max(required_partitions, self.min_partitions)
        self._hubs: dict[str, HotKeys] = {}

    def highest_degree(self, endpoint: str) -> int:
        """Return the maximum out-degree for ``src``, or the maximum in-degree for ``dst``."""
        return self._sizes[DEGREE_COLUMN_BY_ENDPOINT[endpoint]]

    def hubs(self, endpoint: str) -> HotKeys:
        """Return the hot keys of ``endpoint``: vertices with too many edges for one task."""
        if endpoint not in self._hubs:
            degree_column = DEGREE_COLUMN_BY_ENDPOINT[endpoint]
            threshold = hot_key_threshold(self._spark, self.n_edges, self.partitions)
            self._hubs[endpoint] = (
                HotKeys.counted(self.vertices, "id", degree_column, threshold)
                if self.highest_degree(endpoint) > threshold
                else HotKeys()
            )
        return self._hubs[endpoint]


class CachedGraph(ProfiledGraph):
    """Cached edges partitioned by join key, with hot keys salted. Create with :func:`pinned`.

    The graph's DataFrames, and any derived from them, belong to a dedicated iteration ``session``.
    """

    def __init__(self, edges: DataFrame, weight: str, partitions: int | None):
        super().__init__(edges, weight, partitions)
        self.session = create_iteration_session(self._spark, self.partitions)
        self.vertices = moved(self.vertices, self.session)
        self._edges = moved(edges, self.session)
        self._weight = weight
        self.is_weighted = weight != "1"
        self._layouts: dict[tuple[str, bool], DataFrame] = {}
        self._cached: list[DataFrame] = []

    def weighted(self) -> DataFrame:
        """Return the edges as ``src, dst, weight``."""
        return self._edges.selectExpr("src", "dst", f"double({self._weight}) AS weight")

    def keep(self, partitioned_edges: DataFrame) -> DataFrame:
        """Persist ``partitioned_edges`` until the graph is released."""
        self._cached.append(partitioned_edges)
        return partitioned_edges.persist()

    def join_pairs(self, values: DataFrame, endpoint: str = "src") -> DataFrame:
        """Join ``values`` to ``src, dst, weight`` on ``endpoint``, with parallel edges summed."""
        return self._join(values, endpoint, merged=True)

    def join_edges(self, values: DataFrame, endpoint: str = "src") -> DataFrame:
        """Join ``values`` to the original, unaggregated edges on ``endpoint``."""
        return self._join(values, endpoint, merged=False)

    def hand_back(self, result: DataFrame) -> DataFrame:
        """Rebind ``result`` from the iteration session to the caller's session."""
        return moved(result, self._spark)

    def release(self) -> None:
        """Unpersist the cached edges."""
        while self._cached:
            self._cached.pop().unpersist()
        self._layouts.clear()

    def _join(self, values: DataFrame, endpoint: str, merged: bool) -> DataFrame:
        if (endpoint, merged) not in self._layouts:
            self._layouts[endpoint, merged] = self._lay_out(endpoint, merged)
        hot_keys = self.hubs(endpoint)
        joined = self._layouts[endpoint, merged].join(
            hot_keys.replicate(values, endpoint), hot_keys.join_keys(endpoint)
        )
        return joined.drop(SALT) if hot_keys else joined

    def _lay_out(self, endpoint: str, merged: bool) -> DataFrame:
        hot_keys = self.hubs(endpoint)
        join_keys = hot_keys.join_keys(endpoint)
        edges = self.weighted() if merged else self._edges
        edges = hot_keys.scatter(edges, endpoint).repartition(
            self.partitions, *join_keys
        )
        if merged:
            edges = edges.groupBy(*join_keys, OPPOSITE_ENDPOINT[endpoint]).agg(
                F.sum("weight").alias("weight")
            )
        return self.keep(edges.sortWithinPartitions(*join_keys))


@contextmanager
def pinned(
    edges: DataFrame, weight: str = "1", partitions: int | None = None
) -> Iterator[CachedGraph]:
    """Cache a graph within a ``with`` block. Results must be checkpointed before it exits.

    ``weight`` is a SQL expression over the edges. The partition count scales with the edge count,
    with ``partitions`` as a lower bound.
    """
    graph = CachedGraph(edges, weight, partitions)
    try:
        yield graph
    finally:
        graph.release()
