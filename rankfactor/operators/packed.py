"""Pack a large graph into arrays, so that a ranking step avoids per-edge and per-vertex rows.

Vertices are hash-partitioned into blocks, and the edges from one block to another form a tile. In
each step, a tile sends one value per vertex in a small vertex cover of its edges: either a partial
sum for a destination, or the score of a source whose edges are stored in the receiving block. The
order of these values is fixed up front, so no ids are shuffled. Tasks process one tile at a time,
which allows large blocks and therefore few messages.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions import walk_tasks
from rankfactor.functions.walk_tasks import ARRAYS_SCHEMA, N_METRICS, STATE_SCHEMA
from rankfactor.operators.pinned import CachedGraph
from rankfactor.plans.lineage import RollingCheckpointer, checkpoint
from rankfactor.plans.sessions import moved
from rankfactor.plans.sizing import (
    MAX_PARTITIONS,
    MAX_TASK_VALUES,
    MIN_PACKED_EDGES,
    choose_num_partitions,
    setting,
)

# Task memory estimates, in vector values. An edge is expensive only while its tile is being packed.
# Afterwards, assuming one message per two edges, it needs little for indices, weights and each walk.
_VALUES_PER_PACKED_EDGE = 16
_VALUES_PER_EDGE = 0.75
_VALUES_PER_WEIGHT = 1.5
_VALUES_PER_EDGE_AND_WALK = 0.5
_VALUES_PER_VERTEX = 8
_VALUES_PER_VERTEX_AND_WALK = 4
# Hub edges are salted into dedicated tiles, this many per endpoint and pair of blocks.
_HUB_SPLITS = 8


def should_pack_edges(graph: CachedGraph) -> bool:
    """Check that ids are non-null bigints and there are enough edges to amortise NumPy startup."""
    is_large = graph.n_edges >= setting(graph.session, MIN_PACKED_EDGES)
    return (
        is_large
        and not graph.has_null_id
        and dict(graph.vertices.dtypes)["id"] == "bigint"
    )


class PackedScores:
    """Tracks the scores of one or more random walks on a packed graph across steps.

    ``vertices`` holds the graph's vertices with their ``out_weight``. ``resets`` maps each score
    column to a SQL predicate that selects that walk's reset vertices.

    A step is linear with non-negative coefficients, so once a step increases no score, no later
    step will. The L1 change then equals the decrease in the total, and a step needs neither the old
    scores nor the individual sums of dangling vertices. With ``last_only`` these are no longer
    shuffled, and reading the scores recomputes the last step in full.
    """

    def __init__(
        self,
        graph: CachedGraph,
        vertices: DataFrame,
        resets: dict[str, str],
        last_only: bool = False,
    ):
        self._columns = list(resets)
        self._last_only = last_only
        pack_partitions = choose_num_partitions(
            graph.session, graph.n_edges, _VALUES_PER_PACKED_EDGE
        )
        self._blocks = max(
            _choose_num_blocks(graph, len(resets)),
            math.ceil(math.sqrt(pack_partitions)),
        )
        self._trail = RollingCheckpointer()
        vertices = moved(vertices, graph.session).selectExpr(
            "*", f"{self._home('id')} AS block"
        )
        self._vertices = vertices.withColumns(
            {name: F.expr(f"double({name})") for name in resets}
        )
        vertex_attrs = self._vertices.selectExpr(
            "block",
            "id",
            "out_weight",
            *(f"{name} AS scores_{i}" for i, name in enumerate(resets)),
            *(
                f"{condition} AS resets_{i}"
                for i, condition in enumerate(resets.values())
            ),
        )
        tiles = (
            self._tiled(graph)
            .repartition(min(pack_partitions, MAX_PARTITIONS), "tile")
            .groupBy("tile")
        )
        packed = tiles.applyInArrow(
            walk_tasks.make_pack_task(self._blocks), ARRAYS_SCHEMA
        )
        index_task = walk_tasks.make_index_task(len(resets), self._blocks)
        indexed = self._apply(
            self._by_block(vertex_attrs), packed, index_task, ARRAYS_SCHEMA
        )
        indexed = checkpoint(self._by_block(indexed).sortWithinPartitions("block"))
        self.layout = graph.keep(indexed.filter("name != 'scores'"))
        self._state = self._full_state = self._trail.add(
            indexed.filter("name = 'scores'")
        )
        self._all_fall = False
        self.step({})

    def step(self, rules: dict[str, tuple[float, float]]) -> dict[str, list[float]]:
        """Advance the score columns in ``rules`` by one step.

        Each rule holds the probability of following an edge and the reset mass per vertex.
        Returns each column's L1 change, total score, and total score on dangling vertices.
        """
        rules_by_index = {
            self._columns.index(name): rule for name, rule in rules.items()
        }
        task = walk_tasks.make_step_task(
            len(self._columns), self._blocks, rules_by_index
        )
        all_active = len(rules) == len(self._columns)
        if self._last_only and self._all_fall and all_active:
            self._full_state = self._apply(self.layout, self._state, task, STATE_SCHEMA)
            _, total, dangling_mass, pending, _ = self._run(
                task, self._state.filter("name = 'sums'")
            )
            deferred_mass = self._pending * [rules[name][0] for name in self._columns]
            total = total + deferred_mass
            dangling_mass = dangling_mass + deferred_mass
            l1_change = np.abs(self._total - total)
        else:
            arrays = self._full_state.select(self.layout.columns)
            l1_change, total, dangling_mass, pending, increases = self._run(
                task, arrays
            )
            self._full_state, self._all_fall = (
                self._state,
                all_active and not increases.any(),
            )
        self._total, self._pending = total, pending
        return dict(
            zip(
                self._columns,
                np.column_stack([l1_change, total, dangling_mass]).tolist(),
            )
        )

    def vertices(self) -> DataFrame:
        """Return the vertices with their current scores.

        The result is valid until two more steps have run, or until the next with ``last_only``.
        """
        scores = self._full_state.filter("name = 'scores'")
        task = walk_tasks.make_unpack_task(self._columns)
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in self._vertices.drop("block").dtypes
        )
        return self._apply(self._by_block(self._vertices), scores, task, schema)

    def _run(self, task: walk_tasks.BlockTask, arrays: DataFrame) -> np.ndarray:
        """Run one step from ``arrays`` and return its metrics, shaped ``(N_METRICS, n_walks)``."""
        metric_sums = [
            F.sum(F.get("figures", i)) for i in range(N_METRICS * len(self._columns))
        ]
        self._state, metrics = self._trail.add_and_measure(
            self._apply(self.layout, arrays, task, STATE_SCHEMA),
            F.array(metric_sums).alias("figures"),
            keep=self.layout.columns,
        )
        return np.reshape(metrics["figures"], (-1, N_METRICS)).T

    def _home(self, key: str) -> str:
        return f"int(pmod(xxhash64({key}), {self._blocks}))"

    def _tiled(self, graph: CachedGraph) -> DataFrame:
        """Assign each edge to a ``tile``, salting hub edges to reduce skew."""

        def assign_tiles(df: DataFrame, salt_sql: str) -> DataFrame:
            salted_dst_block = (
                f"bigint({salt_sql}) * {self._blocks} + {self._home('dst')}"
            )
            tile_sql = f"({salted_dst_block}) * {self._blocks} + {self._home('src')}"
            return df.selectExpr("src", "dst", "weight", f"{tile_sql} AS tile")

        edges = graph.weighted().selectExpr(
            "bigint(src) AS src", "bigint(dst) AS dst", "weight"
        )
        edges = edges.filter("weight IS NOT NULL")
        hub_tiles = []
        if hubs := graph.hubs("src"):
            hub_out_edges, edges = hubs.separate(edges, "src")
            hub_out_edges = hub_out_edges.groupBy("src", "dst").agg(
                F.sum("weight").alias("weight")
            )
            hub_tiles.append(
                assign_tiles(hub_out_edges, f"1 + 2 * pmod(hash(dst), {_HUB_SPLITS})")
            )
        if hubs := graph.hubs("dst"):
            hub_in_edges, edges = hubs.separate(edges, "dst")
            hub_tiles.append(
                assign_tiles(hub_in_edges, f"2 + 2 * pmod(hash(src), {_HUB_SPLITS})")
            )
        return reduce(DataFrame.union, hub_tiles, assign_tiles(edges, "0"))

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(min(self._blocks, MAX_PARTITIONS), "block")

    def _apply(
        self,
        partitioned: DataFrame,
        arrays: DataFrame,
        task: walk_tasks.BlockTask,
        schema: str,
    ) -> DataFrame:
        """Cogroup rows already partitioned by block with ``arrays`` and run ``task`` per block."""
        cogrouped = partitioned.groupBy("block").cogroup(
            self._by_block(arrays).groupBy("block")
        )
        return cogrouped.applyInArrow(task, schema)


def _choose_num_blocks(graph: CachedGraph, n_walks: int) -> int:
    """Return the smallest block count that fits each block in a task and keeps the cores busy.

    Using more blocks would increase shuffle volume.
    """
    cores = graph.session.sparkContext.defaultParallelism
    values_per_edge = _VALUES_PER_EDGE + _VALUES_PER_WEIGHT * graph.is_weighted
    n_values = max(
        graph.n_edges * (values_per_edge + _VALUES_PER_EDGE_AND_WALK * n_walks),
        graph.n_vertices * (_VALUES_PER_VERTEX + _VALUES_PER_VERTEX_AND_WALK * n_walks),
    )
    n_blocks = math.ceil(n_values / setting(graph.session, MAX_TASK_VALUES))
    if n_blocks > cores:
        n_blocks = math.ceil(n_blocks / cores) * cores
    return max(n_blocks, min(graph.partitions, cores), graph.min_partitions)
