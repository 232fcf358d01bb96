"""Block-partitioned sparse matrix: entries are partitioned once and training shuffles only vectors.

Ids are hash-partitioned into blocks. Each entry is cached twice, in its row's block and in its
column's block. To update one side, every block receives one copy of each opposite-side vector that
its entries reference. This takes a single shuffle, with one message row per pair of source and
destination blocks. The entries of a hot id are salted across many blocks, and only their partial
sums are shuffled again. The entries of a popular id, such as a catalogue item, are co-located with
their opposite endpoints, so those endpoints' vectors need not be replicated.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.functions import block_tasks
from rankfactor.functions.block_tasks import (
    HOME_PHASE,
    PARCELS_SCHEMA,
    VECTORS_SCHEMA,
    Vectors,
)
from rankfactor.functions.update_rules import UpdateRule
from rankfactor.model import COLUMNS, ROWS, stack_sides
from rankfactor.operators.graph import OPPOSITE_ENDPOINT
from rankfactor.operators.pinned import DEGREE_COLUMN_BY_ENDPOINT, ProfiledGraph
from rankfactor.plans.lineage import RollingCheckpointer, cached
from rankfactor.plans.sessions import create_iteration_session, moved
from rankfactor.plans.sizing import (
    MAX_PARTITIONS,
    MAX_TASK_VALUES,
    MIN_TASK_ROWS,
    choose_num_partitions,
    setting,
)
from rankfactor.plans.skew import MAX_HOT_KEYS, HotKeys

_ENDPOINT_COLUMNS = ("src", "dst")
_ITERATIONS_PER_CHECKPOINT = 5
# If a hot id spans more blocks than this, its partial sums are aggregated in two stages.
_MERGED_AT_ONCE = 32
# A popular id has more than this many entries per block.
_HOT_IDS_PER_BLOCK = 32
# Approximate memory per entry while packing a block, measured in vector values.
_VALUES_PER_PACKED_ENTRY = 12


class BlockedMatrix:
    """Block-partitioned ``src, dst, weight`` entries. Create instances with :func:`blocked`.

    An optional integer column ``part`` splits the entries into subsets that are used separately,
    such as training and validation sets. With ``shared_roles``, each id has one vector, stored on
    side W, for both its row and column roles. State DataFrames belong to the iteration session.
    """

    def __init__(
        self,
        entries: DataFrame,
        graph: ProfiledGraph,
        shared_roles: bool,
        sums_per_value: float,
    ):
        self._graph = graph
        self._shared_roles = shared_roles
        self._side_at = {"src": ROWS, "dst": ROWS if shared_roles else COLUMNS}
        self._partitions = min(graph.partitions, MAX_PARTITIONS)
        self.blocks = graph.partitions
        self.n_ids = graph.n_vertices
        self.n_entries = graph.n_edges
        self.typical_weight = graph.total_weight / max(graph.n_edges, 1) or 1.0
        self._spark = entries.sparkSession
        self._session = create_iteration_session(self._spark, self._partitions)
        self._layout = RollingCheckpointer()
        self._hot_steps = RollingCheckpointer()
        self._popular = {
            endpoint: self._find_popular(endpoint, sums_per_value)
            for endpoint in _ENDPOINT_COLUMNS
        }
        self.packed = self._layout.add(self._pack(moved(entries, self._session)))

    def ids(self) -> DataFrame:
        """Return ``side, id, n_entries`` for every vector that has entries."""
        vertices = self._graph.vertices
        if self._shared_roles:
            n_entries_sql = "out_degree + in_degree AS n_entries"
            return vertices.selectExpr(f"'{ROWS}' AS side", "id", n_entries_sql)
        sides = (
            vertices.selectExpr(
                "id", f"{DEGREE_COLUMN_BY_ENDPOINT[endpoint]} AS n_entries"
            )
            for endpoint in _ENDPOINT_COLUMNS
        )
        return stack_sides(*sides).filter("n_entries > 0")

    def start(self, factors: Column) -> DataFrame:
        """Initialize the training state from a vector expression over ``side`` and ``id``."""
        return self._routes().select("side", "id", factors.alias("factors"), "routes")

    def start_from(self, vectors: DataFrame) -> DataFrame:
        """Initialize the state from ``side, id, factors``, which must cover all entries."""
        routed_vectors = self._routes().join(
            vectors.select("side", "id", "factors"), ["side", "id"]
        )
        return routed_vectors.selectExpr(
            "side", "id", "CAST(factors AS ARRAY<DOUBLE>)", "routes"
        )

    def hand_back(self, result: DataFrame) -> DataFrame:
        """Rebind a result from the iteration session to the caller's session."""
        return moved(result, self._spark)

    def discard(self) -> None:
        """Release the layout and step checkpoints. Only materialized states remain readable."""
        self._layout.discard()
        self._hot_steps.discard()

    def move(
        self, state: DataFrame, endpoint: str, rule: UpdateRule, part: int = 0
    ) -> DataFrame:
        """Update all vectors at ``endpoint`` simultaneously, using the entries in ``part``."""
        return self._run(state, [endpoint], rule, part)

    def iterate(self, state: DataFrame, rule: UpdateRule, part: int = 0) -> DataFrame:
        """Update the row vectors, then use their new values to update the column vectors."""
        return self._run(state, _ENDPOINT_COLUMNS, rule, part)

    def train(self, state: DataFrame, rule: UpdateRule, iterations: int) -> DataFrame:
        """Run the iterations eagerly and return the checkpointed state in the caller's session."""
        checkpointer = RollingCheckpointer()
        for remaining in range(
            iterations if self.n_entries else 1, 0, -_ITERATIONS_PER_CHECKPOINT
        ):
            state = checkpointer.add(
                self._run(
                    state,
                    _ENDPOINT_COLUMNS * min(remaining, _ITERATIONS_PER_CHECKPOINT),
                    rule,
                )
            )
        return self.hand_back(state)

    def errors(self, state: DataFrame, widths: list[int], part: int = 0) -> DataFrame:
        """Return ``model, n, rmse`` over ``part`` for each model concatenated in the vectors."""
        task = block_tasks.make_error_task(
            widths, self._side_at["src"], self._side_at["dst"]
        )
        phase = _phase_index(part, "src")
        messages = self._send(state, sum(widths), phase)
        partial_errors = self._apply(messages, phase, task, block_tasks.ERRORS_SCHEMA)
        return partial_errors.groupBy("model").agg(
            F.expr("sum(n) AS n"),
            F.expr("sqrt(try_divide(sum(squared_error), sum(n))) AS rmse"),
        )

    def _run(
        self,
        state: DataFrame,
        endpoints: Sequence[str],
        rule: UpdateRule,
        part: int = 0,
    ) -> DataFrame:
        """Update the vectors at each endpoint in order.

        A step without hot ids is lazy and emits the next step's messages directly.
        """
        messages = None
        for endpoint, next_endpoint in zip(endpoints, [*endpoints[1:], None]):
            phase = _phase_index(part, endpoint)
            sides = (
                self._side_at[endpoint],
                self._side_at[OPPOSITE_ENDPOINT[endpoint]],
            )
            if messages is None:
                messages = self._send(state, rule.k, phase)
            if hot_keys := HotKeys(
                self._graph.hubs(endpoint).slices | self._popular[endpoint].slices
            ):
                state = self._move_with_hubs(messages, phase, rule, sides, hot_keys)
                messages = None
            elif next_endpoint:
                emit = partial(
                    Vectors.to_parcels,
                    phase=_phase_index(part, next_endpoint),
                    blocks=self.blocks,
                )
                task = block_tasks.make_update_task(rule, sides, emit)
                messages = self._apply(messages, phase, task, PARCELS_SCHEMA)
            else:
                task = block_tasks.make_update_task(rule, sides, Vectors.to_rows)
                state = self._apply(messages, phase, task, VECTORS_SCHEMA)
        return state

    def _move_with_hubs(
        self,
        messages: DataFrame,
        phase: int,
        rule: UpdateRule,
        sides: tuple[str, str],
        hot_keys: HotKeys,
    ) -> DataFrame:
        task = block_tasks.make_cold_update_task(
            rule, sides, np.array(list(hot_keys.slices), np.int64)
        )
        vectors = self._apply(
            messages, phase, task, f"{VECTORS_SCHEMA}, pending BOOLEAN"
        )
        vectors = self._hot_steps.add(vectors)
        pending = vectors.filter("pending").drop("pending")
        if (
            n_partials := min(max(hot_keys.slices.values()), self.blocks)
        ) > _MERGED_AT_ONCE:
            partial_merge = block_tasks.merge_hot_task(rule, sides[0], finish=False)
            salted = pending.withColumn(
                "salt", F.spark_partition_id() % math.isqrt(n_partials)
            )
            salted = salted.repartition("id", "salt").drop("salt")
            pending = salted.mapInArrow(partial_merge, VECTORS_SCHEMA)
        final_merge = block_tasks.merge_hot_task(rule, sides[0], finish=True)
        pending_by_id = pending.repartition(
            min(len(hot_keys.slices), self._partitions), "id"
        )
        return (
            vectors.filter("NOT pending")
            .drop("pending")
            .union(pending_by_id.mapInArrow(final_merge, VECTORS_SCHEMA))
        )

    def _home(self, key: str) -> str:
        return f"int(pmod(xxhash64({key}), {self.blocks}))"

    def _find_popular(self, endpoint: str, sums_per_value: float) -> HotKeys:
        """Find ids whose per-block partial sums cost less to shuffle than their neighbor vectors."""
        degree_col = DEGREE_COLUMN_BY_ENDPOINT[endpoint]
        cost_per_id = self.blocks * (1 + sums_per_value)
        threshold = max(cost_per_id, self.blocks * _HOT_IDS_PER_BLOCK)
        max_copies = min(self.n_entries, self.blocks * self.n_ids)
        # Merging partial sums costs an extra write and read of all vectors.
        overhead = max(2 * self.n_ids, setting(self._spark, MIN_TASK_ROWS))
        if max_copies <= overhead or self._graph.highest_degree(endpoint) <= threshold:
            return HotKeys()
        candidates = self._graph.vertices.filter(F.col(degree_col) > threshold).select(
            "id", degree_col
        )
        degrees = dict(candidates.orderBy(F.desc(degree_col), "id").take(MAX_HOT_KEYS))
        savings = min(sum(degrees.values()), max_copies) - cost_per_id * len(degrees)
        return HotKeys(
            dict.fromkeys(degrees, self.blocks) if savings > overhead else {}
        )

    def _pack(self, entries: DataFrame) -> DataFrame:
        """Pack the entries into one row per route.

        A route is a (phase, block) pair, and a phase is a (part, endpoint) pair.
        """
        by_row, by_column = (
            self._placed(entries, endpoint).selectExpr(
                f"(2 * part + {_phase_index(0, endpoint)}) * {self.blocks} + block AS route",
                f"{endpoint} AS own",
                f"{OPPOSITE_ENDPOINT[endpoint]} AS other",
                "weight",
            )
            for endpoint in _ENDPOINT_COLUMNS
        )
        return (
            by_row.union(by_column)
            .repartitionById(self._partitions, "route")
            .groupBy("route")
            .applyInArrow(block_tasks.pack, block_tasks.PACKED_SCHEMA)
            .selectExpr("*", f"route % {self.blocks} AS block")
            .repartitionById(self._partitions, "block")
            .sortWithinPartitions("block")
        )

    def _placed(self, entries: DataFrame, endpoint: str) -> DataFrame:
        """Assign each entry the ``block`` where it contributes to its ``endpoint`` vector."""

        def colocate_with(df: DataFrame, partition_key: str) -> DataFrame:
            salted = self._graph.hubs(partition_key).salted(df, partition_key, "salt")
            return salted.selectExpr(
                "*", f"({self._home(partition_key)} + salt) % {self.blocks} AS block"
            )

        if not self._popular[endpoint]:
            return colocate_with(entries, endpoint)
        popular_entries, other_entries = self._popular[endpoint].separate(
            entries, endpoint
        )
        return colocate_with(other_entries, endpoint).unionByName(
            colocate_with(popular_entries, OPPOSITE_ENDPOINT[endpoint])
        )

    def _routes(self) -> DataFrame:
        """Build the ``side, id, routes`` routing table.

        Each vector has at most one route per phase and block.
        """
        row_side, column_side = (
            f"'{self._side_at[endpoint]}'" for endpoint in _ENDPOINT_COLUMNS
        )
        is_row_phase = f"route DIV {self.blocks} % 2 = {_phase_index(0, 'src')}"
        required_ids = self.packed.selectExpr(
            "route",
            f"stack(2, IF({is_row_phase}, {row_side}, {column_side}), own_ids,"
            f" IF({is_row_phase}, {column_side}, {row_side}), other_ids) AS (side, ids)",
        )
        remote_route = f"IF(route % {self.blocks} = {self._home('id')}, NULL, route)"
        home_route = f"{HOME_PHASE * self.blocks} + {self._home('id')}"
        return (
            required_ids.selectExpr("side", "explode(ids) AS id", "route")
            .repartition("side", "id")
            .groupBy("side", "id")
            .agg(
                F.expr(
                    f"concat(array({home_route}), collect_list({remote_route})) AS routes"
                )
            )
        )

    def _send(self, state: DataFrame, k: int, phase: int) -> DataFrame:
        return state.mapInArrow(
            block_tasks.make_send_task(k, phase, self.blocks), PARCELS_SCHEMA
        )

    def _apply(
        self, messages: DataFrame, phase: int, task: block_tasks.BlockTask, schema: str
    ) -> DataFrame:
        """Cogroup a phase's entries with the vectors each block owns or reads, and run ``task``."""
        vectors = messages.repartitionById(self._partitions, "block")
        entries = self.packed.filter(f"route DIV {self.blocks} = {phase}")
        return (
            entries.groupBy("block")
            .cogroup(vectors.groupBy("block"))
            .applyInArrow(task, schema)
        )


@contextmanager
def blocked(
    entries: DataFrame,
    k: int,
    shared_roles: bool = False,
    partitions: int | None = None,
    n_sums: int | None = None,
) -> Iterator[BlockedMatrix]:
    """Partition and cache a matrix for vectors of length ``k``.

    Checkpoint results before exiting the context. Pass the update rule's ``n_sums`` if it differs
    substantially from ``k``.
    """
    part = "int(part) AS part" if "part" in entries.columns else "0 AS part"
    with cached(
        entries.selectExpr("bigint(src)", "bigint(dst)", "double(weight)", part)
    ) as typed_entries:
        graph = ProfiledGraph(
            typed_entries, "abs(weight)", partitions, values_per_edge=k
        )
        sums_per_value = n_sums / k if n_sums else 1.0
        graph.partitions = max(
            _choose_block_count(graph, k, sums_per_value), partitions or 0
        )
        matrix = BlockedMatrix(typed_entries, graph, shared_roles, sums_per_value)
    with cached(matrix.packed):
        yield matrix


def _choose_block_count(graph: ProfiledGraph, k: int, sums_per_value: float) -> int:
    """Repeatedly halve the graph's block count while each block's vectors still fit in memory.

    The initial count assumes one vector per entry, but a popular id costs each block only one
    vector copy and one set of partial sums, regardless of its degree. Extra blocks would only
    multiply that cost and let fewer ids qualify as popular.
    """
    spark = graph.vertices.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_blocks = choose_num_partitions(spark, graph.n_edges, _VALUES_PER_PACKED_ENTRY)
    blocks, candidates = graph.partitions, []
    while min_blocks <= (half := math.ceil(blocks / (2 * cores)) * cores) < blocks:
        candidates.append(blocks := half)
    # Rounding up to a multiple of the core count can leave more than half of the blocks, which
    # saves too little to justify the extra memory.
    candidates = [blocks for blocks in candidates if 2 * blocks <= graph.partitions]
    if not candidates:
        return graph.partitions

    def fits_in_memory_sql(blocks: int, degree_col: str) -> str:
        threshold = math.ceil(blocks * max(1 + sums_per_value, _HOT_IDS_PER_BLOCK))
        # A block holds two copies of its own vectors: before and after the update.
        capacity = blocks * setting(spark, MAX_TASK_VALUES) // k - 2 * graph.n_vertices
        within_hot_key_limit = f"count_if({degree_col} > {threshold}) <= {MAX_HOT_KEYS}"
        return f"(sum(least({degree_col}, {threshold})) <= {capacity} AND {within_hot_key_limit})"

    fits_mask = graph.vertices.selectExpr(
        *(
            " OR ".join(
                fits_in_memory_sql(blocks, DEGREE_COLUMN_BY_ENDPOINT[endpoint])
                for endpoint in _ENDPOINT_COLUMNS
            )
            for blocks in candidates
        )
    ).first()
    return min(compress(candidates, fits_mask), default=graph.partitions)


def _phase_index(part: int, endpoint: str) -> int:
    return 2 * part + _ENDPOINT_COLUMNS.index(endpoint)
