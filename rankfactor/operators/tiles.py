"""Dot products between two DataFrames of vectors, using tiled matrix multiplication.

The query-by-candidate grid is partitioned into tiles of bounded size, and each vector is shuffled
to every tile in its grid row or column. Neither side is broadcast, so both can be arbitrarily
large. Top-N search keeps only each query's best matches per tile, so the full cross join is never
materialized. Vectors can also be grouped into cells, in which case a query is scored only against
candidates in the same cell.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.functions import tile_tasks
from rankfactor.plans.lineage import materialize
from rankfactor.plans.ordering import top_per_group
from rankfactor.plans.parallel import run_concurrently
from rankfactor.plans.sizing import (
    MAX_TASK_ROWS,
    MAX_TASK_VALUES,
    choose_num_partitions,
    setting,
)
from rankfactor.plans.skew import lookup_join

LIST_COLUMNS = ["query", "place", "candidate", "score"]

_TILE_KEY = ("cell", "band", "strip")
# Scoring this many pairs within a tile costs about as much as processing one Spark row.
_PAIRS_PER_ROW = 100
# Fraction of a task's memory budget available to each side of a tile.
_TILE_SIDE_BUDGET_FRACTION = 1 / 16


class Tiling:
    """A partitioning of the query-by-candidate grid into tiles, based on each side's row count."""

    def __init__(
        self,
        spark: SparkSession,
        sizes: tuple[int, int],
        k: int,
        pairs_per_row: int = _PAIRS_PER_ROW,
    ):
        cost_in_rows = math.prod(sizes) / pairs_per_row + sum(sizes)
        self._partitions = choose_num_partitions(spark, math.ceil(cost_in_rows))
        max_pairs = (
            min(cost_in_rows / self._partitions, setting(spark, MAX_TASK_ROWS))
            * pairs_per_row
        )
        self._height, self._width = _choose_grid_shape(
            *sizes, max(max_pairs, 1), _max_tile_side(spark, k)
        )

    @property
    def is_one_strip(self) -> bool:
        """Whether each query is scored against all of its candidates in a single tile."""
        return self._width == 1

    def apply(
        self,
        task: Callable,
        schema: str,
        queries: DataFrame,
        candidates: DataFrame,
        barred: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``task`` on every tile of ``queries`` by ``candidates`` (both ``id, factors``)."""
        rows = _union_with_roles(
            assign_single_cell(queries), assign_single_cell(candidates), barred
        )
        tiles = _replicate_to_tiles(rows, str(self._height), str(self._width))
        tiles = tiles.selectExpr("*", f"band * {self._width} + strip AS tile").drop(
            *_TILE_KEY
        )
        by_tile = tiles.repartitionById(self._partitions, "tile").groupBy("tile")
        return by_tile.applyInArrow(task, schema)


def all_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query, candidate, score`` for every pair from two ``id, factors`` DataFrames."""
    tiling = Tiling(
        queries.sparkSession, _sizes(queries, candidates), k, pairs_per_row=1
    )
    task = tile_tasks.make_all_products_task(k)
    return tiling.apply(task, tile_tasks.PRODUCTS_SCHEMA, queries, candidates)


def top_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n: int,
    barred: DataFrame | None = None,
    skip_self: bool = False,
) -> DataFrame:
    """Return ``query, place, candidate, score`` for each query's exact top ``n`` candidates.

    Scores are compared to nine decimal places, with ties broken by lowest candidate id. ``barred``
    lists ``query, candidate`` pairs to exclude; ``skip_self`` also excludes a query's own id.
    """
    tiling = Tiling(queries.sparkSession, _sizes(queries, candidates), k)
    task = tile_tasks.make_top_products_task(k, n, skip_self)
    top_n = tiling.apply(
        task, tile_tasks.TOP_PRODUCTS_SCHEMA, queries, candidates, barred
    )
    if not tiling.is_one_strip:
        top_n = top_per_group(top_n, ["query"], [F.desc("level"), "candidate"], n)
    return top_n.select(LIST_COLUMNS)


def top_products_by_cell(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n: int,
    barred: DataFrame | None = None,
    skip_self: bool = False,
) -> DataFrame:
    """Like :func:`top_products` for ``cell, id, factors``, searching only a query's assigned cells.

    The number of cells is unbounded, so those too large for one tile are tracked in a table.
    """
    spark = queries.sparkSession
    max_side = min(
        _max_tile_side(spark, k),
        math.sqrt(setting(spark, MAX_TASK_ROWS) * _PAIRS_PER_ROW),
    )
    grid_shapes = (
        _union_with_roles(queries, candidates)
        .groupBy("cell")
        .agg(
            F.expr(
                f"int(ceil(count_if(role = {tile_tasks.QUERY}) / {max_side})) AS height"
            ),
            F.expr(
                f"int(ceil(count_if(role = {tile_tasks.CANDIDATE}) / {max_side})) AS width"
            ),
        )
    )
    oversized_cells = materialize(
        grid_shapes.filter("least(height, width) > 0 AND greatest(height, width) > 1")
    )
    rows = _union_with_roles(queries, candidates, barred).join(
        oversized_cells, "cell", "left"
    )
    tiles = _replicate_to_tiles(rows, "coalesce(height, 1)", "coalesce(width, 1)").drop(
        "height", "width"
    )
    task = tile_tasks.make_top_products_task(k, n, skip_self)
    top_n_per_tile = tiles.groupBy(*_TILE_KEY).applyInArrow(
        task, tile_tasks.TOP_PRODUCTS_SCHEMA
    )
    return top_per_group(
        top_n_per_tile, ["query"], [F.desc("score"), "candidate"], n
    ).select(LIST_COLUMNS)


def assign_single_cell(vectors: DataFrame) -> DataFrame:
    """Assign every ``id, factors`` row to cell 0."""
    return vectors.selectExpr("0L AS cell", "bigint(id)", "factors")


def _union_with_roles(
    queries: DataFrame, candidates: DataFrame, barred: DataFrame | None = None
) -> DataFrame:
    """Union queries, candidates and excluded pairs, keyed by cell and tagged with a ``role``."""
    rows_by_role = {tile_tasks.QUERY: queries, tile_tasks.CANDIDATE: candidates}
    if barred is not None:
        # Keep only pairs that will be scored, so a tile never has more exclusions than scores.
        exclusions = barred.selectExpr(
            "bigint(query) AS id", "bigint(candidate) AS barred"
        ).distinct()
        exclusions = lookup_join(
            exclusions, {"barred": candidates.selectExpr("id AS barred", "cell")}
        )
        exclusions = exclusions.join(queries, ["cell", "id"], "left_semi")
        # Arrow writes long runs of empty lists much faster than long runs of null ones.
        rows_by_role[tile_tasks.BARRED_PAIR] = exclusions.withColumn(
            "factors", F.array()
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (rows.withColumn("role", F.lit(role)) for role, rows in rows_by_role.items()),
    )


def _replicate_to_tiles(rows: DataFrame, height: str, width: str) -> DataFrame:
    """Replicate queries across a grid row (``band``) and candidates down a column (``strip``)."""
    is_query = f"role = {tile_tasks.QUERY}"
    is_candidate = f"role = {tile_tasks.CANDIDATE}"
    candidate_key = "coalesce(barred, id)" if "barred" in rows.columns else "id"
    axes = ("band", is_candidate, "id", height), (
        "strip",
        is_query,
        candidate_key,
        width,
    )
    for axis, should_replicate, key, size in axes:
        indices_sql = f"IF({should_replicate}, sequence(0, {size} - 1), array(pmod(hash({key}), {size})))"
        rows = rows.selectExpr("*", f"explode({indices_sql}) AS {axis}")
    return rows


def _sizes(queries: DataFrame, candidates: DataFrame) -> tuple[int, int]:
    return tuple(
        run_concurrently(queries.sparkSession, queries.count, candidates.count)
    )


def _max_tile_side(spark: SparkSession, k: int) -> float:
    return max(
        setting(spark, MAX_TASK_VALUES) * _TILE_SIDE_BUDGET_FRACTION / max(k, 1), 1
    )


def _choose_grid_shape(
    n_queries: float, n_candidates: float, max_pairs: float, max_side: float
) -> tuple[int, int]:
    """Split tiles until they fit the limits, halving the longer side to minimize replication."""
    height = width = 1
    while True:
        tile_height = n_queries / height
        tile_width = n_candidates / width
        if (
            tile_height * tile_width <= max_pairs
            and max(tile_height, tile_width) <= max_side
        ):
            return height, width
        height, width = (
            (2 * height, width) if tile_height >= tile_width else (height, 2 * width)
        )
