"""Build verified links and connected components from shared keys, avoiding all-pairs comparison.

A similarity join indexes items by blocking keys, such that similar items share at least one. A
*posting* is a row ``key, item``, where ``item`` is a struct that starts with ``atypical`` (low for
items from which a group of variants derives) and ``id``, followed by any fields the filters need.

Thousands of near-duplicates may share keys, but finding their component does not require every
pair. Each item is therefore compared with a single leader first. After that, only items in
different components are paired, and keys whose items are all connected need no further work.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.operators.components import connected_components
from rankfactor.operators.graph import rename_for_endpoint
from rankfactor.plans.lineage import materialize, materialize_and_release_shuffles
from rankfactor.plans.sizing import MAX_TASK_ROWS, setting
from rankfactor.plans.skew import lookup_join

# Another leader pass is considered only while some key has more pending pairs than this.
_SMALL_PAIR_COUNT = 10_000


@dataclass(frozen=True)
class SimilarityJoin:
    """A filter-and-verify similarity join.

    ``may_link`` is a cheap, symmetric predicate on two items that share a key. For similar items
    it must hold under at least one of their keys. ``verify`` runs the exact check on pairs
    ``src, dst`` and adds the result as ``linked``. No pair is verified twice.
    """

    may_link: Callable[[Column, Column], Column]
    verify: Callable[[DataFrame], DataFrame]

    def links(self, postings: DataFrame) -> DataFrame:
        """Return every linked pair, with ``src < dst``."""
        unresolved = _find_cross_component_postings(
            postings.withColumn("component", F.col("item.id"))
        )
        return self.verify(self._all_pairs(unresolved)).filter("linked").drop("linked")

    def components(self, postings: DataFrame) -> DataFrame:
        """Return ``id, component`` per linked item, labelling each component with its lowest id."""
        unresolved = _find_cross_component_postings(
            postings.withColumn("component", F.col("item.id"))
        )
        components = unresolved.select("item.id", "component").limit(0)
        checked_pairs: list[DataFrame] = []

        def verify_and_merge(pairs: DataFrame) -> bool:
            """Verify the pairs, merge linked components, and return whether any link was found."""
            nonlocal components
            checked_pairs.append(materialize_and_release_shuffles(self.verify(pairs)))
            if checked_pairs[-1].filter("linked").isEmpty():
                return False
            links = (
                reduce(DataFrame.union, checked_pairs)
                .filter("linked")
                .select("src", "dst")
            )
            components = materialize(
                connected_components(links).select("id", "component")
            )
            return True

        # Repeat leader passes while they halve the pending pairs, then verify the rest in one pass.
        prev_n_pending = math.inf
        while verify_and_merge(self._leader_pairs(unresolved, checked_pairs)):
            unresolved = _find_cross_component_postings(
                _relabel_postings(unresolved, components)
            )
            outsiders = unresolved.filter("outsider")
            n_pending, max_pairs_per_key = outsiders.selectExpr(
                "sum(n_all)", "max(n_all * n_outside)"
            ).head()
            if not n_pending:
                return components
            if max_pairs_per_key <= _SMALL_PAIR_COUNT or 2 * n_pending > prev_n_pending:
                break
            prev_n_pending = n_pending
        verify_and_merge(
            _drop_checked_pairs(self._all_pairs(unresolved), checked_pairs)
        )
        return components

    def _leader_pairs(
        self, unresolved: DataFrame, checked_pairs: list[DataFrame]
    ) -> DataFrame:
        """Pair each outsider with the most typical leader it has not yet been compared with."""
        item, leader = F.col("item"), F.col("leader")
        candidates = unresolved.filter(
            F.col("outsider") & self.may_link(item, leader)
        ).select("item.id", "leader.atypical", *_canonical_pair_columns(item, leader))
        best = F.min(F.struct("atypical", "src", "dst")).alias("best")
        best_pairs = (
            _drop_checked_pairs(candidates, checked_pairs).groupBy("id").agg(best)
        )
        return best_pairs.select("best.src", "best.dst").distinct()

    def _all_pairs(self, unresolved: DataFrame) -> DataFrame:
        """Pair each outsider with every item in another component that passes ``may_link``.

        Both sides of the join are salted into a grid of tiles per key, to bound the work per task.
        """
        tile_size = math.isqrt(setting(unresolved.sparkSession, MAX_TASK_ROWS))
        with_grid = unresolved.withColumns(
            {
                "rows": F.ceil(F.col("n_outside") / tile_size),
                "columns": F.ceil(F.col("n_all") / tile_size),
            }
        )
        outsiders = with_grid.filter("outsider").selectExpr(
            "key",
            "pmod(xxhash64(item.id), rows) AS row",
            "explode(sequence(0L, columns - 1)) AS column",
            "item AS one",
            "component AS own_component",
        )
        all_items = with_grid.selectExpr(
            "key",
            "explode(sequence(0L, rows - 1)) AS row",
            "pmod(xxhash64(item.id), columns) AS column",
            "item AS other",
            "component",
            "outsider",
        )
        left, right = F.col("one"), F.col("other")
        return (
            outsiders.hint("shuffle_merge")
            .join(all_items, ["key", "row", "column"])
            .filter(
                F.expr("NOT outsider OR own_component < component")
                & self.may_link(left, right)
            )
            .select(*_canonical_pair_columns(left, right))
            .distinct()
        )


def join_pair_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add the columns of ``items`` to ``pairs`` as ``src_<name>`` and ``dst_<name>``.

    Items are large and later passes need few of them, so they are first filtered with a semi join.
    """
    pairs = materialize_and_release_shuffles(pairs)
    item_ids = materialize(
        pairs.selectExpr("explode(array(src, dst)) AS id").distinct()
    )
    items = items.join(item_ids, "id", "left_semi")
    return lookup_join(
        pairs,
        {endpoint: rename_for_endpoint(items, endpoint) for endpoint in ("src", "dst")},
    )


def _find_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Return the postings whose key is shared by more than one component.

    A key's ``leader`` is the most typical item of its largest component. Items in other components
    are flagged as ``outsider``. Per key, ``n_outside`` counts those and ``n_all`` counts all items.
    """
    component_stats = postings.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.min("item").alias("leader")
    )
    key_stats = (
        component_stats.groupBy("key")
        .agg(
            F.expr("sum(n) AS n_all"),
            F.expr("min(struct(-n, leader, component, n)) AS top"),
        )
        .selectExpr(
            "key",
            "n_all",
            "n_all - top.n AS n_outside",
            "top.leader",
            "top.component AS largest",
        )
        .filter("n_outside > 0")
    )
    joined = lookup_join(postings, {"key": key_stats}).withColumn(
        "outsider", F.expr("component != largest")
    )
    return materialize_and_release_shuffles(joined.drop("largest"))


def _relabel_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    labelled = postings.select("key", "item", "item.id").join(components, "id", "left")
    return materialize_and_release_shuffles(
        labelled.selectExpr("key", "item", "nvl(component, id) AS component")
    )


def _drop_checked_pairs(pairs: DataFrame, checked_pairs: list[DataFrame]) -> DataFrame:
    if not checked_pairs:
        return pairs
    return pairs.join(
        reduce(DataFrame.union, checked_pairs), ["src", "dst"], "left_anti"
    )


def _canonical_pair_columns(left: Column, right: Column) -> list[Column]:
    ids = left["id"], right["id"]
    return [F.least(*ids).alias("src"), F.greatest(*ids).alias("dst")]
