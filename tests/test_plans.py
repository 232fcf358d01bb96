"""Tests for physical plans, skew handling, partition sizing and session side effects."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rankfactor.functions import block_tasks
from rankfactor.functions.update_rules import GradientStep
from rankfactor.operators.blocked import blocked
from rankfactor.operators.nmf import initial_vector
from rankfactor.operators.pagerank import pagerank
from rankfactor.operators.pinned import pinned
from rankfactor.plans import lineage
from rankfactor.plans.lineage import CHECKPOINT_DIR, new_scratch_path, get_shared_root
from rankfactor.plans.ordering import with_row_number, top_per_group
from rankfactor.plans.sizing import MAX_TASK_VALUES, choose_num_partitions
from rankfactor.plans.skew import HotKeys, lookup_join
from rankfactor.queries import evaluation, graph, models
from tests.support import (
    SMALL_TASK_CONF,
    collect_by_id,
    get_executed_plan,
    session_settings,
)

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """A single partition of skewed edges, a third of which duplicate one edge between hot keys."""
    return spark.range(0, ROWS, 1, 1).selectExpr(
        "IF(id % 3 = 0 OR id % 7 = 0, 0, id % 500) AS src",
        "IF(id % 3 = 0 OR id % 5 = 0, 1, id % 499) AS dst",
        "0.5D AS weight",
    )


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, tiny_tasks, skewed, how):
    edges_df = skewed.withColumn("src", F.expr("nullif(src, 2)"))
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS src", "-id AS value")
    salted = lookup_join(edges_df, {"src": lookup_df}, how)
    assert re.search(r"SortMergeJoin \[src#\w+, _salt", get_executed_plan(salted))
    assert Counter(salted.collect()) == Counter(
        edges_df.join(lookup_df, "src", how).collect()
    )


def test_lookup_join_balances_hot_key_with_duplicate_rows(spark, tiny_tasks, skewed):
    assert list(HotKeys.sampled(skewed, "src").slices) == [0]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_partition_fraction(
                lookup_join(skewed, {"src": spark.range(500).toDF("src")})
            )
            < 0.25
        )


def test_salting_is_independent_of_row_order(skewed):
    def count_salted_rows(df):
        return Counter(
            HotKeys({0: 9}).salted(df.checkpoint(), "src").repartition(3).collect()
        )

    assert count_salted_rows(skewed) == count_salted_rows(
        skewed.sortWithinPartitions("dst")
    )


@pytest.mark.parametrize("end", ["src", "dst"])
def test_pinned_graph_spreads_hubs_across_partitions(tiny_tasks, skewed, end):
    with pinned(skewed) as layout:
        joined = layout.join_edges(layout.vertices.selectExpr(f"id AS {end}"), end)
        assert joined.count() == ROWS
        assert largest_partition_fraction(joined) < 0.25


def test_pinned_edges_join_checkpointed_values_without_shuffle(skewed):
    with pinned(skewed) as layout:
        values = layout.vertices.selectExpr("id AS src").repartition("src").checkpoint()
        assert "ENSURE_REQUIREMENTS" not in get_executed_plan(layout.join_pairs(values))


def test_pagerank_shuffles_once_per_iteration(skewed, monkeypatch):
    shuffle_counts = []
    original_checkpoint = lineage.checkpoint

    def count_shuffles_and_checkpoint(df):
        shuffle_counts.append(get_executed_plan(df).count("ENSURE_REQUIREMENTS"))
        return original_checkpoint(df)

    monkeypatch.setattr(lineage, "checkpoint", count_shuffles_and_checkpoint)
    pagerank(skewed, max_iter=4, tol=0)
    assert shuffle_counts[-4:] == [1, 1, 1, 1]


def test_training_half_step_needs_only_one_vector_shuffle(skewed):
    with blocked(skewed, k=2) as matrix:
        state = matrix.start(initial_vector(2, seed=0)).checkpoint()
        assert (
            get_executed_plan(
                matrix.move(state, "src", GradientStep(2, 0.01, 0.1))
            ).count("Exchange")
            == 1
        )


def test_matrix_blocks_are_balanced_despite_hot_keys(tiny_tasks, skewed):
    with blocked(skewed, k=2) as matrix:
        sizes = matrix.packed.selectExpr("length(weights) / 8 AS n").collect()
    assert sum(row.n for row in sizes) == 2 * ROWS
    assert max(row.n for row in sizes) < 0.25 * ROWS


def test_user_vectors_are_not_replicated_to_hot_item_blocks(spark, tiny_tasks):
    n_blocks = max(8, spark.sparkContext.defaultParallelism)
    n_users = 40 * n_blocks
    n_items = 24
    step = GradientStep(1, 0.001, 0.1)
    ratings = spark.range(n_users * n_items).selectExpr(
        f"id DIV {n_items} AS src", f"-1 - id % {n_items} AS dst", "1.5D AS weight"
    )
    with blocked(ratings, k=1, partitions=n_blocks) as matrix:
        state = matrix.start(F.array(F.lit(1.0)))
        assert state.filter("side = 'W' AND size(routes) > 1").count() == 0
        updated = collect_by_id(matrix.move(state, "dst", step), "factors")
    expected = [0.9999 + 0.001 * n_users * 0.5] * n_items + [1.0] * n_users
    assert [updated[key][0] for key in sorted(updated)] == pytest.approx(expected)


def test_block_count_depends_on_vectors_not_entries(spark):
    cores = max(2, spark.sparkContext.defaultParallelism)
    n_users = 1000 * cores
    n_items = 16
    k = 100
    max_task_values = 400_000
    ratings = spark.range(n_users * n_items).selectExpr(
        f"id DIV {n_items} AS src", f"-1 - id % {n_items} AS dst", "1D AS weight"
    )
    settings = SMALL_TASK_CONF | {MAX_TASK_VALUES: str(max_task_values)}
    with session_settings(spark, settings), blocked(ratings, k) as matrix:
        max_vectors = matrix.packed.selectExpr(
            "max(size(own_ids) + size(other_ids))"
        ).first()[0]
    assert matrix.blocks == cores
    assert max_vectors * k < max_task_values


def test_requested_partition_count_is_a_lower_bound(tiny_tasks, skewed):
    with blocked(skewed, k=40, partitions=2) as matrix:
        assert matrix.blocks >= ROWS * 40 / int(SMALL_TASK_CONF[MAX_TASK_VALUES])


def test_no_task_merges_all_partial_sums_of_a_hot_key(spark, tiny_tasks, monkeypatch):
    original_merge_task = block_tasks.merge_hot_task
    n_blocks = 36

    def make_limited_merge_task(*args, **kwargs):
        merge = original_merge_task(*args, **kwargs)

        def merge_with_row_limit(batches):
            batches = list(batches)
            if sum(batch.num_rows for batch in batches) > n_blocks * 2 / 3:
                raise OverflowError("too many shares in one task")
            return merge(batches)

        return merge_with_row_limit

    monkeypatch.setattr(block_tasks, "merge_hot_task", make_limited_merge_task)
    star_edges = spark.range(1, 1001).selectExpr(
        "0L AS src", "-id AS dst", "1.5D AS weight"
    )
    with blocked(star_edges, k=1, partitions=n_blocks) as matrix:
        updated = matrix.move(
            matrix.start(F.array(F.lit(1.0))), "src", GradientStep(1, 0.01, 0.1)
        )
        assert collect_by_id(updated, "factors")[0] == pytest.approx(
            [0.999 + 0.01 * 1000 * 0.5]
        )


def test_pinned_graph_leaves_session_unchanged_on_failure(spark, skewed):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), pinned(skewed, partitions=3) as layout:
        assert spark.conf.getAll == original_conf
        layout.join_pairs(layout.vertices.selectExpr("id AS src")).count() / 0
    assert spark.conf.getAll == original_conf
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_rows_are_numbered_across_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered = with_row_number(spark.range(1000), [F.desc("id")], "place")
        assert largest_partition_fraction(numbered) < 0.25
        assert sorted(numbered.collect()) == [(key, 1000 - key) for key in range(1000)]


def test_top_per_group_applies_limit_before_shuffle(skewed):
    assert ", 3, Partial" in get_executed_plan(
        top_per_group(skewed.repartition(32), ["src"], ["dst"], 3)
    )


def test_partition_count_scales_with_row_count_and_width(spark):
    assert choose_num_partitions(spark, 0) == 2
    cores = spark.sparkContext.defaultParallelism
    assert choose_num_partitions(spark, 10**10 * cores) == 2000 * cores
    assert choose_num_partitions(spark, 10**10 * cores + 1) == 2001 * cores
    assert (
        choose_num_partitions(spark, 10**10 * cores, values_per_row=32)
        == 10_000 * cores
    )


@pytest.mark.parametrize(
    "query", [evaluation.residuals, models.predict_all, models.recommend_top_columns]
)
def test_plan_has_no_cross_join(spark, sample_dir, tiny_tasks, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir):
    plan = get_executed_plan(graph.vertex_degrees(spark, sample_dir))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert plan.count("Exchange") == 1


def fake_cluster_session(settings):
    """Return a fake cluster session and a list recording the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_checkpoints_and_scratch_tables_use_shared_directory():
    session, checkpoint_dirs = fake_cluster_session({CHECKPOINT_DIR: "hdfs:///shared"})
    assert new_scratch_path(session, "table").startswith("hdfs:///shared/table-")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_session_requires_checkpoint_directory():
    session, _ = fake_cluster_session({})
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_root(session)
