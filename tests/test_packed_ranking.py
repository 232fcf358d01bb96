"""Tests that PageRank on packed edge arrays matches the join-based implementation."""

from dataclasses import astuple

import numpy as np
import pytest

from rankfactor.jobs.ranking import rank_resumably
from rankfactor.operators.packed import PackedScores, should_pack_edges
from rankfactor.operators.pagerank import WalkConfig, pagerank, run_walks, init_scores
from rankfactor.operators.pinned import pinned
from rankfactor.plans import lineage
from rankfactor.plans.sizing import MAX_TASK_ROWS, MAX_TASK_VALUES, MIN_PACKED_EDGES
from rankfactor.sources import text
from tests.support import (
    assert_same_rows,
    collect_by_id,
    edge_table,
    get_executed_plan,
    session_settings,
)

PACKED_CONF = {MIN_PACKED_EDGES: "1"}


@pytest.fixture
def edges(spark):
    """Edges with skewed src and dst, duplicates, self-loops, dangling vertices, extreme ids and a null weight."""
    skewed = spark.range(0, 900, 1, 3).selectExpr(
        "IF(id % 3 = 0, id % 2, id % 40) AS src",
        "IF(id % 5 = 0, 1, id % 47) AS dst",
        "0.5D + id % 7 AS weight",
    )
    corner_cases = [(-(2**63), 2**63 - 1), (2**63 - 1, 3), (5, 6, None)]
    return skewed.union(edge_table(spark, corner_cases))


def test_packed_walks_match_join_based_walks(spark, tiny_tasks, edges):
    walks = [
        WalkConfig("plain"),
        WalkConfig("quick", 1.0),
        WalkConfig("topic", 0.3, "anchor", True),
    ]

    def run_ranking():
        with pinned(edges, "weight") as graph:
            init_exprs = (f"1D AS {walk.column}" for walk in walks)
            vertices = graph.vertices.selectExpr(
                "*", "id % 4 = 0 AS anchor", *init_exprs
            )
            return run_walks(graph, vertices, walks, tol=1e-6, max_iter=3)

    joined = run_ranking()
    with session_settings(spark, PACKED_CONF):
        packed = run_ranking()
    assert [packed.history[walk][-1].steps for walk in walks] == [3, 1, 3]
    assert_same_rows(packed.scores().toArrow(), joined.scores().toArrow())
    for walk in walks:
        histories = (
            [astuple(step) for step in ranking.history[walk]]
            for ranking in (packed, joined)
        )
        np.testing.assert_allclose(*histories, rtol=1e-12, atol=1e-12)


def test_packed_step_uses_one_shuffle_with_few_rows(spark, monkeypatch):
    step_stats = []
    original_checkpoint = lineage.checkpoint

    def checkpoint_spy(df):
        checkpointed = original_checkpoint(df)
        step_stats.append(
            (get_executed_plan(df).count("Exchange"), checkpointed.count())
        )
        return checkpointed

    monkeypatch.setattr(lineage, "checkpoint", checkpoint_spy)
    ring = spark.range(1000).selectExpr("id AS src", "(id + 1) % 1000 AS dst")
    with session_settings(spark, PACKED_CONF):
        scores = collect_by_id(
            pagerank(ring, max_iter=2, tol=0).scores("in_degree"), "score"
        )
    # Each of the two blocks emits one row of scores and one row of partial sums per block.
    assert step_stats[-2:] == [(1, 6), (1, 6)]
    assert scores == pytest.approx(dict.fromkeys(range(1000), 0.001))


def test_packed_step_sends_one_value_per_destination_without_ids(spark):
    ring = spark.range(3000).selectExpr("id % 1000 AS src", "(id + 1) % 1000 AS dst")
    with pinned(ring) as graph:
        state = PackedScores(graph, init_scores(graph), {"score": "true"})._state
    sizes = (
        state.selectExpr("name", "length(content) AS size").groupBy("name").sum("size")
    )
    assert dict(sizes.collect()) == {"scores": 8 * 1000, "sums": 8 * 1000}


def test_hub_edges_are_distributed_across_all_blocks(spark, tiny_tasks):
    star = spark.range(1, 4001).selectExpr("0L AS src", "id AS dst")
    with pinned(star.union(star.select("dst", "src")), partitions=8) as graph:
        layout = PackedScores(graph, init_scores(graph), {"score": "true"}).layout
        sizes = (
            layout.selectExpr("block", "length(content) AS size")
            .groupBy("block")
            .sum("size")
        )
        sizes = [size for _, size in sizes.collect()]
    assert max(sizes) < 0.2 * sum(sizes)


def test_graph_with_null_id_is_not_packed(spark):
    with session_settings(spark, PACKED_CONF), pinned(
        edge_table(spark, [(1, None)])
    ) as graph:
        assert not should_pack_edges(graph)


def test_packed_ranking_resumes_after_halt(spark, tmp_path):
    edges = edge_table(spark, [(1, 2), (2, 3), (3, 1), (3, 4), (1, 3)])
    paths = str(tmp_path / "state"), str(tmp_path / "ranks")
    with session_settings(spark, PACKED_CONF):
        assert not rank_resumably(edges, *paths, max_iter=3, halt_after=2).finished
        assert rank_resumably(edges, *paths, max_iter=3).steps == 3
    expected = collect_by_id(pagerank(edges, max_iter=3).scores(), "score")
    assert collect_by_id(text.read_ranks(spark, paths[1]), "score") == pytest.approx(
        expected
    )


def test_high_fan_out_source_sends_one_value_per_block(spark):
    hub_edges = spark.range(1000).selectExpr("-1 - id % 10 AS src", "id AS dst")
    with pinned(hub_edges.union(hub_edges.select("dst", "src"))) as graph:
        state = PackedScores(graph, init_scores(graph), {"score": "true"})._state
    # Each of the ten hubs sends its score to two blocks and receives a partial sum from each.
    assert (
        state.filter("name != 'scores'").selectExpr("sum(length(content))").first()[0]
        == 8 * 40
    )


def test_block_count_depends_on_packed_edge_size(spark):
    cores = max(3, spark.sparkContext.defaultParallelism)
    max_values = 20_000
    edges = spark.range(3000 * cores).selectExpr("id % 499 AS src", "id % 503 AS dst")
    settings = {MAX_TASK_VALUES: str(max_values), MAX_TASK_ROWS: "1000"}
    with session_settings(spark, settings), pinned(edges) as graph:
        layout = PackedScores(graph, init_scores(graph), {"score": "true"}).layout
        sizes = (
            layout.selectExpr("block", "length(content) AS size")
            .groupBy("block")
            .sum("size")
        )
        sizes = [size for _, size in sizes.collect()]
    assert len(sizes) == cores and max(sizes) < 8 * max_values


@pytest.mark.parametrize(
    "weight, falls", [("1", True), ("0.5 + dst % 3 / 8", True), ("w", False)]
)
def test_decreasing_scores_shuffle_only_propagated_sums(
    spark, monkeypatch, weight, falls
):
    # A ring with edges to dangling vertices, some of them shared. One walk converges before the other.
    edges = spark.range(30).selectExpr(
        "id AS src",
        "explode(array((id + 1) % 30, 100 + id DIV 2, 200 + id DIV 3)) AS dst",
    )
    edges = edges.selectExpr("*", "IF(dst = 100, -0.125D, 1D) AS w")
    walks = [WalkConfig("slow", 0.5), WalkConfig("quick", 0.05)]
    shuffled = []
    original_run = PackedScores._run

    def run_spy(scores, task, arrays):
        shuffled.append({row.name for row in arrays.select("name").collect()})
        return original_run(scores, task, arrays)

    def run_ranking():
        with pinned(edges, weight) as graph:
            init_exprs = (f"IF(id < 100, 1D, 2D) AS {walk.column}" for walk in walks)
            return run_walks(
                graph, graph.vertices.selectExpr("*", *init_exprs), walks, 3.0, 6
            )

    joined = run_ranking()
    monkeypatch.setattr(PackedScores, "_run", run_spy)
    with session_settings(spark, PACKED_CONF):
        packed = run_ranking()
    assert ({"sums"} in shuffled) == falls
    assert shuffled[-1] == {"scores", "sums", "dead_end_sums"}
    assert_same_rows(packed.scores().toArrow(), joined.scores().toArrow())
    for walk in walks:
        histories = (
            [astuple(step) for step in ranking.history[walk]]
            for ranking in (packed, joined)
        )
        np.testing.assert_allclose(*histories, rtol=1e-12, atol=1e-12)


def test_dangling_vertices_are_scored_after_steps_that_skip_them(spark):
    edges = edge_table(spark, [(1, 2), (2, 1), (1, 3), (2, 3), (2, 4)])
    expected = collect_by_id(pagerank(edges, max_iter=4).scores(), "score")
    with session_settings(spark, PACKED_CONF):
        scores = pagerank(edges, max_iter=4).scores()
    assert get_executed_plan(scores).count("FlatMapCoGroupsInArrow") == 2
    assert collect_by_id(scores, "score") == pytest.approx(expected, rel=1e-12)
