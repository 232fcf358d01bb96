"""Tests for ranking and score propagation on small graphs with hand-computed results."""

import pytest
from pyspark.sql import functions as F

from rankfactor import pagerank, propagate
from rankfactor.operators import rankings
from rankfactor.operators.graph import transition_weights
from rankfactor.operators.pagerank import pagerank_step
from rankfactor.operators.scores import normalize_scores, rank_movers
from tests.support import collect_by_id, edge_table, get_executed_plan, score_table

TRIANGLE = [(1, 2), (1, 3), (2, 3), (3, 1)]


@pytest.mark.parametrize(
    ("edges", "steps", "scores"),
    [
        pytest.param([(1, 2), (2, 3), (3, 1)], 1, [1 / 3] * 3, id="cycle"),
        pytest.param(
            TRIANGLE, 20, [0.387791773, 0.214806141, 0.397402086], id="no dead ends"
        ),
        pytest.param(
            [(1, 2)], 11, [0.221331143, 0.778668857], id="a dead end loses its score"
        ),
        pytest.param(
            [(1, 2), (1, 2), (1, 3), (2, 2), (3, 1)],
            15,
            [0.121854065, 0.793620616, 0.084525319],
            id="parallel edges and self-loops count",
        ),
    ],
)
def test_pagerank_matches_hand_computed_scores(spark, edges, steps, scores):
    ranking = pagerank(edge_table(spark, edges))
    assert ranking.steps == steps
    assert collect_by_id(ranking.scores(), "score") == pytest.approx(
        dict(enumerate(scores, 1)), abs=1e-9
    )


def test_pagerank_step_builds_single_lazy_plan(spark):
    result = pagerank_step(
        edge_table(spark, TRIANGLE), score_table(spark, {1: 4.0, 9: 7.0})
    )
    assert "InMemory" not in get_executed_plan(
        result
    ) and "ExistingRDD" not in get_executed_plan(result)
    assert collect_by_id(result, "score") == pytest.approx({1: 1.15, 2: 2.0, 3: 2.85})


def test_iteration_state_keeps_only_required_columns(spark):
    ranking = pagerank(edge_table(spark, TRIANGLE), max_iter=1)
    assert ranking.vertices.columns == ["id", "out_weight", "score"]


def test_hits_computes_hub_and_authority_scores(spark):
    result = rankings.hubs_and_authorities(edge_table(spark, TRIANGLE), iterations=2)
    # Authorities 1, 1, 2 give hubs 3, 2, 1, then authorities 1, 3, 5 and hubs 8, 5, 1.
    assert collect_by_id(result, "authority") == pytest.approx(
        {1: 1 / 9, 2: 3 / 9, 3: 5 / 9}
    )
    assert collect_by_id(result, "hub") == pytest.approx(
        {1: 8 / 14, 2: 5 / 14, 3: 1 / 14}
    )


def test_bipartite_rank_propagates_weighted_scores_in_both_directions(spark):
    entries = edge_table(spark, [(1, -1, 0.6), (1, -2, 0.2), (2, -1, 0.4)])
    # Row 1 gets 0.6 + 1 and row 2 gets 0.4; column -1 gets 0.75 + 1 and column -2 gets 0.25.
    expected = {1: 0.755, 2: 0.245, -1: 0.81875, -2: 0.18125}
    assert collect_by_id(
        rankings.bipartite_rank(entries, steps=1), "score"
    ) == pytest.approx(expected)


def test_rank_movers_assigns_same_rank_to_ties(spark):
    old = score_table(spark, {1: 5.0, 2: 5.0, 3: 1.0, 4: 9.0})
    new = score_table(spark, {1: 2.0, 2: 3.0, 3: 4.0, 5: 9.0})
    assert sorted(rank_movers(old, new).collect()) == [
        (1, 1, 3, -2),
        (2, 1, 2, -1),
        (3, 3, 1, 2),
    ]


def test_zero_iterations_return_uniform_scores(spark):
    scores = pagerank(edge_table(spark, TRIANGLE), max_iter=0).scores()
    assert collect_by_id(scores, "score") == pytest.approx(
        {1: 1 / 3, 2: 1 / 3, 3: 1 / 3}
    )


@pytest.mark.parametrize(
    "option", [{"reset_prob": 1.1}, {"tol": -1}, {"max_iter": -1}, {"partitions": 0}]
)
def test_invalid_options_are_rejected(spark, option):
    with pytest.raises(ValueError, match=next(iter(option))):
        pagerank(edge_table(spark, TRIANGLE), **option)


def test_zero_total_score_raises_error(spark):
    with pytest.raises(ValueError, match="drained"):
        pagerank(edge_table(spark, [(1, 2)]), reset_prob=0.0).scores()


def test_redistributing_dangling_mass_matches_standard_pagerank(spark):
    result = rankings.dead_end_effect(edge_table(spark, [(1, 2)]), steps=12)
    assert collect_by_id(result, "textbook_score") == pytest.approx(
        {1: 0.350877, 2: 0.649123}, abs=1e-5
    )


def test_reset_sweep_rankings_converge_independently(spark):
    edges = edge_table(spark, TRIANGLE)
    sweep_scores = rankings.reset_sweep(edges, [0.4, 0.9], tol=0.01)
    standalone = {
        prob: pagerank(edges, reset_prob=prob, tol=0.01) for prob in (0.4, 0.9)
    }
    assert standalone[0.9].steps < standalone[0.4].steps
    for prob, ranking in standalone.items():
        actual = sweep_scores.filter(F.col("reset_prob") == prob)
        assert collect_by_id(actual, "score") == pytest.approx(
            collect_by_id(ranking.scores(), "score"), rel=1e-12
        )


def test_topic_pagerank_is_independent_of_batch_size(spark):
    edges = edge_table(spark, TRIANGLE)
    rows = [(1, "a"), (2, "B"), (3, "é"), (1, "é")]
    anchors = spark.createDataFrame(rows, "id long, topic string")

    def rank_topics(topics_per_pass):
        scores = rankings.topic_pagerank(
            edges, anchors, 2, topics_per_pass=topics_per_pass
        )
        return {row[:2]: row.score for row in scores.collect()}

    single_pass = rank_topics(16)
    multi_pass = rank_topics(1)
    assert {topic for topic, _ in multi_pass} == {"a", "B", "é"}
    assert multi_pass == pytest.approx(single_pass)


def test_propagate_reproduces_pagerank(spark):
    edges = edge_table(spark, TRIANGLE)
    result = propagate(
        transition_weights(edges),
        to_dst=F.col("weight") * F.col("src_score"),
        update=0.85 * F.coalesce("message", F.lit(0.0)),
    )
    assert result.steps == 20
    expected = {1: 0.387791773, 2: 0.214806141, 3: 0.397402086}
    assert collect_by_id(normalize_scores(result.scores), "score") == pytest.approx(
        expected, abs=1e-9
    )


def test_messages_can_read_src_and_dst_scores_on_hub_edges(spark, tiny_tasks):
    leaves = range(1, 101)
    flow = F.expr("(SRC_SCORE - dst_score) / 1000")
    result = propagate(
        edge_table(spark, [(leaf, 0) for leaf in leaves]),
        score_table(spark, {0: 0.0, 1: 3.0}),
        to_dst=flow,
        to_src=-flow,
        update=F.expr("score + message"),
        reset_prob=0.0,
        max_iter=1,
    )
    expected = dict.fromkeys(leaves, 0.999) | {0: 0.102, 1: 2.997}
    assert collect_by_id(result.scores, "score") == pytest.approx(expected)


def test_propagate_requires_message_and_null_safe_update(spark):
    edges = edge_table(spark, [(1, 2)])
    with pytest.raises(ValueError, match="at least one end"):
        propagate(edges, update=F.col("score"))
    with pytest.raises(ValueError, match="null message"):
        propagate(edges, to_dst=F.col("weight"), update=F.col("message"))
