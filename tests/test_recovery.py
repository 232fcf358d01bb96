"""Iterative algorithms recover from executor loss and clean up old checkpoints."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from rankfactor import nmf, pagerank
from rankfactor.plans import lineage
from rankfactor.plans.parallel import run_concurrently
from tests.support import collect_by_id


@pytest.fixture
def edges(spark):
    return spark.range(0, 600, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id % 40) AS src",
        "IF(id % 2 = 0, 1, id % 47) AS dst",
        "0.5D AS weight",
    )


def simulate_executor_loss_at_checkpoints(spark, monkeypatch):
    """Drop all executor state (cached blocks and shuffle output) after each checkpoint."""
    env = spark.sparkContext._jsc.sc().env()
    original_checkpoint = lineage.checkpoint
    lost_rdd_ids = []

    def checkpoint_and_drop_executor_state(df):
        checkpointed = original_checkpoint(df)
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            env.blockManager().master().removeRdd(rdd_id, True)
            lost_rdd_ids.append(rdd_id)
        return checkpointed

    monkeypatch.setattr(lineage, "checkpoint", checkpoint_and_drop_executor_state)
    return lost_rdd_ids


def test_pagerank_recovers_from_executor_loss(spark, edges, tiny_tasks, monkeypatch):
    expected = collect_by_id(pagerank(edges, max_iter=4).scores(), "score")
    lost_rdd_ids = simulate_executor_loss_at_checkpoints(spark, monkeypatch)
    assert collect_by_id(
        pagerank(edges, max_iter=4).scores(), "score"
    ) == pytest.approx(expected)
    assert lost_rdd_ids


def test_nmf_recovers_from_executor_loss(spark, edges, tiny_tasks, monkeypatch):
    expected = collect_by_id(nmf(edges, k=2, max_iter=6, partitions=3), "factors")
    lost_rdd_ids = simulate_executor_loss_at_checkpoints(spark, monkeypatch)
    trained = collect_by_id(nmf(edges, k=2, max_iter=6, partitions=3), "factors")
    assert trained == {key: pytest.approx(vector) for key, vector in expected.items()}
    assert lost_rdd_ids


def test_rolling_checkpointer_removes_only_its_own_old_checkpoints(spark):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    state = initial_state = lineage.checkpoint(spark.range(1))
    before = set(checkpoint_dir.iterdir())
    checkpointer = lineage.RollingCheckpointer()
    for _ in range(5):
        state = checkpointer.add(state.selectExpr("id + 1 AS id"))
    assert (initial_state.first().id, state.first().id) == (0, 5)
    assert (
        before < set(checkpoint_dir.iterdir())
        and len(set(checkpoint_dir.iterdir()) - before) == 2
    )


def test_intermediate_tables_are_dropped_and_result_is_kept(spark):
    shared_dir = Path(urlparse(lineage.get_shared_root(spark)).path)
    before = set(shared_dir.iterdir())

    def compute():
        (intermediate,) = run_concurrently(
            spark, lambda: lineage.materialize(spark.range(3))
        )
        return lineage.materialize_and_drop_intermediates(
            spark, lambda: lineage.materialize(intermediate)
        ).filter("id > 0")

    assert lineage.materialize_and_drop_intermediates(spark, compute).count() == 2
    assert (
        before <= set(shared_dir.iterdir())
        and len(set(shared_dir.iterdir()) - before) == 1
    )
