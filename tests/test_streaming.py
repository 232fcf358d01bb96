"""Tests for streaming jobs under crashes, replayed batches and varying micro-batch boundaries."""

from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rankfactor.queries import streams_sql
from rankfactor.queries.inputs import stored_model
from rankfactor.sources.snapshots import SnapshotStore
from rankfactor.sources.tables import SCHEMAS, read_table, small_table
from rankfactor.streaming.links import (
    DailyTopTargets,
    LinkIngest,
    LiveDegrees,
    IncrementalRanker,
)
from rankfactor.streaming.merged_table import MergeOnReadTable
from rankfactor.streaming.ratings import HourlyError, OnlineTrainer, RatingUpsert
from rankfactor.streaming.replay import read_file_stream, replay
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_id,
    make_model,
    run_sql,
    write_lines,
)


def loads(spark, table, *rows):
    """Build a ``links`` or ``ratings`` DataFrame from ``(src, dst, weight, day_of_month)``."""
    timestamped_rows = [
        (*row[:3], *[datetime(2024, 4, row[3], 23, tzinfo=UTC)] * 2) for row in rows
    ]
    return small_table(spark, timestamped_rows, SCHEMAS[table])


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (LinkIngest, "link_lines", streams_sql.STREAM_LINK_INGEST),
        (LiveDegrees, "links", streams_sql.STREAM_DEGREES),
        (DailyTopTargets, "links", streams_sql.STREAM_DAILY_TOP_TARGETS),
        (RatingUpsert, "ratings", streams_sql.STREAM_RATING_UPSERT),
        (HourlyError, "held_out", streams_sql.STREAM_HOURLY_ERROR),
    ],
    ids=["ingest", "degrees", "top targets", "upsert", "hourly error"],
)
def test_out_of_order_rows_are_processed_exactly_once_despite_crash(
    spark, odd_dir, tmp_path, monkeypatch, job, table, sql
):
    make_job = (
        partial(job, model=stored_model(spark, odd_dir)) if job is HourlyError else job
    )
    read_table(spark, odd_dir, table).repartition(4).write.parquet(f"{tmp_path}/inbox")
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
    stream = stream.parquet(f"{tmp_path}/inbox")
    original_commit = SnapshotStore.commit

    def commit_and_crash(self, number, **metadata):
        original_commit(self, number, **metadata)
        if number == 2:
            raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(SnapshotStore, "commit", commit_and_crash)
        make_job(spark, f"{tmp_path}/state").start(stream).awaitTermination()
    restarted = make_job(spark, f"{tmp_path}/state")
    restarted.start(stream).awaitTermination()
    assert_same_rows(restarted.result().toArrow(), run_sql(odd_dir, sql))


def test_running_job_updates_result_as_files_arrive(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = LiveDegrees(spark, f"{tmp_path}/state")
    stream = read_file_stream(spark, f"{tmp_path}/inbox", SCHEMAS["links"])
    query = job.start(stream, processingTime="0 seconds")
    try:
        for count in (1, 2):
            loads(spark, "links", (1, 2, None, 1)).write.parquet(
                f"{tmp_path}/inbox/{count}"
            )
            query.processAllAvailable()
            assert collect_by_id(job.result(), "out_degree") == {1: count, 2: 0}
    finally:
        query.stop()


def test_latest_snapshot_is_highest_committed_version(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    assert snapshots.latest() is None
    for version in (-1, 9, 10, 2250, 10_000):
        assert snapshots.commit(version, note=version) == snapshots.latest()
    write_lines(tmp_path / "commits" / "44" / "11000.json.draft-0", ["{"])
    assert snapshots.latest().number == 10_000


def test_merge_on_read_table_compacts_parts(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id BIGINT, n BIGINT", {"n": "sum(n)"}
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        table.add(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
    assert collect_by_id(table.read(), "n") == {key: 6 - key for key in range(6)}
    parts = SnapshotStore(spark, str(tmp_path)).latest().notes["parts"]
    assert [part["batches"] for part in parts] == [4, 2]
    # Besides the two current parts, only the part referenced by the previous commit is retained.
    assert len(list((tmp_path / "tables").iterdir())) == 3


def test_malformed_lines_are_quarantined_with_line_id(spark):
    # The second line is synthetic and deliberately malformed.
    lines = small_table(
        spark, [(4, "+7 007"), (9, "7 x"), (11, "7 7")], SCHEMAS["link_lines"]
    )
    job = replay(lines, "line_id", LinkIngest, deliveries=2)
    assert job.result().collect() == [(7, 7, 2, 4)]
    assert job.rejects.read().collect() == [(9, "7 x")]


def test_previous_ranking_snapshot_stays_readable_after_next_publish(spark, tmp_path):
    job = IncrementalRanker(
        spark, str(tmp_path), publish_every=2, max_iter=1, reset_prob=0.25
    )
    job.process(loads(spark, "links", (1, 2, 1.0, 1)), 0)
    job.process(loads(spark, "links", (2, 1, 1.0, 2)), 1)
    previous_ranking = job.result()
    job.flush()
    assert collect_by_id(job.result(), "score") == {1: 0.5, 2: 0.5}
    assert collect_by_id(previous_ranking, "score") == {1: 0.2, 2: 0.8}


def test_online_training_waits_for_daily_window_to_close(spark, tmp_path):
    row_factors = {1: [1, 0.5], 2: [0.5, 1], 3: [9, 9]}
    column_factors = {-1: [1, 0], -2: [0.5, 0.5]}
    make_trainer = partial(
        OnlineTrainer,
        spark,
        str(tmp_path),
        make_model(spark, row_factors, column_factors),
    )
    first_batch = [(1, -1, 0.8, 1)]
    second_batch = [(1, -2, 1.0, 1), (2, -1, 0.2, 3)]

    def assert_model_matches_reference():
        expected = {
            key: pytest.approx(vector)
            for key, vector in (row_factors | column_factors).items()
        }
        assert collect_by_id(make_trainer().result(), "factors") == expected

    make_trainer().process(loads(spark, "ratings", *first_batch), 0)
    assert_model_matches_reference()
    for _ in range(2):
        make_trainer().process(loads(spark, "ratings", *second_batch), 1)
    brute_force.gradient_descent(
        [(1, -1, 0.8), (1, -2, 1.0)], row_factors, column_factors, 1
    )
    assert_model_matches_reference()
    make_trainer().flush()
    brute_force.gradient_descent([(2, -1, 0.2)], row_factors, column_factors, 1)
    assert_model_matches_reference()
    for _ in range(2):
        make_trainer().process(
            loads(spark, "ratings", *first_batch, (2, -2, 0.4, 4)), 2
        )
    make_trainer().flush()
    brute_force.gradient_descent([(2, -2, 0.4)], row_factors, column_factors, 1)
    assert_model_matches_reference()
    assert make_trainer().too_late.read().collect() == [
        (1, -1, 0.8, date(2024, 4, 1), 1)
    ]


def test_replay_splits_rows_with_same_timestamp_across_batches(spark):
    job = replay(
        loads(spark, "links", *[(1, 2, 1.0, 1)] * 30), "loaded_at", LiveDegrees
    )
    assert job.degrees.last_batch() == 2
    assert collect_by_id(job.result(), "out_degree") == {1: 30, 2: 0}


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    loads(spark, "links", *[(1, 2, 1.0, 1)] * 30).coalesce(3).write.parquet(
        f"{tmp_path}/inbox"
    )
    job = LiveDegrees(spark, f"{tmp_path}/state")
    job.start(
        read_file_stream(spark, f"{tmp_path}/inbox", SCHEMAS["links"], 1)
    ).awaitTermination()
    assert job.degrees.last_batch() == 2
