"""Streaming jobs, backfilled by replaying the stored tables in ingestion order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankfactor.functions.vectors import explode_dimensions
from rankfactor.queries.inputs import stored_model
from rankfactor.queries.ranking import REPORT_STEPS
from rankfactor.sources.tables import read_table
from rankfactor.streaming.links import (
    DailyTopTargets,
    LinkIngest,
    LiveDegrees,
    IncrementalRanker,
)
from rankfactor.streaming.ratings import HourlyError, OnlineTrainer, RatingUpsert
from rankfactor.streaming.replay import replay


def stream_link_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest link lines into a deduplicated edge table with an occurrence count per edge."""
    return replay(
        read_table(spark, data_dir, "link_lines"), "line_id", LinkIngest
    ).result()


def stream_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each vertex's degrees and last-seen timestamp from the link stream."""
    return replay(
        read_table(spark, data_dir, "links"), "loaded_at", LiveDegrees
    ).result()


def stream_daily_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily top 10 targets by distinct source count, including late-arriving links."""
    return replay(
        read_table(spark, data_dir, "links"), "loaded_at", DailyTopTargets
    ).result()


def stream_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a ranking every two micro-batches of links and return the latest one."""
    job_factory = partial(IncrementalRanker, publish_every=2, max_iter=REPORT_STEPS)
    return replay(
        read_table(spark, data_dir, "links"), "loaded_at", job_factory
    ).result()


def stream_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest rating per user-item pair, handling updates, duplicates and late data."""
    return replay(
        read_table(spark, data_dir, "ratings"), "loaded_at", RatingUpsert
    ).result()


def stream_hourly_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the stored model's hourly error on the held-out rating stream."""
    job_factory = partial(HourlyError, model=stored_model(spark, data_dir))
    return replay(
        read_table(spark, data_dir, "held_out"), "loaded_at", job_factory
    ).result()


def stream_online_nmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the stored model online on daily batches of ratings and return the final factors."""
    job_factory = partial(OnlineTrainer, model=stored_model(spark, data_dir))
    vectors = replay(
        read_table(spark, data_dir, "ratings"), "loaded_at", job_factory
    ).result()
    return explode_dimensions(vectors, ["side", "id"], factor="factors")
