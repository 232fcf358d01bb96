"""Reports on the stored vertex scores."""

from pyspark.sql import DataFrame, SparkSession

from rankfactor.operators import scores
from rankfactor.queries.inputs import link_edges
from rankfactor.sources.tables import read_table


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the stored scores to sum to 1."""
    return scores.normalize_scores(read_table(spark, data_dir, "vertex_scores"))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored scores: count, sum, mean and the share held by the top 1%."""
    return scores.score_summary(read_table(spark, data_dir, "vertex_scores"))


def l1_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L1 distance (PageRank's convergence metric) between stored and updated scores."""
    return scores.l1_distance(*_read_old_and_new_scores(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's gain in rank between the stored and updated scores."""
    return scores.rank_movers(*_read_old_and_new_scores(spark, data_dir))


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's top 3 in-neighbors by score contribution."""
    stored_scores = read_table(spark, data_dir, "vertex_scores")
    return scores.rank_contributors(link_edges(spark, data_dir), stored_scores, n=3)


def _read_old_and_new_scores(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("vertex_scores", "score_updates")
    ]
