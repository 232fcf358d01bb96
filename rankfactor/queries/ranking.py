"""Ranking queries on the link graph and the rating matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.jobs.ranking import (
    RankingReport,
    rank_link_files,
    rank_resumably,
    refresh_scores,
)
from rankfactor.operators import pagerank as power
from rankfactor.operators import propagation, rankings
from rankfactor.operators.graph import reverse_edges
from rankfactor.operators.personalized import approx_personalized_pagerank
from rankfactor.operators.scores import finite_scores, top_scores
from rankfactor.plans.lineage import new_scratch_path
from rankfactor.queries.inputs import link_edges, rating_entries, weighted_links
from rankfactor.sources import text
from rankfactor.sources.archives import export_lines
from rankfactor.sources.tables import read_table

# Maximum iterations for report queries; the top ranks are stable by then.
REPORT_STEPS = 10


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the link table to convergence and return each vertex's score."""
    return power.pagerank(link_edges(spark, data_dir)).scores().select("id", "score")


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based PageRank job on the text edge list and read back its output."""
    input_path = export_lines(read_table(spark, data_dir, "link_lines"))
    output_path = new_scratch_path(spark, "ranks")
    return _read_saved_ranking(
        spark, output_path, rank_link_files(spark, input_path, output_path)
    )


def pagerank_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank, stop after iteration 10, then resume from the saved state and finish."""
    edges = link_edges(spark, data_dir)
    base_dir = new_scratch_path(spark, "ranking")
    state_path = f"{base_dir}/state"
    output_path = f"{base_dir}/ranks"
    rank_resumably(
        edges, state_path, output_path, tol=0.001, max_iter=20, halt_after=10
    )
    report = rank_resumably(edges, state_path, output_path, tol=0.001, max_iter=20)
    return _read_saved_ranking(spark, output_path, report)


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration on the current graph, starting from the stored scores."""
    stored_scores = finite_scores(read_table(spark, data_dir, "vertex_scores"))
    return power.pagerank_step(link_edges(spark, data_dir), stored_scores)


def pagerank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start PageRank on the current graph from the stored scores and save the result."""
    stored_scores = read_table(spark, data_dir, "vertex_scores")
    output_path = new_scratch_path(spark, "scores")
    return refresh_scores(
        link_edges(spark, data_dir), stored_scores, output_path, max_iter=REPORT_STEPS
    )


def top_ranked_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 vertices by PageRank, with their degrees."""
    ranking = power.pagerank(link_edges(spark, data_dir), REPORT_STEPS)
    scores = ranking.scores("in_degree", "out_degree")
    return top_scores(scores, 100).select(
        "place", "id", "score", "in_degree", "out_degree"
    )


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank with transition probabilities proportional to edge weight."""
    edges = weighted_links(spark, data_dir).filter("weight > 0")
    return (
        power.pagerank(edges, REPORT_STEPS, weight="weight")
        .scores()
        .select("id", "score")
    )


def reverse_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on reversed edges to find crawl seeds that reach most of the graph."""
    edges = reverse_edges(link_edges(spark, data_dir))
    return power.pagerank(edges, REPORT_STEPS).scores().select("id", "score")


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run topic-sensitive PageRank, starting and resetting each walk at its topic's anchors."""
    anchors = read_table(spark, data_dir, "topic_anchors")
    return rankings.topic_pagerank(link_edges(spark, data_dir), anchors, REPORT_STEPS)


def pagerank_reset_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank with four reset probabilities to show its sensitivity to that parameter."""
    scores = rankings.reset_sweep(
        link_edges(spark, data_dir), [0.05, 0.15, 0.3, 0.5], REPORT_STEPS
    )
    return scores.selectExpr(
        "int(round(100 * reset_prob)) AS reset_percent", "id", "score"
    )


def pagerank_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration metrics that distinguish convergence from score leakage at dead ends."""
    return rankings.convergence_trace(power.pagerank(link_edges(spark, data_dir)))


def pagerank_dead_end_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with textbook PageRank, which redistributes dead-end score to all vertices."""
    return rankings.dead_end_effect(link_edges(spark, data_dir), REPORT_STEPS)


def propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate stored scores with max aggregation; edges with weight > 0.5 are bidirectional."""
    result = propagation.propagate(
        weighted_links(spark, data_dir),
        finite_scores(read_table(spark, data_dir, "vertex_scores")),
        to_dst=F.expr("weight * src_score"),
        to_src=F.expr("IF(weight > 0.5, weight * dst_score, NULL)"),
        merge=F.max,
        update=F.expr("0.85 * (score + coalesce(message, 0)) / 2"),
        max_iter=REPORT_STEPS,
    )
    return result.scores.withColumn("iterations", F.lit(result.steps))


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each vertex."""
    return rankings.hubs_and_authorities(link_edges(spark, data_dir), REPORT_STEPS)


def rating_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users and items by a random walk on the rating graph, as model-free popularity."""
    entries = rating_entries(spark, data_dir).filter("weight > 0")
    return rankings.bipartite_rank(entries, REPORT_STEPS)


def approx_related_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices with an estimated personalized PageRank of at least 0.02, per anchor."""
    anchors = read_table(spark, data_dir, "topic_anchors")
    return approx_personalized_pagerank(
        link_edges(spark, data_dir), anchors, threshold=0.02
    )


def _read_saved_ranking(
    spark: SparkSession, path: str, report: RankingReport
) -> DataFrame:
    saved_ranks = text.read_ranks(spark, path, strict=True)
    return saved_ranks.select("id", "score", F.lit(report.steps).alias("iterations"))
