"""Structural queries on the link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.operators import components, cycles, graph, reach
from rankfactor.operators.scores import finite_scores
from rankfactor.queries.inputs import link_edges, weighted_links
from rankfactor.sources.tables import read_table


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edge endpoints, each with an initial score of 1."""
    return graph.graph_vertices(link_edges(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of each vertex; 0 indicates a dead end (dangling vertex)."""
    return graph.degrees(link_edges(spark, data_dir)).select("id", "out_degree")


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree and in-degree of each vertex."""
    return graph.degrees(link_edges(spark, data_dir))


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random-walk transition probability of each edge."""
    return graph.transition_weights(link_edges(spark, data_dir))


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join each edge to the stored scores of its source and destination."""
    links = read_table(spark, data_dir, "links").select("src", "dst", "weight")
    triplets = graph.edge_triplets(links, read_table(spark, data_dir, "vertex_scores"))
    return triplets.select("src", "dst", "weight", "src_score", "dst_score")


def aggregate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, min and max of weighted neighbor scores by vertex and direction."""
    return graph.aggregate_neighbors(
        weighted_links(spark, data_dir),
        finite_scores(read_table(spark, data_dir, "vertex_scores")),
        to_src=F.expr("weight * dst_score"),
        to_dst=F.expr("weight * src_score"),
        merge={
            "n_messages": F.count,
            "total": F.sum,
            "smallest": F.min,
            "largest": F.max,
        },
        by_direction=True,
    )


def update_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates to the stored scores; missing updates fall back to the old score or to 0."""
    return graph.update_vertices(
        read_table(spark, data_dir, "vertex_scores"),
        finite_scores(read_table(spark, data_dir, "score_updates")),
        updated=F.expr("new_score IS NOT NULL"),
        score_or_old=F.expr("coalesce(new_score, score)"),
        score_or_zero=F.expr("coalesce(new_score, 0)"),
    )


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the links before ranking: size, invalid rows, self-loops, dead ends, max degrees."""
    return graph.graph_profile(read_table(spark, data_dir, "links"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions."""
    return graph.degree_distribution(link_edges(spark, data_dir))


def approx_distinct_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct in-neighbors and out-neighbors of each vertex."""
    return graph.approx_distinct_neighbors(link_edges(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with its weakly connected component."""
    return components.connected_components(link_edges(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and the vertices upstream or downstream of the largest."""
    return cycles.strong_components(link_edges(spark, data_dir))


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vertices in rank traps: closed subgraphs, like link farms, that never leak score."""
    return reach.rank_traps(link_edges(spark, data_dir))


def anchor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from the nearest anchor to each reachable vertex, per topic."""
    anchors = read_table(spark, data_dir, "topic_anchors")
    return reach.anchor_distances(link_edges(spark, data_dir), anchors)
