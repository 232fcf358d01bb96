"""Prediction, recommendation and inspection queries on the stored models."""

from pyspark.sql import DataFrame, SparkSession

from rankfactor.operators import inspection, recommend
from rankfactor.queries.inputs import stored_model, text_model
from rankfactor.sources.tables import read_table


def predict_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the weight of every user-item pair."""
    return recommend.predict_all(stored_model(spark, data_dir))


def recommend_top_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated items by prediction."""
    ratings = read_table(spark, data_dir, "ratings")
    return recommend.recommend_columns(stored_model(spark, data_dir), ratings, n=10)


def audience_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 100 users by prediction, excluding those who already rated it."""
    ratings = read_table(spark, data_dir, "ratings")
    return recommend.recommend_rows(stored_model(spark, data_dir), ratings, n=100)


def similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbors by cosine similarity."""
    model = stored_model(spark, data_dir)
    return recommend.similar_vectors(model.columns, model.k, n=10)


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 10 items in the text model, where both users and items scale."""
    return recommend.approx_recommend_columns(text_model(spark, data_dir), n=10)


def approx_similar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbors."""
    model = stored_model(spark, data_dir)
    return recommend.approx_similar_vectors(model.rows, model.k, n=10)


def factor_top_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 users and 10 items with the highest loadings on each latent dimension."""
    return inspection.factor_top_members(stored_model(spark, data_dir), n=10)


def dominant_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users and items by the dimension that contributes most to their predictions."""
    return inspection.dominant_factor(stored_model(spark, data_dir))


def factor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid vectors, zero vectors and all-zero dimensions per stored factor matrix."""
    row_factors, col_factors = (
        read_table(spark, data_dir, name) for name in ("row_factors", "col_factors")
    )
    return inspection.factor_health(row_factors, col_factors)
