"""Parquet model storage. Unlike the text format, it preserves all ids and the training settings."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankfactor.model import Model
from rankfactor.plans.lineage import materialize
from rankfactor.sources.files import HadoopFileSystem

_SETTINGS = "_settings.json"


def save_model(vectors: DataFrame, path: str, k: int, **settings: Any) -> DataFrame:
    """Save ``side, id, factors`` rows to a new directory and return them as read back."""
    fs = HadoopFileSystem(vectors.sparkSession)
    fs.refuse_existing(path)
    saved = materialize(vectors, path)
    fs.write_text(f"{path}/{_SETTINGS}", json.dumps({"k": k, **settings}))
    return saved


def load_model(spark: SparkSession, path: str) -> tuple[Model, dict[str, Any]]:
    """Load a saved model and its training settings."""
    settings = json.loads(HadoopFileSystem(spark).read_text(f"{path}/{_SETTINGS}"))
    return Model.from_sides(spark.read.parquet(path), settings["k"]), settings
