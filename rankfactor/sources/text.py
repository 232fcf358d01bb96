"""Text file I/O for edge lists, rankings and models. Writers fail if the output path exists."""

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.functions import lines
from rankfactor.model import COLUMNS, ROWS, Model
from rankfactor.plans.lineage import materialize, store_and_measure
from rankfactor.plans.ordering import with_row_number
from rankfactor.plans.parallel import run_concurrently
from rankfactor.sources.files import HadoopFileSystem

# A line's source location. Sorting by these columns orders by file name, then position in file.
ORIGIN_COLUMNS = ["file", "block_start", "sequence"]

PRODUCT_SUFFIX = "product"

# On numeric text, higher compression levels are much slower and save little space.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of the text files under ``path``, with its source location."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS sequence",
        "value AS line",
    )


def read_edges(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Parse the ``src dst`` lines under ``path``, adding a ``well_formed`` flag."""
    return lines.parse_edges(read_lines(spark, path), strict)


def read_weighted_edges(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Parse the ``src dst weight`` lines under ``path``, adding a ``well_formed`` flag."""
    return lines.parse_weighted_edges(read_lines(spark, path), strict)


def read_ranks(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Parse the ``(id,score)`` lines under ``path``, adding a ``well_formed`` flag."""
    return lines.parse_ranks(read_lines(spark, path), strict)


def read_factors(spark: SparkSession, prefix: str, strict: bool = False) -> DataFrame:
    """Parse the lines in ``<prefix>W`` and ``<prefix>H``, tagging each with its ``side``."""
    row_lines, column_lines = (
        read_lines(spark, prefix + side).withColumn("side", F.lit(side))
        for side in (ROWS, COLUMNS)
    )
    return lines.parse_factors(row_lines.union(column_lines), strict)


def read_model(
    spark: SparkSession, prefix: str, k: int | None = None, rejects: str | None = None
) -> Model:
    """Read a model from ``<prefix>W`` and ``<prefix>H``, keeping each id's last valid vector.

    ``k`` defaults to the most common vector length (the shortest on ties), or 0 if there are no
    vectors. Malformed lines and vectors whose length is not ``k`` are written to the ``rejects``
    directory. If ``rejects`` is not set, they fail the job.
    """
    parsed = materialize(read_factors(spark, prefix, strict=rejects is None))
    # Safe to collect: lines with V values in total have fewer than sqrt(2V) + 1 distinct lengths.
    counts = dict(
        parsed.groupBy(F.expr("IF(well_formed, size(factors), 0)")).count().collect()
    )
    k = k or min(
        counts.keys() - {0}, key=lambda length: (-counts[length], length), default=0
    )
    if n_invalid := sum(n for length, n in counts.items() if not 0 < length == k):
        invalid = parsed.filter(f"NOT well_formed OR size(factors) != {k}")
        if rejects is None:
            raise ValueError(f"not a vector of {k} values: [{invalid.first().line}]")
        _write_rejects(invalid, n_invalid, rejects)
    return build_model_from_latest_vectors(
        parsed.filter("well_formed"), k, ORIGIN_COLUMNS
    )


def build_model_from_latest_vectors(
    vectors: DataFrame, k: int, order_by: list[str]
) -> Model:
    """Build a model from the last length-``k`` vector per ``side`` and ``id``, by ``order_by``."""
    latest_factors = F.max_by("factors", F.struct(*order_by)).alias("factors")
    valid_vectors = vectors.filter(f"size(factors) = {k}")
    return Model.from_sides(valid_vectors.groupBy("side", "id").agg(latest_factors), k)


def well_formed(parsed: DataFrame, rejects: str | None) -> DataFrame:
    """Materialise the parsed lines to avoid parsing them again, and return the well-formed ones.

    If ``rejects`` is set, malformed lines are written as JSON, with their source file and raw
    text, to a new subdirectory of it. A rerun therefore preserves the rejects of earlier attempts.
    """
    materialized, metrics = store_and_measure(
        parsed.withColumn("line", F.expr("IF(well_formed, NULL, line)")),
        F.expr("count_if(NOT well_formed) AS n_malformed"),
    )
    if metrics["n_malformed"] and rejects is not None:
        _write_rejects(
            materialized.filter("NOT well_formed"), metrics["n_malformed"], rejects
        )
    return materialized.filter("well_formed").drop("well_formed", "line")


def default_rejects_path(output: str) -> str:
    """Return the default directory for a job's malformed lines."""
    return f"{output.rstrip('/')}.rejects"


def with_line_numbers(parsed: DataFrame) -> DataFrame:
    """Add ``line_no``, a 1-based line number across all files in file name order."""
    return with_row_number(parsed.drop("line"), ORIGIN_COLUMNS, "line_no")


def order_ranks(scores: DataFrame) -> DataFrame:
    """Sort by descending score, breaking ties by ascending id."""
    return scores.orderBy(F.desc("score"), "id")


def order_factors(vectors: DataFrame, side: str) -> DataFrame:
    """Sort by id: ascending for rows (1, 2, ...) and descending for columns (-1, -2, ...)."""
    return vectors.orderBy("id", ascending=side == ROWS)


def write_ranks(scores: DataFrame, path: str) -> None:
    """Write ``id, score`` as ``(id,score)`` lines, globally sorted across files."""
    HadoopFileSystem(scores.sparkSession).refuse_existing(path)
    order_ranks(scores).select(lines.format_rank_line()).write.text(path)


def factor_writers(model: Model) -> dict[str, Callable[[str], None]]:
    """Return a function per side that writes its sorted ``(id,v1,...,vK)`` lines to a directory."""
    return {
        side: order_factors(vectors, side).select(lines.format_factor_line()).write.text
        for side, vectors in ((ROWS, model.rows), (COLUMNS, model.columns))
    }


def write_factors(model: Model, prefix: str) -> None:
    """Write positive-id rows to ``<prefix>W`` and negative-id columns to ``<prefix>H``."""
    spark = model.rows.sparkSession
    HadoopFileSystem(spark).refuse_existing(prefix + ROWS, prefix + COLUMNS)
    writers = factor_writers(model.signed())
    run_concurrently(
        spark, *(partial(write, prefix + side) for side, write in writers.items())
    )


def write_predictions(
    predictions: DataFrame, prefix: str, compress: bool = False
) -> str:
    """Write ``src dst prediction`` lines to ``<prefix>product`` and return that path.

    If ``compress`` is true, the files are gzipped. This module's readers decompress them
    transparently.
    """
    path = prefix + PRODUCT_SUFFIX
    HadoopFileSystem(predictions.sparkSession).refuse_existing(path)
    options = _FAST_GZIP_OPTIONS if compress else {}
    predictions.select(lines.format_prediction_line()).write.options(**options).text(
        path
    )
    return path


def _write_rejects(invalid: DataFrame, count: int, rejects: str) -> None:
    _log.warning("setting %d unusable lines aside in %s", count, rejects)
    invalid.select("file", "line").write.json(f"{rejects}/read={uuid.uuid4().hex}")
