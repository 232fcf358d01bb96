"""Remove exact and near-duplicate lines across a corpus.

Similar lines have similar lengths, so distinct lines are partitioned into length bands. Each band
is compared with lines of equal or slightly greater length, in tiles sized to fit one task. A tile
indexes the segments of its band and verifies candidates by banded bit-parallel edit distance.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rankfactor.llm.batches import release_memory, sanitize_text
from rankfactor.llm.segment_index import Segmentation, SegmentIndex
from rankfactor.operators.components import connected_components
from rankfactor.options import require_non_negative
from rankfactor.plans.lineage import (
    materialize_and_release_shuffles,
    materialize_and_drop_intermediates,
)
from rankfactor.plans.sizing import MAX_PARTITIONS, MAX_TASK_VALUES, setting
from rankfactor.sources.tables import small_table

# Line length in the high 32 bits and line hash in the low 32 bits. Grouping by this key stores
# lines in length order, so each wave of tiles can skip the lines outside its length range.
_BY_LENGTH = (
    "shiftleft(bigint(length(text)), 32) | shiftrightunsigned(xxhash64(text), 32)"
)
# A grade is a log-scale length bucket. There are at most a few thousand, for any corpus size.
_GRADE = "int(256 * ln(length))"
# Maximum ratio between line lengths in a band, so that one segment width suits the whole band.
_SPREAD = 1.25
# Ratio of probe-side to indexed text per tile. Probing uses far less memory than indexing.
_PROBING_PER_INDEXED = 4
# Bytes of text that, including their index, use as much memory as one vector value.
_BYTES_PER_VALUE = 1.5
_ROUTES_SCHEMA = (
    "grade INT, in_band BOOLEAN, first_tile BIGINT, rows BIGINT, columns BIGINT"
)

# Converts sorted line numbers to a boolean mask that ends at the last listed line.
_AS_FLAGS = """
    flatten(transform(numbers, (number, i) ->
        array_append(array_repeat(false, number - nvl(get(numbers, i - 1), -1) - 1), true)))
"""


class _Route(NamedTuple):
    """Maps a length bucket (``grade``) to the tile grid of one band."""

    grade: int
    in_band: bool
    first_tile: int
    rows: int
    columns: int

    @property
    def stop_tile(self) -> int:
        return self.first_tile + self.rows * self.columns


def dedup_lines(
    docs: DataFrame, max_edits: int | None = None, chars_per_edit: int = 10
) -> DataFrame:
    """Keep only the first line of each cluster of similar lines; add ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Two lines are similar if they differ by at most one edit per
    ``chars_per_edit`` code points of the shorter line, so short lines must match exactly. The edit
    distance is uncapped unless ``max_edits`` is set. Clusters are the connected components. Lines
    are ordered by ``doc_id`` and then by line number.

    Blank lines are always kept, and null text stays null. Duplicate rows get the same result, and
    rows with a null id keep all their lines. Other columns pass through unless an added column
    overwrites them.
    """
    if max_edits is not None:
        require_non_negative(max_edits=max_edits)
    if chars_per_edit < 2:
        raise ValueError(f"chars_per_edit must be 2 or more, not {chars_per_edit}")

    def build_keep_masks() -> DataFrame:
        clusters = cluster_lines(docs, Segmentation(max_edits, chars_per_edit))
        first_lines = (
            clusters.groupBy("line_class")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        line_numbers = F.sort_array(F.collect_set("line_no")).alias("numbers")
        return (
            first_lines.groupBy("doc_id")
            .agg(line_numbers)
            .selectExpr("doc_id", _AS_FLAGS)
        )

    # The output columns hold intermediate values until the final counts are computed: ``n_lines``
    # holds the lines, and ``n_removed`` holds the keep mask and then the retained lines.
    keep_masks = materialize_and_drop_intermediates(
        docs.sparkSession, build_keep_masks
    ).toDF("doc_id", "n_removed")
    lines = F.col("n_lines")
    temp_col = F.col("n_removed")
    retained_lines = F.filter(
        lines, lambda line, i: F.get(temp_col, i) | _is_blank(line) | F.isnull("doc_id")
    )
    return (
        docs.drop("n_removed")
        .join(keep_masks.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("n_lines", F.split("text", "\n"))
        .withColumn("n_removed", retained_lines)
        .withColumns(
            {
                "text": F.array_join(temp_col, "\n"),
                "n_lines": F.zeroifnull(F.array_size(lines)).cast("long"),
                "n_removed": F.zeroifnull(
                    F.array_size(lines) - F.array_size(temp_col)
                ).cast("long"),
            }
        )
    )


def cluster_lines(docs: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Cluster similar lines, returning one row per distinct non-blank line.

    ``first`` is the line's first occurrence, ``copies`` is its occurrence count, and
    ``line_class`` is its cluster id.
    """
    all_lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        F.posexplode(F.split(sanitize_text("text"), "\n")).alias("line_no", "text"),
    )
    lines = materialize_and_release_shuffles(
        all_lines.filter(~_is_blank(F.col("text")))
        .groupBy(F.expr(_BY_LENGTH).alias("length"), "text")
        .agg(
            F.expr("min(struct(doc_id, line_no)) AS first"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {"id": F.monotonically_increasing_id(), "size": F.octet_length("text")}
        )
        .withColumn("length", F.expr("int(shiftright(length, 32))"))
    )
    components = connected_components(_find_similar_pairs(lines, segmentation))
    return lines.join(components, "id", "left").selectExpr(
        "first", "copies", "nvl(component, id) AS line_class"
    )


def _find_similar_pairs(lines: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Return enough similar pairs (``src, dst``) to connect every cluster of similar lines.

    Each line is replicated to several tiles, so tiles run in waves ordered by length. Each wave
    reads only the lines in its length range, shuffles about as much text as the whole input, and
    then releases its shuffle data.
    """

    def link_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = _find_tile_links(batches, segmentation)
        release_memory()
        yield links

    spark = lines.sparkSession
    lines = lines.filter(F.col("length") >= segmentation.chars_per_edit)
    lines = lines.withColumn("grade", F.expr(_GRADE))
    agg_exprs = (
        "min(length) AS shortest",
        "max(length) AS longest",
        "sum(size) AS size",
    )
    buckets = sorted(lines.groupBy("grade").agg(*map(F.expr, agg_exprs)).collect())
    length_ranges = {
        bucket.grade: (bucket.shortest, bucket.longest) for bucket in buckets
    }
    max_bytes = math.ceil(setting(spark, MAX_TASK_VALUES) * _BYTES_PER_VALUE)

    routes, tile_offsets, shuffle_offsets = [], [0], [0]
    for band in _iter_length_bands(buckets, max_bytes):
        max_length = band[-1].longest + segmentation.edits(band[-1].longest)
        probe_buckets = [
            bucket
            for bucket in buckets
            if band[0].shortest <= bucket.shortest <= max_length
        ]
        rows = math.ceil(_total_bytes(band) / max_bytes)
        columns = math.ceil(
            _total_bytes(probe_buckets) / (_PROBING_PER_INDEXED * max_bytes)
        )
        routes += [
            _Route(bucket.grade, bucket in band, tile_offsets[-1], rows, columns)
            for bucket in probe_buckets
        ]
        tile_offsets.append(tile_offsets[-1] + rows * columns)
        shuffle_offsets.append(
            shuffle_offsets[-1]
            + _total_bytes(probe_buckets) * rows
            + _total_bytes(band) * (columns - 1)
        )

    def run_wave(start: int, stop: int) -> DataFrame:
        wave_routes = [
            route
            for route in routes
            if route.first_tile < stop and route.stop_tile > start
        ]
        lengths = [
            length for route in wave_routes for length in length_ranges[route.grade]
        ] or [0]
        wave_lines = lines.filter(F.col("length").between(min(lengths), max(lengths)))
        routed = wave_lines.join(
            F.broadcast(small_table(spark, wave_routes, _ROUTES_SCHEMA)), "grade"
        )
        n_tasks = min(stop - start, MAX_PARTITIONS)
        return materialize_and_release_shuffles(
            _tiled(routed)
            .filter(F.col("tile").between(start, stop - 1))
            .withColumn("task", F.expr(f"int(tile % {n_tasks})"))
            .repartitionById(n_tasks, "task")
            .groupBy("task", "tile")
            .applyInArrow(link_tile, "src BIGINT, dst BIGINT")
        )

    bytes_per_wave = max(
        _total_bytes(buckets), max_bytes * spark.sparkContext.defaultParallelism
    )
    wave_offsets = np.linspace(
        0,
        shuffle_offsets[-1],
        math.ceil(shuffle_offsets[-1] / bytes_per_wave),
        endpoint=False,
    )
    boundaries = {
        0,
        *map(int, np.interp(wave_offsets, shuffle_offsets, tile_offsets)),
        max(1, tile_offsets[-1]),
    }
    return reduce(DataFrame.union, starmap(run_wave, pairwise(sorted(boundaries))))


def _iter_length_bands(buckets: list[Row], max_bytes: int) -> Iterator[list[Row]]:
    """Group consecutive length buckets into bands of similar length.

    A band can exceed ``max_bytes`` only if it consists of a single bucket.
    """
    band: list[Row] = []
    for bucket in buckets:
        if band and (
            _total_bytes(band) + bucket.size > max_bytes
            or bucket.longest > _SPREAD * band[0].shortest
        ):
            yield band
            band = []
        band.append(bucket)
    if band:
        yield band


def _total_bytes(buckets: list[Row]) -> int:
    return sum(bucket.size for bucket in buckets)


def _tiled(routed: DataFrame) -> DataFrame:
    """Replicate each line to its tiles.

    A line is indexed in one row of its band's tile grid and probes one column of each nearby band.
    """
    assignments = routed.selectExpr(
        "id",
        "text",
        "first_tile",
        """if(in_band, transform(sequence(0L, columns - 1),
            column -> pmod(xxhash64(id), rows) * columns + column), array()) AS indexed""",
        """transform(sequence(0L, rows - 1),
            row -> row * columns + pmod(xxhash64(id), columns)) AS probing""",
    )
    return assignments.selectExpr(
        "*", "explode(array_union(indexed, probing)) AS place"
    ).selectExpr(
        "first_tile + place AS tile",
        "id",
        "text",
        "array_contains(indexed, place) AS indexed",
        "array_contains(probing, place) AS probing",
    )


def _find_tile_links(
    batches: Iterator[pa.RecordBatch], segmentation: Segmentation
) -> pa.RecordBatch:
    tile = pa.Table.from_batches(batches).combine_chunks()
    release_memory()
    build_rows, probe_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("indexed", "probing")
    )
    links = []
    if len(build_rows):
        (texts,) = tile["text"].chunks
        links += SegmentIndex(texts, build_rows, segmentation).links(probe_rows)
    src, dst = tile["id"].to_numpy()[np.array(links, np.int64).reshape(-1, 2).T]
    return pa.record_batch({"src": src, "dst": dst})


def _is_blank(line: Column) -> Column:
    # ltrim stops at the first non-whitespace character, whereas rtrim scans the whole line.
    return F.ltrim(line, F.lit(" \t\v\f\r")) == ""
