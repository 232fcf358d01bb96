"""Cluster near-duplicate embeddings using random-hyperplane LSH and exact cosine similarity.

In each hash table, a vector's signature records which side of several random hyperplanes it lies
on (Charikar, 2002). Vectors with the same label and signature are compared exactly, one tile at a
time. A pair is counted only in the first table where it collides. Each tile emits per-vector link
counts and a spanning forest, so the pairs of a large cluster are never materialized as rows.

A dense cluster of near-duplicates would still need a quadratic number of tiles. However, vectors
within half the threshold angle of a centroid are all linked to each other. Links within such a
*clique* are derived from its size, and its members are compared only with the non-members in their
buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.arrays import to_matrix, to_vectors
from rankfactor.functions.scalars import is_finite_sql
from rankfactor.functions.union_find import local_roots
from rankfactor.llm.batches import with_kernel_columns, list_column
from rankfactor.llm.tables import bounded_sample
from rankfactor.operators.components import connected_components
from rankfactor.options import require_positive, require_probability
from rankfactor.plans.lineage import (
    materialize_and_release_shuffles,
    materialize_and_drop_intermediates,
)
from rankfactor.plans.sizing import MAX_TASK_VALUES, setting
from rankfactor.plans.skew import lookup_join

# Comparing a vector with this many others costs about as much as shuffling it once.
_BUCKET_SIZE = 256
_MIN_BITS = 4
# Number of hash tables processed per batch, which bounds the shuffle files on disk at any time.
_WAVE = 6
# Number of values a task holds in memory per pair in a tile, if every pair is linked.
_VALUES_PER_PAIR = 64
# Sample size for finding clique centroids, and the sampled cluster size a clique must exceed.
_SAMPLE_SIZE, _SMALLEST_CROWD = 2000, 5
_BUCKET = ["group", "table", "signature"]


@dataclass(frozen=True)
class SignHashing:
    """Random-hyperplane LSH with ``tables`` hash tables and ``bits`` sign bits per signature."""

    bits: int
    tables: int
    seed: int

    @classmethod
    def sized(
        cls, n_vectors: int, threshold: float, miss: float, seed: int
    ) -> "SignHashing":
        """Choose ``bits`` for small buckets and ``tables`` for the false negative rate ``miss``."""
        bits = max(_MIN_BITS, round(math.log2(max(1, n_vectors) / _BUCKET_SIZE)))
        no_collision_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits,
            (
                max(1, math.ceil(math.log(miss, no_collision_prob)))
                if no_collision_prob
                else 1
            ),
            seed,
        )

    def signatures(self, vectors: np.ndarray, tables: int) -> np.ndarray:
        """Return one row per vector with its signatures in the first ``tables`` hash tables."""
        rng = np.random.default_rng(self.seed)
        planes = rng.normal(size=(tables * self.bits, vectors.shape[1]))
        signs = (vectors @ planes.T > 0).reshape(len(vectors), tables, self.bits)
        return signs @ (1 << np.arange(self.bits))


def embedding_components(
    embeddings: DataFrame, threshold: float = 0.93, miss: float = 1e-4, seed: int = 42
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Vectors are linked if they have the same label and dimension and a cosine similarity of at least
    ``threshold``. ``miss`` is the false negative rate for pairs exactly at the threshold; it is far
    lower for more similar pairs. Each component is identified by its lowest id, and that vector is
    kept.

    A row has no links if its id, label or vector is null, or if the vector is zero or contains a
    null or non-finite value. Duplicate rows count as one vector. Other columns are ignored.
    """
    require_positive(threshold=threshold, miss=miss)
    require_probability(threshold=threshold, miss=miss)
    return materialize_and_drop_intermediates(
        embeddings.sparkSession,
        partial(_compute_components, embeddings, threshold, miss, seed),
    )


def _compute_components(
    embeddings: DataFrame, threshold: float, miss: float, seed: int
) -> DataFrame:
    digests, points = _deduplicate_vectors(embeddings)
    n_points, max_group_size = (
        points.groupBy("group").count().selectExpr("sum(count)", "max(count)").first()
    )
    points = materialize_and_release_shuffles(
        _assign_cliques(points, n_points or 0, threshold)
    )
    lsh = SignHashing.sized(max_group_size or 0, threshold, miss, seed)
    link_batches = (
        materialize_and_release_shuffles(
            _compare_in_tiles(points, lsh, tables, threshold)
        )
        for tables in batched(range(lsh.tables), _WAVE)
    )
    links = reduce(DataFrame.union, link_batches, _link_within_cliques(points))

    forest = links.filter("id != root").selectExpr("id AS src", "root AS dst")
    summary = (
        points.select("id", "digest", "copies")
        .join(links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left")
        .join(connected_components(forest), "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + nvl(n_links, 0) AS n",
            "nvl(component, id) AS lowest",
        )
    )
    return (
        embeddings.select("vec_id")
        .join(
            lookup_join(digests, {"digest": materialize_and_release_shuffles(summary)}),
            "vec_id",
            "left",
        )
        .selectExpr(
            "vec_id", "nvl(n, 0) AS n_links", "nvl(lowest, vec_id) AS component_id"
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each valid row's ``digest``, and the distinct vectors with their ``copies`` count."""
    valid_rows = embeddings.select("vec_id", "embedding", "label").dropna()
    valid_rows = valid_rows.filter(f"forall(embedding, x -> {is_finite_sql('x')})")
    hashed_rows = valid_rows.filter("exists(embedding, x -> x != 0)").selectExpr(
        "vec_id",
        "embedding",
        "concat(size(embedding), ':', string(label)) AS group",
        "unhex(md5(concat(string(embedding), string(label)))) AS digest",
    )
    digests = materialize_and_release_shuffles(
        hashed_rows.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    )
    representatives = digests.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    points = hashed_rows.join(representatives, ["vec_id", "digest"]).dropDuplicates(
        ["vec_id", "digest"]
    )
    return digests, materialize_and_release_shuffles(
        points.withColumn("id", F.col("vec_id").cast("long"))
    )


def _assign_cliques(points: DataFrame, n_points: int, threshold: float) -> DataFrame:
    """Add ``clique``: the 1-based index of the nearest centroid if close enough, otherwise 0.

    Centroids are computed only for dense clusters that are too large for one tile.
    """
    sample_fraction = _SAMPLE_SIZE / max(n_points, _SAMPLE_SIZE)
    size_threshold = max(_SMALLEST_CROWD, _get_tile_size(points) * sample_fraction)

    def find_centroids(sample: pa.Table) -> pa.Table:
        ((_, vectors),) = _group_by_dimension(
            sample.sort_by("id")["embedding"].combine_chunks()
        )
        unit_vectors = _normalize_vectors(vectors)
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        centroids = unit_vectors[:0]
        while (
            in_cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() > size_threshold:
            centroids = np.vstack([centroids, unit_vectors[in_cluster].mean(axis=0)])
            adjacency[in_cluster] = adjacency[:, in_cluster] = False
        return pa.table({"centre": to_vectors(_normalize_vectors(centroids))})

    sample = bounded_sample(points, "id", _SAMPLE_SIZE).groupBy("group")
    centroid_rows = sample.applyInArrow(
        find_centroids, "centre ARRAY<DOUBLE>"
    ).collect()
    centroids = sorted(row.centre for row in centroid_rows)
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def assign_batch(vectors: pa.Array) -> dict:
        cliques = np.zeros(len(vectors), np.int32)
        for row_mask, matrix in _group_by_dimension(vectors):
            if candidates := [
                centroid for centroid in centroids if len(centroid) == matrix.shape[1]
            ]:
                cosines = _normalize_vectors(matrix) @ np.transpose(candidates)
                cliques[row_mask] = (1 + cosines.argmax(axis=1)) * (
                    cosines.max(axis=1) >= min_cosine
                )
        return {"clique": cliques}

    return with_kernel_columns(points, F.col("embedding"), assign_batch, "clique INT")


def _link_within_cliques(points: DataFrame) -> DataFrame:
    """Return ``id, n_links, root`` for each clique member, counting only intra-clique links."""
    members = points.filter("clique > 0").selectExpr(
        "id", "copies", "clique || ':' || group AS key"
    )
    cliques = members.groupBy("key").agg(
        F.sum("copies").alias("n"), F.min("id").alias("root")
    )
    # Centroids are shared across labels, so the clique count is unbounded and needs a size check.
    joined = lookup_join(members, {"key": materialize_and_release_shuffles(cliques)})
    return joined.selectExpr("id", "n - copies AS n_links", "root")


def _compare_in_tiles(
    points: DataFrame, lsh: SignHashing, tables: tuple[int, ...], threshold: float
) -> DataFrame:
    """Return ``id, n_links, root`` for each linked vector in each tile of the given hash tables."""

    def compute_signatures(vectors: pa.Array) -> dict:
        signatures = np.zeros((len(vectors), len(tables)), np.int64)
        for row_mask, matrix in _group_by_dimension(vectors):
            signatures[row_mask] = lsh.signatures(matrix, tables[-1] + 1)[:, tables]
        return {
            "signatures": list_column(
                signatures.ravel(), np.full(len(vectors), len(tables))
            )
        }

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, lsh, threshold)

    bucketed = (
        with_kernel_columns(
            points, F.col("embedding"), compute_signatures, "signatures ARRAY<BIGINT>"
        )
        .selectExpr(
            "id", "copies", "embedding", "group", "clique", "posexplode(signatures)"
        )
        .selectExpr(
            "* EXCEPT (pos, col)", f"pos + {tables[0]} AS table", "col AS signature"
        )
    )
    tiles = _tiled(bucketed).groupBy(*_BUCKET, "low", "high")
    return tiles.applyInArrow(find_links, "id BIGINT, n_links BIGINT, root BIGINT")


def _tiled(filed: DataFrame) -> DataFrame:
    """Split large buckets into slices and replicate each vector to its slice's ``low, high`` tiles.

    A bucket's largest clique is assigned to the last slices, which are not paired with each other.
    """
    tile_size = _get_tile_size(filed)
    large_buckets = (
        filed.groupBy(*_BUCKET, "clique")
        .count()
        .groupBy(*_BUCKET)
        .agg(
            F.expr("sum(count) AS n"),
            F.expr("max(struct(IF(clique > 0, count, 0) AS n, clique)) AS top"),
        )
        .filter(F.col("n") > tile_size)
        .selectExpr(
            *_BUCKET,
            "nullif(top.clique, 0) AS crowd",
            f"ceil((n - top.n) / {tile_size}) AS n_mixed",
            f"ceil(top.n / {tile_size}) AS n_crowded",
        )
    )
    slice_sql = "IF(clique = crowd, n_mixed + pmod(hash(id), n_crowded), pmod(hash(id), n_mixed))"
    paired_slices_sql = "sequence(0L, n_mixed + IF(clique = crowd, 0, n_crowded) - 1)"
    return (
        filed.join(materialize_and_release_shuffles(large_buckets), _BUCKET, "left")
        .fillna({"n_mixed": 1, "n_crowded": 0})
        .filter("n_mixed > 0")
        .selectExpr(
            *filed.columns,
            f"{slice_sql} AS slice",
            f"explode({paired_slices_sql}) AS other",
        )
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .drop("other")
    )


def _link_tile(tile: pa.Table, lsh: SignHashing, threshold: float) -> pa.Table:
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    ids, copies, slices, cliques = (
        tile[c].to_numpy() for c in ("id", "copies", "slice", "clique")
    )
    ((_, vectors),) = _group_by_dimension(tile["embedding"].combine_chunks())
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    rows = np.flatnonzero(slices == low)
    columns = np.flatnonzero(slices == high)
    norm_products = np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
    is_linked = vectors[rows] @ vectors[columns].T / norm_products >= threshold
    is_linked &= (cliques[rows, None] != cliques[columns]) | (cliques[columns] == 0)
    src, dst = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    src, dst = rows[src], columns[dst]
    for earlier_signatures in lsh.signatures(vectors, table).T:
        is_new_pair = earlier_signatures[src] != earlier_signatures[dst]
        src, dst = src[is_new_pair], dst[is_new_pair]

    n_links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    forest = local_roots(pa.table({"id": src, "neighbor": dst}))
    members = forest["id"].to_numpy()
    roots = forest["root"].to_numpy()
    return pa.table(
        {
            "id": ids[members],
            "n_links": n_links[members].astype(int),
            "root": ids[roots],
        }
    )


def _get_tile_size(df: DataFrame) -> int:
    return math.isqrt(setting(df.sparkSession, MAX_TASK_VALUES) // _VALUES_PER_PAIR)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and a float64 matrix for each distinct vector dimension.

    Vectors are scaled by powers of two, which is exact, to avoid overflow or underflow on squaring.
    """
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        matrix = to_matrix(vectors.filter(dims == dim), dim).astype(np.float64)
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield dims == dim, np.ldexp(matrix, -exponents)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
