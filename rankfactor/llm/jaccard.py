"""Join documents by the Jaccard similarity of their word n-grams, with prefix filtering.

Shingles are sorted by ascending document frequency. Two sets can only be similar if their prefixes
(their first few shingles) overlap, so only prefixes are joined. Length, positional and suffix
filters prune the candidate pairs, and each remaining pair is verified once (Xiao, Wang, Lin and Yu,
*Efficient Similarity Joins for Near Duplicate Detection*, 2008). A shingle unique to one document
cannot match. Most documents have only such shingles in their prefix and never reach the join.

Text is split into words on ASCII whitespace, and A-Z is lowercased. A text of fewer than ``n``
words is a single shingle. A null text or one without words has no shingles and no links. Shingles
are compared by hash. ``doc_id`` identifies a document: duplicate rows get the same result, and rows
with a null id are excluded from matching. Other input columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.batches import sizes_to_offsets, list_column, sanitize_text
from rankfactor.llm.counting import (
    KEY_BYTES,
    MESSAGE_SCHEMA,
    KeyCounter,
    assign_buckets,
    pack_messages,
    apply_per_bucket,
    splitmix64,
)
from rankfactor.llm.linking import SimilarityJoin, join_pair_items
from rankfactor.llm.parity import hamming_distance, compute_parity_signatures
from rankfactor.llm.words import NOT_WHITE_SPACE, Words
from rankfactor.options import require_positive, require_probability
from rankfactor.plans.lineage import (
    materialize_and_release_shuffles,
    materialize_and_drop_intermediates,
)
from rankfactor.plans.skew import lookup_join

_SETS_SCHEMA = (
    "id BIGINT, size BIGINT, n_prefix INT, atypical FLOAT, parity ARRAY<BIGINT>,"
    " ranks ARRAY<BIGINT>"
)
# A shingle's rank packs its log frequency into the byte above its hash.
_FREQUENCY_SHIFT = np.uint64(8 * KEY_BYTES)
_STEPS_PER_DOUBLING = 4
_SUFFIX_PIVOTS = 16
_ROLLING_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class JaccardLinks:
    """Result of a Jaccard similarity join.

    ``members`` (``doc_id, representative``) maps each document to the lowest id with an identical
    shingle set. ``links`` (``src, dst, similarity``) holds every similar pair of representatives.
    A document that appears in neither table has no similar documents.
    """

    members: DataFrame
    links: DataFrame


def jaccard_components(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each input row.

    ``component_id`` is the lowest id in the document's connected component. Pairs that are already
    connected are skipped, which keeps large clusters of near-duplicates cheap.
    """

    def assign_components() -> DataFrame:
        index = _PrefixIndex(docs, n, threshold)
        components = index.join.components(index.postings).toDF(
            "representative", "component"
        )
        members = lookup_join(index.members, {"representative": components}, "left")
        sizes = index.sizes.groupBy(F.expr("id AS doc_id")).agg(
            F.max("n").alias("n_shingles")
        )
        component_sql = "coalesce(component, representative, doc_id) AS component_id"
        doc_sizes = docs.select("doc_id").join(sizes, "doc_id", "left")
        return doc_sizes.join(members, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", component_sql
        )

    return materialize_and_drop_intermediates(docs.sparkSession, assign_components)


def jaccard_links(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> JaccardLinks:
    """Return all links between distinct shingle sets, and the member documents of each set."""
    index = _PrefixIndex(docs, n, threshold)
    return JaccardLinks(index.members, index.join.links(index.postings))


class _PrefixIndex:
    """Inverted index from prefix shingles to the distinct shingle sets that could have a match."""

    def __init__(self, docs: DataFrame, n: int, threshold: float):
        require_positive(n=n, threshold=threshold)
        require_probability(threshold=threshold)
        min_similarity = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(
            F.col("doc_id").cast("long").alias("id"),
            sanitize_text("text").alias("text"),
        )
        counter = KeyCounter(
            texts.filter("id IS NOT NULL"), partial(_hash_shingles, n=n)
        )
        sets = materialize_and_release_shuffles(
            _build_frequency_ordered_sets(counter, min_similarity)
        )

        # A set can only equal another if none of its shingles are unique to it.
        identity_sql = "CASE WHEN size = size(ranks) THEN 0L ELSE id END, size, parity, xxhash64(ranks)"
        fingerprints = sets.selectExpr(
            "id AS doc_id", f"md5(to_json(struct({identity_sql}))) AS identity"
        )
        fingerprints = materialize_and_release_shuffles(fingerprints)
        representatives = fingerprints.groupBy("identity").agg(
            F.min("doc_id").alias("representative")
        )
        representatives = materialize_and_release_shuffles(representatives)
        self.members = materialize_and_release_shuffles(
            lookup_join(fingerprints, {"identity": representatives}).drop("identity")
        )
        self.sizes = counter.sizes

        representative_ids = self.members.filter("doc_id = representative").selectExpr(
            "doc_id AS id"
        )
        prefixes = sets.selectExpr(
            "*", "size - size(ranks) AS n_own", "slice(ranks, 1, n_prefix) AS prefix"
        )
        prefixes = materialize_and_release_shuffles(
            prefixes.drop("ranks").join(representative_ids, "id", "left_semi")
        )
        self.postings = prefixes.selectExpr(
            "*", "posexplode(prefix) AS (place, key)"
        ).selectExpr(
            "key",
            "struct(atypical, id, size, n_own, n_own + place AS place, parity) AS item",
        )
        self.join = SimilarityJoin(
            partial(_is_candidate_pair, least=min_similarity),
            partial(
                _verify, sets=sets.select("id", "size", "ranks"), least=min_similarity
            ),
        )


def _hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, and the number of hashes per text."""
    words = Words(texts, NOT_WHITE_SPACE)
    vocabulary, codes = words.vocabulary()
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    n_shingles = np.minimum(words.counts, np.maximum(1, words.counts - n + 1))
    is_shingle_start = (
        np.arange(len(words)) < (words.bounds[:-1] + n_shingles)[words.text_numbers]
    )
    keys = splitmix64(
        words.rolling(word_hashes[codes], n, _ROLLING_BASE)[is_shingle_start]
    )
    for text_keys in np.split(keys, sizes_to_offsets(n_shingles)[1:-1]):
        text_keys.sort()
    text_indices = words.text_numbers[is_shingle_start]
    is_distinct = _differs_from_previous(keys, text_indices)
    return keys[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def _build_frequency_ordered_sets(counter: KeyCounter, least: Fraction) -> DataFrame:
    """Return the sets with a shared shingle in their prefix, with shared shingles in rank order."""
    buckets = counter.buckets

    def pack_ranks(keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> pa.Table:
        log_frequency = (_STEPS_PER_DOUBLING * np.log2(counts)).astype(np.uint64)
        ranks = log_frequency << _FREQUENCY_SHIFT | keys
        return pack_messages(assign_buckets(ids, buckets), ranks, ids, KEY_BYTES + 1)

    def pack_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each set's size as a rank message whose frequency byte is zero."""
        for batch in batches:
            ids = batch["id"].to_numpy()
            sizes = batch["n"].to_numpy()
            yield from pack_messages(
                assign_buckets(ids, buckets), sizes, ids, KEY_BYTES + 1
            ).to_batches()

    ranks = counter.shared(pack_ranks, MESSAGE_SCHEMA)
    messages = ranks.union(
        counter.sizes.filter("n > 0").mapInArrow(pack_sizes, MESSAGE_SCHEMA)
    )
    return apply_per_bucket(
        messages, buckets, partial(_assemble_sets, least=least), _SETS_SCHEMA
    )


def _assemble_sets(ranks: np.ndarray, owners: np.ndarray, least: Fraction) -> pa.Table:
    order = np.lexsort((ranks, owners))
    order = order[_differs_from_previous(ranks[order], owners[order])]
    ranks = ranks[order]
    ids, doc_indices = np.unique(owners[order], return_inverse=True)
    is_shingle = ranks >> _FREQUENCY_SHIFT > 0
    n_shared = np.bincount(doc_indices[is_shingle], minlength=len(ids))
    size = n_shared.copy()
    np.maximum.at(size, doc_indices[~is_shingle], ranks[~is_shingle].astype(np.int64))
    # Prefix length, excluding the shingles that are unique to the document.
    n_prefix = n_shared + 1 + size * least.numerator // -least.denominator

    can_link = n_prefix > 0
    ranks = ranks[is_shingle & can_link[doc_indices]]
    ids, size, n_shared, n_prefix = (
        column[can_link] for column in (ids, size, n_shared, n_prefix)
    )
    doc_indices = np.repeat(np.arange(len(ids)), n_shared)
    in_prefix = (
        np.arange(len(ranks))
        < (sizes_to_offsets(n_shared)[:-1] + n_prefix)[doc_indices]
    )
    log_frequency_sum = np.bincount(
        doc_indices, (ranks >> _FREQUENCY_SHIFT) * in_prefix, len(ids)
    )
    return pa.table(
        {
            "id": ids,
            "size": size,
            "n_prefix": n_prefix.astype(np.int32),
            "atypical": (-log_frequency_sum / (size - n_shared + n_prefix)).astype(
                np.float32
            ),
            "parity": compute_parity_signatures(ranks, n_shared),
            "ranks": list_column(ranks.view(np.int64), n_shared),
        }
    )


def _is_candidate_pair(one: Column, other: Column, least: Fraction) -> Column:
    """Apply the length, positional and parity filters to a pair.

    These filters only need the two postings of the pair's first common shingle.
    """
    sizes = one["size"], other["size"]
    total_size = sizes[0] + sizes[1]

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * (least.numerator + least.denominator)
            >= total_size * least.numerator
        )

    length_filter = (
        F.least(*sizes) * least.denominator >= F.greatest(*sizes) * least.numerator
    )
    position_filter = meets_threshold(
        F.least(sizes[0] - one["place"], sizes[1] - other["place"])
    )
    min_distance = (
        one["n_own"] + other["n_own"] + hamming_distance(one["parity"], other["parity"])
    )
    return (
        length_filter
        & position_filter
        & meets_threshold(F.shiftright(total_size - min_distance, 1))
    )


def _verify(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    @F.arrow_udf("bigint")
    def count_overlaps(
        src_ranks: pa.Array, dst_ranks: pa.Array, min_overlaps: pa.Array
    ) -> pa.Array:
        rows = zip(src_ranks, dst_ranks, min_overlaps.to_pylist(), strict=True)
        counts = [
            _count_overlap(x.values.to_numpy(), y.values.to_numpy(), minimum)
            for x, y, minimum in rows
        ]
        return pa.array(counts, pa.int64())

    scale = least.numerator + least.denominator
    min_overlap = F.expr(
        f"((src_size + dst_size) * {least.numerator} + {scale - 1}) DIV {scale}"
    )
    overlap = count_overlaps.asNondeterministic()("src_ranks", "dst_ranks", min_overlap)
    return (
        join_pair_items(pairs, sets)
        .withColumn("overlap", overlap)
        .withColumn("similarity", F.expr("overlap / (src_size + dst_size - overlap)"))
        .select(
            "src",
            "dst",
            "similarity",
            (F.col("overlap") >= min_overlap).alias("linked"),
        )
    )


def _count_overlap(one: np.ndarray, other: np.ndarray, min_overlap: int) -> int:
    """Return the intersection size of two sorted rank arrays, or 0 if the suffix filter fails.

    The filter splits both arrays at the same few pivots. The overlap between two pivots is at most
    the length of the shorter segment, and the sum of these bounds must reach ``min_overlap``.
    """
    splits = np.arange(0, len(one), -(-len(one) // _SUFFIX_PIVOTS))
    other_splits = np.searchsorted(other, one[splits])
    upper_bounds = np.minimum(
        np.diff(splits, append=len(one)), np.diff(other_splits, append=len(other))
    )
    if upper_bounds.sum() < min_overlap:
        return 0
    return np.count_nonzero(other.take(np.searchsorted(other, one), mode="clip") == one)


def _differs_from_previous(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    differs = np.ones(len(keys), bool)
    differs[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    return differs
