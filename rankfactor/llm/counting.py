"""Compute the document frequency of every key in every text.

Similarity joins extract hundreds of keys per text, and most keys occur only once. One Spark row
per key would be several times larger than the text. Instead, all keys that a slice of texts sends
to one bucket are packed into a single row, a *message*, and each bucket is counted as an array.
The number of buckets scales with the data so that every bucket fits in a task's memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.arrays import from_binary, to_binary
from rankfactor.llm.batches import release_memory, slices
from rankfactor.plans.lineage import store_and_measure
from rankfactor.plans.sizing import (
    MAX_PARTITIONS,
    MIN_TASK_ROWS,
    choose_num_partitions,
    setting,
)

MESSAGE_SCHEMA = "bucket INT, keys BINARY, owners BINARY"

# Bucketing uses all 64 bits of a key. Within a bucket, keys are compared on this many low bytes.
KEY_BYTES = 6
KEY_MASK = np.uint64((1 << 8 * KEY_BYTES) - 1)
# Maximum number of hot keys serialized into the task closure, at 16 bytes each.
MAX_HOT_KEYS = 1 << 18

# Number of NumPy values a task holds in memory per key while sorting and counting.
_VALUES_PER_KEY = 24
# A key is a hot-key candidate if it occurs in at least this many texts of one slice.
_MIN_HOT_CANDIDATE_COUNT = 8

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
CountReporter = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Table]


class KeyCounter:
    """Counts key occurrences in ``texts``, a DataFrame of ``id, text``.

    ``extract_keys`` returns each text's distinct 64-bit keys in one flat array, and the number of
    keys per text. A first pass computes ``sizes`` (``id, n``) and detects hot keys. Hot keys are
    salted across all buckets and use their first-pass count, which is a lower bound. All other
    counts are exact.
    """

    def __init__(self, texts: DataFrame, extract_keys: KeyExtractor):
        spark = texts.sparkSession
        self._texts, self._keys_of = texts, extract_keys
        partial_counts, metrics = store_and_measure(
            self._map_keys(_build_partial_counts, "id BIGINT, key BIGINT, n BIGINT"),
            F.expr("sum(if(key IS NULL, n, 0)) AS n_keys"),
        )
        self.sizes = partial_counts.filter("key IS NULL").select("id", "n")
        self.buckets = choose_num_partitions(
            spark, metrics["n_keys"] or 0, _VALUES_PER_KEY
        )
        candidates = (
            partial_counts.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(F.sum("n").alias("n"))
        )
        hot_keys = candidates.filter(F.col("n") > setting(spark, MIN_TASK_ROWS))
        self._hot = hot_keys.orderBy(F.desc("n"), "key").limit(MAX_HOT_KEYS).toArrow()

    def shared(self, report: CountReporter, schema: str) -> DataFrame:
        """Apply ``report(keys, ids, counts)`` to all occurrences of keys in multiple texts."""
        n_buckets = self.buckets
        hot_keys = self._hot["key"].to_numpy().view(np.uint64) & KEY_MASK
        hot_counts = np.append(self._hot["n"].to_numpy(), 0)

        def build_messages(
            ids: np.ndarray, keys: np.ndarray, sizes: np.ndarray
        ) -> pa.Table:
            text_ids = np.repeat(ids, sizes)
            is_hot = _find_key_indices(keys & KEY_MASK, hot_keys) >= 0
            salted_keys = keys + text_ids.view(np.uint64) * is_hot
            return pack_messages(
                assign_buckets(salted_keys, n_buckets), keys, text_ids, KEY_BYTES
            )

        def count_keys(keys: np.ndarray, text_ids: np.ndarray) -> pa.Table:
            _, inverse, totals = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            hot_indices = _find_key_indices(keys, hot_keys)
            counts = np.where(
                hot_indices >= 0, hot_counts[hot_indices], totals[inverse]
            )
            is_shared = counts > 1
            return report(keys[is_shared], text_ids[is_shared], counts[is_shared])

        return apply_per_bucket(
            self._map_keys(build_messages, MESSAGE_SCHEMA),
            n_buckets,
            count_keys,
            schema,
        )

    def _map_keys(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        extract_keys = self._keys_of

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slices(batch["text"]):
                    ids = batch["id"][row_slice].to_numpy()
                    yield from func(
                        ids, *extract_keys(batch["text"][row_slice])
                    ).to_batches()
                release_memory()

        return self._texts.select("id", "text").mapInArrow(process_batches, schema)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each bit affects all others."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def assign_buckets(values: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash 64-bit values uniformly into buckets, using the narrowest dtype for faster sorting."""
    return (splitmix64(values) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )


def pack_messages(
    bucket_ids: np.ndarray, keys: np.ndarray, text_ids: np.ndarray, key_bytes: int
) -> pa.Table:
    """Build one message per bucket, containing the low bytes of its keys and their text ids."""
    order = np.argsort(bucket_ids, kind="stable")
    distinct_buckets, sizes = np.unique(bucket_ids[order], return_counts=True)
    low_bytes = keys[order].view(np.uint8).reshape(-1, 8)[:, :key_bytes]
    columns = [
        distinct_buckets.astype(np.int32),
        to_binary(low_bytes, sizes),
        to_binary(text_ids[order], sizes),
    ]
    return pa.table(columns, ["bucket", "keys", "owners"])


def apply_per_bucket(
    messages: DataFrame,
    n_buckets: int,
    func: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Repartition messages by bucket and apply ``func(keys, ids)`` to each bucket."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        result = func(*_unpack_messages(bucket))
        release_memory()
        return result

    partitioned = messages.repartitionById(min(n_buckets, MAX_PARTITIONS), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(process_bucket, schema)


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    text_ids = from_binary(messages["owners"], np.int64)
    low_bytes = from_binary(messages["keys"], np.uint8).reshape(len(text_ids), -1)
    return (
        np.pad(low_bytes, [(0, 0), (0, 8 - low_bytes.shape[1])])
        .view(np.uint64)
        .ravel(),
        text_ids,
    )


def _build_partial_counts(
    ids: np.ndarray, keys: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Return one count row per text (null key) and one per hot-key candidate (null id)."""
    distinct_keys, counts = np.unique(keys.view(np.int64), return_counts=True)
    is_candidate = counts >= _MIN_HOT_CANDIDATE_COUNT
    text_sizes = pa.table({"id": ids, "key": pa.nulls(len(ids)), "n": sizes})
    candidates = pa.table(
        {"key": distinct_keys[is_candidate], "n": counts[is_candidate]}
    )
    return pa.concat_tables([text_sizes, candidates], promote_options="default")


def _find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    return pc.index_in(keys, pa.array(lookup_keys)).fill_null(-1).to_numpy()
