"""Joins that handle data skew by salting hot keys."""

import math
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.plans.sizing import (
    MAX_PARTITIONS,
    MIN_TASK_ROWS,
    fits_broadcast,
    setting,
)
from rankfactor.sources.tables import small_table

SALT = "_salt"

# Salt only the most frequent keys, to keep the hot key list within a few megabytes. Any other key
# has fewer rows than half an average partition, even at the maximum partition count.
MAX_HOT_KEYS = 2 * MAX_PARTITIONS

# The sample used to detect hot keys is sized to include each one about this many times or more.
_SAMPLED_ROWS_PER_HOT_KEY = 200


def hot_key_threshold(
    spark: SparkSession, num_rows: float, num_partitions: int
) -> float:
    """Return the row count above which a key is considered hot.

    It is at least half the average partition size, so at most ``2 * num_partitions`` keys are hot.
    """
    return max(num_rows / (2 * num_partitions), setting(spark, MIN_TASK_ROWS))


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a join key, and the number of salt buckets for each."""

    slices: dict[Any, int] = field(default_factory=dict)

    @classmethod
    def above(cls, threshold: float, counts: list[tuple[Any, float]]) -> "HotKeys":
        """Split each key with more rows than ``threshold`` into buckets well below that size."""
        return cls(
            {key: math.ceil(4 * n / threshold) for key, n in counts if n > threshold}
        )

    @classmethod
    def counted(
        cls, counts_df: DataFrame, key: str, count_col: str, threshold: float
    ) -> "HotKeys":
        """Detect hot keys from a DataFrame of exact row counts per key."""
        hot_keys_df = counts_df.filter(F.col(count_col) > threshold).select(
            key, count_col
        )
        return cls.above(
            threshold, hot_keys_df.orderBy(F.desc(count_col), key).take(MAX_HOT_KEYS)
        )

    @classmethod
    def sampled(
        cls, df: DataFrame, key: str, num_partitions: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling ``df``. The sample affects partitioning, never the result."""
        spark = df.sparkSession
        num_partitions = num_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / setting(spark, MIN_TASK_ROWS))
        sample_df = df.select(key).dropna().sample(fraction=fraction, seed=0)
        counts_df = sample_df.rollup(key).count().orderBy(F.desc("count"))
        top_counts = counts_df.take(min(2 * num_partitions, MAX_HOT_KEYS) + 1)
        if not top_counts:
            return cls()
        estimated_rows = top_counts[0]["count"] / fraction
        estimated_counts = [
            (value, n / fraction) for value, n in top_counts if value is not None
        ]
        return cls.above(
            hot_key_threshold(spark, estimated_rows, num_partitions), estimated_counts
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    def join_keys(self, key: str) -> list[str]:
        """Return the join keys, including the salt column if there are hot keys."""
        return [key, SALT] if self else [key]

    def salted(self, df: DataFrame, key: str, salt_col: str = SALT) -> DataFrame:
        """Add each row's salt bucket as ``salt_col``. The salt is 0 unless the key is hot.

        The salt is derived from row position, so duplicate rows are also spread across buckets.
        Sorting first keeps it deterministic across task retries, regardless of input order.
        """
        if not self:
            return df.withColumn(salt_col, F.lit(0))
        hot_keys_df = self._table(df, key, salt_col)
        skewed_df = df.join(hot_keys_df, key).sortWithinPartitions(
            F.xxhash64(*df.columns)
        )
        salted_df = skewed_df.withColumn(
            salt_col, F.pmod(F.hash(F.monotonically_increasing_id()), F.col(salt_col))
        )
        return (
            df.join(hot_keys_df, key, "left_anti")
            .withColumn(salt_col, F.lit(0))
            .unionByName(salted_df)
        )

    def separate(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a hot key and all other rows."""
        hot_keys_df = self._table(df, key, SALT)
        return df.join(hot_keys_df, key, "left_semi"), df.join(
            hot_keys_df, key, "left_anti"
        )

    def scatter(self, df: DataFrame, key: str) -> DataFrame:
        """Salt ``df`` if there are hot keys, or return it unchanged otherwise."""
        return self.salted(df, key) if self else df

    def replicate(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Replicate the rows of each hot key across all of its salt buckets."""
        if not self:
            return lookup_df
        all_salts = F.expr(f"explode(sequence(0, coalesce({SALT}, 1) - 1))")
        return lookup_df.join(
            self._table(lookup_df, key, SALT), key, "left"
        ).withColumn(SALT, all_salts)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted equivalent of ``df.join(lookup_df, key, how)``, for inner and left joins."""
        joined_df = self.scatter(df, key).join(
            self.replicate(lookup_df, key), self.join_keys(key), how
        )
        return joined_df.drop(SALT) if self else joined_df

    def _table(self, df: DataFrame, key: str, bucket_count_col: str) -> DataFrame:
        schema = f"{key} {dict(df.dtypes)[key]}, {bucket_count_col} INT"
        return F.broadcast(
            small_table(df.sparkSession, list(self.slices.items()), schema)
        )


def lookup_join(
    df: DataFrame, lookups: dict[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to each table in ``lookups``, a mapping of join key to lookup table.

    Each join key must be unique in its table. A table is broadcast only if its estimated size is
    within the broadcast threshold. Otherwise a shuffle join is used, with the hot keys of ``df``
    salted. ``how`` must be ``inner`` or one of the left join types.
    """
    broadcast_lookups = {
        key: lookup_df
        for key, lookup_df in lookups.items()
        if fits_broadcast(lookup_df)
    }
    joined_df = df
    # Run shuffle joins first, before broadcast joins widen the rows.
    for key, lookup_df in lookups.items():
        if key not in broadcast_lookups:
            hot_keys = HotKeys() if fits_broadcast(df) else HotKeys.sampled(df, key)
            joined_df = hot_keys.join(joined_df, lookup_df, key, how)
    for key, lookup_df in broadcast_lookups.items():
        joined_df = joined_df.join(F.broadcast(lookup_df), key, how)
    return joined_df
