"""A static table for key lookups from streaming micro-batches."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, floor, lit, pmod, xxhash64

from pairlink.sources.versioned import VersionedTable
from pairlink.workspace import materialize

ROWS_PER_BUCKET = 100_000
KEYS_PER_FETCH = 1_000_000

_HASH_RANGE = 2**31
_MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class KeyedTable:
    """A write-once lookup table, partitioned into buckets by key hash range."""

    rows: DataFrame
    key: tuple[str, ...]
    n_buckets: int

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        build: Callable[[], DataFrame],
    ) -> "KeyedTable":
        """Open the table in ``folder``, creating it from ``build()`` if it does not exist."""
        layout_table, data_table = (
            VersionedTable(spark, f"{folder}/{name}") for name in ("layout", "rows")
        )
        if not data_table.has(0):
            df = materialize(build())
            n_buckets = min(_MAX_BUCKETS, df.count() // ROWS_PER_BUCKET + 1)
            layout_columns = lit(n_buckets).alias("n_buckets"), lit(
                df.schema.toDDL()
            ).alias("schema")
            layout_table.write(
                0, spark.range(1, numPartitions=1).select(*layout_columns)
            )
            bucket = _hash_range_index(key, layout_table.latest().first().n_buckets)
            bucketed_df = df.withColumn("bucket", bucket).repartition("bucket")
            data_table.write(0, bucketed_df, partition_by=["bucket"])
        n_buckets, schema = layout_table.latest().first()
        df = spark.read.schema(f"{schema}, bucket BIGINT").parquet(
            data_table.versions()[0]
        )
        return cls(df, tuple(key), n_buckets)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Eagerly fetch the rows matching ``keys`` without shuffling the stored table.

        Keys are processed in batches of about ``KEYS_PER_FETCH`` to limit the broadcast size.
        """
        key_columns = [
            col(name).cast(self.rows.schema[name].dataType) for name in self.key
        ]
        keys = materialize(keys.select(*key_columns).distinct())
        n_batches = max(1, math.ceil(keys.count() / KEYS_PER_FETCH))
        key_batches = (
            keys.filter(_hash_range_index(self.key, n_batches) == i)
            for i in range(n_batches)
        )
        return reduce(
            DataFrame.union,
            (materialize(self.matching(batch)) for batch in key_batches),
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, scanning only their bucket partitions.

        ``keys`` must be small enough to broadcast.
        """
        buckets = (
            keys.select(_hash_range_index(self.key, self.n_buckets))
            .distinct()
            .collect()
        )
        pruned_df = self.rows.filter(
            col("bucket").isin([row[0] for row in buckets])
        ).drop("bucket")
        return pruned_df.join(broadcast(keys), list(self.key), "left_semi")


def _hash_range_index(key: Sequence[str], n_ranges: int) -> Column:
    """Map a key's hash to one of ``n_ranges`` equal ranges, so batches span contiguous buckets."""
    return floor(pmod(xxhash64(*key), _HASH_RANGE) * n_ranges / _HASH_RANGE)
