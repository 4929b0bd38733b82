"""Salted joins that keep partitions balanced when join keys are skewed.

Each hot key is split into salt buckets (slices), and the matching rows of the other table are
replicated to every bucket. Salting only affects partitioning: the result equals the plain join.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from pairlink import filesystem
from pairlink.functions.literals import literal
from pairlink.functions.sizes import decoded_bytes

Key = str | Sequence[str]

ROWS_PER_SLICE_SETTING = "spark.pairlink.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 25_000

_MIN_HOT_KEYS = 4096
_SALTS_PER_PARTITION = 8
_MAX_EXPANSION = 2
_SAMPLES_PER_SLICE = 50
_MIN_REPARTITION_BYTES = 2**17
_MAX_REPARTITION_BYTES = 2**25


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum number of rows a key may send to one task before it is salted."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def may_be_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on compressed file sizes, allows a broadcast."""
    estimated_bytes = rows._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return estimated_bytes <= _get_broadcast_threshold(rows.sparkSession)


def is_broadcastable(rows: DataFrame) -> bool:
    """Check ``may_be_broadcastable`` and that the decoded size is at most twice the threshold.

    Scans the rows once, unless the size estimate already rules out a broadcast.
    """
    if not may_be_broadcastable(rows):
        return False
    decoded_size = rows.agg(F.sum(decoded_bytes(rows.schema))).first()[0] or 0
    return decoded_size <= _MAX_EXPANSION * _get_broadcast_threshold(rows.sparkSession)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across the cores before expensive per-row work.

    Large inputs already have enough splits, and tiny inputs are not worth a shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = filesystem.get_file_sizes(df, max_files=cores // 2)
    n_partitions = min(cores, sum(file_sizes) // _MIN_REPARTITION_BYTES)
    if (
        n_partitions <= len(file_sizes)
        or sum(file_sizes) > cores * _MAX_REPARTITION_BYTES
    ):
        return df
    return df.repartition(n_partitions)


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for hot key values, indexed by hash. Other values get one bucket."""

    slices: Mapping[int, int]
    found_in: frozenset[tuple[str, ...]] = frozenset()

    def __bool__(self) -> bool:
        return bool(self.slices)

    @classmethod
    def find(cls, rows: DataFrame, *keys: Key) -> "HotKeys":
        """Estimate the hot values of single or composite keys in one sampled scan of their columns.

        The number of hot values is capped based on the partition count. A value beyond the cap
        has less than an eighth of an average partition's rows, so it does not need salting.
        """
        bucket_size = get_rows_per_slice(rows.sparkSession)
        sample_rate = min(1.0, _SAMPLES_PER_SLICE / bucket_size)
        hashes = array(*(xxhash64(*_key_columns(key)) for key in keys))
        top_keys = (
            rows.sample(sample_rate, seed=0)
            .select(posexplode(hashes).alias("key", "hashed"))
            .groupBy("key", "hashed")
            .agg(ceil(count("*") / (sample_rate * bucket_size)).alias("slices"))
            .filter(col("slices") > 1)
            .orderBy(desc("slices"), "hashed")
            .take(len(keys) * _max_hot_keys(rows.sparkSession))
        )
        max_buckets = _max_salt_buckets(rows.sparkSession)
        bucket_counts: dict[int, int] = {}
        for row in top_keys:
            bucket_counts.setdefault(row.hashed, min(row.slices, max_buckets))
        return cls(
            bucket_counts,
            frozenset(tuple(_key_columns(keys[row.key])) for row in top_keys),
        )

    def one_slice(self, rows: DataFrame, key: Key) -> Column:
        """Return the salt bucket for each row.

        The salt is a hash of the row's integer columns and partition id, so duplicate rows are
        spread out too, and a retried task assigns the same salts as the failed attempt.
        """
        int_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, IntegralType)
        ]
        return pmod(
            F.hash(spark_partition_id(), *int_cols), self.slice_count(rows, key)
        )

    def all_slices(self, rows: DataFrame, key: Key) -> Column:
        """Return a generator column that replicates the other join side to every salt bucket."""
        return explode(sequence(lit(0), self.slice_count(rows, key) - 1))

    def slice_count(self, rows: DataFrame, key: Key) -> Column:
        """Return the number of salt buckets for each row's key."""
        key_hash = xxhash64(*_cast_key_to_match(rows, key).values())
        # Spark scans map literals linearly, so build a hash table with small bins instead.
        bins = [{"keys": [], "slices": [1]} for _ in range(len(self.slices) // 4 + 1)]
        for hot_hash, n_buckets in self.slices.items():
            bins[hot_hash % len(bins)]["keys"].append(hot_hash)
            bins[hot_hash % len(bins)]["slices"].append(n_buckets)
        hash_table = literal(
            bins, "array<struct<keys: array<bigint>, slices: array<int>>>"
        )
        key_bin = hash_table[pmod(key_hash, len(bins))]
        return key_bin["slices"][array_position(key_bin["keys"], key_hash)]


NO_HOT_KEYS = HotKeys({})


def prepare_lookup(
    rows: DataFrame, table: DataFrame, *keys: Key
) -> tuple[DataFrame, HotKeys]:
    """Broadcast a small table, which avoids skew, or hint a shuffle join and detect hot keys."""
    if is_broadcastable(table):
        return broadcast(table), NO_HOT_KEYS
    return hint_shuffle_join(table), HotKeys.find(rows, *keys)


def hint_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast the table based on its file sizes."""
    return table.hint("merge")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Key,
    how: str = "inner",
    hot: HotKeys | None = None,
    copies: Sequence[str] = (),
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table that has few rows per key.

    If ``hot`` is omitted, ``rows`` may be scanned for hot keys first, so it should be cheap to
    read. If rows can be heavily duplicated, pass their identifying columns as ``copies``.
    ``derive`` may add columns to the table after its shuffle, so those columns are not shuffled.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot keep unmatched table rows: how={how!r}")
    join_cols = _key_columns(key)
    if hot is None:
        table, hot = prepare_lookup(
            rows, table, *{tuple(join_cols), tuple(copies or join_cols)}
        )
    if copies:
        join_fn = partial(lookup, table=table, key=key, how=how, hot=hot, derive=derive)
        return apply_with_collapsed_duplicates(rows, copies, hot, join_fn)
    if hot:
        table = table.withColumn("_slice", hot.all_slices(rows, join_cols))
        rows = rows.withColumn("_slice", hot.one_slice(rows, join_cols))
        join_cols = [*join_cols, "_slice"]
    if derive:
        table = derive(table.repartition(*join_cols))
    return rows.join(table, join_cols, how).drop("_slice")


def apply_with_collapsed_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    hot: HotKeys,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform``, which adds columns or filters rows, without recomputing duplicates.

    Duplicate rows of a hot key are collapsed to one row per bucket-sized batch and expanded again
    afterwards. ``hot`` must come from a ``HotKeys.find`` call that included this key.
    """
    if tuple(key) not in hot.found_in:
        return transform(rows)
    bucket_size = lit(get_rows_per_slice(rows.sparkSession)).cast("bigint")
    is_hot = hot.slice_count(rows, key) > 1
    collapsed = (
        rows.filter(is_hot)
        .groupBy(*rows.columns)
        .agg(count("*").alias("_left"))
        .withColumn("_left", explode(sequence("_left", lit(1), -bucket_size)))
    )
    result = transform(
        rows.filter(~is_hot).withColumn("_left", lit(1)).unionByName(collapsed)
    )
    duplicate_index = explode(sequence(lit(1), least("_left", bucket_size)))
    return result.withColumn("_left", duplicate_index).drop("_left")


def find_skewed_join_keys(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Find keys whose join output exceeds one bucket, with ``n_left, n_right, n_joined``."""
    join_cols = _key_columns(key)
    is_left = col("is_left")
    return (
        left.select(*join_cols, lit(True).alias("is_left"))
        .union(right.select(*join_cols, lit(False)))
        .groupBy(*join_cols)
        .agg(count_if(is_left).alias("n_left"), count_if(~is_left).alias("n_right"))
        .withColumn("n_joined", col("n_left").cast("double") * col("n_right"))
        .filter(col("n_joined") > get_rows_per_slice(left.sparkSession))
    )


def salted_grid_join(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Inner-join two tables that may both have many rows per key.

    Both sides are salted, splitting each hot key's output into a grid of roughly bucket-sized
    tiles. Both tables are read twice.
    """
    spark = left.sparkSession
    join_cols = _key_columns(key)
    right = right.withColumns(_cast_key_to_match(left, key))
    skewed_keys = find_skewed_join_keys(left, right, key).withColumn(
        "hashed", xxhash64(*join_cols)
    )
    top_keys = skewed_keys.orderBy(desc("n_joined"), "hashed").take(
        _max_hot_keys(spark)
    )
    rows_per_tile = get_rows_per_slice(spark)
    max_tiles = _max_salt_buckets(spark)
    grids = {
        row.hashed: _grid(row.n_left, row.n_right, rows_per_tile, max_tiles)
        for row in top_keys
    }
    if not grids:
        return left.join(right, join_cols)
    left_hot = HotKeys({key_hash: grid[0] for key_hash, grid in grids.items()})
    right_hot = HotKeys({key_hash: grid[1] for key_hash, grid in grids.items()})
    salted_left = left.withColumn("_down", left_hot.one_slice(left, key)).withColumn(
        "_across", right_hot.all_slices(left, key)
    )
    salted_right = right.withColumn(
        "_across", right_hot.one_slice(right, key)
    ).withColumn("_down", left_hot.all_slices(right, key))
    # An explicit count stops AQE from coalescing partitions with small input but large output.
    salted_key = [*join_cols, "_down", "_across"]
    n_partitions = get_shuffle_partitions(spark)
    return (
        salted_left.repartition(n_partitions, *salted_key)
        .join(salted_right.repartition(n_partitions, *salted_key), salted_key)
        .drop("_down", "_across")
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _grid(
    n_left: int, n_right: int, rows_per_tile: int, max_tiles: int
) -> tuple[int, int]:
    """Return each side's salt bucket count, keeping tiles near square to minimise replication."""
    n_tiles = min(math.ceil(n_left * n_right / rows_per_tile), max_tiles)
    left_buckets = min(
        math.ceil(math.sqrt(n_tiles * n_left / n_right)), n_tiles, n_left
    )
    return left_buckets, math.ceil(n_tiles / left_buckets)


def _max_salt_buckets(spark: SparkSession) -> int:
    """Return the bucket limit. A few per partition balance the load; more only add replication."""
    return _SALTS_PER_PARTITION * get_shuffle_partitions(spark)


def _max_hot_keys(spark: SparkSession) -> int:
    return max(_MIN_HOT_KEYS, _max_salt_buckets(spark))


def _cast_key_to_match(rows: DataFrame, key: Key) -> dict[str, Column]:
    """Cast the key to its types in ``rows``: equal numbers of different types hash differently."""
    return {
        name: col(name).try_cast(rows.schema[name].dataType)
        for name in _key_columns(key)
    }


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
