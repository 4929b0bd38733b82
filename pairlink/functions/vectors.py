"""Sparse vectors as ``struct<entries: map<int, number>, squared_norm: number>``.

The norm is precomputed once per paper, so comparing two papers only reads the few terms they
share.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_max,
    coalesce,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
    zip_with,
)

# Each entry packs into a signed 16-bit integer: (index - offset), with the count in the low bits.
_INDEX_OFFSET = 2**10
_COUNT_BITS = 5


def sparse_vector(entries: Column, sum_type: str = "bigint") -> Column:
    """Build a sparse vector from a map of index to value."""
    squared_norm = aggregate(
        map_values(entries),
        lit(0).cast(sum_type),
        lambda acc, x: acc + x.cast(sum_type) * x,
    )
    return struct(entries.alias("entries"), squared_norm.alias("squared_norm"))


def pack(vector: Column) -> Column:
    """Pack a count vector into two bytes per entry for shuffling, unless an entry would overflow."""
    indices = map_keys(vector["entries"])
    counts = map_values(vector["entries"])
    can_pack = (array_max(indices) < 2 * _INDEX_OFFSET) & (
        array_max(counts) < 2**_COUNT_BITS
    )
    codes = zip_with(
        indices, counts, lambda i, n: (i - _INDEX_OFFSET) * 2**_COUNT_BITS + n
    )
    return struct(
        when(can_pack, codes.cast("array<smallint>")).alias("codes"),
        when(can_pack, None).otherwise(vector["entries"]).alias("entries"),
        vector["squared_norm"].alias("squared_norm"),
    )


def unpack(packed: Column) -> Column:
    """Restore a vector encoded by ``pack``."""
    codes = packed["codes"]
    indices = transform(
        codes, lambda code: shiftright(code, _COUNT_BITS) + _INDEX_OFFSET
    )
    counts = transform(codes, lambda code: code.bitwiseAND(2**_COUNT_BITS - 1))
    entries = coalesce(packed["entries"], map_from_arrays(indices, counts))
    return struct(
        entries.alias("entries"), packed["squared_norm"].alias("squared_norm")
    )


def reindex(entries: Column, new_indices: Column) -> Column:
    """Remap key ``i`` of a map to ``new_indices[i]``, dropping entries whose new index is null."""
    valid_entries = map_filter(
        entries, lambda index, _: get(new_indices, index).isNotNull()
    )
    return transform_keys(valid_entries, lambda index, _: get(new_indices, index))


def reweight(entries: Column, weights: Column) -> Column:
    """Multiply entry ``i`` of a map by ``weights[i]``."""
    return transform_values(entries, lambda index, value: value * get(weights, index))


def with_weighted_norm(entries: Column, weights: Column) -> Column:
    """Build a vector with the raw counts as entries and the squared norm of the weighted counts."""
    weighted = sparse_vector(reweight(entries, weights), "double")
    return struct(
        entries.alias("entries"), weighted["squared_norm"].alias("squared_norm")
    )


def shared_indices(left: Column, right: Column) -> Column:
    """Return the indices present in both vectors."""
    return array_intersect(map_keys(left["entries"]), map_keys(right["entries"]))


def dot_product(
    left: Column, right: Column, shared: Column, weights: Column | None = None
) -> Column:
    """Compute the optionally weighted dot product of two count vectors over ``shared_indices``.

    Pass ``shared`` as a separate column so that Spark generates code for the intersection.
    Expressions nested in a higher-order function are interpreted, which is twice as slow.
    """

    def value_at(vector: Column, index: Column) -> Column:
        count = vector["entries"][index]
        return count.cast("bigint") if weights is None else count * get(weights, index)

    zero = lit(0).cast("bigint" if weights is None else "double")
    dot = aggregate(
        shared, zero, lambda acc, i: acc + value_at(left, i) * value_at(right, i)
    )
    return when(size(shared) > 0, dot).otherwise(zero)


def squared_distance(left: Column, right: Column, shared: Column) -> Column:
    """Compute the exact squared Euclidean distance between two count vectors."""
    return (
        left["squared_norm"]
        + right["squared_norm"]
        - 2 * dot_product(left, right, shared)
    )


def cosine(left: Column, right: Column, shared: Column, weights: Column) -> Column:
    """Return the cosine similarity of ``with_weighted_norm`` vectors, or 0 if either norm is 0."""
    denom = sqrt(left["squared_norm"] * right["squared_norm"])
    return when(denom > 0, dot_product(left, right, shared, weights) / denom).otherwise(
        0.0
    )
