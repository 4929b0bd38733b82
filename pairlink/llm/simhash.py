"""Near-duplicate detection using exact, tiled comparison of SimHash fingerprints.

A tile holds distinct fingerprints with the same popcount. Two tiles are compared only if their
popcounts differ by at most the radius, using a vectorised XOR and bit count over all their pairs.

Popcount filtering alone prunes only two thirds of the pairs. To keep the work linear, tiles are
built within buckets: fingerprints within the radius match on at least one of ``radius + 1`` bit
bands, so bucketing by each band's value produces no false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from pairlink.llm.corpus import annotate, document_key, temp_column_name, staged
from pairlink.operators.graph.components import connected_components
from pairlink.operators.pairs import distinct_paper_ids
from pairlink.operators.skew import lookup, hint_shuffle_join

HASH_SEED = 42
TILE_SIZE = 1024

_TILES_PER_BUCKET = 8
_CELL_COLUMNS = ["band", "bucket", "n_ones"]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, and the key of its group's ``leader``.

    Fingerprints within Hamming distance ``radius`` share an edge. Each connected component is a
    group, and its leader has the smallest id. Fingerprints are deduplicated before comparison.

    The output has one row per input row. Null texts and texts without words have fingerprint 0, and
    long texts are not truncated. Null ids sort last when choosing a leader, and ties on id are
    broken by text hash. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    members, leaders = _assign_groups(docs, shingle_words, radius)
    return lookup(members, leaders, "group").drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row per group leader, with all its columns; see ``near_duplicate_groups``."""
    _, leaders = _assign_groups(docs, shingle_words, radius)
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    tiebreaker = to_json(struct("*").dropFields("text"))
    # A plain string key lets the join and the window share one shuffle.
    return (
        docs.withColumn(key_col, document_key().cast("string"))
        .join(
            hint_shuffle_join(
                leaders.select(col("leader").cast("string").alias(key_col))
            ),
            key_col,
        )
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(col(row_num_col) == 1)
        .drop(key_col, row_num_col)
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document``, ``fingerprint`` and ``group``, and each group's ``leader``."""
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashed_docs = annotate(
        docs.select("doc_id", "text"), fingerprint_fn, "fingerprint BIGINT"
    )
    hashed_docs = staged(
        hashed_docs.select(document_key().alias("document"), "fingerprint"), "simhashes"
    )
    edges = build_fingerprint_edges(
        hashed_docs.select("fingerprint"), radius, TILE_SIZE
    )
    components = connected_components(distinct_paper_ids(edges), edges)
    component_ids = components.select(
        col("paper_id").alias("fingerprint"), "component_id"
    )
    members = lookup(
        hashed_docs, staged(component_ids, "components"), "fingerprint", "left"
    ).select(
        "document",
        "fingerprint",
        coalesce("component_id", "fingerprint").alias("group"),
    )
    members = staged(members, "members")
    leader = min_by("document", struct(col("document.doc_id").isNull(), "document"))
    return members, staged(
        members.groupBy("group").agg(leader.alias("leader")), "leaders"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Build ``source_id, target_id`` edges with the connectivity of all pairs within ``radius``."""
    distinct = staged(fingerprints.distinct(), "fingerprints")
    n_buckets = max(1, math.ceil(distinct.count() / (_TILES_PER_BUCKET * tile_size)))
    band_width = min(63, 64 // (radius + 1))
    bands = [
        shiftrightunsigned("fingerprint", band * band_width).bitwiseAND(
            2**band_width - 1
        )
        for band in range(radius + 1)
    ]
    buckets = array(*(pmod(xxhash64(bits), n_buckets) for bits in bands))
    bucketed = distinct.select(
        "fingerprint",
        posexplode(buckets).alias("band", "bucket"),
        bit_count("fingerprint").alias("n_ones"),
    )
    n_parts = ceil(count("*") / tile_size).alias("n_parts")
    cells = staged(bucketed.groupBy(*_CELL_COLUMNS).agg(n_parts), "cells")
    tile_id = struct(*_CELL_COLUMNS, "part").alias("tile_id")
    tiles = (
        lookup(bucketed, cells, _CELL_COLUMNS)
        .withColumn("part", pmod(xxhash64("fingerprint"), "n_parts"))
        .groupBy(tile_id)
        .agg(collect_list("fingerprint").alias("tile"))
    )
    first_part = when(col("gap") == 0, col("part")).otherwise(0)
    popcount_offsets = explode(sequence(lit(0), lit(radius))).alias("gap")
    probe_tiles = (
        tiles.select("tile_id.*", "tile", popcount_offsets)
        .withColumn("n_ones", col("n_ones") + col("gap"))
        .join(cells, _CELL_COLUMNS)
        .withColumn("part", explode(sequence(first_part, col("n_parts") - 1)))
        .select(tile_id, col("tile").alias("visitor"))
    )
    pairs = probe_tiles.join(hint_shuffle_join(tiles), "tile_id").select(
        "visitor", "tile"
    )
    edges = pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "source_id BIGINT, target_id BIGINT"
    )
    return staged(edges.distinct(), "links")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
        )
        hash_bits = np.unpackbits(
            np.fromiter(hashes, np.uint64).view(np.uint8)
        ).reshape(-1, 64)
        bits[row] = hash_bits.sum(axis=0, dtype=np.uint32) > len(hash_bits) // 2
    return (np.packbits(bits).view(np.int64),)


def _compare_tiles(
    tile_pairs: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in tile_pairs:
        edges = [np.empty((2, 0), np.int64)]
        for probe_tile, tile in zip(*batch.columns):
            left = probe_tile.values.to_numpy()
            right = tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            edges.append(_to_star_edges(np.stack([left[rows], right[columns]])))
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1)), ["source_id", "target_id"]
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Connect each node to its component's minimum node, so dense components emit few edges."""
    nodes, endpoints = np.unique(
        edges.compress(edges[0] != edges[1], axis=1), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([nodes[roots], nodes]).compress(nodes[roots] != nodes, axis=1)
