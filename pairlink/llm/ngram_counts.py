"""Compute corpus-wide training counts for each document's n-grams without a global n-gram table.

Documents are stored as shards of token ids. For each order, a shard hash-partitions its distinct
n-grams and their local counts into buckets, emitting one request row of packed arrays per bucket.
Each bucket sums the counts and responds with the totals in request order. An n-gram is therefore
shuffled once per shard regardless of frequency, and tasks handle one shard or bucket at a time.

With very many shards, a frequent n-gram would skew its bucket with one row from every shard, and
most rows would hold only about one n-gram. To avoid this, shards are grouped into pools. Each pool
has its own coarser buckets, called relays, which pre-aggregate the pool's requests and forward them
in the same format as a shard.

N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from pairlink.functions.scores import total
from pairlink.llm import batches, corpus

_SHARD_SCHEMA = """doc_ids ARRAY<BIGINT>, is_training ARRAY<BOOLEAN>, lengths ARRAY<BIGINT>,
    tokens BINARY, hashes BINARY, n_tokens BIGINT, n_training BIGINT"""
_COUNT_SCHEMA = "small BINARY, large BINARY"
_REQUEST_SCHEMA = f"bucket BIGINT, shard_id BIGINT, keys BINARY, {_COUNT_SCHEMA}"
_RESPONSE_SCHEMA = f"bucket BIGINT, shard_id BIGINT, n_seen BIGINT, {_COUNT_SCHEMA}"
_TOTALS_SCHEMA = "shard_id BIGINT, totals BINARY, n_seen BIGINT"

_OVERFLOW_MARKER = 255

# Arbitrary odd constants: the start-of-text and end-of-text hashes, and the hash multiplier.
_BOS_HASH = np.uint64(0xA0761D6478BD642F)
_EOS_HASH = np.uint64(0xE7037ED1A0B428DB)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CountedCorpus:
    """Shard rows to read with ``Shard``, plus the total and distinct training token counts."""

    shards: DataFrame
    n_training: int
    n_distinct: int


class Shard:
    """A batch of documents as one flat token array, with an EOS token after each document."""

    def __init__(self, row: pa.StructScalar):
        self._row = row
        self.doc_ids = row["doc_ids"].values
        self.is_training = row["is_training"].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"].values.to_numpy()
        self.starts = batches.lengths_to_offsets(self.lengths)[:-1]
        self._hashes = np.frombuffer(row["hashes"].as_buffer(), np.uint64)[
            _unpack(row["tokens"])
        ]

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-gram hashes and the position of each n-gram's last token."""
        keys = self._hashes
        for _ in range(order - 1):
            prefix_hashes = np.roll(keys, 1)
            prefix_hashes[self.starts] = _BOS_HASH
            keys = prefix_hashes * _MULTIPLIER + self._hashes
        return batches.sort_hashes(keys)

    def counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the training count of each token's n-gram and its document's contribution."""
        keys, positions = self.ngrams(order)
        doc_idx = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)[
            positions
        ]
        is_new_key = batches.is_run_start(keys)
        run_lengths = np.diff(
            np.flatnonzero(is_new_key | batches.is_run_start(doc_idx)), append=len(keys)
        )
        corpus_counts, doc_counts = np.empty((2, len(keys)), np.int64)
        corpus_counts[positions] = _unpack(self._row[f"totals_{order}"])[
            np.cumsum(is_new_key) - 1
        ]
        doc_counts[positions] = (
            np.repeat(run_lengths, run_lengths) * self.is_training[doc_idx]
        )
        return corpus_counts, doc_counts


def count_ngrams(
    docs: DataFrame,
    is_training: Column,
    order: int,
    shard_bytes: int,
    bucket_keys: int,
    pool_shards: int,
) -> CountedCorpus:
    """Count training n-grams up to ``order`` and look up those counts for every document."""
    corpus.limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(
        col("doc_id").cast("bigint"), is_training, corpus.sanitized_text()
    )
    tokenized_df = texts_df.mapInArrow(
        partial(_tokenize, shard_bytes=shard_bytes), _SHARD_SCHEMA
    )
    shards = corpus.staged(
        tokenized_df.withColumn("shard_id", monotonically_increasing_id()), "shards"
    )
    size_aggs = count("*"), total("n_tokens"), total("n_training")
    n_shards, n_tokens, n_training = shards.agg(*size_aggs).first()
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_tokens / bucket_keys), n_cores)
    n_pools = max(math.ceil(n_shards / pool_shards), 1)

    joined_df = shards
    for length in range(order, 0, -1):
        totals_df = _stage_shard_totals(
            _compute_responses(shards, length, n_buckets, n_pools)
        )
        order_totals_df = totals_df.select(
            "shard_id", col("totals").alias(f"totals_{length}")
        )
        joined_df = joined_df.join(order_totals_df.hint("merge"), "shard_id")
    return CountedCorpus(
        joined_df, n_training, n_distinct=totals_df.agg(total("n_seen")).first()[0]
    )


def read_shards(rows: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Shard]]:
    """Yield ``(shard_id, shard)`` for each row in a partition."""
    for batch in rows:
        for row in batch.to_struct_array():
            yield row["shard_id"].as_py(), Shard(row)


def _compute_responses(
    shards: DataFrame, order: int, n_buckets: int, n_pools: int
) -> DataFrame:
    """Return corpus-wide totals for every shard request, skipping relays if there is one pool."""
    buckets_per_pool = math.ceil(n_buckets / n_pools)
    requests = shards.mapInArrow(
        partial(_generate_requests, order=order, n_buckets=buckets_per_pool),
        _REQUEST_SCHEMA,
    )
    if n_pools == 1:
        return _added_up(requests)

    def merge_requests(relay: pa.Table) -> pa.Table:
        keys, key_idx = np.unique(_decode_keys(relay), return_inverse=True)
        counts = np.bincount(key_idx, _decode_counts(relay)).astype(np.int64)
        merged = _build_request_rows(
            relay["relay_id"][0].as_py(), keys, counts, buckets_per_pool * n_pools
        )
        return pa.Table.from_batches([merged])

    relay_id = pmod(xxhash64("shard_id"), n_pools) * buckets_per_pool + col("bucket")
    staged_requests = corpus.staged(
        requests.withColumn("relay_id", relay_id), "requests"
    )
    relays = staged_requests.groupBy("relay_id")
    totals_df = _stage_shard_totals(
        _added_up(relays.applyInArrow(merge_requests, _REQUEST_SCHEMA))
    )
    return relays.cogroup(totals_df.groupBy("shard_id")).applyInArrow(
        _distribute_relay_totals, _RESPONSE_SCHEMA
    )


def _added_up(requests: DataFrame) -> DataFrame:
    return requests.groupBy("bucket").applyInArrow(_aggregate_bucket, _RESPONSE_SCHEMA)


def _stage_shard_totals(answers: DataFrame) -> DataFrame:
    return corpus.staged(
        answers.groupBy("shard_id").applyInArrow(
            _merge_shard_responses, _TOTALS_SCHEMA
        ),
        "totals",
    )


def _tokenize(
    docs: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in docs:
        for rows in batches.slices(pc.binary_length(batch[2]).to_numpy(), shard_bytes):
            doc_ids, is_training, texts = batch[rows].columns
            words = batches.Words.split(texts)
            lengths = pa.array(np.diff(words.bounds) + 1)
            list_cols = {
                "doc_ids": doc_ids,
                "is_training": is_training,
                "lengths": lengths,
            }
            yield pa.record_batch(
                {
                    **{
                        k: pa.ListArray.from_arrays([0, len(v)], v)
                        for k, v in list_cols.items()
                    },
                    "tokens": [_pack(np.insert(words.ids + 1, words.bounds[1:], 0))],
                    "hashes": [
                        np.append(_EOS_HASH, words.vocabulary_hashes()).tobytes()
                    ],
                    "n_tokens": [lengths.sum()],
                    "n_training": [lengths.filter(is_training).sum(min_count=0)],
                }
            )


def _generate_requests(
    shards: Iterable[pa.RecordBatch], order: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for shard_id, shard in read_shards(shards):
        keys, positions = shard.ngrams(order)
        run_starts = np.flatnonzero(batches.is_run_start(keys))
        is_training = np.repeat(shard.is_training, shard.lengths)[positions]
        counts = np.add.reduceat(is_training, run_starts, dtype=np.int64)
        yield _build_request_rows(shard_id, keys[run_starts], counts, n_buckets)


def _build_request_rows(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition sorted keys and their counts into one request row per non-empty bucket."""
    buckets = ((keys >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    bucket_starts = np.flatnonzero(batches.is_run_start(buckets))
    bounds = np.append(bucket_starts, len(keys))
    return pa.record_batch(
        {
            "bucket": buckets[bucket_starts],
            "shard_id": np.full(len(bucket_starts), sender_id),
            "keys": batches.to_binary_array(keys, bounds),
            **_encode_counts(counts, bounds),
        }
    )


def _aggregate_bucket(bucket: pa.Table) -> pa.Table:
    """Sum one bucket's counts by key and return a response row for each request."""
    key_idx, _ = pd.factorize(_decode_keys(bucket).view(np.int64))
    totals = np.bincount(key_idx, _decode_counts(bucket)).astype(np.int64)
    return _build_response_rows(bucket, totals[key_idx], np.count_nonzero(totals))


def _distribute_relay_totals(relay: pa.Table, received: pa.Table) -> pa.Table:
    """Map the totals received by one relay back to the original shard requests."""
    _, key_idx = np.unique(_decode_keys(relay), return_inverse=True)
    totals = _unpack(received["totals"][0])
    return _build_response_rows(relay, totals[key_idx], received["n_seen"][0].as_py())


def _build_response_rows(
    requests: pa.Table, totals: np.ndarray, n_seen: int
) -> pa.Table:
    """Build one response row per request, containing the totals for its keys.

    Only the first row carries ``n_seen``, the number of distinct training n-grams.
    """
    n_keys = pc.binary_length(requests["keys"]).to_numpy() // 8
    return pa.table(
        {
            "bucket": requests["bucket"],
            "shard_id": requests["shard_id"],
            "n_seen": n_seen * (np.arange(len(requests)) == 0),
            **_encode_counts(totals, batches.lengths_to_offsets(n_keys)),
        }
    )


def _merge_shard_responses(answers: pa.Table) -> pa.Table:
    """Concatenate one shard's totals in bucket order, which matches its sorted key order."""
    return pa.table(
        {
            "shard_id": answers["shard_id"][:1],
            "totals": [_pack(_decode_counts(answers.sort_by("bucket")))],
            "n_seen": [pc.sum(answers["n_seen"])],
        }
    )


def _encode_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode each segment with one byte per count, storing overflow values in a separate array."""
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    return {
        "small": batches.to_binary_array(
            counts.clip(max=_OVERFLOW_MARKER).astype(np.uint8), bounds
        ),
        "large": batches.to_binary_array(
            counts[overflow_idx], np.searchsorted(overflow_idx, bounds)
        ),
    }


def _decode_keys(rows: pa.Table) -> np.ndarray:
    keys, _ = batches.to_byte_buffer(rows["keys"].combine_chunks())
    return keys.view(np.uint64)


def _decode_counts(rows: pa.Table) -> np.ndarray:
    small, _ = batches.to_byte_buffer(rows["small"].combine_chunks())
    large, _ = batches.to_byte_buffer(rows["large"].combine_chunks())
    counts = small.astype(np.int64)
    counts[small == _OVERFLOW_MARKER] = large.view(np.int64)
    return counts


def _pack(values: np.ndarray) -> bytes:
    """Compress mostly small integers by downcasting, byte-shuffling and applying Zstandard."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_idx for byte_idx, plane in enumerate(planes)
    )
