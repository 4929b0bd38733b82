"""Coarse topic clustering of unlabelled documents using spherical k-means on hashed word counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from pairlink.llm.batches import Words, to_binary_array, to_byte_buffer
from pairlink.llm.corpus import (
    annotate,
    deterministic_uniform,
    temp_column_name,
    staged,
    with_lookup_column,
)

Batches = Iterator[pa.RecordBatch]

_DIMENSIONS = 256
_ITERATIONS = 20


def with_topics(
    docs: DataFrame, n_topics: int = 8, sample_size: int = 5000
) -> DataFrame:
    """Add ``topic``, a cluster id below ``n_topics``, and ``n_tokens``, the word count.

    Per-language word frequencies and the centroids are fitted on all documents. A hash-based sample
    of at most ``sample_size`` documents is used only to initialise the centroids. A document without
    words gets topic 0. Existing ``topic`` and ``n_tokens`` columns are overwritten.
    """
    lang = col("lang").cast("string").alias("lang")
    lang_key = struct(lang)
    input_df = docs.select("text", lang, deterministic_uniform("topics").alias("draw"))
    counts_df = annotate(
        input_df, lambda t: [_pack_vectors(_word_counts(t), np.uint32)], "counts BINARY"
    )
    counts_df = staged(counts_df.drop("text"), "word-counts")
    totals = staged(
        _language_totals(counts_df).select(lang_key.alias("key"), "totals"), "languages"
    )
    vectors = staged(
        _vectors(with_lookup_column(counts_df, lang_key, totals, "totals")),
        "topic-vectors",
    )
    centroids = _fit_centroids(vectors, _init_centroids(vectors, n_topics, sample_size))

    def assign_topics(
        texts: pa.Array, language_totals: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = _word_counts(texts)
        return _nearest_centroid(
            _residual_vectors(counts, language_totals), centroids
        ), counts.sum(axis=1)

    totals_col = temp_column_name()
    enriched = with_lookup_column(docs, lang_key, totals, totals_col)
    return annotate(
        enriched, assign_topics, "topic INT, n_tokens BIGINT", col(totals_col)
    ).drop(totals_col)


def _language_totals(counts_df: DataFrame) -> DataFrame:
    """Sum the documents' word count vectors into ``totals`` for each ``lang``."""

    def sum_by_language(batches: Batches) -> Batches:
        for batch in batches:
            encoded = batch["lang"].dictionary_encode(null_encoding="encode")
            flat_indices = encoded.indices.to_numpy()[
                :, None
            ] * _DIMENSIONS + np.arange(_DIMENSIONS)
            sums = np.bincount(
                flat_indices.ravel(),
                _unpack_vectors(batch["counts"], np.uint32).ravel(),
            )
            rows = pa.array(list(sums.reshape(-1, _DIMENSIONS)), pa.list_(pa.float64()))
            yield pa.record_batch([encoded.dictionary, rows], ["lang", "sums"])

    return (
        counts_df.select("lang", "counts")
        .mapInArrow(sum_by_language, "lang STRING, sums ARRAY<DOUBLE>")
        .select("lang", posexplode("sums").alias("dimension", "n"))
        .groupBy("lang", "dimension")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("dimension", "n")))["n"].alias("totals"))
    )


def _vectors(counts_df: DataFrame) -> DataFrame:
    """Return each document's sampling value ``draw`` and its normalised residual ``vector``."""

    def vectorize(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _residual_vectors(
                _unpack_vectors(batch["counts"], np.uint32), batch["totals"]
            )
            yield pa.record_batch(
                [batch["draw"], _pack_vectors(vectors, np.float32)], ["draw", "vector"]
            )

    return counts_df.mapInArrow(vectorize, "draw DOUBLE, vector BINARY")


def _init_centroids(vectors: DataFrame, n_topics: int, sample_size: int) -> np.ndarray:
    sample_df = vectors.filter(col("draw") * vectors.count() < sample_size)
    rows = sample_df.orderBy("draw", "vector").limit(sample_size).toArrow()
    sample = _unpack_vectors(rows["vector"].combine_chunks(), np.float32).astype(
        np.float64
    )
    topics = np.arange(len(sample)) % n_topics
    for _ in range(_ITERATIONS):
        centroids = _normalize_rows(_sum_by_topic(sample, topics, n_topics))
        topics = _nearest_centroid(sample, centroids)
    return centroids


def _fit_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    for _ in range(_ITERATIONS):
        previous = centroids
        centroids = _update_centroids(vectors, centroids)
        if np.allclose(previous, centroids, rtol=0, atol=1e-12):
            break
    return centroids


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the normalised mean of the vectors assigned to it."""

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros_like(centroids)
        for batch in batches:
            batch_vectors = _unpack_vectors(batch["vector"], np.float32).astype(
                np.float64
            )
            sums += _sum_by_topic(
                batch_vectors,
                _nearest_centroid(batch_vectors, centroids),
                len(centroids),
            )
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["place", "part"])

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "place BIGINT, part DOUBLE"
    )
    topic_sums = np.zeros_like(centroids)
    for flat_index, total in partial_sums.groupBy("place").sum("part").collect():
        topic_sums.flat[flat_index] = total
    return _normalize_rows(topic_sums)


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T).argmax(axis=1)


def _sum_by_topic(vectors: np.ndarray, topics: np.ndarray, n_topics: int) -> np.ndarray:
    return (topics == np.arange(n_topics)[:, None]) @ vectors


def _pack_vectors(rows: np.ndarray, dtype: type) -> pa.Array:
    return to_binary_array(
        rows.astype(dtype).ravel(), np.arange(len(rows) + 1) * _DIMENSIONS
    )


def _unpack_vectors(values: pa.Array, dtype: type) -> np.ndarray:
    return to_byte_buffer(values)[0].view(dtype).reshape(-1, _DIMENSIONS)


def _word_counts(texts: pa.Array) -> np.ndarray:
    words = Words.split(texts)
    dimensions = (words.vocabulary_hashes() % _DIMENSIONS).astype(np.int64)[words.ids]
    flat_indices = (
        np.repeat(np.arange(len(texts)) * _DIMENSIONS, np.diff(words.bounds))
        + dimensions
    )
    return np.bincount(flat_indices, minlength=len(texts) * _DIMENSIONS).reshape(
        -1, _DIMENSIONS
    )


def _residual_vectors(counts: np.ndarray, language_totals: pa.Array) -> np.ndarray:
    """Return normalised residuals of each text's counts against those expected for its language.

    Raw counts would cluster by language and length rather than by topic.
    """
    smoothed = pc.list_flatten(language_totals).to_numpy().reshape(-1, _DIMENSIONS) + 1
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    expected = counts.sum(axis=1, keepdims=True) * frequencies
    return _normalize_rows((counts - expected) / np.sqrt(frequencies))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
