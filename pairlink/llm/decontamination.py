"""Detect and remove benchmark contamination in training documents.

Each task builds a word-level FM-index over one shard of documents at a time and searches it for
every sliding window of the benchmark. If the benchmark fits in one block, no documents are
shuffled. Otherwise, each pass materializes only its hits, which are joined to the documents once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from pairlink.llm import batches, corpus, spans
from pairlink.llm.batches import Words
from pairlink.llm.burrows_wheeler import FMIndex
from pairlink.operators.skew import lookup

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPANS = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, first_word: BIGINT, n_words: BIGINT>>"
)
_MATCH_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, removed {_SPANS}"
)
_BYTES_PER_ITEM = 32


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 8 * corpus.MEGABYTE,
) -> DataFrame:
    """Flag every sequence of ``window`` document words that also occurs in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items shorter than ``window`` are matched in
    full, and items with no words are ignored. Matching ignores ASCII case and separators. Items are
    sent to the executors in blocks of about ``block_bytes``, with one document scan per block.

    Returns every row with these columns added or overwritten: ``n_words``, ``n_hit``,
    ``contaminated``, ``item_ids`` (distinct, sorted as strings), ``removed`` (the merged spans of
    matched words, as UTF-8 byte offsets) and ``clean_text`` (the text without those spans).

    Rows are processed independently, so null or duplicate document ids are allowed. Null text has
    zero words, and long texts are indexed in full. Items are deduplicated; those with a null id
    still match but are omitted from ``item_ids``. An empty benchmark flags nothing, and empty input
    returns an empty result.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    annotated_df = _search_block(
        _search_blocks(docs, earlier_blocks, window), last_block, window
    )
    clean_text = spans.remove_spans(col("clean_text"), col("removed")).cast("string")
    return annotated_df.withColumn(
        "clean_text", corpus.sanitized_text().cast("binary")
    ).withColumns(
        {
            "clean_text": when(col("text").isNotNull(), clean_text),
            "contaminated": col("n_hit") > 0,
        }
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more blocks of the target size."""
    items = benchmark.select(
        col("item_id").cast("string"), corpus.sanitized_text().alias("text")
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), n_blocks)
    return [items.where(block_id == i) for i in range(n_blocks)]


def _search_block(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Merge one block's hits into the existing ``item_ids`` and ``removed`` columns."""
    search_fn = _Phrases.of(items.toArrow(), window).find_in
    hit_cols = col("item_ids"), col("removed")
    return corpus.annotate(
        docs, search_fn, _MATCH_SCHEMA, *hit_cols, part_bytes=corpus.BATCH_BYTES
    )


def _search_blocks(
    docs: DataFrame, blocks: Sequence[DataFrame], window: int
) -> DataFrame:
    """Add unmerged ``item_ids`` and ``removed`` for the blocks, without materializing any text."""
    hit_defaults = {
        "item_ids": array().cast("ARRAY<STRING>"),
        "removed": array().cast(_SPANS),
    }
    if not blocks:
        return docs.withColumns(hit_defaults)
    digest = sha2(corpus.sanitized_text(), 256).alias("digest")
    texts_df = docs.select("text").withColumns(hit_defaults)
    block_hits = (
        _search_block(texts_df, items, window).where(col("n_hit") > 0)
        for items in blocks
    )
    staged_hits = (
        corpus.staged(df.select(digest, *hit_defaults), "block-hits")
        for df in block_hits
    )
    hits_df = (
        reduce(DataFrame.union, staged_hits)
        .groupBy("digest")
        .agg(*(flatten(collect_set(name)).alias(name) for name in hit_defaults))
    )
    keyed_df = docs.drop(*hit_defaults).select(struct("*").alias("row"), digest)
    return lookup(keyed_df, corpus.staged(hits_df, "hits"), "digest", "left").select(
        "row.*",
        *(
            coalesce(name, default).alias(name)
            for name, default in hit_defaults.items()
        ),
    )


@dataclass(frozen=True)
class _Phrases:
    """Sliding windows over benchmark items, each with an end word offset, length and item index."""

    word_ids: np.ndarray
    vocabulary: pa.Array
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = Words.split(items["text"].combine_chunks(), SEPARATORS)
        n_words = np.diff(words.bounds)
        lengths = np.minimum(n_words, window)
        item_idx, ends = batches.expand_ranges(
            words.bounds[:-1] + lengths, n_words - lengths + (n_words > 0)
        )
        int32_arrays = (
            values.astype(np.int32) for values in (ends, lengths[item_idx], item_idx)
        )
        return cls(
            words.ids, words.vocabulary, *int32_arrays, items["item_id"].to_pylist()
        )

    def find_in(self, texts: pa.Array, item_ids: pa.Array, removed: pa.Array) -> tuple:
        """Search one shard and merge the hits with those from previous blocks."""
        words = Words.split(texts, SEPARATORS)
        index = FMIndex(np.insert(words.ids + 1, words.bounds[1:], 0))
        symbols = (
            pc.index_in(self.vocabulary, words.vocabulary).fill_null(-1).to_numpy() + 1
        )
        ranges = index.search(symbols[self.word_ids], self.ends, self.lengths)

        # Deduplicate phrases shared by several items so that each is located only once.
        matched = np.flatnonzero(ranges[0] < ranges[1])
        (low, high, lengths), window_to_phrase = np.unique(
            np.vstack([ranges[:, matched], self.lengths[matched]]),
            axis=1,
            return_inverse=True,
        )
        phrase_idx, rows = batches.expand_ranges(low, high - low)
        positions = index.locate(rows)
        text_idx = batches.find_segment_indices(
            words.bounds + np.arange(len(words.bounds)), positions
        )

        text_phrases = pd.DataFrame(
            {"phrase": phrase_idx, "text": text_idx}
        ).drop_duplicates()
        item_phrases = pd.DataFrame(
            {"phrase": window_to_phrase, "item": self.items[matched]}
        )
        text_item_pairs = text_phrases.merge(item_phrases.drop_duplicates())[
            ["text", "item"]
        ].drop_duplicates()
        ids_by_text = [set(ids) for ids in item_ids.to_pylist()]
        for row, item_idx in text_item_pairs.itertuples(index=False):
            ids_by_text[row].add(self.item_ids[item_idx])

        n_hit, merged_spans = _merge_hit_spans(
            words, positions - text_idx, lengths[phrase_idx], removed
        )
        return (
            np.diff(words.bounds),
            n_hit,
            [sorted(ids - {None}) for ids in ids_by_text],
            merged_spans,
        )


def _merge_hit_spans(
    words: Words, hit_starts: np.ndarray, lengths: np.ndarray, prior_spans: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Merge new hits with prior spans and return each text's matched word count and spans."""
    text_offsets = np.repeat(words.bounds[:-1], prior_spans.value_lengths().to_numpy())
    hit_starts = np.concatenate(
        [
            hit_starts,
            text_offsets + prior_spans.flatten().field("first_word").to_numpy(),
        ]
    )
    lengths = np.concatenate(
        [lengths, prior_spans.flatten().field("n_words").to_numpy()]
    )
    start_counts = np.bincount(hit_starts, minlength=len(words.ids) + 1)
    end_counts = np.bincount(hit_starts + lengths, minlength=len(start_counts))
    starts, ends = batches.find_runs(
        np.cumsum(start_counts - end_counts)[:-1] > 0, words.bounds
    )
    bounds = np.searchsorted(starts, words.bounds)
    return np.diff(
        batches.lengths_to_offsets(ends - starts)[bounds]
    ), batches.to_struct_lists(
        bounds,
        start=words.starts[starts],
        end=words.ends[ends - 1],
        first_word=starts - np.repeat(words.bounds[:-1], np.diff(bounds)),
        n_words=ends - starts,
    )
