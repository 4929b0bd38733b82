"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

The corpus is too large to index on one machine, so it is split into overlapping segments such that
identical substrings get the same anchor (see ``segments``). Spark shuffles each anchor's segments
into one small shard, and a Burrows-Wheeler transform of that shard finds the duplicates. Hashes
only determine where bytes are compared, so the result is exact.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
)

from pairlink.llm import segments, spans
from pairlink.llm.corpus import (
    document_key,
    limit_arrow_batch_size,
    temp_column_name,
    staged,
    sanitized_text,
)
from pairlink.operators.skew import lookup, prepare_lookup

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LOCATION_KEY = [*_DOCUMENT_KEY, "start"]


def remove_repeats(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. They may overlap but never cross
    documents, and are matched against the original input. Every row is returned with two columns
    added or overwritten: ``removed``, the merged byte spans that were removed, and ``kept``, the
    remaining bytes. Span boundaries may fall inside a multi-byte character.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id and text
    count as one document and get the same result; other ties on id are broken by text hash. Rows
    with a null id cannot be ordered, so they are excluded from matching and have nothing removed.
    Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    key_col = temp_column_name()
    data_col = temp_column_name()
    spans_col = temp_column_name()
    keyed = docs.withColumns(
        {key_col: document_key(), data_col: sanitized_text().cast("binary")}
    )
    texts = keyed.filter(col("doc_id").isNotNull()).select(
        f"{key_col}.*",
        lit(0).cast("bigint").alias("start"),
        col(data_col).alias("data"),
    )
    removals = staged(
        _merge_document_spans(_find_repeated_spans(texts, min_length, shard_bytes)),
        "repeats",
    )
    return (
        keyed.join(
            removals.select(struct(*_DOCUMENT_KEY), "spans").toDF(key_col, spans_col),
            key_col,
            "left",
        )
        .withColumn("removed", coalesce(spans_col, array()))
        .withColumn("kept", spans.remove_spans(col(data_col), col("removed")))
        .drop(key_col, data_col, spans_col)
    )


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return spans that together cover all repeated windows.

    A hot anchor, whose segments exceed ``shard_bytes``, is split. Its segments are deduplicated, as
    only first occurrences need searching, and then re-split using longer anchors. The longest
    anchor is the window itself, which few distinct segments can share.
    """
    anchor_lengths = sorted({max(1, length * ninths // 9) for ninths in (3, 6, 8, 9)})
    segments_df = _find_candidate_regions(texts, length, anchor_lengths[0])
    search_dfs, duplicate_dfs = [], []
    for anchor_length in anchor_lengths:
        split_fn = partial(segments.split, length=length, anchor_length=anchor_length)
        segments_df = staged(
            segments_df.mapInArrow(split_fn, segments.SEGMENT_SCHEMA), "segments"
        )
        sizes = segments_df.groupBy("anchor").agg(F.sum("n_bytes").alias("n_bytes"))
        hot_anchors = staged(
            sizes.filter(col("n_bytes") > shard_bytes).select("anchor"), "anchors"
        )
        if hot_anchors.isEmpty():
            break
        hot_anchors, hot_keys = prepare_lookup(segments_df, hot_anchors, "anchor")
        search_dfs.append(
            lookup(segments_df, hot_anchors, "anchor", "left_anti", hot_keys)
        )
        segments_df, duplicates = _deduplicate_segments(
            lookup(segments_df, hot_anchors, "anchor", "left_semi", hot_keys)
        )
        duplicate_dfs.append(duplicates)

    search_fn = partial(segments.repeats, length=length, shard_bytes=shard_bytes)
    repeated_spans = (
        reduce(DataFrame.unionByName, search_dfs, segments_df)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_fn, segments.REPEAT_SCHEMA)
    )
    return reduce(DataFrame.unionByName, duplicate_dfs, repeated_spans)


def _find_candidate_regions(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return text regions whose anchors occur more than once. Only these can contain duplicates."""
    outline_fn = partial(segments.outlines, length=length, anchor_length=anchor_length)
    candidates = (
        texts.mapInArrow(outline_fn, segments.OUTLINE_SCHEMA)
        .withColumn("n_met", count("*").over(Window.partitionBy("meeting")))
        .filter(col("is_shared") | (col("n_met") > 1))
    )
    row_num = row_number().over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy(*_DOCUMENT_KEY)
    )
    region = substring("data", col("start") + 1, col("end") - col("start"))
    return (
        texts.join(_merge_document_spans(candidates), _DOCUMENT_KEY)
        .withColumn("copy_no", row_num)
        .filter(col("copy_no") == 1)
        .select(*_DOCUMENT_KEY, "data", inline("spans"))
        .select(*_LOCATION_KEY, region.alias("data"))
    )


def _deduplicate_segments(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct segment, and the spans of its duplicates."""
    earliest = df.groupBy("anchor", "n_bytes", "data").agg(
        F.min(struct(*_LOCATION_KEY)).alias("at")
    )
    deduped = staged(
        earliest.select("at.*", "n_bytes", "anchor", "data"), "first-copies"
    )
    return deduped, df.select(*_LOCATION_KEY, "n_bytes").join(
        deduped.select(_LOCATION_KEY), _LOCATION_KEY, "left_anti"
    )


def _merge_document_spans(locations: DataFrame) -> DataFrame:
    """Collect each document's byte ranges into ``spans``, merging overlapping or adjacent ones."""
    span = struct("start", (col("start") + col("n_bytes")).alias("end"))
    return (
        locations.groupBy(*_DOCUMENT_KEY)
        .agg(collect_set(span).alias("spans"))
        .withColumns(
            {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
        )
        .select(
            *_DOCUMENT_KEY, spans.merge_spans(col("starts"), col("ends")).alias("spans")
        )
    )
