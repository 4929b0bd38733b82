"""Executor-side batch processing for substring deduplication.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the smallest hash
among its substrings of a fixed shorter length, so equal windows have equal anchors. Adjacent
windows usually share an anchor, and a run of such windows is a *segment*.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairlink.llm import batches
from pairlink.llm.burrows_wheeler import compute_lcp_array, suffix_array

Batches = Iterable[pa.RecordBatch]

_LOCATION_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start BIGINT"
OUTLINE_SCHEMA = (
    f"{_LOCATION_SCHEMA}, n_bytes BIGINT, meeting BIGINT, is_shared BOOLEAN"
)
SEGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, n_bytes BIGINT, anchor BIGINT, data BINARY"
REPEAT_SCHEMA = f"{_LOCATION_SCHEMA}, n_bytes BIGINT"

_MAX_WINDOWS = 256
_SCAN_BYTES = 2**16
_MULTIPLIER = 0x9E3779B97F4A7C15


def outlines(pieces: Batches, length: int, anchor_length: int) -> Batches:
    """Yield each segment's location and shuffle key (``meeting``), without its bytes.

    ``is_shared`` is true if the segment's anchor occurs more than once in the batch. Only the first
    segment per anchor in a batch uses the anchor itself as its key, to match across batches. The
    rest are salted so that frequent anchors do not cause skew.
    """
    for batch in pieces:
        data, offsets = batches.to_byte_buffer(batch["data"])
        starts, sizes, anchors, is_periodic = _split_into_segments(
            data, offsets, length, anchor_length
        )
        _, first_indices, group_ids, counts = np.unique_all(anchors)
        yield _build_location_batch(
            batch,
            offsets,
            starts,
            n_bytes=sizes,
            meeting=anchors + (np.arange(len(anchors)) - first_indices[group_ids]),
            is_shared=is_periodic | (counts[group_ids] > 1),
        )


def split(pieces: Batches, length: int, anchor_length: int) -> Batches:
    """Split text chunks into segments and yield them with their bytes."""
    for input_batch in pieces:
        for rows in batches.slices(
            pc.binary_length(input_batch["data"]).to_numpy(), 4 * _SCAN_BYTES
        ):
            batch = input_batch[rows]
            data, offsets = batches.to_byte_buffer(batch["data"])
            starts, sizes, anchors, _ = _split_into_segments(
                data, offsets, length, anchor_length
            )
            for part in batches.slices(sizes, 16 * _SCAN_BYTES):
                _, positions = batches.expand_ranges(starts[part], sizes[part])
                content = batches.to_binary_array(
                    data[positions], batches.lengths_to_offsets(sizes[part])
                )
                columns = {
                    "n_bytes": sizes[part],
                    "anchor": anchors[part],
                    "data": content,
                }
                yield _build_location_batch(batch, offsets, starts[part], **columns)


def repeats(segments: Batches, length: int, shard_bytes: int) -> Batches:
    """Yield spans of windows that duplicate earlier ones. ``segments`` must be sorted by anchor."""
    pending = None
    for batch in segments:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = np.flatnonzero(
            batches.is_run_start(pending["anchor"].to_numpy())
        )
        group_sizes = np.add.reduceat(pending["n_bytes"].to_numpy(), group_starts)
        *complete_shards, last_shard = batches.slices(group_sizes, shard_bytes)
        for shard in complete_shards:
            yield from _find_shard_repeats(
                pending[group_starts[shard.start] : group_starts[shard.stop]], length
            )
        pending = pending[group_starts[last_shard.start] :]
    if pending is not None:
        yield from _find_shard_repeats(pending, length)


def _find_shard_repeats(shard: pa.RecordBatch, length: int) -> Batches:
    """Find repeats in a shard, indexing distinct segments once and reporting duplicates in full."""
    # Sort in corpus order so that a window's first occurrence in the shard is its first overall.
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
    )
    content_ids = shard["data"].dictionary_encode().indices.to_numpy()
    is_first = batches.is_run_start(np.maximum.accumulate(content_ids))
    spans = _find_repeated_windows(shard.filter(is_first), length)
    yield from (
        spans,
        shard.filter(~is_first).select(spans.schema.names).cast(spans.schema),
    )


def _find_repeated_windows(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = batches.to_byte_buffer(shard["data"])
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))

    suffixes = suffix_array(symbols)
    matches_previous = compute_lcp_array(symbols[suffixes - 1], length) == length
    ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    positions = suffixes[ranks]
    group_starts = np.flatnonzero(~matches_previous[ranks])
    is_repeat = np.zeros(len(symbols), bool)
    is_repeat[positions] = True
    is_repeat[np.minimum.reduceat(positions, group_starts)] = False
    starts, ends = batches.find_runs(is_repeat, offsets)
    return _build_location_batch(
        shard, offsets, starts, n_bytes=ends - starts + length - 1
    )


def _build_location_batch(
    pieces: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray, **columns
) -> pa.RecordBatch:
    """Map buffer positions to corpus locations and return them with the extra ``columns``."""
    row_indices = batches.find_segment_indices(offsets, positions)
    doc_keys = {
        name: pieces[name].take(row_indices) for name in ("doc_id", "text_hash")
    }
    start = pieces["start"].to_numpy()[row_indices] + positions - offsets[row_indices]
    return pa.record_batch({**doc_keys, "start": start, **columns})


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, size, anchor and whether it may contain duplicate windows."""
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[window_ends] = True

    runs = [np.empty((4, 0), np.int64)]
    for scan_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        hashes = _substring_hashes(
            data[scan_start : scan_start + _SCAN_BYTES + length - 1], anchor_length
        )
        anchors = hashes
        for step in _doubling_steps(length - anchor_length + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        is_start = (
            batches.is_run_start(anchors)
            | is_boundary[scan_start : scan_start + len(anchors)]
        )
        starts = np.flatnonzero(is_start)
        # Between two equal windows, their anchor must re-enter at the sliding window's right edge.
        is_periodic = np.logical_or.reduceat(
            (hashes[-len(anchors) :] == anchors) & ~is_start, starts
        )
        n_windows = np.diff(starts, append=len(anchors))
        runs.append(
            np.stack([scan_start + starts, n_windows, anchors[starts], is_periodic])
        )

    runs = np.concatenate(runs, axis=1)
    is_within_text = (
        runs[0] < window_ends[batches.find_segment_indices(offsets, runs[0])]
    )
    starts, n_windows, anchors, is_periodic = runs.compress(is_within_text, axis=1)
    run_ids, part_ids = batches.expand_ranges(
        np.zeros_like(starts), -(-n_windows // _MAX_WINDOWS)
    )
    part_offsets = part_ids * _MAX_WINDOWS
    sizes = np.minimum(n_windows[run_ids] - part_offsets, _MAX_WINDOWS) + length - 1
    return (
        starts[run_ids] + part_offsets,
        sizes,
        anchors[run_ids],
        is_periodic[run_ids] != 0,
    )


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(width):
        hashes = (
            hashes[:-step] * np.uint64(pow(_MULTIPLIER, step, 2**64)) + hashes[step:]
        )
    return (hashes * np.uint64(_MULTIPLIER)).view(np.int64)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield shifts for combining an array with itself until each entry covers ``width`` items."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        yield step
