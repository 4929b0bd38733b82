"""Text batches as flat NumPy arrays, for vectorized processing of all words in a batch.

Throughout this module, ``offsets`` holds each text's start position, followed by the total length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous chunks. A chunk may exceed ``limit`` by less than its last row."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(sizes)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range index and position."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def find_runs(labels: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of equal nonzero labels within each text."""
    continues = np.zeros(len(labels) + 1, bool)
    continues[1:-1] = labels[:-1] == labels[1:]
    continues[offsets] = False
    in_run = labels.astype(bool)
    return (
        np.flatnonzero(in_run & ~continues[:-1]),
        np.flatnonzero(in_run & ~continues[1:]) + 1,
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor, including the first value."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort unsigned 64-bit hashes, returning the sorted values and their original indices.

    Replacing each hash's low bits with its index lets a direct sort do nearly all the work, which
    is several times faster than an argsort.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    indices = (packed & index_mask).view(np.int64)
    nearly_sorted = hashes[indices]
    order = np.argsort(nearly_sorted, kind="stable")
    return nearly_sorted[order], indices[order]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_lists(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build one list of structs per segment from parallel field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, and their offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) for text in texts])


def all_characters() -> np.ndarray:
    """Return all Unicode characters, indexed by code point."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


@dataclass(frozen=True)
class Words:
    """A batch's ASCII-lowercased words, dictionary-encoded as indices into ``vocabulary``.

    ``bounds`` holds the index of each text's first word, followed by the total word count.
    ``starts`` and ``ends`` are UTF-8 byte offsets relative to the text that contains the word.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Tokenize the texts into maximal runs of non-separator bytes."""
        data, byte_offsets = to_byte_buffer(texts)
        lowercased = data.tobytes().lower()
        word_mask = lowercased.translate(
            bytes(byte not in separators for byte in range(256))
        )
        starts, ends = find_runs(np.frombuffer(word_mask, bool), byte_offsets)
        word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
        encoded = to_binary_array(
            word_bytes, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, byte_offsets)
        text_starts = np.repeat(byte_offsets[:-1], np.diff(bounds))
        ids = encoded.indices.to_numpy()
        return cls(
            ids, encoded.dictionary, bounds, starts - text_starts, ends - text_starts
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))
