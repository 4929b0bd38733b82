"""Token shape features for the PII tagger.

A token is a run of letters, of digits or of one other character. Its shape encodes the case
pattern, digit count or character, the type of preceding whitespace, and whether it is a cue word.
The words themselves are omitted so that the tagger can generalise from few training examples.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pairlink.llm import batches

# Cue words that precede or occur within PII. Words on the same line share a cue id.
_CUES = (
    "mr mrs ms dr prof herr frau mme sra",
    "name",
    "is",
    "dear",
    "phone tel telephone mobile fax call",
    "street avenue road lane boulevard",
    "at",
    "dot",
    "com org net edu",
    "ssn passport",
    "isbn doi order invoice version timestamp",
)
_CUE_WORDS = [word.encode("utf-32-le") for line in _CUES for word in line.split()]
_CUE_NUMBERS = np.array(
    [0, *(n for n, line in enumerate(_CUES, 1) for _ in line.split())]
)

_SPACE, _LETTER, _DIGIT, _SYMBOL, _SYMBOL_RUN = range(5)
_FIRST_NUMBER_SHAPE, _MAX_DIGITS = 128, 20
_FIRST_WORD_SHAPE, _CASE_PATTERNS = 160, 8

_CONTEXT_RADIUS = 2
_SHAPE_BITS = 10

# Each feature template combines the shapes at these token offsets. The empty one is the bias term.
_TEMPLATES = (
    (),
    *((-2,), (-1,), (0,), (1,), (2,)),
    *((-1, 0), (0, 1)),
    *((-2, -1, 0), (-1, 0, 1), (0, 1, 2)),
)


def _character_kinds() -> np.ndarray:
    """Map every code point to a character kind; each ASCII punctuation mark is its own kind."""
    characters = batches.all_characters()
    kinds = np.full(len(characters), _SYMBOL, np.uint8)
    kinds[ord("!") : ord("~") + 1] = np.arange(ord("!"), ord("~") + 1)
    kinds[np.strings.isspace(characters)] = _SPACE
    kinds[np.strings.isalpha(characters)] = _LETTER
    kinds[ord("0") : ord("9") + 1] = _DIGIT
    return kinds


_KIND_OF = _character_kinds()


class Tokens:
    """Tokens for a batch of texts, with code point offsets from the start of the first text.

    Prose has few distinct context windows of shapes, so ``features`` stores one row of feature keys
    per distinct window, and ``contexts`` maps each token to its row.
    """

    def __init__(self, texts: pa.Array):
        code_points, self.text_bounds = batches.to_code_points(texts.to_pylist())
        lowercase, _ = batches.to_code_points(pc.utf8_lower(texts).to_pylist())
        kinds = _KIND_OF[code_points]
        self.starts, self.ends = batches.find_runs(kinds, self.text_bounds)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

        separator_kinds = (kinds[self.starts - 1] == _SPACE) * (
            1 + (code_points[self.starts - 1] == ord("\n"))
        )
        separator_kinds[self.bounds[self.bounds < len(separator_kinds)]] = 2
        shapes = (
            3 * self._shapes(kinds, lowercase, code_points != lowercase)
            + separator_kinds
        )
        self.contexts, windows = pd.factorize(self._windows(shapes))
        masks = np.array([_template_mask(offsets) for offsets in _TEMPLATES])
        self.features = (windows[:, None] & masks) * len(masks) + np.arange(len(masks))

    def _shapes(
        self, kinds: np.ndarray, lowercase: np.ndarray, is_upper: np.ndarray
    ) -> np.ndarray:
        starts = self.starts
        ends = self.ends
        lengths = self.ends - self.starts
        words = batches.to_binary_array(
            lowercase.compress(kinds != _SPACE), batches.lengths_to_offsets(lengths)
        )
        cue_ids = _CUE_NUMBERS[
            pc.index_in(words, pa.array(_CUE_WORDS)).fill_null(-1).to_numpy() + 1
        ]
        case_patterns = is_upper[starts] + 2 * is_upper[ends - 1] * np.minimum(
            lengths, 3
        )
        token_kinds = kinds[starts]
        return np.select(
            [token_kinds == _LETTER, token_kinds == _DIGIT, lengths > 1],
            [
                _FIRST_WORD_SHAPE + cue_ids * _CASE_PATTERNS + case_patterns,
                _FIRST_NUMBER_SHAPE + np.minimum(lengths, _MAX_DIGITS),
                _SYMBOL_RUN,
            ],
            token_kinds,
        )

    def _windows(self, shapes: np.ndarray) -> np.ndarray:
        """Pack each token's window of shapes into one integer, zero-padded at text boundaries."""
        text_indices = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        positions = np.arange(len(shapes)) + _CONTEXT_RADIUS * text_indices
        padded = np.zeros(len(shapes) + _CONTEXT_RADIUS * len(self.bounds), np.int64)
        padded[positions + _CONTEXT_RADIUS] = shapes
        return sum(
            padded[slot:][positions] << (slot * _SHAPE_BITS)
            for slot in range(2 * _CONTEXT_RADIUS + 1)
        )


def _template_mask(offsets: tuple[int, ...]) -> int:
    return sum(
        (2**_SHAPE_BITS - 1) << ((offset + _CONTEXT_RADIUS) * _SHAPE_BITS)
        for offset in offsets
    )
