"""Token counting for a unigram tokenizer, without materialising the tokens."""

import math
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from pairlink.llm.corpus import MEGABYTE, annotate

MAX_MODEL_BYTES = 64 * MEGABYTE

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
_SPACE = "\u2581"
_UNKNOWN_PENALTY = 10.0

_CACHED_WORDS = 2**19
_LONGEST_CACHED_WORD = 48


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``: the number of pieces in the text's best unigram segmentation.

    ``model_file`` is the path to a SentencePiece model on the submitting machine. It provides the
    normalisation, vocabulary and scores; the merges of a BPE model are ignored. Score ties go to
    the segmentation with the longest last piece, as in SentencePiece. With byte fallback, an
    unknown character counts as one token per byte; otherwise consecutive unknown characters count
    as one token. BOS and EOS tokens are not counted.

    Rows are processed independently, so null or duplicate ids have no effect. Null or empty text
    has zero tokens, and long texts are not truncated. An existing ``n_tokens`` column is
    overwritten, and empty input returns an empty DataFrame.
    """
    if Path(model_file).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"Too large to send to every executor: {model_file}")
    return annotate(
        docs, _TokenCounter(Path(model_file).read_bytes()), "n_tokens BIGINT"
    )


@dataclass
class _TokenCounter:
    """Token counter that is serialised as model bytes and builds its automaton lazily per task."""

    model: bytes

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _counts(self) -> "PieceCounts":
        processor = self._processor
        ids = range(len(self._processor))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return PieceCounts(scores, byte_fallback=any(map(processor.is_byte, ids)))

    def __call__(self, texts: pa.Array) -> tuple[list[int]]:
        return (
            [
                self._counts.in_text(self._processor.normalize(t))
                for t in texts.to_pylist()
            ],
        )


class PieceCounts(dict[str, int]):
    """Cache of piece counts per word, computed on first access."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        super().__init__()
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        # Tokens can be counted per word only if no piece crosses a word boundary.
        crosses_words = (
            any(_SPACE in piece.lstrip(_SPACE) for piece in scores)
            or _SPACE not in scores
        )
        self._word = re.compile(
            "(?s).+" if crosses_words else f"{_SPACE}*+[^{_SPACE}]+|{_SPACE}+"
        )

    def in_text(self, normalized_text: str) -> int:
        """Return the total number of pieces in a normalised text."""
        return sum(map(self.__getitem__, self._word.findall(normalized_text)))

    def __missing__(self, word: str) -> int:
        count = self._viterbi(word)
        if len(word) <= _LONGEST_CACHED_WORD:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        """Count the best segmentation's pieces in a Viterbi forward pass, without backpointers.

        Matches are ordered by end position, then longest first, so only a strictly higher score may
        replace an earlier match. A zero-token match is an unknown character, which is merged with
        any unknown characters directly before it.
        """
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown_ends = set()
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown(word)], key=lambda match: match[0]
            )
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            total = best_scores[end - length] + score
            if total > best_scores[end]:
                if not n_tokens:
                    n_tokens = last_index not in unknown_ends
                    unknown_ends.add(end)
                best_scores[end], counts[end] = total, counts[end - length] + n_tokens
        return counts[-1]

    def _unknown(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        return [
            (
                index,
                (1, self._unknown_score, len(character.encode()) * self._byte_fallback),
            )
            for index, character in enumerate(word)
            if character not in self._alphabet
        ]
