"""Language identification for documents and for spans within mixed-language text.

Each word's script determines its candidate languages, which are scored with naive Bayes over
character n-grams. Viterbi decoding with a language switch penalty then produces the spans.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairlink.llm import batches, corpus
from pairlink.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# First code point of each Unicode script range.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0900: "Devanagari",
    0x0980: "Other Indic",
    0x0E00: "Thai",
    0x0E80: "Other",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Other",
    0x20000: "Han",
}
_SCRIPTS = ["no letter", *dict.fromkeys(_SCRIPT_RANGES.values())]
_SCRIPT_OF = np.strings.isalpha(batches.all_characters()) * np.repeat(
    np.array([_SCRIPTS.index(name) for name in _SCRIPT_RANGES.values()], np.uint8),
    np.diff([*_SCRIPT_RANGES, 0x110000]),
)

_LONGEST_NGRAM = 4
_HASH_BITS = 17
_N_HASHES = 2**_HASH_BITS
_N_FEATURES = _N_HASHES + len(_SCRIPTS)
_MIN_SCRIPT_SHARE = 0.01
_SMOOTHING = 0.01
_PART_BYTES = corpus.MEGABYTE // 2

_RESULT_SCHEMA = """lang_pred STRING, score DOUBLE,
    lang_spans ARRAY<STRUCT<lang: STRING, start: BIGINT, end: BIGINT>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram weights and a script usage mask for each language."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the n-gram and script counts of texts with a ``lang`` and at least one letter.

    Texts are neither truncated nor deduplicated. Counts are pre-aggregated within each task. The
    model has a fixed size per language and supports at most ``MAX_LANGUAGES`` languages.
    """
    corpus.limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        col("lang").cast("string"), corpus.sanitized_text().alias("text")
    ).dropna()
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages")
    totals = (
        labelled.mapInArrow(
            partial(_count_features, languages=languages), "cell BIGINT, n BIGINT"
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _N_FEATURES), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    observed_langs = np.flatnonzero(counts.any(axis=1))
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[observed_langs], [_N_HASHES])
    )
    # Smooth towards the mean across languages to avoid bias from training set size.
    mean_freqs = (
        ngram_freqs.sum(axis=0) / max(1, len(observed_langs)) + _SMOOTHING / _N_HASHES
    )
    weights = np.log(ngram_freqs / mean_freqs + _SMOOTHING) / _LONGEST_NGRAM
    uses_script = script_freqs >= _MIN_SCRIPT_SHARE
    uses_script |= ~uses_script.any(axis=0)
    return LanguageModel([languages[i] for i in observed_langs], weights, uses_script)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_spans`` (code point offsets), ``lang_pred`` and ``score``, using only the text.

    ``lang_pred`` is the language whose spans cover the most letters, with ties broken by name.
    ``score`` is the fraction of letters in those spans times the language's probability given them.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Rows are processed independently, so null or duplicate ids are allowed.
    Long texts are not truncated. Existing output columns are overwritten, and empty input returns
    an empty result.
    """
    predict_fn = partial(_predict_languages, model=model, switch_penalty=switch_penalty)
    return corpus.annotate(docs, predict_fn, _RESULT_SCHEMA, part_bytes=_PART_BYTES)


class _TokenizedTexts:
    """A batch of texts split into words, defined as runs of lowercased letters in one script."""

    def __init__(self, texts: pa.Array):
        code_points, self.text_bounds = batches.to_code_points(
            pc.utf8_lower(texts).to_pylist()
        )
        scripts = _SCRIPT_OF[code_points]
        self.starts, self.ends = batches.find_runs(scripts, self.text_bounds)
        self.scripts = scripts[self.starts]
        # Each word is followed by a 0, which marks both its end and the start of the next word.
        self.word_bounds = batches.lengths_to_offsets(self.ends - self.starts + 1)
        self._is_letter = np.ones(self.word_bounds[-1], bool)
        self._is_letter[self.word_bounds[1:] - 1] = False
        self._points = np.zeros(len(self._is_letter), np.uint32)
        self._points[self._is_letter] = code_points[scripts != 0]

    def ngrams(self) -> Iterator[np.ndarray]:
        """For each length, yield the hashes of the n-grams ending at every letter and boundary."""
        prefix_hashes = np.zeros_like(self._points)
        for length in range(1, _LONGEST_NGRAM + 1):
            hashes = (
                prefix_hashes + self._points + np.uint32(length << 21)
            ) * np.uint32(0x9E3779B1)
            yield (hashes >> (32 - _HASH_BITS)).astype(np.intp)
            prefix_hashes = np.roll(hashes * self._is_letter, 1)


def _count_features(
    labelled: Iterable[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in labelled:
        for language in batch["lang"].unique().to_pylist():
            counts = counts_by_lang.setdefault(
                language, np.zeros(_N_FEATURES, np.int64)
            )
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in batches.slices(pc.binary_length(texts).to_numpy(), _PART_BYTES):
                words = _TokenizedTexts(texts[rows])
                counts[_N_HASHES:] += np.bincount(
                    words.scripts, minlength=len(_SCRIPTS)
                )
                for ngrams in words.ngrams():
                    counts[:_N_HASHES] += np.bincount(ngrams, minlength=_N_HASHES)
    for language, counts in counts_by_lang.items():
        feature_ids = np.flatnonzero(counts)
        flat_idx = languages.index(language) * _N_FEATURES + feature_ids
        yield pa.record_batch({"cell": flat_idx, "n": counts[feature_ids]})


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> tuple:
    words = _TokenizedTexts(texts)
    n_texts = len(texts)
    n_languages = len(model.languages)
    if not n_languages or not len(words.starts):
        return [UNDETERMINED] * n_texts, np.zeros(n_texts), [[]] * n_texts
    scores = _word_scores(words, model)
    bounds = np.searchsorted(words.starts, words.text_bounds)
    path = viterbi_decode(
        scores, bounds, switch_penalty * (np.eye(n_languages, dtype=np.float32) - 1)
    )

    text_idx = np.repeat(np.arange(n_texts), np.diff(bounds))
    flat_idx = text_idx * n_languages + path
    word_lengths = words.ends - words.starts
    n_letters = np.bincount(flat_idx, word_lengths, n_texts * n_languages).reshape(
        n_texts, n_languages
    )
    top_lang = n_letters.argmax(axis=1)
    has_words = n_letters.any(axis=1)
    coverage = n_letters.max(axis=1) / np.maximum(n_letters.sum(axis=1), 1)

    logits = np.zeros((n_texts, n_languages))
    masked_scores = scores * (path == top_lang[text_idx])[:, None]
    logits[has_words] = np.add.reduceat(
        masked_scores, bounds[:-1][has_words], dtype=float
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    probability = odds[np.arange(n_texts), top_lang] / odds.sum(axis=1)

    labels = pa.array([*model.languages, UNDETERMINED])
    run_starts, run_ends = batches.find_runs(path + 1, bounds)
    text_offsets = words.text_bounds[text_idx[run_starts]]
    spans = batches.to_struct_lists(
        np.searchsorted(run_starts, bounds),
        lang=labels.take(path[run_starts]),
        start=words.starts[run_starts] - text_offsets,
        end=words.ends[run_ends - 1] - text_offsets,
    )
    return (
        labels.take(np.where(has_words, top_lang, n_languages)),
        coverage * probability,
        spans,
    )


def _word_scores(words: _TokenizedTexts, model: LanguageModel) -> np.ndarray:
    """Return each word's log-likelihood ratio per language, or -1e9 on a script mismatch."""
    ngrams = list(words.ngrams())
    is_candidate = model.uses_script[:, words.scripts]
    scores = np.full((len(words.starts), len(model.languages)), -1e9, np.float32)
    for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
        char_scores = sum(model.weights[lang_idx][hashes] for hashes in ngrams)
        word_scores = np.add.reduceat(char_scores, words.word_bounds[:-1])
        np.copyto(scores[:, lang_idx], word_scores, where=is_candidate[lang_idx])
    return scores
