"""A linear-chain conditional random field (CRF) that tags text spans using word shape features.

Tags use BIO encoding: state 0 is outside any span, and kind ``k`` has begin state ``2k + 1`` and
inside state ``2k + 2``. Spans that do not start with a begin state are discarded.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, length, xxhash64

from pairlink.llm import batches
from pairlink.llm.corpus import sanitized_text
from pairlink.llm.viterbi import viterbi_decode
from pairlink.llm.word_shapes import Tokens

Span = tuple[str, int, int]

_BATCH_EXAMPLES = 100
_LEARNING_RATE = 0.5

# Clipping transition scores lets the decoder tag unambiguous tokens without their neighbours.
_MAX_TRANSITION = 2.0


@dataclass(frozen=True)
class Tagger:
    """A trained CRF. ``weights`` has one row per known feature and a final row for unknown ones."""

    kinds: list[str]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's most likely ``(kind, start, end)`` spans, with code point offsets."""
        tokens = Tokens(texts)
        feature_ids = np.searchsorted(self.features, tokens.features)
        feature_ids[np.append(self.features, -1)[feature_ids] != tokens.features] = -1
        scores = self.weights[feature_ids].sum(axis=1)[tokens.contexts]
        path = viterbi_decode(scores, tokens.bounds, self.transitions)

        kind_ids = (path + 1) // 2
        runs = batches.find_runs(
            kind_ids, np.append(tokens.bounds, np.flatnonzero(path % 2))
        )
        run_starts, run_ends = np.compress(path[runs[0]] % 2, runs, axis=1)
        text_ids = batches.find_segment_indices(tokens.bounds, run_starts)
        offsets = np.stack([tokens.starts[run_starts], tokens.ends[run_ends - 1]])
        offsets -= tokens.text_bounds[text_ids]
        spans_by_text = [[] for _ in range(len(texts))]
        for text_id, kind_id, (start, end) in zip(
            text_ids, kind_ids[run_starts], offsets.T.tolist()
        ):
            spans_by_text[text_id].append((self.kinds[kind_id - 1], start, end))
        return spans_by_text


def train_tagger(
    labelled: DataFrame,
    max_examples: int = 20_000,
    max_length: int = 1000,
    steps: int = 240,
) -> Tagger:
    """Fit a tagger to rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Training uses a hash-based sample of at most ``max_examples`` rows, each no longer than
    ``max_length`` characters, and maximises their likelihood over ``steps`` AdaGrad updates. Null
    spans are treated as empty. If the input has no spans, the tagger never predicts any.
    """
    examples = (
        labelled.select(
            sanitized_text().alias("text"), coalesce("spans", array()).alias("spans")
        )
        .filter(length("text") <= max_length)
        .orderBy(xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
    )
    tokens = Tokens(examples["text"].combine_chunks())
    spans = examples["spans"].to_pylist()
    kinds = sorted({span["kind"] for text_spans in spans for span in text_spans})
    features, feature_ids = np.unique(tokens.features, return_inverse=True)
    n_states = 2 * len(kinds) + 1
    weights = np.zeros((len(features) + 1, n_states), np.float32)
    transitions = np.zeros((n_states, n_states), np.float32)
    if kinds:
        feature_ids = feature_ids[tokens.contexts]
        states = _encode_gold_states(tokens, spans, kinds)
        _run_sgd(weights, transitions, feature_ids, states, tokens.bounds, steps)
    return Tagger(kinds, features, weights, transitions)


def _encode_gold_states(
    tokens: Tokens, spans: list[list[dict]], kinds: list[str]
) -> np.ndarray:
    states = np.zeros(len(tokens.starts), np.intp)
    for text_offset, text_spans in zip(tokens.text_bounds, spans):
        for span in text_spans:
            start, end = np.searchsorted(
                tokens.starts, text_offset + [span["start"], span["end"]]
            )
            begin_state = 2 * kinds.index(span["kind"]) + 1
            states[start:end] = begin_state + (np.arange(start, end) > start)
    return states


def _run_sgd(
    weights: np.ndarray,
    transitions: np.ndarray,
    feature_ids: np.ndarray,
    states: np.ndarray,
    bounds: np.ndarray,
    steps: int,
) -> None:
    """Update the weights and transitions in place using AdaGrad on random mini-batches."""
    rng = np.random.default_rng(0)
    lengths = np.diff(bounds)
    grad_sq_sums = [np.full_like(weights, 1e-2), np.full_like(transitions, 1e-2)]
    for _ in range(steps):
        batch = rng.choice(np.flatnonzero(lengths), _BATCH_EXAMPLES)
        _, token_idx = batches.expand_ranges(bounds[batch], lengths[batch])
        scores = weights[feature_ids[token_idx]].sum(axis=1)
        score_grad, transition_grad = loss_gradients(
            scores, lengths[batch], transitions, states[token_idx]
        )
        active_ids, inverse = np.unique(feature_ids[token_idx], return_inverse=True)
        repeated_grad = np.repeat(score_grad.T, inverse.shape[1], axis=1)
        weight_grad = np.stack(
            [np.bincount(inverse.ravel(), grad) for grad in repeated_grad], axis=1
        )

        grad_sq_sums[0][active_ids] += weight_grad**2
        grad_sq_sums[1] += transition_grad**2
        weights[active_ids] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(grad_sq_sums[0][active_ids])
        )
        transitions -= _LEARNING_RATE * transition_grad / np.sqrt(grad_sq_sums[1])
        transitions.clip(-_MAX_TRANSITION, _MAX_TRANSITION, out=transitions)


def loss_gradients(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to scores and transitions.

    Each gradient is the expected counts (from forward-backward) minus the gold ``states`` counts.
    """
    is_token = np.arange(lengths.max()) < lengths[:, None]
    emissions = np.ones((*is_token.shape, len(transitions)))
    exp_transitions = np.exp(transitions, dtype=float)
    emissions[is_token] = np.exp(scores - scores.max(axis=1, keepdims=True))

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    forward = normalize(emissions)
    backward = np.ones_like(emissions)
    for t in range(1, emissions.shape[1]):
        forward[:, t] = normalize(forward[:, t - 1] @ exp_transitions * emissions[:, t])
    for t in range(emissions.shape[1] - 1, 0, -1):
        message = normalize((backward[:, t] * emissions[:, t]) @ exp_transitions.T)
        backward[:, t - 1] = np.where(is_token[:, [t]], message, 1)

    score_grad = normalize(forward * backward)[is_token]
    score_grad[np.arange(len(states)), states] -= 1
    has_next = is_token[:, 1:]
    prev_forward = forward[:, :-1][has_next]
    next_backward = (emissions * backward)[:, 1:][has_next]
    next_backward /= (prev_forward @ exp_transitions * next_backward).sum(
        axis=1, keepdims=True
    )
    transition_grad = prev_forward.T @ next_backward * exp_transitions
    next_idx = np.flatnonzero(np.nonzero(is_token)[1])
    np.subtract.at(transition_grad, (states[next_idx - 1], states[next_idx]), 1)
    return score_grad, transition_grad
