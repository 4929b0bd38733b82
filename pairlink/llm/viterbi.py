"""Vectorised Viterbi decoding for batches of sequences."""

import numpy as np

from pairlink.llm.batches import find_runs


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the state at each position on the highest-scoring path through its sequence.

    ``scores`` has one row per position and one column per state, and ``transitions[a, b]`` is the
    transition score from a to b. Where a state's margin exceeds any possible transition gain, every
    optimal path passes through it. Only the runs between such positions are decoded, in lockstep,
    so a very long sequence takes barely more steps than a short one.
    """
    path = scores.argmax(axis=1)
    has_uniform_penalty = (
        transitions == transitions.min() * (1 - np.eye(len(transitions)))
    ).all()
    is_ambiguous, step_fn = (
        (_in_weak_run, _viterbi_step_uniform)
        if has_uniform_penalty
        else (_is_contested, _viterbi_step)
    )
    starts, ends = find_runs(is_ambiguous(scores, path, bounds, transitions), bounds)
    if not len(starts):
        return path

    longest_first = np.argsort(starts - ends, kind="stable")
    starts = starts[longest_first]
    ends = ends[longest_first]
    n_active = np.searchsorted(starts - ends, -np.arange(ends[0] - starts[0]))
    is_interior = np.ones((len(path) + 1, 1), bool)
    is_interior[bounds] = False

    best = (
        scores[starts].astype(float)
        + transitions[path[starts - 1]] * is_interior[starts]
    )
    backpointers = []
    for step, n in enumerate(n_active[1:], 1):
        path_scores, prev_states = step_fn(best[:n], transitions)
        best[:n] = path_scores + scores[starts[:n] + step]
        backpointers.append(prev_states.astype(np.int16))

    best += transitions.T[path[ends % len(path)]] * is_interior[ends]
    states = best.argmax(axis=1)
    for step, n in reversed(list(enumerate(n_active))):
        path[starts[:n] + step] = states[:n]
        if step:
            states[:n] = backpointers[step - 1][np.arange(n), states[:n]]
    return path


def _is_contested(
    scores: np.ndarray, leaders: np.ndarray, _: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Flag positions where another state's two transitions could offset the top state's margin."""
    gains = np.empty_like(transitions)
    for state in range(len(transitions)):
        incoming_gain = (transitions - transitions[:, [state]]).max(axis=0, initial=0)
        outgoing_gain = (transitions - transitions[state]).max(axis=1, initial=0)
        gains[state] = incoming_gain + outgoing_gain
    is_candidate = scores + gains[leaders] >= np.take_along_axis(
        scores, leaders[:, None], axis=1
    )
    return is_candidate.sum(axis=1, dtype=np.int16) > 1


def _in_weak_run(
    scores: np.ndarray, leaders: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Flag positions in runs of one top state whose total margin is at most two switch penalties."""
    top_indices = (np.arange(len(leaders)), leaders)
    other_scores = scores.copy()
    other_scores[top_indices] = -np.inf
    starts, ends = find_runs(leaders + 1, bounds)
    margins = np.add.reduceat(scores[top_indices] - other_scores.max(axis=1), starts)
    return np.repeat(margins <= -2 * transitions.min(), ends - starts)


def _viterbi_step(
    best: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    candidate_scores = best[:, None, :] + transitions.T
    prev_states = candidate_scores.argmax(axis=2)
    return (
        np.take_along_axis(candidate_scores, prev_states[..., None], axis=2)[..., 0],
        prev_states,
    )


def _viterbi_step_uniform(
    best: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Linear-time ``_viterbi_step``: a state's best predecessor is itself or the top state."""
    switch_scores = best.max(axis=1, keepdims=True) + transitions.min()
    top_states = best.argmax(axis=1, keepdims=True)
    return np.maximum(best, switch_scores), np.where(
        best >= switch_scores, np.arange(best.shape[1]), top_states
    )
