from itertools import pairwise, product

import numpy as np
import pytest

from pairlink.llm.batches import lengths_to_offsets
from pairlink.llm.crf import loss_gradients
from pairlink.llm.viterbi import viterbi_decode


def path_score(emissions, transitions, path):
    transition_score = sum(transitions[a, b] for a, b in pairwise(path))
    return transition_score + sum(
        emissions[pos, state] for pos, state in enumerate(path)
    )


def all_path_scores(emissions, transitions):
    paths = product(range(len(transitions)), repeat=len(emissions))
    return [path_score(emissions, transitions, path) for path in paths]


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize("one_penalty", [False, True])
def test_viterbi_finds_highest_scoring_path(seed, one_penalty):
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(rng.integers(0, 7, 12))
    emissions = rng.integers(-6, 7, (offsets[-1], 3)).astype(float)
    transitions = 2 * (np.eye(3) - 1) if one_penalty else rng.normal(size=(3, 3))
    path = viterbi_decode(emissions, offsets, transitions)
    for start, end in pairwise(offsets):
        decoded_score = path_score(emissions[start:end], transitions, path[start:end])
        assert decoded_score == pytest.approx(
            max(all_path_scores(emissions[start:end], transitions))
        )


def test_crf_gradients_match_finite_differences_of_exact_loss():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 4])
    emissions = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    states = rng.integers(0, 3, 8)

    def compute_loss():
        return sum(
            np.logaddexp.reduce(all_path_scores(emissions[a:b], transitions))
            - path_score(emissions[a:b], transitions, states[a:b])
            for a, b in pairwise(lengths_to_offsets(lengths))
        )

    gradients = loss_gradients(emissions, lengths, transitions, states)
    base_loss = compute_loss()
    for values, gradient in zip((emissions, transitions), gradients):
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-6
