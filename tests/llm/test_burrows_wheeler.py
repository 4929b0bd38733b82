import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pairlink.llm.burrows_wheeler import FMIndex, compute_lcp_array, suffix_array

SYMBOLS = st.sampled_from([1, 2, 3, 300])
TEXTS = st.lists(
    st.lists(SYMBOLS, max_size=12).map(lambda text: text * 3), min_size=1, max_size=6
)


def make_shard(texts):
    return np.array([symbol for text in texts for symbol in [*text, 0]], np.int32)


def sorted_suffixes(symbols):
    with_sentinels = [s or pos - len(symbols) for pos, s in enumerate(symbols.tolist())]
    return sorted((with_sentinels[pos:], pos) for pos in range(len(with_sentinels)))


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 20))
def test_suffix_and_lcp_arrays_match_naive_sort(texts, limit):
    symbols = make_shard(texts)
    expected = sorted_suffixes(symbols)
    suffixes = suffix_array(symbols)
    assert suffixes.tolist() == [pos for _, pos in expected]
    expected_lcp = [
        min(limit, next(n for n, (a, b) in enumerate(zip(left, right)) if a != b))
        for (left, _), (right, _) in zip(expected, expected[1:])
    ]
    assert compute_lcp_array(symbols[suffixes - 1], limit).tolist() == [
        0,
        *expected_lcp,
    ]


def test_suffix_array_handles_shard_too_long_for_packed_keys():
    symbols = np.append(np.random.default_rng(0).integers(1, 2**20, 2**21), 0)
    symbols[1000:1100] = symbols[:100]
    suffixes = suffix_array(symbols)
    ranks = np.argsort(suffixes)
    keys = symbols[suffixes[1:]] * len(symbols) + ranks[suffixes[1:] + 1]
    assert (np.diff(keys) > 0).all()


@settings(max_examples=200)
@given(TEXTS, st.lists(SYMBOLS | st.just(0), min_size=1, max_size=4))
def test_fm_index_locates_all_pattern_occurrences(texts, pattern):
    symbols = make_shard([*texts, [300]])
    index = FMIndex(symbols, sampling=4)
    (low,), (high,) = index.search(np.array(pattern), *np.array([[len(pattern)]] * 2))
    expected = [
        pos
        for pos in range(len(symbols))
        if 0 not in pattern and symbols[pos : pos + len(pattern)].tolist() == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected
