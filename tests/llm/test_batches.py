import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pairlink.llm import batches


@settings(max_examples=300)
@given(st.lists(st.integers(0, 20) | st.integers(2**64 - 20, 2**64 - 1)))
def test_sort_hashes_is_stable_when_only_low_bits_differ(values):
    hashes, positions = batches.sort_hashes(np.array(values, np.uint64))
    expected = sorted((value, position) for position, value in enumerate(values))
    assert list(zip(hashes.tolist(), positions.tolist())) == expected
