import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from wattledger.llm.arrays import GroupIndex, window_hashes, hash_words


@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(2**64 - 5, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_group_index_matches_numpy_unique(values):
    values = np.array(values, np.uint64)
    groups = GroupIndex(values)
    keys, membership, sizes = np.unique(values, return_inverse=True, return_counts=True)
    assert groups.keys.tolist() == keys.tolist() == values[groups.examples].tolist()
    assert groups.membership().tolist() == membership.tolist()
    assert groups.sizes().tolist() == sizes.tolist()


@given(st.lists(st.text("ab", max_size=8), max_size=5), st.integers(1, 4))
def test_window_hashes_are_collision_free_and_respect_text_boundaries(texts, width):
    joined = "".join(texts)
    lengths = np.array([len(text) for text in texts], np.int64)
    starts, hashes = window_hashes(hash_words(joined), lengths, width)
    windows = [
        text[n : n + width] for text in texts for n in range(len(text) - width + 1)
    ]
    assert [joined[start : start + width] for start in starts] == windows
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))
