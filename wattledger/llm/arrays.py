"""Hashing and grouping of NumPy arrays inside a task. All hash arithmetic is modulo 2**64."""

from collections.abc import Iterable

import numpy as np
import xxhash

# An odd base is invertible modulo 2**64, so a window's hash can be shifted to any position.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_HASH_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


def hash_words(words: Iterable[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def powers(base: np.uint64, count: int) -> np.ndarray:
    """Return `base` raised to the powers 1 through `count`."""
    return np.cumprod(np.full(count, base))


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix, including the empty and the full sequence."""
    return np.concatenate(
        [[np.uint64(0)], np.cumsum(symbols * powers(HASH_BASE, len(symbols)))]
    )


def window_hashes(
    symbols: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and rolling hash of each sliding window of `width` symbols.

    `symbols` holds concatenated sequences of the given `lengths`. No window spans two sequences.
    """
    starts = np.flatnonzero(
        segment_positions(lengths) + width <= np.repeat(lengths, lengths)
    )
    prefixes = prefix_hashes(symbols)
    shifts = powers(INVERSE_HASH_BASE, len(symbols))[starts]
    return starts, (prefixes[starts + width] - prefixes[starts]) * shifts


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's sequence index, given the lengths of concatenated sequences."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset in its sequence, given the lengths of concatenated sequences."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def flatten_with_lengths(sequences: Iterable[list]) -> tuple[list, np.ndarray]:
    """Concatenate lists, returning the flattened elements and the length of each list."""
    elements, lengths = [], []
    for sequence in sequences:
        elements += sequence
        lengths.append(len(sequence))
    return elements, np.array(lengths, np.int64)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in a sorted array, and the indices of those matches."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


class GroupIndex:
    """A sort-based group-by index over non-negative integers, in ascending key order."""

    def __init__(self, values: np.ndarray):
        self._order, sorted_values = _sort_with_indices(values)
        self._starts = find_run_starts(sorted_values)
        self.examples = self._order[self._starts]
        self.keys = sorted_values[self._starts]

    def sizes(self) -> np.ndarray:
        """Return the number of elements in each group."""
        return np.diff(self._starts, append=len(self._order))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-element `values` by group with a ufunc such as `np.add` or `np.minimum`."""
        return ufunc.reduceat(values[self._order], self._starts)

    def membership(self) -> np.ndarray:
        """Return the group index of each element."""
        group_ids = np.empty(len(self._order), np.int64)
        group_ids[self._order] = segment_ids(self.sizes())
        return group_ids


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the values, and the sorted values.

    NumPy's sort is several times faster than its argsort, so each value's index is packed into its
    low bits. Truncating values to make room misorders a few, which a stable sort fixes in one pass.
    """
    index_bits = len(values).bit_length()
    truncated_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = (values >> truncated_bits).astype(np.uint64, copy=False)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & ((1 << index_bits) - 1)
    nearly_sorted = values[order]
    correction = np.argsort(nearly_sorted, kind="stable")
    return order[correction], nearly_sorted[correction]
