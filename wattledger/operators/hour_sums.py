"""Hourly partial aggregates of a series, with lossless compressed serialization for shuffles.

In memory they are a matrix with one column per hour. Each column holds the hour number, the sum of
each value, and then the non-null count of each value.
"""

import struct
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHAPE_HEADER_FORMAT = "<HI"

# Aggregate buffered chunks once they reach this many hours, so duplicate hours can't exhaust memory.
_HELD_HOURS = 250_000


def from_rows(rows: pa.Table, values: Sequence[str]) -> np.ndarray:
    """Build a matrix with one column per input row, to be aggregated with `sum_by_hour`."""
    sums = (rows[name].fill_null(0.0) for name in values)
    counts = (rows[name].is_valid() for name in values)
    return np.array(
        [column.to_numpy() for column in (rows["hour"], *sums, *counts)], float
    )


def sum_by_hour(sums: np.ndarray) -> np.ndarray:
    """Aggregate the matrix to one column per distinct hour, sorted by hour."""
    if (sums[0, 1:] > sums[0, :-1]).all():
        return sums
    hours, hour_indices = np.unique(sums[0], return_inverse=True)
    return np.array([hours, *(np.bincount(hour_indices, row) for row in sums[1:])])


def compress(sums: np.ndarray) -> bytes:
    """Serialize a chunk for `merge`. Hours are delta-encoded, as the deltas are mostly equal."""
    delta_encoded = np.array(sums, "<f8", order="C")
    delta_encoded[0, 1:] -= sums[0, :-1]
    return struct.pack(_SHAPE_HEADER_FORMAT, *sums.shape) + pa.compress(
        delta_encoded, "zstd", asbytes=True
    )


def merge(chunks: Iterable[bytes]) -> np.ndarray:
    """Decompress the chunks of one series and sum them by hour."""
    buffered, n_hours = [], 0
    for chunk in chunks:
        n_rows, n_cols = struct.unpack_from(_SHAPE_HEADER_FORMAT, chunk)
        decompressed = pa.decompress(
            chunk[struct.calcsize(_SHAPE_HEADER_FORMAT) :], 8 * n_rows * n_cols, "zstd"
        )
        sums = np.frombuffer(decompressed, "<f8").reshape(n_rows, n_cols).copy()
        sums[0] = sums[0].cumsum()
        buffered.append(sums)
        n_hours += n_cols
        if n_hours >= _HELD_HOURS:
            buffered = [sum_by_hour(np.hstack(buffered))]
            n_hours = 0
    return sum_by_hour(np.hstack(buffered))


def totals(sums: np.ndarray) -> np.ndarray:
    """Return each value's hourly sum, or NaN for hours without data."""
    value_sums, counts = np.split(sums[1:], 2)
    return np.where(counts > 0, value_sums, np.nan)


def means_for_hours(sums: np.ndarray, hours: np.ndarray) -> np.ndarray:
    """Return each value's mean for the given hours, or NaN for hours without data."""
    value_sums, counts = np.split(sums[1:], 2)
    means = value_sums / np.where(counts > 0, counts, np.nan)
    hour_indices = np.searchsorted(sums[0, :-1], hours)
    return np.where(
        sums[0, hour_indices] == hours, means.take(hour_indices, axis=1), np.nan
    )
