"""Robust load profile for one meter, fitted iteratively in memory within a task. NaN means null."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_SLOTS = 48

# Ridge penalties. When degree-hours have little variance, they shrink the slope common to all slots
# towards zero, and each slot's slope towards the common one.
COMMON_SLOPE_PENALTY = 10.0
SLOT_SLOPE_PENALTY = 500.0

# Noise scales with the load, but never drops below its level at this fraction of the mean load.
_NOISE_FLOOR = 0.25

# Minimum noise, relative to the load and in kWh. Applies even to a perfectly regular series.
_MIN_NOISE_RATIO = 0.01
_MIN_NOISE_KWH = 0.05

# Buildings don't all start heating or cooling at the base temperatures, so a site's effective
# degree-hours can differ from its city's by about this amount.
_DEGREE_HOURS_UNCERTAINTY = 1.0

# Refits use only the hours whose absolute z-score is within this limit. Truncating normal noise at
# the limit scales its standard deviation by `_INLIER_STDDEV`.
_MAX_INLIER_SCORE = 2.0
_INLIER_STDDEV = 0.88

# The first refit also excludes whole days whose median z-score is more than this many robust
# standard deviations from the median across days.
_DAY_OUTLIER_THRESHOLD = 4.0
_MAD_TO_STDDEV = 1.4826


def estimate_expected_and_noise(
    kwh: np.ndarray,
    degree_hours: np.ndarray,
    slot: np.ndarray,
    day: np.ndarray,
    is_exempt: np.ndarray,
    num_refits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each hour's expected kWh and noise. Exempt hours are never dropped as outliers."""
    expected, noise = _fit_profile(kwh, degree_hours, slot, np.full(NUM_SLOTS, np.nan))
    for iteration in range(num_refits):
        z_score = (kwh - expected) / noise
        is_inlier = np.abs(z_score) <= _MAX_INLIER_SCORE
        if not iteration:
            is_inlier &= _is_inlier_day(z_score, day)
        train_kwh = np.where(is_inlier | is_exempt, kwh, np.nan)
        expected, noise = _fit_profile(
            train_kwh, degree_hours, slot, _mean_by_slot(expected, slot)
        )
        noise /= _INLIER_STDDEV
    return expected, noise


def _fit_profile(
    y: np.ndarray, x: np.ndarray, slot: np.ndarray, fallback_mean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the profile once, without outlier rejection. Empty slots use their `fallback_mean`."""
    n, mean_y = _sum_by_slot(~np.isnan(y), slot), _mean_by_slot(y, slot)
    mean_y = np.where(n > 0, mean_y, fallback_mean)
    paired_x = np.where(np.isnan(y), np.nan, x)
    paired_y = np.where(np.isnan(x), np.nan, y)
    mean_x = _mean_by_slot(paired_x, slot)
    dx = paired_x - mean_x[slot]
    dy = paired_y - _mean_by_slot(paired_y, slot)[slot]
    sxx, sxy, syy = (
        _sum_by_slot(term, slot) for term in (dx * dx, dx * dy, (y - mean_y[slot]) ** 2)
    )

    common_slope = sxy.sum() / (sxx.sum() + COMMON_SLOPE_PENALTY)
    slope = (sxy + SLOT_SLOPE_PENALTY * common_slope) / (sxx + SLOT_SLOPE_PENALTY)
    expected = mean_y[slot] + slope[slot] * _nan_to_zero(x - mean_x[slot])

    # The noise variance has two components: load variability and weather uncertainty.
    rss = (syy - 2 * slope * sxy + slope * slope * sxx).sum()
    sum_sq = np.nansum(syy + n * mean_y * mean_y)
    relative_var = np.fmax(
        _safe_divide(rss, sum_sq * (1 + _NOISE_FLOOR**2)), _MIN_NOISE_RATIO**2
    )
    load_var = relative_var * (
        expected * expected + _safe_divide(sum_sq, n.sum()) * _NOISE_FLOOR**2
    )
    missing_x_var = np.isnan(x) * _nan_to_zero(_safe_divide(sxx, n))[slot]
    weather_var = (slope * slope)[slot] * (missing_x_var + _DEGREE_HOURS_UNCERTAINTY**2)
    return expected, np.fmax(np.sqrt(load_var + weather_var), _MIN_NOISE_KWH)


def _is_inlier_day(z_score: np.ndarray, day: np.ndarray) -> np.ndarray:
    daily_medians = pd.Series(z_score).groupby(day).median().dropna()
    deviations = (daily_medians - daily_medians.median()).abs()
    threshold = _DAY_OUTLIER_THRESHOLD * _MAD_TO_STDDEV * deviations.median()
    return np.isin(day, deviations.index[deviations <= threshold])


def _sum_by_slot(values: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return np.bincount(slot, _nan_to_zero(values), NUM_SLOTS)


def _mean_by_slot(values: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return _safe_divide(
        _sum_by_slot(values, slot), _sum_by_slot(~np.isnan(values), slot)
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.nan)


def _nan_to_zero(values: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), 0.0, values)
