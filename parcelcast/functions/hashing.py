"""Deterministic pseudo-random numbers for NumPy code that runs on executors."""

from __future__ import annotations

import numpy as np

# SplitMix64 generator constants (Steele, Lea and Flood, 2014).
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
# Number of equal-width bins over [0, 1) in the lookup table used for large Poisson samples.
_POISSON_TABLE_SIZE = 2048


def random_bits(keys: np.ndarray | int, draw_indices: np.ndarray | int) -> np.ndarray:
    """Return 64 random bits per key and draw index. The inputs follow NumPy broadcasting rules."""
    keys, draw_indices = (
        np.atleast_1d(values).astype(np.uint64) for values in (keys, draw_indices)
    )
    state = keys + (draw_indices + np.uint64(1)) * _SPLITMIX_GAMMA
    for shift, multiplier in (
        (30, _SPLITMIX_MULTIPLIER_1),
        (27, _SPLITMIX_MULTIPLIER_2),
    ):
        state ^= state >> np.uint64(shift)
        state *= multiplier
    state ^= state >> np.uint64(31)
    return state


def uniform(keys: np.ndarray | int, draw_indices: np.ndarray | int) -> np.ndarray:
    """Return a uniform sample in [0, 1) per key and draw index."""
    return (random_bits(keys, draw_indices) >> np.uint64(11)).view(np.int64) * 2.0**-53


def poisson(mean: float, uniforms: np.ndarray) -> np.ndarray:
    """Convert uniform samples to Poisson counts by inverse transform sampling. ``mean`` must be positive."""
    half_width = 10 * np.sqrt(mean) + 10
    support = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    log_pmf = np.concatenate([[0.0], np.cumsum(np.log(mean / support[1:]))])
    cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
    cdf /= cdf[-1]
    if uniforms.size <= _POISSON_TABLE_SIZE:
        return support[0] + np.searchsorted(cdf, uniforms, side="right")
    # Only the few bins that span more than one count need a binary search.
    edge_counts = support[0] + np.searchsorted(
        cdf, np.linspace(0, 1, _POISSON_TABLE_SIZE + 1), side="right"
    )
    samples = np.where(np.diff(edge_counts), -1, edge_counts[:-1]).take(
        (uniforms * _POISSON_TABLE_SIZE).astype(np.int64)
    )
    needs_search = samples < 0
    samples[needs_search] = support[0] + np.searchsorted(
        cdf, uniforms[needs_search], side="right"
    )
    return samples
