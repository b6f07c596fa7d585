"""Numeric SQL expressions shared by the profiles, metrics and models."""

from __future__ import annotations

# Relative tolerance for metric ties. Smaller differences come from floating-point summation order.
TIE_TOLERANCE = 1e-9


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(part: str, total: str) -> str:
    """Return the percentage rounded half-even to two decimals, or null if the total is 0."""
    return f"bround(try_divide(100D * {part}, {total}), 2)"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def pearson(x: str, y: str) -> str:
    """Return an aggregate for Pearson's r over rows that have both values, null if either is constant.

    The built-in ``corr`` fails on a constant column in ANSI mode.
    """
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    is_defined = f"min({x}) < max({x}) AND min({y}) < max({y}) AND abs({r}) < 2"
    return f"IF({is_defined}, IF(abs({r}) > 1 - 1e-14, signum({r}), {r}), NULL)"


def hashed_uniform(*key_exprs: str) -> str:
    """Return a pseudo-random double in (0, 1) that depends only on the given expressions.

    Unlike ``rand``, the result is deterministic across partitionings and task retries.
    """
    return f"((shiftrightunsigned(xxhash64({', '.join(key_exprs)}), 12) + 0.5D) / {2**52}D)"
