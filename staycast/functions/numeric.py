"""Numeric expressions shared by the metrics."""

from staycast.config import DECISION_THRESHOLD
from staycast.functions.sql import literal


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def predicted_class(score: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Return 1 if `score` is at or above the threshold, otherwise 0."""
    return f"CAST({score} >= {literal(threshold)} AS INT)"


def threshold_index(score: str, n_steps: int) -> str:
    """Return the largest k such that `score >= k / n_steps`.

    A plain `floor(score * n_steps)` would put 0.29 below 29/100 because of floating-point error.
    """
    nearest = f"rint({score} * {n_steps})"
    return f"CAST({nearest} - IF({score} < {nearest} / {n_steps}, 1, 0) AS INT)"


def uniform_bin(score: str, n_bins: int) -> str:
    """Return the zero-based equal-width bin index of `score`. The last bin includes 1."""
    return f"least(greatest({threshold_index(score, n_bins)}, 0), {n_bins - 1})"


def rounded_for_report(value: str) -> str:
    """Round half to even at three decimals, after rounding to nine to remove floating-point noise."""
    return f"bround(round({value}, 9), 3)"


def digamma(count: str) -> str:
    """Approximate the digamma function of a positive count using six recurrence steps and the asymptotic series."""
    x = f"({count} + 6D)"
    recurrence = " + ".join(f"1 / ({count} + {step}D)" for step in range(6))
    series = f"ln{x} - 0.5D / {x} - pow({x}, -2) / 12 + pow({x}, -4) / 120 - pow({x}, -6) / 252"
    return f"({series} - ({recurrence}))"
