"""Missing-value handling, scaling and thresholding for doubles.

Spark orders NaN above every number, so note how each function handles it.
"""

from lapsewise.functions.sql import literal

DECISION_THRESHOLD = 0.5


def nan_to_null(x: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({x}, NULL)"


def zero_if_missing(x: str) -> str:
    """Replace null and NaN with 0."""
    return f"coalesce({nan_to_null(x)}, 0D)"


def is_finite(x: str) -> str:
    """Check whether `x` is neither NaN nor infinite; null for null input."""
    return f"({x} > double('-inf') AND {x} < double('inf'))"


def is_infinite(x: str) -> str:
    """Check whether `x` is positive or negative infinity; null for null input."""
    return f"(abs({x}) = double('inf'))"


def finite_or_null(x: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(x)}, {x}, NULL)"


def log_amount(x: str) -> str:
    """Compute ln(1 + x); null where the result is undefined or infinite."""
    return f"log1p({finite_or_null(x)})"


def signed_log(x: str) -> str:
    """Compute sign(x) * ln(1 + |x|), a log transform for amounts that can be negative."""
    return f"(signum({x}) * log1p(abs({finite_or_null(x)})))"


def positive_flag(x: str) -> str:
    """Return 1 if `x` is positive, else 0 (including for null and NaN)."""
    return f"IF({nan_to_null(x)} > 0, 1, 0)"


def clamp(x: str, low: str = "NULL", high: str = "NULL") -> str:
    """Clamp `x` to [`low`, `high`]. Null bounds are ignored, and a null `x` stays null."""
    return (
        f"CASE WHEN {x} > {high} THEN {high} WHEN {x} < {low} THEN {low} ELSE {x} END"
    )


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def softplus(x: str) -> str:
    """Compute ln(1 + exp(x)) without overflow."""
    return f"(greatest({x}, 0D) + log1p(exp(-abs({x}))))"


def is_probability(x: str) -> str:
    """Check whether `x` is in [0, 1]; false for NaN."""
    return f"({x} >= 0 AND {x} <= 1)"


def predicted_label(score: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Return 1 if the score is at or above the threshold, else 0."""
    return f"CAST({score} >= {literal(threshold)} AS INT)"


def exceeds(x: str, threshold: float) -> str:
    """Check whether `x` is strictly above the threshold; false for null."""
    return f"coalesce({x} > {literal(threshold)}, false)"
