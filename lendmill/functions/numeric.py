"""Numeric expressions that give the same result whether or not ANSI mode is on."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    format_string,
    greatest,
    lit,
    log1p,
    shiftrightunsigned,
    when,
    xxhash64,
)


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), value)


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double toward zero; null if it is not finite or overflows 64 bits."""
    return when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("bigint"))


def float_to_double_via_string(value: Column) -> Column:
    """Widen a float to a double via its shortest decimal string, so that 15.44 does not become 15.4399995803833."""
    candidates = [
        format_string(f"%.{decimals}e", value.cast("double"))
        for decimals in range(5, 9)
    ]
    return coalesce(
        *[
            when(text.try_cast("float") == value, text.try_cast("double"))
            for text in candidates
        ]
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the log loss (natural log) of the log odds ``margin`` for a 0/1 ``label``, avoiding overflow."""
    negative_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def uniform_hash(*keys: Column, seed: int) -> Column:
    """Hash the keys and seed to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / 2.0**52
