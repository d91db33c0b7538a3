"""Numeric coercion and time arithmetic of the model and ETA jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A decimal number, fixed or with an exponent. A cast alone would also take ``NaN``, ``Infinity``, ``5d`` and hex text.
DECIMAL = "^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def completion_seconds(submit_ms: Column | str, duration_ms: Column | str) -> Column:
    """ETA in epoch seconds: (submit + duration) / 1000 truncated toward zero."""
    s = F.col(submit_ms) if isinstance(submit_ms, str) else submit_ms
    d = F.col(duration_ms) if isinstance(duration_ms, str) else duration_ms
    return ((s.cast("double") + d.cast("double")) / F.lit(1000.0)).cast("long")


def whole_seconds(x: Column) -> Column:
    """Seconds (double) to a whole number, rounded to 6 decimals first, then truncated.

    The rounding absorbs floating-point noise of interpolation (e.g. 37.99999999)
    that plain truncation would turn into a one-second error.
    """
    return F.round(x, 6).cast("long")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
