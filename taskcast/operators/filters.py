"""Row filters of the extraction recipes.

Every filter is a plain column predicate, so Catalyst pushes the window,
status and not-null tests into the Parquet scan (or the JDBC query) and the
name-prefix test becomes a pushed ``StringStartsWith``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskcast.config import CLOSED_STATUSES, COMPLETED_STATUSES, NAME_PREFIXES, Window
from taskcast.functions.names import has_prefix


def in_window(c: Column | str, window: Window) -> Column:
    """lo <= c < hi with long literals; a null value fails."""
    x = F.col(c) if isinstance(c, str) else c
    return (x >= F.lit(window.lo)) & (x < F.lit(window.hi))


def is_completed(status: Column | str = "status", statuses=COMPLETED_STATUSES) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isin(*statuses)


def is_open(status: Column | str = "status", closed=CLOSED_STATUSES) -> Column:
    """Not null and not one of the closed statuses (exact text)."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & ~s.isin(*closed)


def name_prefix(name: Column | str = "taskname", prefixes=NAME_PREFIXES) -> Column:
    return has_prefix(name, prefixes)


def not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def apply_conditions(df: DataFrame, conditions: Iterable[Column | str]) -> DataFrame:
    """AND any extra configured predicates (columns or SQL text) onto ``df``."""
    for cond in conditions:
        df = df.where(F.expr(cond) if isinstance(cond, str) else cond)
    return df


def extract(
    df: DataFrame,
    window_column: str,
    window: Window,
    status: str = "completed",
    required: Iterable[str] = (),
    conditions: Iterable[Column | str] = (),
    prefixes=NAME_PREFIXES,
) -> DataFrame:
    """Filter one source the way every extraction recipe does.

    ``status`` is 'completed', 'open' or 'any'. The prefix test always reads
    the source's own ``taskname`` column.
    """
    cond = in_window(window_column, window) & name_prefix("taskname", prefixes)
    if status == "completed":
        cond = cond & is_completed()
    elif status == "open":
        cond = cond & is_open()
    elif status != "any":
        raise ValueError(f"unknown status filter {status!r}")
    req = list(required)
    if req:
        cond = cond & not_null(*req)
    return apply_conditions(df.where(cond), conditions)
