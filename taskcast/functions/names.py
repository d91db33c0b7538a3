"""Task names are dot separated: ``project.number.physics.step.tags``.

The project is the text before the first dot; the production step is the
fourth field, but only when a dot follows it (five or more fields). A name
that does not have the needed dots gives null, while an empty field gives the
empty string. Both use ``substring_index`` so no array is materialised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot_count(name: Column | str) -> Column:
    """Number of '.' characters in the name (null for a null name)."""
    n = _col(name)
    return F.length(n) - F.length(F.replace(n, F.lit("."), F.lit("")))


def project_of(name: Column | str) -> Column:
    """Text before the first dot, or null when the name has no dot."""
    n = _col(name)
    return F.when(F.instr(n, ".") > 0, F.substring_index(n, ".", 1))


def step_of(name: Column | str) -> Column:
    """Fourth dot-separated field when the name has five or more fields, else null."""
    n = _col(name)
    return F.when(dot_count(n) >= 4, F.substring_index(F.substring_index(n, ".", 4), ".", -1))


def has_prefix(name: Column | str, prefixes) -> Column:
    """Case-sensitive prefix test; null for a null name, which a filter treats as false.

    Kept free of ``coalesce`` so Parquet and JDBC sources receive it as a
    pushed ``StringStartsWith`` disjunction.
    """
    n = _col(name)
    cond = None
    for p in prefixes:
        c = n.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def group_key(*parts: Column | str) -> Column:
    """``a.b.c`` key of a threshold group; a null part is written ``None``."""
    return F.concat_ws(".", *[F.coalesce(_col(p), F.lit("None")) for p in parts])
