"""Plain text sinks: one line per row, no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from taskcast.sources.storage import write_dataset


def write_lines(lines: DataFrame, target: str, force: bool = False) -> str:
    """Write a single string column as a new version of text lines at ``target``.

    The frame's row order is kept (a sorted frame gives sorted part files).
    Returns the folder of the written version.
    """
    return write_dataset(lines, target, force, fmt="text")
