"""Backtest analytics: stored threshold and model estimates against actual run time.

Estimates are measured from submit time and the actual from start time (the
stored estimates ignore queue time), so errors include the queue wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskcast.functions.numeric import safe_ratio


def backtest_errors(rows: DataFrame) -> DataFrame:
    """Signed (ms) and relative errors of both stored estimates per backtest row."""
    err_r = F.col("durationttcr") - F.col("duration")
    err_j = F.col("durationttcj") - F.col("duration")
    return rows.select(
        F.col("taskid").cast("long").alias("taskid"),
        "project",
        "productionstep",
        F.col("duration").cast("long").alias("duration"),
        err_r.cast("long").alias("err_ttcr"),
        err_j.cast("long").alias("err_ttcj"),
        safe_ratio(err_r, F.col("duration")).alias("rel_ttcr"),
        safe_ratio(err_j, F.col("duration")).alias("rel_ttcj"),
    )


def backtest_hit_rates(rows: DataFrame) -> DataFrame:
    """Share of rows per project and step where each estimate covered the actual run time."""
    d = F.col("duration")
    return rows.groupBy("project", "productionstep").agg(
        F.count("*").alias("n"),
        F.avg((d <= F.col("durationttcr")).cast("double")).alias("ttcr_hit"),
        F.avg((d <= F.col("durationttcj")).cast("double")).alias("ttcj_hit"),
    )


def backtest_error_summary(rows: DataFrame) -> DataFrame:
    """Mean absolute and root-mean-square error (s) of both estimates, and who was closer."""
    e_r = (F.col("durationttcr") - F.col("duration")).cast("double") / F.lit(1000.0)
    e_j = (F.col("durationttcj") - F.col("duration")).cast("double") / F.lit(1000.0)
    return rows.groupBy("project", "productionstep").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(e_r)).alias("mae_ttcr"),
        F.avg(F.abs(e_j)).alias("mae_ttcj"),
        F.sqrt(F.avg(e_r * e_r)).alias("rmse_ttcr"),
        F.sqrt(F.avg(e_j * e_j)).alias("rmse_ttcj"),
        F.avg((F.abs(e_j) < F.abs(e_r)).cast("double")).alias("ttcj_closer"),
    )
