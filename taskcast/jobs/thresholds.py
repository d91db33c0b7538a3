"""Threshold jobs: per-group run-time percentiles, their history and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskcast.config import AS_OF_MS, THRESHOLD_WINDOW, Window
from taskcast.plans import backlog, datasets
from taskcast.plans import thresholds as plan
from taskcast.sources.storage import new_run_dir, write_parquet
from taskcast.sources.tables import TaskTables, read_table


def duration_thresholds(
    spark: SparkSession,
    data_dir: str,
    window: Window = THRESHOLD_WINDOW,
    target: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Whole-second exact p95 run time per project.step.workinggroup key.

    Writes the thresholds table and returns it as stored.
    """
    runs = read_table(spark, data_dir, "task_runs")
    out = plan.duration_thresholds(runs, window)
    target = target or new_run_dir(spark, "thresholds")
    return spark.read.parquet(write_parquet(out, target, force))


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-time distribution (count, exact p50/p90/p95/p99, extremes) per group."""
    return plan.duration_quantiles(read_table(spark, data_dir, "task_runs"))


def queue_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit-to-start time per project and step: count, exact p50/p95, maximum."""
    return plan.queue_time_quantiles(read_table(spark, data_dir, "task_production"))


def threshold_drift(spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS) -> DataFrame:
    """This week's thresholds beside last week's per group key."""
    return plan.threshold_drift(read_table(spark, data_dir, "task_runs"), as_of=as_of)


def threshold_history(spark: SparkSession, data_dir: str, refreshes: int = 26) -> DataFrame:
    """The thresholds each of the last 26 weekly refreshes would have produced."""
    return plan.threshold_history(read_table(spark, data_dir, "task_runs"), refreshes)


def approx_duration_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based p95 per group key with rank error at most 1% of the group."""
    return plan.approx_duration_thresholds(read_table(spark, data_dir, "task_runs"))


def threshold_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold-based completion time of every scoring-set row."""
    t = TaskTables(spark, data_dir)
    return backlog.threshold_etas(
        datasets.scoring_set(t.requests, t.production), plan.duration_thresholds(t.runs)
    )


def threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, the share of scoring-set rows whose group has a threshold."""
    t = TaskTables(spark, data_dir)
    return backlog.threshold_coverage(
        datasets.scoring_set(t.requests, t.production), plan.duration_thresholds(t.runs)
    )


def lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit-to-end time per project and step: count, exact p50/p95, maximum."""
    t = TaskTables(spark, data_dir)
    return plan.lead_time_quantiles(t.production, t.runs)


def select_threshold_window(
    spark: SparkSession,
    data_dir: str,
    candidates: tuple[int, ...] = (30, 90, 180),
    weeks: int = 26,
    share: float = 0.95,
    as_of: int = AS_OF_MS,
    target: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Days of history whose weekly thresholds held nearest to ``share`` of the next week's runs.

    One row per candidate, the chosen one marked; ties go to fewer days. The
    thresholds of the chosen window are written as a table. Nothing is chosen or
    written if no tested run had a threshold.
    """
    runs = read_table(spark, data_dir, "task_runs")
    tested = {r["days"]: r for r in plan.windows_tested(runs, candidates, weeks, as_of).collect()}
    best, miss = None, float("inf")
    for days in sorted(tested):
        rate = tested[days]["hold_rate"]
        if rate is not None and abs(rate - share) < miss - 1e-9:
            best, miss = days, abs(rate - share)
    if best is not None:
        duration_thresholds(spark, data_dir, Window(best, 0, as_of), target, force)
    rows = [(d, *(tested[d][1:] if d in tested else (0, 0, None, None)), d == best) for d in sorted(candidates)]
    return spark.createDataFrame(rows, "days int, n long, n_without long, hold_rate double, mean_threshold_s double, chosen boolean").coalesce(1)
