"""Jobs on tasks as they stand now: the clean task table, running tasks and the system's load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskcast.config import AS_OF_MS, Window
from taskcast.plans import datasets
from taskcast.plans import tasks as plan
from taskcast.plans.thresholds import duration_counts
from taskcast.sources.storage import new_run_dir, write_parquet
from taskcast.sources.tables import TaskTables


def _written(df: DataFrame, kind: str, target: str | None = None, force: bool = False) -> DataFrame:
    return df.sparkSession.read.parquet(write_parquet(df, target or new_run_dir(df.sparkSession, kind), force))


def clean_tasks(
    spark: SparkSession, data_dir: str, target: str | None = None, quarantine: str | None = None, force: bool = False
) -> DataFrame:
    """One row per task of the three tables; requests with unreadable parameters also go to ``quarantine``."""
    t = TaskTables(spark, data_dir)
    requests = _written(plan.current_requests(t.requests), "current_requests")
    _written(requests.where("not readable").drop("readable"), "quarantine", quarantine, force)
    return _written(plan.clean_tasks(requests, t.production, t.runs), "clean_tasks", target, force)


def _history(spark: SparkSession, data_dir: str, window: Window) -> tuple[DataFrame, DataFrame]:
    """Running tasks and the counted run times of ended ones, both stored."""
    runs = TaskTables(spark, data_dir).runs
    counts = duration_counts(datasets.threshold_set(runs, window))
    return _written(plan.running_tasks(runs, window.as_of), "running_tasks"), _written(counts, "duration_counts")


def running_task_etas(spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS, target: str | None = None, force: bool = False) -> DataFrame:
    """When each running task will end, given how long it has already run."""
    return _written(plan.running_task_etas(*_history(spark, data_dir, Window(180, 0, as_of))), "running_etas", target, force)


def thresholds_with_running(spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS) -> DataFrame:
    """Run-time thresholds per group that count running tasks too."""
    window = Window(180, 0, as_of)
    return plan.thresholds_with_running(*_history(spark, data_dir, window), window)


def load_by_hour(spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS) -> DataFrame:
    """Waiting and running tasks for every hour of the last 180 days beside their queue times."""
    current = plan.current_runs(TaskTables(spark, data_dir).runs).select("status", "creationdate", "starttime", "endtime")
    return plan.load_by_hour(spark, _written(current, "current_runs"), Window(180, 0, as_of))
