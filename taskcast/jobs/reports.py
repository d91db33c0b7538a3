"""Report jobs: data quality, open-task backlog and backtest analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskcast.config import BACKTEST_WINDOW
from taskcast.plans import backlog, backtest, datasets, quality
from taskcast.plans import thresholds as threshold_plan
from taskcast.plans.etas import scored_taskids
from taskcast.sources.storage import new_run_dir, write_parquet
from taskcast.sources.tables import TASK_TABLES, TaskTables


def decode_task_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's JSON parameters as one text column per used key."""
    return quality.decoded_parameters(TaskTables(spark, data_dir).requests)


def parse_task_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct task names of the three tables split into project and step."""
    t = TaskTables(spark, data_dir)
    return quality.parse_task_names(t.requests, t.production, t.runs)


def parameter_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and value kinds of each used JSON key across all requests."""
    return quality.parameter_key_coverage(TaskTables(spark, data_dir).requests)


def parameter_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level JSON key with counts per value kind and its submit-time span."""
    return quality.parameter_key_inventory(TaskTables(spark, data_dir).requests)


def malformed_parameters(
    spark: SparkSession, data_dir: str, target: str | None = None, force: bool = False
) -> DataFrame:
    """Quarantine requests whose parameters are missing or not a JSON object."""
    out = quality.malformed_parameters(TaskTables(spark, data_dir).requests)
    target = target or new_run_dir(spark, "quarantine")
    return spark.read.parquet(write_parquet(out, target, force))


def duplicate_task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task ids repeated within a table: exact repeats versus conflicting versions."""
    t = TaskTables(spark, data_dir)
    return quality.duplicate_task_rows({name: t.table(name) for name in TASK_TABLES})


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct task ids by which of the three tables hold them."""
    t = TaskTables(spark, data_dir)
    return quality.join_coverage(t.requests, t.production, t.runs)


def invalid_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rows that cannot give a positive duration."""
    return quality.invalid_run_times(TaskTables(spark, data_dir).runs)


def unparsed_task_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table whose names yield no project or step, by cause."""
    t = TaskTables(spark, data_dir)
    return quality.unparsed_task_names({name: t.table(name) for name in TASK_TABLES})


def name_origin_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose JSON task name differs from the name column."""
    return quality.name_origin_mismatch(TaskTables(spark, data_dir).requests)


def status_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks whose status text differs between or within the three tables."""
    t = TaskTables(spark, data_dir)
    return quality.status_disagreement(t.requests, t.production, t.runs)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct submitting users per project."""
    return quality.approx_distinct_users(TaskTables(spark, data_dir).requests)


def open_task_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open production tasks per project and status with their age."""
    return backlog.open_task_backlog(TaskTables(spark, data_dir).requests)


def overdue_open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tasks of the last 30 days already older than their group's threshold."""
    t = TaskTables(spark, data_dir)
    return backlog.overdue_open_tasks(t.requests, threshold_plan.duration_thresholds(t.runs))


def unscored_open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tasks of the last 10 days (older than one day) that no scoring run covered."""
    t = TaskTables(spark, data_dir)
    return backlog.unscored_open_tasks(t.requests, scored_taskids(t.prediction_lines))


def _backtest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaskTables(spark, data_dir)
    return datasets.backtest_rows(t.production, t.runs, BACKTEST_WINDOW)


def backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed and relative errors of both stored estimates per backtest row."""
    return backtest.backtest_errors(_backtest_rows(spark, data_dir))


def backtest_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and step, how often each stored estimate covered the run time."""
    return backtest.backtest_hit_rates(_backtest_rows(spark, data_dir))


def backtest_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and step, error size of both estimates and which was closer."""
    return backtest.backtest_error_summary(_backtest_rows(spark, data_dir))
