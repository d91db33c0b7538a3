"""Extraction jobs: the prepared datasets and Avro snapshots of the sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from taskcast.config import (
    BACKTEST_WINDOW,
    SCORING_WINDOW,
    TEST_WINDOW,
    THRESHOLD_WINDOW,
    TRAINING_WINDOW,
    Window,
)
from taskcast.operators.filters import apply_conditions, extract, in_window
from taskcast.plans import datasets
from taskcast.plans.quality import same_rows
from taskcast.sources.snapshots import read_snapshot, write_snapshot
from taskcast.sources.storage import new_run_dir, write_parquet
from taskcast.sources.tables import SCHEMAS, TaskTables
from taskcast.sources.text import write_lines


def _written(spark: SparkSession, df: DataFrame, target: str | None, kind: str, force: bool):
    target = target or new_run_dir(spark, kind)
    return spark.read.parquet(write_parquet(df, target, force))


def threshold_set(
    spark: SparkSession,
    data_dir: str,
    window: Window = THRESHOLD_WINDOW,
    target: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Completed production runs of the last 180 days with group fields and duration."""
    rows = datasets.threshold_set(TaskTables(spark, data_dir).runs, window)
    return _written(spark, rows, target, "threshold", force)


def training_set(
    spark: SparkSession,
    data_dir: str,
    window: Window = TRAINING_WINDOW,
    target: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Run duration and 14 attributes of completed production tasks (training role)."""
    t = TaskTables(spark, data_dir)
    rows = datasets.training_set(t.requests, t.production, t.runs, window)
    return _written(spark, rows, target, "training", force)


def test_set(
    spark: SparkSession,
    data_dir: str,
    window: Window = TEST_WINDOW,
    target: str | None = None,
    force: bool = False,
) -> DataFrame:
    """The training recipe over the held-out window, written in the test role folder."""
    t = TaskTables(spark, data_dir)
    rows = datasets.test_set(t.requests, t.production, t.runs, window)
    return _written(spark, rows, target, "test", force)


def scoring_set(
    spark: SparkSession,
    data_dir: str,
    window: Window = SCORING_WINDOW,
    target: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Open production tasks of the last day with age and 14 attributes."""
    t = TaskTables(spark, data_dir)
    rows = datasets.scoring_set(t.requests, t.production, window)
    return _written(spark, rows, target, "input", force)


def backtest_export(
    spark: SparkSession,
    data_dir: str,
    window: Window = BACKTEST_WINDOW,
    output: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Actual durations beside both stored estimates as sorted tab-separated text.

    The text goes to ``<output>_plain``; the returned frame is the typed-as-text
    rows in task-id text order.
    """
    t = TaskTables(spark, data_dir)
    text_rows = datasets.backtest_text(datasets.backtest_rows(t.production, t.runs, window))
    output = output or new_run_dir(spark, "output")
    write_lines(datasets.backtest_lines(text_rows), output + "_plain", force)
    return text_rows


SNAPSHOT_SOURCES = {
    # source table: (window column, not-null columns, selected columns)
    "task_requests": ("start_time", (), ("taskid", "task_parameters")),
    "task_production": ("start_time", (), ("taskid", "output_formats")),
    "task_runs": (
        "starttime",
        ("starttime", "endtime"),
        ("taskid", "taskname", "starttime", "endtime"),
    ),
}


def snapshot_extracts(
    spark: SparkSession,
    data_dir: str,
    window: Window = TRAINING_WINDOW,
    target: str | None = None,
) -> DataFrame:
    """Snapshot each training source (own filters and columns) as Avro and verify it.

    Each snapshot is read back and compared with the filtered projection: every
    row must occur equally often in both, counted by digest. A mismatch fails the job. Returns
    one row per source with the number of rows its snapshot holds.
    """
    t = TaskTables(spark, data_dir)
    root = target or new_run_dir(spark, "snapshots")
    counts = []
    for name, (col, required, cols) in SNAPSHOT_SOURCES.items():
        projected = extract(t.table(name), col, window, "completed", required).select(*cols)
        path = write_snapshot(projected, f"{root}/{name}")
        back = read_snapshot(spark, path, projected.schema)
        if not same_rows(projected, back):
            raise RuntimeError(f"snapshot of {name} does not read back unchanged")
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "source string, rows bigint")


#: What makes a row of the run table a completed analysis task.
COMPLETED_ANALYSIS = (
    "startswith(taskname, 'user.') or startswith(taskname, 'group.')",
    "status in ('done', 'finished')",
    "endtime is not null",
)


def custom_extract(
    spark: SparkSession,
    data_dir: str,
    table: str = "task_runs",
    columns: tuple[str, ...] = ("taskid", "taskname", "workinggroup", "starttime", "endtime"),
    time_column: str = "starttime",
    conditions: tuple[Column | str, ...] = COMPLETED_ANALYSIS,
    window: Window = Window(90),
    target: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Rows of any task table in a window of one of its time columns that meet all conditions.

    Each condition, a column or SQL text, counts as a whole: an ``or`` inside one
    weakens neither the window nor the others. By default these are the completed
    analysis tasks, which the other extracts leave out.
    """
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}; there are {', '.join(SCHEMAS)}")
    if unknown := {*columns, time_column} - set(SCHEMAS[table].names):
        raise ValueError(f"{table} has no column {', '.join(sorted(unknown))}; it has {', '.join(SCHEMAS[table].names)}")
    rows = TaskTables(spark, data_dir).table(table).where(in_window(time_column, window))
    return _written(spark, apply_conditions(rows, conditions).select(*columns), target, "custom", force)
