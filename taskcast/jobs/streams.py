"""Streaming jobs: run a streaming query over everything available, then return its table.

Checkpoints and tables live below the shared work folder; passing the same
``target`` again resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskcast.jobs.models import load_model
from taskcast.plans import etas
from taskcast.sources.storage import latest_version as newest_folder
from taskcast.sources.storage import new_run_dir, read_dataset, write_dataset
from taskcast.sources.tables import TaskTables
from taskcast.streaming import streams as stream_plans
from taskcast.streaming.sources import stream_table
from taskcast.streaming.versioned import current_table, latest_version


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_backtest(
    spark: SparkSession, data_dir: str, target: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Backtest rows appended as completed runs stream in; returns the backtest table."""
    target = target or new_run_dir(spark, "stream_backtest")
    runs = stream_table(spark, data_dir, "task_runs", max_files)
    production = TaskTables(spark, data_dir).production
    _run(stream_plans.backtest_stream(runs, production, f"{target}/table", f"{target}/checkpoint"))
    return spark.read.parquet(f"{target}/table")


def stream_thresholds(
    spark: SparkSession, data_dir: str, target: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Thresholds kept current while completed runs stream in; returns the final table."""
    target = target or new_run_dir(spark, "stream_thresholds")
    runs = stream_table(spark, data_dir, "task_runs", max_files)
    _run(stream_plans.threshold_stream(runs, f"{target}/table", f"{target}/checkpoint"))
    out = latest_version(spark, f"{target}/table/thresholds")
    return out if out is not None else spark.createDataFrame([], "group_key string, threshold_s bigint")


def stream_eta_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Current ETA table maintained while prediction lines stream in."""
    target = target or new_run_dir(spark, "stream_etas")
    lines = stream_table(spark, data_dir, "prediction_lines", max_files)
    _run(stream_plans.eta_upsert_stream(lines, f"{target}/table", f"{target}/checkpoint"))
    best = current_table(spark, f"{target}/table", etas.best_per_run)
    if best is None:
        return spark.createDataFrame([], "taskid bigint, eta_s bigint, run_time bigint, n_runs int")
    return etas.newest_per_task(best)


def score_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None, max_files: int | None = None,
    model_run: str | None = None,
) -> DataFrame:
    """ETAs for open tasks as their request rows stream in, scored by one saved forest.

    The model's folder is noted beside the checkpoint when a table is begun, and
    every restart scores with that model, also after others have been trained.
    """
    target = target or new_run_dir(spark, "stream_scoring")
    noted = f"{target}/model"
    if newest_folder(spark, noted) is not None:
        model_run = read_dataset(spark, noted, "text").first()[0]
    fitted, used = load_model(spark, data_dir, run=model_run)
    if newest_folder(spark, noted) is None:
        write_dataset(spark.createDataFrame([(used,)], "value string").coalesce(1), noted, fmt="text")
    requests = stream_table(spark, data_dir, "task_requests", max_files)
    production = TaskTables(spark, data_dir).production
    _run(
        stream_plans.scoring_stream(
            requests, production, fitted, f"{target}/table", f"{target}/checkpoint"
        )
    )
    out = current_table(spark, f"{target}/table", stream_plans.best_scores)
    if out is None:
        return spark.createDataFrame(
            [], "taskid bigint, submittime bigint, prediction double, eta_s bigint"
        )
    return out
