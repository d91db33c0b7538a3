"""The scheduled scoring run: from the open tasks of any day to the messages of both services.

A run is one folder ``r<time>-<id>`` that ties together what was used and what
came of it: ``input/`` (the scoring set), ``lines/`` (prediction lines),
``task_database/`` and ``predictions/`` (each service's messages, one JSON object
per line) and ``record/`` (model, window and counts). It counts as published once
its commit marker exists, which is written last, so a failing step publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskcast.config import AS_OF_MS, Window
from taskcast.jobs.models import newest_model, prediction_lines, saved_model
from taskcast.operators import messages
from taskcast.plans import datasets, etas, model
from taskcast.sources.storage import latest_version, mark_done, new_run_dir, version_name
from taskcast.sources.tables import TaskTables

SERVICES = ("task_database", "predictions")


def etas_of_lines(spark: SparkSession, folder: str, as_of: int) -> DataFrame:
    """One ETA per task from the prediction lines in ``folder``."""
    lines = spark.read.schema("value string").text(folder)
    run = lines.select(F.lit(0).cast("long").alias("line_id"), F.lit(as_of).alias("run_time"), F.col("value").alias("line"))
    return etas.eta_per_run(etas.parse_prediction_lines(run)).select("taskid", "eta_s")


def scoring_run(
    spark: SparkSession,
    data_dir: str,
    as_of: int = AS_OF_MS,
    days: int = 1,
    offset: int = 0,
    model_run: str | None = None,
    owner: str = "taskcast",
    process_id: int | None = None,
    buckets: int = 1,
    target: str | None = None,
) -> DataFrame:
    """Score the open tasks of a window and publish their completion times to both services.

    ``model_run`` is a saved model's folder, by default the newest one trained on
    this data folder; no model is ever trained here, and without one the job fails.
    Returns service, bucket and message; nothing if no task is open. The run's
    folder lies below ``target``, where :func:`published_run` finds the newest.
    """
    fitted = saved_model(spark, model_run := model_run or newest_model(spark, data_dir))
    run = f"{target or new_run_dir(spark, 'scoring-runs')}/{version_name('r')}"
    t, window = TaskTables(spark, data_dir), Window(days, offset, as_of)
    datasets.scoring_set(t.requests, t.production, window).write.parquet(f"{run}/input")
    scored = model.score(fitted, spark.read.parquet(f"{run}/input"), keep=("taskid", "submittime"))
    prediction_lines(scored).write.text(f"{run}/lines")

    etas_of_lines(spark, f"{run}/lines", as_of).write.parquet(f"{run}/etas")
    found = spark.read.schema("taskid long, eta_s long").parquet(f"{run}/etas")
    made = {"task_database": messages.eta_messages(found, owner, buckets), "predictions": messages.eta_block_messages(found, process_id, buckets)}
    both = [rows.select(F.lit(service).alias("service"), "bucket", "message") for service, rows in made.items()]
    both[0].union(both[1]).write.parquet(f"{run}/messages")
    out = spark.read.schema("service string, bucket int, message string").parquet(f"{run}/messages")
    for service in SERVICES:
        out.where(F.col("service") == service).select("message").write.text(f"{run}/{service}")
    record = [(model_run, data_dir, as_of, days, offset, found.count(), out.count())]
    spark.createDataFrame(record, "model string, data string, as_of long, days int, offset int, n_tasks long, n_messages long").coalesce(1).write.json(f"{run}/record")
    mark_done(spark, run)
    return out


def published_run(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest published run below ``target``, or None."""
    return latest_version(spark, target, prefix="r")
