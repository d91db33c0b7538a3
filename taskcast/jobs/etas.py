"""ETA jobs over prediction lines: typed reading, per-task ETAs, merges and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskcast.config import AS_OF_MS, Window
from taskcast.operators import messages
from taskcast.plans import etas, forecasts
from taskcast.plans import thresholds as threshold_plan
from taskcast.sources.storage import latest_version, new_run_dir, version_name, write_dataset, write_parquet
from taskcast.sources.tables import TaskTables


def read_prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction lines as typed rows; comma-free lines skipped, malformed lines fail."""
    return etas.parse_prediction_lines(TaskTables(spark, data_dir).prediction_lines)


def latest_eta_per_task(spark: SparkSession, data_dir: str, run_time: int | None = None) -> DataFrame:
    """One epoch-second ETA per task from one scoring run (default the newest)."""
    lines = TaskTables(spark, data_dir).prediction_lines
    return etas.latest_eta_per_task(lines, run_time).select("taskid", "eta_s")


def eta_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each task's ETA moved between successive scoring runs."""
    return etas.eta_revisions(TaskTables(spark, data_dir).prediction_lines)


def _published(out: DataFrame, target: str | None, force: bool) -> DataFrame:
    """Write one JSON message per line as a new text version; returns the messages.

    They are computed once, into a table from which the text is written. An
    empty result publishes no version.
    """
    spark = out.sparkSession
    table = new_run_dir(spark, "message-tables")
    out.write.parquet(table)
    out = spark.read.schema(out.schema).parquet(table)
    if not out.isEmpty():
        write_dataset(out.select("message"), target or new_run_dir(spark, "messages"), force, fmt="text")
    return out


def publish_thresholds(
    spark: SparkSession, data_dir: str, owner: str = "taskcast", target: str | None = None,
    force: bool = False,
) -> DataFrame:
    """The threshold map as one ``set_ttcr`` message, written as a JSON-lines folder."""
    thresholds = threshold_plan.duration_thresholds(TaskTables(spark, data_dir).runs)
    return _published(messages.threshold_message(thresholds, owner), target, force)


def publish_etas(
    spark: SparkSession, data_dir: str, owner: str = "taskcast", buckets: int = 1,
    target: str | None = None, force: bool = False,
) -> DataFrame:
    """The newest run's ETAs as ``set_ttcj`` messages, one per non-empty bucket.

    Tasks are dealt to ``buckets`` by id; more of them make each message smaller.
    """
    latest = etas.latest_eta_per_task(TaskTables(spark, data_dir).prediction_lines)
    return _published(messages.eta_messages(latest, owner, buckets), target, force)


def publish_eta_blocks(
    spark: SparkSession, data_dir: str, process_id: int | None = None, buckets: int = 1,
    target: str | None = None, force: bool = False,
) -> DataFrame:
    """The same ETAs as prediction blocks with an optional process id (buckets as publish_etas)."""
    latest = etas.latest_eta_per_task(TaskTables(spark, data_dir).prediction_lines)
    return _published(messages.eta_block_messages(latest, process_id, buckets), target, force)


def merge_runs(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Merge prediction lines into the ETA table at ``target`` and return its current ETAs.

    The table keeps the best line of every run and task, so late lines, older
    runs and repeated lines all end as if everything had been merged at once.
    Each merge writes a complete version ``s<time>-<id>`` that counts once
    Spark's commit marker exists; a stopped job leaves the last one in place.
    """
    known = latest_version(spark, target, prefix="s")
    incoming = etas.eta_per_run(etas.parse_prediction_lines(lines))
    merged = etas.merge_per_run(spark.read.parquet(known) if known else None, incoming)
    path = f"{target.rstrip('/')}/{version_name('s')}"
    merged.write.mode("errorifexists").parquet(path)
    return etas.newest_per_task(spark.read.parquet(path))


def upsert_etas(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current ETA table after merging every scoring run in run order."""
    target = target or new_run_dir(spark, "etas")
    return merge_runs(spark, TaskTables(spark, data_dir).prediction_lines, target)


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published ETA against the actual end for predicted tasks that have since finished."""
    t = TaskTables(spark, data_dir)
    return etas.prediction_outcomes(etas.current_etas(t.prediction_lines), t.runs)


def eta_vs_threshold_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest run's model ETA beside the threshold-based ETA per task."""
    t = TaskTables(spark, data_dir)
    latest = etas.latest_eta_per_task(t.prediction_lines)
    return etas.eta_vs_threshold_eta(
        latest, t.requests, threshold_plan.duration_thresholds(t.runs)
    )


def eta_miss_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and step: share of late tasks and exact percentiles of the ETA miss."""
    t = TaskTables(spark, data_dir)
    return etas.eta_miss_by_group(etas.current_etas(t.prediction_lines), t.runs)


def project_completion(spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS) -> DataFrame:
    """Per project, when its open tasks will be finished by their best published estimates."""
    t = TaskTables(spark, data_dir)
    return forecasts.project_completion(t.requests, t.production, etas.current_etas(t.prediction_lines), as_of)


#: Before the first scoring run whose lines are kept.
QUEUES_UNTIL_MS = 1797811200000


def queue_time_eta(
    spark: SparkSession, data_dir: str, queues_until: int = QUEUES_UNTIL_MS, target: str | None = None, force: bool = False
) -> DataFrame:
    """How much of the published ETAs' error goes once the group's median queue time is added.

    Queue times are learned from tasks submitted before ``queues_until``. The
    comparison of each task is written as a table.
    """
    t = TaskTables(spark, data_dir)
    queues = threshold_plan.queue_time_quantiles(t.production, Window(180, 0, queues_until))
    outcomes = etas.prediction_outcomes(etas.current_etas(t.prediction_lines), t.runs)
    compared = forecasts.with_queue_times(outcomes, t.production, queues)
    return forecasts.queue_time_errors(spark.read.parquet(write_parquet(compared, target or new_run_dir(spark, "queue_etas"), force)))
