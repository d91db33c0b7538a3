"""Streaming queries: backtest append, threshold refresh, ETA upsert, incremental scoring.

Each returns a started ``StreamingQuery``. With ``available_now`` the query
processes everything present and stops, which is how a scheduled run uses
it; without it the query keeps running on a processing-time trigger.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskcast.config import BACKTEST_WINDOW, SCORING_WINDOW, THRESHOLD_WINDOW, Window
from taskcast.functions.numeric import completion_seconds
from taskcast.plans import datasets, etas
from taskcast.plans.thresholds import duration_counts, thresholds_from_keyed
from taskcast.streaming.versioned import add_changes, previous_version, write_version


def _start(writer, available_now: bool, interval: str = "1 minute") -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def backtest_stream(
    runs_stream: DataFrame,
    production: DataFrame,
    table: str,
    checkpoint: str,
    window: Window = BACKTEST_WINDOW,
    available_now: bool = True,
) -> StreamingQuery:
    """Append backtest rows as completed runs arrive.

    The file sink commits each micro-batch exactly once through its own log,
    so a restart from ``checkpoint`` appends no row twice.
    """
    # The batch recipe applies unchanged: a stream-static inner join on the task id.
    rows = datasets.backtest_rows(production, runs_stream, window)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .outputMode("append")
    )
    return _start(writer, available_now)


def threshold_stream(
    runs_stream: DataFrame,
    table: str,
    checkpoint: str,
    window: Window = THRESHOLD_WINDOW,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the complete thresholds table current as completed runs arrive.

    The state is a versioned table of (group_key, duration, n) value counts:
    each batch's counts are added to the previous version, and the exact
    thresholds are recomputed from the counts (weighted percentiles) and
    written as a new complete version under ``<table>/thresholds``. Repeated
    run times collapse into one count, so the state grows with the distinct
    (group, duration) pairs rather than with the rows.
    """
    rows = datasets.threshold_set(runs_stream, window)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = duration_counts(batch)
        prev = previous_version(spark, f"{table}/counts", batch_id)
        if prev is not None:
            counts = prev.unionByName(counts)
        counts = counts.groupBy("group_key", "duration").agg(F.sum("n").alias("n"))
        stored = spark.read.parquet(write_version(counts, f"{table}/counts", batch_id))
        out = thresholds_from_keyed(stored, weight="n")
        write_version(out, f"{table}/thresholds", batch_id)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def eta_upsert_stream(
    lines_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge prediction lines into the keyed ETA table as they arrive.

    The table keeps the best line per (taskid, run_time) so a run split over
    batches, or an older run arriving late, still resolves exactly as the
    batch merge does. A batch writes only its own rows; readers merge them with
    :func:`taskcast.plans.etas.best_per_run`.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_changes(etas.eta_per_run(etas.parse_prediction_lines(batch)), table, batch_id, etas.best_per_run)

    writer = lines_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def best_scores(rows: DataFrame) -> DataFrame:
    """One row per (taskid, submittime): the greatest ETA, then prediction."""
    best = rows.groupBy("taskid", "submittime").agg(F.max(F.struct("eta_s", "prediction")).alias("_w"))
    return best.select("taskid", "submittime", "_w.prediction", "_w.eta_s")


def scoring_stream(
    requests_stream: DataFrame,
    production: DataFrame,
    fitted: PipelineModel,
    table: str,
    checkpoint: str,
    window: Window = SCORING_WINDOW,
    available_now: bool = True,
) -> StreamingQuery:
    """Score newly arrived open tasks and keep one ETA row per (taskid, submittime).

    Rows are prepared exactly as the scoring set (stream-static join with the
    production table) and scored by the saved pipeline inside the stream. A
    batch writes only its own rows; :func:`best_scores` keeps, per key, the
    greatest (eta_s, prediction), so the table equals batch scoring whatever the
    batch boundaries.
    """
    rows = datasets.scoring_set(requests_stream, production, window)
    scored = fitted.transform(rows).select(
        "taskid",
        "submittime",
        "prediction",
        completion_seconds("submittime", "prediction").alias("eta_s"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_changes(batch, table, batch_id, best_scores)

    writer = scored.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)
