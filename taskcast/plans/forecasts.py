"""Reports that put several estimates together: completion per project, ETAs that include the queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskcast.config import AS_OF_MS, DAY_MS
from taskcast.functions.names import project_of, step_of
from taskcast.plans.backlog import current_open_requests

GROUP = ("project", "productionstep")


def project_completion(requests: DataFrame, production: DataFrame, etas: DataFrame, as_of: int = AS_OF_MS) -> DataFrame:
    """Per project, its open tasks by the origin of their estimate, and when the last one ends.

    A published ETA (taskid, eta_s) comes before the threshold-based estimate
    stored with the task; some tasks have neither.
    """
    stored = production.groupBy("taskid").agg((F.max("ttcr_timestamp") / F.lit(1000)).cast("long").alias("stored_s"))
    tasks = current_open_requests(requests).select("taskid", project_of("taskname").alias("project"))
    tasks = tasks.join(etas.select("taskid", "eta_s"), "taskid", "left").join(stored, "taskid", "left")
    best, now = F.coalesce("eta_s", "stored_s"), as_of / 1000
    return tasks.groupBy("project").agg(
        F.count("*").alias("n_open"),
        F.count("eta_s").alias("n_model"),
        F.count_if(F.col("eta_s").isNull() & F.col("stored_s").isNotNull()).alias("n_threshold"),
        F.count_if(best.isNull()).alias("n_none"),
        F.count_if(best < now).alias("n_overdue"),
        F.count_if((best >= now) & (best < now + DAY_MS / 1000)).alias("n_due_day"),
        F.max(best).alias("last_eta_s"),
    )


def with_queue_times(outcomes: DataFrame, production: DataFrame, queues: DataFrame) -> DataFrame:
    """Finished tasks with their published ETA, the same plus their group's median queue time, and the actual end.

    ``queues`` has the median ``p50_s`` per project and production step. A task
    whose group has none, or that has no production row, gets 0.
    """
    names = production.groupBy("taskid").agg(F.max("taskname").alias("name"))
    named = outcomes.join(names, "taskid", "left").select("taskid", "eta_s", "actual_end_s", project_of("name").alias("project"), step_of("name").alias("productionstep"))
    t, q = named.alias("t"), queues.alias("q")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"q.{c}")) for c in GROUP]
    queue = F.coalesce("p50_s", F.lit(0.0))
    return t.join(q, same[0] & same[1], "left").select("t.*", F.col("p50_s").isNull().alias("no_queue"), queue.alias("queue_s"), (F.col("eta_s") + queue).alias("eta_with_queue_s"))


def queue_time_errors(compared: DataFrame) -> DataFrame:
    """Mean errors of both ETAs per project and production step (level ``group``), and over all tasks (level ``all``)."""
    error = lambda eta: F.avg(F.abs(F.col("actual_end_s") - F.col(eta)).cast("double"))
    measures = (
        F.count("*").alias("n"),
        F.count_if("no_queue").alias("n_no_queue"),
        F.avg("queue_s").alias("mean_queue_s"),
        error("eta_s").alias("mae_s"),
        error("eta_with_queue_s").alias("mae_with_queue_s"),
    )
    groups = compared.groupBy(*GROUP).agg(*measures).select(F.lit("group").alias("level"), "*")
    names = (F.lit(None).cast("string").alias(c) for c in GROUP)
    everything = compared.agg(*measures).where("n > 0").select(F.lit("all").alias("level"), *names, "*")
    return groups.union(everything).withColumn("error_left", F.when(F.col("mae_s") != 0, F.col("mae_with_queue_s") / F.col("mae_s")))
