"""Tasks as they stand now: one clean row each, what runs, what waits, and for how long.

The source tables repeat tasks. Everything here first picks the one row of each
task that counts, so repeats never multiply a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window as Over
from pyspark.sql import functions as F

from taskcast.config import AS_OF_MS, THRESHOLD_WINDOW, Window
from taskcast.functions.names import group_key, project_of, step_of
from taskcast.functions.numeric import whole_seconds
from taskcast.functions.params import decode_parameters
from taskcast.operators.filters import in_window, is_open, name_prefix
from taskcast.operators.latest import latest_per_key
from taskcast.operators.quantiles import exact_percentiles
from taskcast.operators.running_sums import running_sums, values_at_ranks

HOUR_MS = 3_600_000


def current_runs(runs: DataFrame) -> DataFrame:
    """The run row of each task that counts: latest end, then greatest other columns."""
    return latest_per_key(runs, "taskid", ["endtime"])


def current_requests(requests: DataFrame) -> DataFrame:
    """The request row of each task that counts, with ``readable``: whether its parameters are a JSON object."""
    current = latest_per_key(requests, "taskid", ["updated_time"])
    return current.withColumn("readable", decode_parameters("task_parameters").isNotNull())


def clean_tasks(requests: DataFrame, production: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per task of any table; ``requests`` are those of :func:`current_requests`."""
    asked = requests.select(
        "taskid",
        F.col("taskname").alias("_request_name"),
        F.col("status").alias("request_status"),
        F.col("submit_time").alias("_request_submit"),
        F.when(F.col("readable"), F.col("task_parameters")).alias("task_parameters"),
    )
    made = latest_per_key(production, "taskid", []).select(
        "taskid",
        F.col("taskname").alias("_production_name"),
        F.col("status").alias("production_status"),
        F.col("submit_time").alias("_production_submit"),
        "output_formats",
    )
    ran = current_runs(runs).select(
        "taskid", F.col("taskname").alias("_run_name"), F.col("status").alias("run_status"), "workinggroup", "starttime", "endtime"
    )
    return asked.join(made, "taskid", "full").join(ran, "taskid", "full").select(
        "taskid",
        F.coalesce("_request_name", "_production_name", "_run_name").alias("taskname"),
        "request_status",
        "production_status",
        "run_status",
        F.coalesce("_request_submit", "_production_submit").alias("submit_time"),
        "starttime",
        "endtime",
        "workinggroup",
        "output_formats",
        "task_parameters",
    )


def running_tasks(runs: DataFrame, as_of: int = AS_OF_MS) -> DataFrame:
    """(taskid, group_key, starttime, elapsed) of production tasks that run at ``as_of``, times in ms."""
    started = (F.col("status") == "running") & F.col("endtime").isNull() & (F.col("starttime") < as_of)
    return current_runs(runs).where(started & name_prefix()).select(
        "taskid",
        group_key(project_of("taskname"), step_of("taskname"), "workinggroup").alias("group_key"),
        "starttime",
        (F.lit(as_of) - F.col("starttime")).alias("elapsed"),
    )


def running_task_etas(running: DataFrame, durations: DataFrame) -> DataFrame:
    """ETAs of ``running`` tasks from those earlier run times of their group that are longer than they ran so far.

    ``durations`` holds (group_key, duration, n). The ETA is the median of the
    longer run times, the latest end their 95th percentile; both are null for a
    task that has outlived them all.
    """
    elapsed = running.select("group_key", F.col("elapsed").alias("duration")).distinct()
    # A task's own elapsed time, occurring 0 times, gets its place among the run times.
    values = durations.unionByName(elapsed.withColumn("n", F.lit(0).cast("long"))).groupBy("group_key", "duration").agg(F.sum("n").alias("n"))
    placed = running_sums(values, ["group_key"], "duration", "n", "upto")
    longer = F.col("upto_total") - F.col("upto")
    asked = placed.join(elapsed, ["group_key", "duration"], "left_semi").select(
        "group_key", F.col("duration").alias("elapsed"), F.col("upto_total").alias("n_group"), longer.alias("n_longer"), "upto"
    )
    at = {name: F.col("upto") + F.lit(p) * (F.col("n_longer") - 1) for name, p in (("eta_s", 0.5), ("latest_s", 0.95))}
    ends = F.array_distinct(F.array(*[f(h).cast("long") for h in at.values() for f in (F.floor, F.ceil)]))
    ranks = asked.where("n_longer > 0").select("group_key", "elapsed", F.explode(ends).alias("rank"))
    found = ranks.join(values_at_ranks(placed, ranks.select("group_key", "rank"), "group_key", "duration"), ["group_key", "rank"])
    found = found.groupBy("group_key", "elapsed").agg(F.map_from_entries(F.collect_list(F.struct("rank", "duration"))).alias("_at"))

    def end(h: Column) -> Column:
        low, high = (F.try_element_at("_at", f(h).cast("long")) for f in (F.floor, F.ceil))
        return whole_seconds((F.col("starttime") + low + (h - F.floor(h)) * (high - low)) / F.lit(1000.0))

    known = asked.join(found, ["group_key", "elapsed"], "left")
    return running.join(known, ["group_key", "elapsed"]).select(
        "taskid", "group_key", (F.col("elapsed") / 1000).cast("long").alias("elapsed_s"), "n_group", "n_longer", *[end(h).alias(name) for name, h in at.items()]
    )


def thresholds_with_running(running: DataFrame, durations: DataFrame, window: Window = THRESHOLD_WINDOW) -> DataFrame:
    """Median and 95th percentile of run times per group, by the Kaplan-Meier estimate.

    A task still running counts as longer than it ran so far. ``durations`` holds
    (group_key, duration, n) of the ended runs. A percentile that the ended runs
    don't reach is null.
    """
    still = running.where(in_window("starttime", window)).groupBy("group_key", F.col("elapsed").alias("duration")).agg(F.count("*").alias("open"))
    zero = F.lit(0).cast("long")
    times = durations.withColumn("open", zero).unionByName(still.withColumn("n", zero)).groupBy("group_key", "duration").agg(
        F.sum("n").alias("ended"), F.sum("open").alias("open"), F.sum(F.col("n") + F.col("open")).alias("n")
    )
    placed = running_sums(times, ["group_key"], "duration", "n", "upto")
    at_risk = F.col("upto_total") - F.col("upto") + F.col("n")
    log = F.when(F.col("ended") == at_risk, float("-inf")).otherwise(F.log1p(-F.col("ended") / at_risk))
    survival = running_sums(placed.withColumn("log", log), ["group_key"], "duration", "log", "left")
    reached = lambda share: (F.col("ended") > 0) & (F.exp("left") <= share + 1e-9)
    seconds = lambda share: (F.min(F.when(reached(share), F.col("duration"))) / 1000).cast("long")
    return survival.groupBy("group_key").agg(
        F.sum("ended").alias("n_ended"), F.sum("open").alias("n_running"), seconds(0.5).alias("median_s"), seconds(0.05).alias("p95_s")
    )


def load_by_hour(spark: SparkSession, tasks: DataFrame, window: Window = THRESHOLD_WINDOW) -> DataFrame:
    """Waiting, running and started tasks for every full hour of the window, with the median queue time.

    ``tasks`` are those of :func:`current_runs`. Each adds one to the first hour
    it counts in and takes one from the first it no longer does, so the work
    doesn't grow with the time that tasks wait or run.
    """
    first, end = -(-window.lo // HOUR_MS), -(-window.hi // HOUR_MS)
    hour = lambda c: F.greatest(F.ceil(F.col(c) / HOUR_MS), F.lit(first))
    never = F.lit(end)
    begun, ended = hour("starttime"), hour("endtime")
    spans = F.array(
        F.struct(F.lit("waiting").alias("kind"), hour("creationdate").alias("since"), F.when(F.col("starttime").isNotNull(), begun).when(is_open(), never).alias("until")),
        F.struct(F.lit("running").alias("kind"), begun.alias("since"), F.when(F.col("endtime").isNotNull(), ended).when(F.col("status") == "running", never).alias("until")),
    )
    # greatest() skips nulls, so a missing time has to be ruled out by itself.
    timed = F.when(F.col("s.kind") == "waiting", F.col("creationdate").isNotNull()).otherwise(F.col("starttime").isNotNull())
    spans = tasks.select("creationdate", "starttime", F.explode(spans).alias("s")).where(timed & (F.col("s.since") < F.col("s.until"))).select("s.*")
    steps = spans.select("kind", F.explode(F.array(F.struct(F.col("since").alias("hour"), F.lit(1).alias("step")), F.struct(F.col("until").alias("hour"), F.lit(-1).alias("step")))).alias("e"))
    change = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("e.step")).otherwise(0)).alias(kind)
    steps = steps.groupBy(F.col("e.hour").alias("hour")).agg(change("waiting"), change("running"))

    started = tasks.where((F.col("starttime") >= first * HOUR_MS) & (F.col("starttime") < end * HOUR_MS)).select(
        F.floor(F.col("starttime") / HOUR_MS).alias("hour"), (F.col("starttime") - F.col("creationdate")).alias("queue")
    )
    queue = exact_percentiles(started, ["hour"], "queue", [0.5], ["queue_p50_s"], transform=lambda c: c / F.lit(1000.0)).drop("n")
    hours = spark.range(first, end).withColumnRenamed("id", "hour")
    all_hours = hours.join(steps, "hour", "left").join(started.groupBy("hour").agg(F.count("*").alias("started")), "hour", "left").join(queue, "hour", "left")
    # One row per hour is left, so one task can add them up.
    so_far = Over.orderBy("hour")
    return all_hours.select(
        (F.col("hour") * HOUR_MS).alias("hour_start"),
        *[F.coalesce(F.sum(kind).over(so_far), F.lit(0)).cast("long").alias(kind) for kind in ("waiting", "running")],
        F.coalesce("started", F.lit(0)).cast("long").alias("started"),
        "queue_p50_s",
    )
