"""Completion-time estimates (ETAs) from scoring runs' prediction lines.

A prediction line is ``taskid,submittime,prediction`` with the predicted run
time in ms. ETA = (submit + prediction) / 1000 truncated, in epoch seconds.
Within one run a task's winning line has the greatest submit time, then the
greatest ETA; across runs the latest run wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskcast.functions.names import project_of, step_of
from taskcast.functions.numeric import DECIMAL, completion_seconds
from taskcast.operators.quantiles import exact_percentiles
from taskcast.operators.latest import latest_requests
from taskcast.plans.backlog import with_json_group_key

INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def parse_prediction_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from prediction lines; comma-free lines are skipped.

    A line must otherwise have exactly three fields: an integer task id and
    two decimal numbers (fixed or exponent form). Anything else fails the job
    with an error quoting the line. The check is a filter, so even a count of
    the rows runs it.
    """
    fields = F.split(F.col("line"), ",", -1)
    rows = lines.where(F.instr(F.col("line"), ",") > 0).select(
        "line_id", "run_time", "line", fields.alias("_f")
    )
    f0, f1, f2 = (F.get(F.col("_f"), i) for i in range(3))
    sub = F.trim(f1).try_cast("double")
    pred = F.trim(f2).try_cast("double")
    taskid = F.trim(f0).try_cast("long")
    good = (F.size("_f") == 3) & f0.rlike(INTEGER) & taskid.isNotNull() & f1.rlike(DECIMAL) & f2.rlike(DECIMAL)
    malformed = F.raise_error(F.concat(F.lit("malformed prediction line: '"), F.col("line"), F.lit("'")))
    return rows.where(F.when(good, True).otherwise(malformed.cast("boolean"))).select(
        "line_id",
        "run_time",
        taskid.alias("taskid"),
        sub.alias("submittime"),
        pred.alias("prediction"),
    )


def scored_taskids(lines: DataFrame) -> DataFrame:
    """Task ids named by any three-field line (no validation of the other fields)."""
    fields = F.split(F.col("line"), ",", -1)
    return (
        lines.select(fields.alias("_f"))
        .where(F.size("_f") == 3)
        .select(F.trim(F.get(F.col("_f"), 0)).try_cast("long").alias("taskid"))
        .where(F.col("taskid").isNotNull())
    )


def with_eta(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("eta_s", completion_seconds("submittime", "prediction"))


def eta_per_run(parsed: DataFrame) -> DataFrame:
    """One ETA per (run_time, taskid): greatest submit time, then greatest ETA wins."""
    return best_per_run(with_eta(parsed))


def latest_run(lines: DataFrame) -> DataFrame:
    """The newest run's lines; its time is looked up first, so the scan skips other runs."""
    return lines.where(F.col("run_time") == F.lit(lines.agg(F.max("run_time")).first()[0]))


def latest_eta_per_task(lines: DataFrame, run_time: int | None = None) -> DataFrame:
    """taskid, eta_s (and winning submittime) for one run, default the newest."""
    run = latest_run(lines) if run_time is None else lines.where(F.col("run_time") == run_time)
    return eta_per_run(parse_prediction_lines(run)).drop("run_time")


def newest_per_task(per_run: DataFrame) -> DataFrame:
    """Per task: ETA and run time of the newest run holding it, and the number of runs."""
    return per_run.groupBy("taskid").agg(
        F.max(F.struct("run_time", "eta_s")).alias("_w"),
        F.count("*").cast("int").alias("n_runs"),
    ).select("taskid", "_w.eta_s", "_w.run_time", "n_runs")


def current_etas(lines: DataFrame) -> DataFrame:
    """The newest ETA of every task in any run."""
    return newest_per_task(eta_per_run(parse_prediction_lines(lines)))


def merge_per_run(known: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The best (run_time, taskid) rows of both, whichever order they arrived in."""
    return incoming if known is None else best_per_run(known.unionByName(incoming))


def best_per_run(rows: DataFrame) -> DataFrame:
    """One row per (run_time, taskid): greatest submit time, then greatest ETA."""
    best = rows.groupBy("run_time", "taskid").agg(F.max(F.struct("submittime", "eta_s")).alias("_w"))
    return best.select("run_time", "taskid", "_w.submittime", "_w.eta_s")


def eta_revisions(lines: DataFrame) -> DataFrame:
    """How each task's ETA moved across the runs that scored it."""
    per_run = eta_per_run(parse_prediction_lines(lines))
    w = Window.partitionBy("taskid").orderBy("run_time")
    steps = per_run.withColumn("_step", F.abs(F.col("eta_s") - F.lag("eta_s").over(w)))
    out = steps.groupBy("taskid").agg(
        F.min("run_time").alias("first_run"),
        F.max("run_time").alias("last_run"),
        F.min_by("eta_s", "run_time").alias("first_eta_s"),
        F.max_by("eta_s", "run_time").alias("last_eta_s"),
        F.count("*").cast("int").alias("n_runs"),
        F.coalesce(F.max("_step"), F.lit(0)).cast("long").alias("max_step_s"),
    )
    return out.select(
        "taskid",
        "first_run",
        "last_run",
        "first_eta_s",
        "last_eta_s",
        "n_runs",
        (F.col("last_eta_s") - F.col("first_eta_s")).alias("change_s"),
        "max_step_s",
    )


def prediction_outcomes(etas: DataFrame, runs: DataFrame) -> DataFrame:
    """Published ETA against the actual end of tasks that have since completed."""
    ended = (
        runs.where(F.col("status").isin("done", "finished") & F.col("endtime").isNotNull())
        .groupBy("taskid")
        .agg(F.max("endtime").alias("endtime"))
    )
    j = etas.join(ended, "taskid")
    actual = (F.col("endtime") / F.lit(1000)).cast("long")
    return j.select(
        "taskid",
        "run_time",
        "eta_s",
        actual.alias("actual_end_s"),
        (actual - F.col("eta_s")).alias("miss_s"),
    )


def eta_vs_threshold_eta(latest: DataFrame, requests: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Model ETA of the newest run beside the threshold-based ETA of the same task."""
    predicted = requests.join(latest.select("taskid"), "taskid", "left_semi")
    keys = with_json_group_key(latest_requests(predicted, with_parameters=True), "_gk").select("taskid", "_gk")
    j = latest.join(keys, "taskid", "left").withColumn(
        "group_key", F.coalesce(F.col("_gk"), F.lit("None.None.None"))
    )
    j = j.join(thresholds.select("group_key", "threshold_s"), "group_key", "left")
    teta = ((F.col("submittime") + F.lit(1000.0) * F.col("threshold_s")) / F.lit(1000.0)).cast("long")
    return j.select(
        "taskid",
        "eta_s",
        "group_key",
        "threshold_s",
        teta.alias("threshold_eta_s"),
        (F.col("eta_s") - teta).alias("diff_s"),
    )


def eta_miss_by_group(etas: DataFrame, runs: DataFrame) -> DataFrame:
    """How far published ETAs missed the actual end, per project and production step.

    Tasks qualify as in :func:`prediction_outcomes`; project and step come
    from the name of the completed run with the greatest end time. late_share
    is the share of tasks that ended after their ETA; the absolute-miss
    percentiles are exact.
    """
    ended = (
        runs.where(F.col("status").isin("done", "finished") & F.col("endtime").isNotNull())
        .groupBy("taskid")
        .agg(F.max(F.struct("endtime", "taskname")).alias("_w"))
        .select("taskid", "_w.endtime", "_w.taskname")
    )
    actual = (F.col("endtime") / F.lit(1000)).cast("long")
    rows = etas.join(ended, "taskid").select(
        project_of("taskname").alias("project"),
        step_of("taskname").alias("productionstep"),
        (actual - F.col("eta_s")).alias("miss_s"),
    )
    summary = rows.groupBy("project", "productionstep").agg(
        F.avg((F.col("miss_s") > 0).cast("double")).alias("late_share"),
        F.avg(F.col("miss_s").cast("double")).alias("mean_miss_s"),
    )
    pct = exact_percentiles(
        rows.withColumn("abs_miss", F.abs("miss_s")),
        ["project", "productionstep"],
        "abs_miss",
        [0.5, 0.9],
        ["p50_abs_miss_s", "p90_abs_miss_s"],
    )
    # Null project or step is a group of its own, so the two per-group results
    # are matched null-safely.
    p, m = pct.alias("p"), summary.alias("m")
    same = (F.col("p.project").eqNullSafe(F.col("m.project"))) & (
        F.col("p.productionstep").eqNullSafe(F.col("m.productionstep"))
    )
    return p.join(m, same).select(
        "p.project", "p.productionstep", "n", "late_share", "mean_miss_s", "p50_abs_miss_s", "p90_abs_miss_s"
    )
