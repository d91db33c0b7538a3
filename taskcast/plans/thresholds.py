"""Run-time thresholds: the whole-second 95th percentile per task group.

A group is ``project.step.workinggroup`` with null parts written ``None``.
All percentiles come from :mod:`taskcast.operators.quantiles`, which stays
exact and bounded in memory even when one group holds a third of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskcast.config import AS_OF_MS, DAY_MS, THRESHOLD_WINDOW, WEEK_MS, Window
from taskcast.functions.names import group_key, project_of, step_of
from taskcast.functions.numeric import whole_seconds
from taskcast.operators.filters import extract
from taskcast.operators.quantiles import approx_percentile, exact_percentiles
from taskcast.plans.datasets import threshold_set

THRESHOLD_PROB = 0.95


def _seconds(c):
    return c.cast("double") / F.lit(1000.0)


def thresholds_from_set(
    rows: DataFrame, prob: float = THRESHOLD_PROB, with_count: bool = False, member_of: str | None = None
) -> DataFrame:
    """group_key -> threshold_s from threshold-set rows (optionally also n)."""
    keyed = rows.select(
        *([member_of] if member_of else []),
        group_key("project", "productionstep", "workinggroup").alias("group_key"),
        "duration",
    )
    return thresholds_from_keyed(keyed, prob, with_count, member_of=member_of)


def duration_counts(rows: DataFrame) -> DataFrame:
    """(group_key, duration, n): how often each run time occurs in each group."""
    keyed = rows.select(
        group_key("project", "productionstep", "workinggroup").alias("group_key"), "duration"
    )
    return keyed.groupBy("group_key", "duration").agg(F.count("*").alias("n"))


def thresholds_from_keyed(
    keyed: DataFrame,
    prob: float = THRESHOLD_PROB,
    with_count: bool = False,
    weight: str | None = None,
    member_of: str | None = None,
) -> DataFrame:
    """Thresholds from rows already carrying group_key and duration (and optional counts)."""
    p = exact_percentiles(
        keyed, ["group_key"], "duration", [prob], ["_p"], transform=_seconds, weight=weight, member_of=member_of
    )
    cols = [*([member_of] if member_of else []), "group_key", whole_seconds(F.col("_p")).alias("threshold_s")]
    if with_count:
        cols.append(F.col("n"))
    return p.select(*cols)


def duration_thresholds(runs: DataFrame, window: Window = THRESHOLD_WINDOW) -> DataFrame:
    """Whole-second exact p95 run time per group key over the window."""
    return thresholds_from_set(threshold_set(runs, window))


def duration_quantiles(runs: DataFrame, window: Window = THRESHOLD_WINDOW) -> DataFrame:
    """Count, exact p50/p90/p95/p99 and extremes in seconds per (project, step, group)."""
    rows = threshold_set(runs, window)
    keys = ["project", "productionstep", "workinggroup"]
    names = ["p50", "p90", "p95", "p99", "min_s", "max_s"]
    return exact_percentiles(
        rows, keys, "duration", [0.5, 0.9, 0.95, 0.99, 0.0, 1.0], names, transform=_seconds
    )


def queue_time_quantiles(
    production: DataFrame, window: Window = THRESHOLD_WINDOW
) -> DataFrame:
    """Exact p50/p95 and maximum of submit-to-start time (s) per project and step."""
    rows = extract(production, "submit_time", window, "completed", ("start_time",)).select(
        project_of("taskname").alias("project"),
        step_of("taskname").alias("productionstep"),
        (F.col("start_time") - F.col("submit_time")).alias("queue"),
    )
    return exact_percentiles(
        rows,
        ["project", "productionstep"],
        "queue",
        [0.5, 0.95, 1.0],
        ["p50_s", "p95_s", "max_s"],
        transform=_seconds,
    )


def threshold_drift(
    runs: DataFrame, days: int = 180, as_of: int = AS_OF_MS, lag_ms: int = WEEK_MS
) -> DataFrame:
    """This refresh's thresholds beside the previous refresh's, per group key.

    Both refreshes come from one scan: the history of the last two refreshes,
    folded into one row per group key.
    """
    both = threshold_history(runs, refreshes=2, days=days, as_of=as_of, period_ms=lag_ms)
    now = F.col("refresh_ms") == F.lit(as_of)
    out = both.groupBy("group_key").agg(
        F.max(F.when(now, F.col("threshold_s"))).alias("threshold_now"),
        F.max(F.when(~now, F.col("threshold_s"))).alias("threshold_before"),
        F.sum(F.when(now, F.col("n")).otherwise(0)).cast("long").alias("n_now"),
        F.sum(F.when(~now, F.col("n")).otherwise(0)).cast("long").alias("n_before"),
    )
    return out.select(
        "group_key",
        "threshold_now",
        "threshold_before",
        (F.col("threshold_now") - F.col("threshold_before")).alias("change_s"),
        "n_now",
        "n_before",
    )


def _refreshes_of_run(refreshes: int, days: int, as_of: int, period_ms: int, known: bool = False) -> Column:
    """The instants of the periodic refreshes whose windows hold a run, as an array.

    Refresh k looks at the starts in the ``days`` before as_of - k*period;
    with ``known``, only at runs that had ended by then.
    """
    t = F.col("starttime")
    before = F.greatest(t, F.col("endtime")) if known else t
    first = F.greatest(F.lit(0).cast("long"), F.ceil((F.lit(as_of - days * DAY_MS) - t) / F.lit(period_ms)))
    last = F.least(F.lit(refreshes - 1).cast("long"), F.ceil((F.lit(as_of) - before) / F.lit(period_ms)) - 1)
    ks = F.when(first <= last, F.sequence(first.cast("long"), last.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.transform(ks, lambda k: F.lit(as_of) - k * F.lit(period_ms))


def _runs_of_refreshes(runs: DataFrame, refreshes: int, days: int, as_of: int, period_ms: int) -> DataFrame:
    """Completed runs in whole days that cover all refresh windows; some rows are in no window."""
    oldest = Window(-(-(days * DAY_MS + (refreshes - 1) * period_ms) // DAY_MS), 0, as_of)
    return extract(runs, "starttime", oldest, "completed", ("starttime", "endtime"))


def threshold_history(
    runs: DataFrame,
    refreshes: int = 26,
    days: int = 180,
    as_of: int = AS_OF_MS,
    period_ms: int = WEEK_MS,
) -> DataFrame:
    """Thresholds as each of the last ``refreshes`` periodic refreshes produced them.

    One scan: run times are counted by the refreshes whose windows hold them,
    and these counts, not the rows, are copied to each refresh.
    """
    counted = _runs_of_refreshes(runs, refreshes, days, as_of, period_ms).select(
        _refreshes_of_run(refreshes, days, as_of, period_ms).alias("refresh_ms"),
        project_of("taskname").alias("project"),
        step_of("taskname").alias("productionstep"),
        "workinggroup",
        (F.col("endtime") - F.col("starttime")).alias("duration"),
    )
    out = thresholds_from_set(counted, with_count=True, member_of="refresh_ms")
    return out.select("refresh_ms", "group_key", "threshold_s", "n")


def windows_tested(
    runs: DataFrame, candidates: Sequence[int] = (30, 90, 180), weeks: int = 26, as_of: int = AS_OF_MS
) -> DataFrame:
    """(days, n, n_without, hold_rate, mean_threshold_s): how thresholds from so many days held the week after.

    Each of the last ``weeks`` weekly refreshes is replayed with the runs that had
    ended by then and tested on the runs started in the week from it. All
    candidates share one scan for their thresholds. There is no row without tests.
    """
    newest = as_of - WEEK_MS

    def refreshes(days: int) -> Column:
        held = _refreshes_of_run(weeks, days, newest, WEEK_MS, known=True)
        return F.transform(held, lambda r: F.struct(F.lit(days).alias("days"), r.alias("refresh_ms")))

    counted = _runs_of_refreshes(runs, weeks, max(candidates), newest, WEEK_MS).select(
        F.flatten(F.array(*map(refreshes, candidates))).alias("refresh"),
        project_of("taskname").alias("project"),
        step_of("taskname").alias("productionstep"),
        "workinggroup",
        (F.col("endtime") - F.col("starttime")).alias("duration"),
    )
    thresholds = thresholds_from_set(counted, member_of="refresh").select("refresh.*", "group_key", "threshold_s")

    week = F.ceil((F.lit(as_of) - F.col("starttime")) / F.lit(WEEK_MS)).cast("long")
    tests = extract(runs, "starttime", Window(7 * weeks, 0, as_of), "completed", ("starttime", "endtime")).select(
        (F.lit(as_of) - week * F.lit(WEEK_MS)).alias("refresh_ms"),
        group_key(project_of("taskname"), step_of("taskname"), "workinggroup").alias("group_key"),
        (F.col("endtime") - F.col("starttime")).alias("duration"),
    )
    tests = tests.groupBy("refresh_ms", "group_key", "duration").agg(F.count("*").alias("n"))
    tests = tests.withColumn("days", F.explode(F.array(*[F.lit(d) for d in candidates])))
    known = F.col("threshold_s").isNotNull()
    held = known & (F.col("duration") <= 1000 * F.col("threshold_s"))
    count = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0))
    return tests.join(thresholds, ["days", "refresh_ms", "group_key"], "left").groupBy("days").agg(
        F.sum("n").alias("n"),
        count(~known).alias("n_without"),
        F.try_divide(count(held), count(known)).alias("hold_rate"),
        F.try_divide(F.sum(F.col("n") * F.col("threshold_s")), count(known)).alias("mean_threshold_s"),
    )


def approx_duration_thresholds(
    runs: DataFrame, window: Window = THRESHOLD_WINDOW, accuracy: int = 10_000
) -> DataFrame:
    """p95 per group key from a bounded-memory quantile sketch (rank error <= n/accuracy)."""
    rows = threshold_set(runs, window).select(
        group_key("project", "productionstep", "workinggroup").alias("group_key"),
        _seconds(F.col("duration")).alias("x"),
    )
    p = approx_percentile(rows, ["group_key"], F.col("x"), THRESHOLD_PROB, "p", accuracy)
    return p.select("group_key", F.col("p").cast("long").alias("threshold_s"), "n")


def lead_time_quantiles(
    production: DataFrame, runs: DataFrame, window: Window = THRESHOLD_WINDOW
) -> DataFrame:
    """Submit-to-end time (s) of completed production tasks per project and step.

    This is the span a submit-based ETA has to cover: queue time plus run
    time. Production rows are filtered on their submit time, run rows must be
    completed with an end time. A task counts once, with its first submit time
    and its last end, however often its rows repeat.
    """
    prod = extract(production, "submit_time", window, "completed").groupBy("taskid").agg(
        F.min(F.struct("submit_time", "taskname")).alias("first")
    ).select(
        "taskid",
        "first.submit_time",
        project_of("first.taskname").alias("project"),
        step_of("first.taskname").alias("productionstep"),
    )
    ended = runs.where(F.col("status").isin("done", "finished") & F.col("endtime").isNotNull()).groupBy("taskid").agg(
        F.max("endtime").alias("endtime")
    )
    rows = prod.join(ended, "taskid").select(
        "project", "productionstep", (F.col("endtime") - F.col("submit_time")).alias("lead")
    )
    return exact_percentiles(
        rows,
        ["project", "productionstep"],
        "lead",
        [0.5, 0.95, 1.0],
        ["p50_s", "p95_s", "max_s"],
        transform=_seconds,
    )
