"""Dataset recipes: window bounds, extra conditions and per-side filtering."""

from __future__ import annotations

from pyspark.sql import functions as F

from taskcast.config import DAY_MS, Window
from taskcast.plans import datasets
from taskcast.sources.tables import TaskTables
from tests.oracle import multiset


def test_window_bounds_are_half_open():
    w = Window(days=14, offset=14, as_of=100 * DAY_MS)
    assert (w.lo, w.hi) == (72 * DAY_MS, 86 * DAY_MS)


def test_extra_conditions_are_anded(spark, sf001):
    runs = TaskTables(spark, sf001).runs
    window = Window(180)
    extra = datasets.threshold_set(runs, window, conditions=["workinggroup IS NOT NULL", F.col("endtime") > F.col("starttime")])
    base = datasets.threshold_set(runs, window).where("workinggroup IS NOT NULL AND duration > 0")
    assert multiset(extra.collect()) == multiset(base.collect())


def test_each_side_is_filtered_on_its_own_columns(spark):
    # Made-up rows: task 1 passes on every side; task 2 has a run outside the window.
    day = DAY_MS
    as_of = 200 * day
    req = spark.createDataFrame(
        [(1, "mc1.a.b.sim.t", "done", 0, as_of - day, 0, '{"userName": "u"}'),
         (2, "mc1.a.b.sim.t", "done", 0, as_of - day, 0, '{"userName": "v"}')],
        "taskid long, taskname string, status string, submit_time long, start_time long, updated_time long, task_parameters string",
    )
    prod = spark.createDataFrame(
        [(1, "mc1.a.b.sim.t", "done", 0, as_of - day, "AOD,HIST", None, None),
         (2, "mc1.a.b.sim.t", "finished", 0, as_of - day, "AOD", None, None)],
        "taskid long, taskname string, status string, submit_time long, start_time long, output_formats string, ttcr_timestamp long, ttcj_timestamp long",
    )
    runs = spark.createDataFrame(
        [(1, "data1.x.y.reco.t", "done", "GP", 0, as_of - day, as_of),
         (2, "mc1.a.b.sim.t", "done", "GP", 0, as_of - 400 * day, as_of)],
        "taskid long, taskname string, status string, workinggroup string, creationdate long, starttime long, endtime long",
    )
    rows = datasets.training_set(req, prod, runs, Window(180, 0, as_of)).collect()
    assert [(r.taskid, r.duration, r.project, r.productionstep, r.username, r.outputformats) for r in rows] == [
        (1, day, "data1", "reco", "u", "AOD,HIST")
    ]
