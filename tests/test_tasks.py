"""Clean tasks, running tasks and threshold windows: examples worked by hand, and running sums over many ranges."""

from __future__ import annotations

import random

from taskcast.config import AS_OF_MS
from taskcast.jobs import tasks as jobs
from taskcast.jobs import thresholds
from taskcast.operators.running_sums import running_sums, values_at_ranks
from taskcast.plans import tasks
from taskcast.plans.thresholds import duration_thresholds
from taskcast.sources.storage import read_dataset
from taskcast.sources.tables import TASK_RUNS, read_table

HOUR = 3_600_000


def test_running_sums_and_ranks_cross_ranges(spark):
    draw = random.Random(3)
    values = {g: sorted(draw.sample(range(-300_000, 900_000), 200)) for g in "ab"}
    rows = [(g, v, draw.choice((1, 2, 90_000))) for g in "ab" for v in values[g]]
    summed = running_sums(spark.createDataFrame(rows, "g string, v long, n long"), ["g"], "v", "n", "upto")
    found = {(r.g, r.v): (r.upto, r.upto_total) for r in summed.collect()}
    ends = {}
    for g in "ab":
        total = 0
        for _, v, n in sorted(r for r in rows if r[0] == g):
            total += n
            ends[g, v] = total
        assert all(found[g, v] == (ends[g, v], total) for v in values[g])
    ranks = [(g, r) for g, v in ends for r in {ends[g, v] - 1, ends[g, v] - 40_000} if r >= 0]
    at = values_at_ranks(summed, spark.createDataFrame(ranks, "g string, rank long"), "g", "v").collect()
    assert {(r.g, r.rank): r.v for r in at} == {(g, r): next(v for v in values[g] if ends[g, v] > r) for g, r in ranks}


def test_eta_of_a_running_task(spark):
    history = spark.createDataFrame([("g", h * HOUR, 1) for h in (5, 12, 20, 30)], "group_key string, duration long, n long")
    running = [(1, "g", AS_OF_MS - 10 * HOUR, 10 * HOUR), (2, "g", AS_OF_MS - 30 * HOUR, 30 * HOUR), (3, "new", AS_OF_MS - HOUR, HOUR)]
    found = tasks.running_task_etas(spark.createDataFrame(running, "taskid long, group_key string, starttime long, elapsed long"), history)
    rows = {r.taskid: r for r in found.collect()}
    assert (rows[1].n_group, rows[1].n_longer, rows[1].eta_s) == (4, 3, (AS_OF_MS + 10 * HOUR) // 1000)
    assert (rows[2].n_group, rows[2].n_longer, rows[2].eta_s, rows[2].latest_s) == (4, 0, None, None)
    assert (rows[3].n_group, rows[3].eta_s) == (0, None)


def test_running_tasks_lengthen_thresholds(spark):
    ended = spark.createDataFrame([("g", 10_000, 1), ("g", 20_000, 1)], "group_key string, duration long, n long")
    running = spark.createDataFrame([(1, "g", AS_OF_MS - 15_000, 15_000), (2, "open", AS_OF_MS - 1, 1)], "taskid long, group_key string, starttime long, elapsed long")
    rows = {r.group_key: tuple(r)[1:] for r in tasks.thresholds_with_running(running, ended).collect()}
    assert rows == {"g": (2, 1, 20, 20), "open": (0, 1, None, None)}


def test_no_tasks_no_load(spark):
    rows = tasks.load_by_hour(spark, spark.createDataFrame([], TASK_RUNS)).collect()
    assert len(rows) == 4320 and {tuple(r)[1:] for r in rows} == {(0, 0, 0, None)}


def test_unreadable_requests_are_set_apart(spark, sf0001, scratch):
    clean = jobs.clean_tasks(spark, sf0001, f"{scratch}/clean", f"{scratch}/apart")
    apart = read_dataset(spark, f"{scratch}/apart")
    requests = read_table(spark, sf0001, "task_requests").select("taskid").distinct()
    assert apart.count() > 0 and apart.count() == apart.select("taskid").distinct().count()
    assert clean.where("task_parameters is not null").count() + apart.count() == requests.count()
    assert read_dataset(spark, f"{scratch}/clean").count() == clean.count()


def test_chosen_window_is_written(spark, sf0001, scratch):
    (best,) = [r for r in thresholds.select_threshold_window(spark, sf0001, target=scratch).collect() if r.chosen]
    expected = duration_thresholds(read_table(spark, sf0001, "task_runs"), thresholds.Window(best.days))
    assert sorted(read_dataset(spark, scratch).collect()) == sorted(expected.collect())
    assert not any(r.chosen or r.n for r in thresholds.select_threshold_window(spark, sf0001, as_of=0).collect())
