"""Ranges, weekly drift and the choice of settings against plain versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from taskcast.config import AS_OF_MS, DAY_MS, FEATURES, Window
from taskcast.jobs import model_checks, models
from taskcast.plans import datasets
from taskcast.plans.model import error_summary, score
from taskcast.sources.storage import read_dataset
from taskcast.sources.tables import TaskTables


def test_error_ranges_match_numpy(spark):
    earlier = [("a", x / 7) for x in range(-40, 60)] + [(None, 5.5), (None, -2.5), (None, 9e9)]
    later = [("a", 0.0), ("a", 100.0), (None, 0.0), ("new", 1.0), ("new", -1e12), ("a", -5.2)]
    tables = [spark.createDataFrame(rows, "productionstep string, error double") for rows in (earlier, later)]
    found = {(r.productionstep, r.other): r for r in model_checks.error_ranges(*tables).collect()}
    everything = [e for _, e in earlier]
    assert set(found) == {("a", False), (None, False), ("new", False), (None, True)}
    for (step, other), r in found.items():
        own = [e for s, e in earlier if s == step and not other] or everything
        low, high = np.percentile(own, [5, 95])
        assert (r.low, r.high) == (pytest.approx(low), pytest.approx(high))
        held = [low <= e <= high for s, e in later if s == step and not other]
        assert r.coverage == (pytest.approx(np.mean(held)) if held else None)


def test_ranges_enclose_and_follow_one_step(spark, sf001):
    rows = model_checks.eta_ranges(spark, sf001).collect()
    t = TaskTables(spark, sf001)
    open_tasks = datasets.scoring_set(t.requests, t.production).select("taskid").distinct()
    assert len(rows) == open_tasks.count() and {r.taskid for r in rows} == {r.taskid for r in open_tasks.collect()}
    steps = {}
    for r in rows:
        assert r.earliest_s <= r.latest_s
        steps.setdefault(r.productionstep, []).append(r)
    for own in steps.values():
        widths = [r.latest_s - r.earliest_s for r in own]
        assert max(widths) - min(widths) <= 1 and len({r.coverage for r in own}) == 1


def test_weeks_equal_separate_test_sets(spark, sf001):
    weeks = 6
    rows = sorted(model_checks.model_drift_by_week(spark, sf001, weeks=weeks).collect(), reverse=True)
    run = model_checks._forest(spark, sf001, "drift", Window(180, 7 * weeks))
    labels = [float(r.duration or 0) for r in spark.read.parquet(f"{run}/training").select("duration").collect()]
    t = TaskTables(spark, sf001)
    assert [r.week_start for r in rows] == [AS_OF_MS - 7 * (k + 1) * DAY_MS for k in range(weeks)]
    for k, r in enumerate(rows):
        week = score(models.saved_model(spark, run), datasets.test_set(t.requests, t.production, t.runs, Window(7, 7 * k))).collect()
        assert r.n == len(week) > 0
        assert r.rmse == pytest.approx(math.sqrt(sum((x.label - x.prediction) ** 2 for x in week) / len(week)))
        assert r.baseline_rmse == pytest.approx(math.sqrt(sum((x.label - np.mean(labels)) ** 2 for x in week) / len(week)))


def test_best_candidate_is_saved_for_scoring(spark, sf001):
    usual = models.load_model(spark, sf001)[1]
    rows = model_checks.select_model(spark, sf001, days=(120, 180), depths=(1, 4)).collect()
    assert [(r.days, r.max_depth) for r in rows] == [(120, 1), (120, 4), (180, 1), (180, 4)]
    assert len({r.n_test for r in rows}) == 1 and rows[0].n_train == rows[1].n_train <= rows[2].n_train
    (best,) = [r for r in rows if r.chosen]
    assert (best.rmse, best.days, best.max_depth) == min((r.rmse, r.days, r.max_depth) for r in rows)
    chosen = model_checks.selected_model(spark, sf001)
    assert models.saved_model(spark, chosen).stages[-1].getOrDefault("maxDepth") == best.max_depth
    assert models.predict_completion(spark, sf001, model_run=chosen).count() > 0
    assert models.newest_model(spark, sf001) == usual
    with pytest.raises(model_checks.NoTestRowsError):
        model_checks.select_model(spark, sf001, as_of=0)


def test_missing_features_equal_null_columns(spark, sf001):
    rows = {r.feature: r for r in model_checks.missing_feature_impact(spark, sf001).collect()}
    assert list(rows) == list(FEATURES)
    fitted = models.saved_model(spark, model_checks._forest(spark, sf001, "ablation", Window(180, 90)))
    t = TaskTables(spark, sf001)
    test = datasets.test_set(t.requests, t.production, t.runs, Window(90, 0)).cache()
    rmse = lambda table: error_summary(score(fitted, table)).first().rmse
    for feature in ("username", "ramcount", "outputformats"):
        r = rows[feature]
        assert (r.n, r.rmse) == (test.count(), pytest.approx(rmse(test)))
        assert r.null_share == pytest.approx(test.where(F.col(feature).isNull()).count() / r.n)
        assert r.rmse_without == pytest.approx(rmse(test.withColumn(feature, F.lit(None).cast("string"))))


def test_estimates_are_judged_on_the_same_rows(spark, sf001, scratch):
    rows = {r.estimate: r for r in model_checks.model_vs_stored_estimates(spark, sf001, target=scratch).collect()}
    t = TaskTables(spark, sf001)
    stored = {r.taskid: r for r in t.production.collect() if None not in (r.submit_time, r.ttcr_timestamp, r.ttcj_timestamp)}
    test = [r for r in datasets.test_set(t.requests, t.production, t.runs, Window(14, 14)).select("taskid", "duration").collect() if r.taskid in stored]
    assert {r.n for r in rows.values()} == {len(test)} and len(rows) == 3
    for name, column in (("thresholds", "ttcr_timestamp"), ("stored_model", "ttcj_timestamp")):
        errors = [(stored[r.taskid][column] - stored[r.taskid].submit_time - r.duration) / 1000 for r in test]
        assert rows[name].mae_s == pytest.approx(np.mean(np.abs(errors))) and rows[name].hit_rate == pytest.approx(np.mean([e >= 0 for e in errors]))
    assert read_dataset(spark, scratch).count() == len(test)
