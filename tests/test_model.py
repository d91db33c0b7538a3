"""Model laws: one finite prediction per row, stable after reload, unseen values scored."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from taskcast.config import FEATURES, ForestParams
from taskcast.jobs import models
from taskcast.plans import model
from taskcast.plans.model import TooFewRowsError, fit_duration_model, load_saved_model, score


def _rmse_and_sd(df):
    r = df.agg(
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"),
        F.stddev_pop("label").alias("sd"),
    ).first()
    return r.rmse, r.sd


def test_forest_fit_laws(spark, sf001):
    fit = models.train_forest_model(spark, sf001)
    rows = fit.collect()
    training = models.datasets.training_set(
        *[models.TaskTables(spark, sf001).table(t) for t in ("task_requests", "task_production", "task_runs")]
    )
    assert sorted(r.taskid for r in rows) == sorted(r.taskid for r in training.select("taskid").collect())
    assert all(math.isfinite(r.prediction) for r in rows)
    rmse, sd = _rmse_and_sd(fit)
    assert rmse < sd


def test_reload_gives_same_predictions_and_unseen_values_score(spark, sf001):
    fitted, home = models.load_model(spark, sf001)
    again = load_saved_model(spark, home)
    test = models._test_rows(spark, sf001)
    a = sorted(tuple(r) for r in score(fitted, test).collect())
    b = sorted(tuple(r) for r in score(again, test).collect())
    assert a == b
    # Made-up task attributes never seen in training, plus nulls.
    values = ["never-seen"] * len(FEATURES)
    values[FEATURES.index("ramcount")] = None
    values[FEATURES.index("priority")] = "None"
    values[FEATURES.index("project")] = None
    schema = "taskid long, duration long, " + ", ".join(f"{f} string" for f in FEATURES)
    odd = spark.createDataFrame([(1, None, *values)], schema)
    (r,) = score(fitted, odd).collect()
    assert math.isfinite(r.prediction) and r.label == 0.0


def test_evaluation_errors(spark, sf001):
    ev = models.evaluate_model(spark, sf001)
    rows = ev.collect()
    assert len(rows) == models._test_rows(spark, sf001).count()
    for r in rows:
        assert r.error == pytest.approx(r.label - r.prediction)
        if r.label == 0:
            assert r.relative_error is None
        else:
            assert r.relative_error == pytest.approx(r.error / r.label)
    rmse, sd = _rmse_and_sd(ev)
    assert rmse < sd


def test_completion_times_one_row_per_task(spark, sf001):
    etas = models.predict_completion(spark, sf001)
    scoring = models._scoring_rows(spark, sf001)
    assert etas.count() == etas.select("taskid").distinct().count()
    assert {r.taskid for r in etas.collect()} == {r.taskid for r in scoring.select("taskid").collect()}


def test_too_few_rows_fails_clearly(spark):
    rows = [(i, 1000 * i, *[f"v{i}" for _ in range(12)], "1", "1") for i in range(5)]
    cols = ["taskid", "duration", *[f for f in FEATURES if f not in ("ramcount", "priority")], "ramcount", "priority"]
    df = spark.createDataFrame(rows, cols).select("taskid", "duration", *FEATURES)
    with pytest.raises(TooFewRowsError):
        fit_duration_model(df, ForestParams(num_trees=2, max_bins=3))


def test_boosted_fit_laws(spark, sf0001):
    # Full settings (200 iterations, depth 8) on the smallest tables.
    fit = models.train_boosted_model(spark, sf0001)
    rows = fit.collect()
    assert rows and all(math.isfinite(r.prediction) for r in rows)
    rmse, sd = _rmse_and_sd(fit)
    assert rmse < sd
    _, home = models.load_model(spark, sf0001, "boosted")
    again = load_saved_model(spark, home)
    training = spark.read.parquet(f"{home}/training")
    a = sorted(tuple(r) for r in score(again, training).collect())
    assert a == sorted(tuple(r) for r in fit.collect())


def test_model_error_reports_match_brute_force(spark, sf0001):
    ev = models.evaluate_model(spark, sf0001).collect()
    n = len(ev)
    labels = [r.label for r in ev]
    errs = [r.label - r.prediction for r in ev]
    (s,) = models.model_error_summary(spark, sf0001).collect()
    mean = sum(labels) / n
    assert s.n == n and s.label_mean == pytest.approx(mean)
    assert s.label_stddev == pytest.approx(math.sqrt(sum((x - mean) ** 2 for x in labels) / n))
    assert s.rmse == pytest.approx(math.sqrt(sum(e * e for e in errs) / n))
    assert s.mae == pytest.approx(sum(abs(e) for e in errs) / n)
    assert s.beats_baseline == (s.rmse < s.baseline_rmse)

    test = models._test_rows(spark, sf0001).select("project", "productionstep", "duration").collect()
    groups = {}
    for r in test:
        groups.setdefault((r.project, r.productionstep), []).append(float(r.duration or 0))
    by_group = {(r.project, r.productionstep): r for r in models.model_error_by_group(spark, sf0001).collect()}
    assert set(by_group) == set(groups)
    for key, vals in groups.items():
        assert by_group[key].n == len(vals)
        assert by_group[key].label_mean == pytest.approx(sum(vals) / len(vals))


def test_forest_vs_boosted_summaries(spark, sf0001):
    rows = {r.model: r for r in models.forest_vs_boosted(spark, sf0001).collect()}
    test = models._test_rows(spark, sf0001)
    n = test.count()
    sd = test.select(F.stddev_pop(F.coalesce(F.col("duration").cast("double"), F.lit(0.0)))).first()[0]
    assert set(rows) == {"forest", "boosted"}
    for r in rows.values():
        assert r.n == n and r.rmse < sd and r.mae <= r.rmse + 1e-6
    ev = models.evaluate_model(spark, sf0001).collect()
    assert rows["forest"].bias == pytest.approx(sum(x.label - x.prediction for x in ev) / len(ev))


def test_backlog_and_evaluation_jobs(spark, sf001):
    etas = models.predict_open_backlog(spark, sf001)
    want = models._scoring_rows(spark, sf001, models.Window(30)).select("taskid").distinct()
    assert etas.count() == want.count() == etas.join(want, "taskid").count()
    ev = models.train_with_evaluation(spark, sf001)
    assert ev.count() == models._test_rows(spark, sf001).count()
    rmse, sd = _rmse_and_sd(ev)
    assert rmse < sd


def test_forest_laws_on_odd_rows(spark):
    from tests.conftest import odd_dir

    odd = odd_dir()
    fit = models.train_forest_model(spark, odd)
    assert all(math.isfinite(r.prediction) for r in fit.collect())
    rmse, sd = _rmse_and_sd(fit)
    assert rmse < sd
    etas = models.predict_completion(spark, odd)
    assert etas.count() == etas.select("taskid").distinct().count()


def test_scoring_uses_many_tasks_for_one_small_file(spark, sf0001):
    fitted, _ = models.load_model(spark, sf0001)
    rows = models._test_rows(spark, sf0001).coalesce(1)
    scored = score(fitted, rows)
    assert scored.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert scored.count() == rows.count()


def test_learner_gets_encoded_rows_that_are_kept(spark, sf0001, monkeypatch):
    seen = []

    class Learner:
        def fit(self, rows):
            seen.append((rows.columns, rows.storageLevel.useMemory, rows))
            return models.load_model(spark, sf0001)[0].stages[-1]

    models.load_model(spark, sf0001)
    monkeypatch.setattr(model, "regressor", lambda *_: Learner())
    fit_duration_model(models._test_rows(spark, sf0001))
    ((columns, kept, rows),) = seen
    assert columns == ["label", "features"] and kept
    assert not rows.storageLevel.useMemory  # released after the fit
