"""The scoring run publishes what it predicted, for any day and model, or nothing."""

from __future__ import annotations

import json

import pytest

from taskcast.config import AS_OF_MS, DAY_MS, Window
from taskcast.jobs import extracts, models, scoring
from taskcast.plans import datasets
from taskcast.sources.tables import TaskTables


@pytest.fixture(scope="module")
def run_dir(spark, sf001):
    return models.load_model(spark, sf001)[1]


def ids(spark, data, window):
    t = TaskTables(spark, data)
    return {str(r.taskid) for r in datasets.scoring_set(t.requests, t.production, window).select("taskid").collect()}


def published(rows, service):
    """Task id -> ETA over all messages of a service."""
    bodies = [json.loads(json.loads(r.message)["body"]) for r in rows if r.service == service]
    return {k: v for body in bodies for k, v in (body["ttcj_dict"] if service == "task_database" else body).items()}


def test_both_services_get_the_etas_of_an_earlier_day(spark, sf001, run_dir, scratch):
    day = AS_OF_MS - 3 * DAY_MS
    rows = scoring.scoring_run(spark, sf001, as_of=day, days=2, model_run=run_dir, process_id=7, buckets=3, target=scratch).collect()
    etas = published(rows, "task_database")
    assert etas and etas == published(rows, "predictions")
    assert set(etas) == ids(spark, sf001, Window(2, 0, day))
    assert {json.loads(r.message).get("process_id") for r in rows if r.service == "predictions"} == {7}
    assert {r.bucket for r in rows} == {int(k) % 3 for k in etas}

    run = scoring.published_run(spark, scratch)
    best = {}
    for (line,) in spark.read.text(f"{run}/lines").collect():
        task, submitted, predicted = line.split(",")
        best[task] = max(best.get(task, (0, 0)), (int(submitted), int((int(submitted) + float(predicted)) / 1000)))
    assert etas == {task: eta for task, (_, eta) in best.items()}
    for service in scoring.SERVICES:
        assert sorted(r.value for r in spark.read.text(f"{run}/{service}").collect()) == sorted(r.message for r in rows if r.service == service)
    (record,) = spark.read.json(f"{run}/record").collect()
    assert (record.model, record.n_tasks, record.n_messages) == (run_dir, len(etas), len(rows))
    again = scoring.scoring_run(spark, sf001, as_of=day, days=2, model_run=run_dir, process_id=7, buckets=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_no_open_tasks_give_no_messages(spark, sf001, run_dir, scratch):
    assert scoring.scoring_run(spark, sf001, as_of=0, model_run=run_dir, target=scratch).count() == 0
    assert scoring.published_run(spark, scratch) is not None


def test_without_a_model_the_run_fails_and_trains_none(spark, scratch):
    with pytest.raises(models.NoModelError):
        scoring.scoring_run(spark, f"{scratch}/data", target=scratch)
    with pytest.raises(models.NoModelError):
        models.newest_model(spark, f"{scratch}/data")
    assert scoring.published_run(spark, scratch) is None


def test_a_failing_step_publishes_nothing(spark, sf001, run_dir, scratch, monkeypatch):
    def broken(*_):
        raise OSError("no space left")

    monkeypatch.setattr(scoring.messages, "eta_block_messages", broken)
    with pytest.raises(OSError):
        scoring.scoring_run(spark, sf001, model_run=run_dir, target=scratch)
    assert scoring.published_run(spark, scratch) is None


def test_conditions_count_as_a_whole(spark, sf0001):
    usual = extracts.custom_extract(spark, sf0001)
    for extra in ("taskid % 2 = 0 or taskid % 2 = 1", "true"):
        same = extracts.custom_extract(spark, sf0001, conditions=(extra, *reversed(extracts.COMPLETED_ANALYSIS)))
        assert sorted(map(str, same.collect())) == sorted(map(str, usual.collect()))
    halves = [extracts.custom_extract(spark, sf0001, window=Window(45, offset)).count() for offset in (0, 45)]
    assert sum(halves) == usual.count() > 0
    with pytest.raises(ValueError, match="unknown table"):
        extracts.custom_extract(spark, sf0001, table="tasks")
    with pytest.raises(ValueError, match="no column owner"):
        extracts.custom_extract(spark, sf0001, columns=("taskid", "owner"))
