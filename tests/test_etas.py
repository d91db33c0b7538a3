"""Prediction-line parsing, per-task ETA rules, run merging and messages."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from taskcast.jobs.etas import merge_runs
from taskcast.sources.storage import read_dataset
from taskcast.operators.messages import eta_block_messages, eta_messages, threshold_message
from taskcast.plans.etas import current_etas, latest_eta_per_task, parse_prediction_lines

LINES = "line_id long, run_time long, line string"


def test_parse_skips_comma_free_lines(spark):
    # Made-up scoring output: exponent and fixed decimals, plus comment and blank lines.
    rows = [
        (1, 10, "5,1706745600000,3.6E7"),
        (2, 10, "6,1706745600000.0,36000000.0"),
        (3, 10, ""),
        (4, 10, " "),
        (5, 10, "#written by scorer"),
        (6, 10, "junk"),
    ]
    got = parse_prediction_lines(spark.createDataFrame(rows, LINES)).orderBy("line_id").collect()
    assert [(r.line_id, r.taskid, r.submittime, r.prediction) for r in got] == [
        (1, 5, 1706745600000.0, 3.6e7),
        (2, 6, 1706745600000.0, 3.6e7),
    ]


@pytest.mark.parametrize("bad", ["1,2", "1,2,3,4", "x,2,3", "1,two,3", "1.5,2,3"])
def test_malformed_line_fails_the_job(spark, bad):
    df = spark.createDataFrame([(1, 10, bad)], LINES)
    with pytest.raises(Exception, match="malformed prediction line"):
        parse_prediction_lines(df).collect()


@pytest.mark.parametrize("bad", ["1,2,NaN", "1,2,Infinity", "1,2,5d", "1,0x10p1,5"])
def test_only_decimal_numbers_pass_even_when_rows_are_counted(spark, bad):
    lines = spark.createDataFrame([(1, 10, bad)], LINES)
    with pytest.raises(Exception, match="malformed prediction line"):
        parse_prediction_lines(lines).count()


def test_latest_eta_tie_rules(spark):
    # (submittime, eta_s) of (1, 9), (2, 4), (2, 5) gives 5; the older run is ignored.
    rows = [
        (1, 20, "7,1000,8000"),
        (2, 20, "7,2000,2000"),
        (3, 20, "7,2000,3000"),
        (4, 10, "7,9000,9000000"),
        (5, 20, "8,1706745600000,3600999.9"),
    ]
    got = {r.taskid: r.eta_s for r in latest_eta_per_task(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {7: 5, 8: 1706749200}


def test_merge_runs_is_idempotent_and_resumes(spark, scratch):
    rows = [
        (1, 10, "1,1000,1000"),
        (2, 10, "2,1000,1000"),
        (3, 20, "1,1000,5000"),
        (4, 30, "3,1000,1000"),
        (5, 30, "1,1000,9000"),
    ]
    lines = spark.createDataFrame(rows, LINES)
    target = f"{scratch}/etas"
    first = merge_runs(spark, lines.where(F.col("run_time") <= 20), target)
    assert {r.taskid: (r.eta_s, r.run_time, r.n_runs) for r in first.collect()} == {
        1: (6, 20, 2),
        2: (2, 10, 1),
    }
    # Resuming with all lines applies only run 30; re-running changes nothing.
    for _ in range(2):
        final = merge_runs(spark, lines, target)
        got = {r.taskid: (r.eta_s, r.run_time, r.n_runs) for r in final.collect()}
        assert got == {1: (10, 30, 3), 2: (2, 10, 1), 3: (2, 30, 1)}
    batch = {r.taskid: (r.eta_s, r.run_time, r.n_runs) for r in current_etas(lines).collect()}
    assert batch == got
    # An older run and late lines of a merged run count as in a fresh merge.
    late = spark.createDataFrame([(6, 5, "4,1000,1000"), (7, 20, "2,1000,3000"), (8, 30, "1,2000,9000")], LINES)
    merged = merge_runs(spark, late, target)
    assert sorted(merged.collect()) == sorted(current_etas(lines.union(late)).collect())


def test_messages_parse_to_the_expected_maps(spark):
    etas = spark.createDataFrame([(1, 7), (2, 5)], "taskid long, eta_s long")
    (msg,) = [json.loads(r.message) for r in eta_messages(etas, "u").collect()]
    assert msg["action"] == "set_ttcj" and msg["owner"] == "u"
    assert isinstance(msg["body"], str)
    assert json.loads(msg["body"]) == {"ttcj_dict": {"1": 7, "2": 5}}

    (blk,) = [json.loads(r.message) for r in eta_block_messages(etas, 3).collect()]
    assert blk["process_id"] == 3 and json.loads(blk["body"]) == {"1": 7, "2": 5}
    for pid in (None, 0):
        (blk,) = [json.loads(r.message) for r in eta_block_messages(etas, pid).collect()]
        assert "process_id" not in blk

    th = spark.createDataFrame([("a", 7), ("b", 5)], "group_key string, threshold_s long")
    (m,) = [json.loads(r.message) for r in threshold_message(th, "u").collect()]
    assert m["action"] == "set_ttcr" and json.loads(m["body"]) == {"ttcr_dict": {"a": 7, "b": 5}}


def test_messages_buckets_and_empty_input(spark):
    etas = spark.createDataFrame([(1, 7), (2, 5), (-3, 1)], "taskid long, eta_s long")
    out = {r.bucket: json.loads(json.loads(r.message)["body"])["ttcj_dict"] for r in eta_messages(etas, "u", 2).collect()}
    assert out == {0: {"2": 5}, 1: {"1": 7, "-3": 1}}
    empty = etas.where("false")
    assert eta_messages(empty, "u").count() == 0
    assert threshold_message(spark.createDataFrame([], "group_key string, threshold_s long"), "u").count() == 0


def test_published_etas_equal_latest_run(spark, sf001, scratch):
    from taskcast.jobs import etas as eta_jobs

    out = eta_jobs.publish_etas(spark, sf001, owner="ops", buckets=3, target=f"{scratch}/m")
    merged = {}
    for r in read_dataset(spark, f"{scratch}/m", fmt="text").collect():
        msg = json.loads(r.value)
        assert msg["action"] == "set_ttcj" and msg["owner"] == "ops"
        merged.update(json.loads(msg["body"])["ttcj_dict"])
    want = {str(r.taskid): r.eta_s for r in eta_jobs.latest_eta_per_task(spark, sf001).collect()}
    assert merged == want and out.count() <= 3
