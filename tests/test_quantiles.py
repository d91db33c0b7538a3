"""Exact percentiles agree with NumPy and with Spark's aggregate, including a skewed hot group."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskcast.functions.numeric import whole_seconds
from taskcast.operators.quantiles import approx_percentile, exact_percentiles

PROBS = [0.0, 0.5, 0.9, 0.95, 0.99, 1.0]
NAMES = ["p0", "p50", "p90", "p95", "p99", "p100"]


def _data():
    rng = random.Random(7)
    rows = []
    # A hot group holding most rows with a wide value range, plus small groups,
    # a null key, repeated values and negative durations.
    for _ in range(3000):
        rows.append(("hot", rng.randint(-5_000, 90_000_000)))
    for g in range(30):
        for _ in range(rng.randint(1, 40)):
            rows.append((f"g{g}", rng.choice([0, 1000, 1000, rng.randint(-100, 10**7)])))
    rows += [(None, 5), (None, 7), ("one", 7900), ("neg", -1900)]
    return rows


def _expected(rows):
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v / 1000.0)
    return {k: (len(v), [float(np.percentile(v, p * 100)) for p in PROBS]) for k, v in groups.items()}


def test_exact_percentiles_match_numpy(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, v long")
    out = exact_percentiles(df, ["k"], "v", PROBS, NAMES, transform=lambda c: c / 1000.0)
    got = {r.k: (r.n, [r[n] for n in NAMES]) for r in out.collect()}
    want = _expected(rows)
    assert set(got) == set(want)
    for k, (n, vals) in want.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(vals, rel=1e-12, abs=1e-9), k


def test_threshold_examples(spark):
    rows = [("a", 10000), ("a", 20000), ("a", 30000), ("a", 40000), ("b", 7900), ("c", -1900)]
    df = spark.createDataFrame(rows, "k string, v long")
    out = exact_percentiles(df, ["k"], "v", [0.95], ["p"], lambda c: c / 1000.0)
    got = {r.k: r.t for r in out.select("k", whole_seconds(F.col("p")).alias("t")).collect()}
    assert got == {"a": 38, "b": 7, "c": -1}


def test_approx_percentile_rank_bound(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, v long").withColumn("x", F.col("v") / 1000.0)
    out = approx_percentile(df, ["k"], F.col("x"), 0.95, "p").collect()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v / 1000.0)
    for r in out:
        vals = sorted(groups[r.k])
        n = len(vals)
        lo = vals[int(np.floor(0.94 * (n - 1)))]
        hi = vals[int(np.ceil(0.96 * (n - 1)))]
        assert lo <= r.p <= hi


def test_weighted_counts_equal_repeated_rows(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, v long")
    counts = df.groupBy("k", "v").count()
    a = exact_percentiles(df, ["k"], "v", PROBS, NAMES, lambda c: c / 1000.0)
    b = exact_percentiles(counts, ["k"], "v", PROBS, NAMES, lambda c: c / 1000.0, weight="count")
    assert {r.k: tuple(r) for r in a.collect()} == {r.k: tuple(r) for r in b.collect()}


def test_same_doubles_as_the_aggregate(spark):
    df = spark.createDataFrame(_data(), "k string, v long")
    a = exact_percentiles(df, ["k"], "v", PROBS, NAMES, lambda c: c / 1000.0)
    b = df.groupBy("k").agg(F.count("v").alias("n"), F.percentile(F.col("v") / 1000.0, PROBS).alias("p"))
    assert {r.k: tuple(r)[1:] for r in a.collect()} == {r.k: (r.n, *r.p) for r in b.collect()}


def test_rows_count_in_each_group_they_belong_to(spark):
    rows = [("a", [1, 2], 10), ("a", [2], 10), ("a", [2, 3], 200_000), ("a", [], 5), (None, [1], 7), ("a", [1], None)]
    df = spark.createDataFrame(rows, "k string, m array<long>, v long")
    got = exact_percentiles(df, ["k"], "v", [0.5, 1.0], ["p50", "p100"], member_of="m").collect()
    assert sorted(tuple(r) for r in got if r.k) == [(1, "a", 1, 10.0, 10.0), (2, "a", 3, 10.0, 200_000.0), (3, "a", 1, 200_000.0, 200_000.0)]
    assert [tuple(r) for r in got if r.k is None] == [(1, None, 1, 7.0, 7.0)]


def test_lead_time_counts_tasks(spark):
    from taskcast.config import AS_OF_MS, DAY_MS
    from taskcast.plans.thresholds import lead_time_quantiles

    t, name = AS_OF_MS - DAY_MS, "mc25.1.x.simul.e1"
    production = spark.createDataFrame([(1, name, "done", t)] * 2, "taskid long, taskname string, status string, submit_time long")
    runs = spark.createDataFrame([(1, "done", t + 1000), (1, "done", t + 5000)], "taskid long, status string, endtime long")
    assert [tuple(r) for r in lead_time_quantiles(production, runs).collect()] == [("mc25", "simul", 1, 5.0, 5.0, 5.0)]


def test_history_expansion_matches_separate_refreshes(spark, sf001):
    from taskcast.config import Window
    from taskcast.plans.thresholds import duration_thresholds, threshold_history
    from taskcast.sources.tables import TaskTables

    runs = TaskTables(spark, sf001).runs
    as_of, period = 1798761600000, 3 * 86_400_000 + 3_600_000  # a period that is not whole days
    hist = threshold_history(runs, refreshes=4, days=5, as_of=as_of, period_ms=period)
    got = {(r.refresh_ms, r.group_key): r.threshold_s for r in hist.collect()}
    want = {}
    for k in range(4):
        t = as_of - k * period
        for r in duration_thresholds(runs, Window(5, 0, t)).collect():
            want[(t, r.group_key)] = r.threshold_s
    assert got == want
