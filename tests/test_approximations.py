"""Approximate reports stay within their stated error bounds on the test tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from taskcast.functions.names import project_of
from taskcast.jobs import reports, thresholds
from taskcast.plans.datasets import threshold_set
from taskcast.sources.tables import TaskTables


def test_distinct_users_within_five_percent(spark, sf001):
    got = {r.project: (r.n_rows, r.users) for r in reports.approx_distinct_users(spark, sf001).collect()}
    req = TaskTables(spark, sf001).requests
    exact = (
        req.select(
            project_of("taskname").alias("project"),
            F.from_json("task_parameters", "map<string,string>")["userName"].alias("u"),
        )
        .groupBy("project")
        .agg(F.count("*").alias("n"), F.count_distinct("u").alias("d"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        n_rows, users = got[r.project]
        assert n_rows == r.n
        assert abs(users - r.d) <= 0.05 * r.d


def test_approx_thresholds_rank_bound(spark, sf001):
    got = {r.group_key: (r.threshold_s, r.n) for r in thresholds.approx_duration_thresholds(spark, sf001).collect()}
    rows = threshold_set(TaskTables(spark, sf001).runs).collect()
    groups = {}
    for r in rows:
        key = ".".join("None" if v is None else v for v in (r.project, r.productionstep, r.workinggroup))
        groups.setdefault(key, []).append(r.duration / 1000.0)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        t, count = got[key]
        assert count == n
        lo = math.trunc(vals[math.floor(0.94 * (n - 1))])
        hi = math.trunc(vals[math.ceil(0.96 * (n - 1))])
        assert lo <= t <= hi, key
