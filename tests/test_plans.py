"""Physical plans: filters reach the Parquet scan, columns are pruned, no Python rows."""

from __future__ import annotations

from taskcast.jobs import etas, models, reports, thresholds
from taskcast.plans import datasets
from taskcast.sources.tables import TaskTables


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_projection_reach_the_scan(spark, sf001):
    t = TaskTables(spark, sf001)
    plan = _plan(datasets.training_set(t.requests, t.production, t.runs))
    assert plan.count("StringStartsWith(taskname,data)") == 3
    assert "In(status, [done,finished])" in plan
    assert "GreaterThanOrEqual(start_time," in plan and "LessThan(starttime," in plan
    # task_runs is read with only the five columns the recipe needs.
    assert "ReadSchema: struct<taskid:bigint,taskname:string,status:string,starttime:bigint,endtime:bigint>" in plan


def test_json_is_parsed_once_per_row(spark, sf001):
    t = TaskTables(spark, sf001)
    plan = _plan(datasets.scoring_set(t.requests, t.production))
    assert plan.count("from_json(") == 1


def test_no_python_evaluation_in_plans(spark, sf001):
    frames = [
        thresholds.duration_quantiles(spark, sf001),
        reports.parameter_key_inventory(spark, sf001),
        reports.status_disagreement(spark, sf001),
        etas.eta_revisions(spark, sf001),
        models.encode_features(spark, sf001),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_percentiles_aggregate_partially_and_start_no_job(spark, sf001):
    from taskcast.plans.thresholds import duration_thresholds

    runs = TaskTables(spark, sf001).runs
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    df = duration_thresholds(runs)
    assert jobs() == before
    jvm = df.sparkSession.sparkContext._jvm
    tree = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    # The tree prints the final aggregate, then the shuffle, then the map-side partial.
    assert "partial_sum" in tree
    assert tree.rindex("partial_sum") > tree.index("Exchange hashpartitioning")


def test_percentiles_scan_their_input_once(spark, sf001):
    from taskcast.plans.thresholds import duration_quantiles, duration_thresholds, threshold_history

    runs = TaskTables(spark, sf001).runs
    jvm = spark.sparkContext._jvm
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reuse before it runs
    try:
        for job in (duration_thresholds, duration_quantiles, threshold_history):
            tree = jvm.PythonSQLUtils.explainString(job(runs)._jdf.queryExecution(), "simple")
            assert tree.count("FileScan") == 1 and "ReusedExchange" in tree, job.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_newest_run_is_filtered_in_the_scan(spark, sf001):
    assert "EqualTo(run_time," in _plan(etas.latest_eta_per_task(spark, sf001))
