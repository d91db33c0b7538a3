"""The four prepared datasets: threshold, training/test, scoring and backtest sets.

Every source is filtered on its own time column, status and name prefix
before the join (the filters reach the Parquet scan), the JSON parameters are
decoded and cut to the used keys before the join, and the joins are inner
equi-joins on the task id, so repeated ids multiply rows exactly as the
extraction recipe does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskcast.config import (
    BACKTEST_WINDOW,
    DAY_MS,
    FEATURES,
    PARAMETER_KEYS,
    SCORING_WINDOW,
    TEST_WINDOW,
    THRESHOLD_WINDOW,
    TRAINING_WINDOW,
    Window,
)
from taskcast.functions.names import project_of, step_of
from taskcast.functions.params import extract_parameters, with_parameters
from taskcast.operators.filters import extract

THRESHOLD_COLUMNS = ("project", "productionstep", "workinggroup", "duration")
TRAINING_COLUMNS = ("taskid", "duration") + FEATURES
SCORING_COLUMNS = ("taskid", "submittime", "duration") + FEATURES
BACKTEST_COLUMNS = (
    "taskid",
    "duration",
    "durationttcr",
    "durationttcj",
    "project",
    "productionstep",
)


def threshold_set(runs: DataFrame, window: Window = THRESHOLD_WINDOW, conditions=()) -> DataFrame:
    """Completed production runs in the window with group fields and run time (ms).

    Zero and negative durations are kept; working-group text is copied as is.
    """
    kept = extract(runs, "starttime", window, "completed", ("starttime", "endtime"), conditions)
    return kept.select(
        project_of("taskname").alias("project"),
        step_of("taskname").alias("productionstep"),
        F.col("workinggroup"),
        (F.col("endtime") - F.col("starttime")).alias("duration"),
    )


def _request_features(requests: DataFrame, with_name: bool, *more: Column) -> DataFrame:
    """Task id, times and ``more`` columns plus the JSON parameters the model reads, decoded once."""
    skip = () if with_name else ("taskname",)
    kept = requests.select("taskid", "submit_time", "updated_time", *more, "task_parameters")
    decoded = with_parameters(kept)
    return decoded.select(*kept.columns[:-1], *extract_parameters("_params", PARAMETER_KEYS, skip))


def training_set(
    requests: DataFrame,
    production: DataFrame,
    runs: DataFrame,
    window: Window = TRAINING_WINDOW,
    conditions=(),
    period_days: int | None = None,
) -> DataFrame:
    """Run duration and the 14 task attributes of completed production tasks.

    Project and step come from the run table's name, the other features from
    the request JSON and the production output formats. With ``period_days``,
    the window falls into periods of that length, numbered back from its end in
    column ``period``, and the rows are those of a set for each period alone.
    """

    def period(column: str):
        number = F.floor((F.lit(window.hi - 1) - F.col(column)) / ((period_days or window.days) * DAY_MS))
        return number.cast("int").alias("period")

    req = extract(requests, "start_time", window, "completed", (), conditions)
    req = _request_features(req, False, period("start_time")).drop("submit_time", "updated_time")
    prod = extract(production, "start_time", window, "completed", (), conditions).select(
        "taskid", period("start_time"), F.col("output_formats").alias("outputformats")
    )
    run = extract(
        runs, "starttime", window, "completed", ("starttime", "endtime"), conditions
    ).select(
        "taskid",
        period("starttime"),
        (F.col("endtime") - F.col("starttime")).alias("duration"),
        project_of("taskname").alias("project"),
        step_of("taskname").alias("productionstep"),
    )
    if period_days is None:
        req, prod, run = (side.drop("period") for side in (req, prod, run))
        return req.join(prod, "taskid").join(run, "taskid").select(*TRAINING_COLUMNS)
    on = ["taskid", "period"]
    return req.join(prod, on).join(run, on).select("period", *TRAINING_COLUMNS)


def test_set(
    requests: DataFrame,
    production: DataFrame,
    runs: DataFrame,
    window: Window = TEST_WINDOW,
    conditions=(),
) -> DataFrame:
    """The training recipe over its own (held-out) window."""
    return training_set(requests, production, runs, window, conditions)


def scoring_set(
    requests: DataFrame,
    production: DataFrame,
    window: Window = SCORING_WINDOW,
    conditions=(),
) -> DataFrame:
    """Open production tasks submitted in the window, with age and 14 attributes.

    The age (updated minus submit time) fills the label slot and is never a
    feature. Project and step come from the JSON ``taskName``, while the
    prefix filter reads the table's ``taskname`` column.
    """
    req = _request_features(
        extract(requests, "submit_time", window, "open", (), conditions), with_name=True
    )
    prod = extract(production, "submit_time", window, "open", (), conditions).select(
        "taskid", F.col("output_formats").alias("outputformats")
    )
    joined = req.join(prod, "taskid")
    return joined.select(
        "taskid",
        F.col("submit_time").alias("submittime"),
        (F.col("updated_time") - F.col("submit_time")).alias("duration"),
        project_of("taskname").alias("project"),
        step_of("taskname").alias("productionstep"),
        *FEATURES[2:],
    )


def backtest_rows(
    production: DataFrame,
    runs: DataFrame,
    window: Window = BACKTEST_WINDOW,
    conditions=(),
) -> DataFrame:
    """Actual run time beside both stored estimates, as longs (ms).

    Estimates are measured from submit time, the actual from start time.
    """
    prod = extract(
        production,
        "submit_time",
        window,
        "completed",
        ("ttcr_timestamp", "ttcj_timestamp"),
        conditions,
    ).select(
        "taskid",
        (F.col("ttcr_timestamp") - F.col("submit_time")).alias("durationttcr"),
        (F.col("ttcj_timestamp") - F.col("submit_time")).alias("durationttcj"),
        project_of("taskname").alias("project"),
        step_of("taskname").alias("productionstep"),
    )
    run = extract(
        runs, "creationdate", window, "completed", ("starttime", "endtime"), conditions
    ).select("taskid", (F.col("endtime") - F.col("starttime")).alias("duration"))
    return prod.join(run, "taskid").select(*BACKTEST_COLUMNS)


def backtest_text(rows: DataFrame) -> DataFrame:
    """All six backtest columns as text, sorted by the task id compared as text."""
    return rows.select(*[F.col(c).cast("string").alias(c) for c in BACKTEST_COLUMNS]).orderBy(
        "taskid"
    )


def backtest_lines(text_rows: DataFrame) -> DataFrame:
    """One tab-separated line per row, nulls as empty fields, unquoted, in task-id text order."""
    return text_rows.orderBy("taskid").select(
        F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in BACKTEST_COLUMNS]).alias(
            "value"
        )
    )
