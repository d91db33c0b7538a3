"""Open-task reports: the backlog waiting for an ETA, overdue tasks, unscored tasks.

Each starts from the current row of every task request (latest update wins),
found with one partial aggregation keyed by task id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskcast.config import AS_OF_MS, DAY_MS, Window
from taskcast.functions.names import group_key, project_of, step_of
from taskcast.functions.params import with_parameters
from taskcast.operators.filters import in_window, is_open, name_prefix
from taskcast.operators.latest import latest_requests


def current_open_requests(requests: DataFrame) -> DataFrame:
    """Current request rows that are open and belong to the modelled task families."""
    return latest_requests(requests).where(is_open() & name_prefix())


def open_task_backlog(requests: DataFrame, as_of: int = AS_OF_MS) -> DataFrame:
    """Open tasks per project and status: count, oldest submit, mean age, last-day arrivals."""
    rows = current_open_requests(requests)
    return rows.groupBy(project_of("taskname").alias("project"), "status").agg(
        F.count("*").alias("n_tasks"),
        F.min("submit_time").alias("oldest_submit"),
        F.avg((F.lit(as_of) - F.col("submit_time")) / F.lit(3_600_000.0)).alias("mean_age_h"),
        F.count_if(F.col("submit_time") >= F.lit(as_of - DAY_MS)).alias("submitted_last_day"),
    )


def with_json_group_key(df: DataFrame, name: str = "group_key") -> DataFrame:
    """Add the threshold group key built from the JSON taskName and workingGroup.

    The parameters are decoded once into their own column first, so the JSON
    is parsed once per row for both keys.
    """
    decoded = with_parameters(df)
    task = F.col("_params").getItem("taskName")
    key = group_key(project_of(task), step_of(task), F.col("_params").getItem("workingGroup"))
    return decoded.withColumn(name, key).drop("_params")


def overdue_open_tasks(
    requests: DataFrame, thresholds: DataFrame, days: int = 30, as_of: int = AS_OF_MS
) -> DataFrame:
    """Open tasks of the last ``days`` whose age exceeds their group's threshold.

    Only rows that are open and recent themselves carry their JSON text into a
    shuffle. A task's newest row among them is its current one if the task is
    open and recent by its current row, which the narrow columns tell.
    """
    recent = in_window("submit_time", Window(days, 0, as_of))
    open_tasks = current_open_requests(requests).where(recent).select("taskid")
    candidates = requests.where(is_open() & name_prefix() & recent)
    rows = latest_requests(candidates, with_parameters=True).join(open_tasks, "taskid", "left_semi")
    keyed = with_json_group_key(rows).select(
        "taskid",
        "group_key",
        ((F.lit(as_of) - F.col("submit_time")) / F.lit(1000)).cast("long").alias("age_s"),
    )
    j = keyed.join(thresholds.select("group_key", "threshold_s"), "group_key")
    return j.where(F.col("age_s") > F.col("threshold_s")).select(
        "taskid",
        "group_key",
        "age_s",
        "threshold_s",
        (F.col("age_s") - F.col("threshold_s")).alias("overdue_s"),
    )


def unscored_open_tasks(
    requests: DataFrame,
    scored_taskids: DataFrame,
    as_of: int = AS_OF_MS,
    oldest_days: int = 10,
    newest_days: int = 1,
) -> DataFrame:
    """Open tasks submitted between ``oldest_days`` and ``newest_days`` ago that no run scored."""
    window = Window(oldest_days - newest_days, newest_days, as_of)
    rows = current_open_requests(requests).where(in_window("submit_time", window))
    missing = rows.join(scored_taskids.select("taskid").distinct(), "taskid", "left_anti")
    return missing.select(
        "taskid",
        "submit_time",
        "status",
        ((F.lit(as_of) - F.col("submit_time")) / F.lit(1000)).cast("long").alias("age_s"),
    )


def threshold_etas(scoring: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Threshold-based ETA per scoring row: submit time plus its group's threshold.

    The group key is built from the scoring row's JSON-derived fields; rows
    whose key has no threshold keep a null threshold and ETA.
    """
    keyed = scoring.select(
        "taskid",
        "submittime",
        group_key("project", "productionstep", "workinggroup").alias("group_key"),
    )
    j = keyed.join(thresholds.select("group_key", "threshold_s"), "group_key", "left")
    eta = F.expr("(submittime + 1000 * threshold_s) div 1000")
    return j.select("taskid", "submittime", "group_key", "threshold_s", eta.alias("eta_s"))



def threshold_coverage(scoring: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per project, how many scoring rows have a threshold for their group key."""
    keyed = scoring.select(
        "project", group_key("project", "productionstep", "workinggroup").alias("group_key")
    )
    j = keyed.join(thresholds.select("group_key", "threshold_s"), "group_key", "left")
    return j.groupBy("project").agg(
        F.count("*").alias("n_rows"),
        F.count("threshold_s").alias("with_threshold"),
        (F.count("threshold_s") / F.count("*")).alias("coverage"),
    )
