"""Jobs that judge models on later tasks: ranges around ETAs, weekly drift, choice of settings."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskcast.config import AS_OF_MS, DAY_MS, FEATURES, ForestParams, Window
from taskcast.functions.numeric import completion_seconds
from taskcast.jobs.models import model_home, saved_model, train_model
from taskcast.operators.quantiles import exact_percentiles
from taskcast.plans import datasets, model
from taskcast.sources.storage import ensure_checkpoint_dir, latest_version, new_run_dir, write_parquet
from taskcast.sources.tables import TaskTables


def _forest(spark: SparkSession, data_dir: str, kind: str, window: Window) -> str:
    """Run folder of the forest of this kind trained on ``window``; trains it if there is none."""
    params = ForestParams()
    return latest_version(spark, model_home(spark, data_dir, kind, window, params), prefix="m") or train_model(
        spark, data_dir, kind, window=window, params=params
    )


def error_ranges(earlier: DataFrame, later: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """(productionstep, low, high, coverage) for every step of either table, and a row for all other steps.

    Both tables hold productionstep and error. ``low`` and ``high`` are exact
    percentiles of a step's earlier errors; a step without any, and the row with
    ``other`` set, take those of all rows. ``coverage`` is the share of the step's
    later errors inside its range, null if it has none.
    """
    names = ["low", "high"]
    by_step = exact_percentiles(earlier, ["productionstep"], "error", [low, high], names).select("productionstep", *names)
    overall = exact_percentiles(earlier.withColumn("all", F.lit(0)), ["all"], "error", [low, high], names).select(*(F.col(n).alias(f"any_{n}") for n in names))
    steps = earlier.select("productionstep").union(later.select("productionstep")).distinct().withColumn("other", F.lit(False))
    steps = steps.union(steps.sparkSession.range(1).select(F.lit(None).cast("string"), F.lit(True)))  # steps in neither table
    e, s = by_step.alias("e"), steps.alias("s")
    known = s.join(e, F.col("e.productionstep").eqNullSafe(F.col("s.productionstep")) & ~F.col("s.other"), "left")
    known = known.join(F.broadcast(overall), how="left").select("s.productionstep", "s.other", *(F.coalesce(f"e.{n}", f"any_{n}").alias(n) for n in names))
    k, r = known.alias("k"), later.alias("r")
    inside = r.join(k.where("not other"), F.col("r.productionstep").eqNullSafe(F.col("k.productionstep"))).select("r.productionstep", F.col("r.error").between(F.col("low"), F.col("high")).alias("held"))
    held = inside.groupBy("productionstep").agg(F.avg(F.col("held").cast("double")).alias("coverage")).alias("h")
    return k.join(held, F.col("h.productionstep").eqNullSafe(F.col("k.productionstep")) & ~F.col("k.other"), "left").select("k.productionstep", "k.other", "k.low", "k.high", "h.coverage")


def eta_ranges(spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS) -> DataFrame:
    """ETA of each open task with the earliest and latest time that earlier errors suggest.

    A forest trained on tasks that ended their window 60 days ago is judged on the
    30 days after it: per production step, nine tenths of its errors lie between
    the bounds. ``coverage`` says how many of the last 30 days' tasks they held.
    """
    fitted = saved_model(spark, _forest(spark, data_dir, "ranges", Window(180, 60, as_of)))
    t = TaskTables(spark, data_dir)
    # Both months from one scan: period 0 is the last one, 1 the one before.
    tested = datasets.training_set(t.requests, t.production, t.runs, Window(60, 0, as_of), period_days=30)
    errors = model.with_errors(model.score(fitted, tested, keep=("period", "productionstep"))).select("period", "productionstep", "error")
    errors = spark.read.parquet(write_parquet(errors, new_run_dir(spark, "errors")))
    ranges = error_ranges(errors.where("period = 1"), errors.where("period = 0"))
    ranges = spark.read.parquet(write_parquet(ranges, new_run_dir(spark, "ranges")))

    rows = model.score(fitted, datasets.scoring_set(t.requests, t.production, Window(1, 0, as_of)), keep=("taskid", "submittime", "productionstep"))
    s, r = rows.alias("s"), ranges.where("not other").alias("r")
    joined = s.join(r, F.col("s.productionstep").eqNullSafe(F.col("r.productionstep")), "left")
    others = ranges.where("other").select(F.col("low").alias("any_low"), F.col("high").alias("any_high"))
    joined = joined.join(F.broadcast(others))  # one row
    eta = lambda *errors: completion_seconds("submittime", F.col("prediction") + (F.coalesce(*errors) if errors else F.lit(0.0)))
    found = joined.select(
        "taskid", "submittime", F.col("s.productionstep").alias("productionstep"), "coverage",
        eta().alias("eta_s"), eta("low", "any_low").alias("earliest_s"), eta("high", "any_high").alias("latest_s"),
    )
    best = found.groupBy("taskid").agg(F.max(F.struct("submittime", "eta_s", "latest_s", "earliest_s", "productionstep", "coverage")).alias("w"))
    return best.select("taskid", "w.productionstep", "w.eta_s", "w.earliest_s", "w.latest_s", "w.coverage")


def model_drift_by_week(spark: SparkSession, data_dir: str, weeks: int = 26, as_of: int = AS_OF_MS) -> DataFrame:
    """Held-out error of one saved forest in each of the weeks after its training.

    ``baseline_rmse`` is the error of always predicting the mean run time of the
    training rows. A week without tasks has n = 0 and no errors.
    """
    run = _forest(spark, data_dir, "drift", Window(180, 7 * weeks, as_of))
    mean = spark.read.parquet(f"{run}/training").agg(F.avg(F.coalesce(F.col("duration").cast("double"), F.lit(0.0)))).first()[0]
    t = TaskTables(spark, data_dir)
    # One scan: each table's rows carry the number of their week, and join within it.
    tested = datasets.training_set(t.requests, t.production, t.runs, Window(7 * weeks, 0, as_of), period_days=7)
    scored = model.score(saved_model(spark, run), tested, keep=("period",))
    root_mean_square = lambda error: F.sqrt(F.avg(error * error))
    errors = scored.groupBy("period").agg(
        F.count("*").alias("n"), root_mean_square(F.col("label") - F.col("prediction")).alias("rmse"), root_mean_square(F.col("label") - F.lit(mean)).alias("baseline_rmse")
    )
    start = F.lit(as_of) - 7 * (F.col("id") + 1) * DAY_MS
    return spark.range(weeks).join(errors, F.col("id") == F.col("period"), "left").select(start.alias("week_start"), F.coalesce("n", F.lit(0)).alias("n"), "rmse", "baseline_rmse")


def missing_feature_impact(spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS) -> DataFrame:
    """Held-out error of one forest with all features, and with each of them missing everywhere.

    The forest isn't trained again: rows are encoded once, and a missing feature
    is its slot of the vector set to what null becomes there.
    """
    fitted = saved_model(spark, _forest(spark, data_dir, "ablation", Window(180, 90, as_of)))
    t = TaskTables(spark, data_dir)
    test = datasets.test_set(t.requests, t.production, t.runs, Window(90, 0, as_of))
    test = spark.read.parquet(write_parquet(test, new_run_dir(spark, "test")))
    nothing = spark.range(1).select(F.col("id").alias("taskid"), *(F.lit(None).cast("string").alias(c) for c in ("duration", *FEATURES)))
    missing = F.array(*map(F.lit, model.encode(fitted, nothing, keep=()).first().features))

    slots = F.explode(F.sequence(F.lit(-1), F.lit(len(FEATURES) - 1)))  # -1 leaves the row as it is
    rows = model.encode(fitted, model.spread(test), keep=()).withColumn("slot", slots)
    changed = F.transform("features", lambda x, i: F.when(i == F.col("slot"), F.get(missing, i)).otherwise(x))
    scored = fitted.stages[-1].transform(rows.select("slot", "label", array_to_vector(changed).alias("features")))
    errors = {r.slot: r for r in model.error_summary(scored, keys=("slot",)).collect()}  # a row for each feature
    nulls = test.agg(*(F.avg(F.col(f).isNull().cast("double")).alias(f) for f in FEATURES)).first()
    n, rmse = (errors[-1].n, errors[-1].rmse) if errors else (0, None)
    result = [(f, n, nulls[f], rmse, errors[k].rmse if errors else None) for k, f in enumerate(FEATURES)]
    return spark.createDataFrame(result, "feature string, n long, null_share double, rmse double, rmse_without double")


def model_vs_stored_estimates(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS, target: str | None = None, force: bool = False
) -> DataFrame:
    """A new forest and both estimates stored in production, judged on the same past tasks.

    Each task's run time and its three estimates are written as a table.
    """
    fitted = saved_model(spark, _forest(spark, data_dir, "contender", Window(180, 28, as_of)))
    t = TaskTables(spark, data_dir)
    known = ("submit_time", "ttcr_timestamp", "ttcj_timestamp")
    stored = t.production.dropna(subset=list(known)).groupBy("taskid").agg(F.max(F.struct(*known)).alias("p"))  # rows of a task are copies
    rows = datasets.test_set(t.requests, t.production, t.runs, Window(14, 14, as_of)).join(stored, "taskid")
    estimates = {
        "thresholds": F.col("p.ttcr_timestamp") - F.col("p.submit_time"),
        "stored_model": F.col("p.ttcj_timestamp") - F.col("p.submit_time"),
        "new_model": F.col("prediction"),
    }
    scored = fitted.transform(model.spread(rows)).select("taskid", "duration", *(e.cast("double").alias(name) for name, e in estimates.items()))
    scored = spark.read.parquet(write_parquet(scored, target or new_run_dir(spark, "estimates"), force))

    def measured(name: str) -> DataFrame:
        error = (F.col(name) - F.col("duration")) / 1000
        hit = F.avg((F.col(name) >= F.col("duration")).cast("double"))
        return scored.agg(F.lit(name).alias("estimate"), F.count("*").alias("n"), F.avg(F.abs(error)).alias("mae_s"), F.sqrt(F.avg(error * error)).alias("rmse_s"), hit.alias("hit_rate"))

    first, second, third = map(measured, estimates)
    return first.union(second).union(third)


class NoTestRowsError(ValueError):
    """There are no later tasks to judge the candidates by."""


def select_model(
    spark: SparkSession,
    data_dir: str,
    days: tuple[int, ...] = (90, 180, 360),
    depths: tuple[int, ...] = (8, 12),
    test_days: int = 14,
    as_of: int = AS_OF_MS,
) -> DataFrame:
    """Compare training windows and tree depths on the latest tasks, then train and save the best.

    Candidates end their training where the test begins. The one of least RMSE is
    chosen, then the shorter window, then the lower depth. It is trained again up
    to now and saved apart from other models: :func:`selected_model` gives its
    folder, which every scoring job takes as ``model_run``.
    """
    t, root = TaskTables(spark, data_dir), new_run_dir(spark, "model-choice")
    ensure_checkpoint_dir(spark)

    def written(window: Window, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(datasets.training_set(t.requests, t.production, t.runs, window), f"{root}/{name}"))

    test = written(Window(test_days, 0, as_of), "test")
    if test.isEmpty():
        raise NoTestRowsError(f"no completed task in the last {test_days} days")
    results = []
    for length in days:
        training = written(Window(length, test_days, as_of), f"training-{length}")
        n_train = training.count()
        for depth in depths:
            fitted, _ = model.fit_duration_model(training, replace(ForestParams(), max_depth=depth))
            errors = model.error_summary(model.score(fitted, test)).first()
            results.append((errors.rmse, length, depth, n_train, errors.n, errors.mae))
    best = min(results)
    train_model(spark, data_dir, "selected", selected_home(spark, data_dir, as_of), Window(best[1], 0, as_of), replace(ForestParams(), max_depth=best[2]))
    rows = [(length, depth, n_train, n_test, rmse, mae, (length, depth) == best[1:3]) for rmse, length, depth, n_train, n_test, mae in results]
    return spark.createDataFrame(rows, "days int, max_depth int, n_train long, n_test long, rmse double, mae double, chosen boolean")


def selected_home(spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS) -> str:
    """Where the winners of :func:`select_model` are saved, whatever their settings."""
    return model_home(spark, data_dir, "selected", Window(0, 0, as_of), ForestParams())


def selected_model(spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS) -> str | None:
    """Run folder of the newest model that :func:`select_model` saved, or None."""
    return latest_version(spark, selected_home(spark, data_dir, as_of), prefix="m")
