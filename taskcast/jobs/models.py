"""Model jobs: train, save, reload, evaluate and score the duration models.

Models of one kind trained on one data folder with one set of
settings live in ``<work>/taskcast/models/<kind>-<digest>``; each training run
writes a fresh folder ``m<time>-<id>`` below it holding ``training/`` (the rows
it was fitted on), ``regressor/`` (the tree ensemble), ``domains/`` (the
category domain table from which the encoding stages are rebuilt) and later
``eval/`` versions, and commits it with a ``_COMMITTED`` marker once the save
is complete. Jobs that need a model load the newest committed run or train
one; a retrain never touches an earlier run.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskcast.config import (
    SCORING_WINDOW,
    TEST_WINDOW,
    TRAINING_WINDOW,
    BoostedParams,
    ForestParams,
    Window,
)
from taskcast.functions.numeric import completion_seconds
from taskcast.plans import datasets, features, model
from taskcast.sources.storage import (
    ensure_checkpoint_dir,
    latest_version,
    mark_done,
    new_run_dir,
    version_name,
    work_root,
    write_parquet,
)
from taskcast.sources.tables import TaskTables
from taskcast.sources.text import write_lines

PARAMS = {"forest": ForestParams(), "boosted": BoostedParams()}
# Models already loaded or trained in this process, by model folder.
_LOADED: dict[str, PipelineModel] = {}
# Bumped whenever the saved pipeline's layout changes, so older saves are not reused.
MODEL_LAYOUT = 5


def model_home(spark: SparkSession, data_dir: str, kind: str, window: Window = TRAINING_WINDOW, params=None) -> str:
    """Folder of the models trained with these settings on the data folder ``data_dir``.

    New files in the folder don't change it: scoring keeps the newest saved
    model until training runs again. Each ``kind`` has folders of its own.
    """
    key = f"{MODEL_LAYOUT}|{data_dir.rstrip('/')}|{kind}|{window.as_of}|{params or PARAMS[kind]}|{window}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{work_root(spark)}/taskcast/models/{kind}-{digest}"


def _training_rows(spark: SparkSession, data_dir: str, run: str, window: Window) -> DataFrame:
    """Build the training set and keep it beside the model it trains."""
    t = TaskTables(spark, data_dir)
    rows = datasets.training_set(t.requests, t.production, t.runs, window)
    rows.write.mode("errorifexists").parquet(f"{run}/training")
    return spark.read.parquet(f"{run}/training")


def train_model(
    spark: SparkSession, data_dir: str, kind: str = "forest", home: str | None = None,
    window: Window = TRAINING_WINDOW, params: ForestParams | BoostedParams | None = None,
) -> str:
    """Fit and save a model in a new run folder; returns that folder.

    The run becomes the current model only when its save is complete, so a
    failed fit or save leaves the previous model in place.
    """
    home = home or model_home(spark, data_dir, kind, window, params)
    run = f"{home}/{version_name('m')}"
    ensure_checkpoint_dir(spark)
    training = _training_rows(spark, data_dir, run, window)
    fitted, domains = model.fit_duration_model(training, params or PARAMS[kind])
    model.save_model(fitted, domains, run)
    mark_done(spark, run)
    # The in-memory model is exactly what was saved; reuse it instead of re-reading.
    _LOADED[run] = fitted
    return run


def load_model(spark: SparkSession, data_dir: str, kind: str = "forest", run: str | None = None) -> tuple[PipelineModel, str]:
    """The model saved in ``run``, or the newest committed one for this data folder.

    Trains a model if the folder has none. Returns the pipeline and its run folder.
    """
    run = run or latest_version(spark, model_home(spark, data_dir, kind), prefix="m") or train_model(spark, data_dir, kind)
    return saved_model(spark, run), run


class NoModelError(FileNotFoundError):
    """A job that must not train found no saved model."""


def newest_model(spark: SparkSession, data_dir: str, kind: str = "forest") -> str:
    """Run folder of the newest model that training saved for this data folder; never trains one."""
    run = latest_version(spark, model_home(spark, data_dir, kind), prefix="m")
    if run is None:
        raise NoModelError(f"no saved {kind} model for {data_dir}; train one or name its run folder")
    return run


def saved_model(spark: SparkSession, run: str) -> PipelineModel:
    """The model saved in the run folder ``run``."""
    if run not in _LOADED:
        _LOADED[run] = model.load_saved_model(spark, run)
    return _LOADED[run]


def _fit_on_training(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    run = train_model(spark, data_dir, kind)
    return model.score(_LOADED[run], spark.read.parquet(f"{run}/training"))


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default random forest; return its fit on the training rows."""
    return _fit_on_training(spark, data_dir, "forest")


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the gradient-boosted alternative; return its fit on the training rows."""
    return _fit_on_training(spark, data_dir, "boosted")


def _test_rows(spark: SparkSession, data_dir: str, window: Window = TEST_WINDOW) -> DataFrame:
    t = TaskTables(spark, data_dir)
    return datasets.test_set(t.requests, t.production, t.runs, window)


def _scoring_rows(spark: SparkSession, data_dir: str, window: Window = SCORING_WINDOW) -> DataFrame:
    t = TaskTables(spark, data_dir)
    return datasets.scoring_set(t.requests, t.production, window)


def evaluate_model(spark: SparkSession, data_dir: str, kind: str = "forest") -> DataFrame:
    """Score the held-out test set with the saved model; rows with signed errors.

    The evaluation rows are written under the model's ``eval`` folder.
    """
    fitted, run = load_model(spark, data_dir, kind)
    rows = model.with_errors(model.score(fitted, _test_rows(spark, data_dir)))
    return spark.read.parquet(write_parquet(rows, f"{run}/eval", force=True))


def train_with_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fresh forest, then evaluate it on the test set at once."""
    run = train_model(spark, data_dir, "forest")
    rows = model.with_errors(model.score(_LOADED[run], _test_rows(spark, data_dir)))
    return spark.read.parquet(write_parquet(rows, f"{run}/eval"))


def generate_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None, force: bool = False,
    window: Window = SCORING_WINDOW, model_run: str | None = None,
) -> DataFrame:
    """Predict each open task's run time and write 'taskid,submittime,prediction' lines."""
    fitted, _ = load_model(spark, data_dir, run=model_run)
    scored = model.score(fitted, _scoring_rows(spark, data_dir, window), keep=("taskid", "submittime"))
    scored = scored.select("taskid", "submittime", "prediction")
    write_lines(prediction_lines(scored), output or new_run_dir(spark, "output"), force)
    return scored


def prediction_lines(scored: DataFrame) -> DataFrame:
    """Scored rows as 'taskid,submittime,prediction' text."""
    fields = (F.col(c).cast("string") for c in ("taskid", "submittime", "prediction"))
    return scored.select(F.concat_ws(",", *fields).alias("value"))


def completion_times(fitted: PipelineModel, scoring: DataFrame) -> DataFrame:
    """One ETA per task: greatest submit time, then greatest ETA, among its scored rows."""
    scored = model.score(fitted, scoring, keep=("taskid", "submittime"))
    eta = scored.select("taskid", "submittime", completion_seconds("submittime", "prediction").alias("eta_s"))
    best = eta.groupBy("taskid").agg(F.max(F.struct("submittime", "eta_s")).alias("_w"))
    return best.select("taskid", "_w.eta_s")


def _predict(spark: SparkSession, data_dir: str, window: Window, target: str | None, force: bool, model_run: str | None):
    fitted, _ = load_model(spark, data_dir, run=model_run)
    run = new_run_dir(spark, "predictions")
    used = write_parquet(_scoring_rows(spark, data_dir, window), f"{run}/input")
    etas = completion_times(fitted, spark.read.parquet(used))
    return spark.read.parquet(write_parquet(etas, target or f"{run}/etas", force))


def predict_completion(
    spark: SparkSession, data_dir: str, target: str | None = None, force: bool = False,
    window: Window = SCORING_WINDOW, model_run: str | None = None,
) -> DataFrame:
    """ETA of every open task submitted in the last day, written as a table."""
    return _predict(spark, data_dir, window, target, force, model_run)


def predict_open_backlog(
    spark: SparkSession, data_dir: str, target: str | None = None, force: bool = False,
    window: Window = Window(30), model_run: str | None = None,
) -> DataFrame:
    """ETA of every open task of the last 30 days, written as a table."""
    return _predict(spark, data_dir, window, target, force, model_run)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows encoded into the model's 14-slot vector with the training domains."""
    fitted, _ = load_model(spark, data_dir)
    return model.encode(fitted, _scoring_rows(spark, data_dir))


def _domains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaskTables(spark, data_dir)
    return features.category_domains(datasets.training_set(t.requests, t.production, t.runs))


def category_domains(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Learn the 12 categorical domains from the training set and save them as a table."""
    target = target or new_run_dir(spark, "domains")
    return spark.read.parquet(write_parquet(_domains(spark, data_dir), target))


def category_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories each categorical feature can take: domain size plus one."""
    return features.category_arity(spark, _domains(spark, data_dir))


def coerce_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows' memory count and priority as doubles (null/'None' -> 0.0)."""
    t = TaskTables(spark, data_dir)
    rows = datasets.training_set(t.requests, t.production, t.runs)
    return rows.select(
        "taskid",
        F.expr(features.numeric_sql("ramcount")).alias("ramcount"),
        F.expr(features.numeric_sql("priority")).alias("priority"),
    )


def feature_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per categorical feature value, nulls included, with shares."""
    t = TaskTables(spark, data_dir)
    return features.value_counts(datasets.training_set(t.requests, t.production, t.runs))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring-set category values the training set never had, per feature."""
    t = TaskTables(spark, data_dir)
    return features.unseen_categories(
        datasets.training_set(t.requests, t.production, t.runs),
        datasets.scoring_set(t.requests, t.production),
    )


def _export_lines(spark: SparkSession, data_dir: str, target: str | None) -> tuple[DataFrame, str]:
    lines = features.domain_lines(_domains(spark, data_dir))
    target = target or new_run_dir(spark, "domain_lines")
    # One small file: one line per categorical feature.
    path = write_lines(lines.orderBy("feature").select(F.col("line").alias("value")).coalesce(1), target)
    return lines, path


def export_domain_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Domains as 'feature,v0,v1,...' lines in index order, written as one text file."""
    return _export_lines(spark, data_dir, target)[0]


def reload_domain_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported domain lines read back the way the line reader splits them."""
    _, path = _export_lines(spark, data_dir, None)
    return features.parse_domain_lines(spark.read.text(path))


def forest_vs_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE, MAE and bias of the forest and the boosted model."""
    test = spark.read.parquet(write_parquet(_test_rows(spark, data_dir), new_run_dir(spark, "test")))
    outs = []
    for kind in ("forest", "boosted"):
        fitted, _ = load_model(spark, data_dir, kind)
        outs.append(model.error_summary(model.score(fitted, test)).select(
            F.lit(kind).alias("model"), "n", "rmse", "mae", "bias"
        ))
    return outs[0].unionByName(outs[1])


def model_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the saved forest against predicting the training mean."""
    fitted, home = load_model(spark, data_dir)
    scored = model.score(fitted, _test_rows(spark, data_dir))
    # The constant predictor: one scalar, the mean training label.
    train_mean = spark.read.parquet(f"{home}/training").agg(
        F.avg(F.coalesce(F.col("duration").cast("double"), F.lit(0.0)))
    ).first()[0]
    err = F.col("label") - F.col("prediction")
    base = F.col("label") - F.lit(train_mean if train_mean is not None else 0.0)
    out = scored.agg(
        F.count("*").alias("n"),
        F.avg("label").alias("label_mean"),
        F.stddev_pop("label").alias("label_stddev"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )
    return out.withColumn("beats_baseline", F.col("rmse") < F.col("baseline_rmse"))


def model_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out errors of the saved forest per project and production step."""
    fitted, _ = load_model(spark, data_dir)
    scored = model.score(fitted, _test_rows(spark, data_dir), keep=("project", "productionstep"))
    return model.error_summary(scored, keys=("project", "productionstep"))

