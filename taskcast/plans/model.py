"""Duration models: a random forest (default) or gradient-boosted trees over 14 features.

The whole model is one ``pyspark.ml`` pipeline -- indexer with the learned
domains, numeric coercion, vector assembly, regressor -- so it is trained,
saved, reloaded and applied as a unit and rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskcast.config import BoostedParams, ForestParams
from taskcast.functions.numeric import safe_ratio
from taskcast.plans.features import category_domains, domain_labels, encoding_stages


class TooFewRowsError(ValueError):
    """The training set cannot hold the bins its largest categorical feature needs."""


def regressor(params: ForestParams | BoostedParams, max_bins: int):
    if isinstance(params, ForestParams):
        return RandomForestRegressor(
            numTrees=params.num_trees,
            maxDepth=params.max_depth,
            maxBins=max_bins,
            seed=params.seed,
            impurity="variance",
            featureSubsetStrategy="auto",
            maxMemoryInMB=params.max_memory_mb,
            cacheNodeIds=params.cache_node_ids,
            checkpointInterval=10,
        )
    return GBTRegressor(
        maxIter=params.max_iter,
        maxDepth=params.max_depth,
        maxBins=max_bins,
        stepSize=params.step_size,
        lossType="squared",
        seed=params.seed,
        checkpointInterval=10,
    )


# Training rows are dealt to so many partitions at least, and to more once each
# would hold over ROWS_PER_PARTITION. Both are fixed, since the partitioning
# decides which rows the trees draw: another cluster must grow the same trees.
TRAINING_PARTITIONS = 8
ROWS_PER_PARTITION = 200_000


def fit_duration_model(
    training: DataFrame,
    params: ForestParams | BoostedParams = ForestParams(),
    partitions: int | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Learn domains from ``training`` and fit the pipeline; returns (model, domains).

    Rows are hash-partitioned by task id, to a count that follows from the row
    count alone (or is given), and sorted within partitions, so the same data
    and seed give the same trees on any cluster. Bins are max(configured, largest arity) so every category
    gets its own bin.
    """
    domains = category_domains(training)
    labels = domain_labels(domains)
    largest = max(len(v) + 1 for v in labels.values())
    max_bins = max(params.max_bins, largest)
    n_rows = training.count()
    if n_rows < largest:
        raise TooFewRowsError(
            f"training set has {n_rows} rows but a categorical feature needs {largest} bins; "
            "use a longer window"
        )
    partitions = partitions or max(TRAINING_PARTITIONS, -(-n_rows // ROWS_PER_PARTITION))
    ordered = training.repartition(partitions, "taskid").sortWithinPartitions(*training.columns)
    encoding = encoding_stages(labels)
    # The learner passes over its rows more than once; kept, they are sorted and encoded only once.
    encoded = PipelineModel(stages=encoding).transform(ordered).select("label", "features").persist()
    try:
        fitted = regressor(params, max_bins).fit(encoded)
    finally:
        encoded.unpersist()
    return PipelineModel(stages=[*encoding, fitted]), domains


def save_model(fitted: PipelineModel, domains: DataFrame, home: str) -> None:
    """Persist the regressor and the domain table; the encoding is rebuilt from the domains.

    Saving only these two keeps a save to a handful of writes instead of one
    metadata job per pipeline stage, and the domain table is the single source
    of the category indices used at scoring time.
    """
    fitted.stages[-1].write().save(f"{home}/regressor")
    domains.write.mode("errorifexists").parquet(f"{home}/domains")


def load_saved_model(spark: SparkSession, home: str) -> PipelineModel:
    """Rebuild the pipeline from a saved regressor and its domain table."""
    meta = spark.read.text(f"{home}/regressor/metadata").first()[0]
    cls = GBTRegressionModel if "GBTRegressionModel" in meta else RandomForestRegressionModel
    regressor_model = cls.load(f"{home}/regressor")
    labels = domain_labels(spark.read.parquet(f"{home}/domains"))
    return PipelineModel(stages=[*encoding_stages(labels), regressor_model])


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Rows to score are small but pass through every tree, so partitions sized by
    bytes would leave all the work to a few tasks.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def score(model: PipelineModel, rows: DataFrame, keep=("taskid",)) -> DataFrame:
    """keep columns, label and prediction (ms) for every input row."""
    return model.transform(spread(rows)).select(*keep, "label", "prediction")


def encode(model: PipelineModel, rows: DataFrame, keep=("taskid", "submittime")) -> DataFrame:
    """The 14-slot feature vector (as array<double>) and label, using the model's encoding."""
    feats = PipelineModel(stages=model.stages[:-1]).transform(rows)
    return feats.select(*keep, "label", vector_to_array("features").alias("features"))


def with_errors(scored: DataFrame) -> DataFrame:
    """Signed error (label - prediction) and relative error (null when label is 0)."""
    err = F.col("label") - F.col("prediction")
    return scored.withColumn("error", err).withColumn("relative_error", safe_ratio(err, F.col("label")))


def error_summary(scored: DataFrame, keys=()) -> DataFrame:
    """n, label mean, RMSE, MAE and bias (mean label - prediction) per key."""
    err = F.col("label") - F.col("prediction")
    return scored.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("label").alias("label_mean"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )
