"""Category domains and the 14-slot feature encoding of the duration model.

A categorical value is encoded as its 0-based position among the feature's
distinct non-null training values in code-point order; null and unseen values
share the extra index ``n`` (the domain size). The two numeric features are
parsed as doubles with null and 'None' as 0.0, and any other text fails the
job naming the column and value.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskcast.config import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from taskcast.functions.numeric import DECIMAL

INDEX_SUFFIX = "_idx"
NUMERIC_SUFFIX = "_num"


def _long_form(df: DataFrame, features=CATEGORICAL_FEATURES, keep=()) -> DataFrame:
    """(keep..., feature, value) rows, one per input row and categorical feature."""
    return df.select(*keep, *features).unpivot(list(keep), list(features), "feature", "value")


def category_domains(training: DataFrame, features=CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, value, idx): distinct non-null training values ranked in code-point order."""
    values = _long_form(training, features).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy("value")
    return values.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def category_arity(spark: SparkSession, domains: DataFrame, features=CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, slot, arity): domain size plus one slot for null or unseen values."""
    slots = spark.createDataFrame(
        [(f, FEATURES.index(f)) for f in features], "feature string, slot int"
    )
    sizes = domains.groupBy("feature").agg(F.count("*").alias("_n"))
    return slots.join(sizes, "feature", "left").select(
        "feature", "slot", (F.coalesce(F.col("_n"), F.lit(0)) + 1).cast("int").alias("arity")
    )


def domain_labels(domains: DataFrame, features=CATEGORICAL_FEATURES) -> dict[str, list[str]]:
    """Per feature, its values in index order.

    Domains are bounded by the categories the tasks use (not by the row count),
    so they are brought to the driver to build the indexer, as a fitted
    ``StringIndexer`` would do.
    """
    rows = (
        domains.groupBy("feature")
        .agg(F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("v"))
        .select("feature", F.col("v.value").alias("values"))
        .collect()
    )
    found = {r["feature"]: list(r["values"]) for r in rows}
    return {f: found.get(f, []) for f in features}


def numeric_sql(name: str) -> str:
    """SQL for one numeric feature: null/'None' -> 0.0, numbers parsed, other text fails."""
    return (
        f"CASE WHEN {name} IS NULL OR {name} = 'None' THEN 0.0D "
        f"WHEN {name} RLIKE '{DECIMAL}' THEN try_cast({name} AS DOUBLE) "
        f"ELSE CAST(raise_error(concat('non-numeric value in {name}: ''', {name}, '''')) AS DOUBLE) END"
    )


def encoding_stages(labels: dict[str, list[str]]):
    """Pipeline stages turning the 14 text features (and duration) into label + features.

    The indexers are built from the domain labels, so training and every later
    scoring run that reloads the same domain table use identical indices; the
    indexer outputs carry nominal metadata with n + 1 values, which the tree
    learners read as the features' arity.
    """
    # One indexer per feature: a multi-column indexer model sizes the
    # "unseen" slot of every column by another column's label count.
    indexers = [
        StringIndexerModel.from_labels(
            labels[c], inputCol=c, outputCol=c + INDEX_SUFFIX, handleInvalid="keep"
        )
        for c in labels
    ]
    numeric = ", ".join(f"{numeric_sql(n)} AS {n}{NUMERIC_SUFFIX}" for n in NUMERIC_FEATURES)
    prepare = SQLTransformer(
        statement=(
            f"SELECT *, {numeric}, coalesce(CAST(duration AS DOUBLE), 0.0D) AS label FROM __THIS__"
        )
    )
    slots = [f + (NUMERIC_SUFFIX if f in NUMERIC_FEATURES else INDEX_SUFFIX) for f in FEATURES]
    assembler = VectorAssembler(inputCols=slots, outputCol="features", handleInvalid="error")
    return [*indexers, prepare, assembler]


def value_counts(training: DataFrame, features=CATEGORICAL_FEATURES) -> DataFrame:
    """Training rows per (feature, value) including null, with the share of all rows."""
    counts = _long_form(training, features).groupBy("feature", "value").agg(
        F.count("*").alias("n_rows")
    )
    total = F.sum("n_rows").over(Window.partitionBy("feature"))
    return counts.withColumn("share", F.col("n_rows") / total)


def unseen_categories(
    training: DataFrame, scoring: DataFrame, features=CATEGORICAL_FEATURES
) -> DataFrame:
    """Scoring-set values never seen in the same training column, with row and task counts."""
    seen = _long_form(training, features).where(F.col("value").isNotNull()).distinct()
    new = _long_form(scoring, features, keep=("taskid",)).where(F.col("value").isNotNull())
    unseen = new.join(seen, ["feature", "value"], "left_anti")
    return unseen.groupBy("feature", "value").agg(
        F.count("*").alias("n_rows"), F.count_distinct("taskid").alias("n_tasks")
    )


def domain_lines(domains: DataFrame) -> DataFrame:
    """One 'feature,v0,v1,...' line per feature with values in index order, unquoted."""
    per = domains.groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("v")
    )
    return per.select(
        "feature",
        F.concat_ws(",", F.col("feature"), F.array_join(F.col("v.value"), ",")).alias("line"),
        F.size("v").cast("int").alias("n_values"),
    )


def parse_domain_lines(lines: DataFrame) -> DataFrame:
    """(feature, idx, value) from domain lines, splitting at every comma like the line reader."""
    parts = F.split(F.col("value"), ",", -1)
    rows = lines.select(parts.alias("_p")).where(F.size("_p") > 1)
    return rows.select(
        F.get(F.col("_p"), 0).alias("feature"),
        F.posexplode(F.slice(F.col("_p"), 2, F.size("_p") - 1)).alias("idx", "value"),
    ).select("feature", F.col("idx").cast("int").alias("idx"), "value")
