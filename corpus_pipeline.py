"""Prepare a training corpus: a fixed chain of stages, each written before the next reads it.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark passages go, the sources are mixed to their target weights, and
the mix is written as token-id files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskcast.llm import decontamination, jaccard_join, queries, source_mix, token_files, toxicity
from taskcast.llm.steps import documents, small_side, stored
from taskcast.sources.storage import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't reject."""
    chain = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), queries.CATEGORIES)
    return toxicity.without_category(docs, chain, "toxic")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near copies."""
    groups = jaccard_join.similar_groups(docs)
    copies = stored(groups.where("component_id <> doc_id").select("doc_id"), "copies")
    return docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    return source_mix.repeated(source_mix.mixed_copies(docs, preference=queries.length_preference(F.col("text"))))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token-id files of the mix, with one row for each document in them."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(docs, queries.vocabulary(), folder, queries.END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
