"""Corpus queries: each applies one operator, with production settings, to its whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskcast.llm import (
    decontamination,
    fill_in_middle,
    jaccard_join,
    language_model,
    lexical_search,
    license_scan,
    line_dedup,
    secret_scan,
    sequence_packing,
    source_mix,
    token_files,
    toxicity,
    vector_search,
)
from taskcast.llm.steps import documents
from taskcast.sources.storage import new_run_dir

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
#: For packed sequences: a byte-level vocabulary, the id that ends a document, and the sequences' length.
BYTE_VOCABULARY, BYTE_END, SEQUENCE_TOKENS = "byte_bpe_50k.json", 2, 1024
#: What the labels table judges, in the order of the classifier chain.
CATEGORIES = ("quality", "toxic")


def vocabulary(name: str = VOCABULARY) -> str:
    """The text of a tokenizer file in the folder TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token-id files and list every document as read back from them."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(documents(spark, data_dir), vocabulary(), folder, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that the document holds."""
    return decontamination.contained_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of every document and whether it is rejected as toxic."""
    docs = documents(spark, data_dir)
    chain = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), CATEGORIES)
    return toxicity.category_probabilities(docs, chain).withColumn("rejected", F.col("p_toxic") >= toxicity.REJECTED)


def length_preference(text: Column) -> Column:
    """Fragments of under 200 characters are half as likely to be drawn as other texts."""
    return F.when(F.length(text) < 200, 0.5).otherwise(1.0)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    mixed = source_mix.mixed_copies(documents(spark, data_dir), preference=length_preference(F.col("text")))
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken, "row.source", "copies")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many go because other documents repeat them, and a digest of the rest."""
    kept = line_dedup.without_repeated_lines(documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or whose notices it holds."""
    return license_scan.license_notices(documents(spark, data_dir)).drop("notices")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return vector_search.nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("id") % 100 == 0, k=10)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document."""
    return secret_scan.find_secrets(documents(spark, data_dir), secret_scan.word_ranks(vocabulary()))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of every text; a tenth of the documents, by checksum of their ids, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.text_scores(documents(spark, data_dir), held_out)


def middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-middle training, and of the original rebuilt from it."""
    return fill_in_middle.digests(fill_in_middle.fill_in_middle(fill_in_middle.frame_file(documents(spark, data_dir)))).withColumnRenamed("id", "doc_id")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.ranked(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document, or each piece of a long one, lies in training sequences of 1024 tokens."""
    pieces = sequence_packing.token_pieces(documents(spark, data_dir), vocabulary(BYTE_VOCABULARY), BYTE_END, SEQUENCE_TOKENS)
    return sequence_packing.packed(pieces, SEQUENCE_TOKENS)
