"""Turn raw documents into token files for training, in five stages.

Low-quality documents go first, so that later stages have less to read; then one
document of each near-duplicate group stays, documents that hold benchmark items
go, sources are mixed to their target weights, and the rest is stored as token
ids. ``run`` writes what each stage returns and reads it back for the next one,
so a failed stage can be repeated from its stored input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.decontamination import drop_leaks
from refinery.llm.near_duplicates import near_duplicates
from refinery.llm.quality_classifier import keep_good, train_quality_model
from refinery.llm.source_mixing import repeat_documents
from refinery.llm.token_files import read_token_files, write_token_files
from refinery.session import read_table, work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from ``labels``, doesn't reject."""
    return keep_good(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id.

    Rows that repeat both id and text stay once; documents without an id are only compared by text.
    """
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of ``benchmark``."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = repeat_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files; returns each stored document's place, length and checksum."""
    path = work_dir(spark, "training-tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
