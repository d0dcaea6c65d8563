"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it has written and keeps the columns of
``documents``; the last returns pieces of documents with their place in a
sequence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stylepulse.llm.decontamination import drop_leaks
from stylepulse.llm.jaccard import keep_one_of_each
from stylepulse.llm.packing import pack_documents
from stylepulse.llm.quality import keep_good
from stylepulse.llm.secrets import redact_secrets
from stylepulse.llm.tokens import default_vocabulary
from stylepulse.session import shared_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the web policy rejects; missing and empty texts are too short and go."""
    return keep_good(docs, "web-1")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates; texts without words have none, so all of them stay."""
    return keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark; missing and empty texts stay."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def secret_scan(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts by their kind; missing and empty texts stay as they are."""
    return redact_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into sequences; ``ids`` holds each piece's tokens, for a missing or empty text its end id alone."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_scan),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; every stage's result is kept as a table in the shared work folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_work_dir(spark)}/llm/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
