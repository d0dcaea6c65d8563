"""The corpus operators over a folder of tables, one query each.

Each takes the session and the folder that holds ``documents.parquet`` and its
companions, and returns a row for each document (or piece, or hit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stylepulse.llm.alignment import align_tokenizers, default_piece_model
from stylepulse.llm.decontamination import find_test_items
from stylepulse.llm.jaccard import group_near_duplicates
from stylepulse.llm.licences import find_licences
from stylepulse.llm.packing import pack_documents
from stylepulse.llm.quality import rejected_by, rule_ledger
from stylepulse.llm.repeats import remove_repeats
from stylepulse.llm.secrets import BASE_KINDS, find_secrets
from stylepulse.llm.shards import balance_shards
from stylepulse.llm.token_files import read_token_files, write_token_files
from stylepulse.llm.tokens import default_vocabulary
from stylepulse.llm.toxicity import score_severity, train_on_labels

#: Shards that a corpus is dealt to.
N_SHARDS = 40
#: Ends a document in token files.
FILE_END_ID = 2
#: Ends a document in packed sequences of so many tokens.
PACK_END_ID, PACK_TOKENS = 0, 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and failure bits of every document, with the verdicts of the base and the web policy."""
    ledger = rule_ledger(_table(spark, tables_dir, "documents"))
    verdicts = [rejected_by(F.col("failures"), "base-1").alias("base_failed"), (~rejected_by(F.col("failures"), "web-1")).alias("kept")]
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(*first, *verdicts, *[c for c in ledger.columns if c not in first])


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in token files that were written and read back."""
    path = write_token_files(_table(spark, tables_dir, "documents"), default_vocabulary(), FILE_END_ID)
    return read_token_files(spark, path, with_ids=False)


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document's own text names; documents lie in no folder, so none inherits one."""
    found = find_licences(_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("string").alias("path"), "text"))
    return found.select(F.col("path").cast("long").alias("doc_id"), "licence", "cosine", "origin")


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, exactly or with a few edits."""
    return find_test_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot; shards are near equal in bytes."""
    placed = balance_shards(_table(spark, tables_dir, "documents"), N_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(_table(spark, tables_dir, "documents"), default_vocabulary(), PACK_END_ID, PACK_TOKENS).drop("ids")


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected severity of toxic language, by a model fitted on the labels."""
    docs = _table(spark, tables_dir, "documents")
    return score_severity(docs, train_on_labels(docs, _table(spark, tables_dir, "labels")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the base kinds, and all spans as text."""
    found = find_secrets(_table(spark, tables_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shingle count and group of near duplicates."""
    return group_near_duplicates(_table(spark, tables_dir, "documents"))


def linked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens in the two default vocabularies are linked, and how common the links are."""
    return align_tokenizers(_table(spark, tables_dir, "documents"), default_vocabulary(), default_piece_model())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, those in repeated passages, and a digest of the text without them."""
    kept = remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
