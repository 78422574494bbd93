"""The corpus pipeline: from raw documents to token ids, in five stages.

Every stage is a function of (spark, docs, data_dir) and returns a DataFrame.
``run`` writes each stage's result as Parquet and reads it again for the next
one, so a lost executor or a restart costs one stage at most. Columns may be
null in every stage, and further columns of the documents pass through all
stages but the last, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm import bpe, mixing, near_duplicates, quality, secrets
from xdrlens.runtime import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels.

    Null and empty texts have too few words and go. Repeated rows share their fate.
    """
    return quality.keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is alike in 80% of its five-word shingles.

    Of repeated rows one stays. Texts without words are like no other and stay.
    """
    return near_duplicates.drop_near_duplicates(docs)


def secret_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask; null and empty texts stay as they are."""
    return secrets.redact_secrets(docs, secrets.train_ratios(docs))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or dropped at random to the target weights of their sources.

    A null source is a source of its own. Repeated rows get the same number of copies.
    """
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenization(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids of each document (little-endian, 32 bits), and whether decoding them gives the text back.

    Null and empty texts have no ids. Every row is encoded, repeated ones too.
    """
    tokens = bpe.tokenize_documents(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.select(
        "doc_id", "lang", "source", (F.octet_length("_ids") / 4).cast("long").alias("n_tokens"), F.col("_ids").alias("ids"),
        (F.col("_decoded") == F.coalesce("text", F.lit(""))).alias("reversible"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicate_removal),
    ("secrets", secret_redaction),
    ("mixing", source_mixing),
    ("tokens", tokenization),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; intermediate tables go to the checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
