"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept.  ``run`` writes
every stage's result as Parquet to the shared working folder and goes on from
there, so a stage that fails does not repeat earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import jaccard_join, mixing, packing, quality, secret_scan
from shoplens.session import scratch_path


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length column, if there is one, for texts that have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with other names for all columns but id and text, and the columns that bring the names back.

    Operators add columns of their own, which would replace those of the same name.
    """
    names = {c: f"_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, among them those with a null or empty text.

    Repeated rows are judged each.
    """
    apart, columns = _set_aside(docs)
    return quality.judged(apart).where("kept").select(columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates; texts without words are one class.

    Of repeated rows one stays, and rows without an id stay.
    """
    return jaccard_join.without_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every row stays."""
    apart, columns = _set_aside(docs)
    found = secret_scan.scan(apart, secret_scan.default_ranks())
    return _measured(found.withColumn("text", F.col("redacted")).select(columns))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources meet their target shares."""
    return _measured(mixing.mixed(docs))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of related text."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
