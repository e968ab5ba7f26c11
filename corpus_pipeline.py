"""The corpus pipeline: from landed documents to token ids, one stored table per stage.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` holds what the
stage before it kept and ``sf_dir`` is the folder of the landed tables. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.byte_pairs import encode_texts
from fleetlens.llm.line_templates import without_recurring_lines
from fleetlens.llm.mixing import mixed_documents
from fleetlens.llm.near_duplicates import without_near_duplicates
from fleetlens.llm.quality import fitted_on_landed, good_documents
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier does not reject."""
    return good_documents(docs, fitted_on_landed(docs, spark, sf_dir))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across them; ``n_chars`` follows the text."""
    cleaned = without_recurring_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document of the mix."""
    return encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_recurring_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix_to_targets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents, each to the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}-{uuid.uuid4().hex}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
