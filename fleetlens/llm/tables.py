"""Row keys and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_path

#: One word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: The ASCII white space characters that part words.
SPACES = " \t\n\x0b\f\r"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    The result has no lineage, and its size is known to the planner, which then
    broadcasts it only where it is small enough.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drawn(df: DataFrame, most: int, *columns: str) -> DataFrame:
    """About ``most`` rows of ``df``, or all if there are fewer, drawn by a hash of ``columns``."""
    steps = 1 << 40
    share = min(1.0, most / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(*[F.col(c) for c in columns], F.lit(11)), F.lit(steps)) < F.lit(int(share * steps)))


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """The rows of ``labels`` with the ``text`` of their document, for about ``most`` of them.

    The ids are drawn first, so only the texts that are needed are ever moved, however
    many documents and labels there are.
    """
    ids = stored(drawn(labels.where("doc_id IS NOT NULL"), most, "doc_id"), "labelled-ids")
    return stored(documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id"), "labelled-texts")


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's own content; rows that repeat exactly share it."""
    return F.xxhash64(*[F.col(c) for c in columns])


def words(text: str) -> Column:
    """The words of a text column. Splitting at one character is several times faster than at a pattern."""
    spaced = F.col(text)
    for space in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def fold(id_column: str, folds: int) -> Column:
    """The CRC-32 of a row's id, as text, modulo ``folds``; null without an id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
