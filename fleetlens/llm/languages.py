"""Language of texts by multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import fold
from fleetlens.sources.tables import read_table

#: Trigrams are hashed to so many buckets.
BUCKETS = 1 << 15
#: The answer for texts without letters.
UNKNOWN = "und"
#: Every letter is part of three trigrams, so their evidence counts by a third.
OVERLAP = 3


class LanguageModel(NamedTuple):
    """The fitted model: languages, and the log-probability of each bucket (rows) in each (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every trigram around a letter, for all texts in a row, and where each text's begin.

    Texts are lower-cased. Characters other than letters are all one, the mark of
    a word's end, so numbers and punctuation say nothing about the language.
    """
    lowered = [f" {t.lower()} " if t else "" for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(codes):
        return np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
    letters = np.where(_letters()[codes], codes, 0)
    middle = np.flatnonzero(letters)
    value = (letters[middle - 1] * np.uint32(0x9E3779B1)) ^ (letters[middle] * np.uint32(0x85EBCA77)) + (
        letters[middle + 1] * np.uint32(0xC2B2AE3D)
    )
    value = (value ^ (value >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    bounds = np.searchsorted(middle, np.cumsum([0, *map(len, lowered)]))
    return (value >> np.uint32(17)).astype(np.int64), bounds


def _groups(texts: list[str | None], most: int = 1 << 20) -> Iterator[list[str | None]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > most:
            yield texts[start:i]
            start, size = i, 0
        size += len(text or "")
    if texts[start:]:
        yield texts[start:]


def fit_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count the trigrams of all rows of ``text`` and ``lang``; rows with a null are left out.

    The model has one column per language code and a fixed number of buckets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                by_language.setdefault(language, []).append(text)
            for language, texts in by_language.items():
                total = counts.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
                for group in _groups(texts):
                    total += np.bincount(trigrams(group)[0], minlength=BUCKETS)
        for language, total in counts.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(total[found])],
                ["lang", "bucket", "n"],
            )

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string").alias("lang"))
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.full((BUCKETS, len(languages)), smoothing)
    table[counts["bucket"].to_numpy(int), np.searchsorted(languages, counts["lang"].to_numpy(str)) if len(counts) else []] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def language_of(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's probability) of every document.

    Null texts and texts without a letter are ``und`` with score 0, as is every text
    if the model knows no language. Ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = shared.value
        for batch in batches:
            names, scores = [], []
            for group in _groups(batch.column("text").to_pylist()):
                buckets, bounds = trigrams(group)
                some = np.flatnonzero(np.diff(bounds))
                if not len(some) or not languages:
                    names += [UNKNOWN] * len(group)
                    scores += [0.0] * len(group)
                    continue
                sums = np.add.reduceat(table[buckets], bounds[some], axis=0, dtype=np.float64) / OVERLAP
                likely = np.exp(sums - sums.max(axis=1, keepdims=True))
                best = likely.argmax(axis=1)
                found = {i: (languages[b], 1 / s) for i, b, s in zip(some.tolist(), best.tolist(), likely.sum(axis=1).tolist(), strict=True)}
                names += [found.get(i, (UNKNOWN, 0.0))[0] for i in range(len(group))]
                scores += [found.get(i, (UNKNOWN, 0.0))[1] for i in range(len(group))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every landed document, learnt from those outside the held-out quarter."""
    documents = read_table(spark, base_dir, "documents")
    model = fit_languages(documents.where(fold("doc_id", 4) != 2).select("text", "lang"))
    return language_of(documents, model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
