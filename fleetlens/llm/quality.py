"""Text quality from compression: a text is good if good text helps to compress it.

Two zstandard dictionaries hold samples of good and of bad labelled text. Every
text is compressed with each, in pieces that all start afresh from the
dictionary, for later in a long piece the text's own content serves the matches.
The difference of the sizes over all pieces, per byte of the text and relative to
their sum, is turned into the probability of a good text by a logistic curve
fitted to labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import fold, labelled_texts, stored
from fleetlens.sources.tables import read_table


#: Bytes that are compressed at a time, about the length of a common text.
PIECE_BYTES = 2048


class QualityModel(NamedTuple):
    """The fitted model."""

    good: bytes
    bad: bytes
    #: Intercept and slopes of the logistic curve.
    curve: np.ndarray
    level: int


def _compressors(good: bytes, bad: bytes, level: int) -> list[zstandard.ZstdCompressor]:
    made = []
    for sample in (good, bad):
        kind = zstandard.DICT_TYPE_RAWCONTENT
        # A dictionary needs at least eight bytes.
        dictionary = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=kind)
        dictionary.precompute_compress(level=level)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, level=level, write_content_size=False))
    return made


def size_differences(texts: list[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """For each text, how much larger it gets with the bad sample than with the good one.

    The first column is per byte of the text, the second relative to both sizes.
    """
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        pieces = [data[at : at + PIECE_BYTES] for at in range(0, max(1, len(data)), PIECE_BYTES)]
        good, bad = (sum(len(c.compress(piece)) for piece in pieces) for c in compressors)
        out[i] = (bad - good) / max(1, len(data)), (bad - good) / (bad + good)
    return out


def logistic_curve(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-4, steps: int = 30) -> np.ndarray:
    """Intercept and slopes of a logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (labels - p) - ridge * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), gradient)
    return weights


def _apply(curve: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] + features @ curve[1:], -30, 30)))


def fit_quality(
    labelled: DataFrame, sample_bytes: int = 1 << 18, piece: int = 1000, curve_texts: int = 20_000, level: int = 6,
) -> QualityModel:
    """Fit the model to ``labelled`` rows of ``text`` and ``quality`` (0 or 1; rows with a null are left out).

    Each dictionary holds pieces of ``piece`` characters, from a random place of
    each text, until it has ``sample_bytes``. The curve is fitted to at most
    ``curve_texts`` other texts. Both samples are drawn by a hash of the text, and
    texts that repeat exactly count once. Without labelled texts every score is 0.5.
    """
    draw = F.xxhash64("text", F.lit(5))
    texts = labelled.where("text IS NOT NULL AND quality IS NOT NULL").select(
        draw.alias("draw"), F.col("quality").cast("int").alias("quality"), "text"
    )
    texts = texts.withColumn("half", F.pmod("draw", F.lit(2)))
    place = F.pmod(F.shiftright("draw", 8), F.greatest(F.length("text") - piece + 1, F.lit(1))) + 1
    pieces = texts.where("half = 0").select("draw", "quality", F.substring("text", place.cast("int"), F.lit(piece)).alias("piece"))
    pieces = stored(pieces.groupBy("draw").agg(F.first("quality").alias("quality"), F.first("piece").alias("piece")), "pieces")
    samples = []
    for quality in (1, 0):
        # Texts may be short, so more are fetched than would fill the dictionary with whole pieces.
        rows = pieces.where(F.col("quality") == quality).orderBy("draw").limit(4 * sample_bytes // piece).collect()
        samples.append("\n".join(r["piece"] for r in rows).encode("utf-8", "replace")[-sample_bytes:])
    good, bad = samples

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(good, bad, level)
        for batch in batches:
            found = size_differences(batch.column("text").to_pylist(), compressors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array(found[:, 0]), pa.array(found[:, 1])], ["quality", "per_byte", "relative"]
            )

    chosen = texts.where("half = 1").select("draw").distinct().orderBy("draw").limit(curve_texts)
    chosen = texts.join(chosen, "draw").dropDuplicates(["draw"]).select("quality", "text")
    rows = chosen.mapInArrow(measure, "quality int, per_byte double, relative double").toPandas()
    curve = logistic_curve(rows[["per_byte", "relative"]].to_numpy(float), rows["quality"].to_numpy(float)) if len(rows) else np.zeros(3)
    return QualityModel(good, bad, curve, level)


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability (0 to 1) that a text is good.

    Null and empty texts show no difference and score where the curve crosses zero.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: QualityModel = shared.value
        compressors = _compressors(fitted.good, fitted.bad, fitted.level)
        for batch in batches:
            found = _apply(fitted.curve, size_differences(batch.column("text").to_pylist(), compressors))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, score double")


def good_documents(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: QualityModel = shared.value
        compressors = _compressors(fitted.good, fitted.bad, fitted.level)
        for batch in batches:
            found = _apply(fitted.curve, size_differences(batch.column("text").to_pylist(), compressors))
            yield batch.filter(pa.array(found >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def fitted_on_landed(documents: DataFrame, spark: SparkSession, base_dir: str, most_labels: int = 30_000) -> QualityModel:
    """The model learnt from about ``most_labels`` landed labels outside the held-out fifth, with the texts of ``documents``."""
    labels = read_table(spark, base_dir, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "quality")
    return fit_quality(labelled_texts(documents, labels, most_labels))


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every landed document, learnt from the labelled ones outside the held-out fifth."""
    documents = read_table(spark, base_dir, "documents")
    scores = quality_scores(documents, fitted_on_landed(documents, spark, base_dir))
    return scores.select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
