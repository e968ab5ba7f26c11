"""Toxicity of texts from their maximum-scoring passages.

Every word gets a score: the log-odds that it comes from a toxic text, with a
Dirichlet prior from the words of all labelled texts, less its standard error.
Inflected forms share evidence: a word also has a stem, its first letters, and takes
the higher of both scores. Only words with clear evidence score above zero; every other
word scores slightly below zero. One pass over a text then finds all its maximal
passages. Their significance follows from the extreme-value law of such passages in
clean text: a score S among n words is expected ``n * exp(-lambda * S)`` times by chance.
A word counts where it first occurs. Where words of a text come back in a later passage,
that passage is found as well, but needs more evidence, for the vocabulary of a text
repeats by nature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.shingles import NOT_ALPHANUMERIC, chunks, word_hashes
from fleetlens.llm.tables import fold, labelled_texts
from fleetlens.sources.tables import read_table


#: Characters of a word that make its stem.
STEM = 5
#: How much less likely by chance (in log-odds) a passage of repeated words must be.
REPEATED = 3.0


def words_and_stems(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words (first row) and their stems (second row), and where each text's words begin."""
    words, bounds = word_hashes(texts, NOT_ALPHANUMERIC)
    stems, _ = word_hashes(texts, NOT_ALPHANUMERIC, STEM)
    return np.stack([words, ~stems]), bounds


class ToxicWords(NamedTuple):
    """The fitted model."""

    #: Hashes of the words that score above zero, in order, and their scores.
    words: np.ndarray
    scores: np.ndarray
    #: The score of every other word, below zero.
    other: float
    #: Scale of the extreme-value law.
    scale: float
    #: Log-odds of a toxic text before it is read.
    prior: float


def word_evidence(labelled: DataFrame) -> DataFrame:
    """``(word, toxic, clean)``: in how many toxic and clean texts each word stands.

    Texts that repeat exactly count once. ``word`` is a 64-bit hash; the word 0
    counts the texts, and the word 1 the distinct words of all texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            found, owners, start = [], [], 0
            for group in chunks(batch.column("text").to_pylist()):
                hashes, bounds = words_and_stems(group)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    found.append(np.unique(hashes[:, a:b]))
                    owners.append(np.full(len(found[-1]), labels[start + i]))
                start += len(group)
            if not found:
                continue
            words, place = np.unique(np.concatenate(found), return_inverse=True)
            toxic = np.bincount(place, np.concatenate(owners), len(words)).astype(np.int64)
            clean = np.bincount(place, minlength=len(words)) - toxic
            words = np.concatenate((words.view(np.int64), [0, 1]))
            toxic = np.concatenate((toxic, [labels.sum(), toxic.sum()]))
            clean = np.concatenate((clean, [len(labels) - labels.sum(), clean.sum()]))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(toxic), pa.array(clean)], ["word", "toxic", "clean"])

    texts = labelled.groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    counts = texts.select("text", "toxic").mapInArrow(count, "word long, toxic long, clean long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_toxic_words(labelled: DataFrame, most_words: int = 50_000, prior_words: float = 1000.0, least_prior: float = 0.5) -> ToxicWords:
    """Fit the word scores to ``labelled`` rows of ``text`` and ``toxic`` (0 or 1; rows with a null are left out).

    ``prior_words`` is the weight of the prior in words. Each word gets at least
    ``least_prior`` texts of it on each side, so that the error of a word that stands
    in no clean text does not grow with the corpus. The model keeps the
    ``most_words`` highest scores, which bounds what is sent to the executors.
    Without toxic or without clean texts, no word scores above zero.
    """
    evidence = word_evidence(labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", F.col("toxic").cast("int"))).cache()
    totals = {r["word"]: (r["toxic"], r["clean"]) for r in evidence.where("word IN (0, 1)").collect()}
    toxic_texts, clean_texts = totals.get(0, (0, 0))
    toxic_words, clean_words = (max(1, n) for n in totals.get(1, (0, 0)))
    prior = math.log((toxic_texts + 0.5) / (clean_texts + 0.5))
    alpha = F.greatest(prior_words * (F.col("toxic") + F.col("clean")) / F.lit(float(toxic_words + clean_words)), F.lit(least_prior))
    in_toxic, in_clean = F.col("toxic") + alpha, F.col("clean") + alpha
    odds = F.log(in_toxic / (toxic_words + prior_words - in_toxic)) - F.log(in_clean / (clean_words + prior_words - in_clean))
    scored = (
        evidence.where("word NOT IN (0, 1) AND toxic > 1")
        .withColumn("score", odds - F.sqrt(1 / in_toxic + 1 / in_clean))
        .where("score > 0").orderBy(F.desc("score"), "word").limit(most_words)
        .select("word", "score", (F.col("toxic") / toxic_words).alias("share"), (in_clean / clean_words).alias("background"))
    )
    rows = scored.toPandas() if toxic_texts and clean_texts else scored.limit(0).toPandas()
    evidence.unpersist()
    words = rows["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    scores, background = rows["score"].to_numpy(dtype=float), rows["background"].to_numpy(dtype=float)
    other = math.log1p(-min(0.5, float(rows["share"].sum()))) - 0.01
    return ToxicWords(words[order], scores[order], other, extreme_value_scale(scores, background, other), prior)


def extreme_value_scale(scores: np.ndarray, background: np.ndarray, other: float) -> float:
    """The lambda at which the expected ``exp(lambda * score)`` of a word of clean text is 1."""
    low, high = 0.0, 4.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (background * np.exp(middle * scores)).sum() + (1 - min(1.0, background.sum())) * math.exp(middle * other)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def maximal_passages(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages of a text, as first place, last place and score.

    ``places`` and ``scores`` are those of the words above zero; each word between
    scores ``other``. A new word joins the nearest earlier passage that begins at a lower
    running total, if that passage ends below the new one; whatever lies between joins too.
    """
    found: list[tuple[int, int, float, float]] = []
    #: For each passage, the nearest one before it that begins at a lower total.
    lower: list[int] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        left = total + other * (place - last - 1)
        total, last, start = left + score, place, place
        while True:
            near = len(found) - 1
            while near >= 0 and found[near][2] >= left:
                near = lower[near]
            if near < 0 or found[near][3] >= total:
                break
            start, left = found[near][0], found[near][2]
            del found[near:], lower[near:]
        found.append((start, place, left, total))
        lower.append(near)
    return [(a, b, right - left) for a, b, left, right in found]


def significant_parts(places: np.ndarray, words: np.ndarray, scores: np.ndarray, other: float, least: float) -> list[tuple[int, int, float]]:
    """The parts of one passage that score more than ``least`` when each word counts once, as first place, last place and score.

    ``places`` are those of the words above zero. A passage that repeats its words too
    much to be significant as a whole is parted at a wide gap, and both parts are judged
    alone, so a dense part is found whatever stands before or after it.
    """
    found, waiting = [], [(0, len(places))]
    while waiting:
        a, b = waiting.pop()
        if scores[a:b].sum() <= least:
            continue
        once = np.unique(words[a:b], return_index=True)[1] + a
        score = scores[once].sum() + other * (places[b - 1] - places[a] + 1 - len(once))
        if score > least:
            found.append((int(places[a]), int(places[b - 1]), float(score)))
        elif b - a > 1:
            # A gap near the middle keeps the number of steps small.
            low, high = a + (b - a) // 4, max(a + (b - a) // 4 + 1, b - 1 - (b - a) // 4)
            cut = low + 1 + int(np.argmax(np.diff(places[low : high + 1])))
            waiting += [(cut, b), (a, cut)]
    return found


def toxic_passages(text_words: np.ndarray, model: ToxicWords) -> list[tuple[int, int, float]]:
    """The significant passages of a text in order: first word, last word and log-odds beyond chance.

    ``text_words`` holds the word hashes in its first row and the stems in its second.
    """
    n = text_words.shape[1]
    if not len(model.words) or not n:
        return []
    at = np.minimum(np.searchsorted(model.words, text_words), len(model.words) - 1)
    scores = np.where(model.words[at] == text_words, model.scores[at], 0.0).max(axis=0)
    places = np.flatnonzero(scores)
    scores, words, chance = scores[places], text_words[0, places], math.log(n)
    new = np.sort(np.unique(words, return_index=True)[1])
    firsts = maximal_passages(places[new].tolist(), scores[new].tolist(), model.other)
    found = [(a, b, model.scale * score - chance) for a, b, score in firsts if model.scale * score > chance]
    if len(new) < len(places):
        least = (chance + REPEATED) / model.scale
        taken = np.zeros(n + 1, dtype=bool)
        for a, b, _ in found:
            taken[a : b + 1] = True
        for first, last, score in maximal_passages(places.tolist(), scores.tolist(), model.other):
            if score > least:
                a, b = np.searchsorted(places, (first, last + 1))
                parts = significant_parts(places[a:b], words[a:b], scores[a:b], model.other, least)
                found += [(x, y, model.scale * (s - least)) for x, y, s in parts if not taken[x : y + 1].any()]
    return sorted(found)


def toxicity(documents: DataFrame, model: ToxicWords) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages`` of every document.

    ``passages`` lists the significant toxic passages as ``first_word``,
    ``last_word`` (places among the runs of letters and digits, from 0) and
    ``log_odds``. Null and empty texts have none, and score what an unread text
    would; the longer a text without such a passage, the lower its score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("log_odds", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: ToxicWords = shared.value
        for batch in batches:
            scores, passages = [], []
            for group in chunks(batch.column("text").to_pylist()):
                hashes, bounds = words_and_stems(group)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    found = toxic_passages(hashes[:, a:b], fitted)
                    evidence = sum(p[2] for p in found) if found else fitted.other * float(b - a)
                    scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, fitted.prior + evidence)))))
                    passages.append([{"first_word": p[0], "last_word": p[1], "log_odds": p[2]} for p in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(passages, kind)], ["doc_id", "score", "passages"]
            )

    schema = "doc_id long, score double, passages array<struct<first_word: int, last_word: int, log_odds: double>>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, schema)


def toxic_documents(spark: SparkSession, base_dir: str, threshold: float = 0.7, most_labels: int = 50_000) -> DataFrame:
    """Toxicity of every landed document, learnt from about ``most_labels`` labelled ones outside the held-out third."""
    documents = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "toxic")
    model = fit_toxic_words(labelled_texts(documents, labels, most_labels))
    return toxicity(documents, model).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), F.size("passages").alias("n_passages"),
    )
