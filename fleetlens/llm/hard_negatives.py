"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are inner products of whole-number vectors. Every vector is summarised by the
mean and the deviation of each of its segments. The product of two means, plus or
minus the product of the deviations, bounds what a segment adds to the score, so a few
numbers per vector tell that most rows can't matter to any anchor. Segments are refined
in levels: a row that the coarse bounds leave open is bounded again on shorter
segments, and only what is open then is scored exactly.

Anchors are taken in blocks of bounded size, each of which is sent to all executors and
meets all rows in one distributed scan for its positives and one for the negatives. A
task returns only the best rows it saw for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored
from fleetlens.llm.whole_vectors import matrix, whole_vectors

#: Segments of a vector on the coarse and on the fine level.
LEVELS = (4, 16)
#: Cells of the table of anchors against rows that a task works on at a time.
CELLS = 1 << 20
#: Covers the rounding of floating-point sums.
SLACK = 1.0


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """The mean (times the root of its length) and the deviation of each segment, all means first."""
    parts = vectors.reshape(len(vectors), segments, -1)
    length = parts.shape[2]
    means = parts.mean(axis=2)
    deviations = np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))
    return np.concatenate((means * math.sqrt(length), deviations), axis=1)


def coarser(fine: np.ndarray, segments: int) -> np.ndarray:
    """The summaries of ``segments`` longer segments, from those of shorter ones."""
    means, deviations = np.split(fine, 2, axis=1)
    joined = means.shape[1] // segments
    means, deviations = means.reshape(len(fine), segments, joined), deviations.reshape(len(fine), segments, joined)
    whole = means.sum(axis=2) / math.sqrt(joined)
    rest = (means**2 + deviations**2).sum(axis=2) - whole**2
    return np.concatenate((whole, np.sqrt(np.maximum(rest, 0))), axis=1)


def score_bounds(anchors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the score of every anchor with every row, from their summaries."""
    half = anchors.shape[1] // 2
    middle = anchors[:, :half] @ rows[:, :half].T
    spread = anchors[:, half:] @ rows[:, half:].T + SLACK
    return middle - spread, middle + spread


class Wanted(NamedTuple):
    """Lists of rows that are searched for: the best ``k`` scores from ``low`` to ``high`` for each."""

    #: The place of each list's anchor, in order.
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: Whether the rows must have the anchor's label, or another one.
    same_label: bool
    k: int


class Anchors(NamedTuple):
    """A block of anchors."""

    ids: np.ndarray
    #: The labels as whole numbers; see ``label_key``.
    labels: np.ndarray
    vectors: np.ndarray


class BestRows:
    """The ``k`` highest scores of each list so far, ties to the smaller id."""

    def __init__(self, low: np.ndarray, k: int):
        self.k = k
        #: The least score that each list can still take.
        self.least = low.copy()
        self.lists, self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0, dtype=np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take more rows. They are sorted in once they are as many as all before, so each is sorted a few times only."""
        self._new.append((lists, scores, ids))
        if sum(len(new[0]) for new in self._new) >= len(self.lists):
            self.settle()

    def settle(self) -> None:
        """Sort in what is new and raise the least scores."""
        parts = [(self.lists, self.scores, self.ids), *self._new]
        lists, scores, ids = (np.concatenate(columns) for columns in zip(*parts, strict=True))
        order = np.lexsort((ids, -scores, lists))
        ordered = lists[order]
        order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < self.k]
        self.lists, self.scores, self.ids, self._new = lists[order], scores[order], ids[order], []
        full = np.flatnonzero(np.bincount(self.lists, minlength=len(self.least)) == self.k)
        self.least[full] = self.scores[np.searchsorted(self.lists, full, side="right") - 1]


def search(rows: DataFrame, anchors: Anchors, wanted: Wanted) -> DataFrame:
    """``(list, vec_id, score)``: the best rows of each list, at most ``k`` from each task."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, wanted))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, want = shared.value
        fine = summaries(own.vectors, LEVELS[1])
        levels = (coarser(fine, LEVELS[0]), fine)
        starts = np.searchsorted(want.anchor, np.arange(len(own.ids) + 1))
        best = BestRows(want.low, want.k)
        size = max(16, CELLS // max(1, len(own.ids)))
        has_lists = starts[1:] > starts[:-1]
        for start, batch in ((s, b) for b in batches for s in range(0, b.num_rows, size)):
            part = batch.slice(start, size)
            row_ids, labels = part.column("vec_id").to_numpy(), part.column("label_key").to_numpy()
            fine_rows = matrix(part.column("segments"))
            # For each anchor, the least and greatest score that any of its lists can still take.
            lowest, highest = np.full(len(own.ids), np.inf), np.full(len(own.ids), -np.inf)
            lowest[has_lists] = np.minimum.reduceat(best.least, starts[:-1][has_lists])
            highest[has_lists] = np.maximum.reduceat(want.high, starts[:-1][has_lists])
            open_ = np.arange(part.num_rows)
            for level, segments in zip(levels, LEVELS, strict=True):
                below, above = score_bounds(level, coarser(fine_rows[open_], segments))
                fits = (above >= lowest[:, None]) & (below <= highest[:, None])
                fits &= (own.labels[:, None] == labels[open_]) == want.same_label
                open_ = open_[fits.any(axis=0)]
            if not len(open_):
                continue
            exact = own.vectors @ matrix(part.column("vector").take(pa.array(open_))).T
            fits = (own.labels[:, None] == labels[open_]) == want.same_label
            fits &= own.ids[:, None] != row_ids[open_]
            fits &= (exact >= lowest[:, None]) & (exact <= highest[:, None])
            anchor, row = np.nonzero(fits)
            # Each score is tried in all lists of its anchor.
            repeats = (starts[1:] - starts[:-1])[anchor]
            first = np.cumsum(repeats) - repeats
            found = np.repeat(starts[:-1][anchor], repeats) + np.arange(repeats.sum()) - np.repeat(first, repeats)
            value, row = np.repeat(exact[anchor, row], repeats), np.repeat(row, repeats)
            takes = (value >= best.least[found]) & (value <= want.high[found])
            best.add(found[takes], value[takes], row_ids[open_][row[takes]])
        best.settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.lists), pa.array(best.ids), pa.array(best.scores.astype(np.int64))], ["list", "vec_id", "score"]
        )

    found = rows.select("vec_id", "label_key", "segments", "vector").mapInArrow(scan, "list long, vec_id long, score long")
    order = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.k)


def summarised(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label_key``, ``vector`` and ``segments``, the summaries of the finest level."""
    rows = whole_vectors(embeddings.where("label IS NOT NULL"), scale, LEVELS[1])
    rows = rows.select("vec_id", F.xxhash64("label").alias("label_key"), "vector").distinct()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = summaries(matrix(batch.column("vector")), LEVELS[1]) if batch.num_rows else np.zeros((0, 0))
            yield batch.append_column("segments", pa.array(list(found), pa.list_(pa.float64())))

    return rows.mapInArrow(summarise, "vec_id long, label_key long, vector array<int>, segments array<double>")


def hard_negatives(
    embeddings: DataFrame, is_anchor: str = "vec_id % 100 = 0", positives: int = 5, negatives: int = 10,
    percent: tuple[int, int] = (30, 90), scale: int = 256, block: int = 8192,
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``embeddings`` holds ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is an SQL
    condition that picks the anchors. An anchor's positives are the rows of its label
    with the ``positives`` highest scores. Their negatives are the ``negatives`` highest
    scores of other labels from ``percent[0]`` to ``percent[1]`` percent of the positive's
    score. Ties go to the smaller ``vec_id``; where there are fewer rows, all are returned.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without a label take no part, rows that
    repeat exactly count once, and rows that share the anchor's ``vec_id`` are never its
    positives or negatives. ``whole_vectors`` says how vectors are prepared.
    """
    spark = embeddings.sparkSession
    rows = stored(summarised(embeddings, scale), "vector-summaries")
    chosen = rows.where(is_anchor).select("vec_id", "label_key", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)).alias("draw"))
    chosen = stored(chosen, "anchors")
    blocks = math.ceil(chosen.count() / block)
    out = None
    for number in range(blocks):
        own = chosen.where(F.col("draw") % blocks == number).orderBy("vec_id", "label_key", "vector").toPandas()
        if len(own):
            found = stored(_negatives_of(rows, own, positives, negatives, percent), "hard-negatives")
            out = found if out is None else out.union(found)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame([], schema) if out is None else out


def _negatives_of(rows: DataFrame, own, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    anchors = Anchors(own["vec_id"].to_numpy(), own["label_key"].to_numpy(), np.array(own["vector"].tolist(), dtype=np.float64))
    each = np.arange(len(own))
    anywhere = np.full(len(own), np.inf)
    # As many rows as the block has anchors, times the number of positives.
    near = search(rows, anchors, Wanted(each, -anywhere, anywhere, True, positives)).orderBy("list", "rank").toPandas()
    score = near["score"].to_numpy(dtype=np.int64)
    low, high = -(-percent[0] * score // 100), percent[1] * score // 100
    wanted = Wanted(near["list"].to_numpy(dtype=np.int64), low.astype(np.float64), high.astype(np.float64), False, negatives)
    names = rows.sparkSession.createDataFrame(
        [*zip(range(len(near)), anchors.ids[wanted.anchor].tolist(), near["vec_id"].tolist(), score.tolist())],
        "list long, anchor_id long, positive_id long, positive_score long",
    )
    return search(rows, anchors, wanted).join(names, "list").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
