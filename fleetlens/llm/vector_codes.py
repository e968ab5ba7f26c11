"""Compression of vectors to one small code per part, with exact nearest entries.

Vectors are cut into equal parts, and each part position has a codebook that is
refined in rounds: every part goes to its nearest entry, then entries move to the
mean of their parts. Between rounds each part keeps a list of its closest entries
with a lower bound on the distance to each, in order, and one outer bound for all
entries that are not on the list. When entries have moved, the bounds are lowered
by how far. Only where a bound no longer proves that another entry is farther, that
distance is computed; only where the outer bound fails, the whole codebook is
searched. Bounds are whole numbers, rounded down, and every comparison that they
leave open is decided on whole squared distances, so the result equals a full search.

The lists shrink from round to round to the length that nearly all vectors need.
All that leaves the executors is sums per codebook entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored
from fleetlens.llm.whole_vectors import matrix, whole_vectors
from fleetlens.sources.tables import read_table

#: Vectors that a task works on at a time.
SLICE = 1024
#: Bounds are stored in 16 bits; a lower bound may always be lower than it could be.
HIGHEST_BOUND = 65_535


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The squared distance of every point (row) to every entry (row), exact for whole numbers."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries**2).sum(axis=1)


def _bound(squares: np.ndarray) -> np.ndarray:
    return np.minimum(np.floor(np.sqrt(squares)), HIGHEST_BOUND)


def search_all(points: np.ndarray, entries: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``listed`` closest entries of each point, their bounds and the outer bound, and the least squared distance."""
    squares = squared_distances(points, entries)
    # A stable sort leaves ties with the lower index first.
    order = np.argsort(squares, axis=1, kind="stable")[:, : listed + 1]
    near = np.take_along_axis(squares, order, axis=1)
    bounds = _bound(near)
    if order.shape[1] == listed:  # no entry is left for the outer bound
        bounds = np.column_stack((bounds, np.full(len(points), HIGHEST_BOUND)))
    return order[:, :listed], bounds, near[:, 0]


def search_listed(
    points: np.ndarray, entries: np.ndarray, moved: np.ndarray, closest: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``search_all``, from the lists of the round before and how far each entry has ``moved``.

    The last result is how many places of its list each point needed; it is one more
    than the list has where the whole codebook was searched.
    """
    listed = closest.shape[1]
    lower = np.maximum(bounds[:, :listed] - moved[closest], 0)
    outer = np.maximum(bounds[:, listed] - moved.max(), 0)
    squares = np.full(closest.shape, np.inf)
    squares[:, 0] = ((points - entries[closest[:, 0]]) ** 2).sum(axis=1)
    least = squares[:, 0]
    everything = outer**2 <= least
    if listed == len(entries):
        everything[:] = False
    open_ = (lower**2 <= least[:, None]) & ~everything[:, None]
    open_[:, 0] = False
    point, place = np.nonzero(open_)
    squares[point, place] = ((points[point] - entries[closest[point, place]]) ** 2).sum(axis=1)
    least = squares.min(axis=1)
    best = np.where(squares == least[:, None], closest, len(entries)).min(axis=1)
    known = np.isfinite(squares)
    lower[known] = _bound(squares[known])
    order = np.argsort(np.where(closest == best[:, None], -1, lower), axis=1, kind="stable")
    closest, lower = np.take_along_axis(closest, order, axis=1), np.take_along_axis(lower, order, axis=1)
    bounds = np.column_stack((lower, outer))
    needed = 1 + np.where(open_, np.arange(listed), 0).max(axis=1)
    if everything.any():
        closest[everything], bounds[everything], least[everything] = search_all(points[everything], entries, listed)
        needed[everything] = listed + 1
    return closest, bounds, least, needed


def assigned(vectors: DataFrame, codebooks: np.ndarray, before: np.ndarray | None, listed: int, had: int) -> DataFrame:
    """``vectors`` with ``closest``, ``bounds``, ``error`` and ``needed`` for these codebooks.

    ``codebooks`` holds entries by part; ``before`` those that ``closest`` and ``bounds``
    of ``vectors`` belong to, or none in the first round. The lists had ``had`` places and
    get ``listed``.
    """
    moved = None if before is None else np.ceil(np.sqrt(((codebooks - before) ** 2).sum(axis=2)))
    shared = vectors.sparkSession.sparkContext.broadcast((codebooks, moved))
    parts = len(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, shifts = shared.value
        for start, batch in ((s, b) for b in batches for s in range(0, b.num_rows, SLICE)):
            rows = batch.slice(start, SLICE)
            n = rows.num_rows
            points = matrix(rows.column("vector")).reshape(n, parts, -1)
            closest = np.zeros((n, parts, listed), dtype=np.uint8)
            bounds = np.zeros((n, parts, listed + 1), dtype=np.uint16)
            error, needed = np.zeros(n), np.zeros(n, dtype=np.int64)
            if shifts is not None:
                old_closest = np.frombuffer(b"".join(rows.column("closest").to_pylist()), np.uint8).reshape(n, parts, had)
                old_bounds = np.frombuffer(b"".join(rows.column("bounds").to_pylist()), np.uint16).reshape(n, parts, had + 1)
            for p in range(parts):
                if shifts is None:
                    closest[:, p], bounds[:, p], least = search_all(points[:, p], books[p], listed)
                else:
                    # What a shorter list drops is covered by the outer bound.
                    kept = np.column_stack((old_bounds[:, p, :listed], old_bounds[:, p, listed:].min(axis=1))).astype(np.float64)
                    closest[:, p], bounds[:, p], least, used = search_listed(
                        points[:, p], books[p], shifts[p], old_closest[:, p, :listed].astype(np.int64), kept
                    )
                    needed = np.maximum(needed, used)
                error += least
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("label"), rows.column("vector"), pa.array([c.tobytes() for c in closest], pa.binary()),
                 pa.array([b.tobytes() for b in bounds], pa.binary()), pa.array(error.astype(np.int64)), pa.array(needed)],
                ["vec_id", "label", "vector", "closest", "bounds", "error", "needed"],
            )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(
        assign, f"vec_id long, label {label}, vector array<int>, closest binary, bounds binary, error long, needed long"
    )


def moved_to_means(codes: DataFrame, codebooks: np.ndarray, listed: int) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down; unused entries stay."""
    parts, entries, length = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((length, parts * entries)), np.zeros(parts * entries)
        for start, batch in ((s, b) for b in batches for s in range(0, b.num_rows, SLICE)):
            rows = batch.slice(start, SLICE)
            points = matrix(rows.column("vector")).reshape(rows.num_rows * parts, length)
            closest = np.frombuffer(b"".join(rows.column("closest").to_pylist()), np.uint8).reshape(-1, parts, listed)
            slots = (closest[:, :, 0] + np.arange(parts) * entries).ravel()
            counts += np.bincount(slots, minlength=len(counts))
            for i in range(length):
                sums[i] += np.bincount(slots, points[:, i], len(counts))
        slot, place = np.nonzero(np.repeat(counts[:, None] > 0, length, axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(slot), pa.array(place), pa.array(sums[place, slot].astype(np.int64)), pa.array(counts[slot].astype(np.int64))],
            ["slot", "place", "total", "n"],
        )

    sums = codes.select("vector", "closest").mapInArrow(add, "slot long, place long, total long, n long")
    # One row for each component of a codebook, however many vectors there are.
    rows = sums.groupBy("slot", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    means = codebooks.reshape(parts * entries, length).copy()
    means[rows["slot"], rows["place"]] = rows["total"] // rows["n"]
    return means.reshape(codebooks.shape)


def codebook_digest(codebooks: np.ndarray) -> str:
    """The SHA-256 of all components by part, entry and place, as decimal numbers parted by commas."""
    return hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()


def vector_codes(
    embeddings: DataFrame, scale: int = 256, parts: int = 16, entries: int = 64, rounds: int = 2, listed: int = 8, covered: float = 0.95,
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` of every vector, and the codebooks by part, entry and place.

    ``code`` holds the entry of each part as two hexadecimal digits. The codebooks start
    as the parts of the vectors with the ``entries`` (at most 256) smallest ids; there
    are fewer if there are fewer vectors. ``error`` is the squared distance between a
    vector and what its code stands for. ``listed`` is the length of the lists in the first round; later ones are as
    long as the share ``covered`` of the vectors needed. ``whole_vectors`` says which
    rows take part and how; rows that repeat each count.
    """
    vectors = stored(whole_vectors(embeddings, scale, parts), "whole-vectors")
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toPandas()["vector"]
    if not len(first):
        return vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0))
    books = np.stack([np.asarray(v, dtype=np.float64).reshape(parts, -1) for v in first], axis=1)
    had = listed = min(listed, len(first))
    codes = stored(assigned(vectors, books, None, listed, had), "vector-codes")
    for number in range(rounds):
        before, books = books, moved_to_means(codes, books, had)
        codes = stored(assigned(codes, books, before, listed, had), "vector-codes")
        had = listed
        if number + 1 < rounds:
            listed = _places_needed(codes, listed, covered)
    digits = F.lower(F.hex("closest"))
    # The first entry of each part's list.
    code = F.concat(*[F.substring(digits, 2 * had * part + 1, 2) for part in range(parts)])
    return codes.select("vec_id", "label", code.alias("code"), "error"), books


def _places_needed(codes: DataFrame, listed: int, covered: float) -> int:
    counts = dict(codes.where(F.col("needed") <= listed).groupBy("needed").count().collect())
    total, wanted = 0, covered * sum(counts.values())
    for places in sorted(counts):
        total += counts[places]
        if total >= wanted:
            return places
    return listed


def compressed_vectors(embeddings: DataFrame, **settings: float) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every vector.

    ``label_error`` is the error of all vectors with the same label, those without one
    together. ``settings`` are those of ``vector_codes``, which describes the rest.
    """
    codes, books = vector_codes(embeddings, **settings)
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all landed embeddings."""
    return compressed_vectors(read_table(spark, base_dir, "embeddings"))
