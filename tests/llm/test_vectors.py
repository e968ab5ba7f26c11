"""Codes and hard negatives of invented vectors, against plain versions that compare everything."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.llm.hard_negatives import coarser, hard_negatives, score_bounds, summaries
from fleetlens.llm.vector_codes import codebook_digest, compressed_vectors, vector_codes
from fleetlens.llm.whole_vectors import LARGEST

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Vectors in a few clusters, with repeated vectors, ties, odd values and clashing columns."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 20)) / 3
    made = [(i, (centres[i % 12] + draw.normal(size=20) / 12).astype(np.float32).tolist(), int(draw.integers(0, 4)), "clash") for i in range(900)]
    made += [(1000 + i, made[5][1], i % 3, "clash") for i in range(60)] + [(1100 + i, [0.0] * 20, None, None) for i in range(5)]
    made += [(2000, None, 1, "x"), (2100, [float("nan")] * 20, 1, "x"), (2200, [None] * 20, 1, "x"), (2300, [], 1, "x")]
    return made + [(None, made[0][1], 1, "x"), (2400, [1.0, -0.5], 1, "x"), (2500, [1e30] + [0.0] * 19, 2, "x"), (2501, [0.5] * 20, None, "x")]


def usable(rows: list[tuple]) -> list[tuple[int, np.ndarray, int | None]]:
    kept = [r for r in rows if r[0] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = lambda v: np.clip(np.floor(np.array(v, dtype=np.float32).astype(float) * 256), -LARGEST, LARGEST).astype(np.int64)
    return sorted(((r[0], np.pad(whole(r[1]), (0, 32 - len(r[1]))), r[2]) for r in kept), key=lambda r: r[0])


@pytest.mark.parametrize("listed,entries", [(1, 64), (8, 64), (64, 64), (8, 2)])
def test_codes_equal_a_full_search(spark, rows, listed, entries):
    kept = usable(rows)
    points = np.stack([v for _, v, _ in kept]).reshape(len(kept), 16, 2)
    books = points[:entries].transpose(1, 0, 2).copy()

    def distances() -> np.ndarray:
        return ((points[:, :, None] - books[None]) ** 2).sum(axis=3)

    for _ in range(2):
        nearest = distances().argmin(axis=2)
        for part, entry in np.ndindex(16, entries):
            own = points[nearest[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    nearest, errors = distances().argmin(axis=2), distances().min(axis=2).sum(axis=1)
    by_label: dict = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + int(error)
    want = [
        (i, "".join(f"{e:02x}" for e in codes), int(error), by_label[label], codebook_digest(books))
        for (i, _, label), codes, error in zip(kept, nearest, errors)
    ]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = compressed_vectors(frame, listed=listed, entries=entries).collect()
    assert sorted(tuple(r) for r in got) == want


def test_codes_of_an_empty_table(spark):
    codes, books = vector_codes(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0
    assert compressed_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hard_negatives_equal_all_pairs(spark, rows):
    kept = [r for r in usable(rows) if r[2] is not None]
    ids, vectors, labels = np.array([r[0] for r in kept]), np.stack([r[1] for r in kept]), np.array([r[2] for r in kept])

    def first(scores: np.ndarray, of: np.ndarray, k: int) -> list[int]:
        return sorted(np.flatnonzero(of).tolist(), key=lambda i: (-scores[i], ids[i]))[:k]

    want = set()
    for a in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[a]
        for p in first(scores, (labels == labels[a]) & (ids != ids[a]), 5):
            fits = (labels != labels[a]) & (100 * scores >= 30 * scores[p]) & (100 * scores <= 90 * scores[p])
            want |= {(ids[a], ids[p], n + 1, ids[i], scores[p], scores[i]) for n, i in enumerate(first(scores, fits, 10))}
    frame = spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3)
    for block in (8192, 13):
        got = [tuple(r) for r in hard_negatives(frame, "vec_id % 20 = 0", block=block).collect()]
        assert len(got) == len(want) and set(got) == want
    assert hard_negatives(frame.limit(0)).count() == 0


def test_segment_bounds_hold_on_both_levels():
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.normal(size=(200, 64)) * 256)
    vectors[3], vectors[4] = 7, 0
    exact, fine = vectors @ vectors.T, summaries(vectors, 16)
    widths = []
    for segments in (4, 16):
        level = coarser(fine, segments)
        assert np.allclose(level, summaries(vectors, segments))
        low, high = score_bounds(level, level)
        assert (low <= exact).all() and (exact <= high).all()
        widths.append((high - low).mean())
    assert widths[1] < widths[0]
