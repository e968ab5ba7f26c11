"""Exact nearest vectors by inner product with a vector-approximation file.

Every vector is stored a second time with its components cut to 8-bit cells. A
scan of the cells bounds each inner product from below and above. Only vectors
whose upper bound reaches the k-th best lower bound of a query can be among its k
results; the exact vectors are read for these alone.

Queries are taken in blocks of bounded size, each of which is sent to all
executors and meets all vectors in one distributed scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored
from fleetlens.sources.tables import read_table

#: Cells per component.
CELLS = 256
#: Vectors of a scan that are bounded together.
SLICE = 2048


def scaled(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``key`` and ``vector``: the components times ``scale``, rounded down.

    Vectors that are null or empty, or hold a null or a number that is not finite,
    are left out, as are rows without a ``vec_id``. Rows that repeat exactly count
    once.
    """
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    return rows.withColumn("key", F.xxhash64("vec_id", "vector")).dropDuplicates(["key"])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(column), -1)


def _scan(cells: DataFrame, queries: np.ndarray, query_ids: np.ndarray, step: float, k: int) -> DataFrame:
    """``(query, key, lower, upper)`` of all vectors that may be among the k best of a query.

    ``query`` is the place in ``queries``. A component in cell c lies between
    ``c * step`` and ``(c + 1) * step``, so both bounds are the inner product with the
    cells' lower corners plus a fixed amount per query.
    """
    spark = cells.sparkSession
    shared = spark.sparkContext.broadcast((queries.astype(np.float64), query_ids))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, ids = shared.value
        # One more unit on both sides covers the rounding of the floating-point sums.
        below = np.minimum(own, 0).sum(axis=1) * step - 1
        above = np.maximum(own, 0).sum(axis=1) * step + 1
        best = np.full((len(own), k), -np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                corners = _matrix(part.column("cells"), np.float64) * step
                keys, vec_ids = part.column("key").to_numpy(), part.column("vec_id").to_numpy()
                inner = own @ corners.T
                inner[ids[:, None] == vec_ids[None, :]] = -np.inf
                lower = inner + below[:, None]
                best = -np.partition(-np.concatenate((best, lower), axis=1), k - 1, axis=1)[:, :k]
                upper = inner + above[:, None]
                q, v = np.nonzero((upper >= best.min(axis=1)[:, None]) & (inner > -np.inf))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q.astype(np.int32)), pa.array(keys[v]), pa.array(lower[q, v]), pa.array(upper[q, v])],
                    ["query", "key", "lower", "upper"],
                )

    return cells.mapInArrow(scan, "query int, key long, lower double, upper double")


def _exact(found: DataFrame, queries: np.ndarray) -> DataFrame:
    """``(query, vec_id, score)`` with the exact inner products."""
    shared = found.sparkSession.sparkContext.broadcast(queries)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query = batch.column("query").to_numpy()
            scores = (shared.value[query] * _matrix(batch.column("vector"), np.int64)).sum(axis=1) if len(query) else query.astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("vec_id"), pa.array(scores)], ["query", "vec_id", "score"])

    return found.select("query", "vec_id", "vector").mapInArrow(score, "query int, vec_id long, score long")


def nearest_vectors(embeddings: DataFrame, is_query: str = "vec_id % 100 = 0", k: int = 10, block: int = 1024) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query vector.

    ``embeddings`` holds ``vec_id`` and ``embedding``; ``is_query`` is an SQL
    condition that picks the queries. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, all if there are fewer than ``k``; ties go to the
    smaller ``vec_id``. Vectors meet others of their own length only. Scores are
    64-bit integers. ``scaled`` says which rows take part.
    """
    vectors = stored(scaled(embeddings), "vectors")
    # Of equal vectors, only those with the k + 1 smallest ids can be results.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    candidates = candidates.withColumn("length", F.size("vector"))
    largest = vectors.agg(F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()[0] or 0
    step = max(1.0, math.ceil((2 * largest + 2) / CELLS))
    cells = stored(
        candidates.select("vec_id", "key", "length", F.transform("vector", lambda x: F.floor(x / step).cast("smallint")).alias("cells")),
        "cells",
    )
    queries = vectors.where(is_query).withColumn("length", F.size("vector"))
    sizes = queries.groupBy("length").count().collect()
    queries = stored(queries.withColumn("draw", F.pmod(F.xxhash64("key"), F.lit(1 << 20))), "queries")
    results = []
    for length, count in sizes:
        blocks = math.ceil(count / block)
        for number in range(blocks):
            own = queries.where((F.col("length") == length) & (F.col("draw") % blocks == number)).orderBy("key").toPandas()
            if not len(own):
                continue
            matrix, ids = np.array(own["vector"].tolist(), dtype=np.int64), own["vec_id"].to_numpy(dtype=np.int64)
            found = stored(_scan(cells.where(F.col("length") == length), matrix, ids, step, k), "bounds")
            by_lower = Window.partitionBy("query").orderBy(F.desc("lower"))
            certain = (
                found.select("query", "lower").withColumn("place", F.row_number().over(by_lower)).where(F.col("place") <= k)
                .groupBy("query").agg(F.when(F.count(F.lit(1)) == k, F.min("lower")).otherwise(float("-inf")).alias("least"))
            )
            possible = found.join(certain, "query").where("upper >= least").select("query", "key").join(vectors, "key")
            by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
            best = _exact(possible, matrix).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            names = embeddings.sparkSession.createDataFrame(list(enumerate(ids.tolist())), "query int, query_id long")
            results.append(stored(best.join(names, "query").select("query_id", "rank", "vec_id", "score"), "nearest"))
    if not results:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest landed embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"))
