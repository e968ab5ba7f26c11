"""Embedding vectors as whole numbers, so that their sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components beyond this count as this. Squared distances and inner products of up to
#: 2,048 components are then exact as 64-bit floating-point numbers as well.
LARGEST = 1 << 20


def whole_vectors(embeddings: DataFrame, scale: int, parts: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: the components times ``scale``, rounded down.

    Rows without a ``vec_id`` are left out, and so are vectors that are null or empty,
    or hold a null or a number that is not finite. All vectors get the length of the
    longest one, made divisible by ``parts``; shorter ones end in zeros.
    """
    values = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", values.alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts) * parts
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return rows.withColumn("vector", F.concat(whole, F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column, one in each row."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), len(values) // max(1, len(column)))
