"""Token sequences in training order, in shards of fixed stride.

Texts are tokenized, joined with an end mark and cut into sequences of one
length. A keyed Feistel network gives every sequence its place in the training
order: it permutes the numbers from 0 to the next power of four, and numbers
beyond the last sequence are sent through again until they fall inside
(cycle-walking). So the order needs no shuffle buffer, differs by key, and any
place can be computed on its own. Each shard holds a range of places and each
sequence has the same size, so a reader finds place p at once and can resume there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.shingles import keys, mix
from fleetlens.llm.tables import stored
from fleetlens.sources.tables import read_table

#: How byte-level tokenizers part a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ROUNDS = 4


def training_places(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The place of each sequence number in the training order: a permutation of 0 to ``count`` - 1."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for round_key in keys(ROUNDS, key):
            left, right = right, left ^ (mix(right + round_key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def token_ranks(path: str | None = None) -> dict[bytes, int]:
    """The rank file at ``path``, by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def packed_sequences(documents: DataFrame, ranks: dict[bytes, int], length: int) -> DataFrame:
    """``(part, number, doc_ids, tokens)``: the token sequences of each partition, in order.

    The last sequence of a partition is filled up with end marks. Every document
    ends with one, also a null or empty one.
    """
    end = len(ranks)
    kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=shared.value, special_tokens={})
        part, number = TaskContext.get().partitionId(), 0
        tokens, owners = np.zeros(0, dtype=kind), np.zeros(0, dtype=np.int64)
        sizes = np.zeros(0, dtype=np.int64)

        def cut(whole: int) -> pa.RecordBatch:
            ends = np.cumsum(sizes)
            starts = np.arange(whole) * length
            first = np.searchsorted(ends, starts, side="right")
            last = np.searchsorted(ends, starts + length - 1, side="right")
            data = tokens[: whole * length].tobytes()
            stride = length * kind.itemsize
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * whole, pa.int32()), pa.array(np.arange(number, number + whole)),
                    pa.array([owners[a : b + 1].tolist() for a, b in zip(first, last, strict=True)], pa.list_(pa.int64())),
                    pa.array([data[i * stride : (i + 1) * stride] for i in range(whole)], pa.binary()),
                ],
                ["part", "number", "doc_ids", "tokens"],
            )

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                own = [[*encoding.encode_ordinary(text or ""), end] for text in rows.column("text").to_pylist()]
                tokens = np.concatenate([tokens, *[np.array(t, dtype=kind) for t in own]])
                sizes = np.concatenate([sizes, np.array([len(t) for t in own], dtype=np.int64)])
                owners = np.concatenate([owners, rows.column("doc_id").to_numpy(zero_copy_only=False)])
                whole = len(tokens) // length
                if whole:
                    yield cut(whole)
                    number += whole
                    tokens, ends = tokens[whole * length :], np.cumsum(sizes) - whole * length
                    left = ends > 0
                    sizes, owners = np.diff(ends[left], prepend=0), owners[left]
        if len(tokens):
            sizes[-1] += length - len(tokens)
            tokens = np.concatenate([tokens, np.full(length - len(tokens), end, dtype=kind)])
            yield cut(1)

    # Rows without an id are marked -1 while they are packed.
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    return rows.mapInArrow(pack, "part int, number long, doc_ids array<long>, tokens binary")


def training_sequences(
    documents: DataFrame, length: int = 2048, shard_sequences: int = 16_384, key: int = 11, ranks: str | None = None,
) -> DataFrame:
    """All token sequences of ``documents`` (``doc_id``, ``text``) in training order.

    Returns ``shard``, ``place`` (in the whole order), ``byte_offset`` (in the shard's tokens),
    ``doc_ids`` (the documents in the sequence; -1 for those without an id) and
    ``tokens`` (little-endian, two bytes each, four for vocabularies above 65,535).
    Each partition of the result is one shard, sorted by place. Repeated rows are
    packed as often as they occur.
    """
    packed = stored(packed_sequences(documents, token_ranks(ranks), length), "sequences")
    parts = packed.groupBy("part").count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, this table of one row per partition has a known small size, so the tokens are not shuffled to meet it.
    offsets = stored(parts.withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0))).select("part", "offset"), "offsets")
    count = packed.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(training_places(numbers.to_numpy(), count, key))

    placed = packed.join(offsets, "part").withColumn("place", place(F.col("offset") + F.col("number")))
    placed = placed.withColumn("shard", F.floor(F.col("place") / shard_sequences).cast("int"))
    shards = max(1, -(-count // shard_sequences))
    return placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("place").select(
        "shard", "place", (F.col("place") % shard_sequences * F.length("tokens")).alias("byte_offset"), "doc_ids", "tokens"
    )


def write_shards(sequences: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own under ``path``, uncompressed and in order."""
    sequences.write.partitionBy("shard").option("compression", "none").parquet(path)


def write_token_files(sequences: DataFrame, path: str) -> None:
    """Write the bare tokens of each shard to one file, in a folder ``shard=<number>`` under ``path``, in training order.

    Every sequence takes the same number of bytes: its tokens and one line feed, which ends each record that
    Spark writes as text. So a trainer can start at any sequence and read on from there (``tokens_from``).
    ``sequences`` is a result of ``training_sequences``, whose partitions are the shards.
    """
    ordered = sequences.sortWithinPartitions("shard", "place")
    ordered.select("shard", F.col("tokens").cast("string").alias("value")).write.partitionBy("shard").text(path)


def tokens_from(file: BinaryIO, byte_offset: int, length: int = 2048, kind: str = "<u2") -> Iterator[np.ndarray]:
    """The sequences of an open shard file from the one at ``byte_offset`` on, one at a time.

    ``byte_offset`` is that of ``training_sequences`` and doesn't count line feeds. ``kind`` is ``<u4`` for large vocabularies.
    """
    size = length * np.dtype(kind).itemsize
    file.seek(byte_offset // size * (size + 1))
    while record := file.read(size + 1):
        yield np.frombuffer(record[:size], dtype=kind)


def read_from(spark: SparkSession, path: str, place: int, shard_sequences: int = 16_384) -> DataFrame:
    """The written sequences from ``place`` on; earlier shards are not opened."""
    rows = spark.read.parquet(path).where((F.col("shard") >= place // shard_sequences) & (F.col("place") >= place))
    return rows.orderBy("place")


def documents_in_training_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token sequences of all landed documents in training order."""
    return training_sequences(read_table(spark, base_dir, "documents"))
