"""Removal of lines that recur across documents, up to their variable fields.

Lines go down a tree of fixed depth: first by their number of words, then by
their leading words, where a word with a digit stands for any such word. In a leaf
that many documents share, each place of the line keeps the words that many
documents have there; other words become variable fields. Lines that agree in
their number of words and all kept words have one template. A template that
recurs in many documents is page furniture, and its lines are dropped. So are lines
that a few unrelated documents share word for word.

Texts are cut into words once. From then on a word is a 32-bit hash, and texts that
are long or many never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.near_duplicates import linked_rows
from fleetlens.llm.shingles import SPACE, chunks, mix, word_hashes
from fleetlens.llm.tables import stored
from fleetlens.sources.tables import read_table

#: Leading words that the tree branches on.
DEPTH = 3
#: Stands for every word with a digit.
FIELD = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Parts that the rows of a common template are dealt out in.
SALTS = 16


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; no run is empty."""
    return np.add.reduceat(values, starts) if len(starts) else np.zeros(0, dtype=values.dtype)


def line_words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of the lines in a row, whether each has a digit, and the lines with words and where theirs begin."""
    hashes, bounds = word_hashes(lines)
    data = np.frombuffer(b" ".join(lines) + b" ", dtype=np.uint8)
    space = SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    numbered = np.zeros(len(starts), dtype=bool)
    numbered[np.searchsorted(starts, np.flatnonzero((data >= 48) & (data <= 57)), side="right") - 1] = True
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    return hashes, numbered, filled, bounds[:-1][filled]


def _keyed(lines: list[bytes], text_keys: np.ndarray, places: np.ndarray, most_variable: float) -> pa.RecordBatch:
    """The rows of ``keyed_lines`` for some lines, which may belong to many texts."""
    hashes, numbered, filled, starts = line_words(lines)
    ends = np.append(starts, len(hashes))
    sizes = np.diff(ends)
    place = np.arange(len(hashes)) - np.repeat(starts, sizes)
    steps = place.astype(np.uint64) * _STEP
    masked = np.where(numbered, np.uint64(FIELD), hashes)
    spread = mix(masked + steps)
    same, exact = _sums(spread, starts), _sums(mix(hashes + steps), starts)
    leaf = mix(_sums(np.where(place < DEPTH, spread, np.uint64(0)), starts) + sizes.astype(np.uint64))
    open_ = _sums(numbered.astype(np.int64), starts)
    template = mix(np.where(open_ <= most_variable * sizes, same, exact) + sizes.astype(np.uint64))
    words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((masked >> np.uint64(32)).astype(np.uint32).view(np.int32)))
    return pa.RecordBatch.from_arrays(
        [pa.array(text_keys[filled]), pa.array(places[filled].astype(np.int32)), pa.array(sizes.astype(np.int32)),
         pa.array(leaf.view(np.int64)), pa.array(template.view(np.int64)), words],
        ["text_key", "line", "size", "leaf", "template", "words"],
    )


def keyed_lines(documents: DataFrame, most_variable: float) -> DataFrame:
    """``(text_key, line, size, leaf, template, words)`` of every line with a word.

    ``text_key`` is the 64-bit hash of ``text``, ``line`` the line's place from 0 and
    ``size`` its number of words. ``template`` names the line with its words with digits left
    open, or as it is if these are more than ``most_variable`` of it. A-Z equal a-z.
    """
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [text.split("\n") for text in batch.column("text").to_pylist()]
            counts = np.array([len(own) for own in lines], dtype=np.int64)
            keys = np.repeat(batch.column("text_key").to_numpy(), counts)
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            start = 0
            for group in chunks(line for own in lines for line in own):
                end = start + len(group)
                yield _keyed(group, keys[start:end], place[start:end], most_variable)
                start = end

    texts = documents.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(key, "text_key long, line int, size int, leaf long, template long, words array<int>")


def recurring_lines(
    documents: DataFrame, least_documents: int = 3, least_variants: int = 20, least_words: int = 5, most_variable: float = 0.4,
) -> DataFrame:
    """``(text_key, line)`` of every line that recurs in ``least_documents`` unrelated texts or more.

    ``text_key`` is the 64-bit hash of ``text`` and ``line`` the line's place from 0.
    Texts that are copies or near copies of each other count once, so their own
    content does not recur; texts are linked only through others that have a line in question.
    Words with a digit may differ. Lines in which other words
    differ too need ``least_variants`` unrelated texts with their template, for
    many lines begin alike by chance. So do lines of one word less than ``least_words``,
    and each further word less doubles that number. Where more than ``most_variable`` of
    a line's words would be variable, the line as it is is its own template.
    """
    keyed = stored(keyed_lines(documents, most_variable), "line-keys")
    short = F.lit(least_variants) * F.pow(F.lit(2), F.lit(least_words - 1) - F.col("size"))
    least = F.when(F.col("size") >= least_words, F.lit(least_documents)).otherwise(short).cast("int")

    def shared(rows: DataFrame, key: str) -> DataFrame:
        """Keys that enough texts have, related or not."""
        return rows.select(key, "least", "text_key").distinct().groupBy(key, "least").count().where("count >= least").select(key)

    templates = stored(shared(keyed.withColumn("least", least), "template"), "shared-templates")
    alike = keyed.join(templates, "template").select("text_key", "line", "template", least.alias("least"))
    long_lines = keyed.where(F.col("size") >= least_words).withColumn("least", F.lit(least_variants))
    found = stored(long_lines.select("text_key", "line", "leaf", "words").join(stored(shared(long_lines, "leaf"), "shared-leaves"), "leaf"), "shared-lines")
    found = found.withColumn("variant", F.xxhash64("words"))
    variants = found.groupBy("variant").agg(F.first("leaf").alias("leaf"), F.first("words").alias("words"), F.count(F.lit(1)).alias("n"))
    places = stored(variants.select("variant", "leaf", "n", F.posexplode("words").alias("place", "word")), "line-words")
    kept = places.where(F.col("word") != FIELD).groupBy("leaf", "place", "word").agg(F.sum("n").alias("n"))
    kept = kept.where(F.col("n") >= least_variants).drop("n")
    sizes = variants.select("variant", F.size("words").alias("size"))
    general = (
        places.join(kept, ["leaf", "place", "word"]).groupBy("variant", "leaf")
        .agg(F.count(F.lit(1)).alias("kept"), F.bit_xor(F.xxhash64("place", "word")).alias("words"))
        .join(sizes, "variant").where(F.col("kept") >= (1 - most_variable) * F.col("size"))
        .select("variant", F.xxhash64("leaf", "words").alias("template"))
    )
    varied = found.select("text_key", "line", "variant").join(general, "variant")
    matched = stored(alike.union(varied.select("text_key", "line", "template", F.lit(least_variants).alias("least"))).distinct(), "line-templates")
    carriers = stored(matched.select("text_key").distinct(), "carriers")
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    groups = linked_rows(texts, among=carriers.withColumnRenamed("text_key", "doc_id")).where("component IS NOT NULL")
    groups = stored(groups.select(F.col("doc_id").alias("text_key"), "component").distinct(), "text-groups")
    counted = matched.select("template", "least", "text_key").distinct().join(groups.hint("merge"), "text_key")
    recurring = counted.select("template", "least", "component").distinct().groupBy("template", "least").count()
    recurring = recurring.where(F.col("count") >= F.col("least")).select("template", "least")
    # One template may hold a large part of all lines, so its rows are dealt out in several parts.
    recurring = recurring.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = matched.withColumn("salt", F.pmod("text_key", F.lit(SALTS)).cast("int"))
    return salted.join(recurring, ["template", "least", "salt"]).select("text_key", "line").distinct()


def without_recurring_lines(documents: DataFrame, **limits: float) -> DataFrame:
    """``documents`` with recurring lines dropped from ``text``, and ``n_lines`` and ``n_dropped`` added.

    A text that holds nothing else becomes empty. Copies of a text keep what only
    they share, for they count as one text; they are a matter for document
    deduplication. Null and empty texts stay as they are. Columns named ``n_lines`` or
    ``n_dropped`` are replaced; all others pass through, whatever their names. ``limits``
    are those of ``recurring_lines``.
    """
    dropped = recurring_lines(documents.select("text"), **limits).groupBy("text_key").agg(F.collect_set("line").alias("dropped"))
    # The list of lines grows with the corpus, so it is never sent to all executors.
    dropped = dropped.hint("merge")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    rows = rows.join(dropped, "text_key", "left").withColumn("lines", F.split("row.text", "\n"))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    left = F.transform(F.array_except(places, F.col("dropped")), lambda i: F.get("lines", i))
    changed = F.col("dropped").isNotNull()
    text = F.when(changed, F.array_join(left, "\n")).otherwise(F.col("row.text"))
    return rows.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")],
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.when(changed, F.size("dropped")).otherwise(F.lit(0)).alias("n_dropped"),
    )


def documents_without_recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed documents without lines that recur across them."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return without_recurring_lines(documents).select("doc_id", "n_lines", "n_dropped", "text")
