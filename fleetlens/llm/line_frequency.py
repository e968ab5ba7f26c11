"""Quality rules for whole texts, among them how often their lines stand in other documents of a host.

All rules are built-in column expressions. Lines are trimmed and lower-cased, and
their hashes are counted over the documents of each host (``source``).
Lines above the limit are taken as page furniture: they are removed from every
document but one, and a document that is depleted by that is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import SPACES, row_key, stored, words
from fleetlens.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
#: Words per window of the repetition rule.
WINDOW = 3


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words inside windows that occur twice or more in the text.

    Each window's hash and place share one number, so one sort brings equal windows
    together. The hash keeps all bits that the places don't need.
    """
    n, none = F.size("words"), F.array().cast("array<bigint>")
    frame = frame.withColumn("bits", F.length(F.bin(n)))

    def hashed(word: Column, i: Column) -> Column:
        window = F.xxhash64(word, *[F.get("words", i + k) for k in range(1, WINDOW)])
        return F.call_function("shiftleft", window, F.col("bits")).bitwiseOR(i.cast("long"))

    def equals(step: int) -> Callable[[Column, Column], Column]:
        return lambda value, i: F.call_function("shiftright", value.bitwiseXOR(F.get("windows", i + step)), F.col("bits")) == 0

    starts = F.slice("words", 1, F.greatest(n - (WINDOW - 1), F.lit(0)))
    frame = frame.withColumn("windows", F.sort_array(F.transform(starts, hashed)))
    frame = frame.withColumn("repeated", F.filter("windows", equals(1)))
    frame = frame.withColumn(
        "repeated", F.when(F.size("repeated") > 0, F.array_union("repeated", F.filter("windows", equals(-1)))).otherwise(none)
    )
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    frame = frame.withColumn("places", F.sort_array(F.transform("repeated", lambda value: value.bitwiseAND(mask))))
    steps = F.zip_with("places", F.slice("places", 2, F.size("places")), lambda a, b: F.least(F.lit(WINDOW).cast("long"), b - a))
    return frame.withColumn("n_repeat_words", F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)).drop(
        "bits", "windows", "repeated", "places"
    )


def line_key(line: Column, host: str) -> Column:
    """The hash of a line within its host; white space around the line and case don't matter."""
    return F.xxhash64(F.col(host), F.lower(F.btrim(line, F.lit(SPACES))))


def frequent_lines(once: DataFrame, line_limit: int) -> DataFrame:
    """``line`` and ``keeper``, the document that keeps it, of lines in more than ``line_limit`` documents.

    ``once`` has one row of ``row_key`` and ``line`` for each document and different line.
    """
    counted = once.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("row_key").alias("keeper"))
    return stored(counted.where(F.col("n") > line_limit).select("line", "keeper"), "frequent-lines")


def text_measures(documents: DataFrame) -> DataFrame:
    """One row per document with the counts that the rules need.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, and ``lines``: hash and characters of every line with a
    word. All are 0 or empty for a null or empty text.
    """
    rows = documents.select(
        row_key("doc_id", "source", "text").alias("row_key"), "doc_id", "source", F.coalesce("text", F.lit("")).alias("text")
    )
    rows = _repeated_words(rows.withColumn("words", words("text")))
    rows = rows.withColumn("n_words", F.size("words").cast("long")).withColumn(
        "word_chars", F.length(F.array_join("words", "")).cast("long")
    ).drop("words")
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return rows.withColumn("full_lines", lines).select(
        "row_key", "doc_id", "source", "n_words", "word_chars", F.length("text").cast("long").alias("n_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.transform(
            "full_lines",
            lambda line: F.struct(
                line_key(line, "source").alias("line"), F.length(line).alias("chars")
            ),
        ).alias("lines"),
    )


def quality_rules(
    documents: DataFrame, least_words: int = 50, most_repeated: int = 50, line_limit: int = 100, most_removed: int = 50,
) -> DataFrame:
    """The rules' counts and verdict for every document.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of the words in repeated windows. ``n_removed_chars``:
    characters of lines that stand in more than ``line_limit`` documents of the host; the
    document with the smallest row key keeps such a line, so no content is lost
    altogether. ``kept``: the base rules hold and at most ``most_removed`` percent
    of the text was removed.

    A null source is a host of its own. Rows that repeat exactly count as one
    document and get the same result.
    """
    measures = stored(text_measures(documents), "measures")
    texts = measures.select("row_key", "lines").dropDuplicates(["row_key"])
    lines = texts.select("row_key", F.explode("lines").alias("found")).select("row_key", "found.line", "found.chars")
    once = texts.select("row_key", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    removed = lines.join(frequent_lines(once, line_limit), "line").where("row_key != keeper").groupBy("row_key").agg(F.sum("chars").alias("n_removed_chars"))
    judged = measures.drop("lines").join(removed, "row_key", "left").withColumn("n_removed_chars", F.coalesce("n_removed_chars", F.lit(0)))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    depleted = 100 * F.col("n_removed_chars") > most_removed * F.col("n_chars")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"), "n_removed_chars",
    )


def without_frequent_lines(documents: DataFrame, line_limit: int = 100) -> DataFrame:
    """``documents`` without the lines that stand in more than ``line_limit`` documents of their host.

    These are the lines that ``quality_rules`` counts in ``n_removed_chars``; one document
    keeps each of them. Lines without a word, null texts and all other columns stay as they are.
    """
    key = row_key("doc_id", "source", "text").alias("row_key")
    full = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    once = documents.select(key, F.explode(F.transform(full, lambda line: line_key(line, "source"))).alias("line")).distinct()
    removed = once.join(frequent_lines(once, line_limit), "line").where("row_key != keeper").groupBy("row_key")
    # The list of lines grows with the corpus, so it is never sent to all executors.
    removed = removed.agg(F.collect_list("line").alias("removed")).hint("merge")
    rows = documents.select(F.struct("*").alias("_row"), key).join(removed, "row_key", "left")
    left = F.filter(F.split("_row.text", "\n"), lambda line: ~F.array_contains("removed", line_key(line, "_row.source")))
    text = F.when(F.col("removed").isNull(), F.col("_row.text")).otherwise(F.array_join(left, "\n"))
    return rows.select(*[(text if name == "text" else F.col("_row")[name]).alias(name) for name in documents.columns])


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality rules over every landed document."""
    return quality_rules(read_table(spark, base_dir, "documents"))
