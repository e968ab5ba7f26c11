"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Every source gets a target size in words and with it a number of copies per
document, say 1.3. The whole copies (1) are certain. The rest (0.3) is the
inclusion probability of one more copy: documents are ranked by their random
odds ``u / (1 - u)`` divided by their inclusion odds ``p / (1 - p)``, and the
first ones are taken until the target is filled. ``u`` comes from a hash of the
document, so reruns agree.

Ranks are never computed over a whole source in one task: each source is cut
into about the square root of its number of documents rank bands, whose sizes
show which band the target ends in; only that band is ordered. If it leaves a gap,
the later documents that fit into the gap are searched in the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import row_key, stored, word_count
from fleetlens.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: Most copies of one document that a mix may hold.
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    The sources, ordered by name (code points, null last), have the ``weights`` in
    turn and share the sum of all sizes by them. A target stops at ``most_copies``
    times the source's size; what is left over is shared by weight among the others
    until no target is above its stop. That fixed point takes one pass: with the
    sources ordered by the share per weight at which they stop, what is left for a
    source and its successors, per weight, rises as long as sources stop and falls
    after that, so its maximum is the share that the others get.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")))
    weighed = weighed.withColumn("stop", most_copies * F.col("source_size").cast("double"))
    weighed = weighed.withColumn("_share", F.col("stop") / F.col("weight"))
    order = Window.orderBy("_share", F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    weighed = weighed.withColumn(
        "_level",
        (F.sum("source_size").over(whole) - F.coalesce(F.sum("stop").over(before), F.lit(0.0))) / F.sum("weight").over(after),
    )
    return weighed.withColumn("_level", F.max("_level").over(whole)).select(
        "source", "source_size", F.least("stop", F.col("weight") * F.col("_level")).alias("target")
    )


def _rank(probability: Column, preference: Column) -> Column:
    """Random odds over inclusion odds, mapped to the interval from 0 to 1 in the same order."""
    u = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    ratio = (u / (1 - u)) / (preference * probability / (1 - probability))
    return ratio / (1 + ratio)


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
    preference: Column | None = None, seed: int = 17,
) -> DataFrame:
    """How many copies of every document the mix takes.

    ``documents`` holds ``doc_id``, ``text`` and ``source``. ``preference``, a
    positive number for each document, multiplies its odds of an extra copy; by
    default all documents of a source have the same. Returns ``row_key`` (of
    ``doc_id``, ``source`` and ``text``), ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (``size`` times
    ``copies``).

    Sizes of null texts are 0, and documents without words get whole copies only.
    A null source is a source of its own. A document that would overfill its
    source is passed over for later ones, and the smallest such document is added
    if that brings the sum of ``taken`` nearer to the target. Rows that repeat
    exactly are taken equally often.
    """
    rows = documents.select(
        row_key("doc_id", "source", "text").alias("row_key"), "doc_id", "source", word_count("text").alias("size"),
        (F.lit(1.0) if preference is None else preference.cast("double")).alias("preference"),
    ).withColumn("draw", F.xxhash64("row_key", F.lit(seed)))
    rows = stored(rows, "sizes")

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    sources = sources.select("source", "n", "source_size").join(
        source_targets(sources.select("source", "source_size"), weights, most_copies).select(
            F.col("source").alias("_source"), "target"
        ),
        F.col("source").eqNullSafe(F.col("_source")),
    ).drop("_source")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = (
        sources.withColumn("whole", F.floor(share + 1e-12).cast("int"))
        .withColumn("probability", F.greatest(share - F.col("whole"), F.lit(0.0)))
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("bands", F.ceil(F.sqrt("n")).cast("int"))
        .withColumnRenamed("source", "_source")
    )
    sources = stored(sources, "sources")

    ranked = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "rank", F.when((F.col("size") > 0) & (F.col("probability") > 0), _rank(F.col("probability"), F.col("preference")))
    ).withColumn("band", F.floor(F.col("rank") * F.col("bands")).cast("int"))

    items = ranked.where("band IS NOT NULL").groupBy("source", "wanted", "band", "rank", "row_key").agg(F.sum("size").alias("size"))
    extra = _filled(stored(items, "ranks")).withColumnRenamed("row_key", "_taken")
    return (
        ranked.join(extra, F.col("row_key") == F.col("_taken"), "left")
        .withColumn("copies", F.col("whole") + F.col("_taken").isNotNull().cast("int"))
        .select(
            "row_key", "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )


def _filled(items: DataFrame) -> DataFrame:
    """``row_key`` of the items that fill each source to the size ``wanted``.

    In the order of their ranks, every item is taken that still fits. Each pass takes
    the whole bands before the one in which the gap ends, and what fits of that one.
    The next pass has only later items that fit into the gap left, which are soon
    none.
    """

    def fill(state: Column, item: Column) -> Column:
        fits = item["size"] <= state["left"]
        return F.struct(
            F.when(fits, state["left"] - item["size"]).otherwise(state["left"]).alias("left"),
            F.when(fits, F.concat(state["taken"], F.array(item["row_key"]))).otherwise(state["taken"]).alias("taken"),
        )

    upto = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    start = F.struct(F.col("left").cast("double").alias("left"), F.array().cast("array<bigint>").alias("taken"))
    columns = ["source", "left", "band", "rank", "row_key", "size"]
    rest = items.withColumn("left", F.col("wanted")).where("size <= left").select(columns)
    gaps, taken = [items.groupBy("source").agg(F.first("wanted").alias("left"), F.lit(-1).alias("end"))], []
    while not rest.isEmpty():
        bands = rest.groupBy("source", "left", "band").agg(F.sum("size").alias("band_size"))
        ends = (
            bands.withColumn("before", F.coalesce(F.sum("band_size").over(upto), F.lit(0))).where("before <= left")
            .groupBy("source").agg(F.max("band").alias("end"), F.max_by(F.col("left") - F.col("before"), "band").alias("left"))
        )
        ends = stored(ends.withColumnRenamed("source", "_source"), "ends")
        placed = rest.drop("left").join(ends, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        ending = (
            placed.where("band = end").groupBy("source", "end", "left")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "row_key", "size"))).alias("members"))
            .select("source", "end", F.aggregate("members", start, fill).alias("filled"))
        )
        ending = stored(ending.select("source", "end", "filled.left", "filled.taken"), "ending")
        taken += [placed.where("band < end").select("row_key"), ending.select(F.explode("taken").alias("row_key"))]
        gaps.append(ending.select("source", "left", "end"))
        after = ending.select(F.col("source").alias("_source"), "left", "end")
        rest = rest.drop("left").join(after, F.col("source").eqNullSafe(F.col("_source"))).where("band > end AND size <= left")
        rest = stored(rest.select(columns), "later-ranks")
    found = reduce(DataFrame.union, taken, items.select("row_key").limit(0))
    found = stored(found, "extra")
    # Every item that is left is larger than the gap of its source.
    last = reduce(DataFrame.union, gaps).groupBy(F.col("source").alias("_source")).agg(F.max_by("left", "end").alias("left"))
    spare = (
        items.join(found, "row_key", "left_anti").groupBy("source").agg(F.min(F.struct("size", "row_key")).alias("spare"))
        .join(last, F.col("source").eqNullSafe(F.col("_source"))).where("spare.size < 2 * left").select("spare.row_key")
    )
    return found.union(spare)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with all their columns, whatever their names."""
    copies = mix_sources(documents).where("copies > 0").select(F.col("row_key").alias("_key"), "copies").distinct()
    copies = copies.select("_key", F.sequence(F.lit(1), F.col("copies")).alias("_copies"))
    own = documents.select(F.struct("*").alias("_row"), row_key("doc_id", "source", "text").alias("_key")).join(copies, "_key")
    return own.select("_row", F.explode("_copies")).select("_row.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share that a weighted mix of all landed sources takes of every document."""
    mix = mix_sources(read_table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
