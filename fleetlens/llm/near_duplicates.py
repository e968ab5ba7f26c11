"""Near-duplicate documents by a chosen-path set similarity join.

1. Every text becomes its set of five-word shingles and a signature of minwise
   tokens (the smallest shingle under each of many hash functions).
2. Several independent trees branch the distinct sets: a node picks two
   signature places by hash, and a set goes to the child of its token at each.
   Two sets of similarity s stay together in one child with probability s per
   place, so for s >= 0.75 each tree joins them with a probability of at least
   (2s - 1) / s^2 = 0.89, however deep it grows. Nodes that hold few sets are
   compared exhaustively by signature; larger ones branch again. Sets that still
   share a large node at the last level have agreed on every token of their path
   and are kept together for step 3.
3. What the trees put together forms families. Inside a family all links are
   confirmed on the full shingle sets, in blocks of bounded size.

Only steps 1 and 3 read texts. No step gathers a family, a component or a group
of copies in one task: copies are one set from the start, and large families are
dealt out in blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.shingles import chunks, keys, mix, shingle_sets
from fleetlens.llm.tables import WORD, row_key, stored
from fleetlens.sources.tables import read_table

#: Minwise tokens of a signature.
PLACES = 64
#: Levels that a tree grows between two counts of its nodes.
STEP = 2


def trees_for(recall: float, similarity: float) -> int:
    """Number of trees that find a pair of the given similarity with probability ``recall`` or more."""
    found = (2 * similarity - 1) / similarity**2
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - found)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles under each of ``PLACES`` hash functions (32 bits each)."""
    factors = (keys(PLACES, 4) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    offsets = (keys(PLACES, 5) >> np.uint64(32)).astype(np.uint32)
    low = np.full(PLACES, np.iinfo(np.uint32).max, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 4096):
        low = np.minimum(low, (factors[:, None] * values[None, i : i + 4096] + offsets[:, None]).min(axis=1))
    return low


def sketches(documents: DataFrame, width: int = 5) -> DataFrame:
    """``(doc_id, row_key, n_shingles, set_id, signature)`` of every document; ``set_id`` is null for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, signatures = [], [], []
            for group in chunks(batch.column("text").to_pylist()):
                for found in shingle_sets(group, width):
                    sizes.append(len(found))
                    digest = hashlib.blake2b(found.tobytes(), digest_size=8).digest()
                    ids.append(int.from_bytes(digest, "little", signed=True) if len(found) else None)
                    signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(signatures, pa.binary())],
                ["doc_id", "row_key", "n_shingles", "set_id", "signature"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("row_key"), "text")
    return rows.mapInArrow(sketch, "doc_id long, row_key long, n_shingles long, set_id long, signature binary")


def children(nodes: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """The two child nodes of each set: one for its token at each of two places that the node picks."""
    picks = mix(nodes)
    first = picks % np.uint64(PLACES)
    second = (first + np.uint64(1) + (picks >> np.uint64(32)) % np.uint64(PLACES - 1)) % np.uint64(PLACES)
    rows = np.arange(len(nodes))
    out = np.empty((len(nodes), 2), dtype=np.uint64)
    for i, place in enumerate((first, second)):
        token = signatures[rows, place.astype(np.int64)].astype(np.uint64)
        out[:, i] = mix(mix(nodes + place + np.uint64(1)) ^ (token << np.uint64(8)))
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, PLACES)


def grow(sets: DataFrame, trees: int = 0) -> DataFrame:
    """``(node, set_id)`` after ``STEP`` more levels.

    ``sets`` holds ``set_id``, ``signature`` and ``node``; with ``trees``, each
    set starts at the roots of so many trees instead.
    """

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("set_id").to_numpy(zero_copy_only=False)
            signatures = _matrix(batch.column("signature"))
            starts = keys(trees, 6) if trees else [batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)]
            for start in starts:
                nodes, rows = np.broadcast_to(start, len(ids)), np.arange(len(ids))
                for _ in range(STEP):
                    nodes, rows = children(nodes, signatures[rows]).ravel(), np.repeat(rows, 2)
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(ids[rows])], ["node", "set_id"])

    return sets.mapInArrow(branch, "node long, set_id long").distinct()


def by_group(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.Table]:
    """The groups of rows that share ``columns``, from batches sorted by them."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not table.num_rows:
            continue
        changes = np.zeros(table.num_rows, dtype=bool)
        for column in columns:
            values = table.column(column).to_numpy()
            changes[1:] |= values[1:] != values[:-1]
        cuts = [0, *np.flatnonzero(changes).tolist()]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def linked(adjacent: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix with a true diagonal, the first row of its connected component."""
    labels = np.arange(len(adjacent))
    while True:
        lower = np.where(adjacent, labels[None, :], len(labels)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def compared(nodes: DataFrame, least: float) -> DataFrame:
    """Edges ``(a, b)`` that join the sets of each node whose signatures agree in ``least`` of their places or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches, ["node"]):
            ids = group.column("set_id").to_numpy()
            signatures = _matrix(group.column("signature"))
            agree = np.stack([(signatures == row).sum(axis=1) for row in signatures]) >= least * PLACES
            labels = linked(agree)
            moved = labels != np.arange(len(ids))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["a", "b"])

    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "a long, b long").distinct()


def candidate_edges(sets: DataFrame, similarity: float, recall: float, node_limit: int, levels: int) -> DataFrame:
    """Edges that join sets which may be similar, from all trees."""
    #: Four standard deviations of the share of places in which a just similar pair agrees.
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / PLACES)
    nodes, level, found = grow(sets, trees_for(recall, similarity)), STEP, []
    while True:
        nodes = stored(nodes, "tree-nodes")
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("first")).where("n > 1")
        nodes = stored(nodes.join(sizes, "node"), "shared-nodes")
        small, large = nodes.where(F.col("n") <= node_limit), nodes.where(F.col("n") > node_limit)
        found.append(stored(compared(small.select("node", "set_id").join(sets, "set_id"), least), "similar"))
        if large.isEmpty():
            break
        if level >= levels:
            found.append(large.select(F.col("set_id").alias("a"), F.col("first").alias("b")).where("a != b").distinct())
            break
        nodes, level = grow(large.select("node", "set_id").join(sets, "set_id")), level + STEP
    edges = found[0]
    for more in found[1:]:
        edges = edges.union(more)
    return edges


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The number of elements that each two of the sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    common = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        block = np.zeros((n, 8192), dtype=np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        common += block @ block.T
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    common[np.arange(n), np.arange(n)] = sizes
    return common


def confirmed(members: DataFrame, similarity: float, width: int) -> DataFrame:
    """Edges ``(a, b)`` that join the sets linked within each ``(family, block)``, on full shingle sets.

    ``members`` holds ``family``, ``block``, ``set_id`` and ``text``. Within a
    block every pair is compared; its links are returned as one star for each
    group of linked sets.
    """
    percent = round(100 * similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches, ["family", "block"]):
            ids = group.column("set_id").to_numpy()
            sets = [s for part in chunks(group.column("text").to_pylist()) for s in shingle_sets(part, width)]
            common = intersections(sets).astype(np.int64)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            labels = linked(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
            moved = labels != np.arange(len(ids))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["a", "b"])

    dealt = members.repartition("family", "block").sortWithinPartitions("family", "block")
    return dealt.mapInArrow(confirm, "a long, b long")


def _in_blocks(families: DataFrame, block_sets: int, block_shingles: int) -> DataFrame:
    """Adds ``blocks``, how many blocks the family needs, and ``block``, the set's own one."""
    sizes = families.groupBy("family").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / block_sets, F.sum("n_shingles") / block_shingles)).cast("int").alias("blocks")
    )
    return families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))


def family_edges(
    families: DataFrame, with_text: Callable[[DataFrame], DataFrame], similarity: float, width: int,
    block_sets: int = 256, block_shingles: int = 2_000_000,
) -> DataFrame:
    """Edges that join all linked sets of each family, confirmed on full shingle sets.

    A family of one block is compared as a whole. In larger ones, every block is
    first compared together with the family's first block, which joins most sets
    that have many links. Then the sets outside the family's largest component so
    far meet all others, block by block; pairs inside that component need no
    comparison, as they are joined already. So no link between two components is
    missed, and the work grows with the family, not with its square, unless its
    sets are hardly linked.
    """
    blocks = stored(_in_blocks(families, block_sets, block_shingles), "blocks")
    anchors = blocks.where("blocks > 1 AND block = 0").withColumn("block", F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)))
    first = blocks.where("blocks = 1 OR block > 0").unionByName(anchors)
    edges = stored(confirmed(with_text(first), similarity, width), "links")
    large = blocks.where("blocks > 1")
    if large.isEmpty():
        return edges
    labels = connected_components(edges).withColumnRenamed("node", "set_id")
    large = stored(
        large.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "large-families"
    )
    main = (
        large.groupBy("family", "component").count().groupBy("family")
        .agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    )
    outside = large.join(main, "family").where("component != main")
    outside = stored(
        _in_blocks(outside.select("family", "set_id", "n_shingles"), block_sets, block_shingles), "outside"
    )
    meets = (
        outside.select("family", F.col("blocks").alias("outer_blocks")).distinct()
        .withColumn("outer", F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)))
    )
    every = large.join(meets, "family").select("family", "set_id", (F.col("outer") * F.col("blocks") + F.col("block")).alias("block"))
    spread = large.select("family", F.col("blocks").alias("inner_blocks")).distinct()
    visitors = (
        outside.join(spread, "family").withColumn("inner", F.explode(F.sequence(F.lit(0), F.col("inner_blocks") - 1)))
        .select("family", "set_id", (F.col("block") * F.col("inner_blocks") + F.col("inner")).alias("block"))
    )
    return edges.union(confirmed(with_text(every.union(visitors).distinct()), similarity, width))


def linked_rows(
    documents: DataFrame, similarity: float = 0.75, width: int = 5, recall: float = 0.9999,
    node_limit: int = 128, levels: int = 4, among: DataFrame | None = None,
) -> DataFrame:
    """``(doc_id, row_key, n_shingles, component, component_id)`` of every row, as ``near_duplicates`` links them.

    ``row_key`` is that of ``doc_id`` and ``text``. ``component`` names the group by
    one of its shingle sets, whatever ids its rows have; it is null for a text
    without words. ``component_id`` is the group's smallest ``doc_id``. With ``among``, a table of
    ``doc_id``, all other rows are left out after each text is read once.
    """
    rows = sketches(documents, width)
    if among is not None:
        rows = rows.join(among.hint("merge"), "doc_id", "left_semi")
    rows = stored(rows, "sketches")
    sets = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
    )
    sets = stored(sets, "sets")
    edges = candidate_edges(sets.select("set_id", "signature"), similarity, recall, node_limit, levels)
    families = connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    families = stored(families.join(sets.select("set_id", "row_key", "n_shingles"), "set_id"), "families")
    # Both sides grow with the corpus, so neither is ever sent to all executors.
    members = families.select("row_key", "set_id").hint("merge")
    chosen = documents.select(row_key("doc_id", "text").alias("row_key"), "text").join(members, "row_key")
    texts = stored(chosen.select("set_id", "text").dropDuplicates(["set_id"]), "family-texts")
    links = family_edges(families.drop("row_key"), lambda members: members.join(texts, "set_id"), similarity, width)
    labels = connected_components(links).withColumnRenamed("node", "set_id")
    named = sets.select("set_id", "doc_id").join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component", "component_id")
    return rows.select("doc_id", "row_key", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "row_key", "n_shingles", "component",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def near_duplicates(documents: DataFrame, **limits: float) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is ``similarity`` or more; a text with fewer words has
    its whole word sequence as its one shingle. Returns, for each row of
    ``documents`` (``doc_id`` and ``text``; other columns are ignored):
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable
    over links) and ``kept`` (whether that is the document itself).

    Rows with a null or empty text, or one without words, are linked with
    nothing. Repeated rows are each returned, with the same result. A row without
    a ``doc_id`` takes part in links, but never names a group while another row of
    it has an id. ``limits`` are those of ``linked_rows``.
    """
    return linked_rows(documents, **limits).select("doc_id", "n_shingles", "component_id").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns, whatever their names.

    It is the one with the smallest ``doc_id``; ids that are null or repeat never
    decide how many texts stay. Documents without words all stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = linked_rows(documents).where("component IS NOT NULL").groupBy("component").agg(first.alias("_kept"))
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    keyed = documents.where(has_words).select(F.struct("*").alias("_row"), row_key("doc_id", "text").alias("_key"))
    # The list of rows grows with the corpus, so it is never sent to all executors.
    alone = keyed.join(kept.select("_kept").hint("merge"), F.col("_key") == F.col("_kept"), "left_semi")
    return alone.dropDuplicates(["_key"]).select("_row.*").unionByName(documents.where(~has_words))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every landed document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
