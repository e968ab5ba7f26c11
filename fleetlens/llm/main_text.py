"""The main text of web pages, told from what surrounds it by a minimum cut.

A page becomes a sequence of blocks. A classifier gives each block a cost for either
label, content or boilerplate. Blocks that follow each other, or stand in the same part
of the page, pay when their labels differ. The cheapest labelling of the whole page is a
minimum cut of that graph, so a short paragraph between long ones stays, and a sentence
among links goes.

The classifier is learnt from pages that mark their article, menus and so on themselves;
it knows blocks by their length, links, ending and kind of element, and so also reads pages
without such marks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.minimum_cut import labelled
from fleetlens.llm.page_blocks import BESIDE, INSIDE, UNKNOWN, Block, blocks_of
from fleetlens.llm.tables import drawn
from fleetlens.sources.tables import read_table

#: The log-odds of content for each feature of a block.
BlockModel = dict[str, float]

#: What is assumed before any page is read, as numbers of blocks in and beside main texts.
ASSUMED = {
    "words 1": (4, 12), "words 2": (4, 12), "words 4": (6, 8), "words 8": (8, 6), "words 16": (12, 4), "words 32": (16, 2),
    "words 64": (20, 1), "links 0": (12, 6), "links 1": (8, 4), "links 2": (3, 6), "links 3": (1, 10), "links 4": (1, 20),
    "sentence yes": (14, 5), "sentence no": (4, 10), "tag heading": (4, 3), "tag p": (14, 5), "tag li": (4, 8), "tag other": (4, 6),
}
#: What a mark in the page adds for and against content. It outweighs every text and all edges.
INSIDE_SCORE, BESIDE_SCORE = 800, 1200
#: What speaks against unmarked blocks of a page that marks its main text.
OUTSIDE_SCORE = 200
#: The most that the text of a block counts, and the weight of an edge.
TEXT_SCORE, EDGE = 300, 100


def features(block: Block) -> list[str]:
    """What the classifier sees of a block."""
    words = block.text.count(" ") + 1
    kind = "heading" if block.tag in ("h1", "h2", "h3", "h4", "h5", "h6") else block.tag if block.tag in ("p", "li") else "other"
    return [
        f"words {min(64, 1 << (words.bit_length() - 1))}", f"links {int(4 * block.linked)}",
        "sentence yes" if block.text.rstrip("\"'»”’)").endswith((".", "!", "?", "…", "。", ":")) else "sentence no", f"tag {kind}",
    ]


def fit_block_model(pages: DataFrame, sample_pages: int = 2000) -> BlockModel:
    """The classifier, learnt from about ``sample_pages`` of ``pages``, drawn by a hash of their ``url``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column("html"):
                seen.update((f, b.place == INSIDE) for b in blocks_of(page.as_py()) if b.place != UNKNOWN for f in features(b))
        rows = [(f, n if inside else 0, 0 if inside else n) for (f, inside), n in seen.items()]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "inside", "beside"])

    sample = drawn(pages.select("url", "html"), sample_pages, "url").select("html")
    counts = sample.mapInArrow(count, "feature string, inside long, beside long").groupBy("feature").agg(F.sum("inside"), F.sum("beside"))
    found = {r[0]: (r[1], r[2]) for r in counts.collect()}
    model = {}
    for group in ("words", "links", "sentence", "tag"):
        names = [name for name in ASSUMED if name.startswith(group)]
        both = {name: [a + b for a, b in zip(ASSUMED[name], found.get(name, (0, 0)), strict=True)] for name in names}
        inside, beside = (sum(n[i] for n in both.values()) for i in (0, 1))
        model |= {name: math.log(n[0] / inside) - math.log(n[1] / beside) for name, n in both.items()}
    return model


def block_scores(blocks: list[Block], model: BlockModel) -> list[int]:
    """How much speaks for each block being content (above zero) or boilerplate."""
    marked = any(b.place == INSIDE for b in blocks)
    out = []
    for block in blocks:
        text = round(100 * sum(model[f] for f in features(block)))
        place = {INSIDE: INSIDE_SCORE, BESIDE: -BESIDE_SCORE, UNKNOWN: -OUTSIDE_SCORE if marked else 0}[block.place]
        out.append(max(-TEXT_SCORE, min(TEXT_SCORE, text)) + place)
    return out


def content_blocks(blocks: list[Block], model: BlockModel) -> list[Block]:
    """The blocks on the content side of the minimum cut.

    Each block has an edge to the next one and one to the element around it, which is a
    node without a score of its own; such nodes have an edge to the element around them.
    """
    scores = block_scores(blocks, model)
    edges = [(i, i + 1, EDGE) for i in range(len(blocks) - 1)]
    nodes: dict[int, int] = {}
    for i, block in enumerate(blocks):
        inner = i
        for element in block.around:
            known = element in nodes
            node = nodes.setdefault(element, len(scores))
            if not known:
                scores.append(0)
            edges.append((inner, node, EDGE if inner == i else EDGE // 2))
            inner = node
            if known:
                break
    keep = labelled(scores, edges)
    return [block for block, kept in zip(blocks, keep) if kept]


def main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``text`` holds the content blocks in page order, one on each line; it is empty for a
    page without any, or whose ``html`` is null or empty. Repeated pages are each returned.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = ["\n".join(b.text for b in content_blocks(blocks_of(page.as_py()), model)) for page in rows.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every landed page."""
    pages = read_table(spark, base_dir, "pages")
    return main_text(pages, fit_block_model(pages))
