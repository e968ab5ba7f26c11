"""What each stage of the corpus pipeline takes out of a few invented documents."""

from __future__ import annotations

import os
import random
import uuid

import corpus_pipeline


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(800)}x" for _ in range(words))


def noise(seed: int) -> str:
    """Deliberately corrupted text, made up for the test."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("#$%&|<>", k=3)) + f"QZ{draw.randrange(40)}%%" for _ in range(90))


def test_each_stage_removes_its_own(spark, scratch):
    furniture = "all rights of this page are reserved"
    good = {i: f"{prose(i, 70)}\n{prose(i + 500, 20)}" for i in range(120)}
    rows = [(i, text + ("\n" + furniture if i % 10 == 0 else ""), "en", f"s{i % 3}") for i, text in good.items()]
    rows += [(1000 + i, noise(i), "en", "s0") for i in range(100)] + [(2000, good[7] + " more", "en", "s1")]
    documents = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    folder = os.path.join(scratch, f"corpus-{uuid.uuid4().hex}")
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in rows], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        kept[name] = docs.collect()
        if name != "byte-pair encoding":
            assert docs.columns == documents.columns

    texts = [{r.doc_id: r.text for r in kept[name]} for name in ("quality classifier", "line dedup", "near-duplicate removal")]
    assert set(texts[0]) == {*good, 2000}
    assert texts[1] == good | {2000: good[7] + " more"}
    assert texts[2] == good
    mixed = [r.doc_id for r in kept["source mix"]]
    assert set(mixed) <= set(good) and len(mixed) > 60
    assert sorted(r.doc_id for r in kept["byte-pair encoding"]) == sorted(mixed) and all(r.token_ids for r in kept["byte-pair encoding"])
