"""Files of bare tokens: the bytes of every shard, and reading from any place on."""

from __future__ import annotations

import glob
import os

import numpy as np

from fleetlens.llm.training_order import tokens_from, training_sequences, write_token_files


def test_files_hold_all_tokens_in_order_and_can_be_read_from_any_place(spark, tmp_path):
    documents = spark.range(400).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 1 + id % 90), i -> concat('word', i * id, '\\n'))) AS text")
    sequences = training_sequences(documents.repartition(5), length=64, shard_sequences=100)
    path = str(tmp_path / "tokens")
    write_token_files(sequences, path)
    rows = sorted(sequences.select("shard", "place", "byte_offset", "tokens").collect(), key=lambda r: r.place)
    shards = sorted({r.shard for r in rows})
    assert len(shards) > 3 and [r.place for r in rows] == list(range(len(rows)))
    # A line feed within the tokens must not be taken for the end of a record.
    assert any(b"\n" in r.tokens for r in rows)
    for shard in shards:
        (name,) = glob.glob(os.path.join(path, f"shard={shard}", "*.txt"))
        own = [r for r in rows if r.shard == shard]
        with open(name, "rb") as file:
            assert file.read() == b"".join(bytes(r.tokens) + b"\n" for r in own)
            for start in (0, len(own) // 2, len(own) - 1):
                found = list(tokens_from(file, own[start].byte_offset, length=64))
                assert len(found) == len(own) - start
                assert all(np.array_equal(a, np.frombuffer(r.tokens, dtype="<u2")) for a, r in zip(found, own[start:], strict=True))
            assert not list(tokens_from(file, 128 * len(own), length=64))
