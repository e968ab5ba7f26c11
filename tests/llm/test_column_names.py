"""Operators that return whole documents keep columns of any name."""

from __future__ import annotations

import pytest

from fleetlens.llm.line_frequency import without_frequent_lines
from fleetlens.llm.line_templates import without_recurring_lines
from fleetlens.llm.mixing import mixed_documents
from fleetlens.llm.near_duplicates import without_near_duplicates

NAMES = ("_key", "_row", "row_key", "text_key", "set_id", "_copies", "col", "row", "lines", "dropped", "_kept", "size")


@pytest.mark.parametrize("operator", [mixed_documents, without_frequent_lines, without_near_duplicates, without_recurring_lines])
def test_columns_pass_through(spark, operator):
    rows = [(i, " ".join("abcdef"[i] * n for n in range(1, 12)), "s", *range(i, i + len(NAMES))) for i in range(6)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{name} int" for name in NAMES)
    documents = spark.createDataFrame([*rows, (9, None, None, *[None] * len(NAMES))], schema)
    result = operator(documents)
    assert result.columns[: len(documents.columns)] == documents.columns
    got = {tuple(r)[: len(documents.columns)] for r in result.collect()}
    assert set(rows) <= got
