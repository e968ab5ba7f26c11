"""Typed access to JSON documents held as VARIANT values.

Telemetry documents mix integers, decimals and strings in the same field, so
they are parsed once into VARIANT and read with the type each consumer needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# 917.0 is held as a decimal without its trailing zero, 917 as an integer. Only
# integers of 19 digits or more, which no integer type holds, are decimals too.
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\((19|[23][0-9]),0\))$"


def parse_document(text: Column) -> Column:
    """The text as VARIANT when it is one complete JSON value, else NULL.

    A JSON parser stops where the first value ends and ignores what follows. So the
    text is parsed as the first item of a list that ends with the text's hash, which
    is found in its place only if the text holds exactly one value.
    """
    end = F.xxhash64(text)
    listed = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]"))))
    whole = F.filter(listed, lambda v: F.try_variant_get(v, "$[1]", "bigint") == end)
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def is_number(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(NUMBER_TYPES)


def is_integer(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(INTEGER_TYPES)


def is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def number_value(v: Column) -> Column:
    """The value as double when it is a JSON number, else NULL."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def text_value(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def get(v: Column, path: str, type_name: str) -> Column:
    """Read a path with a cast; a missing path or a failed cast gives NULL."""
    return F.try_variant_get(v, path, type_name)
