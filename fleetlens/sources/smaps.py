"""Reader for collected process memory-map (smaps) dumps.

A dump is one text: per mapping a header line ``start-end flags offset
device inode [name]`` followed by ``Key: n kB`` lines. Each dump row is cut
into mappings inside the row (a regex split at header lines), so reading
never shuffles and a dump's mappings stay together in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = r"^[0-9a-fA-F]+-[0-9a-fA-F]+\s"
SPLIT_AT_HEADER = r"\n(?=[0-9a-fA-F]+-[0-9a-fA-F]+\s)"

MAPPING_TYPE = (
    "struct<vm_start:string,vm_end:string,flags:string,inode:bigint,descr:string,size:bigint,rss:bigint,swap:bigint>"
)


def _size(chunk: Column, key: str) -> Column:
    found = F.regexp_extract(chunk, rf"(?m)^{key}:\s+([0-9]+)\s*kB", 1)
    return F.coalesce(F.when(found != "", found.try_cast("bigint")), F.lit(0).cast("bigint"))


def _mapping(chunk: Column) -> Column:
    header = F.substring_index(chunk, "\n", 1)
    tokens = F.split(F.trim(header), r"\s+")
    rng = F.split(tokens.getItem(0), "-")
    return F.struct(
        F.lower(rng.getItem(0)).alias("vm_start"),
        F.lower(rng.getItem(1)).alias("vm_end"),
        tokens.getItem(1).alias("flags"),
        F.try_element_at(tokens, F.lit(5)).try_cast("bigint").alias("inode"),
        F.coalesce(F.try_element_at(tokens, F.lit(6)), F.lit("")).alias("descr"),
        _size(chunk, "Size").alias("size"),
        _size(chunk, "Rss").alias("rss"),
        _size(chunk, "Swap").alias("swap"),
    )


def mapping_array(text: Column) -> Column:
    """array<struct> of a dump's mappings, in order."""
    chunks = F.filter(F.split(F.regexp_replace(text, "\r\n", "\n"), SPLIT_AT_HEADER), lambda c: c.rlike(HEADER))
    return F.transform(chunks, _mapping)


def with_mappings(dumps: DataFrame) -> DataFrame:
    return dumps.select("dump_id", "app_id", "instance_index", "ts", mapping_array(F.col("text")).alias("mappings"))


def parse_smaps(dumps: DataFrame) -> DataFrame:
    """One row per mapping: range, flags, inode, name and sizes in kB."""
    exploded = with_mappings(dumps).select(
        "dump_id", "app_id", "instance_index", "ts", F.posexplode("mappings").alias("pos", "m")
    )
    return exploded.select("dump_id", F.col("pos").cast("int").alias("pos"), "app_id", "instance_index", "ts", "m.*")
