"""Export jobs: accepted metric points as JSON envelopes and as line protocol.

Each job returns the rows it would write; the ``write_*`` functions are the
sinks that put them into text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import protocol as P
from fleetlens.sources import metrics as S
from fleetlens.sources.tables import read_table

LINES_PER_FILE = 100_000


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.accepted_points(S.parse_envelopes(read_table(spark, base_dir, "metric_batches")))


def metric_json_batches(spark: SparkSession, base_dir: str, max_points: int = P.ENVELOPE_POINTS) -> DataFrame:
    """Envelopes of at most ``max_points`` points per instance and 10-second flush window."""
    return P.metric_envelopes(_points(spark, base_dir), max_points)


def export_line_protocol(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line-protocol text per accepted point."""
    pts = _points(spark, base_dir)
    return pts.select("batch_id", "pos", "app_id", "instance_index", P.line_protocol(pts).alias("line"))


def line_protocol_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported lines read back, with the app and instance added as source tags."""
    lines = export_line_protocol(spark, base_dir)
    read = P.read_line_protocol(
        lines, {"app_id": F.col("app_id"), "instance_index": F.col("instance_index")}
    )
    return read.select("batch_id", "pos", "name", "tags", "field", "value", "value_text", "ts")


def write_envelopes(envelopes: DataFrame, dst: str) -> None:
    """One envelope body per line of text, files grouped by instance."""
    envelopes.select("body").write.mode("overwrite").text(dst)


def write_line_protocol(lines: DataFrame, dst: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Line-protocol text files of at most ``lines_per_file`` lines each."""
    lines.select("line").write.mode("overwrite").option("maxRecordsPerFile", lines_per_file).text(dst)
