"""Landed tables of the telemetry fleet, read as Parquet.

Tables live side by side in one folder as ``<name>.parquet``.  Reading goes
through Spark's Parquet source so that column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = ("gateways", "registry_lines", "pin_probes", "topic_records",
                "reading_logs", "text_lines")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """``path`` as a pattern that only it matches.

    A file stream takes a single file only by a pattern; a folder it takes either way.
    """
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
