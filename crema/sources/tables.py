"""Read the project's Parquet tables by name from a folder.

Each table lives in ``<folder>/<name>.parquet``. Reading goes through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("product_history", "cleaning_history", "rinse_history", "message_history")


def has_stored(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds anything but markers and unfinished output."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(where) and not all(f.getPath().getName()[0] in "_." for f in files.listStatus(where))


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None if no rows were written there yet; other errors are raised."""
    return spark.read.parquet(path) if has_stored(spark, path) else None


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).product_history``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
