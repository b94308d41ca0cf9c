"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from crema.session import checkpoint_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later plans read the stored rows, which survive the loss of any executor and
    stay the same when a task is repeated.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
