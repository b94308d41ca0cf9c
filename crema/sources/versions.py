"""Stored results that readers see whole or not at all.

New files lie under names of their own until everything is written. One rename at the end then makes them
current; whatever stops before it leaves readers with what they had.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _hadoop(spark: SparkSession, path: str):
    """Hadoop's file classes, and the filesystem and context of a path."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    files = hadoop.Path(path).getFileSystem(conf)
    return hadoop, files, hadoop.FileContext.getFileContext(files.makeQualified(hadoop.Path(path)).toUri(), conf)


def _rename(spark: SparkSession, source: str, target: str, replace: bool) -> None:
    hadoop, files, context = _hadoop(spark, target)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    context.rename(files.makeQualified(hadoop.Path(source)), files.makeQualified(hadoop.Path(target)), options)


def _newest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the newest version list; 0 and nothing before the first."""
    hadoop, files, _ = _hadoop(spark, root)
    folder = hadoop.Path(root, "versions")
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")]
    if not numbers:
        return 0, {}
    text = spark.read.text(os.path.join(root, "versions", f"{max(numbers):09d}.json")).first()[0]
    return max(numbers), json.loads(text)


def current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that holds each part of a stored result now."""
    return {name: os.path.join(root, folder) for name, folder in _newest(spark, root)[1].items()}


def replace_folders(spark: SparkSession, root: str, folders: dict[str, str]) -> None:
    """Make new folders (below ``root``) current for the named parts, all at once; other parts stay.

    A second writer that got there first makes this fail, and nothing changes.
    """
    number, known = _newest(spark, root)
    hadoop, files, _ = _hadoop(spark, root)
    hidden = os.path.join(root, "versions", f".{uuid.uuid4().hex}")
    out = files.create(hadoop.Path(hidden))
    out.write(bytearray(json.dumps(known | folders).encode()))
    out.close()
    _rename(spark, hidden, os.path.join(root, "versions", f"{number + 1:09d}.json"), replace=False)


def replace_csv(df: DataFrame, path: str) -> None:
    """Write rows as one CSV file with a header and a byte order mark, in place of the one that is there.

    For results of limited size: one task writes the file.
    """
    spark = df.sparkSession
    folder = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}-{uuid.uuid4().hex}")
    first, *others = df.columns
    df.toDF("\ufeff" + first, *others).coalesce(1).write.option("header", True).csv(folder)
    hadoop, files, _ = _hadoop(spark, folder)
    part = next(name for f in files.listStatus(hadoop.Path(folder)) if (name := f.getPath().getName()).startswith("part-"))
    _rename(spark, os.path.join(folder, part), path, replace=True)
    files.delete(hadoop.Path(folder), True)  # made above
