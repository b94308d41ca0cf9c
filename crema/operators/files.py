"""Landed-file inventory and the rule that decides which files cleaning accepts.

Bronze paths look like ``bronze/<site>/<category>/<file_name>``; the file name
starts with the end of its five-minute slot (``yyyy-MM-dd_HH_mm_ss-``). One row
per file, so these operators are narrow projections over ``bronze_files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crema.functions.times import with_file_timestamp
from crema.operators.feeds import FEEDS
from crema.session import spread



def _segment(path: Column, n: int) -> Column:
    """The n-th '/'-separated segment (1-based), without a regular expression."""
    return F.substring_index(F.substring_index(path, "/", n), "/", -1)


def site_of(path: Column) -> Column:
    """The folder after ``bronze/``."""
    return _segment(path, 2)


def category_of(path: Column) -> Column:
    return _segment(path, 3)


def file_name_of(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def header_names(header: Column) -> Column:
    """Split a raw header line on ';' and strip BOM, whitespace and quotes from each name.

    The stripping is two regex passes over the whole line (around separators and
    at both ends) rather than one pass per name.
    """
    junk = '[\\s\\x{FEFF}"]*'
    inner = F.regexp_replace(header, f"{junk};{junk}", ";")
    outer = F.regexp_replace(inner, f"^{junk}|{junk}$", "")
    return F.split(outer, ";")


def file_inventory(bronze_files: DataFrame) -> DataFrame:
    """One row per landed file with its site, feed, name timestamp, size and time."""
    path = F.col("bronze_path")
    named = spread(bronze_files).select(
        path.alias("bronze_path"),
        site_of(path).alias("site"),
        category_of(path).alias("category"),
        file_name_of(path).alias("file_name"),
        F.col("size_bytes"),
        F.col("source_modified_utc").alias("modified_utc"),
    )
    return with_file_timestamp(named, "file_name").select(
        "bronze_path", "site", "category", "file_name",
        F.col("category").isin(list(FEEDS)).alias("known_feed"),
        "file_timestamp",
        F.col("file_name").contains("__").alias("is_version"),
        "size_bytes", "modified_utc",
    )


def _required_array(category: Column) -> Column:
    """The required header names of a category, as an array (NULL for unknown ones)."""
    branches = None
    for spec in FEEDS.values():
        value = F.array(*[F.lit(c) for c in spec.required])
        branches = (F.when(category == spec.category, value) if branches is None
                    else branches.when(category == spec.category, value))
    return branches


def file_status(bronze_files: DataFrame) -> DataFrame:
    """Per landed file: category, parsed header, name timestamp and rejection reason.

    ``reason`` is NULL for an accepted file, else ``unknown_category``,
    ``missing_columns`` (``missing`` lists the absent required names in order) or
    ``bad_name`` (the name has no valid timestamp). Each step is its own
    projection so that no value is recomputed by the steps that use it.
    """
    empty = F.array().cast("array<string>")
    parsed = with_file_timestamp(spread(bronze_files).select(
        F.col("bronze_path"),
        category_of(F.col("bronze_path")).alias("category"),
        header_names(F.col("header")).alias("header_names"),
        file_name_of(F.col("bronze_path")).alias("file_name"),
    ), "file_name").drop("file_name")
    checked = parsed.select(
        "*",
        F.coalesce(F.array_except(_required_array(F.col("category")), F.col("header_names")),
                   empty).alias("absent"),
    )
    reason = (
        F.when(~F.col("category").isin(list(FEEDS)), F.lit("unknown_category"))
        .when(F.size("absent") > 0, F.lit("missing_columns"))
        .when(F.col("file_timestamp").isNull(), F.lit("bad_name"))
    )
    return checked.select(
        "bronze_path", "category", "header_names", "file_timestamp",
        reason.alias("reason"),
        F.when(F.col("category").isin(list(FEEDS)), F.col("absent")).otherwise(empty).alias("missing"),
    )


def quarantine_bad_files(bronze_files: DataFrame) -> DataFrame:
    """Files that cleaning must reject, with the reason, so that the others proceed."""
    return (
        file_status(bronze_files)
        .where(F.col("reason").isNotNull())
        .select("bronze_path", "category", "reason", "missing")
    )


def accepted_files(bronze_files: DataFrame, category: str, status: DataFrame | None = None) -> DataFrame:
    """Accepted files of one feed: ``source_file``, header names and name timestamp.

    ``status`` may pass an already computed :func:`file_status` to share it
    between feeds.
    """
    return (
        (status if status is not None else file_status(bronze_files))
        .where((F.col("category") == category) & F.col("reason").isNull())
        .select(
            F.col("bronze_path").alias("source_file"),
            F.col("header_names"),
            F.col("file_timestamp"),
        )
    )
