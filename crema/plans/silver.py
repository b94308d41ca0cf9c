"""Silver jobs: clean the landed feed files of a table folder.

Each ``*_feed`` function takes a session and the folder holding the raw tables
and returns the cleaned DataFrame; :func:`write_silver` persists a cleaned feed
partitioned by the year, month and day of the file-name timestamp (not of the
event), which is how later runs find a file's output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.operators import files, silver
from crema.operators.feeds import CLEANING, FEEDS, MESSAGES, PRODUCT, RINSE, FeedSpec
from crema.plans.common import shared_cleaned, shared_file_status
from crema.session import configure
from crema.sources.tables import Tables


def cleaned(spark: SparkSession, folder: str, spec: FeedSpec,
            run_time: dt.datetime | None = None) -> DataFrame:
    """Cleaned rows of one feed, with the internal ``line_no`` column.

    Without an explicit run time the session's shared, checkpointed cleaning of
    the folder is used.
    """
    configure(spark)
    if run_time is None:
        return shared_cleaned(spark, folder, spec)
    t = Tables(spark, folder)
    return silver.clean_feed(spec, t.read(spec.table), t.bronze_files, run_time, shared_file_status(spark, folder))


def clean_product_feed(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Drinks: header-bound, normalised, typed, repeated lines dropped, flags and lineage added."""
    return silver.published(PRODUCT, cleaned(spark, folder, PRODUCT, run_time))


def clean_cleaning_feed(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Cleaning cycles: quotes stripped, both times parsed, composites dropped, readings typed."""
    return silver.published(CLEANING, cleaned(spark, folder, CLEANING, run_time))


def clean_rinse_feed(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Rinses: typed fields, the 65535 flow sentinel nulled, active side derived."""
    return silver.published(RINSE, cleaned(spark, folder, RINSE, run_time))


def clean_message_feed(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Machine messages: typed fields, message number split into prefix and code."""
    return silver.published(MESSAGES, cleaned(spark, folder, MESSAGES, run_time))


def quarantine_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file cleaning must reject, with the reason."""
    status = shared_file_status(spark, folder)
    return status.where(F.col("reason").isNotNull()).select("bronze_path", "category", "reason", "missing")


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed bronze file with feed, site, name timestamp, size and time."""
    configure(spark)
    return files.file_inventory(Tables(spark, folder).bronze_files)


def with_partition_columns(df: DataFrame) -> DataFrame:
    ts = F.col("file_timestamp")
    return df.withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)})


def write_silver(df: DataFrame, path: str, mode: str = "append", files_per_day: int = 1) -> None:
    """Write cleaned rows under year/month/day of the file-name timestamp.

    Rows are clustered by partition folder first so that each task writes few,
    large files instead of one small file per input file. Where a day holds more than
    one task should write, ``files_per_day`` spreads it over several.
    """
    out = with_partition_columns(df)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (out.repartition(tasks, "year", "month", "day", F.pmod(F.hash("source_file"), F.lit(files_per_day)))
        .write.mode(mode).partitionBy("year", "month", "day").parquet(path))


def clean_all(spark: SparkSession, folder: str, silver_root: str,
              run_time: dt.datetime | None = None) -> dict[str, int]:
    """Batch-clean every feed into ``<silver_root>/<table>``; returns rejected-file counts."""
    for spec in FEEDS.values():
        write_silver(silver.published(spec, cleaned(spark, folder, spec, run_time)),
                     f"{silver_root}/{spec.table}", mode="errorifexists")
    rejected = quarantine_bad_files(spark, folder).groupBy("reason").count().collect()
    return {r["reason"]: r["count"] for r in rejected}


# --------------------------------------------------------------------------- profiles


def _accepted_rows(t: Tables, spec: FeedSpec) -> DataFrame:
    status = shared_file_status(t.spark, t.folder)
    return t.read(spec.table).join(
        files.accepted_files(t.bronze_files, spec.category, status).select("source_file"), "source_file",
        "left_semi")


def timestamp_parse_failures(spark: SparkSession, folder: str, samples: int = 5) -> DataFrame:
    """Per feed and time column: present values that match no accepted time layout.

    Counting is one aggregate per column; the samples are a bounded top-k (the
    first failing (file, line) pairs), so no group is ever collected whole.
    """
    from crema.functions.text import silver_text
    from crema.functions.times import with_event_times
    from crema.operators.features import one_row_join

    configure(spark)
    t = Tables(spark, folder)
    out = None
    for spec in FEEDS.values():
        rows = _accepted_rows(t, spec)
        for col in spec.times:
            text = rows.select("source_file", "line_no",
                               silver_text(F.col(col), quoted=spec.quoted).alias("text"))
            parsed = with_event_times(text.withColumn("ts", F.col("text")), ["ts"])
            failing = parsed.where(F.col("text").isNotNull() & F.col("ts").isNull())
            count = failing.agg(F.count(F.lit(1)).alias("failures"))
            first = (failing.groupBy("source_file", "line_no").agg(F.min("text").alias("text"))
                     .orderBy("source_file", "line_no").limit(samples))
            sample = first.agg(F.collect_list(F.struct("source_file", "line_no", "text")).alias("s"))
            row = one_row_join(count, sample).select(
                F.lit(spec.table).alias("table_name"), F.lit(col).alias("column_name"),
                F.col("failures").cast("long"),
                F.coalesce(F.transform(F.array_sort("s"), lambda x: x["text"]),
                           F.array().cast("array<string>")).alias("samples"),
            )
            out = row if out is None else out.unionByName(row)
    return out


def null_token_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw feed column: absent fields, Silver null tokens and tokens only the warehouse nulls.

    One pass per table computes every column's counts in a single aggregate row,
    which is then unpivoted; raw rows are never exploded.
    """
    from crema.functions.text import GOLD_NULL_TOKENS, SILVER_NULL_TOKENS, strip_outer, strip_outer_quoted

    configure(spark)
    t = Tables(spark, folder)
    out = None
    for spec in FEEDS.values():
        raw = t.read(spec.table)
        cols = [c for c in raw.columns if c not in ("source_file", "line_no")]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            v = strip_outer_quoted(F.col(c)) if spec.quoted else strip_outer(F.col(c))
            silver = v.isin(SILVER_NULL_TOKENS)
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__absent"),
                     F.count_if(silver).alias(f"{c}__silver"),
                     F.count_if(~silver & F.lower(v).isin(GOLD_NULL_TOKENS)).alias(f"{c}__gold")]
        one = raw.agg(*aggs)
        stacked = one.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"{c}__absent").alias("absent"),
                     F.col(f"{c}__silver").alias("silver_null"), F.col(f"{c}__gold").alias("gold_only"))
            for c in cols])).alias("p")).select(F.lit(spec.table).alias("table_name"), "p.*")
        out = stacked if out is None else out.unionByName(stacked)
    return out


# --------------------------------------------------------------------------- incremental work lists


def incremental_clean(spark: SparkSession, folder: str, manifests: DataFrame | None = None) -> DataFrame:
    """Per pending manifest: entries, cleaned, skipped, errors and whether it is done.

    ``manifests`` stands in for the folder's own, for example those that a landing run wrote.
    """
    from crema.operators.landing import manifest_entries

    configure(spark)
    t = Tables(spark, folder)
    pending = (t.batch_manifests if manifests is None else manifests).where(F.col("completed_utc").isNull())
    status = shared_file_status(spark, folder).select("bronze_path", "reason")
    landed = t.bronze_files.select("bronze_path", F.lit(True).alias("landed"))
    e = manifest_entries(pending).join(status, "bronze_path", "left").join(landed, "bronze_path", "left")
    feed = F.col("category").isin(list(FEEDS))
    error = feed & (F.col("landed").isNull() | F.coalesce(
        F.col("reason").isin("missing_columns", "bad_name"), F.lit(False)))
    per = e.groupBy("manifest_path").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(feed & ~error).alias("cleaned"),
        F.count_if(~feed).alias("skipped"),
        F.count_if(error).alias("errors"),
    )
    allm = pending.select("manifest_path").join(per, "manifest_path", "left").na.fill(
        0, ["entries", "cleaned", "skipped", "errors"])
    return allm.select("manifest_path", "entries", "cleaned", "skipped", "errors",
                       (F.col("errors") == 0).alias("done"))


def backfill_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the backfill: landed feed files with no cleaned output yet."""
    from crema.operators.landing import manifest_entries

    configure(spark)
    t = Tables(spark, folder)
    done = manifest_entries(t.batch_manifests.where(F.col("completed_utc").isNotNull())).select("bronze_path")
    status = shared_file_status(spark, folder).where(F.col("category").isin(list(FEEDS)))
    return status.join(done, "bronze_path", "left_anti").select(
        "bronze_path", "category", "file_timestamp", F.col("reason").isNull().alias("will_clean"))


def _null_profile_sql() -> str:
    """DuckDB reference for :func:`null_token_profile`, one SELECT per raw feed column."""
    from crema.operators.feeds import CLEANING_COMPOSITES

    ws = "' ' || chr(9) || chr(13) || chr(10)"
    raw_columns = {
        "product_history": list(PRODUCT.columns),
        "cleaning_history": list(CLEANING.columns) + list(CLEANING_COMPOSITES),
        "rinse_history": list(RINSE.columns),
        "message_history": list(MESSAGES.columns),
    }
    selects = []
    for table, cols in raw_columns.items():
        for c in cols:
            v = f"trim(\"{c}\", {ws})"
            if table == "cleaning_history":
                v = f"trim(trim({v}, '\"'), {ws})"
            silver_null = f"{v} IN ('', 'nan', 'None', 'NULL', 'null')"
            gold = f"lower({v}) IN ('', 'nan', 'none', 'null', '<na>')"
            selects.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS absent, "
                f"count(*) FILTER (WHERE {silver_null}) AS silver_null, "
                f"count(*) FILTER (WHERE NOT ({silver_null}) AND {gold}) AS gold_only FROM {table}")
    return "\nUNION ALL\n".join(selects)


# Per raw feed column: absent fields, Silver null tokens and tokens only the warehouse nulls.
NULL_TOKEN_PROFILE_SQL = _null_profile_sql()
