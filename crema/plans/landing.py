"""Landing reports over the share listing, the landed files and the run manifests.

Some reports also carry DuckDB reference SQL (``*_SQL``) over the raw tables,
which the tests compare with the Spark result.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crema.operators import landing as L
from crema.plans.incremental import IncompleteRun
from crema.session import checkpoint_dir, configure, materialize
from crema.sources.raw_files import read_files, record_lines, unreadable
from crema.sources.tables import Tables, read_stored


def _t(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return Tables(spark, folder)


def land_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The copies of a landing run: new and changed feed files with their bronze targets."""
    t = _t(spark, folder)
    return L.files_to_land(t.file_listing, t.bronze_files)


def classify_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Every share feed file as new, unchanged, changed or ignored, with late arrivals flagged."""
    t = _t(spark, folder)
    return L.classify_arrivals(t.file_listing, t.bronze_files)


def arrival_slot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing five-minute files per site and feed."""
    return L.arrival_slot_gaps(_t(spark, folder).bronze_files)


def resume_points(spark: SparkSession, folder: str, seed_time: str = "2020-01-01 00:00:00") -> DataFrame:
    """Where the next landing run resumes per site and feed."""
    return L.resume_points(_t(spark, folder).bronze_files, seed_time)


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose name time lies behind what earlier runs had passed."""
    return L.late_file_report(_t(spark, folder).batch_manifests)


def landing_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, files, renamed versions and bytes per feed from the manifests."""
    return L.landing_run_summary(_t(spark, folder).batch_manifests)


def manifest_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed files that no manifest records."""
    t = _t(spark, folder)
    return L.manifest_coverage_gaps(t.bronze_files, t.batch_manifests)


def pending_manifest_entries(spark: SparkSession, folder: str) -> DataFrame:
    """File entries of manifests not yet marked done."""
    return L.pending_manifest_entries(_t(spark, folder).batch_manifests)


def landing_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Landing position per site and feed after all recorded runs."""
    return L.landing_watermarks(_t(spark, folder).batch_manifests)


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed bronze file with feed, site, name timestamp, size and time."""
    from crema.operators.files import file_inventory as inventory

    return inventory(_t(spark, folder).bronze_files)


# --------------------------------------------------------------------------- reference SQL

# Landed files: site, feed, name, name timestamp, version flag, size and time.
FILE_INVENTORY_SQL = """
SELECT bronze_path,
       split_part(bronze_path, '/', 2) AS site,
       split_part(bronze_path, '/', 3) AS category,
       split_part(bronze_path, '/', 4) AS file_name,
       split_part(bronze_path, '/', 3) IN ('Product_History', 'Cleaning_History', 'Rinse_History',
                                           'Info_Message_History') AS known_feed,
       CASE WHEN regexp_matches(split_part(bronze_path, '/', 4),
                                '^[0-9]{4}-[0-9]{2}-[0-9]{2}[_ ][0-9]{2}_[0-9]{2}_[0-9]{2}-')
            THEN try_strptime(substr(split_part(bronze_path, '/', 4), 1, 4) || '-' ||
                              substr(split_part(bronze_path, '/', 4), 6, 2) || '-' ||
                              substr(split_part(bronze_path, '/', 4), 9, 2) || ' ' ||
                              substr(split_part(bronze_path, '/', 4), 12, 2) || ':' ||
                              substr(split_part(bronze_path, '/', 4), 15, 2) || ':' ||
                              substr(split_part(bronze_path, '/', 4), 18, 2), '%Y-%m-%d %H:%M:%S')
       END AS file_timestamp,
       contains(split_part(bronze_path, '/', 4), '__') AS is_version,
       size_bytes,
       source_modified_utc AS modified_utc
FROM bronze_files
"""

# File entries of manifests not yet marked done.
PENDING_MANIFEST_ENTRIES_SQL = """
SELECT manifest_path, created_utc, f.category, f.source_path, f.source_name, f.source_lastwrite_utc,
       f.size_bytes, f.bronze_path, f.bronze_name, f.copied_utc
FROM (SELECT manifest_path, created_utc, unnest(files) AS f FROM batch_manifests WHERE completed_utc IS NULL)
"""

# Runs, files, renamed versions, bytes and copy period per manifest entry category.
LANDING_RUN_SUMMARY_SQL = """
WITH e AS (SELECT manifest_path, unnest(files) AS f FROM batch_manifests)
SELECT f.category AS category,
       count(DISTINCT manifest_path) AS runs,
       count(*) AS files,
       count(*) FILTER (WHERE contains(f.bronze_name, '__')) AS renamed,
       sum(f.size_bytes) AS bytes,
       min(f.copied_utc) AS first_copied,
       max(f.copied_utc) AS last_copied,
       (SELECT count(*) FROM batch_manifests WHERE coalesce(len(files), 0) = 0) AS empty_runs
FROM e GROUP BY f.category
"""


def _name_time_sql(name: str) -> str:
    """DuckDB expression for the leading timestamp of a file name column."""
    parts = " || ".join([
        f"substr({name}, 1, 4)", "'-'", f"substr({name}, 6, 2)", "'-'", f"substr({name}, 9, 2)", "' '",
        f"substr({name}, 12, 2)", "':'", f"substr({name}, 15, 2)", "':'", f"substr({name}, 18, 2)"])
    return (f"CASE WHEN regexp_matches({name}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[_ ][0-9]{{2}}_[0-9]{{2}}_[0-9]{{2}}-') "
            f"THEN try_strptime({parts}, '%Y-%m-%d %H:%M:%S') END")


_FEED_LIST_SQL = "'Product_History', 'Cleaning_History', 'Rinse_History', 'Info_Message_History'"

# Resume point per site and feed: newest valid name time (greatest path on ties), else the seed.
RESUME_POINTS_SQL = f"""
WITH inv AS (
  SELECT bronze_path, split_part(bronze_path, '/', 2) AS site, split_part(bronze_path, '/', 3) AS category,
         {_name_time_sql("split_part(bronze_path, '/', 4)")} AS ts
  FROM bronze_files),
sites AS (SELECT DISTINCT site FROM inv),
feeds AS (SELECT unnest([{_FEED_LIST_SQL}]) AS category),
newest AS (SELECT site, category, max(ts) AS resume_after FROM inv WHERE ts IS NOT NULL GROUP BY 1, 2),
lastf AS (SELECT i.site, i.category, max(i.bronze_path) AS last_file
          FROM inv i JOIN newest n ON i.site = n.site AND i.category = n.category AND i.ts = n.resume_after
          GROUP BY 1, 2)
SELECT s.site, f.category,
       coalesce(n.resume_after, TIMESTAMP '2020-01-01 00:00:00') AS resume_after,
       CASE WHEN n.resume_after IS NULL THEN 'seed' ELSE 'landed' END AS basis,
       l.last_file
FROM sites s CROSS JOIN feeds f
LEFT JOIN newest n ON n.site = s.site AND n.category = f.category
LEFT JOIN lastf l ON l.site = s.site AND l.category = f.category
"""

# Landing position per site and entry category after all recorded runs.
LANDING_WATERMARKS_SQL = f"""
WITH e AS (SELECT created_utc, unnest(files) AS f FROM batch_manifests),
x AS (SELECT split_part(f.bronze_path, '/', 2) AS site, f.category AS category, f.bronze_path AS bp,
             created_utc, {_name_time_sql("f.bronze_name")} AS ts FROM e),
g AS (SELECT site, category, max(ts) AS watermark, count(*) AS copied_count, max(created_utc) AS last_run
      FROM x GROUP BY 1, 2)
SELECT g.site, g.category, g.watermark,
       (SELECT max(bp) FROM x WHERE x.site = g.site AND x.category = g.category AND x.ts = g.watermark)
         AS watermark_file,
       g.copied_count, g.last_run
FROM g
"""


# --------------------------------------------------------------------------- landing run


class BrokenCopy(RuntimeError):
    """A copy whose bytes differ from its source."""


def _file_at(root: str, path: str):
    """Filesystem and path of a file below a folder or URI."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(os.path.join(root if "://" in root else os.path.abspath(root), path))


def _digest(stream, out=None) -> str:
    """SHA-256 of a stream, which is also written to ``out``."""
    digest = hashlib.sha256()
    while chunk := stream.read(1 << 20):
        digest.update(chunk)
        if out is not None:
            out.write(chunk)
    return digest.hexdigest()


def _copy_partition(batches, share_root: str, bronze_root: str):
    """Copy each planned file under a hidden name, and read the copy again to compare it with what was sent."""
    import pandas as pd

    for pdf in batches:
        parts, copied = [], []
        for src, dst in zip(pdf["source_path"], pdf["bronze_path"]):
            # '//host/site/outbox/name' on the share is 'site/outbox/name' under share_root
            source, src_path = _file_at(share_root, src.split("/", 3)[3] if src.startswith("//") else src.lstrip("/"))
            part = os.path.join(os.path.dirname(dst), f".{os.path.basename(dst)}.{uuid.uuid4().hex}.part")
            target, part_path = _file_at(bronze_root, part)
            target.create_dir(os.path.dirname(part_path), recursive=True)
            with source.open_input_stream(src_path) as sent, target.open_output_stream(part_path) as out:
                expected = _digest(sent, out)
            with target.open_input_stream(part_path) as stored:
                if _digest(stored) != expected:
                    raise BrokenCopy(f"{part_path} differs from {src_path}")
            parts.append(part)
            copied.append(dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None))
        yield pdf.assign(part=parts, copied_utc=pd.Series(copied, dtype="datetime64[us]"))


#: Copies whose names and times are set at once; the storage only changes its listing for them.
RENAMES_AT_ONCE = 32


def _publish(spark: SparkSession, copied: DataFrame, bronze_root: str) -> None:
    """Give complete copies the modification time of their source, then their final name, which makes them visible."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    root = hadoop.Path(bronze_root if "://" in bronze_root else f"file://{os.path.abspath(bronze_root)}")
    files, context = root.getFileSystem(conf), hadoop.FileContext.getFileContext(root.toUri(), conf)

    def publish(row) -> None:
        part, final = hadoop.Path(root, row.part), hadoop.Path(root, row.bronze_path)
        if row.source_lastwrite_utc is not None:
            files.setTimes(part, int(row.source_lastwrite_utc.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), -1)
        if not files.rename(part, final):  # a stopped run left a file there
            context.rename(part, final, replace)

    rows = copied.select("part", "bronze_path", "source_lastwrite_utc").toLocalIterator()
    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        while batch := list(itertools.islice(rows, 100 * RENAMES_AT_ONCE)):
            list(pool.map(publish, batch))


def _land(spark: SparkSession, folder: str, root: str, run_time: dt.datetime, until: dt.datetime | None = None,
          copy: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """One landing run; returns the copied files and, per site and feed, what the run did.

    What to copy follows from the landed files and the manifests of earlier runs under
    ``root``, never from a position, so no late file is passed over. Steps: copy, write
    manifests, save positions. A run that stops in between is completed by the next one.
    ``copy`` copies the planned files and adds ``copied_utc``; without it they are only recorded.
    """
    t = _t(spark, folder)
    listing = t.file_listing
    series = L.share_files(listing).where("file_timestamp IS NOT NULL").select("site", "category").distinct()
    if until is not None:
        listing = listing.where(F.col("modified_utc") < F.lit(until).cast("timestamp_ntz"))
    manifests, positions = f"{root}/manifests", f"{root}/positions"
    plan = materialize(L.landing_plan(listing, L.landed_files(t.bronze_files, read_stored(spark, manifests))))
    # One file is one unit of work, however short the list of files is.
    todo = plan.where("action != 'unchanged'").drop("action", "file_timestamp").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "source_path")
    copied = materialize(copy(todo) if copy else todo.withColumn("copied_utc", F.lit(run_time).cast("timestamp_ntz")))
    if not copied.isEmpty():
        L.run_manifests(copied, run_time).write.mode("append").parquet(manifests)

    keys = ["site", "category"]
    known = [plan.groupBy(*keys).agg(F.max("file_timestamp").alias("position"), F.lit(0).cast("long").alias("total"))]
    for stored in (read_stored(spark, f"{t.folder}/batch_manifests.parquet"), read_stored(spark, manifests)):
        if stored is not None:
            known.append(L.landing_watermarks(stored).select(*keys, F.col("watermark").alias("position"),
                                                             F.col("copied_count").alias("total")))
    saved = read_stored(spark, positions)
    if saved is not None:
        known.append(saved.select(*keys, "position", F.lit(0).cast("long").alias("total")))
    reached = reduce(DataFrame.unionByName, known).groupBy(*keys).agg(
        F.max("position").alias("position"), F.sum("total").alias("copied_total"))
    done = plan.groupBy(*keys).agg(F.count_if(F.col("action") != "unchanged").alias("copied"),
                                   F.count_if(F.col("action") == "changed").alias("versioned"),
                                   F.count_if(F.col("action") == "unchanged").alias("unchanged"))
    report = materialize(series.join(done, keys, "left").join(reached, keys, "left").na.fill(
        0, ["copied", "versioned", "unchanged", "copied_total"]))
    report.select(*keys, "position", "copied_total", F.lit(run_time).cast("timestamp_ntz").alias("saved_utc")).write.mode(
        "append").parquet(positions)
    return copied, report


def run_landing(spark: SparkSession, folder: str, share_root: str, bronze_root: str,
                run_time: dt.datetime | None = None) -> DataFrame:
    """Copy new and changed feed files from the share into the bronze zone; returns what was copied.

    A copy is written under a hidden name, compared with its source, given the source's modification time and only then
    renamed, so a file that is visible is complete.

    The run's manifests are appended to ``<bronze_root>/manifests`` in the form that the
    cleaning jobs read; the next run copies nothing that they list.
    """
    def copy(plan: DataFrame) -> DataFrame:
        schema = T.StructType([*plan.schema.fields, T.StructField("part", T.StringType()), T.StructField("copied_utc", T.TimestampNTZType())])
        copied = materialize(plan.mapInPandas(lambda batches: _copy_partition(batches, share_root, bronze_root), schema))
        _publish(spark, copied, bronze_root)
        return copied.drop("part")

    run_time = (run_time or dt.datetime.now()).replace(microsecond=0)
    return _land(spark, folder, bronze_root.rstrip("/"), run_time, copy=copy)[0]


#: A failed run names so many of its failures.
FAILURES_SHOWN = 15


def land_and_check(spark: SparkSession, folder: str, share_root: str, bronze_root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Land the share's new files, then read each copy and tell whether cleaning can use it.

    One row per copied file with the size, time and SHA-256 of the copy; ``status`` is ``read``, or why the file can't be
    read. Unreadable files keep no other file from landing, but end the run with :class:`IncompleteRun`.
    """
    copied = run_landing(spark, folder, share_root, bronze_root, run_time)
    if copied.isEmpty():
        return spark.createDataFrame([], "source_path string, bronze_path string, size_bytes long, modified_utc timestamp_ntz, "
                                         "sha256 string, status string, records long")
    files = read_files(spark, bronze_root, "*.dat").join(copied.select("source_path", "bronze_path"), "bronze_path")
    report = materialize(files.select(
        "source_path", "bronze_path", F.col("size_bytes"), "modified_utc", F.sha2("content", 256).alias("sha256"),
        F.coalesce(unreadable(F.col("content")), F.lit("read")).alias("status"),
        F.size(record_lines(F.col("content"))).cast("long").alias("records")))
    failed = report.where("status != 'read'")
    first = failed.orderBy("bronze_path").limit(FAILURES_SHOWN).collect()
    if first:
        shown = ", ".join(f"{r.bronze_path} ({r.status})" for r in first)
        raise IncompleteRun(f"{failed.count()} landed files can't be read: {shown}", report)
    return report


def land_repeated_runs(spark: SparkSession, folder: str, root: str | None = None,
                       cut: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Three landing runs in a row, the first before files changed at ``cut`` or later appeared on the share.

    Lists what each run copied and found unchanged, and how far it got. The tables hold
    no file contents, so copies are recorded without moving bytes.
    """
    root = root or f"{checkpoint_dir(spark)}/landing-{uuid.uuid4().hex[:12]}"
    runs = []
    for run in (1, 2, 3):
        _, report = _land(spark, folder, root, cut + dt.timedelta(minutes=5 * run), until=cut if run == 1 else None)
        runs.append(report.select(F.lit(run).alias("run"), "site", "category", "copied", "versioned", "unchanged",
                                  "position", "copied_total"))
    return reduce(DataFrame.unionByName, runs)
