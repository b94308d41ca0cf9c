"""Landing (Bronze) operators: share listings, landed files and run manifests.

The export share is listed as ``file_listing``; landed files are
``bronze_files``; every landing run writes a manifest whose ``files`` array
records what it copied. These operators compare, explode and aggregate those
tables; all of them are projections, anti-joins and grouped aggregates over one
row per file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crema.functions.times import file_name_timestamp
from crema.operators.feeds import FEEDS
from crema.operators.files import file_inventory

SLOT_SECONDS = 300


def _share_category(name: Column) -> Column:
    """Feed of a share file by its name suffix (case-sensitive), else NULL."""
    out = None
    for category in FEEDS:
        cond = name.endswith(f"-{category}.dat")
        out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    return out


def share_files(file_listing: DataFrame) -> DataFrame:
    """Share files of the four feeds with site, category, name time and target paths."""
    path = F.col("source_path")
    named = file_listing.select(
        "source_path", "size_bytes", "modified_utc",
        F.substring_index(path, "/", -1).alias("source_name"),
        # the site is the folder above 'outbox'
        F.substring_index(F.substring_index(path, "/outbox/", 1), "/", -1).alias("site"),
    ).withColumn("category", _share_category(F.col("source_name")))
    feeds = named.where(F.col("category").isNotNull())
    base = F.concat_ws("/", F.lit("bronze"), F.col("site"), F.col("category"), F.col("source_name"))
    stem = F.regexp_replace(F.col("source_name"), r"\.dat$", "")
    version = F.concat(stem, F.lit("__"), F.substring(F.sha1(F.encode(path, "UTF-8")), 1, 8), F.lit(".dat"))
    # share names must start with yyyy-MM-dd_HH_mm_ss (underscore only) to be landed
    stamped = F.when(F.substring(F.col("source_name"), 11, 1) == "_", file_name_timestamp(F.col("source_name")))
    return feeds.select(
        "*",
        stamped.alias("file_timestamp"),
        base.alias("base_path"),
        F.concat_ws("/", F.lit("bronze"), F.col("site"), F.col("category"), version).alias("version_path"),
    )


def classify_arrivals(file_listing: DataFrame, bronze_files: DataFrame) -> DataFrame:
    """new / unchanged / changed / ignore per share feed file, with late new files flagged."""
    share = share_files(file_listing)
    landed = bronze_files.select(F.col("bronze_path").alias("base_path"),
                                 F.col("size_bytes").alias("landed_size"),
                                 F.col("source_modified_utc").alias("landed_modified"))
    newest = (file_inventory(bronze_files).where(F.col("file_timestamp").isNotNull())
              .groupBy("site", "category").agg(F.max("file_timestamp").alias("newest")))
    joined = share.join(landed, "base_path", "left").join(newest, ["site", "category"], "left")
    action = (F.when(F.col("file_timestamp").isNull(), "ignore")
              .when(F.col("landed_size").isNull(), "new")
              .when((F.col("landed_size") == F.col("size_bytes"))
                    & (F.col("landed_modified") == F.col("modified_utc")), "unchanged")
              .otherwise("changed"))
    out = joined.withColumn("action", action)
    return out.select(
        "source_path", "category", "file_timestamp", "action",
        F.when(F.col("action") == "new", F.col("base_path"))
        .when(F.col("action") == "changed", F.col("version_path")).alias("target_path"),
        F.when(F.col("action") == "ignore", F.lit(None).cast("boolean"))
        .when(F.col("action") == "new",
              F.coalesce(F.col("file_timestamp") <= F.col("newest"), F.lit(False)))
        .otherwise(F.lit(False)).alias("late"),
    )


def files_to_land(file_listing: DataFrame, bronze_files: DataFrame) -> DataFrame:
    """The copies a landing run makes: new and changed feed files with their targets."""
    arrivals = classify_arrivals(file_listing, bronze_files).where(F.col("action").isin("new", "changed"))
    share = file_listing.select("source_path", "size_bytes", F.col("modified_utc").alias("source_lastwrite_utc"))
    return arrivals.join(share, "source_path").select(
        "category", "source_path",
        F.substring_index(F.col("source_path"), "/", -1).alias("source_name"),
        "source_lastwrite_utc", "size_bytes",
        F.col("target_path").alias("bronze_path"),
        F.substring_index(F.col("target_path"), "/", -1).alias("bronze_name"),
    )


def landed_files(bronze_files: DataFrame, manifests: DataFrame | None) -> DataFrame:
    """Size and modification time of every landed path, as the newest copy left them."""
    files = bronze_files.select("bronze_path", "size_bytes", F.col("source_modified_utc").alias("modified_utc"),
                                F.lit("1970-01-01").cast("timestamp_ntz").alias("copied_utc"))
    if manifests is not None:
        files = files.unionByName(manifest_entries(manifests).select(
            "bronze_path", "size_bytes", F.col("source_lastwrite_utc").alias("modified_utc"), "copied_utc"))
    return files.groupBy("bronze_path").agg(F.max_by(F.struct("size_bytes", "modified_utc"), "copied_utc").alias("landed"))


def landing_plan(file_listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Timed feed files of the share with ``action``: new, changed (stored as a version) or unchanged.

    A file is unchanged if its own path or its versioned path holds it with equal size and time.
    """
    share = share_files(file_listing).where(F.col("file_timestamp").isNotNull())
    for path in ("base_path", "version_path"):
        share = share.join(landed.select(F.col("bronze_path").alias(path), F.col("landed").alias(f"at_{path}")), path, "left")

    def holds(column: str) -> Column:
        return F.coalesce(F.col(column) == F.struct("size_bytes", "modified_utc"), F.lit(False))

    action = (F.when(holds("at_base_path") | holds("at_version_path"), "unchanged")
              .when(F.col("at_base_path").isNull(), "new").otherwise("changed"))
    target = F.when(F.col("action") == "changed", F.col("version_path")).otherwise(F.col("base_path"))
    return share.withColumn("action", action).select(
        "site", "category", "file_timestamp", "action", "source_path", "source_name",
        F.col("modified_utc").alias("source_lastwrite_utc"), "size_bytes", target.alias("bronze_path"),
        F.substring_index(target, "/", -1).alias("bronze_name"))


MANIFEST_FILES = 10_000
ENTRY = ("category", "source_path", "source_name", "source_lastwrite_utc", "size_bytes", "bronze_path", "bronze_name", "copied_utc")


def run_manifests(copied: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Manifests of one landing run: one for each site, or several where it copied over ``MANIFEST_FILES`` files."""
    parts = copied.groupBy("site").agg(F.ceil(F.count(F.lit(1)) / MANIFEST_FILES).alias("parts"))
    numbered = copied.join(parts, "site").withColumn("part", F.pmod(F.xxhash64("source_path"), F.col("parts")))
    folder = F.concat(F.lit("bronze/"), F.col("site"))
    return numbered.groupBy("site", "part").agg(
        F.min(F.regexp_replace("source_path", "/[^/]*$", "")).alias("source"), F.count(F.lit(1)).cast("int").alias("file_count"),
        F.collect_list(F.struct(*ENTRY)).alias("files")).select(
        F.concat(folder, F.lit(f"/_batches/batch_{run_time:%Y%m%d_%H%M%S}_"), F.col("part"), F.lit(".json")).alias("manifest_path"),
        F.lit(run_time).cast("timestamp_ntz").alias("created_utc"), "source", folder.alias("destination"), "file_count", "files",
        F.lit(None).cast("timestamp_ntz").alias("completed_utc"))


def _timed_feed_files(bronze_files: DataFrame) -> DataFrame:
    return (file_inventory(bronze_files)
            .where(F.col("known_feed") & F.col("file_timestamp").isNotNull()))


def arrival_slot_gaps(bronze_files: DataFrame) -> DataFrame:
    """Runs of empty five-minute slots per site and feed between the first and last file.

    Instead of generating every slot, consecutive present grid times are paired
    with ``lag``; a pair further apart than one slot bounds a gap. The window runs
    over distinct timestamps of one site and feed, at most one row per slot.
    """
    files = _timed_feed_files(bronze_files)
    secs = F.unix_timestamp(F.col("file_timestamp").cast("timestamp"))
    per_series = files.groupBy("site", "category").agg(
        F.count(F.lit(1)).alias("n_files"), F.min(secs).alias("first_s"), F.max(secs).alias("last_s"))
    series = per_series.where("n_files >= 2").select(
        "site", "category",
        # first and last grid slot inside [first, last]
        (F.ceil(F.col("first_s") / SLOT_SECONDS) * SLOT_SECONDS).alias("lo"),
        (F.floor(F.col("last_s") / SLOT_SECONDS) * SLOT_SECONDS).alias("hi"),
    )
    on_grid = files.select("site", "category", secs.alias("s")).where(F.col("s") % SLOT_SECONDS == 0).distinct()
    present = on_grid.join(series, ["site", "category"]).where(F.col("s").between(F.col("lo"), F.col("hi")))
    bounds = series.select("site", "category", (F.col("lo") - SLOT_SECONDS).alias("s"), "lo", "hi").unionByName(
        series.select("site", "category", (F.col("hi") + SLOT_SECONDS).alias("s"), "lo", "hi"))
    anchors = present.unionByName(bounds).select("site", "category", "s").distinct()
    w = Window.partitionBy("site", "category").orderBy("s")
    pairs = anchors.withColumn("prev", F.lag("s").over(w)).where(F.col("s") - F.col("prev") > SLOT_SECONDS)

    def ts(col: Column) -> Column:
        return F.timestamp_seconds(col).cast("timestamp_ntz")

    return pairs.select(
        "site", "category",
        ts(F.col("prev") + SLOT_SECONDS).alias("gap_start"),
        ts(F.col("s") - SLOT_SECONDS).alias("gap_end"),
        ((F.col("s") - F.col("prev")) / SLOT_SECONDS - 1).cast("long").alias("missing_slots"),
    )


def resume_points(bronze_files: DataFrame, seed_time: str = "2020-01-01 00:00:00") -> DataFrame:
    """Where the next landing run resumes per site and feed: newest landed name time, else the seed."""
    inv = file_inventory(bronze_files)
    sites = inv.select("site").distinct()
    grid = sites.select("site", F.explode(F.array(*[F.lit(c) for c in FEEDS])).alias("category"))
    newest = (inv.where(F.col("known_feed") & F.col("file_timestamp").isNotNull())
              .groupBy("site", "category")
              .agg(F.max(F.struct("file_timestamp", "bronze_path")).alias("m")))
    joined = grid.join(newest, ["site", "category"], "left")
    seed = F.lit(seed_time).cast("timestamp_ntz")
    return joined.select(
        "site", "category",
        F.coalesce(F.col("m.file_timestamp"), seed).alias("resume_after"),
        F.when(F.col("m").isNotNull(), "landed").otherwise("seed").alias("basis"),
        F.col("m.bronze_path").alias("last_file"),
    )


def manifest_entries(batch_manifests: DataFrame) -> DataFrame:
    """One row per manifest file entry, with the manifest's path and creation time."""
    return batch_manifests.select(
        "manifest_path", "created_utc", "completed_utc", F.explode("files").alias("e")
    ).select("manifest_path", "created_utc", "completed_utc", "e.*")


def _entry_times(entries: DataFrame) -> DataFrame:
    return entries.withColumns({
        "site": F.substring_index(F.substring_index(F.col("bronze_path"), "/", 2), "/", -1),
        "name_time": file_name_timestamp(F.col("bronze_name")),
    })


def late_file_report(batch_manifests: DataFrame) -> DataFrame:
    """Entries whose name time is at or before what earlier runs of the same feed had passed.

    The watermark is a running maximum over runs, computed on one row per
    (site, feed, run) rather than per file.
    """
    entries = _entry_times(manifest_entries(batch_manifests)).where(F.col("name_time").isNotNull())
    per_run = entries.groupBy("site", "category", "created_utc").agg(F.max("name_time").alias("run_max"))
    earlier = Window.partitionBy("site", "category").orderBy("created_utc").rowsBetween(
        Window.unboundedPreceding, -1)
    marks = per_run.select("site", "category", "created_utc", F.max("run_max").over(earlier).alias("watermark_before"))
    flagged = entries.join(marks, ["site", "category", "created_utc"]).where(
        F.col("name_time") <= F.col("watermark_before"))
    return flagged.select(
        "manifest_path", "bronze_path", "category", "name_time", "watermark_before", "copied_utc",
        F.floor(F.timestamp_diff("SECOND", F.col("name_time"), F.col("copied_utc")) / 60).cast("long")
        .alias("lag_minutes"),
    )


def landing_run_summary(batch_manifests: DataFrame) -> DataFrame:
    """Runs, files, renamed versions, bytes and copy period per entry category."""
    entries = manifest_entries(batch_manifests)
    summary = entries.groupBy("category").agg(
        F.count_distinct("manifest_path").alias("runs"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("bronze_name").contains("__")).alias("renamed"),
        F.sum("size_bytes").alias("bytes"),
        F.min("copied_utc").alias("first_copied"),
        F.max("copied_utc").alias("last_copied"),
    )
    empty = batch_manifests.where(F.coalesce(F.size("files"), F.lit(0)) <= 0).select(
        F.count(F.lit(1)).alias("empty_runs"))
    return summary.select("*", empty.scalar().alias("empty_runs"))


def manifest_coverage_gaps(bronze_files: DataFrame, batch_manifests: DataFrame) -> DataFrame:
    """Landed feed files, modified inside their site's manifest window, that no manifest records."""
    windows = batch_manifests.groupBy(
        F.substring_index(F.col("destination"), "/", -1).alias("site")).agg(F.min("created_utc").alias("start"))
    listed = manifest_entries(batch_manifests).select("bronze_path").distinct()
    inv = file_inventory(bronze_files).where("known_feed")
    return (inv.join(windows, "site")
            .where(F.col("modified_utc") >= F.col("start"))
            .join(listed, "bronze_path", "left_anti")
            .select("bronze_path", "site", "category", F.col("modified_utc").alias("source_modified_utc"),
                    "size_bytes"))


def pending_manifest_entries(batch_manifests: DataFrame) -> DataFrame:
    """File entries of every manifest not yet marked done."""
    pending = batch_manifests.where(F.col("completed_utc").isNull())
    return manifest_entries(pending).select(
        "manifest_path", "created_utc", "category", "source_path", "source_name", "source_lastwrite_utc",
        "size_bytes", "bronze_path", "bronze_name", "copied_utc")


def landing_watermarks(batch_manifests: DataFrame) -> DataFrame:
    """Per site and feed: newest landed name time and its file, copy count and last run."""
    entries = _entry_times(manifest_entries(batch_manifests))
    return entries.groupBy("site", "category").agg(
        F.max("name_time").alias("watermark"),
        F.max(F.when(F.col("name_time").isNotNull(), F.struct("name_time", "bronze_path")))["bronze_path"]
        .alias("watermark_file"),
        F.count(F.lit(1)).alias("copied_count"),
        F.max("created_utc").alias("last_run"),
    )
