"""Incremental jobs: clean pending manifests, backfill, and load new files with a ledger.

The jobs keep their progress in small tables next to their output, so a rerun
after a failure (or a lost executor) repeats no finished work:

* :func:`run_incremental_clean` cleans the files of pending manifests, appends
  the cleaned rows to Silver, records every manifest without errors as done,
  and raises :class:`IncompleteRun` when some manifest erred (those stay
  pending for the next run).
* :func:`clean_new_files` cleans landed files once and stores their rows in order of
  the dates in the files' names.
* :func:`run_incremental_load` does that and loads files not yet in the ledger into all
  four facts, reading only the stored days that hold such files: it extends the
  dimensions (existing keys never change, new members are numbered after the current
  maximum), appends only events whose digest the fact lacks, and records the files
  in the ledger last, so a crash before the ledger write is repaired by the next run's
  anti-join.
* :func:`run_backfill` cleans every landed file that has no cleaned output yet.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from crema.operators import silver as SV
from crema.operators import warehouse as W
from crema.operators.feeds import CLEANING, FEEDS, MESSAGES, PRODUCT, RINSE, FeedSpec
from crema.operators.landing import manifest_entries
from crema.plans.common import append_events, new_events, shared_file_status, start_run
from crema.plans.silver import write_silver
from crema.plans.warehouse import CODE_KEYS
from crema.session import checkpoint_dir, materialize
from crema.sources.tables import Tables, read_stored


class IncompleteRun(RuntimeError):
    """Some inputs failed; the others were processed and the failures stay pending.

    ``report`` is what the job returns when all inputs are good.
    """

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def run_incremental_clean(spark: SparkSession, folder: str, root: str, run_time: dt.datetime | None = None,
                          manifests: DataFrame | None = None) -> DataFrame:
    """Clean every pending manifest's feed files into ``root/silver``; returns the per-manifest outcome.

    ``manifests`` stands in for the folder's own, for example those that a landing run wrote.
    """
    from crema.plans.silver import incremental_clean

    start_run(spark, folder)
    run_time = (run_time or dt.datetime.now()).replace(microsecond=0)
    t = Tables(spark, folder)
    ledger_path = os.path.join(root, "completed_manifests")
    manifests = t.batch_manifests if manifests is None else manifests
    outcome = incremental_clean(spark, folder, manifests)
    done_before = read_stored(spark, ledger_path)
    if done_before is not None:
        outcome = outcome.join(done_before.select("manifest_path"), "manifest_path", "left_anti")
    outcome = materialize(outcome)
    todo = outcome.select("manifest_path")
    entries = (manifest_entries(manifests.join(todo, "manifest_path", "left_semi"))
               .select(F.col("bronze_path").alias("source_file")).distinct())
    status = shared_file_status(spark, folder)
    for spec in FEEDS.values():
        path = os.path.join(root, "silver", spec.table)
        # Files of a manifest that stayed pending, or whose run broke off, may be in Silver already.
        stored = read_stored(spark, path)
        new = entries if stored is None else entries.join(stored.select("source_file").distinct(), "source_file", "left_anti")
        raw = t.read(spec.table).join(new, "source_file", "left_semi")
        cleaned = SV.published(spec, SV.clean_feed(spec, raw, t.bronze_files, run_time, status))
        write_silver(cleaned, path)
    (outcome.where("done").select("manifest_path", F.lit(run_time).cast("timestamp_ntz").alias("completed_utc"))
     .write.mode("append").parquet(ledger_path))
    failed = outcome.where(~F.col("done")).limit(1).count()
    if failed:
        raise IncompleteRun("some pending manifests have files that cleaning rejects; they stay pending", outcome)
    return outcome


DIMENSIONS = {
    # natural key and surrogate key of each stored dimension
    "date": ("date_key", "date_key"),
    "machine": ("machine_id", "machine_key"),
    "product": ("prod_type", "product_key"),
    "hopper": ("hopper_code", "hopper_key"),
    "status": ("code", "status_key"),
    "alert": ("alert_code", "alert_type_key"),
}
FEED_OF = {"production": PRODUCT, "cleaning": CLEANING, "rinse": RINSE, "alerts": MESSAGES}
STAGE = {"production": W.stage_production, "cleaning": W.stage_cleaning, "rinse": W.stage_rinse, "alerts": W.stage_alerts}
BUSINESS = {"production": W.PRODUCTION_BUSINESS, "cleaning": W.CLEANING_BUSINESS, "rinse": W.RINSE_BUSINESS,
            "alerts": W.ALERT_BUSINESS}
FACT = {"production": W.fact_production, "cleaning": W.fact_cleaning, "rinse": W.fact_rinse, "alerts": W.fact_alerts}


def _all_of(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def current_dimension(spark: SparkSession, gold: str, name: str) -> DataFrame | None:
    """The newest snapshot of a stored dimension, or None before the first load."""
    stored = read_stored(spark, os.path.join(gold, f"dim_{name}"))
    if stored is None:
        return None
    newest = stored.select(F.max("snapshot")).first()[0]
    return stored.where(F.col("snapshot") == newest)


def _save_dimension(spark: SparkSession, gold: str, name: str, built: DataFrame) -> DataFrame:
    """Merge newly built members into a dimension and store the result as its next snapshot.

    Stored keys never change; new members are numbered after the largest key.
    """
    natural, key = DIMENSIONS[name]
    stored = current_dimension(spark, gold, name)
    number = 1
    if stored is not None:
        number = stored.select("snapshot").first()[0] + 1
        stored = stored.drop("snapshot")
        if name == "date":
            built = stored.unionByName(built.join(stored, natural, "left_anti"))
        elif name == "status":
            built = W.extend_status(stored, built)
        else:
            built = W.upsert_dimension(stored, built, natural, key, [c for c in built.columns if c not in (natural, key)])
    built.withColumn("snapshot", F.lit(number)).write.mode("append").partitionBy("snapshot").parquet(
        os.path.join(gold, f"dim_{name}"))
    saved = current_dimension(spark, gold, name)
    return built if saved is None else saved.drop("snapshot")  # nothing is stored while a dimension has no members


#: So many file names are passed to the scan of raw lines, which can then skip parts of the table.
FILES_IN_FILTER = 200


def _lines_of(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Raw lines for cleaning; with few new files, only parts of the table that may hold them are read."""
    names = [r.bronze_path for r in files.select("bronze_path").limit(FILES_IN_FILTER + 1).collect()]
    return raw.where(F.col("source_file").isin(names)) if len(names) <= FILES_IN_FILTER else raw


def _of_days(stored: DataFrame, files: DataFrame, category: str) -> DataFrame:
    """Stored rows of the days in the names of some of a feed's files; the scan leaves out other months, and parts without these days."""
    days = [r.file_date for r in files.where(F.col("category") == category).select("file_date").distinct().collect()]
    if not days:
        return stored.where("false")
    months, listed = sorted({d.year * 100 + d.month for d in days}), ", ".join(f"date'{d}'" for d in sorted(days))
    return stored.where(F.col("file_month").isin(months) & F.expr(f"file_date IN ({listed})"))


def clean_new_files(spark: SparkSession, folder: str, root: str, run_time: dt.datetime, before: dt.datetime | None = None,
                    modified_before: dt.datetime | None = None) -> None:
    """Clean the accepted files that no earlier run cleaned, and store their rows in ``root/cleaned`` by feed and month, in order of days.

    ``cleaned_files`` there lists the files with their ``file_date``, the date in their name. ``before`` leaves later files (by
    the time in their name), ``modified_before`` files changed later on the share, to another run.
    """
    t = Tables(spark, folder)
    place = os.path.join(root, "cleaned")
    files = shared_file_status(spark, folder).where("reason IS NULL")
    if before is not None:
        files = files.where(F.col("file_timestamp") < F.lit(before).cast("timestamp_ntz"))
    if modified_before is not None:
        early = t.bronze_files.where(F.col("source_modified_utc") < F.lit(modified_before).cast("timestamp_ntz"))
        files = files.join(early.select("bronze_path"), "bronze_path", "left_semi")
    done = read_stored(spark, os.path.join(place, "cleaned_files"))
    if done is not None:
        files = files.join(done.select("bronze_path"), "bronze_path", "left_anti")
    files = materialize(files.withColumn("file_date", F.to_date("file_timestamp")))
    if files.isEmpty():
        return
    for spec in FEED_OF.values():
        own = files.where(F.col("category") == spec.category)
        rows = SV.clean_feed(spec, _lines_of(t.read(spec.table), own), t.bronze_files, run_time, own)
        path = os.path.join(place, spec.table)
        stored = read_stored(spark, path)
        if stored is not None:  # a run that broke off may have stored files without listing them
            known = _of_days(stored, files, spec.category).select("source_file").distinct()
            rows = rows.join(known, "source_file", "left_anti")
        day = F.to_date("file_timestamp")
        (rows.withColumns({"file_date": day, "file_month": F.year(day) * 100 + F.month(day)}).hint("rebalance", "file_month")
         .sortWithinPartitions("file_month", "file_date").write.mode("append").partitionBy("file_month").parquet(path))
    (files.select("bronze_path", "category", "file_timestamp", "file_date").write.mode("append")
     .parquet(os.path.join(place, "cleaned_files")))


def stored_rows(spark: SparkSession, root: str, spec: FeedSpec, files: DataFrame) -> DataFrame | None:
    """Stored cleaned rows of some of a feed's files; only the days in these files' names are read."""
    stored = read_stored(spark, os.path.join(root, "cleaned", spec.table))
    if stored is None:
        return None
    names = files.select(F.col("bronze_path").alias("source_file"))
    return _of_days(stored, files, spec.category).drop("file_date", "file_month").join(names, "source_file", "left_semi")


def run_incremental_load(spark: SparkSession, folder: str, root: str, run_time: dt.datetime | None = None,
                         before: dt.datetime | None = None, after_step: Callable[[str], None] | None = None,
                         modified_before: dt.datetime | None = None) -> DataFrame:
    """Clean new files, then load those that the ledger lacks into all four facts; returns the rows inserted per fact and file.

    Steps run in this order: cleaned rows, dimensions, facts, ledger. A load that stops in between is
    repaired by the next one: members keep their keys, and events already stored are not
    added again. ``after_step`` is called with each step's name once it is stored; an
    error that it raises stops the load there. ``before`` and ``modified_before`` leave files to
    another run, as for :func:`clean_new_files`.

    Cleaning files with texts that cannot be cast are left out, and the run ends with
    :class:`IncompleteRun` once all others are loaded.
    """
    start_run(spark, folder)
    run_time = (run_time or dt.datetime.now()).replace(microsecond=0)
    after_step = after_step or (lambda step: None)
    t = Tables(spark, folder)
    clean_new_files(spark, folder, root, run_time, before, modified_before)
    after_step("cleaned")
    gold = os.path.join(root, "gold")
    ledger_path = os.path.join(gold, "file_ledger")
    ledger = read_stored(spark, ledger_path)
    files = read_stored(spark, os.path.join(root, "cleaned", "cleaned_files"))
    nothing = spark.createDataFrame([], "fact string, source_file string, inserted long")
    if files is None:
        return nothing
    if ledger is not None:
        files = files.join(ledger.select(F.col("source_file").alias("bronze_path")), "bronze_path", "left_anti")
    files = materialize(files)

    staged, rejected = {}, None
    for fact, spec in FEED_OF.items():
        cleaned = stored_rows(spark, root, spec, files)
        if cleaned is None:  # no file of this feed has rows yet
            cleaned = SV.clean_feed(spec, t.read(spec.table).where("false"), t.bronze_files, run_time)
        if fact == "cleaning":
            rejected = materialize(W.strict_cast_rejects(cleaned).select("source_file").distinct())
        staged[fact] = materialize(STAGE[fact](cleaned))
    loaded = files.join(rejected.withColumnRenamed("source_file", "bronze_path"), "bronze_path", "left_anti")

    report = nothing
    if ledger is None or not loaded.isEmpty():
        dims = load_dimensions(spark, t, gold, staged, run_time)
        after_step("dimensions")
        report = _all_of(load_fact(spark, gold, fact, rows, dims, run_time) for fact, rows in staged.items())
        after_step("facts")
        loaded.select(fact_of_category(F.col("category")).alias("fact"), F.col("bronze_path").alias("source_file"),
                      F.lit(run_time).cast("timestamp_ntz").alias("loaded_utc")).write.mode("append").parquet(ledger_path)
        after_step("ledger")
    if not rejected.isEmpty():
        raise IncompleteRun("some cleaning files hold texts that cannot be cast; they were left out", report)
    return report


def fact_of_category(category: Column) -> Column:
    """The fact that a feed's files are loaded into."""
    return F.create_map(*(F.lit(x) for fact, spec in FEED_OF.items() for x in (spec.category, fact)))[category]


def load_dimensions(spark: SparkSession, t: Tables, gold: str, staged: dict[str, DataFrame],
                    run_time: dt.datetime) -> dict[str, DataFrame]:
    """Store every dimension with the members that the staged rows add."""
    kept = {fact: rows.where("keep") for fact, rows in staged.items()}
    built = {
        "date": W.build_dim_date(_all_of(rows.select("date_key") for rows in kept.values())),
        "machine": W.build_dim_machine(_all_of(rows.select("machine_id") for rows in kept.values()), run_time),
        "product": W.build_dim_product(t.product_catalogue, kept["production"].select("prod_type")),
        "hopper": W.build_dim_hopper(kept["production"].select("hopper_code")),
        "status": W.build_dim_status(t.status_catalogue, W.seen_status_codes(
            staged["production"], staged["cleaning"], staged["rinse"])),
        "alert": W.build_dim_alert(t.alert_catalogue, staged["alerts"]),
    }
    return {name: _save_dimension(spark, gold, name, rows) for name, rows in built.items()}


def load_fact(spark: SparkSession, gold: str, fact: str, staged: DataFrame, dims: dict[str, DataFrame],
              run_time: dt.datetime, per_file: bool = False) -> DataFrame:
    """Append the events that a fact lacks; returns how many each file gave.

    With ``per_file``, an event is stored once for every file that has it, so that files can be taken out again.
    """
    path = os.path.join(gold, f"fact_{fact}")
    keyed = FACT[fact](W.keep_first_event(staged.where("keep"), BUSINESS[fact], per_file), dims, run_time)
    keys = ("source_row_hash", "source_file_path") if per_file else ("source_row_hash",)
    new = materialize(new_events(keyed, read_stored(spark, path), keys))
    append_events(new, path)
    return new.groupBy(F.lit(fact).alias("fact"), F.col("source_file_path").alias("source_file")).agg(
        F.count(F.lit(1)).alias("inserted"))


def run_backfill(spark: SparkSession, folder: str, root: str, only: str | None = None, dry_run: bool = False,
                 run_time: dt.datetime | None = None) -> DataFrame:
    """Clean every landed feed file without cleaned output into ``root/silver``; returns one row per such file.

    A file has output if a finished manifest lists it, or if an earlier backfill recorded
    it in ``root/cleaned_files``. ``only`` names a single file to clean; a dry run stores
    nothing. Rejected files are recorded with their reason in ``root/rejected_files``, keep no
    other file from being cleaned, and end the run with :class:`IncompleteRun`.
    """
    start_run(spark, folder)
    run_time = (run_time or dt.datetime.now()).replace(microsecond=0)
    t = Tables(spark, folder)
    done = manifest_entries(t.batch_manifests.where(F.col("completed_utc").isNotNull())).select("bronze_path")
    recorded = read_stored(spark, os.path.join(root, "cleaned_files"))
    if recorded is not None:
        done = done.union(recorded.select("bronze_path"))
    status = shared_file_status(spark, folder).where(F.col("category").isin(list(FEEDS)))
    if only is not None:
        status = status.where(F.col("bronze_path") == only)
    todo = materialize(status.join(done, "bronze_path", "left_anti"))

    names = todo.select(F.col("bronze_path").alias("source_file"))
    lines, rows = [], []
    for spec in FEEDS.values():
        raw = t.read(spec.table)
        lines.append(raw.select("source_file", "line_no").join(names, "source_file", "left_semi").withColumn(
            "category", F.lit(spec.category)))
        cleaned = materialize(SV.published(spec, SV.clean_feed(spec, raw, t.bronze_files, run_time, todo)))
        rows.append(cleaned.select("source_file"))
        if not dry_run:
            path = os.path.join(root, "silver", spec.table)
            stored = read_stored(spark, path)
            if stored is not None:  # a run that broke off may have stored files without recording them
                cleaned = cleaned.join(stored.select("source_file").distinct(), "source_file", "left_anti")
            write_silver(cleaned, path)

    counted = _all_of(lines).groupBy(F.col("source_file").alias("bronze_path"), "category").agg(
        F.count_distinct("line_no").alias("lines"))
    cleaned_rows = _all_of(rows).groupBy(F.col("source_file").alias("bronze_path")).agg(F.count(F.lit(1)).alias("cleaned_rows"))
    accepted = F.col("reason").isNull()
    report = materialize(todo.join(counted, ["bronze_path", "category"], "left").join(cleaned_rows, "bronze_path", "left").select(
        "bronze_path", "category", F.when(accepted, "cleaned").otherwise("rejected").alias("status"),
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("cleaned_rows", F.lit(0)).alias("cleaned_rows"),
        F.when(accepted, F.to_date("file_timestamp")).alias("partition_date")))
    if dry_run:
        return report
    when = F.lit(run_time).cast("timestamp_ntz").alias("cleaned_utc")
    todo.where(~accepted).select("bronze_path", "category", "reason", "missing", when).write.mode("append").parquet(
        os.path.join(root, "rejected_files"))
    todo.where(accepted).select("bronze_path", when).write.mode("append").parquet(os.path.join(root, "cleaned_files"))
    if not todo.where(~accepted).isEmpty():
        raise IncompleteRun("some landed files were rejected; the others are cleaned", report)
    return report


# --------------------------------------------------------------------------- queries over a folder


def _report_of(job: Callable[..., DataFrame], *args, **options) -> DataFrame:
    """A job's report, whether or not all inputs were good."""
    try:
        return job(*args, **options)
    except IncompleteRun as run:
        return run.report


def _fresh_root(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def backfill_silver(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the backfill and report what every file gave."""
    return _report_of(run_backfill, spark, folder, root or _fresh_root(spark, "backfill"))


def _key_uses(spark: SparkSession, gold: str) -> DataFrame:
    """How often the key columns of the four facts hold each dimension's keys."""
    uses = []
    for fact, codes in CODE_KEYS.items():
        keys = [("date_key", "date"), ("machine_key", "machine"), *((column, dimension) for column, dimension, _ in codes)]
        pairs = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(column).alias("surrogate_key")) for column, name in keys))
        uses.append(spark.read.parquet(os.path.join(gold, f"fact_{fact}")).select(F.explode(pairs).alias("k")).select("k.*"))
    return _all_of(uses).groupBy("dimension", "surrogate_key").agg(F.count(F.lit(1)).alias("fact_refs"))


def refresh_warehouse_incremental(spark: SparkSession, folder: str, root: str | None = None,
                                  split_time: dt.datetime = dt.datetime(2021, 1, 1)) -> DataFrame:
    """Load the warehouse in two runs, split by file time, and list every dimension member.

    ``added_by`` is the run that added the member, and ``fact_refs`` how often the facts refer to it.
    """
    root = root or _fresh_root(spark, "warehouse")
    _report_of(run_incremental_load, spark, folder, root, before=split_time)
    _report_of(run_incremental_load, spark, folder, root)
    gold = os.path.join(root, "gold")
    members = []
    for name, (natural, key) in DIMENSIONS.items():
        stored = spark.read.parquet(os.path.join(gold, f"dim_{name}"))
        dimension = F.col("dimension") if name == "status" else F.lit(name)
        members.append(stored.groupBy(dimension.alias("dimension"), F.col(natural).cast("string").alias("code"),
                                      F.col(key).alias("surrogate_key")).agg(F.min("snapshot").alias("added_by")))
    return _all_of(members).join(_key_uses(spark, gold), ["dimension", "surrogate_key"], "left").select(
        "dimension", "code", "surrogate_key", "added_by", F.coalesce("fact_refs", F.lit(0)).alias("fact_refs"))


def load_changed_days(spark: SparkSession, folder: str, root: str | None = None,
                      cut: dt.datetime = dt.datetime(2022, 7, 1)) -> DataFrame:
    """Load the files that the share had before ``cut``, then the rest, and report every day that the second run changed.

    ``new_files`` were added to the feed's day, which now holds ``stored_rows`` cleaned rows; ``new_events`` came
    from these files.
    """
    root = root or _fresh_root(spark, "changed-days")
    _report_of(run_incremental_load, spark, folder, root, modified_before=cut)
    listed = os.path.join(root, "cleaned", "cleaned_files")
    before = read_stored(spark, listed)
    before = None if before is None else materialize(before.select("bronze_path"))
    inserted = materialize(_report_of(run_incremental_load, spark, folder, root))
    files = spark.read.parquet(listed)
    if before is not None:
        files = files.join(before, "bronze_path", "left_anti")
    files = files.withColumn("fact", fact_of_category(F.col("category")))
    events = inserted.withColumnRenamed("source_file", "bronze_path")
    days = files.join(events, ["fact", "bronze_path"], "left").groupBy("fact", "file_date").agg(
        F.count(F.lit(1)).alias("new_files"), F.coalesce(F.sum("inserted"), F.lit(0)).alias("new_events"))
    rows = [stored.groupBy(F.lit(fact).alias("fact"), "file_date").agg(F.count(F.lit(1)).alias("stored_rows"))
            for fact, spec in FEED_OF.items()
            if (stored := read_stored(spark, os.path.join(root, "cleaned", spec.table))) is not None]
    return days.join(_all_of(rows), ["fact", "file_date"], "left").select(
        "fact", "file_date", "new_files", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "new_events")


class _Stopped(Exception):
    """Stops a load after one of its steps."""


def warehouse_recovery_replay(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stop a load after its dimensions, and another after its facts; run each again and count every file's rows."""
    root = root or _fresh_root(spark, "recovery")

    def trial(crash_point: str, last_step: str) -> DataFrame:
        place = os.path.join(root, crash_point)

        def stop(step: str) -> None:
            if step == last_step:
                raise _Stopped(step)

        with contextlib.suppress(_Stopped):
            run_incremental_load(spark, folder, place, after_step=stop)
        at_crash = materialize(_stored_rows(spark, place, "rows_at_crash"))
        _report_of(run_incremental_load, spark, folder, place)
        ledger = spark.read.parquet(os.path.join(place, "gold", "file_ledger")).groupBy("fact", "source_file").agg(
            F.count(F.lit(1)).alias("ledger_entries"))
        keys = ["fact", "source_file"]
        return ledger.join(at_crash, keys, "left").join(_stored_rows(spark, place, "rows_final"), keys, "left").select(
            F.lit(crash_point).alias("crash_point"), *keys, F.coalesce("rows_at_crash", F.lit(0)).alias("rows_at_crash"),
            F.coalesce("rows_final", F.lit(0)).alias("rows_final"), "ledger_entries")

    # A load is many short jobs in a row, so the trials, each in a folder of its own, run side by side.
    points = {"before_facts": "dimensions", "before_ledger": "facts"}
    with ThreadPoolExecutor(len(points)) as pool:
        return _all_of(list(pool.map(inheritable_thread_target(spark)(trial), points.keys(), points.values())))


def _stored_rows(spark: SparkSession, root: str, count: str) -> DataFrame:
    """Stored fact rows by fact and file."""
    found = [spark.createDataFrame([], f"fact string, source_file string, {count} long")]
    for fact in FEED_OF:
        rows = read_stored(spark, os.path.join(root, "gold", f"fact_{fact}"))
        if rows is not None:
            found.append(rows.groupBy(F.lit(fact).alias("fact"), F.col("source_file_path").alias("source_file")).agg(
                F.count(F.lit(1)).alias(count)))
    return _all_of(found)
