"""Structured Streaming jobs: clean drinks as they land and load them into the fact.

Both jobs read raw product lines as a file stream and do their work in
``foreachBatch``, so each micro-batch runs the same DataFrame transforms as the
batch jobs. De-duplication is an anti-join against what is already stored
(the Silver table, or the fact's event digests), never a bounded streaming
state, so a repeated line or a replayed file arriving days later adds nothing.
Progress is kept in a checkpoint; a restart resumes without loss or repeats,
and a micro-batch replayed after a failure is made harmless by the same
anti-joins.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.operators import silver as SV
from crema.operators import warehouse as W
from crema.functions.times import date_key
from crema.operators.feeds import PRODUCT
from crema.operators.files import file_status
from crema.plans.common import append_events, new_events
from crema.session import checkpoint_dir, configure, materialize
from crema.sources.raw_files import ANY_AGE, file_records, stream_files
from crema.sources.tables import Tables

DIGEST_COLUMN = "row_digest"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _exists(spark, path) else None


def raw_feed_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Raw lines of a feed as a file stream, with the table's own schema."""
    t = Tables(spark, folder)
    reader = spark.readStream.schema(t.read(table).schema).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{t.folder}/{table}.parquet"
    if _is_dir(spark, path):
        # a table folder: every new part file landing in it is new input
        return reader.parquet(path)
    # a single-file table: watch its folder, picking the table's files by name
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(t.folder)


def raw_product_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Raw product lines as a file stream."""
    return raw_feed_stream(spark, folder, PRODUCT.table, max_files)


def process_available(stream: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str,
                      stop_after: int | None = None) -> None:
    """Pass everything that a stream holds now to ``per_batch``, then stop; the next call goes on from the checkpoint.

    ``stop_after`` stops the stream once so many micro-batches are done, whatever input is left.
    """
    done: list[int] = []
    enough = threading.Event()

    def counted(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch, batch_id)
        done.append(batch_id)
        if stop_after is not None and len(done) >= stop_after:
            enough.set()

    query = (stream.writeStream.foreachBatch(counted).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    while query.isActive and not enough.wait(0.2):
        pass
    if enough.is_set():
        query.stop()
    else:
        query.awaitTermination()


def read_new_files(spark: SparkSession, folder: str, root: str, columns: list[str], glob: str = "*.dat") -> DataFrame:
    """Read the raw files that arrived in a folder since the last call; returns the records of all files read so far.

    Records are kept in ``root/records`` as :func:`crema.sources.raw_files.file_records` gives them, with a row and a reason for
    each unreadable file. Each file is read once, also when a run was stopped: the sink lists what belongs to a finished micro-batch.
    """
    configure(spark)
    path = os.path.join(root, "records")
    query = (file_records(stream_files(spark, folder, glob), columns).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(root, "checkpoint")).option("path", path).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(path)


def clean_product_batch(batch: DataFrame, bronze_files: DataFrame, silver_path: str,
                        run_time: dt.datetime | None = None) -> DataFrame:
    """Clean one micro-batch and keep only lines not yet in the Silver table."""
    spark = batch.sparkSession
    cleaned = SV.clean_feed(PRODUCT, batch, bronze_files, run_time)
    digest = F.sha2(F.to_json(F.struct(*PRODUCT.columns), {"ignoreNullFields": "false"}), 256)
    cleaned = cleaned.withColumn(DIGEST_COLUMN, digest)
    stored = _read_or_none(spark, silver_path)
    if stored is not None:
        # Only the stored days that the batch's files belong to are read.
        day = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
        names = batch.select(F.col("source_file").alias("bronze_path")).distinct()
        days = (file_status(bronze_files.join(names, "bronze_path", "left_semi")).where("file_timestamp IS NOT NULL")
                .select(date_key(F.col("file_timestamp")).alias("day")).distinct().collect())  # as many as calendar days
        stored = stored.where(day.isin([r.day for r in days]))
        cleaned = cleaned.join(stored.select("source_file", DIGEST_COLUMN), ["source_file", DIGEST_COLUMN],
                               "left_anti")
    return cleaned


def run_clean_product_stream(spark: SparkSession, folder: str, silver_path: str, checkpoint: str,
                             run_time: dt.datetime | None = None) -> None:
    """Process every available raw product line into the Silver table, then stop."""
    configure(spark)
    bronze_files = Tables(spark, folder).bronze_files

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        out = clean_product_batch(batch, bronze_files, silver_path, run_time)
        cols = list(SV.OUTPUT_COLUMNS[PRODUCT.category]) + [DIGEST_COLUMN]
        out = out.select(*cols).withColumns({
            "year": F.year("file_timestamp"), "month": F.month("file_timestamp"),
            "day": F.dayofmonth("file_timestamp")})
        out.write.mode("append").partitionBy("year", "month", "day").parquet(silver_path)

    query = (raw_product_stream(spark, folder).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _scratch(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stream_clean_product(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming Silver job for drinks into a fresh sink and return its rows."""
    root = _scratch(spark, "stream-clean")
    sink = os.path.join(root, "silver", "product_history")
    run_clean_product_stream(spark, folder, sink, os.path.join(root, "checkpoint"))
    return spark.read.parquet(sink).select(
        "source_file", "machine_id", "timestamp", "prod_type", "water_qnty", "press_before", "press_after",
        "milk_temp", "steam_pressure", "is_coffee_extraction", "is_milk_event", "file_timestamp",
        "ingestion_timestamp")


# --------------------------------------------------------------------------- streaming fact load


def extend_dimension(stored: DataFrame | None, candidates: DataFrame, natural: list[str], key: str) -> DataFrame:
    """New dimension rows for unseen natural keys, numbered after the stored maximum key."""
    new = candidates.select(*natural).dropna().distinct()
    start = F.lit(0)
    if stored is not None:
        new = new.join(stored.select(*natural), natural, "left_anti")
        start = F.coalesce(stored.select(F.max(key)).scalar(), F.lit(0))
    return W.global_rank(new, list(natural), key, start)


def load_production_batch(staged: DataFrame, root: str, run_time: dt.datetime | None = None) -> None:
    """Extend the dimensions, then append events whose digest the fact lacks."""
    spark = staged.sparkSession
    loadable = staged.where("keep")
    dims = {}
    for name, natural, key, source in (
        ("machine", ["machine_id"], "machine_key", loadable.select("machine_id")),
        ("product", ["prod_type"], "product_key", loadable.select("prod_type")),
        ("hopper", ["hopper_code"], "hopper_key", loadable.select("hopper_code")),
        ("stop", ["stopped"], "stop_key", loadable.select("stopped")),
    ):
        path = os.path.join(root, "dim", name)
        stored = _read_or_none(spark, path)
        extend_dimension(stored, source, natural, key).write.mode("append").parquet(path)
        dims[name] = spark.read.parquet(path)
    fact_path = os.path.join(root, "fact_production")
    events = W.keep_first_event(loadable, W.PRODUCTION_BUSINESS).withColumn("date_key", W.date_key(F.col("source_timestamp")))
    events = new_events(events, _read_or_none(spark, fact_path))
    keyed = (events.join(dims["machine"], "machine_id", "left").join(dims["product"], "prod_type", "left")
             .join(dims["hopper"], "hopper_code", "left").join(dims["stop"], "stopped", "left"))
    append_events(keyed.select(
        "machine_key", "date_key",
        W.time_key(F.col("source_timestamp")).alias("time_key"), "product_key", "hopper_key", "stop_key",
        "source_timestamp", "outlet_side", "is_double", "press_before", "press_after", "press_final",
        "grind_time_sec", "extraction_time_sec", "milk_time_sec", "water_qnty_ticks", "water_temp_c",
        "milk_temp_c", "boiler_temp_c", "steam_pressure_bar", "grind_adjust_right", "grind_adjust_left",
        "is_coffee_extraction", "is_milk_event", F.col("source_file").alias("source_file_path"),
        "source_row_number", "source_row_hash", SV.run_timestamp(run_time).alias("gold_loaded_utc"),
    ), fact_path)


def run_fact_load_stream(spark: SparkSession, folder: str, root: str, run_time: dt.datetime | None = None,
                         files_per_batch: int | None = None, stop_after: int | None = None) -> None:
    """Clean and load every available raw product line into the production fact, then stop.

    ``stop_after`` stops the stream once so many micro-batches are stored, whatever input is left; the next
    call goes on from the checkpoint.
    """
    configure(spark)
    bronze_files = Tables(spark, folder).bronze_files

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        staged = W.stage_production(SV.clean_feed(PRODUCT, batch, bronze_files, run_time)).persist()
        load_production_batch(staged, root, run_time)
        staged.unpersist()

    process_available(raw_product_stream(spark, folder, files_per_batch), per_batch, os.path.join(root, "checkpoint"), stop_after)


def fact_load_with_restart(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stop the streaming fact load after its first stored micro-batch, restart it, and show every event.

    ``before_stop`` tells which events the first run had stored. The raw drinks must lie in several files, since
    a micro-batch takes one file here.
    """
    root = root or _scratch(spark, "stream-restart")
    path = os.path.join(root, "fact_production")
    run_fact_load_stream(spark, folder, root, files_per_batch=1, stop_after=1)
    early = materialize(spark.read.parquet(path).select("source_row_hash", F.lit(True).alias("early")))
    run_fact_load_stream(spark, folder, root)
    dim = {n: spark.read.parquet(os.path.join(root, "dim", n)) for n in ("machine", "product", "hopper", "stop")}
    return (spark.read.parquet(path).join(early, "source_row_hash", "left")
            .join(dim["machine"], "machine_key", "left").join(dim["product"], "product_key", "left")
            .join(dim["hopper"], "hopper_key", "left").join(dim["stop"], "stop_key", "left")
            .select("machine_id", "source_timestamp", "prod_type", "hopper_code", F.col("stopped").alias("stop_code"),
                    "outlet_side", "is_double", "press_before", "press_after", "press_final", "grind_time_sec",
                    "extraction_time_sec", "milk_time_sec", "water_qnty_ticks", "water_temp_c", "milk_temp_c", "boiler_temp_c",
                    "steam_pressure_bar", "grind_adjust_right", "grind_adjust_left", "is_coffee_extraction", "is_milk_event",
                    F.coalesce("early", F.lit(False)).alias("before_stop")))


def stream_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming production load into a fresh warehouse; show events by natural values."""
    root = _scratch(spark, "stream-fact")
    run_fact_load_stream(spark, folder, root)
    fact = spark.read.parquet(os.path.join(root, "fact_production"))
    dim = {n: spark.read.parquet(os.path.join(root, "dim", n)) for n in ("machine", "product", "hopper", "stop")}
    return (fact.join(dim["machine"], "machine_key", "left").join(dim["product"], "product_key", "left")
            .join(dim["hopper"], "hopper_key", "left").join(dim["stop"], "stop_key", "left")
            .select("machine_id", "source_timestamp", "prod_type",
                    F.coalesce(F.col("hopper_code"), F.lit(None)).alias("bean_hopper"),
                    "stopped", "water_qnty_ticks", "is_coffee_extraction", "is_milk_event"))
