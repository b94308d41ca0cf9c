"""Watches the feeds of every site while their files arrive, and raises an alarm when one falls silent.

Arrivals are read as a stream, in whatever order they come. What is kept of them are their runs: for each site and feed,
the first and last arrival of every stretch without an outage. New arrivals lengthen, join or split off runs, so the order
of reading and repeated micro-batches don't matter, and the gaps between runs are the outages. The clock is the
latest arrival anywhere: a feed that has been silent for longer than the limit by then has an open alarm.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crema.functions.times import seconds_between
from crema.operators.feeds import FEEDS
from crema.operators.files import category_of, site_of
from crema.plans.streaming import process_available, raw_feed_stream
from crema.session import checkpoint_dir, configure, materialize
from crema.sources.tables import read_stored

#: Minutes without a file after which a feed counts as silent: 24 slots of five minutes.
SILENCE_MINUTES = 120
FEED = ["site", "category"]
OUTAGE = "site string, category string, last_arrival timestamp_ntz, raised_at timestamp_ntz, ended_at timestamp_ntz, minutes bigint"


def _after(time: Column, minutes: int) -> Column:
    return time + F.make_dt_interval(mins=F.lit(minutes))


def arrivals(bronze_files: DataFrame) -> DataFrame:
    """Site, feed and arrival of every file of a known feed, as runs of a single arrival."""
    path = F.col("bronze_path")
    files = bronze_files.select(site_of(path).alias("site"), category_of(path).alias("category"),
                                F.col("source_modified_utc").cast("timestamp_ntz").alias("first"))
    return files.where(F.col("category").isin(list(FEEDS)) & F.col("first").isNotNull()).withColumn("last", F.col("first"))


def join_runs(runs: DataFrame, limit: int) -> DataFrame:
    """Join the runs of each feed that lie at most ``limit`` minutes apart."""
    order = Window.partitionBy(*FEED).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach.isNull() | (F.col("first") > _after(reach, limit)), 1).otherwise(0)
    return (runs.distinct().withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
            .groupBy(*FEED, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def outages(runs: DataFrame, limit: int) -> DataFrame:
    """The outages between runs, and the open ones at the end; ``minutes`` counts from the last arrival."""
    order = Window.partitionBy(*FEED).orderBy("first")
    now = runs.select(F.max("last")).scalar()
    raised, end = _after(F.col("last"), limit), F.col("ended_at")
    return (runs.withColumn("ended_at", F.lead("first").over(order)).withColumn("now", now)
            .where(end.isNotNull() | (F.col("now") > raised))
            .select(*FEED, F.col("last").alias("last_arrival"), raised.alias("raised_at"), "ended_at",
                    F.floor(seconds_between(F.col("last"), F.coalesce(end, "now")) / 60).alias("minutes")))


def _newest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The runs after the last micro-batch, or after the last one before ``before``."""
    stored = read_stored(spark, path)
    if stored is None:
        return None
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    newest = stored.select(F.max("batch_id")).first()[0]
    return None if newest is None else stored.where(F.col("batch_id") == newest).drop("batch_id")


def watch_feeds(spark: SparkSession, folder: str, root: str, limit: int = SILENCE_MINUTES, files_per_batch: int | None = None) -> None:
    """Read the files that landed since the last call, and bring the alarms up to date.

    ``root/alarms`` gets a row for every change: an alarm is ``raised``, ``ended`` by the next arrival (a later reading may
    still change that time), or ``withdrawn`` when an earlier arrival turns up late.
    """
    configure(spark)
    path = os.path.join(root, "runs")

    def per_batch(files: DataFrame, batch_id: int) -> None:
        before = _newest(spark, path, batch_id)
        new = arrivals(files)
        runs = materialize(join_runs(new if before is None else before.unionByName(new), limit))
        known = spark.createDataFrame([], OUTAGE) if before is None else outages(before, limit)
        keys = [*FEED, "last_arrival"]
        old = known.select(*keys, F.col("ended_at").alias("old_end"), F.lit(True).alias("old"))
        now = outages(runs, limit).select(*keys, "raised_at", "ended_at", F.lit(True).alias("open"))
        change = (F.when(F.col("open").isNull(), "withdrawn").when(F.col("ended_at").isNotNull(), "ended").otherwise("raised"))
        changed = F.col("old").isNull() | F.col("open").isNull() | ~F.col("old_end").eqNullSafe(F.col("ended_at"))
        (now.join(old, keys, "full_outer").where(changed)
         .select(*keys, "raised_at", "ended_at", change.alias("change"), F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("append").parquet(os.path.join(root, "alarms")))
        runs.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(path)

    process_available(raw_feed_stream(spark, folder, "bronze_files", files_per_batch), per_batch, os.path.join(root, "checkpoint"))


def current_outages(spark: SparkSession, root: str, limit: int = SILENCE_MINUTES) -> DataFrame:
    """All outages as they are known now; open ones have no ``ended_at``."""
    runs = _newest(spark, os.path.join(root, "runs"))
    # A micro-batch that was repeated after a failure may have stored its runs twice.
    return spark.createDataFrame([], OUTAGE) if runs is None else outages(runs.distinct(), limit)


def stream_feed_outages(spark: SparkSession, folder: str, limit: int = SILENCE_MINUTES) -> DataFrame:
    """Read the landed files as a stream and list every outage of a site's feed."""
    root = os.path.join(checkpoint_dir(spark), f"outages-{uuid.uuid4().hex[:12]}")
    watch_feeds(spark, folder, root, limit)
    return current_outages(spark, root, limit)
