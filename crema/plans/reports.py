"""Reports for service, purchasing and operations, built on the facts and the landing tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crema.functions.times import date_of_key, seconds_between
from crema.operators import landing as L
from crema.operators.files import site_of
from crema.plans.warehouse import Warehouse
from crema.session import configure
from crema.sources.tables import Tables


def between_cleanings(drinks: DataFrame, cleanings: DataFrame) -> DataFrame:
    """Drinks of every machine between one cleaning time and the next.

    ``drinks`` has ``machine_id``, ``at`` and ``is_milk``; ``cleanings`` has
    ``machine_id`` and ``at``. A drink belongs to the first cleaning at or after it, or to
    the machine's open interval (``cleaned_at`` NULL), which has a row only if it has drinks.

    Neighbours in time are looked up within a machine's day, and across days in a table of
    one row per machine and day, so that no task holds a busy machine's whole history.
    """
    seconds = drinks.groupBy("machine_id", "at").agg(F.count(F.lit(1)).alias("drinks"),
                                                     F.count_if("is_milk").alias("milk_drinks"))
    marks = cleanings.where(F.col("at").isNotNull()).select("machine_id", "at").distinct()
    moments = seconds.withColumn("cleaning", F.lit(None).cast("timestamp_ntz")).unionByName(
        marks.select("machine_id", "at", F.lit(0).cast("long").alias("drinks"), F.lit(0).cast("long").alias("milk_drinks"),
                     F.col("at").alias("cleaning"))).withColumn("day", F.to_date("at"))

    per_day = moments.groupBy("machine_id", "day").agg(F.min("cleaning").alias("first"), F.max("cleaning").alias("last"))
    days = Window.partitionBy("machine_id").orderBy("day")
    per_day = per_day.select(
        "machine_id", "day", F.min("first").over(days.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
        F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))

    day = Window.partitionBy("machine_id", "day").orderBy("at")
    placed = moments.select(
        "*", F.min("cleaning").over(day.rangeBetween(Window.currentRow, Window.unboundedFollowing)).alias("next"),
        F.max("cleaning").over(day.rowsBetween(Window.unboundedPreceding, -1)).alias("before")).join(
        per_day, ["machine_id", "day"])
    intervals = placed.where(F.col("cleaning").isNotNull()).select(
        "machine_id", F.col("cleaning").alias("cleaned_at"), F.coalesce("before", "earlier").alias("previous_cleaning"))
    totals = (placed.where("drinks > 0")
              .groupBy("machine_id", F.coalesce("next", "later").alias("cleaned_at"))
              .agg(F.sum("drinks").alias("drinks"), F.sum("milk_drinks").alias("milk_drinks"), F.max("at").alias("last_drink")))
    closed = intervals.join(totals, ["machine_id", "cleaned_at"], "left")
    latest = marks.groupBy("machine_id").agg(F.max("at").alias("previous_cleaning"))
    still_open = totals.where(F.col("cleaned_at").isNull()).join(latest, "machine_id", "left")
    return closed.unionByName(still_open).select(
        "machine_id", "previous_cleaning", "cleaned_at",
        (seconds_between(F.col("previous_cleaning"), F.col("cleaned_at")) / 3600.0).cast("double").alias("hours"),
        F.coalesce("drinks", F.lit(0)).alias("drinks"), F.coalesce("milk_drinks", F.lit(0)).alias("milk_drinks"), "last_drink")


def drinks_between_cleanings(spark: SparkSession, folder: str) -> DataFrame:
    """Hygiene report: drinks and milk drinks of every machine between its cleanings, and since the last one."""
    wh = Warehouse.of(spark, folder)
    machines = wh.dim_machine.select("machine_key", "machine_id")
    drinks = wh.fact_production.join(machines, "machine_key").select(
        "machine_id", F.col("source_timestamp").alias("at"), F.col("is_milk_event").alias("is_milk"))
    cleanings = wh.fact_cleaning.join(machines, "machine_key").select(
        "machine_id", F.coalesce("source_timestamp_end", "source_timestamp_start").alias("at"))
    return between_cleanings(drinks, cleanings)


def ingredient_use(drinks: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly coffee, milk and water of every site, by the recipes of the drinks made.

    Drinks are counted per site, month and product before recipes are joined, so the join
    sees one row for each of these groups. A missing amount counts as none.
    """
    month = F.trunc("source_timestamp", "month").alias("month")
    counts = drinks.groupBy(site_of(F.col("source_file_path")).alias("site"), month, "product_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_double").alias("doubles"))
    amounts = {"coffee_g": "coffee_amount", "milk_ml": "milk_amount", "water_ml": "water_amount"}
    known = products.select("product_key", *amounts.values())
    without = F.coalesce(*amounts.values()).isNull()

    def used(amount: str) -> F.Column:
        each = F.coalesce(F.col(amount), F.lit(0).cast("decimal(10,2)"))
        return F.sum(each * F.col("n").cast("decimal(18,0)")).cast("decimal(20,2)")

    return counts.join(known, "product_key", "left").groupBy("site", "month").agg(
        F.sum("n").alias("drinks"), F.sum("doubles").alias("double_drinks"),
        F.sum(F.when(without, F.col("n")).otherwise(0)).alias("without_recipe"),
        *(used(amount).alias(name) for name, amount in amounts.items()))


def ingredient_use_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Coffee, milk and water used per site and month, for ordering supplies."""
    wh = Warehouse.of(spark, folder)
    return ingredient_use(wh.fact_production, wh.dim_product)


def late_backlog(file_listing: DataFrame, bronze_files: DataFrame, batch_manifests: DataFrame) -> DataFrame:
    """Share files never landed although the landing position of their site and feed has passed their slot."""
    marks = L.landing_watermarks(batch_manifests).select("site", "category", "watermark")
    landed = bronze_files.select("bronze_path").union(L.manifest_entries(batch_manifests).select("bronze_path"))
    missed = (L.share_files(file_listing).join(marks, ["site", "category"])
              .where(F.col("file_timestamp") <= F.col("watermark"))
              .join(landed.withColumnRenamed("bronze_path", "base_path"), "base_path", "left_anti"))
    totals = missed.groupBy("site", "category").agg(F.count(F.lit(1)).alias("backlog_files"),
                                                    F.sum("size_bytes").alias("backlog_bytes"))
    behind = F.floor(seconds_between(F.col("file_timestamp"), F.col("watermark")) / 60).cast("long")
    return missed.join(totals, ["site", "category"]).select(
        "source_path", "site", "category", F.col("file_timestamp").alias("slot"), "watermark",
        behind.alias("minutes_behind"), "size_bytes", "modified_utc", "backlog_files", "backlog_bytes")


def late_arrivals_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The files that a landing run which only looks past its position would miss for good."""
    configure(spark)
    t = Tables(spark, folder)
    return late_backlog(t.file_listing, t.bronze_files, t.batch_manifests)


# --------------------------------------------------------------------------- across the facts


def machine_day_overview(spark: SparkSession, folder: str) -> DataFrame:
    """What every machine did on each day, from all four facts."""
    wh = Warehouse.of(spark, folder)
    faults = wh.dim_status.where("dimension = 'stop_reason' AND is_error").select(F.col("status_key").alias("stop_key"), F.lit(True).alias("fault"))
    severe = wh.dim_alert.where("severity IN ('High', 'Critical')").select("alert_type_key", F.lit(True).alias("severe"))
    rows = F.count(F.lit(1))
    counts = {
        "production": (wh.fact_production.join(faults, "stop_key", "left"),
                       {"drinks": rows, "milk_drinks": F.count_if("is_milk_event"), "faulted_drinks": F.count("fault")}),
        "cleaning": (wh.fact_cleaning, {"cleanings": rows, "cleaning_sec": F.sum("duration_sec")}),
        "rinse": (wh.fact_rinse, {"rinses": rows}),
        "alerts": (wh.fact_alerts.join(severe, "alert_type_key", "left"), {"alerts": rows, "severe_alerts": F.count("severe")}),
    }
    names = [name for _, sums in counts.values() for name in sums]
    # Each fact is reduced to its machines and days before they meet.
    parts = [fact.groupBy("machine_key", "date_key").agg(*(v.alias(k) for k, v in sums.items())) for fact, sums in counts.values()]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("machine_key", "date_key").agg(
        *(F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names))
    return days.join(wh.dim_machine.select("machine_key", "machine_id"), "machine_key").select(
        "machine_id", date_of_key(F.col("date_key")).alias("event_date"), *names)


def time_of_day_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension with the events of each fact on every minute of the day."""
    wh = Warehouse.of(spark, folder)
    out = wh.dim_time
    for fact, name in (("production", "drinks"), ("cleaning", "cleanings"), ("rinse", "rinses"), ("alerts", "alerts")):
        out = out.join(wh.fact(fact).groupBy("time_key").agg(F.count(F.lit(1)).alias(name)), "time_key", "left").na.fill(0, [name])
    return out


SEVERITIES = ("Critical", "High", "Medium", "Low", "Unknown")


def fault_stop_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The last message a machine had sent before each drink that a fault stopped.

    The last message is sought within the day first and then among the days before, so a busy machine's history is
    spread over many tasks.
    """
    wh = Warehouse.of(spark, folder)
    machines = wh.dim_machine.select("machine_key", "machine_id")
    faults = wh.dim_status.where("dimension = 'stop_reason' AND is_error").select(F.col("status_key").alias("stop_key"))
    stops = (wh.fact_production.join(faults, "stop_key", "left_semi").groupBy("machine_key", F.col("source_timestamp").alias("time"))
             .agg(F.count(F.lit(1)).alias("drinks")))
    place = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity"))
    messages = (wh.fact_alerts.join(wh.dim_alert.select("alert_type_key", "alert_code", "severity"), "alert_type_key")
                .groupBy("machine_key", F.col("source_timestamp").alias("time"))
                .agg(F.array_sort(F.collect_set("alert_code")).alias("codes"), F.min_by("severity", place).alias("severity")))

    day = F.to_date("time").alias("day")
    events = messages.select("machine_key", day, "time", F.col("time").alias("sent"), F.lit(None).cast("long").alias("drinks")).unionByName(
        stops.select("machine_key", day, "time", F.lit(None).cast("timestamp_ntz").alias("sent"), "drinks"))
    # A message of the same second comes before the stop.
    within = Window.partitionBy("machine_key", "day").orderBy("time", F.col("drinks").asc_nulls_first())
    before = Window.partitionBy("machine_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.groupBy("machine_key", "day").agg(F.max("sent").alias("sent")).select(
        "machine_key", "day", F.max("sent").over(before).alias("earlier"))
    found = (events.withColumn("today", F.last("sent", ignorenulls=True).over(within)).where("drinks IS NOT NULL")
             .join(earlier, ["machine_key", "day"]).withColumn("message_at", F.coalesce("today", "earlier")))
    return (found.join(messages.withColumnRenamed("time", "message_at"), ["machine_key", "message_at"], "left").join(machines, "machine_key")
            .select("machine_id", F.col("time").alias("stopped_at"), "drinks", "message_at",
                    seconds_between(F.col("message_at"), F.col("time")).alias("seconds_before"), "codes", "severity"))
