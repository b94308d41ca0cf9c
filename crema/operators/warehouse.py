"""Gold layer: stage cleaned rows, build the dimensions and load the event facts.

Plan shape. Cleaned rows are numbered within their file, typed strictly and
fingerprinted; the fingerprint (SHA-256 of the event's business values)
identifies an event across files and loads. Duplicate events collapse in a
``groupBy(source_row_hash)`` whose ``min(struct(lineage, ...))`` keeps the
earliest lineage; ``min`` aggregates partially on the map side, so even a hot
group of copies is reduced before the shuffle. Dimensions are small tables of
codes; facts join them by natural code, and adaptive execution broadcasts a
dimension only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crema.functions.text import gold_text, is_gold_null_token, strip_outer, with_numbers
from crema.functions.times import date_key, date_of_key, seconds_between, swap_day_month, time_key
from crema.operators.feeds import CLEANING_PUMP_COLUMNS, CLEANING_STATUS_COLUMNS, MILK_READINGS
from crema.operators.silver import SENTINEL_NO_READING, run_timestamp, side_active
from crema.session import materialize

FACTS = ("production", "cleaning", "rinse", "alerts")
MAX_DURATION_SEC = 4 * 3600
LINE_BUCKET = 1_000_000


# --------------------------------------------------------------------------- numbering


def number_in_file(df: DataFrame, file_col: str = "source_file", order_col: str = "line_no",
                   out_col: str = "source_row_number", bucket: int = LINE_BUCKET) -> DataFrame:
    """1-based position of each row within its file, in ``order_col`` order.

    A plain ``row_number()`` over the file would put a whole file in one task.
    Instead rows are numbered inside (file, line bucket) groups and offset by the
    row counts of the file's earlier buckets, so a very large file spreads over
    as many tasks as it has buckets. Rows that are numbered already stay as they are.
    """
    if out_col in df.columns:
        return df
    with_bucket = df.withColumn("__bucket", F.floor(F.col(order_col) / bucket))
    counts = with_bucket.groupBy(file_col, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(file_col).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file_col, "__bucket", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(file_col, "__bucket").orderBy(order_col)
    numbered = with_bucket.withColumn("__rn", F.row_number().over(within))
    return (numbered.join(offsets, [file_col, "__bucket"])
            .withColumn(out_col, (F.col("__rn") + F.col("__offset")).cast("int"))
            .drop("__bucket", "__rn", "__offset"))


# --------------------------------------------------------------------------- fingerprints


def fingerprint(columns: list[str]) -> Column:
    """SHA-256 over the JSON of the business values, NULLs included.

    Equal events give equal text and therefore equal digests; lineage columns
    are never part of it.
    """
    normalised = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c)
                  if c in _DOUBLE_HASH_COLUMNS else F.col(c) for c in columns]
    body = F.to_json(F.struct(*normalised), {"ignoreNullFields": "false"})
    return F.sha2(body, 256)


_DOUBLE_HASH_COLUMNS: set[str] = set()


def keep_first_event(staged: DataFrame, business: list[str], per_file: bool = False) -> DataFrame:
    """One row per distinct event (of each file, if asked for), keeping the earliest lineage (file time, path, row)."""
    hashed = staged.withColumn("source_row_hash", fingerprint(business))
    lineage = ["file_timestamp", "source_file", "source_row_number"]
    first = (hashed.groupBy("source_row_hash", *(["source_file"] if per_file else []))
             .agg(F.min(F.struct(*lineage, *business)).alias("__first")))
    return first.select("source_row_hash", *[F.col(f"__first.{c}").alias(c) for c in lineage + business])


# --------------------------------------------------------------------------- staging


PRODUCTION_BUSINESS = [
    "machine_id", "source_timestamp", "prod_type", "hopper_code", "stopped", "outlet_side", "is_double",
    "press_before", "press_after", "press_final", "grind_time_sec", "extraction_time_sec", "milk_time_sec",
    "water_qnty_ticks", "water_temp_c", "milk_temp_c", "boiler_temp_c", "steam_pressure_bar",
    "grind_adjust_right", "grind_adjust_left", "is_coffee_extraction", "is_milk_event",
]

CLEANING_BUSINESS = [
    "machine_id", "event_time", "powder_clean_status", "tabs_status_left", "tabs_status_right",
    "detergent_status_left", "detergent_status_right", "source_timestamp_start", "source_timestamp_end",
    "duration_sec", "machine_type", "milk_machine_type", *CLEANING_PUMP_COLUMNS, *MILK_READINGS,
]

RINSE_BUSINESS = [
    "machine_id", "source_timestamp", "rinse_type", "status_left", "status_right", "nozzle_status_left",
    "nozzle_status_right", "flow_rate_left", "flow_rate_right", "pump_pressure_bar",
    "nozzle_flow_rate_left", "nozzle_flow_rate_right", "side_active",
]

ALERT_BUSINESS = ["machine_id", "source_timestamp", "alert_code", "typography", "type_number"]

_DOUBLE_HASH_COLUMNS.update({
    "press_before", "press_after", "press_final", "grind_time_sec", "extraction_time_sec", "milk_time_sec",
    "water_qnty_ticks", "water_temp_c", "milk_temp_c", "boiler_temp_c", "steam_pressure_bar",
    "grind_adjust_right", "grind_adjust_left", "flow_rate_left", "flow_rate_right", "pump_pressure_bar",
    "nozzle_flow_rate_left", "nozzle_flow_rate_right", *CLEANING_PUMP_COLUMNS, *MILK_READINGS,
})


def _keyed(df: DataFrame, time_col: str) -> DataFrame:
    """Mark rows the fact load keeps (machine and event time present) and add keys."""
    return df.withColumns({
        "keep": F.col("machine_id").isNotNull() & F.col(time_col).isNotNull(),
        "date_key": date_key(F.col(time_col)),
        "time_key": time_key(F.col(time_col)),
    })


def stage_production(cleaned: DataFrame) -> DataFrame:
    """Cleaned drinks -> numbered, renamed fact candidates (``keep`` marks loadable rows)."""
    numbered = number_in_file(cleaned)
    staged = numbered.select(
        "source_file", "file_timestamp", "source_row_number",
        "machine_id",
        F.col("timestamp").alias("source_timestamp"),
        "prod_type",
        F.col("bean_hopper").alias("hopper_code_raw"),
        F.when(F.col("bean_hopper") != 255, F.col("bean_hopper")).alias("hopper_code"),
        "stopped", "outlet_side",
        (F.when(F.col("is_double_in_header"), F.col("is_double")).otherwise(F.col("double_prod")) != 0)
        .alias("is_double"),
        "press_before", "press_after", "press_final",
        F.col("grind_time").alias("grind_time_sec"),
        F.col("ext_time").alias("extraction_time_sec"),
        F.col("milk_time").alias("milk_time_sec"),
        F.col("water_qnty").alias("water_qnty_ticks"),
        F.col("water_temp").alias("water_temp_c"),
        F.col("milk_temp").alias("milk_temp_c"),
        F.col("boiler_temp").alias("boiler_temp_c"),
        F.col("steam_pressure").alias("steam_pressure_bar"),
        "grind_adjust_right", "grind_adjust_left",
        (F.col("is_coffee_extraction") != 0).alias("is_coffee_extraction"),
        (F.col("is_milk_event") != 0).alias("is_milk_event"),
    )
    return _keyed(staged, "source_timestamp")


CLEANING_CAST_COLUMNS = CLEANING_STATUS_COLUMNS + CLEANING_PUMP_COLUMNS


def strict_cast_rejects(cleaned: DataFrame) -> DataFrame:
    """Per cleaned cleaning file and text column: rows whose value is not a number.

    Only the offending (file, column, value) entries are exploded and shuffled;
    ``min_by`` keeps the first bad value in line order.
    """
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), strip_outer(F.col(c)).alias("value"))
        for c in CLEANING_CAST_COLUMNS
    ])
    bad = F.filter(entries, lambda e: e["value"].isNotNull() & ~is_gold_null_token(e["value"])
                   & ~e["value"].rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"))
    exploded = (cleaned.select("source_file", "line_no", F.explode(bad).alias("bad"))
                .select("source_file", "line_no", "bad.column_name", "bad.value"))
    return (exploded.groupBy("source_file", "column_name")
            .agg(F.count(F.lit(1)).alias("bad_rows"), F.min_by("value", "line_no").alias("example")))


def repair_times(start: Column, end: Column) -> tuple[Column, Column, Column]:
    """Start/end repair: keep ordered pairs, else try swapping day and month in the
    end, then in the start, taking the first swap that gives 0 to 4 hours.

    Returns (start, end, outcome).
    """
    end_sw = swap_day_month(end)
    start_sw = swap_day_month(start)
    end_ok = seconds_between(start, end_sw).between(0, MAX_DURATION_SEC)
    start_ok = seconds_between(start_sw, end).between(0, MAX_DURATION_SEC)
    outcome = (F.when(start.isNull() | end.isNull(), F.lit("incomplete"))
               .when(end >= start, F.lit("ordered"))
               .when(F.coalesce(end_ok, F.lit(False)), F.lit("end_swapped"))
               .when(F.coalesce(start_ok, F.lit(False)), F.lit("start_swapped"))
               .otherwise(F.lit("unrepaired")))
    new_start = F.when(outcome == "start_swapped", start_sw).otherwise(start)
    new_end = F.when(outcome == "end_swapped", end_sw).otherwise(end)
    return new_start, new_end, outcome


def cleaning_accepted(cleaned: DataFrame) -> DataFrame:
    """Cleaned cleaning rows of files whose status and pump texts all cast."""
    rejected = strict_cast_rejects(cleaned).select("source_file").distinct()
    return cleaned.join(rejected, "source_file", "left_anti")


def stage_cleaning(cleaned: DataFrame) -> DataFrame:
    """Cleaned cleaning cycles of accepted files -> fact candidates."""
    accepted = cleaning_accepted(cleaned)
    numbered = number_in_file(accepted)
    texts = numbered.withColumns({c: gold_text(F.col(c)) for c in CLEANING_CAST_COLUMNS})
    typed = with_numbers(texts, doubles=CLEANING_PUMP_COLUMNS, ints=CLEANING_STATUS_COLUMNS)
    start, end, outcome = repair_times(F.col("timestamp_start"), F.col("timestamp_end"))
    repaired = typed.withColumns({"__start": start, "__end": end, "repair_outcome": outcome})
    readings_positive = F.greatest(*[F.coalesce(F.col(c) > 0, F.lit(False)) for c in MILK_READINGS])
    dur = seconds_between(F.col("__start"), F.col("__end"))
    staged = repaired.select(
        "source_file", "file_timestamp", "source_row_number", "repair_outcome",
        "machine_id",
        F.coalesce(F.col("__end"), F.col("__start")).alias("event_time"),
        *CLEANING_STATUS_COLUMNS,
        F.col("__start").alias("source_timestamp_start"),
        F.col("__end").alias("source_timestamp_end"),
        F.when(dur.between(0, MAX_DURATION_SEC), dur).cast("int").alias("duration_sec"),
        (F.when((F.col("detergent_status_right") == 4) | (F.col("tabs_status_right") == 4), "Simple")
         .otherwise("Double")).alias("machine_type"),
        F.when(readings_positive, "MilkMachine").otherwise("WithoutMilkMachine").alias("milk_machine_type"),
        *CLEANING_PUMP_COLUMNS, *MILK_READINGS,
    )
    return _keyed(staged, "event_time")


def stage_rinse(cleaned: DataFrame) -> DataFrame:
    """Cleaned rinses -> fact candidates: 65535 becomes 0.0 in flows and pump pressure."""
    numbered = number_in_file(cleaned)

    def zeroed(c: str) -> Column:
        return F.when(F.col(c) == SENTINEL_NO_READING, F.lit(0.0)).otherwise(F.col(c))

    staged = numbered.select(
        "source_file", "file_timestamp", "source_row_number",
        "machine_id", F.col("timestamp").alias("source_timestamp"),
        "rinse_type", "status_left", "status_right", "nozzle_status_left", "nozzle_status_right",
        zeroed("flow_rate_left").alias("flow_rate_left"),
        zeroed("flow_rate_right").alias("flow_rate_right"),
        zeroed("pump_pressure").alias("pump_pressure_bar"),
        zeroed("nozzle_flow_rate_left").alias("nozzle_flow_rate_left"),
        zeroed("nozzle_flow_rate_right").alias("nozzle_flow_rate_right"),
        F.coalesce(
            F.col("side_active"),
            F.when(F.col("flow_rate_left").isNotNull() | F.col("flow_rate_right").isNotNull(),
                   side_active(F.col("flow_rate_left"), F.col("flow_rate_right"))),
        ).alias("side_active"),
    )
    return _keyed(staged, "source_timestamp")


def stage_alerts(cleaned: DataFrame) -> DataFrame:
    """Cleaned messages -> fact candidates with typography and number fallbacks."""
    numbered = number_in_file(cleaned)
    staged = numbered.select(
        "source_file", "file_timestamp", "source_row_number",
        "machine_id", F.col("timestamp").alias("source_timestamp"),
        F.col("number").alias("alert_code"),
        F.coalesce(F.col("typography"), F.col("message_prefix")).alias("typography"),
        F.coalesce(F.when(F.col("type_number") != 0, F.col("type_number")), F.col("message_code"))
        .alias("type_number"),
    )
    return _keyed(staged, "source_timestamp")


# --------------------------------------------------------------------------- dimensions


def global_rank(df: DataFrame, order: list[str], key: str, start: Column | int = 0) -> DataFrame:
    """1-based position (plus ``start``) of each row in ``order``, without one-task windows.

    Rows are range-partitioned by the order, numbered inside each range, and
    offset by the row counts of the earlier ranges (one row per range). The
    ranges are stored once: range borders come from a sample, so counting and
    numbering must not each split the rows anew.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("__range", F.spark_partition_id()))
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__range").orderBy(*order)))
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets), "__range")
            .withColumn(key, (base + F.col("__local") + F.col("__offset")).cast("int"))
            .drop("__range", "__local", "__offset"))


def _rank(df: DataFrame, order: list[str], key: str, partition: list[str] | None = None) -> DataFrame:
    """Surrogate key = rank of the natural key (within ``partition`` when given).

    Partitioned ranks (the six status dimensions) have a handful of codes per
    dimension; unpartitioned ones use :func:`global_rank`.
    """
    if partition:
        return df.withColumn(key, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("int"))
    return global_rank(df, order, key)


def build_dim_date(event_dates: DataFrame) -> DataFrame:
    """One row per calendar date with any loaded event (``event_dates`` has ``date_key``)."""
    base = event_dates.select("date_key").distinct().withColumn("full_date", date_of_key(F.col("date_key")))
    fd = F.col("full_date")
    return base.select(
        F.col("date_key").cast("int"), fd,
        F.year(fd).alias("year"), F.month(fd).alias("month"),
        F.date_format(fd, "MMMM").alias("month_name"),
        F.quarter(fd).alias("quarter"),
        F.weekofyear(fd).alias("week_iso"),
        F.dayofmonth(fd).alias("day_of_month"),
        (F.weekday(fd) + 1).alias("day_of_week"),
        F.date_format(fd, "EEEE").alias("day_name"),
        (F.weekday(fd) >= 5).alias("is_weekend"),
    )


def build_dim_time(spark) -> DataFrame:
    """1,440 minutes of the day with hour, minute, AM/PM and 5/30/60-minute groups."""
    m = F.col("id")
    hour, minute = (m / 60).cast("int"), (m % 60).cast("int")

    def hhmm(h: Column, mi: Column) -> Column:
        return F.format_string("%02d:%02d:00", h, mi)

    return spark.range(1440).select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        hhmm(hour, minute).alias("full_time"),
        hour.alias("hour"), minute.alias("minute"),
        F.when(hour < 12, "AM").otherwise("PM").alias("am_pm"),
        hhmm(hour, (minute / 5).cast("int") * 5).alias("five_min_group"),
        hhmm(hour, (minute / 30).cast("int") * 30).alias("thirty_min_group"),
        hhmm(hour, F.lit(0)).alias("sixty_min_group"),
    )


def build_dim_machine(machine_ids: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """One current, active version per machine id, keyed by ascending id."""
    ids = machine_ids.select("machine_id").where(F.col("machine_id").isNotNull()).distinct()
    return machine_rows(_rank(ids, ["machine_id"], "machine_key"), run_time)


def machine_rows(keyed: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Machine dimension rows for (machine_id, machine_key) pairs: a first, current version."""
    return keyed.select(
        "machine_key", "machine_id",
        F.concat(F.lit("Machine "), F.col("machine_id").cast("string")).alias("machine_name"),
        F.lit("Not specified").alias("location"),
        F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("date").alias("install_date"),
        F.lit(True).alias("is_active"),
        run_timestamp(run_time).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def build_dim_product(catalogue: DataFrame, prod_types: DataFrame) -> DataFrame:
    """Catalogue codes plus codes seen in loaded drinks; unknown codes get NULL attributes."""
    codes = (catalogue.select("prod_type")
             .unionByName(prod_types.select("prod_type").where(F.col("prod_type").isNotNull()))
             .distinct())
    keyed = _rank(codes, ["prod_type"], "product_key")
    return keyed.join(catalogue, "prod_type", "left").select(
        "product_key", "prod_type",
        F.col("name").alias("product_name"), "category",
        "has_coffee", "has_milk", "has_water", "has_powder",
        F.col("coffee_g").alias("coffee_amount"),
        F.col("milk_ml").alias("milk_amount"),
        F.col("water_ml").alias("water_amount"),
    )


def build_dim_hopper(hopper_codes: DataFrame) -> DataFrame:
    """Hopper codes of loaded drinks (255 and NULL mean no hopper)."""
    codes = (hopper_codes.select(F.col("hopper_code"))
             .where(F.col("hopper_code").isNotNull() & (F.col("hopper_code") != 255)).distinct())
    return _rank(codes, ["hopper_code"], "hopper_key").select(
        "hopper_key", "hopper_code",
        F.concat(F.lit("Hopper "), F.col("hopper_code").cast("string")).alias("hopper_name"),
        F.lit("Unknown").alias("position"),
    )


# Dimensions that carry an is_ok flag, and the one that carries is_error.
OK_DIMENSIONS = ("flow_status", "tabs_status", "detergent_status")
ERROR_DIMENSIONS = ("stop_reason",)


def build_dim_status(catalogue: DataFrame, seen: DataFrame) -> DataFrame:
    """Six status dimensions: catalogue rows plus seen (dimension, code) pairs.

    Unknown codes are named 'Code <n>' with the dimension's flag false.
    """
    codes = (catalogue.select("dimension", "code")
             .unionByName(seen.select("dimension", "code").where(F.col("code").isNotNull()))
             .distinct())
    keyed = _rank(codes, ["code"], "status_key", partition=["dimension"])
    cat = catalogue.dropDuplicates(["dimension", "code"])
    joined = keyed.join(cat, ["dimension", "code"], "left")
    known = F.col("name").isNotNull()
    return joined.select(
        "dimension", "code", "status_key",
        F.coalesce(F.col("name"), F.concat(F.lit("Code "), F.col("code").cast("string"))).alias("name"),
        F.when(known, F.col("is_ok")).when(F.col("dimension").isin(*OK_DIMENSIONS), F.lit(False)).alias("is_ok"),
        F.when(known, F.col("is_error")).when(F.col("dimension").isin(*ERROR_DIMENSIONS), F.lit(False))
        .alias("is_error"),
    )


def seen_status_codes(production: DataFrame, cleaning: DataFrame, rinse: DataFrame) -> DataFrame:
    """(dimension, code) pairs used by loaded rows, without exploding the facts:
    each source is reduced to distinct codes before the union."""
    def codes(df: DataFrame, dimension: str, cols: list[str]) -> DataFrame:
        loaded = df.where("keep")
        parts = [loaded.select(F.col(c).alias("code")) for c in cols]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct().select(F.lit(dimension).alias("dimension"), "code")

    frames = [
        codes(production, "stop_reason", ["stopped"]),
        codes(rinse, "rinse_type", ["rinse_type"]),
        codes(rinse, "flow_status", ["status_left", "status_right", "nozzle_status_left", "nozzle_status_right"]),
        codes(cleaning, "tabs_status", ["tabs_status_left", "tabs_status_right"]),
        codes(cleaning, "detergent_status", ["detergent_status_left", "detergent_status_right"]),
        codes(cleaning, "powder_status", ["powder_clean_status"]),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _severity(typography: Column) -> Column:
    return (F.when(typography == "E", "High").when(typography == "W", "Medium")
            .when(typography == "S", "Low").otherwise("Unknown"))


def build_dim_alert(catalogue: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alert types: catalogue codes plus codes of loaded messages.

    A code outside the catalogue takes the earliest loaded row's typography and
    number, else the parts of the code around its first hyphen, else the first
    non-NULL value of later rows.
    """
    loaded = alerts.where(F.col("keep") & F.col("alert_code").isNotNull())
    order = [F.col("file_timestamp"), F.col("source_file"), F.col("source_row_number")]

    def first_value(c: str) -> Column:
        return F.min(F.struct(*order, F.col(c).alias("v")))["v"]

    def first_non_null(c: str) -> Column:
        return F.min(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v"))))["v"]

    seen = loaded.groupBy("alert_code").agg(
        first_value("typography").alias("first_typo"),
        first_value("type_number").alias("first_num"),
        first_non_null("typography").alias("later_typo"),
        first_non_null("type_number").alias("later_num"),
    )
    code = F.col("alert_code")
    hyphen = code.contains("-")
    derived = seen.join(catalogue.select("alert_code"), "alert_code", "left_anti").select(
        "alert_code",
        F.coalesce(F.col("first_typo"), F.when(hyphen, F.substring_index(code, "-", 1)), F.col("later_typo"))
        .alias("typography"),
        F.coalesce(F.col("first_num"),
                   F.when(hyphen, F.substring(code, F.instr(code, "-") + 1, 1 << 20).try_cast("int")),
                   F.col("later_num")).alias("type_number"),
    ).withColumns({"severity": _severity(F.col("typography")), "message": F.col("alert_code")})
    allcodes = catalogue.select("alert_code", "typography", "type_number", "severity", "message").unionByName(derived)
    return _rank(allcodes, ["alert_code"], "alert_type_key").select(
        "alert_type_key", "alert_code", "typography", "type_number", "severity", "message")


# --------------------------------------------------------------------------- facts


def load_events(staged: DataFrame, business: list[str]) -> DataFrame:
    """Loadable rows, one per distinct event with its earliest lineage and keys."""
    events = keep_first_event(staged.where("keep"), business)
    return events


def _key(df: DataFrame, dim: DataFrame, code_col: str, dim_code: str, key: str,
         out: str | None = None) -> DataFrame:
    lookup = dim.select(F.col(dim_code).alias(f"__{code_col}"), F.col(key).alias(out or key))
    return (df.join(lookup, df[code_col] == lookup[f"__{code_col}"], "left").drop(f"__{code_col}"))


def _status(dim_status: DataFrame, dimension: str) -> DataFrame:
    return dim_status.where(F.col("dimension") == dimension)


def fact_production(events: DataFrame, dims: dict[str, DataFrame], run_time=None) -> DataFrame:
    f = _key(events, dims["machine"], "machine_id", "machine_id", "machine_key")
    f = _key(f, dims["product"], "prod_type", "prod_type", "product_key")
    f = _key(f, dims["hopper"], "hopper_code", "hopper_code", "hopper_key")
    f = _key(f, _status(dims["status"], "stop_reason"), "stopped", "code", "status_key", "stop_key")
    return f.select(
        "machine_key", date_key(F.col("source_timestamp")).alias("date_key"),
        time_key(F.col("source_timestamp")).alias("time_key"),
        "product_key", "hopper_key", "stop_key", "source_timestamp", "outlet_side", "is_double",
        "press_before", "press_after", "press_final", "grind_time_sec", "extraction_time_sec",
        "milk_time_sec", "water_qnty_ticks", "water_temp_c", "milk_temp_c", "boiler_temp_c",
        "steam_pressure_bar", "grind_adjust_right", "grind_adjust_left", "is_coffee_extraction",
        "is_milk_event", F.col("source_file").alias("source_file_path"), "source_row_number",
        "source_row_hash", run_timestamp(run_time).alias("gold_loaded_utc"),
    )


def fact_cleaning(events: DataFrame, dims: dict[str, DataFrame], run_time=None) -> DataFrame:
    f = _key(events, dims["machine"], "machine_id", "machine_id", "machine_key")
    f = _key(f, _status(dims["status"], "powder_status"), "powder_clean_status", "code", "status_key",
             "powder_status_key")
    for side in ("left", "right"):
        f = _key(f, _status(dims["status"], "tabs_status"), f"tabs_status_{side}", "code", "status_key",
                 f"tabs_status_{side}_key")
        f = _key(f, _status(dims["status"], "detergent_status"), f"detergent_status_{side}", "code",
                 "status_key", f"detergent_status_{side}_key")
    return f.select(
        "machine_key", date_key(F.col("event_time")).alias("date_key"),
        time_key(F.col("event_time")).alias("time_key"),
        "powder_status_key", "tabs_status_left_key", "tabs_status_right_key",
        "detergent_status_left_key", "detergent_status_right_key",
        "source_timestamp_start", "source_timestamp_end", "duration_sec", "machine_type",
        "milk_machine_type", *CLEANING_PUMP_COLUMNS, *MILK_READINGS,
        F.col("source_file").alias("source_file_path"), "source_row_number", "source_row_hash",
        run_timestamp(run_time).alias("gold_loaded_utc"),
    )


def fact_rinse(events: DataFrame, dims: dict[str, DataFrame], run_time=None) -> DataFrame:
    f = _key(events, dims["machine"], "machine_id", "machine_id", "machine_key")
    f = _key(f, _status(dims["status"], "rinse_type"), "rinse_type", "code", "status_key", "rinse_type_key")
    for src, out in (("status_left", "flow_status_left_key"), ("status_right", "flow_status_right_key"),
                     ("nozzle_status_left", "nozzle_status_left_key"),
                     ("nozzle_status_right", "nozzle_status_right_key")):
        f = _key(f, _status(dims["status"], "flow_status"), src, "code", "status_key", out)
    return f.select(
        "machine_key", date_key(F.col("source_timestamp")).alias("date_key"),
        time_key(F.col("source_timestamp")).alias("time_key"),
        "rinse_type_key", "flow_status_left_key", "flow_status_right_key", "nozzle_status_left_key",
        "nozzle_status_right_key", "source_timestamp", "flow_rate_left", "flow_rate_right",
        "pump_pressure_bar", "nozzle_flow_rate_left", "nozzle_flow_rate_right", "side_active",
        F.col("source_file").alias("source_file_path"), "source_row_number", "source_row_hash",
        run_timestamp(run_time).alias("gold_loaded_utc"),
    )


def fact_alerts(events: DataFrame, dims: dict[str, DataFrame], run_time=None) -> DataFrame:
    f = _key(events, dims["machine"], "machine_id", "machine_id", "machine_key")
    f = _key(f, dims["alert"], "alert_code", "alert_code", "alert_type_key")
    return f.select(
        "machine_key", date_key(F.col("source_timestamp")).alias("date_key"),
        time_key(F.col("source_timestamp")).alias("time_key"), "alert_type_key", "source_timestamp",
        F.col("source_file").alias("source_file_path"), "source_row_number", "source_row_hash",
        run_timestamp(run_time).alias("gold_loaded_utc"),
    )


# --------------------------------------------------------------------------- dimension upkeep


def upsert_dimension(stored: DataFrame | None, candidates: DataFrame, natural: str, key: str,
                     attributes: list[str]) -> DataFrame:
    """The dimension after merging candidate rows into the stored one.

    Unseen natural keys are added with new surrogate keys numbered after the
    stored maximum, in natural-key order. For known keys only NULL attributes
    are filled from the candidates; values already stored always win, and keys
    never change.
    """
    cand = (candidates.where(F.col(natural).isNotNull())
            .groupBy(natural).agg(*[F.first(a, ignorenulls=True).alias(a) for a in attributes]))
    if stored is None:
        return _rank(cand, [natural], key).select(key, natural, *attributes)
    start = stored.select(F.coalesce(F.max(key), F.lit(0)).alias("m"))
    merged = stored.alias("s").join(cand.alias("c"), natural, "full_outer")
    known = merged.where(F.col(f"s.{key}").isNotNull()).select(
        F.col(f"s.{key}").alias(key), natural,
        *[F.coalesce(F.col(f"s.{a}"), F.col(f"c.{a}")).alias(a) for a in attributes])
    fresh = merged.where(F.col(f"s.{key}").isNull()).select(natural, *[F.col(f"c.{a}").alias(a) for a in attributes])
    numbered = global_rank(fresh, [natural], key, start.scalar()).select(key, natural, *attributes)
    return known.unionByName(numbered)


def extend_status(stored: DataFrame, built: DataFrame) -> DataFrame:
    """The status dimensions with unseen codes added, numbered after each dimension's largest key."""
    largest = stored.groupBy("dimension").agg(F.max("status_key").alias("largest"))
    fresh = (built.drop("status_key").join(stored.select("dimension", "code"), ["dimension", "code"], "left_anti")
             .join(largest, "dimension", "left"))
    place = F.row_number().over(Window.partitionBy("dimension").orderBy("code"))
    numbered = fresh.withColumn("status_key", (place + F.coalesce("largest", F.lit(0))).cast("int")).drop("largest")
    return stored.unionByName(numbered)
