"""Gold jobs over a table folder: dimensions, facts, views and quality reports.

:class:`Warehouse` wires the Silver cleaners, the staging steps and the
dimension builders together for one folder and one run time; the module-level
functions are the published queries, each returning a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.operators import warehouse as W
from crema.operators.feeds import CLEANING, MESSAGES, PRODUCT, RINSE
from crema.functions.times import date_of_key
from crema.plans.common import append_events, new_events, shared_by_run, shared_cleaned, shared_file_status, start_run
from crema.operators.silver import clean_feed
from crema.session import bounded_broadcast, configure, materialize
from crema.sources.tables import Tables, read_stored


def materialize_events(staged: DataFrame, business: list[str]) -> DataFrame:
    return materialize(W.load_events(staged, business))


_BUILDS: dict[tuple, "Warehouse"] = shared_by_run()


class Warehouse:
    """The star schema built from one folder of raw tables, from an empty warehouse.

    Staged rows, distinct events and dimensions are each checkpointed once
    (see :func:`crema.session.materialize`), so the facts, views and reports of
    one build share them instead of recomputing the cleaning for every use.
    """

    def __init__(self, spark: SparkSession, folder: str, run_time: dt.datetime | None = None):
        configure(spark)
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.explicit_run_time = run_time is not None
        self.run_time = (run_time or dt.datetime.now()).replace(microsecond=0)

    @staticmethod
    def of(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> "Warehouse":
        """One build per session, folder and run time, shared by the queries of a run."""
        key = (id(spark), folder, run_time)
        if key not in _BUILDS:
            _BUILDS[key] = Warehouse(spark, folder, run_time)
        return _BUILDS[key]

    @cached_property
    def file_status(self) -> DataFrame:
        return shared_file_status(self.spark, self.tables.folder)

    def cleaned(self, spec) -> DataFrame:
        if self.explicit_run_time:
            return clean_feed(spec, self.tables.read(spec.table), self.tables.bronze_files, self.run_time,
                              self.file_status)
        return shared_cleaned(self.spark, self.tables.folder, spec)

    # staged fact candidates (``keep`` marks rows with machine and event time)
    @cached_property
    def staged_production(self) -> DataFrame:
        return materialize(W.stage_production(self.cleaned(PRODUCT)))

    @cached_property
    def cleaned_cleaning(self) -> DataFrame:
        return self.cleaned(CLEANING)

    @cached_property
    def staged_cleaning(self) -> DataFrame:
        return materialize(W.stage_cleaning(self.cleaned_cleaning))

    @cached_property
    def staged_rinse(self) -> DataFrame:
        return materialize(W.stage_rinse(self.cleaned(RINSE)))

    @cached_property
    def staged_alerts(self) -> DataFrame:
        return materialize(W.stage_alerts(self.cleaned(MESSAGES)))

    def staged(self, fact: str) -> DataFrame:
        return getattr(self, f"staged_{fact}")

    # distinct events
    @cached_property
    def events_production(self) -> DataFrame:
        return materialize_events(self.staged_production, W.PRODUCTION_BUSINESS)

    @cached_property
    def events_cleaning(self) -> DataFrame:
        return materialize_events(self.staged_cleaning, W.CLEANING_BUSINESS)

    @cached_property
    def events_rinse(self) -> DataFrame:
        return materialize_events(self.staged_rinse, W.RINSE_BUSINESS)

    @cached_property
    def events_alerts(self) -> DataFrame:
        return materialize_events(self.staged_alerts, W.ALERT_BUSINESS)

    def events(self, fact: str) -> DataFrame:
        return getattr(self, f"events_{fact}")

    # dimensions
    def _codes(self, fact: str) -> DataFrame:
        """Staged rows to take codes from; they have row numbers only if the fact is staged already.

        Numbering sorts and stores every row, which a dimension does not need: codes of feeds whose
        fact nobody loads are read from the stored cleaned rows. Lines without a number are left out as
        numbering would.
        """
        spec, stage = {"production": (PRODUCT, W.stage_production), "rinse": (RINSE, W.stage_rinse),
                       "alerts": (MESSAGES, W.stage_alerts)}.get(fact, (None, None))
        if stage is None or self.explicit_run_time or f"staged_{fact}" in vars(self):
            return self.staged(fact)
        return stage(self.cleaned(spec).where("line_no IS NOT NULL").withColumn("source_row_number", F.lit(None).cast("int")))

    def _loaded(self, fact: str, cols: list[str]) -> DataFrame:
        return self._codes(fact).where("keep").select(*cols).distinct()

    @cached_property
    def dim_machine(self) -> DataFrame:
        ids = None
        for fact in W.FACTS:
            part = self._loaded(fact, ["machine_id"])
            ids = part if ids is None else ids.unionByName(part)
        return bounded_broadcast(materialize(W.build_dim_machine(ids, self.run_time)))

    @cached_property
    def dim_date(self) -> DataFrame:
        keys = None
        for fact in W.FACTS:
            part = self._loaded(fact, ["date_key"])
            keys = part if keys is None else keys.unionByName(part)
        return bounded_broadcast(materialize(W.build_dim_date(keys)))

    @cached_property
    def dim_time(self) -> DataFrame:
        return F.broadcast(W.build_dim_time(self.spark))

    @cached_property
    def dim_product(self) -> DataFrame:
        return bounded_broadcast(materialize(W.build_dim_product(self.tables.product_catalogue,
                                                                 self._loaded("production", ["prod_type"]))))

    @cached_property
    def dim_hopper(self) -> DataFrame:
        return bounded_broadcast(materialize(W.build_dim_hopper(self._loaded("production", ["hopper_code"]))))

    @cached_property
    def dim_status(self) -> DataFrame:
        seen = W.seen_status_codes(self._codes("production"), self.staged_cleaning, self._codes("rinse"))
        return bounded_broadcast(materialize(W.build_dim_status(self.tables.status_catalogue, seen)))

    @cached_property
    def dim_alert(self) -> DataFrame:
        return bounded_broadcast(materialize(W.build_dim_alert(self.tables.alert_catalogue, self.staged_alerts)))

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {"machine": self.dim_machine, "product": self.dim_product, "hopper": self.dim_hopper,
                "status": self.dim_status, "alert": self.dim_alert, "date": self.dim_date,
                "time": self.dim_time}

    def _dims(self, *names: str) -> dict[str, DataFrame]:
        """Only the dimensions that a fact refers to by code."""
        return {name: getattr(self, f"dim_{name}") for name in names}

    # facts
    @cached_property
    def fact_production(self) -> DataFrame:
        return materialize(W.fact_production(self.events_production, self._dims("machine", "product", "hopper", "status"), self.run_time))

    @cached_property
    def fact_cleaning(self) -> DataFrame:
        return materialize(W.fact_cleaning(self.events_cleaning, self._dims("machine", "status"), self.run_time))

    @cached_property
    def fact_rinse(self) -> DataFrame:
        return materialize(W.fact_rinse(self.events_rinse, self._dims("machine", "status"), self.run_time))

    @cached_property
    def fact_alerts(self) -> DataFrame:
        return materialize(W.fact_alerts(self.events_alerts, self._dims("machine", "alert"), self.run_time))

    def fact(self, name: str) -> DataFrame:
        return getattr(self, f"fact_{name}")


# --------------------------------------------------------------------------- dimensions


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """One row per calendar date on which any loaded event happened."""
    return Warehouse.of(spark, folder).dim_date


def build_dim_machine(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """One current, active version for every machine seen in any loaded event."""
    return Warehouse.of(spark, folder, run_time).dim_machine


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product catalogue plus every product code seen in loaded drinks."""
    return Warehouse.of(spark, folder).dim_product


def build_dim_hopper(spark: SparkSession, folder: str) -> DataFrame:
    """Bean hoppers from the hopper codes of loaded drinks."""
    return Warehouse.of(spark, folder).dim_hopper


def build_dim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stop, rinse type, flow, tabs, detergent and powder status codes."""
    return Warehouse.of(spark, folder).dim_status


def build_dim_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Alert types from the catalogue plus every message code seen."""
    return Warehouse.of(spark, folder).dim_alert


# --------------------------------------------------------------------------- facts


def load_fact_production(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Each distinct drink event once, keyed to the dimensions."""
    return Warehouse.of(spark, folder, run_time).fact_production


def load_fact_cleaning(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Each distinct cleaning cycle once, with repaired times and machine classes."""
    return Warehouse.of(spark, folder, run_time).fact_cleaning


def load_fact_rinse(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Each distinct rinse once, sentinels mapped and active side kept or derived."""
    return Warehouse.of(spark, folder, run_time).fact_rinse


def load_fact_alerts(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Each distinct machine message once, with its alert type."""
    return Warehouse.of(spark, folder, run_time).fact_alerts


# --------------------------------------------------------------------------- reports


def strict_cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning files whose status or pump-error text cannot be cast."""
    return W.strict_cast_rejects(Warehouse.of(spark, folder).cleaned_cleaning)


def cleaning_time_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """How start/end pairs of accepted cleaning rows were resolved."""
    staged = Warehouse.of(spark, folder).staged_cleaning
    secs = W.seconds_between(F.col("source_timestamp_start"), F.col("source_timestamp_end"))
    resolved = F.col("repair_outcome").isin("ordered", "end_swapped", "start_swapped")
    return staged.groupBy(F.col("repair_outcome").alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("duration_sec").alias("with_duration"),
        F.count_if(resolved & (secs > W.MAX_DURATION_SEC)).alias("over_4h"),
    )


def fact_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact and cleaned file: rows cleaned, dropped, staged, inserted and already known."""
    wh = Warehouse.of(spark, folder)
    frames = []
    for fact in W.FACTS:
        per_file = wh.staged(fact).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("cleaned"), F.count_if(~F.col("keep")).alias("dropped"))
        inserted = wh.events(fact).groupBy("source_file").agg(F.count(F.lit(1)).alias("inserted"))
        frames.append(
            per_file.join(inserted, "source_file", "left").select(
                F.lit(fact).alias("fact"), "source_file", "cleaned", "dropped",
                (F.col("cleaned") - F.col("dropped")).alias("staged"),
                F.coalesce(F.col("inserted"), F.lit(0)).alias("inserted"),
            ).withColumn("known", F.col("staged") - F.col("inserted"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _violations(table: str, rule: str, count: DataFrame) -> DataFrame:
    return count.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                        F.col("n").cast("long").alias("violations"))


def _dup_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key value occurs more than once."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c")).where("c > 1")
            .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")))


#: Code key columns of each fact, with their dimension and its key column.
CODE_KEYS = {
    "production": [("product_key", "product", "product_key"), ("hopper_key", "hopper", "hopper_key"),
                   ("stop_key", "stop_reason", "status_key")],
    "cleaning": [("powder_status_key", "powder_status", "status_key"),
                 ("tabs_status_left_key", "tabs_status", "status_key"),
                 ("tabs_status_right_key", "tabs_status", "status_key"),
                 ("detergent_status_left_key", "detergent_status", "status_key"),
                 ("detergent_status_right_key", "detergent_status", "status_key")],
    "rinse": [("rinse_type_key", "rinse_type", "status_key"),
              ("flow_status_left_key", "flow_status", "status_key"),
              ("flow_status_right_key", "flow_status", "status_key"),
              ("nozzle_status_left_key", "flow_status", "status_key"),
              ("nozzle_status_right_key", "flow_status", "status_key")],
    "alerts": [("alert_type_key", "alert", "alert_type_key")],
}

_DIM_KEYS = {
    "date": (["date_key"], ["date_key"]),
    "time": (["time_key"], ["time_key"]),
    "machine": (["machine_id"], ["machine_key"]),
    "product": (["prod_type"], ["product_key"]),
    "hopper": (["hopper_code"], ["hopper_key"]),
    "status": (["dimension", "code"], ["dimension", "status_key"]),
    "alert": (["alert_code"], ["alert_type_key"]),
}


def _fact_checks(fact: str, f: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """All per-row rules of one fact in a single pass: left joins to the (small)
    dimension key sets, then one aggregate of the violation flags."""
    refs = [("date_key", dims["date"], "date_key"), ("time_key", dims["time"], "time_key"),
            ("machine_key", dims["machine"], "machine_key")]
    for key_col, dim_name, dim_key in CODE_KEYS[fact]:
        dim = dims["status"].where(F.col("dimension") == dim_name) if dim_name not in dims else dims[dim_name]
        refs.append((key_col, dim, dim_key))
    cols = sorted({r[0] for r in refs})
    checked = f.select(*cols)
    for i, (col, dim, dim_key) in enumerate(refs):
        keys = dim.select(F.col(dim_key).alias(col)).distinct().withColumn(f"__hit{i}", F.lit(True))
        checked = checked.join(keys, col, "left")

    def missing(i: int, col: str) -> F.Column:
        return F.col(col).isNotNull() & F.col(f"__hit{i}").isNull()

    code_missing = [missing(i, col).cast("int") for i, (col, _, _) in enumerate(refs) if i >= 3]
    agg = checked.agg(
        F.count_if(F.col("machine_key").isNull()).alias("machine_key_not_null"),
        F.count_if(missing(0, "date_key")).alias("date_key_in_dim_date"),
        F.count_if(missing(1, "time_key")).alias("time_key_in_dim_time"),
        F.count_if(missing(2, "machine_key")).alias("machine_key_in_dim_machine"),
        F.sum(sum(code_missing[1:], code_missing[0])).alias("codes_in_dims"),
    )
    rules = ["machine_key_not_null", "date_key_in_dim_date", "time_key_in_dim_time",
             "machine_key_in_dim_machine", "codes_in_dims"]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(fact).alias("table_name"), F.lit(r).alias("rule"),
                 F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations")) for r in rules
    ])).alias("v")).select("v.*")


def warehouse_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key, uniqueness, not-null and reference rules of the built warehouse, one row each."""
    wh = Warehouse.of(spark, folder)
    dims = wh.dims
    parts: list[DataFrame] = []
    for fact in W.FACTS:
        f = wh.fact(fact)
        parts.append(_violations(fact, "unique_event", _dup_rows(f, ["source_row_hash"])))
        parts.append(_fact_checks(fact, f, dims))
    for name, (natural, surrogate) in _DIM_KEYS.items():
        parts.append(_violations(name, "unique_natural_key", _dup_rows(dims[name], natural)))
        parts.append(_violations(name, "unique_surrogate_key", _dup_rows(dims[name], surrogate)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- views


def _calendar(fact: DataFrame, wh: Warehouse, machine_cols: list[str]) -> DataFrame:
    machine = wh.dim_machine.select("machine_key", *machine_cols)
    date = wh.dim_date.select("date_key", "full_date")
    time = wh.dim_time.select("time_key", "full_time")
    return fact.join(machine, "machine_key").join(date, "date_key").join(time, "time_key")


def _status_names(df: DataFrame, wh: Warehouse, dimension: str, key_col: str, name_out: str,
                  ok_out: str | None = None) -> DataFrame:
    cols = [F.col("status_key").alias(key_col), F.col("name").alias(name_out)]
    if ok_out:
        cols.append(F.col("is_ok").alias(ok_out))
    lookup = wh.dim_status.where(F.col("dimension") == dimension).select(*cols)
    return df.join(lookup, key_col, "left")


def view_production_enriched(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Drinks with machine, date, time, product, hopper and stop attributes and labels."""
    wh = Warehouse.of(spark, folder, run_time)
    f = _calendar(wh.fact_production, wh, ["machine_id", "machine_name", "location"])
    product = wh.dim_product.select("product_key", "prod_type", "product_name",
                                    F.col("category").alias("product_category"), "coffee_amount",
                                    "water_amount", "milk_amount")
    hopper = wh.dim_hopper.select("hopper_key", "hopper_code", "hopper_name")
    stop = wh.dim_status.where(F.col("dimension") == "stop_reason").select(
        F.col("status_key").alias("stop_key"), F.col("code").alias("stop_code"), F.col("name").alias("stop_reason"))
    f = f.join(product, "product_key", "left").join(hopper, "hopper_key", "left").join(stop, "stop_key", "left")
    return f.select(
        "source_row_hash", "machine_id", "machine_name", "location", "full_date", "full_time",
        "source_timestamp", "prod_type", "product_name", "product_category", "coffee_amount",
        "water_amount", "milk_amount", "hopper_code", "hopper_name", "stop_code", "stop_reason",
        F.when(F.col("outlet_side") == 0, "Left").when(F.col("outlet_side") == 1, "Right")
        .otherwise("Unknown").alias("outlet_side_name"),
        F.when(F.col("is_double"), "Yes").when(~F.col("is_double"), "No").otherwise("Unknown")
        .alias("is_double_name"),
        "press_before", "press_after", "press_final", "grind_time_sec", "extraction_time_sec",
        "milk_time_sec", "water_qnty_ticks", "water_temp_c", "milk_temp_c", "boiler_temp_c",
        "steam_pressure_bar", "grind_adjust_right", "grind_adjust_left", "is_coffee_extraction",
        "is_milk_event", "source_file_path", "source_row_number", "gold_loaded_utc",
    )


def view_cleaning_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning cycles with machine, date, time and status names."""
    wh = Warehouse.of(spark, folder)
    f = _calendar(wh.fact_cleaning, wh, ["machine_id", "machine_name"])
    f = _status_names(f, wh, "powder_status", "powder_status_key", "powder_status")
    for side in ("left", "right"):
        f = _status_names(f, wh, "tabs_status", f"tabs_status_{side}_key", f"tabs_status_{side}", f"tabs_{side}_ok")
        f = _status_names(f, wh, "detergent_status", f"detergent_status_{side}_key",
                          f"detergent_status_{side}", f"detergent_{side}_ok")
    return f.select(
        "machine_id", "machine_name", "full_date", "full_time", "source_timestamp_start",
        "source_timestamp_end", "duration_sec", "machine_type", "milk_machine_type", "powder_status",
        "tabs_status_left", "tabs_left_ok", "tabs_status_right", "tabs_right_ok", "detergent_status_left",
        "detergent_left_ok", "detergent_status_right", "detergent_right_ok", "milk_pump_error_left",
        "milk_pump_error_right", "source_file_path", "source_row_number",
    )


def view_rinse_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Rinses with machine, date, time, rinse type and flow status names."""
    wh = Warehouse.of(spark, folder)
    f = _calendar(wh.fact_rinse, wh, ["machine_id"])
    f = _status_names(f, wh, "rinse_type", "rinse_type_key", "rinse_type_name")
    for key, name in (("flow_status_left_key", "flow_status_left"), ("flow_status_right_key", "flow_status_right"),
                      ("nozzle_status_left_key", "nozzle_status_left"),
                      ("nozzle_status_right_key", "nozzle_status_right")):
        f = _status_names(f, wh, "flow_status", key, name)
    return f.select(
        "machine_id", "full_date", "full_time", "source_timestamp", "rinse_type_name", "flow_status_left",
        "flow_status_right", "nozzle_status_left", "nozzle_status_right", "flow_rate_left", "flow_rate_right",
        "pump_pressure_bar", "nozzle_flow_rate_left", "nozzle_flow_rate_right", "side_active",
        "source_file_path", "source_row_number",
    )


def view_alerts_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Machine messages with machine, date, time and alert type attributes."""
    wh = Warehouse.of(spark, folder)
    f = _calendar(wh.fact_alerts, wh, ["machine_id"])
    f = f.join(wh.dim_alert, "alert_type_key", "left")
    return f.select(
        "machine_id", "full_date", "full_time", "source_timestamp", "alert_code", "typography",
        "type_number", "severity", "message", "source_file_path", "source_row_number",
    )


# --------------------------------------------------------------------------- activity


def daily_machine_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct drink events per machine, product and calendar day."""
    wh = Warehouse.of(spark, folder)
    counts = wh.events_production.groupBy(
        "machine_id", "prod_type", F.to_date("source_timestamp").alias("event_date")
    ).agg(F.count(F.lit(1)).alias("drinks"))
    names = wh.dim_product.select("prod_type", "product_name")
    return counts.join(names, "prod_type", "left").select(
        "machine_id", "prod_type", "product_name", "event_date", "drinks")


EXACT_BELOW = 150


def approx_daily_active_machines(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct machines per feed and day: HyperLogLog sketches, exact where small.

    ``approx_count_distinct`` aggregates partially on every task, so the shuffle
    carries one sketch per task and day rather than machine ids. Days whose
    estimate is below ``EXACT_BELOW`` are recounted exactly over the pre-reduced
    distinct (day, machine) pairs of those days only.
    """
    wh = Warehouse.of(spark, folder)
    per_fact = None
    for fact in W.FACTS:
        f = wh.fact(fact).select(F.lit(fact).alias("feed"), "date_key", "machine_key")
        per_fact = f if per_fact is None else per_fact.unionByName(f)
    approx = per_fact.groupBy("feed", "date_key").agg(
        F.approx_count_distinct("machine_key", rsd).alias("approx"))
    small = approx.where(F.col("approx") < EXACT_BELOW).select("feed", "date_key")
    exact = (per_fact.join(small, ["feed", "date_key"], "left_semi")
             .groupBy("feed", "date_key").agg(F.count_distinct("machine_key").alias("exact")))
    joined = approx.join(exact, ["feed", "date_key"], "left")
    return joined.select(
        "feed", date_of_key(F.col("date_key")).alias("event_date"),
        F.coalesce(F.col("exact"), F.col("approx")).cast("double").alias("active_machines"),
    )


# --------------------------------------------------------------------------- scheduled refresh


def write_warehouse(wh: Warehouse, root: str) -> list[tuple[str, int]]:
    """Write dimensions first, then facts (by month, in order of days), then the file ledger.

    The order makes a crash harmless: a rerun rebuilds the same dimension keys,
    and facts are appended only for event digests not yet stored.
    """
    import os

    spark = wh.spark
    report = []
    for name, dim in wh.dims.items():
        # a refresh writes into its own root; an existing dimension is never replaced here
        dim.write.mode("errorifexists").parquet(os.path.join(root, f"dim_{name}"))
        report.append((f"dim_{name}", dim.count()))
    for fact in W.FACTS:
        path = os.path.join(root, f"fact_{fact}")
        rows = new_events(wh.fact(fact), read_stored(spark, path)).cache()
        n = rows.count()
        append_events(rows, path)
        rows.unpersist()
        report.append((f"fact_{fact}", n))
    ledger = None
    for fact in W.FACTS:
        files = wh.staged(fact).select(F.lit(fact).alias("fact"), F.col("source_file")).distinct()
        ledger = files if ledger is None else ledger.unionByName(files)
    ledger.withColumn("loaded_utc", F.lit(wh.run_time).cast("timestamp_ntz")).write.mode("append").parquet(
        os.path.join(root, "file_ledger"))
    return report


def refresh_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Scheduled refresh: work out the landing copies, clean every feed, load dimensions and facts.

    Every run reads the tables as they are now and writes a complete warehouse into
    a folder of its own, ``<root>/run=<time>-<id>``; the newest finished one is current, so a
    run that broke off is repaired by the next. Returns the rows written per step and
    table. ``root`` is by default a fresh folder in the checkpoint directory.
    """
    import os
    import uuid

    from crema.operators.landing import files_to_land
    from crema.plans import silver as S
    from crema.session import checkpoint_dir

    root = root or os.path.join(checkpoint_dir(spark), f"warehouse-{uuid.uuid4().hex[:12]}")
    start_run(spark, folder)
    root = os.path.join(root, f"run={dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    wh = Warehouse.of(spark, folder)
    report = [("land", "copies", files_to_land(wh.tables.file_listing, wh.tables.bronze_files).count())]
    rejected = S.clean_all(spark, folder, os.path.join(root, "silver"))
    report += [("clean", f"rejected_{reason}", n) for reason, n in sorted(rejected.items())]
    report += [("load", table, n) for table, n in write_warehouse(wh, os.path.join(root, "gold"))]
    return spark.createDataFrame(report, "step string, table_name string, rows long")


def daily_alert_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct machine messages per machine, day and alert severity, for service planning.

    Built on the alerts fact and the alert dimension; a message without an alert
    type counts under severity NULL.
    """
    wh = Warehouse.of(spark, folder)
    fact = wh.fact_alerts.join(wh.dim_machine.select("machine_key", "machine_id"), "machine_key")
    typed = fact.join(wh.dim_alert.select("alert_type_key", "severity"), "alert_type_key", "left")
    return typed.groupBy("machine_id", date_of_key(F.col("date_key")).alias("event_date"), "severity").agg(
        F.count(F.lit(1)).alias("alerts"))
