"""Forecast jobs: histories, features, backtests, model training, scoring and publishing.

:class:`Forecasts` holds one folder's histories, features and fitted models;
the module-level functions are the published queries. Histories come from the
Silver cleaners, so forecasting never depends on the warehouse load, except
for publishing, which needs the warehouse's machine and product keys.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from crema.functions.times import round_half_even
from crema.operators import features as FT
from crema.operators import forecast as M
from crema.operators.feeds import CLEANING, PRODUCT
from crema.operators.publish import read_runs, write_run
from crema.plans.common import shared_by_run, shared_cleaned, start_run
from crema.session import checkpoint_dir, configure, materialize
from crema.sources.tables import Tables, has_stored, read_stored
from crema.sources.versions import replace_csv

TEST_START = "2022-01-01"
DEFAULT_RUN = dt.datetime(2023, 1, 1, 4, 0, 0)
_SERIES_ERRORS = "combo_mae double, combo_rmse double, combo_test_weeks long"
_MACHINE_ERRORS = "machine_mae double, machine_rmse double, machine_test_rows long"

_BUILDS: dict[tuple, "Forecasts"] = shared_by_run()


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _period(rows: DataFrame, column: str) -> dict[str, str]:
    """First and last time of the training rows, for a model's bundle."""
    first, last = rows.agg(F.min(column), F.max(column)).first()
    return {"train_from": str(first), "train_to": str(last)}


class Forecasts:
    """Histories, features and models of one folder.

    Forecasts are always made by models read from storage: those under ``models`` if
    bundles lie there, else newly trained ones, which are saved there first (by default in a
    fresh folder under the session's checkpoint folder). With ``calendar_days``, demand is learnt and
    forecast over calendar days, idle ones included, instead of days with drinks.
    """

    def __init__(self, spark: SparkSession, folder: str, demand_params: M.DemandParams | None = None,
                 cleaning_params: M.CleaningParams | None = None, models: str | None = None,
                 calendar_days: bool = False):
        configure(spark)
        self.calendar_days = calendar_days
        self.models = models or os.path.join(checkpoint_dir(spark), f"bundles-{uuid.uuid4().hex[:12]}")
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)
        self.demand_params = demand_params or M.DemandParams()
        self.cleaning_params = cleaning_params or M.CleaningParams()

    @staticmethod
    def of(spark: SparkSession, folder: str) -> "Forecasts":
        """One build per session and folder, shared by the queries of a run."""
        key = (id(spark), folder)
        if key not in _BUILDS:
            _BUILDS[key] = Forecasts(spark, folder)
        return _BUILDS[key]

    # ------------------------------------------------------------------ demand
    @cached_property
    def demand_history(self) -> DataFrame:
        cleaned = shared_cleaned(self.spark, self.folder, PRODUCT)
        return materialize(FT.distinct_keys(cleaned, ["machine_id", "timestamp", "prod_type"]))

    @cached_property
    def daily(self) -> DataFrame:
        return materialize(FT.daily_counts(self.demand_history))

    @cached_property
    def demand_features(self) -> DataFrame:
        return materialize(FT.demand_features(FT.every_day(self.daily) if self.calendar_days else self.daily))

    @cached_property
    def demand_split(self) -> DataFrame:
        return FT.demand_split(self.demand_features, test_start=TEST_START)

    @cached_property
    def demand_models(self) -> dict[str, M.Bundle]:
        """One model per tier that has training rows; series of a tier without any get a NULL forecast.

        Boosting waits for many short jobs, so the tiers are trained side by side.
        """
        def trained(tier: str) -> M.Bundle | None:
            codes = FT.TIERS[tier]
            train = split.where((F.col("split") == "train") & F.col("prod_type").isin(*codes))
            if not train.limit(1).count():
                return None
            model = M.fit_demand(train, self.demand_params)
            return M.Bundle(f"demand_{tier}", model, list(FT.DEMAND_FEATURES),
                            {"tier": tier, "codes": list(codes), "test_start": TEST_START, **_period(train, "date")})

        split = self.demand_split
        with ThreadPoolExecutor(len(FT.TIERS)) as pool:
            started = {tier: pool.submit(inheritable_thread_target(self.spark)(trained), tier) for tier in FT.TIERS}
        return {tier: bundle.result() for tier, bundle in started.items() if bundle.result() is not None}

    def save_demand_models(self, root: str) -> None:
        """Store each tier's model with its periods, overall errors and errors per series."""
        errors = FT.regression_errors(self.demand_test_predictions, "target_7d", "prediction", (), "", ["tier"])
        overall = {r.tier: r.asDict() for r in errors.collect()}  # one row a tier
        for tier, bundle in self.demand_models.items():
            bundle.meta["errors"] = overall.get(tier)
            bundle.save(root, self.demand_series_errors.where(F.col("tier") == tier))

    @cached_property
    def saved_demand_models(self) -> dict[str, tuple[M.Bundle, DataFrame]]:
        """Each tier's bundle and series errors, as read from storage."""
        def stored() -> dict:
            return {tier: M.Bundle.load(self.models, f"demand_{tier}") for tier in FT.TIERS
                    if has_stored(self.spark, os.path.join(self.models, f"demand_{tier}"))}

        found = stored()
        if not found:
            self.save_demand_models(self.models)
            found = stored()
        return found

    def predict_demand(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction`` by the stored model of their tier; NULL for a tier without one."""
        frames = [M.predict(bundle.model, rows.where(F.col("tier") == tier), M.demand_matrix)
                  for tier, (bundle, _) in self.saved_demand_models.items()]
        others = rows.where(~F.col("tier").isin(list(self.saved_demand_models)))
        return _union([*frames, others.withColumn("prediction", F.lit(None).cast("double"))])

    @cached_property
    def demand_test_predictions(self) -> DataFrame:
        frames = []
        for tier, bundle in self.demand_models.items():
            test = self.demand_split.where((F.col("split") == "test") & F.col("prod_type").isin(*FT.TIERS[tier]))
            frames.append(M.predict(bundle.model, test, M.demand_matrix).withColumn("tier", F.lit(tier)))
        if not frames:
            frames = [self.demand_split.limit(0).withColumns(
                {"prediction": F.lit(None).cast("double"), "tier": F.lit(None).cast("string")})]
        return materialize(_union(frames))

    @cached_property
    def demand_series_errors(self) -> DataFrame:
        return FT.series_errors(self.demand_test_predictions, "target_7d", "prediction",
                                ["machine_id", "prod_type", "tier"], "combo", "combo_test_weeks")

    @cached_property
    def demand_latest(self) -> DataFrame:
        return materialize(FT.demand_latest(self.demand_features, self.daily))

    def forecast_demand(self, run_time: dt.datetime = DEFAULT_RUN) -> DataFrame:
        scored = self.predict_demand(self.demand_latest)
        names = self.tables.product_catalogue.select("prod_type", F.col("name").alias("prod_type_name"))
        none = self.spark.createDataFrame([], f"machine_id int, prod_type int, tier string, {_SERIES_ERRORS}")
        errors = _union([none, *(e for _, e in self.saved_demand_models.values() if e is not None)]).drop("tier")
        out = scored.join(names, "prod_type", "left").join(errors, ["machine_id", "prod_type"], "left")
        return out.select(
            "machine_id", "prod_type", "prod_type_name", "tier", "week_start", "week_end",
            M.whole_drinks(F.col("prediction")).alias("predicted_count"), "last_7d_actual",
            "days_since_active", "combo_mae", "combo_rmse",
            F.coalesce(F.col("combo_test_weeks"), F.lit(0)).cast("long").alias("combo_test_weeks"),
            F.lit(run_time.replace(microsecond=0)).cast("timestamp_ntz").alias("prediction_run_date"),
        ).orderBy("machine_id", "prod_type")

    # ------------------------------------------------------------------ cleaning
    @cached_property
    def cleaning_history(self) -> DataFrame:
        cleaned = shared_cleaned(self.spark, self.folder, CLEANING)
        return materialize(FT.distinct_keys(cleaned, ["machine_id", "timestamp_start"]))

    @cached_property
    def cleaning_train_features(self) -> DataFrame:
        return materialize(FT.cleaning_interval_features(self.cleaning_history, training=True))

    @cached_property
    def cleaning_all_features(self) -> DataFrame:
        return materialize(FT.cleaning_interval_features(self.cleaning_history, training=False))

    def _cleaning_split(self, which: str) -> DataFrame:
        start = F.lit(TEST_START).cast("timestamp_ntz")
        cond = F.col("timestamp_start") < start if which == "train" else F.col("timestamp_start") >= start
        return self.cleaning_train_features.where(cond)

    @cached_property
    def cleaning_model(self) -> M.Bundle:
        train = self._cleaning_split("train")
        model = M.fit_cleaning(train, self.cleaning_params)
        return M.Bundle("cleaning", model, list(FT.CLEANING_FEATURES),
                        {"test_start": TEST_START, **_period(train, "timestamp_start")})

    def save_cleaning_model(self, root: str) -> None:
        """Store the model with its periods, overall errors and errors per machine."""
        self.cleaning_model.meta["errors"] = FT.regression_errors(
            self.cleaning_test_predictions, "hours_until_next_cleaning", "prediction", (6, 12, 24, 48), "h").first().asDict()
        self.cleaning_model.save(root, self.cleaning_machine_errors)

    @cached_property
    def saved_cleaning_model(self) -> tuple[M.Bundle, DataFrame]:
        """The bundle and machine errors, as read from storage."""
        if not has_stored(self.spark, os.path.join(self.models, "cleaning")):
            self.save_cleaning_model(self.models)
        return M.Bundle.load(self.models, "cleaning")

    @cached_property
    def cleaning_test_predictions(self) -> DataFrame:
        return materialize(M.predict(self.cleaning_model.model, self._cleaning_split("test"), M.cleaning_matrix))

    @cached_property
    def cleaning_machine_errors(self) -> DataFrame:
        return FT.series_errors(self.cleaning_test_predictions, "hours_until_next_cleaning", "prediction",
                                ["machine_id"], "machine", "machine_test_rows")

    @cached_property
    def cleaning_scoring(self) -> DataFrame:
        return materialize(FT.cleaning_scoring_rows(self.cleaning_all_features))

    def forecast_cleaning(self, run_time: dt.datetime = DEFAULT_RUN) -> DataFrame:
        rows = self.cleaning_scoring
        bundle, errors = self.saved_cleaning_model
        scored = M.predict(bundle.model, rows, M.cleaning_matrix, out="h")
        h = F.col("h")
        if errors is None:
            errors = self.spark.createDataFrame([], f"machine_id int, {_MACHINE_ERRORS}")
        out = scored.join(errors, "machine_id", "left")
        return out.select(
            "machine_id", F.col("last_cleaning").alias("last_cleaning_date"), "days_since_last_cleaning",
            round_half_even(h, 1).alias("predicted_hours"), round_half_even(h / 24, 2).alias("predicted_days"),
            F.timestamp_add("SECOND", F.floor(h * 3600).cast("long"), F.col("last_cleaning"))
            .alias("next_cleaning_approx"),
            FT.urgency(h).alias("urgency"),
            F.lit(run_time.replace(microsecond=0)).cast("timestamp_ntz").alias("prediction_run_date"),
            "machine_mae", "machine_rmse", "machine_test_rows",
        ).orderBy("predicted_hours", "machine_id")


# --------------------------------------------------------------------------- histories and features


def merge_demand_history(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (machine, second, product) keys of all cleaned drink files."""
    return Forecasts.of(spark, folder).demand_history


def merge_cleaning_history(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (machine, cleaning start) keys of all cleaned cleaning files."""
    return Forecasts.of(spark, folder).cleaning_history


def daily_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Drinks per machine, forecast product and day from the demand history."""
    return Forecasts.of(spark, folder).daily


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lag, rolling, trend and calendar features with the seven-row label."""
    return Forecasts.of(spark, folder).demand_features.drop("label_end")


def demand_features_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Demand features over calendar days: a day without drinks counts as 0."""
    return FT.demand_features(FT.every_day(Forecasts.of(spark, folder).daily)).drop("label_end")


def cleaning_interval_features(spark: SparkSession, folder: str, training: bool = True) -> DataFrame:
    """Per cleaning start: hours to the next cleaning and features of earlier gaps."""
    f = Forecasts.of(spark, folder)
    return f.cleaning_train_features if training else f.cleaning_all_features


def demand_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Latest feature row of each active series with tier, recent actuals and forecast week."""
    return FT.demand_scoring_rows(Forecasts.of(spark, folder).demand_latest)


def cleaning_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Latest cleaning feature row of each recently active machine."""
    return Forecasts.of(spark, folder).cleaning_scoring


def demand_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, span, series and split sizes of the demand training data."""
    return FT.demand_dataset_profile(Forecasts.of(spark, folder).demand_features, test_start=TEST_START)


def cleaning_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, span, machines and gap statistics of the cleaning history."""
    f = Forecasts.of(spark, folder)
    return FT.cleaning_dataset_profile(f.cleaning_history, f.cleaning_all_features, TEST_START)


# --------------------------------------------------------------------------- naive backtests


def naive_demand_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out errors per tier of 'next week equals the last seven active days'."""
    rows = FT.naive_demand_rows(Forecasts.of(spark, folder).demand_features, TEST_START)
    return FT.regression_errors(rows, "target_7d", "forecast", (10, 25, 50, 100), "", ["tier"])


def naive_demand_series_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-series hold-out errors of the naive seven-day forecast."""
    rows = FT.naive_demand_rows(Forecasts.of(spark, folder).demand_features, TEST_START)
    return FT.series_errors(rows, "target_7d", "forecast", ["machine_id", "prod_type"], "combo", "combo_test_weeks")


def naive_cleaning_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out errors of 'next gap equals the mean of the last three gaps'."""
    f = Forecasts.of(spark, folder)
    rows = f.cleaning_train_features.where(
        (F.col("timestamp_start") >= F.lit(TEST_START).cast("timestamp_ntz")) & F.col("rolling_avg_3").isNotNull())
    return FT.regression_errors(rows, "hours_until_next_cleaning", "rolling_avg_3", (6, 12, 24, 48), "h")


# --------------------------------------------------------------------------- models


def train_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """One boosted-tree model per tier: split sizes and hold-out errors."""
    f = Forecasts.of(spark, folder)
    sizes = f.demand_split.where(F.col("prod_type").isin(*FT.HIGH_TIER, *FT.LOW_TIER)).withColumn(
        "tier", FT.tier_of(F.col("prod_type"))).groupBy("tier").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"))
    errors = FT.regression_errors(f.demand_test_predictions, "target_7d", "prediction", (), "", ["tier"])
    return sizes.join(errors, "tier", "left").select(
        "tier", "train_rows", F.coalesce(F.col("test_rows"), F.lit(0)).alias("test_rows"),
        "mean_actual", "mae", "rmse", "mape")


def train_cleaning_model(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest for hours to next cleaning: split sizes and hold-out errors."""
    f = Forecasts.of(spark, folder)
    train_rows = f._cleaning_split("train").select(F.count(F.lit(1)).alias("train_rows"))
    errors = FT.regression_errors(f.cleaning_test_predictions, "hours_until_next_cleaning", "prediction",
                                  (6, 12, 24, 48), "h")
    return FT.one_row_join(train_rows, errors).select(
        "train_rows", "test_rows", "mean_actual", "mae", "rmse", "mape",
        "within_6h", "within_12h", "within_24h", "within_48h")


def demand_series_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-series hold-out errors of the trained demand models."""
    return Forecasts.of(spark, folder).demand_series_errors


def cleaning_machine_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-machine hold-out errors of the cleaning interval model."""
    return Forecasts.of(spark, folder).cleaning_machine_errors


def top_feature_importance(spark: SparkSession, folder: str, top: int = 8) -> DataFrame:
    """Features of each model ranked by importance: top eight per demand tier, all for cleaning."""
    from pyspark.sql import Window

    f = Forecasts.of(spark, folder)
    frames = [M.importances(spark, b.name, b.model, b.features) for b in f.demand_models.values()]
    frames.append(M.importances(spark, "cleaning", f.cleaning_model.model, f.cleaning_model.features))
    allimp = frames[0]
    for fr in frames[1:]:
        allimp = allimp.unionByName(fr)
    w = Window.partitionBy("model").orderBy(F.desc("importance"), "feature")
    return (allimp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("model", F.col("rank").cast("int"), "feature", "importance"))


def save_model_bundle(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Save each model with features, tier codes, periods and errors; reload and list them."""
    f = Forecasts.of(spark, folder)
    root = root or os.path.join(checkpoint_dir(spark), f"bundles-{uuid.uuid4().hex[:12]}")
    f.save_demand_models(root)
    f.save_cleaning_model(root)
    rows = []
    for name in [b.name for b in f.demand_models.values()] + ["cleaning"]:
        bundle, errors = M.Bundle.load(root, name)
        meta = bundle.meta
        rows.append((bundle.name, os.path.join(root, name), len(bundle.features), ",".join(bundle.features),
                     ",".join(str(c) for c in meta.get("codes", [])), meta["train_from"], meta["train_to"], meta["test_start"],
                     (meta["errors"] or {}).get("mae"), errors.count() if errors is not None else 0))
    return spark.createDataFrame(
        rows, "model string, path string, n_features int, features string, tier_codes string, train_from string, "
              "train_to string, test_start string, test_mae double, error_rows long")


# --------------------------------------------------------------------------- forecasts


def forecast_demand(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN) -> DataFrame:
    """Next-week drinks per active series with recent actuals and hold-out errors."""
    return Forecasts.of(spark, folder).forecast_demand(run_time)


def forecast_cleaning(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN) -> DataFrame:
    """Hours to each active machine's next cleaning, with expected time and urgency."""
    return Forecasts.of(spark, folder).forecast_cleaning(run_time)


def demand_forecast_tracking(spark: SparkSession, folder: str, root: str | None = None, first: str = "2022-01-02",
                             last: str = "2022-12-25") -> DataFrame:
    """Repeat the weekly forecast for every Sunday from ``first`` to ``last`` and compare it with what followed.

    A run knows only the drinks before its day: features look back, so the rows that were
    the latest then are scored as they stand. The runs are stored side by side under ``root``; running
    again replaces the same runs only.
    """
    f = Forecasts.of(spark, folder)
    path = os.path.join(root or os.path.join(checkpoint_dir(spark), f"tracking-{uuid.uuid4().hex[:12]}"), "demand_runs")
    runs = f.predict_demand(FT.weekly_scoring_rows(f.demand_features, first, last))
    write_run(runs.select("run_date", "machine_id", "prod_type", "tier", M.whole_drinks(F.col("prediction")).alias("forecast"),
                          F.coalesce("last_7d_total", F.lit(0)).alias("naive"), "target_7d"), path, "run_date")
    known = F.col("target_7d").isNotNull()
    return (read_runs(spark, path).where(F.col("run_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .groupBy("run_date", "tier").agg(
        F.count(F.lit(1)).alias("series"), F.count("target_7d").alias("scored"), F.sum("target_7d").cast("long").alias("actual_total"),
        F.avg(F.abs(F.col("target_7d") - F.col("naive"))).alias("naive_mae"),
        F.sum(F.when(known, F.col("forecast"))).alias("forecast_total"),
        F.avg(F.abs(F.col("target_7d") - F.col("forecast"))).alias("mae")))


def demand_forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and tier: machines, total and mean forecast, mean series error."""
    fc = forecast_demand(spark, folder)
    return fc.groupBy("prod_type", "tier").agg(
        F.first("prod_type_name").alias("prod_type_name"),
        F.count(F.lit(1)).alias("machines"),
        F.sum("predicted_count").alias("total_forecast"),
        round_half_even(F.avg("predicted_count"), 1).alias("mean_forecast"),
        round_half_even(F.avg("combo_mae"), 1).alias("mean_combo_mae"),
    )


def cleaning_urgency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Machines per urgency band, most severe first."""
    fc = forecast_cleaning(spark, folder)
    order = F.array(*[F.lit(u) for u in FT.URGENCY_ORDER])
    return (fc.groupBy("urgency").agg(F.count(F.lit(1)).alias("machines"))
            .orderBy(F.array_position(order, F.col("urgency"))))


# --------------------------------------------------------------------------- publishing


def _warehouse(spark: SparkSession, folder: str):
    from crema.plans.warehouse import Warehouse

    return Warehouse.of(spark, folder)


def forecast_orphan_check(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast machines without a current machine row and products without a product row."""
    from crema.operators.publish import orphans

    wh = _warehouse(spark, folder)
    fcs = {"demand": forecast_demand(spark, folder), "cleaning": forecast_cleaning(spark, folder)}
    return orphans(fcs, wh.dim_machine, wh.dim_product)


def publish_demand_forecast(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN) -> DataFrame:
    """The demand prediction fact after publishing one run into an empty fact."""
    from crema.operators.publish import ensure_no_orphans, key_demand, orphans, replace_runs

    wh = _warehouse(spark, folder)
    staged = forecast_demand(spark, folder, run_time)
    ensure_no_orphans(orphans({"demand": staged}, wh.dim_machine, wh.dim_product))
    return replace_runs(None, key_demand(staged, wh.dim_machine, wh.dim_product))


def publish_cleaning_forecast(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN) -> DataFrame:
    """The cleaning prediction fact after publishing one run into an empty fact."""
    from crema.operators.publish import ensure_no_orphans, key_cleaning, orphans, replace_runs

    wh = _warehouse(spark, folder)
    staged = forecast_cleaning(spark, folder, run_time)
    ensure_no_orphans(orphans({"cleaning": staged}, wh.dim_machine, wh.dim_product))
    return replace_runs(None, key_cleaning(staged, wh.dim_machine))


def replace_prediction_run(spark: SparkSession, folder: str) -> DataFrame:
    """Republishing replaces a run's rows and keeps other runs (stand-in runs from scoring rows)."""
    from crema.operators.publish import RUN_COLUMN, replace_runs

    rows = demand_scoring_rows(spark, folder)

    def run(at: str, value: str) -> DataFrame:
        return rows.select("machine_id", "prod_type", F.lit(at).cast("timestamp_ntz").alias(RUN_COLUMN),
                           F.col(value).cast("long").alias("predicted_count"))

    stored = run("2023-01-01 04:00:00", "last_7d_total").unionByName(run("2023-01-08 04:00:00", "lag_7"))
    batch = run("2023-01-08 04:00:00", "lag_1").unionByName(run("2023-01-15 04:00:00", "last_7d_actual"))
    return replace_runs(replace_runs(stored, batch), batch)


# --------------------------------------------------------------------------- scheduled refresh


def _append_history(spark: SparkSession, candidates: DataFrame, path: str, keys: list[str]) -> int:
    stored = read_stored(spark, path)
    new = materialize(candidates if stored is None else FT.append_new_keys(stored, candidates, keys))
    n = new.count()
    new.write.mode("append").parquet(path)
    return n


def _refresh(spark: SparkSession, folder: str, root: str | None, kind: str, run_time: dt.datetime,
             models: str | None) -> DataFrame:
    from crema.operators.publish import ensure_no_orphans, key_cleaning, key_demand, orphans

    root = root or os.path.join(checkpoint_dir(spark), f"forecast-{uuid.uuid4().hex[:12]}")
    start_run(spark, folder)
    f = Forecasts(spark, folder, models=models)
    wh = _warehouse(spark, folder)
    if kind == "demand":
        appended = _append_history(spark, f.demand_history, os.path.join(root, "demand_history"),
                                   ["machine_id", "timestamp", "prod_type"])
        fc = materialize(f.forecast_demand(run_time))
        replace_csv(fc, os.path.join(root, "export", "demand_forecast.csv"))
        ensure_no_orphans(orphans({"demand": fc}, wh.dim_machine, wh.dim_product))
        write_run(key_demand(fc, wh.dim_machine, wh.dim_product), os.path.join(root, "fact_demand_prediction"))
        fact = read_runs(spark, os.path.join(root, "fact_demand_prediction"))
    else:
        appended = _append_history(spark, f.cleaning_history, os.path.join(root, "cleaning_history"),
                                   ["machine_id", "timestamp_start"])
        fc = materialize(f.forecast_cleaning(run_time))
        replace_csv(fc, os.path.join(root, "export", "cleaning_forecast.csv"))
        ensure_no_orphans(orphans({"cleaning": fc}, wh.dim_machine, wh.dim_product))
        write_run(key_cleaning(fc, wh.dim_machine), os.path.join(root, "fact_cleaning_prediction"))
        fact = read_runs(spark, os.path.join(root, "fact_cleaning_prediction"))
    report = [("history_appended", appended), ("forecast_rows", fc.count()), ("published_rows", fact.count())]
    return spark.createDataFrame(report, "step string, rows long")


def refresh_demand_forecast(spark: SparkSession, folder: str, root: str | None = None,
                            run_time: dt.datetime = DEFAULT_RUN, models: str | None = None) -> DataFrame:
    """Weekly job: merge new drink history, forecast, export, check orphans and publish the run.

    ``models`` names the folder of saved models; without it, or where it holds none yet, they are trained and saved.
    """
    return _refresh(spark, folder, root, "demand", run_time, models)


def refresh_cleaning_forecast(spark: SparkSession, folder: str, root: str | None = None,
                              run_time: dt.datetime = DEFAULT_RUN, models: str | None = None) -> DataFrame:
    """Daily job: merge new cleaning history, forecast, export, check orphans and publish the run.

    ``models`` names the folder of saved models; without it, or where it holds none yet, they are trained and saved.
    """
    return _refresh(spark, folder, root, "cleaning", run_time, models)
