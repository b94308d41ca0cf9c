"""Models are scored from storage, and weekly runs know only earlier drinks."""

import datetime as dt
import os

from pyspark.sql import functions as F

from crema.operators import features as FT
from crema.operators import forecast as M
from crema.plans.forecasting import Forecasts


def test_weekly_rows_are_those_of_the_history_known_then(spark):
    start = dt.date(2021, 11, 1)
    # Made-up series: daily, every third day, one that ends early, one that returns after a long pause, one excluded.
    days = {(1, 1): range(120), (1, 9): range(0, 120, 3), (2, 2): range(30), (3, 5): [*range(10), *range(90, 110)], (3, 7): range(120)}
    daily = spark.createDataFrame([(m, p, start + dt.timedelta(d), 1 + (d * 7 + p) % 5) for (m, p), ds in days.items() for d in ds],
                                  "machine_id int, prod_type int, date date, count long").cache()
    features = FT.demand_features(daily).cache()
    found = FT.weekly_scoring_rows(features, "2021-12-05", "2022-03-06")
    by_run = {}
    for r in found.collect():
        by_run.setdefault(r.run_date, set()).add((r.machine_id, r.prod_type, r.tier, r.date, r.lag_1, r.last_7d_total))
    assert sorted(by_run) == [dt.date(2021, 12, 5) + dt.timedelta(7 * k) for k in range(14)]
    for run in list(by_run)[::5]:
        known = daily.where(F.col("date") < F.lit(run))
        latest = FT.demand_latest(FT.demand_features(known), known).collect()
        assert by_run[run] == {(r.machine_id, r.prod_type, r.tier, r.date, r.lag_1, r.last_7d_total) for r in latest}


def test_stored_models_forecast_as_fresh_ones(spark, data_root, tmp_path):
    folder, models = os.path.join(data_root, "sf0.001"), str(tmp_path / "models")
    quick = {"demand_params": M.DemandParams(max_iter=4), "cleaning_params": M.CleaningParams(num_trees=5, max_depth=4)}
    first = Forecasts(spark, folder, models=models, **quick)
    drinks, cleanings = first.forecast_demand().collect(), first.forecast_cleaning().collect()
    assert len(drinks) == first.demand_latest.count() > 0 and len(cleanings) == first.cleaning_scoring.count() > 0
    for tier, bundle in first.demand_models.items():
        fresh = M.predict(bundle.model, first.demand_latest.where(F.col("tier") == tier), M.demand_matrix)
        expected = {(r.machine_id, r.prod_type): round(r.prediction) for r in fresh.collect()}
        assert {(r.machine_id, r.prod_type): r.predicted_count for r in drinks if r.tier == tier} == expected
        assert bundle.meta["train_from"] <= bundle.meta["train_to"] < "2022-01-01"

    again = Forecasts(spark, folder, models=models)
    assert again.forecast_demand().collect() == drinks and again.forecast_cleaning().collect() == cleanings
    assert "demand_models" not in vars(again) and "cleaning_model" not in vars(again)  # nothing was trained
    # A product tier without a model keeps its rows.
    del again.saved_demand_models["LOW"]
    assert {r.tier: r.predicted_count is None for r in again.forecast_demand().collect()}["LOW"]


def test_boosting_grows_no_round_twice_over(spark, monkeypatch):
    """A model keeps the first rounds of one long fit, and these are the rounds of a fit of just that length."""
    start = dt.date(2021, 6, 1)
    # Made-up drinks, for which every further round helps a little.
    daily = spark.createDataFrame([(m, 1, start + dt.timedelta(d), 5 + m * 3 + (d * m) % 7) for m in range(1, 9) for d in range(200)],
                                  "machine_id int, prod_type int, date date, count long")
    train = FT.demand_features(daily).where("target_7d IS NOT NULL").repartition(2, "machine_id").cache()
    grown, fit = [], M.GBTRegressor.fit

    def counted(self, data, params=None):
        grown.append(self.getMaxIter())
        return fit(self, data, params)

    monkeypatch.setattr(M.GBTRegressor, "fit", counted)
    monkeypatch.setattr(M, "best_rounds", lambda errors, patience: len(errors) - 1)
    model = M.fit_demand(train, M.DemandParams(max_iter=16, patience=2))
    assert grown == [12, 16] and model.stages[-1].getNumTrees == 15
    again = M.fit_demand(train, M.DemandParams(max_iter=15, patience=20))
    expected = M.first_rounds(again, 14)
    both = M.predict(expected, M.predict(M.first_rounds(model, 14), train, M.demand_matrix, out="long"), M.demand_matrix, out="short")
    assert both.where("long <> short").isEmpty() and both.select("short").distinct().count() > 8
    shares = [r.importance for r in M.importances(spark, "x", M.first_rounds(model, 1), FT.DEMAND_FEATURES).collect()]
    assert len(shares) == len(FT.DEMAND_FEATURES) and abs(sum(shares) - 1) < 1e-9


def test_boosting_that_stops_early_grows_few_rounds(spark, monkeypatch):
    """A best round that comes within the patience is found without growing all rounds."""
    start = dt.date(2021, 8, 1)
    # Made-up drinks on both sides of the first validation day.
    daily = spark.createDataFrame([(1, 1, start + dt.timedelta(d), 5 + d % 7) for d in range(100)],
                                  "machine_id int, prod_type int, date date, count long")
    train = FT.demand_features(daily).where("target_7d IS NOT NULL").coalesce(1).cache()
    grown, fit = [], M.GBTRegressor.fit

    def counted(self, data, params=None):
        grown.append(self.getMaxIter())
        return fit(self, data, params)

    monkeypatch.setattr(M.GBTRegressor, "fit", counted)
    monkeypatch.setattr(M, "best_rounds", lambda errors, patience: 13)
    model = M.fit_demand(train, M.DemandParams(max_iter=60, patience=14, max_depth=2))
    assert grown == [28] and model.stages[-1].getNumTrees == 13


def test_tasks_hold_few_node_statistics_while_the_forest_grows(spark):
    rows = spark.range(40).select(
        *[(F.col("id") % (i + 2)).alias(c) for i, c in enumerate(FT.CLEANING_FEATURES)], F.col("id").alias("hours_until_next_cleaning"))
    forest = M.fit_cleaning(rows, M.CleaningParams(num_trees=2, max_depth=2)).stages[-1]
    assert forest.getMaxMemoryInMB() <= 256
    assert forest.getNumTrees == 2
