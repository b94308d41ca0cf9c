"""Error reports of the simple forecasts, recomputed in pandas from the feature rows."""

import os

import numpy as np
import pandas as pd
import pytest

from crema.operators import features as FT
from crema.plans import forecasting

TEST_FROM = pd.Timestamp("2022-01-01")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def measures(rows, actual, forecast, tolerances):
    error = (rows[actual] - rows[forecast]).astype(float)
    return [len(rows), error.abs().mean(), np.sqrt((error**2).mean()), 100 * (error.abs() / rows[actual].clip(lower=1)).mean(),
            rows[actual].mean(), *(100 * (error.abs() <= t).mean() for t in tolerances)]


def test_demand_backtest(spark, small):
    features = forecasting.demand_features(spark, small).toPandas()
    features["date"] = pd.to_datetime(features["date"])
    features["last_7d_total"] = features["last_7d_total"].fillna(0)
    tier = features["prod_type"].map({**dict.fromkeys(FT.HIGH_TIER, "HIGH"), **dict.fromkeys(FT.LOW_TIER, "LOW")})
    rows = features.assign(tier=tier)[(features.date >= TEST_FROM) & features.target_7d.notna() & tier.notna()]
    assert len(rows)
    found = {r.tier: list(r)[1:] for r in forecasting.naive_demand_backtest(spark, small).collect()}
    assert set(found) == set(rows.tier)
    for name, own in rows.groupby("tier"):
        assert found[name] == pytest.approx(measures(own, "target_7d", "last_7d_total", (10, 25, 50, 100)))
    error = (rows.target_7d - rows.last_7d_total).abs().astype(float)
    series = error.groupby([rows.machine_id, rows.prod_type]).agg(["mean", "count"])
    report = forecasting.naive_demand_series_errors(spark, small).toPandas().set_index(["machine_id", "prod_type"]).loc[series.index]
    assert report.combo_mae.to_numpy(float) == pytest.approx(series["mean"].to_numpy(), abs=0.005001)
    assert report.combo_test_weeks.tolist() == series["count"].tolist()

    profile = forecasting.demand_dataset_profile(spark, small).first()
    assert (profile.rows, profile.machines, profile.series, profile.labelled) == (
        len(features), features.machine_id.nunique(), len(features.groupby(["machine_id", "prod_type"])), features.target_7d.notna().sum())
    assert profile.test_rows == ((features.date >= TEST_FROM) & features.target_7d.notna()).sum()
    assert pd.Timestamp(profile.first_date) == features.date.min() and pd.Timestamp(profile.last_date) == features.date.max()


def test_cleaning_backtest(spark, small):
    rows = forecasting.cleaning_interval_features(spark, small).toPandas()
    rows = rows[(rows.timestamp_start >= TEST_FROM) & rows.rolling_avg_3.notna()]
    found = forecasting.naive_cleaning_backtest(spark, small).first()
    assert list(found) == pytest.approx(measures(rows, "hours_until_next_cleaning", "rolling_avg_3", (6, 12, 24, 48)), nan_ok=True)
