import datetime as dt

import numpy as np
import pandas as pd

from crema.operators import features as FT

D = dt.date


def test_row_based_windows_and_label(spark):
    days = [D(2021, 1, 1) + dt.timedelta(days=3 * i) for i in range(9)]   # nine non-adjacent days
    daily = spark.createDataFrame([(1, 2, d, i + 1) for i, d in enumerate(days)],
                                  "machine_id int, prod_type int, date date, count long")
    out = FT.demand_features(daily).orderBy("date").toPandas()
    assert out.target_7d[0] == 35 and out.target_7d[1] == 42 and pd.isna(out.target_7d[2])
    assert pd.isna(out.rolling_7d[0]) and out.rolling_7d[1] == 1.0 and out.rolling_7d[2] == 1.5
    assert out.lag_1[1] == 1 and pd.isna(out.lag_7[6]) and out.lag_7[7] == 1
    assert pd.isna(out.last_7d_total[0]) and out.last_7d_total[8] == sum(range(2, 9))
    assert out.day_of_week[0] == D(2021, 1, 1).weekday()


def test_cleaning_features_match_brute_force(spark):
    rng = np.random.default_rng(7)
    starts = []
    for m in (1, 2):
        t = dt.datetime(2021, 12, 20)
        for _ in range(12):
            t = t + dt.timedelta(hours=float(rng.choice([0.05, 5, 20, 30, 2000])))
            starts.append((m, t.replace(microsecond=0)))
    hist = spark.createDataFrame(starts, "machine_id int, timestamp_start timestamp_ntz")
    got = FT.cleaning_interval_features(hist, training=True).toPandas().sort_values(["machine_id", "timestamp_start"])
    rows = []
    for m, g in pd.DataFrame(starts, columns=["machine_id", "timestamp_start"]).groupby("machine_id"):
        g = g.sort_values("timestamp_start").copy()
        g["gap"] = (g.timestamp_start.shift(-1) - g.timestamp_start).dt.total_seconds() / 3600
        g = g[(g.gap >= 0.1) & (g.gap <= 1440)].copy()
        g["r3"] = g.gap.shift(1).rolling(3, min_periods=1).mean()
        g["n"] = range(len(g))
        rows.append(g)
    exp = pd.concat(rows)
    assert np.allclose(got.hours_until_next_cleaning.values, exp.gap.values)
    assert np.allclose(got.rolling_avg_3.fillna(-1).values, exp.r3.fillna(-1).values)
    assert list(got.cleaning_count) == list(exp.n)


def test_urgency_bands(spark):
    df = spark.createDataFrame([(h,) for h in (24.0, 24.04, 72.0, 168.0, 168.01)], "h double")
    from pyspark.sql import functions as F
    assert [r[0] for r in df.select(FT.urgency(F.col("h"))).collect()] == ["URGENT", "SOON", "SOON", "OK", "FINE"]


def test_errors_floor_denominator(spark):
    df = spark.createDataFrame([(0, 2.0), (10, 5.0)], "a long, p double")
    r = FT.regression_errors(df, "a", "p", (2, 5), "").first()
    assert r.test_rows == 2 and r.mae == 3.5 and abs(r.mape - 100 * (2 / 1 + 5 / 10) / 2) < 1e-9
    assert r.within_2 == 50.0 and r.within_5 == 100.0


def test_spread_cleaning_features_equal_window_version(spark):
    rng = np.random.default_rng(11)
    starts = []
    for m, n in ((1, 60), (2, 5), (3, 1)):
        t = dt.datetime(2021, 12, 30, 22)
        for _ in range(n):
            t = t + dt.timedelta(seconds=int(rng.choice([30, 3600, 20000, 90000, 6_000_000])))
            starts.append((m, t))
    hist = spark.createDataFrame(starts, "machine_id int, timestamp_start timestamp_ntz")
    for training in (True, False):
        a = FT.cleaning_interval_features(hist, training).toPandas().sort_values(["machine_id", "timestamp_start"])
        b = FT.cleaning_interval_features_by_window(hist, training).toPandas().sort_values(
            ["machine_id", "timestamp_start"])
        assert len(a) == len(b)
        assert list(a.cleaning_count) == list(b.cleaning_count)
        for c in ("hours_until_next_cleaning", "rolling_avg_3", "rolling_avg_5"):
            assert np.allclose(a[c].fillna(-7).values, b[c].fillna(-7).values, rtol=1e-12, atol=1e-12), c
