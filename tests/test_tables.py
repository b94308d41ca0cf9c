"""Queries over the generated table folders: shapes, invariants and SQL cross-checks."""

import os

import duckdb
import pytest

from crema.plans import landing, silver, warehouse

TABLES = ("bronze_files", "batch_manifests", "file_listing", "product_history", "cleaning_history",
          "rinse_history", "message_history")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def normalise(pdf, key):
    pdf = pdf.copy()
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime"):
            pdf[c] = pdf[c].astype("datetime64[us]")
    return pdf.sort_values(key).reset_index(drop=True)


@pytest.mark.parametrize("module,name,key", [
    (landing, "file_inventory", ["bronze_path"]),
    (landing, "landing_run_summary", ["category"]),
    (landing, "pending_manifest_entries", ["manifest_path", "bronze_path", "copied_utc"]),
    (landing, "resume_points", ["site", "category"]),
    (landing, "landing_watermarks", ["site", "category"]),
    (silver, "null_token_profile", ["table_name", "column_name"]),
])
def test_matches_reference_sql(spark, medium, module, name, key):
    ours = getattr(module, name)(spark, medium).toPandas()
    ref = duck(medium, getattr(module, f"{name.upper()}_SQL"))
    assert list(ours.columns) == list(ref.columns)
    a, b = normalise(ours, key), normalise(ref, key)
    assert len(a) == len(b)
    for c in a.columns:
        left, right = a[c].tolist(), b[c].tolist()
        assert [None if v != v else v for v in left] == [None if v != v else v for v in right], c


def test_cleaned_product_columns(spark, small):
    df = silver.clean_product_feed(spark, small)
    assert df.columns[:3] == ["source_file", "machine_id", "timestamp"]
    assert df.schema["timestamp"].dataType.typeName() == "timestamp_ntz"
    assert df.where("source_file IS NULL").count() == 0


def test_rejected_files_give_no_rows(spark, small):
    rejected = silver.quarantine_bad_files(spark, small).select("bronze_path")
    cleaned = silver.clean_product_feed(spark, small).select("source_file").distinct()
    assert cleaned.join(rejected, cleaned.source_file == rejected.bronze_path).count() == 0


def test_warehouse_is_consistent(spark, small):
    audit = warehouse.warehouse_constraint_audit(spark, small).collect()
    assert audit and all(r.violations == 0 for r in audit), [r for r in audit if r.violations]


def test_views_keep_fact_rows(spark, small):
    wh = warehouse.Warehouse.of(spark, small)
    assert warehouse.view_production_enriched(spark, small).count() == wh.fact_production.count()


def test_fact_report_balances(spark, small):
    rep = warehouse.fact_load_report(spark, small).toPandas()
    assert (rep.cleaned == rep.dropped + rep.staged).all() and (rep.staged == rep.inserted + rep.known).all()
    wh = warehouse.Warehouse.of(spark, small)
    assert rep[rep.fact == "production"].inserted.sum() == wh.fact_production.count()


def test_replay_adds_nothing(spark, small):
    wh = warehouse.Warehouse.of(spark, small)
    again = warehouse.Warehouse(spark, small)
    first = wh.fact_production.select("source_row_hash")
    assert again.fact_production.join(first, "source_row_hash", "left_anti").count() == 0


def test_stream_clean_equals_batch(spark, small):
    from crema.plans import streaming

    cols = ["source_file", "machine_id", "timestamp", "prod_type", "water_qnty", "press_before", "press_after",
            "milk_temp", "steam_pressure", "is_coffee_extraction", "is_milk_event", "file_timestamp"]
    streamed = streaming.stream_clean_product(spark, small).select(*cols)
    batch = silver.clean_product_feed(spark, small).select(*cols)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_fact_load_has_the_batch_events(spark, small):
    from pyspark.sql import functions as F

    from crema.plans import streaming

    streamed = streaming.stream_fact_load(spark, small)
    wh = warehouse.Warehouse.of(spark, small)
    batch = wh.events_production.select(
        "machine_id", "source_timestamp", "prod_type", F.col("hopper_code").alias("bean_hopper"), "stopped",
        "water_qnty_ticks", "is_coffee_extraction", "is_milk_event")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_alert_severity_counts_sum_to_fact(spark, small):
    from pyspark.sql import functions as F

    counts = warehouse.daily_alert_severity_counts(spark, small)
    wh = warehouse.Warehouse.of(spark, small)
    assert counts.agg(F.sum("alerts")).first()[0] == wh.fact_alerts.count()


def test_active_machines_estimate_is_close(spark, small):
    from pyspark.sql import functions as F

    from crema.functions.times import date_of_key
    from crema.operators.warehouse import FACTS

    wh = warehouse.Warehouse.of(spark, small)
    exact = None
    for fact in FACTS:
        part = wh.fact(fact).groupBy(F.lit(fact).alias("feed"), date_of_key(F.col("date_key")).alias("event_date")).agg(
            F.count_distinct("machine_key").alias("exact"))
        exact = part if exact is None else exact.unionByName(part)
    est = warehouse.approx_daily_active_machines(spark, small)
    joined = est.join(exact, ["feed", "event_date"], "full_outer").collect()
    assert joined and all(r.exact is not None and r.active_machines is not None for r in joined)
    for r in joined:
        if r.exact < 100:
            assert r.active_machines == r.exact
        else:
            assert abs(r.active_machines - r.exact) <= 0.05 * r.exact


def test_demand_features_match_pandas(spark, small):
    import numpy as np

    from crema.plans import forecasting

    ours = forecasting.demand_features(spark, small).toPandas().sort_values(["machine_id", "prod_type", "date"])
    daily = forecasting.daily_product_counts(spark, small).toPandas().sort_values(["machine_id", "prod_type", "date"])
    g = daily.groupby(["machine_id", "prod_type"])["count"]
    expected = daily.assign(
        lag_1=g.shift(1), lag_14=g.shift(14),
        rolling_7d=g.transform(lambda s: s.shift(1).rolling(7, min_periods=1).mean()),
        last_7d_total=g.transform(lambda s: s.shift(1).rolling(7, min_periods=1).sum()),
        target_7d=g.transform(lambda s: s[::-1].shift(1).rolling(7, min_periods=7).sum()[::-1]),
    )
    assert len(ours) == len(expected)
    for c in ("lag_1", "lag_14", "rolling_7d", "last_7d_total", "target_7d"):
        a = ours[c].astype("float64").fillna(-1).to_numpy()
        b = expected[c].astype("float64").fillna(-1).to_numpy()
        assert np.allclose(a, b), c
