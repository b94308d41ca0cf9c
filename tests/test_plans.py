"""Physical plan checks: built-in expressions only, pruned scans, broadcast dimensions."""

import os

import pytest

from crema.plans import forecasting, silver, warehouse


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_uses_no_python(spark, small):
    text = plan(silver.clean_product_feed(spark, small, run_time=__import__("datetime").datetime(2023, 1, 1)))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "HashAggregate" in text


def test_scan_is_pruned_and_filtered(spark, small):
    from crema.operators.landing import manifest_entries
    from crema.sources.tables import Tables

    t = Tables(spark, small)
    df = manifest_entries(t.batch_manifests.where("completed_utc IS NULL")).select("bronze_path")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(completed_utc)" in text
    # nested pruning: only the entry field used and the filter column are read
    assert "ReadSchema: struct<files:array<struct<bronze_path:string>>,completed_utc:timestamp_ntz>" in text


def test_views_broadcast_dimensions(spark, small):
    view = warehouse.view_production_enriched(spark, small)
    view.collect()
    text = view._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_event_windows_are_partitioned(spark, small):
    df = forecasting.cleaning_interval_features(spark, small)
    text = plan(df)
    for line in text.splitlines():
        if "Window [" in line:
            assert "machine_id" in line
