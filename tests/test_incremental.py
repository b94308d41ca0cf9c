"""Incremental jobs: reruns repeat nothing and keys never change."""

import os
import re
import tempfile
import threading

import pytest

from crema.operators.warehouse import FACTS
from crema.plans import incremental, warehouse
from crema.sources.tables import read_stored


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def stored_events(spark, root, fact):
    rows = spark.read.parquet(os.path.join(root, "gold", f"fact_{fact}"))
    return sorted(map(tuple, rows.select("source_row_hash", "source_file_path", "source_row_number").collect()))


def test_two_refreshes_equal_one_and_a_third_adds_nothing(spark, small):
    root = tempfile.mkdtemp(prefix="crema-incr-")
    members = incremental.refresh_warehouse_incremental(spark, small, root).collect()
    whole = warehouse.Warehouse.of(spark, small)
    for fact in FACTS:
        events = whole.events(fact).select("source_row_hash", "source_file", "source_row_number")
        assert stored_events(spark, root, fact) == sorted(map(tuple, events.collect()))
    codes = sorted(m.code for m in members if m.dimension == "machine")
    assert codes == sorted(str(r.machine_id) for r in whole.dim_machine.collect())
    for dimension in {m.dimension for m in members}:
        keys = [(m.added_by, m.surrogate_key) for m in members if m.dimension == dimension]
        assert len({key for _, key in keys}) == len(keys)
        if dimension != "date":  # members of the second run are numbered after those of the first
            assert [key for _, key in sorted(keys)] == list(range(1, len(keys) + 1))
    assert {m.added_by for m in members} == {1, 2}

    before = {fact: len(stored_events(spark, root, fact)) for fact in FACTS}
    try:
        assert incremental.run_incremental_load(spark, small, root).isEmpty()
    except incremental.IncompleteRun as run:
        assert run.report.isEmpty()
    assert before == {fact: len(stored_events(spark, root, fact)) for fact in FACTS}


def test_a_stopped_load_is_finished_by_the_next(spark, small):
    found = incremental.warehouse_recovery_replay(spark, small, tempfile.mkdtemp(prefix="crema-stop-")).collect()
    whole = warehouse.Warehouse.of(spark, small)
    for crash_point in ("before_facts", "before_ledger"):
        rows = [r for r in found if r.crash_point == crash_point]
        assert all(r.ledger_entries == 1 for r in rows)
        assert all(r.rows_at_crash == (0 if crash_point == "before_facts" else r.rows_final) for r in rows)
        for fact in FACTS:
            assert sum(r.rows_final for r in rows if r.fact == fact) == whole.events(fact).count()


def test_recovery_trials_run_side_by_side(spark, monkeypatch, tmp_path):
    both = threading.Barrier(2, timeout=30)

    def load(*args, **options):
        both.wait()  # breaks if a trial waits for the other to end
        raise RuntimeError("both trials have started")

    monkeypatch.setattr(incremental, "run_incremental_load", load)
    with pytest.raises(RuntimeError, match="both trials have started"):
        incremental.warehouse_recovery_replay(spark, str(tmp_path), str(tmp_path))


def test_incremental_clean_marks_manifests(spark, small):
    root = tempfile.mkdtemp(prefix="crema-clean-")

    def run():
        try:
            return incremental.run_incremental_clean(spark, small, root).collect(), False
        except incremental.IncompleteRun:
            return None, True

    first, failed = run()
    ledger = os.path.join(root, "completed_manifests")
    done_once = sorted(r.manifest_path for r in spark.read.parquet(ledger).collect())
    second, failed_again = run()
    done_twice = sorted(r.manifest_path for r in spark.read.parquet(ledger).collect())
    # a rerun redoes no finished manifest, and erring manifests stay pending (and fail again)
    assert done_once == done_twice
    assert failed == failed_again
    expected = [r.manifest_path for r in warehouse.Warehouse.of(spark, small).tables.batch_manifests
                .where("completed_utc IS NULL").collect()]
    assert set(done_once) <= set(expected)


def test_rerun_after_a_crash_before_the_ledger_adds_no_rows(spark, small):
    root = tempfile.mkdtemp(prefix="crema-clean-")

    def stored_rows():
        silver = os.path.join(root, "silver")
        tables = [read_stored(spark, os.path.join(silver, name)) for name in sorted(os.listdir(silver))]
        return [t.count() if t is not None else 0 for t in tables]

    assert sum(r.cleaned for r in incremental.run_incremental_clean(spark, small, root).collect()) > 0
    before = stored_rows()
    os.rename(os.path.join(root, "completed_manifests"), os.path.join(root, "lost_ledger"))
    incremental.run_incremental_clean(spark, small, root)
    assert stored_rows() == before and sum(before) > 0


def test_backfill_cleans_one_file_and_never_twice(spark, small):
    root = tempfile.mkdtemp(prefix="crema-backfill-")
    listed = incremental.run_backfill(spark, small, root, dry_run=True).where("status = 'cleaned' AND cleaned_rows > 0")
    assert os.listdir(root) == []
    file = listed.orderBy("bronze_path").first()
    (row,) = incremental.run_backfill(spark, small, root, only=file.bronze_path).collect()
    assert row == file
    assert incremental.run_backfill(spark, small, root, only=file.bronze_path).isEmpty()
    tables = [read_stored(spark, os.path.join(root, "silver", name)) for name in os.listdir(os.path.join(root, "silver"))]
    assert sum(t.count() for t in tables if t is not None) == file.cleaned_rows


def test_a_load_reads_only_the_days_of_new_files(spark, small):
    """Facts come from stored cleaned rows, and days without new files are left out of the scan."""
    import datetime as dt

    root = tempfile.mkdtemp(prefix="crema-days-")
    cut = dt.datetime(2022, 7, 1)
    report = incremental.load_changed_days(spark, small, root, cut).collect()
    whole = warehouse.Warehouse.of(spark, small)
    for fact in FACTS:
        assert len(stored_events(spark, root, fact)) == whole.events(fact).count()
    listed = spark.read.parquet(f"{root}/cleaned/cleaned_files")
    new = listed.join(whole.tables.bronze_files.where(f"source_modified_utc >= timestamp_ntz'{cut}'"), "bronze_path", "left_semi")
    assert sum(r.new_files for r in report) == new.count()
    spec = incremental.FEED_OF["production"]
    days = {r.file_date for r in report if r.fact == "production"}
    files = incremental.stored_rows(spark, root, spec, new.where(f"category = '{spec.category}'"))
    scan = files._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*file_month", scan) and "PushedFilters: [" in scan
    everything = spark.read.parquet(f"{root}/cleaned/{spec.table}")
    assert {d.year * 100 + d.month for d in days} < {r.file_month for r in everything.select("file_month").distinct().collect()}
    assert {r.file_date: r.stored_rows for r in report if r.fact == "production" and r.stored_rows} == {
        r.file_date: r["count"] for r in everything.groupBy("file_date").count().collect() if r.file_date in days}
