"""Raw files read as they arrive, and landed copies that are checked. All file contents are made up."""

import datetime as dt
import os

import pytest

from crema.operators import silver as SV
from crema.operators.feeds import RINSE
from crema.plans import landing, streaming
from crema.plans.incremental import IncompleteRun
from crema.sources import raw_files

HEADER = "﻿rinse_type; machine_id;timestamp"


def put(folder, name, text, modified=None, extra=b""):
    path = folder / "bronze" / "site_001" / "Rinse_History" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode() + extra)
    if modified:
        os.utime(path, (modified, modified))


def test_quoted_fields(spark):
    lines = ['1;2;3', '"a;b";" c "" d ";""', ';;', '"x";y;"' + 'long' * 3000 + '"', '']
    found = spark.createDataFrame([(x,) for x in lines], "line string").select(raw_files.quoted_fields("line").alias("f"))
    assert [r.f for r in found.collect()] == [["1", "2", "3"], ["a;b", ' c " d ', ""], ["", "", ""], ["x", "y", "long" * 3000], [""]]


def test_whole_files_are_parsed_once_not_for_each_line(spark):
    files = spark.createDataFrame([("a.dat", bytearray(b"x;y\n1;2\n3;4\n"))], "source_file string, content binary").repartition(1)
    records = raw_files.file_records(files, ["y", "x"])
    assert [tuple(r) for r in records.orderBy("record_no").collect()] == [("a.dat", 1, "2", "1", None), ("a.dat", 2, "4", "3", None)]
    for_each_line, for_each_file = records._jdf.queryExecution().optimizedPlan().toString().split("Generate ")
    assert "content" in for_each_file and "content" not in for_each_line


def test_files_are_read_once_and_can_be_cleaned(spark, tmp_path):
    share, root = tmp_path / "share", str(tmp_path / "read")
    put(share, "2022-01-01_10_05_00-Rinse_History.dat", f"{HEADER}\n2;7;2022-01-01 10:01:00\n2;7;2022-01-01 10:01:00\n\n3;8;\"2022-01-01 10:02:00\"\n")
    put(share, "2022-01-01_10_10_00-Rinse_History.dat", f"{HEADER}\n2;7;2022-01-01 10:06:00\n", extra=b"\xff")
    columns = raw_files.raw_columns(RINSE)
    first = streaming.read_new_files(spark, str(share), root, columns)
    assert sorted((r.record_no or 0, r.machine_id, r.reason) for r in first.collect()) == [
        (0, None, "not_utf8"), (1, "7", None), (2, "7", None), (3, "8", None)]
    # A file that is older than those read before arrives later.
    put(share, "2021-01-01_10_05_00-Rinse_History.dat", f"{HEADER}\n5;9;2021-01-01 10:01:00\n", modified=1_600_000_000)
    records = streaming.read_new_files(spark, str(share), root, columns)
    assert records.count() == 5 and streaming.read_new_files(spark, str(share), root, columns).count() == 5
    files = records.select(records.source_file.alias("bronze_path")).distinct().selectExpr("bronze_path", f"'{HEADER}' AS header")
    lines = records.where("reason IS NULL").withColumn("line_no", records.record_no.cast("int") + 1)
    cleaned = SV.published(RINSE, SV.clean_feed(RINSE, lines, files))
    assert sorted((r.machine_id, r.rinse_type) for r in cleaned.collect()) == [(7, 2), (8, 3), (9, 5)]


def share_tables(spark, folder, share, names):
    when = dt.datetime(2022, 1, 1, 12)
    rows = [(f"site_001/outbox/{n}", os.path.getsize(share / "site_001" / "outbox" / n), when) for n in names]
    spark.createDataFrame(rows, "source_path string, size_bytes long, modified_utc timestamp_ntz").write.parquet(f"{folder}/file_listing.parquet")
    spark.createDataFrame([], "bronze_path string, size_bytes long, source_modified_utc timestamp_ntz, header string").write.parquet(
        f"{folder}/bronze_files.parquet")


def test_landed_files_are_checked(spark, tmp_path):
    share, tables, zone = tmp_path / "share", str(tmp_path / "tables"), str(tmp_path / "zone")
    names = [f"2022-01-01_{h:02d}_05_00-Rinse_History.dat" for h in range(18)]
    (share / "site_001" / "outbox").mkdir(parents=True)
    for n in names:
        (share / "site_001" / "outbox" / n).write_bytes(b"a;b\n1;2\n" + (b"" if n == names[0] else b"\xff"))
    share_tables(spark, tables, share, names)
    with pytest.raises(IncompleteRun, match="17 landed files can't be read") as run:
        landing.land_and_check(spark, tables, str(share), zone)
    assert str(run.value).count("(not_utf8)") == 15
    good = run.value.report.where("status = 'read'").collect()
    assert [(r.records, r.modified_utc) for r in good] == [(1, dt.datetime(2022, 1, 1, 12))]
    assert landing.land_and_check(spark, tables, str(share), zone).isEmpty()  # nothing is copied twice


def test_a_broken_copy_is_never_visible(spark, tmp_path):
    share, tables, zone = tmp_path / "share", str(tmp_path / "tables"), tmp_path / "zone"
    (share / "site_001" / "outbox").mkdir(parents=True)
    names = ["2022-01-01_10_05_00-Rinse_History.dat", "2022-01-01_10_10_00-Rinse_History.dat"]
    for n in names:
        (share / "site_001" / "outbox" / n).write_bytes(b"a;b\n")
    share_tables(spark, tables, share, names)
    lost = share / "site_001" / "outbox" / names[1]
    lost.rename(share / "gone")  # the share fails after it was listed
    with pytest.raises(Exception, match="No such file"):
        landing.run_landing(spark, tables, str(share), str(zone))
    assert not [p for p in zone.rglob("*.dat") if not p.name.startswith(".")]
    (share / "gone").rename(lost)
    assert landing.run_landing(spark, tables, str(share), str(zone)).count() == 2
    assert len([p for p in zone.rglob("*.dat") if not p.name.startswith(".")]) == 2
