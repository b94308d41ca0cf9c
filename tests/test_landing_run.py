"""The landing copy over made-up share files."""

import datetime as dt
import os

from crema.plans import landing, silver


def test_copies_keep_bytes_and_time(spark, tmp_path):
    share = tmp_path / "share"
    (share / "site_001" / "outbox").mkdir(parents=True)
    name = "2022-01-01_10_05_00-Rinse_History.dat"
    body = b"machine_id;timestamp;rinse_type\r\n1;2022-01-01 10:01:00;2\r\n"
    src = share / "site_001" / "outbox" / name
    src.write_bytes(body)
    when = dt.datetime(2022, 1, 1, 10, 5, 30)
    os.utime(src, (when.replace(tzinfo=dt.timezone.utc).timestamp(),) * 2)
    tables = tmp_path / "tables"
    tables.mkdir()
    listing = spark.createDataFrame([(f"//share.invalid/site_001/outbox/{name}", len(body), when)],
                                    "source_path string, size_bytes long, modified_utc timestamp_ntz")
    listing.write.parquet(str(tables / "file_listing.parquet"))
    spark.createDataFrame([], "bronze_path string, size_bytes long, source_modified_utc timestamp_ntz, "
                              "header string").write.parquet(str(tables / "bronze_files.parquet"))
    bronze = tmp_path / "zone"
    copied = landing.run_landing(spark, str(tables), str(share), str(bronze)).collect()
    assert len(copied) == 1 and copied[0].bronze_path == f"bronze/site_001/Rinse_History/{name}"
    target = bronze / copied[0].bronze_path
    assert target.read_bytes() == body
    assert abs(os.path.getmtime(target) - when.replace(tzinfo=dt.timezone.utc).timestamp()) < 1
    assert (bronze / "manifests").exists()
    assert landing.run_landing(spark, str(tables), str(share), str(bronze)).count() == 0   # nothing twice


def test_runs_remember_and_feed_the_cleaner(spark, tmp_path):
    """Made-up share: one landed file, one changed since, one late, one that appears after the cut."""
    old, new = dt.datetime(2022, 12, 1), dt.datetime(2023, 1, 2)
    files = {"2022-12-01_10_05_00": (10, old), "2022-12-01_10_10_00": (20, old), "2022-01-01_10_05_00": (30, old),
             "2023-01-02_00_05_00": (40, new)}
    share = "//share.invalid/site_001/outbox/"
    listing = [(f"{share}{name}-Rinse_History.dat", size, when) for name, (size, when) in files.items()]
    folder = str(tmp_path / "tables")
    spark.createDataFrame([*listing, (f"{share}notes.txt", 5, old)], "source_path string, size_bytes long, modified_utc timestamp_ntz"
                          ).write.parquet(f"{folder}/file_listing.parquet")
    zone = "bronze/site_001/Rinse_History/"
    spark.createDataFrame([(f"{zone}2022-12-01_10_05_00-Rinse_History.dat", 10, old, "machine_id;timestamp;rinse_type"),
                           (f"{zone}2022-12-01_10_10_00-Rinse_History.dat", 19, old, "machine_id;timestamp;rinse_type")],
                          "bronze_path string, size_bytes long, source_modified_utc timestamp_ntz, header string"
                          ).write.parquet(f"{folder}/bronze_files.parquet")
    root = str(tmp_path / "landing")
    found = {r.run: r[3:] for r in landing.land_repeated_runs(spark, folder, root).collect()}
    newest = dt.datetime(2022, 12, 1, 10, 10), dt.datetime(2023, 1, 2, 0, 5)
    assert found == {1: (2, 1, 1, newest[0], 2), 2: (1, 0, 3, newest[1], 3), 3: (0, 0, 4, newest[1], 3)}

    manifests = spark.read.parquet(f"{root}/manifests")
    pending = silver.incremental_clean(spark, folder, manifests).collect()
    assert sorted(r.entries for r in pending) == [1, 2] and len({r.manifest_path for r in pending}) == 2
