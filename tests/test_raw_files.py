"""Reading landed files from disk. The files are made up for the test."""

import json
import os
import tempfile

from crema.operators import silver
from crema.operators.feeds import PRODUCT
from crema.sources import raw_files


def write(root, rel, text, newline="\n"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))
    return rel


def test_feed_files_bind_by_header_and_clean(spark):
    root = tempfile.mkdtemp(prefix="crema-raw-")
    a = write(root, "bronze/site_001/Product_History/2022-05-15_08_35_00-Product_History.dat",
              "﻿machine_id;timestamp;prod_type;water_qnty\n20001;2022-05-15 08:31:00;2;30\n"
              "20001;2022-05-15 08:31:00;2;30\n", newline="\r\n")
    b = write(root, "bronze/site_001/Product_History/2022-05-15_08_40_00-Product_History.dat",
              "prod_type; timestamp ;machine_id\n13;15/05/2022 08:36:00;M-20002\n")
    raw = raw_files.read_feed(spark, "Product_History", root)
    got = {(r.source_file, r.line_no): (r.machine_id, r.timestamp, r.prod_type, r.water_qnty) for r in raw.collect()}
    assert got == {(a, 2): ("20001", "2022-05-15 08:31:00", "2", "30"), (a, 3): ("20001", "2022-05-15 08:31:00", "2", "30"),
                   (b, 2): ("M-20002", "15/05/2022 08:36:00", "13", None)}
    bronze = raw_files.read_bronze_files(spark, root)
    assert sorted(r.bronze_path for r in bronze.collect()) == sorted([a, b])
    cleaned = silver.published(PRODUCT, silver.clean_product(raw, bronze)).collect()
    assert len(cleaned) == 2 and {r.prod_type for r in cleaned} == {2, 13}


def test_manifests(spark):
    root = tempfile.mkdtemp(prefix="crema-manifest-")
    doc = {"created_utc": "2022-11-05T09:20:43", "source": "//share.invalid/site_001/outbox",
           "destination": "bronze/site_001", "file_count": 1,
           "files": [{"category": "Rinse_History", "source_path": "x", "source_name": "y",
                      "source_lastwrite_utc": "2022-11-05T09:15:00", "size_bytes": 10, "bronze_path": "z",
                      "bronze_name": "w", "copied_utc": "2022-11-05T09:20:40"}]}
    write(root, "bronze/site_001/_batches/batch_1.json", json.dumps(doc, indent=2))
    write(root, "bronze/site_001/_batches/batch_2.json", json.dumps({**doc, "files": None}))
    m = raw_files.read_manifests(spark, os.path.join(root, "bronze/site_001/_batches"), root).orderBy("manifest_path")
    rows = m.collect()
    assert [r.manifest_path for r in rows] == ["bronze/site_001/_batches/batch_1.json",
                                               "bronze/site_001/_batches/batch_2.json"]
    assert len(rows[0].files) == 1 and rows[1].files is None and rows[0].completed_utc is None


def test_header_with_repeated_names_is_read(spark, tmp_path):
    from crema.operators.feeds import MESSAGES
    from crema.sources.raw_files import read_feed_files

    # Made-up file: two columns without a name, and one name twice.
    (tmp_path / "a.dat").write_text("machine_id;;number;;number\n7;x;W-021;y;W-022\n")
    row = read_feed_files(spark, MESSAGES, str(tmp_path)).first()
    assert (row.machine_id, row.number, row.timestamp) == ("7", "W-021", None)
