"""Builders for small raw tables shaped like the landed feeds.

All rows here are made up for the tests.
"""

import datetime as dt

from crema.operators.feeds import CLEANING, CLEANING_COMPOSITES, MESSAGES, PRODUCT, RINSE

RAW_COLUMNS = {
    "product_history": list(PRODUCT.columns),
    "cleaning_history": list(CLEANING.columns[:3]) + list(CLEANING.columns[3:10]) + list(CLEANING_COMPOSITES)
    + list(CLEANING.columns[10:]),
    "rinse_history": list(RINSE.columns),
    "message_history": list(MESSAGES.columns),
}


def raw_feed(spark, table, records):
    """records: (source_file, line_no, {column: text})"""
    cols = RAW_COLUMNS[table]
    schema = "source_file string, line_no int, " + ", ".join(f"{c} string" for c in cols)
    data = [(f, n, *[vals.get(c) for c in cols]) for f, n, vals in records]
    return spark.createDataFrame(data, schema)


def bronze(spark, files):
    """files: (bronze_path, header)"""
    data = [(p, 100, dt.datetime(2022, 1, 1), h) for p, h in files]
    return spark.createDataFrame(data, "bronze_path string, size_bytes long, source_modified_utc timestamp_ntz, "
                                       "header string")


PRODUCT_HEADER = ";".join(PRODUCT.columns[:-2])  # without is_double and fw_version


def product_values(**kw):
    base = {c: "0" for c in PRODUCT.columns[:-2]}
    base.update({"machine_id": "20001", "timestamp": "2022-05-15 08:30:00", "prod_type": "2"})
    base.update(kw)
    return base

CLEANING_HEADER = ";".join(c for c in RAW_COLUMNS["cleaning_history"] if c != "fw_version")
RINSE_HEADER = ";".join(c for c in RINSE.columns if c != "fw_version")
MESSAGE_HEADER = ";".join(MESSAGES.columns)
