import datetime as dt

from crema.operators import files, silver
from crema.operators.feeds import CLEANING, MESSAGES, PRODUCT, RINSE
from crema.session import configure
from helpers import PRODUCT_HEADER, bronze, product_values, raw_feed

FILE_A = "bronze/site_001/Product_History/2022-05-15_08_35_00-Product_History.dat"
FILE_B = "bronze/site_001/Product_History/2022-05-15_08_40_00-Product_History.dat"
FILE_C = "bronze/site_001/Product_History/2022-05-15_08_45_00-Product_History.dat"
BAD_NAME = "bronze/site_001/Product_History/2022-04-31_08_45_00-Product_History.dat"


def test_file_status_reasons(spark):
    bf = bronze(spark, [
        (FILE_A, "﻿ machine_id ;timestamp;\"prod_type\""),
        (FILE_B, "timestamp;prod_type"),
        (BAD_NAME, PRODUCT_HEADER),
        ("bronze/site_001/Sensor_History/2022-05-15_08_35_00-Sensor_History.dat", "a;b"),
    ])
    got = {r["bronze_path"]: (r["reason"], r["missing"]) for r in files.quarantine_bad_files(bf).collect()}
    assert FILE_A not in got
    assert got[FILE_B] == ("missing_columns", ["machine_id"])
    assert got[BAD_NAME] == ("bad_name", [])
    assert list(got.values())[-1] == ("unknown_category", [])


def test_clean_product_binds_by_name_and_dedups_within_file(spark):
    bf = bronze(spark, [(FILE_A, PRODUCT_HEADER), (FILE_B, "machine_id;timestamp;prod_type"), (FILE_C, "timestamp;prod_type")])
    raw = raw_feed(spark, "product_history", [
        (FILE_A, 2, product_values(water_qnty="30", press_before="9")),
        (FILE_A, 3, product_values(water_qnty="30.0", press_before=" 9 ")),    # same drink, other spelling
        (FILE_A, 4, product_values(water_qnty="30", press_before="9")),        # repeated line
        (FILE_A, 5, product_values(milk_temp="NULL", steam_pressure="1.5", prod_type="13")),
        (FILE_B, 2, {"machine_id": "20001", "timestamp": "2022-05-15 08:30:00", "prod_type": "2"}),  # lacks inputs
        (FILE_C, 2, {"timestamp": "2022-05-15 08:30:00", "prod_type": "2"}),   # rejected file
    ])
    out = silver.clean_product(raw, bf, dt.datetime(2023, 1, 1)).orderBy("source_file", "line_no").collect()
    assert [(r.source_file, r.line_no) for r in out] == [(FILE_A, 2), (FILE_A, 5), (FILE_B, 2)]
    first, milk, bare = out
    assert (first.is_coffee_extraction, first.is_milk_event) == (1, 0)
    assert (milk.is_coffee_extraction, milk.is_milk_event, milk.milk_temp) == (0, 1, None)
    assert (bare.is_coffee_extraction, bare.is_milk_event) == (None, None)
    assert first.file_timestamp == dt.datetime(2022, 5, 15, 8, 35)
    assert first.ingestion_timestamp == dt.datetime(2023, 1, 1)
    assert silver.published(PRODUCT, silver.clean_product(raw, bf)).columns[-2:] == ["file_timestamp",
                                                                                      "ingestion_timestamp"]


def test_same_line_in_two_files_stays_twice(spark):
    bf = bronze(spark, [(FILE_A, PRODUCT_HEADER), (FILE_B, PRODUCT_HEADER)])
    raw = raw_feed(spark, "product_history", [(FILE_A, 2, product_values()), (FILE_B, 2, product_values())])
    assert silver.clean_product(raw, bf).count() == 2


def test_cleaning_quotes_times_and_composites(spark):
    path = "bronze/site_001/Cleaning_History/2022-01-08_20_20_00-Cleaning_History.dat"
    bf = bronze(spark, [(path, "﻿" + ";".join(CLEANING.columns))])
    raw = raw_feed(spark, "cleaning_history", [
        (path, 2, {"machine_id": '"20417"', "timestamp_start": '"2022-01-08 20:10:00"',
                   "timestamp_end": '""01/08/2022 20:19:21""', "tabs_status_right": '"4.0"',
                   "milk_clean_temp_left": "1|2", "milk_temp_left_1": '"65.8"'}),
    ])
    out = silver.published(CLEANING, silver.clean_cleaning(raw, bf))
    assert "milk_clean_temp_left" not in out.columns
    r = out.first()
    assert r.machine_id == 20417 and r.tabs_status_right == "4.0" and r.milk_temp_left_1 == 65.8
    # day-first wins for an ambiguous date: 1 August, not 8 January
    assert r.timestamp_end == dt.datetime(2022, 8, 1, 20, 19, 21)


def test_rinse_sentinel_and_side(spark):
    path = "bronze/site_001/Rinse_History/2021-07-07_12_45_00-Rinse_History.dat"
    bf = bronze(spark, [(path, ";".join(RINSE.columns))])
    base = {"machine_id": "1", "timestamp": "2021-07-07 12:40:00", "rinse_type": "2"}
    raw = raw_feed(spark, "rinse_history", [
        (path, 2, {**base, "flow_rate_left": "65535", "flow_rate_right": "65535", "pump_pressure": "65535"}),
        (path, 3, {**base, "flow_rate_left": "3", "flow_rate_right": "0"}),
        (path, 4, {**base, "flow_rate_left": "3", "flow_rate_right": "2"}),
        (path, 5, {**base, "flow_rate_left": None, "flow_rate_right": "2"}),
    ])
    out = {r.line_no: r for r in silver.clean_rinse(raw, bf).collect()}
    assert (out[2].flow_rate_left, out[2].pump_pressure, out[2].side_active) == (None, 65535.0, "none")
    assert [out[i].side_active for i in (3, 4, 5)] == ["left", "both", "right"]


def test_message_number_split(spark):
    path = "bronze/site_001/Info_Message_History/2023-04-15_19_45_00-Info_Message_History.dat"
    bf = bronze(spark, [(path, ";".join(MESSAGES.columns))])
    numbers = ["W-042", "E7", "Q", "123", "S--004", "w-013", "12AB-7"]
    raw = raw_feed(spark, "message_history", [
        (path, i + 2, {"machine_id": "1", "timestamp": f"2023-04-15 19:4{i}:00", "number": n})
        for i, n in enumerate(numbers)])
    got = {r.number: (r.message_prefix, r.message_code) for r in silver.clean_messages(raw, bf).collect()}
    assert got == {"W-042": ("W", 42), "E7": ("E", 7), "Q": ("Q", None), "123": (None, None),
                   "S--004": ("S", None), "w-013": ("w", 13), "12AB-7": ("AB", 7)}


def test_wide_rows_are_cleaned_by_compiled_code(spark):
    """The JVM compiles methods of up to 8,000 bytes only, so no larger one may be generated for a whole step."""
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    assert int(configure(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
