"""A warehouse of a few lines: every value of its facts, views and reports is known.

All rows and catalogue entries here are made up for the tests.
"""

import datetime as dt
import hashlib

import pytest
from helpers import CLEANING_HEADER, MESSAGE_HEADER, PRODUCT_HEADER, RINSE_HEADER, bronze, product_values, raw_feed

from crema.plans import silver, warehouse
from crema.plans.common import append_events, new_events, of_days

DAY = dt.date(2022, 5, 15)
CLEAN_1, CLEAN_2, CLEAN_BAD = (f"bronze/site_000/Cleaning_History/2022-05-{d}-Cleaning_History.dat"
                               for d in ("15_21_50_00", "16_21_50_00", "17_21_50_00"))
RINSE = "bronze/site_000/Rinse_History/2022-05-15_09_00_00-Rinse_History.dat"
MESSAGES = "bronze/site_000/Info_Message_History/2022-05-15_09_00_00-Info_Message_History.dat"
DRINKS = "bronze/site_000/Product_History/2022-05-15_09_00_00-Product_History.dat"


def cleaning(**values):
    usual = {"machine_id": "20001", "timestamp_start": "2022-05-15 21:00:00", "timestamp_end": "2022-05-15 21:12:30",
             "powder_clean_status": "2", "tabs_status_left": "1", "tabs_status_right": "3", "detergent_status_left": "2",
             "detergent_status_right": "null", "milk_pump_error_left": "0", "milk_pump_error_right": "1"}
    return usual | values


def rinse(**values):
    usual = {"machine_id": "20001", "timestamp": "2022-05-15 08:30:10", "rinse_type": "3", "flow_rate_left": "65",
             "flow_rate_right": "65535", "status_left": "6", "status_right": "0", "pump_pressure": "9",
             "nozzle_flow_rate_left": "35", "nozzle_flow_rate_right": "65535", "nozzle_status_left": "4", "nozzle_status_right": "0"}
    return usual | values


def message(**values):
    return {"machine_id": "20002", "timestamp": "2022-05-15 08:45:00", "number": "W-021", "typography": "W", "type_number": "21"} | values


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small"))
    tables = {
        "bronze_files": bronze(spark, [(CLEAN_1, CLEANING_HEADER), (CLEAN_2, CLEANING_HEADER), (CLEAN_BAD, CLEANING_HEADER),
                                       (RINSE, RINSE_HEADER), (MESSAGES, MESSAGE_HEADER), (DRINKS, PRODUCT_HEADER)]),
        "cleaning_history": raw_feed(spark, "cleaning_history", [
            (CLEAN_1, 2, cleaning()), (CLEAN_1, 3, cleaning()), (CLEAN_2, 2, cleaning()),
            (CLEAN_2, 3, cleaning(machine_id="20002", timestamp_start="2022-05-16 21:00:00", timestamp_end="not a time")),
            (CLEAN_BAD, 2, cleaning(tabs_status_left="used"))]),
        "rinse_history": raw_feed(spark, "rinse_history", [
            (RINSE, 2, rinse()), (RINSE, 3, rinse()), (RINSE, 4, rinse(machine_id="")),
            (RINSE, 5, rinse(timestamp="2022-05-15 08:40:00", flow_rate_left="65535", flow_rate_right="70", pump_pressure="65535"))]),
        "message_history": raw_feed(spark, "message_history", [
            (MESSAGES, 2, message()), (MESSAGES, 3, message(number="X-999", typography="X", type_number="999"))]),
        "product_history": raw_feed(spark, "product_history", [(DRINKS, 2, product_values())]),
        "product_catalogue": spark.createDataFrame(
            [(2, "Espresso", "Coffee", True, False, False, False, 8, 0, 40)],
            "prod_type int, name string, category string, has_coffee boolean, has_milk boolean, has_water boolean, "
            "has_powder boolean, coffee_g int, milk_ml int, water_ml int").selectExpr(
                "* except (coffee_g, milk_ml, water_ml)", *(f"cast({c} as decimal(10, 2)) {c}" for c in ("coffee_g", "milk_ml", "water_ml"))),
        "alert_catalogue": spark.createDataFrame(
            [("W-021", "W", 21, "Medium", "Drawer full")],
            "alert_code string, typography string, type_number int, severity string, message string"),
        "status_catalogue": spark.createDataFrame(
            [("powder_status", 2, "Rinsed", None, None), ("tabs_status", 1, "Used", True, None), ("tabs_status", 3, "Fault", False, None),
             ("detergent_status", 2, "Used", True, None), ("rinse_type", 3, "Heat", None, None), ("flow_status", 6, "Good", True, None),
             ("flow_status", 4, "Small", True, None), ("flow_status", 0, "None", False, None), ("stop_reason", 0, "Done", None, False)],
            "dimension string, code int, name string, is_ok boolean, is_error boolean"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_cleaning_facts_and_view(spark, folder):
    """An event repeated in a file or in a later one counts once, at its first place; a file with a text for a code is left out."""
    start, end = dt.datetime(2022, 5, 15, 21), dt.datetime(2022, 5, 15, 21, 12, 30)
    late = dt.datetime(2022, 5, 16, 21)
    fact = warehouse.load_fact_cleaning(spark, folder)
    assert found(fact, "date_key", "time_key", "source_timestamp_start", "source_timestamp_end", "duration_sec", "milk_pump_error_right",
                 "source_file_path", "source_row_number") == [
        (20220515, 2112, start, end, 750, 1.0, CLEAN_1, 1), (20220516, 2100, late, None, None, 1.0, CLEAN_2, 2)]
    view = warehouse.view_cleaning_enriched(spark, folder)
    names = ("Rinsed", "Used", True, "Fault", False, "Used", True, None, None, "Double", "WithoutMilkMachine")
    assert found(view, "machine_id", "machine_name", "full_date", "full_time", "powder_status", "tabs_status_left", "tabs_left_ok",
                 "tabs_status_right", "tabs_right_ok", "detergent_status_left", "detergent_left_ok", "detergent_status_right",
                 "detergent_right_ok", "machine_type", "milk_machine_type") == [
        (20001, "Machine 20001", DAY, "21:12:00", *names), (20002, "Machine 20002", dt.date(2022, 5, 16), "21:00:00", *names)]
    assert found(warehouse.strict_cast_rejects(spark, folder), "*") == [(CLEAN_BAD, "tabs_status_left", 1, "used")]


def test_rinse_facts_and_view(spark, folder):
    """65535 means no reading: none for flows, no pressure for the pump."""
    columns = ("source_timestamp", "flow_rate_left", "flow_rate_right", "pump_pressure_bar", "nozzle_flow_rate_left",
               "nozzle_flow_rate_right", "side_active", "source_file_path", "source_row_number")
    first, second = dt.datetime(2022, 5, 15, 8, 30, 10), dt.datetime(2022, 5, 15, 8, 40)
    rows = [(first, 65.0, None, 9.0, 35.0, None, "left", RINSE, 1), (second, None, 70.0, 0.0, 35.0, None, "right", RINSE, 3)]
    assert found(warehouse.load_fact_rinse(spark, folder), *columns) == rows
    view = warehouse.view_rinse_enriched(spark, folder)
    assert found(view, *columns) == rows
    assert found(view, "machine_id", "full_date", "full_time", "rinse_type_name", "flow_status_left", "flow_status_right",
                 "nozzle_status_left", "nozzle_status_right") == [
        (20001, DAY, time, "Heat", "Good", "None", "Small", "None") for time in ("08:30:00", "08:40:00")]


def test_alert_facts_and_view(spark, folder):
    """A message that the catalogue lacks is loaded with an alert type of its own."""
    at = dt.datetime(2022, 5, 15, 8, 45)
    assert found(warehouse.load_fact_alerts(spark, folder), "date_key", "time_key", "source_timestamp", "source_row_number") == [
        (20220515, 845, at, 1), (20220515, 845, at, 2)]
    assert found(warehouse.view_alerts_enriched(spark, folder), "alert_code", "typography", "type_number", "severity", "message",
                 "machine_id", "full_date", "full_time", "source_file_path", "source_row_number") == [
        ("W-021", "W", 21, "Medium", "Drawer full", 20002, DAY, "08:45:00", MESSAGES, 1),
        ("X-999", "X", 999, "Unknown", "X-999", 20002, DAY, "08:45:00", MESSAGES, 2)]


def test_reports(spark, folder):
    failures = {(r.table_name, r.column_name): (r.failures, r.samples) for r in silver.timestamp_parse_failures(spark, folder).collect()}
    assert failures.pop(("cleaning_history", "timestamp_end")) == (1, ["not a time"])
    assert set(map(str, failures.values())) == {"(0, [])"}
    report = {(r.fact, r.source_file): r[2:] for r in warehouse.fact_load_report(spark, folder).collect()}
    assert report == {  # cleaned, dropped, staged, inserted, known
        ("production", DRINKS): (1, 0, 1, 1, 0), ("cleaning", CLEAN_1): (1, 0, 1, 1, 0), ("cleaning", CLEAN_2): (2, 0, 2, 1, 1),
        ("rinse", RINSE): (3, 1, 2, 2, 0), ("alerts", MESSAGES): (2, 0, 2, 2, 0)}


def test_new_events_are_compared_with_those_of_their_days(spark, tmp_path):
    """Equal events are found, and only a small part of the stored fact is read."""
    path = str(tmp_path / "fact")
    stored = spark.range(280_000).selectExpr("cast(20220501 + id % 28 as int) date_key", "sha2(string(id), 256) source_row_hash")
    append_events(stored, path)
    rows = spark.range(279_990, 280_010).selectExpr("20220501 + id % 28 date_key", "sha2(string(id), 256) source_row_hash").where(
        "date_key = 20220503")
    known = of_days(spark.read.parquet(path), rows)
    assert known.toPandas().date_key.unique().tolist() == [20220503]
    scan = known._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 10_000 <= scan.metrics().apply("numOutputRows").value() < 60_000
    expected = [f"{n}" for n in range(280_000, 280_010) if n % 28 == 2]
    digests = {hashlib.sha256(n.encode()).hexdigest() for n in expected}
    assert {r.source_row_hash for r in new_events(rows, spark.read.parquet(path)).collect()} == digests


def test_one_fact_needs_only_the_codes_of_the_others(spark, folder):
    """Loading rinses numbers and stores no drinks or messages, and the dimensions are those of a full load."""
    part, full = warehouse.Warehouse(spark, folder), warehouse.Warehouse(spark, folder)
    assert part.fact_rinse.count() == 2
    assert {"staged_production", "staged_alerts"}.isdisjoint(vars(part))
    assert all(full.staged(fact).count() for fact in warehouse.W.FACTS)
    for name in ("machine", "product", "hopper", "status", "date"):
        rows = [sorted(map(str, wh.dims[name].drop("valid_from").collect())) for wh in (part, full)]
        assert rows[0] == rows[1] != []
