"""Reports over facts and landing tables, on small made-up rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from crema.plans import reports


def at(text):
    return dt.datetime.fromisoformat(f"2022-03-{text}")


def test_drinks_belong_to_the_next_cleaning(spark):
    drinks = spark.createDataFrame(
        [(1, at("01 08:00:00"), True), (1, at("01 09:00:00"), None), (1, at("01 09:00:00"), True),
         (1, at("03 10:00:00"), False), (1, at("05 10:00:00"), True), (2, at("02 10:00:00"), False)],
        "machine_id int, at timestamp_ntz, is_milk boolean")
    cleanings = spark.createDataFrame(
        [(1, at("01 09:00:00")), (1, at("01 09:00:00")), (1, at("01 21:00:00")), (1, at("04 09:00:00")),
         (3, at("01 09:00:00")), (1, None)], "machine_id int, at timestamp_ntz")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.between_cleanings(drinks, cleanings).collect()}
    assert found == {
        (1, None, at("01 09:00:00")): (None, 3, 2, at("01 09:00:00")),
        (1, at("01 09:00:00"), at("01 21:00:00")): (12.0, 0, 0, None),
        (1, at("01 21:00:00"), at("04 09:00:00")): (60.0, 1, 0, at("03 10:00:00")),
        (1, at("04 09:00:00"), None): (None, 1, 1, at("05 10:00:00")),
        (2, None, None): (None, 1, 0, at("02 10:00:00")),
        (3, None, at("01 09:00:00")): (None, 0, 0, None),
    }


def test_ingredients_follow_recipes(spark):
    drinks = spark.createDataFrame(
        [("bronze/site_001/P/a.dat", at("01 08:00:00"), 1, True), ("bronze/site_001/P/b.dat", at("31 08:00:00"), 1, False),
         ("bronze/site_001/P/b.dat", at("31 08:00:00"), 2, None), ("bronze/site_002/P/b.dat", at("31 08:00:00"), None, None)],
        "source_file_path string, source_timestamp timestamp_ntz, product_key int, is_double boolean")
    products = spark.createDataFrame(
        [(1, Decimal("7.50"), None, Decimal("30.25")), (2, None, None, None)],
        "product_key int, coffee_amount decimal(10,2), milk_amount decimal(10,2), water_amount decimal(10,2)")
    found = sorted(map(tuple, reports.ingredient_use(drinks, products).collect()))
    month, none = dt.date(2022, 3, 1), Decimal("0.00")
    assert found == [("site_001", month, 3, 1, 1, Decimal("15.00"), none, Decimal("60.50")),
                     ("site_002", month, 1, 0, 1, none, none, none)]


def test_backlog_lists_files_behind_the_position(spark):
    def share(name):
        return f"//host/site_001/outbox/{name}-Rinse_History.dat", 10, at("09 00:00:00")

    names = ["2022-03-01_00_05_00", "2022-03-01_00_10_00", "2022-03-01_00_15_00", "2022-03-01_00_20_00"]
    listing = spark.createDataFrame([share(n) for n in names],
                                    "source_path string, size_bytes long, modified_utc timestamp_ntz")
    landed = [f"bronze/site_001/Rinse_History/{n}-Rinse_History.dat" for n in names]
    bronze = spark.createDataFrame([(landed[1],)], "bronze_path string")
    entry = ("Rinse_History", landed[2], landed[2].rsplit("/", 1)[1])
    manifests = spark.createDataFrame(
        [("m", at("02 00:00:00"), None, [entry])],
        "manifest_path string, created_utc timestamp_ntz, completed_utc timestamp_ntz, "
        "files array<struct<category:string,bronze_path:string,bronze_name:string>>")
    (row,) = reports.late_backlog(listing, bronze, manifests).collect()
    assert (row.source_path, row.minutes_behind, row.backlog_files, row.backlog_bytes) == (share(names[0])[0], 10, 1, 10)
