import datetime as dt

from pyspark.sql import functions as F

from crema.functions.times import date_key, file_name_timestamp, round_half_even, time_key, with_event_times


def parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in with_event_times(df, ["t"]).collect()]


def test_layouts_in_order(spark):
    got = parse(spark, ["2024-03-04 10:00:00", "03/04/2024 10:00:00", "03/24/2024 10:00:00",
                        "3/4/2021 1:00:00", "2024-03-04", "2024-03-04T10:00:00", "00/00/0000 00:00:00",
                        "2024-03-04 10:00:60", "31/02/2024 10:00:00", "yesterday", None])
    assert got == [
        dt.datetime(2024, 3, 4, 10), dt.datetime(2024, 4, 3, 10), dt.datetime(2024, 3, 24, 10),
        dt.datetime(2021, 4, 3, 1), None, None, None, None, None, None, None,
    ]


def test_wall_clock_survives_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert parse(spark, ["2024-03-10 02:30:00"]) == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_file_name_timestamp(spark):
    names = ["2022-05-15_08_35_00-Product_History.dat", "2022-05-15 08_35_00-Product_History.dat",
             "2024-02-30_10_00_00-Rinse_History.dat", "2021-04-31_00_00_00-Rinse_History.dat",
             "Product_History.dat", "2022-05-15_08_35_00-Product_History__a1b2c3d4.dat"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(file_name_timestamp(F.col("n"))).collect()]
    assert got == [dt.datetime(2022, 5, 15, 8, 35), dt.datetime(2022, 5, 15, 8, 35), None, None, None,
                   dt.datetime(2022, 5, 15, 8, 35)]


def test_keys_and_rounding(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 1, 8, 20, 7, 3), 1.015, 2.5, 3.5)], "t timestamp_ntz, a double, b double, c double")
    r = df.select(date_key(F.col("t")), time_key(F.col("t")), round_half_even(F.col("a"), 2),
                  round_half_even(F.col("b"), 0), round_half_even(F.col("c"), 0)).first()
    assert tuple(r) == (20220108, 2007, 1.01, 2.0, 4.0)
