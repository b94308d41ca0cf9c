import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from crema.operators import warehouse as W
from crema.operators.publish import OrphanError, ensure_no_orphans, orphans, replace_runs

T = dt.datetime


def test_time_pair_repair(spark):
    pairs = [
        (T(2024, 9, 2, 10, 0), T(2024, 2, 9, 10, 12)),   # end day/month swapped -> repaired, 720 s
        (T(2024, 2, 9, 10, 0), T(2024, 9, 2, 10, 12)),   # ordered but 7 months long -> no duration
        (T(2024, 2, 9, 10, 0), T(2024, 2, 9, 10, 0)),    # 0 s
        (T(2024, 2, 9, 10, 0), T(2024, 2, 9, 14, 0)),    # 14,400 s
        (T(2024, 2, 9, 10, 0), T(2024, 2, 9, 14, 0, 1)),  # 14,401 s
        (T(2024, 2, 9, 10, 0), T(2024, 2, 8, 10, 0)),    # inverted, no swap helps
        (None, T(2024, 2, 9, 10, 0)),
    ]
    df = spark.createDataFrame(pairs, "s timestamp_ntz, e timestamp_ntz")
    s, e, outcome = W.repair_times(F.col("s"), F.col("e"))
    secs = W.seconds_between(s, e)
    dur = F.when(secs.between(0, W.MAX_DURATION_SEC), secs)
    got = [tuple(r) for r in df.select(outcome, dur).collect()]
    assert got == [("end_swapped", 720), ("ordered", None), ("ordered", 0), ("ordered", 14400),
                   ("ordered", None), ("unrepaired", None), ("incomplete", None)]


def test_number_in_file_matches_row_number(spark):
    data = [(f"f{i % 3}", ln) for i, ln in enumerate([5, 2, 9, 3, 7, 11, 1, 4, 8, 20, 15, 6])]
    df = spark.createDataFrame(data, "source_file string, line_no int")
    ours = W.number_in_file(df, bucket=4)
    brute = df.withColumn("source_row_number",
                          F.row_number().over(Window.partitionBy("source_file").orderBy("line_no")))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, brute.collect()))


def test_first_event_keeps_earliest_lineage(spark):
    rows = [
        ("b.dat", T(2022, 1, 2), 1, 7, 1.0),
        ("a.dat", T(2022, 1, 2), 3, 7, 1.0),
        ("c.dat", T(2022, 1, 1), 9, 7, 1.0),   # earliest file time wins
        ("c.dat", T(2022, 1, 1), 2, 8, -0.0),
        ("d.dat", T(2022, 1, 3), 1, 8, 0.0),   # -0.0 and 0.0 are the same value
    ]
    df = spark.createDataFrame(rows, "source_file string, file_timestamp timestamp_ntz, source_row_number int, "
                                     "machine_id int, press_before double")
    W._DOUBLE_HASH_COLUMNS.add("press_before")
    out = sorted((r.machine_id, r.source_file, r.source_row_number)
                 for r in W.keep_first_event(df, ["machine_id", "press_before"]).collect())
    assert out == [(7, "c.dat", 9), (8, "c.dat", 2)]


def test_status_dimension_defaults(spark):
    catalogue = spark.createDataFrame(
        [("stop_reason", 0, "Finished", None, False), ("flow_status", 6, "SystemOk", True, None)],
        "dimension string, code int, name string, is_ok boolean, is_error boolean")
    seen = spark.createDataFrame([("stop_reason", 9), ("flow_status", 3), ("powder_status", 2), ("stop_reason", None)],
                                 "dimension string, code int")
    got = {(r.dimension, r.code): (r.status_key, r.name, r.is_ok, r.is_error)
           for r in W.build_dim_status(catalogue, seen).collect()}
    assert got == {("stop_reason", 0): (1, "Finished", None, False), ("stop_reason", 9): (2, "Code 9", None, False),
                   ("flow_status", 3): (1, "Code 3", False, None), ("flow_status", 6): (2, "SystemOk", True, None),
                   ("powder_status", 2): (1, "Code 2", None, None)}


def test_hopper_and_product_dimensions(spark):
    hoppers = spark.createDataFrame([(255,), (None,), (2,), (0,)], "hopper_code int")
    assert [tuple(r) for r in W.build_dim_hopper(hoppers).orderBy("hopper_key").collect()] == [
        (1, 0, "Hopper 0", "Unknown"), (2, 2, "Hopper 2", "Unknown")]
    from decimal import Decimal

    cat = spark.createDataFrame([(1, "Ristretto", "Coffee", True, False, False, False, Decimal("7.00"),
                                  Decimal("0.00"), Decimal("30.00"))],
                                "prod_type int, name string, category string, has_coffee boolean, has_milk boolean, "
                                "has_water boolean, has_powder boolean, coffee_g decimal(10,2), milk_ml decimal(10,2), "
                                "water_ml decimal(10,2)")
    seen = spark.createDataFrame([(42,), (1,)], "prod_type int")
    got = {r.prod_type: (r.product_key, r.product_name) for r in W.build_dim_product(cat, seen).collect()}
    assert got == {1: (1, "Ristretto"), 42: (2, None)}


def test_alert_dimension_defaults(spark):
    cat = spark.createDataFrame([("E-000", "E", 0, "Low", "Known")],
                                "alert_code string, typography string, type_number int, severity string, message string")
    alerts = spark.createDataFrame([
        ("f1", T(2022, 1, 1), 1, "E-000", "E", 0, True),
        ("f1", T(2022, 1, 1), 2, "E-500", None, None, True),
        ("f2", T(2022, 1, 2), 1, "E-500", "W", 9, True),     # later row only fills NULLs
        ("f1", T(2022, 1, 1), 3, "X-001", "X", None, True),
        ("f1", T(2022, 1, 1), 4, "Z7", None, None, True),
    ], "source_file string, file_timestamp timestamp_ntz, source_row_number int, alert_code string, "
       "typography string, type_number int, keep boolean")
    got = {r.alert_code: (r.alert_type_key, r.typography, r.type_number, r.severity, r.message)
           for r in W.build_dim_alert(cat, alerts).collect()}
    assert got == {"E-000": (1, "E", 0, "Low", "Known"), "E-500": (2, "E", 500, "High", "E-500"),
                   "X-001": (3, "X", 1, "Unknown", "X-001"), "Z7": (4, None, None, "Unknown", "Z7")}


def test_dim_time_has_every_minute(spark):
    pdf = W.build_dim_time(spark).toPandas()
    assert len(pdf) == 1440 and pdf.time_key.is_unique
    row = pdf[pdf.time_key == 1337].iloc[0]
    assert (row.full_time, row.am_pm, row.five_min_group, row.thirty_min_group) == ("13:37:00", "PM", "13:35:00",
                                                                                    "13:30:00")


def test_replace_runs_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "r1", 10), (1, "r2", 20)], "m int, prediction_run_date string, v int")
    batch = spark.createDataFrame([(1, "r2", 21), (1, "r3", 30)], "m int, prediction_run_date string, v int")
    once = replace_runs(stored, batch)
    twice = replace_runs(once, batch)
    expected = [(1, "r1", 10), (1, "r2", 21), (1, "r3", 30)]
    assert sorted(map(tuple, once.collect())) == expected == sorted(map(tuple, twice.collect()))


def test_orphan_forecast_aborts(spark):
    dim_machine = spark.createDataFrame([(1, 20001, True)], "machine_key int, machine_id int, is_current boolean")
    dim_product = spark.createDataFrame([(1, 2)], "product_key int, prod_type int")
    fc = spark.createDataFrame([(20001, 2), (99999, 2), (20001, 42)], "machine_id int, prod_type int")
    found = orphans({"demand": fc}, dim_machine, dim_product)
    assert sorted(map(tuple, found.collect())) == [("demand", "machine", 99999), ("demand", "product", 42)]
    try:
        ensure_no_orphans(found)
        raised = False
    except OrphanError:
        raised = True
    assert raised


def test_upsert_fills_only_nulls_and_keeps_keys(spark):
    schema = "prod_type int, name string, category string"
    stored = W.upsert_dimension(None, spark.createDataFrame([(5, None, "Coffee"), (2, "Espresso", None)], schema),
                                "prod_type", "product_key", ["name", "category"])
    assert sorted(map(tuple, stored.collect())) == [(1, 2, "Espresso", None), (2, 5, None, "Coffee")]
    batch = spark.createDataFrame([(5, "Americano", "Other"), (9, "Hot Water", None), (None, "x", "y")], schema)
    once = W.upsert_dimension(stored, batch, "prod_type", "product_key", ["name", "category"])
    assert sorted(map(tuple, once.collect())) == [(1, 2, "Espresso", None), (2, 5, "Americano", "Coffee"),
                                                  (3, 9, "Hot Water", None)]
    later = spark.createDataFrame([(5, "Ristretto", None)], schema)
    twice = W.upsert_dimension(once, later, "prod_type", "product_key", ["name", "category"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_global_rank_matches_row_number(spark):
    import random

    values = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(v,) for v in values], "code int").repartition(7)
    ours = sorted(map(tuple, W.global_rank(df, ["code"], "k", 10).collect()))
    assert ours == [(v, 11 + i) for i, v in enumerate(sorted(values))]


def test_best_rounds_uses_patience():
    from crema.operators.forecast import best_rounds

    errors = [5, 4, 3, 3.5, 3.2, 2.9] + [3.0] * 60
    assert best_rounds(errors, 50) == 6
    assert best_rounds(errors, 2) == 3
    assert best_rounds([1.0], 50) == 1


def test_alert_keys_stay_unique_with_many_codes(spark):
    from crema.operators.warehouse import global_rank

    codes = spark.range(20_000).selectExpr("format_string('E-%05d', id) AS alert_code", "repeat('x', 50) AS message")
    ranked = global_rank(codes.repartition(7), ["alert_code"], "alert_type_key").orderBy("alert_code").collect()
    assert [r.alert_type_key for r in ranked] == list(range(1, 20_001))
