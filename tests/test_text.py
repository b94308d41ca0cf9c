from pyspark.sql import functions as F

from crema.functions.text import gold_text, silver_text, to_double, to_int, with_numbers


def one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_silver_tokens_are_exact_case(spark):
    values = ["", " NULL ", "null", "None", "nan", "Null", "<NA>", "NaN", "\t7 \r", None]
    assert one(spark, values, silver_text) == [None, None, None, None, None, "Null", "<NA>", "NaN", "7", None]


def test_gold_tokens_ignore_case(spark):
    values = ["Null", "<NA>", "NONE", " nan ", "x"]
    assert one(spark, values, gold_text) == [None, None, None, None, "x"]


def test_quoted_text_loses_all_outer_quotes(spark):
    got = one(spark, ['""20417""', '" 2020-01-01 10:00:00\t"', '"NULL"'], lambda c: silver_text(c, quoted=True))
    assert got == ["20417", "2020-01-01 10:00:00", None]


def test_numbers_reject_junk(spark):
    values = ["7", "7.0", "-2", "+3.5", ".5", "1e3", "12,5", "1d", "inf", "NaN", "0x1F", "#VALUE!",
              "n/a", "1e400", "1" * 400, "--1", "1.2.3", None]
    got = one(spark, values, to_double)
    assert got == [7.0, 7.0, -2.0, 3.5, 0.5, 1000.0] + [None] * 12


def test_ints_truncate_and_bound(spark):
    values = ["7", "7.9", "-7.9", "99999999999", "M-20031", "2147483647"]
    assert one(spark, values, to_int) == [7, 7, -7, None, None, 2147483647]


def test_staged_numbers_match_expression_form(spark):
    values = [("7.5", "3"), ("x", "4.2"), ("1e400", "1e10"), (None, "")]
    df = spark.createDataFrame(values, "a string, b string")
    staged = with_numbers(df, doubles=["a"], ints=["b"]).collect()
    direct = df.select(to_double(F.col("a")).alias("a"), to_int(F.col("b")).alias("b")).collect()
    assert [tuple(r) for r in staged] == [tuple(r) for r in direct]
