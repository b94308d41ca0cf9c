import datetime as dt

from crema.operators import landing as L
from helpers import bronze

T = dt.datetime


def test_gaps_between_present_slots(spark):
    base = T(2022, 1, 1, 10, 0)
    names = [base, base + dt.timedelta(minutes=125), base + dt.timedelta(minutes=127, seconds=30),
             base + dt.timedelta(minutes=130)]
    paths = [f"bronze/site_001/Rinse_History/{t:%Y-%m-%d_%H_%M_%S}-Rinse_History.dat" for t in names]
    paths.append("bronze/site_002/Rinse_History/2022-01-01_10_00_00-Rinse_History.dat")  # single file: no rows
    got = [tuple(r) for r in L.arrival_slot_gaps(bronze(spark, [(p, "h") for p in paths])).collect()]
    assert got == [("site_001", "Rinse_History", T(2022, 1, 1, 10, 5), T(2022, 1, 1, 12, 0), 24)]


def test_classify_arrivals(spark):
    share = "//share.invalid/site_001/outbox/"
    listing = spark.createDataFrame([
        (share + "2022-01-01_10_00_00-Rinse_History.dat", 100, T(2022, 1, 1)),    # unchanged
        (share + "2022-01-01_10_05_00-Rinse_History.dat", 120, T(2022, 1, 1)),    # changed size
        (share + "2021-12-31_10_05_00-Rinse_History.dat", 120, T(2022, 1, 1)),    # new but behind: late
        (share + "2022-01-01_10_10_00-Rinse_History.dat", 120, T(2022, 1, 1)),    # new after newest
        (share + "junk-Rinse_History.dat", 1, T(2022, 1, 1)),                     # no timestamp
        (share + "Thumbs.db", 1, T(2022, 1, 1)),                                   # not a feed
    ], "source_path string, size_bytes long, modified_utc timestamp_ntz")
    landed = bronze(spark, [("bronze/site_001/Rinse_History/2022-01-01_10_00_00-Rinse_History.dat", "h"),
                            ("bronze/site_001/Rinse_History/2022-01-01_10_05_00-Rinse_History.dat", "h")])
    got = {r.source_path.split("/")[-1]: (r.action, r.late, r.target_path)
           for r in L.classify_arrivals(listing, landed).collect()}
    assert got["2022-01-01_10_00_00-Rinse_History.dat"] == ("unchanged", False, None)
    action, late, target = got["2022-01-01_10_05_00-Rinse_History.dat"]
    assert action == "changed" and target.startswith(
        "bronze/site_001/Rinse_History/2022-01-01_10_05_00-Rinse_History__") and len(target.split("__")[1]) == 12
    assert got["2021-12-31_10_05_00-Rinse_History.dat"][:2] == ("new", True)
    assert got["2022-01-01_10_10_00-Rinse_History.dat"][:2] == ("new", False)
    assert got["junk-Rinse_History.dat"] == ("ignore", None, None)
    assert "Thumbs.db" not in got
