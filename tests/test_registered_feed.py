"""A feed of a new category is cleaned like the others once it is registered."""

import datetime as dt

from helpers import bronze

from crema.operators import silver as SV
from crema.operators.feeds import FeedSpec, register_feed, unregister_feed
from crema.operators.files import file_status

DOORS = FeedSpec(category="Door_History", table="door_history", required=("machine_id", "timestamp"), longs=("machine_id",),
                 doubles=("angle",), texts=("door",), times=("timestamp",), columns=("machine_id", "timestamp", "door", "angle"))


def test_registered_category_is_cleaned(spark):
    # Made-up lines of a made-up feed.
    name = "bronze/site_001/Door_History/2022-05-15_08_35_00-Door_History.dat"
    files = bronze(spark, [(name, "machine_id;timestamp;door;angle")])
    raw = spark.createDataFrame([
        (name, 2, " 9007199254740993 ", "2022-05-15 08:30:00", "Left", "12.5"),
        (name, 3, "9007199254740993", "15/05/2022 08:30:00", " Left", "12.50"),
        (name, 4, "7.0", "2022-05-15 08:31:00", "nan", "inf"),
        (name, 5, "99999999999999999999", "junk", "x", ""),
    ], "source_file string, line_no int, machine_id string, timestamp string, door string, angle string")
    assert [r.reason for r in file_status(files).collect()] == ["unknown_category"]
    assert SV.clean_feed(DOORS, raw, files).count() == 0
    register_feed(DOORS, lambda df: df.withColumn("open", df.angle > 0))
    try:
        assert [r.reason for r in file_status(files).collect()] == [None]
        found = SV.published(DOORS, SV.clean_feed(DOORS, raw, files)).select(*DOORS.columns, "open").collect()
    finally:
        unregister_feed(DOORS.category)
    at = dt.datetime(2022, 5, 15, 8, 30)
    assert {tuple(r) for r in found} == {(9007199254740993, at, "Left", 12.5, True),
                                         (7, at.replace(minute=31), None, None, None), (None, None, "x", None, None)}
