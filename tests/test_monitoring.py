"""Outages found while arrivals are read in any order."""

import datetime as dt
import random

import pytest

from crema.plans import monitoring

START = dt.datetime(2022, 5, 1)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def expected(files, limit):
    """Outages of (feed, minute) arrivals, worked out one feed at a time."""
    now, found = max(m for _, m in files), []
    for feed in {f for f, _ in files}:
        times = sorted({m for f, m in files if f == feed})
        for last, after in zip(times, [*times[1:], None]):
            if after is None and now > last + limit or after is not None and after - last > limit:
                found.append((feed, at(last), at(last + limit), None if after is None else at(after), (now if after is None else after) - last))
    return sorted(found, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_outages_do_not_depend_on_the_order_of_reading(spark, tmp_path, seed):
    rng = random.Random(seed)
    files = [(f"site_{rng.randrange(3)}/{rng.choice(['Product_History', 'Rinse_History'])}", rng.randrange(3000)) for _ in range(150)]
    rows = [(f"bronze/{feed}/f{i}.dat", at(m)) for i, (feed, m) in enumerate(files)]
    rows += [("bronze/site_0/Debug_Trace/x.dat", at(9000))]
    table, root = str(tmp_path / "bronze_files.parquet"), str(tmp_path / "watch")
    for part in (rows[100:], rows[40:100], rows[:40]):
        spark.createDataFrame(part, "bronze_path string, source_modified_utc timestamp_ntz").coalesce(1).write.mode("append").parquet(table)
        monitoring.watch_feeds(spark, str(tmp_path), root, 60)
    found = [(f"{r.site}/{r.category}", r.last_arrival, r.raised_at, r.ended_at, r.minutes)
             for r in monitoring.current_outages(spark, root, 60).collect()]
    assert sorted(found, key=str) == expected(files, 60)


def test_alarms_are_raised_corrected_and_ended(spark, tmp_path):
    table, root = str(tmp_path / "bronze_files.parquet"), str(tmp_path / "watch")

    def read(*arrivals):
        rows = [(f"bronze/{site}/Rinse_History/{m}.dat", at(m)) for site, m in arrivals]
        spark.createDataFrame(rows, "bronze_path string, source_modified_utc timestamp_ntz").coalesce(1).write.mode("append").parquet(table)
        monitoring.watch_feeds(spark, str(tmp_path), root, 60)
        alarms = spark.read.parquet(f"{root}/alarms")
        newest = alarms.agg({"batch_id": "max"}).first()[0]
        return sorted((r.last_arrival, r.change) for r in alarms.where(f"batch_id = {newest}").collect() if r.site == "a")

    assert read(("a", 0), ("b", 100)) == [(at(0), "raised")]        # silent while the other site still delivers
    assert read(("a", 50)) == [(at(0), "withdrawn")]                # an earlier file is read late
    assert read(("b", 200)) == [(at(50), "raised")]
    assert read(("a", 210)) == [(at(50), "ended")]
