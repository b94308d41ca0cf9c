"""Reports across the facts, against plain Python over the same fact rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from crema.operators import features
from crema.plans import forecasting, reports
from crema.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def facts(spark, small):
    wh = Warehouse.of(spark, small)
    ids = {r.machine_key: r.machine_id for r in wh.dim_machine.collect()}
    alerts = {r.alert_type_key: r for r in wh.dim_alert.collect()}
    errors = {r.status_key for r in wh.dim_status.where("dimension = 'stop_reason' AND is_error").collect()}
    return {name: wh.fact(name).collect() for name in ("production", "cleaning", "rinse", "alerts")}, ids, alerts, errors


def test_machine_day_overview(spark, small, facts):
    rows, ids, alerts, errors = facts
    days = defaultdict(Counter)
    for name, count in (("production", "drinks"), ("cleaning", "cleanings"), ("rinse", "rinses"), ("alerts", "alerts")):
        for r in rows[name]:
            own = days[ids[r.machine_key], dt.datetime.strptime(str(r.date_key), "%Y%m%d").date()]
            own[count] += 1
            if name == "production":
                own["milk_drinks"] += bool(r.is_milk_event)
                own["faulted_drinks"] += r.stop_key in errors
            elif name == "cleaning":
                own["cleaning_sec"] += r.duration_sec or 0
            elif name == "alerts" and r.alert_type_key is not None:
                own["severe_alerts"] += alerts[r.alert_type_key].severity in ("High", "Critical")
    found = reports.machine_day_overview(spark, small).collect()
    assert len(found) == len(days) and sum(r.faulted_drinks for r in found) > 0
    for r in found:
        expected = days[r.machine_id, r.event_date]
        assert all(r[c] == expected[c] for c in r.asDict() if c not in ("machine_id", "event_date")), r


def test_time_of_day_activity(spark, small, facts):
    found = {r.time_key: r for r in reports.time_of_day_activity(spark, small).collect()}
    assert len(found) == 1440
    for name, column in (("production", "drinks"), ("cleaning", "cleanings"), ("rinse", "rinses"), ("alerts", "alerts")):
        counts = Counter(r.time_key for r in facts[0][name])
        assert {k: r[column] for k, r in found.items() if r[column]} == counts
    assert tuple(found[1347])[:8] == (1347, "13:47:00", 13, 47, "PM", "13:45:00", "13:30:00", "13:00:00")


def test_fault_stop_messages(spark, small, facts):
    rows, ids, alerts, errors = facts
    stops = Counter((ids[r.machine_key], r.source_timestamp) for r in rows["production"] if r.stop_key in errors)
    sent = defaultdict(lambda: defaultdict(set))
    for r in rows["alerts"]:
        if r.alert_type_key is not None:
            sent[ids[r.machine_key]][r.source_timestamp].add(r.alert_type_key)
    expected = []
    for (machine, at), drinks in stops.items():
        last = max((t for t in sent[machine] if t <= at), default=None)
        codes = None if last is None else sorted(alerts[k].alert_code for k in sent[machine][last])
        worst = None if last is None else min((alerts[k].severity for k in sent[machine][last]), key=reports.SEVERITIES.index)
        expected.append((machine, at, drinks, last, None if last is None else int((at - last).total_seconds()), codes, worst))
    found = [tuple(r) for r in reports.fault_stop_messages(spark, small).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and any(r[3] for r in found)


def test_calendar_features_count_idle_days_as_zero(spark, small):
    daily = [(7, 1, dt.date(2021, 1, 1) + dt.timedelta(days=d), n) for d, n in ((0, 5), (1, 2), (4, 7), (12, 1))]
    given = spark.createDataFrame([*daily, (8, 1, dt.date(2021, 1, 1), 3)], "machine_id int, prod_type int, date date, count long")
    rows = features.demand_features(features.every_day(given)).where("machine_id = 7").orderBy("date").collect()
    counts = [5, 2, 0, 0, 7, 0, 0, 0, 0, 0, 0, 0, 1]
    assert [r["count"] for r in rows] == counts
    assert [r.lag_3 for r in rows] == [None] * 3 + counts[:-3]
    assert [r.target_7d for r in rows] == [sum(counts[i + 1: i + 8]) if i + 7 < 13 else None for i in range(13)]
    assert [r.rolling_7d for r in rows][1:] == [sum(c := counts[max(i - 7, 0): i]) / len(c) for i in range(1, 13)]
    found = forecasting.demand_features_calendar(spark, small)
    active = forecasting.demand_features(spark, small).select("machine_id", "prod_type", "date", "count")
    assert found.columns == forecasting.demand_features(spark, small).columns
    assert found.where("count > 0").select(*active.columns).exceptAll(active).isEmpty()
    assert found.where("count > 0").count() == active.count() < found.count()
