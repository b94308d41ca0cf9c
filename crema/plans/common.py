"""Per-folder results shared by the jobs of one session.

The status of every landed file (category, header, name timestamp, rejection
reason) is needed by every cleaner and several reports. It is computed once,
spread over the cluster, and checkpointed; filters on it then read stored
rows instead of re-parsing headers where the optimizer pushes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.operators.files import file_status
from crema.session import configure, materialize
from crema.sources.tables import Tables

#: What queries of one run share; every key starts with the session's id and the folder.
_SHARED: list[dict[tuple, object]] = []


def shared_by_run() -> dict:
    """A store for results that live until the next :func:`start_run` over their folder."""
    _SHARED.append({})
    return _SHARED[-1]


def start_run(spark: SparkSession, folder: str) -> None:
    """Begin a scheduled run: read the folder's tables anew instead of using results of earlier runs."""
    configure(spark)
    for store in _SHARED:
        for key in [k for k in list(store) if k[:2] == (id(spark), folder)]:
            store.pop(key, None)  # loads may run side by side


_STATUS: dict[tuple, DataFrame] = shared_by_run()


def shared_file_status(spark: SparkSession, folder: str) -> DataFrame:
    key = (id(spark), folder)
    status = _STATUS.get(key)
    if status is None:
        configure(spark)
        status = _STATUS[key] = materialize(file_status(Tables(spark, folder).bronze_files))
    return status


_CLEANED: dict[tuple, DataFrame] = shared_by_run()


def shared_cleaned(spark: SparkSession, folder: str, spec) -> DataFrame:
    """Cleaned rows of one feed (with ``line_no``), computed and checkpointed once per folder.

    The Silver queries, the warehouse load and the forecast histories all start
    from the same cleaned rows, so the costly per-field parsing runs once.
    """
    from crema.operators.silver import clean_feed

    key = (id(spark), folder, spec.table)
    if key not in _CLEANED:
        t = Tables(spark, folder)
        _CLEANED[key] = materialize(clean_feed(spec, t.read(spec.table), t.bronze_files, None,
                                               shared_file_status(spark, folder)))
    return _CLEANED[key]


def of_days(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Events of a stored fact on the days of ``rows``; the scan leaves out other months, and the parts of a month without these days."""
    days = [r.date_key for r in rows.select("date_key").distinct().collect() if r.date_key is not None]  # as many as calendar days
    return stored.where(F.col("month").isin(sorted({day // 100 for day in days})) & F.col("date_key").isin(sorted(days)))


def new_events(rows: DataFrame, stored: DataFrame | None, keys: tuple[str, ...] = ("source_row_hash",)) -> DataFrame:
    """Fact rows whose event is not stored yet.

    The digest of an event covers its time, so an equal one can only be stored on the same day.
    """
    if stored is None:
        return rows
    return rows.join(of_days(stored, rows).select("date_key", *keys), ["date_key", *keys], "left_anti")


def append_events(rows: DataFrame, path: str) -> None:
    """Add rows to a stored fact, by month and in order of days."""
    (rows.withColumn("month", F.expr("date_key div 100").cast("int")).hint("rebalance", "month")
     .sortWithinPartitions("month", "date_key").write.mode("append").partitionBy("month").parquet(path))
