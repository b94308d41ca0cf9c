"""Timestamp parsing and calendar keys.

Times are built from their text parts with ``try_make_timestamp_ntz``: the
result is a zone-less wall-clock value, invalid calendar values give NULL
instead of failing the job, and no session time zone can shift the result.

Parsing is staged as separate projections (:func:`with_event_times`,
:func:`with_file_timestamp`): each stage reads plain columns of the previous
one, so no regular expression or split is evaluated more than once per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted event-time layouts, tried in this order:
#   yyyy-MM-dd HH:mm:ss     (ISO order, zero padded)
#   d/M/yyyy H:mm:ss        (day first; day, month and hour may be one digit)
#   M/d/yyyy H:mm:ss        (month first, same widths)
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
SLASHED_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"

# Leading timestamp of a file name: yyyy-MM-dd, '_' or a space, HH_mm_ss, '-'.
FILE_NAME_STAMP = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[_ ][0-9]{2}_[0-9]{2}_[0-9]{2})-"


def make_time(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """A real calendar time from integer parts, else NULL (no roll-over of 60 s or 24 h)."""
    valid = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _part(parts: str, i: int) -> Column:
    return F.try_element_at(F.col(parts), F.lit(i)).try_cast("int")


def with_event_times(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Replace cleaned event-time text columns by timestamps.

    ISO, else day-first, else month-first; anything else is NULL.
    """
    if not columns:
        return df
    kinds = df.withColumns({
        f"{c}__kind": F.when(F.col(c).rlike(ISO_TIME), F.lit(1)).when(F.col(c).rlike(SLASHED_TIME), F.lit(2))
        for c in columns
    }).withColumns({f"{c}__parts": F.split(F.col(c), "[-/ :]") for c in columns})
    ints = kinds.withColumns({
        f"{c}__p{i}": _part(f"{c}__parts", i) for c in columns for i in range(1, 7)
    })

    def p(c: str, i: int) -> Column:
        return F.col(f"{c}__p{i}")

    parsed = {}
    for c in columns:
        clock = (p(c, 4), p(c, 5), p(c, 6))
        kind = F.col(f"{c}__kind")
        parsed[c] = (
            F.when(kind == 1, make_time(p(c, 1), p(c, 2), p(c, 3), *clock))
            .when(kind == 2, F.coalesce(make_time(p(c, 3), p(c, 2), p(c, 1), *clock),
                                        make_time(p(c, 3), p(c, 1), p(c, 2), *clock)))
        )
    temps = [f"{c}__{s}" for c in columns for s in ["kind", "parts", *[f"p{i}" for i in range(1, 7)]]]
    return ints.withColumns(parsed).drop(*temps)


def file_name_timestamp(name: Column) -> Column:
    """Leading timestamp of a landed file name; NULL when absent or not a real time.

    One anchored match checks the layout; the fields then sit at fixed positions.
    """
    def field(pos: int, length: int) -> Column:
        return F.substring(name, pos, length).try_cast("int")

    return F.when(
        name.rlike(FILE_NAME_STAMP),
        make_time(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2)),
    )


def with_file_timestamp(df: DataFrame, name_col: str, out_col: str = "file_timestamp") -> DataFrame:
    """Add the leading timestamp of a file name as ``out_col``."""
    return df.withColumn(out_col, file_name_timestamp(F.col(name_col)))


def swap_day_month(ts: Column) -> Column:
    """The same wall-clock time with day and month exchanged, NULL if impossible."""
    return make_time(F.year(ts), F.dayofmonth(ts), F.month(ts), F.hour(ts), F.minute(ts), F.second(ts))


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def date_key(ts: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key(ts: Column) -> Column:
    """hour * 100 + minute."""
    return (F.hour(ts) * 100 + F.minute(ts)).cast("int")


def date_of_key(key: Column) -> Column:
    """The calendar date of a yyyyMMdd key."""
    return F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"), (key % 100).cast("int"))


def round_half_even(col: Column, digits: int) -> Column:
    """Round on the binary value with halves to even, as NumPy does (1.015 -> 1.01)."""
    scale = float(10**digits)
    return F.rint(col * scale) / scale
