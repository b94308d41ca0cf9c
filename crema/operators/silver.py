"""Silver cleaners: raw feed lines -> typed, de-duplicated rows with lineage.

Plan shape per feed: the raw lines are joined to the accepted files of that feed
(one shuffle on ``source_file``), every field is normalised and typed with
built-in expressions, and repeated lines of a file collapse in a grouping on
``(source_file, all typed columns)``. That grouping is clustered on
``source_file`` as well, so Spark reuses the join's partitioning instead of
shuffling again, and the partial (map-side) aggregation absorbs hot groups of
repeated lines before anything crosses the network.

The cleaned rows keep ``line_no`` (first line of each kept row) for the
warehouse load, which numbers rows in file order; the published tables drop it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crema.functions.text import positive, silver_text, with_numbers
from crema.functions.times import with_event_times
from crema.operators.feeds import (
    CLEANING,
    MESSAGES,
    PRODUCT,
    RINSE,
    RINSE_FLOWS,
    FeedSpec,
    cleaner_for,
    register_cleaner,
)
from crema.operators.files import accepted_files
from crema.session import spread

LINEAGE = ("file_timestamp", "ingestion_timestamp")
SENTINEL_NO_READING = 65535


def run_timestamp(run_time: dt.datetime | None = None) -> Column:
    """The run time as a zone-less timestamp literal cut to whole seconds."""
    when = (run_time or dt.datetime.now()).replace(microsecond=0)
    return F.lit(when).cast("timestamp_ntz")


def typed_rows(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Normalise then type the value columns of raw feed rows, keeping other columns.

    Text normalisation, number casts and time parsing are separate projections
    so that no normalised value is recomputed inside another expression; the
    stages still fuse into one generated code block per task.
    """
    texts = raw.withColumns({name: silver_text(F.col(name), quoted=spec.quoted) for name in spec.columns})
    numbers = with_numbers(texts, doubles=spec.doubles, ints=spec.ints, longs=spec.longs)
    return with_event_times(numbers, spec.times)


def _present(names: str, column: str) -> Column:
    return F.array_contains(F.col(names), column)


def clean_feed(spec: FeedSpec, raw: DataFrame, bronze_files: DataFrame,
               run_time: dt.datetime | None = None, status: DataFrame | None = None) -> DataFrame:
    """Clean one feed: accepted files only, typed fields, one row per distinct line.

    Returns the cleaned columns plus ``line_no`` (the first line of each kept row)
    and, for drinks, ``is_double_in_header``; :func:`published` drops both.
    """
    files = accepted_files(bronze_files, spec.category, status)
    joined = spread(raw).join(files, "source_file", "inner")
    typed = typed_rows(spec, joined.select("source_file", "line_no", "header_names", "file_timestamp",
                                           *spec.columns))
    if spec is RINSE:
        typed = typed.withColumns({
            c: F.when(F.col(c) == SENTINEL_NO_READING, F.lit(None).cast("double")).otherwise(F.col(c))
            for c in RINSE_FLOWS
        })
    file_flags = []
    if spec is PRODUCT:
        # Per-file facts from the header, needed by the flags after de-duplication.
        typed = typed.withColumns({
            "coffee_inputs": _present("header_names", "water_qnty") & _present("header_names", "press_before")
            & _present("header_names", "press_after"),
            "milk_inputs": _present("header_names", "milk_temp") & _present("header_names", "steam_pressure"),
            # The warehouse reads is_double only from files whose header has it.
            "is_double_in_header": _present("header_names", "is_double"),
        })
        file_flags = ["coffee_inputs", "milk_inputs", "is_double_in_header"]
    keys = ["source_file", "file_timestamp", *file_flags, *spec.columns]
    deduped = typed.drop("header_names").groupBy(*keys).agg(F.min("line_no").alias("line_no"))
    finish = cleaner_for(spec.category)
    if finish is not None:
        deduped = finish(deduped)
    return deduped.withColumn("ingestion_timestamp", run_timestamp(run_time))


@register_cleaner(PRODUCT.category)
def _finish_product(df: DataFrame) -> DataFrame:
    """Coffee and milk flags; NULL when the file's header lacks an input column."""
    coffee = positive(F.col("water_qnty")) & (positive(F.col("press_before")) | positive(F.col("press_after")))
    milk = positive(F.col("milk_temp")) | positive(F.col("steam_pressure"))
    return df.withColumns({
        "is_coffee_extraction": F.when(F.col("coffee_inputs"), coffee.cast("int")),
        "is_milk_event": F.when(F.col("milk_inputs"), milk.cast("int")),
    }).drop("coffee_inputs", "milk_inputs")


def side_active(left: Column, right: Column) -> Column:
    """Which rinse flows ran: both, left, right or none (NULL counts as not positive)."""
    lp, rp = positive(left), positive(right)
    return (F.when(lp & rp, "both").when(lp, "left").when(rp, "right").otherwise("none"))


@register_cleaner(RINSE.category)
def _finish_rinse(df: DataFrame) -> DataFrame:
    return df.withColumn("side_active", side_active(F.col("flow_rate_left"), F.col("flow_rate_right")))


def split_message_number(number: Column) -> tuple[Column, Column]:
    """Prefix = first run of ASCII letters; code = digits right after it (one '-' allowed)."""
    prefix = F.nullif(F.regexp_extract(number, r"^[^A-Za-z]*([A-Za-z]+)", 1), F.lit(""))
    code = F.nullif(F.regexp_extract(number, r"^[^A-Za-z]*[A-Za-z]+-?([0-9]+)", 1), F.lit(""))
    return prefix, code.try_cast("int")


@register_cleaner(MESSAGES.category)
def _finish_messages(df: DataFrame) -> DataFrame:
    prefix, code = split_message_number(F.col("number"))
    return df.withColumns({"message_prefix": prefix, "message_code": code})


OUTPUT_COLUMNS = {
    PRODUCT.category: ("source_file",) + PRODUCT.columns + ("is_coffee_extraction", "is_milk_event") + LINEAGE,
    CLEANING.category: ("source_file",) + CLEANING.columns + LINEAGE,
    RINSE.category: ("source_file",) + RINSE.columns + ("side_active",) + LINEAGE,
    MESSAGES.category: ("source_file",) + MESSAGES.columns + ("message_prefix", "message_code") + LINEAGE,
}


def published(spec: FeedSpec, cleaned: DataFrame) -> DataFrame:
    """The cleaned table as written to Silver (no internal columns)."""
    if spec.category in OUTPUT_COLUMNS:
        return cleaned.select(*OUTPUT_COLUMNS[spec.category])
    return cleaned.drop("line_no")  # a registered feed keeps what its cleaner adds


def clean_product(raw, bronze_files, run_time=None):
    return clean_feed(PRODUCT, raw, bronze_files, run_time)


def clean_cleaning(raw, bronze_files, run_time=None):
    return clean_feed(CLEANING, raw, bronze_files, run_time)


def clean_rinse(raw, bronze_files, run_time=None):
    return clean_feed(RINSE, raw, bronze_files, run_time)


def clean_messages(raw, bronze_files, run_time=None):
    return clean_feed(MESSAGES, raw, bronze_files, run_time)
