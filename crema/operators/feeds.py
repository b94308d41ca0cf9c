"""Declarative description of the four machine feeds.

A feed spec names the category (the folder and file-name suffix), the raw table,
the header columns a file must have, and how each column is typed. The cleaners
in :mod:`crema.operators.silver` are driven entirely by these specs, and
:func:`register_feed` adds a feed of a further category, which every cleaning job then includes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FeedSpec:
    category: str
    table: str
    required: tuple[str, ...]
    ints: tuple[str, ...] = ()
    longs: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    quoted: bool = False
    # Column order of the cleaned table, before the derived and lineage columns.
    columns: tuple[str, ...] = field(default=())


PRODUCT = FeedSpec(
    category="Product_History",
    table="product_history",
    required=("machine_id", "timestamp", "prod_type"),
    ints=("machine_id", "prod_type", "double_prod", "bean_hopper", "outlet_side", "stopped", "is_double"),
    doubles=(
        "press_before", "press_after", "press_final", "grind_time", "ext_time", "water_qnty",
        "water_temp", "milk_temp", "steam_pressure", "grind_adjust_left", "grind_adjust_right",
        "milk_time", "boiler_temp",
    ),
    texts=("fw_version",),
    times=("timestamp",),
    columns=(
        "machine_id", "timestamp", "press_before", "press_after", "press_final", "grind_time",
        "ext_time", "water_qnty", "water_temp", "prod_type", "double_prod", "bean_hopper",
        "outlet_side", "stopped", "milk_temp", "steam_pressure", "grind_adjust_left",
        "grind_adjust_right", "milk_time", "boiler_temp", "is_double", "fw_version",
    ),
)

CLEANING_STATUS_COLUMNS = (
    "powder_clean_status", "tabs_status_left", "tabs_status_right",
    "detergent_status_left", "detergent_status_right",
)
CLEANING_PUMP_COLUMNS = ("milk_pump_error_left", "milk_pump_error_right")
MILK_READINGS = (
    "milk_seq_cycle_left_1", "milk_seq_cycle_left_2", "milk_seq_cycle_right_1", "milk_seq_cycle_right_2",
    "milk_temp_left_1", "milk_temp_left_2", "milk_temp_right_1", "milk_temp_right_2",
    "milk_rpm_left_1", "milk_rpm_left_2", "milk_rpm_right_1", "milk_rpm_right_2",
)
# Composite "a|b" columns that some cleaning files carry; the split values
# already arrive as the _1/_2 readings, so these are dropped.
CLEANING_COMPOSITES = (
    "milk_clean_temp_left", "milk_clean_temp_right", "milk_clean_rpm_left",
    "milk_clean_rpm_right", "milk_seq_cycle_left", "milk_seq_cycle_right",
)

CLEANING = FeedSpec(
    category="Cleaning_History",
    table="cleaning_history",
    required=("machine_id", "timestamp_end"),
    ints=("machine_id",),
    doubles=MILK_READINGS,
    texts=CLEANING_STATUS_COLUMNS + CLEANING_PUMP_COLUMNS + ("fw_version",),
    times=("timestamp_start", "timestamp_end"),
    quoted=True,
    columns=("machine_id", "timestamp_start", "timestamp_end")
    + CLEANING_STATUS_COLUMNS + CLEANING_PUMP_COLUMNS + MILK_READINGS + ("fw_version",),
)

RINSE_FLOWS = ("flow_rate_left", "flow_rate_right", "nozzle_flow_rate_left", "nozzle_flow_rate_right")

RINSE = FeedSpec(
    category="Rinse_History",
    table="rinse_history",
    required=("machine_id", "timestamp", "rinse_type"),
    ints=("machine_id", "rinse_type", "status_left", "status_right", "nozzle_status_left", "nozzle_status_right"),
    doubles=("flow_rate_left", "flow_rate_right", "pump_pressure", "nozzle_flow_rate_left", "nozzle_flow_rate_right"),
    texts=("fw_version",),
    times=("timestamp",),
    columns=(
        "machine_id", "timestamp", "rinse_type", "flow_rate_left", "flow_rate_right", "status_left",
        "status_right", "pump_pressure", "nozzle_flow_rate_left", "nozzle_flow_rate_right",
        "nozzle_status_left", "nozzle_status_right", "fw_version",
    ),
)

MESSAGES = FeedSpec(
    category="Info_Message_History",
    table="message_history",
    required=("machine_id", "timestamp", "number"),
    ints=("machine_id", "type_number"),
    texts=("number", "typography"),
    times=("timestamp",),
    columns=("machine_id", "timestamp", "number", "typography", "type_number"),
)

FEEDS: dict[str, FeedSpec] = {spec.category: spec for spec in (PRODUCT, CLEANING, RINSE, MESSAGES)}
FEED_BY_TABLE: dict[str, FeedSpec] = {spec.table: spec for spec in FEEDS.values()}

# Cleaners registered per category: DataFrame of typed rows -> DataFrame.
_CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {}


def register_cleaner(category: str):
    """Register the row-level finishing step of a feed's cleaner (decorator)."""

    def wrap(fn: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
        _CLEANERS[category] = fn
        return fn

    return wrap


def cleaner_for(category: str) -> Callable[[DataFrame], DataFrame] | None:
    return _CLEANERS.get(category)


def register_feed(spec: FeedSpec, finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Make the cleaning jobs accept files of a new category.

    Its lines are read from the table ``spec.table``. ``finish`` may change the typed, de-duplicated rows. Files
    of a category that is not registered are counted as skipped.
    """
    if spec.category in FEEDS:
        raise ValueError(f"feed {spec.category} is already registered")
    FEEDS[spec.category] = spec
    if finish is not None:
        _CLEANERS[spec.category] = finish


def unregister_feed(category: str) -> None:
    """Undo :func:`register_feed`."""
    del FEEDS[category]
    _CLEANERS.pop(category, None)


def known_categories() -> list[str]:
    return list(FEEDS)
