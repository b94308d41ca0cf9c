"""Event histories, time-series features and naive backtests for the two forecasts.

Demand series are (machine, product) pairs with one row per active day; the
cleaning series is one row per cleaning start of a machine. Every window is
partitioned by the series key and ordered by time, so one shuffle places each
series in one task; frames count rows ("k rows back"), never calendar days.
Daily aggregation happens before any window, so a busy machine contributes one
row per product and day, not one per drink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crema.functions.times import round_half_even

# Products never forecast (none, filter coffee, coffee pot, filter coffee pot).
EXCLUDED_PRODUCTS = (0, 4, 6, 7)
# Model tiers by product code.
HIGH_TIER = (1, 2, 3, 5, 8, 10, 11, 12, 13)
LOW_TIER = (9, 14, 15, 16, 17)
TIERS = {"HIGH": HIGH_TIER, "LOW": LOW_TIER}

DEMAND_FEATURES = [
    "machine_id", "prod_type", "lag_1", "lag_2", "lag_3", "lag_7", "lag_14", "rolling_7d", "rolling_14d",
    "rolling_30d", "same_day_last_week", "same_day_last_year", "last_7d_total", "trend", "day_of_week",
    "is_weekend", "week_of_year", "month", "quarter",
]
CLEANING_FEATURES = [
    "machine_id", "hour_of_day", "day_of_week", "month", "is_weekend", "rolling_avg_3", "rolling_avg_5",
    "cleaning_count",
]
MIN_GAP_HOURS, MAX_GAP_HOURS = 0.1, 1440.0


def tier_of(prod_type: Column) -> Column:
    return (F.when(prod_type.isin(*HIGH_TIER), "HIGH").when(prod_type.isin(*LOW_TIER), "LOW"))


# --------------------------------------------------------------------------- histories


def distinct_keys(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL keys of cleaned rows (partial aggregation before the shuffle)."""
    return cleaned.select(*keys).dropna().distinct()


def append_new_keys(history: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of ``candidates`` that the stored history lacks; appending them is idempotent."""
    return candidates.join(history.select(*keys), keys, "left_anti")


# --------------------------------------------------------------------------- demand


def daily_counts(history: DataFrame, excluded: tuple[int, ...] = EXCLUDED_PRODUCTS) -> DataFrame:
    """History rows per machine, product and calendar day; idle days have no row."""
    return (history.where(~F.col("prod_type").isin(*excluded))
            .groupBy("machine_id", "prod_type", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("count")))


def every_day(daily: DataFrame) -> DataFrame:
    """Daily counts with a row of 0 for every idle day between a series' first and last.

    Each row brings the idle days up to the series' next one, so no series is spread out at once.
    """
    after = F.lead("date").over(Window.partitionBy("machine_id", "prod_type").orderBy("date"))
    days = F.sequence("date", F.greatest(F.date_sub(F.coalesce("after", F.date_add("date", 1)), 1), F.col("date")))
    return (daily.select("machine_id", "prod_type", "date", "count").withColumn("after", after)
            .select("machine_id", "prod_type", "count", F.posexplode(days).alias("idle", "date"))
            .select("machine_id", "prod_type", "date", F.when(F.col("idle") == 0, F.col("count")).otherwise(0).alias("count")))


def demand_features(daily: DataFrame) -> DataFrame:
    """Lags, rolling means, trend and calendar features plus the next-seven-rows label."""
    w = Window.partitionBy("machine_id", "prod_type").orderBy("date")

    def back(n: int) -> Window:
        return w.rowsBetween(-n, -1)

    ahead = w.rowsBetween(1, 7)
    c = F.col("count")
    out = daily.select(
        "machine_id", "prod_type", "date", "count",
        *[F.lag(c, k).over(w).alias(f"lag_{k}") for k in (1, 2, 3, 7, 14)],
        F.lag(c, 7).over(w).alias("same_day_last_week"),
        F.lag(c, 365).over(w).alias("same_day_last_year"),
        F.avg(c).over(back(7)).alias("rolling_7d"),
        F.avg(c).over(back(14)).alias("rolling_14d"),
        F.avg(c).over(back(30)).alias("rolling_30d"),
        F.sum(c).over(back(7)).alias("last_7d_total"),
        F.when(F.count(c).over(ahead) == 7, F.sum(c).over(ahead)).alias("target_7d"),
        F.lead("date", 7).over(w).alias("label_end"),
    )
    d = F.col("date")
    return out.select(
        "machine_id", "prod_type", "date", "count", "lag_1", "lag_2", "lag_3", "lag_7", "lag_14",
        "same_day_last_week", "same_day_last_year", "rolling_7d", "rolling_14d", "rolling_30d",
        "last_7d_total", (F.col("lag_1") - F.col("rolling_7d")).alias("trend"),
        F.weekday(d).alias("day_of_week"), (F.weekday(d) >= 5).cast("int").alias("is_weekend"),
        F.weekofyear(d).alias("week_of_year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        "target_7d", "label_end",
    )


def demand_split(features: DataFrame, train_start: str = "2020-01-01", test_start: str = "2022-01-01") -> DataFrame:
    """Mark labelled rows as train (label window ends before the test period) or test."""
    labelled = F.col("target_7d").isNotNull()
    train = labelled & (F.col("date") >= F.lit(train_start).cast("date")) & (
        F.col("date") < F.lit(test_start).cast("date")) & (F.col("label_end") < F.lit(test_start).cast("date"))
    test = labelled & (F.col("date") >= F.lit(test_start).cast("date"))
    return features.withColumn("split", F.when(train, "train").when(test, "test"))


def demand_dataset_profile(features: DataFrame, train_start="2020-01-01", test_start="2022-01-01") -> DataFrame:
    s = demand_split(features, train_start, test_start)
    return s.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("machine_id").alias("machines"),
        F.count_distinct("machine_id", "prod_type").alias("series"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count("target_7d").alias("labelled"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )


def demand_latest(features: DataFrame, daily: DataFrame, max_idle_days: int = 30) -> DataFrame:
    """Latest feature row per active series, routed to a tier, with last-week actuals.

    ``latest_date`` is one scalar subquery; the latest row per series is a
    ``max_by`` aggregate (partial on the map side), not a window.
    """
    latest_date = daily.select(F.max("date")).scalar()
    cols = [c for c in features.columns if c not in ("machine_id", "prod_type")]
    last = (features.groupBy("machine_id", "prod_type")
            .agg(F.max_by(F.struct(*cols), "date").alias("r"))
            .select("machine_id", "prod_type", "r.*"))
    recent = (daily.where(F.col("date") > F.date_sub(latest_date, 7))
              .groupBy("machine_id", "prod_type").agg(F.sum("count").alias("last_7d_actual")))
    rows = (last.withColumn("days_since_active", F.datediff(latest_date, F.col("date")))
            .where(F.col("days_since_active") <= max_idle_days)
            .withColumn("tier", tier_of(F.col("prod_type"))).where(F.col("tier").isNotNull())
            .join(recent, ["machine_id", "prod_type"], "left"))
    return rows.withColumns({
        "last_7d_actual": F.coalesce(F.col("last_7d_actual"), F.lit(0)).cast("long"),
        "week_start": F.date_add("date", 1),
        "week_end": F.date_add("date", 7),
    })


def weekly_scoring_rows(features: DataFrame, first: str, last: str, max_idle_days: int = 30) -> DataFrame:
    """For each Sunday from ``first`` to ``last``: the rows that :func:`demand_latest` would find on the day before.

    A row is its series' latest until the next one, so each goes to the Sundays after it up to the
    day of the next. The newest day that a run knows comes from one row a week.
    """
    begin, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    following = F.lead("date").over(Window.partitionBy("machine_id", "prod_type").orderBy("date"))
    spans = (features.withColumn("tier", tier_of(F.col("prod_type"))).where(F.col("tier").isNotNull())
             .withColumns({"from": F.greatest(F.next_day("date", "Sun"), begin), "to": F.least(F.coalesce(following, end), end)}))
    rows = spans.where(F.col("from") <= F.col("to")).select(
        *features.columns, "tier", F.explode(F.sequence("from", "to", F.expr("INTERVAL 7 DAYS"))).alias("run_date"))
    weeks = features.groupBy(F.next_day("date", "Sun").alias("run_date")).agg(F.max("date").alias("newest"))
    every = features.sparkSession.range(1).select(F.explode(F.sequence(begin, end, F.expr("INTERVAL 7 DAYS"))).alias("run_date"))
    known = weeks.unionByName(every.withColumn("newest", F.lit(None).cast("date"))).groupBy("run_date").agg(F.max("newest").alias("newest"))
    known = known.withColumn("newest", F.max("newest").over(Window.orderBy("run_date")))
    return rows.join(known, "run_date").where(F.datediff("newest", "date") <= max_idle_days).drop("newest")


SCORING_SHOWN = ("lag_1", "lag_7", "lag_14", "rolling_7d", "rolling_30d", "last_7d_total", "trend",
                 "same_day_last_year")


def demand_scoring_rows(latest: DataFrame) -> DataFrame:
    """The published view of :func:`demand_latest`: listed features with NULL as 0."""
    return latest.select(
        "machine_id", "prod_type", "tier", "date", "days_since_active", "last_7d_actual", "week_start",
        "week_end", *[F.coalesce(F.col(c), F.lit(0)).cast(latest.schema[c].dataType).alias(c)
                      for c in SCORING_SHOWN],
    )


# --------------------------------------------------------------------------- error measures


def regression_errors(df: DataFrame, actual: str, predicted: str, tolerances: tuple, suffix: str,
                      group: list[str] | None = None) -> DataFrame:
    """Test rows, MAE, RMSE, MAPE (denominator at least 1), mean actual and within-tolerance rates."""
    e = F.col(actual) - F.col(predicted)
    aggs = [
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.abs(e) / F.greatest(F.col(actual).cast("double"), F.lit(1.0)))).alias("mape"),
        F.avg(F.col(actual).cast("double")).alias("mean_actual"),
        *[(100 * F.avg((F.abs(e) <= t).cast("double"))).alias(f"within_{t}{suffix}") for t in tolerances],
    ]
    return (df.groupBy(*group) if group else df.groupBy()).agg(*aggs)


def series_errors(df: DataFrame, actual: str, predicted: str, keys: list[str], prefix: str,
                  count_name: str) -> DataFrame:
    """Per-series MAE and RMSE to two decimals (halves to even) and test-row counts."""
    e = F.col(actual) - F.col(predicted)
    return df.groupBy(*keys).agg(
        round_half_even(F.avg(F.abs(e)), 2).alias(f"{prefix}_mae"),
        round_half_even(F.sqrt(F.avg(e * e)), 2).alias(f"{prefix}_rmse"),
        F.count(F.lit(1)).alias(count_name),
    )


def naive_demand_rows(features: DataFrame, test_start: str = "2022-01-01") -> DataFrame:
    """Hold-out rows with the naive forecast 'next week = last seven active days'."""
    return (features.where((F.col("date") >= F.lit(test_start).cast("date")) & F.col("target_7d").isNotNull())
            .withColumn("tier", tier_of(F.col("prod_type"))).where(F.col("tier").isNotNull())
            .withColumn("forecast", F.coalesce(F.col("last_7d_total"), F.lit(0))))


# --------------------------------------------------------------------------- cleaning intervals


CHUNK_SECONDS = 86400


def series_positions(df: DataFrame, key: str, ts: str, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """0-based position of each row in its key's series ordered by ``ts`` (unique per key).

    Rows are numbered inside (key, time chunk) groups, which the time resolution
    bounds (at most one row per second of a chunk), and offset by the running
    count of the key's earlier chunks, computed on one row per chunk. No step
    puts a whole series in one task.
    """
    chunk = F.floor(F.unix_seconds(F.col(ts).cast("timestamp")) / chunk_seconds)
    d = df.withColumn("__chunk", chunk)
    counts = d.groupBy(key, "__chunk").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "__chunk", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))
    local = d.withColumn("__local", F.row_number().over(Window.partitionBy(key, "__chunk").orderBy(ts)))
    return (local.join(offsets, [key, "__chunk"])
            .withColumn("pos", (F.col("__local") + F.col("__off") - 1).cast("long"))
            .drop("__chunk", "__local", "__off"))


def _previous_means(rows: DataFrame, key: str, value: str, spans: tuple[int, ...]) -> DataFrame:
    """Mean of ``value`` over the up-to-n preceding positions, for each n in ``spans``.

    Each row sends its value to the next max(spans) positions; a grouping on
    (key, target position) then averages what arrived, so the work spreads by
    position rather than by key.
    """
    far = max(spans)
    sent = rows.select(key, F.explode(F.array(*[F.struct((F.col("pos") + k).alias("target"), F.lit(k).alias("k"))
                                                 for k in range(1, far + 1)])).alias("s"), value)
    means = sent.groupBy(key, F.col("s.target").alias("pos")).agg(
        *[F.avg(F.when(F.col("s.k") <= n, F.col(value))).alias(f"__mean{n}") for n in spans])
    return rows.join(means, [key, "pos"], "left")


def cleaning_interval_features(history: DataFrame, training: bool = True) -> DataFrame:
    """Hours to the machine's next cleaning, rolling means of earlier gaps, ordinal and calendar.

    With ``training`` the out-of-range gaps are removed first and the rolling
    features and ordinal use the remaining rows only. Positions and neighbours
    are found with :func:`series_positions` and joins on (machine, position),
    so a machine with a very long history is still spread over many tasks.
    """
    placed = series_positions(history.select("machine_id", "timestamp_start"), "machine_id", "timestamp_start")
    following = placed.select("machine_id", (F.col("pos") - 1).alias("pos"),
                              F.col("timestamp_start").alias("next_start"))
    labelled = placed.join(following, ["machine_id", "pos"], "left").select(
        "machine_id", "timestamp_start",
        (F.timestamp_diff("SECOND", F.col("timestamp_start"), F.col("next_start")) / 3600.0)
        .alias("hours_until_next_cleaning"))
    if training:
        labelled = labelled.where(F.col("hours_until_next_cleaning").between(MIN_GAP_HOURS, MAX_GAP_HOURS))
    kept = series_positions(labelled, "machine_id", "timestamp_start")
    rolled = _previous_means(kept, "machine_id", "hours_until_next_cleaning", (3, 5))
    ts = F.col("timestamp_start")
    return rolled.select(
        "machine_id", "timestamp_start", "hours_until_next_cleaning",
        F.hour(ts).alias("hour_of_day"), F.weekday(ts).alias("day_of_week"), F.month(ts).alias("month"),
        (F.weekday(ts) >= 5).cast("int").alias("is_weekend"),
        F.col("__mean3").alias("rolling_avg_3"), F.col("__mean5").alias("rolling_avg_5"),
        F.col("pos").cast("int").alias("cleaning_count"),
    )


def cleaning_interval_features_by_window(history: DataFrame, training: bool = True) -> DataFrame:
    """The same features with plain per-machine windows (one task per machine), the simple form to check against."""
    w = Window.partitionBy("machine_id").orderBy("timestamp_start")
    label = (F.timestamp_diff("SECOND", F.col("timestamp_start"), F.lead("timestamp_start").over(w)) / 3600.0)
    labelled = history.select("machine_id", "timestamp_start", label.alias("hours_until_next_cleaning"))
    if training:
        labelled = labelled.where(F.col("hours_until_next_cleaning").between(MIN_GAP_HOURS, MAX_GAP_HOURS))
    gap = F.col("hours_until_next_cleaning")
    ts = F.col("timestamp_start")
    return labelled.select(
        "machine_id", "timestamp_start", "hours_until_next_cleaning",
        F.hour(ts).alias("hour_of_day"), F.weekday(ts).alias("day_of_week"), F.month(ts).alias("month"),
        (F.weekday(ts) >= 5).cast("int").alias("is_weekend"),
        F.avg(gap).over(w.rowsBetween(-3, -1)).alias("rolling_avg_3"),
        F.avg(gap).over(w.rowsBetween(-5, -1)).alias("rolling_avg_5"),
        (F.row_number().over(w) - 1).cast("int").alias("cleaning_count"),
    )


def cleaning_scoring_rows(features_all: DataFrame, max_idle_days: int = 30) -> DataFrame:
    """Latest cleaning row per recently active machine, features NULL as -1."""
    latest = features_all.select(F.max("timestamp_start")).scalar()
    cols = [c for c in features_all.columns if c != "machine_id"]
    last = (features_all.groupBy("machine_id").agg(F.max_by(F.struct(*cols), "timestamp_start").alias("r"))
            .select("machine_id", "r.*"))
    idle = F.floor(F.timestamp_diff("SECOND", F.col("timestamp_start"), latest) / 86400).cast("int")
    rows = last.withColumn("days_since_last_cleaning", idle).where(F.col("days_since_last_cleaning") <= max_idle_days)
    return rows.select(
        "machine_id", F.col("timestamp_start").alias("last_cleaning"), "days_since_last_cleaning",
        *[F.coalesce(F.col(c), F.lit(-1)).alias(c) for c in
          ("hour_of_day", "day_of_week", "month", "is_weekend", "rolling_avg_3", "rolling_avg_5", "cleaning_count")],
    )


def cleaning_dataset_profile(history: DataFrame, features_all: DataFrame, test_start: str = "2022-01-01") -> DataFrame:
    gap = F.col("hours_until_next_cleaning")
    in_range = gap.between(MIN_GAP_HOURS, MAX_GAP_HOURS)
    start = F.lit(test_start).cast("timestamp_ntz")
    h = history.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("machine_id").alias("machines"),
                    F.min("timestamp_start").alias("first_start"), F.max("timestamp_start").alias("last_start"))
    g = features_all.agg(
        F.count(gap).alias("gaps"), F.count_if(in_range).alias("gaps_in_range"),
        F.avg(F.when(in_range, gap)).alias("mean_gap_hours"),
        F.min(F.when(in_range, gap)).alias("min_gap_hours"),
        F.max(F.when(in_range, gap)).alias("max_gap_hours"),
        F.count_if(in_range & (F.col("timestamp_start") < start)).alias("train_rows"),
        F.count_if(in_range & (F.col("timestamp_start") >= start)).alias("test_rows"),
    )
    return one_row_join(h, g)


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side (an equi-join on a constant key)."""
    return left.withColumn("__one", F.lit(1)).join(right.withColumn("__one", F.lit(1)), "__one").drop("__one")


URGENCY_ORDER = ("URGENT", "SOON", "OK", "FINE")


def urgency(hours: Column) -> Column:
    return (F.when(hours <= 24, "URGENT").when(hours <= 72, "SOON").when(hours <= 168, "OK").otherwise("FINE"))
