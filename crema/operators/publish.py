"""Publishing forecast runs into prediction facts.

A run is identified by ``prediction_run_date``. Publishing validates the staged
rows against the warehouse first (any orphan aborts before anything changes),
swaps natural codes for surrogate keys, and replaces exactly the runs present
in the batch: stored rows of other runs are kept, so republishing is idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.sources.versions import current_folders, replace_folders

RUN_COLUMN = "prediction_run_date"


class OrphanError(RuntimeError):
    """Raised when staged forecasts reference machines or products the warehouse lacks."""


def orphans(forecasts: dict[str, DataFrame], dim_machine: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Distinct (forecast, kind, code) without a current machine row or a product row."""
    current = dim_machine.where("is_current").select(F.col("machine_id").alias("code"))
    products = dim_product.select(F.col("prod_type").alias("code"))
    out = None
    for name, fc in forecasts.items():
        checks = [("machine", fc.select(F.col("machine_id").alias("code")), current)]
        if "prod_type" in fc.columns:
            checks.append(("product", fc.select(F.col("prod_type").alias("code")), products))
        for kind, codes, dim in checks:
            miss = (codes.distinct().join(dim, "code", "left_anti")
                    .select(F.lit(name).alias("forecast"), F.lit(kind).alias("kind"), F.col("code").cast("int")))
            out = miss if out is None else out.unionByName(miss)
    return out


def replace_runs(stored: DataFrame | None, batch: DataFrame, run_col: str = RUN_COLUMN) -> DataFrame:
    """Stored rows whose run is absent from the batch, plus every batch row."""
    if stored is None:
        return batch
    runs = batch.select(run_col).distinct()
    kept = stored.join(runs, run_col, "left_anti").select(*batch.columns)
    return kept.unionByName(batch)


def ensure_no_orphans(found: DataFrame) -> None:
    """Abort before any change when an orphan exists (a bounded ``limit(1)`` probe)."""
    hit = found.limit(1).collect()
    if hit:
        r = hit[0]
        raise OrphanError(f"forecast {r['forecast']} references unknown {r['kind']} {r['code']}")


def key_demand(forecast: DataFrame, dim_machine: DataFrame, dim_product: DataFrame) -> DataFrame:
    machines = dim_machine.where("is_current").select("machine_id", "machine_key")
    products = dim_product.select("prod_type", "product_key")
    return forecast.join(machines, "machine_id").join(products, "prod_type").select(
        "machine_key", "product_key", "tier", "week_start", "week_end", "predicted_count", "last_7d_actual",
        "days_since_active", "combo_mae", "combo_rmse", "combo_test_weeks", RUN_COLUMN)


def key_cleaning(forecast: DataFrame, dim_machine: DataFrame) -> DataFrame:
    machines = dim_machine.where("is_current").select("machine_id", "machine_key")
    return forecast.join(machines, "machine_id").select(
        "machine_key", "last_cleaning_date", "days_since_last_cleaning", "predicted_hours", "predicted_days",
        "next_cleaning_approx", "urgency", "machine_mae", "machine_rmse", "machine_test_rows", RUN_COLUMN)


def save_rows(rows: DataFrame, folder: str) -> None:
    """Write forecast rows, each run in a folder of its own."""
    rows.write.partitionBy("run").parquet(folder)


def write_run(batch: DataFrame, path: str, run_col: str = RUN_COLUMN, save: Callable[[DataFrame, str], None] = save_rows) -> None:
    """Replace the batch's runs in a stored prediction fact and keep all others.

    Readers (:func:`read_runs`) see the new rows only once all are written, and then all of them. A publication
    that stops earlier changes nothing, and what it left is never read. ``save`` writes the rows.
    """
    spark, folder = batch.sparkSession, f"rows/{uuid.uuid4().hex}"
    rows = batch.withColumn("run", F.date_format(run_col, "yyyyMMddHHmmss"))
    runs = [r.run for r in rows.select("run").distinct().collect()]  # one value a run
    save(rows, f"{path}/{folder}")
    replace_folders(spark, path, {run: f"{folder}/run={run}" for run in runs})


def read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all published runs, or None before the first."""
    folders = current_folders(spark, path)
    return spark.read.parquet(*folders.values()) if folders else None
