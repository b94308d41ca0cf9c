"""Session settings the library relies on.

Event times are zone-less wall-clock values, so the session time zone is pinned
to UTC: date truncation and formatting then never shift a time across a
daylight-saving change.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A dimension is broadcast only when its measured size is below this bound;
    # larger ones fall back to a shuffled join chosen at run time.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    # The JVM never compiles methods beyond this size. Steps over wide rows would stay interpreted in one such method.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Texts vary from a few bytes to megabytes, so batches for Python are cut by bytes too.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 1024 * 1024),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs (time zone, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which all executors must share.

    It is the one named by ``spark.checkpoint.dir``, or else the one the session's
    context was given. Only a local session without either gets a fresh temporary
    folder; a cluster's machines would each write to their own disk.
    """
    context = spark.sparkContext
    named, current = spark.conf.get("spark.checkpoint.dir", None), context.getCheckpointDir()
    if named or current:
        if not current:
            context.setCheckpointDir(named)
        return named or current
    if not context.master.startswith("local[") and context.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="crema-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", path)
    context.setCheckpointDir(path)
    return path


def local_session(app: str = "crema", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the library's settings, for tests and small runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def spread(df):
    """Round-robin a narrow scan over the cluster before heavy per-row work.

    A scan yields one task per file split; a handful of large row groups would
    leave most cores idle while every field is normalised and typed. When the
    input has fewer partitions than the default parallelism, rows are spread
    evenly (no key, so no skew); a wide scan is returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint.

    The rows are written once to the shared checkpoint folder, so later plans
    read them instead of recomputing (and re-planning) the whole pipeline, and
    the result survives the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def bounded_broadcast(df, max_bytes: int = BROADCAST_MAX_BYTES):
    """Mark a materialized table for broadcast only when its measured size is within a bound.

    Dimensions hold codes (machines, products, statuses), so they are normally
    far below the bound and every join against them avoids shuffling the fact.
    A table above the bound is returned unhinted and joins by shuffle instead.
    """
    from pyspark.sql import functions as F

    size = df.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
