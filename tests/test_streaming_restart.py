"""Streaming jobs resumed from their checkpoint neither lose nor repeat rows."""

import os

from pyspark.sql import functions as F

from crema.operators import silver as SV
from crema.operators.feeds import PRODUCT
from crema.plans import streaming
from crema.sources.tables import Tables


def test_restart_and_replay(spark, data_root, tmp_path):
    src = Tables(spark, os.path.join(data_root, "sf0.001"))
    folder = str(tmp_path / "tables")
    raw = src.product_history
    src.bronze_files.write.parquet(f"{folder}/bronze_files.parquet")
    first = raw.where(F.crc32("source_file") % 2 == 0)
    later = raw.where(F.crc32("source_file") % 2 == 1).unionByName(first.limit(50))   # 50 replayed lines
    first.write.parquet(f"{folder}/product_history.parquet")
    sink, checkpoint = str(tmp_path / "silver"), str(tmp_path / "checkpoint")

    streaming.run_clean_product_stream(spark, folder, sink, checkpoint)
    after_first = spark.read.parquet(sink).count()
    streaming.run_clean_product_stream(spark, folder, sink, checkpoint)     # restart: nothing new
    assert spark.read.parquet(sink).count() == after_first

    later.write.mode("append").parquet(f"{folder}/product_history.parquet")  # lines land later
    streaming.run_clean_product_stream(spark, folder, sink, checkpoint)
    cols = [c for c in SV.OUTPUT_COLUMNS[PRODUCT.category] if c != "ingestion_timestamp"]
    streamed = spark.read.parquet(sink).select(*cols)
    batch = SV.published(PRODUCT, SV.clean_feed(PRODUCT, raw, src.bronze_files)).select(*cols)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_fact_stream_restart_keeps_each_event_once(spark, data_root, tmp_path):
    from crema.operators import warehouse as W

    src = Tables(spark, os.path.join(data_root, "sf0.001"))
    folder = str(tmp_path / "tables")
    raw = src.product_history
    src.bronze_files.write.parquet(f"{folder}/bronze_files.parquet")
    first = raw.where(F.crc32("source_file") % 3 == 0)
    first.write.parquet(f"{folder}/product_history.parquet")
    root = str(tmp_path / "warehouse")
    streaming.run_fact_load_stream(spark, folder, root)
    streaming.run_fact_load_stream(spark, folder, root)                      # restart: nothing new
    n_first = spark.read.parquet(os.path.join(root, "fact_production")).count()
    raw.where(F.crc32("source_file") % 3 != 0).unionByName(first.limit(40)).write.mode("append").parquet(
        f"{folder}/product_history.parquet")                                  # rest, plus replayed lines
    streaming.run_fact_load_stream(spark, folder, root)
    fact = spark.read.parquet(os.path.join(root, "fact_production"))
    events = W.keep_first_event(W.stage_production(SV.clean_feed(PRODUCT, raw, src.bronze_files)).where("keep"),
                                W.PRODUCTION_BUSINESS)
    assert n_first <= fact.count() == events.count()
    assert fact.select("source_row_hash").distinct().count() == fact.count()
    machines = spark.read.parquet(os.path.join(root, "dim", "machine"))
    assert machines.select("machine_id").distinct().count() == machines.count()
