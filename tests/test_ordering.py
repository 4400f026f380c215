"""Block-edge lookups agree with a plain window over the whole key."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators.ordering import next_in_order, nth_next, number_rows
from tickwise.plans.quality import previous_in_order

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _sparse_series(spark):
    # rows spread over days with gaps of several empty days, two keys
    rows = []
    for k, step_hours in (("A", 7), ("B=X", 53)):
        for i in range(60):
            rows.append((k, T0 + timedelta(hours=step_hours * i + (i % 3)), float(i)))
    return spark.createDataFrame(rows, "symbol string, ts timestamp, v double")


def test_next_in_order_matches_lead(spark):
    df = _sparse_series(spark)
    got = next_in_order(df, "symbol", "ts", "v", "nxt").select("symbol", "ts", "nxt")
    want = df.select("symbol", "ts", F.lead("v").over(Window.partitionBy("symbol").orderBy("ts")).alias("nxt"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_nth_next_matches_lead_across_chunks(spark):
    df = _sparse_series(spark)
    got = nth_next(df, "symbol", "ts", "v", 3, "nxt", chunk_size=7).select("symbol", "ts", "nxt")
    want = df.select("symbol", "ts", F.lead("v", 3).over(Window.partitionBy("symbol").orderBy("ts")).alias("nxt"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_number_rows_matches_row_number(spark):
    df = _sparse_series(spark).withColumn("v", F.when(F.col("v") % 4 == 0, None).otherwise(F.col("v")))
    got = number_rows(df, "symbol", "ts", present="v").select("symbol", "ts", "_rn", "_pn")
    w = Window.partitionBy("symbol").orderBy("ts")
    want = df.select("symbol", "ts", F.row_number().over(w).cast("long").alias("_rn"),
                     F.count("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("_pn"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_previous_in_order_matches_lag_across_blocks(spark):
    rows = [("S", i * 37 + (i % 5), T0 + timedelta(seconds=(i * 13) % 50)) for i in range(80)]
    rows += [("Q", i * 101, T0 + timedelta(seconds=i)) for i in range(30)]
    df = spark.createDataFrame(rows, "symbol string, tick_id bigint, ts timestamp")
    got = previous_in_order(df, "symbol", "tick_id", "ts", "prev", block=100).select("symbol", "tick_id", "prev")
    want = df.select("symbol", "tick_id", F.lag("ts").over(Window.partitionBy("symbol").orderBy("tick_id")).alias("prev"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
