"""Streams equal their batch counterparts for any micro-batch split and across a restart."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwise.functions.columns import linear_prediction
from tickwise.operators.bars import kept_ticks, resample_bars
from tickwise.operators.datasets import drop_incomplete, select_features
from tickwise.operators.indicators import indicator_features, latest_row
from tickwise.plans import storage
from tickwise.plans.common import linear_model_row
from tickwise.schemas import BARS
from tickwise.sources.store import read_by_symbol
from tickwise.sources.tables import clean_bar_prices
from tickwise.streaming import jobs

from helpers import assert_same_rows


def split_files(src: str, dst: str, parts: int, order: list[str]) -> list[str]:
    """Write ``src`` sorted by ``order`` into ``parts`` Parquet files; return their paths in order."""
    table = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    os.makedirs(dst, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def stage(paths: list[str], landing: str, upto: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_ingest_stream_equals_batch_with_restart(spark, small_dir, scratch):
    paths = split_files(os.path.join(small_dir, "bars.parquet"), os.path.join(scratch, "parts"), 4, ["received_at"])
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "run")
    stage(paths, landing, 2)
    jobs.stream_ingest_bars(spark, small_dir, source=landing, root=root, files_per_batch=1)
    stage(paths, landing, 4)  # restart after more files arrived
    streamed = jobs.stream_ingest_bars(spark, small_dir, source=landing, root=root, files_per_batch=1)
    batch = storage.ingest_bars(spark, small_dir, path=os.path.join(scratch, "batch"))
    assert_same_rows(streamed.toPandas(), batch.toPandas(), ["symbol", "ts"])


def test_forecast_stream_same_for_any_split(spark, small_dir, scratch):
    src = os.path.join(small_dir, "bars.parquet")
    one = split_files(src, os.path.join(scratch, "one"), 1, ["received_at", "ts"])
    many = split_files(src, os.path.join(scratch, "many"), 5, ["received_at", "ts"])
    a = jobs.stream_forecasts(spark, small_dir, source=os.path.dirname(one[0]), root=os.path.join(scratch, "a"))
    landing = os.path.join(scratch, "landing")
    stage(many, landing, 3)
    jobs.stream_forecasts(spark, small_dir, source=landing, root=os.path.join(scratch, "b"), files_per_batch=1)
    stage(many, landing, 5)
    b = jobs.stream_forecasts(spark, small_dir, source=landing, root=os.path.join(scratch, "b"), files_per_batch=1)
    assert a.count() > 0
    assert_same_rows(a.toPandas(), b.toPandas(), ["symbol"], rel=1e-12, abs_tol=1e-12)


def test_state_of_a_delisted_symbol_goes(spark, small_dir, scratch):
    """Made-up bars: GONE repeats its first bar after a break.  It is dropped while its state is there, and taken as new afterwards."""
    at = lambda minute: datetime(2026, 3, 2, 14, minute, tzinfo=timezone.utc)
    files = [[("GONE", 0), ("GONE", 5), ("STAYS", 0)], [("STAYS", 5)], [("GONE", 0), ("STAYS", 10)]]
    for name, wait in (("kept", timedelta(days=1)), ("removed", timedelta(milliseconds=1))):
        landing, root = f"{scratch}/{name}/landing", f"{scratch}/{name}/run"
        for k, rows in enumerate(files):
            bars = [(s, at(m), 1.0, 1.0, 1.0, 1.0, 1.0, 1, at(20 + k)) for s, m in rows]
            spark.createDataFrame(bars, BARS).coalesce(1).write.mode("append").parquet(landing)
            jobs.stream_forecasts(spark, small_dir, source=landing, root=root, delisted_after=wait)
        dropped = {r["symbol"]: r["dropped_bars"] for r in read_by_symbol(spark, f"{root}/forecasts").collect()}
        assert dropped == {"GONE": 1 if name == "kept" else 0, "STAYS": 0}


def test_ticks_stream_equals_batch_on_timely_ticks(spark, small_dir, scratch):
    src = os.path.join(small_dir, "ticks.parquet")
    streamed = jobs.stream_ticks_to_bars(spark, small_dir, source=src.replace(".parquet", ".parque[t]"),
                                         root=os.path.join(scratch, "t"))
    ticks = spark.read.parquet(src)
    timely = ticks.where(F.col("received_at") <= F.col("ts") + F.expr("INTERVAL 10 MINUTES"))
    batch = resample_bars(timely).drop("adj_close")
    assert kept_ticks(ticks).count() > 0
    assert_same_rows(streamed.toPandas(), batch.toPandas(), ["symbol", "ts"])


@pytest.mark.parametrize("parts", [1, 3])
def test_live_accuracy_stream_split_invariant(spark, small_dir, scratch, parts):
    paths = split_files(os.path.join(small_dir, "prediction_log.parquet"), os.path.join(scratch, "p"), parts,
                        ["logged_at"])
    out = jobs.stream_live_accuracy(spark, small_dir, source=os.path.dirname(paths[0]),
                                    root=os.path.join(scratch, "acc"), files_per_batch=1)
    ref = jobs.stream_live_accuracy(spark, small_dir, root=os.path.join(scratch, "acc_ref"))
    assert_same_rows(out.toPandas(), ref.toPandas(), ["model_name", "model_version", "day"])


def test_forecast_stream_matches_batch_on_accepted_bars(spark, small_dir, scratch):
    src = os.path.join(small_dir, "bars.parquet")
    streamed = jobs.stream_forecasts(spark, small_dir, source=src.replace(".parquet", ".parque[t]"),
                                     root=os.path.join(scratch, "f")).toPandas()
    # accepted bars: in arrival order, a bar is kept only if later than every kept bar of its symbol
    pdf = pq.read_table(src).to_pandas().sort_values(["received_at", "ts"], kind="stable")
    keep, dropped, last = [], {}, {}
    for row in pdf.itertuples(index=False):
        if row.symbol in last and row.ts <= last[row.symbol]:
            dropped[row.symbol] = dropped.get(row.symbol, 0) + 1
            keep.append(False)
        else:
            last[row.symbol] = row.ts
            keep.append(True)
    accepted = spark.createDataFrame(pdf[keep]).drop("received_at")
    accepted = clean_bar_prices(accepted.select("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume"))
    coefs, intercept, names = linear_model_row(spark, small_dir)
    complete = drop_incomplete(select_features(indicator_features(accepted)))
    scored = complete.withColumn("prediction", linear_prediction(coefs, intercept, names))
    batch = latest_row(scored, ["prediction"]).select("symbol", "ts", F.round("prediction", 5).alias("price"))
    batch = batch.toPandas()
    batch["dropped_bars"] = batch["symbol"].map(lambda s: dropped.get(s, 0)).astype("int64")
    assert_same_rows(streamed, batch, ["symbol"], rel=1e-9, abs_tol=2e-5)
