"""Stores, merges and request handling: round trips and laws."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.bars import resolve_revisions, split_valid
from tickwise.operators.requests import parse_requests
from tickwise.plans import storage
from tickwise.sources.store import LinearModelStore, MetricsTable, ModelNotFound, read_bar_store, write_bar_store
from tickwise.sources.tables import SchemaMismatch, read_typed
from tickwise.schemas import BARS

from helpers import assert_same_rows

T0 = datetime(2026, 3, 2, 14, 30, tzinfo=timezone.utc)


def _bar(symbol, minute, close, received_minute, high=None, low=None):
    ts = T0.replace(minute=30 + minute)
    rec = T0.replace(minute=30 + received_minute)
    h = high if high is not None else close + 1
    lo = low if low is not None else close - 1
    return (symbol, ts, close, h, lo, close, close, 10, rec)


def test_parse_requests(spark):
    # made-up request bodies covering each validity rule
    bodies = [
        (1, '{"Symbol": " abc\\t"}'),
        (2, '{"Symbol": "ＡＢＣ"}'),
        (3, '{"symbol": "ABC"}'),
        (4, '{"Symbol": 5}'),
        (5, '{"Symbol": null}'),
        (6, '{"Symbol": "AB'),
        (7, "{}"),
        (8, None),
        (9, '["ABC"]'),
        (1, '{"Symbol": " abc\\t"}'),
    ]
    df = spark.createDataFrame([(i, T0, b) for i, b in bodies], "request_id bigint, received_at timestamp, body string")
    out = {r["request_id"]: r for r in parse_requests(df).collect()}
    assert len(out) == 9
    assert out[1]["symbol"] == "ABC" and out[1]["reason"] is None
    assert out[2]["symbol"] == "ABC"
    for i in (3, 4, 5, 6, 7, 8, 9):
        assert out[i]["reason"] is not None and out[i]["symbol"] is None, out[i]


def test_bar_store_round_trip_keeps_symbols(spark, scratch):
    rows = [_bar("EURUSD=X", 0, 1.1, 1), _bar("ABC.P", 0, 5.0, 1), _bar("XYZ-USD", 5, 7.0, 6)]
    df = spark.createDataFrame(rows, BARS)
    path = os.path.join(scratch, "store")
    write_bar_store(df, path)
    write_bar_store(df, path)
    back = read_bar_store(spark, path, BARS)
    assert back.count() == 3
    alone = read_bar_store(spark, path, BARS).where(F.col("symbol") == "EURUSD=X").collect()
    assert len(alone) == 1 and alone[0]["close"] == 1.1


def test_revisions_and_quarantine(spark):
    rows = [
        _bar("A", 0, 10.0, 1),
        _bar("A", 0, 11.0, 3),  # later revision wins
        _bar("A", 5, 10.0, 6),
        _bar("A", 5, 10.0, 9, high=8.0, low=9.0),  # newest revision invalid: key removed
        _bar("A", 10, -1.0, 11),
        _bar("A", 10, -1.0, 11),  # exact copy
    ]
    clean, quarantine = split_valid(resolve_revisions(spark.createDataFrame(rows, BARS)))
    got = clean.collect()
    assert len(got) == 1 and got[0]["close"] == 11.0
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["high_below_low", "nonpositive_price"]


def test_merge_equals_ingest_in_any_split(spark):
    rows = [_bar("A", m % 20, 10.0 + m, m + 1, ) for m in range(20)]
    rows += [_bar("A", 3, 50.0, 25), _bar("A", 4, 9.0, 26, high=1.0, low=2.0), _bar("B=X", 1, 3.0, 27)]
    df = spark.createDataFrame(rows, BARS)
    whole_clean, whole_q = split_valid(resolve_revisions(df))
    empty = spark.createDataFrame([], BARS)
    empty_q = spark.createDataFrame([], T.StructType(list(BARS.fields) + [T.StructField("reason", T.StringType())]))
    first = df.where(F.col("received_at") < T0.replace(minute=30 + 12))
    second = df.where(F.col("received_at") >= T0.replace(minute=30 + 12))
    s1, q1 = storage.merge_batch(empty, empty_q, first)
    s2, q2 = storage.merge_batch(s1, q1, second)
    s3, q3 = storage.merge_batch(s2, q2, second)  # replayed batch
    cols = [f.name for f in BARS.fields]
    assert_same_rows(s3.select(*cols).toPandas(), whole_clean.select(*cols).toPandas(), ["symbol", "ts"])
    assert q3.count() == whole_q.count()


def test_metrics_table_idempotent_batches(spark, scratch):
    table = MetricsTable(spark, os.path.join(scratch, "metrics"))
    table.recreate()
    rows = spark.createDataFrame([(T0, 0.5, 2, 0.0), (T0, None, None, 0.1)],
                                 "metric_ts timestamp, prediction_drift double, num_drifted_columns int, "
                                 "share_missing_values double")
    table.append(rows, 1)
    table.append(rows, 1)
    table.append(rows, 2)
    assert table.read().count() == 4
    table.recreate()
    assert table.read().count() == 0


def test_model_store_load_by_name_and_version(spark, scratch):
    store = LinearModelStore(spark, os.path.join(scratch, "models"))
    models = spark.createDataFrame(
        [("m", 1, "ridge", "r1", ["a"], [2.0], 1.0), ("m", 2, "ols", "r2", ["a"], [3.0], 0.0)],
        "name string, version int, family string, run_id string, features array<string>, "
        "coefficients array<double>, intercept double",
    )
    store.save(models)
    assert store.load("m", 2).first()["coefficients"] == [3.0]
    with pytest.raises(ModelNotFound):
        store.load("m", 3)


def test_schema_check_fails_on_mistyped_column(spark, scratch):
    path = os.path.join(scratch, "bad.parquet")
    spark.createDataFrame([("A", "x")], "symbol string, ts string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_typed(spark, path, BARS, "bars")


def test_metrics_table_rerun_of_a_day_replaces_it(spark, scratch):
    table = MetricsTable(spark, os.path.join(scratch, "daily"))
    table.recreate()
    schema = "metric_ts timestamp, prediction_drift double, num_drifted_columns int, share_missing_values double"
    day1 = T0.replace(hour=0, minute=0)
    first = spark.createDataFrame([(day1, 0.5, 2, 0.0), (day1.replace(day=3), 0.7, 1, 0.1)], schema)
    table.replace_periods(first)
    again = spark.createDataFrame([(day1, 0.9, 4, 0.2)], schema)
    table.replace_periods(again)
    rows = {r["metric_ts"].day: r for r in table.read().collect()}
    assert sorted(rows) == [2, 3]
    assert rows[2]["prediction_drift"] == 0.9 and rows[3]["prediction_drift"] == 0.7


def test_late_bars_are_looked_for_in_the_feed_once(spark, small_dir, monkeypatch):
    reads = []
    monkeypatch.setattr(storage, "upsert_bars", lambda spark, batch, path, f=storage.upsert_bars: reads.append(
        any("/bars.parquet" in file for file in batch.inputFiles())) or f(spark, batch, path))
    merged = storage.merge_late_bars(spark, small_dir, merges=2)
    assert reads == [True, False, False]
    whole = storage.ingest_bars(spark, small_dir)
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.select(*merged.columns).collect()))
