"""Forecast requests answered from the bars visible at each request's arrival."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwise.config import FEATURES
from tickwise.operators import requests
from tickwise.operators.datasets import drop_incomplete, select_features
from tickwise.operators.indicators import indicator_features, latest_row, recent_features, short_series_features
from tickwise.operators.ordering import HALO
from tickwise.operators.requests import requests_over_bars, shared_windows
from tickwise.plans import serving
from tickwise.schemas import BARS, FORECAST_REQUESTS, MODEL_VERSIONS

T0 = datetime(2026, 3, 2, 14, 30, tzinfo=timezone.utc)


def _write_tables(spark, root):
    bars = []
    for i in range(40):
        ts = T0 + timedelta(minutes=5 * i)
        c = 100.0 + (i % 7) - (i % 3)
        bars.append(("AAA", ts, c, c + 1, c - 1, c, c, 100, ts + timedelta(minutes=5)))
    # a revision of bar 30 that arrives long after every request
    late = T0 + timedelta(minutes=5 * 30)
    bars.append(("AAA", late, 500.0, 501.0, 499.0, 500.0, 500.0, 100, T0 + timedelta(days=3)))
    spark.createDataFrame(bars, BARS).write.parquet(os.path.join(root, "bars.parquet"))
    coefs = [0.0] * 8
    coefs[FEATURES.index("sma")] = 1.0
    models = [("next_bar_price", 2, "Production", "ridge", "r2", FEATURES, coefs, 0.5, T0, None)]
    spark.createDataFrame(models, MODEL_VERSIONS).write.parquet(os.path.join(root, "model_versions.parquet"))
    # made-up request bodies: valid, padded lower case, unknown symbol, malformed
    reqs = [
        (1, T0 + timedelta(minutes=5 * 25 + 1), '{"Symbol": "AAA"}'),
        (2, T0 + timedelta(minutes=5 * 38 + 1), '{"Symbol": " aaa "}'),
        (3, T0 + timedelta(minutes=5 * 38 + 1), '{"Symbol": "ZZZ"}'),
        (4, T0 + timedelta(minutes=5 * 38 + 1), '{"Symbol": 7}'),
        (5, T0 + timedelta(minutes=5 * 5), '{"Symbol": "AAA"}'),
        (2, T0 + timedelta(minutes=5 * 38 + 1), '{"Symbol": " aaa "}'),
    ]
    spark.createDataFrame(reqs, FORECAST_REQUESTS).write.parquet(os.path.join(root, "forecast_requests.parquet"))
    return pd.DataFrame(bars, columns=[f.name for f in BARS.fields]), reqs


def _expected_price(spark, bars: pd.DataFrame, t) -> float | None:
    visible = bars[(bars.received_at <= t) & (bars.ts >= t - timedelta(days=60))]
    visible = visible.sort_values("received_at").drop_duplicates(["symbol", "ts"], keep="last")
    if visible.empty:
        return None
    df = spark.createDataFrame(visible.drop(columns=["received_at"]))
    complete = drop_incomplete(select_features(indicator_features(df)))
    row = latest_row(complete, ["sma"]).first()
    return None if row is None else round(row["sma"] + 0.5, 5)


def test_answers(spark, scratch):
    bars, reqs = _write_tables(spark, scratch)
    out = {r["request_id"]: r for r in serving.answer_forecast_requests(spark, scratch).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    assert all(r["model_version"] == 2 for r in out.values())
    for rid in (1, 2):
        t = [q[1] for q in reqs if q[0] == rid][0]
        assert out[rid]["status"] == "ok" and out[rid]["symbol"] == "AAA"
        assert out[rid]["price"] == pytest.approx(_expected_price(spark, bars, t), abs=1e-9)
    assert out[3]["status"] == "unknown" and out[3]["price"] is None
    assert out[4]["status"] == "invalid" and out[4]["symbol"] is None
    assert out[5]["status"] == "unknown"  # too few bars for a complete row yet


def test_replies_and_quarantine_are_stored(spark, scratch):
    _write_tables(spark, scratch)
    serving.answer_forecast_requests(spark, scratch, path=f"{scratch}/out")
    replies = {r["request_id"]: json.loads(r["response"]) for r in spark.read.parquet(f"{scratch}/out/responses").collect()}
    assert sorted(replies) == [1, 2, 3, 4, 5]
    assert replies[3] == {"price": None, "model_version": 2} and replies[1]["price"] > 0
    (bad,) = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert (bad["request_id"], bad["reason"], bad["body"]) == (4, "symbol_not_a_string", '{"Symbol": 7}')


def test_requests_that_see_the_same_bars_share_a_leader(spark):
    def at(minutes):
        return T0 + timedelta(days=60, minutes=minutes)

    bars = spark.createDataFrame(
        [("AAA", T0 + timedelta(minutes=30), T0 + timedelta(minutes=31)), ("AAA", T0 + timedelta(days=1), at(10)), ("BBB", T0, at(0))],
        "symbol string, ts timestamp, received_at timestamp",
    )
    asked = [(1, "AAA", at(5)), (2, "AAA", at(9)), (3, "AAA", at(10)), (4, "AAA", at(30)), (5, "AAA", at(31)),
             (6, "AAA", at(40)), (7, "BBB", at(0)), (8, "CCC", at(5))]
    requests = spark.createDataFrame(asked, "request_id long, symbol string, received_at timestamp")
    found = {r["request_id"]: r["leader"] for r in shared_windows(requests, bars).collect()}
    # a delivery at minute 10 and a bar that leaves the lookback after minute 30 change what is seen
    assert found == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7}


def test_bars_dated_ahead_and_long_histories(spark, monkeypatch):
    """One made-up symbol over 12 days: bars dated after the request's day count once they arrived, and a
    shortened history gives the same features, also where the latest complete bar is old."""
    rng = np.random.default_rng(3)
    rows = []
    for day in range(12):
        for i in range(60):
            ts = T0 + timedelta(days=day, minutes=5 * i)
            c = 100 + float(rng.normal())
            came = timedelta(days=2) if rng.random() < 0.03 else timedelta(minutes=5)
            missing = day in (9, 10) or rng.random() < 0.02  # no complete bar on two days
            rows.append(("AAA", ts, c, c + 1, c - 1, c, None if missing else c, 100, ts + came))
    ahead = T0 + timedelta(days=5, hours=12)  # dated the next day, delivered before midnight
    rows.append(("AAA", ahead, 300.0, 301.0, 299.0, 300.0, 300.0, 100, T0 + timedelta(days=5, hours=9)))
    bars = spark.createDataFrame(rows, BARS)
    asked = [(k, "AAA", T0 + timedelta(days=d, hours=9, minutes=5)) for k, d in enumerate((1, 5, 7, 8, 10, 11))]
    days = requests.window_days(spark.createDataFrame(asked, "request_id long, symbol string, received_at timestamp"), bars, warm_rows=100)
    assert {r["request_id"] for r in days.where("warm_day is not null").collect()} == {1, 2, 3, 4, 5}
    found = requests.window_bars(days, bars).where("close = 300").select("request_id").collect()
    assert {r["request_id"] for r in found} == {1, 2, 3}  # it came just before request 1; later ones start after it

    monkeypatch.setattr(requests, "parse_requests", lambda rows: rows.withColumns({"reason": F.lit(None).cast("string"), "rejected_body": F.lit(None).cast("string")}))
    monkeypatch.setattr(requests.window_days, "__defaults__", (60, 400))
    read = []
    monkeypatch.setattr(requests, "window_bars", lambda r, *a, f=requests.window_bars: read.append(r.count()) or f(r, *a))
    found = requests.requests_over_bars(spark.createDataFrame(asked, "request_id long, symbol string, received_at timestamp"), bars, F.col("macd_hist") + F.col("sma"), 2)
    for r in found.collect():
        seen = spark.createDataFrame([tuple(v)[:8] for v in rows if v[8] <= asked[r["request_id"]][2]], BARS.fieldNames()[:8])
        complete = drop_incomplete(select_features(indicator_features(seen)))
        want = latest_row(complete, ["macd_hist", "sma"]).first()
        assert r["price"] == pytest.approx(round(want["macd_hist"] + want["sma"], 5), abs=1.1e-5)
    assert read == [6, 1]  # request 4 finds no complete bar in the days it first reads


def test_features_of_the_last_bars_equal_those_of_all(spark):
    """Made-up series with gaps: short, long, and without a price among its last 60 rows."""
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rng = np.random.default_rng(5)
    rows = []
    for name, size, silent in (("short", 12, 0), ("long", 300, 0), ("silent", 200, 60)):
        for k in range(size):
            price = None if k >= size - silent and k < size - 2 or rng.random() < 0.1 else float(100 + rng.normal())
            rows.append((name, start + timedelta(minutes=5 * k), 102.0 + k % 3, 98.0 - k % 2, 100.0 + k % 5, price))
    series = spark.createDataFrame(rows, "symbol string, ts timestamp, high double, low double, close double, adj_close double").repartition(3)
    whole = short_series_features(series).toPandas().sort_values(["symbol", "ts"]).groupby("symbol").tail(20).reset_index(drop=True)
    found = recent_features(series).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(found, whole, check_exact=True)


def test_a_complete_bar_before_many_broken_ones_is_found(spark):
    """Made-up bars; the last 50 have no price, so the forecast comes from the last one before whose features are there."""
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    bars = [("A", start + timedelta(minutes=5 * k), 102.0, 98.0, 100.0, 100.0 + k if k < 50 else None, start + timedelta(minutes=5 * k + 1)) for k in range(100)]
    bars = spark.createDataFrame(bars, "symbol string, ts timestamp, high double, low double, close double, adj_close double, received_at timestamp")
    asked = spark.createDataFrame([(1, start + timedelta(days=1), '{"Symbol": "A"}')], "request_id long, received_at timestamp, body string")
    wanted = latest_row(drop_incomplete(short_series_features(bars.drop("received_at"))), ["sma"]).first()
    found = requests_over_bars(asked, bars, F.col("sma"), 1).collect()
    assert wanted["ts"].replace(tzinfo=timezone.utc) < start + timedelta(minutes=5 * 80) and [(r["status"], r["price"]) for r in found] == [("ok", wanted["sma"])]


def test_a_busy_symbol_is_shared_out_and_few_rows_leave_its_tasks(spark, monkeypatch):
    """Made-up bars, some revised, and many requests of one symbol: however these are dealt to tasks, each request
    brings only the rows that its last features need, in the latest version it could see."""
    monkeypatch.setattr(requests, "GROUP_REQUESTS", 4)
    rows = [("AAA", T0 + timedelta(minutes=5 * k), 100.0 + k, T0 + timedelta(minutes=5 * k + 5)) for k in range(200)]
    rows += [("AAA", ts, price + 1000, came + timedelta(hours=1)) for _, ts, price, came in rows[::7]]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, adj_close double, received_at timestamp")
    asked = [(k, "AAA", T0 + timedelta(minutes=31 * k), 0) for k in range(40)]
    found = requests.window_bars(spark.createDataFrame(asked, "request_id long, symbol string, received_at timestamp, first_day long"), bars, recent=5).toPandas()
    assert found.groupby("request_id").size().max() <= 26
    for k, _, at, _ in asked[1:]:
        seen = {ts: price for _, ts, price, came in sorted(rows, key=lambda row: row[3]) if came <= at}
        want = [seen[ts] for ts in sorted(seen)][-5:]
        part = found[(found.request_id == k) & ~found[HALO]].sort_values("ts")
        assert part.adj_close.tolist() == want
