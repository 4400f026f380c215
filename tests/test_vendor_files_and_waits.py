"""Vendor bar files, waiting times, and stores that rewrite only what a batch touches."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta, timezone
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators import drift
from tickwise.operators.requests import waiting_times
from tickwise.plans import storage
from tickwise.schemas import BARS
from tickwise.sources.store import MetricsTable
from tickwise.sources.tables import read_bar_csv

T0 = datetime(2026, 3, 2, 14, 30, tzinfo=timezone.utc)
HEADER = "Datetime,Open,High,Low,Close,Adj Close,Volume"


def write_lines(path, *lines):
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("\n".join(lines) + "\n")


def test_vendor_files(spark, scratch):
    write_lines(f"{scratch}/005930_5m.csv", HEADER, "2026-03-02 09:30:00.250000-05:00,1,2,0.5,1.1,,7")
    write_lines(f"{scratch}/EURUSD=X.csv", HEADER, "2026-03-02 14:30:00+00:00,1,2,0.5,1.1,1.2,")
    write_lines(f"{scratch}/A B%20c-USD_5m.csv", HEADER)
    rows = {r["symbol"]: r for r in read_bar_csv(spark, scratch).collect()}
    assert sorted(rows) == ["005930", "EURUSD=X"]
    seconds = {s: r["ts"].timestamp() - T0.timestamp() for s, r in rows.items()}
    assert seconds == {"005930": 0.25, "EURUSD=X": 0}
    assert tuple(rows["005930"])[2:] == (1.0, 2.0, 0.5, 1.1, None, 7) and rows["EURUSD=X"]["volume"] is None


@pytest.mark.parametrize("header, row", [
    ("Datetime,Open,High,Low,Close,Volume", "2026-03-02 09:30:00-05:00,1,2,0.5,1.1,7"),
    (HEADER + ",Dividends", "2026-03-02 09:30:00-05:00,1,2,0.5,1.1,1,7,0"),
    (HEADER.replace("Open", "Opening"), "2026-03-02 09:30:00-05:00,1,2,0.5,1.1,1,7"),
    (HEADER, "2026-03-02 09:30:00-05:00,one,2,0.5,1.1,1,7"),
])
def test_a_vendor_file_of_another_form_fails(spark, scratch, header, row):
    write_lines(f"{scratch}/AAAAA_5m.csv", HEADER)
    write_lines(f"{scratch}/BBBBB_5m.csv", header, row)
    with pytest.raises(Exception, match="(?i)csv|malformed|header"):
        read_bar_csv(spark, scratch).select("symbol", "open").collect()


def test_waiting_times_match_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    day = 86_400
    bars = [(s, int(t) * 300, int(t) * 300 + int(rng.integers(0, 9000))) for s in "AB" for t in rng.integers(0, 200, 150)]
    bars += [("A", -80 * day, -80 * day), ("A", -60 * day, 0), ("C", 0, 5)]
    asked = [(s, int(t)) for s in "AB" for t in rng.integers(0, 70_000, 40)] + [("A", 0), ("D", 9)]
    want = {}
    for s in "ABC":
        deliveries = {b for b in bars if b[0] == s}
        waits = []
        for _, ts, arrived in deliveries:
            later = [a for _, t, a in deliveries if t == ts and a > arrived]
            uses = [t for q, t in asked if q == s and t >= arrived and t - ts <= 60 * day and not any(a <= t for a in later)]
            waits += [min(uses) - arrived] if uses else []
        want[s] = (len(deliveries), len(waits), *((min(waits), median(waits), max(waits)) if waits else [None] * 3))
    at = lambda seconds: T0 + timedelta(seconds=seconds)
    found = waiting_times(
        spark.createDataFrame([(s, at(t), at(a)) for s, t, a in bars], "symbol string, ts timestamp, received_at timestamp"),
        spark.createDataFrame([(s, at(t)) for s, t in asked], "symbol string, received_at timestamp"),
    )
    assert {r["symbol"]: tuple(r)[1:] for r in found.collect()} == want


def test_a_merge_rewrites_only_the_months_it_touches(spark, scratch):
    def bar(symbol, ts, received):
        return (symbol, ts, *[5.0] * 5, 1, received)

    def files():
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{scratch}/ledger/*/*/*.parquet")}

    april = T0 + timedelta(days=40)
    first = [bar(s, t + timedelta(minutes=5 * k), t) for s in ("AAA", "005930") for t in (T0, april) for k in range(50)]
    storage.create_ledger(spark, f"{scratch}/ledger")
    storage.upsert_bars(spark, spark.createDataFrame(first, BARS).repartition(8), f"{scratch}/ledger")
    before = files()
    assert len(before) == 4
    storage.upsert_bars(spark, spark.createDataFrame([bar("005930", april, april + timedelta(days=1))], BARS), f"{scratch}/ledger")
    after = files()
    assert len(after) == 4 and len(before.items() & after.items()) == 3
    assert storage.ledger_store(spark, f"{scratch}/ledger").count() == 200


def test_report_batches_share_a_folder_per_day(spark, small_dir, scratch):
    stored = storage.write_metrics(spark, small_dir, path=scratch)
    wanted = spark.read.parquet(f"{small_dir}/monitor_metrics.parquet").select(stored.columns)
    assert stored.exceptAll(wanted).count() == wanted.exceptAll(stored).count() == 0
    days = wanted.select(F.to_date("metric_ts")).distinct().count()
    assert len(glob.glob(f"{scratch}/day=*/*.parquet")) == days
    table = MetricsTable(spark, scratch)
    table.append(wanted.limit(5), "again")
    table.append(wanted.limit(5), "again")
    assert table.read().count() == wanted.count() + 5


def test_many_buckets_keep_the_order_of_values(spark):
    values = spark.createDataFrame([("k", float(v), 1) for v in np.random.default_rng(1).permutation(3000)], "key string, v double, n long")
    sums = drift.running_sums(values, ["key"], "v", ["n"], buckets=70 * drift.CDF_BUCKETS)
    assert all(r["run_n"] == r["v"] + 1 for r in sums.collect())
