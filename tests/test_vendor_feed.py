"""A made-up vendor read as a data source: at once, and as a stream that asks for each period once."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa

from tickwise.plans.vendor import ANSWER
from tickwise.session import ensure_checkpoint_dir, materialize, passing_tables, path_exists
from tickwise.streaming import vendor_feed

START = datetime(2026, 1, 30, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


def made_up_vendor(log: str):
    """One bar an hour whose price tells the hour; "NONE" is unknown.  Each call leaves an empty file in ``log``."""

    def ask(symbol: str, start: datetime, end: datetime) -> pa.Table:
        open(f"{log}/{symbol} {start:%m-%dT%H} {end:%m-%dT%H}", "x").close()  # fails if asked twice
        hours = [] if symbol == "NONE" else [k for k in range(200) if start <= START + k * HOUR < end]
        return pa.table([[START + k * HOUR for k in hours], *[[float(k) for k in hours]] * 5, [None] * len(hours)], schema=ANSWER)

    return ask


def hours(bars) -> list[tuple]:
    return sorted((r["symbol"], int(r["close"]), r["s"]) for r in bars.selectExpr("symbol", "close", "unix_seconds(ts) AS s").collect())


def expected(count: int) -> list[tuple]:
    return [(s, k, int((START + k * HOUR).timestamp())) for s in ("A", "B") for k in range(count)]


def test_periods_end_with_the_month():
    at = lambda month, day: int(datetime(2026, month, day, tzinfo=timezone.utc).timestamp())
    found = vendor_feed.periods(["A"], at(1, 30), at(3, 2))
    assert [(p.start, p.end) for p in found] == [(at(1, 30), at(2, 1)), (at(2, 1), at(3, 1)), (at(3, 1), at(3, 2))]
    assert vendor_feed.periods(["A"], at(3, 2), at(3, 2)) == vendor_feed.periods([], at(1, 1), at(2, 1)) == []
    many = vendor_feed.periods([str(k) for k in range(50)], at(1, 1), at(2, 1))
    assert [s for p in many for s in p.symbols] == [str(k) for k in range(50)] and len(many) == 3


def test_whole_period_at_once(spark, scratch):
    spark.dataSource.register(vendor_feed.bar_feed(made_up_vendor(scratch), ["A", "NONE", "B"]))
    bars = spark.read.format("vendor_bars").option("since", "2026-01-30").option("until", "2026-02-02T02:00+02:00").load()
    assert hours(bars) == expected(72)


def test_a_restarted_stream_asks_only_for_what_is_new(spark, scratch):
    log, root = f"{scratch}/log", f"{scratch}/run"
    os.makedirs(log)
    shared = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    for count in (60, 60, 72):
        bars = vendor_feed.stream_history(spark, ["A", "NONE", "B"], made_up_vendor(log), root, START, START + count * HOUR)
        assert hours(bars) == expected(count)
    assert sorted(n for n in os.listdir(log) if n[0] == "A") == ["A 01-30T00 02-01T00", "A 02-01T00 02-01T12", "A 02-01T12 02-02T00"]
    assert set(os.listdir(shared)) == before  # nothing stays but the store and the progress


def test_only_tables_made_within_the_block_go(spark):
    kept = materialize(spark.range(3), "kept")
    with passing_tables(spark):
        outer = materialize(spark.range(4), "outer")
        with passing_tables(spark):
            inner = materialize(spark.range(5), "inner").inputFiles()[0]
        assert not path_exists(spark, inner) and outer.count() == 4
    assert kept.count() == 3 and not path_exists(spark, outer.inputFiles()[0])
