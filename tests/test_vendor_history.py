"""A bar store is brought up to date from a made-up vendor, once, whatever happens in between."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest

from tickwise.plans import vendor

AS_OF = datetime(2026, 5, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def made_up_vendor():
    """One bar a day since 100 days before AS_OF; the price tells the day, and "NONE" is unknown."""

    def ask(symbol: str, start: datetime, end: datetime) -> pa.Table:
        days = [] if symbol == "NONE" else [k for k in range(100, 0, -1) if start <= AS_OF - k * DAY < end]
        price = [float(k) for k in days]
        return pa.table([[AS_OF - k * DAY for k in days], *[price] * 5, [None] * len(days)], schema=vendor.ANSWER)

    return ask


def stored_days(spark, root: str) -> dict[str, dict[int, float]]:
    found: dict[str, dict[int, float]] = {}
    for r in vendor.read_history(spark, f"{root}/bars").selectExpr("symbol", "unix_seconds(ts) AS s", "close").collect():
        day = (int(AS_OF.timestamp()) - r["s"]) // 86400
        assert day not in found.setdefault(r["symbol"], {})
        found[r["symbol"]][day] = r["close"]
    return found


@pytest.fixture()
def root(spark, scratch):
    """A=X has bars up to ten days ago, the last with a price that was not final; OLD has one from long ago."""
    rows = [("A=X", AS_OF - k * DAY, *[float(k) if k > 10 else -1.0] * 5, None) for k in range(40, 9, -1)]
    rows.append(("OLD", AS_OF - 90 * DAY, *[90.0] * 5, None))
    vendor.merge_history(spark.createDataFrame(rows, vendor.STORED), f"{scratch}/bars")
    return scratch


def report(spark, root: str) -> dict[str, tuple]:
    symbols = spark.createDataFrame([("A=X",), ("NEW",), ("OLD",), ("NONE",)], "symbol string")
    rows = vendor.sync_history(spark, symbols, made_up_vendor(), root, AS_OF).selectExpr(
        "symbol", "timestampdiff(DAY, asked_from, asked_to) AS days", "fetched", "added", "stored", "last_ts IS NULL AS none").collect()
    return {r[0]: tuple(r[1:]) for r in rows}


EXPECTED = {"A=X": {k: float(k) for k in range(1, 41)}, "NEW": {k: float(k) for k in range(1, 61)},
            "OLD": {k: float(k) for k in [*range(1, 61), 90]}}


def test_only_the_missing_period_is_asked_for(spark, root):
    assert report(spark, root) == {"A=X": (10, 10, 9, 40, False), "NEW": (60, 60, 60, 60, False),
                                   "OLD": (60, 60, 60, 61, False), "NONE": (60, 0, 0, 0, True)}
    assert stored_days(spark, root) == EXPECTED
    again = report(spark, root)
    assert {s: (r[1], r[2]) for s, r in again.items()} == {"A=X": (1, 0), "NEW": (1, 0), "OLD": (1, 0), "NONE": (0, 0)}
    assert stored_days(spark, root) == EXPECTED


def test_a_stop_before_or_within_the_merge_leaves_no_gap(spark, root, monkeypatch):
    whole = vendor.merge_history

    def stopped(bars, path):
        whole(bars.where("month(ts) = 4"), path)  # only the newest month gets written
        raise RuntimeError("stopped")

    monkeypatch.setattr(vendor, "merge_history", stopped)
    with pytest.raises(RuntimeError):
        report(spark, root)
    monkeypatch.setattr(vendor, "merge_history", whole)
    report(spark, root)
    assert stored_days(spark, root) == EXPECTED
