"""Bar-level operators: the clean bar series, resampling of ticks, validation, history slices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.config import BAR_COLUMNS, PRICE_COLUMNS
from tickwise.functions.columns import is_missing, nan_to_null
from tickwise.operators.ordering import latest_by

BAR_STORE_COLUMNS = BAR_COLUMNS + ["received_at"]
FIVE_MINUTES_MICROS = 300 * 1_000_000


def bar_series(bars: DataFrame, keep_received: bool = False, columns: list[str] | None = None) -> DataFrame:
    """One row per (symbol, ts): the revision with the latest ``received_at``, NaN as NULL.

    Exact copies collapse; the aggregation is partial (map-side), so duplicates
    never cross the network twice.  ``columns`` limits the value columns carried
    (and so read from storage) to those a job needs.
    """
    values = [c for c in BAR_COLUMNS if c not in ("symbol", "ts") and (columns is None or c in columns)]
    cols = values + ["received_at"]
    latest = latest_by(bars, ["symbol", "ts"], "received_at", cols)
    latest = latest.withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS if c in values})
    out = ["symbol", "ts", *values] + (["received_at"] if keep_received else [])
    return latest.select(*out)


def visible_at(bars: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Bars whose delivery happened at or before ``as_of``."""
    t = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return bars.where(F.col("received_at") <= t)


def recent_history(
    bars: DataFrame,
    as_of: datetime,
    lookback_days: int = 60,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """The last ``lookback_days`` of bars known at ``as_of``, for the chosen symbols.

    Filters on ``symbol`` and ``received_at`` reach the Parquet scan; the revision
    resolution then sees only the rows that were visible at that time.
    """
    t = F.lit(as_of).cast("timestamp")
    d = visible_at(bars, t).where(F.col("ts").between(t - F.expr(f"INTERVAL {int(lookback_days)} DAYS"), t))
    if symbols is not None:
        d = d.where(F.col("symbol").isin(list(symbols)))
    return bar_series(d)


def floor_to_window(ts: Column, window_micros: int = FIVE_MINUTES_MICROS) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(window_micros)))


def kept_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct tick_ids with a real price and not cancelled."""
    t = ticks.dropDuplicates(["tick_id"])
    return t.where(~is_missing("price") & ~F.coalesce(F.col("trade_flag") == "cancel", F.lit(False)))


def resample_bars(ticks: DataFrame, window_micros: int = FIVE_MINUTES_MICROS) -> DataFrame:
    """OHLCV bars per (symbol, window) from trade prints.

    open/close are the prices of the first/last tick by (ts, tick_id).  The group
    key includes the window, so a heavily traded symbol spreads over many tasks,
    and every aggregate is partial (map-side) before the shuffle.
    """
    t = kept_ticks(ticks).withColumn("_w", floor_to_window(F.col("ts"), window_micros))
    order = F.struct(F.col("ts"), F.col("tick_id"))
    bars = t.groupBy("symbol", "_w").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("long").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return bars.select(
        "symbol",
        F.col("_w").alias("ts"),
        "open",
        "high",
        "low",
        "close",
        F.col("close").alias("adj_close"),
        "volume",
        "ticks",
    )


def invalid_reason(prefix: str = "") -> Column:
    """Why a bar may not enter the store, or NULL when it is valid.

    High below low (both present), or any present price zero or negative.  NULL
    prices and volume are allowed.
    """
    nonpositive = F.lit(False)
    for p in PRICE_COLUMNS:
        nonpositive = nonpositive | F.coalesce(F.col(prefix + p) <= 0, F.lit(False))
    high_below_low = F.coalesce(F.col(prefix + "high") < F.col(prefix + "low"), F.lit(False))
    return (
        F.when(high_below_low, F.lit("high_below_low"))
        .when(nonpositive, F.lit("nonpositive_price"))
    )


def resolve_revisions(bars: DataFrame) -> DataFrame:
    """Latest received row per (symbol, ts), NaN as NULL, with its ``reason`` if invalid."""
    latest = bar_series(bars, keep_received=True)
    return latest.withColumn("reason", invalid_reason())


def split_valid(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean bars, quarantined bars with a reason) from ``resolve_revisions`` output."""
    clean = resolved.where(F.col("reason").isNull()).select(*BAR_STORE_COLUMNS)
    quarantine = resolved.where(F.col("reason").isNotNull()).select(*BAR_STORE_COLUMNS, "reason")
    return clean, quarantine
