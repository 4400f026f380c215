"""Per-symbol indicator state for streams.

The batch indicators are window functions and exponential averages over the bar
series.  A stream sees the series in parts, so each symbol keeps what those
definitions look back on: its last 20 bars, the carried price for returns, the
three exponential averages with the rows since their last value, and the latest
complete forecast.  Each part is then computed with whole-array operations.

``ForecastKeeper`` holds this in the typed state of a streaming query, and a timer
removes the state of a symbol that gets no more bars.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tickwise.config import ATR_PERIOD, BAND_WIDTH, MACD_SPANS, SMA_WINDOW
from tickwise.operators.indicators import ema_path

TAIL_ROWS = max(SMA_WINDOW, ATR_PERIOD + 1)


@dataclass
class Ema:
    """An exponential average that continues where the previous part of the series ended."""

    span: float
    value: float | None = None
    gap: int = 0

    def extend(self, x: np.ndarray) -> np.ndarray:
        """The average at each row of ``x`` (NaN where missing); the last one is kept."""
        rows = np.arange(len(x))
        if self.value is None:
            path = ema_path(x, rows, self.span)
        else:  # the kept average stands for the row of its last present value
            path = ema_path(np.r_[self.value, x], np.r_[-1 - self.gap, rows], self.span)[1:]
        present = np.flatnonzero(~np.isnan(x))
        if len(present):
            self.value, self.gap = float(path[-1]), int(len(x) - 1 - present[-1])
        elif self.value is not None:
            self.gap += len(x)
        return path


def _frames(x: np.ndarray, rows: int) -> np.ndarray:
    """For each row, the last ``rows`` values up to it; NaN before the start."""
    return sliding_window_view(np.r_[np.full(rows - 1, np.nan), x], rows)


@dataclass
class SymbolState:
    last_ts: int | None = None
    dropped: int = 0
    tail: list = field(default_factory=list)  # high, low, close and adjusted close of the last bars
    carried: float | None = None
    fast: Ema = field(default_factory=lambda: Ema(MACD_SPANS[0]))
    slow: Ema = field(default_factory=lambda: Ema(MACD_SPANS[1]))
    signal: Ema = field(default_factory=lambda: Ema(MACD_SPANS[2]))
    forecast_ts: int | None = None
    forecast: float | None = None

    def summary(self) -> tuple:
        """All but the last bars, in the order of ``SUMMARY``."""
        averages = [x for ema in (self.fast, self.slow, self.signal) for x in (ema.value, ema.gap)]
        return (self.last_ts, self.dropped, self.carried, *averages, self.forecast_ts, self.forecast)

    @classmethod
    def restored(cls, summary: tuple, tail: list) -> "SymbolState":
        last_ts, dropped, carried, fast, fast_gap, slow, slow_gap, signal, signal_gap, forecast_ts, forecast = summary
        return cls(last_ts, dropped, tail, carried, Ema(MACD_SPANS[0], fast, fast_gap), Ema(MACD_SPANS[1], slow, slow_gap),
                   Ema(MACD_SPANS[2], signal, signal_gap), forecast_ts, forecast)

    def accept(self, ts: np.ndarray) -> np.ndarray:
        """Which bars, in order of arrival, are later than every bar before them; the others are counted."""
        if not len(ts):
            return np.zeros(0, bool)
        first = ts[0] - 1 if self.last_ts is None else self.last_ts
        latest = np.maximum.accumulate(np.r_[first, ts])
        accepted = ts > latest[:-1]
        self.last_ts = int(latest[-1])
        self.dropped += int((~accepted).sum())
        return accepted

    def features(self, bars: np.ndarray) -> dict[str, np.ndarray]:
        """The model features of accepted bars; ``bars`` has columns high, low, close and adjusted close."""
        known = len(self.tail)
        series = np.vstack([np.array(self.tail, dtype=float).reshape(known, 4), bars])
        self.tail = series[-TAIL_ROWS:].tolist()
        high, low, close, price = series.T
        with np.errstate(all="ignore"):
            frames = _frames(price, SMA_WINDOW)[known:]
            count = (~np.isnan(frames)).sum(axis=1)
            sma = np.nansum(frames, axis=1) / count
            spread = np.sqrt(np.nansum((frames - sma[:, None]) ** 2, axis=1) / (count - 1))
            before = np.r_[np.nan, close[:-1]]
            true_range = np.fmax(high - low, np.fmax(np.abs(high - before), np.abs(low - before)))
            atr = _frames(true_range, ATR_PERIOD)[known:].mean(axis=1)

            x = price[known:]
            held = np.r_[np.nan if self.carried is None else self.carried, x]
            at = np.maximum.accumulate(np.where(np.isnan(held), 0, np.arange(len(held))))
            held = held[at]
            change = np.where(held[:-1] == 0, np.nan, held[1:] / held[:-1] - 1) * 100
            self.carried = None if np.isnan(held[-1]) else float(held[-1])

            line = self.fast.extend(x) - self.slow.extend(x)
            signal = self.signal.extend(line)
        return {"atr": atr, "macd_line": line, "signal_line": signal, "macd_hist": line - signal, "return_pct": change,
                "upper_band": sma + BAND_WIDTH * spread, "lower_band": sma - BAND_WIDTH * spread, "sma": sma}

    def advance(self, ts: np.ndarray, bars: np.ndarray, coefficients, intercept: float, names) -> None:
        """Take in accepted bars and keep the forecast of the latest complete one."""
        features = self.features(bars)
        complete = np.flatnonzero(~np.isnan(np.column_stack([bars[:, 3], *features.values()])).any(axis=1))
        if len(complete):
            last = complete[-1]
            self.forecast_ts = int(ts[last])
            self.forecast = float(intercept + sum(w * features[n][last] for w, n in zip(coefficients, names)))


SUMMARY = ("last_ts bigint, dropped bigint, carried double, fast double, fast_gap bigint, slow double, slow_gap bigint, "
           "signal double, signal_gap bigint, forecast_ts bigint, forecast double")
TAIL = "high double, low double, close double, adj_close double"
FORECASTS = "symbol string, ts timestamp, price double, dropped_bars bigint"


def _micros(series: pd.Series) -> pd.Series:
    s = pd.to_datetime(series)
    if s.dt.tz is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return (s - pd.Timestamp("1970-01-01")) // pd.Timedelta(microseconds=1)


class ForecastKeeper(StatefulProcessor):
    """Accepts in-order bars of a symbol, drops and counts the rest, and gives the newest forecast.

    A symbol that got no bar for ``idle_ms`` milliseconds is taken as delisted and its state is
    removed.  If it comes back, its series starts anew.
    """

    def __init__(self, coefficients: list[float], intercept: float, names: list[str], idle_ms: int):
        self.model = coefficients, intercept, names
        self.idle_ms = idle_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.summary = handle.getValueState("summary", SUMMARY)
        self.tail = handle.getListState("tail", TAIL)
        self.expiry = handle.getValueState("expiry", "at bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = self.summary.get()
        state = SymbolState() if known is None else SymbolState.restored(tuple(known), [list(bar) for bar in self.tail.get()])
        bars = pd.concat(list(rows))
        bars = bars.assign(_r=_micros(bars["received_at"]), _t=_micros(bars["ts"])).sort_values(["_r", "_t"])
        bars = bars[state.accept(bars["_t"].to_numpy())]
        if len(bars):
            prices = bars[["high", "low", "close", "adj_close"]].to_numpy(dtype=float, na_value=np.nan)
            state.advance(bars["_t"].to_numpy(), prices, *self.model)
            self.tail.put([tuple(bar) for bar in state.tail])
        self.summary.update(state.summary())
        self.postpone(timerValues.getCurrentProcessingTimeInMs() + self.idle_ms)
        ts = None if state.forecast_ts is None else pd.Timestamp(state.forecast_ts, unit="us")
        yield pd.DataFrame({"symbol": [key[0]], "ts": pd.Series([ts], dtype="datetime64[us]"),
                            "price": pd.Series([state.forecast], dtype=float), "dropped_bars": [state.dropped]})

    def postpone(self, at: int) -> None:
        """Move the symbol's only timer."""
        before = self.expiry.get()
        if before is not None:
            self.handle.deleteTimer(before[0])
        self.handle.registerTimer(at)
        self.expiry.update((at,))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        for state in (self.summary, self.tail, self.expiry):
            state.clear()
        return iter(())
