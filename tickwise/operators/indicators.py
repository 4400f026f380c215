"""Technical indicators over bar series, per symbol, in row order.

Frames count rows, not time, so nights and weekends have no effect.  The plan:

1. number each symbol's rows (``ordering.number_rows``);
2. cut them into chunks of ``chunk_rows`` present prices, each with a halo of
   the rows just before it (``ordering.chunk_with_halo``);
3. rolling frames (moving average, deviation, true range, ATR, returns) are
   built-in window functions over (symbol, chunk);
4. exponential averages, a recurrence no window function expresses, run in a
   grouped Pandas UDF over the same (symbol, chunk) groups as a vectorised
   affine prefix scan.  The halo is long enough that the seed's weight
   underflows to exactly zero before the chunk starts, so every chunk reproduces
   the single-pass result.

Group sizes are bounded by ``chunk_rows`` present prices plus the halo, whatever
the skew between symbols.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.config import ATR_PERIOD, BAND_WIDTH, CHUNK_PRESENT_ROWS, EMA_SPAN, FEATURES, MACD_SPANS, SMA_WINDOW
from tickwise.operators.ordering import (
    CHUNK,
    HALO,
    PN,
    RN,
    chunk_with_halo,
    chunk_window,
    ema_warmup_rows,
    latest_by,
    number_rows,
)

RECENT_ROWS = 20  # of a series, in which its latest complete row mostly is
RECURRENCES = ["macd_line", "signal_line", "macd_hist"]


# --------------------------------------------------------------------------- kernels


def affine_prefix(c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Apply maps e -> c[i] * e + d[i] in order from e = 0; return every intermediate e.

    Hillis-Steele doubling: log2(n) vectorised passes, each composing a map with
    the one ``step`` places earlier.  Composition only multiplies factors in
    [0, 1], so nothing overflows on long series.
    """
    c = np.array(c, dtype=float, copy=True)
    d = np.array(d, dtype=float, copy=True)
    step = 1
    n = len(c)
    while step < n:
        d[step:] = c[step:] * d[:-step] + d[step:]
        c[step:] = c[step:] * c[:-step]
        step *= 2
    return d


def ema_path(x: np.ndarray, rn: np.ndarray, span: float) -> np.ndarray:
    """Exponential moving average with the bar-series gap rule, for rows in order.

    ``x`` holds NaN for missing values and ``rn`` the row numbers.  The average
    starts at the first present value; a missing value keeps the previous
    average; a present value after g missing rows gives
    ``(w * e + a * x) / (w + a)`` with ``w = (1 - a) ** (g + 1)``.
    """
    a = 2.0 / (span + 1.0)
    n = len(x)
    out = np.full(n, np.nan)
    present = ~np.isnan(x)
    idx = np.flatnonzero(present)
    if len(idx) == 0:
        return out
    xp = x[idx]
    gaps = np.zeros(len(idx))
    gaps[1:] = (rn[idx[1:]] - rn[idx[:-1]] - 1).astype(float)
    w = np.power(1.0 - a, gaps + 1.0)
    c = w / (w + a)
    d = a * xp / (w + a)
    c[0] = 0.0
    d[0] = xp[0]
    e = affine_prefix(c, d)
    latest = np.cumsum(present) - 1
    seen = latest >= 0
    out[seen] = e[latest[seen]]
    return out


def macd_paths(x: np.ndarray, rn: np.ndarray, spans: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """MACD line, signal line and histogram for rows in order."""
    fast, slow, sig = spans
    line = ema_path(x, rn, fast) - ema_path(x, rn, slow)
    signal = ema_path(line, rn, sig)
    return line, signal, line - signal


# --------------------------------------------------------------------------- plan pieces


def prepare_chunks(series: DataFrame, price: str, halo: int, chunk_rows: int) -> DataFrame:
    numbered = number_rows(series, "symbol", "ts", present=price)
    return chunk_with_halo(numbered, PN, chunk_rows, halo)


def with_rolling(
    chunks: DataFrame,
    price: str = "adj_close",
    window: int = SMA_WINDOW,
    width: float = BAND_WIDTH,
    period: int = ATR_PERIOD,
) -> DataFrame:
    """Moving average, sample deviation, bands, true range, ATR and return, by window functions."""
    w = chunk_window("symbol")
    frame = w.rowsBetween(-(window - 1), 0)
    atr_frame = w.rowsBetween(-(period - 1), 0)
    x = F.col(price)
    prev_close = F.lag("close", 1).over(w)
    tr = F.greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - F.col("_pc")),
        F.abs(F.col("low") - F.col("_pc")),
    )
    carried_prev = F.last(x, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    d = chunks.withColumns(
        {
            "sma": F.avg(x).over(frame),
            "rolling_std": F.stddev_samp(x).over(frame),
            "_pc": prev_close,
            "_prev": carried_prev,
        }
    )
    d = d.withColumn("true_range", tr)
    d = d.withColumns(
        {
            "atr": F.when(F.count("true_range").over(atr_frame) == period, F.avg("true_range").over(atr_frame)),
            "upper_band": F.col("sma") + F.lit(width) * F.col("rolling_std"),
            "lower_band": F.col("sma") - F.lit(width) * F.col("rolling_std"),
            "return_pct": (F.try_divide(F.coalesce(x, F.col("_prev")), F.col("_prev")) - F.lit(1.0)) * F.lit(100.0),
        }
    )
    return d.drop("_pc", "_prev")


def with_recurrences(chunks: DataFrame, price: str = "adj_close", spans: tuple[int, int, int] | None = MACD_SPANS,
                     ema_span: float | None = None) -> DataFrame:
    """Add MACD columns (and/or ``ema``) with a grouped Pandas UDF per (symbol, chunk); drops halo rows."""
    extra: list[str] = []
    if ema_span is not None:
        extra.append("ema")
    if spans is not None:
        extra += ["macd_line", "signal_line", "macd_hist"]
    schema = T.StructType(list(chunks.schema.fields) + [T.StructField(c, T.DoubleType()) for c in extra])
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(RN, kind="stable")
        x = pdf[price].to_numpy(dtype=float, na_value=np.nan)
        rn = pdf[RN].to_numpy(dtype=np.int64)
        if ema_span is not None:
            pdf["ema"] = ema_path(x, rn, ema_span)
        if spans is not None:
            pdf["macd_line"], pdf["signal_line"], pdf["macd_hist"] = macd_paths(x, rn, spans)
        out = pdf[~pdf[HALO].astype(bool)]
        return out[names]

    return chunks.groupBy("symbol", CHUNK).applyInPandas(run, schema)


def _halo_rows(window: int, period: int, spans: tuple[int, int, int] | None, ema_span: float | None) -> int:
    rows = max(window - 1, period, 1)
    if spans is not None:
        rows = max(rows, ema_warmup_rows(max(spans[0], spans[1])) + ema_warmup_rows(spans[2]))
    if ema_span is not None:
        rows = max(rows, ema_warmup_rows(ema_span))
    return rows


def _finish(d: DataFrame) -> DataFrame:
    return d.where(~F.col(HALO)).drop(CHUNK, HALO, RN, PN)


# --------------------------------------------------------------------------- public operators


def rolling_features(
    series: DataFrame,
    price: str = "adj_close",
    window: int = SMA_WINDOW,
    width: float = BAND_WIDTH,
    period: int = ATR_PERIOD,
    chunk_rows: int = CHUNK_PRESENT_ROWS,
) -> DataFrame:
    """sma, rolling_std, upper_band, lower_band, true_range, atr and return_pct for every row."""
    chunks = prepare_chunks(series, price, _halo_rows(window, period, None, None), chunk_rows)
    return _finish(with_rolling(chunks, price, window, width, period))


def ema(series: DataFrame, span: float = EMA_SPAN, price: str = "adj_close",
        chunk_rows: int = CHUNK_PRESENT_ROWS) -> DataFrame:
    """``ema`` of ``price`` for every row (NULL before the first present price)."""
    chunks = prepare_chunks(series, price, _halo_rows(1, 1, None, span), chunk_rows)
    return with_recurrences(chunks, price, spans=None, ema_span=span).drop(CHUNK, HALO, RN, PN)


def macd(series: DataFrame, spans: tuple[int, int, int] = MACD_SPANS, price: str = "adj_close",
         chunk_rows: int = CHUNK_PRESENT_ROWS) -> DataFrame:
    """macd_line, signal_line and macd_hist for every row."""
    chunks = prepare_chunks(series, price, _halo_rows(1, 1, spans, None), chunk_rows)
    return with_recurrences(chunks, price, spans=spans).drop(CHUNK, HALO, RN, PN)


def indicator_features(
    series: DataFrame,
    price: str = "adj_close",
    window: int = SMA_WINDOW,
    width: float = BAND_WIDTH,
    period: int = ATR_PERIOD,
    spans: tuple[int, int, int] = MACD_SPANS,
    chunk_rows: int = CHUNK_PRESENT_ROWS,
    keep: list[str] | None = None,
) -> DataFrame:
    """All eight model features on every row of a bar series.

    ``series`` is one row per (symbol, ts) with high, low, close and ``price``.
    Output keeps the input columns (or ``keep``) and adds the features; the
    rolling frames and the recurrences share one shuffle on (symbol, chunk).
    """
    chunks = prepare_chunks(series, price, _halo_rows(window, period, spans, None), chunk_rows)
    return chunk_features(chunks, keep if keep is not None else series.columns, price, window, width, period, spans)


def chunk_features(chunks: DataFrame, keep: list[str], price: str = "adj_close", window: int = SMA_WINDOW, width: float = BAND_WIDTH,
                   period: int = ATR_PERIOD, spans: tuple[int, int, int] = MACD_SPANS) -> DataFrame:
    """All eight features on the rows of chunks that are not halo."""
    rolled = with_rolling(chunks, price, window, width, period)
    rolled = rolled.select(*keep, *[c for c in FEATURES if c not in ("macd_line", "signal_line", "macd_hist")], RN, CHUNK, HALO)
    return with_recurrences(rolled, price, spans=spans).select(*keep, *FEATURES)


def short_series_features(series: DataFrame) -> DataFrame:
    """``indicator_features`` for many series of bounded length: each is one chunk, so none has to be counted first."""
    whole = series.withColumn(CHUNK, F.lit(0))
    numbered = whole.withColumn(RN, F.row_number().over(Window.partitionBy("symbol", CHUNK).orderBy("ts")))
    return chunk_features(numbered.withColumn(HALO, F.lit(False)), series.columns)


def recent_rows(x: np.ndarray, recent: int = RECENT_ROWS) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """What the features of the last ``recent`` rows need of a series with prices ``x`` (NaN: missing).

    Returns the places of the rows that rolling frames reach back to and of the last price before
    those, whether each is only there for that, and the exponential averages at these places.
    """
    halo = max(SMA_WINDOW, ATR_PERIOD + 1)
    rn = np.arange(len(x))
    first = max(len(x) - recent - halo, 0)
    kept = np.concatenate([np.flatnonzero(~np.isnan(x[:first]))[-1:], rn[first:]])
    return kept, kept < len(x) - recent, [values[kept] for values in macd_paths(x, rn, MACD_SPANS)]


def recent_schema(series: T.StructType) -> T.StructType:
    """The columns of a series followed by those that ``with_recent_rows`` adds."""
    return T.StructType([*series.fields, *[T.StructField(c, T.DoubleType()) for c in RECURRENCES], T.StructField(RN, T.LongType()),
                         T.StructField(CHUNK, T.IntegerType()), T.StructField(HALO, T.BooleanType())])


def with_recent_rows(rows: pa.Table, kept: np.ndarray, halo: np.ndarray, averages: list[np.ndarray]) -> pa.Table:
    """``rows``, taken at the places that ``recent_rows`` returned, with what else it returned."""
    for name, values in zip(RECURRENCES, averages, strict=True):
        rows = rows.append_column(name, pa.array(values, from_pandas=True))
    rows = rows.append_column(RN, pa.array(kept)).append_column(CHUNK, pa.array(np.zeros(len(kept), np.int32)))
    return rows.append_column(HALO, pa.array(halo))


def finish_recent(rows: DataFrame) -> DataFrame:
    """Add the rolling features to the rows of ``recent_rows`` and drop those that only served them."""
    return with_rolling(rows).where(~F.col(HALO)).drop(RN, CHUNK, HALO)


def recent_features(series: DataFrame, recent: int = RECENT_ROWS) -> DataFrame:
    """The last ``recent`` rows of each series with the features that ``short_series_features`` gives them.

    Only the exponential averages go through whole series.  Rolling frames see the rows that
    they reach back to, and the last price before those.
    """

    def run(part: pa.Table) -> pa.Table:
        order = np.argsort(part.column("ts").cast(pa.int64()).to_numpy())
        kept, halo, averages = recent_rows(part.column("adj_close").to_numpy()[order], recent)
        return with_recent_rows(part.take(pa.array(order[kept])), kept, halo, averages)

    return finish_recent(series.groupBy("symbol").applyInArrow(run, recent_schema(series.schema))).select(*series.columns, *FEATURES)


def latest_row(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each symbol's row with the greatest ts (a partial aggregate, no sort)."""
    return latest_by(df, ["symbol"], "ts", ["ts"] + [c for c in columns if c != "ts"])
