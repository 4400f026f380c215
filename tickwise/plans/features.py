"""Indicator and dataset jobs over the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import FEATURES, TARGET
from tickwise.operators import datasets as ds
from tickwise.operators import indicators as ind
from tickwise.operators.bars import recent_history as recent_bars
from tickwise.operators.bars import resample_bars
from tickwise.operators.linear import feature_moments as moments_table
from tickwise.plans.common import FEATURE_INPUTS, complete_rows, examples, features, series, utc
from tickwise.sources.tables import read_bars, read_table

# The clean bar series in SQL: latest revision per (symbol, ts), NaN prices as NULL.
BAR_SERIES_SQL = """
series AS (
  SELECT symbol, ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume
  FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC) = 1
)"""

ROLLING_SQL = (
    "WITH"
    + BAR_SERIES_SQL
    + """,
prev AS (
  SELECT *,
         lag(close) OVER w AS pc,
         last_value(adj_close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_f
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
tr AS (
  SELECT *, greatest(high - low, abs(high - pc), abs(low - pc)) AS true_range FROM prev
),
rolled AS (
  SELECT *,
         avg(adj_close) OVER w20 AS sma,
         stddev_samp(adj_close) OVER w20 AS rolling_std,
         CASE WHEN count(true_range) OVER w14 = 14 THEN avg(true_range) OVER w14 END AS atr,
         (coalesce(adj_close, prev_f) / nullif(prev_f, 0) - 1) * 100 AS return_pct
  FROM tr
  WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
"""
)

PCT_RETURN_SQL = ROLLING_SQL + "SELECT symbol, ts, return_pct FROM rolled"
SMA_SQL = ROLLING_SQL + "SELECT symbol, ts, sma FROM rolled"
ROLLING_STD_SQL = ROLLING_SQL + "SELECT symbol, ts, rolling_std FROM rolled"
BOLLINGER_BANDS_SQL = (
    ROLLING_SQL
    + "SELECT symbol, ts, sma, sma + 2 * rolling_std AS upper_band, sma - 2 * rolling_std AS lower_band FROM rolled"
)
TRUE_RANGE_SQL = ROLLING_SQL + "SELECT symbol, ts, true_range FROM rolled"
ATR_SQL = ROLLING_SQL + "SELECT symbol, ts, atr FROM rolled"
LATEST_BANDS_AND_ATR_SQL = (
    ROLLING_SQL
    + """SELECT symbol, ts, sma, sma + 2 * rolling_std AS upper_band, sma - 2 * rolling_std AS lower_band, atr
FROM rolled QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1"""
)

RECENT_HISTORY_SQL = """
SELECT symbol, ts,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       volume
FROM bars
WHERE received_at <= TIMESTAMPTZ '2026-04-30 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC) = 1
    AND ts >= TIMESTAMPTZ '2026-04-30 00:00:00+00' - INTERVAL 60 DAYS
    AND ts <= TIMESTAMPTZ '2026-04-30 00:00:00+00'
"""


ROLLING_INPUTS = ["high", "low", "close", "adj_close"]


def _rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.rolling_features(series(spark, data_dir, ROLLING_INPUTS))


def pct_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bar percentage change of the carried-forward adjusted close."""
    return _rolling(spark, data_dir).select("symbol", "ts", "return_pct")


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar simple moving average of the adjusted close."""
    return _rolling(spark, data_dir).select("symbol", "ts", "sma")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar sample standard deviation of the adjusted close."""
    return _rolling(spark, data_dir).select("symbol", "ts", "rolling_std")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving average plus and minus two rolling deviations."""
    return _rolling(spark, data_dir).select("symbol", "ts", "sma", "upper_band", "lower_band")


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range from raw high, low and the previous raw close."""
    return _rolling(spark, data_dir).select("symbol", "ts", "true_range")


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain 14-bar mean of the true range, defined over full windows only."""
    return _rolling(spark, data_dir).select("symbol", "ts", "atr")


def ema(spark: SparkSession, data_dir: str, span: float = 12) -> DataFrame:
    """Exponential moving average of the adjusted close (span 12)."""
    return ind.ema(series(spark, data_dir, ["adj_close"]), span).select("symbol", "ts", "ema")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal and histogram with spans 12, 26 and 9."""
    return ind.macd(series(spark, data_dir, ["adj_close"])).select("symbol", "ts", "macd_line", "signal_line",
                                                                    "macd_hist")


def indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices, volume and all eight features for every bar of every symbol."""
    return features(spark, data_dir)


def latest_bands_and_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest bar with its bands, moving average and ATR."""
    rolled = _rolling(spark, data_dir)
    return ind.latest_row(rolled, ["sma", "upper_band", "lower_band", "atr"]).select(
        "symbol", "ts", "sma", "upper_band", "lower_band", "atr"
    )


def tick_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight features over 5-minute bars resampled from trade prints."""
    bars = resample_bars(read_table(spark, data_dir, "ticks")).drop("ticks")
    return ind.indicator_features(bars).select("symbol", "ts", *FEATURES)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features and the target of every bar."""
    return ds.select_features(features(spark, data_dir, FEATURE_INPUTS))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with every feature and the target present."""
    return complete_rows(spark, data_dir)


def next_bar_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows labelled with the next complete row's adjusted close."""
    return examples(spark, data_dir)


def join_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows re-joined with their bar's adjusted close."""
    left = complete_rows(spark, data_dir).drop(TARGET)
    return ds.join_target(left, series(spark, data_dir)).select(*ds.FEATURE_ROW)


def polynomial_features(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """All monomials of the eight features up to ``degree``, per complete row."""
    return ds.polynomial_features(complete_rows(spark, data_dir), degree).select("symbol", "ts", "terms")


def split_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples assigned to train (fx), test (equity) and validate (crypto, etf) by symbol."""
    splits = ds.split_from_classes(read_table(spark, data_dir, "instruments"))
    return ds.split_by_symbol(examples(spark, data_dir), splits).select("symbol", "ts", "split")


def recent_history(spark: SparkSession, data_dir: str, as_of=None, symbols=None) -> DataFrame:
    """60 days of bars known at ``as_of`` (default 2026-04-30 UTC)."""
    return recent_bars(read_bars(spark, data_dir), as_of or utc(2026, 4, 30), 60, symbols)


def normalize_columns(spark: SparkSession, data_dir: str, spelling: str = "spaced") -> DataFrame:
    """Legacy-named baseline columns mapped back to the standard names."""
    base = read_table(spark, data_dir, "drift_baseline")
    legacy = {"ts": "Datetime", "adj_close": "Adj Close"}
    if spelling == "spaced":
        legacy.update({"atr": "ATR", "macd_line": "MACD_Line", "signal_line": "Signal_Line",
                       "macd_hist": "MACD_Histogram", "return_pct": "Daily Return", "upper_band": "Upper Band",
                       "lower_band": "Lower Band", "sma": "Simple Moving Avg"})
    else:
        legacy.update({"atr": "ATR", "macd_line": "MACD_Line", "signal_line": "Signal_Line",
                       "macd_hist": "MACD_Histogram", "return_pct": "Daily_Return", "upper_band": "Upper_Band",
                       "lower_band": "Lower_Band", "sma": "Simple_Moving_Avg"})
    renamed = base.withColumnsRenamed(legacy)
    standard = ["row_id", "symbol", "ts", *FEATURES, "adj_close", "prediction"]
    return ds.normalize_columns(renamed, standard)


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol count, means and population covariances of the features and the label."""
    return moments_table(examples(spark, data_dir), [*FEATURES, "label"], ["symbol"])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the eight features per symbol, from the moment table.

    Pairs near +1 or -1 (the bands against the moving average, the histogram
    against the MACD lines) are why least-squares weights are not unique.
    """
    return correlation_pairs(moments_table(complete_rows(spark, data_dir), FEATURES, ["symbol"]), FEATURES)


def correlation_pairs(moments: DataFrame, names: list[str]) -> DataFrame:
    """(symbol, n, feature_a, feature_b, correlation) for each pair a < b; NULL when a variance is 0."""
    k = len(names)
    cov = F.col("covariance")

    def at(i: int, j: int):
        return F.element_at(cov, i * k + j + 1)

    pairs = []
    for i in range(k):
        for j in range(i + 1, k):
            denom = F.sqrt(at(i, i) * at(j, j))
            corr = F.when(denom > 0, at(i, j) / denom)
            pairs.append(F.struct(F.lit(names[i]).alias("feature_a"), F.lit(names[j]).alias("feature_b"),
                                  corr.alias("correlation")))
    return moments.select("symbol", "n", F.explode(F.array(*pairs)).alias("_p")).select(
        "symbol", "n", "_p.feature_a", "_p.feature_b", "_p.correlation")


def read_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered bar, typed, NaN prices as NULL."""
    return read_bars(spark, data_dir)


def resample_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute OHLCV bars from every kept trade print."""
    return resample_bars(read_table(spark, data_dir, "ticks"))

