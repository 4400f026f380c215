"""Data-quality reports over the raw bar and tick feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import PRICE_COLUMNS
from tickwise.functions.columns import is_missing, nan_to_null, utc_day
from tickwise.operators.bars import bar_series, invalid_reason, resample_bars
from tickwise.operators.indicators import rolling_features
from tickwise.schemas import BARS
from tickwise.sources.tables import read_bars, read_table

NULL_COUNTS_SQL = """
SELECT column_name, missing, rows FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE symbol IS NULL) AS symbol,
         count(*) FILTER (WHERE ts IS NULL) AS ts,
         count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS open,
         count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS high,
         count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS low,
         count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS close,
         count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) AS adj_close,
         count(*) FILTER (WHERE volume IS NULL) AS volume,
         count(*) FILTER (WHERE received_at IS NULL) AS received_at
  FROM bars
) UNPIVOT (missing FOR column_name IN (symbol, ts, open, high, low, close, adj_close, volume, received_at))"""

TICK_QUALITY_REPORT_SQL = """
WITH d AS (SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at) = 1),
o AS (SELECT *, lag(ts) OVER (PARTITION BY symbol ORDER BY tick_id) AS prev_ts FROM d),
per AS (
  SELECT symbol, count(*) AS ticks,
         count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS missing_price,
         count(*) FILTER (WHERE size = 0) AS zero_size,
         count(*) FILTER (WHERE received_at - ts > INTERVAL 10 MINUTES) AS late,
         count(*) FILTER (WHERE trade_flag = 'cancel') AS cancels,
         count(*) FILTER (WHERE ts < prev_ts) AS out_of_order
  FROM o GROUP BY symbol
),
r AS (SELECT symbol, count(*) AS rows FROM ticks GROUP BY symbol)
SELECT symbol, rows, ticks, rows - ticks AS replays, missing_price, zero_size, late, cancels, out_of_order
FROM r JOIN per USING (symbol)"""

# Ticks in five-minute bars against the vendor's bars, per symbol.
RECONCILE_SQL = """
WITH kept AS (
  SELECT * FROM ticks WHERE price IS NOT NULL AND NOT isnan(price) AND trade_flag IS DISTINCT FROM 'cancel'
  QUALIFY row_number() OVER (PARTITION BY tick_id) = 1
),
t AS (
  SELECT symbol, epoch_us(ts) // 300000000 * 300000000 AS slot, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, tick_id) AS close
  FROM kept GROUP BY ALL
),
b AS (
  SELECT symbol, epoch_us(ts) AS slot, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM bars QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC) = 1
)
SELECT symbol,
       count(*) FILTER (WHERE t.slot IS NOT NULL AND b.slot IS NOT NULL) AS matched,
       count(*) FILTER (WHERE b.slot IS NULL) AS ticks_only,
       count(*) FILTER (WHERE t.slot IS NULL) AS bars_only,
       count(*) FILTER (WHERE t.high > b.high OR (t.low < b.low AND NOT isnan(b.low))) AS outside,
       max(CASE WHEN b.close > 0 THEN abs(t.close / b.close - 1) END) AS max_close_gap
FROM t FULL JOIN b USING (symbol, slot) GROUP BY symbol"""


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, how far the vendor's bars agree with bars built from the trade prints.

    ``outside`` counts bars whose trades leave the vendor's range.  Raw prices are compared.
    """
    names = ["high", "low", "close"]
    ticks = resample_bars(read_table(spark, data_dir, "ticks")).select("symbol", "ts", F.struct(*names).alias("t"))
    bars = bar_series(read_bars(spark, data_dir), columns=names).select("symbol", "ts", F.struct(*names).alias("b"))
    t, b = F.col("t"), F.col("b")
    gap = F.when(b["close"] > 0, F.abs(t["close"] / b["close"] - 1))
    return ticks.join(bars, ["symbol", "ts"], "full_outer").groupBy("symbol").agg(
        F.count_if(t.isNotNull() & b.isNotNull()).alias("matched"),
        F.count_if(b.isNull()).alias("ticks_only"),
        F.count_if(t.isNull()).alias("bars_only"),
        F.count_if((t["high"] > b["high"]) | (t["low"] < b["low"])).alias("outside"),
        F.max(gap).alias("max_close_gap"),
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or NaN count of each bar column, over every delivered row, with the row count."""
    bars = read_table(spark, data_dir, "bars")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in BARS.fields:
        miss = is_missing(f.name) if f.name in PRICE_COLUMNS else F.col(f.name).isNull()
        aggs.append(F.count_if(miss).alias(f.name))
    one = bars.agg(*aggs)
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing"))
                               for f in BARS.fields]))
    return one.select("rows", cells.alias("_c")).select("_c.column_name", "_c.missing", "rows")


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: rows, bars, duplicates, revisions, missing closes, late rows, invalid bars."""
    raw = read_table(spark, data_dir, "bars")
    cols = [f.name for f in BARS.fields]
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    late = F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 DAY")
    per_bar = distinct.groupBy("symbol", "ts").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(late).alias("_late"),
        F.max_by(F.struct(*[F.col(c) for c in PRICE_COLUMNS]), "received_at").alias("_w"),
    )
    w = per_bar.select("symbol", "ts", "_rows", "_distinct", "_late", "_w.*").withColumns(
        {c: nan_to_null(c) for c in PRICE_COLUMNS})  # NaN sorts highest and would look like a high below a low
    missing_close = is_missing("close")
    invalid = invalid_reason().isNotNull()
    return w.groupBy("symbol", utc_day("ts").alias("day")).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("bars"),
        (F.sum("_rows") - F.sum("_distinct")).alias("duplicates"),
        (F.sum("_distinct") - F.count(F.lit(1))).alias("revisions"),
        F.count_if(missing_close).alias("missing_close"),
        F.sum("_late").alias("late"),
        F.count_if(invalid).alias("invalid"),
    ).select("symbol", "day", *[F.col(c).cast("long") for c in
                               ("rows", "bars", "duplicates", "revisions", "missing_close", "late", "invalid")])


def previous_in_order(df: DataFrame, key: str, order: str, value: str, out: str, block: int) -> DataFrame:
    """``out`` = ``value`` of the previous row of the same key by ``order`` (a long).

    Rows are grouped by (key, order div block); a lag inside the group handles
    all but each group's first row, which takes the last value of the nearest
    earlier non-empty group from a per-group summary table.
    """
    d = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)).cast("long"))
    summary = d.groupBy(key, "_blk").agg(F.max_by(value, order).alias("_last"))
    ws = Window.partitionBy(key).orderBy("_blk")
    carry = summary.select(key, "_blk", F.lag("_last").over(ws).alias("_carry"))
    w = Window.partitionBy(key, "_blk").orderBy(order)
    d = d.withColumn(out, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    d = d.join(carry, [key, "_blk"], "left")
    return d.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_blk", "_first", "_carry"
    )


def tick_quality_report(spark: SparkSession, data_dir: str, late_minutes: int = 10,
                        block: int = 1_000_000) -> DataFrame:
    """Per symbol: rows, distinct ticks, replays, missing prices, zero sizes, late, cancels, out of order."""
    ticks = read_table(spark, data_dir, "ticks")
    rows = ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    d = ticks.dropDuplicates(["tick_id"])
    d = previous_in_order(d, "symbol", "tick_id", "ts", "_prev_ts", block)
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {int(late_minutes)} MINUTES")
    per = d.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(is_missing("price")).alias("missing_price"),
        F.count_if(F.col("size") == 0).alias("zero_size"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("trade_flag") == "cancel").alias("cancels"),
        F.count_if(F.col("ts") < F.col("_prev_ts")).alias("out_of_order"),
    )
    out = rows.join(per, "symbol", "inner")
    return out.select("symbol", "rows", "ticks", (F.col("rows") - F.col("ticks")).alias("replays"),
                      "missing_price", "zero_size", "late", "cancels", "out_of_order")


def tick_heavy_symbols(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Symbols holding at least ``share`` of the distinct ticks, with their counts."""
    d = read_table(spark, data_dir, "ticks").select("tick_id", "symbol").dropDuplicates(["tick_id"])
    counts = d.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"))
    total = counts.agg(F.sum("ticks").alias("_n"))
    joined = counts.join(F.broadcast(total), how="inner")
    out = joined.withColumn("share", F.col("ticks") / F.col("_n")).where(F.col("share") >= share)
    return out.select("symbol", "ticks", "share")


def approx_return_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1, 5, 25, 50, 75, 95 and 99th percentiles of per-bar returns per symbol."""
    r = rolling_features(bar_series(read_bars(spark, data_dir))).where(F.col("return_pct").isNotNull())
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    agg = r.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("return_pct", probs, accuracy).alias("_q"))
    names = ["q01", "q05", "q25", "q50", "q75", "q95", "q99"]
    return agg.select("symbol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])

