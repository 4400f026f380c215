"""Keep a bar store up to date from a vendor that is asked for one symbol and one period at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.schemas import BARS
from tickwise.session import materialize, passing_tables, path_exists
from tickwise.sources.store import overwrite_partitions

LOOKBACK = timedelta(days=60)  # the longest period that vendors of 5-minute bars answer for
REQUESTS_AT_ONCE = 32

STORED = T.StructType([f for f in BARS.fields if f.name != "received_at"])
WITH_MONTH = T.StructType([*STORED.fields, T.StructField("month", T.StringType())])
ANSWER = pa.schema([("ts", pa.timestamp("us", "UTC")), *[(c, pa.float64()) for c in ("open", "high", "low", "close", "adj_close")],
                    ("volume", pa.int64())])

Vendor = Callable[[str, datetime, datetime], pa.Table]


def fetch(requests: DataFrame, ask: Vendor, at_once: int = REQUESTS_AT_ONCE) -> DataFrame:
    """The vendor's bars for requests of symbol, asked_from and asked_to (exclusive).

    ``ask`` is called in the tasks, at most ``at_once`` times side by side, and returns an Arrow
    table with the columns of ``ANSWER``; an unknown symbol gets an empty one.
    """
    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for symbol, *period in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                start, end = (datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=t) for t in period)
                bars = ask(symbol, start, end).select(ANSWER.names).cast(ANSWER)
                yield from bars.add_column(0, "symbol", pa.array([symbol] * len(bars), pa.string())).to_batches()

    asked = requests.select("symbol", F.unix_micros("asked_from"), F.unix_micros("asked_to")).repartition(at_once)
    return asked.mapInArrow(answers, STORED)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored bars; none before the first were written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(WITH_MONTH).parquet(path).drop("month")


def merge_history(bars: DataFrame, path: str) -> None:
    """Write bars into the store, in place of stored ones of the same symbol and ts.

    Only the months of a symbol that ``bars`` touches are read and rewritten, and merging the
    same bars again changes nothing.
    """
    spark = bars.sparkSession
    new = bars.withColumn("month", F.date_format("ts", "yyyy-MM"))
    with passing_tables(spark):
        if path_exists(spark, path):
            touched = materialize(new.select("symbol", "month").distinct(), "touched")
            stored = spark.read.schema(WITH_MONTH).parquet(path).join(touched, ["symbol", "month"], "left_semi")
            kept = stored.join(new.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
            new = materialize(kept.unionByName(new), "merged")  # stored first, because it replaces what it was read from
        overwrite_partitions(new.repartition("symbol", "month"), path, ["symbol", "month"])


def sync_history(spark: SparkSession, symbols: DataFrame, ask: Vendor, root: str, as_of: datetime) -> DataFrame:
    """Ask for what each symbol's stored bars lack up to ``as_of``, merge it, and report it by symbol.

    A request starts at the last stored bar, so that its final values replace those of a bar
    that was still open, and reaches back at most ``LOOKBACK``.  Bars are stored in ``root``/bars.  The
    answers are kept in ``root``/fetched until they are merged; a run that finds some there merges
    them first, so a stop in the middle leaves no gap.  ``symbols`` has one column, symbol.
    """
    store, pending = f"{root}/bars", f"{root}/fetched"
    if path_exists(spark, f"{pending}/_SUCCESS"):
        merge_history(spark.read.schema(STORED).parquet(pending), store)

    stored = read_history(spark, store)
    earliest = F.lit(as_of - LOOKBACK).cast("timestamp")
    last = stored.groupBy("symbol").agg(F.max("ts").alias("last"))
    requests = materialize(symbols.select("symbol").distinct().join(last, "symbol", "left").select(
        "symbol", F.greatest("last", earliest).alias("asked_from"), F.lit(as_of).cast("timestamp").alias("asked_to")), "requests")
    fetch(requests, ask).write.mode("overwrite").parquet(pending)

    fetched = spark.read.schema(STORED).parquet(pending)
    known = stored.select("symbol", "ts", F.lit(True).alias("known"))
    counts = fetched.join(known, ["symbol", "ts"], "left").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("fetched"), F.count_if(F.col("known").isNull()).alias("added"))
    counts = materialize(requests.join(counts, "symbol", "left"), "fetched")
    merge_history(fetched, store)
    spark.createDataFrame([], STORED).write.mode("overwrite").parquet(pending)

    now = read_history(spark, store).groupBy("symbol").agg(F.count(F.lit(1)).alias("stored"), F.max("ts").alias("last_ts"))
    return counts.join(now, "symbol", "left").select(
        "symbol", "asked_from", "asked_to", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("fetched", "added", "stored")], "last_ts")
