"""Forecast requests: parsing, validation and the per-request feature window."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.config import FEATURES
from tickwise.functions.columns import nan_to_null
from tickwise.operators.datasets import complete_condition
from tickwise.operators.drift import GROUP_BUCKETS, bucket_count, running_sums
from tickwise.operators.indicators import RECENT_ROWS, finish_recent, recent_rows, recent_schema, with_recent_rows
from tickwise.operators.ordering import latest_by
from tickwise.session import materialize

DAY_MICROS = 86_400 * 1_000_000

# After so many prices the slowest average has forgotten all but 1e-16 of what came before.
WARM_ROWS = 500
WHOLE_WINDOW = 2**31  # more rows than any window has

# Requests of one symbol that a task takes on top of those in the same minutes.
GROUP_REQUESTS = 10_000
SLOT_MICROS = 300 * 1_000_000


@F.pandas_udf(T.StringType())
def nfkc_upper_trim(s: pd.Series) -> pd.Series:
    """Unicode NFKC form, trimmed of white space, upper-cased (full-width letters become ASCII)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip().upper())


def parse_requests(requests: DataFrame) -> DataFrame:
    """request_id, received_at, symbol (normalised), reason and rejected_body (both NULL when valid).

    Valid: a JSON object whose key ``Symbol`` (exact case) holds a string.  The
    body is parsed into a variant on the JVM; only the Unicode normalisation of
    the extracted string runs in Python.
    """
    v = F.try_parse_json("body")
    kind = F.schema_of_variant(v)
    sym_type = F.schema_of_variant(F.try_variant_get(v, "$.Symbol", "variant"))
    raw = F.try_variant_get(v, "$.Symbol", "string")
    reason = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(kind.isNull(), F.lit("malformed_json"))
        .when(~kind.startswith("OBJECT"), F.lit("not_an_object"))
        .when(sym_type.isNull(), F.lit("missing_symbol"))
        .when(sym_type != "STRING", F.lit("symbol_not_a_string"))
    )
    d = requests.dropDuplicates(["request_id"]).select("request_id", "received_at", reason.alias("reason"),
                                                       raw.alias("_raw"), "body")
    return d.select(
        "request_id",
        "received_at",
        F.when(F.col("reason").isNull(), nfkc_upper_trim(F.col("_raw"))).alias("symbol"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("rejected_body"),
    )


def beside_bars(requests: DataFrame, bars: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: T.StructType | str,
                lookback_days: int = 60) -> DataFrame:
    """Call ``work`` with requests of one symbol and all bars that these may see, for all requests.

    Time is cut into spans as long as the lookback, so a bar meets the requests of its own span
    and of the next one.  A bar that arrives before it is dated also meets those in between.  The requests
    of a busy symbol are dealt to several tasks by minutes, each with its own copy of the bars.
    """
    def span_of(when: str | Column) -> Column:
        return F.floor(F.unix_micros(when) / F.lit(lookback_days * DAY_MICROS))

    group = ["symbol", "span", "part"]
    asked = requests.withColumn("span", span_of("received_at"))
    parts = asked.groupBy("symbol", "span").agg(F.floor(F.count(F.lit(1)) / GROUP_REQUESTS).alias("last_part"))
    minutes = F.floor(F.unix_micros("received_at") / F.lit(SLOT_MICROS))
    asked = asked.join(parts, ["symbol", "span"]).withColumn("part", F.pmod(F.xxhash64(minutes), F.col("last_part") + 1)).drop("last_part")
    spans = F.sequence(span_of(F.least("received_at", "ts")), span_of("ts") + 1)
    copies = bars.withColumn("span", F.explode(spans)).join(parts, ["symbol", "span"])
    copies = copies.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), "last_part"))).drop("last_part")
    return asked.groupBy(*group).cogroup(copies.groupBy(*group)).applyInArrow(work, schema)


def micros(rows: pa.Table, name: str) -> np.ndarray:
    return rows.column(name).cast(pa.int64()).to_numpy()


def shared_windows(requests: DataFrame, bars: DataFrame, lookback_days: int = 60) -> DataFrame:
    """Per request that sees any bar: request_id and leader, the smallest request_id that sees the same bars.

    What a request sees changes only when a delivery of its symbol arrives or a bar leaves the
    lookback.  So requests of one symbol with the same last delivery and the same first bar
    share a leader, and only leaders need their features computed.
    """

    def ends(asked: pa.Table, seen: pa.Table) -> pa.Table:
        at, arrivals, starts = micros(asked, "received_at"), np.sort(micros(seen, "received_at")), np.sort(micros(seen, "ts"))
        last, first = np.searchsorted(arrivals, at, "right") - 1, np.searchsorted(starts, at - lookback_days * DAY_MICROS)
        some = np.flatnonzero((last >= 0) & (first < len(starts)))
        found = asked.select(["request_id", "symbol"]).take(pa.array(some))
        return found.append_column("last_seen", pa.array(arrivals[last[some]])).append_column("first_seen", pa.array(starts[first[some]]))

    columns = "request_id long, symbol string, last_seen long, first_seen long"
    asked = requests.select("request_id", "symbol", "received_at")
    seen = materialize(beside_bars(asked, bars.select("symbol", "ts", "received_at"), ends, columns, lookback_days), "request-windows")
    same = ["symbol", "last_seen", "first_seen"]
    leaders = seen.groupBy(*same).agg(F.min("request_id").alias("leader"))
    return seen.join(leaders, same).select("request_id", "leader")


def day_of(ts: str) -> Column:
    """Days since 1970 in UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("long")


def history_starts(bars: DataFrame, warm_rows: int) -> DataFrame:
    """Per symbol and day with bars: ``start``, the first day of history that later forecasts need.

    The days from ``start`` to the one before hold over ``warm_rows`` prices that were there by
    the end of their own day.  Older prices no longer change an average on the day itself or
    later ones.  NULL if the history is shorter.
    """
    day = day_of("ts")
    there = F.col("adj_close").isNotNull() & ~F.isnan("adj_close") & (day_of("received_at") <= day)
    counts = bars.groupBy("symbol", day.alias("day")).agg(F.count_distinct(F.when(there, F.col("ts"))).alias("n"))
    in_order = Window.partitionBy("symbol").orderBy("day")
    counts = counts.withColumn("total", F.sum("n").over(in_order))
    near = Window.partitionBy("symbol").orderBy("total").rangeBetween(-warm_rows, 0)
    starts = counts.withColumn("start", F.when(F.col("total") > warm_rows, F.min("day").over(near)))
    return starts.select("symbol", "day", F.lag("start").over(in_order).alias("start"))


def window_days(requests: DataFrame, bars: DataFrame, lookback_days: int = 60, warm_rows: int = WARM_ROWS) -> DataFrame:
    """The requests with ``first_day``, from which they need bars, and ``warm_day``.

    ``first_day`` is where the lookback begins, or a later day if enough prices follow.  In
    that case the forecast holds if its bar is from ``warm_day`` or later, else that is NULL.
    """
    asked = requests.select("request_id", "symbol", "received_at", (day_of("received_at") - 1).alias("day_before"))
    known = history_starts(bars, warm_rows).select("symbol", F.col("day").alias("day_before"), F.struct(F.col("day").alias("warm_day"), "start").alias("known"))
    wanted = asked.select("symbol", "day_before").distinct().withColumn("wanted", F.lit(True))
    so_far = Window.partitionBy("symbol").orderBy("day_before")  # one row a day, and one for a day asked about
    seen = known.unionByName(wanted, allowMissingColumns=True).withColumn("known", F.last("known", ignorenulls=True).over(so_far))
    seen = seen.where("wanted").select("symbol", "day_before", "known.*")
    lookback = day_of("received_at") - F.lit(lookback_days)
    late = F.col("start") > lookback
    return asked.join(seen, ["symbol", "day_before"], "left").select(
        "request_id", "symbol", "received_at", F.when(late, F.col("start")).otherwise(lookback).alias("first_day"), F.when(late, F.col("warm_day")).alias("warm_day")
    )


def window_bars(requests: DataFrame, bars: DataFrame, lookback_days: int = 60, recent: int | None = None) -> DataFrame:
    """Bars visible to each request: received no later than the request, ts within the lookback and not before ``first_day``.

    With ``recent``, only what the features of the last so many bars need, each bar in its latest
    version: the rows of ``recent_rows``.
    """
    fields = [T.StructField("request_id", T.LongType()), *bars.schema.fields]
    schema = T.StructType(fields) if recent is None else recent_schema(T.StructType(fields))
    names = bars.columns

    def visible(asked: pa.Table, seen: pa.Table) -> pa.Table:
        ts, came = micros(seen, "ts"), micros(seen, "received_at")
        order = np.lexsort((came, ts))
        ts, came, price = ts[order], came[order], None if recent is None else seen.column("adj_close").to_numpy()[order]
        at = micros(asked, "received_at")
        first = np.searchsorted(ts, np.maximum(at - lookback_days * DAY_MICROS, asked.column("first_day").to_numpy() * DAY_MICROS))
        # no bar from here on had arrived
        end = np.searchsorted(np.minimum.accumulate(came[::-1])[::-1], at, "right")
        taken, ends = [np.zeros(0, np.int64)], []
        for when, start, stop in zip(at, first, end, strict=True):
            rows = start + np.flatnonzero(came[start:stop] <= when)
            if recent is not None:
                rows = rows[np.append(ts[rows[1:]] != ts[rows[:-1]], True)] if len(rows) else rows
                ends.append(recent_rows(price[rows], recent))
                rows = rows[ends[-1][0]]
            taken.append(rows)
        out = seen.select(names).take(pa.array(order[np.concatenate(taken)]))
        out = out.add_column(0, "request_id", pa.array(np.repeat(asked.column("request_id").to_numpy(), [len(rows) for rows in taken[1:]])))
        if recent is None:
            return out
        kept, halo, averages = zip(*ends, strict=True) if ends else ([np.zeros(0, np.int64)], [np.zeros(0, bool)], [[np.zeros(0)] * 3])
        return with_recent_rows(out, np.concatenate(kept), np.concatenate(halo), [np.concatenate(part) for part in zip(*averages, strict=True)])

    return beside_bars(requests.select("request_id", "symbol", "received_at", "first_day"), bars, visible, schema, lookback_days)


def request_features(window: DataFrame, features_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Eight features per request on the latest complete row that ``features_of`` returns (the request is the series key)."""
    feats = features_of(window.withColumn("symbol", F.col("request_id").cast("string")).drop("request_id"))
    latest = latest_by(feats.where(complete_condition()), ["symbol"], "ts", ["ts", *FEATURES])
    return latest.withColumn("request_id", F.col("symbol").cast("long")).drop("symbol")


def answers(parsed: DataFrame, scored_latest: DataFrame, price: Column, model_version: int) -> DataFrame:
    """request_id, symbol, price, model_version, status from parsed requests and scored windows."""
    priced = scored_latest.select("request_id", F.round(price, 5).alias("price"))
    d = parsed.join(priced, "request_id", "left")
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("invalid"))
        .when(F.col("price").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("unknown"))
    )
    return d.select(
        "request_id",
        "symbol",
        F.when(F.col("reason").isNull(), F.col("price")).alias("price"),
        F.lit(model_version).cast("int").alias("model_version"),
        status.alias("status"),
        "reason",
        "received_at",
        "rejected_body",
    )


def response_json(answered: DataFrame) -> DataFrame:
    """The reply body per request: {"price": ..., "model_version": ...}."""
    reply = F.to_json(F.struct("price", "model_version"), {"ignoreNullFields": "false"})
    return answered.select("request_id", reply.alias("response"))


def requests_over_bars(requests: DataFrame, bars: DataFrame, price_of, model_version: int,
                       lookback_days: int = 60) -> DataFrame:
    """Every request answered; requests that see the same bars share one computation.

    Each computation reads only as much history as still weighs in its averages, and makes the
    features of the last bars only.  Where none of these is complete, or the latest complete one
    is older than the history allows, all bars of the whole lookback are gone through.
    """
    parsed = materialize(parse_requests(requests), "requests")
    valid = parsed.where(F.col("reason").isNull())
    windows = materialize(shared_windows(valid, bars, lookback_days), "request-leaders")
    leaders = valid.join(windows.where("request_id = leader"), "request_id", "left_semi")
    days = materialize(window_days(leaders, bars, lookback_days), "request-days")
    prices = bars.select("symbol", "ts", "received_at", *[nan_to_null(c).alias(c) for c in ("high", "low", "close", "adj_close")])
    latest = materialize(request_features(window_bars(days, prices, lookback_days, RECENT_ROWS), finish_recent), "request-features")
    unsure = days.join(latest.select("request_id", "ts"), "request_id", "left")
    unsure = unsure.where(F.col("ts").isNull() | (day_of("ts") < F.col("warm_day")))
    whole = materialize(unsure.withColumn("first_day", day_of("received_at") - F.lit(lookback_days)).drop("ts"), "whole-windows")
    if whole.take(1):
        again = request_features(window_bars(whole, prices, lookback_days, WHOLE_WINDOW), finish_recent)
        latest = latest.join(whole, "request_id", "left_anti").select(again.columns).union(again)
    return answers(parsed, windows.join(latest.withColumnRenamed("request_id", "leader"), "leader"), price_of, model_version)


def first_after(deliveries: DataFrame, asked: DataFrame, lookback_days: int = 60) -> DataFrame:
    """The deliveries with ``asked``, the first time at or after ``arrived`` that their symbol was asked for."""
    def span_of(when: str) -> Column:
        return F.floor(F.col(when) / F.lit(lookback_days * DAY_MICROS))

    deliveries, asked = deliveries.withColumn("span", span_of("arrived")), asked.withColumn("span", span_of("asked"))
    firsts = asked.groupBy("symbol", "span").agg(F.min("asked").alias("first"))
    spans = deliveries.select("symbol", "span").distinct().join(firsts, ["symbol", "span"], "full")
    later = Window.partitionBy("symbol").orderBy("span").rowsBetween(1, Window.unboundedFollowing)
    spans = spans.select("symbol", "span", F.min("first").over(later).alias("later"))

    def search(came: pa.Table, times: pa.Table) -> pa.Table:
        known = np.sort(times.column("asked").to_numpy())
        at = np.searchsorted(known, came.column("arrived").to_numpy())
        found = pa.array(np.append(known, 0)[at], mask=at == len(known))
        return came.drop_columns(["span", "later"]).append_column("asked", pc.coalesce(found, came.column("later")))

    columns = T.StructType([*deliveries.drop("span").schema.fields, T.StructField("asked", T.LongType())])
    group = ["symbol", "span"]
    came = deliveries.join(spans, group).select(*deliveries.columns, "later")
    return came.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(search, columns)


def waiting_times(bars: DataFrame, forecasts: DataFrame, lookback_days: int = 60) -> DataFrame:
    """Per symbol, the seconds from a bar's delivery to the first forecast that uses it.

    A forecast uses the latest delivery of every bar in its lookback.  So a delivery counts
    as used only by the first forecast after it, unless the bar is too old by then or was
    delivered again.  The median is exact: only waits near it are put in order.
    """
    again = F.lead("arrived").over(Window.partitionBy("symbol", "ts").orderBy("arrived"))
    deliveries = bars.select("symbol", F.unix_micros("ts").alias("ts"), F.unix_micros("received_at").alias("arrived"))
    deliveries = materialize(deliveries.distinct().withColumn("again", again), "deliveries")
    asked = forecasts.select("symbol", F.unix_micros("received_at").alias("asked")).distinct()
    first = first_after(deliveries, asked, lookback_days)
    used = (F.col("asked") - F.col("ts") <= lookback_days * DAY_MICROS) & (F.col("again").isNull() | (F.col("again") > F.col("asked")))
    waits = materialize(first.select("symbol", F.when(used, F.col("asked") - F.col("arrived")).alias("wait")), "waits")

    near = F.percentile_approx("wait", [0.49, 0.51], 10_000)
    counts = waits.groupBy("symbol").agg(F.count(F.lit(1)).alias("deliveries"), F.count("wait").alias("used"), F.min("wait").alias("least"),
                                         F.max("wait").alias("most"), near.alias("near"))
    counts = materialize(counts, "wait-counts")
    placed = waits.where("wait is not null").join(counts.select("symbol", "used", "near"), "symbol")
    below = placed.groupBy("symbol").agg(F.count_if(F.col("wait") < F.col("near")[0]).alias("below"))
    per_wait = placed.where(F.col("wait").between(F.col("near")[0], F.col("near")[1])).groupBy("symbol", "wait").agg(F.count(F.lit(1)).alias("n"))
    per_wait = materialize(per_wait, "middle-waits")
    ranked = running_sums(per_wait, ["symbol"], "wait", ["n"], bucket_count(per_wait.count(), GROUP_BUCKETS))
    ranked = ranked.join(below, "symbol").join(counts.select("symbol", "used"), "symbol")
    run = F.col("run_n") + F.col("below")
    middle = [F.min(F.when(run >= rank, F.col("wait"))) for rank in (F.expr("(used + 1) div 2"), F.expr("used div 2 + 1"))]
    medians = ranked.groupBy("symbol").agg(((middle[0] + middle[1]) / 2e6).alias("median_seconds"))
    return counts.join(medians, "symbol", "left").select(
        "symbol", "deliveries", "used", (F.col("least") / 1e6).alias("min_seconds"), "median_seconds", (F.col("most") / 1e6).alias("max_seconds"))
