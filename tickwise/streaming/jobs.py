"""Streaming jobs over arriving Parquet files.

Each job reads its input with ``readStream`` and a fixed schema, keeps its
progress and state in a checkpoint folder, and writes through an idempotent
sink: a file sink, or ``foreachBatch`` writing partitions keyed by batch id,
symbol or day, so a replayed micro-batch overwrites instead of duplicating.
Runs here use ``availableNow`` triggers so a job drains what has arrived and
stops; on a cluster the same queries run with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.config import FEATURES, SERVED_VERSION
from tickwise.functions.columns import is_missing, nan_to_null, utc_day, utc_day_start
from tickwise.operators import drift as dr
from tickwise.operators.bars import resample_bars
from tickwise.operators.requests import requests_over_bars, waiting_times
from tickwise.plans.common import linear_model_row, served_prediction
from tickwise.plans.monitoring import accuracy_by_day, daily_drift
from tickwise.plans.storage import create_ledger, ledger_store, upsert_bars
from tickwise.schemas import BARS, FORECAST_REQUESTS, PREDICTION_LOG, TABLES
from tickwise.session import passing_tables, path_exists, scratch_path
from tickwise.sources.store import overwrite_partitions, read_by_symbol
from tickwise.sources.tables import read_table
from tickwise.streaming.state import FORECASTS, ForecastKeeper

DAY = "INTERVAL 1 DAY"


def source_glob(data_dir: str, name: str) -> str:
    """A glob matching the table's file(s), usable as a file-stream source."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None,
                bytes_per_batch: int | None = None) -> DataFrame:
    """Arriving Parquet files, each micro-batch bounded by a number of files or else by their size."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _last_watermark(spark: SparkSession, query, path: str) -> str | None:
    """The query's watermark, kept at ``path`` for restarts that find no new data and report none."""
    marks = [((p or {}).get("eventTime") or {}).get("watermark") for p in query.recentProgress]
    marks = [m for m in marks if m]
    if marks:
        spark.createDataFrame([(max(marks),)], "watermark string").write.mode("overwrite").parquet(path)
        return max(marks)
    return spark.read.parquet(path).first()["watermark"] if path_exists(spark, path) else None


# --------------------------------------------------------------------------- ticks to bars

BAR_WINDOW_SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint, ticks bigint"


def ticks_to_bars_stream(ticks: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Windowed OHLCV aggregation of kept ticks; each window is emitted once the watermark passes it.

    Ticks further than ``late_minutes`` behind their arrival are excluded by rule,
    so with arrivals in order the watermark never drops a kept tick.
    """
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {int(late_minutes)} MINUTES")
    kept = ticks.where(~is_missing("price") & ~F.coalesce(F.col("trade_flag") == "cancel", F.lit(False)) & ~late)
    kept = kept.withWatermark("ts", f"{int(late_minutes)} minutes").dropDuplicatesWithinWatermark(["tick_id"])
    order = F.struct("ts", "tick_id")
    agg = kept.groupBy("symbol", F.window("ts", "5 minutes").alias("w")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(F.coalesce("size", F.lit(0))).cast("long").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return agg.select("symbol", F.col("w.start").alias("ts"), "open", "high", "low", "close", "volume", "ticks")


def stream_ticks_to_bars(spark: SparkSession, data_dir: str, source: str | None = None, root: str | None = None,
                         late_minutes: int = 10, flush_at_end: bool = True) -> DataFrame:
    """5-minute bars from the tick stream with bounded lateness; late ticks counted per batch.

    Windows are appended once the watermark passes them.  When the input has
    ended (``flush_at_end``), the windows still open are closed by one batch
    pass over the ticks beyond the watermark, written once under their own key.
    """
    root = root or scratch_path(spark, "stream_ticks_to_bars")
    path = source or source_glob(data_dir, "ticks")
    ticks = read_stream(spark, path, TABLES["ticks"])
    bars = ticks_to_bars_stream(ticks, late_minutes)
    query = _run(bars.writeStream.format("parquet").outputMode("append").option("path", f"{root}/bars"),
                 f"{root}/ckpt_bars")
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {int(late_minutes)} MINUTES")

    def count_late(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(late).dropDuplicates(["tick_id"]).groupBy("symbol").agg(
            F.count(F.lit(1)).alias("late_ticks"))
        overwrite_partitions(counts.withColumn("batch_id", F.lit(batch_id)), f"{root}/late", ["batch_id"])

    ticks2 = read_stream(spark, path, TABLES["ticks"])
    _run(ticks2.writeStream.foreachBatch(count_late), f"{root}/ckpt_late")
    emitted = spark.read.schema(BAR_WINDOW_SCHEMA).parquet(f"{root}/bars")
    if not flush_at_end:
        return emitted
    tail = spark.read.schema(TABLES["ticks"]).parquet(path).where(~late)
    mark = _last_watermark(spark, query, f"{root}/watermark")
    if mark is not None:
        wm = F.lit(mark).cast("timestamp")
        # only windows ending after the final watermark were never emitted
        tail = tail.where(F.col("ts") >= wm - F.expr("INTERVAL 5 MINUTES"))
        tail_bars = ticks_to_bars_batch(tail).where(F.col("ts") + F.expr("INTERVAL 5 MINUTES") > wm)
    else:
        tail_bars = ticks_to_bars_batch(tail)
    tail_bars.write.mode("overwrite").parquet(f"{root}/tail")
    return emitted.unionByName(spark.read.schema(BAR_WINDOW_SCHEMA).parquet(f"{root}/tail"))


def ticks_to_bars_batch(ticks: DataFrame) -> DataFrame:
    """The same bars as ``ticks_to_bars_stream`` for ticks already filtered for lateness."""
    return resample_bars(ticks).drop("adj_close")


# --------------------------------------------------------------------------- bar ingest


def stream_ingest_bars(spark: SparkSession, data_dir: str, source: str | None = None, root: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Vendor bars streamed into the clean store, each micro-batch upserted by (symbol, ts)."""
    root = root or scratch_path(spark, "stream_ingest_bars")
    ledger = f"{root}/ledger"
    create_ledger(spark, ledger)
    bars = read_stream(spark, source or source_glob(data_dir, "bars"), TABLES["bars"], files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_bars(spark, batch, ledger)

    _run(bars.writeStream.foreachBatch(merge), f"{root}/ckpt")
    return ledger_store(spark, ledger)


# --------------------------------------------------------------------------- live forecasts

DELISTED_AFTER = timedelta(days=90)


@contextmanager
def typed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within can use typed state and timers.

    These need the RocksDB state store.  Timers are looked at whenever data arrives; with batches
    that only serve timers, a query that should stop at the end of its input would never do so.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stream_forecasts(spark: SparkSession, data_dir: str, source: str | None = None, root: str | None = None,
                     files_per_batch: int | None = None, delisted_after: timedelta = DELISTED_AFTER) -> DataFrame:
    """Each symbol's features and forecast kept current as bars arrive; out-of-order bars dropped and counted.

    A symbol's part of a micro-batch is handled by one task, so micro-batches are bounded in size.
    The state of a symbol that got no bar for ``delisted_after`` (by the clock) is removed; its last
    forecast stays in the result.
    """
    root = root or scratch_path(spark, "stream_forecasts")
    coefs, intercept, names = linear_model_row(spark, data_dir)
    bars = read_stream(spark, source or source_glob(data_dir, "bars"), TABLES["bars"], files_per_batch, 256 * 2**20)
    bars = bars.withColumns({c: nan_to_null(c) for c in ["open", "high", "low", "close", "adj_close"]})
    keeper = ForecastKeeper(coefs, intercept, names, delisted_after // timedelta(milliseconds=1))
    out = bars.groupBy("symbol").transformWithStateInPandas(keeper, FORECASTS, "update", "processingTime")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch, f"{root}/forecasts", ["symbol"])

    with typed_state(spark):
        _run(out.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/ckpt")
    res = read_by_symbol(spark, f"{root}/forecasts")
    # rounded half away from zero, as the batch forecast is
    return res.where(F.col("ts").isNotNull()).select("symbol", "ts", F.round("price", 5).alias("price"),
                                                     F.col("dropped_bars").cast("long"))


# --------------------------------------------------------------------------- requests


ANSWERS_SCHEMA = ("request_id bigint, received_at timestamp, symbol string, price double, model_version int, "
                  "status string, reason string, batch_id bigint")


def _answer_arrivals(spark: SparkSession, data_dir: str, requests_source: str | None, bars_source: str | None,
                     root: str) -> tuple[DataFrame, DataFrame]:
    """Land arriving bars, answer arriving requests from them, and return all landed bars and answers."""
    bars = read_stream(spark, bars_source or source_glob(data_dir, "bars"), TABLES["bars"])
    _run(bars.writeStream.format("parquet").outputMode("append").option("path", f"{root}/bars"), f"{root}/ckpt_bars")
    landed = spark.read.schema(BARS).parquet(f"{root}/bars")
    pred = served_prediction(spark, data_dir)
    answers = f"{root}/answers"
    columns = [c.split()[0] for c in ANSWERS_SCHEMA.split(", ")[:-1]]

    def answer(batch: DataFrame, batch_id: int) -> None:
        with passing_tables(spark):
            out = requests_over_bars(batch, landed, pred, SERVED_VERSION).select(*columns)
            if path_exists(spark, answers):
                done = spark.read.schema(ANSWERS_SCHEMA).parquet(answers).where(F.col("batch_id") != batch_id)
                out = out.join(done.select("request_id"), "request_id", "left_anti")
            overwrite_partitions(out.withColumn("batch_id", F.lit(batch_id)), answers, ["batch_id"])

    reqs = read_stream(spark, requests_source or source_glob(data_dir, "forecast_requests"), FORECAST_REQUESTS)
    _run(reqs.writeStream.foreachBatch(answer), f"{root}/ckpt_requests")
    return landed, spark.read.schema(ANSWERS_SCHEMA).parquet(answers)


def stream_answer_requests(spark: SparkSession, data_dir: str, requests_source: str | None = None,
                           bars_source: str | None = None, root: str | None = None) -> DataFrame:
    """Requests answered once each, from bars landed by their arrival time."""
    root = root or scratch_path(spark, "stream_answer_requests")
    answers = _answer_arrivals(spark, data_dir, requests_source, bars_source, root)[1]
    return answers.select("request_id", "symbol", "price", "model_version", "status")


def stream_request_latency(spark: SparkSession, data_dir: str, requests_source: str | None = None,
                           bars_source: str | None = None, root: str | None = None) -> DataFrame:
    """Per symbol, how long bars wait from their arrival to the first forecast that uses them.

    Tells how often the streams should trigger: waits far above the trigger interval are idle time.
    """
    root = root or scratch_path(spark, "stream_request_latency")
    bars, answers = _answer_arrivals(spark, data_dir, requests_source, bars_source, root)
    return waiting_times(bars, answers.where("status = 'ok'"))


# --------------------------------------------------------------------------- prediction log: drift and accuracy


def _late_flag():
    end_of_day = utc_day_start("ts") + F.expr(DAY)
    return F.col("logged_at") > end_of_day + F.expr(DAY)


STAGED_SCHEMA = T.StructType(list(PREDICTION_LOG.fields) + [
    T.StructField("late", T.BooleanType()), T.StructField("day_key", T.StringType()),
    T.StructField("batch_id", T.LongType())])


def _stage_predictions(spark: SparkSession, source: str, root: str, finalize, files_per_batch: int | None) -> None:
    """Stage each micro-batch by (late, day, batch id), then finalise the days that just closed.

    A day closes when the newest logged_at seen exceeds its end by the one-day
    lateness allowance; from then on every row of that day is late by rule, so
    its kept rows can no longer change.  Each micro-batch reads only the staged
    partitions of the days it closes; replays overwrite their own partitions.
    When a finite input ends, the days still open are closed as well.
    """
    staged = f"{root}/staged"
    horizons = f"{root}/horizons"

    def closed_before(batch_id: int):
        if not path_exists(spark, horizons):
            return None
        return spark.read.parquet(horizons).where(F.col("batch_id") < batch_id).agg(F.max("horizon")).first()[0]

    def stage(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("late", _late_flag()).withColumn("day_key", F.date_format(utc_day_start("ts"),
                                                                                         "yyyy-MM-dd"))
        overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id)), staged, ["late", "day_key", "batch_id"])
        newest = batch.agg(F.max("logged_at")).first()[0]
        prev = closed_before(batch_id)
        horizon = max([h for h in (newest, prev) if h is not None], default=None)
        if horizon is None:
            return
        mark = spark.createDataFrame([(batch_id, horizon)], "batch_id bigint, horizon timestamp")
        overwrite_partitions(mark, horizons, ["batch_id"])
        _close_days(spark, staged, finalize, prev, horizon)

    log = read_stream(spark, source, PREDICTION_LOG, files_per_batch)
    _run(log.writeStream.foreachBatch(stage), f"{root}/ckpt")
    if not path_exists(spark, horizons):
        return
    last = spark.read.parquet(horizons).agg(F.max("horizon")).first()[0]
    _close_days(spark, staged, finalize, last, None)


def _close_days(spark: SparkSession, staged: str, finalize, prev, horizon) -> None:
    """Finalise days closed by ``horizon`` but not by ``prev`` (all days from ``prev`` on when horizon is None)."""
    rows = spark.read.schema(STAGED_SCHEMA).parquet(staged).where(~F.col("late"))
    start = utc_day_start("ts") + F.expr(DAY) + F.expr(DAY)
    if prev is not None:
        rows = rows.where(F.col("day_key") >= F.date_format(F.lit(prev) - F.expr(DAY) - F.expr(DAY) - F.expr(DAY),
                                                            "yyyy-MM-dd"))
        rows = rows.where(start >= F.lit(prev))
    if horizon is not None:
        rows = rows.where(start < F.lit(horizon))
    if rows.limit(1).count():
        finalize(rows)


def _late_counts(spark: SparkSession, staged: str, keys: list[str]) -> DataFrame:
    late = spark.read.schema(STAGED_SCHEMA).parquet(staged).where(F.col("late")).dropDuplicates(["log_id"])
    return late.groupBy(*keys).agg(F.count(F.lit(1)).alias("late_rows"))


def stream_drift(spark: SparkSession, data_dir: str, source: str | None = None, root: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """One drift report per day of bar time, written once the day can no longer change."""
    root = root or scratch_path(spark, "stream_drift")
    base = dr.monitored_index(read_table(spark, data_dir, "drift_baseline"), dr.monitored_columns())  # once, for all batches
    out_path = f"{root}/reports"

    def finalize(kept: DataFrame) -> None:
        kept = kept.dropDuplicates(["log_id"]).withColumn("day", utc_day_start("ts"))
        drift = daily_drift(kept, base, "actual")
        miss = dr.missing_cells(kept, [*FEATURES, "prediction", "actual"], ["day"]).select(
            "day", F.col("share").alias("share_missing_values"), "rows")
        report = miss.join(drift, "day", "left").select(
            F.col("day").alias("metric_ts"), "prediction_drift",
            F.coalesce("num_drifted_columns", F.lit(0)).cast("int").alias("num_drifted_columns"),
            "share_missing_values", F.col("rows").cast("long"),
        )
        overwrite_partitions(report.withColumn("day_key", F.date_format("metric_ts", "yyyy-MM-dd")), out_path,
                             ["day_key"])

    _stage_predictions(spark, source or source_glob(data_dir, "prediction_log"), root, finalize, files_per_batch)
    late = _late_counts(spark, f"{root}/staged", ["day_key"])
    reports = spark.read.parquet(out_path)
    out = reports.join(late, "day_key", "left")
    return out.select("metric_ts", "prediction_drift", "num_drifted_columns", "share_missing_values", "rows",
                      F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"))


def stream_live_accuracy(spark: SparkSession, data_dir: str, source: str | None = None, root: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Daily accuracy per model version from the prediction stream, one day of lateness allowed."""
    root = root or scratch_path(spark, "stream_live_accuracy")
    out_path = f"{root}/accuracy"
    keys = ["model_name", "model_version", "day"]

    def finalize(kept: DataFrame) -> None:
        kept = kept.dropDuplicates(["log_id"]).withColumn("day", utc_day("ts"))
        acc = accuracy_by_day(kept)
        overwrite_partitions(acc.withColumn("day_key", F.date_format("day", "yyyy-MM-dd")), out_path, ["day_key"])

    _stage_predictions(spark, source or source_glob(data_dir, "prediction_log"), root, finalize, files_per_batch)
    late = _late_counts(spark, f"{root}/staged", ["model_name", "model_version", "day_key"])
    res = spark.read.parquet(out_path).join(late, ["model_name", "model_version", "day_key"], "left")
    return res.select(*keys, "n", "rmse", "r2", "bias", "pending",
                      F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"))
