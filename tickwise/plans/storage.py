"""Jobs that write and read back stores: bar store, ingest and merge, snapshots, metrics, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.config import FEATURES, TARGET
from tickwise.operators.bars import BAR_STORE_COLUMNS, resolve_revisions, split_valid
from tickwise.operators.datasets import complete_condition
from tickwise.operators.drift import monitored_columns, monitored_index
from tickwise.plans.common import FEATURE_INPUTS, features, series, served_prediction, utc
from tickwise.schemas import BARS
from tickwise.session import materialize, passing_tables, path_exists, scratch_path
from tickwise.functions.columns import linear_prediction
from tickwise.sources.store import (
    LinearModelStore,
    MetricsTable,
    overwrite_partitions,
    read_bar_store,
    write_bar_store,
    write_snapshot,
)
from tickwise.sources.tables import clean_bar_prices, read_table


def write_bars(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The bar series written partitioned by symbol (replacing any earlier write) and read back."""
    target = path or scratch_path(spark, "bar_store")
    write_bar_store(series(spark, data_dir), target)
    stored = read_bar_store(spark, target)
    return stored.select("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume")


def ingest(bars: DataFrame, store_path: str, quarantine_path: str) -> None:
    """Resolve revisions, quarantine invalid winners, store clean bars partitioned by symbol."""
    clean, quarantine = split_valid(resolve_revisions(bars))
    write_bar_store(clean, store_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def ingest_bars(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clean bar store from the raw feed: latest revision per (symbol, ts), invalid bars quarantined."""
    root = path or scratch_path(spark, "ingest")
    ingest(read_table(spark, data_dir, "bars"), f"{root}/bars", f"{root}/quarantine")
    return read_bar_store(spark, f"{root}/bars").select(*BAR_STORE_COLUMNS)


QUARANTINE_COLUMNS = [*BAR_STORE_COLUMNS, "reason"]


def merge_batch(store: DataFrame, quarantine: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert ``batch`` into (store, quarantine); returns the new pair.

    Stored rows, quarantined rows (kept as tombstones with their received_at) and
    the batch compete per (symbol, ts): the latest received row wins and is then
    validated.  Replaying a batch, or merging in any split, gives the same pair.
    """
    candidates = (
        store.select(*BAR_STORE_COLUMNS)
        .unionByName(quarantine.select(*BAR_STORE_COLUMNS))
        .unionByName(clean_bar_prices(batch.select(*BAR_STORE_COLUMNS)))
    )
    return split_valid(resolve_revisions(candidates))


LEDGER_SCHEMA = T.StructType([*BARS.fields, *[T.StructField(c, T.StringType()) for c in ("reason", "month")]])
LEDGER_PARTS = ["symbol", "month"]


def upsert_bars(spark: SparkSession, batch: DataFrame, ledger_path: str) -> None:
    """Merge one batch into the ledger; only the months of a symbol that the batch touches are rewritten.

    The ledger holds every key's winning row, valid or quarantined (with its
    reason), so a partition is never left empty and a quarantined key keeps its
    received_at for later comparisons.  The list of touched partitions is bounded by
    the listed instruments and the months of history.
    """
    month = F.date_format("ts", "yyyy-MM").alias("month")
    parts = [tuple(r) for r in batch.select("symbol", month).distinct().collect()]
    if not parts:
        return
    touched = spark.createDataFrame(parts, "symbol string, month string")
    # the lists prune the folders to read, the join drops pairs that only their product holds
    current = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(
        F.col("symbol").isin(sorted({s for s, _ in parts})) & F.col("month").isin(sorted({m for _, m in parts}))
    ).join(touched, LEDGER_PARTS, "left_semi")
    store = current.where(F.col("reason").isNull())
    quarantine = current.where(F.col("reason").isNotNull())
    new_store, new_quarantine = merge_batch(store, quarantine, batch)
    merged = new_store.withColumn("reason", F.lit(None).cast("string")).unionByName(new_quarantine)
    # the merge reads the partitions it replaces, so its result is materialised first
    with passing_tables(spark):
        merged = materialize(merged.select("*", month))
        overwrite_partitions(merged.repartition(*LEDGER_PARTS), ledger_path, LEDGER_PARTS)


def create_ledger(spark: SparkSession, ledger_path: str) -> None:
    """An empty ledger, unless one is already there (a restarted job keeps its state)."""
    if not path_exists(spark, ledger_path):
        spark.createDataFrame([], LEDGER_SCHEMA).write.partitionBy(*LEDGER_PARTS).parquet(ledger_path)


def ledger_store(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The clean bars held by a ledger."""
    stored = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return stored.where(F.col("reason").isNull()).select(*BAR_STORE_COLUMNS)


def merge_late_bars(spark: SparkSession, data_dir: str, cutoff=None, merges: int = 3,
                    path: str | None = None) -> DataFrame:
    """Store from bars received before ``cutoff``, then the rest merged in received_at order.

    Each merge rewrites only the months of a symbol that its batch touches; merging a batch again
    (after a stop, or a replay) leaves the store unchanged.
    """
    cutoff_ts = F.lit(cutoff or utc(2026, 4, 20)).cast("timestamp")
    raw = read_table(spark, data_dir, "bars")
    ledger = f"{path or scratch_path(spark, 'merge')}/ledger"
    create_ledger(spark, ledger)
    upsert_bars(spark, raw.where(F.col("received_at") < cutoff_ts), ledger)
    with passing_tables(spark):
        # stored once, as every merge would otherwise look for its rows in the whole feed
        late = materialize(raw.where(F.col("received_at") >= cutoff_ts), "late-bars")
        edges = late.agg(F.percentile_approx(F.unix_micros("received_at"),
                                             [i / merges for i in range(1, merges)], 10_000).alias("e")).first()["e"]
        bounds = [None, *(edges or []), None]
        for i in range(merges):
            lo, hi = bounds[i], bounds[i + 1]
            part = late
            if lo is not None:
                part = part.where(F.unix_micros("received_at") > F.lit(lo))
            if hi is not None:
                part = part.where(F.unix_micros("received_at") <= F.lit(hi))
            upsert_bars(spark, part, ledger)
    return ledger_store(spark, ledger)


def baseline_snapshot(spark: SparkSession, data_dir: str, start=None, end=None, path: str | None = None) -> DataFrame:
    """Scored complete feature rows of a period, saved as the drift baseline and read back.

    Its index for drift jobs is stored beside it, in a folder of the same name with ``-index``.
    """
    start_ts = F.lit(start or utc(2026, 3, 2)).cast("timestamp")
    end_ts = F.lit(end or utc(2026, 3, 9)).cast("timestamp")
    feats = features(spark, data_dir, FEATURE_INPUTS).where(complete_condition())
    rows = feats.where((F.col("ts") >= start_ts) & (F.col("ts") < end_ts)).select(
        "symbol", "ts", *FEATURES, TARGET, served_prediction(spark, data_dir).alias("prediction")
    )
    path = path or scratch_path(spark, "baseline")
    saved = write_snapshot(rows, path)
    monitored_index(saved, monitored_columns()).save(f"{path}-index")
    return saved


def write_metrics(spark: SparkSession, data_dir: str, batch_rows: int = 12, path: str | None = None) -> DataFrame:
    """Recreate the metrics table and append the stored report rows in batches of 12, in file order.

    A batch is named by its file and place there, so a rerun gives every row the same batch.
    """
    table = MetricsTable.at(spark, path, "metrics")
    table.recreate()
    place = F.floor(F.col("_metadata.row_index") / F.lit(batch_rows))
    rows = read_table(spark, data_dir, "monitor_metrics").select(
        "*", F.concat_ws("-", F.col("_metadata.file_name"), place).alias("batch"))
    table.append(rows, F.col("batch"))
    return table.read()


def model_roundtrip(spark: SparkSession, data_dir: str, symbols=None, path: str | None = None) -> DataFrame:
    """Linear versions saved by (name, version), loaded back, and scored on every complete row."""
    store = LinearModelStore(spark, path or scratch_path(spark, "model_store"))
    mv = read_table(spark, data_dir, "model_versions").where(F.col("coefficients").isNotNull())
    store.save(mv)
    keys = [(r["name"], r["version"]) for r in mv.select("name", "version").collect()]
    loaded = [store.load(n, v).first() for n, v in keys]
    rows = features(spark, data_dir, FEATURE_INPUTS).where(complete_condition())
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(list(symbols)))
    preds = F.explode(F.array(*[
        F.struct(F.lit(m["name"]).alias("name"), F.lit(m["version"]).cast("int").alias("version"),
                 linear_prediction(m["coefficients"], m["intercept"], m["features"]).alias("prediction"))
        for m in loaded
    ]))
    return rows.select("symbol", "ts", preds.alias("_p")).select("_p.name", "_p.version", "symbol", "ts",
                                                                  "_p.prediction")
