"""Drift reports on the running day, every few seconds.

A micro-batch is reduced to counts, which are added to those of the day so far, so its cost
follows the rows that arrived and not the length of the day.  An interval is reported once a
row of a later interval has arrived; until then its rows are carried from batch to batch.

What is carried lies in two folders that take turns.  A batch reads the one its predecessor
wrote and replaces the other, so it can be repeated after a stop with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import FEATURES
from tickwise.operators import drift as dr
from tickwise.operators import running_drift as rd
from tickwise.schemas import PREDICTION_LOG
from tickwise.session import materialize, path_exists, scratch_path
from tickwise.sources.store import overwrite_partitions
from tickwise.sources.tables import read_table
from tickwise.streaming.jobs import _run, read_stream, source_glob

INTERVAL = 10  # seconds, a divisor of a day's
DAY = 86_400
BATCH_BYTES = 256 * 2**20

WATCHED = [*FEATURES, "prediction", "actual"]
OPEN_ROWS = "log_id long, at long, " + ", ".join(f"{c} double" for c in WATCHED)
TOTALS = "day long, at long, rows long, missing_cells long"
REPORT = "metric_ts timestamp, prediction_drift double, num_drifted_columns int, share_missing_values double, rows long"
CARRIED = {"open": OPEN_ROWS, "totals": TOTALS, "counts": rd.COUNTS}


def day_number(at: str = "at"):
    """The UTC day of an interval, given its end: midnight ends the last interval of the day before."""
    return F.floor((F.col(at) - 1) / DAY)


def reports(rows: DataFrame, carried: dict[str, DataFrame], rulers: dict[str, rd.Ruler]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One report for each interval of ``rows``, and the totals and counts they are made of."""
    rows = rows.withColumn("day", day_number())
    totals = dr.missing_cells(rows, WATCHED, ["day", "at"]).select("day", "at", "rows", "missing_cells")
    totals = materialize(totals.unionByName(carried["totals"]), "totals")
    long = dr.unpivot_finite(rows, [(new, own) for new, _, own in dr.monitored_columns()], ["day", "at"])
    counts = materialize(rd.cell_counts(long, rulers).unionByName(carried["counts"]), "counts")

    times = totals.where("at > 0")
    tests = dr.choose_test(dr.with_p_values(rd.running_statistics(counts, times, rulers), ["at", "column_name", "baseline_std"]))
    drift = tests.groupBy("at").agg(F.max(F.when(F.col("column_name") == "prediction", F.col("score"))).alias("prediction_drift"),
                                    F.count_if("drifted").cast("int").alias("num_drifted_columns"))
    so_far = Window.partitionBy("day").orderBy("at")
    sums = totals.withColumns({c: F.sum(c).over(so_far) for c in ("rows", "missing_cells")}).where("at > 0")
    found = sums.join(drift, "at", "left").select(
        F.timestamp_seconds("at").alias("metric_ts"), "prediction_drift", F.coalesce("num_drifted_columns", F.lit(0)).alias("num_drifted_columns"),
        (F.col("missing_cells") / (F.col("rows") * len(WATCHED))).alias("share_missing_values"), "rows")
    return found, totals, counts


def stream_intraday_drift(spark: SparkSession, data_dir: str, source: str | None = None, root: str | None = None,
                          files_per_batch: int | None = None, index_path: str | None = None) -> DataFrame:
    """Drift of each day's served predictions so far, reported for every 10 seconds in which one was logged.

    A report covers all rows logged on its UTC day before ``metric_ts``, whatever bar they are
    for, compared with the saved baseline.  Scores are exact for a baseline of up to 1,000 values and
    right to within 0.005 beyond.  Rows are expected in the order they were logged; one that
    comes after its interval was reported counts in the next report.

    ``index_path`` names an index of the baseline that ``baseline_snapshot`` stored.
    """
    root = root or scratch_path(spark, "stream_intraday_drift")
    index = dr.BaselineIndex.load(spark, index_path) if index_path else \
        dr.monitored_index(read_table(spark, data_dir, "drift_baseline"), dr.monitored_columns())
    rulers = rd.make_rulers(index)

    def carried(batch_id: int) -> dict[str, DataFrame]:
        """What the batch left for the next one; nothing before the first."""
        folder = f"{root}/carried-{batch_id % 2}"
        there = batch_id >= 0 and path_exists(spark, folder)
        return {name: spark.read.schema(schema).parquet(f"{folder}/{name}") if there else spark.createDataFrame([], schema)
                for name, schema in CARRIED.items()}

    def report(batch: DataFrame, batch_id: int) -> None:
        before = carried(batch_id - 1)
        reported = before["open"].agg(F.max("at")).first()[0] or 0
        end = (F.floor(F.unix_seconds("logged_at") / INTERVAL) + 1) * INTERVAL
        new = batch.select("log_id", F.greatest(end, F.lit(reported)).alias("at"), *WATCHED)
        rows = materialize(new.unionByName(before["open"]).dropDuplicates(["log_id"]), "logged")
        newest = rows.agg(F.max("at")).first()[0] or 0
        found, totals, counts = reports(rows.where(F.col("at") < newest), before, rulers)
        overwrite_partitions(found.withColumn("batch_id", F.lit(batch_id)), f"{root}/reports", ["batch_id"])

        today = F.col("day") == (newest - 1) // DAY
        sums = totals.where(today).groupBy("day").agg(F.sum("rows").alias("rows"), F.sum("missing_cells").alias("missing_cells"))
        left = {"open": rows.where(F.col("at") == newest), "totals": sums.withColumn("at", F.lit(0).cast("long")),
                "counts": rd.added_up(counts.where(today))}
        for name, table in left.items():
            table.write.mode("overwrite").parquet(f"{root}/carried-{batch_id % 2}/{name}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(f"{root}/last")

    log = read_stream(spark, source or source_glob(data_dir, "prediction_log"), PREDICTION_LOG, files_per_batch, BATCH_BYTES)
    _run(log.writeStream.foreachBatch(report), f"{root}/ckpt")
    if not path_exists(spark, f"{root}/last"):
        return spark.createDataFrame([], REPORT)
    # the input has ended, so the interval still open is complete as well; a restart reports it anew
    last = carried(spark.read.parquet(f"{root}/last").first()["batch_id"])
    final = reports(last["open"], last, rulers)[0]
    return spark.read.schema(REPORT).parquet(f"{root}/reports").drop("batch_id").unionByName(final)
