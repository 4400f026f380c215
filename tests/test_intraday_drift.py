"""Reports on the running day equal a plain recount, for small and large baselines and any micro-batch split."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwise.config import FEATURES
from tickwise.operators import drift as dr
from tickwise.operators import running_drift as rd
from tickwise.streaming.intraday import stream_intraday_drift

from helpers import assert_same_rows
from test_streaming import split_files, stage


def exact_reports(spark, data_dir: str):
    """Every report from all rows of its day up to then, by the exact tests."""
    log = spark.read.parquet(os.path.join(data_dir, "prediction_log.parquet")).dropDuplicates(["log_id"])
    end = F.timestamp_seconds((F.floor(F.unix_seconds("logged_at") / 10) + 1) * 10)
    log = log.withColumns({"metric_ts": end, "day": F.to_date("logged_at")})
    ends = log.select("day", "metric_ts").distinct()
    so_far = ends.join(log.withColumnRenamed("metric_ts", "own"), "day").where("own <= metric_ts")
    base = spark.read.parquet(os.path.join(data_dir, "drift_baseline.parquet"))
    per = dr.column_drift(base, so_far, dr.monitored_columns(), groups=["metric_ts"])
    counts = per.groupBy("metric_ts").agg(F.max(F.when(F.col("column_name") == "prediction", F.col("score"))).alias("prediction_drift"),
                                          F.count_if("drifted").cast("int").alias("num_drifted_columns"))
    missing = dr.missing_cells(so_far, [*FEATURES, "prediction", "actual"], ["metric_ts"])
    return missing.select("metric_ts", F.col("share").alias("share_missing_values"), "rows").join(counts, "metric_ts", "left")


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_reports_equal_a_recount(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = stream_intraday_drift(spark, data_dir).toPandas().set_index("metric_ts").sort_index()
    expected = exact_reports(spark, data_dir).toPandas().set_index("metric_ts").sort_index()
    assert found.index.equals(expected.index)
    assert (found["rows"] == expected["rows"]).all()
    assert np.allclose(found["share_missing_values"], expected["share_missing_values"])
    tolerance = 0.005 if folder == "mid_dir" else 1e-9  # the smaller table has under 1,000 baseline values
    assert np.allclose(found["prediction_drift"], expected["prediction_drift"], rtol=0, atol=tolerance, equal_nan=True)
    near = (found["num_drifted_columns"] - expected["num_drifted_columns"]).abs()
    assert near.max() <= (1 if folder == "mid_dir" else 0)


def test_same_reports_for_any_split_and_after_a_restart(spark, small_dir, scratch):
    source = os.path.join(small_dir, "prediction_log.parquet")
    paths = split_files(source, os.path.join(scratch, "parts"), 5, ["logged_at", "log_id"])
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "run")
    stage(paths, landing, 3)
    early = stream_intraday_drift(spark, small_dir, source=landing, root=root, files_per_batch=1).toPandas()
    stage(paths, landing, 5)
    late = stream_intraday_drift(spark, small_dir, source=landing, root=root, files_per_batch=1).toPandas()
    assert_same_rows(late, stream_intraday_drift(spark, small_dir).toPandas(), ["metric_ts"])
    closed = early.sort_values("metric_ts")[:-1]  # the last interval may still have been open
    assert_same_rows(closed, late[late["metric_ts"].isin(closed["metric_ts"])], ["metric_ts"])
    assert pq.read_metadata(source).num_rows > len(late) > len(early)


def test_few_distinct_values_choose_the_test(spark):
    """A constant baseline column: the number of distinct new values decides which test counts."""
    base = spark.createDataFrame([("a", 1.0)] * 4, "column_name string, value double")
    rulers = rd.make_rulers(dr.BaselineIndex.of(base))
    seen = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    long = spark.createDataFrame([(0, k + 1, "a", v) for k, v in enumerate(seen)], "day long, at long, column_name string, value double")
    counts = rd.cell_counts(long, rulers)
    times = long.select("day", "at")
    tests = dr.choose_test(dr.with_p_values(rd.running_statistics(counts, times, rulers), ["at", "column_name", "baseline_std"]))
    assert [r["test"] for r in tests.orderBy("at").collect()] == ["z"] * 3 + ["chi_square"] * 3 + ["ks"] * 3
    # carried on from the fourth row, the rest is the same
    carried = rd.added_up(counts.where("at <= 4")).unionByName(rd.cell_counts(long.where("at > 4"), rulers))
    again = rd.running_statistics(carried, times.where("at > 4"), rulers).toPandas()
    whole = rd.running_statistics(counts, times, rulers).where("at > 4").toPandas()
    again["k"], whole["k"] = again["k"].clip(upper=6), whole["k"].clip(upper=6)
    assert_same_rows(again, whole, ["at"])
