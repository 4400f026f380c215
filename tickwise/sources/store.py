"""Tables the jobs write: bar store, metrics history, run history, model store, snapshots.

All are Parquet folders.  Writes are idempotent: a rerun overwrites the same
partitions (dynamic partition overwrite), so a retried task, stage or job never
duplicates rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.boosting import BoostedTrees, Tree
from tickwise.schemas import MONITOR_METRICS
from tickwise.session import materialize, path_exists, scratch_path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_bar_store(bars: DataFrame, path: str) -> None:
    """Bars partitioned by symbol; a rerun replaces the whole store.

    A symbol's month is written by one task, so the number of files does not follow the
    number of tasks.  Symbols such as ``EURUSD=X`` are escaped in folder names and read back unchanged.
    """
    bars.repartition("symbol", F.trunc("ts", "month")).write.mode("overwrite").partitionBy("symbol").parquet(path)


def read_bar_store(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if schema is not None else read_by_symbol(spark, path)


def read_by_symbol(spark: SparkSession, path: str) -> DataFrame:
    """A store partitioned by symbol, with symbols such as 005930 kept as text."""
    found = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T.StringType() if f.name == "symbol" else f.dataType) for f in found.fields]
    return spark.read.schema(T.StructType(fields)).parquet(path)


@dataclass
class MetricsTable:
    """Drift-metrics history, one partition per day; each row names the batch that wrote it.

    ``append`` with a batch id already stored replaces that batch's rows on the days it
    brings, so replays are harmless; ``replace_periods`` replaces whole days.
    """

    spark: SparkSession
    path: str
    schema: T.StructType = MONITOR_METRICS

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, name: str) -> "MetricsTable":
        return cls(spark, path or scratch_path(spark, name))

    def _stored(self) -> DataFrame:
        text = [T.StructField(c, T.StringType()) for c in ("batch_id", "day")]
        return self.spark.read.schema(T.StructType([*self.schema.fields, *text])).parquet(self.path)

    def _stamped(self, rows: DataFrame, batch_id: Column) -> DataFrame:
        day = F.coalesce(F.date_format("metric_ts", "yyyy-MM-dd"), F.lit("unknown"))
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                           batch_id.cast("string").alias("batch_id"), day.alias("day"))

    def _replace_days(self, rows: DataFrame) -> None:
        overwrite_partitions(rows.repartition("day"), self.path, ["day"])

    def recreate(self) -> None:
        empty = self._stamped(self.spark.createDataFrame([], self.schema), F.lit(""))
        empty.write.mode("overwrite").partitionBy("day").parquet(self.path)

    def append(self, rows: DataFrame, batch_id: str | int | Column) -> None:
        """Add rows under one batch id, or under the ids that a column of ``rows`` gives."""
        new = materialize(self._stamped(rows, batch_id if isinstance(batch_id, Column) else F.lit(batch_id)), "metrics")
        days = [r["day"] for r in new.select("day").distinct().collect()]
        others = self._stored().where(F.col("day").isin(days)).join(new.select("batch_id").distinct(), "batch_id", "left_anti")
        # the days being replaced are read here, so the result is stored before it is written over them
        self._replace_days(materialize(others.unionByName(new), "metrics"))

    def replace_periods(self, rows: DataFrame) -> None:
        self._replace_days(self._stamped(rows, F.lit("period")))

    def read(self) -> DataFrame:
        return self._stored().drop("batch_id", "day")


LINEAR_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("family", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
    ]
)


class ModelNotFound(LookupError):
    """No stored model under that name and version."""


@dataclass
class LinearModelStore:
    """Linear model versions stored as rows under ``name=<name>/version=<version>``."""

    spark: SparkSession
    path: str

    def save(self, models: DataFrame) -> None:
        rows = models.select(*[F.col(f.name).cast(f.dataType) for f in LINEAR_MODEL_SCHEMA.fields])
        overwrite_partitions(rows, self.path, ["name", "version"])

    def all(self) -> DataFrame:
        return self.spark.read.schema(LINEAR_MODEL_SCHEMA).parquet(self.path)

    def load(self, name: str, version: int) -> DataFrame:
        """The stored row of (name, version); fails when there is none."""
        found = self.all().where((F.col("name") == name) & (F.col("version") == version))
        if found.limit(1).count() == 0:
            raise ModelNotFound(f"no model {name!r} version {version}")
        return found


TREE_MODEL_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("cut", T.DoubleType()),
    T.StructField("first_child", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


@dataclass
class TreeModelStore:
    """Tree ensembles by name and version, one row for each node.

    A row whose ``feature`` is at most ``cut`` goes on to ``first_child``, others to the node
    after it; a node without a feature is a leaf.  The base prediction is the value of tree -1,
    which also lists the features in model order.
    """

    spark: SparkSession
    path: str

    def save(self, name: str, version: int, model: BoostedTrees) -> None:
        rows = [(name, version, model.features, -1, 0, None, None, None, model.base)]
        for k, tree in enumerate(model.trees):
            for node, (f, cut, first, value) in enumerate(zip(tree.feature.tolist(), tree.cut.tolist(), tree.first.tolist(), tree.value.tolist(), strict=True)):
                rows.append((name, version, None, k, node, *((model.features[f], cut, first, None) if f >= 0 else (None, None, None, value))))
        overwrite_partitions(self.spark.createDataFrame(rows, TREE_MODEL_SCHEMA).coalesce(1), self.path, ["name", "version"])

    def load(self, name: str, version: int) -> BoostedTrees:
        """The stored ensemble of (name, version); fails when there is none."""
        rows = []
        if path_exists(self.spark, self.path):
            stored = self.spark.read.schema(TREE_MODEL_SCHEMA).parquet(self.path)
            rows = stored.where((F.col("name") == name) & (F.col("version") == version)).orderBy("tree", "node").collect()
        if not rows:
            raise ModelNotFound(f"no model {name!r} version {version}")
        features, trees = list(rows[0]["features"]), []
        place = {f: k for k, f in enumerate(features)}
        for _, nodes in groupby(rows[1:], key=lambda r: r["tree"]):
            found = [(place.get(r["feature"], -1), r["cut"] or 0.0, r["first_child"] or 0, r["value"] or 0.0) for r in nodes]
            trees.append(Tree(*map(np.array, zip(*found, strict=True))))
        return BoostedTrees(features, rows[0]["value"], trees)


def append_runs(runs: DataFrame, path: str, batch_id: str) -> None:
    """Append run records; the same ``batch_id`` written twice is stored once."""
    overwrite_partitions(runs.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
