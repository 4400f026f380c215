"""Drift of a day that is still running, from counts that only grow.

Each monitored column of the baseline gets a ruler: marks that cut its range into cells.
Served values are reduced to counts for each cell, and counts of later rows are added to
earlier ones, so a report needs neither the day's rows nor the baseline again.

* A baseline of up to ``SMALL_BASELINE`` values has a mark at each of them.  The tests used
  there only compare shares at and between those values, so they are exact.
* A larger baseline has marks every ``CELL`` standard deviations.  The distance between both
  distributions is then right to within ``CELL`` of its normalised score.  What lies outside
  the baseline's range is kept as a sum of distances, which is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.drift import SMALL_BASELINE, BaselineIndex

CELL = 0.005
FEW_VALUES = 5  # the choice of test asks whether both sides together have more distinct values
NEW_VALUE = -1  # cell number of rows that each stand for one distinct value the baseline lacks
REPORTS_AT_ONCE = 64

COUNTS = "day long, at long, column_name string, cell int, value double, n long, beyond double"
STATISTICS = ("at long, column_name string, n long, m long, k long, ks_statistic double, wasserstein double, "
              "jensen_shannon double, chi_square double, z double, baseline_std double")


@dataclass
class Ruler:
    """Marks of one column, and how many baseline values lie in each cell.

    Cell 2i + 1 is mark i itself, and cell 2i lies between the marks before and at i.
    """

    marks: np.ndarray
    known: np.ndarray  # the baseline's distinct values if there are at most FEW_VALUES, else empty
    kinds: int
    deviation: float
    counts: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.marks, values)
        return 2 * at + (self.marks[np.minimum(at, len(self.marks) - 1)] == values)

    def beyond(self, values: np.ndarray) -> np.ndarray:
        """How far each value lies outside the baseline's range."""
        return np.maximum(values - self.marks[-1], 0) + np.maximum(self.marks[0] - values, 0)

    def statistics(self, current: np.ndarray, beyond: np.ndarray, new_values: np.ndarray) -> dict[str, np.ndarray]:
        """Test statistics for each row of cell counts in ``current``."""
        n, m = self.counts.sum(), current.sum(axis=1)
        p, q = self.counts / n, current / m[:, None]
        gap = np.abs(np.cumsum(p) - np.cumsum(q, axis=1))
        area = (gap[:, 1:-2:2] + gap[:, 2:-1:2]) @ np.diff(self.marks) / 2 + beyond / m
        middle = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            terms = np.where(p > 0, p * np.log(p / middle), 0) + np.where(q > 0, q * np.log(q / middle), 0)
            expected = p * m[:, None]
            chi = np.where(expected > 0, (current - expected) ** 2 / expected, np.where(current > 0, np.inf, 0)).sum(axis=1)
            lowest = ((p > 0) | (q > 0)).argmax(axis=1)
            p1, p2 = p[lowest], q[np.arange(len(q)), lowest]
            pooled = (n * p1 + m * p2) / (n + m)
            z = (p1 - p2) / np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
        return {"n": np.full(len(m), n), "m": m.astype(np.int64), "k": self.kinds + new_values, "ks_statistic": gap.max(axis=1), "wasserstein": area,
                "jensen_shannon": np.sqrt(np.maximum(terms.sum(axis=1) / 2, 0)), "chi_square": chi,
                "z": np.where((pooled <= 0) | (pooled >= 1), 0, z), "baseline_std": np.full(len(m), self.deviation)}


def in_cells(long: DataFrame, rulers: dict[str, Ruler]) -> DataFrame:
    """Add cell, beyond and is_new to rows of column_name and value; columns without a ruler are left out."""
    shared = long.sparkSession.sparkContext.broadcast(rulers)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("column_name").to_numpy(zero_copy_only=False)
            for name in set(names.tolist()) & set(shared.value):
                ruler, part = shared.value[name], batch.filter(pa.array(names == name))
                values = part.column("value").to_numpy()
                is_new = ~np.isin(values, ruler.known) if len(ruler.known) else np.zeros(len(values), bool)
                added = [pa.array(ruler.cells(values), pa.int32()), pa.array(ruler.beyond(values)), pa.array(is_new)]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "cell", "beyond", "is_new"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in long.schema.fields)
    return long.mapInArrow(place, f"{schema}, cell int, beyond double, is_new boolean")


def make_rulers(index: BaselineIndex) -> dict[str, Ruler]:
    """A ruler for each column of the baseline.  Their size follows the baseline's range in standard deviations, not its rows."""
    columns = index.columns.collect()
    listed = [r["column_name"] for r in columns if r["n"] <= SMALL_BASELINE or r["b_k"] <= FEW_VALUES]
    values = index.values.where(F.col("column_name").isin(listed)).select("column_name", "value").toPandas()
    rulers = {}
    for r in columns:
        own = np.sort(values["value"][values["column_name"] == r["column_name"]].to_numpy(float))
        marks = own
        if r["n"] > SMALL_BASELINE:
            steps = int(np.ceil((r["b_max"] - r["b_min"]) / (CELL * max(r["baseline_std"], 0.001))))
            marks = np.union1d(own, np.linspace(r["b_min"], r["b_max"], steps + 1))
        known = own if r["b_k"] <= FEW_VALUES else own[:0]
        rulers[r["column_name"]] = Ruler(marks, known, r["b_k"], r["baseline_std"], np.zeros(2 * len(marks) + 1, np.int64))
    placed = in_cells(index.values.select("column_name", "value", "cb"), rulers)
    for r in placed.groupBy("column_name", "cell").agg(F.sum("cb").alias("n")).collect():
        rulers[r["column_name"]].counts[r["cell"]] = r["n"]
    return rulers


def cell_counts(long: DataFrame, rulers: dict[str, Ruler]) -> DataFrame:
    """Counts, as in ``COUNTS``, of rows of day, at, column_name and value."""
    placed = in_cells(long.select("day", "at", "column_name", "value"), rulers)
    none = F.lit(None).cast("double")
    counts = placed.groupBy("day", "at", "column_name", "cell").agg(F.count(F.lit(1)).alias("n"), F.sum("beyond").alias("beyond"))
    counts = counts.select("day", "at", "column_name", "cell", none.alias("value"), "n", "beyond")
    if not any(len(r.known) for r in rulers.values()):
        return counts
    new = placed.where("is_new").groupBy("day", "column_name", "value").agg(F.min("at").alias("at"))
    return counts.unionByName(new.select("day", "at", "column_name", F.lit(NEW_VALUE).alias("cell"), "value", F.lit(1).cast("long").alias("n"),
                                         F.lit(0.0).alias("beyond")))


def added_up(counts: DataFrame) -> DataFrame:
    """Each day's counts as of its end, with ``at`` 0: what later counts of the day are added to.

    Of the values that the baseline lacks, the first few are kept: more do not change the choice of test.
    """
    keys = ["day", "column_name", "cell", "value"]
    summed = counts.where(F.col("cell") != NEW_VALUE).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("beyond").alias("beyond"))
    first = _first_new_values(counts).groupBy(*keys).agg(F.max("n").alias("n"), F.max("beyond").alias("beyond"))
    return summed.unionByName(first).select("day", F.lit(0).cast("long").alias("at"), *keys[1:], "n", "beyond")


def _first_new_values(counts: DataFrame) -> DataFrame:
    """Up to FEW_VALUES + 1 distinct new values of each day and column, at the time each was first seen."""
    new = counts.where(F.col("cell") == NEW_VALUE).groupBy("day", "column_name", "cell", "value").agg(
        F.min("at").alias("at"), F.max("n").alias("n"), F.max("beyond").alias("beyond"))
    order = Window.partitionBy("day", "column_name").orderBy("at", "value")
    return new.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= FEW_VALUES + 1).drop("_r")


def running_statistics(counts: DataFrame, times: DataFrame, rulers: dict[str, Ruler]) -> DataFrame:
    """Test statistics of each column at each of ``times`` (day, at), over the day's counts up to then."""
    shared = counts.sparkSession.sparkContext.broadcast(rulers)
    names = [f.split()[0] for f in STATISTICS.split(", ")]

    def follow(key, pdf: pd.DataFrame) -> pd.DataFrame:
        ruler = shared.value[key[1]]
        asked = np.unique(pdf["at"][pdf["cell"].isna()].to_numpy())
        if not len(asked):  # a day that is only carried on
            return pd.DataFrame({name: [] for name in names})
        pdf = pdf[pdf["cell"].notna()]
        row, cell, n = np.searchsorted(asked, pdf["at"].to_numpy()), pdf["cell"].to_numpy(int), pdf["n"].to_numpy(float)
        new = cell == NEW_VALUE
        new_values = np.cumsum(np.bincount(row[new], minlength=len(asked)))
        beyond = np.cumsum(np.bincount(row[~new], pdf["beyond"].to_numpy(float)[~new], len(asked)))
        width, before, parts = len(ruler.counts), np.zeros(len(ruler.counts)), []
        for start in range(0, len(asked), REPORTS_AT_ONCE):
            rows = min(REPORTS_AT_ONCE, len(asked) - start)
            here = ~new & (row >= start) & (row < start + rows)
            current = np.bincount((row[here] - start) * width + cell[here], n[here], rows * width).reshape(rows, width)
            current[0] += before
            current = np.cumsum(current, axis=0)
            before = current[-1]
            some = np.flatnonzero(current.any(axis=1))
            at = start + some
            found = ruler.statistics(current[some], beyond[at], new_values[at])
            parts.append(pd.DataFrame({"at": asked[at], "column_name": key[1], **found}))
        return pd.concat(parts)[names]

    counts = counts.where(F.col("cell") != NEW_VALUE).unionByName(_first_new_values(counts).select(counts.columns))
    every = times.select("day", "at", F.explode(F.array(*map(F.lit, sorted(rulers)))).alias("column_name"))
    rows = counts.drop("value").unionByName(every, allowMissingColumns=True)
    return rows.groupBy("day", "column_name").applyInPandas(follow, STATISTICS)
