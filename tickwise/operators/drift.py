"""Distribution drift between a saved baseline and current data, per column (and per period).

Both sides are unpivoted to (column_name, value) with missing and infinite
values removed, then reduced to value counts.  Everything else works on those
counts:

* Kolmogorov-Smirnov and Wasserstein need both empirical CDFs in value order.
  Values are cut into quantile buckets per column; running sums inside a
  (column, bucket) window plus bucket offsets from a tiny prefix table give the
  CDFs, so no window ever holds a whole column.
* Jensen-Shannon, chi-square and the two-proportion z-test are plain sums over
  value counts.
* Tail probabilities are computed on the reduced rows (one per column).

``groups`` adds keys such as a day or a symbol: each group's current values are
compared with the whole baseline.  The baseline is reduced once to value counts
with cumulative count and sum, and each group looks up the baseline CDF and
quantiles it needs (``distribution_tests``); the baseline is never repeated per
group.  ``quantile_grid_drift`` trades exactness for fixed-size summaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.config import FEATURES
from tickwise.functions.columns import is_finite, is_missing_or_infinite
from tickwise.functions.stats import chi2_sf_udf, ks_p_udf, normal_p_udf
from tickwise.session import materialize

STAT_P = 0.05
DISTANCE = 0.1
SMALL_BASELINE = 1000
CDF_BUCKETS = 64
# Buckets per key when many keys (days, symbols) are compared at once.
GROUP_BUCKETS = 16
# Rows a bucket should hold at most; larger inputs are cut into more buckets.
BUCKET_ROWS = 2_000_000
# Distinct baseline values, over all columns, that may be sent to every task (32 bytes each).
INDEX_ROWS = 2_000_000


def monitored_columns(target_current: str = "actual", target_baseline: str = "adj_close") -> list[tuple[str, str, str]]:
    """(name, baseline column, current column) for the features, the target and the prediction."""
    cols = [(f, f, f) for f in FEATURES]
    cols.append(("target", target_baseline, target_current))
    cols.append(("prediction", "prediction", "prediction"))
    return cols


def unpivot_finite(df: DataFrame, columns: Sequence[tuple[str, str]], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., column_name, value) for every finite cell of the given columns."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(src).cast("double").alias("value"))
                  for name, src in columns])
    )
    long = df.select(*keys, cells.alias("_c")).select(*keys, "_c.column_name", "_c.value")
    return long.where(is_finite("value"))


def value_counts(baseline_long: DataFrame, current_long: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """(column_name, groups..., value, cb, cc): counts per distinct value on each side."""
    g = ["column_name", *groups]
    if groups:
        raise ValueError("value_counts merges whole columns; use distribution_tests for groups")
    base = baseline_long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cb"))
    cur = current_long.groupBy(*g, "value").agg(F.count(F.lit(1)).alias("cc"))
    vc = base.join(cur, [*g, "value"], "full_outer")
    return vc.select(*g, "value", F.coalesce("cb", F.lit(0)).alias("cb"), F.coalesce("cc", F.lit(0)).alias("cc"))


def cdf_distances(vc: DataFrame, keys: Sequence[str], buckets: int = CDF_BUCKETS) -> DataFrame:
    """Per key: KS statistic (largest CDF gap) and W1 (area between the CDFs)."""
    keys = list(keys)
    totals = vc.groupBy(*keys).agg(F.sum("cb").alias("_n"), F.sum("cc").alias("_m"))
    d = _quantile_buckets(vc, keys, "value", buckets).withColumnRenamed("_b", "_bucket")
    per_bucket = d.groupBy(*keys, "_bucket").agg(
        F.sum("cb").alias("_bb"), F.sum("cc").alias("_bc"), F.min("value").alias("_bmin")
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_bb").over(before), F.lit(0)).alias("_ob"),
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_oc"),
        F.lead("_bmin").over(wb).alias("_next_bucket_min"),
    )
    d = d.join(per_bucket, [*keys, "_bucket"], "inner").join(totals, keys, "inner")
    w = Window.partitionBy(*keys, "_bucket").orderBy("value")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns(
        {
            "_fb": F.try_divide(F.col("_ob") + F.sum("cb").over(running), F.col("_n")),
            "_fc": F.try_divide(F.col("_oc") + F.sum("cc").over(running), F.col("_m")),
            "_next": F.coalesce(F.lead("value").over(w), F.col("_next_bucket_min")),
        }
    )
    gap = F.abs(F.col("_fb") - F.col("_fc"))
    return d.groupBy(*keys).agg(
        F.max(gap).alias("ks_statistic"),
        F.sum(F.when(F.col("_next").isNotNull(), gap * (F.col("_next") - F.col("value"))).otherwise(0.0)).alias(
            "wasserstein"
        ),
    )


def frequency_tests(vc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: n, m, k, Jensen-Shannon distance, chi-square statistic, two-proportion z."""
    keys = list(keys)
    totals = vc.groupBy(*keys).agg(F.sum("cb").alias("n"), F.sum("cc").alias("m"))
    d = vc.join(totals, keys, "inner")
    p = F.try_divide(F.col("cb"), F.col("n"))
    q = F.try_divide(F.col("cc"), F.col("m"))
    mid = (p + q) / 2
    js_term = F.when(p > 0, p * F.log(p / mid)).otherwise(0.0) + F.when(q > 0, q * F.log(q / mid)).otherwise(0.0)
    expected = p * F.col("m")
    chi_term = F.when(expected > 0, (F.col("cc") - expected) ** 2 / expected).otherwise(0.0)
    agg = d.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("m").alias("m"),
        F.count(F.lit(1)).alias("k"),
        F.sum(js_term).alias("_js2"),
        F.sum(chi_term).alias("_chi"),
        F.max(F.when((expected == 0) & (F.col("cc") > 0), 1).otherwise(0)).alias("_chi_inf"),
        F.min_by(F.struct("cb", "cc"), "value").alias("_low"),
    )
    n, m = F.col("n"), F.col("m")
    p1 = F.try_divide(F.col("_low.cb"), n)
    p2 = F.try_divide(F.col("_low.cc"), m)
    pooled = (n * p1 + m * p2) / (n + m)
    z = F.when((pooled <= 0) | (pooled >= 1), F.lit(0.0)).otherwise(
        (p1 - p2) / F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n + F.lit(1.0) / m))
    )
    return agg.select(
        *keys,
        "n",
        "m",
        "k",
        F.sqrt(F.greatest(F.lit(0.0), F.col("_js2") * 0.5)).alias("jensen_shannon"),
        F.when(F.col("_chi_inf") == 1, F.lit(float("inf"))).otherwise(F.col("_chi")).alias("chi_square"),
        z.alias("z"),
    )


def bucket_index(edges: Column, value: Column, n_edges: int) -> Column:
    """Number of ``edges`` (sorted ascending) below ``value``, by binary search.

    Built as a balanced tree of comparisons against ``element_at``, so each row
    costs log2(n) compiled comparisons instead of a scan of the array.
    """

    def search(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(0)
        mid = (lo + hi) // 2
        below = F.element_at(edges, mid + 1) < value
        return F.when(below, F.lit(mid - lo + 1) + search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, n_edges)


def bucket_count(rows: int, least: int) -> int:
    """Buckets per key such that a bucket stays small even if one key holds all ``rows``."""
    return max(least, -(-rows // BUCKET_ROWS))


def _quantile_buckets(df: DataFrame, keys: list[str], order: str, buckets: int) -> DataFrame:
    """Add ``_b``: the bucket of ``order`` among approximate quantiles of ``order`` per key.

    Many buckets are cut in steps, each within the buckets of the step before, so that no
    expression compares a value with more than ``CDF_BUCKETS`` edges.
    """
    width = min(buckets, CDF_BUCKETS)
    probs = [i / width for i in range(1, width)]
    edges = df.groupBy(*keys).agg(F.percentile_approx(order, probs, 10_000).alias("_edges"))
    d = df.join(edges, keys, "inner")
    d = d.withColumn("_b", bucket_index(F.col("_edges"), F.col(order), len(probs)).cast("long")).drop("_edges")
    if width == buckets:
        return d
    rest = -(-buckets // width)
    finer = _quantile_buckets(d.withColumnRenamed("_b", f"_above_{rest}"), [*keys, f"_above_{rest}"], order, rest)
    span = CDF_BUCKETS
    while span < rest:
        span *= CDF_BUCKETS
    return finer.withColumn("_b", F.col(f"_above_{rest}") * span + F.col("_b")).drop(f"_above_{rest}")


def running_sums(df: DataFrame, keys: list[str], order: str, sums: list[str], buckets: int, keep_bucket: bool = False) -> DataFrame:
    """Inclusive running sums of ``sums`` in ``order`` within ``keys`` (``order`` unique per key).

    Rows are cut into quantile buckets; sums inside (keys, bucket) windows plus
    the totals of earlier buckets (a prefix over a small per-bucket table) give
    the running value, so no window holds a whole key.  ``keep_bucket`` leaves the bucket in
    column ``_b``, where ``next_values`` finds it.
    """
    d = _quantile_buckets(df, keys, order, buckets)
    tot = d.groupBy(*keys, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.select(*keys, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                   for c in sums])
    d = d.join(tot, [*keys, "_b"], "inner")
    w = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return d.withColumns({f"run_{c}": F.col(f"_o_{c}") + F.sum(c).over(w) for c in sums}).drop(
        *([] if keep_bucket else ["_b"]), *[f"_o_{c}" for c in sums])


def next_values(df: DataFrame, keys: list[str], order: str, cols: list[str], buckets: int) -> DataFrame:
    """Add ``next_<c>``: the values on the next row in ``order`` within ``keys`` (NULL on the last).

    Rows that already have their bucket in ``_b`` are not cut into buckets again.
    """
    d = df if "_b" in df.columns else _quantile_buckets(df, keys, order, buckets)
    firsts = d.groupBy(*keys, "_b").agg(F.min_by(F.struct(*cols), F.col(order)).alias("_first"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    firsts = firsts.select(*keys, "_b", F.lead("_first").over(wb).alias("_carry"))
    w = Window.partitionBy(*keys, "_b").orderBy(order)
    nxt = F.lead(F.struct(*cols)).over(w)
    d = d.withColumn("_n", nxt).join(firsts, [*keys, "_b"], "left")
    packed = F.coalesce(F.col("_n"), F.col("_carry"))
    return d.withColumns({f"next_{c}": packed[c] for c in cols}).drop("_b", "_n", "_carry")


def asof_fill(ref: DataFrame, qry: DataFrame, keys: list[str], ref_order: str, qry_order: str,
              fill: list[str], buckets: int, backward: bool = False) -> DataFrame:
    """Give each ``qry`` row the ``fill`` values of the last ``ref`` row with order <= its own.

    With ``backward`` it is the first ``ref`` row with order >= its own instead.
    Both sides are unioned (each query row travels whole as a payload), cut into
    quantile buckets of the order value, filled inside (key, bucket) windows and
    carried across buckets from a small per-bucket table.  No range join, and no
    pair of rows is ever formed.
    """
    packed = F.struct(*[F.col(c) for c in fill])
    payload = F.struct(*[F.col(c) for c in qry.columns])
    payload_type = qry.select(payload.alias("_q")).schema["_q"].dataType
    r = ref.select(*keys, F.col(ref_order).cast("double").alias("_o"), F.lit(0).alias("_side"),
                   packed.alias("_f"), F.lit(None).cast(payload_type).alias("_q"))
    qq = qry.select(*keys, F.col(qry_order).cast("double").alias("_o"), F.lit(1).alias("_side"),
                    F.lit(None).cast(r.schema["_f"].dataType).alias("_f"), payload.alias("_q"))
    u = r.unionByName(qq)
    if backward:
        u = u.withColumn("_o", -F.col("_o"))
    u = _quantile_buckets(u, keys, "_o", buckets)
    w = Window.partitionBy(*keys, "_b").orderBy("_o", "_side").rowsBetween(Window.unboundedPreceding, 0)
    u = materialize(u.withColumn("_got", F.last("_f", ignorenulls=True).over(w)))
    last_in_bucket = u.where(F.col("_side") == 0).groupBy(*keys, "_b").agg(
        F.max_by("_f", F.struct("_o", "_side")).alias("_lastf"))
    every_bucket = u.select(*keys, "_b").distinct().join(last_in_bucket, [*keys, "_b"], "left")
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = every_bucket.select(*keys, "_b", F.last("_lastf", ignorenulls=True).over(before).alias("_carry"))
    hits = u.where(F.col("_side") == 1).join(carry, [*keys, "_b"], "left")
    hits = hits.select(F.col("_q"), F.coalesce("_got", "_carry").alias("_f"))
    return hits.select(*[F.col("_q")[c].alias(c) for c in qry.columns], *[F.col("_f")[c].alias(c) for c in fill])


@dataclass
class BaselineIndex:
    """A baseline reduced to what every later comparison needs, so that it is sorted and summed only once.

    ``values`` has each column's distinct values with their count ``cb`` and the running count
    and sum of all values up to them; ``columns`` has one row of totals for each column.
    """

    values: DataFrame
    columns: DataFrame

    @classmethod
    def of(cls, baseline_long: DataFrame, buckets: int = GROUP_BUCKETS) -> BaselineIndex:
        """The index of (column_name, value) rows."""
        counts = baseline_long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cb"))
        counts = counts.withColumn("cbv", F.col("cb") * F.col("value"))
        buckets = bucket_count(baseline_long.count(), buckets)
        values = materialize(running_sums(counts, ["column_name"], "value", ["cb", "cbv"], buckets).drop("cbv"), "baseline-values")
        totals = baseline_long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n"), F.avg("value").alias("b_mean"), F.max("value").alias("b_max"),
            F.min("value").alias("b_min"), F.stddev_pop("value").alias("baseline_std"))
        distinct = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("b_k"), F.min_by("cb", "value").alias("b_min_count"))
        return cls(values, materialize(totals.join(distinct, "column_name"), "baseline-columns"))

    def save(self, path: str) -> None:
        self.values.write.mode("overwrite").parquet(f"{path}/values")
        self.columns.write.mode("overwrite").parquet(f"{path}/columns")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BaselineIndex:
        return cls(spark.read.parquet(f"{path}/values"), spark.read.parquet(f"{path}/columns"))

    def looked_up(self, current: DataFrame, buckets: int) -> DataFrame:
        """``current`` rows of column_name, value and level with what the baseline holds there.

        ``cb_at`` counts the value itself, ``L`` and ``SV`` are count and sum up to it, and ``q``,
        ``q_cnt`` and ``q_sum`` describe the first value whose running count reaches ``level``.
        An index of up to INDEX_ROWS values goes to the tasks; a larger one meets the rows in shuffles.
        """
        if self.values.count() <= INDEX_ROWS:
            return self._searched(current)
        near = self.values.select("column_name", "value", F.col("cb").alias("cb_at"))
        current = current.join(near, ["column_name", "value"], "left").withColumn("cb_at", F.coalesce("cb_at", F.lit(0)))
        current = asof_fill(self.values, current, ["column_name"], "value", "value", ["run_cb", "run_cbv"], buckets)
        current = current.withColumns({"L": F.coalesce("run_cb", F.lit(0)), "SV": F.coalesce("run_cbv", F.lit(0.0))}).drop("run_cb", "run_cbv")
        levels = self.values.select("column_name", F.col("run_cb").alias("q_cnt"), F.col("value").alias("q"), F.col("run_cbv").alias("q_sum"))
        return asof_fill(levels, current, ["column_name"], "q_cnt", "level", ["q", "q_cnt", "q_sum"], buckets, backward=True)

    def _searched(self, current: DataFrame) -> DataFrame:
        rows = self.values.orderBy("column_name", "value").toPandas()
        shared = current.sparkSession.sparkContext.broadcast(
            {name: tuple(part[c].to_numpy() for c in ("value", "cb", "run_cb", "run_cbv")) for name, part in rows.groupby("column_name")})
        added = {"cb_at": "long", "L": "long", "SV": "double", "q": "double", "q_cnt": "long", "q_sum": "double"}

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = batch.column("column_name").to_numpy(zero_copy_only=False)
                for name in np.unique(names.astype(str)).tolist():
                    part = batch.filter(pa.array(names == name))
                    value, count, running, total = shared.value[name]
                    asked, level = part.column("value").to_numpy(), part.column("level").to_numpy()
                    at = np.searchsorted(value, asked, "right") - 1
                    known = at >= 0
                    beyond = np.searchsorted(running, level)
                    first = np.minimum(beyond, len(value) - 1)
                    missing = beyond == len(value)
                    found = [np.where(known & (value[at] == asked), count[at], 0), np.where(known, running[at], 0), np.where(known, total[at], 0.0)]
                    found = [*map(pa.array, found), *[pa.array(x[first], mask=missing) for x in (value, running, total)]]
                    yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, *added])

        schema = T.StructType([*current.schema.fields, *T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in added.items())).fields])
        return current.mapInArrow(search, schema)


def distribution_tests(index: BaselineIndex, current_long: DataFrame, groups: Sequence[str] = (),
                       buckets: int = CDF_BUCKETS) -> DataFrame:
    """Every test statistic per (column_name, groups...), each group against the whole baseline.

    Every group's current values look up what they need in the index (the baseline CDF at
    their value, the baseline quantile at their CDF level) instead of the baseline being
    repeated per group.
    """
    keys = ["column_name", *groups]
    buckets = bucket_count(current_long.count(), buckets)
    cur = materialize(current_long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cc")), "current-values")
    m = cur.groupBy(*keys).agg(F.sum("cc").alias("m"))
    cur = running_sums(cur, keys, "value", ["cc"], buckets, keep_bucket=True)
    cur = cur.join(m, keys, "inner").join(index.columns.drop("b_k", "b_min_count"), "column_name", "inner")
    cur = cur.withColumns({"f": F.col("run_cc") / F.col("m"), "level": F.col("run_cc") / F.col("m") * F.col("n")})
    cur = materialize(index.looked_up(cur, buckets), "looked-up")
    n = F.col("n")

    def s_at(x, cnt, sm):
        """Integral of the baseline CDF from minus infinity to x."""
        return (x * cnt - sm) / n

    cur = cur.withColumn("S", s_at(F.col("value"), F.col("L"), F.col("SV")))
    cur = next_values(cur, keys, "value", ["value", "S"], buckets)
    a, b, f = F.col("value"), F.col("next_value"), F.col("f")
    sq = s_at(F.col("q"), F.col("q_cnt"), F.col("q_sum"))
    x_star = F.when(F.col("q").isNull() | (F.col("q") >= b), b).when(F.col("q") <= a, a).otherwise(F.col("q"))
    s_star = F.when(F.col("q").isNull() | (F.col("q") >= b), F.col("next_S")).when(F.col("q") <= a, F.col("S")) \
        .otherwise(sq)
    middle = f * (x_star - a) - (s_star - F.col("S")) + (F.col("next_S") - s_star) - f * (b - x_star)
    far = F.greatest(F.col("b_max"), a)
    tail = (far - a) - ((far - F.col("b_mean")) - F.col("S"))
    first = F.when(F.col("run_cc") == F.col("cc"), F.col("S")).otherwise(F.lit(0.0))
    area = first + F.when(b.isNull(), F.when(F.col("b_max") > a, tail).otherwise(0.0)).otherwise(middle)
    f_prev = (F.col("run_cc") - F.col("cc")) / F.col("m")
    gap = F.greatest(F.abs(F.col("L") / n - f), F.abs((F.col("L") - F.col("cb_at")) / n - f_prev))
    p = F.col("cb_at") / n
    qv = F.col("cc") / F.col("m")
    mid = (p + qv) / 2
    js_term = F.when(p > 0, p * F.log(p / mid)).otherwise(0.0) + qv * F.log(qv / mid)
    expected = p * F.col("m")
    chi_term = F.when(expected > 0, (F.col("cc") - expected) ** 2 / expected).otherwise(0.0)
    agg = cur.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.first("baseline_std").alias("baseline_std"),
        F.max(gap).alias("ks_statistic"), F.sum(area).alias("wasserstein"),
        F.sum(js_term).alias("_js"), F.sum(p).alias("_p_in"),
        F.sum(chi_term).alias("_chi"), F.sum(expected).alias("_e_in"),
        F.max((F.col("cb_at") == 0).cast("int")).alias("_new_value"),
        F.count(F.lit(1)).alias("_c_k"), F.count_if(F.col("cb_at") > 0).alias("_both_k"),
        F.min_by(F.struct("value", "cc", "cb_at"), "value").alias("_cmin"),
        F.first("b_min").alias("b_min"),
    )
    agg = agg.join(index.columns.select("column_name", "b_k", "b_min_count"), "column_name", "inner")
    ln2 = float(np.log(2.0))
    js = F.sqrt(F.greatest(F.lit(0.0), 0.5 * (F.col("_js") + F.lit(ln2) * (F.lit(1.0) - F.col("_p_in")))))
    chi = F.when(F.col("_new_value") == 1, F.lit(float("inf"))).otherwise(
        F.col("_chi") + (F.col("m") - F.col("_e_in")))
    k = F.col("b_k") + F.col("_c_k") - F.col("_both_k")
    cmin, bmin = F.col("_cmin.value"), F.col("b_min")
    p1 = F.when(cmin < bmin, F.lit(0.0)).when(cmin > bmin, F.col("b_min_count") / n).otherwise(
        F.col("_cmin.cb_at") / n)
    p2 = F.when(cmin <= bmin, F.col("_cmin.cc") / F.col("m")).otherwise(F.lit(0.0))
    pooled = (n * p1 + F.col("m") * p2) / (n + F.col("m"))
    z = F.when((pooled <= 0) | (pooled >= 1), F.lit(0.0)).otherwise(
        (p1 - p2) / F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n + F.lit(1.0) / F.col("m"))))
    return agg.select(*keys, "n", "m", k.alias("k"), "ks_statistic", "wasserstein", js.alias("jensen_shannon"),
                      chi.alias("chi_square"), z.alias("z"), "baseline_std")


def baseline_deviation(baseline_long: DataFrame) -> DataFrame:
    return baseline_long.groupBy("column_name").agg(F.stddev_pop("value").alias("baseline_std"))


def _whole_column_tests(baseline_long: DataFrame, current_long: DataFrame, buckets: int) -> DataFrame:
    """Test statistics when each column is compared as a whole: one merged value-count table."""
    keys = ["column_name"]
    vc = materialize(value_counts(baseline_long, current_long))
    freq = frequency_tests(vc, keys)
    cdf = cdf_distances(vc, keys, bucket_count(vc.count(), buckets))
    std = baseline_deviation(baseline_long)
    d = freq.join(cdf, keys, "inner").join(std, "column_name", "left")
    return d.where((F.col("n") > 0) & (F.col("m") > 0))


def drift_statistics(baseline_long: DataFrame | BaselineIndex, current_long: DataFrame, groups: Sequence[str] = (),
                     buckets: int = CDF_BUCKETS) -> DataFrame:
    """Every test's statistic and p-value per (column_name, groups...), for keys with data on both sides."""
    keys = ["column_name", *groups]
    if groups or isinstance(baseline_long, BaselineIndex):
        index = baseline_long if isinstance(baseline_long, BaselineIndex) else BaselineIndex.of(baseline_long, buckets)
        d = distribution_tests(index, current_long, groups, buckets)
    else:
        d = _whole_column_tests(baseline_long, current_long, buckets)
    return with_p_values(d, keys)


def with_p_values(statistics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The statistics of each key with the p-values that belong to them."""
    return statistics.select(
        *keys,
        "n",
        "m",
        "k",
        "ks_statistic",
        ks_p_udf(F.col("ks_statistic"), F.col("n").cast("double"), F.col("m").cast("double")).alias("ks_p_value"),
        "wasserstein",
        (F.col("wasserstein") / F.greatest(F.col("baseline_std"), F.lit(0.001))).alias("wasserstein_score"),
        "jensen_shannon",
        "chi_square",
        F.when(F.col("k") <= 1, F.lit(1.0))
        .when(F.col("chi_square") == float("inf"), F.lit(0.0))
        .otherwise(chi2_sf_udf(F.col("chi_square"), (F.col("k") - 1).cast("double")))
        .alias("chi_square_p_value"),
        "z",
        normal_p_udf(F.col("z")).alias("z_p_value"),
    )


def choose_test(stats: DataFrame, small_baseline: int = SMALL_BASELINE, p_value: float = STAT_P, distance: float = DISTANCE) -> DataFrame:
    """Pick the test by baseline size and distinct values; add test, score, threshold, drifted.

    Tests with a p-value find drift at or below ``p_value``, distances from ``distance`` on.
    """
    n, k = F.col("n"), F.col("k")
    small = n <= small_baseline
    test = (
        F.when(small & (k > 5), F.lit("ks"))
        .when(small & (k >= 3), F.lit("chi_square"))
        .when(small, F.lit("z"))
        .when(k > 5, F.lit("wasserstein"))
        .otherwise(F.lit("jensen_shannon"))
    )
    d = stats.withColumn("test", test)
    t = F.col("test")
    score = (
        F.when(t == "ks", F.col("ks_p_value"))
        .when(t == "chi_square", F.col("chi_square_p_value"))
        .when(t == "z", F.col("z_p_value"))
        .when(t == "wasserstein", F.col("wasserstein_score"))
        .otherwise(F.col("jensen_shannon"))
    )
    threshold = F.when(t.isin("ks", "chi_square", "z"), F.lit(p_value)).otherwise(F.lit(distance))
    drifted = (
        F.when(t == "ks", F.col("score") <= F.col("threshold"))
        .when(t.isin("chi_square", "z"), F.col("score") < F.col("threshold"))
        .otherwise(F.col("score") >= F.col("threshold"))
    )
    d = d.withColumn("score", score).withColumn("threshold", threshold)
    return d.withColumn("drifted", F.coalesce(drifted, F.lit(False)))


def monitored_index(baseline: DataFrame, columns: Sequence[tuple[str, str, str]]) -> BaselineIndex:
    """The index of the baseline side of the given columns, for any number of comparisons."""
    return BaselineIndex.of(unpivot_finite(baseline, [(n, b) for n, b, _ in columns]))


def column_drift(
    baseline: DataFrame | BaselineIndex,
    current: DataFrame,
    columns: Sequence[tuple[str, str, str]],
    groups: Sequence[str] = (),
    buckets: int | None = None,
    **limits: float,
) -> DataFrame:
    """One row per monitored column (and group): chosen test, score, threshold, drifted.

    ``baseline`` may be an index made earlier.  ``limits`` are those of ``choose_test``.
    Columns with no values on a side get NULL test and score and are not drifted.
    """
    if buckets is None:
        buckets = GROUP_BUCKETS if groups else CDF_BUCKETS
    bl = baseline if isinstance(baseline, BaselineIndex) else unpivot_finite(baseline, [(n, b) for n, b, _ in columns])
    cl = unpivot_finite(current, [(n, c) for n, _, c in columns], groups)
    chosen = choose_test(drift_statistics(bl, cl, groups, buckets), **limits)
    if groups:
        # per group, only columns with values on both sides carry a test
        out = chosen
    else:
        names = current.sparkSession.createDataFrame([(n,) for n, _, _ in columns], "column_name string")
        out = names.join(chosen, "column_name", "left")
    return out.select(
        "column_name",
        *groups,
        "test",
        "score",
        "threshold",
        F.coalesce("drifted", F.lit(False)).alias("drifted"),
        "n",
        "m",
        "k",
    )


def dataset_drift(per_column: DataFrame, groups: Sequence[str] = (), share: float = 0.5) -> DataFrame:
    """Number and share of drifted columns among those with a test."""
    agg = per_column.groupBy(*groups).agg(
        F.count("test").cast("int").alias("columns"),
        F.sum(F.when(F.col("test").isNotNull() & F.col("drifted"), 1).otherwise(0)).cast("int").alias(
            "drifted_columns"
        ),
    )
    ratio = F.when(F.col("columns") > 0, F.col("drifted_columns") / F.col("columns"))
    return agg.select(*groups, "columns", "drifted_columns", ratio.alias("share"),
                      F.coalesce(ratio >= share, F.lit(False)).alias("dataset_drift"))


def missing_cells(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """rows, cells, missing_cells and share; NULL, NaN and infinity count as missing."""
    missing = sum((is_missing_or_infinite(c).cast("long") for c in columns), F.lit(0).cast("long"))
    agg = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"), F.sum(missing).alias("missing_cells"))
    cells = F.col("rows") * F.lit(len(columns))
    return agg.select(*groups, "rows", cells.alias("cells"), F.col("missing_cells").cast("long"),
                      (F.col("missing_cells") / cells).alias("share"))


def quantile_grid(long: DataFrame, points: int = 1000, accuracy: int = 1_000_000) -> DataFrame:
    """(column_name, values[], rows): ``points`` approximate quantiles per column and the row count."""
    probs = [(i + 0.5) / points for i in range(points)]
    return long.groupBy("column_name").agg(
        F.percentile_approx("value", probs, accuracy).alias("grid"), F.count(F.lit(1)).alias("rows")
    )


def quantile_grid_drift(baseline_long: DataFrame, current_long: DataFrame, points: int = 1000) -> DataFrame:
    """KS statistic and normalised Wasserstein score from fixed-size quantile summaries of both sides.

    Each side becomes ``points`` equally weighted values per column, so the
    comparison costs O(points) per column whatever the data size.
    """
    bg = quantile_grid(baseline_long, points).withColumnRenamed("grid", "bgrid").withColumnRenamed("rows", "baseline_rows")
    cg = quantile_grid(current_long, points).withColumnRenamed("grid", "cgrid").withColumnRenamed("rows", "current_rows")
    std = baseline_deviation(baseline_long)
    d = bg.join(cg, "column_name").join(std, "column_name", "left")
    vals = d.select(
        "column_name",
        "baseline_rows",
        "current_rows",
        "baseline_std",
        F.explode(
            F.concat(
                F.transform("bgrid", lambda v: F.struct(v.alias("value"), F.lit(1).alias("cb"), F.lit(0).alias("cc"))),
                F.transform("cgrid", lambda v: F.struct(v.alias("value"), F.lit(0).alias("cb"), F.lit(1).alias("cc"))),
            )
        ).alias("_v"),
    ).select("column_name", "baseline_rows", "current_rows", "baseline_std", "_v.*")
    vc = vals.groupBy("column_name", "value").agg(F.sum("cb").alias("cb"), F.sum("cc").alias("cc"))
    dist = cdf_distances(vc, ["column_name"], buckets=8)
    meta = d.select("column_name", "baseline_rows", "current_rows", "baseline_std")
    out = dist.join(meta, "column_name")
    return out.select(
        "column_name",
        F.col("ks_statistic"),
        (F.col("wasserstein") / F.greatest(F.col("baseline_std"), F.lit(0.001))).alias("wasserstein_score"),
        F.col("baseline_rows").cast("long"),
        F.col("current_rows").cast("long"),
    )

