"""Linear models from sufficient statistics.

One distributed aggregate (count, means and population covariances, all
centred and numerically stable) determines least squares, ridge, lasso and the
L2 gradient fit.  The solve itself is a tiny dense problem on the driver, or in
a grouped Pandas UDF when there is one model per symbol.  Features are
standardised with training means and population deviations (scale 1 when a
deviation is 0); coefficients are reported in raw feature units.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.config import FEATURES
from tickwise.functions.columns import linear_prediction


# --------------------------------------------------------------------------- moments


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """count, means and upper-triangle population covariances of ``columns``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            aggs.append(F.covar_pop(a, columns[j]).alias(f"c_{i}_{j}"))
    return aggs


def moments_as_arrays(columns: Sequence[str]) -> list[Column]:
    """Select expressions turning ``moment_aggregates`` output into n, means[], covariance[] (row-major)."""
    k = len(columns)
    means = F.array(*[F.col(f"m_{i}") for i in range(k)])
    cov = F.array(*[F.col(f"c_{min(i, j)}_{max(i, j)}") for i in range(k) for j in range(k)])
    return [F.col("n"), means.alias("means"), cov.alias("covariance")]


def feature_moments(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """One row per group: n, means and the full covariance matrix (row-major)."""
    agg = df.groupBy(*groups).agg(*moment_aggregates(columns))
    return agg.select(*groups, *moments_as_arrays(columns))


@dataclass
class Moments:
    n: int
    means: np.ndarray  # features then label
    cov: np.ndarray

    @classmethod
    def from_row(cls, n: int, means: Sequence[float], cov: Sequence[float]) -> "Moments":
        m = np.asarray(means, dtype=float)
        k = len(m)
        return cls(int(n), m, np.asarray(cov, dtype=float).reshape(k, k))


def merge_moments(a: Moments, b: Moments) -> Moments:
    """Moments of the rows of both."""
    n = a.n + b.n
    gap = b.means - a.means
    cov = (a.n * a.cov + b.n * b.cov + np.outer(gap, gap) * (a.n * b.n / n)) / n
    return Moments(n, a.means + gap * (b.n / n), cov)


WIDE = 12
SUM_TASKS = 32


def collect_moments(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """Count, means and population covariances of the features and the label (model-sized)."""
    columns = [*features, label]
    if len(columns) > WIDE:
        return gram_moments(df, columns)
    row = feature_moments(df, columns).first()
    if row is None or row["n"] == 0:
        raise ValueError("no training examples")
    return Moments.from_row(row["n"], row["means"], row["covariance"])


def gram_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Moments of many columns: means by one aggregate, then centred cross products per partition.

    Each partition returns one k x k block of sums of products of centred values
    (computed with NumPy over Arrow batches).  SUM_TASKS tasks add up the blocks, so
    the driver gets that many at most, whatever the number of partitions.  Centring
    with the global means keeps the precision that raw sums of squares lose on
    price-sized values.
    """
    cols = list(columns)
    k = len(cols)
    means_row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(means_row["n"])
    if n == 0:
        raise ValueError("no training examples")
    mu = np.array([means_row[f"m{i}"] for i in range(k)], dtype=float)

    def partial(batches):
        total = np.zeros((k, k))
        for pdf in batches:
            z = pdf[cols].to_numpy(dtype=float) - mu
            total += z.T @ z
        yield pd.DataFrame({"block": [total.ravel().tolist()]})

    def add(batches):
        total = np.zeros(k * k)
        for pdf in batches:
            total += np.sum(pdf["block"].tolist(), axis=0)
        yield pd.DataFrame({"block": [total.tolist()]})

    blocks = df.select(*cols).mapInPandas(partial, "block array<double>")
    sums = blocks.repartition(SUM_TASKS).mapInPandas(add, "block array<double>").collect()
    gram = np.sum([np.asarray(b["block"]) for b in sums], axis=0).reshape(k, k)
    return Moments(n, mu, gram / n)


# --------------------------------------------------------------------------- solvers


@dataclass
class LinearModel:
    """prediction = intercept + coefficients . raw features."""

    features: list[str]
    coefficients: np.ndarray
    intercept: float
    standardized_weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    family: str = "ridge"
    params: dict[str, str] = field(default_factory=dict)

    def predict_column(self) -> Column:
        return linear_prediction(self.coefficients, self.intercept, self.features)

    def score(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.predict_column())


def _standardized_system(m: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]:
    """(G, c, mean, scale, mean label): G = cov(z), c = cov(z, y) for standardised z."""
    k = len(m.means) - 1
    mean = m.means[:k]
    var = np.clip(np.diag(m.cov)[:k], 0.0, None)
    scale = np.sqrt(var)
    scale[scale == 0] = 1.0
    g = m.cov[:k, :k] / np.outer(scale, scale)
    c = m.cov[:k, k] / scale
    return g, c, mean, scale, float(m.means[k])


def _to_raw(features, w, mean, scale, y_mean, family, params) -> LinearModel:
    coef = w / scale
    intercept = y_mean - float(np.dot(coef, mean))
    return LinearModel(list(features), coef, intercept, w, family, params)


def solve_ridge(m: Moments, features: Sequence[str], alpha: float) -> LinearModel:
    """Minimise sum (y - b - w.z)^2 + alpha |w|^2; alpha = 0 gives the minimum-norm least squares."""
    g, c, mean, scale, y_mean = _standardized_system(m)
    n = m.n
    k = len(c)
    a = n * g + alpha * np.eye(k)
    rhs = n * c
    if alpha > 0:
        w = np.linalg.solve(a, rhs)
    else:
        w = np.linalg.lstsq(a, rhs, rcond=1e-12)[0]
    family = "ridge" if alpha > 0 else "ols"
    return _to_raw(features, w, mean, scale, y_mean, family, {"alpha": repr(float(alpha))})


def solve_lasso(m: Moments, features: Sequence[str], alpha: float, max_sweeps: int = 200_000,
                tol: float = 1e-13) -> LinearModel:
    """Minimise (1/2n) sum (y - b - w.z)^2 + alpha |w|_1 exactly, on the moments.

    While the signs of the weights hold, the minimum solves a linear system.  Each sweep goes
    there, or as far as the first weight that reaches zero, or lets in the feature that
    helps most.  Features that depend on each other, such as a band and its average, don't slow it down.
    """
    g, c, mean, scale, y_mean = _standardized_system(m)
    w, sign = np.zeros(len(c)), np.zeros(len(c))
    for _ in range(max_sweeps):
        noise = tol * max(np.abs(c).max(), np.abs(w).sum(), alpha)
        pull = c - g @ w
        gap = pull - alpha * sign
        used = np.flatnonzero(sign)
        if not len(used) or np.abs(gap[used]).max() <= noise:
            excess = np.where(sign == 0, np.abs(pull) - alpha, 0.0)
            best = int(excess.argmax())
            if excess[best] <= noise:
                break
            sign[best] = np.sign(pull[best])
            continue
        bend, axes = np.linalg.eigh(g[np.ix_(used, used)])
        along = axes.T @ gap[used]
        flat = bend <= 1e-12 * bend[-1]
        if np.abs(along[flat]).max(initial=0.0) > noise:  # only the penalty changes this way, down to a weight of zero
            step, longest = axes[:, flat] @ along[flat], np.inf
        else:
            step, longest = axes[:, ~flat] @ (along[~flat] / bend[~flat]), 1.0
        shrinks = step * sign[used] < 0
        zero_at = np.full(len(used), np.inf)
        zero_at[shrinks] = -w[used][shrinks] / step[shrinks]
        length = min(longest, zero_at.min())
        w[used] += length * step
        gone = used[zero_at <= length]
        w[gone] = sign[gone] = 0.0
    else:
        raise RuntimeError(f"the lasso fit did not converge within {max_sweeps} sweeps")
    return _to_raw(features, w, mean, scale, y_mean, "lasso", {"alpha": repr(float(alpha))})


def solve_gradient(m: Moments, features: Sequence[str], alpha: float, max_passes: int = 115,
                   tol: float = 1e-14) -> LinearModel:
    """Minimise (1/2n) sum (y - b - w.z)^2 + (alpha/2)|w|^2 by gradient passes.

    Each pass evaluates the exact full-data gradient ``(G + alpha I) w - c`` from
    the moments and takes a conjugate-gradient step, so the result is the unique
    optimum whatever the cluster size, reached in at most ``max_passes`` passes
    (at most the number of features on exact arithmetic).
    """
    g, c, mean, scale, y_mean = _standardized_system(m)
    k = len(c)
    a = g + alpha * np.eye(k)
    w = np.zeros(k)
    r = c - a @ w
    p = r.copy()
    rs = float(r @ r)
    passes = 0
    for passes in range(1, max_passes + 1):
        if rs <= tol * tol:
            break
        ap = a @ p
        step = rs / float(p @ ap)
        w = w + step * p
        r = r - step * ap
        rs_new = float(r @ r)
        p = r + (rs_new / rs) * p
        rs = rs_new
    params = {"alpha": repr(float(alpha)), "passes": str(passes)}
    return _to_raw(features, w, mean, scale, y_mean, "sgd", params)


# --------------------------------------------------------------------------- per-group fits


def ridge_per_group(moments: DataFrame, group: str, features: Sequence[str], alpha: float,
                    min_rows: int = 2) -> DataFrame:
    """Solve ridge for every row of a per-group moments table (``feature_moments`` output).

    The input has one small row per group, so the solves run in a grouped
    Pandas UDF next to the data instead of on the driver.
    """
    k = len(features) + 1
    schema = T.StructType(
        [
            T.StructField(group, T.StringType()),
            T.StructField("examples", T.LongType()),
            T.StructField("coefficients", T.ArrayType(T.DoubleType())),
            T.StructField("intercept", T.DoubleType()),
        ]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            if int(row["n"]) < min_rows:
                continue
            m = Moments(int(row["n"]), np.asarray(row["means"], dtype=float),
                        np.asarray(row["covariance"], dtype=float).reshape(k, k))
            model = solve_ridge(m, features, alpha)
            out.append((row[group], int(row["n"]), [float(v) for v in model.coefficients], float(model.intercept)))
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return moments.groupBy(group).applyInPandas(solve, schema)


def predict_with_array(coefficients: Column, intercept: Column, features: Sequence[str] = FEATURES) -> Column:
    """intercept + coefficients[i] * features[i] with the coefficients in a column."""
    expr = intercept
    for i, f in enumerate(features):
        expr = expr + F.element_at(coefficients, i + 1) * F.col(f)
    return expr
