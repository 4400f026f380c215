"""tickwise: market time-series analytics on Spark.

Bars and trade prints in, technical indicators, next-bar training sets, linear
and tree models, forecasts, drift monitoring and data-quality reports out.
Every operator takes and returns DataFrames keyed by ``symbol``; only
model-sized results (coefficients, a few statistics) ever reach the driver.
"""

from tickwise.config import FEATURES, TARGET

__all__ = ["FEATURES", "TARGET"]
