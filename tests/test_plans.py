"""Physical-plan checks: filters reach the scan, unused columns are not read."""

from __future__ import annotations

from tickwise.plans import features


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_history_slice_pushes_filters(spark, small_dir):
    plan = _plan(features.recent_history(spark, small_dir, symbols=["IDXQ"]))
    assert "PushedFilters" in plan
    for part in ("LessThanOrEqual(received_at", "GreaterThanOrEqual(ts", "EqualTo(symbol,IDXQ)"):
        assert part in plan, part


def test_single_indicator_reads_only_needed_columns(spark, small_dir):
    plan = _plan(features.sma(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("open" not in s and "volume" not in s for s in schemas)
