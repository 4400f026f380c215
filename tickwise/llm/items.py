"""Benchmark items as driver-side tables of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTES_AT_ONCE = 32 << 20  # text that one index is built from; more items are searched in turns


def in_turns(items: DataFrame, size: int = BYTES_AT_ONCE) -> Iterator[pd.DataFrame]:
    """The items that have an id and a text, with about ``size`` bytes of text and ids at a time."""
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    turns = total // size + 1
    for turn in range(turns):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).toPandas()
