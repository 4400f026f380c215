"""Row numbering and chunking of long ordered series.

Windows partitioned by ``symbol`` alone put a whole symbol in one task, and one
symbol may hold a third of all rows.  Instead, rows are numbered within their
symbol from per-(symbol, time block) counts, then cut into chunks of a fixed
number of present values.  Each chunk also receives a *halo*: copies of the rows
just before it, enough for every frame and recurrence that looks back.  A chunk
therefore computes exactly what a single pass over the whole symbol would.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import NUMBERING_BLOCK_MICROS

RN = "_rn"  # 1-based row number within the key, in order
PN = "_pn"  # present values at or before the row, within the key
CHUNK = "_chunk"
HALO = "_halo"


def number_rows(
    df: DataFrame,
    key: str,
    order: str,
    present: str | None = None,
    block_micros: int = NUMBERING_BLOCK_MICROS,
) -> DataFrame:
    """Add ``_rn`` and, when ``present`` is given, ``_pn``.

    Rows are counted per (key, time block of ``order``); a running sum over that
    small table (one row per block, bounded by the length of history and not by
    the row count) gives each block's offset, and a window inside the block does
    the rest.  ``order`` must be unique within ``key``.
    """
    blk = F.floor(F.unix_micros(F.col(order)) / F.lit(block_micros)).cast("long")
    d = df.withColumn("_blk", blk)
    if present is not None:
        d = d.withColumn("_p", F.col(present).isNotNull().cast("long"))
    counts_aggs = [F.count(F.lit(1)).alias("_n")]
    if present is not None:
        counts_aggs.append(F.sum("_p").alias("_np"))
    counts = d.groupBy(key, "_blk").agg(*counts_aggs)
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")]
    if present is not None:
        offsets.append(F.coalesce(F.sum("_np").over(before), F.lit(0)).alias("_poff"))
    offsets_df = counts.select(key, "_blk", *offsets)

    inside = Window.partitionBy(key, "_blk").orderBy(order)
    d = d.withColumn("_rl", F.row_number().over(inside))
    if present is not None:
        d = d.withColumn("_pl", F.sum("_p").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    d = d.join(offsets_df, [key, "_blk"], "inner")
    d = d.withColumn(RN, (F.col("_off") + F.col("_rl")).cast("long"))
    drop = ["_blk", "_rl", "_off"]
    if present is not None:
        d = d.withColumn(PN, (F.col("_poff") + F.col("_pl")).cast("long"))
        drop += ["_p", "_pl", "_poff"]
    return d.drop(*drop)


def chunk_with_halo(df: DataFrame, position: str, chunk_size: int, halo: int) -> DataFrame:
    """Assign ``_chunk = position div chunk_size`` and copy rows into later chunks' halos.

    A row at ``position`` p also goes, flagged ``_halo``, to every later chunk j with
    ``j * chunk_size - halo <= p``, i.e. it is among the ``halo`` positions just
    before that chunk starts.
    """
    p = F.col(position)
    home = F.floor(p / F.lit(chunk_size)).cast("long")
    last = F.floor((p + F.lit(halo)) / F.lit(chunk_size)).cast("long")
    d = df.withColumn("_home", home).withColumn(CHUNK, F.explode(F.sequence(home, F.greatest(home, last))))
    return d.withColumn(HALO, F.col(CHUNK) != F.col("_home")).drop("_home")


def chunk_window(key: str, order: str = RN) -> Window:
    return Window.partitionBy(key, CHUNK).orderBy(order)


def ema_warmup_rows(span: float) -> int:
    """Present values after which a seed's weight in an EMA underflows to exactly 0.0."""
    alpha = 2.0 / (span + 1.0)
    return int(math.ceil(1080.0 * math.log(2.0) / -math.log1p(-alpha))) + 1


def nth_next(df: DataFrame, key: str, order: str, value: str, h: int, out: str, chunk_size: int) -> DataFrame:
    """Add ``out`` = ``value`` of the h-th next row of the same key by ``order`` (NULL if none).

    Rows are numbered, chunked by number, and each chunk receives the first ``h``
    rows of the next chunk, so a ``lead`` inside the chunk sees across its edge.
    """
    num = number_rows(df, key, order)
    pos = F.col(RN) - 1
    home = F.floor(pos / F.lit(chunk_size)).cast("long")
    # A row at position p is needed by the chunk holding position p - h .. p - 1.
    first_needing = F.floor(F.greatest(pos - F.lit(h), F.lit(0)) / F.lit(chunk_size)).cast("long")
    d = num.withColumn("_home", home).withColumn(CHUNK, F.explode(F.sequence(F.least(first_needing, home), home)))
    d = d.withColumn(HALO, F.col(CHUNK) != F.col("_home")).drop("_home")
    w = Window.partitionBy(key, CHUNK).orderBy(RN)
    d = d.withColumn(out, F.lead(F.col(value), h).over(w))
    return d.where(~F.col(HALO)).drop(CHUNK, HALO, RN)


def next_in_order(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    block_micros: int = NUMBERING_BLOCK_MICROS,
) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same key by ``order`` (NULL for the last row).

    Rows are grouped by (key, time block); a ``lead`` inside the group serves all
    but each group's last row, which takes the first value of the next non-empty
    block from a per-block summary (one row per block, bounded by the length of
    history).  One shuffle of the data, no row numbering.
    """
    blk = F.floor(F.unix_micros(F.col(order)) / F.lit(block_micros)).cast("long")
    d = df.withColumn("_blk", blk)
    firsts = d.groupBy(key, "_blk").agg(F.min_by(F.col(value), F.col(order)).alias("_first"))
    carry = firsts.select(key, "_blk", F.lead("_first").over(Window.partitionBy(key).orderBy("_blk")).alias("_carry"))
    w = Window.partitionBy(key, "_blk").orderBy(order)
    d = d.withColumn(out, F.lead(F.col(value)).over(w)).withColumn("_last", F.lead(F.col(order)).over(w).isNull())
    d = d.join(carry, [key, "_blk"], "left")
    return d.withColumn(out, F.when(F.col("_last"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_blk", "_last", "_carry"
    )


def latest_by(df: DataFrame, keys: list[str], order: str | Column, columns: list[str]) -> DataFrame:
    """One row per ``keys``: the values of ``columns`` on the row with the greatest ``order``."""
    packed = F.struct(*[F.col(c) for c in columns])
    o = F.col(order) if isinstance(order, str) else order
    agg = df.groupBy(*keys).agg(F.max_by(packed, o).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])
