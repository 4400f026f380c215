"""A bar vendor as a Spark data source, for batch reads and for streams that ask only for new periods.

``spark.dataSource.register(bar_feed(ask, symbols))`` makes the format ``vendor_bars`` known.  Its
options ``since`` and ``until`` are ISO times, taken as UTC if they name no offset.  Without
``until`` a read ends at the last full five minutes, so no bar is read while it is still open.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tickwise.plans.vendor import ANSWER, STORED, Vendor, merge_history, read_history
from tickwise.session import materialize, passing_tables

BAR_SECONDS = 300
SYMBOLS_A_TASK = 20  # their bars of one month stay below 200,000 rows


@dataclass
class Period(InputPartition):
    """What one task asks for: some symbols within one month, in seconds since 1970, the end excluded."""

    symbols: list[str]
    start: int
    end: int


def seconds(time: str) -> int:
    at = datetime.fromisoformat(time)
    return int((at if at.tzinfo else at.replace(tzinfo=timezone.utc)).timestamp())


def moment(at: int) -> datetime:
    return datetime.fromtimestamp(at, timezone.utc)


def periods(symbols: list[str], start: int, end: int) -> list[Period]:
    """The time from ``start`` to ``end`` by month and group of symbols."""
    found = []
    while start < end:
        month = moment(start).replace(day=1, hour=0, minute=0, second=0)
        until = min(end, int((month + timedelta(days=32)).replace(day=1).timestamp()))
        found += [Period(symbols[k : k + SYMBOLS_A_TASK], start, until) for k in range(0, len(symbols), SYMBOLS_A_TASK)]
        start = until
    return found


class Asking:
    """What both readers share: the vendor, its symbols and the period of interest."""

    def __init__(self, ask: Vendor, symbols: list[str], options: dict[str, str]):
        self.ask, self.symbols = ask, symbols
        self.since, self.until = seconds(options["since"]), options.get("until")

    def last(self) -> int:
        now = int(datetime.now(timezone.utc).timestamp())
        return seconds(self.until) if self.until else now - now % BAR_SECONDS

    def read(self, partition: Period) -> Iterator[pa.RecordBatch]:
        for symbol in partition.symbols:
            bars = self.ask(symbol, moment(partition.start), moment(partition.end)).select(ANSWER.names).cast(ANSWER)
            yield from bars.add_column(0, "symbol", pa.array([symbol] * len(bars), pa.string())).to_batches()


class WholePeriod(Asking, DataSourceReader):
    def partitions(self) -> list[Period]:
        return periods(self.symbols, self.since, self.last())


class NewPeriods(Asking, DataSourceStreamReader):
    """The stream's offset is the time up to which the vendor was asked."""

    def initialOffset(self) -> dict:
        return {"until": self.since}

    def latestOffset(self) -> dict:
        return {"until": self.last()}

    def partitions(self, start: dict, end: dict) -> list[Period]:
        return periods(self.symbols, start["until"], end["until"])


def bar_feed(ask: Vendor, symbols: list[str]) -> type[DataSource]:
    """The data source of a vendor; ``ask`` is called in the tasks, as in ``plans.vendor.fetch``."""

    class BarFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "vendor_bars"

        def schema(self) -> StructType:
            return STORED

        def reader(self, schema: StructType) -> DataSourceReader:
            return WholePeriod(ask, symbols, self.options)

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return NewPeriods(ask, symbols, self.options)

    return BarFeed


def stream_history(spark: SparkSession, symbols: list[str], ask: Vendor, root: str, since: datetime, until: datetime | None = None) -> DataFrame:
    """Bring the bars stored in ``root``/bars up to ``until`` and return them all.

    The first run asks for everything from ``since`` on, each later one for the time after the last
    run.  A run that stopped while it merged asks for its period again, which changes nothing twice.
    """
    spark.dataSource.register(bar_feed(ask, symbols))
    feed = spark.readStream.format("vendor_bars").option("since", since.isoformat())
    if until is not None:
        feed = feed.option("until", until.isoformat())

    def merge(batch: DataFrame, batch_id: int) -> None:
        with passing_tables(spark):
            merge_history(materialize(batch, "fetched"), f"{root}/bars")  # stored first, so the vendor is asked once

    query = feed.load().writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/feed").trigger(availableNow=True).start()
    query.awaitTermination()
    return read_history(spark, f"{root}/bars").select(STORED.names)
