"""Typed scans of the input tables.

Every table is read with its fixed schema (no inference).  The file's own schema
is checked first, from the Parquet footer only, so a missing or mistyped column
fails the job instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.config import PRICE_COLUMNS
from tickwise.functions.columns import nan_to_null
from tickwise.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a column or holds it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    if isinstance(wanted, T.MapType) and isinstance(found, T.MapType):
        return _compatible(found.keyType, wanted.keyType) and _compatible(found.valueType, wanted.valueType)
    if isinstance(wanted, T.ArrayType) and isinstance(found, T.ArrayType):
        return _compatible(found.elementType, wanted.elementType)
    return type(found) is type(wanted)


def check_schema(found: T.StructType, wanted: T.StructType, what: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in wanted.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{what}: missing column {field.name!r}")
        if not _compatible(have[field.name], field.dataType):
            raise SchemaMismatch(
                f"{what}: column {field.name!r} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_typed(spark: SparkSession, path: str, schema: T.StructType, what: str = "table") -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored schema."""
    check_schema(spark.read.parquet(path).schema, schema, what)
    df = spark.read.schema(schema).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, name), TABLES[name], name)


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered bar row, typed, NaN prices turned into NULL.

    Duplicates, revisions and late rows are all kept; ``bar_series`` resolves them.
    """
    return clean_bar_prices(read_table(spark, data_dir, "bars"))


def clean_bar_prices(bars: DataFrame) -> DataFrame:
    return bars.withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS})


# Columns of the vendor's bar files and the names and types they get here.
VENDOR_COLUMNS = [
    ("Datetime", "ts", T.TimestampType()),
    ("Open", "open", T.DoubleType()),
    ("High", "high", T.DoubleType()),
    ("Low", "low", T.DoubleType()),
    ("Close", "close", T.DoubleType()),
    ("Adj Close", "adj_close", T.DoubleType()),
    ("Volume", "volume", T.LongType()),
]


def read_bar_csv(spark: SparkSession, path: str) -> DataFrame:
    """All vendor bar files of a folder, named ``<symbol>.csv`` or ``<symbol>_5m.csv``, as one typed table.

    The symbol comes from the file name, byte for byte.  The UTC offset in Datetime is
    honoured and empty fields are NULL.  A file with a missing, unknown or misplaced
    column, or with a value of another type, fails the job.
    """
    raw = (
        spark.read.schema(T.StructType([T.StructField(name, kind) for name, _, kind in VENDOR_COLUMNS]))
        .option("header", True)
        .option("enforceSchema", False)
        .option("columnPruning", False)  # otherwise only the columns a query uses would be checked
        .option("mode", "FAILFAST")
        .csv(path)
    )
    symbol = F.regexp_extract(F.col("_metadata.file_name"), r"(?s)^(.*?)(_5m)?\.csv$", 1)
    return clean_bar_prices(raw.select(symbol.alias("symbol"), *[F.col(name).alias(own) for name, own, _ in VENDOR_COLUMNS]))
