"""The ``Tables`` bundle: the seven operational tables as one immutable value.

Changes never mutate a table in place.  An operator that changes data takes a
``Tables`` and returns a new one; the caller decides where to write it.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.schema import ALL_SCHEMAS, TABLE_NAMES


@dataclass(frozen=True)
class Tables:
    plants: DataFrame
    suppliers: DataFrame
    products: DataFrame
    materials: DataFrame
    bom: DataFrame
    purchases: DataFrame
    production_orders: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def with_tables(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def with_wide_stock(t: Tables) -> Tables:
    """The tables with stock as a bigint, to keep balances that an int cannot hold."""
    wide = F.col("stock_quantity").cast("bigint")
    return t.with_tables(
        products=t.products.withColumn("stock_quantity", wide), materials=t.materials.withColumn("stock_quantity", wide)
    )


def as_declared(df: DataFrame, column: str = "stock_quantity") -> DataFrame:
    """``column`` as an int, which stock is declared as.  If a balance lies beyond
    an int, all stay bigint, as none may be lost.  Reads ``df`` once to see."""
    if column not in df.columns or isinstance(df.schema[column].dataType, T.IntegerType):
        return df
    beyond = df.filter(F.col(column).isNotNull() & F.col(column).try_cast("int").isNull())
    return df if not beyond.isEmpty() else df.withColumn(column, F.col(column).cast("int"))


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table or feed with its declared schema; nothing is inferred.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv``
    with a header line, one record per line so that files split across
    tasks).  CSV has no binary type, so binary columns are read as base64
    text and decoded; white space in values is kept."""
    schema = ALL_SCHEMAS[name]
    if fmt == "csv":
        as_text = T.StructType(
            [
                T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BinaryType) else f.dataType, True)
                for f in schema.fields
            ]
        )
        raw = (
            spark.read.schema(as_text)
            .option("header", "true")
            .option("enforceSchema", "false")
            .csv(f"{root.rstrip('/')}/{name}.csv")
        )
        return raw.select(
            *[
                F.unbase64(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.BinaryType) else F.col(f.name)
                for f in schema.fields
            ]
        )
    return spark.read.schema(schema).format(fmt).load(table_path(root, name))


def write_csv_table(df: DataFrame, root: str, name: str) -> None:
    """Write a table as ``<name>.csv`` with a header, binary columns as base64."""
    cols = [
        F.base64(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.BinaryType) else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*cols)
        .write.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(f"{root.rstrip('/')}/{name}.csv")
    )


def read_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    """Typed scan of the seven operational tables stored under ``root``."""
    return Tables(**{name: read_table(spark, root, name, fmt) for name in TABLE_NAMES})
