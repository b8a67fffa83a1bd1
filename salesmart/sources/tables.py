"""Read the landed feed and the stored star with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The schema is applied, not inferred: a file whose columns do not convert
    to the declared types fails the read.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def no_rows(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty table, made without starting Python workers."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table that its first writer may not have made yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return no_rows(spark, schema)


@dataclass(frozen=True)
class Star:
    """The five warehouse tables."""

    date: DataFrame
    customer: DataFrame
    product: DataFrame
    shipment: DataFrame
    sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dw_date": self.date,
            "dw_customer": self.customer,
            "dw_product": self.product,
            "dw_shipment": self.shipment,
            "dw_sales": self.sales,
        }


def read_star(spark: SparkSession, tables_dir: str) -> Star:
    """The stored star from a folder holding the five dw_ tables."""
    return Star(
        date=read_table(spark, tables_dir, "dw_date"),
        customer=read_table(spark, tables_dir, "dw_customer"),
        product=read_table(spark, tables_dir, "dw_product"),
        shipment=read_table(spark, tables_dir, "dw_shipment"),
        sales=read_table(spark, tables_dir, "dw_sales"),
    )


def read_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed order lines and the extract-file manifest."""
    return (
        read_table(spark, tables_dir, "order_lines"),
        read_table(spark, tables_dir, "extract_files"),
    )
