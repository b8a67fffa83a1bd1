"""The warehouse's tables, created empty and typed ahead of any load.

Spark keeps types and defaults of Parquet tables but not their NOT NULL
columns, so loads go through ``load_table``, which enforces those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import STAR_NOT_NULL, STAR_PRIMARY_KEYS, STAR_SCHEMAS

# What a load that leaves the column out gets; an explicit null stays null.
DEFAULTS = {"dw_sales": {"quantity": "1", "discount": "0.00"}}


def required_columns(table: str) -> list[str]:
    """Columns that every row of a table must fill."""
    return list(dict.fromkeys([STAR_PRIMARY_KEYS[table], *STAR_NOT_NULL[table]]))


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the five tables in ``database``; those that exist stay as they are, with their rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, schema in STAR_SCHEMAS.items():
        defaults = DEFAULTS.get(table, {})
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "")
            for f in schema.fields
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet")


def load_table(rows: DataFrame, database: str, table: str) -> None:
    """Append rows by column name; columns left out take their default.

    Fails, and adds no row, if a required column is left out without a default or holds a null.
    """
    required = required_columns(table)
    absent = [c for c in required if c not in rows.columns and c not in DEFAULTS.get(table, {})]
    if absent:
        raise ValueError(f"{table} needs the columns {', '.join(absent)}")
    checked = rows.withColumns(
        {
            c: F.coalesce(c, F.raise_error(F.lit(f"{table}.{c} is required, but a row has no value")))
            for c in required
            if c in rows.columns
        }
    )
    rows.sparkSession.sql(f"INSERT INTO `{database}`.`{table}` BY NAME SELECT * FROM {{checked}}", checked=checked)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per column: type, whether it is required, its default, and how many rows fill it."""
    described = []
    for table in STAR_SCHEMAS:
        stored = spark.table(f"`{database}`.`{table}`")
        required = required_columns(table)
        columns = [
            F.struct(
                F.lit(position).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.name in required).alias("required"),
                F.lit(f.metadata.get("CURRENT_DEFAULT")).cast("string").alias("default_value"),
                F.col("table_rows"),
                F.col(f"filled_{f.name}").alias("filled_rows"),
            )
            for position, f in enumerate(stored.schema.fields, 1)
        ]
        counts = stored.agg(
            F.count(F.lit(1)).alias("table_rows"), *[F.count(c).alias(f"filled_{c}") for c in stored.columns]
        )
        described.append(counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, described)


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
CREATE_WAREHOUSE_SCHEMA_SQL = """
WITH s AS (
  SELECT s.* FROM dw_sales s
  JOIN dw_customer USING (customer_key) JOIN dw_product USING (product_key) JOIN dw_shipment USING (shipment_key)
  WHERE quantity IS NOT NULL AND order_date_key IN (SELECT date_key FROM dw_date)
    AND ship_date_key IN (SELECT date_key FROM dw_date)
),
c AS (SELECT * FROM dw_customer QUALIFY customer_key = min(customer_key) OVER (PARTITION BY customer_id)),
p AS (SELECT * FROM dw_product QUALIFY product_key = min(product_key) OVER (PARTITION BY product_id)),
m AS (SELECT * FROM dw_shipment QUALIFY shipment_key = min(shipment_key) OVER (PARTITION BY ship_mode)),
filled AS (
  SELECT 'dw_date' AS table_name, (SELECT count(*) FROM dw_date) AS n, column_name AS col, filled
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dw_date) ON COLUMNS(*) INTO NAME column_name VALUE filled)
  UNION ALL SELECT 'dw_customer', (SELECT count(*) FROM c), column_name, filled
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM c) ON COLUMNS(*) INTO NAME column_name VALUE filled)
  UNION ALL SELECT 'dw_product', (SELECT count(*) FROM p), column_name, filled
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM p) ON COLUMNS(*) INTO NAME column_name VALUE filled)
  UNION ALL SELECT 'dw_shipment', (SELECT count(*) FROM m), column_name, filled
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM m) ON COLUMNS(*) INTO NAME column_name VALUE filled)
  UNION ALL SELECT 'dw_sales', (SELECT count(*) FROM s), column_name, filled
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM s) ON COLUMNS(*) INTO NAME column_name VALUE filled)
)
SELECT i.table_name, i.ordinal_position::INT AS position, i.column_name,
  CASE i.data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(i.data_type) END AS data_type,
  i.column_name IN ('date_key', 'full_date', 'customer_id', 'product_id', 'ship_mode', 'customer_key', 'product_key',
    'shipment_key', 'sale_id', 'order_id', 'order_date_key', 'ship_date_key', 'quantity', 'sales') AS required,
  CASE i.column_name WHEN 'quantity' THEN '1' WHEN 'discount' THEN '0.00' END AS default_value,
  f.n::BIGINT AS table_rows, f.filled::BIGINT AS filled_rows
FROM information_schema.columns i JOIN filled f ON i.table_name = f.table_name AND i.column_name = f.col
"""
