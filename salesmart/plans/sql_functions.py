"""The two reports that take an argument, as table functions for SQL clients.

A function reads the named tables of a database when it is called, so it
answers from the latest version that a refresh has published there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import TOTAL
from salesmart.sources.tables import Star, table_path

# The body of each function; {db} is the database with the star. Amounts are rounded as in ``reports``.
ANNUAL_KPI = """
CREATE OR REPLACE FUNCTION `{home}`.annual_kpi(year INT COMMENT 'order year')
RETURNS TABLE (report_year INT, total_orders BIGINT, unique_customers BIGINT, total_revenue DOUBLE,
  total_profit DOUBLE, profit_margin_pct DOUBLE, avg_order_value DOUBLE)
COMMENT 'One row of KPIs for the given order year'
RETURN SELECT annual_kpi.year, t.* FROM (SELECT count(DISTINCT s.order_id), count(DISTINCT s.customer_key),
  CAST(round(sum(s.sales), 2) AS DOUBLE), CAST(round(sum(s.profit), 2) AS DOUBLE),
  CAST(round(try_divide(CAST(sum(s.profit) AS DECIMAL(22,2)) * 100, CAST(sum(s.sales) AS DECIMAL(22,2))), 2) AS DOUBLE),
  CAST(round(try_divide(CAST(sum(s.sales) AS DECIMAL(22,2)), CAST(count(s.order_date_key) AS DECIMAL(15,0))), 2) AS DOUBLE)
FROM `{db}`.dw_sales s JOIN `{db}`.dw_date d ON s.order_date_key = d.date_key
WHERE d.year = annual_kpi.year) t
"""
# A function's argument is not allowed in LIMIT, so a rank is compared with it.
TOP_CUSTOMERS = """
CREATE OR REPLACE FUNCTION `{home}`.top_customers(n INT COMMENT 'number of customers')
RETURNS TABLE (customer_name STRING, segment STRING, region STRING, orders BIGINT, lifetime_value DOUBLE,
  total_profit DOUBLE)
COMMENT 'The n customers with the highest lifetime revenue'
RETURN SELECT customer_name, segment, region, orders, lifetime_value, total_profit FROM (
  SELECT c.*, t.*, row_number() OVER (ORDER BY lifetime_value DESC, customer_id, customer_key) AS place
  FROM (
    SELECT customer_key AS key, count(DISTINCT order_id) AS orders,
      CAST(round(sum(sales), 2) AS DOUBLE) AS lifetime_value, CAST(round(sum(profit), 2) AS DOUBLE) AS total_profit
    FROM `{db}`.dw_sales GROUP BY customer_key
  ) t JOIN `{db}`.dw_customer c ON t.key = c.customer_key
) WHERE place <= top_customers.n
"""


def show_stored_star(spark: SparkSession, tables_dir: str, database: str) -> None:
    """Name the stored star's tables in ``database``, as views of the files in ``tables_dir``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in Star.__dataclass_fields__:
        path = table_path(tables_dir, f"dw_{name}").replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.dw_{name} AS SELECT * FROM parquet.`{path}`")


def register_kpi_functions(spark: SparkSession, database: str, home: str = "default") -> None:
    """Create annual_kpi(year) and top_customers(n) in the database ``home``, over the star in ``database``.

    They stay in the catalog after the session. Spark calls table functions by
    plain name, so a client of another current database needs ``USE`` first.
    """
    for text in (ANNUAL_KPI, TOP_CUSTOMERS):
        spark.sql(text.format(db=database, home=home))


def call_counts(spark: SparkSession, calls: list[tuple[str, int]], home: str = "default") -> DataFrame:
    """Rows and revenue of every (function, argument), as a client in a session of its own gets them."""
    client = spark.newSession()
    client.sql(f"USE `{home}`")
    parts = []
    for name, argument in calls:
        revenue = "total_revenue" if name == "annual_kpi" else "lifetime_value"
        parts.append(
            client.sql(f"SELECT * FROM {name}({int(argument)})").agg(
                F.lit(name).alias("function_name"),
                F.lit(int(argument)).alias("argument"),
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum(F.col(revenue).cast(TOTAL)), F.lit(0)).cast(TOTAL).alias("revenue"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
REGISTER_KPI_FUNCTIONS_SQL = """
WITH years AS (SELECT DISTINCT year FROM dw_date),
by_year AS (
  SELECT d.year, sum(s.sales) AS revenue FROM dw_sales s JOIN dw_date d ON s.order_date_key = d.date_key GROUP BY 1
),
ranked AS (
  SELECT t.revenue, row_number() OVER (ORDER BY t.revenue DESC, c.customer_id, c.customer_key) AS place
  FROM (SELECT customer_key, sum(sales) AS revenue FROM dw_sales GROUP BY 1) t JOIN dw_customer c USING (customer_key)
)
SELECT 'annual_kpi' AS function_name, year::INT AS argument, 1::BIGINT AS row_count,
  coalesce(revenue, 0)::DECIMAL(22,2) AS revenue FROM years LEFT JOIN by_year USING (year)
UNION ALL
SELECT 'top_customers', n, count(place)::BIGINT, coalesce(sum(revenue), 0)::DECIMAL(22,2)
FROM (VALUES (0), (1), (10), (1000)) v(n) LEFT JOIN ranked ON place <= n GROUP BY n
"""
