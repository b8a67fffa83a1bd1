"""Build the star schema from valid feed lines.

Dimensions keep the whole first line of each natural key in feed order
(batch, then row), nulls included and values unchanged; their surrogate
keys number the members 1..n by that first appearance. Natural keys compare
exactly, so 'cust-1' and 'CUST-1' are two customers. The fact has one row
per valid line, keyed by its feed sequence number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import calendar_columns, date_key
from salesmart.operators import first_rows, number_rows
from salesmart.schemas import DW_CUSTOMER, DW_PRODUCT, DW_SALES, DW_SHIPMENT

FEED_ORDER = ["batch_id", "source_row"]

CUSTOMER_ATTRIBUTES = ["customer_name", "segment", "city", "state", "region"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "sub_category"]


def build_dim_date(valid: DataFrame) -> DataFrame:
    """One calendar row per distinct order or ship date of the lines.

    Both date columns are read in one scan (exploded into one column) and
    reduced to distinct dates by a partial aggregation, so only a few
    thousand dates ever cross the network.
    """
    dates = valid.select(F.explode(F.array("order_date", "ship_date")).alias("d"))
    distinct = dates.where(F.col("d").isNotNull()).distinct()
    return distinct.select(*calendar_columns(F.col("d")))


def build_dense_dim_date(valid: DataFrame) -> DataFrame:
    """One calendar row per day from the earliest to the latest line date.

    The range comes from one global min/max aggregate; the days are then
    generated from it, one row per day, however sparse the lines are.
    """
    bounds = valid.agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def _dimension(
    valid: DataFrame, natural_key: str, attributes: list[str], surrogate: str, order: Sequence[str]
) -> DataFrame:
    firsts = first_rows(valid, [natural_key], order, attributes)
    return number_rows(firsts, order, surrogate).select(surrogate, natural_key, *attributes)


def build_dim_customer(valid: DataFrame, order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Customers by exact id, attributes of their first line, keys by first appearance."""
    dim = _dimension(valid, "customer_id", CUSTOMER_ATTRIBUTES, "customer_key", order)
    return dim.select(*DW_CUSTOMER.fieldNames())


def build_dim_product(valid: DataFrame, order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Products by exact id, attributes of their first line, keys by first appearance."""
    dim = _dimension(valid, "product_id", PRODUCT_ATTRIBUTES, "product_key", order)
    return dim.select(*DW_PRODUCT.fieldNames())


def build_dim_shipment(valid: DataFrame, order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Ship modes by exact text, keys by first appearance."""
    dim = _dimension(valid, "ship_mode", [], "shipment_key", order)
    return dim.select(*DW_SHIPMENT.fieldNames())


def build_fact_sales(
    ingested: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_shipment: DataFrame,
) -> DataFrame:
    """One fact per ingested line: sale_id is its feed_seq, with date and member keys.

    The three key lookups keep every line: one whose member is missing from
    its dimension gets a null key, which the constraint check reports. Spark
    broadcasts a dimension that is small at run time and otherwise
    shuffle-joins it, splitting a hot customer's partition.
    """
    lines = ingested.select(
        F.col("feed_seq").alias("sale_id"),
        "order_id",
        date_key(F.col("order_date")).alias("order_date_key"),
        date_key(F.col("ship_date")).alias("ship_date_key"),
        "customer_id",
        "product_id",
        "ship_mode",
        "quantity",
        "unit_price",
        "discount",
        "sales",
        "profit",
        F.datediff("ship_date", "order_date").alias("ship_days"),
    )
    keyed = (
        lines.join(dim_customer.select("customer_id", "customer_key"), "customer_id", "left")
        .join(dim_product.select("product_id", "product_key"), "product_id", "left")
        .join(dim_shipment.select("ship_mode", "shipment_key"), "ship_mode", "left")
    )
    return keyed.select(*DW_SALES.fieldNames())


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
def _valid_cte() -> str:
    from salesmart.plans.feed import INGEST_ORDER_EXTRACT_SQL

    return "WITH v AS (" + INGEST_ORDER_EXTRACT_SQL + ")"


_CALENDAR_SELECT = """
  (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d AS full_date,
  dayname(d) AS day_of_week, day(d)::INT AS day_num, weekofyear(d)::INT AS week_num,
  month(d)::INT AS month_num, monthname(d) AS month_name, quarter(d)::INT AS quarter,
  year(d)::INT AS year, isodow(d) >= 6 AS is_weekend, d = last_day(d) AS is_month_end
"""

BUILD_DIM_DATE_SQL = (
    _valid_cte()
    + """, dates AS (
  SELECT order_date AS d FROM v UNION SELECT ship_date FROM v
)
SELECT"""
    + _CALENDAR_SELECT
    + "FROM dates"
)

BUILD_DENSE_DIM_DATE_SQL = (
    _valid_cte()
    + """, b AS (
  SELECT least(min(order_date), min(ship_date)) AS lo,
    greatest(max(order_date), max(ship_date)) AS hi FROM v
), dates AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM b WHERE lo IS NOT NULL
)
SELECT"""
    + _CALENDAR_SELECT
    + "FROM dates"
)

BUILD_DIM_CUSTOMER_SQL = (
    _valid_cte()
    + """, f AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_seq) AS rn FROM v
)
SELECT row_number() OVER (ORDER BY feed_seq)::BIGINT AS customer_key, customer_id,
  customer_name, segment, city, state, region
FROM f WHERE rn = 1
"""
)

BUILD_DIM_PRODUCT_SQL = (
    _valid_cte()
    + """, f AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_seq) AS rn FROM v
)
SELECT row_number() OVER (ORDER BY feed_seq)::BIGINT AS product_key, product_id,
  product_name, category, sub_category
FROM f WHERE rn = 1
"""
)

BUILD_DIM_SHIPMENT_SQL = (
    _valid_cte()
    + """, f AS (SELECT ship_mode, min(feed_seq) AS s FROM v GROUP BY 1)
SELECT row_number() OVER (ORDER BY s)::BIGINT AS shipment_key, ship_mode FROM f
"""
)

BUILD_FACT_SALES_SQL = (
    _valid_cte()
    + """,
c AS (SELECT customer_id, row_number() OVER (ORDER BY s)::BIGINT AS k
      FROM (SELECT customer_id, min(feed_seq) AS s FROM v GROUP BY 1)),
p AS (SELECT product_id, row_number() OVER (ORDER BY s)::BIGINT AS k
      FROM (SELECT product_id, min(feed_seq) AS s FROM v GROUP BY 1)),
m AS (SELECT ship_mode, row_number() OVER (ORDER BY s)::BIGINT AS k
      FROM (SELECT ship_mode, min(feed_seq) AS s FROM v GROUP BY 1))
SELECT v.feed_seq AS sale_id, order_id,
  (year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::INT AS order_date_key,
  (year(ship_date) * 10000 + month(ship_date) * 100 + day(ship_date))::INT AS ship_date_key,
  c.k AS customer_key, p.k AS product_key, m.k AS shipment_key, quantity, unit_price, discount,
  sales, profit, (ship_date - order_date)::INT AS ship_days
FROM v JOIN c USING (customer_id) JOIN p USING (product_id) JOIN m USING (ship_mode)
"""
)
