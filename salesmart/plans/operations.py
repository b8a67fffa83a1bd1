"""Operational reports over the stored star: the daily order flow and the load per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import sum_or_zero
from salesmart.functions.money import TOTAL
from salesmart.sources.tables import Star


def daily_order_flow(star: Star) -> DataFrame:
    """Lines ordered, shipped and still open on every calendar day.

    A line is open from its order date until the day before its ship date; one
    never shipped stays open, and one shipped on or before its order date never
    is. Facts are reduced to pairs of dates first, so the running sums only see
    one row per day. Facts dated outside the calendar count by their date.
    """
    pairs = star.sales.groupBy("order_date_key", "ship_date_key").agg(
        F.count(F.lit(1)).alias("n"), sum_or_zero("sales").cast(TOTAL).alias("sales")
    )
    waits = F.col("order_date_key").isNotNull() & F.coalesce(
        F.col("ship_date_key") > F.col("order_date_key"), F.lit(True)
    )
    none = F.lit(0).cast("long")
    lines = F.when(waits, F.col("n")).otherwise(none)
    sales = F.when(waits, F.col("sales")).otherwise(F.lit(0)).cast(TOTAL)

    def move(key, ordered, shipped, lines, sales):
        return F.struct(
            key.alias("key"), ordered.alias("ordered"), shipped.alias("shipped"), lines.alias("lines"),
            sales.cast(TOTAL).alias("sales"),
        )

    moves = pairs.select(
        F.inline(
            F.array(
                move(F.col("order_date_key"), F.col("n"), none, lines, sales),
                move(F.col("ship_date_key"), none, F.col("n"), -lines, -sales),
            )
        )
    ).where("key is not null")
    days = star.date.select(F.inline(F.array(move(F.col("date_key"), none, none, none, F.lit(0)))))
    so_far = Window.orderBy("key")
    flow = (
        moves.unionByName(days)
        .groupBy("key")
        .agg(*[F.sum(c).alias(c) for c in ("ordered", "shipped", "lines", "sales")])
        .withColumns({c: F.sum(c).over(so_far) for c in ("lines", "sales")})
    )
    return star.date.join(flow, F.col("date_key") == F.col("key")).select(
        "date_key",
        "full_date",
        F.col("ordered").alias("ordered_lines"),
        F.col("shipped").alias("shipped_lines"),
        F.col("lines").alias("open_lines"),
        F.col("sales").cast(TOTAL).alias("open_sales"),
    )


def orders_per_customer_distribution(sales: DataFrame) -> DataFrame:
    """Orders, facts and share of all facts per customer key, with or without a customer row.

    Facts are counted per order first, so the customer with the most facts is
    reduced in every task before its orders meet.
    """
    per_order = sales.groupBy("customer_key", "order_id").agg(F.count(F.lit(1)).alias("n"))
    per_customer = per_order.groupBy("customer_key").agg(
        F.count("order_id").alias("orders"), F.sum("n").alias("facts")
    )
    everything = sales.agg(F.count(F.lit(1)).alias("all_facts"))
    return per_customer.crossJoin(F.broadcast(everything)).select(
        "customer_key", "orders", "facts", (F.col("facts") / F.col("all_facts")).alias("fact_share")
    )


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
DAILY_ORDER_FLOW_SQL = """
WITH d AS (SELECT *, row_number() OVER () AS r FROM dw_date),
j AS (
  SELECT d.r, d.date_key, d.full_date, s.sales, s.order_date_key = d.date_key AS ordered,
    s.ship_date_key = d.date_key AS shipped,
    s.order_date_key <= d.date_key AND (s.ship_date_key IS NULL OR s.ship_date_key > d.date_key) AS open
  FROM d LEFT JOIN dw_sales s ON true
)
SELECT date_key::INT AS date_key, full_date, count(*) FILTER (ordered) AS ordered_lines,
  count(*) FILTER (shipped) AS shipped_lines, count(*) FILTER (open) AS open_lines,
  coalesce(sum(sales) FILTER (open), 0)::DECIMAL(22,2) AS open_sales
FROM j GROUP BY r, date_key, full_date
"""

ORDERS_PER_CUSTOMER_DISTRIBUTION_SQL = """
SELECT customer_key, count(DISTINCT order_id) AS orders, count(*) AS facts,
  count(*) / (SELECT count(*) FROM dw_sales) AS fact_share
FROM dw_sales GROUP BY 1
"""
