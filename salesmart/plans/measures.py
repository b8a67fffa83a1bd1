"""Dashboard measures: formulas evaluated under a caller's grouping and filter.

Each measure takes the star, a ``by`` list of attributes of any dimension
(empty for a grand total) and an optional ``where`` predicate over the joined
rows. They are not rounded. Two divide-by-zero rules coexist on purpose: the dashboard
rule gives 0, the analyst rule gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import divide_or_zero, mean, percent
from salesmart.functions.money import TOTAL
from salesmart.operators import spread_rows
from salesmart.sources.tables import Star


def _filtered(df: DataFrame, where: Column | None) -> DataFrame:
    return df if where is None else df.where(where)


def facts_with(star: Star, by: Sequence[str], where: Column | None = None) -> DataFrame:
    """Facts joined with the dimensions that have the attributes in ``by``, calendar by order date.

    Facts without a row in such a dimension are left out. The other dimensions
    are joined only for ``where``, which may name any attribute, and lose no fact.
    """
    facts = star.sales
    for dimension, key in [
        (star.date.withColumnRenamed("date_key", "order_date_key"), "order_date_key"),
        (star.customer, "customer_key"),
        (star.product, "product_key"),
        (star.shipment, "shipment_key"),
    ]:
        if set(by) & set(dimension.columns) - {key}:
            facts = facts.join(dimension, key)
        elif where is not None:
            facts = facts.join(dimension, key, "left")
    return _filtered(facts, where)


def profit_margin_or_zero(
    star: Star, by: Sequence[str] = ("category",), where: Column | None = None
) -> DataFrame:
    """100 x profit / sales per group; 0 where sales sum to zero or nothing."""
    facts = facts_with(star, by, where)
    return facts.groupBy(*by).agg(
        divide_or_zero(F.sum("profit") * 100, F.sum("sales")).alias("margin_pct")
    )


def profit_margin(
    star: Star, by: Sequence[str] = ("region", "year"), where: Column | None = None
) -> DataFrame:
    """100 x profit / sales per group; null at zero sales."""
    facts = facts_with(star, by, where)
    return facts.groupBy(*by).agg(
        percent(F.sum("profit"), F.sum("sales")).cast("double").alias("margin_pct")
    )


def avg_order_value(
    star: Star, by: Sequence[str] = ("segment",), where: Column | None = None
) -> DataFrame:
    """Mean over orders of each order's sales within the group, and the order count.

    Two aggregation levels: per (group, order) and then per group. Both are
    partial aggregations, so a group holding most orders is still reduced in
    every task.
    """
    facts = facts_with(star, by, where)
    per_order = facts.groupBy(*by, "order_id").agg(F.sum("sales").alias("_order_sales"))
    return per_order.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(F.sum("_order_sales"), F.count("_order_sales"))
        .cast("double")
        .alias("avg_order_value"),
    )


def mom_growth(
    star: Star, by: Sequence[str] = ("region",), where: Column | None = None
) -> DataFrame:
    """Revenue growth against the previous calendar month, per group and month.

    The prior month is looked up by shifting each monthly row one month
    forward and joining null-safely on the group, so January sees December
    and a missing month counts as 0. ``where`` applies after the shift.
    """
    facts = facts_with(star, [*by, "full_date"])
    monthly = facts.groupBy(*by, F.trunc("full_date", "month").alias("month")).agg(
        F.sum("sales").alias("revenue")
    )
    shifted = monthly.select(
        *[F.col(c).alias(f"_p_{c}") for c in by],
        F.add_months("month", 1).alias("_p_month"),
        F.col("revenue").alias("_prior"),
    )
    cond = [monthly[c].eqNullSafe(shifted[f"_p_{c}"]) for c in by]
    cond.append(monthly["month"] == shifted["_p_month"])
    joined = _filtered(monthly.join(shifted, cond, "left"), where)
    prior = F.coalesce(F.col("_prior"), F.lit(0))
    growth = F.when(prior == 0, F.lit(0.0)).otherwise(
        F.try_divide((F.col("revenue") - prior) * 100, prior).cast("double")
    )
    return joined.select(*by, "month", "revenue", growth.alias("growth_pct"))


def measure_matrix(star: Star) -> DataFrame:
    """All measures by customer region and product category, with subtotals and a grand total.

    Every row is computed from its own facts: an order that spans several cells
    counts once in each of them, and once in a total. Facts are summed per cell
    and order before they are repeated for the four levels. An order's facts
    meet in one task, so only the groups' totals move again.
    """
    facts = star.sales.join(star.customer.select("customer_key", "region"), "customer_key").join(
        star.product.select("product_key", "category"), "product_key"
    )
    facts = spread_rows(facts.select("order_id", "region", "category", "sales", "profit"), star.sales, "order_id")
    sums = [F.sum(c).cast(TOTAL).alias(c) for c in ("sales", "profit")]
    cells = facts.groupBy("region", "category", "order_id").agg(*sums)
    none = F.lit(None).cast("string")
    levels = [
        ("cell", F.col("region"), F.col("category")),
        ("region", F.col("region"), none),
        ("category", none, F.col("category")),
        ("total", none, none),
    ]
    group = ["level", "region", "category"]
    rows = F.array(*[F.struct(F.lit(x).alias("level"), r.alias("region"), c.alias("category")) for x, r, c in levels])
    per_order = cells.select("order_id", "sales", "profit", F.inline(rows)).groupBy(*group, "order_id").agg(*sums)
    totals = per_order.groupBy(*group).agg(F.count("order_id").alias("orders"), F.count("sales").alias("_sums"), *sums)
    margin = F.when(F.col("sales") == 0, F.lit(0.0)).otherwise(percent(F.col("profit"), F.col("sales")).cast("double"))
    return totals.select(
        *group,
        "orders",
        F.col("sales").alias("revenue"),
        "profit",
        margin.alias("margin_pct"),
        mean(F.col("sales"), F.col("_sums")).cast("double").alias("avg_order_value"),
    )


def revenue_per_customer(report: DataFrame) -> DataFrame:
    """Summed rounded revenue over summed customer counts of a KPI report.

    Exact while each customer key belongs to one row of the report, as in the
    regional report.
    """
    return report.agg(
        F.try_divide(
            F.sum(F.col("total_revenue").cast("decimal(22,2)")), F.sum("unique_customers")
        )
        .cast("double")
        .alias("revenue_per_customer")
    )


def kpi_cards(monthly: DataFrame) -> DataFrame:
    """Grand revenue, profit and orders summed from the rounded monthly report."""
    return monthly.agg(
        F.sum(F.col("total_revenue").cast("decimal(22,2)")).cast("double").alias("revenue"),
        F.sum(F.col("total_profit").cast("decimal(22,2)")).cast("double").alias("profit"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("orders"),
    )


def month_of_year_totals(monthly: DataFrame) -> DataFrame:
    """Revenue and profit per calendar month name, years merged."""
    return (
        monthly.groupBy("month_num", "month_name")
        .agg(
            F.sum(F.col("total_revenue").cast("decimal(22,2)")).cast("double").alias("revenue"),
            F.sum(F.col("total_profit").cast("decimal(22,2)")).cast("double").alias("profit"),
        )
        .orderBy("month_num")
    )


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
PROFIT_MARGIN_OR_ZERO_SQL = """
SELECT p.category, CASE WHEN coalesce(sum(s.sales), 0) = 0 THEN 0.0
  ELSE sum(s.profit)::DOUBLE * 100 / sum(s.sales)::DOUBLE END AS margin_pct
FROM dw_sales s JOIN dw_product p ON s.product_key = p.product_key GROUP BY 1
"""

PROFIT_MARGIN_SQL = """
SELECT c.region, d.year::INT AS year, CASE WHEN sum(s.sales) = 0 THEN NULL
  ELSE sum(s.profit)::DOUBLE * 100 / sum(s.sales)::DOUBLE END AS margin_pct
FROM dw_sales s JOIN dw_date d ON s.order_date_key = d.date_key
JOIN dw_customer c ON s.customer_key = c.customer_key GROUP BY 1, 2
"""

AVG_ORDER_VALUE_SQL = """
WITH o AS (
  SELECT c.segment, s.order_id, sum(s.sales) AS v
  FROM dw_sales s JOIN dw_customer c ON s.customer_key = c.customer_key GROUP BY 1, 2
)
SELECT segment, count(*)::BIGINT AS orders, avg(v)::DOUBLE AS avg_order_value FROM o GROUP BY 1
"""

MOM_GROWTH_SQL = """
WITH m AS (
  SELECT c.region, date_trunc('month', d.full_date)::DATE AS month, sum(s.sales) AS revenue
  FROM dw_sales s JOIN dw_date d ON s.order_date_key = d.date_key
  JOIN dw_customer c ON s.customer_key = c.customer_key GROUP BY 1, 2
)
SELECT a.region, a.month, a.revenue::DECIMAL(22,2) AS revenue,
  CASE WHEN coalesce(b.revenue, 0) = 0 THEN 0.0
    ELSE (a.revenue - b.revenue)::DOUBLE * 100 / b.revenue::DOUBLE END AS growth_pct
FROM m a LEFT JOIN m b ON a.region IS NOT DISTINCT FROM b.region
  AND b.month = a.month - INTERVAL 1 MONTH
"""

REVENUE_PER_CUSTOMER_SQL = """
WITH r AS (
  SELECT c.region, round(sum(s.sales), 2) AS rev, count(DISTINCT s.customer_key) AS uc
  FROM dw_sales s JOIN dw_customer c ON s.customer_key = c.customer_key GROUP BY 1
)
SELECT CASE WHEN sum(uc) = 0 THEN NULL ELSE sum(rev)::DOUBLE / sum(uc) END
  AS revenue_per_customer FROM r
"""

KPI_CARDS_SQL = """
WITH m AS (
  SELECT d.year, d.month_num, round(sum(s.sales), 2) AS rev, round(sum(s.profit), 2) AS prof,
    count(DISTINCT s.order_id) AS orders
  FROM dw_sales s JOIN dw_date d ON s.order_date_key = d.date_key GROUP BY 1, 2
)
SELECT sum(rev)::DOUBLE AS revenue, sum(prof)::DOUBLE AS profit,
  coalesce(sum(orders), 0)::BIGINT AS orders FROM m
"""

MONTH_OF_YEAR_TOTALS_SQL = """
WITH m AS (
  SELECT d.year, d.month_num::INT AS month_num, d.month_name, round(sum(s.sales), 2) AS rev,
    round(sum(s.profit), 2) AS prof
  FROM dw_sales s JOIN dw_date d ON s.order_date_key = d.date_key GROUP BY 1, 2, 3
)
SELECT month_num, month_name, sum(rev)::DOUBLE AS revenue, sum(prof)::DOUBLE AS profit
FROM m GROUP BY 1, 2 ORDER BY 1
"""

MEASURE_MATRIX_SQL = """
WITH f AS (
  SELECT s.order_id, s.sales, s.profit, c.region, p.category FROM dw_sales s
  JOIN dw_customer c ON s.customer_key = c.customer_key JOIN dw_product p ON s.product_key = p.product_key
),
l AS (
  SELECT 'cell' AS level, region, category, order_id, sales, profit FROM f
  UNION ALL SELECT 'region', region, NULL, order_id, sales, profit FROM f
  UNION ALL SELECT 'category', NULL, category, order_id, sales, profit FROM f
  UNION ALL SELECT 'total', NULL, NULL, order_id, sales, profit FROM f
),
o AS (SELECT level, region, category, order_id, sum(sales) AS v FROM l GROUP BY ALL),
a AS (SELECT level, region, category, avg(v) AS avg_order_value FROM o GROUP BY ALL),
t AS (
  SELECT level, region, category, count(DISTINCT order_id) AS orders, sum(sales) AS revenue, sum(profit) AS profit
  FROM l GROUP BY ALL
)
SELECT t.level, t.region, t.category, orders, revenue::DECIMAL(22,2) AS revenue, profit::DECIMAL(22,2) AS profit,
  CASE WHEN revenue = 0 THEN 0.0 ELSE profit::DOUBLE * 100 / revenue::DOUBLE END AS margin_pct,
  avg_order_value::DOUBLE AS avg_order_value
FROM t JOIN a ON t.level = a.level AND t.region IS NOT DISTINCT FROM a.region
  AND t.category IS NOT DISTINCT FROM a.category
"""
