"""KPI reports over the stored star.

Shared definitions: orders are distinct order_id values, customers distinct
customer_key values, units the sum of quantity, revenue the sum of sales,
profit the sum of profit, margin 100 x profit / revenue (null at zero
revenue), and the mean "order value" of these reports is a mean per fact
line. Amounts are exact decimals until the end, then rounded to 2 places
half away from zero and shown as doubles. Facts without a matching
dimension row are left out, as an inner join does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import mean, percent, round_half_up
from salesmart.sources.tables import Star

MONTH_KEYS = ["year", "month_num", "month_name"]


def _revenue_profit() -> list[Column]:
    return [
        F.sum("sales").alias("_revenue"),
        F.sum("profit").alias("_profit"),
    ]


def _line_mean() -> Column:
    return mean(F.col("_revenue"), F.col("_facts"))


def _margin() -> Column:
    return percent(F.col("_profit"), F.col("_revenue"))


def facts_by_order_date(star: Star) -> DataFrame:
    """Facts with the calendar row of their order date (inner join).

    The calendar is one row per day, so the planner broadcasts it and the
    facts never shuffle for this join.
    """
    return star.sales.join(star.date, star.sales.order_date_key == star.date.date_key)


def monthly_totals(star: Star) -> DataFrame:
    """Exact monthly aggregates, before rounding."""
    return facts_by_order_date(star).groupBy(*MONTH_KEYS).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
        *_revenue_profit(),
        F.count(F.lit(1)).alias("_facts"),
    )


def monthly_kpi(star: Star) -> DataFrame:
    """Orders, units, revenue, profit, margin and mean line value per order month."""
    return (
        monthly_totals(star)
        .select(
            *MONTH_KEYS,
            "total_orders",
            "total_units",
            round_half_up(F.col("_revenue")).alias("total_revenue"),
            round_half_up(F.col("_profit")).alias("total_profit"),
            round_half_up(_margin()).alias("profit_margin_pct"),
            round_half_up(_line_mean()).alias("avg_order_value"),
        )
        .orderBy("year", "month_num")
    )


def customer_orders(star: Star) -> DataFrame:
    """Facts reduced to one row per (customer_key, order_id), with their customer row.

    The reports by customer attribute count distinct orders and customers,
    which Spark evaluates by expanding each input row once per distinct
    count. Summing to order grain first (a partial aggregation: an order's
    lines sit together in the feed) shrinks both that expansion and the
    dimension join to one row per order.
    """
    per_order = star.sales.groupBy("customer_key", "order_id").agg(
        F.sum("sales").alias("_order_sales"),
        F.sum("profit").alias("_order_profit"),
        F.count(F.lit(1)).alias("_order_facts"),
    )
    return per_order.join(star.customer, "customer_key")


def _customer_report(star: Star, attribute: str) -> DataFrame:
    return customer_orders(star).groupBy(attribute).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("unique_customers"),
        F.sum("_order_sales").alias("_revenue"),
        F.sum("_order_profit").alias("_profit"),
        F.sum("_order_facts").alias("_facts"),
    )


def region_kpi(star: Star) -> DataFrame:
    """Orders, customers, revenue, profit and margin per stored customer region."""
    return (
        _customer_report(star, "region")
        .select(
            "region",
            "total_orders",
            "unique_customers",
            round_half_up(F.col("_revenue")).alias("total_revenue"),
            round_half_up(F.col("_profit")).alias("total_profit"),
            round_half_up(_margin()).alias("profit_margin_pct"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("region"))
    )


def category_kpi(star: Star) -> DataFrame:
    """Orders, units, revenue, profit, mean discount and margin per category pair."""
    facts = star.sales.join(star.product, "product_key")
    return (
        facts.groupBy("category", "sub_category")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("long").alias("units_sold"),
            *_revenue_profit(),
            F.try_divide(F.sum("discount"), F.count("discount")).alias("_discount"),
        )
        .select(
            "category",
            "sub_category",
            "total_orders",
            "units_sold",
            round_half_up(F.col("_revenue")).alias("total_revenue"),
            round_half_up(F.col("_profit")).alias("total_profit"),
            round_half_up(F.col("_discount") * 100, 1).alias("avg_discount_pct"),
            round_half_up(_margin()).alias("profit_margin_pct"),
        )
        .orderBy(F.desc("total_revenue"), "category", "sub_category")
    )


def segment_kpi(star: Star) -> DataFrame:
    """Customers, orders, revenue, profit and mean line value per stored segment."""
    return (
        _customer_report(star, "segment")
        .select(
            "segment",
            "unique_customers",
            "total_orders",
            round_half_up(F.col("_revenue")).alias("total_revenue"),
            round_half_up(F.col("_profit")).alias("total_profit"),
            round_half_up(_line_mean()).alias("avg_order_value"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("segment"))
    )


def top_products(star: Star, n: int = 10) -> DataFrame:
    """The n products with the highest revenue.

    Facts are first reduced to one row per product_key (a partial
    aggregation, so no fact shuffles for the dimension join); keys of one
    product id whose stored attributes agree then merge. Ties go to the
    smaller product id, then name; the id is not shown.
    """
    per_key = star.sales.groupBy("product_key").agg(
        F.sum("quantity").alias("_units"), *_revenue_profit()
    )
    attrs = ["product_id", "product_name", "category", "sub_category"]
    per_product = (
        per_key.join(star.product, "product_key")
        .groupBy(*attrs)
        .agg(
            F.sum("_units").cast("long").alias("units_sold"),
            F.sum("_revenue").alias("_revenue"),
            F.sum("_profit").alias("_profit"),
        )
        .withColumn("total_revenue", round_half_up(F.col("_revenue")))
    )
    return (
        per_product.orderBy(F.desc("total_revenue"), "product_id", "product_name")
        .limit(n)
        .select(
            "product_name",
            "category",
            "sub_category",
            "units_sold",
            "total_revenue",
            round_half_up(F.col("_profit")).alias("total_profit"),
        )
    )


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The n customer keys with the highest lifetime revenue.

    Facts are reduced per customer_key before the dimension join. Ties go to
    the smaller customer id, then key; neither is shown, so namesakes stay
    separate rows.
    """
    per_key = star.sales.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"), *_revenue_profit()
    )
    ranked = per_key.join(star.customer, "customer_key").withColumn(
        "lifetime_value", round_half_up(F.col("_revenue"))
    )
    return (
        ranked.orderBy(F.desc("lifetime_value"), "customer_id", "customer_key")
        .limit(n)
        .select(
            "customer_name",
            "segment",
            "region",
            "orders",
            "lifetime_value",
            round_half_up(F.col("_profit")).alias("total_profit"),
        )
    )


def yoy_growth(star: Star) -> DataFrame:
    """Each month's rounded revenue against the same month one year earlier.

    The monthly table has at most twelve rows per year, so joining it to
    itself shifted by one year is cheap; a nearer month is never used.
    """
    monthly = monthly_totals(star).select(
        *MONTH_KEYS, F.round("_revenue", 2).alias("revenue_current_year")
    )
    prior = monthly.select(
        (F.col("year") + 1).alias("year"),
        "month_num",
        F.col("revenue_current_year").alias("revenue_prior_year"),
    )
    joined = monthly.join(F.broadcast(prior), ["year", "month_num"], "left")
    growth = percent(
        F.col("revenue_current_year") - F.col("revenue_prior_year"), F.col("revenue_prior_year")
    )
    return joined.select(
        *MONTH_KEYS,
        F.col("revenue_current_year").cast("double").alias("revenue_current_year"),
        F.col("revenue_prior_year").cast("double").alias("revenue_prior_year"),
        round_half_up(growth).alias("yoy_growth_pct"),
    ).orderBy("year", "month_num")


def annual_kpi(star: Star, year: int) -> DataFrame:
    """Always one row of KPIs for the requested order year.

    The date key is yyyyMMdd, so the year also bounds the fact's key range;
    that range is pushed into the fact scan and skips row groups and
    partitions of other years before the calendar join.
    """
    year = int(year)
    facts = star.sales.where(
        F.col("order_date_key").between(year * 10000 + 101, year * 10000 + 1231)
    )
    days = star.date.where(F.col("year") == year)
    joined = facts.join(days, facts.order_date_key == days.date_key)
    return joined.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("unique_customers"),
        *_revenue_profit(),
        F.count(F.lit(1)).alias("_facts"),
    ).select(
        F.lit(year).cast("int").alias("report_year"),
        "total_orders",
        "unique_customers",
        round_half_up(F.col("_revenue")).alias("total_revenue"),
        round_half_up(F.col("_profit")).alias("total_profit"),
        round_half_up(_margin()).alias("profit_margin_pct"),
        round_half_up(_line_mean()).alias("avg_order_value"),
    )


def shipping_delay_kpi(star: Star) -> DataFrame:
    """Lines, revenue and ship-day statistics per ship mode and order year."""
    facts = facts_by_order_date(star).join(star.shipment, "shipment_key")
    return facts.groupBy("ship_mode", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        round_half_up(F.sum("sales")).alias("total_revenue"),
        round_half_up(
            F.try_divide(F.sum("ship_days").cast("decimal(18,0)"), F.count("ship_days"))
        ).alias("avg_ship_days"),
        F.max("ship_days").alias("max_ship_days"),
        F.count_if(F.col("ship_days") < 0).alias("early_lines"),
        F.count_if(F.col("ship_days").isNull()).alias("unshipped_lines"),
    )


def lines_monthly_kpi(keyed_lines: DataFrame) -> DataFrame:
    """The monthly KPI report computed straight from valid lines.

    The date dimension built from these lines holds every order date, so its
    calendar columns equal those computed from order_date directly; deriving
    them in place saves building and joining the dimension.
    """
    months = keyed_lines.select(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month_num"),
        F.date_format("order_date", "MMMM").alias("month_name"),
        "order_id",
        "quantity",
        "sales",
        "profit",
    )
    totals = months.groupBy(*MONTH_KEYS).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
        *_revenue_profit(),
        F.count(F.lit(1)).alias("_facts"),
    )
    return totals.select(
        *MONTH_KEYS,
        "total_orders",
        "total_units",
        round_half_up(F.col("_revenue")).alias("total_revenue"),
        round_half_up(F.col("_profit")).alias("total_profit"),
        round_half_up(_margin()).alias("profit_margin_pct"),
        round_half_up(_line_mean()).alias("avg_order_value"),
    ).orderBy("year", "month_num")


# DuckDB SQL stating the expected rows, over the tables registered as views of their names. DuckDB
# divides decimals as doubles, so ratios round through exact integer arithmetic.
MONTHLY_KPI_SQL = """
SELECT d.year::INT AS year, d.month_num::INT AS month_num, d.month_name,
  count(DISTINCT s.order_id)::BIGINT AS total_orders, sum(s.quantity)::BIGINT AS total_units,
  round(sum(s.sales), 2)::DOUBLE AS total_revenue, round(sum(s.profit), 2)::DOUBLE AS total_profit,
  CASE WHEN sum(s.sales) = 0 THEN NULL
    ELSE round(sum(s.profit)::DECIMAL(38,10) * 100 / sum(s.sales), 2)::DOUBLE END
    AS profit_margin_pct,
  round(sum(s.sales)::DECIMAL(38,10) / count(*), 2)::DOUBLE AS avg_order_value
FROM dw_sales s JOIN dw_date d ON s.order_date_key = d.date_key
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

REGION_KPI_SQL = """
SELECT c.region, count(DISTINCT s.order_id)::BIGINT AS total_orders,
  count(DISTINCT s.customer_key)::BIGINT AS unique_customers,
  round(sum(s.sales), 2)::DOUBLE AS total_revenue, round(sum(s.profit), 2)::DOUBLE AS total_profit,
  CASE WHEN sum(s.sales) = 0 THEN NULL
    ELSE round(sum(s.profit)::DECIMAL(38,10) * 100 / sum(s.sales), 2)::DOUBLE END
    AS profit_margin_pct
FROM dw_sales s JOIN dw_customer c ON s.customer_key = c.customer_key
GROUP BY 1 ORDER BY total_revenue DESC, region NULLS FIRST
"""

CATEGORY_KPI_SQL = """
SELECT p.category, p.sub_category, count(DISTINCT s.order_id)::BIGINT AS total_orders,
  sum(s.quantity)::BIGINT AS units_sold,
  round(sum(s.sales), 2)::DOUBLE AS total_revenue, round(sum(s.profit), 2)::DOUBLE AS total_profit,
  round(sum(s.discount)::DECIMAL(38,10) * 100 / count(s.discount), 1)::DOUBLE AS avg_discount_pct,
  CASE WHEN sum(s.sales) = 0 THEN NULL
    ELSE round(sum(s.profit)::DECIMAL(38,10) * 100 / sum(s.sales), 2)::DOUBLE END
    AS profit_margin_pct
FROM dw_sales s JOIN dw_product p ON s.product_key = p.product_key
GROUP BY 1, 2 ORDER BY total_revenue DESC, category, sub_category
"""

SEGMENT_KPI_SQL = """
SELECT c.segment, count(DISTINCT s.customer_key)::BIGINT AS unique_customers,
  count(DISTINCT s.order_id)::BIGINT AS total_orders,
  round(sum(s.sales), 2)::DOUBLE AS total_revenue, round(sum(s.profit), 2)::DOUBLE AS total_profit,
  round(sum(s.sales)::DECIMAL(38,10) / count(*), 2)::DOUBLE AS avg_order_value
FROM dw_sales s JOIN dw_customer c ON s.customer_key = c.customer_key
GROUP BY 1 ORDER BY total_revenue DESC, segment NULLS FIRST
"""

TOP_PRODUCTS_SQL = """
SELECT product_name, category, sub_category, units_sold, total_revenue, total_profit FROM (
  SELECT p.product_id, p.product_name, p.category, p.sub_category,
    sum(s.quantity)::BIGINT AS units_sold, round(sum(s.sales), 2)::DOUBLE AS total_revenue,
    round(sum(s.profit), 2)::DOUBLE AS total_profit
  FROM dw_sales s JOIN dw_product p ON s.product_key = p.product_key
  GROUP BY 1, 2, 3, 4
) ORDER BY total_revenue DESC, product_id, product_name LIMIT 10
"""

TOP_CUSTOMERS_SQL = """
SELECT customer_name, segment, region, orders, lifetime_value, total_profit FROM (
  SELECT c.customer_key, c.customer_id, c.customer_name, c.segment, c.region,
    count(DISTINCT s.order_id)::BIGINT AS orders, round(sum(s.sales), 2)::DOUBLE AS lifetime_value,
    round(sum(s.profit), 2)::DOUBLE AS total_profit
  FROM dw_sales s JOIN dw_customer c ON s.customer_key = c.customer_key
  GROUP BY 1, 2, 3, 4, 5
) ORDER BY lifetime_value DESC, customer_id, customer_key LIMIT 10
"""

YOY_GROWTH_SQL = """
WITH m AS (
  SELECT d.year::INT AS year, d.month_num::INT AS month_num, d.month_name,
    round(sum(s.sales), 2) AS rev
  FROM dw_sales s JOIN dw_date d ON s.order_date_key = d.date_key GROUP BY 1, 2, 3
)
SELECT c.year, c.month_num, c.month_name, c.rev::DOUBLE AS revenue_current_year,
  p.rev::DOUBLE AS revenue_prior_year,
  CASE WHEN p.rev IS NULL OR p.rev = 0 THEN NULL
    ELSE round((c.rev - p.rev)::DECIMAL(38,10) * 100 / p.rev, 2)::DOUBLE END AS yoy_growth_pct
FROM m c LEFT JOIN m p ON p.year = c.year - 1 AND p.month_num = c.month_num
ORDER BY 1, 2
"""

ANNUAL_KPI_SQL = """
SELECT 2024 AS report_year, count(DISTINCT s.order_id)::BIGINT AS total_orders,
  count(DISTINCT s.customer_key)::BIGINT AS unique_customers,
  round(sum(s.sales), 2)::DOUBLE AS total_revenue, round(sum(s.profit), 2)::DOUBLE AS total_profit,
  CASE WHEN sum(s.sales) = 0 THEN NULL
    ELSE round(sum(s.profit)::DECIMAL(38,10) * 100 / sum(s.sales), 2)::DOUBLE END
    AS profit_margin_pct,
  round(sum(s.sales)::DECIMAL(38,10) / nullif(count(*), 0), 2)::DOUBLE AS avg_order_value
FROM dw_sales s JOIN dw_date d ON s.order_date_key = d.date_key WHERE d.year = 2024
"""

SHIPPING_DELAY_KPI_SQL = """
SELECT m.ship_mode, d.year::INT AS year, count(*)::BIGINT AS lines,
  round(sum(s.sales), 2)::DOUBLE AS total_revenue,
  round(sum(s.ship_days)::DECIMAL(38,10) / count(s.ship_days), 2)::DOUBLE AS avg_ship_days,
  max(s.ship_days)::INT AS max_ship_days,
  count(*) FILTER (WHERE s.ship_days < 0)::BIGINT AS early_lines,
  count(*) FILTER (WHERE s.ship_days IS NULL)::BIGINT AS unshipped_lines
FROM dw_sales s JOIN dw_shipment m ON s.shipment_key = m.shipment_key
JOIN dw_date d ON s.order_date_key = d.date_key
GROUP BY 1, 2
"""


def _lines_monthly_sql() -> str:
    from salesmart.plans.feed import VALID_LINES_SQL

    return (
        "WITH v AS ("
        + VALID_LINES_SQL
        + """)
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month_num,
  monthname(order_date) AS month_name,
  count(DISTINCT order_id)::BIGINT AS total_orders, sum(quantity)::BIGINT AS total_units,
  round(sum(sales), 2)::DOUBLE AS total_revenue, round(sum(profit), 2)::DOUBLE AS total_profit,
  CASE WHEN sum(sales) = 0 THEN NULL
    ELSE round(sum(profit)::DECIMAL(38,10) * 100 / sum(sales), 2)::DOUBLE END AS profit_margin_pct,
  round(sum(sales)::DECIMAL(38,10) / count(*), 2)::DOUBLE AS avg_order_value
FROM v GROUP BY 1, 2, 3 ORDER BY 1, 2
"""
    )


LINES_MONTHLY_KPI_SQL = _lines_monthly_sql()
