"""Chart tables and the headline summary, straight from the landed lines.

These reports read every landed line once (a twice-landed file counts once)
and use each line's own attributes, so they can differ from the star
reports, which use a customer's first-seen region and segment. Sums skip
nulls and give 0.00 for a group with no value; ratios are rounded with
exact halves to the even neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import mean, percent, round_half_even, sum_or_zero
from salesmart.operators import take_once


def monthly_trend(order_lines: DataFrame) -> DataFrame:
    """Revenue and profit per order month ('yyyy-MM'), chronological."""
    lines = take_once(order_lines, ["order_date", "sales", "profit"])
    return (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
        .agg(sum_or_zero("sales").alias("revenue"), sum_or_zero("profit").alias("profit"))
        .orderBy("year_month")
    )


def peak_month(order_lines: DataFrame) -> DataFrame:
    """The month with the highest revenue; the earliest month wins a tie."""
    return (
        monthly_trend(order_lines)
        .select("year_month", "revenue")
        .orderBy(F.desc("revenue"), "year_month")
        .limit(1)
    )


def _by_attribute(order_lines: DataFrame, attribute: str) -> DataFrame:
    lines = take_once(order_lines, [attribute, "sales", "profit"])
    return (
        lines.where(F.col(attribute).isNotNull())
        .groupBy(attribute)
        .agg(sum_or_zero("sales").alias("revenue"), sum_or_zero("profit").alias("profit"))
    )


def region_revenue(order_lines: DataFrame) -> DataFrame:
    """Revenue and profit per line region, exact strings, revenue descending."""
    return _by_attribute(order_lines, "region").orderBy(F.desc("revenue"), "region")


def category_performance(order_lines: DataFrame) -> DataFrame:
    """Revenue and profit per category, by category name."""
    return _by_attribute(order_lines, "category").orderBy("category")


def subcategory_margin(order_lines: DataFrame) -> DataFrame:
    """Margin per sub-category (1 place), flagging losses; lowest margin first."""
    margin = round_half_even(percent(F.col("profit"), F.col("revenue")), 1)
    return (
        _by_attribute(order_lines, "sub_category")
        .withColumn("margin", margin)
        .withColumn("is_loss", F.coalesce(F.col("margin") < 0, F.lit(False)))
        .orderBy(F.asc_nulls_last("margin"), "sub_category")
    )


def segment_share(order_lines: DataFrame) -> DataFrame:
    """Each line segment's sales and its share of all segments' sales (1 place).

    The share divides by a total over the already aggregated rows (one per
    segment), so the window sees a handful of rows, never raw lines.
    """
    lines = take_once(order_lines, ["segment", "sales"])
    per_segment = (
        lines.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(sum_or_zero("sales").alias("sales"))
    )
    total = F.sum("sales").over(Window.partitionBy())
    return per_segment.withColumn(
        "share_pct", round_half_even(percent(F.col("sales"), total), 1)
    ).orderBy(F.desc("sales"), "segment")


def annual_growth(order_lines: DataFrame) -> DataFrame:
    """Sales per order year and growth against the nearest earlier year present."""
    lines = take_once(order_lines, ["order_date", "sales"])
    yearly = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"))
        .agg(sum_or_zero("sales").alias("sales"))
    )
    prior = F.lag("sales").over(Window.orderBy("year"))
    growth = percent(F.col("sales") - prior, prior)
    return yearly.withColumn("growth_pct", round_half_even(growth, 1)).orderBy("year")


SUMMARY_COLUMNS = ["order_id", "customer_id", "region", "category", "sales", "profit"]


def kpi_summary(lines: DataFrame) -> DataFrame:
    """One-row headline: totals, margin, orders, mean order value, customers, leaders.

    ``lines`` holds SUMMARY_COLUMNS of every line once. Each part is an aggregate of
    its own over them, so pass a stored table; the one-row parts are joined without keys.
    """
    totals = lines.agg(
        F.sum("sales").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    per_order = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("sales").alias("order_sales"))
    )
    order_mean = per_order.agg(
        round_half_even(
            mean(F.sum("order_sales"), F.count("order_sales")), 2
        ).alias("avg_order_value")
    )

    def leader(attribute: str, name: str) -> DataFrame:
        ranked = (
            lines.where(F.col(attribute).isNotNull())
            .groupBy(attribute)
            .agg(F.sum("sales").alias("_s"))
            .orderBy(F.desc_nulls_last("_s"), attribute)
            .limit(1)
            .select(F.col(attribute).alias(name))
        )
        # An empty input still yields one summary row with a null leader.
        return lines.sparkSession.range(1).join(ranked, how="left").drop("id")

    return (
        totals.crossJoin(order_mean)
        .crossJoin(leader("region", "top_region"))
        .crossJoin(leader("category", "top_category"))
        .select(
            "total_revenue",
            "total_profit",
            round_half_even(percent(F.col("total_profit"), F.col("total_revenue")), 1).alias(
                "profit_margin_pct"
            ),
            "total_orders",
            "avg_order_value",
            "unique_customers",
            "top_region",
            "top_category",
        )
    )


def profile_order_lines(order_lines: DataFrame) -> DataFrame:
    """One-row profile: lines, sales and profit totals, first and last order date and year."""
    lines = take_once(order_lines, ["order_date", "sales", "profit"])
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).select(
        "lines",
        "total_sales",
        "total_profit",
        "first_order_date",
        "last_order_date",
        F.year("first_order_date").alias("first_year"),
        F.year("last_order_date").alias("last_year"),
    )


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
MONTHLY_TREND_SQL = """
SELECT strftime(order_date, '%Y-%m') AS year_month,
  coalesce(sum(sales), 0)::DECIMAL(22,2) AS revenue, coalesce(sum(profit), 0)::DECIMAL(22,2) AS profit
FROM (SELECT DISTINCT * FROM order_lines) WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

PEAK_MONTH_SQL = (
    "SELECT year_month, revenue FROM ("
    + MONTHLY_TREND_SQL
    + ") ORDER BY revenue DESC, year_month LIMIT 1"
)

REGION_REVENUE_SQL = """
SELECT region, coalesce(sum(sales), 0)::DECIMAL(22,2) AS revenue,
  coalesce(sum(profit), 0)::DECIMAL(22,2) AS profit
FROM (SELECT DISTINCT * FROM order_lines) WHERE region IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, region
"""

CATEGORY_PERFORMANCE_SQL = """
SELECT category, coalesce(sum(sales), 0)::DECIMAL(22,2) AS revenue,
  coalesce(sum(profit), 0)::DECIMAL(22,2) AS profit
FROM (SELECT DISTINCT * FROM order_lines) WHERE category IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SUBCATEGORY_MARGIN_SQL = """
WITH g AS (
  SELECT sub_category, coalesce(sum(sales), 0)::DECIMAL(22,2) AS revenue,
    coalesce(sum(profit), 0)::DECIMAL(22,2) AS profit
  FROM (SELECT DISTINCT * FROM order_lines) WHERE sub_category IS NOT NULL GROUP BY 1
), m AS (
  SELECT *, CASE WHEN revenue = 0 THEN NULL
    ELSE round_even(profit * 100 / revenue, 1) END AS margin FROM g
)
SELECT sub_category, revenue, profit, margin, coalesce(margin < 0, false) AS is_loss
FROM m ORDER BY margin ASC NULLS LAST, sub_category
"""

SEGMENT_SHARE_SQL = """
WITH g AS (
  SELECT segment, coalesce(sum(sales), 0)::DECIMAL(22,2) AS sales
  FROM (SELECT DISTINCT * FROM order_lines) WHERE segment IS NOT NULL GROUP BY 1
)
SELECT segment, sales,
  CASE WHEN sum(sales) OVER () = 0 THEN NULL
    ELSE round_even(sales * 100 / sum(sales) OVER (), 1) END AS share_pct
FROM g ORDER BY sales DESC, segment
"""

ANNUAL_GROWTH_SQL = """
WITH y AS (
  SELECT year(order_date)::INT AS year, coalesce(sum(sales), 0)::DECIMAL(22,2) AS sales
  FROM (SELECT DISTINCT * FROM order_lines) WHERE order_date IS NOT NULL GROUP BY 1
), p AS (SELECT *, lag(sales) OVER (ORDER BY year) AS prior FROM y)
SELECT year, sales,
  CASE WHEN prior IS NULL OR prior = 0 THEN NULL
    ELSE round_even((sales - prior) * 100 / prior, 1) END AS growth_pct
FROM p ORDER BY year
"""

KPI_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
t AS (
  SELECT sum(sales)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    count(DISTINCT customer_id)::BIGINT AS unique_customers FROM l
),
o AS (SELECT round_even(avg(s), 2) AS avg_order_value
      FROM (SELECT order_id, sum(sales) AS s FROM l WHERE order_id IS NOT NULL GROUP BY 1)),
r AS (SELECT region FROM l WHERE region IS NOT NULL GROUP BY 1
      ORDER BY sum(sales) DESC NULLS LAST, region LIMIT 1),
c AS (SELECT category FROM l WHERE category IS NOT NULL GROUP BY 1
      ORDER BY sum(sales) DESC NULLS LAST, category LIMIT 1)
SELECT total_revenue, total_profit,
  CASE WHEN total_revenue = 0 THEN NULL
    ELSE round_even(total_profit * 100 / total_revenue, 1) END AS profit_margin_pct,
  total_orders, avg_order_value, unique_customers,
  (SELECT region FROM r) AS top_region, (SELECT category FROM c) AS top_category
FROM t, o
"""

PROFILE_ORDER_LINES_SQL = """
SELECT count(*)::BIGINT AS lines, sum(sales)::DECIMAL(22,2) AS total_sales,
  sum(profit)::DECIMAL(22,2) AS total_profit, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date, year(min(order_date))::INT AS first_year,
  year(max(order_date))::INT AS last_year
FROM (SELECT DISTINCT * FROM order_lines)
"""
