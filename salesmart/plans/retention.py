"""How many customers of each starting month come back later, and what they spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import TOTAL
from salesmart.sources.tables import Star


def customer_retention(star: Star) -> DataFrame:
    """One row per cohort and month in which any of its customers bought.

    A cohort is the customers whose first fact falls in the same month. Facts are summed to one
    row per customer and month before customers are compared over time.
    """
    months = star.date.select("date_key", F.trunc("full_date", "month").alias("month"))
    bought = (
        star.sales.join(months, F.col("order_date_key") == F.col("date_key"))
        .groupBy("customer_key", "month")
        .agg(F.sum("sales").cast(TOTAL).alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
    )
    since = F.months_between("month", "cohort").cast("int")
    months_since = bought.groupBy("cohort", since.alias("months_since")).agg(
        F.count("customer_key").alias("customers"), F.sum("revenue").cast(TOTAL).alias("revenue")
    )
    # Everyone buys in the cohort's own month, so its largest count is the cohort's size.
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return months_since.withColumn("retention_pct", 100.0 * F.col("customers") / size)


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
CUSTOMER_RETENTION_SQL = """
WITH f AS (
  SELECT customer_key, date_trunc('month', full_date)::DATE AS month, sales
  FROM dw_sales JOIN dw_date ON order_date_key = date_key
),
c AS (SELECT customer_key, min(month) AS cohort FROM f GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since,
  count(DISTINCT customer_key)::BIGINT AS customers, sum(sales)::DECIMAL(22,2) AS revenue,
  (100.0 * count(DISTINCT customer_key) / any_value(size))::DOUBLE AS retention_pct
FROM f JOIN c USING (customer_key) JOIN sizes USING (cohort)
GROUP BY 1, 2
"""
