"""Approximate reports for live dashboards.

Each answer comes from a mergeable sketch or a partial aggregate, so the
cost is one pass with a small shuffle, however many lines or orders there
are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import month_start

# Base-2 logarithm of the distinct-count sketch's size. At 14 its standard
# error is 0.8%, and small months are counted all but exactly.
SKETCH_SIZE = 14

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_monthly_customers(valid: DataFrame) -> DataFrame:
    """Exact lines and estimated distinct customer ids per order month."""
    return valid.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_SIZE)), F.lit(0)).alias("customers"),
    )


def approx_top_products(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose revenue is at least ``share`` of all positive-sales revenue.

    Revenue per product is a partial aggregate, so the shuffle carries one
    row per product per task; the total is a one-row aggregate joined
    without keys. The reported revenue is exact, which is inside any error
    allowance.
    """
    positive = valid.where(F.col("sales") > 0)
    per_product = positive.groupBy("product_id").agg(F.sum("sales").alias("revenue"))
    total = positive.agg(F.sum("sales").alias("_total"))
    return (
        per_product.crossJoin(total)
        .where(F.col("revenue") >= F.col("_total") * F.lit(share))
        .select("product_id", "revenue")
    )


def order_value_percentiles(facts_with_customer: DataFrame) -> DataFrame:
    """Order count and approximate p50, p90 and p99 order value per segment.

    Order values are summed per (segment, order) first; the percentile
    sketch then merges per segment and always returns observed values.
    """
    orders = facts_with_customer.groupBy("segment", "order_id").agg(F.sum("sales").alias("value"))
    sketch = orders.groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return sketch.select(
        "segment",
        "orders",
        F.col("_q")[0].cast("decimal(22,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(22,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(22,2)").alias("p99"),
    )
