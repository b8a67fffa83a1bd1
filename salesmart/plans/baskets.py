"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.tables import Star


def basket_products(star: Star) -> DataFrame:
    """(order_id, product_id): what each order holds, once each."""
    products = star.product.select("product_key", "product_id")
    return star.sales.select("order_id", "product_key").join(products, "product_key").select("order_id", "product_id").distinct()


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of products that some order holds, with how much more often than by chance.

    ``baskets`` is read several times; pass a stored table. ``lift`` is 1 for products that
    meet as often as independent ones would.
    """
    left = baskets.select("order_id", F.col("product_id").alias("product_a"))
    right = baskets.select("order_id", F.col("product_id").alias("product_b"))
    together = (
        left.join(right, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = baskets.groupBy("product_id").agg(F.count("order_id").alias("orders"))
    orders_a = orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    orders_b = orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    total = baskets.agg(F.count_distinct("order_id").cast("double").alias("_all"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        together.join(orders_a, "product_a")
        .join(orders_b, "product_b")
        .crossJoin(total)
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") * F.col("_all") / by_chance).alias("lift"),
        )
    )


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM dw_sales JOIN dw_product USING (product_key)),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together::BIGINT AS orders_together, a.orders::BIGINT AS orders_a,
  c.orders::BIGINT AS orders_b,
  orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (a.orders::DOUBLE * c.orders) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
"""
