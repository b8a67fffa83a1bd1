"""Versions of a customer's attributes with their validity, so that a sale reports under those of its order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import TOTAL
from salesmart.operators import number_rows, take_once
from salesmart.plans.star_build import CUSTOMER_ATTRIBUTES, FEED_ORDER


def customer_days(lines: DataFrame) -> DataFrame:
    """One row per customer and order date: first line, profile, lines, revenue and version, numbered from 1.

    The profile is that of the day's first line in feed order, taken whole. Lines are
    reduced to days first, so the window over a busy customer holds one row per date.
    """
    days = lines.groupBy("customer_id", "order_date").agg(
        F.min(F.struct(*FEED_ORDER, *CUSTOMER_ATTRIBUTES)).alias("first"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("revenue"),
    )
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    profile = F.struct(*[F.col(f"first.{c}") for c in CUSTOMER_ATTRIBUTES])
    changed = ~F.lag("profile").over(by_date).eqNullSafe(F.col("profile"))
    return (
        days.withColumn("profile", profile)
        .withColumn("changed", changed.cast("int"))
        .withColumn("version", F.sum("changed").over(by_date))
        .drop("changed")
    )


def customer_versions(days: DataFrame) -> DataFrame:
    """One row per customer and version of its profile, with a key of its own and its first and last valid day.

    A version lasts until the day before the next one; the last one's end is null.
    """
    versions = days.groupBy("customer_id", "version").agg(
        F.min(F.struct("order_date", "first")).alias("start"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    )
    following = F.lead("start.order_date").over(Window.partitionBy("customer_id").orderBy("version"))
    placed = versions.withColumn("valid_to", F.date_sub(following, 1)).select(
        "*", *[F.col(f"start.first.{c}").alias(c) for c in [*FEED_ORDER, *CUSTOMER_ATTRIBUTES]]
    )
    return number_rows(placed, FEED_ORDER, "customer_version_key").select(
        "customer_version_key",
        "customer_id",
        "version",
        F.col("start.order_date").alias("valid_from"),
        "valid_to",
        *CUSTOMER_ATTRIBUTES,
        "lines",
        "revenue",
    )


def versioned_facts(lines: DataFrame, days: DataFrame, versions: DataFrame) -> DataFrame:
    """Every line, once, with the key of the version that was valid on its order date.

    Each order date of a customer belongs to one version, so the as-of lookup is
    a plain join on customer and date. Copies of a line meet in that join, so they
    are dropped after it without another shuffle.
    """
    keys = versions.select("customer_id", "version", "customer_version_key")
    dated = days.select("customer_id", "order_date", "version").join(keys, ["customer_id", "version"]).drop("version")
    once = take_once(lines.join(dated, ["customer_id", "order_date"]))
    return once.select("customer_version_key", *lines.columns)


def _history_sql() -> str:
    from salesmart.plans.feed import VALID_LINES_SQL

    profile = ", ".join(CUSTOMER_ATTRIBUTES)
    return f"""
WITH v AS ({VALID_LINES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, order_date ORDER BY batch_id, source_row) AS place FROM v
),
days AS (SELECT customer_id, order_date, ({profile}) AS profile, {profile} FROM ranked WHERE place = 1),
marked AS (
  SELECT *, lag(profile) OVER w IS DISTINCT FROM profile OR lag(order_date) OVER w IS NULL AS starts FROM days
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
versions AS (
  SELECT *, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS following FROM marked WHERE starts
)
SELECT x.customer_id, x.order_date AS valid_from, x.following - 1 AS valid_to,
  {", ".join("x." + c for c in CUSTOMER_ATTRIBUTES)}, count(*)::BIGINT AS lines, sum(v.sales)::DECIMAL(22,2) AS revenue
FROM versions x JOIN v ON v.customer_id = x.customer_id AND v.order_date >= x.order_date
  AND (x.following IS NULL OR v.order_date < x.following)
GROUP BY ALL
"""


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
CUSTOMER_HISTORY_SQL = _history_sql()
