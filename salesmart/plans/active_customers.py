"""Exact distinct customers over days and trailing windows, and stored bitmaps for any other range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators import number_rows
from salesmart.sources.tables import Star

WINDOWS = [30, 365]


def active_days(star: Star) -> DataFrame:
    """(customer_key, day): the days on which each customer ordered, once each."""
    days = star.date.select("date_key", F.col("full_date").alias("day"))
    return (
        star.sales.select("customer_key", "order_date_key")
        .distinct()
        .join(days, F.col("order_date_key") == F.col("date_key"))
        .select("customer_key", "day")
        .distinct()
    )


def day_bitmaps(active: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customers, bitmaps): customers numbered without gaps, and the customers of each day as bits.

    Keys may be far apart, and a bitmap covers 32,768 numbers; gapless numbers keep the bitmaps few.
    """
    customers = number_rows(active.select("customer_key").distinct(), ["customer_key"], "number")
    bitmaps = (
        active.join(customers, "customer_key")
        .groupBy("day", F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers"))
    )
    return customers, bitmaps


def customers_between(bitmaps: DataFrame, first: dt.date, last: dt.date) -> int:
    """Distinct customers with an order from ``first`` to ``last``, from the stored bitmaps alone."""
    merged = bitmaps.where(F.col("day").between(first, last)).groupBy("bucket").agg(F.bitmap_or_agg("customers").alias("all"))
    return merged.agg(F.sum(F.bitmap_count("all"))).first()[0] or 0


def active_customers(calendar: DataFrame, active: DataFrame) -> DataFrame:
    """One row per calendar row: customers on the day and in the WINDOWS days up to it, and new customers.

    After each day with an order, a customer counts in a window until the next such day or
    until the window has passed. These stretches don't overlap, so it suffices to add up, over
    time, how many begin and end on each day: no day's customers are read twice.
    """
    by_day = Window.partitionBy("customer_key").orderBy("day")
    stretches = active.withColumn("following", F.lead("day").over(by_day)).withColumn("before", F.lag("day").over(by_day))
    columns = ["here", "fresh", *[f"w{n}" for n in WINDOWS]]
    zero = {c: F.lit(0).alias(c) for c in columns}
    begins = F.struct(
        F.col("day"),
        F.lit(1).alias("here"),
        F.col("before").isNull().cast("int").alias("fresh"),
        *[F.lit(1).alias(f"w{n}") for n in WINDOWS],
    )
    ends = [
        F.struct(
            F.least("following", F.date_add("day", n)).alias("day"), *[F.lit(-1).alias(c) if c == f"w{n}" else zero[c] for c in columns]
        )
        for n in WINDOWS
    ]
    changes = stretches.select(F.inline(F.array(begins, *ends)))
    # The calendar's own days get a row each, whether anything changes on them or not.
    changes = changes.unionByName(calendar.select(F.col("full_date").alias("day"), *zero.values()))
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in columns])
    so_far = Window.orderBy("day")
    totals = daily.select("day", "here", "fresh", *[F.sum(f"w{n}").over(so_far).alias(f"w{n}") for n in WINDOWS])
    return calendar.join(totals, F.col("full_date") == F.col("day")).select(
        "date_key",
        "full_date",
        F.col("here").alias("customers_1d"),
        *[F.col(f"w{n}").alias(f"customers_{n}d") for n in WINDOWS],
        F.col("fresh").alias("new_customers"),
    )


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
ACTIVE_CUSTOMERS_SQL = """
WITH a AS (
  SELECT DISTINCT customer_key AS k, full_date AS f FROM dw_sales JOIN dw_date ON order_date_key = date_key
),
firsts AS (SELECT k, min(f) AS f FROM a GROUP BY 1)
SELECT d.date_key, d.full_date,
  (count(DISTINCT a.k) FILTER (a.f = d.full_date))::BIGINT AS customers_1d,
  (count(DISTINCT a.k) FILTER (a.f > d.full_date - 30))::BIGINT AS customers_30d,
  count(DISTINCT a.k)::BIGINT AS customers_365d,
  (SELECT count(*) FROM firsts WHERE firsts.f = d.full_date)::BIGINT AS new_customers
FROM dw_date d LEFT JOIN a ON a.f BETWEEN d.full_date - 364 AND d.full_date
GROUP BY 1, 2
"""
