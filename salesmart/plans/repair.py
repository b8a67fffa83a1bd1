"""Repair of a stored star: one row per member, and only facts that keep the declared schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import STAR_FOREIGN_KEYS, STAR_NOT_NULL, STAR_PRIMARY_KEYS, STAR_UNIQUE
from salesmart.sources.tables import Star


def declared(table: DataFrame, name: str) -> DataFrame:
    """Rows that have all columns declared NOT NULL, which Spark then writes as required columns.

    The default is never taken; it tells Spark that the column can't be null.
    """
    defaults = {"string": "", "date": dt.date(1970, 1, 1)}
    needed = dict.fromkeys([STAR_PRIMARY_KEYS[name], *STAR_NOT_NULL[name]])
    types = dict(table.dtypes)
    present = table.dropna(subset=list(needed))
    return present.withColumns({c: F.coalesce(c, F.lit(defaults.get(types[c], 0))) for c in needed})


def kept_keys(dimension: DataFrame, name: str) -> DataFrame:
    """(key, kept): for every stored key the smallest key of the same member.

    Members are told apart by their natural key, compared exactly. Rows of the
    calendar, which has none, keep their own key.
    """
    key = STAR_PRIMARY_KEYS[name]
    if name not in STAR_UNIQUE:
        return dimension.select(F.col(key).alias("key"), F.col(key).alias("kept"))
    natural = STAR_UNIQUE[name]
    smallest = dimension.groupBy(natural).agg(F.min(key).alias("kept"))
    return dimension.select(natural, F.col(key).alias("key")).join(smallest, natural).select("key", "kept")


def judge_facts(star: Star) -> DataFrame:
    """Facts with the keys that their members keep, and ``reasons`` to refuse them.

    Reasons are 'null:<column>' for a missing value that the schema requires and
    'missing:<column>' for a key without a dimension row; accepted facts have
    none. A refused fact keeps keys that can't be looked up.
    """
    tables = star.tables()
    facts = star.sales
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in STAR_NOT_NULL["dw_sales"]]
    for column, (parent, _) in STAR_FOREIGN_KEYS.items():
        keys = kept_keys(declared(tables[parent], parent), parent).select(
            F.col("key").alias(f"_key_{column}"), F.col("kept").alias(f"_kept_{column}")
        )
        facts = facts.join(keys, facts[column] == keys[f"_key_{column}"], "left")
        missing = F.col(column).isNotNull() & F.col(f"_kept_{column}").isNull()
        reasons.append(F.when(missing, F.lit(f"missing:{column}")))
    columns = [
        F.coalesce(f"_kept_{c}", c).alias(c) if c in STAR_FOREIGN_KEYS else F.col(c) for c in star.sales.columns
    ]
    return facts.withColumn("reasons", F.array_compact(F.array(*reasons))).select(*columns, "reasons")


def merged_members(dimension: DataFrame, name: str) -> DataFrame:
    """The dimension with one row per member: the one with the smallest key."""
    rows = declared(dimension, name)
    if name not in STAR_UNIQUE:
        return rows
    kept = kept_keys(rows, name).select(F.col("kept").alias("_kept")).distinct()
    return rows.join(kept, rows[STAR_PRIMARY_KEYS[name]] == kept["_kept"], "left_semi")


# DuckDB SQL stating the accepted facts, over the tables registered as views of their names.
REPAIR_STAR_SQL = """
WITH c AS (SELECT customer_key AS k, min(customer_key) OVER (PARTITION BY customer_id) AS kept FROM dw_customer),
p AS (SELECT product_key AS k, min(product_key) OVER (PARTITION BY product_id) AS kept FROM dw_product),
m AS (SELECT shipment_key AS k, min(shipment_key) OVER (PARTITION BY ship_mode) AS kept FROM dw_shipment)
SELECT s.* REPLACE (c.kept AS customer_key, p.kept AS product_key, m.kept AS shipment_key)
FROM dw_sales s
JOIN c ON s.customer_key = c.k JOIN p ON s.product_key = p.k JOIN m ON s.shipment_key = m.k
WHERE s.quantity IS NOT NULL
  AND s.order_date_key IN (SELECT date_key FROM dw_date)
  AND s.ship_date_key IN (SELECT date_key FROM dw_date)
"""
