"""Surrogate keys that outlive a refresh: members keep theirs, new ones continue from the largest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import first_rows, number_rows
from salesmart.plans.star_build import FEED_ORDER
from salesmart.schemas import STAR_PRIMARY_KEYS, STAR_UNIQUE
from salesmart.sources.tables import Star

# The stored dimensions with a natural key, by the name that reports give them.
MEMBER_TABLES = {"customer": "dw_customer", "product": "dw_product", "shipment": "dw_shipment"}


def kept_members(
    lines: DataFrame, stored: DataFrame, table: str, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """The dimension ``table`` built from valid lines, with the keys of its ``stored`` version.

    A stored member keeps its key, the smallest if it has several, and takes
    its attributes from its first line; without lines it stays as it was. New
    members are numbered from the largest stored key on, in feed order (``order``). Only that one key passes through
    the driver.
    """
    key, natural = STAR_PRIMARY_KEYS[table], STAR_UNIQUE[table]
    attributes = [c for c in stored.columns if c not in (key, natural)]
    known = stored.groupBy(natural).agg(F.min(F.struct(key, *attributes)).alias("_known"))
    firsts = first_rows(lines, [natural], order, attributes)
    seen = firsts.select(natural, F.struct(F.lit(1).alias("_one"), *attributes).alias("_seen"))
    old = known.join(seen, natural, "left").select(
        F.col(f"_known.{key}").alias(key),
        natural,
        *[F.when(F.col("_seen").isNull(), F.col(f"_known.{c}")).otherwise(F.col(f"_seen.{c}")).alias(c) for c in attributes],
    )
    top = stored.agg(F.max(key)).first()[0] or 0
    new = number_rows(firsts.join(known, natural, "left_anti"), order, key)
    new = new.select((F.col(key) + top).alias(key), natural, *attributes)
    return old.unionByName(new).select(*stored.columns)


def member_keys(star: Star, before: Star) -> DataFrame:
    """Every member of ``star``: dimension, member_id, member_key, is_new (not in ``before``) and its number of facts."""
    parts = []
    for name, table in MEMBER_TABLES.items():
        key, natural = STAR_PRIMARY_KEYS[table], STAR_UNIQUE[table]
        facts = star.sales.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("facts"))
        old = before.tables()[table].select(F.col(natural).alias("_old")).distinct()
        members = star.tables()[table].select(F.col(natural).alias("member_id"), F.col(key).alias("member_key"))
        parts.append(
            members.join(facts, F.col("member_key") == F.col("_key"), "left")
            .join(old, F.col("member_id") == F.col("_old"), "left")
            .select(
                F.lit(name).alias("dimension"),
                "member_id",
                "member_key",
                F.col("_old").isNull().alias("is_new"),
                F.coalesce("facts", F.lit(0)).cast("long").alias("facts"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _member_keys_sql() -> str:
    from salesmart.plans.feed import VALID_LINES_SQL

    parts = []
    for name, table in MEMBER_TABLES.items():
        key, natural = STAR_PRIMARY_KEYS[table], STAR_UNIQUE[table]
        parts.append(
            f"""SELECT '{name}' AS dimension, coalesce(o.id, l.id) AS member_id,
  coalesce(o.k, (SELECT coalesce(max({key}), 0) FROM {table})
    + row_number() OVER (PARTITION BY o.id IS NULL ORDER BY l.first))::BIGINT AS member_key,
  o.id IS NULL AS is_new, coalesce(l.n, 0)::BIGINT AS facts
FROM (SELECT {natural} AS id, min({key}) AS k FROM {table} GROUP BY 1) o
FULL JOIN (SELECT {natural} AS id, count(*) AS n, min((batch_id, source_row)) AS first FROM v GROUP BY 1) l ON o.id = l.id"""
        )
    return "WITH v AS (" + VALID_LINES_SQL + ")\n" + "\nUNION ALL ".join(parts)


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
REFRESH_KEEP_KEYS_SQL = _member_keys_sql()
