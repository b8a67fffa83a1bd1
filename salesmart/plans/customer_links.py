"""Customers who go by several ids, linked by spelling and by name and place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import TOTAL
from salesmart.operators.components import connected_components


def plain(value: str) -> Column:
    """Lower-case text without spaces at its ends; null if nothing is left."""
    return F.nullif(F.lower(F.trim(value)), F.lit(""))


def link_keys(lines: DataFrame) -> DataFrame:
    """(customer_id, kind, key), once each: ids that share a key of a kind belong together.

    Kinds are 'id', the plain id, and 'place', the plain name, city and state of a line.
    """
    name = F.regexp_replace(plain("customer_name"), " +", " ")
    place = F.struct(name.alias("name"), plain("city").alias("city"), plain("state").alias("state"))
    found = lines.select("customer_id", "customer_name", "city", "state").distinct().select(
        "customer_id", F.lower(F.trim("customer_id")).alias("id"), place.alias("place")
    )
    whole = found.where("place.name is not null and place.city is not null and place.state is not null")
    return (
        found.select("customer_id", F.lit("id").alias("kind"), F.struct(F.col("id").alias("name"), F.lit("").alias("city"), F.lit("").alias("state")).alias("key"))
        .union(whole.select("customer_id", F.lit("place"), "place"))
        .distinct()
    )


def linked_ids(keys: DataFrame) -> DataFrame:
    """(customer_id, group_id) for ids that share a key with another, directly or through others.

    Every id is linked with the smallest one of its key, so a key that very many ids share gives
    one link for each.
    """
    first = keys.groupBy("kind", "key").agg(F.min("customer_id").alias("first"))
    links = keys.join(first, ["kind", "key"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    return connected_components(links).select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"))


def link_customers(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per customer id: its group, the number of ids in the group, and its own lines and revenue."""
    totals = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast(TOTAL).alias("revenue")
    )
    grouped = totals.join(linked_ids(keys), "customer_id", "left").withColumn("group_id", F.coalesce("group_id", "customer_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_ids"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_ids", "lines", "revenue")


def link_quality(keys: DataFrame) -> DataFrame:
    """One row: precision and recall of the links by name and place alone.

    Ids that differ only in case or outer spaces are taken as truly the same customer.
    Pairs are counted from the sizes of groups, never listed. A share of no pairs is null.
    """
    ids = keys.where("kind = 'id'").select("customer_id", F.col("key.name").alias("true_id"))
    found = linked_ids(keys.where("kind = 'place'"))
    both = ids.join(found, "customer_id", "left").withColumn("group_id", F.coalesce("group_id", "customer_id"))

    def pairs(*columns: str) -> DataFrame:
        n = F.col("count").cast("decimal(20,0)")
        sizes = both.groupBy(*columns).count()
        return sizes.agg(F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0)).cast("double").alias("_".join(columns)))

    counts = pairs("group_id").join(pairs("true_id")).join(pairs("group_id", "true_id"))
    return counts.select(
        F.try_divide("group_id_true_id", "group_id").alias("precision"),
        F.try_divide("group_id_true_id", "true_id").alias("recall"),
    )
