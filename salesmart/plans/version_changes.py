"""What changed between two versions of a table, as a feed that turns the older one into the newer one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """(row_key, change, changed_columns, new): one row per key whose row differs.

    change is 'inserted', 'deleted' or 'changed'; changed_columns names the columns
    that differ, in table order, and new holds the newer row. Values compare exactly,
    and null equals null. ``key`` must be unique and not null in both versions.
    """
    others = [c for c in older.columns if c != key]
    old = older.select(F.col(key).alias("_old_key"), F.struct(*older.columns).alias("old"))
    new = newer.select(F.col(key).alias("_new_key"), F.struct(*older.columns).alias("new"))
    both = old.join(new, F.col("_old_key") == F.col("_new_key"), "full")
    differs = [F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in others]
    change = (
        F.when(F.col("_old_key").isNull(), "inserted")
        .when(F.col("_new_key").isNull(), "deleted")
        .when(F.size("names") > 0, "changed")
    )
    names = F.array_compact(F.array(*differs)) if differs else F.array().cast("array<string>")
    return (
        both.withColumn("names", names)
        .withColumn("change", change)
        .where("change is not null")
        .select(
            F.coalesce("_old_key", "_new_key").cast("long").alias("row_key"),
            "change",
            F.when(F.col("change") == "changed", F.array_join("names", ",")).alias("changed_columns"),
            "new",
        )
    )


def apply_changes(older: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The newer version, from the older one and the changes stored by ``row_changes``."""
    gone = changes.where("change <> 'inserted'").select(F.col("row_key").alias("_gone"))
    stays = older.join(gone, older[key] == F.col("_gone"), "left_anti")
    return stays.unionByName(changes.where("change <> 'deleted'").select("new.*"))


# DuckDB SQL stating the changes of one table, to be formatted with its name, key and other columns.
ROW_CHANGES_SQL = """
SELECT '{name}' AS table_name, coalesce(o.{key}, n.{key})::BIGINT AS row_key,
  CASE WHEN o.{key} IS NULL THEN 'inserted' WHEN n.{key} IS NULL THEN 'deleted' ELSE 'changed' END AS change,
  CASE WHEN o.{key} IS NOT NULL AND n.{key} IS NOT NULL THEN concat_ws(',', {names}) END AS changed_columns
FROM {older} o FULL JOIN {newer} n ON o.{key} = n.{key}
WHERE o.{key} IS NULL OR n.{key} IS NULL OR {differs}
"""
