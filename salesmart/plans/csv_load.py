"""Loads of parsed CSV records into a stored star, in two steps: plan, then append.

The plan holds every new member, fact and refused record with its final keys
and is written before the warehouse changes. Appending skips rows whose key is
already stored. A load that stopped anywhere is therefore finished from its
plan, with the rows and keys that one uninterrupted run would have written.
Loads into one warehouse run one at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import date_key
from salesmart.operators import number_rows
from salesmart.plans.feed import field_checks
from salesmart.plans.incremental import APPENDED_FACT, DIMENSIONS, new_members
from salesmart.schemas import EXTRACT_COLUMNS, STAR_PRIMARY_KEYS, ddl
from salesmart.session import fresh_folder
from salesmart.sources.tables import read_or_empty, read_table, table_path

# One row when a load is planned and one when it is done.
LOADS = "load_id string, plan_dir string, done boolean"
REFUSED = "record_id bigint, file_name string, header string, text string, reasons array<string>"

FLAGS = {"dw_customer": "new_customer", "dw_product": "new_product", "dw_shipment": "new_mode"}
# An appended fact: its record, the fact, and natural keys with flags for members that the load added.
LOADED_COLUMNS = ["record_id", "file_name", *APPENDED_FACT.fieldNames()[2:]]


def judged_records(parsed: DataFrame) -> DataFrame:
    """Parsed records with ``reasons`` to refuse them: 'unreadable:<error>' or the line rules that they break."""
    broken = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in field_checks()]))
    unreadable = F.array(F.concat(F.lit("unreadable:"), "error"))
    return parsed.withColumn("reasons", F.when(F.col("error").isNull(), broken).otherwise(unreadable))


def _member_keys(stored: DataFrame, added: DataFrame, table: str) -> DataFrame:
    """(natural key, smallest surrogate key, flag of new members) of stored and new members."""
    natural, surrogate, _ = DIMENSIONS[table]
    known = stored.groupBy(natural).agg(F.min(surrogate).alias(surrogate)).withColumn(FLAGS[table], F.lit(False))
    return known.unionByName(added.select(natural, surrogate, F.lit(True).alias(FLAGS[table])))


def plan_load(spark: SparkSession, parsed: DataFrame, warehouse_dir: str, plan_dir: str) -> None:
    """Write what a load of the records not yet loaded will append, below ``plan_dir``."""
    loaded = spark.read.schema("record_id bigint").parquet(table_path(warehouse_dir, "dw_sales")).where("record_id is not null")
    refused = read_or_empty(spark, table_path(warehouse_dir, "refused_records"), REFUSED)
    seen = loaded.select("record_id").unionByName(refused.select("record_id"))
    judged_records(parsed.join(seen, "record_id", "left_anti")).write.parquet(f"{plan_dir}/judged")
    judged = spark.read.parquet(f"{plan_dir}/judged")
    judged.where("size(reasons) > 0").select("record_id", "file_name", "header", "text", "reasons").write.parquet(
        table_path(plan_dir, "refused_records")
    )

    records = judged.where("size(reasons) = 0").select("record_id", "file_name", *EXTRACT_COLUMNS)
    facts = number_rows(records, ["record_id"], "_rank")
    for table, (natural, _, _) in DIMENSIONS.items():
        stored = read_table(spark, warehouse_dir, table)
        new_members(stored, records, table, ["record_id"]).write.parquet(table_path(plan_dir, table))
        added = read_table(spark, plan_dir, table)
        facts = facts.join(_member_keys(stored, added, table), natural)
    top = read_table(spark, warehouse_dir, "dw_sales").agg(F.coalesce(F.max("sale_id"), F.lit(0)).alias("_top"))
    keyed = facts.crossJoin(top).withColumns(
        {
            "sale_id": F.col("_top") + F.col("_rank"),
            "order_date_key": date_key(F.col("order_date")),
            "ship_date_key": date_key(F.col("ship_date")),
            "ship_days": F.datediff("ship_date", "order_date"),
        }
    )
    keyed.select(*LOADED_COLUMNS).write.parquet(table_path(plan_dir, "dw_sales"))


def _append_absent(spark: SparkSession, rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose key the table at ``path`` doesn't hold yet."""
    stored = read_or_empty(spark, path, ddl(rows.select(key).schema)).where(F.col(key).isNotNull())
    rows.join(stored, key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)


def append_load(spark: SparkSession, warehouse_dir: str, plan_dir: str) -> None:
    """Append a planned load: members first, then the facts that use them, then refused records."""
    for table in [*DIMENSIONS, "dw_sales"]:
        rows = spark.read.parquet(table_path(plan_dir, table))
        _append_absent(spark, rows, table_path(warehouse_dir, table), STAR_PRIMARY_KEYS[table])
    refused = spark.read.parquet(table_path(plan_dir, "refused_records"))
    _append_absent(spark, refused, table_path(warehouse_dir, "refused_records"), "record_id")


def load_records(spark: SparkSession, parsed: DataFrame, warehouse_dir: str) -> DataFrame:
    """Load parsed CSV records into the star stored at ``warehouse_dir``; returns the appended facts.

    Every valid record gives one fact. Members are matched by their exact natural key, and unknown
    ones are added. Refused records go to ``refused_records``. A stopped load is finished first and
    its facts are returned too; records that were loaded or refused before are skipped.
    """
    log = table_path(warehouse_dir, "record_loads")

    def note(load_id: str, plan_dir: str, done: bool) -> None:
        spark.createDataFrame([(load_id, plan_dir, done)], LOADS).coalesce(1).write.mode("append").parquet(log)

    loads = read_or_empty(spark, log, LOADS)
    stopped = loads.where("not done").join(loads.where("done"), "load_id", "left_anti").collect()
    plans = []
    for load in stopped:
        append_load(spark, warehouse_dir, load.plan_dir)
        note(load.load_id, load.plan_dir, True)
        plans.append(load.plan_dir)

    load_id, plan_dir = uuid.uuid4().hex, fresh_folder(spark, "record-load")
    plan_load(spark, parsed, warehouse_dir, plan_dir)
    note(load_id, plan_dir, False)
    append_load(spark, warehouse_dir, plan_dir)
    note(load_id, plan_dir, True)
    return spark.read.parquet(*[table_path(p, "dw_sales") for p in [*plans, plan_dir]])
