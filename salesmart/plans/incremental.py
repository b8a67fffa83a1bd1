"""Incremental loads of landed extract files into a stored star.

The stored star is a folder of Parquet tables (``dw_customer.parquet`` and
so on). A load never rewrites what is stored: new dimension members and new
facts are appended as new files, and a load log records each file once its
facts are written. Appended facts carry their feed location (source_file,
source_row) next to the fact columns; readers of the fact with its declared
schema do not see those columns, and a rerun uses them to skip lines an
interrupted run already wrote. Together this makes a load resumable after a
stop at any point, with no fact written twice, and a repeated load a no-op.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import date_key
from salesmart.operators import first_rows, number_rows
from salesmart.plans.feed import bucket_starts, placed_lines, valid_lines
from salesmart.plans.reports import MONTH_KEYS, monthly_kpi
from salesmart.plans.star_build import CUSTOMER_ATTRIBUTES, FEED_ORDER, PRODUCT_ATTRIBUTES
from salesmart.schemas import EXTRACT_COLUMNS, STAR_SCHEMAS
from salesmart.session import fresh_folder
from salesmart.sources.tables import Star, read_or_empty, read_star, read_table, table_path

LOAD_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("load_id", T.StringType()),
    ]
)

# Largest keys of the stored tables when a load began.
LOAD_START = "load_id string, started_at timestamp_ntz, keys map<string, long>"

# Columns of an appended fact: its feed location, the fact, and the natural
# keys with flags for members this load added.
APPENDED_FACT = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.IntegerType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date_key", T.IntegerType()),
        T.StructField("ship_date_key", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("new_customer", T.BooleanType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("new_product", T.BooleanType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("shipment_key", T.LongType()),
        T.StructField("new_mode", T.BooleanType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("discount", T.DecimalType(4, 2)),
        T.StructField("sales", T.DecimalType(12, 2)),
        T.StructField("profit", T.DecimalType(12, 2)),
        T.StructField("ship_days", T.IntegerType()),
    ]
)

DIMENSIONS = {
    "dw_customer": ("customer_id", "customer_key", CUSTOMER_ATTRIBUTES),
    "dw_product": ("product_id", "product_key", PRODUCT_ATTRIBUTES),
    "dw_shipment": ("ship_mode", "shipment_key", []),
}


def read_load_log(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Files this warehouse has loaded incrementally (empty before the first load)."""
    return read_or_empty(spark, table_path(warehouse_dir, "load_log"), LOAD_LOG)


def appended_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Facts appended by incremental loads, with their feed location and flags."""
    facts = spark.read.schema(APPENDED_FACT).parquet(table_path(warehouse_dir, "dw_sales"))
    return facts.where(F.col("source_file").isNotNull())


def pending_files(extract_files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Landed files not yet loaded: status null or FAILED and not in the load log."""
    landed = extract_files.where(
        F.col("landed_at").isNotNull() & ~F.coalesce(F.col("status") == "LOADED", F.lit(False))
    )
    return landed.join(load_log, "file_name", "left_anti").select("file_name", "batch_id")


def pending_lines(order_lines: DataFrame, extract_files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Valid lines, once each, of the pending files, with batch_id."""
    files = pending_files(extract_files, load_log).select(F.col("file_name").alias("source_file"))
    lines = order_lines.join(files, "source_file", "left_semi")
    return valid_lines(lines, extract_files, ["source_file", "source_row", *EXTRACT_COLUMNS])


def new_members(
    existing: DataFrame, lines: DataFrame, table: str, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Members of pending lines absent from a dimension, with keys above its largest.

    Attributes come from each member's first pending line by ``order``;
    keys continue after the largest existing key in order of that first
    line.
    """
    natural, surrogate, attributes = DIMENSIONS[table]
    firsts = first_rows(lines, [natural], order, attributes)
    absent = firsts.join(existing.select(natural), natural, "left_anti")
    top = existing.agg(F.coalesce(F.max(surrogate), F.lit(0)).cast("long").alias("_top"))
    ranked = number_rows(absent, order, "_rank")
    return ranked.crossJoin(top).select(
        (F.col("_top") + F.col("_rank")).alias(surrogate), natural, *attributes
    )


def append_dimension(
    spark: SparkSession, warehouse_dir: str, lines: DataFrame, table: str, order: Sequence[str] = FEED_ORDER
) -> None:
    """Append a dimension's new members to its stored folder (existing files untouched)."""
    existing = read_table(spark, warehouse_dir, table)
    added = new_members(existing, lines, table, order)
    added.write.mode("append").parquet(table_path(warehouse_dir, table))


def top_keys(spark: SparkSession, warehouse_dir: str) -> dict[str, int]:
    """Largest stored key of each dimension and of the fact, in one small job."""
    parts = [
        read_table(spark, warehouse_dir, table).agg(
            F.lit(table).alias("t"), F.coalesce(F.max(key), F.lit(0)).cast("long").alias("k")
        )
        for table, key in [("dw_sales", "sale_id")] + [(t, d[1]) for t, d in DIMENSIONS.items()]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r.t: int(r.k) for r in out.collect()}


def _begin_load(spark: SparkSession, warehouse_dir: str, log: DataFrame) -> tuple[str, dict[str, int]]:
    """The id and starting keys of this load: those of a load that was stopped, if there is one."""
    path = table_path(warehouse_dir, "load_start")
    open_loads = read_or_empty(spark, path, LOAD_START).join(log, "load_id", "left_anti")
    stopped = open_loads.orderBy(F.desc("started_at")).first()
    if stopped:
        return stopped.load_id, dict(stopped["keys"])
    started = (uuid.uuid4().hex, _now(), top_keys(spark, warehouse_dir))
    spark.createDataFrame([started], LOAD_START).coalesce(1).write.mode("append").parquet(path)
    return started[0], started[2]


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _lookup(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    natural, surrogate, _ = DIMENSIONS[table]
    dim = read_table(spark, warehouse_dir, table)
    return dim.groupBy(natural).agg(F.min(surrogate).alias(surrogate))


def store_in_feed_order(spark: SparkSession, order_lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Valid lines, once each, stored and numbered 1..n in feed order (feed_seq).

    One shuffle drops copies and places the lines. Their numbers come from the
    small table of bucket starts, so reading them moves no line again.
    """
    folder = fresh_folder(spark, "pending-lines")
    placed = placed_lines(order_lines.select("source_file", "source_row", *EXTRACT_COLUMNS), extract_files)
    placed.where("valid").write.mode("errorifexists").parquet(f"{folder}/lines")
    placed = spark.read.parquet(f"{folder}/lines")
    bucket_starts(placed).write.mode("errorifexists").parquet(f"{folder}/buckets")
    starts = spark.read.parquet(f"{folder}/buckets")
    return placed.join(starts, ["batch_id", "bucket"]).withColumn("feed_seq", F.col("start") + F.col("place"))


def load_pending_extracts(
    spark: SparkSession,
    order_lines: DataFrame,
    extract_files: DataFrame,
    warehouse_dir: str,
) -> DataFrame:
    """Load every landed, not yet loaded file into the stored star.

    Order of writes: the starting keys, new dimension members, the facts, the
    load log. Lines whose facts an interrupted run already appended are
    skipped, so a rerun completes the load without writing any fact twice, and
    it judges which members are new by the keys that the stopped run began
    with. Files in the log are skipped, so a second run appends nothing. A
    fact whose member is missing gets a null key. Returns the facts of this
    load's files.
    """
    log = read_load_log(spark, warehouse_dir)
    files = pending_files(extract_files, log)
    landed = order_lines.join(files.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    done = appended_facts(spark, warehouse_dir).select("source_file", "source_row")
    if not done.isEmpty():
        landed = landed.join(done, ["source_file", "source_row"], "left_anti")
    lines = store_in_feed_order(spark, landed, extract_files)

    load_id, top = _begin_load(spark, warehouse_dir, log)
    last_sale = top_keys(spark, warehouse_dir)["dw_sales"]
    for table in DIMENSIONS:
        append_dimension(spark, warehouse_dir, lines, table, ["feed_seq"])

    facts = lines
    flags = {"dw_customer": "new_customer", "dw_product": "new_product", "dw_shipment": "new_mode"}
    for table, (natural, surrogate, _) in DIMENSIONS.items():
        facts = facts.join(_lookup(spark, warehouse_dir, table), natural, "left")
        facts = facts.withColumn(flags[table], F.col(surrogate) > F.lit(top[table]))
    facts = facts.select(
        "source_file",
        "source_row",
        (F.lit(last_sale).cast("long") + F.col("feed_seq")).alias("sale_id"),
        "order_id",
        date_key(F.col("order_date")).alias("order_date_key"),
        date_key(F.col("ship_date")).alias("ship_date_key"),
        "customer_id",
        "customer_key",
        "new_customer",
        "product_id",
        "product_key",
        "new_product",
        "ship_mode",
        "shipment_key",
        "new_mode",
        "quantity",
        "unit_price",
        "discount",
        "sales",
        "profit",
        F.datediff("ship_date", "order_date").alias("ship_days"),
    )
    facts.write.mode("append").parquet(table_path(warehouse_dir, "dw_sales"))

    # The log changes below, so the files' names are fixed before.
    names = [r.file_name for r in files.select("file_name").collect()]
    _log_files(spark, table_path(warehouse_dir, "load_log"), names, load_id)
    loaded = spark.createDataFrame([(n,) for n in names], "source_file string")
    return appended_facts(spark, warehouse_dir).join(loaded, "source_file", "left_semi")


def _log_files(spark: SparkSession, path: str, names: list[str], load_id: str) -> None:
    rows = [(name, _now(), load_id) for name in names] or [(None, _now(), load_id)]
    spark.createDataFrame(rows, LOAD_LOG).coalesce(1).write.mode("append").parquet(path)


def upsert_dimension(
    spark: SparkSession,
    order_lines: DataFrame,
    extract_files: DataFrame,
    warehouse_dir: str,
    table: str,
) -> DataFrame:
    """Merge members first seen in pending files into a stored dimension.

    New members are appended to the stored folder, which then holds the
    merged dimension; existing rows and keys never change. Returns the
    merged dimension as stored.
    """
    lines = pending_lines(order_lines, extract_files, read_load_log(spark, warehouse_dir))
    append_dimension(spark, warehouse_dir, lines, table)
    return read_table(spark, warehouse_dir, table)


def read_monthly_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored monthly report: for each month, the rows of its latest refresh."""
    stored = spark.read.parquet(path)
    latest = stored.groupBy(*MONTH_KEYS).agg(F.max("refresh_id").alias("refresh_id"))
    return stored.join(latest, [*MONTH_KEYS, "refresh_id"]).drop("refresh_id").dropDuplicates(MONTH_KEYS)


def write_monthly_report(report: DataFrame, path: str, refresh_id: int) -> None:
    """Append one refresh of some months to the stored monthly report.

    Rows are partitioned by refresh; readers take each month's latest
    refresh, so appending a month's new rows replaces it for every reader
    without deleting the old files.
    """
    report.withColumn("refresh_id", F.lit(int(refresh_id)).cast("long")).write.mode("append").partitionBy(
        "refresh_id"
    ).parquet(path)


def refresh_touched_months(star: Star, new_facts: DataFrame) -> DataFrame:
    """Monthly KPI rows, over all facts, of the months the new facts touch.

    Touched months come from the calendar rows of the new facts' order date
    keys; the facts of only those days feed the monthly report, so the
    recomputation reads the days it needs and no other.
    """
    days = star.date.join(
        new_facts.select(F.col("order_date_key").alias("date_key")).distinct(), "date_key", "left_semi"
    )
    touched = days.select("year", "month_num").distinct()
    month_days = star.date.join(F.broadcast(touched), ["year", "month_num"], "left_semi")
    facts = star.sales.join(
        month_days.select(F.col("date_key").alias("order_date_key")), "order_date_key", "left_semi"
    )
    return monthly_kpi(Star(month_days, star.customer, star.product, star.shipment, facts))


def refresh_id_now() -> int:
    """A refresh id that grows with wall-clock time (microseconds)."""
    return int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)


def load_and_refresh(
    spark: SparkSession,
    order_lines: DataFrame,
    extract_files: DataFrame,
    warehouse_dir: str,
    report_path: str,
) -> DataFrame:
    """Load pending files, then rewrite only the touched months of the stored report.

    Reported files have a log of their own, so after a stop between load and
    report a rerun refreshes the months that the loaded files touched.
    """
    load_pending_extracts(spark, order_lines, extract_files, warehouse_dir)
    reported = table_path(warehouse_dir, "report_log")
    waiting = read_load_log(spark, warehouse_dir).join(read_or_empty(spark, reported, LOAD_LOG), "file_name", "left_anti")
    names = [r.file_name for r in waiting.where("file_name is not null").select("file_name").distinct().collect()]
    files = spark.createDataFrame([(n,) for n in names], "source_file string")
    new_facts = appended_facts(spark, warehouse_dir).join(files, "source_file", "left_semi")
    rows = refresh_touched_months(read_star(spark, warehouse_dir), new_facts)
    staged = fresh_folder(spark, "touched-months")
    rows.write.mode("errorifexists").parquet(staged)
    result = spark.read.parquet(staged)
    write_monthly_report(result, report_path, refresh_id_now())
    _log_files(spark, reported, names, "report")
    return result
