"""Audits of the landed feed against its manifest and against itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import sum_or_zero
from salesmart.operators import number_rows, take_once
from salesmart.plans.feed import VALID_LINES_SQL, attach_batch, is_valid, valid_lines
from salesmart.schemas import EXTRACT_COLUMNS, LINE_KEY

LAST_BATCH = (1 << 63) - 1


def _landed_per_file(order_lines: DataFrame) -> DataFrame:
    """Per landed file: distinct rows and the most copies of one row.

    Two partial aggregations: lines per (file, row) first, then per file, so
    a huge file is reduced in every task before its counts meet.
    """
    per_row = order_lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.max("_copies").alias("copies")
    )


def reconcile_extract_manifest(order_lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """One row per file listed or landed: declared against landed rows, copies, status."""
    landed = _landed_per_file(order_lines)
    manifest = extract_files.select(
        F.col("file_name"), "declared_rows", F.col("status").alias("manifest_status"),
        F.lit(True).alias("_listed"),
    )
    joined = manifest.join(landed, manifest.file_name == landed.source_file, "full_outer")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0).cast("long"))
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(landed_rows == 0, "missing")
        .when(landed_rows < F.col("declared_rows"), "short")
        .when(landed_rows > F.col("declared_rows"), "long")
        .otherwise("ok")
    )
    copies = F.coalesce(F.col("copies"), F.lit(0).cast("long"))
    return joined.select(
        F.coalesce(F.col("file_name"), F.col("source_file")).alias("file_name"),
        "declared_rows",
        landed_rows.alias("landed_rows"),
        copies.alias("copies"),
        status.alias("status"),
        (copies > 1).alias("twice_landed"),
        "manifest_status",
    )


def load_state() -> F.Column:
    """Load state of a manifest row: loaded, failed, pending or not_landed; null for a landed file of another status."""
    return (
        F.when(F.col("status") == "LOADED", "loaded")
        .when(F.col("status") == "FAILED", "failed")
        .when(F.col("landed_at").isNull(), "not_landed")
        .when(F.col("status").isNull(), "pending")
    )


def extract_backlog(extract_files: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Files, declared and landed rows and extract-date range per load state; files without a state are left out."""
    landed = _landed_per_file(order_lines).select(
        F.col("source_file").alias("file_name"), "landed_rows"
    )
    files = extract_files.withColumn("state", load_state()).where("state is not null").join(landed, "file_name", "left")
    return files.groupBy("state").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("declared_rows").cast("long").alias("declared_rows"),
        F.coalesce(F.sum("landed_rows"), F.lit(0)).cast("long").alias("landed_rows"),
        F.min("extract_date").alias("oldest_extract"),
        F.max("extract_date").alias("newest_extract"),
    )


def _field_hash() -> F.Column:
    return F.xxhash64(*EXTRACT_COLUMNS).alias("_hash")


def shared_hashes(order_lines: DataFrame) -> DataFrame:
    """Hashes of the 19 extract fields that more than one landed row has.

    Only hashes are counted, so the feed's texts don't cross the network to find the few that repeat.
    """
    rows = order_lines.select(_field_hash()).groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    return rows.where("_rows > 1").select("_hash")


def lines_with_hashes(order_lines: DataFrame, hashes: DataFrame) -> DataFrame:
    """Lines, once each, whose fields have one of ``hashes``: every repeated line, and few others."""
    found = order_lines.select("*", _field_hash()).join(hashes, "_hash", "left_semi")
    return take_once(found, EXTRACT_COLUMNS)


def resent_lines(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Lines that repeat an earlier line's 19 extract fields exactly, from ``lines`` that occur once.

    Lines are grouped by an exact text key of their fields (JSON of the struct, which
    keeps nulls apart from values). Groups of two or more go on to numbering,
    which restarts per group in
    parallel buckets, so one line re-sent a million times is not numbered by
    a single task.
    """
    keyed = attach_batch(lines, extract_files).select(
        *LINE_KEY,
        F.coalesce(F.col("batch_id"), F.lit(LAST_BATCH)).alias("_batch"),
        F.to_json(F.struct(*EXTRACT_COLUMNS)).alias("_fields"),
    )
    groups = (
        keyed.groupBy("_fields")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(F.struct("_batch", "source_file", "source_row")).alias("_first"),
        )
        .where(F.col("_n") > 1)
    )
    members = keyed.join(groups, "_fields")
    numbered = number_rows(
        members, ["_batch", "source_file", "source_row"], "copy_no", within=["_fields"]
    )
    return numbered.where(F.col("copy_no") > 1).select(
        *LINE_KEY,
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.source_row").alias("first_row"),
        F.col("copy_no").cast("int").alias("copy_no"),
    )


LATENESS_BUCKETS = [
    (None, -1, "<0"),
    (0, 2, "0-2"),
    (3, 7, "3-7"),
    (8, 30, "8-30"),
    (31, 90, "31-90"),
    (91, 365, "91-365"),
    (366, None, ">365"),
]


def lateness_bucket(lag: F.Column) -> F.Column:
    """Label of a lag in days: <0, 0-2, 3-7, 8-30, 31-90, 91-365 or >365."""
    expr = None
    for low, high, label in LATENESS_BUCKETS:
        cond = lag <= high if low is None else (lag >= low if high is None else lag.between(low, high))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def late_line_profile(order_lines: DataFrame) -> DataFrame:
    """Lines, revenue and largest lag per extract month and lateness bucket."""
    lines = take_once(order_lines, ["extracted_at", "order_date", "sales"])
    lagged = lines.where(F.col("order_date").isNotNull()).select(
        F.trunc(F.to_date("extracted_at"), "month").alias("extract_month"),
        F.datediff(F.to_date("extracted_at"), F.col("order_date")).alias("lag_days"),
        "sales",
    )
    return lagged.groupBy("extract_month", lateness_bucket(F.col("lag_days")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("sales").alias("revenue"),
        F.max("lag_days").alias("max_lag_days"),
    )


def customer_attribute_conflicts(order_lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Customers whose valid lines disagree on name, segment or region."""
    lines = valid_lines(order_lines, extract_files, ["customer_id", "customer_name", "segment", "region"])
    per_customer = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_name").alias("names"),
        F.count_distinct("segment").alias("segments"),
        F.count_distinct("region").alias("regions"),
        F.count_if(F.col("region").isNull()).alias("null_region_lines"),
    )
    return per_customer.where(
        (F.col("names") > 1) | (F.col("segments") > 1) | (F.col("regions") > 1)
    )


def product_name_conflicts(order_lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Product ids sold under several names, and names shared by several ids."""
    lines = valid_lines(order_lines, extract_files, ["product_id", "product_name"]).where(
        F.col("product_name").isNotNull()
    )

    def side(kind: str, subject: str, other: str) -> DataFrame:
        grouped = lines.groupBy(subject).agg(
            F.count_distinct(other).alias("variants"), F.count(F.lit(1)).alias("lines")
        )
        return grouped.where(F.col("variants") > 1).select(
            F.lit(kind).alias("kind"), F.col(subject).alias("subject"), "variants", "lines"
        )

    return side("id", "product_id", "product_name").unionByName(
        side("name", "product_name", "product_id")
    )


def reconcile_loaded_orders(order_lines: DataFrame, extract_files: DataFrame, sales: DataFrame) -> DataFrame:
    """Orders of loaded files whose valid lines and stored facts differ in number or sales.

    Both sides are summed per order before they meet. An order counts if any
    line of it, valid or not, lies in a file marked as loaded.
    """
    loaded = attach_batch(order_lines, extract_files.where("status = 'LOADED'")).where(
        "batch_id is not null and order_id is not null"
    )
    lines = take_once(loaded.withColumn("valid", is_valid()), ["order_id", "sales", "valid"])
    fed = lines.groupBy("order_id").agg(
        F.count_if("valid").alias("feed_lines"), sum_or_zero(F.when(F.col("valid"), F.col("sales"))).alias("fed")
    )
    stored = sales.groupBy(F.col("order_id").alias("stored_id")).agg(
        F.count(F.lit(1)).alias("facts"), sum_or_zero("sales").alias("stored")
    )
    joined = fed.join(stored, F.col("order_id") == F.col("stored_id"), "left").select(
        "order_id",
        "feed_lines",
        F.coalesce("facts", F.lit(0)).cast("long").alias("star_facts"),
        F.col("fed").cast("decimal(22,2)").alias("feed_sales"),
        F.coalesce("stored", F.lit(0)).cast("decimal(22,2)").alias("star_sales"),
    )
    return joined.where("feed_lines <> star_facts or feed_sales <> star_sales")


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
RECONCILE_EXTRACT_MANIFEST_SQL = """
WITH per_row AS (SELECT source_file, source_row, count(*) AS c FROM order_lines GROUP BY 1, 2),
landed AS (SELECT source_file, count(*) AS landed_rows, max(c) AS copies FROM per_row GROUP BY 1),
j AS (
  SELECT coalesce(f.file_name, l.source_file) AS file_name, f.declared_rows,
    coalesce(l.landed_rows, 0)::BIGINT AS landed_rows, coalesce(l.copies, 0)::BIGINT AS copies,
    f.file_name IS NOT NULL AS listed, f.status AS manifest_status
  FROM extract_files f FULL OUTER JOIN landed l ON f.file_name = l.source_file
)
SELECT file_name, declared_rows, landed_rows, copies,
  CASE WHEN NOT listed THEN 'unlisted' WHEN landed_rows = 0 THEN 'missing'
       WHEN landed_rows < declared_rows THEN 'short' WHEN landed_rows > declared_rows THEN 'long'
       ELSE 'ok' END AS status,
  copies > 1 AS twice_landed, manifest_status
FROM j
"""

EXTRACT_BACKLOG_SQL = """
WITH landed AS (
  SELECT source_file, count(DISTINCT source_row) AS n FROM order_lines GROUP BY 1
), s AS (
  SELECT f.*, CASE WHEN status = 'LOADED' THEN 'loaded' WHEN status = 'FAILED' THEN 'failed'
    WHEN landed_at IS NULL THEN 'not_landed' WHEN status IS NULL THEN 'pending' END AS state, l.n
  FROM extract_files f LEFT JOIN landed l ON f.file_name = l.source_file
)
SELECT state, count(*)::BIGINT AS files, sum(declared_rows)::BIGINT AS declared_rows,
  coalesce(sum(n), 0)::BIGINT AS landed_rows, min(extract_date) AS oldest_extract,
  max(extract_date) AS newest_extract
FROM s WHERE state IS NOT NULL GROUP BY state
"""

RESENT_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT o.*, coalesce(f.batch_id, 9223372036854775807) AS b
  FROM order_lines o LEFT JOIN extract_files f ON o.source_file = f.file_name
), n AS (
  SELECT source_file, source_row,
    row_number() OVER w AS copy_no,
    first_value(source_file) OVER w AS first_file,
    first_value(source_row) OVER w AS first_row
  FROM l
  WINDOW w AS (
    PARTITION BY order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
      city, state, region, product_id, category, sub_category, product_name, sales, quantity,
      discount, profit, unit_price
    ORDER BY b, source_file, source_row
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT source_file, source_row, first_file, first_row, copy_no::INT AS copy_no
FROM n WHERE copy_no > 1
"""

LATE_LINE_PROFILE_SQL = """
WITH l AS (
  SELECT date_trunc('month', extracted_at)::DATE AS extract_month,
    (extracted_at::DATE - order_date)::INT AS lag_days, sales
  FROM (SELECT DISTINCT * FROM order_lines) WHERE order_date IS NOT NULL
)
SELECT extract_month,
  CASE WHEN lag_days < 0 THEN '<0' WHEN lag_days <= 2 THEN '0-2' WHEN lag_days <= 7 THEN '3-7'
    WHEN lag_days <= 30 THEN '8-30' WHEN lag_days <= 90 THEN '31-90'
    WHEN lag_days <= 365 THEN '91-365' ELSE '>365' END AS bucket,
  count(*)::BIGINT AS lines, coalesce(sum(sales), 0)::DECIMAL(22,2) AS revenue,
  max(lag_days)::INT AS max_lag_days
FROM l GROUP BY 1, 2
"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = (
    "WITH v AS ("
    + VALID_LINES_SQL
    + """)
SELECT customer_id, count(*)::BIGINT AS lines, count(DISTINCT customer_name)::BIGINT AS names,
  count(DISTINCT segment)::BIGINT AS segments, count(DISTINCT region)::BIGINT AS regions,
  count(*) FILTER (WHERE region IS NULL)::BIGINT AS null_region_lines
FROM v GROUP BY customer_id
HAVING count(DISTINCT customer_name) > 1 OR count(DISTINCT segment) > 1
  OR count(DISTINCT region) > 1
"""
)

PRODUCT_NAME_CONFLICTS_SQL = (
    "WITH v AS ("
    + VALID_LINES_SQL
    + """ AND product_name IS NOT NULL)
SELECT 'id' AS kind, product_id AS subject, count(DISTINCT product_name)::BIGINT AS variants,
  count(*)::BIGINT AS lines
FROM v GROUP BY product_id HAVING count(DISTINCT product_name) > 1
UNION ALL
SELECT 'name', product_name, count(DISTINCT product_id)::BIGINT, count(*)::BIGINT
FROM v GROUP BY product_name HAVING count(DISTINCT product_id) > 1
"""
)

RECONCILE_LOADED_ORDERS_SQL = (
    "WITH v AS ("
    + VALID_LINES_SQL
    + """),
loaded AS (SELECT file_name FROM extract_files WHERE status = 'LOADED'),
scope AS (
  SELECT DISTINCT order_id FROM order_lines
  WHERE order_id IS NOT NULL AND source_file IN (SELECT file_name FROM loaded)
),
f AS (
  SELECT order_id, count(*) AS n, sum(sales) AS s FROM v
  WHERE source_file IN (SELECT file_name FROM loaded) GROUP BY 1
),
d AS (SELECT order_id, count(*) AS n, sum(sales) AS s FROM dw_sales GROUP BY 1)
SELECT scope.order_id, coalesce(f.n, 0)::BIGINT AS feed_lines, coalesce(d.n, 0)::BIGINT AS star_facts,
  coalesce(f.s, 0)::DECIMAL(22,2) AS feed_sales, coalesce(d.s, 0)::DECIMAL(22,2) AS star_sales
FROM scope LEFT JOIN f ON scope.order_id = f.order_id LEFT JOIN d ON scope.order_id = d.order_id
WHERE coalesce(f.n, 0) <> coalesce(d.n, 0) OR coalesce(f.s, 0) <> coalesce(d.s, 0)
"""
)
