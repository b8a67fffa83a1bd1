"""The landed order-line feed: validation, quarantine and ingestion.

A line is checked once per (source_file, source_row): a file landed twice
repeats its lines exactly. A line is valid when its required fields are
present, every string fits its declared length and its file is listed in
the manifest. Valid lines are numbered in feed order (manifest batch, then
row within the file); that order decides which line first introduced a
customer, product or ship mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import date_key
from salesmart.operators import number_rows, spread_rows, take_once
from salesmart.operators.numbering import BUCKET_ROWS
from salesmart.schemas import EXTRACT_COLUMNS, LINE_KEY, LINE_LENGTHS, LINE_REQUIRED

LANDING_COLUMNS = ["source_file", "source_row", "extracted_at"]
INGEST_COLUMNS = [
    "feed_seq",
    "source_file",
    "source_row",
    "batch_id",
    "extracted_at",
    *EXTRACT_COLUMNS,
]
LINE_KEY_COLUMNS = ["order_date_key", "ship_date_key", "ship_days"]


def attach_batch(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Add the manifest batch_id of each line's file; null for unlisted files.

    The manifest has one row per file, so the planner broadcasts it while it
    is small and falls back to a shuffle join (with skew splitting) beyond.
    """
    manifest = extract_files.select(F.col("file_name").alias("source_file"), "batch_id")
    return lines.join(manifest, "source_file", "left")


def field_checks() -> list[tuple[str, Column]]:
    """(rule, broken) pairs of the rules on a line's own fields; a null never breaks a length rule."""
    checks = [(f"null:{c}", F.col(c).isNull()) for c in LINE_REQUIRED]
    checks += [
        (f"length:{c}", F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)))
        for c, n in LINE_LENGTHS.items()
    ]
    return checks


def rule_checks() -> list[tuple[str, Column]]:
    """(rule, broken) pairs of all line rules, for lines with their file's batch_id."""
    return [*field_checks(), ("unknown_file", F.col("batch_id").isNull())]


def broken_rules() -> Column:
    """Array of the rules a line with its batch_id breaks, empty when valid."""
    return F.array_compact(
        F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rule_checks()])
    )


def is_valid() -> Column:
    """True when a line with its batch_id breaks no rule."""
    ok = F.lit(True)
    for _, broken in rule_checks():
        ok = ok & ~broken
    return ok


def valid_lines(
    order_lines: DataFrame,
    extract_files: DataFrame,
    columns: Sequence[str] = (*LANDING_COLUMNS, *EXTRACT_COLUMNS),
    together: Sequence[str] = (),
) -> DataFrame:
    """Valid lines, once each, with batch_id and the chosen columns.

    Validity is decided row by row before the deduplicating shuffle (copies
    are identical, so they are checked alike), which lets the shuffle carry
    only valid lines and only the columns the caller needs. Lines with equal
    values of the columns in ``together`` meet in that shuffle, so that each
    task can group by these before rows move again.
    """
    checked = attach_batch(order_lines, extract_files).where(is_valid())
    if together:
        checked = spread_rows(checked, order_lines, *together)
    return take_once(checked, ["batch_id", *columns])


def placed_lines(order_lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Every landed line once, with batch_id, whether it is valid, its bucket and its place there.

    A bucket holds at most BUCKET_ROWS rows of a batch. Sorted by row, copies of
    a line lie side by side, so one shuffle serves to drop them and to count the
    valid lines up to each line. ``bucket_starts`` turns places into feed order.
    """
    checked = attach_batch(order_lines, extract_files).withColumns(
        {
            "valid": is_valid(),
            "bucket": F.expr(f"source_row div {BUCKET_ROWS}"),
            "_unlisted": F.when(F.col("batch_id").isNull(), F.col("source_file")),
        }
    )
    rows = Window.partitionBy("batch_id", "_unlisted", "bucket").orderBy("source_row", "source_file")
    is_copy = F.lag(F.struct(*LINE_KEY)).over(rows).eqNullSafe(F.struct(*LINE_KEY))
    once = checked.withColumn("_copy", is_copy).where(~F.col("_copy"))
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return once.withColumn("place", F.sum(F.col("valid").cast("long")).over(so_far)).drop("_copy", "_unlisted")


def bucket_starts(placed: DataFrame) -> DataFrame:
    """Valid lines of each bucket (``valid_rows``) and of all buckets before it in feed order (``start``)."""
    sizes = placed.where("valid").groupBy("batch_id", "bucket").agg(F.count(F.lit(1)).alias("valid_rows"))
    before = Window.orderBy("batch_id", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("start", F.coalesce(F.sum("valid_rows").over(before), F.lit(0)))


def quarantined_lines(order_lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Invalid lines once each, all fields unchanged, with the rules they break."""
    checked = attach_batch(order_lines, extract_files).where(~is_valid())
    checked = checked.withColumn("rules", broken_rules())
    return take_once(checked, ["batch_id", *LANDING_COLUMNS, *EXTRACT_COLUMNS, "rules"])


def ingest_order_extract(order_lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Valid lines in feed order with feed_seq numbering them 1..n.

    Feed order is batch_id ascending, then source_row; the numbering runs in
    parallel buckets (see ``number_rows``), so one huge file does not end up
    in a single task.
    """
    return number_in_feed_order(valid_lines(order_lines, extract_files))


def number_in_feed_order(valid: DataFrame) -> DataFrame:
    """Add feed_seq to valid lines (batch_id, then source_row) in ingest column order."""
    return number_rows(valid, ["batch_id", "source_row"], "feed_seq").select(*INGEST_COLUMNS)


def with_line_keys(lines: DataFrame) -> DataFrame:
    """Add yyyyMMdd order and ship date keys and ship days (may be negative)."""
    return lines.withColumns(
        {
            "order_date_key": date_key(F.col("order_date")),
            "ship_date_key": date_key(F.col("ship_date")),
            "ship_days": F.datediff(F.col("ship_date"), F.col("order_date")),
        }
    )


def derive_line_keys(order_lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Each valid line with its location, the 19 fields and three derived keys."""
    valid = valid_lines(order_lines, extract_files, ["source_file", "source_row", *EXTRACT_COLUMNS])
    return with_line_keys(valid).select(*LINE_KEY, *EXTRACT_COLUMNS, *LINE_KEY_COLUMNS)


def validate_order_lines(order_lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """One row per (source_file, source_row, rule) that a landed line breaks."""
    checked = attach_batch(order_lines, extract_files).withColumn("rules", broken_rules())
    checked = checked.where(F.size("rules") > 0)
    once = take_once(checked, ["rules"])
    return once.select(*LINE_KEY, F.explode("rules").alias("rule"))


def validation_summary(order_lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Lines per (file, broken rule), plus each file's 'total' and 'invalid' counts.

    One pass: every line contributes one count per broken rule, one to
    'total' and 0 or 1 to 'invalid', and a single partial aggregation sums
    them, so files with no invalid line still get an 'invalid' row of 0.
    """
    checked = attach_batch(order_lines, extract_files).withColumn("rules", broken_rules())
    return count_rules(take_once(checked, ["rules"]))


def count_rules(once: DataFrame) -> DataFrame:
    """``validation_summary`` of lines that occur once, from source_file and their broken rules."""
    tallies = F.concat(
        F.transform("rules", lambda r: F.struct(r.alias("rule"), F.lit(1).alias("n"))),
        F.array(
            F.struct(F.lit("total").alias("rule"), F.lit(1).alias("n")),
            F.struct(
                F.lit("invalid").alias("rule"),
                (F.size("rules") > 0).cast("int").alias("n"),
            ),
        ),
    )
    exploded = once.select("source_file", F.inline(tallies))
    return exploded.groupBy("source_file", "rule").agg(F.sum("n").cast("long").alias("lines"))


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
VALIDATE_ORDER_LINES_SQL = """
WITH once AS (SELECT DISTINCT * FROM order_lines),
checked AS (
  SELECT o.*, f.batch_id FROM once o LEFT JOIN extract_files f ON o.source_file = f.file_name
),
rules AS (
  SELECT source_file, source_row, 'null:order_id' AS rule FROM checked WHERE order_id IS NULL
  UNION ALL SELECT source_file, source_row, 'null:order_date' FROM checked WHERE order_date IS NULL
  UNION ALL SELECT source_file, source_row, 'null:ship_date' FROM checked WHERE ship_date IS NULL
  UNION ALL SELECT source_file, source_row, 'null:ship_mode' FROM checked WHERE ship_mode IS NULL
  UNION ALL SELECT source_file, source_row, 'null:customer_id' FROM checked WHERE customer_id IS NULL
  UNION ALL SELECT source_file, source_row, 'null:product_id' FROM checked WHERE product_id IS NULL
  UNION ALL SELECT source_file, source_row, 'null:sales' FROM checked WHERE sales IS NULL
  UNION ALL SELECT source_file, source_row, 'null:quantity' FROM checked WHERE quantity IS NULL
  UNION ALL SELECT source_file, source_row, 'length:order_id' FROM checked WHERE length(order_id) > 30
  UNION ALL SELECT source_file, source_row, 'length:ship_mode' FROM checked WHERE length(ship_mode) > 30
  UNION ALL SELECT source_file, source_row, 'length:customer_id' FROM checked WHERE length(customer_id) > 20
  UNION ALL SELECT source_file, source_row, 'length:customer_name' FROM checked WHERE length(customer_name) > 100
  UNION ALL SELECT source_file, source_row, 'length:segment' FROM checked WHERE length(segment) > 30
  UNION ALL SELECT source_file, source_row, 'length:city' FROM checked WHERE length(city) > 100
  UNION ALL SELECT source_file, source_row, 'length:state' FROM checked WHERE length(state) > 100
  UNION ALL SELECT source_file, source_row, 'length:region' FROM checked WHERE length(region) > 20
  UNION ALL SELECT source_file, source_row, 'length:product_id' FROM checked WHERE length(product_id) > 30
  UNION ALL SELECT source_file, source_row, 'length:product_name' FROM checked WHERE length(product_name) > 200
  UNION ALL SELECT source_file, source_row, 'length:category' FROM checked WHERE length(category) > 50
  UNION ALL SELECT source_file, source_row, 'length:sub_category' FROM checked WHERE length(sub_category) > 50
  UNION ALL SELECT source_file, source_row, 'unknown_file' FROM checked WHERE batch_id IS NULL
)
SELECT source_file, source_row, rule FROM rules
"""

VALIDATION_SUMMARY_SQL = (
    "WITH v AS ("
    + VALIDATE_ORDER_LINES_SQL
    + """),
files AS (
  SELECT source_file, count(DISTINCT source_row) AS total FROM order_lines GROUP BY source_file
),
bad AS (SELECT source_file, count(DISTINCT source_row) AS n FROM v GROUP BY source_file)
SELECT source_file, rule, count(DISTINCT source_row)::BIGINT AS lines FROM v GROUP BY 1, 2
UNION ALL SELECT source_file, 'total', total::BIGINT FROM files
UNION ALL SELECT f.source_file, 'invalid', coalesce(b.n, 0)::BIGINT
FROM files f LEFT JOIN bad b USING (source_file)
"""
)

VALID_LINES_SQL = """
WITH once AS (SELECT DISTINCT * FROM order_lines)
SELECT o.*, f.batch_id FROM once o JOIN extract_files f ON o.source_file = f.file_name
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL
  AND ship_mode IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND sales IS NOT NULL AND quantity IS NOT NULL
  AND coalesce(length(order_id) <= 30, true) AND coalesce(length(ship_mode) <= 30, true)
  AND coalesce(length(customer_id) <= 20, true) AND coalesce(length(customer_name) <= 100, true)
  AND coalesce(length(segment) <= 30, true) AND coalesce(length(city) <= 100, true)
  AND coalesce(length(state) <= 100, true) AND coalesce(length(region) <= 20, true)
  AND coalesce(length(product_id) <= 30, true) AND coalesce(length(product_name) <= 200, true)
  AND coalesce(length(category) <= 50, true) AND coalesce(length(sub_category) <= 50, true)
"""

INGEST_ORDER_EXTRACT_SQL = (
    "WITH v AS ("
    + VALID_LINES_SQL
    + """)
SELECT row_number() OVER (ORDER BY batch_id, source_row)::BIGINT AS feed_seq,
  source_file, source_row, batch_id, extracted_at, order_id, order_date, ship_date, ship_mode,
  customer_id, customer_name, segment, city, state, region, product_id, category, sub_category,
  product_name, sales, quantity, discount, profit, unit_price
FROM v
"""
)

DERIVE_LINE_KEYS_SQL = (
    "WITH v AS ("
    + VALID_LINES_SQL
    + """)
SELECT source_file, source_row, order_id, order_date, ship_date, ship_mode, customer_id,
  customer_name, segment, city, state, region, product_id, category, sub_category, product_name,
  sales, quantity, discount, profit, unit_price,
  (year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::INT AS order_date_key,
  (year(ship_date) * 10000 + month(ship_date) * 100 + day(ship_date))::INT AS ship_date_key,
  (ship_date - order_date)::INT AS ship_days
FROM v
"""
)

EXPORT_ORDER_LINES_CSV_SQL = (
    "WITH v AS ("
    + VALID_LINES_SQL
    + """)
SELECT order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, city, state,
  region, product_id, category, sub_category, product_name, sales, quantity, discount, profit,
  unit_price
FROM v
"""
)
