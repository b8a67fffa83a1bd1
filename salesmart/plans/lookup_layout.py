"""One stored copy of the fact in which a filter on any of several columns skips most of it.

Facts are sorted along a Z-order curve: a number that interleaves the bits of
the date's, the customer's and the product's place among all facts. A slice of the curve
covers a narrow range of each column, so Parquet's minima and maxima rule most
slices out, whichever column is asked for. Orders have no useful order, but each slice carries a Bloom
filter of its order ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import TOTAL
from salesmart.schemas import DW_SALES

CURVE_COLUMNS = ["order_date_key", "customer_key", "product_key"]
LOOKUP_COLUMNS = [*CURVE_COLUMNS, "order_id"]
# A column's values are told apart by 2^BITS ranges of about equally many facts.
BITS = 7
# Facts in a slice: small tables get about SLICES slices, large ones slices of at most MOST_FACTS.
SLICES = 256
FEWEST_FACTS, MOST_FACTS = 500, 1_000_000
# Pages of a slice. Each has minima and maxima of its own, so parts of a slice are skipped too.
PAGES = 20


def _rank(value: Column, limits: list[int]) -> Column:
    """How many of the limits are below the value."""
    return F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: limit < value))


def curve_place(sales: DataFrame, columns: list[str] = CURVE_COLUMNS) -> Column:
    """The Z-order number of a fact. Only the range limits, at most 2^BITS per column, pass through the driver.

    A value that many facts share, like a busy customer, fills several ranges and counts as the
    first of them, so the upper bits still split the facts in halves.
    """
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    limits = sales.agg(*[F.percentile_approx(c, steps, 10_000).alias(c) for c in columns]).first()
    place = F.lit(0).cast("long")
    for i, column in enumerate(columns):
        rank = _rank(F.col(column), limits[column] or [])
        for bit in range(BITS):
            one = F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("long")
            place = place.bitwiseOR(F.shiftleft(one, bit * len(columns) + i))
    return place


def store_for_lookups(sales: DataFrame, path: str) -> None:
    """Write every fact once, unchanged, to ``path``, which must not exist yet."""
    facts = min(max(sales.count() // SLICES, FEWEST_FACTS), MOST_FACTS)
    (
        sales.withColumn("_place", curve_place(sales))
        .repartitionByRange("_place", "order_id", "sale_id")
        .sortWithinPartitions("_place", "order_id", "sale_id")
        .drop("_place")
        .write.option("maxRecordsPerFile", facts)
        .option("parquet.page.row.count.limit", facts // PAGES)
        .option("parquet.bloom.filter.enabled#order_id", "true")
        .option("parquet.bloom.filter.expected.ndv#order_id", facts)
        .parquet(path)
    )


def read_for_lookups(spark: SparkSession, path: str) -> DataFrame:
    """The stored facts; filter on any of LOOKUP_COLUMNS with ``=`` to read few of them."""
    return spark.read.schema(DW_SALES).parquet(path)


def rows_read(query: DataFrame) -> int:
    """Rows that the scans of ``query`` gave when it ran, after whole parts of the files were skipped."""
    plan = query._jdf.queryExecution().executedPlan()
    plan.execute().count()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def common_and_rare(sales: DataFrame, column: str) -> list[tuple[str, object]]:
    """('common', value) and ('rare', value): the values with the most and the fewest facts, ties to the smallest."""
    counts = sales.where(F.col(column).isNotNull()).groupBy(column).count()
    ends = [("common", F.desc("count")), ("rare", F.asc("count"))]
    return [(kind, r[column]) for kind, by in ends for r in counts.orderBy(by, column).limit(1).collect()]


def measured_lookups(sales: DataFrame, path: str) -> DataFrame:
    """A lookup of a common and a rare value of every column in the facts stored at ``path``.

    Returns column_name, kind, value, facts, revenue and read_share: the share
    of all stored facts that the lookup had to read.
    """
    spark = sales.sparkSession
    stored = read_for_lookups(spark, path)
    total, found = stored.count(), []
    for column in LOOKUP_COLUMNS:
        for kind, value in common_and_rare(sales, column):
            hits = stored.where(F.col(column) == F.lit(value))
            sums = hits.agg(F.count(F.lit(1)), F.sum("sales").cast(TOTAL)).first()
            found.append((column, kind, str(value), sums[0], sums[1], rows_read(hits.select("sales")) / total))
    kinds = "column_name string, kind string, value string, facts long, revenue decimal(22,2), read_share double"
    return spark.createDataFrame(found, kinds)


def _lookups_sql() -> str:
    parts = []
    for column in LOOKUP_COLUMNS:
        for kind, order in (("common", "DESC"), ("rare", "ASC")):
            parts.append(
                f"SELECT * FROM (SELECT '{column}' AS column_name, '{kind}' AS kind, {column}::VARCHAR AS value, "
                f"count(*)::BIGINT AS facts, sum(sales)::DECIMAL(22,2) AS revenue FROM dw_sales "
                f"GROUP BY {column} ORDER BY count(*) {order}, {column} LIMIT 1)"
            )
    return "\nUNION ALL ".join(parts)


# DuckDB SQL stating the expected rows but for read_share, over the tables registered as views of their names.
STORED_LOOKUPS_SQL = _lookups_sql()
