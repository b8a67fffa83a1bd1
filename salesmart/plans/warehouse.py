"""Publishing the star: full refresh, KPI views and the partitioned fact layout.

A refresh stages its inputs under the shared checkpoint folder, writes the
five tables and six KPI reports as a new version, checks the tables, and only
then publishes all of them in one step (see ``publication``). Nothing already
published is removed: every version stays until an operator drops it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import sum_or_zero
from salesmart.functions.money import TOTAL
from salesmart.operators import first_rows
from salesmart.plans import reports, star_build
from salesmart.plans.feed import broken_rules, bucket_starts, placed_lines
from salesmart.plans.publication import Publication
from salesmart.plans.quality import check_star_constraints
from salesmart.plans.stable_keys import kept_members
from salesmart.schemas import DW_SALES, STAR_PRIMARY_KEYS, STAR_SCHEMAS, STAR_UNIQUE
from salesmart.session import fresh_folder
from salesmart.sources.tables import Star

# The six KPI reports exposed to SQL clients, by view name.
KPI_VIEWS: dict[str, Callable[[Star], DataFrame]] = {
    "vw_monthly_kpi": reports.monthly_kpi,
    "vw_region_kpi": reports.region_kpi,
    "vw_category_kpi": reports.category_kpi,
    "vw_segment_kpi": reports.segment_kpi,
    "vw_top_products": reports.top_products,
    "vw_yoy_growth": reports.yoy_growth,
}


class StarCheckFailed(RuntimeError):
    """A built star broke a declared constraint; nothing was published."""


def _counted(df: DataFrame, name: str, rows: Column | None = None) -> tuple[DataFrame, Observation]:
    """Attach a counter of ``rows`` (else of the rows themselves) that fills in as the DataFrame is written."""
    obs = Observation(name)
    return df.observe(obs, (F.count(F.lit(1)) if rows is None else rows).alias("rows")), obs


def register_kpi_views(
    spark: SparkSession, star: Star, prefix: str = "", global_scope: bool = False
) -> DataFrame:
    """Register the six KPI reports by name and return each view's row count.

    The views are defined by the same DataFrame functions as the reports, so
    their rows are the reports' rows. A view is replaced only when this is
    called, which a refresh does after all five new tables are written and
    checked.
    """
    counts = []
    for view, build in KPI_VIEWS.items():
        df = build(star)
        name = f"{prefix}{view}"
        if global_scope:
            df.createOrReplaceGlobalTempView(name)
            table = f"global_temp.{name}"
        else:
            df.createOrReplaceTempView(name)
            table = name
        counts.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(view).alias("view_name"), "row_count"
            )
        )
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def write_partitioned_fact(sales: DataFrame, path: str) -> None:
    """Store facts partitioned by order_year and clustered by date then customer.

    Rows are range-partitioned on (order_year, order_date_key, customer_key)
    so each task writes a contiguous, sorted slice: a busy year spreads over
    many tasks instead of one, and every Parquet file covers a narrow key
    range, so key filters skip row groups by their statistics.
    """
    with_year = sales.withColumn("order_year", F.expr("order_date_key div 10000").cast("int"))
    clustered = with_year.repartitionByRange("order_year", "order_date_key", "customer_key").sortWithinPartitions(
        "order_year", "order_date_key", "customer_key"
    )
    clustered.write.mode("errorifexists").partitionBy("order_year").parquet(path)


def read_partitioned_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned fact back: the 13 fact columns plus order_year."""
    schema = T.StructType([*DW_SALES.fields, T.StructField("order_year", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


def monthly_kpi_by_partition(star: Star, path: str, year: int | None = None) -> DataFrame:
    """The monthly report from the fact partitioned at ``path``: of one order year, read alone, or of all."""
    sales = read_partitioned_fact(star.sales.sparkSession, path)
    if year is not None:
        sales = sales.where(F.col("order_year") == year)
    return reports.monthly_kpi(replace(star, sales=sales.drop("order_year")))


def assert_same_rows(found: DataFrame, expected: DataFrame) -> None:
    """Raise StarCheckFailed unless both have the same rows, in any order."""
    if not found.exceptAll(expected).unionByName(expected.exceptAll(found)).isEmpty():
        raise StarCheckFailed("a report differs between two stored forms of the same facts")


def publish_kpi_reports(star: Star, database: str) -> DataFrame:
    """Store the six KPI reports as lasting tables of ``database``, all visible at once.

    Returns rows and revenue per report, as another session reads them.
    """
    spark = star.sales.sparkSession
    new = Publication(spark, database, "kpi_reports")
    for view, build in KPI_VIEWS.items():
        new.save(view.removeprefix("vw_"), build(star))
    new.publish()
    other = spark.newSession()
    parts = []
    for name in new.columns:
        revenue = "revenue_current_year" if name == "yoy_growth" else "total_revenue"
        parts.append(
            other.table(f"`{database}`.`{name}`").agg(
                F.lit(name).alias("report"),
                F.count(F.lit(1)).alias("row_count"),
                sum_or_zero(F.col(revenue).cast(TOTAL)).cast(TOTAL).alias("revenue"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def read_published_star(spark: SparkSession, database: str) -> Star:
    """The latest published star of a database."""
    return Star(*[spark.table(f"`{database}`.`{name}`") for name in ("dw_date", "dw_customer", "dw_product", "dw_shipment", "dw_sales")])


def warehouse_full_refresh(
    spark: SparkSession,
    order_lines: DataFrame,
    extract_files: DataFrame,
    database: str,
    staging: str | None = None,
    keep_keys_of: Star | None = None,
) -> DataFrame:
    """Rebuild the whole star from the feed, check it and publish it.

    Stages: every landed line once with its place in the feed (one shuffle drops
    copies and numbers lines, staged as Parquet so later stages reuse it); invalid
    lines with their broken rules to a quarantine table; the four dimensions and the fact written as managed tables of a new
    version. The constraint check runs on the new tables, and the names
    of tables and KPI views show the new version only if it finds nothing.
    Returns the rows counted at each stage, as they were written.

    Members are numbered anew by first appearance, unless ``keep_keys_of``
    names an earlier star: then all of its members stay, with their keys.
    """
    new = Publication(spark, database, "star")
    staging = staging or fresh_folder(spark, "refresh")
    counts: dict[str, Observation] = {}

    placed, counts["extracted"] = _counted(placed_lines(order_lines, extract_files), "extracted")
    placed.write.mode("errorifexists").parquet(f"{staging}/placed")
    staged = spark.read.schema(placed.schema).parquet(f"{staging}/placed")

    bad = staged.where("not valid").drop("valid", "bucket", "place").withColumn("rules", broken_rules())
    bad, counts["quarantined"] = _counted(bad, "quarantined")
    new.save("quarantine_lines", bad)

    starts, counts["valid"] = _counted(bucket_starts(staged), "valid", F.coalesce(F.sum("valid_rows"), F.lit(0)))
    starts.write.mode("errorifexists").parquet(f"{staging}/buckets")
    starts = spark.read.schema(starts.schema).parquet(f"{staging}/buckets")
    lines = staged.where("valid")
    ingested = lines.join(starts, ["batch_id", "bucket"]).withColumn("feed_seq", F.col("start") + F.col("place"))

    def save(df: DataFrame, table: str, label: str) -> DataFrame:
        df, counts[label] = _counted(df, label)
        new.declare(table, STAR_SCHEMAS[table])
        return new.save(table, df)

    def members(table: str, build: Callable[..., DataFrame], label: str) -> DataFrame:
        # Numbering and joins read the members several times, so their first lines are found once and stored.
        natural, order = STAR_UNIQUE[table], ["feed_seq"]
        attributes = [c for c in STAR_SCHEMAS[table].names if c not in (STAR_PRIMARY_KEYS[table], natural)]
        firsts = first_rows(ingested, [natural], order, attributes)
        firsts.write.mode("errorifexists").parquet(f"{staging}/first_lines/{table}")
        firsts = spark.read.schema(firsts.schema).parquet(f"{staging}/first_lines/{table}")
        if keep_keys_of is None:
            return save(build(firsts, order), table, label)
        return save(kept_members(firsts, keep_keys_of.tables()[table], table, order), table, label)

    dates = save(star_build.build_dim_date(lines), "dw_date", "dim_date")
    customers = members("dw_customer", star_build.build_dim_customer, "dim_customer")
    products = members("dw_product", star_build.build_dim_product, "dim_product")
    modes = members("dw_shipment", star_build.build_dim_shipment, "dim_shipment")
    facts = save(star_build.build_fact_sales(ingested, customers, products, modes), "dw_sales", "fact_sales")

    star = Star(dates, customers, products, modes, facts)
    breaches = check_star_constraints(star).where(F.col("violations") > 0)
    if keep_keys_of is not None:
        # Members without lines stay as they were stored, also with texts that are too long.
        breaches = breaches.where(~F.col("rule").startswith("length:"))
    broken = breaches.collect()
    if broken:
        found = ", ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in broken)
        raise StarCheckFailed(f"version {new.version} not published; {found}")
    for view, build in KPI_VIEWS.items():
        new.save(view, build(star))
    new.publish()

    order = ["extracted", "valid", "quarantined", "dim_date", "dim_customer", "dim_product", "dim_shipment", "fact_sales"]
    rows = [(label, int(counts[label].get["rows"])) for label in order]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# DuckDB SQL stating the expected rows, over the tables registered as views of their names.
WRITE_PARTITIONED_FACT_SQL = """
SELECT *, (order_date_key // 10000)::INT AS order_year FROM dw_sales
"""


def _register_views_sql() -> str:
    parts = [
        ("vw_monthly_kpi", reports.MONTHLY_KPI_SQL),
        ("vw_region_kpi", reports.REGION_KPI_SQL),
        ("vw_category_kpi", reports.CATEGORY_KPI_SQL),
        ("vw_segment_kpi", reports.SEGMENT_KPI_SQL),
        ("vw_top_products", reports.TOP_PRODUCTS_SQL),
        ("vw_yoy_growth", reports.YOY_GROWTH_SQL),
    ]
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*)::BIGINT AS row_count FROM ({sql})" for name, sql in parts
    )


REGISTER_KPI_VIEWS_SQL = _register_views_sql()

PUBLISH_KPI_REPORTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report, count(*)::BIGINT AS row_count, "
    f"coalesce(sum({revenue}::DECIMAL(22,2)), 0)::DECIMAL(22,2) AS revenue FROM ({sql})"
    for name, revenue, sql in (
        ("monthly_kpi", "total_revenue", reports.MONTHLY_KPI_SQL),
        ("region_kpi", "total_revenue", reports.REGION_KPI_SQL),
        ("category_kpi", "total_revenue", reports.CATEGORY_KPI_SQL),
        ("segment_kpi", "total_revenue", reports.SEGMENT_KPI_SQL),
        ("top_products", "total_revenue", reports.TOP_PRODUCTS_SQL),
        ("yoy_growth", "revenue_current_year", reports.YOY_GROWTH_SQL),
    )
)


def _refresh_counts_sql() -> str:
    from salesmart.plans.feed import VALID_LINES_SQL

    return (
        "WITH v AS ("
        + VALID_LINES_SQL
        + """),
e AS (SELECT count(*) AS n FROM (SELECT DISTINCT source_file, source_row FROM order_lines)),
c AS (SELECT count(*) AS n FROM v)
SELECT 'extracted' AS table_name, (SELECT n FROM e)::BIGINT AS row_count
UNION ALL SELECT 'valid', (SELECT n FROM c)::BIGINT
UNION ALL SELECT 'quarantined', ((SELECT n FROM e) - (SELECT n FROM c))::BIGINT
UNION ALL SELECT 'dim_date', count(*)::BIGINT FROM (SELECT order_date FROM v UNION SELECT ship_date FROM v)
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id)::BIGINT FROM v
UNION ALL SELECT 'dim_product', count(DISTINCT product_id)::BIGINT FROM v
UNION ALL SELECT 'dim_shipment', count(DISTINCT ship_mode)::BIGINT FROM v
UNION ALL SELECT 'fact_sales', count(*)::BIGINT FROM v
"""
    )


WAREHOUSE_FULL_REFRESH_SQL = _refresh_counts_sql()
