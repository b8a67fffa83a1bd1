"""Runnable jobs: each reads the tables it needs from a folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
landed feed (``order_lines``, ``extract_files``) and the stored star
(``dw_date``, ``dw_customer``, ``dw_product``, ``dw_shipment``,
``dw_sales``) as Parquet. Jobs that also write (quarantine tables, published
warehouse tables, partitioned facts) put their output in a fresh folder
under the session's ``spark.checkpoint.dir`` unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import take_once
from salesmart.plans import analyses, feed, feed_audit, measures, operations, reports
from salesmart.sources import read_feed, read_star

# Parameters of the parameterised reports as the dashboards call them.
ANNUAL_REPORT_YEAR = 2024
TOP_CUSTOMERS_N = 10


def _stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Rows written to the shared folder and read back, for plans that read them more than once."""
    from salesmart.session import fresh_folder

    folder = fresh_folder(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


# Feed ingestion and validation


def ingest_order_extract(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Valid lines in feed order; invalid lines are written to a quarantine table."""
    from salesmart.plans.quarantine import write_line_quarantine

    lines, files = read_feed(spark, tables_dir)
    write_line_quarantine(spark, lines, files, quarantine_dir)
    return feed.number_in_feed_order(_stored(spark, feed.valid_lines(lines, files), "valid-lines"))


def ingest_csv_files(
    spark: SparkSession, tables_dir: str, lines_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Every CSV record's fields or error; sound and damaged records go to tables of their own."""
    from pyspark.storagelevel import StorageLevel

    from salesmart.plans import csv_files
    from salesmart.plans.quarantine import write_quarantine
    from salesmart.session import fresh_folder
    from salesmart.sources import read_table

    parsed = csv_files.parse_records(read_table(spark, tables_dir, "csv_records")).persist(StorageLevel.DISK_ONLY)
    lines_dir = lines_dir or fresh_folder(spark, "csv-lines")
    parsed.where("error is null").drop("header", "text", "error").write.parquet(lines_dir)
    damaged = parsed.where("error is not null").select("record_id", "file_name", "header", "text", "error")
    quarantine_dir = write_quarantine(spark, damaged, "csv-records", quarantine_dir)
    parsed.unpersist()
    sound = spark.read.parquet(lines_dir)
    refused = spark.read.parquet(quarantine_dir).select("record_id", "file_name", "error")
    both = sound.unionByName(refused, allowMissingColumns=True)
    return both.select("record_id", "file_name", "error", *sound.columns[2:])


def validate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.validate_order_lines(*read_feed(spark, tables_dir))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.validation_summary(*read_feed(spark, tables_dir))


def derive_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.derive_line_keys(*read_feed(spark, tables_dir))


# Feed audits


def reconcile_extract_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.reconcile_extract_manifest(*read_feed(spark, tables_dir))


def extract_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, files = read_feed(spark, tables_dir)
    return feed_audit.extract_backlog(files, lines)


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that the feed sent again; only lines that may be repeated are stored and compared in full."""
    lines, files = read_feed(spark, tables_dir)
    hashes = _stored(spark, feed_audit.shared_hashes(lines), "shared-hashes")
    repeated = _stored(spark, feed_audit.lines_with_hashes(lines, hashes), "repeated-lines")
    return feed_audit.resent_lines(repeated, files)


def reconcile_loaded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.reconcile_loaded_orders(*read_feed(spark, tables_dir), read_star(spark, tables_dir).sales)


def extract_drift(spark: SparkSession, tables_dir: str, sketches_dir: str | None = None) -> DataFrame:
    """How far each file's sales are spread unlike the feed's; writes one sketch per file to ``sketches_dir``."""
    from salesmart.plans import extract_drift as drift
    from salesmart.session import fresh_folder

    sketches_dir = sketches_dir or fresh_folder(spark, "amount-sketches")
    lines = feed.valid_lines(*read_feed(spark, tables_dir), columns=["source_file", "sales"])
    drift.amount_sketches(lines).write.parquet(sketches_dir)
    sketches = spark.read.parquet(sketches_dir)
    return drift.extract_drift(sketches, sketches)


def late_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.late_line_profile(read_feed(spark, tables_dir)[0])


def customer_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.customer_attribute_conflicts(*read_feed(spark, tables_dir))


def product_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.product_name_conflicts(*read_feed(spark, tables_dir))


def profile_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.profile_order_lines(read_feed(spark, tables_dir)[0])


# Chart tables from the landed lines


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.monthly_trend(read_feed(spark, tables_dir)[0])


def peak_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.peak_month(read_feed(spark, tables_dir)[0])


def region_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.region_revenue(read_feed(spark, tables_dir)[0])


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.category_performance(read_feed(spark, tables_dir)[0])


def subcategory_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.subcategory_margin(read_feed(spark, tables_dir)[0])


def segment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.segment_share(read_feed(spark, tables_dir)[0])


def annual_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.annual_growth(read_feed(spark, tables_dir)[0])


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = take_once(read_feed(spark, tables_dir)[0], analyses.SUMMARY_COLUMNS)
    return analyses.kpi_summary(_stored(spark, lines, "summary-lines"))


def lines_monthly_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["order_date", "order_id", "quantity", "sales", "profit"]
    lines = feed.valid_lines(*read_feed(spark, tables_dir), columns=columns, together=["order_id"])
    return reports.lines_monthly_kpi(lines)


# KPI reports over the stored star


def monthly_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_kpi(read_star(spark, tables_dir))


def region_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_kpi(read_star(spark, tables_dir))


def category_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_kpi(read_star(spark, tables_dir))


def segment_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_kpi(read_star(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(read_star(spark, tables_dir), 10)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(read_star(spark, tables_dir), TOP_CUSTOMERS_N)


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yoy_growth(read_star(spark, tables_dir))


def annual_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.annual_kpi(read_star(spark, tables_dir), ANNUAL_REPORT_YEAR)


def shipping_delay_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shipping_delay_kpi(read_star(spark, tables_dir))


def daily_order_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.daily_order_flow(read_star(spark, tables_dir))


def orders_per_customer_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.orders_per_customer_distribution(read_star(spark, tables_dir).sales)


# Dashboard measures


def measure_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.measure_matrix(read_star(spark, tables_dir))


def profit_margin_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.profit_margin_or_zero(read_star(spark, tables_dir), ["category"])


def profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.profit_margin(read_star(spark, tables_dir), ["region", "year"])


def avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.avg_order_value(read_star(spark, tables_dir), ["segment"])


def mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.mom_growth(read_star(spark, tables_dir), ["region"])


def revenue_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.revenue_per_customer(reports.region_kpi(read_star(spark, tables_dir)))


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_cards(reports.monthly_kpi(read_star(spark, tables_dir)))


def month_of_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.month_of_year_totals(reports.monthly_kpi(read_star(spark, tables_dir)))


# Star construction from the feed


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import star_build

    lines = feed.valid_lines(*read_feed(spark, tables_dir), columns=["order_date", "ship_date"])
    return star_build.build_dim_date(lines)


def build_dense_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import star_build

    lines = feed.valid_lines(*read_feed(spark, tables_dir), columns=["order_date", "ship_date"])
    return star_build.build_dense_dim_date(lines)


def build_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import star_build

    columns = ["customer_id", *star_build.CUSTOMER_ATTRIBUTES]
    return star_build.build_dim_customer(feed.valid_lines(*read_feed(spark, tables_dir), columns=columns))


def build_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import star_build

    columns = ["product_id", *star_build.PRODUCT_ATTRIBUTES]
    return star_build.build_dim_product(feed.valid_lines(*read_feed(spark, tables_dir), columns=columns))


def build_dim_shipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import star_build

    return star_build.build_dim_shipment(feed.valid_lines(*read_feed(spark, tables_dir), columns=["ship_mode"]))


def build_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact built from the feed, with the dimensions it keys into."""
    from salesmart.plans import star_build

    valid = _stored(spark, feed.valid_lines(*read_feed(spark, tables_dir)), "valid-lines")
    ingested = feed.number_in_feed_order(valid)
    # Dimensions read the valid lines before numbering: feed order is
    # (batch_id, source_row) either way, and the numbering stays one branch.
    return star_build.build_fact_sales(
        ingested,
        star_build.build_dim_customer(valid),
        star_build.build_dim_product(valid),
        star_build.build_dim_shipment(valid),
    )


def warehouse_full_refresh(
    spark: SparkSession, tables_dir: str, database: str = "salesmart"
) -> DataFrame:
    """Rebuild, check and publish the star in ``database``; rows per stage and table."""
    from salesmart.plans import warehouse

    lines, files = read_feed(spark, tables_dir)
    return warehouse.warehouse_full_refresh(spark, lines, files, database)


def refresh_keep_keys(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild and publish the star with the keys of the stored one; every member with its key and facts.

    Without a ``database`` a new one is made. To refresh again, pass the published star on:
    ``warehouse.warehouse_full_refresh(..., keep_keys_of=warehouse.read_published_star(spark, database))``.
    """
    import uuid

    from salesmart.plans import stable_keys, warehouse

    database = database or f"salesmart_keys_{uuid.uuid4().hex[:8]}"
    before = read_star(spark, tables_dir)
    warehouse.warehouse_full_refresh(spark, *read_feed(spark, tables_dir), database, keep_keys_of=before)
    return stable_keys.member_keys(warehouse.read_published_star(spark, database), before)


def build_customer_history(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every version of each customer's attributes with its validity, lines and revenue.

    Writes ``customer_versions``, each with a key of its own, and ``versioned_lines``, the valid lines
    with the key of the version valid on their order date, below ``target_dir``.
    """
    from salesmart.plans import customer_history
    from salesmart.plans.star_build import CUSTOMER_ATTRIBUTES
    from salesmart.schemas import EXTRACT_COLUMNS
    from salesmart.session import fresh_folder
    from salesmart.sources.tables import table_path

    target_dir = target_dir or fresh_folder(spark, "customer-history")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(table_path(target_dir, name))
        return spark.read.schema(rows.schema).parquet(table_path(target_dir, name))

    lines, files = read_feed(spark, tables_dir)
    columns = ["customer_id", "order_date", *CUSTOMER_ATTRIBUTES, "sales"]
    daily = stored(feed.valid_lines(lines, files, columns, together=["customer_id", "order_date"]), "valid_lines")
    days = stored(customer_history.customer_days(daily), "customer_days")
    versions = stored(customer_history.customer_versions(days), "customer_versions")
    valid = feed.attach_batch(lines, files).where(feed.is_valid())
    valid = valid.select("source_file", "source_row", "batch_id", "extracted_at", *EXTRACT_COLUMNS)
    stored(customer_history.versioned_facts(valid, days, versions), "versioned_lines")
    return versions.drop("customer_version_key", "version")


def active_customers(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Distinct customers on each day and in the 30 and 365 days up to it.

    Writes ``active_days``, ``customer_numbers`` and ``day_bitmaps`` below ``target_dir``; the bitmaps
    answer ``active_customers.customers_between`` for any other range of days.
    """
    from salesmart.plans import active_customers as activity
    from salesmart.session import fresh_folder
    from salesmart.sources.tables import table_path

    star = read_star(spark, tables_dir)
    target_dir = target_dir or fresh_folder(spark, "active-customers")
    activity.active_days(star).write.parquet(table_path(target_dir, "active_days"))
    active = spark.read.parquet(table_path(target_dir, "active_days"))
    customers, bitmaps = activity.day_bitmaps(active)
    customers.write.parquet(table_path(target_dir, "customer_numbers"))
    bitmaps.write.parquet(table_path(target_dir, "day_bitmaps"))
    return activity.active_customers(star.date, active)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each starting month come back in later months."""
    from salesmart.plans import retention

    return retention.customer_retention(read_star(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str, baskets_dir: str | None = None) -> DataFrame:
    """Pairs of products in the same order; what each order holds is written to ``baskets_dir`` first."""
    from salesmart.plans import baskets
    from salesmart.session import fresh_folder

    baskets_dir = baskets_dir or fresh_folder(spark, "baskets")
    baskets.basket_products(read_star(spark, tables_dir)).write.parquet(baskets_dir)
    return baskets.products_bought_together(spark.read.parquet(baskets_dir))


def link_customers(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Customer ids grouped by person; writes how good the links by name and place are to ``link_quality``."""
    from salesmart.plans import customer_links
    from salesmart.session import fresh_folder
    from salesmart.sources.tables import table_path

    target_dir = target_dir or fresh_folder(spark, "customer-links")
    columns = ["customer_id", "customer_name", "city", "state", "sales"]
    feed.valid_lines(*read_feed(spark, tables_dir), columns=columns).write.parquet(table_path(target_dir, "lines"))
    lines = spark.read.parquet(table_path(target_dir, "lines"))
    customer_links.link_keys(lines).write.parquet(table_path(target_dir, "link_keys"))
    keys = spark.read.parquet(table_path(target_dir, "link_keys"))
    customer_links.link_quality(keys).write.parquet(table_path(target_dir, "link_quality"))
    return customer_links.link_customers(lines, keys)


def export_order_lines_csv(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid lines as a headed CSV folder and return the folder read back."""
    from salesmart.session import fresh_folder
    from salesmart.sources import read_lines_csv, write_lines_csv

    target = target or fresh_folder(spark, "order-lines-csv")
    write_lines_csv(feed.valid_lines(*read_feed(spark, tables_dir)), target)
    return read_lines_csv(spark, target)


# Star quality and storage


def check_star_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import quality

    return quality.check_star_constraints(read_star(spark, tables_dir))


def quarantine_orphan_facts(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Orphan facts, written to a quarantine table and returned as written."""
    from salesmart.plans import quality
    from salesmart.plans.quarantine import write_quarantine

    path = write_quarantine(
        spark, quality.quarantine_orphan_facts(read_star(spark, tables_dir)), "orphan-facts", quarantine_dir
    )
    return spark.read.parquet(path)


def repair_star(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Accepted facts of the repaired star.

    Writes the five tables, with one row per member and required columns, and
    the refused facts with their reasons as ``refused_sales``, below ``target_dir``.
    """
    from pyspark.storagelevel import StorageLevel

    from salesmart.plans import repair
    from salesmart.plans.quarantine import write_quarantine
    from salesmart.session import fresh_folder
    from salesmart.sources.tables import read_table, table_path

    star = read_star(spark, tables_dir)
    target_dir = target_dir or fresh_folder(spark, "repaired-star")
    judged = repair.judge_facts(star).persist(StorageLevel.DISK_ONLY)
    write_quarantine(spark, judged.where("size(reasons) > 0"), "sales", table_path(target_dir, "refused_sales"))
    accepted = judged.where("size(reasons) = 0").drop("reasons")
    repair.declared(accepted, "dw_sales").write.parquet(table_path(target_dir, "dw_sales"))
    judged.unpersist()
    for name, table in star.tables().items():
        if name != "dw_sales":
            repair.merged_members(table, name).write.parquet(table_path(target_dir, name))
    return read_table(spark, target_dir, "dw_sales")


def create_warehouse_schema(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Create the typed, empty warehouse, load the repaired star into it and describe every column.

    Without a ``database`` a new one is made. Creating the tables again keeps their rows.
    """
    import uuid

    from salesmart.plans import warehouse_tables
    from salesmart.session import fresh_folder

    database = database or f"salesmart_tables_{uuid.uuid4().hex[:8]}"
    warehouse_tables.create_tables(spark, database)
    repaired = fresh_folder(spark, "repaired-star")
    repair_star(spark, tables_dir, repaired)
    for name, table in read_star(spark, repaired).tables().items():
        warehouse_tables.load_table(table, database, name)
    warehouse_tables.create_tables(spark, database)
    return warehouse_tables.describe_tables(spark, database)


def star_version_changes(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """What ``repair_star`` changes in the stored star, row by row.

    Both versions and, as ``changes_<table>``, every change with its new values are written below
    ``target_dir``. Raises if the changes don't turn the older version into the newer one.
    """
    from functools import reduce

    from salesmart.plans import version_changes, warehouse
    from salesmart.schemas import STAR_PRIMARY_KEYS
    from salesmart.session import fresh_folder
    from salesmart.sources.tables import table_path

    target_dir = target_dir or fresh_folder(spark, "star-versions")
    older_dir, newer_dir = f"{target_dir}/older", f"{target_dir}/newer"
    for name, table in read_star(spark, tables_dir).tables().items():
        table.write.parquet(table_path(older_dir, name))
    repair_star(spark, older_dir, newer_dir)
    older, newer, found = read_star(spark, older_dir).tables(), read_star(spark, newer_dir).tables(), []
    for name, key in STAR_PRIMARY_KEYS.items():
        path = table_path(target_dir, f"changes_{name}")
        version_changes.row_changes(older[name], newer[name], key).write.parquet(path)
        changes = spark.read.parquet(path)
        warehouse.assert_same_rows(version_changes.apply_changes(older[name], changes, key), newer[name])
        found.append(changes.select(F.lit(name).alias("table_name"), "row_key", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, found)


def duplicate_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import quality

    return quality.duplicate_facts(read_star(spark, tables_dir).sales)


def kpi_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import quality

    return quality.kpi_consistency_check(read_star(spark, tables_dir))


def region_attribution_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import quality

    columns = ["customer_id", "region", "sales"]
    return quality.region_attribution_gap(feed.valid_lines(*read_feed(spark, tables_dir), columns=columns))


def write_partitioned_fact(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Store the fact partitioned by order year and return the folder read back."""
    from salesmart.plans import warehouse
    from salesmart.session import fresh_folder

    target = target or fresh_folder(spark, "partitioned-fact")
    warehouse.write_partitioned_fact(read_star(spark, tables_dir).sales, target)
    return warehouse.read_partitioned_fact(spark, target)


def monthly_kpi_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report from the fact stored by order year, checked against the flat fact's."""
    from salesmart.plans import warehouse
    from salesmart.session import fresh_folder

    star = read_star(spark, tables_dir)
    target = fresh_folder(spark, "partitioned-fact")
    warehouse.write_partitioned_fact(star.sales, target)
    report = warehouse.monthly_kpi_by_partition(star, target)
    warehouse.assert_same_rows(report, reports.monthly_kpi(star))
    return report


def publish_kpi_reports(spark: SparkSession, tables_dir: str, database: str = "salesmart_reports") -> DataFrame:
    """Store the six KPI reports as lasting tables of ``database``; rows and revenue of each."""
    from salesmart.plans import warehouse

    return warehouse.publish_kpi_reports(read_star(spark, tables_dir), database)


def register_kpi_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import warehouse

    return warehouse.register_kpi_views(spark, read_star(spark, tables_dir))


def register_kpi_functions(spark: SparkSession, tables_dir: str, database: str = "salesmart_star") -> DataFrame:
    """Offer annual_kpi(year) and top_customers(n) to SQL clients over the stored star.

    Returns rows and revenue of calls from another session: every year of the calendar, and four numbers of customers.
    """
    from salesmart.plans import sql_functions

    sql_functions.show_stored_star(spark, tables_dir, database)
    sql_functions.register_kpi_functions(spark, database)
    years = spark.table(f"`{database}`.dw_date").select("year").distinct().orderBy("year").collect()
    calls = [("annual_kpi", r.year) for r in years] + [("top_customers", n) for n in (0, 1, 10, 1000)]
    return sql_functions.call_counts(spark, calls)


def store_fact_for_lookups(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the fact so that a date, customer, product or order is found without reading it all; sample lookups."""
    from salesmart.plans import lookup_layout
    from salesmart.session import fresh_folder

    sales = read_star(spark, tables_dir).sales
    target = target or fresh_folder(spark, "fact-for-lookups")
    lookup_layout.store_for_lookups(sales, target)
    return lookup_layout.measured_lookups(sales, target)


# Approximate dashboard reports


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import approx

    lines = feed.valid_lines(*read_feed(spark, tables_dir), columns=["order_date", "customer_id"])
    return approx.approx_monthly_customers(lines)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import approx

    lines = feed.valid_lines(*read_feed(spark, tables_dir), columns=["product_id", "sales"])
    return approx.approx_top_products(lines)


def order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salesmart.plans import approx

    star = read_star(spark, tables_dir)
    return approx.order_value_percentiles(star.sales.join(star.customer, "customer_key"))
