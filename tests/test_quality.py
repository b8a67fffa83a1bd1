"""Planted faults are counted by the constraint check; orphans and copies are found."""

from __future__ import annotations

from pyspark.sql import functions as F
from salesmart.sources import read_feed
from salesmart.plans import feed, star_build
from salesmart.sources.tables import Star


def _built_star(spark, tables_dir):
    ingested = feed.ingest_order_extract(*read_feed(spark, tables_dir))
    c = star_build.build_dim_customer(ingested)
    p = star_build.build_dim_product(ingested)
    m = star_build.build_dim_shipment(ingested)
    return Star(
        star_build.build_dim_date(ingested), c, p, m, star_build.build_fact_sales(ingested, c, p, m)
    )


def test_means_and_margins_are_rounded_once(spark):
    """A quotient just below a half rounds down, however wide the summed type is."""
    from decimal import Decimal

    from salesmart.functions import mean, percent, round_half_up

    rows = spark.createDataFrame([(Decimal("1004999.98"), Decimal("300000000.00"), 3_000_000)], "a decimal(38,2), b decimal(38,2), n long")
    got = rows.select(round_half_up(percent(rows.a, rows.b)), round_half_up(mean(rows.a, rows.n))).first()
    assert tuple(got) == (0.33, 0.33)
