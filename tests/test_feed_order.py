"""Dropping copies and numbering lines takes one shuffle, also where files share a batch or aren't listed."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans import customer_history, feed, incremental
from salesmart.schemas import TABLE_SCHEMAS


def _tables(spark, places):
    day = dt.date(2024, 1, 1)
    known = {"order_id": "o", "order_date": day, "ship_date": day, "ship_mode": "Air", "customer_id": "c", "product_id": "p", "quantity": 1}
    names = TABLE_SCHEMAS["order_lines"].names
    rows = [
        tuple(({**known, "source_file": f, "source_row": r} | ({"order_id": None} if bad else {})).get(c) for c in names)
        for f, r, bad in places
    ]
    lines = spark.createDataFrame(rows, TABLE_SCHEMAS["order_lines"]).withColumn("sales", F.lit(1).cast("decimal(12,2)"))
    files = [("late", 2, day, None, 1, None), ("early", 1, day, None, 1, None), ("twin", 1, day, None, 1, None)]
    return lines, spark.createDataFrame(files, TABLE_SCHEMAS["extract_files"])


def test_lines_are_numbered_once_in_feed_order(spark):
    far = feed.BUCKET_ROWS + 5
    places = [("late", 1, False), ("early", far, False), ("early", 2, True), ("early", 2, True), ("early", 3, False),
              ("twin", 3, False), ("twin", 3, False), ("late", 1, False), ("gone", 1, False), ("lost", 1, False)]
    lines, files = _tables(spark, places)
    placed = feed.placed_lines(lines, F.broadcast(files))
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert placed.count() == 7
    starts = feed.bucket_starts(placed)
    found = placed.where("valid").join(starts, ["batch_id", "bucket"]).select(
        (F.col("start") + F.col("place")).alias("n"), "source_file", "source_row"
    )
    assert sorted(map(tuple, found.collect())) == [(1, "early", 3), (2, "twin", 3), (3, "early", far), (4, "late", 1)]


def test_a_line_landed_twice_is_one_versioned_fact(spark):
    lines, files = _tables(spark, [("late", 1, False), ("late", 1, False), ("late", 2, False)])
    days = customer_history.customer_days(feed.valid_lines(lines, files))
    versions = customer_history.customer_versions(days)
    landed = feed.attach_batch(lines, files).where(feed.is_valid())
    facts = customer_history.versioned_facts(landed, days, versions).collect()
    assert sorted((r.customer_version_key, r.source_row) for r in facts) == [(1, 1), (1, 2)]


def test_stored_lines_are_numbered_without_moving_again(spark):
    lines, files = _tables(spark, [("late", 1, False), ("early", 7, False), ("early", 2, True), ("early", 3, False), ("early", 3, False)])
    stored = incremental.store_in_feed_order(spark, lines, files)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan
    found = sorted((r.feed_seq, r.source_file, r.source_row) for r in stored.collect())
    assert found == [(1, "early", 3), (2, "early", 7), (3, "late", 1)]
