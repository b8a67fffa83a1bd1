"""A manifest row counts in one load state, or in none."""

import datetime as dt

from salesmart.plans.feed_audit import extract_backlog


def test_a_landed_file_of_another_status_is_left_out(spark):
    day, now = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("a", "LOADED", now), ("b", "FAILED", None), ("c", None, now), ("d", None, None), ("e", "HELD", now), ("f", "HELD", None)]
    files = spark.createDataFrame(
        [(*r, 5, day) for r in rows],
        "file_name string, status string, landed_at timestamp, declared_rows int, extract_date date",
    )
    lines = spark.createDataFrame([("a", 1), ("a", 1), ("e", 1)], "source_file string, source_row int")
    found = {r.state: (r.files, r.landed_rows) for r in extract_backlog(files, lines).collect()}
    assert found == {"loaded": (1, 1), "failed": (1, 0), "pending": (1, 0), "not_landed": (2, 0)}
