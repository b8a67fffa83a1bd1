"""Finding repeated lines compares only lines that may be repeated."""

import datetime as dt

from salesmart import jobs
from salesmart.plans import feed_audit
from salesmart.schemas import TABLE_SCHEMAS
from salesmart.sources.tables import table_path


def _line(file, row, order, city="Rome"):
    values = {"source_file": file, "source_row": row, "extracted_at": dt.datetime(2024, 1, 1), "order_id": order, "city": city}
    return tuple(values.get(f.name) for f in TABLE_SCHEMAS["order_lines"])


def test_only_lines_that_may_be_repeated_are_compared_in_full(spark, scratch):
    rows = [
        *[_line("b", i, f"single-{i}") for i in range(20)],
        _line("b", 20, "again"), _line("a", 7, "again"), _line("c", 1, "again"), _line("c", 1, "again"),
        _line("a", 8, "again", None), _line("a", 9, None, "again"),
    ]
    lines = spark.createDataFrame(rows, TABLE_SCHEMAS["order_lines"])
    files = spark.createDataFrame(
        [(n, i, dt.date(2024, 1, 1), None, 1, None) for i, n in enumerate("ab")], TABLE_SCHEMAS["extract_files"]
    )
    compared = feed_audit.lines_with_hashes(lines, feed_audit.shared_hashes(lines)).collect()
    assert {(r.source_file, r.source_row) for r in compared} >= {("b", 20), ("a", 7), ("c", 1)}
    assert not [r for r in compared if (r.order_id or "").startswith("single")]
    lines.write.parquet(table_path(scratch, "order_lines"))
    files.write.parquet(table_path(scratch, "extract_files"))
    found = {tuple(r) for r in jobs.resent_lines(spark, scratch).collect()}
    assert found == {("b", 20, "a", 7, 2), ("c", 1, "a", 7, 3)}
