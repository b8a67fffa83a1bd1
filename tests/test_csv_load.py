"""Loading CSV records into a stored star."""

from __future__ import annotations

import pytest

from salesmart.plans import csv_files, csv_load
from salesmart.schemas import LINE_LENGTHS, LINE_REQUIRED
from salesmart.sources import read_table
from salesmart.sources.tables import table_path

DIMENSIONS = {
    "dw_customer": ("customer_id", "customer_key", "new_customer"),
    "dw_product": ("product_id", "product_key", "new_product"),
    "dw_shipment": ("ship_mode", "shipment_key", "new_mode"),
}


def _copy_star(spark, tables_dir, target):
    for name in [*DIMENSIONS, "dw_sales"]:
        read_table(spark, tables_dir, name).write.parquet(table_path(target, name))
    return target


def _records(spark, tables_dir):
    return csv_files.parse_records(read_table(spark, tables_dir, "csv_records"))


def _stored(spark, warehouse):
    return {name: sorted(read_table(spark, warehouse, name).collect(), key=str) for name in [*DIMENSIONS, "dw_sales"]}


def test_every_valid_record_gives_one_fact(spark, tables_dir, scratch):
    warehouse = _copy_star(spark, tables_dir, f"{scratch}/wh")
    before = _stored(spark, warehouse)
    records = {r.record_id: r for r in _records(spark, tables_dir).collect()}

    def valid(r):
        filled = r.error is None and all(r[c] is not None for c in LINE_REQUIRED)
        return filled and all(r[c] is None or len(r[c]) <= n for c, n in LINE_LENGTHS.items())

    facts = csv_load.load_records(spark, _records(spark, tables_dir), warehouse).collect()
    assert sorted(f.record_id for f in facts) == sorted(i for i, r in records.items() if valid(r))
    refused = spark.read.parquet(table_path(warehouse, "refused_records")).collect()
    assert sorted(r.record_id for r in refused) == sorted(i for i, r in records.items() if not valid(r))
    assert all(r.reasons for r in refused)

    after = _stored(spark, warehouse)
    for table, (natural, key, flag) in DIMENSIONS.items():
        old, first = {}, {}
        for row in before[table]:
            old[row[natural]] = min(row[key], old.get(row[natural], row[key]))
        for f in sorted(facts, key=lambda f: f.record_id):
            assert f[flag] == (f[natural] not in old)
            first.setdefault(f[natural], f)
            assert f[key] == old.get(f[natural], first[f[natural]][key])
        added = {row[natural]: row for row in set(after[table]) - set(before[table])}
        assert set(added) == set(first) - set(old) and len(after[table]) == len(before[table]) + len(added)
        for name, row in added.items():
            assert row[key] == first[name][key] > max(r[key] for r in before[table])
            source = records[first[name].record_id]
            assert all(row[c] == source[c] for c in row.asDict() if c != key)
    top = max(r.sale_id for r in before["dw_sales"])
    assert len({f.sale_id for f in facts}) == len(facts) and min(f.sale_id for f in facts) > top
    for f in facts:
        source = records[f.record_id]
        assert f.order_date_key == int(source.order_date.strftime("%Y%m%d"))
        assert f.ship_days == (source.ship_date - source.order_date).days
        assert all(f[c] == source[c] for c in ("order_id", "quantity", "unit_price", "discount", "sales", "profit"))
    assert len(after["dw_sales"]) == len(before["dw_sales"]) + len(facts)

    assert csv_load.load_records(spark, _records(spark, tables_dir), warehouse).isEmpty()
    assert _stored(spark, warehouse) == after


@pytest.mark.parametrize("writes", [0, 1, 3, 4])
def test_a_stopped_load_ends_as_a_clean_one(spark, odd, scratch, monkeypatch, writes):
    clean, stopped = _copy_star(spark, odd, f"{scratch}/clean"), _copy_star(spark, odd, f"{scratch}/stopped")
    want = csv_load.load_records(spark, _records(spark, odd), clean).collect()
    append, done = csv_load._append_absent, []

    def stop_later(*arguments):
        if len(done) == writes:
            raise RuntimeError("stopped")
        done.append(append(*arguments))

    with monkeypatch.context() as patched:
        patched.setattr(csv_load, "_append_absent", stop_later)
        with pytest.raises(RuntimeError):
            csv_load.load_records(spark, _records(spark, odd), stopped)
    found = csv_load.load_records(spark, _records(spark, odd), stopped).collect()
    assert sorted(found, key=str) == sorted(want, key=str)
    assert _stored(spark, stopped) == _stored(spark, clean)
