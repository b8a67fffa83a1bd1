"""Changes between two star versions, and customers linked by spelling, name and place."""

from __future__ import annotations

import compare
from salesmart import jobs
from salesmart.plans import customer_links, version_changes
from salesmart.schemas import STAR_PRIMARY_KEYS
from salesmart.sources import read_star


def test_changes_match_expected_sql(spark, tables_dir, scratch):
    found = jobs.star_version_changes(spark, tables_dir, scratch)
    duck, parts = compare.duck(tables_dir), []
    for name, table in read_star(spark, tables_dir).tables().items():
        duck.execute(f"CREATE VIEW new_{name} AS SELECT * FROM read_parquet('{scratch}/newer/{name}.parquet/*.parquet')")
        key = STAR_PRIMARY_KEYS[name]
        others = [c for c in table.columns if c != key]
        distinct = [f"o.{c} IS DISTINCT FROM n.{c}" for c in others]
        names = ", ".join(f"CASE WHEN {d} THEN '{c}' END" for d, c in zip(distinct, others, strict=True))
        parts.append(
            version_changes.ROW_CHANGES_SQL.format(
                name=name, key=key, names=names, differs=" OR ".join(distinct), older=name, newer=f"new_{name}"
            )
        )
    compare.assert_same(found, duck, "\nUNION ALL ".join(parts))
    assert found.select("change").distinct().count() >= 2


def test_swapped_versions_swap_inserted_and_deleted(spark):
    older = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 2)], "k long, x string, y int")
    newer = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, None, None)], "k long, x string, y int")
    there = {r.row_key: (r.change, r.changed_columns) for r in version_changes.row_changes(older, newer, "k").collect()}
    back = {r.row_key: (r.change, r.changed_columns) for r in version_changes.row_changes(newer, older, "k").collect()}
    assert there == {2: ("changed", "x,y"), 3: ("deleted", None), 4: ("inserted", None)}
    assert back == {2: ("changed", "x,y"), 3: ("inserted", None), 4: ("deleted", None)}
    assert version_changes.row_changes(older, older, "k").count() == 0


def groups(lines):
    """Customer groups by comparing all pairs of lines."""
    norm = lambda s: (s or "").strip(" ").lower()
    one_space = lambda s: " ".join(x for x in s.split(" ") if x)
    ids = sorted({r[0] for r in lines})
    group = {i: i for i in ids}
    keys = {}
    for i, name, city, state in lines:
        place = (one_space(norm(name)), norm(city), norm(state))
        for key in [("id", norm(i))] + ([place] if all(place) else []):
            keys.setdefault(key, set()).add(i)
    changed = True
    while changed:
        changed = False
        for members in keys.values():
            low = min(group[i] for i in members)
            for i in members:
                changed |= group[i] != low
                group[i] = low
    return group


def test_links_match_plain_grouping(spark, tables_dir, scratch):
    found = jobs.link_customers(spark, tables_dir, scratch).collect()
    lines = spark.read.parquet(f"{scratch}/lines.parquet").select("customer_id", "customer_name", "city", "state")
    want = groups([tuple(r) for r in lines.distinct().collect()])
    assert {r.customer_id: r.group_id for r in found} == want
    assert sum(r.lines for r in found) == lines.count()
    sizes = {g: sum(x == g for x in want.values()) for g in set(want.values())}
    assert all(r.group_ids == sizes[r.group_id] for r in found)
    quality = spark.read.parquet(f"{scratch}/link_quality.parquet").collect()
    assert len(quality) == 1 and quality[0].recall > 0.3 and quality[0].precision > 0.3


def test_made_up_spellings(spark):
    rows = [("A1", "Ann  Lee", "York", "N"), (" a1", "X", None, "N"), ("B2", " ann lee ", "YORK", "n"), ("C3", "Ann Lee", " ", "N"), ("D4", "Ánn Lee", "York", "N")]
    lines = spark.createDataFrame([(*r, 1) for r in rows], "customer_id string, customer_name string, city string, state string, sales int")
    keys = customer_links.link_keys(lines)
    found = {r.customer_id: (r.group_id, r.group_ids) for r in customer_links.link_customers(lines, keys).collect()}
    assert found == {"A1": (" a1", 3), " a1": (" a1", 3), "B2": (" a1", 3), "C3": ("C3", 1), "D4": ("D4", 1)}
    assert tuple(customer_links.link_quality(keys).first()) == (0.0, 0.0)
