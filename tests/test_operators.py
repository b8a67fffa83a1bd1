"""The building blocks against brute-force answers on small built rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from salesmart.operators import first_rows, number_rows, take_once


def test_number_rows_matches_a_sort(spark):
    rnd = random.Random(7)
    rows = [(b, r) for b in (3, 1, 2) for r in rnd.sample(range(1, 500), 40)]
    df = spark.createDataFrame(rows, "batch long, row int").repartition(5)
    # Tiny buckets force many buckets per batch, as a huge file would.
    got = number_rows(df, ["batch", "row"], "n", bucket_rows=7).collect()
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert {(r.batch, r.row): r.n for r in got} == expected


def test_number_rows_restarts_within_groups(spark):
    rows = [("a", 1, 10), ("a", 1, 2), ("b", 5, 1), ("a", 0, 99), ("b", 2, 3), ("", 1, 1), ("", 1, 0)]
    df = spark.createDataFrame(rows, "g string, b long, r int")
    got = number_rows(df, ["b", "r"], "n", within=["g"], bucket_rows=2).collect()
    assert {(r.g, r.b, r.r): r.n for r in got} == {
        ("a", 0, 99): 1, ("a", 1, 2): 2, ("a", 1, 10): 3,
        ("b", 2, 3): 1, ("b", 5, 1): 2,
        ("", 1, 0): 1, ("", 1, 1): 2,
    }


def test_number_rows_is_independent_of_partitioning(spark):
    df = spark.range(1000).select((F.col("id") % 4).alias("b"), (F.col("id") * 7 % 1000).cast("int").alias("r"))
    one = number_rows(df.coalesce(1), ["b", "r"], "n", bucket_rows=50).collect()
    many = number_rows(df.repartition(13), ["b", "r"], "n", bucket_rows=50).collect()
    assert sorted(one) == sorted(many)


def test_first_rows_keeps_whole_first_row_with_nulls(spark):
    rows = [("c1", 2, 5, "late", "x"), ("c1", 1, 9, None, "first"), ("c2", 1, 1, "only", None), ("c1", 1, 10, "n", "y")]
    df = spark.createDataFrame(rows, "k string, b long, r int, v1 string, v2 string")
    got = {r.k: (r.b, r.r, r.v1, r.v2) for r in first_rows(df, ["k"], ["b", "r"], ["v1", "v2"]).collect()}
    assert got == {"c1": (1, 9, None, "first"), "c2": (1, 1, "only", None)}


def test_first_rows_by_one_number_need_no_sort_of_all_rows(spark):
    rows = [("c1", 9, "late"), ("c1", 2, None), ("c1", 3, "late"), ("c2", 5, "only"), ("c1", 4, None)]
    df = spark.createDataFrame(rows, "k string, n long, v string")
    firsts = first_rows(df, ["k"], ["n"], ["v"])
    plan = firsts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[k#\d+, v#\d+\], functions=\[partial_min\(n", plan)
    assert sorted(map(tuple, firsts.collect())) == [("c1", 2, None), ("c2", 5, "only")]


def test_take_once_collapses_repeated_landings(spark):
    rows = [("f", 1, "a"), ("f", 1, "a"), ("f", 2, "b"), ("g", 1, "a")]
    df = spark.createDataFrame(rows, "source_file string, source_row int, v string")
    assert sorted(take_once(df, ["v"]).collect()) == sorted(set(rows))
