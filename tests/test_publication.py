"""Published names switch together, outlive a failed run and are there for other sessions."""

from __future__ import annotations

import uuid

import pytest

from salesmart.plans.publication import Publication


@pytest.fixture()
def database():
    return f"published_{uuid.uuid4().hex[:8]}"


def rows(spark, database, name):
    return [tuple(r) for r in spark.newSession().table(f"{database}.{name}").orderBy("n").collect()]


def publish(spark, database, n):
    new = Publication(spark, database, "pair")
    new.save("first", spark.range(n).selectExpr("id as n"))
    new.save("second", spark.range(n).selectExpr("id as n", "'x' as mark"))
    return new


def test_names_show_the_latest_published_version(spark, database):
    publish(spark, database, 2).publish()
    assert rows(spark, database, "first") == [(0,), (1,)]
    publish(spark, database, 1).publish()
    assert rows(spark, database, "first") == [(0,)]
    assert rows(spark, database, "second") == [(0, "x")]


def test_a_version_that_was_not_published_stays_unseen(spark, database):
    publish(spark, database, 2).publish()
    publish(spark, database, 5)
    assert len(rows(spark, database, "first")) == len(rows(spark, database, "second")) == 2


def test_an_empty_table_is_published_as_such(spark, database):
    publish(spark, database, 2).publish()
    publish(spark, database, 0).publish()
    assert rows(spark, database, "first") == rows(spark, database, "second") == []
