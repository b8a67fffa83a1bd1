"""The table functions give the reports' rows to other sessions, also after the tables changed."""

from __future__ import annotations

import uuid

import compare
from salesmart import jobs
from salesmart.plans import reports, sql_functions
from salesmart.sources import read_star


def test_calls_match_expected_sql(spark, tables_dir):
    compare.assert_same(
        jobs.register_kpi_functions(spark, tables_dir), compare.duck(tables_dir), sql_functions.REGISTER_KPI_FUNCTIONS_SQL
    )


def test_functions_give_the_reports_rows(spark, tables_dir):
    database = f"functions_{uuid.uuid4().hex[:8]}"
    sql_functions.show_stored_star(spark, tables_dir, database)
    sql_functions.register_kpi_functions(spark, database, home=database)
    client = spark.newSession()
    client.sql(f"USE {database}")
    star = read_star(spark, tables_dir)
    for year in (2024, 1999):
        found = client.sql(f"SELECT * FROM annual_kpi({year})")
        assert found.columns == reports.annual_kpi(star, year).columns
        assert found.collect() == reports.annual_kpi(star, year).collect()
    wanted = reports.top_customers(star, 25)
    found = client.sql("SELECT * FROM top_customers(25)")
    assert found.columns == wanted.columns and sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
    assert client.sql("SELECT * FROM top_customers(-1)").count() == 0


def test_a_refresh_reaches_the_functions(spark, sf001, odd):
    database = f"functions_{uuid.uuid4().hex[:8]}"
    sql_functions.show_stored_star(spark, sf001, database)
    sql_functions.register_kpi_functions(spark, database, home=database)
    sql_functions.show_stored_star(spark, odd, database)
    found = sql_functions.call_counts(spark, [("annual_kpi", 2024)], home=database).first()
    assert float(found.revenue) == reports.annual_kpi(read_star(spark, odd), 2024).first().total_revenue
