import math

import pytest
from pyspark.sql import functions as F

from pricelake import session
from pricelake.operators.sql import reference_sql
from pricelake.plans import loading, maintenance, updates

from .conftest import duck, duck_rows, rows_of


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_forecast_revisions_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = rows_of(updates.forecast_revisions(spark, data_dir))
    want = duck_rows(duck(data_dir), reference_sql("forecast_revisions"))
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and all((a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-4)) for a, b in zip(g[2:], w[2:]))


def test_forecasts_go_on_from_the_stored_lines(spark, sf001):
    path = session.new_run_dir(spark, "test-forecasts")
    ids = sorted(r[0] for r in spark.read.parquet(f"{sf001}/prices.parquet").select("price_id").collect())
    updates.forecast_revisions(spark, sf001, cutoff=ids[len(ids) // 3], warehouse=path)
    # Nothing arrived since: the stored lines are those of all observations already.
    again = updates.forecast_revisions(spark, sf001, cutoff=ids[len(ids) // 2], warehouse=path)
    assert again.count() > 0 and again.filter(F.abs(F.col("old_prediction") - F.col("new_prediction")) > 1e-6).isEmpty()


def test_names_are_found_again(spark, sf001):
    path = session.new_run_dir(spark, "test-names")
    maintenance.build_marts(spark, sf001, warehouse=path)
    rows = spark.table("mart_price_trends").count()
    spark.sql("DROP TABLE mart_price_trends")
    assert "mart_price_trends" in maintenance.open_warehouse(spark, path, sf001)
    assert spark.table("mart_price_trends").count() == rows > 0 and spark.table("stg_products").count() > 0


def test_no_run_before_anything_landed(spark, sf001):
    import datetime as dt

    got = loading.catch_up_runs(spark, sf001, [dt.datetime(2020, 1, 1)])
    assert [r[2] for r in got.collect()] == [0, 0, 0, 0]
