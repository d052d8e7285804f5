import math

import pytest

from pricelake.operators.sql import reference_sql
from pricelake.plans import analytics, movers

from .conftest import assert_same, duck, duck_rows, rows_of

EXACT = [
    (analytics.daily_price_rollup, "daily_price_rollup"),
    (analytics.price_trends, "price_trends"),
    (analytics.category_avg_prices, "category_avg_prices"),
    (analytics.stg_prices, "stg_prices"),
    (analytics.stg_products, "stg_products"),
    (analytics.daily_category_prices, "daily_category_prices"),
    (analytics.product_facets, "product_facets"),
    (analytics.filter_products, "filter_products"),
    (analytics.latest_prices, "latest_prices"),
    (analytics.current_prices, "current_prices"),
    (analytics.price_history_series, "price_history_series"),
    (analytics.duplicate_observations, "duplicate_observations"),
    (analytics.constraint_violations, "constraint_violations"),
    (movers.price_alerts, "price_alerts"),
    (movers.price_alerts_top50, "price_alerts_top50"),
    (movers.price_drop_leaders, "price_drop_leaders"),
]


def test_drop_leaders_order(spark, sf01):
    got = [r.product_id for r in movers.price_drop_leaders(spark, sf01).collect()]
    want = [r[0] for r in duck(sf01).execute(reference_sql("price_drop_leaders")).fetchall()]
    assert got == want


def test_category_avg_order_nulls_first(spark, odd):
    got = [r.avg_price_rub for r in analytics.category_avg_prices(spark, odd).collect()]
    nulls = [v is None for v in got]
    assert nulls == sorted(nulls, reverse=True)
    rest = [v for v in got if v is not None]
    assert rest == sorted(rest, reverse=True)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_forecast_close_to_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r[0], r[1]): r[2] for r in analytics.price_forecast(spark, data_dir).collect()}
    want = {(r[0], r[1]): r[2] for r in duck(data_dir).execute(reference_sql("price_forecast")).fetchall()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-6), (k, got[k], v)


def test_selected_forecast_is_one_product(spark, sf01):
    rows = analytics.forecast_selected_product(spark, sf01).collect()
    assert [r.t for r in rows] == list(range(rows[0].t, rows[0].t + 7))
    full = {(r[0], r[1]): r[2] for r in analytics.price_forecast(spark, sf01).collect()}
    for r in rows:
        assert math.isclose(full[(r.product_id, r.t)], r.predicted_price, rel_tol=1e-9)


def _approx_ok(est, exact):
    if exact <= 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def test_approx_counts_within_bounds(spark, sf01):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in analytics.category_avg_prices(spark, sf01).collect()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in analytics.approx_category_product_counts(spark, sf01).collect()}
    assert exact.keys() == got.keys()
    for k, (avg, n) in exact.items():
        assert got[k][0] == avg and _approx_ok(got[k][1], n)


def test_approx_daily_active(spark, sf01):
    con = duck(sf01)
    want = duck_rows(con, """
        SELECT CAST(timezone('UTC', p.collected_at) AS DATE), d.source, count(*), count(DISTINCT p.product_id)
        FROM prices p JOIN products d USING (product_id) GROUP BY 1, 2""")
    got = rows_of(analytics.approx_daily_active_products(spark, sf01))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and _approx_ok(g[3], w[3])


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(analytics.stale_products, "stale_products"),
                                     (analytics.collector_daily_health, "collector_daily_health")])
def test_monitoring_queries(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), reference_sql(sql))
