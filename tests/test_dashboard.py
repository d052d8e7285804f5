import json

from pricelake.plans import analytics, dashboard, publish

from .conftest import rows_of


def test_panels_match_the_single_queries(spark, sf01):
    got = dashboard.dashboard_panels(spark, sf01).collect()
    by_panel = {}
    for r in got:
        by_panel.setdefault(r.panel, []).append(json.loads(r.row))
    assert set(by_panel) == {"facets", "current_prices", "price_history", "movers", "category_averages", "forecast"}
    cur = analytics.current_prices(spark, sf01, source="polka", category="Смартфоны")
    assert sorted(p["product_id"] for p in by_panel["current_prices"]) == sorted(r.product_id for r in cur.collect())
    hist = analytics.price_history_series(spark, sf01, source="polka", category="Смартфоны")
    assert len(by_panel["price_history"]) == hist.count()
    assert len(by_panel["facets"]) == analytics.product_facets(spark, sf01).count()
    assert len(by_panel["movers"]) == 10
    assert len(by_panel["forecast"]) in (0, 7)


def test_filters_all_choice_disables(spark, sf01):
    every = analytics.filter_products(spark, sf01, source="Все", brand=None, category="Все")
    assert every.count() == spark.read.parquet(f"{sf01}/products.parquet").count()


def test_warehouse_catalogue(spark, sf001):
    got = {r.name: (r.kind, r.rows) for r in publish.warehouse_tables(spark, sf001).collect()}
    assert got["prices"] == ("table", spark.read.parquet(f"{sf001}/prices.parquet").count())
    assert got["stg_prices"][0] == "view" and got["mart_price_trends"][0] == "table"
    assert rows_of(spark.table("prices").drop("collected_date")) == rows_of(
        spark.read.parquet(f"{sf001}/prices.parquet"))
