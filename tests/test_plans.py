"""Physical plan checks: the shapes that keep the jobs scalable."""

import datetime as dt

import pytest

from pricelake.operators import history
from pricelake.plans import analytics, movers, raw_layer
from pricelake.sources import pages


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [movers.price_changes, analytics.latest_prices, raw_layer.deduplicate_latest])
def test_rank_limit_before_shuffle(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rates_are_broadcast(spark, sf001):
    assert "BroadcastExchange" in plan_of(raw_layer.convert_currency(spark, sf001))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [
    movers.price_change_leaders, analytics.daily_price_rollup, analytics.category_avg_prices,
    analytics.daily_category_prices, analytics.price_forecast, analytics.constraint_violations,
    raw_layer.staging_table, raw_layer.normalize_names, raw_layer.csv_offers, raw_layer.fx_rates_parse,
])
def test_no_python_on_executors(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_only_page_parsing_runs_python(spark, sf001):
    page_rows = spark.read.parquet(f"{sf001}/market_pages.parquet")
    assert "MapInPandas" in plan_of(pages.extract_offers(page_rows))


def test_window_filter_reaches_scan(spark, sf001):
    plan = plan_of(analytics.category_avg_prices(spark, sf001))
    assert "GreaterThanOrEqual(collected_at" in plan


def test_day_layout_prunes_partitions(spark, sf001, tmp_path):
    out = str(tmp_path / "prices_by_day")
    (spark.read.parquet(f"{sf001}/prices.parquet").withColumn("collected_date", history.utc_day())
     .write.partitionBy("collected_date").parquet(out))
    df = history.rollup_days(spark.read.parquet(out), dt.date(2024, 5, 29), dt.date(2024, 5, 29))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(collected_date" in plan
    assert df.count() > 0
