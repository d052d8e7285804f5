"""Repairs of the observations, forecast errors and suggested links against reference SQL."""

import re

import pytest
from pyspark.sql import functions as F

from pricelake.functions.text import normalize_name
from pricelake.operators import history, shops
from pricelake.operators.sql import reference_sql
from pricelake.plans import analytics

from .conftest import assert_same, duck, rows_of

both = pytest.mark.parametrize("which", ["sf001", "odd"])


def _history_is_current(wh, days):
    stored = wh.read_history().select(*history.HISTORY_COLUMNS)
    assert rows_of(stored) == rows_of(history.daily_rollup(wh.read("prices")).filter(F.col("history_date").isin(days)))


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("least", [0.5, 0.2])
def test_suggested_links(spark, request, which, least):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    names = spark.read.parquet(f"{data_dir}/products.parquet").select("product_id", normalize_name(F.col("name")).alias("name_normalized")).toPandas()
    con.register("names", names)
    found = analytics.suggest_item_links(spark, data_dir, least)
    assert found.count() > 0 or least == 0.5
    assert_same(found, con, reference_sql("suggest_item_links").replace(">= 0.5", f">= {least}"))


def test_equal_names_are_linked(spark):
    """Made-up products: equal words in any order, a tie, another category, and names without words."""
    products = spark.createDataFrame([
        (1, "b", "Phone X 10", "tech"), (2, "c", "phone 10 x", "Tech "), (3, "a", "x phone 10 10", "tech"), (4, "a", "phone x 10", "toys"),
        (5, "a", "!!", "tech"), (6, "b", "!!", "tech"), (7, "b", "phone x", "tech"), (8, "a", None, None),
    ], "product_id long, source string, name string, category string")
    links = spark.createDataFrame([(1, 10), (2, 20), (6, 30), (99, 40)], "product_id long, item_id long")
    found = {tuple(r) for r in shops.suggest_item_links(products, links).collect()}
    assert found == {(3, 10, 1, 1.0), (7, 20, 2, 2 / 3)}


def test_less_similar_names_are_found_after_very_similar_ones(spark):
    """Made-up products: one with a very similar name, one with a less similar name only, and the smallest id on a tie."""
    products = spark.createDataFrame([
        (1, "a", "one two three four five", "tech"), (2, "b", "one two three four", "tech"), (3, "c", "one two three four five six", "tech"),
        (4, "b", "one two seven eight", "tech"), (5, "a", "seven eight nine", "tech"), (6, "c", "two seven eight nine ten", "tech"),
        (7, "d", "seven eight nine two eleven", "tech"), (8, "a", "one two three four six", "tech"),
    ], "product_id long, source string, name string, category string")
    links = spark.createDataFrame([(2, 20), (3, 30), (4, 40), (6, 60), (7, 70)], "product_id long, item_id long")
    found = {tuple(r) for r in shops.suggest_item_links(products, links).collect()}
    assert found == {(1, 30, 3, 5 / 6), (5, 60, 6, 3 / 5), (8, 30, 3, 5 / 6)}


def test_pairs_of_names_are_reduced_without_a_sort(spark, sf001):
    """A task's memory follows the names it reads, not the pairs it compares."""
    plan = analytics.suggest_item_links(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
    joins = [i for i, line in enumerate(plan) if re.search(r"Join \[.*our_size", line)]
    assert joins
    for i in joins:
        assert "SortMergeJoin" in plan[i]
        assert "HashAggregate" in next(line for line in reversed(plan[:i]) if "Aggregate" in line)
