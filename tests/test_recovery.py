"""Tables after failed writes, late files, large amounts and damaged pages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelake import session
from pricelake.functions import html
from pricelake.operators import currency, offers
from pricelake.operators.loading import number_observations, price_loadable
from pricelake.plans import loading
from pricelake.streaming.ledger import read_batches, write_batch


def test_large_amounts_convert(spark):
    rates = spark.createDataFrame([("USD", 0.011), ("RUB", 1.0), ("EUR", 0.01)], "currency string, rate double")
    rows = spark.createDataFrame([(5e9, "USD"), (2.675, "RUB")], "price double, currency string")
    for found in (currency.convert_to_rub(rows, rates), currency.convert_cross_rate(rows, rates, "EUR")):
        got = {r.currency: r.price_converted for r in found.collect()}
        assert abs(got["USD"] - 5e9 / 0.011) < 0.01 and got["RUB"] == 2.675


def test_rouble_price_that_does_not_fit_is_rejected(spark):
    rows = spark.createDataFrame([("a", "s", 5e9, 4.5e11), ("b", "s", 5.0, 450.0), ("c", "s", 5.0, None)], "name string, source string, price double, price_rub double")
    assert [r[0] for r in rows.filter(price_loadable(rows)).select("name").collect()] == ["b", "c"]


def test_finished_batch_survives_a_replay(spark):
    path = session.new_run_dir(spark, "test-replay")
    write_batch(spark.range(3), path, 0)
    write_batch(spark.range(0), path, 0)
    assert read_batches(spark, path).count() == 3


def test_new_observations_are_numbered_above_the_stored_ones(spark):
    ids = [r.price_id for r in number_observations(spark.range(100).repartition(4), 41).collect()]
    assert min(ids) == 42 and len(set(ids)) == 100


def test_second_run_continues_the_first(spark, sf001):
    path = session.new_run_dir(spark, "test-lasting")
    first = loading.load_staging(spark, sf001, warehouse=path).first()
    second = loading.load_staging(spark, sf001, warehouse=path).first()
    assert first.prices_appended > 0 and second.prices_appended == 0 and second.products_inserted == 0


def test_damaged_pages_are_read_as_far_as_they_go():
    # Pages made up for the test.
    card = lambda inner: f'<div data-nm-id="1"><span class="goods-name">{inner}'
    name = lambda page: html.extract(page, html.PRODUCT_CARDS)[0][2]
    assert name(card("Foo</sp")) == "Foo"
    assert name(card("Чехол < 5 см</span>")) == "Чехол < 5 см"
    assert name(card("<b>" * 5000 + "deep")) == "deep"


def test_time_without_a_date_is_none(spark):
    rows = spark.createDataFrame([("10:30",), ("2024-05-01T10:30:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(offers.parse_iso_time(F.col("t"))).collect()] == [True, False]
