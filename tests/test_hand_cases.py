"""Small hand-made observation sets with known answers, covering nulls, zero
prices, gaps between days, same-day readings and rounding ties."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from pricelake.functions.money import cents_from_double, money_avg
from pricelake.operators import changes, currency, dimension, forecast, history
from pricelake.operators.outbox import with_messages

PRICES = "price_id long, product_id long, price decimal(12,2), price_rub decimal(12,2), currency string, " \
         "collected_at timestamp, availability boolean, raw_payload string"


def t(day, hour):
    return dt.datetime(2024, 1, day, hour)


ROWS = [
    (1, 1, D("100.00"), D("100.00"), "RUB", t(1, 6), True),
    (2, 1, D("100.01"), D("100.01"), "RUB", t(1, 18), False),
    (3, 1, D("110.00"), D("110.00"), "RUB", t(2, 6), False),
    (4, 1, D("130.00"), D("130.00"), "RUB", t(4, 6), True),
    (5, 2, D("200.00"), D("200.00"), "RUB", t(1, 6), True),
    (6, 2, D("170.00"), D("170.00"), "RUB", t(2, 6), True),
    (7, 3, D("0.00"), D("0.00"), "RUB", t(1, 6), True),
    (8, 3, D("50.00"), D("50.00"), "RUB", t(2, 6), True),
    (9, 4, D("75.00"), D("75.00"), "RUB", t(1, 6), True),
    (10, 5, D("100.00"), D("100.00"), "RUB", t(1, 6), True),
    (11, 5, D("90.00"), None, "rub", t(2, 6), True),
]


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame([(*r, None) for r in ROWS], PRICES)


@pytest.fixture(scope="module")
def products(spark):
    rows = [(i, f"e{i}", "Kettle" if i == 1 else f"P{i}", "c", "b", "shop", None, None) for i in range(1, 6)]
    return spark.createDataFrame(rows, "product_id long, external_id string, name string, category string, "
                                       "brand string, source string, created_at timestamp, updated_at timestamp")


def test_rollup(prices):
    got = {(r.product_id, r.history_date.day): r for r in history.daily_rollup(prices).collect()}
    p1 = got[(1, 1)]
    assert (p1.min_price, p1.max_price, p1.avg_price, p1.availability_status, p1.observations_count) == (
        D("100.00"), D("100.01"), D("100.01"), "in_stock", 2)
    assert got[(1, 2)].availability_status == "out_of_stock"
    p5 = got[(5, 2)]
    assert (p5.min_price, p5.max_price, p5.avg_price, p5.observations_count) == (None, None, None, 1)


def test_trends_span_gaps(prices):
    rows = history.price_trends(history.daily_rollup(prices)).filter("product_id = 1").orderBy("history_date")
    assert [r.avg_price_day_over_day for r in rows.collect()] == [None, D("9.99"), D("20.00")]


def test_changes_and_leaders(prices, products):
    ch = changes.price_changes(prices, products)
    got = [(r.product_id, r.price_delta, r.change_pct) for r in changes.change_leaders(ch, 10).collect()]
    assert got == [(1, D("20.00"), D("18.18")), (2, D("-30.00"), D("-15.00")), (3, D("50.00"), None)]
    down = [r.product_id for r in changes.change_leaders(ch, 10, "down").collect()]
    assert down == [2, 1, 3]


def test_alerts_inclusive_bound(prices, products):
    ch = changes.price_changes(prices, products)
    got = {(r.product_id, r.direction) for r in changes.price_alerts(ch, 15).collect()}
    assert got == {(1, "up"), (2, "down")}
    top1 = {r.product_id for r in changes.price_alerts(ch, 15, candidate_limit=1).collect()}
    assert top1 == {1}


def test_alert_text(prices, products):
    ch = changes.price_changes(prices, products)
    msg = with_messages(changes.price_alerts(ch, 15)).filter("product_id = 1").first().message
    assert msg == "Цена выросла на 18.2%\nKettle (shop)\nБыло: 110.0 ₽ → Сейчас: 130.0 ₽"


def test_stg_prices_fills_rouble_price(prices):
    row = dimension.stg_prices(prices).filter("price_id = 11").first()
    assert (row.price_rub, row.currency, row.collected_date) == (D("90.00"), "RUB", dt.date(2024, 1, 2))


def test_forecast_line(prices):
    got = forecast.linear_forecast(history.daily_rollup(prices)).orderBy("product_id", "t").collect()
    assert {r.product_id for r in got} == {1}
    assert [r.t for r in got] == list(range(4, 11))
    # Points (0, 100.01), (1, 110), (3, 130): least-squares line through them.
    xs, ys = [0, 1, 3], [100.01, 110.0, 130.0]
    mx, my = sum(xs) / 3, sum(ys) / 3
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    for r in got:
        assert r.predicted_price == pytest.approx(my + b * (r.t - mx), rel=1e-12)


def test_forecast_rejects_empty_horizon(prices):
    with pytest.raises(ValueError):
        forecast.linear_forecast(history.daily_rollup(prices), 0)


def test_money_avg_ties_and_large_groups(spark):
    # 10,000 rows of 1.01 and 10,001 of 1.00 average to 1.004950..., which is 1.00.
    df = spark.createDataFrame([(D("1.01"),)] * 10000 + [(D("1.00"),)] * 10001, "p decimal(12,2)")
    assert df.agg(money_avg(F.sum("p"), F.count("p"))).first()[0] == D("1.00")
    tie = spark.createDataFrame([(D("0.01"),), (D("0.02"),)], "p decimal(12,2)")
    assert tie.agg(money_avg(F.sum("p"), F.count("p"))).first()[0] == D("0.02")
    neg = spark.createDataFrame([(D("-0.01"),), (D("-0.02"),)], "p decimal(12,2)")
    assert neg.agg(money_avg(F.sum("p"), F.count("p"))).first()[0] == D("-0.02")


def test_float_cents_like_python(spark):
    xs = [2.675, 1.005, 0.125, 0.375, -2.675, 1299.995, 0.005]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(cents_from_double(F.col("x"))).collect()]
    assert got == [D(str(round(x, 2))).quantize(D("0.01")) for x in xs]


CURRENCY_CASES = [
    # amount, currency, rates, loader result, cross-rate result (base EUR for the last)
    (10.0, "RUB", {"RUB": 1.0, "USD": 0.0125}, (10.0, False)),
    (10.0, "usd", {"RUB": 1.0, "USD": 0.0125}, (800.0, True)),
    (10.0, "GBP", {"RUB": 1.0, "USD": 0.0125}, (10.0, False)),
    (10.0, "USD", {"EUR": 1.0, "USD": 1.25, "RUB": 100.0}, (8.0, True)),
    (10.0, "USD", {"RUB": 1.0, "USD": 0.0}, (10.0, True)),
]


@pytest.mark.parametrize("amount,cur,rates,want", CURRENCY_CASES)
def test_loader_conversion(spark, amount, cur, rates, want):
    offers = spark.createDataFrame([(amount, cur)], "price double, currency string")
    rate_df = spark.createDataFrame(list(rates.items()), "currency string, rate double")
    got = currency.convert_to_rub(offers, rate_df, "RUB").first()
    assert (got.price_converted, got.fx_applied) == want


@pytest.mark.parametrize("amount,cur,rates,want", [
    (10.0, "USD", {"EUR": 1.0, "USD": 1.25, "RUB": 100.0}, (800.0, True)),
    (10.0, "USD", {"EUR": 1.0, "USD": 1.25}, (8.0, True)),
    (10.0, "EUR", {"EUR": 1.0, "RUB": 100.0}, (10.0, False)),
    (10.0, "USD", {"EUR": 1.0, "USD": 0.0, "RUB": 100.0}, (10.0, False)),
    (10.0, "RUB", {"EUR": 1.0, "RUB": 100.0}, (10.0, False)),
])
def test_cross_rate_conversion(spark, amount, cur, rates, want):
    offers = spark.createDataFrame([(amount, cur)], "price double, currency string")
    rate_df = spark.createDataFrame(list(rates.items()), "currency string, rate double")
    got = currency.convert_cross_rate(offers, rate_df, "EUR").first()
    assert (got.price_converted, got.fx_applied) == want
