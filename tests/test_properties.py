"""Property tests: results ignore row order and partitioning and agree with brute force."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelake.operators import changes, history

SCHEMA = ("price_id long, product_id long, price decimal(12,2), price_rub decimal(12,2), currency string, "
          "collected_at timestamp, availability boolean, raw_payload string")

cents = st.one_of(st.none(), st.integers(min_value=0, max_value=10_000_000).map(lambda c: Decimal(c) / 100))
row = st.tuples(
    st.integers(min_value=1, max_value=4),                     # product id: few, so keys repeat
    st.integers(min_value=0, max_value=72),                    # hour offset: same-time readings occur
    cents,
    st.one_of(st.none(), st.booleans()),
)
rows_strategy = st.lists(row, min_size=1, max_size=40)


def _frame(spark, rows, parts, reverse):
    base = dt.datetime(2024, 3, 1)
    data = [(i + 1, p, c or Decimal("1.00"), c, "RUB", base + dt.timedelta(hours=h), a, None)
            for i, (p, h, c, a) in enumerate(rows)]
    if reverse:
        data = data[::-1]
    return spark.createDataFrame(data, SCHEMA).repartition(parts), data


def _brute_rollup(data):
    groups = {}
    for pid, prod, _, rub, _, ts, avail, _ in data:
        groups.setdefault((prod, ts.date()), []).append((rub, avail))
    out = []
    for (prod, day), vals in groups.items():
        known = [v for v, _ in vals if v is not None]
        avg = None
        if known:
            avg = (sum(known) / len(known)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        status = "in_stock" if any(a for _, a in vals) else "out_of_stock"
        out.append((prod, day, min(known) if known else None, max(known) if known else None, avg,
                    status, len(vals)))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5), reverse=st.booleans())
def test_rollup_is_order_free_and_exact(spark, rows, parts, reverse):
    df, data = _frame(spark, rows, parts, reverse)
    got = sorted((tuple(r) for r in history.daily_rollup(df).select(*history.HISTORY_COLUMNS).collect()), key=repr)
    assert got == _brute_rollup(data)


def _brute_changes(data):
    per = {}
    for pid, prod, _, rub, _, ts, _, _ in data:
        per.setdefault(prod, []).append((ts, pid, rub))
    out = {}
    for prod, obs in per.items():
        obs.sort(reverse=True)
        if len(obs) < 2 or obs[0][2] is None or obs[1][2] is None:
            continue
        latest, prev = obs[0][2], obs[1][2]
        pct = None
        if prev != 0:
            pct = (Decimal(100) * (latest - prev) / prev).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out[prod] = (latest, prev, latest - prev, pct)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5), reverse=st.booleans())
def test_changes_match_brute_force(spark, rows, parts, reverse):
    df, data = _frame(spark, rows, parts, reverse)
    products = spark.createDataFrame([(p, f"e{p}", "n", "c", "b", "s") for p in range(1, 5)],
                                     "product_id long, external_id string, name string, category string, "
                                     "brand string, source string")
    got = {r.product_id: (r.price_latest, r.price_prev, r.price_delta, r.change_pct)
           for r in changes.price_changes(df, products).collect()}
    assert got == _brute_changes(data)


PRODUCT_SCHEMA = ("product_id long, external_id string, name string, category string, brand string, "
                  "source string, created_at timestamp, updated_at timestamp")
INCOMING_SCHEMA = "external_id string, source string, name string, category string, brand string"
keys = st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.sampled_from(["s1", "s2"]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(existing=st.lists(keys, max_size=6, unique=True), incoming=st.lists(keys, min_size=1, max_size=6, unique=True),
       parts=st.integers(min_value=1, max_value=4))
def test_upsert_twice_equals_once(spark, existing, incoming, parts):
    from pricelake.operators import loading

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 5, 30)
    ex = spark.createDataFrame([(i + 1, e, f"old {i}", "c", "b", s, t0, t0) for i, (e, s) in enumerate(existing)],
                               PRODUCT_SCHEMA)
    inc = loading.product_rows(
        spark.createDataFrame([(e, s, f"new {e}", None, "B") for e, s in incoming], INCOMING_SCHEMA))
    once = loading.upsert_products(ex, inc, t1).select(*loading.PRODUCT_COLUMNS)
    twice = loading.upsert_products(once, inc.repartition(parts), t1).select(*loading.PRODUCT_COLUMNS)
    a = sorted((tuple(r) for r in once.collect()), key=repr)
    b = sorted((tuple(r) for r in twice.collect()), key=repr)
    assert a == b
    assert len(a) == len(set(existing) | set(incoming))
    kept = {(e, s) for e, s in existing}
    for r in once.collect():
        if (r.external_id, r.source) in set(incoming):
            assert r.name == f"new {r.external_id}" and r.category == "" and r.updated_at == t1
            assert (r.created_at == t0) == ((r.external_id, r.source) in kept)
