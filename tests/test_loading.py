import datetime as dt
from pricelake.plans import loading
from pricelake.plans.raw_layer import write_staging
from pricelake.sources.tables import read_table

from .conftest import duck, rows_of

LOAD_TIME = dt.datetime(2024, 5, 30)


def _staged(spark, data_dir, wh):
    return write_staging(wh, read_table(spark, data_dir, "offer_snapshots"),
                         read_table(spark, data_dir, "rate_responses"))


def test_upsert_keeps_ids_and_creation(spark, odd):
    got = loading.upsert_products(spark, odd)
    con = duck(odd)
    # The odd tables hold two products with a null external_id at one shop,
    # so rows are compared by product id.
    before = {r[0]: r for r in con.execute("SELECT * FROM products").fetchall()}
    after = {r.product_id: r for r in got.collect()}
    assert len(after) == got.count()
    for pid, old in before.items():
        new = after[pid]
        assert (new.external_id, new.source) == (old[1], old[5])
        assert new.created_at == (old[6].replace(tzinfo=None) if old[6] else None)
    old_keys = {(r[1], r[5]) for r in before.values()}
    for pid, row in after.items():
        if pid not in before:
            assert (row.external_id, row.source) not in old_keys
            assert row.created_at == LOAD_TIME and row.updated_at == LOAD_TIME
            assert row.category is not None and row.brand is not None


def test_append_skips_stored_observations(spark, odd):
    appended = loading.append_prices(spark, odd)
    con = duck(odd)
    stored = {(r[0], r[1].replace(tzinfo=None)) for r in con.execute(
        "SELECT product_id, collected_at FROM prices").fetchall()}
    rows = appended.collect()
    assert rows and not [r for r in rows if (r.product_id, r.collected_at) in stored]
    assert appended.select("price_id").distinct().count() == len(rows)


def test_batch_run_report(spark, sf001):
    got = [tuple(r) for r in loading.batch_refresh_run(spark, sf001).collect()]
    assert [s for s, _ in got] == ["staged", "loaded", "history", "alerts"]
    assert all(n >= 0 for _, n in got)


def test_cycle_from_collection(spark, sf001):
    got = dict(tuple(r) for r in loading.collect_and_refresh(spark, sf001).collect())
    assert list(got) == ["collected", "staged", "loaded", "history", "alerts"]
    assert got["collected"] >= got["staged"] >= got["loaded"] > 0
    assert got["history"] > 0
