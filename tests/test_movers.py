from pricelake.operators.sql import reference_sql
from pricelake.plans import movers

from .conftest import assert_same, duck


def test_price_changes_match_sql(spark, sf01):
    assert_same(movers.price_changes(spark, sf01), duck(sf01), reference_sql("price_changes"))


def test_price_changes_odd_rows(spark, odd):
    assert_same(movers.price_changes(spark, odd), duck(odd), reference_sql("price_changes"))


def test_leaders_match_sql(spark, sf01):
    got = [r.product_id for r in movers.price_change_leaders(spark, sf01).collect()]
    sql = reference_sql("price_change_leaders")
    want = [r[0] for r in duck(sf01).execute(sql).fetchall()]
    assert got == want and len(got) == 10
