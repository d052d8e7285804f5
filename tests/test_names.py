import pytest
from pricelake.operators import names
from pricelake.plans import collection

from .conftest import rows_of

PRODUCT = "product_id long, external_id string, name string, category string, source string"


def _key(name):
    return "".join(c for c in (name or "").lower() if c.isalpha() or c.isdecimal())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_page_offers_match_a_plain_search(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = collection.resolve_page_offers(spark, data_dir)
    assert found.columns == ["page_id", "idx", "source", "name", "product_id"]
    stored = spark.read.parquet(f"{data_dir}/products.parquet").collect()
    offers = collection.page_offer_extraction(spark, data_dir).collect()
    want = []
    for o in offers:
        if o.source == "polka":
            fits = [(0, -p.product_id) for p in stored if p.source == o.source and None is not o.external_id == p.external_id]
        else:
            fits = [(len(k), -p.product_id) for p in stored if p.source == o.source and (k := _key(p.name)) and _key(o.name).startswith(k)]
        want.append((o.page_id, o.idx, o.source, o.name, -max(fits)[1] if fits else None))
    assert rows_of(found) == sorted(want, key=repr)
    assert any(w[-1] for w in want)


def test_longest_name_and_smallest_id_win(spark):
    products = spark.createDataFrame([
        (5, "a", "Lamp X", None, "s"), (3, "b", "lamp-x!", None, "s"), (1, "c", "Lamp", None, "s"), (2, "d", "Lamp X", None, "other"),
        (7, "e", "---", None, "s"), (8, "7", "Any", None, "polka"), (9, None, None, None, "s")], PRODUCT)
    offers = spark.createDataFrame([
        (1, "s", "1", "LAMP X, 10 %"), (2, "s", "a", "Lam"), (3, "s", "a", None), (4, "polka", "7", "Lamp"), (5, "polka", None, "Any"), (6, "s", "a", "lamp y"),
    ], "idx int, source string, external_id string, name string")
    found = {r.idx: r.product_id for r in names.resolve_offers(offers, products).collect()}
    assert found == {1: 3, 2: None, 3: None, 4: 8, 5: None, 6: 1}
    assert names.resolve_offers(offers, products.limit(0)).filter("product_id is not null").isEmpty()


def test_own_category_has_no_say(spark):
    rows = [(1, "a", "red lamp", "Light", "s"), (2, "b", "blue lamp", "light", "s"), (3, "c", "oak desk", "desks", "s"), (4, "d", "pine desk", "desks", "s"),
            (5, "e", "old desk", "Unknown", "s"), (6, "f", None, None, "s")]
    first = {r.product_id: r for r in names.suggest_categories(spark.createDataFrame(rows, PRODUCT)).collect()}
    assert [first[k].suggested_category for k in range(1, 7)] == ["light", "light", "desks", "desks", "desks", "desks"]
    for k in range(4):
        for other in ["desks", "light", "rare", None]:
            changed = [r[:3] + (other,) + r[4:] if i == k else r for i, r in enumerate(rows)]
            again = {r.product_id: r for r in names.suggest_categories(spark.createDataFrame(changed, PRODUCT)).collect()}
            assert again[k + 1].suggested_category == first[k + 1].suggested_category
    tied = [(1, "a", None, "b", "s"), (2, "b", None, "b", "s"), (3, "c", None, "c", "s"), (4, "d", None, "c", "s"), (5, "e", None, "c", "s")]
    assert [r.suggested_category for r in names.suggest_categories(spark.createDataFrame(tied, PRODUCT)).orderBy("product_id").collect()] == [*"ccbbb"]
    alone = names.suggest_categories(spark.createDataFrame(rows[:1], PRODUCT)).first()
    assert alone.suggested_category is None and alone.confidence is None
    assert names.suggest_categories(spark.createDataFrame([], PRODUCT)).isEmpty()
