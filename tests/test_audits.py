import re

import pytest
from pyspark.sql import functions as F

from pricelake import session
from pricelake.operators.sql import reference_sql
from pricelake.plans import analytics, audits

from .conftest import assert_same, duck, rows_of

JOBS = [
    (analytics.stock_outages, "stock_outages"),
    (analytics.price_move_followers, "price_move_followers"),
    (audits.load_reconciliation, "load_reconciliation"),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[s for _, s in JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    found = job(spark, data_dir)
    assert found.count() > 0
    assert_same(found, duck(data_dir), reference_sql(sql))


def _normalized(name):
    text = re.sub(r"\s+", " ", name.strip().lower())
    return re.sub(r"[^\w \-]", "", text).title()


def _versions(spark, data_dir):
    """The versions by a plain loop over each product's records."""
    newest = {}
    for file in spark.read.parquet(f"{data_dir}/offer_snapshots.parquet").withColumn("at", F.expr("try_cast(collected_at AS timestamp)")).collect():
        for pos, r in enumerate(file.records or []):
            if None not in (r, file.at) and None not in (r.external_id, r.source, r.name):
                place = (r.external_id, r.source), file.at
                newest[place] = max(newest.get(place, ("",)), (file.raw_file, pos, r), key=lambda x: x[:2])
    found, last = [], {}
    for (key, at), (_, _, r) in sorted(newest.items(), key=lambda x: x[0]):
        state = (_normalized(r.name), *[(v or "").strip(" ").lower() for v in (r.category, r.brand)])
        if last.get(key) != state:
            if key in last:
                found[-1][3] = at
            found.append([*key, at, None, r.name, r.category, r.brand])
            last[key] = state
    return sorted(map(tuple, found), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_versions_match_a_plain_loop_in_any_order_of_files(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = _versions(spark, data_dir)
    assert rows_of(audits.product_versions(spark, data_dir)) == want and want
    files = spark.read.parquet(f"{data_dir}/offer_snapshots.parquet").withColumn("part", F.pmod(F.hash("raw_file"), F.lit(3)))
    path = session.new_run_dir(spark, "test-versions")
    for part in [2, 0, 1, 0]:  # late files, and one load repeated
        found = audits.add_versions(spark, files.filter(F.col("part") == part), path)
    assert rows_of(found) == want


def test_values_that_return_start_a_version_and_case_does_not(spark):
    record = "struct<external_id:string,name:string,category:string,brand:string,source:string,price:double,currency:string,availability:boolean,url:string>"
    offer = lambda name, brand: [("1", name, None, brand, "s", 1.0, None, None, None)]
    files = spark.createDataFrame([
        ("a", "2024-01-01T00:00:00Z", offer("Lamp", None)), ("b", "2024-01-02T00:00:00Z", offer(" LAMP ", "")),
        ("c", "2024-01-03T00:00:00Z", offer("Lamp", "X")), ("d", "2024-01-04T00:00:00Z", offer("lamp", None)),
        ("e", None, offer("Lost", None)), ("f", "2024-01-05T00:00:00Z", None),
    ], f"raw_file string, collected_at string, records array<{record}>")
    found = audits.add_versions(spark, files, session.new_run_dir(spark, "test-versions")).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.name, r.brand) for r in found] == [(1, 3, "Lamp", None), (3, 4, "Lamp", "X"), (4, None, "lamp", None)]
    assert audits.add_versions(spark, files.limit(0), session.new_run_dir(spark, "test-versions")).count() == 0
