"""Reading real landing files and running the streams over made-up landing folders."""

import datetime as dt
import json
import random
import tempfile
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from pricelake.operators import history, latest, moves
from pricelake.operators.offers import conform
from pricelake.sources import csv_feed, snapshots
from pricelake.streaming import price_stream, snapshot_stream

from .conftest import rows_of


def _scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="pricelake-files-"))


def test_csv_file_with_quotes_and_missing_columns(spark):
    folder = _scratch()
    # A made-up offline feed: doubled quotes inside a quoted cell, no category or brand column.
    (folder / "feed.csv").write_text(
        'external_id,name,price,currency,availability,source\n'
        '007,"Monitor 27"" IPS",12990.50,,no,\n'
        'A1,  Kettle  ,12 990,RUB,1,shop\n'
        'A2,Mug,990,rub, TRUE ,shop\n', encoding="utf-8")
    accepted, rejected = csv_feed.split_lines(csv_feed.read_csv_feed(spark, str(folder)))
    got = rows_of(accepted)
    assert got == sorted([
        ("007", 'Monitor 27" IPS', "", "", "offline_csv", 12990.5, "RUB", False, None),
        ("A2", "Mug", "", "", "shop", 990.0, "rub", True, None),
    ], key=repr)
    assert [r.reason for r in rejected.collect()] == ["price is not a plain number"]


def _envelope(source, when, records, status="success"):
    return {"source": source, "collected_at": when, "status": status, "records_count": len(records),
            "records": records}


def _record(ext, name, price, source="shop", currency=None):
    return {"external_id": ext, "name": name, "category": "c", "brand": "b", "source": source,
            "price": price, "currency": currency, "availability": None, "url": None}


def test_snapshot_files_both_layouts(spark):
    root = _scratch()
    (root / "shop").mkdir()
    # Made-up collector files: one indented document, one single-line document, one without records.
    (root / "shop" / "a.json").write_text(json.dumps(_envelope("shop", "2024-01-01T06:00:00+00:00", [
        _record("1", "Kettle", 100.0), _record("2", "Mug", 5.5, currency="usd")]), indent=2), encoding="utf-8")
    (root / "shop" / "b.json").write_text(json.dumps(_envelope("shop", "2024-01-02T06:00:00.123456+00:00", [
        _record("1", "Kettle", 110.0)])), encoding="utf-8")
    (root / "shop" / "c.json").write_text(json.dumps({"source": "shop", "collected_at": None,
                                                      "status": "error"}), encoding="utf-8")
    files = snapshots.read_snapshot_files(spark, str(root))
    recs = conform(snapshots.scan_records(files)).collect()
    assert sorted((r.external_id, r.price, r.currency, r.availability) for r in recs) == [
        ("1", 100.0, "RUB", True), ("1", 110.0, "RUB", True), ("2", 5.5, "usd", True)]
    log = {Path(r.file_path).name: (r.status, r.records_count) for r in snapshots.ingestion_log(files).collect()}
    assert log == {"a.json": ("success", 2), "b.json": ("success", 1), "c.json": ("error", 0)}


def test_written_snapshots_read_back(spark):
    offers = spark.createDataFrame(
        [(f"e{i}", f"n{i}", "c", "b", "shop" if i % 3 else None, float(i), "RUB", True, None) for i in range(25)],
        "external_id string, name string, category string, brand string, source string, price double, "
        "currency string, availability boolean, url string")
    root = str(_scratch())
    snapshots.write_snapshots(offers, root, "2024-01-01T00:00:00+00:00", max_records=4)
    files = snapshots.read_snapshot_files(spark, root)
    assert files.filter(F.col("records_count") > 4).count() == 0
    assert rows_of(snapshots.scan_records(files).select(*offers.columns)) == rows_of(offers)


PRICE_SCHEMA = ("price_id long, product_id long, price decimal(12,2), price_rub decimal(12,2), currency string, "
                "collected_at timestamp, availability boolean, raw_payload string")


def _made_up_prices(n, seed=5):
    rnd = random.Random(seed)
    rows = []
    for pid in range(1, n + 1):
        prod = 1 if rnd.random() < 0.3 else rnd.randint(2, 9)
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 6))  # late rows included
        rub = None if rnd.random() < 0.05 else D(rnd.choice([100, 90, 130, 0, 101])).quantize(D("0.01"))
        rows.append((pid, prod, rub or D("1.00"), rub, "RUB", ts, rnd.random() < 0.8, None))
    return rows


def test_price_stream_with_restart(spark):
    rows = _made_up_prices(300)
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    root = _scratch()
    landing = root / "landing"
    for i, lo in enumerate(range(0, 300, 50)):
        df.filter((F.col("price_id") > lo) & (F.col("price_id") <= lo + 50)).coalesce(1).write.parquet(
            str(landing / f"chunk-{i:02d}"))
        if i == 2:  # a stop after three files, then a restart from the checkpoint
            src = price_stream.read_price_files(spark, f"{landing}/*")
            price_stream.start_price_stream(spark, src, str(root / "state"), keep_history=True,
                                            raise_moves=True, buckets=4).awaitTermination()
    src = price_stream.read_price_files(spark, f"{landing}/*")
    price_stream.start_price_stream(spark, src, str(root / "state"), keep_history=True,
                                    raise_moves=True, buckets=4).awaitTermination()
    state = price_stream.PriceStreamState(spark, str(root / "state"), buckets=4)
    want_latest = latest.latest_observation(df).select(*price_stream.LATEST_COLUMNS)
    assert rows_of(state.latest().select(*price_stream.LATEST_COLUMNS)) == rows_of(want_latest)
    assert rows_of(state.history()) == rows_of(history.daily_rollup(df).select(*history.HISTORY_COLUMNS))
    assert rows_of(state.moves()) == rows_of(moves.price_moves(df))


def test_snapshot_json_stream_matches_one_pass(spark):
    root = _scratch()
    landing = root / "landing"
    landing.mkdir()
    days = ["2024-01-01T06:00:00+00:00", "2024-01-02T06:00:00.5+00:00", "2024-01-01T06:00:00+00:00"]
    for i, when in enumerate(days):  # the third file repeats the first run with other prices: a late copy
        recs = [_record(str(k), f"Item {k}", 100.0 + i * 10 + k) for k in range(4)]
        (landing / f"shop_{i}.json").write_text(json.dumps(_envelope("shop", when, recs)), encoding="utf-8")
    rates = spark.createDataFrame([("RUB", 1.0), ("USD", 0.01)], "currency string, rate double")
    products_seed = root / "seed"
    spark.createDataFrame([], "product_id long, external_id string, name string, category string, brand string, "
                              "source string, created_at timestamp, updated_at timestamp").write.parquet(
        str(products_seed / "products.parquet"))
    src = snapshot_stream.read_snapshot_file_stream(spark, str(landing), files_per_batch=1)
    snapshot_stream.start_snapshot_load_stream(spark, src, str(root / "state"), rates,
                                               seed_dir=str(products_seed)).awaitTermination()
    got = snapshot_stream.read_observations(spark, str(root / "state")).collect()
    assert len(got) == 8
    first_day = sorted(float(r.price) for r in got if r.collected_at.day == 1)
    # The file with the greatest name supplies the values of a repeated key.
    assert first_day == [120.0, 121.0, 122.0, 123.0]
    log = snapshot_stream.read_ingestion_log(spark, str(root / "state")).count()
    assert log == 3
    state = snapshot_stream.SnapshotLoadState(spark, str(root / "state"), None, None)
    ids = state.products.read()
    assert ids.count() == 4 and ids.select("product_id").distinct().count() == 4
    obs = state.observations().join(ids.select("product_id", "external_id", "source"), ["external_id", "source"])
    want = history.daily_rollup(obs).select(*history.HISTORY_COLUMNS)
    assert rows_of(state.wh.read_history().select(*history.HISTORY_COLUMNS)) == rows_of(want)


def test_price_stream_replays_a_failed_batch_once(spark, monkeypatch):
    rows = _made_up_prices(200, seed=9)
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    root = _scratch()
    landing = root / "landing"
    for i, lo in enumerate(range(0, 200, 50)):
        df.filter((F.col("price_id") > lo) & (F.col("price_id") <= lo + 50)).coalesce(1).write.parquet(
            str(landing / f"chunk-{i:02d}"))
    real_update = price_stream.PriceStreamState.update_latest
    calls = {"n": 0}

    def failing_update(self, batch_rows):
        calls["n"] += 1
        if calls["n"] == 2:  # the second batch dies after writing its moves
            raise RuntimeError("simulated failure")
        return real_update(self, batch_rows)

    monkeypatch.setattr(price_stream.PriceStreamState, "update_latest", failing_update)
    src = price_stream.read_price_files(spark, f"{landing}/*")
    q = price_stream.start_price_stream(spark, src, str(root / "state"), raise_moves=True, buckets=4)
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert calls["n"] == 2
    monkeypatch.setattr(price_stream.PriceStreamState, "update_latest", real_update)
    src = price_stream.read_price_files(spark, f"{landing}/*")
    price_stream.start_price_stream(spark, src, str(root / "state"), raise_moves=True,
                                    buckets=4).awaitTermination()
    state = price_stream.PriceStreamState(spark, str(root / "state"), buckets=4)
    assert rows_of(state.moves()) == rows_of(moves.price_moves(df))
    assert rows_of(state.latest()) == rows_of(latest.latest_observation(df).select(*price_stream.LATEST_COLUMNS))
