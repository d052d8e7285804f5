import datetime as dt
import random
from decimal import Decimal

import pytest

from pricelake.operators import moves


def _brute_force(rows, threshold=15):
    # Sequential replay in price_id order, the definition of a move.
    current = {}
    out = []
    for pid, prod, ts, rub in sorted(rows, key=lambda r: r[0]):
        cur = current.get(prod)
        if cur is None or (ts, pid) > (cur[1], cur[0]):
            if cur is not None and rub is not None and cur[2] is not None and cur[2] != 0:
                pct = (Decimal(100) * (rub - cur[2]) / cur[2]).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
                if abs(pct) >= threshold:
                    out.append((pid, prod, cur[0], cur[2], rub, pct))
            current[prod] = (pid, ts, rub)
    return sorted(out)


def _random_rows(n, products, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for pid in range(1, n + 1):
        prod = 1 if rnd.random() < 0.35 else rnd.randint(2, products)  # one hot product
        ts = base + dt.timedelta(hours=rnd.randint(0, 200))  # late rows and equal times occur
        rub = None if rnd.random() < 0.05 else Decimal(rnd.choice([0, 100, 105, 120, 90, 80])) + Decimal("0.00")
        rows.append((pid * 7, prod, ts, rub))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_moves_match_sequential_replay(spark, seed, monkeypatch):
    monkeypatch.setattr(moves, "BLOCK_IDS", 50)  # many blocks per product
    rows = _random_rows(600, 12, seed)
    df = spark.createDataFrame(rows, "price_id long, product_id long, collected_at timestamp, price_rub decimal(12,2)")
    got = sorted(tuple(r) for r in moves.price_moves(df).collect())
    assert got == _brute_force(rows)


def test_moves_with_state_split_anywhere(spark, monkeypatch):
    monkeypatch.setattr(moves, "BLOCK_IDS", 40)
    rows = _random_rows(400, 8, 3)
    schema = "price_id long, product_id long, collected_at timestamp, price_rub decimal(12,2)"
    cut = 150 * 7
    first = spark.createDataFrame([r for r in rows if r[0] <= cut], schema)
    second = spark.createDataFrame([r for r in rows if r[0] > cut], schema)
    state = moves.merge_latest(None, first, ["price_rub"])
    got = sorted(tuple(r) for r in moves.price_moves(first).unionByName(moves.price_moves(second, state)).collect())
    assert got == _brute_force(rows)
