import random

import pytest

from pricelake.operators import order_stats


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kth_smallest_matches_sorting(spark, seed):
    rnd = random.Random(seed)
    values = rnd.sample(range(-10**12, 10**12), 500) + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    ordered = sorted(v for v in values if v is not None)
    for k in (1, 2, 250, 499, 500):
        assert order_stats.kth_smallest(df, "x", k, buckets=16) == ordered[k - 1]


def test_lower_median_even_and_odd(spark):
    even = spark.createDataFrame([(v,) for v in [7, 1, 9, 4]], "x long")
    odd = spark.createDataFrame([(v,) for v in [7, 1, 9, 4, 100]], "x long")
    assert order_stats.lower_median(even, "x") == 4
    assert order_stats.lower_median(odd, "x") == 7


def test_rank_out_of_range(spark):
    with pytest.raises(ValueError):
        order_stats.kth_smallest(spark.createDataFrame([(1,)], "x long"), "x", 2)
