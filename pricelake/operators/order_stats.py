"""Exact order statistics of an integer column without sorting or collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BUCKETS = 4096


def kth_smallest(df: DataFrame, col: str, k: int, buckets: int = HISTOGRAM_BUCKETS) -> int:
    """The ``k``-th smallest value (1-based) of an integer column, nulls ignored.

    Each pass counts the values per equal-width range of the current
    interval (one aggregation, at most ``buckets`` counts reach the driver)
    and keeps only the range holding rank ``k``; the interval shrinks by a
    factor of ``buckets`` per pass, so 64-bit values need a handful of passes.
    """
    values = df.select(F.col(col).cast("long").alias("v")).filter(F.col("v").isNotNull())
    lo, hi, n = values.agg(F.min("v"), F.max("v"), F.count(F.lit(1))).first()
    if not n or k < 1 or k > n:
        raise ValueError(f"rank {k} outside 1..{n}")
    below = 0  # values smaller than lo
    while lo < hi:
        width = (hi - lo) // buckets + 1
        window = values.filter(F.col("v").between(lo, hi))
        # Offsets in decimal arithmetic: a 64-bit difference can overflow a long.
        offset = F.col("v").cast("decimal(21,0)") - F.lit(lo).cast("decimal(21,0)")
        counts = sorted(
            (int(r[0]), int(r[1]))
            for r in window.groupBy(F.floor(offset / F.lit(width)).alias("b")).count().collect()
        )
        for b, c in counts:
            if below + c >= k:
                lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                break
            below += c
        else:
            raise RuntimeError("rank not found: the column changed while it was being read")
        if width == 1:
            break
    return int(lo)


def lower_median(df: DataFrame, col: str) -> int:
    """The median of a column of distinct integers, for splitting rows "up to the median".

    For an even count the median lies strictly between the two middle
    values, so the rows up to it are the rows up to the lower middle value.
    """
    n = df.filter(F.col(col).isNotNull()).count()
    return kth_smallest(df, col, (n + 1) // 2)
