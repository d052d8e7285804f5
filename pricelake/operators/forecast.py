"""Linear price forecast for every product at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_POINTS = 3


def linear_forecast(history: DataFrame, horizon: int = 7) -> DataFrame:
    """Least-squares line of daily ``avg_price`` against ``t``, extended ``horizon`` days.

    ``t`` counts calendar days from the product's first point, so gaps count.
    The fit is one aggregation per product (slope plus the means); with
    ``x`` the day number, the line through the means gives
    ``avg_y + slope * (first_x + t - avg_x)``, which is the fit on ``t``.
    Products with fewer than 3 non-null points give no rows.  Predictions
    are neither rounded nor clamped.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    points = history.filter(F.col("avg_price").isNotNull()).select(
        "product_id",
        F.unix_date(F.col("history_date")).cast("double").alias("x"),
        F.col("avg_price").cast("double").alias("y"),
    )
    fit = points.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.avg("y").alias("avg_y"),
        F.avg("x").alias("avg_x"),
        F.min("x").alias("first_x"),
        F.max("x").alias("last_x"),
    ).filter(F.col("n") >= MIN_POINTS)
    last_t = (F.col("last_x") - F.col("first_x")).cast("int")
    steps = fit.select(
        "product_id", "slope", "avg_y", "avg_x", "first_x",
        F.explode(F.sequence(last_t + 1, last_t + F.lit(horizon))).alias("t"),
    )
    return steps.select(
        "product_id",
        F.col("t").cast("int").alias("t"),
        (F.col("avg_y") + F.col("slope") * (F.col("first_x") + F.col("t") - F.col("avg_x"))).alias(
            "predicted_price"
        ),
    )


def backtest(history: DataFrame, horizon: int = 7) -> DataFrame:
    """How far the line misses, per day ahead, beside keeping the last price.

    Every point with at least two earlier ones is an origin: the line is fitted
    to the points up to it and compared with the prices of the next ``horizon``
    calendar days.  The fits are running aggregates over each product's days,
    so no point is joined with another.
    """
    points = history.filter(F.col("avg_price").isNotNull()).select(
        "product_id", F.unix_date("history_date").alias("day"), F.col("avg_price").cast("double").alias("y"))
    days = Window.partitionBy("product_id").orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    x = F.col("day").cast("double")
    origins = points.select(
        "day", "y", F.count("*").over(so_far).alias("n"), F.regr_slope("y", x).over(so_far).alias("slope"),
        F.avg("y").over(so_far).alias("avg_y"), F.avg(x).over(so_far).alias("avg_x"),
        F.collect_list(F.struct("day", "y")).over(days.rangeBetween(1, horizon)).alias("later"),
    ).filter(F.col("n") >= MIN_POINTS)
    tried = origins.select("*", F.explode("later").alias("actual"))
    miss = F.abs(F.col("avg_y") + F.col("slope") * (F.col("actual.day") - F.col("avg_x")) - F.col("actual.y"))
    return tried.select(
        (F.col("actual.day") - F.col("day")).alias("days_ahead"), miss.alias("miss"),
        F.abs(F.col("actual.y")).alias("size"), F.abs(F.col("y") - F.col("actual.y")).alias("naive"),
    ).groupBy("days_ahead").agg(
        F.count("*").alias("predictions"), F.avg("miss").alias("mae"),
        F.avg(F.when(F.col("size") != 0, 100 * F.col("miss") / F.col("size"))).alias("mape"), F.avg("naive").alias("naive_mae"))


LINE_SUMS = ["n", "x", "y", "xx", "xy"]


def line_sums(history: DataFrame, sign: int = 1) -> DataFrame:
    """What a least-squares line needs to know of each product's points, as whole numbers.

    ``x`` counts days, ``y`` cents.  Sums of new points can be added to stored
    ones, and with ``sign`` -1 those of replaced points taken off, without any
    rounding error piling up.
    """
    x, y = F.unix_date("history_date").cast("decimal(10,0)"), (F.col("avg_price") * 100).cast("decimal(14,0)")
    total = lambda c, name: (sign * F.sum(c)).cast("decimal(38,0)").alias(name)
    return history.filter("avg_price is not null").groupBy("product_id").agg(
        total(F.lit(1), "n"), total(x, "x"), total(y, "y"), total(x * x, "xx"), total(x * y, "xy"), F.max("history_date").alias("last_date"))


def add_sums(*parts: DataFrame) -> DataFrame:
    """The sums of several sets of points as those of one."""
    every = reduce(DataFrame.union, [p.select("product_id", *LINE_SUMS, "last_date") for p in parts])
    return every.groupBy("product_id").agg(
        *[F.sum(c).cast("decimal(38,0)").alias(c) for c in LINE_SUMS], F.max("last_date").alias("last_date"))


def line_value(sums: str, date: Column) -> Column:
    """Value on ``date`` of the line through the points in a struct of sums; null for fewer than 3 points."""
    n, x, y = (F.col(f"{sums}.{c}").cast("double") for c in ("n", "x", "y"))
    whole = lambda text: F.expr(text.replace("@", f"{sums}.")).cast("double")
    slope = whole("cast(@n as decimal(18,0)) * cast(@xy as decimal(20,0)) - cast(@x as decimal(18,0)) * cast(@y as decimal(20,0))") / whole(
        "cast(@n as decimal(18,0)) * cast(@xx as decimal(20,0)) - cast(@x as decimal(18,0)) * cast(@x as decimal(20,0))")
    at = F.unix_date(date).cast("double")
    return F.when(n >= MIN_POINTS, (y / n + slope * (at - x / n)) / 100)
