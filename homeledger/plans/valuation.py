"""What homes are worth: prices of comparable sales, and lasting changes of a neighborhood's price level."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import global_positions, running_sum
from ..operators.range_select import kth_in_ranges
from ..sources.store import staged
from ..sources.tables import open_tables

AS_OF = dt.date(2025, 7, 1)
SIZE = "decimal(30,6)"


# --------------------------------------------------------------------------- comparable_sales

GROUP = ["neighborhood_id", "bedrooms"]


def comparable_sales(homes: DataFrame, sales: DataFrame, as_of: dt.date = AS_OF, months: int = 12, most: int = 500) -> DataFrame:
    """What similar homes sold for in the last ``months``, beside each home's asking price.

    Similar homes have the same neighborhood and bedrooms and an area within a fifth of the home's own.
    A home meets the sales of its neighborhood and bedrooms as one list. Where they are more than
    ``most``, its comparable sales are looked up instead (see ``sales_in_crowds``).
    """
    valued = homes.where(F.col("neighborhood_id").isNotNull() & F.col("bedrooms").isNotNull() & (F.col("area_sqft") > 0)).select(
        "property_id", "price", *GROUP, "area_sqft")
    size = F.col("area_sqft").cast(SIZE)
    recent = sales.where((F.col("amount") > 0) & (F.col("date") >= F.add_months(F.lit(as_of), -months)) & (F.col("date") < as_of))
    sold = staged(recent.join(valued, "property_id").select(
        *GROUP, (5 * size).alias("_size"), "property_id", "transaction_id", "amount"), "recent-sales")
    crowds = staged(sold.groupBy(*GROUP).count().where(F.col("count") > most).select(*GROUP), "crowds")
    lists = sold.join(crowds, GROUP, "left_anti").groupBy(*GROUP).agg(
        F.sort_array(F.collect_list(F.struct("amount", "_size", F.col("property_id").alias("home")))).alias("_sales"))
    similar = F.filter("_sales", lambda s: s["_size"].between(4 * size, 6 * size) & ~s["home"].eqNullSafe(F.col("property_id")))
    found = valued.join(lists, GROUP).select("property_id", "price", F.transform(similar, lambda s: s["amount"]).alias("_amounts")).where(
        F.size("_amounts") > 0)
    n = F.size("_amounts")
    values = found.select("property_id", "price", n.cast("long").alias("comps"), F.get("_amounts", F.lit(0)).alias("low_amount"),
                          F.get("_amounts", F.ceil(n / 2).cast("int") - 1).alias("median_amount"), F.get("_amounts", n - 1).alias("high_amount"))
    if not crowds.isEmpty():
        values = values.unionByName(sales_in_crowds(valued.join(crowds, GROUP, "left_semi"), sold.join(crowds, GROUP, "left_semi")))
    return values.withColumn("price_ratio", F.col("price") / F.col("median_amount"))


def sales_in_crowds(valued: DataFrame, sold: DataFrame) -> DataFrame:
    """The comparable sales of homes in neighborhoods with very many.

    All sales stand in one order by neighborhood, bedrooms and area, in which a home's comparable sales are a range of places,
    less the home's own sales. Homes that ask for the same range are answered once. Ranges are
    looked up, never gathered (see ``range_select``), so a crowded neighborhood needs no task of its own.
    """
    group, size = GROUP, F.col("area_sqft").cast(SIZE)
    n_sales = sold.count()
    # Only homes with sales of their own need a range of their own.
    seller = sold.select("property_id").distinct().withColumn("_sold", F.lit(True))
    asking = staged(valued.join(seller, "property_id", "left").select(
        "property_id", "price", *group, "area_sqft", F.when(F.col("_sold"), F.col("property_id")).alias("_own")), "valued-homes")
    ranges = staged(asking.select(*group, "area_sqft", "_own").distinct().withColumn(
        "query", F.monotonically_increasing_id()), "asked-ranges")

    # Each range's ends stand among the sales: before those as small as may be, behind those as large as may be.
    none = F.lit(None).cast("long")
    ends = [ranges.select(*group, (factor * size).alias("_size"), F.lit(kind).alias("_kind"), none.alias("property_id"), F.col("query").alias("_id"))
            for factor, kind in ((4, 0), (6, 2))]
    marks = sold.select(*group, "_size", F.lit(1).alias("_kind"), "property_id", F.col("transaction_id").alias("_id")).unionByName(
        ends[0]).unionByName(ends[1])
    order = [F.asc(c) for c in (*group, "_size", "_kind", "property_id", "_id")]
    placed = staged(running_sum(marks, order, (F.col("_kind") == 1).cast("long"), "place"), "placed-sales")
    own = placed.where("_kind = 1").groupBy(F.col("property_id").alias("_own")).agg(
        (F.min("place") - 1).alias("_first"), F.max("place").alias("_last"))
    spans = placed.where("_kind != 1").groupBy(F.col("_id").alias("query")).agg(F.min("place").alias("_low"), F.max("place").alias("_high"))
    found = staged(ranges.join(spans, "query").join(own, "_own", "left").select(
        "query", *group, "area_sqft", "_own", "_low", "_high", "_first", "_last",
        (F.col("_high") - F.col("_low") - F.coalesce(F.col("_last") - F.col("_first"), F.lit(0))).alias("comps")).where("comps > 0"), "ranges")

    amounts = placed.where("_kind = 1").select("place", F.col("_id").alias("transaction_id")).join(
        sold.select("transaction_id", "amount"), "transaction_id")
    ranked = staged(global_positions(amounts, [F.asc("amount"), F.asc("place")], "_n").select(
        "place", (F.col("_n") - 1).alias("number"), "amount"), "ranked-amounts")
    bound = lambda sign, place: F.struct(F.lit(sign).cast("long").alias("sign"), F.col(place).alias("place"))
    bounds = F.when(F.col("_first").isNull(), F.array(bound(1, "_high"), bound(-1, "_low"))).otherwise(
        F.array(bound(1, "_high"), bound(-1, "_low"), bound(-1, "_last"), bound(1, "_first")))
    wanted = F.array_distinct(F.array(F.lit(1).cast("long"), F.ceil(F.col("comps") / 2), F.col("comps")))
    asked = found.select(bounds.alias("bounds"), F.col("query").alias("_range"), F.explode(wanted).alias("k")).select(
        F.struct("_range", "k").alias("query"), "k", "bounds")
    picked = kth_in_ranges(ranked.select("place", "number"), n_sales, asked).join(ranked.select("number", "amount"), "number").select(
        F.col("query._range").alias("query"), F.col("query.k").alias("_k"), "amount").groupBy("query").agg(
        F.min("amount").alias("low_amount"), F.sort_array(F.collect_list(F.struct("_k", "amount"))).alias("_picked"),
        F.max("amount").alias("high_amount"))
    # With up to two sales the median is the first of them, else the second of three picked.
    median = F.when(F.size("_picked") < 3, F.col("_picked")[0]["amount"]).otherwise(F.get("_picked", F.lit(1))["amount"])
    values = found.join(picked, "query").select(
        *group, "area_sqft", "_own", "comps", "low_amount", median.alias("median_amount"), "high_amount")
    same = [asking[c].eqNullSafe(values[c]) if c == "_own" else asking[c] == values[c] for c in (*group, "area_sqft", "_own")]
    return asking.join(values, same).select(
        "property_id", "price", "comps", "low_amount", "median_amount", "high_amount")


COMPARABLE_SALES_SQL = """
WITH s AS (
  SELECT x.property_id, x.amount, h.neighborhood_id, h.bedrooms, h.area_sqft
  FROM home_sales x JOIN homes h USING (property_id)
  WHERE x.amount > 0 AND x.date >= DATE '2024-07-01' AND x.date < DATE '2025-07-01' AND h.area_sqft > 0
), c AS (
  SELECT h.property_id, h.price, count(*) AS comps, min(s.amount) AS low_amount,
         list_sort(list(s.amount))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_amount, max(s.amount) AS high_amount
  FROM homes h JOIN s ON s.neighborhood_id = h.neighborhood_id AND s.bedrooms = h.bedrooms
    AND s.property_id <> h.property_id AND 5 * abs(s.area_sqft - h.area_sqft) <= h.area_sqft
  WHERE h.area_sqft > 0 GROUP BY h.property_id, h.price
)
SELECT *, price / median_amount AS price_ratio FROM c
"""


# --------------------------------------------------------------------------- price_turning_points

def split_levels(levels: np.ndarray) -> list[int]:
    """Where the periods of a series begin that cost least: squared differences from the periods' means, and a fee per period.

    The fee grows with the noise between neighbours. Beginnings that could no longer win are dropped
    on the way, which keeps the search short without changing its result.
    """
    n = len(levels)
    noise = float(np.mean(np.diff(levels) ** 2)) / 2 if n > 1 else 0.0
    fee = 3 * noise * math.log(n)
    centred = levels - levels.mean()
    sums, squares = np.append(0.0, np.cumsum(centred)), np.append(0.0, np.cumsum(centred ** 2))
    slack = 1e-9 * (1.0 + squares[-1]) if squares[-1] > 1e-18 else 1e-18
    # Per end: the least cost, the periods it takes, and where the last one begins.
    cost, periods, begin = [-fee], [0], [0]
    open_starts = [0]
    for end in range(1, n + 1):
        starts = np.array(open_starts)
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = np.array([cost[s] for s in open_starts]) + np.maximum(within, 0.0)
        near = [i for i in range(len(starts)) if totals[i] <= totals.min() + slack]
        best = min(near, key=lambda i: periods[open_starts[i]])
        cost.append(float(totals[best]) + fee)
        periods.append(periods[open_starts[best]] + 1)
        begin.append(open_starts[best])
        open_starts = [s for s, t in zip(open_starts, totals) if t <= cost[end] + slack] + [end]
    found, at = [], n
    while at:
        at = begin[at]
        found.append(at)
    return found[::-1]


def price_turning_points(homes: DataFrame, sales: DataFrame) -> DataFrame:
    """The periods in which a neighborhood's sale prices kept one level, and how far each is from the one before.

    A group has one row per month, whatever the number of sales.
    """
    rated = homes.where((F.col("area_sqft") > 0) & F.col("neighborhood_id").isNotNull())
    monthly = sales.where((F.col("amount") > 0) & F.col("date").isNotNull()).join(rated, "property_id").groupBy(
        "neighborhood_id", F.trunc("date", "month").alias("month")).agg(
        F.avg(F.ln(F.col("amount") / F.col("area_sqft"))).alias("level"))

    def periods(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        levels = months["level"].to_numpy()
        starts = split_levels(levels)
        rows, before = [], None
        for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(levels)]), 1):
            mean = float(levels[start:end].mean())
            rows.append((months["neighborhood_id"].iloc[0], number, months["month"].iloc[start], months["month"].iloc[end - 1], end - start,
                         math.exp(mean), None if before is None else 100 * (math.exp(mean - before) - 1)))
            before = mean
        return pd.DataFrame(rows, columns=["neighborhood_id", "period", "first_month", "last_month", "months", "price_per_sqft", "change_pct"])

    return monthly.groupBy("neighborhood_id").applyInPandas(
        periods, "neighborhood_id bigint, period int, first_month date, last_month date, months bigint, "
                 "price_per_sqft double, change_pct double")


def comparable_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = open_tables(spark, data_dir)
    return comparable_sales(db["homes"], db["home_sales"])


def price_turning_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = open_tables(spark, data_dir)
    return price_turning_points(db["homes"], db["home_sales"])
