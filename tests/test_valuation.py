import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeledger.operators.range_select import kth_in_ranges
from homeledger.plans import valuation
from homeledger.sources.tables import open_tables

from .compare import assert_matches_sql


def test_kth_in_ranges_with_gaps(spark):
    rng = random.Random(5)
    numbers = list(range(700))
    rng.shuffle(numbers)
    asked, want = [], {}
    for q in range(120):
        a, b, c, d = sorted(rng.choices(range(701), k=4))
        held = sorted(numbers[a:b] + numbers[c:d])
        if held:
            k = rng.randint(1, len(held))
            asked.append((q, k, [(-1, a), (1, b), (-1, c), (1, d)]))
            want[q] = held[k - 1]
    ranked = spark.createDataFrame([(i + 1, n) for i, n in enumerate(numbers)], "place long, number long")
    queries = spark.createDataFrame(asked, "query long, k long, bounds array<struct<sign: long, place: long>>")
    assert {r["query"]: r["number"] for r in kth_in_ranges(ranked, 700, queries).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparable_sales_match_sql(spark, duck, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(valuation.comparable_sales_job(spark, path), duck(path), valuation.COMPARABLE_SALES_SQL)


def test_a_home_is_not_compared_with_itself(spark):
    homes = spark.createDataFrame([(1, 90.0, 2, 1000.0, 5), (2, None, 2, 1200.0, 5), (3, 50.0, 2, 1201.0, 5), (4, 50.0, 3, 1000.0, 5)],
                                  "property_id long, price double, bedrooms int, area_sqft double, neighborhood_id long")
    sales = spark.createDataFrame([(1, 1, 10.0), (2, 1, 30.0), (3, 2, 40.0), (4, 3, 45.0), (5, 4, 9.0), (6, 2, -1.0)],
                                  "transaction_id long, property_id long, amount double").withColumn("date", F.lit("2025-01-01").cast("date"))
    got = {r["property_id"]: tuple(r)[1:] for r in valuation.comparable_sales(homes, sales).collect()}
    assert got == {1: (90.0, 1, 40.0, 40.0, 40.0, 2.25), 2: (None, 3, 10.0, 30.0, 45.0, None), 3: (50.0, 3, 10.0, 30.0, 40.0, 50 / 30)}
    assert valuation.comparable_sales(homes, sales.limit(0)).count() == 0


def test_only_crowded_neighborhoods_need_their_sales_looked_up(spark, duck, sf001, monkeypatch):
    db = open_tables(spark, sf001)
    everything = valuation.comparable_sales(db["homes"], db["home_sales"], most=3)
    assert_matches_sql(everything, duck(sf001), valuation.COMPARABLE_SALES_SQL)
    seen = []
    monkeypatch.setattr(valuation, "sales_in_crowds", lambda *rows: seen.append(rows))
    assert valuation.comparable_sales(db["homes"], db["home_sales"]).count() == everything.count() and not seen


def plain_split(levels):
    n = len(levels)
    fee = 3 * (np.mean(np.diff(levels) ** 2) / 2 if n > 1 else 0) * math.log(n)
    choices = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            cost = sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + fee * (k + 1)
            choices.append((round(cost, 12), k, edges[:-1]))
    return min(choices)[2]


def test_periods_cost_least():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(1, 11))
        levels = rng.normal(0, 0.05, n) + np.repeat(rng.normal(0, 1, 3), 4)[:n]
        assert valuation.split_levels(levels) == plain_split(levels)
    assert valuation.split_levels(np.full(6, 2.5)) == [0]
    # A planted break is found, and none in noise.
    noise = rng.normal(0, 0.1, 70)
    assert valuation.split_levels(noise + np.repeat([0, 1], 35)) == [0, 35]
    assert valuation.split_levels(rng.normal(0, 0.1, 70)) == [0]


def test_turning_points_do_not_move_with_the_currency(spark):
    rng = random.Random(2)
    homes = spark.createDataFrame([(i, i % 3 or None, 100.0 + i) for i in range(60)], "property_id long, neighborhood_id long, area_sqft double")
    rows = [(i % 60, rng.uniform(90, 110) * (1 if m < 20 else 2), f"20{20 + m // 12}-{m % 12 + 1:02}-10") for m in range(40) for i in range(60)]
    sales = spark.createDataFrame(rows, "property_id long, amount double, _d string").withColumn("date", F.col("_d").cast("date"))
    one = valuation.price_turning_points(homes, sales).orderBy("neighborhood_id", "period").collect()
    assert [(r["neighborhood_id"], r["period"], r["months"]) for r in one] == [(1, 1, 20), (1, 2, 20), (2, 1, 20), (2, 2, 20)]
    assert one[0]["change_pct"] is None and 90 < one[1]["change_pct"] < 110 and str(one[1]["first_month"]) == "2021-09-01"
    scaled = valuation.price_turning_points(homes, sales.withColumn("amount", F.col("amount") * 7)).orderBy("neighborhood_id", "period").collect()
    assert [r["first_month"] for r in scaled] == [r["first_month"] for r in one]
