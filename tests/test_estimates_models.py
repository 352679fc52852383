import math
import os
import statistics

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from homeledger.plans import estimates as ES
from homeledger.plans import models as MO
from homeledger.plans import recommend as RE
from homeledger.sources.tables import from_frames, open_tables

from .compare import assert_matches_sql


def _path(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, duck, folder):
    db = open_tables(spark, _path(folder))
    con = duck(_path(folder))
    exact = dict(con.execute("SELECT property_id, count(DISTINCT buyer_id) FROM favorites GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in ES.approx_distinct_savers_per_home(db).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
    exact_m = dict(con.execute("""SELECT date_trunc('month', date)::DATE, count(DISTINCT buyer_id) FROM home_sales
                                  WHERE date IS NOT NULL AND buyer_id IS NOT NULL GROUP BY 1""").fetchall())
    got_m = {r[0]: r[1] for r in ES.approx_distinct_buyers_by_month(db).collect()}
    assert got_m.keys() == exact_m.keys()
    assert all(abs(got_m[k] - exact_m[k]) <= 0.05 * exact_m[k] for k in exact_m)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_band(spark, duck, folder):
    con = duck(_path(folder))
    prices = {}
    for nid, p in con.execute("SELECT neighborhood_id, price FROM homes WHERE neighborhood_id IS NOT NULL "
                              "AND price IS NOT NULL").fetchall():
        prices.setdefault(nid, []).append(p)
    out = ES.approx_price_quantiles_by_neighborhood(open_tables(spark, _path(folder))).collect()
    assert {r["neighborhood_id"] for r in out} == set(prices)
    for r in out:
        vals = sorted(prices[r["neighborhood_id"]])
        n = len(vals)
        assert r["home_cnt"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_and_similar_homes(spark, duck, folder):
    db = open_tables(spark, _path(folder))
    assert_matches_sql(ES.heavy_hitter_homes(db), duck(_path(folder)), ES.HEAVY_HITTER_HOMES_SQL)
    assert_matches_sql(RE.similar_homes_by_favorites(db), duck(_path(folder)), RE.SIMILAR_HOMES_BY_FAVORITES_SQL)


def test_blocked_pairs_equal_plain_pairs(spark):
    # Made-up saves: buyer 1 saved many homes, so it is split into blocks.
    rows = [(1, h) for h in range(40)] + [(2, 3), (2, 5), (3, 3), (3, 5), (3, 7), (1, 3)]
    fav = spark.createDataFrame(rows, "buyer_id bigint, property_id bigint")
    got = {(r[0], r[1]): r[2] for r in RE.co_saved_counts(fav, block=7).collect()}
    saves = {}
    for b, h in set(rows):
        saves.setdefault(b, set()).add(h)
    want = {}
    for hs in saves.values():
        for a in hs:
            for c in hs:
                if a != c:
                    want[(a, c)] = want.get((a, c), 0) + 1
    assert got == want


def test_recommendations_follow_their_definition(spark):
    # Made-up buyers, homes and saves.
    fav = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 10), (3, 12), (4, 12), (4, 11)],
                                "buyer_id bigint, property_id bigint")
    homes = spark.createDataFrame([(10, 100.0), (11, 200.0), (12, 300.0), (13, 50.0)], "property_id bigint, price double")
    listings = spark.createDataFrame([(1, 10, None, "available"), (2, 11, None, "available"), (3, 12, None, "available")],
                                     "listing_id bigint, property_id bigint, listing_date date, status string")
    buyers = spark.createDataFrame([(1, 1000.0), (2, 1000.0), (3, 250.0), (4, None)], "buyer_id bigint, budget double")
    empty_i = spark.createDataFrame([], "inspection_id bigint, property_id bigint, buyer_id bigint")
    empty_s = spark.createDataFrame([], "transaction_id bigint, buyer_id bigint, property_id bigint")
    db = from_frames(spark, favorites=fav, homes=homes, listings=listings, buyers=buyers,
                     inspections=empty_i, home_sales=empty_s)
    got = {(r["buyer_id"], r["property_id"]): r["score"] for r in RE.buyer_home_recommendations(db).collect()}
    # common: (10,11)=2, (10,12)=2, (11,12)=2. A home scores by its strongest link, so each of the
    # three homes that a buyer hasn't touched scores 2.
    assert got == {(1, 12): 2.0, (3, 11): 2.0, (4, 10): 2.0}


def test_price_model_quality_and_reuse(spark, scratch_dir):
    db = open_tables(spark, _path("sf0.01"))
    pred = MO.home_price_model(db, scratch_dir + "/m")
    assert pred.where(F.col("predicted_price") <= 0).count() == 0
    held = pred.join(db["homes"].where((F.col("property_id") % 10 == 0) & (F.col("price") > 1)), "property_id")
    errs = [abs(r["predicted_price"] - r["price"]) / r["price"] for r in held.collect()]
    assert statistics.median(errs) <= 0.25
    again = MO.home_price_model(db, scratch_dir + "/m")
    assert again.count() == pred.count()


def test_sale_likelihood_beats_chance_on_held_out_listings(spark, scratch_dir):
    db = open_tables(spark, _path("sf0.01"))
    out = MO.sale_likelihood_model(db, model_path=scratch_dir + "/s")
    n_open = db["listings"].where(F.col("status") == "available").select("listing_id").distinct().count()
    assert out.count() == n_open
    assert out.where("sale_probability IS NULL OR sale_probability NOT BETWEEN 0 AND 1").isEmpty()
    held = MO.observed_listings(db, MO.AS_OF).where(F.col("listing_id") % MO.HOLDOUT_MOD == 0)
    scored = MO.saved_model(spark, scratch_dir + "/s").transform(held)
    assert BinaryClassificationEvaluator(labelCol="label").evaluate(scored) > 0.7


def test_similar_homes_with_other_parameters(spark, duck):
    path = _path("sf0.01")
    sql = RE.SIMILAR_HOMES_BY_FAVORITES_SQL.replace("HAVING count(*) >= 2", "HAVING count(*) >= 3").replace(
        "WHERE rank <= 5", "WHERE rank <= 12")
    got = RE.similar_homes_by_favorites(open_tables(spark, path), k=12, min_common=3)
    assert_matches_sql(got, duck(path), sql)
