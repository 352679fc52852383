"""Reports over a small made-up brokerage, with results worked out by hand."""

import datetime as dt

import pytest

from homeledger.functions.dates import utc_date
from homeledger.functions.numeric import rounded_ratio_pct
from homeledger.plans import analytics, kpis, recommend, workflows
from homeledger.plans.addresses import backfill_home_neighborhoods
from homeledger.schema import SCHEMAS
from homeledger.session import job_folder
from homeledger.sources.tables import from_frames

D = dt.date


def state(spark, **tables):
    """A brokerage holding only the given columns' values; everything else is null or empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        columns, rows = tables.get(name, ((), ()))
        full = [tuple(dict(zip(columns, row)).get(f) for f in schema.fieldNames()) for row in rows]
        frames[name] = spark.createDataFrame(full, schema)
    return from_frames(spark, **frames)


@pytest.fixture(scope="module")
def db(spark):
    return state(
        spark,
        neighborhoods=(("neighborhood_id", "name", "school_rating"), [(1, "Oak", 8), (2, "Elm", 9), (3, "Low", 7), (4, "New", None)]),
        agents=(("agent_id", "name"), [(1, "Ann"), (2, "Bo"), (3, "Cy"), (4, "Di")]),
        homes=(("property_id", "address", "price", "bedrooms", "agent_id", "neighborhood_id"), [
            (1, "a1", 300.0, 3, 1, 1), (2, "a2", 500.0, 4, 1, 1), (3, "a3", None, 3, 2, 2), (4, "a4", 500.0, 2, 2, 2),
            (5, "a5", 900.0, 5, 2, 3), (6, "a6", 500.0, 3, 2, 2), (7, "a7", 100.0, 3, None, None), (8, "a8", 700.0, 3, 99, 1),
            (9, "a9", 700.0, None, 3, None)]),
        listings=(("listing_id", "property_id", "status"), [
            (1, 1, "available"), (2, 2, "available"), (3, 3, "sold"), (4, 4, "available"), (4, 4, "available"),
            (5, 9, "available "), (6, 5, "available")]),
        buyers=(("buyer_id", "name", "budget"), [(1, "P", 525.0), (2, "Q", 526.0), (3, "R", None), (4, "S", 9000.0)]),
        inspections=(("inspection_id", "property_id", "buyer_id", "date"), [
            (1, 1, 1, D(2025, 1, 5)), (2, 77, 2, None), (3, 2, 2, D(2025, 2, 1)), (4, 1, None, None), (5, 1, 1, D(2024, 1, 1))]),
        favorites=(("buyer_id", "property_id"), [(1, 7), (1, 7), (1, 8), (3, 7)]),
        home_sales=(("transaction_id", "buyer_id", "property_id", "amount", "date"), [
            (1, 1, 7, 400001.0, D(2025, 6, 1)), (2, 1, 7, 500000.0, D(2025, 7, 9)), (3, 4, 7, 400000.0, D(2025, 6, 20)),
            (4, None, 7, 700000.0, D(2025, 5, 31)), (5, 4, 2, None, D(2025, 6, 30)), (6, 9, 3, 900000.0, None)]),
        mortgages=(("mortgage_id", "buyer_id", "property_id", "loan_amount"), [
            (1, 1, 7, 10.0), (2, 3, 7, 20.0), (3, None, 7, 30.0), (4, 1, 2, 40.0), (5, 1, 2, 50.0), (6, 1, None, 1.0),
            (7, 2, None, 1.0), (8, 2, 5, 1.0)]))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_family_homes(db):
    assert rows(analytics.top_family_homes(db)) == [
        (3, "a3", None, "Elm", "Bo"), (2, "a2", 500.0, "Oak", "Ann"), (6, "a6", 500.0, "Elm", "Bo"), (1, "a1", 300.0, "Oak", "Ann")]
    assert [r[0] for r in rows(analytics.top_family_homes(db, min_rating=7, min_beds=4, k=1))] == [5]


def test_buyers_above_the_mean_price(db):
    # The eight known prices add up to 4200: the mean is 525.
    assert sorted(rows(analytics.high_budget_buyers(db))) == [(2, "Q", 526.0), (4, "S", 9000.0)]


def test_homes_below_their_neighborhood(db):
    # Means: 500 in Oak and in Elm; homes without a neighborhood are never compared.
    assert rows(analytics.undervalued_homes(db)) == [(1, "a1", 300.0)]


def test_dearest_home_of_each_neighborhood(db):
    assert sorted(rows(analytics.priciest_per_neighborhood(db)), key=lambda r: r[0]) == [
        (3, 2, None), (5, 3, 900.0), (8, 1, 700.0), (9, None, 700.0)]


def test_idle_agents(db):
    # Bo has homes 3 and 6 without an open listing, Cy's listing has a padded status, Di has no home.
    assert sorted(rows(analytics.idle_agents(db))) == [(2, "Bo"), (3, "Cy"), (4, "Di")]


def test_buyers_who_only_looked(db):
    assert rows(analytics.buyer_leads(db)) == [(2, "Q")]


def test_mortgages_of_one_home(db):
    got = [(r["mortgage_id"], r["transaction_id"], r["sale_date"]) for r in analytics.mortgage_history(db).collect()]
    assert got[0] == (1, 1, D(2025, 6, 1)) and got[-1] == (1, 2, D(2025, 7, 9))
    assert sorted(got[1:3]) == [(2, None, None), (3, None, None)]


def test_recent_large_sales(db):
    assert rows(analytics.recent_large_sales(db)) == [(2, 1, 500000.0, D(2025, 7, 9)), (1, 1, 400001.0, D(2025, 6, 1))]


def test_homes_with_several_mortgages(db):
    assert rows(analytics.multi_mortgage_properties(db)) == [(7, 3), (2, 2), (None, 2)]


def test_handover_counts(db):
    # Listing 4 is there twice, identically, and counts once.
    assert rows(analytics.handover_check(db, old_agent=2, new_agent=1)) == [(1, 2, 2)]


def test_buyer_activity(db):
    got = {r[0]: tuple(r)[1:] for r in kpis.buyer_activity_summary(db).collect()}
    assert got == {1: (2, 2, 900001.0, D(2025, 1, 5), D(2025, 7, 9)), 2: (0, 2, None, D(2025, 2, 1), None),
                   3: (1, 0, None, None, None), 4: (0, 0, 400000.0, None, D(2025, 6, 30))}


def test_percent_is_rounded_once(spark):
    df = spark.createDataFrame([(101234999.99, 100000000.0), (101235000.0, 100000000.0), (98765000.0, 100000000.0),
                                (1.0, 0.0), (None, 1.0), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(rounded_ratio_pct(df["a"], df["b"], 2)).collect()] == [1.23, 1.24, -1.24, None, None, 50.0]


def test_days_are_utc_in_any_session(spark):
    df = spark.sql("SELECT timestamp_micros(1748822399999999) AS t UNION ALL SELECT timestamp_micros(1748822400000000) "
                   "UNION ALL SELECT timestamp_micros(-1)")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert {r[0] for r in df.select(utc_date("t")).collect()} == {D(2025, 6, 1), D(2025, 6, 2), D(1969, 12, 31)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_runs_follow_their_input(spark, scratch_dir):
    path = f"{scratch_dir}/data"
    spark.range(5).write.parquet(f"{path}/favorites.parquet")
    first = job_folder(spark, "job", path)
    assert job_folder(spark, "job", path) == first
    spark.range(6).write.mode("append").parquet(f"{path}/favorites.parquet")
    assert job_folder(spark, "job", path) != first


def test_backslash_in_a_neighborhood_name(spark):
    db = state(spark, neighborhoods=(("neighborhood_id", "name"), [(1, r"x\y_z"), (2, "plain")]),
               homes=(("property_id", "address"), [(1, r"5 Road, X\YAZ, Town"), (2, "6 Road, Plain, Town"), (3, "7 Road, xyaz")]))
    got = {r["property_id"]: r["neighborhood_id"] for r in backfill_home_neighborhoods(db).collect()}
    assert got.get(1) == 1 and got.get(2) == 2 and got.get(3) is None


def test_recommendation_behind_many_sold_homes(spark):
    # Buyer 1 saved home 1. Homes 2 to 40 are saved along with it more often than 41, but only 41 is open.
    saves = [(b, h) for b in range(2, 6) for h in [1, *range(2, 41)]] + [(b, h) for b in (2, 3) for h in (41,)] + [(1, 1)]
    db = state(spark, favorites=(("buyer_id", "property_id"), saves),
               homes=(("property_id", "price"), [(h, 10.0) for h in range(1, 42)]),
               listings=(("listing_id", "property_id", "status"), [(41, 41, "available")]),
               buyers=(("buyer_id", "budget"), [(1, 5.0)]))
    assert rows(recommend.buyer_home_recommendations(db)) == [(1, 41, 2.0, 10.0, 1, False)]


def test_more_dependent_handovers_than_any_fixed_number_of_rounds(spark):
    # Each agent's departure depends on the verdict before it: only the first new agent is unknown.
    n = 8
    requests = [(k, "handover", dt.datetime(2025, 6, 1, 0, k), dt.datetime(2025, 6, 1, 1), k, k + 1) for k in range(n, 0, -1)]
    db = state(spark, agents=(("agent_id", "name"), [(k, "x") for k in range(1, n + 1)]),
               desk_requests=(("request_id", "kind", "submitted_at", "received_at", "old_agent_id", "new_agent_id"), requests))
    got = {r["request_id"]: r["accepted"] for r in workflows.process_agent_handovers(db).collect()}
    assert got == {k: k < n for k in range(1, n + 1)}
