"""Hand-made cases for the semantic corners of the brokerage rules (all rows are made up)."""

import datetime as dt

from homeledger.plans import analytics as A
from homeledger.plans import addresses as AD
from homeledger.plans import kpis as K
from homeledger.plans import mutations as MU
from homeledger.plans import workflows as W
from homeledger.schema import SCHEMAS
from homeledger.sources.tables import from_frames

D = dt.date


def frame(spark, table, rows):
    cols = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


def empty(spark, table):
    return spark.createDataFrame([], SCHEMAS[table])


def test_idle_agents_as_written_and_as_described(spark):
    agents = frame(spark, "agents", [{"agent_id": i, "name": f"A{i}"} for i in (1, 2, 3, 4)])
    homes = frame(spark, "homes", [{"property_id": 20, "agent_id": 2}, {"property_id": 30, "agent_id": 3},
                                   {"property_id": 40, "agent_id": 4}, {"property_id": 41, "agent_id": 4}])
    listings = frame(spark, "listings", [{"listing_id": 1, "property_id": 20, "status": "available"},
                                         {"listing_id": 2, "property_id": 40, "status": "available"},
                                         {"listing_id": 3, "property_id": 41, "status": "available "}])
    db = from_frames(spark, agents=agents, homes=homes, listings=listings)
    assert sorted(r[0] for r in A.idle_agents(db).collect()) == [1, 3, 4]
    assert sorted(r[0] for r in A.idle_agents_strict(db).collect()) == [1, 3]


def test_agent_kpis_keep_the_listing_sale_fan_out(spark):
    agents = frame(spark, "agents", [{"agent_id": 1}, {"agent_id": 2}])
    homes = frame(spark, "homes", [{"property_id": 10, "agent_id": 1}])
    listings = frame(spark, "listings", [{"listing_id": 1, "property_id": 10, "status": "available"},
                                         {"listing_id": 2, "property_id": 10, "status": "sold"},
                                         {"listing_id": 2, "property_id": 10, "status": "sold"}])
    sales = frame(spark, "home_sales", [{"transaction_id": 1, "property_id": 10, "amount": 100.0, "date": D(2024, 1, 2)},
                                        {"transaction_id": 2, "property_id": 10, "amount": 200.0, "date": D(2024, 3, 4)}])
    db = from_frames(spark, agents=agents, homes=homes, listings=listings, home_sales=sales)
    got = {r[0]: tuple(r)[1:] for r in K.agent_kpis(db, [1, 2, 99]).collect()}
    assert got[1] == (2, 2, 4, 600.0, 150.0, D(2024, 3, 4))
    assert got[2] == (0, 0, 0, None, None, None) and got[99] == (0, 0, 0, None, None, None)


def test_names_merge_and_ties_share_a_rank(spark):
    hoods = frame(spark, "neighborhoods", [{"neighborhood_id": 1, "name": "Twin"}, {"neighborhood_id": 2, "name": "Twin"},
                                           {"neighborhood_id": 3, "name": "Solo"}, {"neighborhood_id": 4, "name": "Lone"},
                                           {"neighborhood_id": 5, "name": "Void"}])
    homes = frame(spark, "homes", [
        {"property_id": 1, "neighborhood_id": 1, "price": 600000.0}, {"property_id": 2, "neighborhood_id": 2, "price": None},
        {"property_id": 3, "neighborhood_id": 2, "price": 700000.0}, {"property_id": 4, "neighborhood_id": 3, "price": 650000.0},
        {"property_id": 5, "neighborhood_id": 4, "price": 650000.0}, {"property_id": 6, "neighborhood_id": None, "price": 1.0},
        {"property_id": 7, "neighborhood_id": None, "price": None},
        {"property_id": 8, "neighborhood_id": 1, "price": 800000.0}, {"property_id": 9, "neighborhood_id": 5, "price": None}])
    db = from_frames(spark, neighborhoods=hoods, homes=homes)
    exp = {r["name"]: (r["listing_cnt"], r["avg_price"]) for r in A.expensive_neighborhoods(db).collect()}
    assert exp == {"Twin": (4, 700000.0), "Solo": (1, 650000.0), "Lone": (1, 650000.0)}
    # A neighborhood whose homes have no price has a null mean, which ranks first.
    ranks = {r["neighborhood_id"]: r["price_rank"] for r in A.neighborhood_price_rank(db).collect()}
    assert ranks == {5: 1, 1: 2, 2: 2, 3: 4, 4: 4}
    # Homes without a neighborhood never count as undervalued, but form one group for the dearest home.
    assert {r[0] for r in A.undervalued_homes(db).collect()} == {1}
    best = {r["neighborhood_id"]: r["property_id"] for r in A.priciest_per_neighborhood(db).collect()}
    assert best[None] == 7 and best[2] == 2 and best[1] == 8


def test_growth_lags_by_row_with_zero_and_null_months(spark):
    sales = frame(spark, "home_sales", [
        {"transaction_id": 1, "amount": 100.0, "date": D(2024, 1, 5)}, {"transaction_id": 2, "amount": 0.0, "date": D(2024, 3, 1)},
        {"transaction_id": 3, "amount": 50.0, "date": D(2024, 4, 9)}, {"transaction_id": 4, "amount": 10.0, "date": None}])
    rows = [tuple(r) for r in A.monthly_sales_growth(from_frames(spark, home_sales=sales)).collect()]
    assert rows == [(D(2024, 1, 1), 100.0, None, None), (D(2024, 3, 1), 0.0, 100.0, -100.0),
                    (D(2024, 4, 1), 50.0, 0.0, None), (None, 10.0, 50.0, -80.0)]


def test_purge_keeps_rows_whose_condition_is_unknown(spark):
    cutoff = D(2024, 1, 1)
    listings = frame(spark, "listings", [
        {"listing_id": 1, "listing_date": cutoff, "status": "sold"},
        {"listing_id": 2, "listing_date": cutoff - dt.timedelta(days=1), "status": "sold"},
        {"listing_id": 3, "listing_date": None, "status": "sold"},
        {"listing_id": 4, "listing_date": D(2020, 1, 1), "status": None},
        {"listing_id": 5, "listing_date": D(2020, 1, 1), "status": "Sold"}])
    kept = {r[0] for r in MU.purge_stale_listings(from_frames(spark, listings=listings), D(2025, 7, 1), 18).collect()}
    assert kept == {1, 3, 4, 5}


def test_backfill_reads_names_as_patterns(spark):
    hoods = frame(spark, "neighborhoods", [{"neighborhood_id": 1, "name": "Oak Park 1"},
                                           {"neighborhood_id": 2, "name": "Oak Park 11"},
                                           {"neighborhood_id": 3, "name": "lot_7"},
                                           {"neighborhood_id": 4, "name": None}])
    homes = frame(spark, "homes", [
        {"property_id": 1, "address": "5 Elm, OAK PARK 11, Town", "neighborhood_id": 2},
        {"property_id": 2, "address": "7 Lot77 Rd, Unzoned, Town", "neighborhood_id": None},
        {"property_id": 3, "address": "9 Nowhere, Unzoned, Town", "neighborhood_id": 8},
        {"property_id": 4, "address": None, "neighborhood_id": 5}])
    got = {r["property_id"]: r["neighborhood_id"] for r in
           AD.backfill_home_neighborhoods(from_frames(spark, homes=homes, neighborhoods=hoods)).collect()}
    assert got == {1: 1, 2: 3, 3: 8, 4: 5}
    # An empty name matches every address, so it wins wherever its id is smallest.
    with_empty = hoods.unionByName(frame(spark, "neighborhoods", [{"neighborhood_id": 0, "name": ""}]))
    got = {r["property_id"]: r["neighborhood_id"] for r in
           AD.backfill_home_neighborhoods(from_frames(spark, homes=homes, neighborhoods=with_empty)).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 5}


def test_sales_allow_resale_and_number_above_both_tables(spark):
    t = dt.datetime(2025, 6, 2, 9, 0)
    reqs = frame(spark, "desk_requests", [
        {"request_id": 1, "kind": "sale", "submitted_at": t, "received_at": t, "buyer_id": 135, "property_id": 950,
         "amount": 402000.0},
        {"request_id": 2, "kind": "sale", "submitted_at": t, "received_at": t, "buyer_id": 777, "property_id": 950,
         "amount": 1.0},
        {"request_id": 3, "kind": "sale", "submitted_at": t, "received_at": t, "buyer_id": 135, "property_id": None,
         "amount": 1.0}])
    db = from_frames(spark, desk_requests=reqs,
                     buyers=frame(spark, "buyers", [{"buyer_id": 135}]),
                     homes=frame(spark, "homes", [{"property_id": 950}]),
                     listings=frame(spark, "listings", [{"listing_id": 1, "property_id": 950, "status": "available"}]),
                     home_sales=frame(spark, "home_sales", [{"transaction_id": 5, "buyer_id": 135, "property_id": 950}]),
                     mortgages=frame(spark, "mortgages", [{"mortgage_id": 9}]),
                     transaction_audit=empty(spark, "transaction_audit"))
    got = {r[0]: tuple(r)[1:] for r in W.process_sale_requests(db).collect()}
    assert got[1] == (True, None, 10, D(2025, 6, 2), 402000.0, 321600.0, 4.5, 30)
    assert got[2][:2] == (False, "unknown buyer") and got[3][:2] == (False, "unknown home")
    audit = W.sale_audit_log(db).collect()
    assert [(r["id"], r["tx_id"], r["note"]) for r in audit] == [(1, 10, "Sale recorded for property 950")]


def test_relists_first_request_wins(spark):
    t = dt.datetime(2025, 6, 3, 8, 0)
    reqs = frame(spark, "desk_requests", [
        {"request_id": 9, "kind": "relist", "submitted_at": t, "received_at": t, "property_id": 1},
        {"request_id": 4, "kind": "relist", "submitted_at": t + dt.timedelta(hours=1), "received_at": t, "property_id": 1},
        {"request_id": 5, "kind": "relist", "submitted_at": t, "received_at": t, "property_id": 2},
        {"request_id": 6, "kind": "relist", "submitted_at": t, "received_at": t, "property_id": 3}])
    db = from_frames(spark, desk_requests=reqs, homes=frame(spark, "homes", [{"property_id": 1}, {"property_id": 2}]),
                     listings=frame(spark, "listings", [{"listing_id": 50, "property_id": 2, "status": "available"}]))
    got = {r[0]: tuple(r)[1:4] for r in W.process_relist_requests(db).collect()}
    assert got == {9: (True, None, 51), 4: (False, "active listing exists", None),
                   5: (False, "active listing exists", None), 6: (False, "unknown home", None)}


def test_null_prices_sort_first_and_ties_go_to_the_smaller_id(spark):
    hoods = frame(spark, "neighborhoods", [{"neighborhood_id": 1, "name": "N", "school_rating": 9}])
    agents = frame(spark, "agents", [{"agent_id": 1, "name": "A"}])
    homes = frame(spark, "homes", [
        {"property_id": p, "price": price, "bedrooms": 3, "neighborhood_id": 1, "agent_id": 1}
        for p, price in [(1, 5.0), (2, None), (3, 9.0), (4, 9.0)]])
    db = from_frames(spark, homes=homes, neighborhoods=hoods, agents=agents)
    assert [r[0] for r in A.top_family_homes(db, k=3).collect()] == [2, 3, 4]
    favs = spark.createDataFrame([(1, 3), (2, 3), (1, 4), (2, 4), (2, 4)], "buyer_id bigint, property_id bigint")
    db = db.replace(favorites=favs)
    assert [tuple(r)[::2] for r in A.most_favorited(db, k=3).collect()] == [(3, 2), (4, 2), (1, 0)]


def test_means_round_half_away_from_zero(spark):
    hoods = frame(spark, "neighborhoods", [{"neighborhood_id": 1, "name": "N"}])
    homes = frame(spark, "homes", [{"property_id": 1, "neighborhood_id": 1, "price": 1.005},
                                   {"property_id": 2, "neighborhood_id": 1, "price": 1.005}])
    db = from_frames(spark, homes=homes, neighborhoods=hoods)
    assert A.expensive_neighborhoods(db, min_avg=0.0).collect()[0]["avg_price"] == 1.01


def test_integrity_values_compare_exactly(spark):
    from homeledger.plans import integrity as I
    agents = frame(spark, "agents", [{"agent_id": 1, "email": "a@x.io"}, {"agent_id": 2, "email": "A@x.io"},
                                     {"agent_id": 3, "email": None}, {"agent_id": 4, "email": None},
                                     {"agent_id": 5, "email": "b@x.io"}, {"agent_id": 6, "email": "b@x.io"}])
    empty_b, empty_s = empty(spark, "buyers"), empty(spark, "sellers")
    got = [tuple(r) for r in I.check_unique(from_frames(spark, agents=agents, buyers=empty_b, sellers=empty_s)).collect()]
    assert got == [("agents", "email", "b@x.io", 2)]
    listings = frame(spark, "listings", [{"listing_id": 1, "status": "available "}, {"listing_id": 1, "status": "available "},
                                         {"listing_id": 2, "status": "Sold"}, {"listing_id": 3, "status": None},
                                         {"listing_id": 4, "status": "sold"}])
    hoods = frame(spark, "neighborhoods", [{"neighborhood_id": 1, "school_rating": 0}, {"neighborhood_id": 2, "school_rating": 10}])
    db = from_frames(spark, listings=listings, neighborhoods=hoods, schools=empty(spark, "schools"))
    got = sorted(tuple(r) for r in I.check_domains(db).collect())
    assert got == [("listings", "status", 1, "available "), ("listings", "status", 2, "Sold"),
                   ("neighborhoods", "school_rating", 1, "0")]


def test_reconciliation_counts_null_status_as_open(spark):
    from homeledger.plans import market as M
    sales = frame(spark, "home_sales", [{"transaction_id": 1, "property_id": 10}, {"transaction_id": 2, "property_id": 20},
                                        {"transaction_id": 3, "property_id": None}])
    morts = frame(spark, "mortgages", [{"mortgage_id": 1}, {"mortgage_id": 2}])
    listings = frame(spark, "listings", [{"listing_id": 5, "property_id": 10, "status": "sold"},
                                         {"listing_id": 6, "property_id": 20, "status": None},
                                         {"listing_id": 6, "property_id": 20, "status": None}])
    got = sorted(tuple(r) for r in M.sale_reconciliation(
        from_frames(spark, home_sales=sales, mortgages=morts, listings=listings)).collect())
    assert got == [(2, 20, True, 1), (3, None, False, 0)]


def test_property_card_and_active_counts_for_chosen_homes(spark):
    homes = frame(spark, "homes", [{"property_id": 1, "address": "1 Rue Érable, Crème Fields, Town", "neighborhood_id": 9},
                                   {"property_id": 2, "address": "1 Rue Erable, Creme Fields, Town"},
                                   {"property_id": 3, "address": "3 Lone St"}])
    listings = frame(spark, "listings", [{"listing_id": 10, "property_id": 1, "status": "available"},
                                         {"listing_id": 10, "property_id": 1, "status": "available"},
                                         {"listing_id": 11, "property_id": 1, "status": "sold"},
                                         {"listing_id": 12, "property_id": 2, "status": "available"}])
    hoods = frame(spark, "neighborhoods", [{"neighborhood_id": 9, "name": "Crème Fields"}])
    db = from_frames(spark, homes=homes, listings=listings, neighborhoods=hoods)
    card = sorted((r["property_id"], r["listing_id"], r["neighborhood"]) for r in
                  A.property_card(db, "1 Rue Érable, Crème Fields, Town").collect())
    assert card == [(1, 10, "Crème Fields"), (1, 11, "Crème Fields")]
    assert A.property_card(db, "3 Lone St").count() == 0
    counts = {r[0]: r[1] for r in A.active_listing_count(db, [1, 2, 3, 99, 1]).collect()}
    assert counts == {1: 1, 2: 1, 3: 0, 99: 0}
