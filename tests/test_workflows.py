import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from homeledger.plans import workflows as W
from homeledger.sources.store import published
from homeledger.sources.tables import from_frames, open_tables

from .compare import assert_matches_sql, assert_same_rows, spark_rows


def _path(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


CASES = [
    ("process_sale_requests", W.process_sale_requests, W.PROCESS_SALE_REQUESTS_SQL),
    ("sale_audit_log", W.sale_audit_log, W.SALE_AUDIT_LOG_SQL),
    ("latest_audit", W.latest_audit, W.LATEST_AUDIT_SQL),
    ("apply_request_batch", W.apply_request_batch, W.APPLY_REQUEST_BATCH_SQL),
    ("process_new_home_requests", W.process_new_home_requests, W.PROCESS_NEW_HOME_REQUESTS_SQL),
    ("process_relist_requests", W.process_relist_requests, W.PROCESS_RELIST_REQUESTS_SQL),
    ("resolve_handover_chains", W.resolve_handover_chains, W.RESOLVE_HANDOVER_CHAINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, name, fn, sql, folder):
    assert_matches_sql(fn(open_tables(spark, _path(folder))), duck(_path(folder)), sql)


def simulate_handovers(requests, agents, homes, open_homes):
    """Apply handover requests one by one in submission order (brute force)."""
    agents = set(agents)
    owner = dict(homes)
    out = {}
    for rid, old, new in requests:
        if new is None or new not in agents:
            out[rid] = (False, "unknown new agent", 0, False)
            continue
        # An old agent that is null or not (or no longer) an agent moves nothing.
        held = [h for h, a in owner.items() if a == old] if old is not None and old in agents else []
        if old == new:
            if any(h in open_homes for h in held):
                out[rid] = (False, "active listings remain", 0, False)
                continue
            for h in held:
                owner[h] = None
        else:
            for h in held:
                owner[h] = new
        deleted = old in agents
        agents.discard(old)
        out[rid] = (True, None, len(held) if deleted or held else 0, deleted)
    return out, owner, agents


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_handovers_equal_sequential_application(spark, duck, folder, scratch_dir):
    con = duck(_path(folder))
    reqs = con.execute("""SELECT DISTINCT request_id, submitted_at, old_agent_id, new_agent_id FROM desk_requests
                          WHERE kind = 'handover' ORDER BY submitted_at, request_id""").fetchall()
    agents = [r[0] for r in con.execute("SELECT agent_id FROM agents").fetchall()]
    homes = con.execute("SELECT property_id, agent_id FROM homes").fetchall()
    open_homes = {r[0] for r in con.execute("SELECT property_id FROM listings WHERE status = 'available'").fetchall()}
    want, owner, left = simulate_handovers([(r[0], r[2], r[3]) for r in reqs], agents, homes, open_homes)
    got = W.process_agent_handovers(open_tables(spark, _path(folder)), scratch_dir + "/h")
    rows = {r["request_id"]: (r["accepted"], r["reason"], r["homes_moved"], r["agent_deleted"]) for r in got.collect()}
    assert rows == want
    tables = published(spark, scratch_dir + "/h")
    assert {r["property_id"]: r["agent_id"] for r in tables["homes"].collect()} == owner
    assert {r["agent_id"] for r in tables["agents"].collect()} == left


def test_handover_rules_on_made_up_rows(spark, scratch_dir):
    t0 = dt.datetime(2025, 6, 1)
    schema_cols = "request_id bigint, kind string, submitted_at timestamp, old_agent_id bigint, new_agent_id bigint"
    reqs = spark.createDataFrame([
        (1, "handover", t0, 1, 2),                          # A to B
        (2, "handover", t0 + dt.timedelta(hours=1), 2, 3),  # B to C: A's homes end with C
        (3, "handover", t0 + dt.timedelta(hours=2), 4, 2),  # B is gone now
        (4, "handover", t0 + dt.timedelta(hours=3), 5, 5),  # self, open listing: refused
        (5, "handover", t0 + dt.timedelta(hours=4), 6, 6),  # self, nothing open: deleted, homes cleared
        (6, "handover", t0 + dt.timedelta(hours=5), 99, 3), # unknown old agent: accepted, no move
        (6, "handover", t0 + dt.timedelta(hours=5), 99, 3), # resubmitted copy
        (7, "handover", t0 + dt.timedelta(hours=6), 3, None),
    ], schema_cols)
    agents = spark.createDataFrame([(i, f"A{i}") for i in (1, 2, 3, 4, 5, 6)], "agent_id bigint, name string")
    homes = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 5), (14, 6), (15, None)],
                                  "property_id bigint, agent_id bigint")
    listings = spark.createDataFrame([(100, 13, None, "available"), (101, 14, None, "sold")],
                                     "listing_id bigint, property_id bigint, listing_date date, status string")
    db = from_frames(spark, desk_requests=reqs, agents=agents, homes=homes, listings=listings)
    got = {r["request_id"]: tuple(r)[1:] for r in W.process_agent_handovers(db, scratch_dir + "/x").collect()}
    assert got == {1: (True, None, 2, True), 2: (True, None, 3, True), 3: (False, "unknown new agent", 0, False),
                   4: (False, "active listings remain", 0, False), 5: (True, None, 1, True),
                   6: (True, None, 0, False), 7: (False, "unknown new agent", 0, False)}
    t = published(spark, scratch_dir + "/x")
    assert {r["property_id"]: r["agent_id"] for r in t["homes"].collect()} == {
        10: 3, 11: 3, 12: 3, 13: 5, 14: None, 15: None}
    assert sorted(r["agent_id"] for r in t["agents"].collect()) == [3, 4, 5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sale_tables_and_resume(spark, duck, folder, scratch_dir):
    db = open_tables(spark, _path(folder))
    first = W.process_sale_requests(db, scratch_dir + "/s")
    again = W.process_sale_requests(db, scratch_dir + "/s")
    assert_same_rows(spark_rows(again), spark_rows(first))
    t = published(spark, scratch_dir + "/s")
    acc = first.where("accepted")
    n = acc.count()
    assert t["home_sales"].count() == db["home_sales"].count() + n
    assert t["mortgages"].count() == db["mortgages"].count() + n
    assert t["transaction_audit"].count() == n
    sold = t["listings"].join(t["home_sales"].join(acc.select("transaction_id"), "transaction_id")
                              .select("property_id"), "property_id", "left_semi")
    assert sold.where(F.col("status") != "sold").count() == 0
    assert t["listings"].count() == db["listings"].count()
    new_sales = t["home_sales"].join(db["home_sales"], "transaction_id", "left_anti")
    assert sorted(r[0] for r in new_sales.select("transaction_id").collect()) == sorted(
        r[0] for r in acc.select("transaction_id").collect())


def test_refused_batch_publishes_nothing_but_the_verdict(spark, scratch_dir):
    path = _path("odd")
    db = open_tables(spark, path)
    out = W.apply_request_batch(db, folder=scratch_dir + "/b").collect()[0]
    tables = published(spark, scratch_dir + "/b")
    if out["committed"]:
        assert "home_sales" in tables
    else:
        assert set(tables) == {"batch"}
    rej = W.apply_request_batch(db, on_error="reject", folder=scratch_dir + "/r").collect()[0]
    assert rej["committed"] and rej["sales_written"] == rej["n_requests"] - rej["n_rejected"]
    assert published(spark, scratch_dir + "/r")["home_sales"].count() == db["home_sales"].count() + rej["sales_written"]


def test_unknown_old_agent_moves_nothing_even_if_homes_name_it(spark, scratch_dir):
    # Made-up rows: home 20 names agent 77, which is not in agents.
    t0 = dt.datetime(2025, 6, 1)
    reqs = spark.createDataFrame([(1, "handover", t0, 77, 2), (2, "handover", t0, None, 2)],
                                 "request_id bigint, kind string, submitted_at timestamp, old_agent_id bigint, "
                                 "new_agent_id bigint")
    agents = spark.createDataFrame([(2, "B")], "agent_id bigint, name string")
    homes = spark.createDataFrame([(20, 77), (21, None)], "property_id bigint, agent_id bigint")
    listings = spark.createDataFrame([], "listing_id bigint, property_id bigint, listing_date date, status string")
    db = from_frames(spark, desk_requests=reqs, agents=agents, homes=homes, listings=listings)
    got = {r["request_id"]: tuple(r)[1:] for r in W.process_agent_handovers(db, scratch_dir + "/u").collect()}
    assert got == {1: (True, None, 0, False), 2: (True, None, 0, False)}
    t = published(spark, scratch_dir + "/u")
    assert {r["property_id"]: r["agent_id"] for r in t["homes"].collect()} == {20: 77, 21: None}


@pytest.mark.parametrize("kind", ["new_home", "relist"])
def test_batches_of_other_kinds(spark, scratch_dir, kind):
    db = open_tables(spark, _path("odd"))
    day = db["desk_requests"].where(F.col("kind") == kind).select(F.to_date("submitted_at").alias("d")).first()["d"]
    rej = W.apply_request_batch(db, day, "reject", scratch_dir + "/r", kind).collect()[0]
    assert rej["committed"]
    t = published(spark, scratch_dir + "/r")
    assert t["listings"].count() == db["listings"].count() + rej["sales_written"]
    ab = W.apply_request_batch(db, day, "abort", scratch_dir + "/a", kind).collect()[0]
    assert ab["committed"] == (ab["n_rejected"] == 0)


def test_chain_resolution_with_cycles_and_long_chains(spark):
    # Made-up handovers: a 12-step chain, a 3-cycle, a chain into the cycle, and a superseded edge.
    t0 = dt.datetime(2025, 6, 1)
    rows = [(i, "handover", t0 + dt.timedelta(minutes=i), i, i + 1) for i in range(1, 13)]
    rows += [(101, "handover", t0, 101, 102), (102, "handover", t0, 102, 103), (103, "handover", t0, 103, 101),
             (104, "handover", t0, 104, 101),
             (200, "handover", t0, 200, 201), (201, "handover", t0 + dt.timedelta(hours=1), 200, 202)]
    reqs = spark.createDataFrame(rows, "request_id bigint, kind string, submitted_at timestamp, "
                                       "old_agent_id bigint, new_agent_id bigint")
    got = {r["agent_id"]: tuple(r)[1:] for r in W.resolve_handover_chains(from_frames(spark, desk_requests=reqs)).collect()}
    assert got[1] == (13, 12, False) and got[12] == (13, 1, False)
    assert all(got[a] == (None, None, True) for a in (101, 102, 103, 104))
    assert got[200] == (202, 1, False)
