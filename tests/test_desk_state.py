import os

import pytest
from pyspark.sql import functions as F

from homeledger.plans import desk_state
from homeledger.plans import workflows as W
from homeledger.plans.desk_state import CHANGING_TABLES, apply_desk_requests, state_after
from homeledger.plans.integrity import check_primary_keys
from homeledger.sources.store import published
from homeledger.sources.tables import open_tables


def _path(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _records(table):
    return {r[0]: tuple(r) for r in table.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reported_changes_equal_the_difference_of_the_tables(spark, scratch_dir, folder):
    db = open_tables(spark, _path(folder))
    got = {tuple(r) for r in apply_desk_requests(db, scratch_dir + "/run").collect()}
    after = state_after(db, scratch_dir + "/run")
    want = set()
    for name in CHANGING_TABLES:
        old = {} if name == "transaction_audit" else _records(db[name])
        new = _records(after[name])
        label = "sale_audit" if name == "transaction_audit" else name
        want |= {(label, k, "added") for k in new.keys() - old.keys()}
        want |= {(label, k, "deleted") for k in old.keys() - new.keys()}
        want |= {(label, k, "changed") for k in old.keys() & new.keys() if old[k] != new[k]}
    assert got == want
    # Relisted homes and new homes never share a listing id.
    added = after["listings"].join(db["listings"], "listing_id", "left_anti")
    assert added.count() == added.select("listing_id").distinct().count() > 0
    assert check_primary_keys(after).where("table_name IN ('homes', 'home_sales', 'mortgages')").count() == 0
    verdicts = published(spark, scratch_dir + "/run")["verdicts"]
    assert verdicts.where("NOT accepted AND reason IS NULL").count() == 0
    assert verdicts.count() == db["desk_requests"].select("request_id").distinct().count()


def test_one_rejected_request_leaves_every_table(spark, scratch_dir):
    db = open_tables(spark, _path("sf0.001"))
    changes = apply_desk_requests(db, scratch_dir + "/run", kinds=["sale", "relist"], on_error="abort")
    assert changes.isEmpty()
    assert set(published(spark, scratch_dir + "/run")) == {"verdicts", "changes"}
    assert state_after(db, scratch_dir + "/run")["listings"].count() == db["listings"].count()


def test_a_day_of_handovers_as_one_batch(spark, scratch_dir):
    db = open_tables(spark, _path("sf0.001"))
    requests = W.requests_of(db, "handover")
    day = requests.select(W.utc_date("submitted_at").alias("day")).groupBy("day").count().orderBy(
        F.desc("count"), "day").first()
    row = W.apply_request_batch(db, day["day"], "reject", scratch_dir + "/batch", "handover").first()
    assert (row["n_requests"], row["committed"]) == (day["count"], True)
    assert {"homes", "agents", "verdicts"} <= set(published(spark, scratch_dir + "/batch"))


def test_handovers_leave_homes_where_they_are_read(spark, sf0001):
    db = open_tables(spark, sf0001)
    _, tables, _ = desk_state._apply("handover", db, db)
    plan = tables["homes"]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
