from itertools import combinations

import pytest

from homeledger.plans import replay
from homeledger.sources.store import published
from homeledger.sources.tables import from_frames, open_tables


def replayed_one_by_one(listings, changes):
    """Apply the changes in turn to plain dictionaries."""
    home = {r["listing_id"]: r["property_id"] for r in listings}
    status, refused = dict.fromkeys(home), set()
    for c in sorted({c["change_id"]: c for c in changes}.values(), key=lambda c: (c["changed_at"], c["change_id"])):
        listing = c["listing_id"]
        if listing not in home:
            refused.add((c["change_id"], listing, "unknown listing", None))
            continue
        rivals = [k for k in c["rivals"].get(home[listing], ()) if k != listing and status[k] == "available"]
        if c["status"] == "available" and rivals:
            refused.add((c["change_id"], listing, "active listing exists", rivals[0]))
        else:
            status[listing] = c["status"]
    return status, refused


def assert_replay(spark, db, folder):
    listings = db["listings"].collect()
    rivals = {}
    for r in listings:
        if r["property_id"] is not None:
            rivals.setdefault(r["property_id"], set()).add(r["listing_id"])
    status, refused = replayed_one_by_one(listings, [r.asDict() | {"rivals": rivals} for r in db["listing_changes"].collect()])
    got = replay.replay_market_history(db, folder)
    assert sorted(map(tuple, got.collect())) == sorted(refused)
    stored = published(spark, folder)
    assert {r["listing_id"]: r["status"] for r in stored["listings"].collect()} == status
    assert stored["home_sales"].count() == stored["transaction_audit"].count() == db["home_sales"].count()
    return refused, stored


@pytest.mark.parametrize("name", ["odd", "sf0001"])
def test_replay_equals_one_change_after_another(spark, request, scratch_dir, name):
    assert_replay(spark, open_tables(spark, request.getfixturevalue(name)), scratch_dir + "/replay")


def test_replay_of_contested_homes(spark, scratch_dir):
    listings = spark.createDataFrame([(1, 7), (2, 7), (2, 7), (3, 7), (4, None), (5, None)], "listing_id long, property_id long").selectExpr(
        "*", "DATE '2025-01-01' AS listing_date", "'sold' AS status")
    log = [(1, 1, 1, "available"), (2, 2, 2, "available"), (3, 1, 3, "available"), (4, 2, 4, "sold"), (5, 1, 5, None), (9, 3, 6, "available"),
           (7, 2, 6, "available"), (7, 2, 6, "available"), (8, 9, 7, "available"), (10, 4, 1, "available"), (11, 5, 2, "available"),
           (12, 2, 8, "available "), (13, 3, 9, "available")]
    changes = spark.createDataFrame(log, "change_id long, listing_id long, day long, status string").selectExpr(
        "change_id", "listing_id", "timestamp_seconds(day * 86400) AS changed_at", "status")
    sales = spark.createDataFrame([(5, 7), (6, None)], "transaction_id long, property_id long")
    db = from_frames(spark, listings=listings, listing_changes=changes, home_sales=sales)
    refused, stored = assert_replay(spark, db, scratch_dir + "/replay")
    assert refused == {(2, 2, "active listing exists", 1), (9, 3, "active listing exists", 2), (8, 9, "unknown listing", None)}
    assert [r["note"] for r in stored["transaction_audit"].orderBy("id").collect()] == ["Sale recorded for property 7", "Sale recorded for property "]


def dependencies_by_comparison(rows, columns):
    """Minimal dependencies found by checking every set of columns row by row."""
    found, keys = [], {}
    for size in range(len(columns)):
        for x in combinations(range(len(columns)), size):
            for y in set(range(len(columns))) - set(x):
                seen = {}
                if any(dep == y and set(known) <= set(x) for known, dep in found):
                    continue
                if all(seen.setdefault(tuple(r[i] for i in x), r[y]) == r[y] for r in rows):
                    found.append((x, y))
            keys[x] = len({tuple(r[i] for i in x) for r in rows}) == len(rows)
    return {(",".join(columns[i] for i in x), columns[y], keys[x]) for x, y in found}
