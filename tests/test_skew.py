"""Results stay exact when one key holds a third of the rows (all rows are made up)."""

from collections import Counter

from homeledger.plans import analytics as A
from homeledger.plans import estimates as ES
from homeledger.plans import recommend as RE
from homeledger.sources.tables import from_frames


def _saves():
    rows = []
    for b in range(1, 601):
        rows.append((b, 7))                      # home 7: one third of all rows
        rows.append((b, 100 + b % 37))
        rows.append((b, 200 + (b * 7) % 53))
    rows += [(9999, h) for h in range(300, 700)]  # one buyer saved 400 homes
    rows += rows[:50]                             # repeated pairs
    return rows


def test_hot_home_and_hot_buyer(spark):
    rows = _saves()
    fav = spark.createDataFrame(rows, "buyer_id bigint, property_id bigint")
    homes = spark.createDataFrame([(h, f"{h} Main St") for h in range(1, 800)], "property_id bigint, address string")
    db = from_frames(spark, favorites=fav, homes=homes)
    pairs = set(rows)
    exact = Counter(h for _, h in pairs)
    got = {r["property_id"]: r["favorite_cnt"] for r in A.favorite_counts(db).collect()}
    assert all(got[h] == exact.get(h, 0) for h in got)
    approx = {r["property_id"]: r["approx_savers"] for r in ES.approx_distinct_savers_per_home(db).collect()}
    assert all(abs(approx[h] - exact[h]) <= 0.1 * exact[h] for h in exact)
    hitters = {r["property_id"] for r in ES.heavy_hitter_homes(db, 0.2).collect()}
    assert hitters == {h for h, c in exact.items() if c >= 0.2 * len(pairs)} == {7}
    by_buyer = {}
    for b, h in pairs:
        by_buyer.setdefault(b, set()).add(h)
    want = Counter()
    for hs in by_buyer.values():
        for a in hs:
            for c in hs:
                if a != c:
                    want[(a, c)] += 1
    got_pairs = {(r[0], r[1]): r[2] for r in RE.co_saved_counts(fav, block=64).collect()}
    assert got_pairs == dict(want)


def test_pairs_of_saves_are_dealt_by_their_number(spark):
    fav = spark.createDataFrame(_saves(), "buyer_id bigint, property_id bigint")
    few, many = RE.co_saved_counts(fav), RE.co_saved_counts(fav, pairs_per_task=5_000)
    # 600 buyers with 3 homes and one with 400 make 165,400 pairs.
    assert "_j#" in (plan := many._jdf.queryExecution().toString()) and ", 34), REPARTITION_BY_NUM" in plan
    assert sorted(few.collect()) == sorted(many.collect())
