import os

import pytest

from homeledger.operators.text_match import matching_pairs, min_matching_id
from homeledger.plans import addresses as AD
from homeledger.sources.tables import open_tables

from .compare import assert_matches_sql

CASES = [
    ("backfill_home_neighborhoods", AD.backfill_home_neighborhoods, AD.BACKFILL_HOME_NEIGHBORHOODS_SQL),
    ("overlapping_neighborhood_names", AD.overlapping_neighborhood_names, AD.OVERLAPPING_NEIGHBORHOOD_NAMES_SQL),
    ("home_address_mismatch", AD.home_address_mismatch, AD.HOME_ADDRESS_MISMATCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, name, fn, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(fn(open_tables(spark, path)), duck(path), sql)


def _brute(texts, names, wildcards):
    import re
    out = set()
    for tid, t in texts:
        if t is None:
            continue
        for nid, n in names:
            if n is None:
                continue
            if wildcards:
                rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in n.lower())
                ok = re.search(rx, t.lower(), re.S) is not None
            else:
                ok = n.lower() in t.lower()
            if ok:
                out.add((tid, nid))
    return out


def test_keyed_matcher_equals_brute_force(spark):
    # Made-up names and addresses, with overlaps, wildcards, short and empty names.
    names = [(1, "Maple Park 1"), (2, "Maple Park 11"), (3, "lot_7"), (4, ""), (5, "Oak"), (6, "%"),
             (7, "__"), (8, "Ém"), (9, None), (10, "maple park 1"), (11, "a%b"), (12, "Park")]
    texts = [(100, "12 Elm St, MAPLE PARK 11, Springfield"), (101, "Lot77 Commons"), (102, "x"),
             (103, "Émile Oak Rd"), (104, None), (105, "ab"), (106, "axxb park"), (107, "")]
    n = spark.createDataFrame(names, "nid bigint, name string")
    t = spark.createDataFrame(texts, "tid bigint, txt string")
    for wild in (True, False):
        got = {(r["tid"], r["match_id"]) for r in matching_pairs(t, "tid", "txt", n, "nid", "name", wild).collect()}
        assert got == _brute(texts, names, wild), wild
        want_min = {}
        for tid, nid in _brute(texts, names, wild):
            want_min[tid] = min(nid, want_min.get(tid, nid))
        got_min = {r["tid"]: r["match_id"] for r in min_matching_id(t, "tid", "txt", n, "nid", "name", wild).collect()}
        assert got_min == want_min, wild
