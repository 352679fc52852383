import os

import pytest

from homeledger.plans import integrity as I
from homeledger.plans import kpis as K
from homeledger.sources.tables import open_tables

from .compare import assert_matches_sql

CASES = [
    ("neighborhood_stats", K.neighborhood_stats, K.NEIGHBORHOOD_STATS_SQL),
    ("check_primary_keys", I.check_primary_keys, I.CHECK_PRIMARY_KEYS_SQL),
    ("check_unique", I.check_unique, I.CHECK_UNIQUE_SQL),
    ("check_domains", I.check_domains, I.CHECK_DOMAINS_SQL),
    ("check_foreign_keys", I.check_foreign_keys, I.CHECK_FOREIGN_KEYS_SQL),
    ("check_dependency", I.check_dependency, I.CHECK_DEPENDENCY_SQL),
    ("next_ids", I.next_ids, I.NEXT_IDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, name, fn, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(fn(open_tables(spark, path)), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_integrity_report(spark, duck, folder, scratch_dir):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = I.integrity_report(open_tables(spark, path), scratch_dir + "/report")
    assert_matches_sql(out, duck(path), I.INTEGRITY_REPORT_SQL)
    again = I.integrity_report(open_tables(spark, path), scratch_dir + "/report")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_key_findings_on_made_up_rows(spark):
    from homeledger.plans.integrity import key_findings
    df = spark.createDataFrame([(1, 2), (1, 2), (None, 2), (3, None), (None, None), (4, 5)],
                               "buyer_id bigint, property_id bigint")
    got = sorted((r["key_value"] or "", r["n_rows"]) for r in key_findings(df, "favorites", ["buyer_id", "property_id"]).collect())
    assert got == [("", 3), ("1,2", 2)]
    clean = spark.createDataFrame([(1, 2)], "buyer_id bigint, property_id bigint")
    assert key_findings(clean, "favorites", ["buyer_id", "property_id"]).count() == 0


def test_kpis_for_chosen_ids_keep_unknown_ids(spark, duck):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    db = open_tables(spark, path)
    got = {r["neighborhood_id"]: r for r in K.neighborhood_stats(db, [1, 2, 2, 987654]).collect()}
    assert set(got) == {1, 2, 987654}
    assert got[987654]["property_cnt"] == 0 and got[987654]["avg_price"] is None and got[987654]["avg_school"] is None
    full = {r["neighborhood_id"]: tuple(r) for r in K.neighborhood_stats(db).collect()}
    assert tuple(got[1]) == full[1] and tuple(got[2]) == full[2]
    buyers = {r["buyer_id"]: tuple(r) for r in K.buyer_activity_summary(db, [5, 424242]).collect()}
    assert buyers[424242] == (424242, 0, 0, None, None, None)
