import os

import pytest
from pyspark.sql import functions as F

from homeledger.plans import exports as E
from homeledger.plans import mutations as MU
from homeledger.sources.csv_io import read_csv, write_csv
from homeledger.sources.tables import from_frames, open_tables

from .compare import assert_matches_sql, assert_same_rows, spark_rows


def _path(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lazy_mutations_match_sql(spark, duck, folder):
    db = open_tables(spark, _path(folder))
    con = duck(_path(folder))
    assert_matches_sql(MU.discount_prices(db), con, MU.DISCOUNT_PRICES_SQL)
    assert_matches_sql(MU.purge_stale_listings(db), con, MU.PURGE_STALE_LISTINGS_SQL)
    assert_matches_sql(MU.delete_with_cascade(db), con, MU.DELETE_WITH_CASCADE_SQL)
    assert_matches_sql(MU.relist_properties(db), con, MU.RELIST_PROPERTIES_SQL)
    assert_matches_sql(MU.insert_neighborhoods(db)[0], con, MU.INSERT_NEIGHBORHOODS_SQL)
    assert_matches_sql(MU.dedupe_favorites(db), con, MU.DEDUPE_FAVORITES_SQL)
    assert_matches_sql(MU.dedupe_desk_requests(db), con, MU.DEDUPE_DESK_REQUESTS_SQL)
    assert_matches_sql(MU.assign_home_ids(db), con, MU.ASSIGN_HOME_IDS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_written_mutations(spark, duck, folder, scratch_dir):
    db = open_tables(spark, _path(folder))
    con = duck(_path(folder))
    out = MU.discount_prices(db, folder=scratch_dir + "/discount")
    assert_matches_sql(out, con, MU.DISCOUNT_PRICES_SQL)
    again = MU.discount_prices(db, folder=scratch_dir + "/discount")
    assert again.count() == out.count()
    assert_matches_sql(MU.purge_stale_listings(db, folder=scratch_dir + "/purge"), con, MU.PURGE_STALE_LISTINGS_SQL)
    ext = MU.write_covering_extracts(db, scratch_dir + "/extract")
    assert_matches_sql(ext, con, MU.WRITE_COVERING_EXTRACTS_SQL)
    # Stored order is the extract's sort order.
    prices = [r["price"] for r in ext.collect()]
    key = [(p is not None, -(p or 0)) for p in prices]
    assert key == sorted(key)
    assert db["homes"].count() == con.execute("select count(*) from homes").fetchone()[0]


def test_cascade_leaves_no_orphans(spark, scratch_dir):
    db = open_tables(spark, _path("odd"))
    folder = scratch_dir + "/cascade"
    report = MU.delete_with_cascade(db, folder=folder)
    from homeledger.sources.store import published
    tables = published(spark, folder)
    homes = tables["homes"].select("property_id")
    doomed = db["homes"].where(F.col("price") == 1.0).select("property_id")
    assert tables["homes"].join(doomed, "property_id", "left_semi").count() == 0
    for name in MU.CASCADE_TABLES + ["sellers"]:
        assert tables[name].join(doomed, "property_id", "left_semi").count() == 0, name
    nulled = {r["table_name"]: r for r in report.collect()}
    assert nulled["sellers"]["refs_nulled"] == db["sellers"].join(doomed, "property_id", "left_semi").count()
    assert tables["sellers"].count() == db["sellers"].count()
    assert homes.count() == db["homes"].count() - nulled["homes"]["rows_deleted"]


def test_relist_and_insert_refusals(spark):
    homes = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "property_id bigint, price double")
    listings = spark.createDataFrame(
        [(5, 1, None, "available"), (9, 2, None, "sold"), (9, 2, None, "sold")],
        "listing_id bigint, property_id bigint, listing_date date, status string")
    db = from_frames(spark, homes=homes, listings=listings)
    got = sorted(tuple(r) for r in MU.relist_properties(db, [3, 2, 1, 2, 99]).collect())
    assert got == [(1, False, None), (2, True, 10), (3, True, 11), (99, False, None)]
    hoods = spark.createDataFrame([(1, "A", 5, None, None)],
                                  "neighborhood_id bigint, name string, school_rating int, "
                                  "air_quality_index double, crime_float double")
    new = spark.createDataFrame([(1, "dup", 5, None, None), (None, "null", 5, None, None), (7, "x", 4, None, None),
                                 (7, "y", 4, None, None), (8, "bad", 11, None, None), (9, "ok", None, None, None)],
                                hoods.schema)
    table, refused = MU.insert_neighborhoods(from_frames(spark, neighborhoods=hoods), new)
    assert sorted(r["neighborhood_id"] for r in table.collect()) == [1, 9]
    reasons = sorted((r["name"], r["reason"]) for r in refused.collect())
    assert reasons == [("bad", "domain:school_rating"), ("dup", "key already present"), ("null", "null key"),
                       ("x", "key repeated in new rows"), ("y", "key repeated in new rows")]


def test_csv_round_trip_keeps_empty_and_null(spark, scratch_dir):
    # Made-up rows with commas, quotes, newlines, empty strings and nulls.
    rows = [(1, 'a, "quoted" name', "line1\nline2"), (2, "", None), (3, None, ""), (4, "plain", "x")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    write_csv(df, scratch_dir + "/csv")
    back = read_csv(spark, scratch_dir + "/csv", df.schema, multiline=True)
    assert sorted(spark_rows(back), key=lambda r: r[0]) == rows
    write_csv(df, scratch_dir + "/csv", "append")
    assert read_csv(spark, scratch_dir + "/csv", df.schema, multiline=True).count() == 8


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_reports(spark, duck, folder, scratch_dir):
    db = open_tables(spark, _path(folder))
    out = E.export_report_results(db, scratch_dir + "/export")
    assert {r["report_name"]: r["rows_written"] for r in out.collect()} == {
        name: report(db).count() for name, report in E.REPORTS.items()}
    for name in ("top_family_homes", "monthly_sales_growth"):
        df = E.REPORTS[name](db)
        back = read_csv(spark, f"{scratch_dir}/export/{name}", df.schema, multiline=True)
        assert back.columns == df.columns
        assert_same_rows(spark_rows(back), spark_rows(df))


def test_assign_ids_keeps_explicit_ids_and_fills_the_rest(spark):
    # Made-up neighborhoods: two explicit ids, three without.
    hoods = spark.createDataFrame([(5, "A")], "neighborhood_id bigint, name string")
    rows = spark.createDataFrame([(None, "c"), (9, "x"), (None, "a"), (None, "b"), (7, "y")],
                                 "neighborhood_id bigint, name string")
    out = MU.assign_ids(from_frames(spark, neighborhoods=hoods), rows, "neighborhoods", ["name"])
    assert sorted(tuple(r) for r in out.collect()) == [(7, "y"), (9, "x"), (10, "a"), (11, "b"), (12, "c")]


def test_one_active_listing_rule(spark):
    listings = spark.createDataFrame(
        [(1, 10, None, "available"), (2, 20, None, "sold"), (3, 30, None, "available")],
        "listing_id bigint, property_id bigint, listing_date date, status string")
    changes = spark.createDataFrame(
        [(1, 10, None, "available"),   # the active listing updated in place: no conflict with itself
         (4, 10, None, "available"),   # a second available listing of home 10: refused
         (5, 20, None, "available"), (6, 20, None, "available"),  # two in one batch: the first wins
         (7, None, None, "available"), (3, 30, None, "sold")],
        listings.schema)
    got = {r["listing_id"]: (r["accepted"], r["reason"]) for r in
           MU.one_active_listing(from_frames(spark, listings=listings), changes).collect()}
    assert got == {1: (True, None), 4: (False, "active listing exists"), 5: (True, None),
                   6: (False, "active listing exists"), 7: (True, None), 3: (True, None)}


def test_reports_over_extracts_equal_reports_over_tables(spark, scratch_dir):
    from homeledger.plans import analytics as A
    from homeledger.sources.store import published
    db = open_tables(spark, _path("odd"))
    MU.write_covering_extracts(db, scratch_dir + "/ext")
    ext = published(spark, scratch_dir + "/ext")
    assert_same_rows(spark_rows(MU.top_family_homes_from_extract(ext["family_homes"], db["neighborhoods"], db["agents"])),
                     spark_rows(A.top_family_homes(db)), ordered=True)
    assert_same_rows(spark_rows(MU.expensive_neighborhoods_from_extract(ext["neighborhood_prices"], db["neighborhoods"])),
                     spark_rows(A.expensive_neighborhoods(db)))
    assert_same_rows(spark_rows(MU.idle_agents_from_extract(ext["agent_homes"], db["agents"])),
                     spark_rows(A.idle_agents(db)))


def test_discount_with_a_wider_band(spark, duck):
    path = _path("sf0.01")
    db = open_tables(spark, path)
    nid = db["homes"].groupBy("neighborhood_id").count().where("neighborhood_id is not null").orderBy(
        F.desc("count")).first()["neighborhood_id"]
    sql = MU.DISCOUNT_PRICES_SQL.replace("neighborhood_id = 12", f"neighborhood_id = {nid}").replace(
        "BETWEEN 400000 AND 600000", "BETWEEN 100000 AND 900000").replace("0.97::DOUBLE", "0.9::DOUBLE")
    out = MU.discount_prices(db, nid=nid, lo=100000.0, hi=900000.0, factor=0.9)
    assert_matches_sql(out, duck(path), sql)
    changed = out.join(db["homes"].select("property_id", F.col("price").alias("_old")), "property_id").where(
        "price <> _old").count()
    assert changed > 0
