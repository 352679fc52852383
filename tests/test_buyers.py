import os

import pytest
from pyspark.sql import functions as F

from homeledger.plans import buyers as B
from homeledger.sources.store import published
from homeledger.sources.tables import open_tables

from .compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyer_jobs_match_sql(spark, duck, folder, scratch_dir):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    db = open_tables(spark, path)
    assert_matches_sql(B.buyer_budget_gap(db), duck(path), B.BUYER_BUDGET_GAP_SQL)
    merged = B.merge_duplicate_buyers(db, scratch_dir + "/merge")
    assert_matches_sql(merged, duck(path), B.MERGE_DUPLICATE_BUYERS_SQL)
    tables = published(spark, scratch_dir + "/merge")
    for name in B.BUYER_TABLES:
        assert tables[name].join(merged, "buyer_id", "left_semi").isEmpty(), name
    assert tables["buyers"].where("email <> ''").groupBy("email").count().where("count > 1").isEmpty()
    assert tables["favorites"].count() == tables["favorites"].distinct().count()
    assert tables["inspections"].count() == db["inspections"].count()


def test_emails_are_compared_exactly(spark, odd):
    people = spark.createDataFrame(
        [(5, "a@x.org"), (3, "a@x.org"), (4, "A@x.org"), (1, ""), (2, ""), (6, None), (7, None)],
        "buyer_id bigint, email string")  # made up for this test
    db = open_tables(spark, odd).replace(buyers=people)
    assert [(r[0], r[1]) for r in B.merge_duplicate_buyers(db).collect()] == [(5, 3)]


def test_the_cheapest_open_home_is_found_without_sorting_months(spark, odd):
    changes = spark.sql("""
        SELECT id AS change_id, listing AS listing_id, timestamp(at) AS changed_at, status, price AS list_price
        FROM VALUES (1L, 1L, '2025-01-05', 'available', 9.0D), (2L, 2L, '2025-02-05', 'available', 5.0D),
                    (3L, 3L, '2025-03-05', 'available', 5.0D), (4L, 2L, '2025-05-05', 'sold', 5.0D),
                    (5L, 3L, '2025-06-05', 'available', null) AS t(id, listing, at, status, price)""")
    homes = spark.createDataFrame([(10, 7), (30, 7), (20, 7)], "property_id long, neighborhood_id long")
    listings = spark.createDataFrame([(1, 10), (2, 30), (3, 20)], "listing_id long, property_id long")
    cheapest = B.cheapest_open_homes(open_tables(spark, odd).replace(listing_changes=changes, homes=homes, listings=listings))
    assert sorted((r.month.month, r.property_id, r.list_price) for r in cheapest.collect()) == [
        (1, 10, 9.0), (2, 30, 5.0), (3, 20, 5.0), (4, 20, 5.0), (5, 20, 5.0), (6, 10, 9.0)]
    assert "SortAggregate" not in cheapest._jdf.queryExecution().toString()
