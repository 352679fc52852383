import datetime as dt
import os

import pytest

from homeledger.plans import listing_log

from .compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_listing_log_reports_match_sql(spark, duck, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(listing_log.listing_status_history_job(spark, path), duck(path),
                       listing_log.LISTING_STATUS_HISTORY_SQL)
    assert_matches_sql(listing_log.months_of_supply_job(spark, path), duck(path), listing_log.MONTHS_OF_SUPPLY_SQL)


def test_stays_are_found_whatever_the_log_order(spark):
    changes = spark.sql("""
        SELECT id AS change_id, 5L AS listing_id, timestamp(at) AS changed_at, status, 1.0D AS list_price, tx AS transaction_id
        FROM VALUES (9L, '2024-01-01 10:00:00', 'available', null), (2L, '2024-01-05 10:00:00', 'available', null),
                    (3L, '2024-01-06 10:00:00', 'Sold', 7L), (1L, '2024-01-11 09:00:00', 'sold', 8L),
                    (4L, '2024-02-01 00:00:00', 'available', null), (4L, '2024-02-01 00:00:00', 'available', null)
             AS t(id, at, status, tx)""")
    got = [(r.stay, r.transaction_id, r.days_on_market) for r in listing_log.listing_status_history(changes).orderBy("stay").collect()]
    assert got == [(1, 8, 10), (2, None, None)]


def test_supply_counts_a_home_once_without_a_row_per_month(spark):
    changes = spark.sql("""
        SELECT id AS change_id, listing AS listing_id, timestamp(at) AS changed_at, status, 1.0D AS list_price
        FROM VALUES (1L, 1L, '2018-03-05', 'available'), (2L, 1L, '2019-02-03', 'sold'), (3L, 1L, '2019-02-20', 'available'),
                    (4L, 1L, '2019-04-01', 'sold'), (5L, 2L, '2019-03-09', 'available'), (6L, 2L, '2019-05-31', 'sold'),
                    (7L, 3L, '2019-01-02', 'available'), (8L, 3L, '2019-01-30', 'sold'), (9L, 4L, '2018-01-01', 'available')
             AS t(id, listing, at, status)""")
    first, last = dt.date(2019, 1, 1), dt.date(2019, 6, 1)
    ranges = listing_log.open_month_ranges(changes, first, last).select("listing_id", "_from", "_until").collect()
    assert sorted(map(tuple, ranges)) == [
        (1, first, first), (1, dt.date(2019, 2, 1), dt.date(2019, 3, 1)), (2, dt.date(2019, 3, 1), dt.date(2019, 4, 1)),
        (4, first, last)]
    homes = spark.createDataFrame([(10, 7), (20, 7), (30, 8), (40, None)], "property_id long, neighborhood_id long")
    listings = spark.createDataFrame([(1, 10), (2, 10), (2, 10), (3, 20), (4, 40)], "listing_id long, property_id long")
    sales = spark.createDataFrame([(10, dt.date(2019, 4, 1)), (10, dt.date(2019, 6, 2)), (30, dt.date(2019, 3, 1)),
                                   (30, dt.date(2019, 7, 1)), (30, None)], "property_id long, date date")
    got = listing_log.months_of_supply(homes, listings, changes, sales, first, last).collect()
    assert sorted((r[0], r[1].month, *r[2:4]) for r in got) == [
        (7, 1, 1, 0), (7, 2, 1, 0), (7, 3, 1, 0), (7, 4, 1, 1), (7, 6, 0, 1), (8, 3, 0, 1)]
