import os

import pytest
from pyspark.sql import functions as F

from homeledger.streaming import asking_prices, closings

from .compare import assert_matches_sql
from .test_streaming import _split


def arrivals(spark, folder, table, scratch, order):
    """A feed of four files in ``order``, the last a repetition of the first; yields the feed after each file."""
    parts = _split(spark, folder, table, f"{scratch}/{table}", 3, order)
    spark.read.parquet(parts[0]).write.parquet(f"{scratch}/{table}/part9")
    feed = f"{scratch}/feed-{table}"
    os.makedirs(feed)
    for part in [*parts, f"{scratch}/{table}/part9"]:
        os.symlink(part, f"{feed}/{os.path.basename(part)}")
        yield feed + "/*"


def by_time(direction):
    return [getattr(F, direction)(column) for column in ("changed_at", "change_id")]


@pytest.mark.parametrize("direction", ["asc", "desc"])
def test_closings_meet_requests_in_any_order_of_arrival(spark, duck, odd, scratch_dir, direction):
    listings = spark.read.parquet(f"{odd}/listings.parquet")
    # Requests arrive oldest first; the closings come in the same or the opposite order, with a restart after each file.
    feeds = zip(arrivals(spark, odd, "desk_requests", scratch_dir, ["submitted_at", "request_id"]),
                arrivals(spark, odd, "listing_changes", scratch_dir, by_time(direction)))
    for requests, changes in feeds:
        found = closings.sale_request_closings(listings, requests, changes, scratch_dir + "/out")
    assert_matches_sql(found, duck(odd), closings.SALE_REQUEST_CLOSINGS_SQL)
    assert found.where("closed_at IS NOT NULL").count() > 0


def test_a_closing_counts_up_to_the_last_instant_of_the_window(spark, scratch_dir):
    spark.sql("""SELECT * FROM VALUES (1L, 'sale', TIMESTAMP '2025-06-01 10:00:00', 7L), (2L, 'sale', TIMESTAMP '2025-06-01 10:00:01', 7L),
                 (3L, 'sale', TIMESTAMP '2025-05-31 09:59:59', 7L), (4L, 'sale', TIMESTAMP '2025-06-01 10:00:00', NULL), (5L, 'relist', NULL, 7L)
                 AS t(request_id, kind, submitted_at, property_id)""").write.parquet(scratch_dir + "/requests")
    spark.sql("""SELECT * FROM VALUES (1L, 70L, TIMESTAMP '2025-06-02 10:00:00', 'sold'), (2L, 70L, TIMESTAMP '2025-06-01 10:00:00', 'sold'),
                 (3L, 71L, TIMESTAMP '2025-06-01 10:00:00', 'Sold'), (4L, 99L, TIMESTAMP '2025-06-01 10:00:00', 'sold')
                 AS t(change_id, listing_id, changed_at, status)""").write.parquet(scratch_dir + "/changes")
    listings = spark.createDataFrame([(70, 7), (70, 7), (71, 7)], "listing_id long, property_id long")
    found = closings.sale_request_closings(listings, scratch_dir + "/requests", scratch_dir + "/changes", scratch_dir + "/out", 1)
    assert {r["request_id"]: r["change_id"] for r in found.collect()} == {1: 2, 2: 1, 3: None, 4: None}


@pytest.mark.parametrize("direction", ["asc", "desc"])
def test_neighborhood_prices_follow_every_change(spark, duck, odd, scratch_dir, direction):
    homes, listings = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("homes", "listings"))
    for changes in arrivals(spark, odd, "listing_changes", scratch_dir, by_time(direction)):
        prices = asking_prices.neighborhood_prices_stream(homes, listings, changes, scratch_dir + "/out")
    assert_matches_sql(prices, duck(odd), asking_prices.NEIGHBORHOOD_PRICES_STREAM_SQL)


def test_a_neighborhood_without_open_listings_loses_its_row(spark, scratch_dir):
    homes = spark.createDataFrame([(1, 5), (2, 6)], "property_id long, neighborhood_id long")
    listings = spark.createDataFrame([(1, 1), (2, 2), (3, 1)], "listing_id long, property_id long")
    batches = ["(1L, 1L, 1, 'available', 10D), (2L, 2L, 1, 'available', 20D), (3L, 3L, 1, 'available', 40D)",
               "(4L, 1L, 2, 'sold', 10D)", "(5L, 3L, 2, 'available', NULL)"]
    want = [[(5, 2, 10.0, 40.0, 25.0), (6, 1, 20.0, 20.0, 20.0)], [(5, 1, 40.0, 40.0, 40.0), (6, 1, 20.0, 20.0, 20.0)],
            [(6, 1, 20.0, 20.0, 20.0)]]
    for rows, expected in zip(batches, want):
        spark.sql(f"SELECT * FROM VALUES {rows} AS t(change_id, listing_id, day, status, list_price)").selectExpr(
            "change_id", "listing_id", "timestamp_seconds(day * 86400) AS changed_at", "status", "CAST(list_price AS DOUBLE) AS list_price").write.mode(
            "append").parquet(scratch_dir + "/changes")
        prices = asking_prices.neighborhood_prices_stream(homes, listings, scratch_dir + "/changes", scratch_dir + "/out")
        assert sorted(tuple(r) for r in prices.collect()) == expected
