import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from homeledger.plans import kpis, listing_log, mutations
from homeledger.streaming import alerts

from .compare import assert_matches_sql
from .test_reports_by_hand import state
from .test_streaming import _split


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_inserts_keep_one_available_listing_and_audit_sales(spark, scratch_dir):
    db = state(spark, homes=(("property_id",), [(1,), (2,), (3,)]), buyers=(("buyer_id",), [(1,)]),
               listings=(("listing_id", "property_id", "status"), [(1, 1, "available"), (2, 2, "sold")]),
               home_sales=(("transaction_id", "property_id"), [(1, 1)]))
    db = db.replace(transaction_audit=spark.createDataFrame([(7, 1, "old", None)], "id long, tx_id long, note string, logged_at timestamp"))
    new = spark.createDataFrame([(3, 1, "available"), (4, 1, "sold"), (5, 2, "available"), (6, 2, "available"), (2, 3, "sold"), (8, 9, "sold")],
                                "listing_id long, property_id long, status string").withColumn("listing_date", F.lit(None).cast("date"))
    changed, refused = mutations.insert_rows(db, "listings", new)
    assert rows(changed["listings"], "listing_id") == [(1,), (2,), (4,), (5,)]
    assert rows(refused, "listing_id", "reason") == [(2, "key already present"), (3, "active listing exists"), (6, "active listing exists"),
                                                     (8, "foreign_key:property_id")]
    sales = spark.createDataFrame([(9, 1, 2, 5.0), (5, 1, 3, 5.0), (1, 1, 3, 5.0)], "transaction_id long, buyer_id long, property_id long, amount double")
    changed, refused = mutations.insert_rows(db, "home_sales", sales.withColumn("date", F.lit("2025-01-01").cast("date")), scratch_dir + "/sales")
    assert rows(changed["transaction_audit"], "id", "tx_id", "note") == [
        (7, 1, "old"), (8, 5, "Sale recorded for property 3"), (9, 9, "Sale recorded for property 2")]
    assert rows(refused, "transaction_id") == [(1,)] and changed["home_sales"].count() == 3


def test_updates_keep_one_available_listing(spark):
    db = state(spark, listings=(("listing_id", "property_id", "status"), [(1, 1, "available"), (2, 1, "sold"), (3, 2, "sold"), (3, 2, "sold")]))
    new = spark.createDataFrame([(1, 1, "available"), (2, 1, "available"), (3, 2, "available"), (9, 5, "sold")],
                                "listing_id long, property_id long, status string").withColumn("listing_date", F.lit("2025-01-01").cast("date"))
    table, refused = mutations.update_listings(db, new)
    assert rows(table, "listing_id", "status") == [(1, "available"), (2, "sold"), (3, "available")]
    assert rows(refused, "listing_id", "reason") == [(2, "active listing exists"), (9, "unknown listing")]
    # Selling the first listing in the same batch frees its home.
    table, refused = mutations.update_listings(db, new.where("listing_id = 2").union(new.where("listing_id = 1").withColumn("status", F.lit("sold"))))
    assert rows(table, "listing_id", "status")[:2] == [(1, "sold"), (2, "available")] and refused.count() == 0


def test_deleting_agents_and_neighborhoods_clears_references(spark):
    db = state(spark, agents=(("agent_id",), [(1,), (2,)]), neighborhoods=(("neighborhood_id",), [(1,), (2,)]),
               homes=(("property_id", "agent_id", "neighborhood_id"), [(1, 1, 1), (2, 2, 1), (3, None, 2)]),
               buyers=(("buyer_id", "preferred_neighborhood_id"), [(1, 1), (2, 2)]))
    changed, _ = mutations.delete_rows(db, "agents", spark.createDataFrame([(1,)], "agent_id long"))
    assert rows(changed["agents"], "agent_id") == [(2,)] and changed["homes"].where("agent_id IS NULL").count() == 2
    changed, _ = mutations.delete_rows(db, "neighborhoods", spark.createDataFrame([(1,)], "neighborhood_id long"))
    assert changed["homes"].where("neighborhood_id IS NULL").count() == 2 and changed["homes"].count() == 3
    assert changed["buyers"].where("preferred_neighborhood_id IS NULL").count() == 1


def test_agent_figures_weigh_homes_by_listings_and_sales(spark):
    day = dt.date
    db = state(spark, agents=(("agent_id",), [(1,), (2,)]), homes=(("property_id", "agent_id"), [(1, 1), (2, 1), (3, None)]),
               listings=(("listing_id", "property_id", "status"), [
                   (1, 1, "available"), (2, 1, "sold"), (2, 1, "sold"), (3, 1, "Sold"), (4, 3, "available")]),
               home_sales=(("transaction_id", "property_id", "amount", "date"), [
                   (1, 1, 10.0, day(2024, 1, 1)), (2, 1, None, day(2025, 1, 1)), (3, 2, 70.0, day(2023, 1, 1))]))
    # Home 1 makes 3 x 2 rows, home 2 makes one: 3 x 10 + 70 over 4 amounts.
    assert rows(kpis.agent_kpis(db), "*") == [(1, 2, 2, 7, 100.0, 25.0, day(2025, 1, 1)), (2, 0, 0, 0, None, None, None)]


def test_time_to_sale_curves(spark):
    log = [(1, 1, "2025-01-01", "available"), (2, 1, "2025-01-11", "sold"), (3, 2, "2025-01-01", "available"), (4, 2, "2025-01-21", "sold"),
           (5, 3, "2025-06-16", "available"), (6, 4, "2025-06-20", "available"), (7, 4, "2025-06-30", "sold"), (8, 5, "2025-07-02", "available"),
           (9, 6, "2025-01-01", "available"), (10, 6, "2025-07-05", "sold"), (11, 7, "2025-01-01", "available")]
    changes = spark.createDataFrame(log, "change_id long, listing_id long, at string, status string").select(
        "*", F.to_timestamp("at").alias("changed_at"), F.lit(None).cast("long").alias("transaction_id"))
    listings = spark.createDataFrame([(i, i) for i in range(1, 8)] + [(1, 1)], "listing_id long, property_id long")
    homes = spark.createDataFrame([(i, 5 if i < 7 else None) for i in range(1, 8)], "property_id long, neighborhood_id long")
    got = rows(listing_log.time_to_sale_curves(homes, listings, changes), "*")
    # Listing 3 is open for 15 days and listing 6 for 181: both are at risk at 10 days, one at 20.
    assert [r[:4] for r in got] == [(5, 10, 5, 2), (5, 20, 2, 1)]
    assert [round(r[4], 12) for r in got] == [0.6, 0.3]


def test_price_cut_alerts_with_late_changes_and_restart(spark, duck, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    # Files arrive newest first, so late changes correct and undo earlier alerts. The last repeats the first.
    parts = _split(spark, folder, "listing_changes", scratch_dir + "/src", 3, [F.desc("changed_at"), F.desc("change_id")])
    spark.read.parquet(parts[0]).write.parquet(scratch_dir + "/src/part9")
    feed = scratch_dir + "/feed"
    os.makedirs(feed)
    listings, favorites = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("listings", "favorites"))
    counts = []
    for part in [*parts, scratch_dir + "/src/part9"]:
        os.symlink(part, f"{feed}/{os.path.basename(part)}")
        found = alerts.price_cut_alerts(listings, favorites, feed + "/*", scratch_dir + "/out")
        counts.append(found.count())
    assert 0 < counts[0] < counts[2] == counts[3]
    assert_matches_sql(found, duck(folder), alerts.PRICE_CUT_ALERTS_SQL)
    assert max(collections.Counter((r["change_id"], r["buyer_id"]) for r in found.collect()).values()) == 1


def test_price_cuts_follow_time_and_ties(spark):
    log = [(1, 7, 5, 90.0), (2, 7, 1, 100.0), (3, 7, 5, 80.0), (3, 7, 5, 80.0), (4, 7, 9, 80.0), (5, 8, 9, 10.0), (6, 7, 12, 95.0)]
    changes = spark.createDataFrame(log, "change_id long, listing_id long, day long, list_price double").selectExpr(
        "change_id", "listing_id", "timestamp_seconds(day * 86400) AS changed_at", "list_price")
    assert rows(alerts.price_cuts(changes), "change_id", "old_price", "list_price") == [(1, 100.0, 90.0), (3, 90.0, 80.0)]
