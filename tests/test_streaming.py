import os

from pyspark.sql import functions as F

from homeledger.plans import workflows as W
from homeledger.sources.tables import open_tables
from homeledger.streaming import feeds as S

from .compare import assert_matches_sql, assert_same_rows, spark_rows


def _path(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _split(spark, folder, table, target, parts, order):
    """Copy a table into ``parts`` files ordered by ``order``, as files arriving one by one."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    staged = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(*order)))
    for p in range(1, parts + 1):
        staged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{target}/part{p}")
    return [f"{target}/part{p}" for p in range(1, parts + 1)]


def test_monthly_sales_stream_with_restart(spark, duck, scratch_dir):
    folder = _path("odd")
    parts = _split(spark, folder, "home_sales", scratch_dir + "/src", 4, ["transaction_id"])
    feed = scratch_dir + "/feed"
    os.makedirs(feed)
    for p in parts[:2]:
        os.symlink(p, f"{feed}/{os.path.basename(p)}")
    first = S.monthly_sales_stream(spark, feed + "/*", scratch_dir + "/out", files_per_batch=1)
    assert first.count() > 0
    for p in parts[2:]:
        os.symlink(p, f"{feed}/{os.path.basename(p)}")
    # A second run resumes from the checkpoint and reads only the new files.
    final = S.monthly_sales_stream(spark, feed + "/*", scratch_dir + "/out", files_per_batch=1)
    assert_matches_sql(final, duck(folder), S.MONTHLY_SALES_STREAM_SQL)


def test_requests_per_hour_stream(spark, duck, scratch_dir):
    folder = _path("odd")
    parts = _split(spark, folder, "desk_requests", scratch_dir + "/src", 3, ["received_at", "request_id"])
    feed = scratch_dir + "/feed"
    os.makedirs(feed)
    for p in parts:
        os.symlink(p, f"{feed}/{os.path.basename(p)}")
    got = S.requests_per_hour_stream(spark, feed + "/*", scratch_dir + "/out", files_per_batch=1)
    assert_matches_sql(got.select("window_start", "kind", "n_requests"), duck(folder), S.REQUESTS_PER_HOUR_STREAM_SQL)


def test_desk_request_stream_equals_batch_jobs(spark, scratch_dir):
    folder = _path("odd")
    parts = _split(spark, folder, "desk_requests", scratch_dir + "/src", 3, ["received_at", "request_id"])
    feed = scratch_dir + "/feed"
    os.makedirs(feed)
    for p in parts:
        os.symlink(p, f"{feed}/{os.path.basename(p)}")
    db = open_tables(spark, folder)
    got = S.desk_request_stream(db, feed + "/*", scratch_dir + "/out", files_per_batch=1)
    want = []
    for kind, fn in (("sale", W.process_sale_requests), ("new_home", W.process_new_home_requests),
                     ("relist", W.process_relist_requests), ("handover", W.process_agent_handovers)):
        rows = fn(db).collect()
        want.append((kind, len(rows), sum(r["accepted"] for r in rows), sum(not r["accepted"] for r in rows)))
    assert_same_rows(spark_rows(got), want)


def test_desk_request_stream_restart_drops_resubmissions(spark, scratch_dir):
    folder = _path("odd")
    parts = _split(spark, folder, "desk_requests", scratch_dir + "/src", 3, ["received_at", "request_id"])
    # A fourth file resubmits every request of the first file.
    spark.read.parquet(parts[0]).write.parquet(scratch_dir + "/src/part4")
    feed = scratch_dir + "/feed"
    os.makedirs(feed)
    for p in parts[:2]:
        os.symlink(p, f"{feed}/{os.path.basename(p)}")
    db = open_tables(spark, folder)
    S.desk_request_stream(db, feed + "/*", scratch_dir + "/out", files_per_batch=1).collect()
    for p in [parts[2], scratch_dir + "/src/part4"]:
        os.symlink(p, f"{feed}/{os.path.basename(p)}")
    got = S.desk_request_stream(db, feed + "/*", scratch_dir + "/out", files_per_batch=1)
    totals = {r["kind"]: r["n_requests"] for r in got.collect()}
    want = {r[0]: r[1] for r in db["desk_requests"].dropDuplicates(["request_id"]).groupBy("kind").count().collect()}
    assert totals == want


def test_current_listings_with_late_changes_and_restart(spark, duck, scratch_dir):
    folder = _path("odd")
    # Files arrive newest first, so every later file holds older changes.
    parts = _split(spark, folder, "listing_changes", scratch_dir + "/src", 3, [F.desc("changed_at"), F.desc("change_id")])
    feed = scratch_dir + "/feed"
    os.makedirs(feed)
    listings = open_tables(spark, folder)["listings"]
    for part in parts:
        os.symlink(part, f"{feed}/{os.path.basename(part)}")
        current = S.current_listings_stream(listings, feed + "/*", scratch_dir + "/out", files_per_batch=1)
    assert_matches_sql(current, duck(folder), S.CURRENT_LISTINGS_STREAM_SQL)
