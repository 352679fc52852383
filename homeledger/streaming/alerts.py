"""Alerts for buyers who saved a home, from the stream of listing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import AVAILABLE
from ..session import job_folder
from ..sources.store import staged, write_parquet
from ..sources.tables import open_tables
from .feeds import _exists, _read_epochs, _run, read_stream, table_stream_path

ALERTS = ("listing_id bigint, change_id bigint, buyer_id bigint, property_id bigint, changed_at timestamp, "
          "old_price double, new_price double")


def price_cuts(changes: DataFrame) -> DataFrame:
    """The changes that ask less than the one before.  The window runs over one listing's changes, which a listing has few of."""
    in_time = Window.partitionBy("listing_id").orderBy("changed_at", "change_id")
    return changes.dropDuplicates(["listing_id", "change_id"]).withColumn("old_price", F.lag("list_price").over(in_time)).where(
        F.col("list_price") < F.col("old_price"))


def _keep_alerts(savers: DataFrame, out_dir: str):
    """Adds a batch's changes to the log, then writes the alerts of the listings that it touches."""
    spark = savers.sparkSession
    log, alerts = f"{out_dir}/changes", f"{out_dir}/alerts"

    def write(batch: DataFrame, epoch_id: int) -> None:
        known = _exists(spark, log)
        changes = write_parquet(batch, f"{log}/epoch={epoch_id}", "overwrite")
        touched = changes.select("listing_id").distinct()
        if known:
            earlier = spark.read.parquet(log).where(F.col("epoch") < epoch_id).drop("epoch")
            changes = changes.unionByName(earlier.join(touched, "listing_id", "left_semi"))
        found = price_cuts(changes).join(savers, "listing_id").select(
            "listing_id", "change_id", "buyer_id", "property_id", "changed_at", "old_price", F.col("list_price").alias("new_price"))
        # A row without a change tells that a listing's alerts of earlier batches are out of date.
        found.unionByName(touched, allowMissingColumns=True).write.mode("overwrite").parquet(f"{alerts}/epoch={epoch_id}")
    return write


def price_cut_alerts(listings: DataFrame, favorites: DataFrame, source: str, out_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """One alert per price cut of a listing and buyer who saved its home.

    A late change can make, correct or undo a cut.  So every batch reads the earlier changes of the listings it touches
    and writes their alerts anew, and a listing's alerts are those of the newest batch that touched it.
    """
    spark = listings.sparkSession
    saved = favorites.where(F.col("buyer_id").isNotNull()).select("buyer_id", "property_id").distinct()
    savers = staged(listings.select("listing_id", "property_id").distinct().join(saved, "property_id"), "listing-savers")
    changes = read_stream(spark, source, "listing_changes", files_per_batch).where(
        (F.col("status") == AVAILABLE) & F.col("list_price").isNotNull() & F.col("listing_id").isNotNull()).select(
        "listing_id", "change_id", "changed_at", "list_price")
    _run(changes, "append", _keep_alerts(savers, out_dir), f"{out_dir}/checkpoint")
    alerts = _read_epochs(spark, f"{out_dir}/alerts", ALERTS)
    newest = alerts.where(F.col("change_id").isNull()).groupBy("listing_id").agg(F.max("epoch").alias("epoch"))
    return alerts.where(F.col("buyer_id").isNotNull()).join(newest, ["listing_id", "epoch"]).select(
        "change_id", "buyer_id", "listing_id", "property_id", "changed_at", "old_price", "new_price")


PRICE_CUT_ALERTS_SQL = """
WITH c AS (
  SELECT *, lag(list_price) OVER (PARTITION BY listing_id ORDER BY changed_at, change_id) AS old_price
  FROM (SELECT DISTINCT * FROM listing_changes WHERE status = 'available' AND list_price IS NOT NULL)
)
SELECT c.change_id, f.buyer_id, c.listing_id, l.property_id, c.changed_at, c.old_price, c.list_price AS new_price
FROM c JOIN (SELECT DISTINCT * FROM listings) l ON l.listing_id = c.listing_id
JOIN (SELECT DISTINCT * FROM favorites WHERE buyer_id IS NOT NULL) f ON f.property_id = l.property_id
WHERE c.list_price < c.old_price
"""


def price_cut_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = open_tables(spark, data_dir)
    return price_cut_alerts(db["listings"], db["favorites"], table_stream_path(data_dir, "listing_changes"),
                            job_folder(spark, "price_cut_alerts", data_dir))
