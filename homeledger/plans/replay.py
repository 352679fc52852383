"""The market's logged history replayed under the rules that every write obeys."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import AVAILABLE
from ..session import job_folder
from ..sources.store import publish, published, staged
from ..sources.tables import Tables, open_tables
from .mutations import audit_sales

BLOCKED = "change_id bigint, listing_id bigint, blocking_listing_id bigint"


def _second_openings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The changes that would open a listing while another of its home is open; rows come home by home, in order."""
    home = held = None
    for pdf in batches:
        blocked = []
        for property_id, change_id, listing_id, opens in zip(*(pdf[c] for c in ("property_id", "change_id", "listing_id", "opens"))):
            if property_id != home:
                home, held = property_id, None
            if opens and held is None:
                held = listing_id
            elif opens and held != listing_id:
                blocked.append((change_id, listing_id, held))
            elif not opens and held == listing_id:
                held = None
        yield pd.DataFrame(blocked, columns=["change_id", "listing_id", "blocking_listing_id"]).astype("int64")


def refused_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes of unknown listings, and those that would give a home a second available listing.

    Whether a change is refused depends on those before it, so a home's changes are replayed in order.  Only homes
    with several listings that ever open need that.  The replay streams through a sorted partition and remembers one
    listing, so a home may have any number of changes.
    """
    known = listings.select(F.col("listing_id").alias("_known"), "property_id")
    logged = changes.join(known, F.col("listing_id") == F.col("_known"), "left")
    opens = F.col("status").eqNullSafe(AVAILABLE)
    contested = logged.where(opens & F.col("property_id").isNotNull()).groupBy("property_id").agg(
        (F.min("listing_id") < F.max("listing_id")).alias("_contested")).where("_contested").select("property_id")
    in_order = logged.join(contested, "property_id").select(
        "property_id", "changed_at", "change_id", "listing_id", opens.alias("opens")).repartition(
        "property_id").sortWithinPartitions("property_id", "changed_at", "change_id")
    blocked = in_order.mapInPandas(_second_openings, BLOCKED).select(
        "change_id", "listing_id", F.lit("active listing exists").alias("reason"), "blocking_listing_id")
    return logged.where(F.col("_known").isNull()).select(
        "change_id", "listing_id", F.lit("unknown listing").alias("reason"),
        F.lit(None).cast("long").alias("blocking_listing_id")).unionByName(blocked)


def replay_market_history(db: Tables, folder: str) -> DataFrame:
    """Apply all logged listing changes and sales, and publish the outcome in ``folder``; returns the refused changes.

    Listings start without a status and end with that of their latest accepted change.  Every sale is recorded
    and gets an audit row.  Listings, sales and audit appear together or not at all; a rerun finds what was published.
    """
    spark = db["listings"].sparkSession
    if (done := published(spark, folder)) is not None:
        return done["refused"]
    listings = db["listings"].dropDuplicates(["listing_id"])
    changes = db["listing_changes"].dropDuplicates(["change_id"])
    refused = staged(refused_changes(listings, changes), "refused-changes")
    latest = changes.join(refused, "change_id", "left_anti").groupBy("listing_id").agg(
        F.max(F.struct("changed_at", "change_id", "status")).alias("_last"))
    replayed = listings.join(latest, "listing_id", "left").select("listing_id", "property_id", "listing_date", "_last.status")
    return publish(spark, folder, {"listings": replayed, "home_sales": db["home_sales"],
                                   "transaction_audit": audit_sales(db, db["home_sales"]), "refused": refused})["refused"]


def replay_market_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_market_history(open_tables(spark, data_dir), job_folder(spark, "replay_market_history", data_dir))
