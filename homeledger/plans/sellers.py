"""What to tell sellers about the home they are selling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import running_sum
from ..operators.ranking import first_per_group
from ..schema import AVAILABLE
from ..sources.store import staged
from ..sources.tables import Tables, open_tables

REPORT_DAY = dt.date(2025, 7, 1)


def count_able_buyers(offers: DataFrame, buyers: DataFrame) -> DataFrame:
    """(property_id, possible_buyers): buyers who want a home's neighborhood and have its price or more.

    Buyers and homes are sorted together, the largest amounts first and buyers before homes of the same
    amount, so that a running count of buyers serves every home without pairing the two.
    """
    rows = offers.where(F.col("neighborhood_id").isNotNull()).select(
        "neighborhood_id", F.col("list_price").alias("amount"), F.lit(1).alias("_home"), F.col("property_id").alias("_id"))
    wanting = buyers.where("preferred_neighborhood_id IS NOT NULL AND budget IS NOT NULL").select(
        F.col("preferred_neighborhood_id").alias("neighborhood_id"), F.col("budget").alias("amount"),
        F.lit(0).alias("_home"), F.col("buyer_id").alias("_id"))
    is_buyer = (F.col("_home") == 0).cast("long")
    ordered = running_sum(rows.unionByName(wanting), [F.asc("neighborhood_id"), F.desc("amount"), F.asc("_home"), F.asc("_id")],
                          is_buyer, "_buyers")
    before = ordered.groupBy("neighborhood_id").agg(F.min(F.col("_buyers") - is_buyer).alias("_before"))
    return ordered.where("_home = 1").join(before, "neighborhood_id").select(
        F.col("_id").alias("property_id"), (F.col("_buyers") - F.col("_before")).alias("possible_buyers"))


def seller_report(db: Tables, as_of: dt.date = REPORT_DAY) -> DataFrame:
    """One row per seller whose home is open at the start of ``as_of`` (UTC): its cheapest open listing and the interest in it."""
    sellers = db["sellers"].where(F.col("property_id").isNotNull()).select("seller_id", "property_id")
    on_sale = sellers.select("property_id").distinct()
    status = db["listing_changes"].where(F.col("changed_at") < F.lit(f"{as_of} 00:00:00+00:00").cast("timestamp")).groupBy(
        "listing_id").agg(F.max(F.struct("changed_at", "change_id", "status", "list_price")).alias("_now"))
    is_open = status.where((F.col("_now.status") == AVAILABLE) & F.col("_now.list_price").isNotNull()).select(
        "listing_id", F.col("_now.list_price").alias("list_price"))
    listings = db["listings"].join(on_sale, "property_id", "left_semi").select("listing_id", "property_id", "listing_date")
    offers = first_per_group(listings.join(is_open, "listing_id"), ["property_id"], [F.col("list_price"), F.col("listing_id")],
                             ["listing_id", "list_price", "listing_date"])
    offers = staged(offers.join(db["homes"].select("property_id", "neighborhood_id"), "property_id", "left"), "open-offers")
    savers = db["favorites"].join(offers, "property_id", "left_semi").select("buyer_id", "property_id").distinct().groupBy(
        "property_id").agg(F.count(F.lit(1)).alias("savers"))
    visits = db["inspections"].join(offers, "property_id", "left_semi").groupBy("property_id").agg(
        F.count(F.lit(1)).alias("inspections"), F.max("date").alias("last_inspection"))
    told = offers
    for part in (savers, visits, count_able_buyers(offers, db["buyers"])):
        told = told.join(part, "property_id", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return sellers.join(told, "property_id").select(
        "seller_id", "property_id", "listing_id", "list_price",
        F.date_diff(F.lit(as_of), F.col("listing_date").cast("date")).alias("days_listed"),
        count("savers"), count("inspections"), F.col("last_inspection").cast("date").alias("last_inspection"),
        count("possible_buyers"))


SELLER_REPORT_SQL = """
WITH s AS (
  SELECT listing_id, arg_max({'status': status, 'price': list_price}, (changed_at, change_id)) AS x
  FROM listing_changes WHERE changed_at < TIMESTAMP '2025-07-01' GROUP BY 1
), o AS (
  SELECT DISTINCT l.property_id, l.listing_id, l.listing_date, s.x.price AS price
  FROM listings l JOIN s USING (listing_id) WHERE s.x.status = 'available' AND s.x.price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.property_id ORDER BY s.x.price, l.listing_id) = 1
)
SELECT e.seller_id, e.property_id, o.listing_id, o.price AS list_price,
       CAST(date_diff('day', CAST(o.listing_date AS DATE), DATE '2025-07-01') AS INTEGER) AS days_listed,
       (SELECT count(DISTINCT buyer_id) FROM favorites f WHERE f.property_id = e.property_id) AS savers,
       (SELECT count(*) FROM inspections i WHERE i.property_id = e.property_id) AS inspections,
       (SELECT CAST(max(date) AS DATE) FROM inspections i WHERE i.property_id = e.property_id) AS last_inspection,
       (SELECT count(*) FROM buyers b JOIN homes h ON h.neighborhood_id = b.preferred_neighborhood_id
        WHERE h.property_id = e.property_id AND b.budget >= o.price) AS possible_buyers
FROM sellers e JOIN o ON o.property_id = e.property_id
"""


def seller_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_report(open_tables(spark, data_dir))
