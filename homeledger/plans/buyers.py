"""Buyers: merging those registered twice, and what their budgets can buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from ..sources.store import publish, published, staged
from ..sources.tables import Tables, open_tables
from .listing_log import months_between, open_month_ranges

# Tables whose rows name a buyer, with the count that reports how many a merge moved.
BUYER_TABLES = {"home_sales": "sales_moved", "mortgages": "mortgages_moved", "inspections": "inspections_moved",
                "desk_requests": "requests_moved", "favorites": "favorites_moved"}


def merge_duplicate_buyers(db: Tables, folder: str | None = None) -> DataFrame:
    """Merge buyers with the same email into the one with the smallest id.

    Returns a row per removed buyer with the buyer that stays and the rows that moved.  Emails are
    compared exactly; null and empty ones match nobody.  With ``folder`` the buyers and every table
    that names one are published together.
    """
    spark = db["buyers"].sparkSession
    if folder is not None and (done := published(spark, folder)) is not None:
        return done["merged"]
    buyers = db["buyers"]
    shared = buyers.where(F.col("email") != "").groupBy("email").agg(
        F.min("buyer_id").alias("kept_buyer_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    merged = staged(buyers.join(shared, "email").where("buyer_id != kept_buyer_id").select(
        "buyer_id", "kept_buyer_id"), "merged-buyers")
    report = merged
    for table, count in BUYER_TABLES.items():
        rows = db[table]
        if table == "desk_requests":
            rows = rows.select("request_id", "buyer_id").distinct()
        elif table == "favorites":
            rows = rows.distinct()
        moved = rows.join(merged, "buyer_id", "left_semi").groupBy("buyer_id").agg(F.count(F.lit(1)).alias(count))
        report = report.join(moved, "buyer_id", "left")
    report = report.select("buyer_id", "kept_buyer_id", *(
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in BUYER_TABLES.values()))
    if folder is None:
        return report
    tables = {"merged": report, "buyers": buyers.join(merged, "buyer_id", "left_anti").select(*buyers.columns)}
    for table in BUYER_TABLES:
        rows = db[table]
        tables[table] = rows.join(merged, "buyer_id", "left").withColumn(
            "buyer_id", F.coalesce("kept_buyer_id", "buyer_id")).select(*rows.columns)
    tables["favorites"] = tables["favorites"].distinct()
    return publish(spark, folder, tables)["merged"]


MERGE_DUPLICATE_BUYERS_SQL = """
WITH m AS (
  SELECT buyer_id, k AS kept_buyer_id FROM (
    SELECT buyer_id, email, min(buyer_id) OVER (PARTITION BY email) AS k FROM buyers WHERE email <> '') WHERE buyer_id <> k
)
SELECT buyer_id, kept_buyer_id,
       (SELECT count(*) FROM home_sales x WHERE x.buyer_id = m.buyer_id) AS sales_moved,
       (SELECT count(*) FROM mortgages x WHERE x.buyer_id = m.buyer_id) AS mortgages_moved,
       (SELECT count(*) FROM inspections x WHERE x.buyer_id = m.buyer_id) AS inspections_moved,
       (SELECT count(DISTINCT request_id) FROM desk_requests x WHERE x.buyer_id = m.buyer_id) AS requests_moved,
       (SELECT count(DISTINCT property_id) FROM favorites x WHERE x.buyer_id = m.buyer_id) AS favorites_moved
FROM m
"""


def cheapest_open_homes(db: Tables) -> DataFrame:
    """(neighborhood_id, month, list_price, property_id): the cheapest home open at each month's end, ties by id.

    The lowest prices come first, as plain minima.  The homes are then looked up by price among the months'
    ranges, so no month of a listing is ever sorted.  Ranges of one neighborhood are kept together, so a task
    holds the months of few neighborhoods.
    """
    homes = db["homes"].where(F.col("neighborhood_id").isNotNull()).select("property_id", "neighborhood_id")
    home_of = db["listings"].select("listing_id", "property_id").distinct()
    ranges = staged(open_month_ranges(db["listing_changes"]).where(F.col("list_price").isNotNull()).join(
        home_of, "listing_id").join(homes, "property_id").select(
        "neighborhood_id", "property_id", "list_price", "_from", "_until").hint("rebalance", F.col("neighborhood_id")),
        "open-homes")
    lowest = ranges.select("neighborhood_id", "list_price", months_between("_from", "_until").alias("month")).groupBy(
        "neighborhood_id", "month").agg(F.min("list_price").alias("list_price"))
    return lowest.join(ranges, ["neighborhood_id", "list_price"]).where("month BETWEEN _from AND _until").groupBy(
        "neighborhood_id", "month", "list_price").agg(F.min("property_id").alias("property_id"))


def buyer_budget_gap(db: Tables) -> DataFrame:
    """Per buyer and month: the cheapest open home in the preferred neighborhood at its end, and budget less price.

    Prices are reduced to one home per neighborhood and month before any buyer is joined.
    """
    buyers = db["buyers"].where(F.col("budget").isNotNull()).select(
        "buyer_id", "budget", F.col("preferred_neighborhood_id").alias("neighborhood_id"))
    return buyers.join(cheapest_open_homes(db), "neighborhood_id").select(
        "buyer_id", "month", F.col("property_id").alias("cheapest_property_id"),
        F.col("list_price").alias("cheapest_price"), (F.col("budget") - F.col("list_price")).alias("gap"))


BUYER_BUDGET_GAP_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (
  SELECT m.month, c.listing_id, arg_max({'status': c.status, 'price': c.list_price}, (c.changed_at, c.change_id)) AS x
  FROM m JOIN listing_changes c ON c.changed_at < m.month + INTERVAL 1 MONTH GROUP BY 1, 2
), o AS (
  SELECT h.neighborhood_id, s.month, h.property_id, s.x.price AS price
  FROM s JOIN (SELECT DISTINCT listing_id, property_id FROM listings) l USING (listing_id) JOIN homes h USING (property_id)
  WHERE s.x.status = 'available' AND s.x.price IS NOT NULL
), c AS (
  SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY neighborhood_id, month ORDER BY price, property_id) = 1
)
SELECT b.buyer_id, c.month, c.property_id AS cheapest_property_id, c.price AS cheapest_price, b.budget - c.price AS gap
FROM buyers b JOIN c ON c.neighborhood_id = b.preferred_neighborhood_id WHERE b.budget IS NOT NULL
"""


def merge_duplicate_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_duplicate_buyers(open_tables(spark, data_dir), job_folder(spark, "merge_duplicate_buyers", data_dir))


def buyer_budget_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_budget_gap(open_tables(spark, data_dir))
