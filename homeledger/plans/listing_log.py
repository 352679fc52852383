"""Reports over the log of listing changes: stays on the market, and supply per neighborhood and month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..schema import AVAILABLE, SOLD
from ..sources.tables import open_tables

FIRST_MONTH, LAST_MONTH = dt.date(2019, 1, 1), dt.date(2025, 6, 1)


def listing_status_history(changes: DataFrame) -> DataFrame:
    """Every stay of a listing on the market: when it opened, when and by which sale it ended.

    A stay opens with the first 'available' change after a 'sold' one or after nothing, and ends
    with the next 'sold' change; other statuses are passed over.  An open stay has no end.  The
    windows run over one listing's changes, which a listing has few of.
    """
    log = changes.where(F.col("status").isin(AVAILABLE, SOLD)).select(
        "listing_id", "change_id", "changed_at", "status", "transaction_id").distinct()
    in_time = Window.partitionBy("listing_id").orderBy("changed_at", "change_id")
    # Only changes of status matter: openings, and the sale that follows each.
    turns = log.withColumn("_before", F.lag("status").over(in_time)).where(
        ~F.col("status").eqNullSafe(F.col("_before")))
    stays = turns.select(
        "listing_id", "status", F.col("changed_at").alias("available_at"),
        F.lead("changed_at").over(in_time).alias("sold_at"),
        F.lead("transaction_id").over(in_time).alias("transaction_id"),
        F.count_if(F.col("status") == AVAILABLE).over(in_time).cast("int").alias("stay"))
    return stays.where(F.col("status") == AVAILABLE).select(
        "listing_id", "stay", "available_at", "sold_at", "transaction_id",
        F.date_diff(utc_date("sold_at"), utc_date("available_at")).alias("days_on_market"))


LISTING_STATUS_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_changes WHERE status IN ('available', 'sold')),
opens AS (
  SELECT listing_id, changed_at, change_id FROM c a WHERE status = 'available' AND coalesce((
    SELECT arg_max(b.status, (b.changed_at, b.change_id)) FROM c b
    WHERE b.listing_id = a.listing_id AND (b.changed_at, b.change_id) < (a.changed_at, a.change_id)), 'sold') = 'sold'
), ends AS (
  SELECT o.*, (SELECT min((s.changed_at, s.change_id, s.transaction_id)) FROM c s WHERE s.status = 'sold'
    AND s.listing_id = o.listing_id AND (s.changed_at, s.change_id) > (o.changed_at, o.change_id)) AS e
  FROM opens o
)
SELECT listing_id, CAST(row_number() OVER (PARTITION BY listing_id ORDER BY changed_at, change_id) AS INTEGER) AS stay,
       changed_at AS available_at, e[1] AS sold_at, e[3] AS transaction_id,
       CAST(date_diff('day', CAST(changed_at AS DATE), CAST(e[1] AS DATE)) AS INTEGER) AS days_on_market
FROM ends
"""


def open_month_ranges(changes: DataFrame, first_month: dt.date = FIRST_MONTH,
                      last_month: dt.date = LAST_MONTH) -> DataFrame:
    """(listing_id, list_price, _from, _until): the months at whose ends a listing is available, as ranges.

    A listing stands as in its latest change.  A change holds from its own month until the month before
    the next change, which is no month at all if both fall in one.  The window runs over one listing's
    changes, which a listing has few of.
    """
    following = F.lead("_from").over(Window.partitionBy("listing_id").orderBy("changed_at", "change_id"))
    held = changes.withColumn("_from", F.trunc(utc_date("changed_at"), "month")).withColumn("_next", following)
    return held.where(F.col("status") == AVAILABLE).select(
        "listing_id", "list_price", F.greatest("_from", F.lit(first_month)).alias("_from"),
        F.least(F.add_months("_next", -1), F.lit(last_month)).alias("_until")).where("_from <= _until")


def months_between(first: str, last: str) -> Column:
    """One row per month from ``first`` to ``last``."""
    return F.explode(F.sequence(first, last, F.expr("interval 1 month")))


def months_of_supply(homes: DataFrame, listings: DataFrame, changes: DataFrame, sales: DataFrame,
                     first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Per neighborhood and month: homes open at its end, sales in it, and how long the open homes would last.

    Homes are counted by the months in which they become open or stop being so.  Single months appear only
    in the counts per neighborhood.
    """
    placed = homes.where(F.col("neighborhood_id").isNotNull()).select("property_id", "neighborhood_id")
    homes_of = listings.select("listing_id", "property_id").distinct()
    # A home with several open listings is open once: each range starts after the ones before it.
    earlier = Window.partitionBy("property_id").orderBy("_from", "_until").rowsBetween(Window.unboundedPreceding, -1)
    ranges = open_month_ranges(changes, first_month, last_month).join(homes_of, "listing_id").select(
        "property_id", "_from", "_until", F.max("_until").over(earlier).alias("_covered")).withColumn(
        "_from", F.greatest("_from", F.add_months("_covered", 1))).where("_from <= _until")
    turns = ranges.join(placed, "property_id").select("neighborhood_id", F.inline(F.array(
        F.struct(F.col("_from").alias("month"), F.lit(1).alias("_change")),
        F.struct(F.add_months("_until", 1).alias("month"), F.lit(-1).alias("_change"))))).withColumn("_sold", F.lit(0))
    sold = sales.select("property_id", F.trunc("date", "month").alias("month")).where(
        F.col("month") >= first_month).join(placed, "property_id").select(
        "neighborhood_id", "month", F.lit(0).alias("_change"), F.lit(1).alias("_sold"))
    months = turns.unionByName(sold).where(F.col("month") <= last_month).groupBy("neighborhood_id", "month").agg(
        F.sum("_change").alias("_change"), F.sum("_sold").alias("_sold"))
    in_time = Window.partitionBy("neighborhood_id").orderBy("month")
    held = months.select(
        "neighborhood_id", F.col("month").alias("_from"), "_sold", F.sum("_change").over(in_time).alias("open_homes"),
        F.least(F.add_months(F.lead("month").over(in_time), -1), F.lit(last_month)).alias("_until"))
    counts = held.select("*", months_between("_from", "_until").alias("month")).select(
        "neighborhood_id", "month", "open_homes",
        F.when(F.col("month") == F.col("_from"), F.col("_sold")).otherwise(0).alias("sales_cnt")).where(
        "open_homes > 0 OR sales_cnt > 0")
    return counts.withColumn("months_of_supply", F.when(
        F.col("sales_cnt") > 0, F.col("open_homes") / F.col("sales_cnt")))


MONTHS_OF_SUPPLY_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
c AS (SELECT DISTINCT * FROM listing_changes),
state AS (
  SELECT m.month, c.listing_id, arg_max(coalesce(c.status, ''), (c.changed_at, c.change_id)) AS status
  FROM m JOIN c ON c.changed_at < m.month + INTERVAL 1 MONTH GROUP BY 1, 2
), o AS (
  SELECT h.neighborhood_id, s.month, count(DISTINCT h.property_id) AS n
  FROM state s JOIN listings l USING (listing_id) JOIN homes h USING (property_id)
  WHERE s.status = 'available' AND h.neighborhood_id IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT h.neighborhood_id, CAST(date_trunc('month', x.date) AS DATE) AS month, count(*) AS n
  FROM home_sales x JOIN homes h USING (property_id)
  WHERE h.neighborhood_id IS NOT NULL AND x.date >= DATE '2019-01-01' AND x.date < DATE '2025-07-01' GROUP BY 1, 2
)
SELECT neighborhood_id, month, coalesce(o.n, 0) AS open_homes, coalesce(s.n, 0) AS sales_cnt,
       CASE WHEN s.n > 0 THEN coalesce(o.n, 0) / s.n END AS months_of_supply
FROM o FULL JOIN s USING (neighborhood_id, month)
"""


AS_OF = dt.date(2025, 7, 1)


def time_to_sale_curves(homes: DataFrame, listings: DataFrame, changes: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per neighborhood the share of stays on the market that are still unsold after so many days.

    Stays that are still open count among those at risk for as long as they have lasted, and not as
    unsold for good: the product-limit estimate.  The windows run over one neighborhood's distinct
    lengths in days, which the calendar bounds.
    """
    start = F.timestamp_micros(F.unix_date(F.lit(as_of)).cast("long") * 86_400_000_000)
    stays = listing_status_history(changes.where(F.col("changed_at") < start))
    placed = homes.where(F.col("neighborhood_id").isNotNull()).select("property_id", "neighborhood_id")
    homes_of = listings.select("listing_id", "property_id").distinct().join(placed, "property_id")
    so_far = F.datediff(F.lit(as_of), utc_date("available_at"))
    lengths = stays.join(homes_of, "listing_id").groupBy(
        "neighborhood_id", F.coalesce("days_on_market", so_far).cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("_stays"), F.count_if(F.col("sold_at").isNotNull()).alias("sold"))
    longest_first = Window.partitionBy("neighborhood_id").orderBy(F.desc("days"))
    ended = lengths.withColumn("at_risk", F.sum("_stays").over(longest_first)).where("sold > 0")
    return ended.select("neighborhood_id", "days", "at_risk", "sold", F.product(1 - F.col("sold") / F.col("at_risk")).over(
        Window.partitionBy("neighborhood_id").orderBy("days")).alias("share_unsold"))


def listing_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_status_history(spark.read.parquet(f"{data_dir}/listing_changes.parquet"))


def months_of_supply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = open_tables(spark, data_dir)
    changes = spark.read.parquet(f"{data_dir}/listing_changes.parquet")
    return months_of_supply(db["homes"], db["listings"], changes, db["home_sales"])


def time_to_sale_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = open_tables(spark, data_dir)
    return time_to_sale_curves(db["homes"], db["listings"], spark.read.parquet(f"{data_dir}/listing_changes.parquet"))
