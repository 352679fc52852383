"""Per-entity KPI tables: neighborhoods, agents and buyers.

Each function serves many ids at once (default: all) and returns one row per
requested id, so an unknown id still gets zero counts and null measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, money
from ..schema import AVAILABLE, SOLD
from ..sources.tables import Tables, open_tables
from .analytics import distinct_favorites


def _requested(db: Tables, table: str, column: str, ids: Sequence[int] | None) -> DataFrame:
    if ids is None:
        return db[table].select(column).distinct()
    spark = db[table].sparkSession
    return spark.createDataFrame([(int(i),) for i in dict.fromkeys(ids)], f"{column} bigint")


# --------------------------------------------------------------------------- neighborhood_stats

def neighborhood_stats(db: Tables, ids: Sequence[int] | None = None) -> DataFrame:
    """Price summary and school rating per neighborhood id.

    ``property_cnt`` counts homes of a neighborhood present in ``neighborhoods``;
    ``avg_school`` is the neighborhood's own rating when it has a home.
    """
    per_home = db["homes"].groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("_cnt"), exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    hoods = db["neighborhoods"].select("neighborhood_id", "school_rating")
    stats = hoods.join(per_home, "neighborhood_id", "left")
    out = _requested(db, "neighborhoods", "neighborhood_id", ids).join(stats, "neighborhood_id", "left")
    cnt = F.coalesce(F.col("_cnt"), F.lit(0)).cast("long")
    return out.select(
        "neighborhood_id", cnt.alias("property_cnt"), "avg_price", "min_price", "max_price",
        F.when(cnt > 0, F.col("school_rating").cast("double")).alias("avg_school"))


NEIGHBORHOOD_STATS_SQL = """
WITH agg AS (
  SELECT h.neighborhood_id, count(*) AS c, avg(h.price) AS a, min(h.price) AS mi, max(h.price) AS ma
  FROM homes h JOIN neighborhoods n ON n.neighborhood_id = h.neighborhood_id GROUP BY h.neighborhood_id
)
SELECT ids.neighborhood_id, coalesce(agg.c, 0) AS property_cnt, agg.a AS avg_price, agg.mi AS min_price,
       agg.ma AS max_price,
       CASE WHEN coalesce(agg.c, 0) > 0 THEN n.school_rating::DOUBLE END AS avg_school
FROM (SELECT DISTINCT neighborhood_id FROM neighborhoods) ids
LEFT JOIN agg ON agg.neighborhood_id = ids.neighborhood_id
LEFT JOIN neighborhoods n ON n.neighborhood_id = ids.neighborhood_id
"""


# --------------------------------------------------------------------------- agent_kpis

def agent_kpis(db: Tables, ids: Sequence[int] | None = None) -> DataFrame:
    """Listing and sales figures per agent over homes x listings x sales, as the agent report counts them.

    The report joins each home to all its listings and all its sales, so a home
    with L listings and T sales weighs max(L,1) x max(T,1) rows.  That product is
    never built here: each home's listings and sales are summarised separately and
    the weights applied arithmetically, which gives the same numbers without the
    fan-out on homes with many listings and resales.
    """
    listings = db["listings"].dropDuplicates(["listing_id"]).groupBy("property_id").agg(
        F.count(F.lit(1)).alias("_l"),
        F.count_if(F.col("status") == AVAILABLE).alias("_la"),
        F.count_if(F.col("status") == SOLD).alias("_ls"))
    sales = db["home_sales"].groupBy("property_id").agg(
        F.count(F.lit(1)).alias("_t"), F.sum(money("amount")).alias("_sum"),
        F.count("amount").alias("_n"), F.max("date").alias("_last"))
    homes = db["homes"].where(F.col("agent_id").isNotNull()).select("agent_id", "property_id")
    per_home = homes.join(listings, "property_id", "left").join(sales, "property_id", "left")
    lw = F.greatest(F.coalesce(F.col("_l"), F.lit(0)), F.lit(1))
    tw = F.greatest(F.coalesce(F.col("_t"), F.lit(0)), F.lit(1))
    per_agent = per_home.groupBy("agent_id").agg(
        F.sum(F.coalesce(F.col("_la"), F.lit(0)) * tw).alias("active_listings"),
        F.sum(F.coalesce(F.col("_ls"), F.lit(0)) * tw).alias("sold_listings"),
        F.sum(lw * tw).alias("total_properties"),
        F.sum(F.col("_sum") * lw).alias("_value"),
        F.sum(F.coalesce(F.col("_n"), F.lit(0)) * lw).alias("_cnt"),
        F.max("_last").alias("last_sale_date"))
    out = _requested(db, "agents", "agent_id", ids).join(per_agent, "agent_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "agent_id",
        F.coalesce(F.col("active_listings").cast("long"), zero).alias("active_listings"),
        F.coalesce(F.col("sold_listings").cast("long"), zero).alias("sold_listings"),
        F.coalesce(F.col("total_properties").cast("long"), zero).alias("total_properties"),
        F.col("_value").cast("double").alias("total_sales_value"),
        F.when(F.col("_cnt") > 0, (F.col("_value") / F.col("_cnt")).cast("double")).alias("avg_sale_amount"),
        "last_sale_date")


# --------------------------------------------------------------------------- buyer_activity_summary

def buyer_activity_summary(db: Tables, ids: Sequence[int] | None = None) -> DataFrame:
    """Per buyer: saved homes, inspections, total spend, latest inspection and purchase.

    The three sources are summarised independently and joined on buyer id, so no
    source multiplies another.  Spend is null, not 0, for a buyer who never bought.
    """
    favs = distinct_favorites(db["favorites"]).groupBy("buyer_id").agg(F.count(F.lit(1)).alias("_f"))
    insp = db["inspections"].groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("_i"), F.max("date").alias("last_inspection"))
    sales = db["home_sales"].groupBy("buyer_id").agg(
        F.sum(money("amount")).cast("double").alias("total_purchased"), F.max("date").alias("last_purchase"))
    out = (_requested(db, "buyers", "buyer_id", ids)
           .join(favs, "buyer_id", "left").join(insp, "buyer_id", "left").join(sales, "buyer_id", "left"))
    return out.select(
        "buyer_id",
        F.coalesce(F.col("_f"), F.lit(0)).cast("long").alias("favourite_cnt"),
        F.coalesce(F.col("_i"), F.lit(0)).cast("long").alias("inspection_cnt"),
        "total_purchased", "last_inspection", "last_purchase")


def neighborhood_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhood_stats(open_tables(spark, data_dir))


def agent_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_kpis(open_tables(spark, data_dir))


def buyer_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_activity_summary(open_tables(spark, data_dir))
