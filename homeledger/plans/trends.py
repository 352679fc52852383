"""Market trend reports: how listings turn into sales, and neighborhood sale prices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import global_positions
from ..sources.tables import Tables, open_tables
from .market import lower_medians

FUNNEL_DAYS = 90


def listing_funnel_by_month(db: Tables, days: int = FUNNEL_DAYS) -> DataFrame:
    """Per month of listing date: distinct listings opened and those whose home sold within ``days``.

    A listing converts when its home has a sale dated from the listing date to the
    listing date plus ``days``, inclusive.  Listings without a home or a date are left out.
    """
    lst = db["listings"].dropDuplicates(["listing_id"]).where(
        F.col("property_id").isNotNull() & F.col("listing_date").isNotNull()).select(
        "listing_id", "property_id", "listing_date")
    sales = db["home_sales"].where(F.col("date").isNotNull()).select("property_id", F.col("date").alias("_sd"))
    hits = lst.join(sales, "property_id").where(
        (F.col("_sd") >= F.col("listing_date")) & (F.col("_sd") <= F.date_add("listing_date", days))
    ).select("listing_id").distinct().withColumn("_hit", F.lit(1))
    tagged = lst.join(hits, "listing_id", "left")
    agg = tagged.groupBy(F.trunc("listing_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("listed"), F.count("_hit").alias("sold_within"))
    return agg.select("month", "listed", "sold_within",
                      (F.col("sold_within") / F.col("listed")).cast("double").alias("sell_rate"))


LISTING_FUNNEL_BY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT listing_id, property_id, listing_date FROM listings
           WHERE property_id IS NOT NULL AND listing_date IS NOT NULL),
t AS (
  SELECT l.*, EXISTS (SELECT 1 FROM home_sales s WHERE s.property_id = l.property_id AND s.date IS NOT NULL
                      AND s.date >= l.listing_date AND s.date <= l.listing_date + 90) AS hit
  FROM l
)
SELECT date_trunc('month', listing_date)::DATE AS month, count(*) AS listed,
       count(*) FILTER (WHERE hit) AS sold_within, (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS sell_rate
FROM t GROUP BY 1
"""


def neighborhood_sale_price_trend(db: Tables) -> DataFrame:
    """Monthly lower-median sale amount per neighborhood, with the previous month that had sales.

    Sales count for the neighborhood their home has now.  Medians come from the
    range-split global order (no neighborhood gathered in one task); the previous
    month is the row one position earlier in (neighborhood, month) order.
    """
    sales = db["home_sales"].where(F.col("date").isNotNull() & (F.col("amount") > 0)).select(
        "transaction_id", "property_id", "amount", F.trunc("date", "month").alias("month"))
    homes = db["homes"].where(F.col("neighborhood_id").isNotNull()).select("property_id", "neighborhood_id")
    j = sales.join(homes, "property_id").withColumn(
        "_g", F.concat_ws("|", F.col("neighborhood_id").cast("string"), F.col("month").cast("string")))
    med = lower_medians(j.select("_g", "amount", "transaction_id"), "_g", "amount", "transaction_id")
    counts = j.groupBy("_g", "neighborhood_id", "month").agg(F.count(F.lit(1)).alias("sales_cnt"))
    rows = counts.join(med, "_g").select("neighborhood_id", "month", "sales_cnt",
                                         F.col("median_price").alias("median_amount"))
    pos = global_positions(rows, [F.asc("neighborhood_id"), F.asc("month")], "_pos")
    prev = pos.select("neighborhood_id", (F.col("_pos") + 1).alias("_pos"),
                      F.col("median_amount").alias("prev_median_amount"))
    out = pos.join(prev, ["neighborhood_id", "_pos"], "left")
    change = F.when(F.col("prev_median_amount").isNull(), F.lit(None)).otherwise(
        (F.col("median_amount") - F.col("prev_median_amount")) / F.col("prev_median_amount") * 100)
    return out.select("neighborhood_id", "month", "sales_cnt", "median_amount", "prev_median_amount",
                      change.cast("double").alias("change_pct"))


NEIGHBORHOOD_SALE_PRICE_TREND_SQL = """
WITH s AS (
  SELECT h.neighborhood_id, date_trunc('month', x.date)::DATE AS month, x.amount, x.transaction_id
  FROM home_sales x JOIN homes h ON h.property_id = x.property_id
  WHERE x.date IS NOT NULL AND x.amount > 0 AND h.neighborhood_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY neighborhood_id, month ORDER BY amount, transaction_id) AS rn,
         count(*) OVER (PARTITION BY neighborhood_id, month) AS n FROM s
), m AS (
  SELECT neighborhood_id, month, n AS sales_cnt, amount AS median_amount FROM r WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)
), p AS (
  SELECT *, lag(median_amount) OVER (PARTITION BY neighborhood_id ORDER BY month) AS prev_median_amount FROM m
)
SELECT neighborhood_id, month, sales_cnt, median_amount, prev_median_amount,
       CASE WHEN prev_median_amount IS NULL THEN NULL
            ELSE (median_amount - prev_median_amount) / prev_median_amount * 100 END AS change_pct
FROM p
"""


def listing_funnel_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_funnel_by_month(open_tables(spark, data_dir))


def neighborhood_sale_price_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhood_sale_price_trend(open_tables(spark, data_dir))


def agent_workload_balance(db: Tables) -> DataFrame:
    """Homes and open listings per agent against the brokerage's lower-median agent.

    Every agent in ``agents`` gets a row, agents without homes included.  The
    median is taken over all agents' home counts by the range-split global order,
    so no single task holds every agent.  ``load_ratio`` is homes over that median
    (null when the median is 0).
    """
    agents = db["agents"].select("agent_id", "name").dropDuplicates(["agent_id"])
    homes = db["homes"].where(F.col("agent_id").isNotNull()).select("agent_id", "property_id")
    open_homes = homes.join(db["listings"].where(F.col("status") == "available").select("property_id").distinct(),
                            "property_id", "left_semi")
    hc = homes.groupBy("agent_id").agg(F.count(F.lit(1)).alias("_h"))
    oc = open_homes.groupBy("agent_id").agg(F.count(F.lit(1)).alias("_o"))
    per = agents.join(hc, "agent_id", "left").join(oc, "agent_id", "left").select(
        "agent_id", "name", F.coalesce("_h", F.lit(0)).cast("long").alias("homes"),
        F.coalesce("_o", F.lit(0)).cast("long").alias("open_homes"))
    med = lower_medians(per.select(F.lit(1).alias("_g"), F.col("homes").cast("double").alias("homes"), "agent_id"),
                        "_g", "homes", "agent_id")
    out = per.withColumn("median_homes", med.select("median_price").scalar())
    ratio = F.when(F.col("median_homes") > 0, F.col("homes") / F.col("median_homes"))
    return out.select("agent_id", "name", "homes", "open_homes", "median_homes", ratio.cast("double").alias("load_ratio"))


AGENT_WORKLOAD_BALANCE_SQL = """
WITH a AS (SELECT DISTINCT agent_id, name FROM agents),
h AS (SELECT agent_id, count(*) AS c FROM homes WHERE agent_id IS NOT NULL GROUP BY 1),
o AS (SELECT h.agent_id, count(*) AS c FROM homes h
      WHERE h.agent_id IS NOT NULL AND h.property_id IN (SELECT property_id FROM listings WHERE status = 'available')
      GROUP BY 1),
p AS (SELECT a.agent_id, a.name, coalesce(h.c, 0) AS homes, coalesce(o.c, 0) AS open_homes
      FROM a LEFT JOIN h ON h.agent_id = a.agent_id LEFT JOIN o ON o.agent_id = a.agent_id),
r AS (SELECT homes, row_number() OVER (ORDER BY homes, agent_id) AS rn, count(*) OVER () AS n FROM p),
m AS (SELECT CAST(homes AS DOUBLE) AS median_homes FROM r WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT p.agent_id, p.name, p.homes, p.open_homes, m.median_homes,
       CASE WHEN m.median_homes > 0 THEN p.homes / m.median_homes END AS load_ratio
FROM p, m
"""


def agent_workload_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_workload_balance(open_tables(spark, data_dir))
