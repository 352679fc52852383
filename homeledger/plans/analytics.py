"""Analytical reports over the brokerage tables.

Each report takes the table mapping ``db`` first and returns a lazy DataFrame;
``*_job(spark, data_dir)`` runs it on a folder of Parquet tables.  The SQL
constants state the same results for DuckDB over views named like the tables;
tests compare the two.

Scale notes shared by all reports:

* Joins to ``neighborhoods`` and ``agents`` are left to Spark's size-checked
  broadcast (``autoBroadcastJoinThreshold``); beyond it they fall back to a
  sort-merge join, and AQE splits the hot keys (agent 42, the big neighborhoods).
* Per-group results are hash aggregates with map-side combine, never a window
  over a raw group, so a group holding a third of the rows costs one row per
  map task.  Unpartitioned windows only run after aggregation (one row per
  neighborhood or month).
* Means are taken over ``decimal(24,6)`` and rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import money, rounded_mean, rounded_ratio_pct
from ..operators.numbering import rank_desc
from ..operators.ranking import desc_nulls_first_key, first_per_group
from ..schema import AVAILABLE
from ..sources.tables import Tables, open_tables

AS_OF = dt.date(2025, 7, 1)


def available_listings(listings: DataFrame) -> DataFrame:
    """Distinct listings whose status is exactly 'available'."""
    return listings.where(F.col("status") == AVAILABLE).dropDuplicates(["listing_id"])


def distinct_favorites(favorites: DataFrame) -> DataFrame:
    """One row per saved (buyer, home) pair."""
    return favorites.select("buyer_id", "property_id").distinct()


# --------------------------------------------------------------------------- top_family_homes

def top_family_homes(db: Tables, min_rating: int = 8, min_beds: int = 3, k: int = 10) -> DataFrame:
    """The k dearest homes with at least ``min_beds`` bedrooms in neighborhoods rated ``min_rating``+.

    Homes whose neighborhood or agent is missing or unknown drop out (inner joins).
    Null prices sort first; ties go to the smaller property_id.
    """
    homes = db["homes"].where(F.col("bedrooms") >= min_beds).select(
        "property_id", "address", "price", "neighborhood_id", "agent_id")
    hoods = db["neighborhoods"].where(F.col("school_rating") >= min_rating).select(
        "neighborhood_id", F.col("name").alias("neighborhood"))
    agents = db["agents"].select("agent_id", F.col("name").alias("agent"))
    joined = homes.join(hoods, "neighborhood_id").join(agents, "agent_id")
    return (joined.orderBy(F.desc_nulls_first("price"), F.asc("property_id")).limit(k)
            .select("property_id", "address", "price", "neighborhood", "agent"))


# --------------------------------------------------------------------------- expensive_neighborhoods

def expensive_neighborhoods(db: Tables, min_avg: float = 500000.0) -> DataFrame:
    """Neighborhood names whose homes' mean price exceeds ``min_avg``, dearest first.

    Groups by the stored name, so neighborhoods sharing a name merge; ``listing_cnt``
    counts the group's homes, null prices included.  The threshold is compared
    exactly (sum > min_avg x count) before the mean is rounded to cents.
    """
    joined = db["homes"].select("neighborhood_id", "price").join(
        db["neighborhoods"].select("neighborhood_id", "name"), "neighborhood_id")
    agg = joined.groupBy("name").agg(
        F.count(F.lit(1)).alias("listing_cnt"),
        F.sum(money("price")).alias("_sum"),
        F.count("price").alias("_n"),
        rounded_mean("price", 2).alias("avg_price"),
    )
    keep = agg.where((F.col("_n") > 0) & (F.col("_sum") > F.lit(min_avg).cast("decimal(24,6)") * F.col("_n")))
    return keep.select("name", "listing_cnt", "avg_price").orderBy(F.desc("avg_price"), F.asc_nulls_last("name"))


EXPENSIVE_NEIGHBORHOODS_SQL = """
WITH g AS (
  SELECT n.name, count(*) AS listing_cnt,
         sum(round(h.price * 1000000)::HUGEINT) AS s, count(h.price) AS c
  FROM homes h JOIN neighborhoods n ON h.neighborhood_id = n.neighborhood_id
  GROUP BY n.name
)
SELECT name, listing_cnt,
       CAST(sign(s) * ((2 * abs(s) * 100 + c * 1000000) // (2 * c * 1000000)) AS DOUBLE) / 100 AS avg_price
FROM g
WHERE c > 0 AND s > 500000::HUGEINT * 1000000 * c
ORDER BY avg_price DESC, name ASC NULLS LAST
"""


# --------------------------------------------------------------------------- neighborhood_price_rank

def neighborhood_price_rank(db: Tables) -> DataFrame:
    """League table of neighborhoods by the mean price of their homes.

    One row per neighborhood id used by a home and present in ``neighborhoods``.
    A neighborhood whose homes have no price has a null mean, which ranks first;
    equal means share a rank with a gap after.  The rank comes from range-split
    global positions, so the number of neighborhoods never lands in one task.
    """
    means = db["homes"].where(F.col("neighborhood_id").isNotNull()).groupBy("neighborhood_id").agg(
        F.avg(money("price")).alias("_mean"))
    named = means.join(db["neighborhoods"].select("neighborhood_id", "name"), "neighborhood_id")
    ranked = rank_desc(named, "_mean", ["neighborhood_id", "name"], "price_rank")
    return ranked.select(
        "neighborhood_id", "name",
        F.round(F.col("_mean"), 0).cast("double").alias("avg_price"), "price_rank")


NEIGHBORHOOD_PRICE_RANK_SQL = """
WITH m AS (
  SELECT neighborhood_id, sum(round(price * 1000000)::HUGEINT) AS s, count(price) AS c,
         avg(price::DECIMAL(24,6)) AS mean
  FROM homes WHERE neighborhood_id IS NOT NULL GROUP BY neighborhood_id
)
SELECT m.neighborhood_id, n.name,
       CASE WHEN c = 0 THEN NULL
            ELSE CAST(sign(s) * ((2 * abs(s) + c * 1000000) // (2 * c * 1000000)) AS DOUBLE) END AS avg_price,
       CAST(rank() OVER (ORDER BY mean DESC NULLS FIRST) AS INTEGER) AS price_rank
FROM m JOIN neighborhoods n ON m.neighborhood_id = n.neighborhood_id
"""


# --------------------------------------------------------------------------- high_budget_buyers

def high_budget_buyers(db: Tables) -> DataFrame:
    """Buyers whose budget is strictly above the mean price of all homes.

    The mean is a scalar subquery over one global aggregate; no row when no home has a price.
    """
    mean = db["homes"].agg(F.avg(money("price"))).scalar()
    buyers = db["buyers"].select("buyer_id", "name", "budget")
    return buyers.where(money("budget") > mean)


# --------------------------------------------------------------------------- undervalued_homes

def undervalued_homes(db: Tables) -> DataFrame:
    """Homes priced strictly below the mean price of their own neighborhood id.

    The per-neighborhood sums are a combined aggregate joined back to the homes,
    not a window, so a large neighborhood never lands in one task.
    """
    homes = db["homes"].where(F.col("neighborhood_id").isNotNull())
    stats = homes.groupBy("neighborhood_id").agg(F.sum(money("price")).alias("_s"), F.count("price").alias("_n"))
    joined = homes.where(F.col("price").isNotNull()).join(stats, "neighborhood_id")
    return joined.where(money("price") * F.col("_n") < F.col("_s")).select("property_id", "address", "price")


# --------------------------------------------------------------------------- priciest_per_neighborhood

def priciest_per_neighborhood(db: Tables) -> DataFrame:
    """The dearest home of each neighborhood id, homes without one forming a group.

    Null prices count as dearest; ties go to the smallest property_id.
    """
    homes = db["homes"].select("property_id", "neighborhood_id", "price")
    order = desc_nulls_first_key("price") + [F.col("property_id")]
    best = first_per_group(homes, ["neighborhood_id"], order, ["property_id", "price"])
    return best.select("property_id", "neighborhood_id", "price")


# --------------------------------------------------------------------------- favorites

def favorite_counts(db: Tables) -> DataFrame:
    """Distinct savers of every home (0 when none); favorites of unknown homes are ignored.

    Pairs are deduplicated by a shuffle on the (buyer, home) pair, which spreads a
    hot home across partitions, then counted per home with map-side combine.
    """
    counts = distinct_favorites(db["favorites"]).groupBy("property_id").agg(F.count(F.lit(1)).alias("_cnt"))
    homes = db["homes"].select("property_id", "address")
    return homes.join(counts, "property_id", "left").select(
        "property_id", "address", F.coalesce(F.col("_cnt"), F.lit(0)).cast("long").alias("favorite_cnt"))


FAVORITE_COUNTS_SQL = """
SELECT h.property_id, h.address, coalesce(f.cnt, 0)::BIGINT AS favorite_cnt
FROM homes h
LEFT JOIN (SELECT property_id, count(DISTINCT buyer_id) AS cnt FROM favorites GROUP BY property_id) f
  ON h.property_id = f.property_id
"""


def most_favorited(db: Tables, k: int = 15) -> DataFrame:
    """The k homes saved by the most distinct buyers, ties by property_id; zero counts are eligible."""
    return favorite_counts(db).orderBy(F.desc("favorite_cnt"), F.asc("property_id")).limit(k)


MOST_FAVORITED_SQL = """
SELECT h.property_id, h.address, coalesce(f.cnt, 0)::BIGINT AS favorite_cnt
FROM homes h
LEFT JOIN (SELECT property_id, count(DISTINCT buyer_id) AS cnt FROM favorites GROUP BY property_id) f
  ON h.property_id = f.property_id
ORDER BY favorite_cnt DESC, h.property_id
LIMIT 15
"""


# --------------------------------------------------------------------------- idle agents

def _homes_with_available(db: Tables) -> DataFrame:
    return available_listings(db["listings"]).select("property_id").distinct()


def idle_agents(db: Tables) -> DataFrame:
    """Agents with no home, or with at least one home lacking an available listing.

    An agent with one listed and one unlisted home is included (``idle_agents_strict``
    is the stricter reading).  One aggregate per agent decides it.
    """
    listed = _homes_with_available(db).withColumn("_listed", F.lit(True))
    homes = db["homes"].where(F.col("agent_id").isNotNull()).select("agent_id", "property_id")
    flags = homes.join(listed, "property_id", "left").groupBy("agent_id").agg(
        F.min(F.coalesce(F.col("_listed"), F.lit(False))).alias("_all_listed"))
    agents = db["agents"].select("agent_id", "name")
    out = agents.join(flags, "agent_id", "left")
    return out.where(F.col("_all_listed").isNull() | ~F.col("_all_listed")).select("agent_id", "name").distinct()


def idle_agents_strict(db: Tables) -> DataFrame:
    """Agents none of whose homes has an available listing, agents without homes included."""
    busy = db["homes"].select("agent_id", "property_id").join(_homes_with_available(db), "property_id", "left_semi")
    return db["agents"].select("agent_id", "name").join(busy.select("agent_id"), "agent_id", "left_anti")


IDLE_AGENTS_STRICT_SQL = """
SELECT a.agent_id, a.name FROM agents a
WHERE NOT EXISTS (
  SELECT 1 FROM homes h JOIN listings l ON l.property_id = h.property_id
  WHERE h.agent_id = a.agent_id AND l.status = 'available')
"""


# --------------------------------------------------------------------------- buyer_leads

def buyer_leads(db: Tables) -> DataFrame:
    """Buyers with at least one inspection and no purchase."""
    buyers = db["buyers"].select("buyer_id", "name")
    inspected = db["inspections"].select("buyer_id")
    bought = db["home_sales"].select("buyer_id")
    return buyers.join(inspected, "buyer_id", "left_semi").join(bought, "buyer_id", "left_anti")


# --------------------------------------------------------------------------- monthly_sales_growth

def monthly_sales_growth(db: Tables) -> DataFrame:
    """Sales per calendar month with the previous row's total and the percent change.

    ``prev_month`` is the previous row (months without sales are skipped, not
    filled); a null date forms a last row.  The lag runs on one row per month.
    """
    monthly = db["home_sales"].groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum(money("amount")).alias("_total"))
    w = Window.orderBy(F.asc_nulls_last("month"))
    lagged = monthly.withColumn("_prev", F.lag("_total").over(w))
    return lagged.select(
        "month",
        F.col("_total").cast("double").alias("total_sales"),
        F.col("_prev").cast("double").alias("prev_month"),
        rounded_ratio_pct(F.col("_total").cast("decimal(22,6)"), F.col("_prev").cast("decimal(22,6)"), 2)
        .alias("pct_change"),
    ).orderBy(F.asc_nulls_last("month"))


MONTHLY_SALES_GROWTH_SQL = """
WITH m AS (
  SELECT date_trunc('month', date)::DATE AS month, sum(round(amount * 1000000)::HUGEINT) AS t
  FROM home_sales GROUP BY 1
), l AS (
  SELECT month, t, lag(t) OVER (ORDER BY month ASC NULLS LAST) AS p FROM m
)
SELECT month, CAST(t AS DOUBLE) / 1000000 AS total_sales, CAST(p AS DOUBLE) / 1000000 AS prev_month,
       CASE WHEN t IS NULL OR p IS NULL OR p = 0 THEN NULL
            ELSE CAST(sign(t - p) * sign(p) * ((2 * abs(t - p) * 10000 + abs(p)) // (2 * abs(p))) AS DOUBLE) / 100
       END AS pct_change
FROM l
ORDER BY month ASC NULLS LAST
"""


# --------------------------------------------------------------------------- mortgage_history

def mortgage_history(db: Tables, property_id: int = 7, as_of: dt.date = AS_OF) -> DataFrame:
    """Every mortgage of one home, each with that home's sales to the same buyer, by sale date.

    Mortgages without a sale keep one row with null sale columns and sort as ``as_of``.
    """
    m = db["mortgages"].where(F.col("property_id") == property_id)
    s = db["home_sales"].where(F.col("property_id") == property_id).select(
        "buyer_id", "property_id", "transaction_id",
        F.col("amount").alias("sale_price"), F.col("date").alias("sale_date"))
    joined = m.join(s, ["buyer_id", "property_id"], "left")
    return joined.select(
        "mortgage_id", "property_id", "buyer_id", "loan_amount", "interest_rate", "term_years",
        "transaction_id", "sale_price", "sale_date",
    ).orderBy(F.coalesce(F.col("sale_date"), F.lit(as_of)), "mortgage_id", "transaction_id")


# --------------------------------------------------------------------------- recent_large_sales

def recent_large_sales(db: Tables, as_of: dt.date = AS_OF, days: int = 30,
                       min_amount: float = 400000.0) -> DataFrame:
    """Sales dated on or after ``as_of - days`` (no upper bound) above ``min_amount``, newest first."""
    cutoff = F.date_sub(F.lit(as_of), days)
    s = db["home_sales"].where((F.col("date") >= cutoff) & (F.col("amount") > min_amount))
    return s.select("transaction_id", "buyer_id", "amount", "date").orderBy(F.desc("date"), "transaction_id")


# --------------------------------------------------------------------------- multi_mortgage_properties

def multi_mortgage_properties(db: Tables, k: int = 10) -> DataFrame:
    """The k homes with the most mortgages, two or more; null ids form one group and sort last."""
    counts = db["mortgages"].groupBy("property_id").agg(F.count(F.lit(1)).alias("mortgage_cnt"))
    return counts.where(F.col("mortgage_cnt") >= 2).orderBy(
        F.desc("mortgage_cnt"), F.asc_nulls_last("property_id")).limit(k)


# --------------------------------------------------------------------------- affordable_listings

def open_unsold_listings(db: Tables) -> DataFrame:
    """Available listings of priced homes that have never been sold: listing_id, property_id, price."""
    homes = db["homes"].where(F.col("price").isNotNull()).select("property_id", "price")
    unsold = homes.join(db["home_sales"].select("property_id"), "property_id", "left_anti")
    return available_listings(db["listings"]).select("listing_id", "property_id").join(unsold, "property_id")


def affordable_listings(db: Tables, buyer_ids: Sequence[int] | None = None, k: int = 1) -> DataFrame:
    """Each buyer's k cheapest open listings of never-sold homes within budget.

    The order (price, property_id, listing_id) is the same for every buyer, and a
    buyer's eligible listings are a prefix of it, so each buyer's top k lies
    among the k cheapest eligible listings overall.  Only those k rows are
    broadcast and joined by ``price <= budget``: no buyer-by-home product is formed.
    """
    eligible = open_unsold_listings(db)
    order = [F.asc("price"), F.asc("property_id"), F.asc("listing_id")]
    cheapest = eligible.orderBy(*order).limit(k)
    buyers = db["buyers"].where(F.col("budget").isNotNull()).select("buyer_id", "budget")
    if buyer_ids is not None:
        buyers = buyers.where(F.col("buyer_id").isin(list(buyer_ids)))
    pairs = buyers.join(F.broadcast(cheapest), F.col("price") <= F.col("budget"))
    return pairs.select("buyer_id", "property_id", "listing_id", "price", "budget")


AFFORDABLE_LISTINGS_SQL = """
WITH l AS (SELECT DISTINCT listing_id, property_id FROM listings WHERE status = 'available'),
e AS (
  SELECT l.listing_id, h.property_id, h.price FROM l JOIN homes h ON h.property_id = l.property_id
  WHERE h.price IS NOT NULL AND NOT EXISTS (SELECT 1 FROM home_sales s WHERE s.property_id = h.property_id)
), p AS (
  SELECT b.buyer_id, e.property_id, e.listing_id, e.price, b.budget,
         row_number() OVER (PARTITION BY b.buyer_id ORDER BY e.price, e.property_id, e.listing_id) AS rn
  FROM buyers b JOIN e ON e.price <= b.budget WHERE b.budget IS NOT NULL
)
SELECT buyer_id, property_id, listing_id, price, budget FROM p WHERE rn <= 1
"""


# --------------------------------------------------------------------------- unlisted_properties

def unlisted_properties(db: Tables, k: int | None = None) -> DataFrame:
    """Homes with no available listing, never-listed homes included; with k, the k smallest ids."""
    out = db["homes"].select("property_id").join(_homes_with_available(db), "property_id", "left_anti")
    if k is not None:
        out = out.orderBy("property_id").limit(k)
    return out


UNLISTED_PROPERTIES_SQL = """
SELECT h.property_id FROM homes h
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.property_id = h.property_id AND l.status = 'available')
"""


# --------------------------------------------------------------------------- property_card

def property_card(db: Tables, address: str | None = None, default_home: int = 7) -> DataFrame:
    """A home found by exact address, one row per distinct listing, with its neighborhood name.

    Without ``address`` the address of home ``default_home`` is used, looked up by a join.
    """
    homes = db["homes"]
    if address is None:
        wanted = homes.where(F.col("property_id") == default_home).select(F.col("address").alias("_a")).distinct()
        found = homes.join(wanted, homes["address"] == wanted["_a"], "left_semi")
    else:
        found = homes.where(F.col("address") == address)
    listings = db["listings"].select("listing_id", "property_id", "status", "listing_date")
    hoods = db["neighborhoods"].select("neighborhood_id", F.col("name").alias("neighborhood"))
    # Copies are removed among the found homes' listings only.
    out = found.join(listings, "property_id").dropDuplicates(["listing_id"]).join(hoods, "neighborhood_id", "left")
    return out.select("property_id", "price", "bedrooms", "bathrooms", "neighborhood",
                      "listing_id", "status", "listing_date")


PROPERTY_CARD_SQL = """
WITH l AS (SELECT DISTINCT * FROM listings)
SELECT h.property_id, h.price, h.bedrooms, h.bathrooms, n.name AS neighborhood,
       l.listing_id, l.status, l.listing_date
FROM homes h JOIN l ON l.property_id = h.property_id
LEFT JOIN neighborhoods n ON n.neighborhood_id = h.neighborhood_id
WHERE h.address = (SELECT address FROM homes WHERE property_id = 7)
"""


# --------------------------------------------------------------------------- table_counts

def table_counts(db: Tables) -> DataFrame:
    """One row: the number of homes rows and of distinct listing ids.

    Both counts come from one aggregate over a tagged union, so no join of the
    two one-row results is needed.
    """
    homes = db["homes"].select(F.lit(1).alias("_h"), F.lit(None).cast("long").alias("_l"))
    listings = db["listings"].select(F.lit(None).cast("int").alias("_h"), F.col("listing_id").alias("_l"))
    both = homes.unionByName(listings)
    return both.agg(F.count("_h").cast("long").alias("total_properties"),
                    F.countDistinct("_l").cast("long").alias("total_listings"))


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM homes) AS total_properties,
       (SELECT count(DISTINCT listing_id) FROM listings) AS total_listings
"""


# --------------------------------------------------------------------------- agent_portfolio

def agent_portfolio(db: Tables, agent_id: int = 42, k: int = 20) -> DataFrame:
    """An agent's k homes with the smallest ids, all columns."""
    return db["homes"].where(F.col("agent_id") == agent_id).orderBy("property_id").limit(k)


AGENT_PORTFOLIO_SQL = """
SELECT * FROM homes WHERE agent_id = 42 ORDER BY property_id LIMIT 20
"""


# --------------------------------------------------------------------------- handover_check

def handover_check(db: Tables, old_agent: int = 17, new_agent: int = 42) -> DataFrame:
    """Three counts confirming a handover: old agent's rows, new agent's homes, old agent's open listings."""
    lid = F.lit(None).cast("long")
    a = db["agents"].where(F.col("agent_id") == old_agent).select(F.lit("a").alias("_t"), lid.alias("_l"))
    h = db["homes"].where(F.col("agent_id") == new_agent).select(F.lit("h").alias("_t"), lid.alias("_l"))
    old_homes = db["homes"].where(F.col("agent_id") == old_agent).select("property_id")
    open_l = db["listings"].where(F.col("status") == AVAILABLE).join(old_homes, "property_id", "left_semi")
    l = open_l.select(F.lit("l").alias("_t"), F.col("listing_id").alias("_l"))
    u = a.unionByName(h).unionByName(l)
    return u.agg(
        F.count_if(F.col("_t") == "a").cast("long").alias("old_agent_rows"),
        F.count_if(F.col("_t") == "h").cast("long").alias("props_with_new"),
        F.countDistinct(F.when(F.col("_t") == "l", F.col("_l"))).cast("long").alias("leftover_active"),
    )


# --------------------------------------------------------------------------- sale_records

def sale_records(db: Tables, property_id: int = 7) -> DataFrame:
    """One home's sales, mortgages and distinct listings stacked in one tagged result."""
    nl, nd, nm, ns = (F.lit(None).cast(t) for t in ("long", "date", "double", "string"))
    sales = db["home_sales"].where(F.col("property_id") == property_id).select(
        F.lit("sale").alias("record_type"), F.col("transaction_id").alias("record_id"), "buyer_id",
        F.col("amount").alias("amount"), F.col("date").alias("record_date"), ns.alias("status"))
    morts = db["mortgages"].where(F.col("property_id") == property_id).select(
        F.lit("mortgage").alias("record_type"), F.col("mortgage_id").alias("record_id"), "buyer_id",
        F.col("loan_amount").alias("amount"), nd.alias("record_date"), ns.alias("status"))
    lists = db["listings"].where(F.col("property_id") == property_id).dropDuplicates(["listing_id"]).select(
        F.lit("listing").alias("record_type"), F.col("listing_id").alias("record_id"), nl.alias("buyer_id"),
        nm.alias("amount"), F.col("listing_date").alias("record_date"), F.col("status"))
    return sales.unionByName(morts).unionByName(lists)


SALE_RECORDS_SQL = """
SELECT 'sale' AS record_type, transaction_id AS record_id, buyer_id, amount, date AS record_date,
       NULL::VARCHAR AS status FROM home_sales WHERE property_id = 7
UNION ALL
SELECT 'mortgage', mortgage_id, buyer_id, loan_amount, NULL::DATE, NULL::VARCHAR FROM mortgages WHERE property_id = 7
UNION ALL
SELECT DISTINCT 'listing', listing_id, NULL::BIGINT, NULL::DOUBLE, listing_date, status
FROM listings WHERE property_id = 7
"""


# --------------------------------------------------------------------------- active_listing_count

def active_listing_count(db: Tables, property_ids: Sequence[int] | None = None) -> DataFrame:
    """Available listings per requested home (default every home); unknown ids get 0."""
    if property_ids is None:
        ids = db["homes"].select("property_id").distinct()
    else:
        spark = db["homes"].sparkSession
        ids = spark.createDataFrame([(int(p),) for p in dict.fromkeys(property_ids)], "property_id bigint")
    counts = available_listings(db["listings"]).groupBy("property_id").agg(F.count(F.lit(1)).alias("_c"))
    return ids.join(counts, "property_id", "left").select(
        "property_id", F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("active_cnt"))


ACTIVE_LISTING_COUNT_SQL = """
SELECT h.property_id, count(DISTINCT l.listing_id) AS active_cnt
FROM (SELECT DISTINCT property_id FROM homes) h
LEFT JOIN listings l ON l.property_id = h.property_id AND l.status = 'available'
GROUP BY h.property_id
"""


# --------------------------------------------------------------------------- jobs

def top_family_homes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_family_homes(open_tables(spark, data_dir))


def expensive_neighborhoods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expensive_neighborhoods(open_tables(spark, data_dir))


def neighborhood_price_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhood_price_rank(open_tables(spark, data_dir))


def high_budget_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_budget_buyers(open_tables(spark, data_dir))


def undervalued_homes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return undervalued_homes(open_tables(spark, data_dir))


def priciest_per_neighborhood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return priciest_per_neighborhood(open_tables(spark, data_dir))


def most_favorited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_favorited(open_tables(spark, data_dir))


def favorite_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return favorite_counts(open_tables(spark, data_dir))


def idle_agents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle_agents(open_tables(spark, data_dir))


def idle_agents_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle_agents_strict(open_tables(spark, data_dir))


def buyer_leads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_leads(open_tables(spark, data_dir))


def monthly_sales_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_growth(open_tables(spark, data_dir))


def mortgage_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mortgage_history(open_tables(spark, data_dir))


def recent_large_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_large_sales(open_tables(spark, data_dir))


def multi_mortgage_properties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_mortgage_properties(open_tables(spark, data_dir))


def affordable_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return affordable_listings(open_tables(spark, data_dir))


def unlisted_properties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlisted_properties(open_tables(spark, data_dir))


def property_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_card(open_tables(spark, data_dir))


def table_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_counts(open_tables(spark, data_dir))


def agent_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_portfolio(open_tables(spark, data_dir))


def handover_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return handover_check(open_tables(spark, data_dir))


def sale_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_records(open_tables(spark, data_dir))


def active_listing_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_listing_count(open_tables(spark, data_dir))
