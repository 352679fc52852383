"""Market reports: prices, sales, mortgages, conversion and agent league tables.

Like the analytical reports, each takes ``db`` and returns a lazy DataFrame,
with a ``*_job(spark, data_dir)`` wrapper and, where a result can be stated in
SQL, a DuckDB statement of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.numeric import exact_mean, exact_sum, monthly_payment
from ..operators.numbering import global_positions, rank_desc, running_sum
from ..operators.ranking import first_per_group
from ..schema import SOLD
from ..sources.tables import Tables, open_tables
from .analytics import AS_OF, available_listings, distinct_favorites, open_unsold_listings


# --------------------------------------------------------------------------- price_outliers

def lower_medians(values: DataFrame, group: str, value: str, tiebreak: str) -> DataFrame:
    """Exact lower median (position ceil(n/2) ascending) of ``value`` per ``group``.

    Positions come from a global sort split by ranges, so a neighborhood holding
    most homes is spread over many tasks; no group is gathered in one place.
    """
    pos = global_positions(values, [F.asc(group), F.asc(value), F.asc(tiebreak)], "_pos")
    bounds = pos.groupBy(group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    at = pos.join(bounds, group).where(F.col("_pos") == F.col("_start") + F.ceil(F.col("_n") / 2) - 1)
    return at.select(group, F.col(value).alias("median_price"))


def price_outliers(db: Tables, factor: float = 3.0) -> DataFrame:
    """Homes priced far from their neighborhood's lower median, or at a non-positive price.

    A home is flagged when price > median x factor, price < median / factor, or price <= 0.
    """
    homes = db["homes"].where(F.col("neighborhood_id").isNotNull() & F.col("price").isNotNull()).select(
        "property_id", "neighborhood_id", "price")
    med = lower_medians(homes.where(F.col("price") > 0), "neighborhood_id", "price", "property_id")
    joined = homes.join(med, "neighborhood_id", "left")
    m = F.col("median_price")
    flag = (F.col("price") <= 0) | (F.col("price") > m * factor) | (F.col("price") < m / factor)
    return joined.where(flag).select("property_id", "neighborhood_id", "price", "median_price")


PRICE_OUTLIERS_SQL = """
WITH pos AS (
  SELECT neighborhood_id, price,
         row_number() OVER (PARTITION BY neighborhood_id ORDER BY price, property_id) AS rn,
         count(*) OVER (PARTITION BY neighborhood_id) AS n
  FROM homes WHERE neighborhood_id IS NOT NULL AND price > 0
), med AS (SELECT neighborhood_id, price AS med FROM pos WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT h.property_id, h.neighborhood_id, h.price, med.med AS median_price
FROM homes h LEFT JOIN med ON med.neighborhood_id = h.neighborhood_id
WHERE h.neighborhood_id IS NOT NULL AND h.price IS NOT NULL
  AND (h.price <= 0 OR h.price > med.med * 3 OR h.price < med.med / 3)
"""


# --------------------------------------------------------------------------- sale_reconciliation

def sale_reconciliation(db: Tables) -> DataFrame:
    """Sales lacking their mortgage (same id) or whose home still has a listing not marked sold."""
    sales = db["home_sales"].select("transaction_id", "property_id")
    morts = db["mortgages"].select(F.col("mortgage_id").alias("transaction_id")).distinct().withColumn(
        "_m", F.lit(True))
    open_cnt = (db["listings"].dropDuplicates(["listing_id"])
                .where(F.col("status").isNull() | (F.col("status") != SOLD))
                .groupBy("property_id").agg(F.count(F.lit(1)).alias("_open")))
    out = sales.join(morts, "transaction_id", "left").join(open_cnt, "property_id", "left").select(
        "transaction_id", "property_id",
        F.coalesce(F.col("_m"), F.lit(False)).alias("has_mortgage"),
        F.coalesce(F.col("_open"), F.lit(0)).cast("long").alias("open_listings"))
    return out.where(~F.col("has_mortgage") | (F.col("open_listings") > 0))


SALE_RECONCILIATION_SQL = """
WITH r AS (
  SELECT s.transaction_id, s.property_id,
         EXISTS (SELECT 1 FROM mortgages m WHERE m.mortgage_id = s.transaction_id) AS has_mortgage,
         (SELECT count(DISTINCT l.listing_id) FROM listings l
           WHERE l.property_id = s.property_id AND (l.status IS NULL OR l.status <> 'sold')) AS open_listings
  FROM home_sales s
)
SELECT * FROM r WHERE NOT has_mortgage OR open_listings > 0
"""


# --------------------------------------------------------------------------- neighborhood_scorecard

def neighborhood_scorecard(db: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """One dashboard row per neighborhood: homes, prices, schools, last 12 months' sales, saves.

    Each source is aggregated by neighborhood on its own and joined once, so no
    source multiplies another.
    """
    homes = db["homes"].where(F.col("neighborhood_id").isNotNull()).select("property_id", "neighborhood_id", "price")
    h = homes.groupBy("neighborhood_id").agg(F.count(F.lit(1)).alias("_hc"), exact_mean("price").alias("avg_price"))
    s = db["schools"].groupBy("neighborhood_id").agg(
        F.count("rating").alias("_sc"), F.avg("rating").cast("double").alias("avg_school_rating"))
    start = F.add_months(F.lit(as_of), -12)
    recent = db["home_sales"].where((F.col("date") >= start) & (F.col("date") < F.lit(as_of))).select(
        "property_id", "amount")
    sales = recent.join(homes.select("property_id", "neighborhood_id"), "property_id").groupBy(
        "neighborhood_id").agg(F.count(F.lit(1)).alias("_n12"), exact_sum("amount").alias("sales_value_12m"))
    # Saves are counted per home before the join, so a home saved by half of all buyers is one row.
    per_home = distinct_favorites(db["favorites"]).groupBy("property_id").agg(F.count(F.lit(1)).alias("_n"))
    favs = per_home.join(homes.select("property_id", "neighborhood_id"), "property_id")
    fav = favs.groupBy("neighborhood_id").agg(F.sum("_n").alias("_fc"))
    out = (db["neighborhoods"].select("neighborhood_id", "name")
           .join(h, "neighborhood_id", "left").join(s, "neighborhood_id", "left")
           .join(sales, "neighborhood_id", "left").join(fav, "neighborhood_id", "left"))
    z = F.lit(0)
    return out.select(
        "neighborhood_id", "name",
        F.coalesce("_hc", z).cast("long").alias("property_cnt"), "avg_price",
        F.coalesce("_sc", z).cast("long").alias("school_cnt"), "avg_school_rating",
        F.coalesce("_n12", z).cast("long").alias("sales_12m"), "sales_value_12m",
        F.coalesce("_fc", z).cast("long").alias("favorite_cnt"))


NEIGHBORHOOD_SCORECARD_SQL = """
WITH h AS (SELECT neighborhood_id, count(*) AS c, avg(price) AS a FROM homes
           WHERE neighborhood_id IS NOT NULL GROUP BY 1),
s AS (SELECT neighborhood_id, count(rating) AS c, avg(rating) AS a FROM schools GROUP BY 1),
r AS (SELECT h.neighborhood_id, count(*) AS c, sum(x.amount) AS v
      FROM home_sales x JOIN homes h ON h.property_id = x.property_id
      WHERE h.neighborhood_id IS NOT NULL
        AND x.date >= DATE '2025-07-01' - INTERVAL 12 MONTH AND x.date < DATE '2025-07-01'
      GROUP BY 1),
f AS (SELECT h.neighborhood_id, count(*) AS c
      FROM (SELECT DISTINCT buyer_id, property_id FROM favorites) x JOIN homes h ON h.property_id = x.property_id
      WHERE h.neighborhood_id IS NOT NULL GROUP BY 1)
SELECT n.neighborhood_id, n.name, coalesce(h.c, 0) AS property_cnt, h.a AS avg_price,
       coalesce(s.c, 0) AS school_cnt, s.a AS avg_school_rating,
       coalesce(r.c, 0) AS sales_12m, r.v AS sales_value_12m, coalesce(f.c, 0) AS favorite_cnt
FROM neighborhoods n
LEFT JOIN h ON h.neighborhood_id = n.neighborhood_id
LEFT JOIN s ON s.neighborhood_id = n.neighborhood_id
LEFT JOIN r ON r.neighborhood_id = n.neighborhood_id
LEFT JOIN f ON f.neighborhood_id = n.neighborhood_id
"""


# --------------------------------------------------------------------------- agent_leaderboard

def agent_leaderboard(db: Tables, year: int = 2024) -> DataFrame:
    """Agents ranked by the value of the year's sales of the homes they now hold.

    The rank is computed from global positions (no single-task window over all agents).
    """
    sales = db["home_sales"].where(F.year("date") == year).select("property_id", "amount")
    per_agent = sales.join(db["homes"].select("property_id", "agent_id"), "property_id").groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("sales_cnt"),
        F.coalesce(exact_sum("amount"), F.lit(0.0)).alias("sales_value"))
    named = per_agent.join(db["agents"].select("agent_id", "name"), "agent_id")
    ranked = rank_desc(named, "sales_value", ["agent_id"], "sales_rank")
    return ranked.select("agent_id", "name", F.col("sales_cnt").cast("long"), "sales_value", "sales_rank")


AGENT_LEADERBOARD_SQL = """
WITH a AS (
  SELECT h.agent_id, count(*) AS sales_cnt, coalesce(sum(s.amount::DECIMAL(24,6)), 0)::DOUBLE AS sales_value
  FROM home_sales s JOIN homes h ON h.property_id = s.property_id
  WHERE year(s.date) = 2024 GROUP BY h.agent_id
)
SELECT a.agent_id, g.name, a.sales_cnt, a.sales_value,
       CAST(rank() OVER (ORDER BY a.sales_value DESC) AS INTEGER) AS sales_rank
FROM a JOIN agents g ON g.agent_id = a.agent_id
"""


# --------------------------------------------------------------------------- buyer_match_digest

def buyer_match_digest(db: Tables) -> DataFrame:
    """Per buyer: open, never-sold homes in the preferred neighborhood within budget, and the cheapest.

    Buyers and candidate homes are sorted together by (neighborhood, price) with
    homes first at equal price; a buyer's match count is the number of homes of
    their neighborhood before them in that order.  This counts every match without
    pairing buyers with homes, so a neighborhood holding most homes stays linear.
    """
    homes = db["homes"].where(F.col("neighborhood_id").isNotNull()).select("property_id", "neighborhood_id")
    cands = open_unsold_listings(db).select("property_id", "price").distinct().join(homes, "property_id")
    buyers = db["buyers"].where(F.col("budget").isNotNull() & F.col("preferred_neighborhood_id").isNotNull()).select(
        "buyer_id", F.col("preferred_neighborhood_id").alias("neighborhood_id"), "budget")
    rows = cands.select("neighborhood_id", "price", F.lit(0).alias("_kind"), F.col("property_id").alias("_id")).unionByName(
        buyers.select("neighborhood_id", F.col("budget").alias("price"), F.lit(1).alias("_kind"),
                      F.col("buyer_id").alias("_id")))
    order = [F.asc("neighborhood_id"), F.asc("price"), F.asc("_kind"), F.asc("_id")]
    cum = running_sum(rows, order, (F.col("_kind") == 0).cast("long"), "_homes")
    starts = cum.groupBy("neighborhood_id").agg(F.min(F.col("_homes") - (F.col("_kind") == 0).cast("long")).alias("_base"))
    counted = cum.where(F.col("_kind") == 1).join(starts, "neighborhood_id").select(
        F.col("_id").alias("buyer_id"), (F.col("_homes") - F.col("_base")).alias("matches"))
    cheapest = first_per_group(cands, ["neighborhood_id"], [F.col("price"), F.col("property_id")],
                               ["property_id", "price"])
    out = buyers.join(counted, "buyer_id").join(
        cheapest.select("neighborhood_id", F.col("property_id").alias("_cp"), F.col("price").alias("_cpr")),
        "neighborhood_id", "left")
    fits = F.col("_cpr") <= F.col("budget")
    return out.select(
        "buyer_id", F.col("matches").cast("long"),
        F.when(fits, F.col("_cp")).alias("cheapest_property_id"),
        F.when(fits, F.col("_cpr")).alias("cheapest_price"))


BUYER_MATCH_DIGEST_SQL = """
WITH c AS (
  SELECT DISTINCT h.property_id, h.neighborhood_id, h.price
  FROM homes h JOIN listings l ON l.property_id = h.property_id AND l.status = 'available'
  WHERE h.price IS NOT NULL AND h.neighborhood_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM home_sales s WHERE s.property_id = h.property_id)
), m AS (
  SELECT b.buyer_id, c.property_id, c.price,
         row_number() OVER (PARTITION BY b.buyer_id ORDER BY c.price, c.property_id) AS rn
  FROM buyers b JOIN c ON c.neighborhood_id = b.preferred_neighborhood_id AND c.price <= b.budget
)
SELECT b.buyer_id, (SELECT count(*) FROM m WHERE m.buyer_id = b.buyer_id) AS matches,
       m.property_id AS cheapest_property_id, m.price AS cheapest_price
FROM buyers b LEFT JOIN m ON m.buyer_id = b.buyer_id AND m.rn = 1
WHERE b.budget IS NOT NULL AND b.preferred_neighborhood_id IS NOT NULL
"""


# --------------------------------------------------------------------------- days_on_market

def days_on_market(db: Tables) -> DataFrame:
    """For each sale, days since the home's latest listing dated on or before the sale.

    Sales and listings are sorted together by (home, date), listings first at
    equal dates and larger listing ids later.  A running count of listings over
    that order gives each sale the number of the last listing before it, so the
    as-of match is an equality join on (home, count): no home's history is
    gathered in one task.
    """
    sales = db["home_sales"].select("transaction_id", "property_id", "date")
    lst = db["listings"].dropDuplicates(["listing_id"]).where(
        F.col("property_id").isNotNull() & F.col("listing_date").isNotNull())
    events = sales.where(F.col("property_id").isNotNull() & F.col("date").isNotNull()).select(
        "property_id", F.col("date").alias("_d"), F.lit(1).alias("_k"), F.col("transaction_id").alias("_id")
    ).unionByName(lst.select("property_id", F.col("listing_date").alias("_d"), F.lit(0).alias("_k"),
                             F.col("listing_id").alias("_id")))
    order = [F.asc("property_id"), F.asc("_d"), F.asc("_k"), F.asc("_id")]
    cum = running_sum(events, order, (F.col("_k") == 0).cast("long"), "_lc")
    marks = cum.where(F.col("_k") == 0).select("property_id", "_lc", F.col("_id").alias("listing_id"),
                                               F.col("_d").alias("_ld"))
    asof = cum.where(F.col("_k") == 1).select(F.col("_id").alias("transaction_id"), "property_id", "_lc", "_d").join(
        marks, ["property_id", "_lc"], "left").select(
        "transaction_id", "listing_id", F.datediff(F.col("_d"), F.col("_ld")).alias("days_on_market"))
    out = sales.join(asof, "transaction_id", "left")
    return out.select("transaction_id", "property_id", "listing_id", F.col("days_on_market").cast("int"))


DAYS_ON_MARKET_SQL = """
WITH l AS (SELECT DISTINCT listing_id, property_id, listing_date FROM listings
           WHERE property_id IS NOT NULL AND listing_date IS NOT NULL),
c AS (
  SELECT s.transaction_id, l.listing_id, l.listing_date,
         row_number() OVER (PARTITION BY s.transaction_id ORDER BY l.listing_date DESC, l.listing_id DESC) AS rn
  FROM home_sales s JOIN l ON l.property_id = s.property_id AND l.listing_date <= s.date
)
SELECT s.transaction_id, s.property_id, c.listing_id,
       CAST(date_diff('day', c.listing_date, s.date) AS INTEGER) AS days_on_market
FROM home_sales s LEFT JOIN c ON c.transaction_id = s.transaction_id AND c.rn = 1
"""


# --------------------------------------------------------------------------- mortgage_ltv_report

def mortgage_ltv_report(db: Tables) -> DataFrame:
    """Loan-to-value and level monthly payment of each sale financed by a mortgage of the same buyer and home."""
    s = db["home_sales"].select("transaction_id", "buyer_id", "property_id", "amount")
    m = db["mortgages"].select("mortgage_id", "buyer_id", "property_id", "loan_amount", "interest_rate", "term_years")
    j = s.join(m, ["buyer_id", "property_id"])
    ltv = F.when(F.col("amount").isNull() | F.col("loan_amount").isNull() | (F.col("amount") == 0), F.lit(None)) \
        .otherwise(F.col("loan_amount") / F.col("amount"))
    return j.select("transaction_id", "mortgage_id", "amount", "loan_amount", ltv.cast("double").alias("ltv"),
                    monthly_payment(F.col("loan_amount"), F.col("interest_rate"), F.col("term_years"))
                    .alias("monthly_payment"))


MORTGAGE_LTV_REPORT_SQL = """
SELECT s.transaction_id, m.mortgage_id, s.amount, m.loan_amount,
       CASE WHEN s.amount IS NULL OR m.loan_amount IS NULL OR s.amount = 0 THEN NULL
            ELSE m.loan_amount / s.amount END AS ltv,
       CASE WHEN m.loan_amount IS NULL OR m.interest_rate IS NULL OR m.term_years IS NULL OR m.term_years <= 0 THEN NULL
            WHEN m.interest_rate = 0 THEN m.loan_amount / (m.term_years * 12)
            ELSE m.loan_amount * (m.interest_rate / 1200)
                 / (1 - pow(1 + m.interest_rate / 1200, -(m.term_years * 12))) END AS monthly_payment
FROM home_sales s JOIN mortgages m ON m.buyer_id = s.buyer_id AND m.property_id = s.property_id
"""


# --------------------------------------------------------------------------- sales_by_agent_month

def sales_by_agent_month(db: Tables) -> DataFrame:
    """Monthly sales count and value per agent of the sold home (null agents form one group)."""
    s = db["home_sales"].where(F.col("date").isNotNull()).select("property_id", "amount", "date")
    j = s.join(db["homes"].select("property_id", "agent_id"), "property_id")
    return j.groupBy("agent_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_cnt"), exact_sum("amount").alias("sales_value"))


SALES_BY_AGENT_MONTH_SQL = """
SELECT h.agent_id, date_trunc('month', s.date)::DATE AS month, count(*) AS sales_cnt,
       sum(s.amount::DECIMAL(24,6))::DOUBLE AS sales_value
FROM home_sales s JOIN homes h ON h.property_id = s.property_id
WHERE s.date IS NOT NULL GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- resale_history

def resale_history(db: Tables) -> DataFrame:
    """Consecutive sales of each home with days between them and the percent price change.

    Sales get global positions in (home, date, transaction) order; a sale's
    predecessor is the row one position earlier when it belongs to the same home,
    found by an equality join, so a home sold very often is not one task's work.
    """
    s = db["home_sales"].where(F.col("property_id").isNotNull() & F.col("date").isNotNull()).select(
        "property_id", "transaction_id", "amount", "date")
    pos = global_positions(s, [F.asc("property_id"), F.asc("date"), F.asc("transaction_id")], "_pos")
    prev = pos.select("property_id", (F.col("_pos") + 1).alias("_pos"),
                      F.col("transaction_id").alias("prev_transaction_id"),
                      F.col("amount").alias("prev_amount"), F.col("date").alias("_pd"))
    pairs = pos.join(prev, ["property_id", "_pos"])
    change = F.when(F.col("prev_amount").isNull() | F.col("amount").isNull() | (F.col("prev_amount") == 0),
                    F.lit(None)).otherwise((F.col("amount") - F.col("prev_amount")) / F.col("prev_amount") * 100)
    return pairs.select(
        "property_id", "prev_transaction_id", "transaction_id", "prev_amount", "amount",
        F.datediff("date", "_pd").cast("int").alias("days_between"), change.cast("double").alias("change_pct"))


RESALE_HISTORY_SQL = """
WITH p AS (
  SELECT property_id, transaction_id, amount, date,
         lag(transaction_id) OVER w AS prev_transaction_id, lag(amount) OVER w AS prev_amount, lag(date) OVER w AS pd
  FROM home_sales WHERE property_id IS NOT NULL AND date IS NOT NULL
  WINDOW w AS (PARTITION BY property_id ORDER BY date, transaction_id)
)
SELECT property_id, prev_transaction_id, transaction_id, prev_amount, amount,
       CAST(date_diff('day', pd, date) AS INTEGER) AS days_between,
       CASE WHEN prev_amount IS NULL OR amount IS NULL OR prev_amount = 0 THEN NULL
            ELSE (amount - prev_amount) / prev_amount * 100 END AS change_pct
FROM p WHERE prev_transaction_id IS NOT NULL
"""


# --------------------------------------------------------------------------- price_per_sqft_by_neighborhood

def price_per_sqft_by_neighborhood(db: Tables) -> DataFrame:
    """Mean, min and max asking price per square foot per neighborhood id."""
    h = db["homes"].where(F.col("neighborhood_id").isNotNull() & F.col("price").isNotNull() & (F.col("area_sqft") > 0))
    pps = F.col("price") / F.col("area_sqft")
    return h.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("home_cnt"), F.avg(pps).alias("avg_price_per_sqft"),
        F.min(pps).alias("min_price_per_sqft"), F.max(pps).alias("max_price_per_sqft"))


PRICE_PER_SQFT_BY_NEIGHBORHOOD_SQL = """
SELECT neighborhood_id, count(*) AS home_cnt, avg(price / area_sqft) AS avg_price_per_sqft,
       min(price / area_sqft) AS min_price_per_sqft, max(price / area_sqft) AS max_price_per_sqft
FROM homes WHERE neighborhood_id IS NOT NULL AND price IS NOT NULL AND area_sqft > 0
GROUP BY neighborhood_id
"""


# --------------------------------------------------------------------------- conversions

def inspection_to_sale_conversion(db: Tables, window_days: int = 180) -> DataFrame:
    """Per month of first inspection: inspected (buyer, home) pairs and those bought within the window."""
    pairs = db["inspections"].where(
        F.col("buyer_id").isNotNull() & F.col("property_id").isNotNull() & F.col("date").isNotNull()
    ).groupBy("buyer_id", "property_id").agg(F.min("date").alias("_start"))
    sales = db["home_sales"].where(F.col("date").isNotNull()).select("buyer_id", "property_id", F.col("date").alias("_sd"))
    hit = pairs.join(sales, ["buyer_id", "property_id"]).where(
        (F.col("_sd") >= F.col("_start")) & (F.col("_sd") <= F.date_add("_start", window_days))
    ).select("buyer_id", "property_id").distinct().withColumn("_hit", F.lit(1))
    tagged = pairs.join(hit, ["buyer_id", "property_id"], "left")
    agg = tagged.groupBy(F.trunc("_start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count("_hit").alias("converted"))
    return agg.select("month", "pairs", "converted",
                      (F.col("converted") / F.col("pairs")).cast("double").alias("conversion_rate"))


INSPECTION_TO_SALE_CONVERSION_SQL = """
WITH p AS (
  SELECT buyer_id, property_id, min(date) AS start FROM inspections
  WHERE buyer_id IS NOT NULL AND property_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT p.*, EXISTS (SELECT 1 FROM home_sales s WHERE s.buyer_id = p.buyer_id AND s.property_id = p.property_id
                      AND s.date >= p.start AND s.date <= p.start + 180) AS conv
  FROM p
)
SELECT date_trunc('month', start)::DATE AS month, count(*) AS pairs, count(*) FILTER (WHERE conv) AS converted,
       (count(*) FILTER (WHERE conv))::DOUBLE / count(*) AS conversion_rate
FROM c GROUP BY 1
"""


def favorite_to_sale_conversion(db: Tables) -> DataFrame:
    """Per saved home: distinct savers and how many of them bought that home."""
    favs = distinct_favorites(db["favorites"])
    bought = db["home_sales"].select("buyer_id", "property_id").distinct().withColumn("_b", F.lit(1))
    tagged = favs.join(bought, ["buyer_id", "property_id"], "left")
    return tagged.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("savers"), F.count("_b").alias("buyers_who_bought"))


FAVORITE_TO_SALE_CONVERSION_SQL = """
SELECT f.property_id, count(*) AS savers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM home_sales s
                                      WHERE s.buyer_id = f.buyer_id AND s.property_id = f.property_id))
         AS buyers_who_bought
FROM (SELECT DISTINCT buyer_id, property_id FROM favorites) f
GROUP BY f.property_id
"""


# --------------------------------------------------------------------------- one_active_listing_violations

def one_active_listing_violations(db: Tables) -> DataFrame:
    """Available listings whose home has another available listing, with the home's count."""
    avail = available_listings(db["listings"]).where(F.col("property_id").isNotNull()).select(
        "listing_id", "property_id")
    counts = avail.groupBy("property_id").agg(F.count(F.lit(1)).alias("active_cnt"))
    return avail.join(counts.where(F.col("active_cnt") > 1), "property_id").select(
        "listing_id", "property_id", "active_cnt")


ONE_ACTIVE_LISTING_VIOLATIONS_SQL = """
WITH a AS (SELECT DISTINCT listing_id, property_id FROM listings
           WHERE status = 'available' AND property_id IS NOT NULL),
c AS (SELECT property_id, count(*) AS active_cnt FROM a GROUP BY 1 HAVING count(*) > 1)
SELECT a.listing_id, a.property_id, c.active_cnt FROM a JOIN c ON c.property_id = a.property_id
"""


# --------------------------------------------------------------------------- request_arrival_lag

def request_arrival_lag(db: Tables) -> DataFrame:
    """Daily desk requests per kind, how many arrived over an hour late, and the worst delay."""
    r = db["desk_requests"].dropDuplicates(["request_id"])
    lag = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    return r.groupBy(utc_date("submitted_at").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(lag > 3600 * 1000000).alias("n_late"),
        (F.max(lag) / 1e6).cast("double").alias("max_lag_seconds"))


REQUEST_ARRIVAL_LAG_SQL = """
WITH r AS (SELECT DISTINCT * FROM desk_requests)
SELECT CAST(submitted_at AS DATE) AS day, kind, count(*) AS n_requests,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 3600000000) AS n_late,
       max(epoch_us(received_at) - epoch_us(submitted_at)) / 1e6 AS max_lag_seconds
FROM r GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- repeat_sales_price_index

def repeat_sales_pairs(db: Tables) -> DataFrame:
    """Consecutive sales of one home with positive amounts in different months: log ratio and months."""
    pairs = resale_history(db).where((F.col("prev_amount") > 0) & (F.col("amount") > 0))
    dates = db["home_sales"].select("transaction_id", "date")
    p = pairs.join(dates.withColumnRenamed("transaction_id", "prev_transaction_id")
                   .withColumnRenamed("date", "_pd"), "prev_transaction_id").join(dates, "transaction_id")
    return p.select(
        F.trunc("_pd", "month").alias("m0"), F.trunc("date", "month").alias("m1"),
        F.log(F.col("amount") / F.col("prev_amount")).alias("y")).where(F.col("m0") != F.col("m1"))


def repeat_sales_price_index(db: Tables) -> DataFrame:
    """Monthly price index from homes sold more than once (least-squares repeat-sales fit).

    The unknowns are one log level per month (about 12 a year), so the normal
    equations form a months x months system.  Spark aggregates it from the pairs
    (one row per (month, month) cell, combined map-side); only that small matrix
    is solved, with the earliest month fixed at 0.  Months not linked to the base
    month by pairs are left out.
    """
    pairs = repeat_sales_pairs(db)
    spark = pairs.sparkSession
    # Normal equations: for a pair (a -> b) with value y the row is e_b - e_a.
    cells = pairs.select(F.explode(F.array(
        F.struct(F.col("m1").alias("i"), F.col("m1").alias("j"), F.lit(1.0).alias("v"), F.col("y").alias("r")),
        F.struct(F.col("m0").alias("i"), F.col("m0").alias("j"), F.lit(1.0).alias("v"), (-F.col("y")).alias("r")),
        F.struct(F.col("m1").alias("i"), F.col("m0").alias("j"), F.lit(-1.0).alias("v"), F.lit(0.0).alias("r")),
        F.struct(F.col("m0").alias("i"), F.col("m1").alias("j"), F.lit(-1.0).alias("v"), F.lit(0.0).alias("r")),
    )).alias("c")).select("c.*")
    ata = cells.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    atb = cells.where(F.col("i") == F.col("j")).groupBy("i").agg(F.sum("r").alias("r")).collect()
    counts = pairs.select(F.explode(F.array("m0", "m1")).alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_pairs"))
    schema = "month date, index_value double"
    if not ata:
        return spark.createDataFrame([], schema).join(counts, "month")
    import numpy as np

    months = sorted({r["i"] for r in ata})
    idx = {m: k for k, m in enumerate(months)}
    n = len(months)
    a = np.zeros((n, n))
    b = np.zeros(n)
    for r in ata:
        a[idx[r["i"]], idx[r["j"]]] += r["v"]
    for r in atb:
        b[idx[r["i"]]] += r["r"]
    # Months connected to the base month through pairs (graph components on the month matrix).
    linked = {0}
    frontier = [0]
    while frontier:
        k = frontier.pop()
        for j in np.nonzero(a[k])[0]:
            if j not in linked:
                linked.add(int(j))
                frontier.append(int(j))
    keep = sorted(linked)
    free = [k for k in keep if k != 0]
    sol = np.zeros(n)
    if free:
        sub = a[np.ix_(free, free)]
        sol_free = np.linalg.lstsq(sub, b[free], rcond=None)[0]
        sol[free] = sol_free
    rows = [(months[k], float(100.0 * np.exp(sol[k]))) for k in keep]
    return spark.createDataFrame(rows, schema).join(counts, "month")


# --------------------------------------------------------------------------- jobs

def price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_outliers(open_tables(spark, data_dir))


def sale_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_reconciliation(open_tables(spark, data_dir))


def neighborhood_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhood_scorecard(open_tables(spark, data_dir))


def agent_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_leaderboard(open_tables(spark, data_dir))


def buyer_match_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_match_digest(open_tables(spark, data_dir))


def days_on_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_on_market(open_tables(spark, data_dir))


def mortgage_ltv_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mortgage_ltv_report(open_tables(spark, data_dir))


def sales_by_agent_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_agent_month(open_tables(spark, data_dir))


def resale_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resale_history(open_tables(spark, data_dir))


def price_per_sqft_by_neighborhood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_per_sqft_by_neighborhood(open_tables(spark, data_dir))


def inspection_to_sale_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspection_to_sale_conversion(open_tables(spark, data_dir))


def favorite_to_sale_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return favorite_to_sale_conversion(open_tables(spark, data_dir))


def one_active_listing_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_active_listing_violations(open_tables(spark, data_dir))


def request_arrival_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_arrival_lag(open_tables(spark, data_dir))


def repeat_sales_price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_sales_price_index(open_tables(spark, data_dir))
