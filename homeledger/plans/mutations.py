"""Bulk changes to the brokerage tables.

Parquet tables have no UPDATE or DELETE, so every change builds the new table
as a DataFrame and publishes it to a fresh folder (``sources.store.publish``);
the input files are never overwritten.  Functions take an optional ``folder``:
without it they return the lazy result, with it they write and return what was
written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import global_positions
from ..schema import AVAILABLE, DOMAIN_RULES, FOREIGN_KEYS, LISTING_STATUSES, PRIMARY_KEYS, RATING_RANGE, SCHEMAS, SOLD, UNIQUE_COLUMNS
from ..session import job_folder
from ..sources.store import publish
from ..sources.tables import Tables, open_tables
from ..operators.ranking import first_per_group
from .analytics import AS_OF, distinct_favorites, expensive_neighborhoods


SALE_NOTE = "Sale recorded for property "


def _published(df: DataFrame, folder: str | None, name: str, extra: dict | None = None) -> DataFrame:
    if folder is None:
        return df
    tables = {name: df}
    tables.update(extra or {})
    return publish(df.sparkSession, folder, tables)[name]


def max_id(df: DataFrame, column: str):
    """Scalar subquery: the largest id, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("long")).scalar()


# --------------------------------------------------------------------------- discount_prices

def discount_prices(db: Tables, nid: int = 12, lo: float = 400000.0, hi: float = 600000.0,
                    factor: float = 0.97, folder: str | None = None) -> DataFrame:
    """Scale prices inside the inclusive band [lo, hi] of one neighborhood by ``factor``, unrounded."""
    homes = db["homes"]
    hit = (F.col("neighborhood_id") == nid) & F.col("price").between(lo, hi)
    out = homes.withColumn("price", F.when(hit, F.col("price") * factor).otherwise(F.col("price")))
    return _published(out, folder, "homes")


DISCOUNT_PRICES_SQL = """
SELECT property_id, address,
       CASE WHEN neighborhood_id = 12 AND price BETWEEN 400000 AND 600000 THEN price * 0.97::DOUBLE ELSE price END
         AS price,
       bedrooms, bathrooms, area_sqft, agent_id, neighborhood_id
FROM homes
"""


# --------------------------------------------------------------------------- purge_stale_listings

def purge_stale_listings(db: Tables, as_of: dt.date = AS_OF, months: int = 18,
                         folder: str | None = None) -> DataFrame:
    """Delete sold listings dated strictly before ``as_of`` minus ``months``; return the distinct rest.

    A row whose status or date is null is kept: the delete condition is unknown for it.
    """
    cutoff = F.add_months(F.lit(as_of), -months)
    stale = (F.col("status") == SOLD) & (F.col("listing_date") < cutoff)
    kept = db["listings"].where(~F.coalesce(stale, F.lit(False)))
    return _published(kept, folder, "listings").dropDuplicates(["listing_id"])


PURGE_STALE_LISTINGS_SQL = """
SELECT DISTINCT * FROM listings
WHERE NOT coalesce(status = 'sold' AND listing_date < DATE '2025-07-01' - INTERVAL 18 MONTH, false)
"""


# --------------------------------------------------------------------------- delete_with_cascade

CASCADE_TABLES = ["listings", "home_sales", "mortgages", "inspections", "favorites"]


def delete_rows(db: Tables, table: str, doomed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of ``table`` by key, cascading or clearing every reference to them.

    ``doomed`` holds the key column of the rows to delete.  Children whose foreign
    key cascades lose their rows; children whose key is set null keep them with
    the reference cleared.  No cascade target is itself a parent, so one level of
    anti joins is complete.  Returns the changed tables and one row of counts per
    table touched: table_name, rows_before, rows_deleted, refs_nulled.
    """
    key = PRIMARY_KEYS[table][0]
    ids = doomed.select(key).where(F.col(key).isNotNull()).distinct()
    changed: dict[str, DataFrame] = {table: db[table].join(ids, key, "left_anti").select(*db[table].columns)}
    counts = [db[table].join(ids.withColumn("_hit", F.lit(True)), key, "left").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("_hit").isNotNull()).alias("rows_deleted"),
        F.lit(0).cast("long").alias("refs_nulled")).select(F.lit(table).alias("table_name"), "*")]
    children = [fk for fk in FOREIGN_KEYS if fk.parent == table]
    for child in dict.fromkeys(fk.table for fk in children):
        df = db[child]
        tagged = df
        cascade = F.lit(False)
        nulled = F.lit(0)
        for n, fk in enumerate(fk for fk in children if fk.table == child):
            flag = f"_hit{n}"
            tagged = tagged.join(ids.select(F.col(key).alias(fk.column), F.lit(True).alias(flag)), fk.column, "left")
            hit = F.col(flag).isNotNull()
            if fk.on_delete == "cascade":
                cascade = cascade | hit
            else:
                nulled = nulled + hit.cast("int")
                tagged = tagged.withColumn(fk.column, F.when(hit, F.lit(None).cast("long")).otherwise(F.col(fk.column)))
        tagged = tagged.withColumn("_gone", cascade).withColumn("_nulled", nulled)
        changed[child] = tagged.where(~F.col("_gone")).select(*df.columns)
        counts.append(tagged.agg(
            F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("_gone")).alias("rows_deleted"),
            F.sum(F.when(F.col("_gone"), 0).otherwise(F.col("_nulled"))).cast("long").alias("refs_nulled"),
        ).select(F.lit(child).alias("table_name"), "*"))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return changed, report


def delete_homes(db: Tables, doomed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete homes and their dependents; clear sellers' references to them."""
    return delete_rows(db, "homes", doomed)


def delete_with_cascade(db: Tables, property_ids: Sequence[int] | None = None,
                        folder: str | None = None) -> DataFrame:
    """Delete homes (default: every home priced exactly 1.0) and everything depending on them.

    With ``folder`` all changed tables are published together; the counts are returned.
    """
    homes = db["homes"]
    if property_ids is None:
        doomed = homes.where(F.col("price") == 1.0)
    else:
        doomed = homes.where(F.col("property_id").isin([int(p) for p in property_ids]))
    changed, report = delete_homes(db, doomed)
    if folder is not None:
        publish(homes.sparkSession, folder, changed)
    return report


def _cascade_sql() -> str:
    d = "(SELECT property_id FROM homes WHERE price = 1.0)"
    parts = [f"SELECT 'homes' AS table_name, count(*) AS rows_before, "
             f"count(*) FILTER (WHERE property_id IN {d}) AS rows_deleted, 0::BIGINT AS refs_nulled FROM homes",
             f"SELECT 'sellers', count(*), 0::BIGINT, count(*) FILTER (WHERE property_id IN {d}) FROM sellers"]
    for t in CASCADE_TABLES:
        parts.append(f"SELECT '{t}', count(*), count(*) FILTER (WHERE property_id IN {d}), 0::BIGINT FROM {t}")
    return "\nUNION ALL\n".join(parts)


DELETE_WITH_CASCADE_SQL = _cascade_sql()


# --------------------------------------------------------------------------- relist_properties

def relist_properties(db: Tables, property_ids: Sequence[int] | None = None,
                      listing_date: dt.date = AS_OF, default_count: int = 50,
                      folder: str | None = None) -> DataFrame:
    """Add an available listing for each chosen home that has none and exists.

    The default choice is the ``default_count`` smallest home ids.  Accepted homes,
    numbered by property_id, get ids above the current largest listing id.
    """
    homes = db["homes"].select("property_id")
    if property_ids is None:
        req = homes.distinct().orderBy("property_id").limit(default_count)
    else:
        spark = homes.sparkSession
        req = spark.createDataFrame([(int(p),) for p in dict.fromkeys(property_ids)], "property_id bigint")
    listings = db["listings"]
    busy = listings.where(F.col("status") == AVAILABLE).select("property_id")
    ok = req.join(homes, "property_id", "left_semi").join(busy, "property_id", "left_anti")
    numbered = global_positions(ok, [F.asc("property_id")], "_n")
    base = max_id(listings, "listing_id")
    new_ids = numbered.select("property_id", (base + F.col("_n")).alias("listing_id"))
    result = req.join(new_ids, "property_id", "left").select(
        "property_id", F.col("listing_id").isNotNull().alias("accepted"), "listing_id")
    if folder is None:
        return result
    added = new_ids.select("listing_id", "property_id", F.lit(listing_date).alias("listing_date"),
                           F.lit(AVAILABLE).alias("status"))
    out = publish(homes.sparkSession, folder, {"result": result, "listings": listings.unionByName(added)})
    return out["result"]


RELIST_PROPERTIES_SQL = """
WITH req AS (SELECT DISTINCT property_id FROM homes ORDER BY property_id LIMIT 50),
ok AS (
  SELECT r.property_id FROM req r
  WHERE EXISTS (SELECT 1 FROM homes h WHERE h.property_id = r.property_id)
    AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.property_id = r.property_id AND l.status = 'available')
), num AS (SELECT property_id, row_number() OVER (ORDER BY property_id) AS n FROM ok)
SELECT r.property_id, num.n IS NOT NULL AS accepted,
       (SELECT coalesce(max(listing_id), 0) FROM listings) + num.n AS listing_id
FROM req r LEFT JOIN num ON num.property_id = r.property_id
"""


# --------------------------------------------------------------------------- insert_rows

def audit_table(db: Tables) -> DataFrame:
    if "transaction_audit" in db:
        return db["transaction_audit"]
    return db.spark.createDataFrame([], SCHEMAS["transaction_audit"])


def audit_sales(db: Tables, sales: DataFrame) -> DataFrame:
    """The audit with a row for each of the new ``sales``, numbered in transaction order above the existing ids."""
    numbered = global_positions(sales.select("transaction_id", "property_id"), [F.asc("transaction_id")], "_n")
    stored = audit_table(db)
    return stored.unionByName(numbered.select(
        (max_id(stored, "id") + F.col("_n")).cast("long").alias("id"), F.col("transaction_id").alias("tx_id"),
        F.concat(F.lit(SALE_NOTE), F.coalesce(F.col("property_id").cast("string"), F.lit(""))).alias("note"),
        F.current_timestamp().alias("logged_at")))


def insert_rows(db: Tables, table: str, rows: DataFrame,
                folder: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Append ``rows`` to ``table`` after the table's constraint checks and the brokerage's own rules.

    A row is refused (first rule broken) for a null key part, a key already
    present, a key repeated among the new rows, a value outside its domain, a
    unique value already used or repeated, or a reference to a missing parent.
    Null values pass every rule but the key.  A second available listing of a home
    is refused too (see ``one_active_listing``), and every new sale gets an audit
    row.  Returns (the changed tables by name, the refused rows with ``reason``); with
    ``folder`` all are published together.
    """
    current = db[table]
    new = rows.select(*current.columns)
    key = PRIMARY_KEYS[table]
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    present = current.select(*key).distinct().withColumn("_present", F.lit(True))
    copies = new.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
    judged = new.join(present, key, "left").join(copies, key, "left")
    checks = [(null_key, "null key"), (F.col("_present").isNotNull(), "key already present"),
              (F.col("_copies") > 1, "key repeated in new rows")]
    for t, column, kind in DOMAIN_RULES:
        if t == table:
            c = F.col(column)
            ok = c.between(*RATING_RANGE) if kind == "rating" else c.isin(LISTING_STATUSES)
            checks.append((c.isNotNull() & ~ok, f"domain:{column}"))
    for n, (t, column) in enumerate(UNIQUE_COLUMNS):
        if t != table:
            continue
        used = current.select(column).where(F.col(column).isNotNull()).distinct().withColumn(f"_u{n}", F.lit(True))
        dup = new.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(f"_d{n}"))
        judged = judged.join(used, column, "left").join(dup, column, "left")
        checks.append((F.col(f"_u{n}").isNotNull() | (F.col(f"_d{n}") > 1), f"unique:{column}"))
    for n, fk in enumerate(FOREIGN_KEYS):
        if fk.table != table:
            continue
        parent = db[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct().withColumn(
            f"_p{n}", F.lit(True))
        judged = judged.join(parent, fk.column, "left")
        checks.append((F.col(fk.column).isNotNull() & F.col(f"_p{n}").isNull(), f"foreign_key:{fk.column}"))
    reason = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    judged = judged.withColumn("reason", reason)
    accepted = judged.where(F.col("reason").isNull()).select(*current.columns)
    refused = judged.where(F.col("reason").isNotNull()).select(*current.columns, "reason")
    if table == "listings":
        ruled = one_active_listing(db, accepted)
        accepted = ruled.where("accepted").select(*current.columns)
        refused = refused.unionByName(ruled.where("NOT accepted").select(*current.columns, "reason"))
    changed = {table: current.unionByName(accepted)}
    if table == "home_sales":
        changed["transaction_audit"] = audit_sales(db, accepted)
    if folder is not None:
        out = publish(current.sparkSession, folder, {**changed, "refused": refused})
        return {name: out[name] for name in changed}, out["refused"]
    return changed, refused


def update_listings(db: Tables, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace stored listings by the ``rows`` with their ids, unless a home would get a second available listing.

    Returns (the resulting table, the refused rows with ``reason``); rows whose id is not stored are refused.
    """
    current = db["listings"].dropDuplicates(["listing_id"])
    new = rows.select(*current.columns)
    known = new.join(current, "listing_id", "left_semi")
    ruled = one_active_listing(db, known)
    accepted = ruled.where("accepted").select(*current.columns)
    refused = ruled.where("NOT accepted").select(*current.columns, "reason").unionByName(
        new.join(current, "listing_id", "left_anti").withColumn("reason", F.lit("unknown listing")))
    return current.join(accepted, "listing_id", "left_anti").unionByName(accepted), refused


# --------------------------------------------------------------------------- insert_neighborhoods

def default_new_neighborhood(db: Tables) -> DataFrame:
    """One example row, placed 101 ids above the current largest neighborhood id."""
    return db["neighborhoods"].agg((F.coalesce(F.max("neighborhood_id"), F.lit(0)) + 101).alias("neighborhood_id")).select(
        F.col("neighborhood_id").cast("long"), F.lit("Riverbend Gardens").alias("name"),
        F.lit(9).alias("school_rating"), F.lit(42.7).alias("air_quality_index"), F.lit(3.8).alias("crime_float"))


def insert_neighborhoods(db: Tables, rows: DataFrame | None = None,
                         folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Append new neighborhoods after key and rating checks.

    Returns (the resulting table, the refused rows with the rule each broke); see ``insert_rows``.
    """
    changed, refused = insert_rows(db, "neighborhoods", rows if rows is not None else default_new_neighborhood(db), folder)
    return changed["neighborhoods"], refused


INSERT_NEIGHBORHOODS_SQL = """
SELECT * FROM neighborhoods
UNION ALL
SELECT (SELECT coalesce(max(neighborhood_id), 0) + 101 FROM neighborhoods), 'Riverbend Gardens', 9, 42.7::DOUBLE,
       3.8::DOUBLE
"""


# --------------------------------------------------------------------------- dedupes

def dedupe_favorites(db: Tables, folder: str | None = None) -> DataFrame:
    """One row per saved (buyer, home) pair."""
    return _published(distinct_favorites(db["favorites"]), folder, "favorites")


DEDUPE_FAVORITES_SQL = "SELECT DISTINCT buyer_id, property_id FROM favorites"


def dedupe_desk_requests(db: Tables) -> DataFrame:
    """One row per request id; resubmitted copies are identical, so any copy serves."""
    return db["desk_requests"].dropDuplicates(["request_id"])


DEDUPE_DESK_REQUESTS_SQL = "SELECT DISTINCT * FROM desk_requests"


# --------------------------------------------------------------------------- assign_home_ids

def number_requests(requests: DataFrame, order: Sequence) -> DataFrame:
    """Add ``_n`` = 1, 2, ... in ``order`` without a single-task window."""
    return global_positions(requests, list(order), "_n")


def assign_home_ids(db: Tables) -> DataFrame:
    """New property and listing ids for every new-home request, in request order without gaps."""
    req = db["desk_requests"].where(F.col("kind") == "new_home").select("request_id").distinct()
    numbered = number_requests(req, [F.asc("request_id")])
    hbase = max_id(db["homes"], "property_id")
    lbase = max_id(db["listings"], "listing_id")
    return numbered.select("request_id", (hbase + F.col("_n")).alias("property_id"),
                           (lbase + F.col("_n")).alias("listing_id"))


ASSIGN_HOME_IDS_SQL = """
WITH r AS (SELECT DISTINCT request_id FROM desk_requests WHERE kind = 'new_home'),
n AS (SELECT request_id, row_number() OVER (ORDER BY request_id) AS n FROM r)
SELECT request_id, (SELECT coalesce(max(property_id), 0) FROM homes) + n AS property_id,
       (SELECT coalesce(max(listing_id), 0) FROM listings) + n AS listing_id
FROM n
"""


def assign_ids(db: Tables, rows: DataFrame, table: str, order: Sequence[str]) -> DataFrame:
    """Give rows without an id new ids above the table's current maximum, in ``order``; keep explicit ids.

    New ids count up from the larger of the stored maximum and the largest explicit
    id among ``rows``, without gaps, whatever the partitioning.
    """
    key = PRIMARY_KEYS[table][0]
    given = rows.where(F.col(key).isNotNull())
    missing = rows.where(F.col(key).isNull())
    base = F.greatest(max_id(db[table], key), max_id(given, key))
    numbered = number_requests(missing.drop(key), [F.asc(c) for c in order])
    fresh = numbered.withColumn(key, (base + F.col("_n")).cast("long")).drop("_n")
    return given.unionByName(fresh.select(*rows.columns))


def one_active_listing(db: Tables, changes: DataFrame, order: Sequence[str] = ("listing_id",)) -> DataFrame:
    """Judge inserted or updated listings against the one-available-listing-per-home rule.

    A change to status exactly 'available' is refused when its home has another
    available listing (a different listing_id) among the stored rows not being
    changed, or among earlier accepted changes of the batch in ``order``; the first
    request wins.  A row never conflicts with itself and a null home never
    conflicts.  Returns the changes with ``accepted`` and ``reason``.
    """
    stored = db["listings"].join(changes.select("listing_id"), "listing_id", "left_anti")
    busy = stored.where((F.col("status") == AVAILABLE) & F.col("property_id").isNotNull()).select(
        "property_id").distinct().withColumn("_busy", F.lit(True))
    avail = (F.col("status") == AVAILABLE) & F.col("property_id").isNotNull()
    wanting = changes.where(avail).join(busy, "property_id", "left")
    free = wanting.where(F.col("_busy").isNull())
    first = first_per_group(free, ["property_id"], [F.col(c) for c in order] + [F.col("listing_id")], ["listing_id"])
    winners = first.select("listing_id").withColumn("_win", F.lit(True))
    judged = changes.join(winners, "listing_id", "left")
    refused = avail & F.col("_win").isNull()
    return judged.select(*changes.columns, (~refused).alias("accepted"),
                         F.when(refused, F.lit("active listing exists")).alias("reason"))


# --------------------------------------------------------------------------- write_covering_extracts

def covering_extract(db: Tables, min_beds: int = 3) -> DataFrame:
    """Family homes with a neighborhood and an agent: the five columns ranking reports read."""
    h = db["homes"]
    keep = (F.col("bedrooms") >= min_beds) & F.col("neighborhood_id").isNotNull() & F.col("agent_id").isNotNull()
    return h.where(keep).select("property_id", "address", "price", "neighborhood_id", "agent_id")


def write_covering_extracts(db: Tables, folder: str, min_beds: int = 3) -> DataFrame:
    """Write the narrow extracts the ranking reports read, and return the family-homes one read back.

    ``family_homes`` is stored sorted by price (descending, nulls first) then id: the
    global sort range-partitions on price, so files hold consecutive price ranges and
    readers filtering on price skip files by their min/max statistics.
    ``neighborhood_prices`` keeps (neighborhood_id, price) of homes with a neighborhood,
    sorted by neighborhood, for the neighborhood mean reports; ``agent_homes`` keeps
    (agent_id, property_id, has_open_listing) for the idle-agent reports.  The homes
    and listings tables are left unchanged.
    """
    ext = covering_extract(db, min_beds).orderBy(F.desc_nulls_first("price"), F.asc("property_id"))
    prices = db["homes"].where(F.col("neighborhood_id").isNotNull()).select("neighborhood_id", "price").orderBy(
        "neighborhood_id")
    open_homes = db["listings"].where(F.col("status") == AVAILABLE).select("property_id").distinct().withColumn(
        "has_open_listing", F.lit(True))
    agent_homes = db["homes"].where(F.col("agent_id").isNotNull()).select("agent_id", "property_id").join(
        open_homes, "property_id", "left").select(
        "agent_id", "property_id", F.coalesce("has_open_listing", F.lit(False)).alias("has_open_listing"))
    out = publish(db["homes"].sparkSession, folder, {
        "family_homes": ext, "neighborhood_prices": prices, "agent_homes": agent_homes.orderBy("agent_id")})
    return out["family_homes"]


def expensive_neighborhoods_from_extract(prices: DataFrame, neighborhoods: DataFrame,
                                         min_avg: float = 500000.0) -> DataFrame:
    """``expensive_neighborhoods`` over the (neighborhood_id, price) extract."""
    return expensive_neighborhoods(from_frames_like(prices, homes=prices, neighborhoods=neighborhoods), min_avg)


def idle_agents_from_extract(agent_homes: DataFrame, agents: DataFrame) -> DataFrame:
    """``idle_agents`` over the (agent_id, property_id, has_open_listing) extract."""
    flags = agent_homes.groupBy("agent_id").agg(F.min("has_open_listing").alias("_all_listed"))
    out = agents.select("agent_id", "name").join(flags, "agent_id", "left")
    return out.where(F.col("_all_listed").isNull() | ~F.col("_all_listed")).select("agent_id", "name").distinct()


def from_frames_like(df: DataFrame, **frames: DataFrame) -> Tables:
    return Tables(df.sparkSession, None, frames)


WRITE_COVERING_EXTRACTS_SQL = """
SELECT property_id, address, price, neighborhood_id, agent_id FROM homes
WHERE bedrooms >= 3 AND neighborhood_id IS NOT NULL AND agent_id IS NOT NULL
"""


def top_family_homes_from_extract(extract: DataFrame, neighborhoods: DataFrame, agents: DataFrame,
                                  min_rating: int = 8, k: int = 10) -> DataFrame:
    """``top_family_homes`` over a stored extract: reads five narrow columns instead of the homes table."""
    hoods = neighborhoods.where(F.col("school_rating") >= min_rating).select(
        "neighborhood_id", F.col("name").alias("neighborhood"))
    ag = agents.select("agent_id", F.col("name").alias("agent"))
    j = extract.join(hoods, "neighborhood_id").join(ag, "agent_id")
    return j.orderBy(F.desc_nulls_first("price"), F.asc("property_id")).limit(k).select(
        "property_id", "address", "price", "neighborhood", "agent")


# --------------------------------------------------------------------------- jobs

def discount_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_prices(open_tables(spark, data_dir), folder=job_folder(spark, "discount_prices", data_dir))


def purge_stale_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purge_stale_listings(open_tables(spark, data_dir),
                                folder=job_folder(spark, "purge_stale_listings", data_dir))


def delete_with_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delete_with_cascade(open_tables(spark, data_dir), folder=job_folder(spark, "delete_with_cascade", data_dir))


def relist_properties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relist_properties(open_tables(spark, data_dir), folder=job_folder(spark, "relist_properties", data_dir))


def insert_neighborhoods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = insert_neighborhoods(open_tables(spark, data_dir),
                                    folder=job_folder(spark, "insert_neighborhoods", data_dir))
    return table


def dedupe_favorites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_favorites(open_tables(spark, data_dir), folder=job_folder(spark, "dedupe_favorites", data_dir))


def dedupe_desk_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_desk_requests(open_tables(spark, data_dir))


def assign_home_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_home_ids(open_tables(spark, data_dir))


def write_covering_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_covering_extracts(open_tables(spark, data_dir), job_folder(spark, "write_covering_extracts", data_dir))

