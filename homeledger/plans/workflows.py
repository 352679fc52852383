"""Request workflows: sales, new homes, relists and agent handovers from the desk feed.

Each request from the agents' desk is one row of ``desk_requests``.
A workflow judges all requests of its kind at once, rejects the invalid ones
with a reason, assigns new ids in request order without gaps (global
positions, not a single-task window) and derives every changed table from the
accepted rows only.  With a ``folder`` the changed tables are published
together (``sources.store.publish``): a rerun after a stop finds the committed
result and applies nothing twice, and a failed run leaves nothing visible.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..operators.numbering import global_positions
from ..operators.ranking import first_per_group
from ..schema import AVAILABLE, DEFAULT_INTEREST_RATE, DEFAULT_TERM_YEARS, LOAN_TO_PRICE, SCHEMAS, SOLD
from ..session import job_folder
from ..sources.store import publish, published, staged
from ..sources.tables import Tables, open_tables
from .addresses import detected_neighborhoods
from .mutations import SALE_NOTE, audit_table, max_id


def requests_of(db: Tables, kind: str) -> DataFrame:
    """Distinct requests of one kind (resubmitted copies are identical)."""
    return db["desk_requests"].where(F.col("kind") == kind).dropDuplicates(["request_id"])


def _ids(df: DataFrame, column: str, flag: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))


# --------------------------------------------------------------------------- sales

def judge_sales(db: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Every sale request with its verdict and, when accepted, its sale and mortgage values.

    Budget and availability are not checked and a home may be sold again.  Accepted
    requests, in request_id order, get ids above the largest sale and mortgage id,
    so a mortgage can reuse its sale's id without colliding.
    """
    req = requests if requests is not None else requests_of(db, "sale")
    buyers = _ids(db["buyers"], "buyer_id", "_b")
    homes = _ids(db["homes"], "property_id", "_h")
    j = req.join(buyers, "buyer_id", "left").join(homes, "property_id", "left")
    reason = (F.when(F.col("_b").isNull(), F.lit("unknown buyer"))
              .when(F.col("_h").isNull(), F.lit("unknown home")))
    judged = j.withColumn("reason", reason)
    ok = judged.where(F.col("reason").isNull()).select("request_id")
    numbered = global_positions(ok, [F.asc("request_id")], "_n")
    base = F.greatest(max_id(db["home_sales"], "transaction_id"), max_id(db["mortgages"], "mortgage_id"))
    ids = numbered.select("request_id", "_n", (base + F.col("_n")).alias("_tx"))
    out = judged.join(ids, "request_id", "left")
    acc = F.col("reason").isNull()

    def keep(c):
        return F.when(acc, c)

    return out.select(
        "request_id", acc.alias("accepted"), "reason",
        keep(F.col("_tx")).alias("transaction_id"),
        keep(utc_date("submitted_at")).alias("sale_date"),
        keep(F.col("amount")).alias("amount"),
        keep(F.lit(LOAN_TO_PRICE) * F.col("amount")).alias("loan_amount"),
        keep(F.coalesce(F.col("interest_rate"), F.lit(DEFAULT_INTEREST_RATE))).alias("interest_rate"),
        keep(F.coalesce(F.col("term_years"), F.lit(DEFAULT_TERM_YEARS))).cast("int").alias("term_years"),
        # Carried for the changed tables, not part of the verdict.
        keep(F.col("buyer_id")).alias("_buyer"), keep(F.col("property_id")).alias("_home"),
        keep(F.col("received_at")).alias("_received"), keep(F.col("_n")).alias("_n"),
    )


VERDICT_COLUMNS = ["request_id", "accepted", "reason", "transaction_id", "sale_date", "amount",
                   "loan_amount", "interest_rate", "term_years"]


def sale_changes(db: Tables, judged: DataFrame) -> dict[str, DataFrame]:
    """The tables a batch of judged sale requests changes, derived from accepted rows only."""
    acc = judged.where(F.col("accepted"))
    sales = acc.select(F.col("transaction_id"), F.col("_buyer").alias("buyer_id"), F.col("_home").alias("property_id"),
                       "amount", F.col("sale_date").alias("date"))
    morts = acc.select(F.col("transaction_id").alias("mortgage_id"), F.col("_buyer").alias("buyer_id"),
                       F.col("_home").alias("property_id"), "loan_amount", "interest_rate", "term_years")
    sold = acc.select(F.col("_home").alias("property_id")).distinct().withColumn("_sold", F.lit(True))
    listings = db["listings"].join(sold, "property_id", "left").withColumn(
        "status", F.when(F.col("_sold"), F.lit(SOLD)).otherwise(F.col("status"))).select(*db["listings"].columns)
    audit = audit_rows(db, acc)
    return {
        "home_sales": db["home_sales"].unionByName(sales),
        "mortgages": db["mortgages"].unionByName(morts),
        "listings": listings,
        "transaction_audit": audit_table(db).unionByName(audit),
    }


def audit_rows(db: Tables, accepted: DataFrame) -> DataFrame:
    """One audit row per accepted sale, numbered in transaction order above the existing audit ids."""
    base = max_id(audit_table(db), "id")
    return accepted.select(
        (base + F.col("_n")).cast("long").alias("id"), F.col("transaction_id").alias("tx_id"),
        F.concat(F.lit(SALE_NOTE), F.col("_home").cast("string")).alias("note"),
        F.col("_received").alias("logged_at"))


def process_sale_requests(db: Tables, folder: str | None = None) -> DataFrame:
    """Record each valid sale request as a sale plus mortgage, mark the home's listings sold, audit it.

    Returns one verdict row per request.  With ``folder`` the four changed tables and the
    verdicts are published together.
    """
    if folder is not None and (done := published(db["homes"].sparkSession, folder)) is not None:
        return done["verdicts"]
    judged = judge_sales(db)
    if folder is None:
        return judged.select(*VERDICT_COLUMNS)
    # Materialized once: the verdicts feed five written tables.
    judged = judged.checkpoint()
    tables = sale_changes(db, judged)
    tables["verdicts"] = judged.select(*VERDICT_COLUMNS)
    return publish(db["homes"].sparkSession, folder, tables)["verdicts"]


PROCESS_SALE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM desk_requests WHERE kind = 'sale'),
j AS (
  SELECT r.*, CASE WHEN r.buyer_id IS NULL OR NOT EXISTS (SELECT 1 FROM buyers b WHERE b.buyer_id = r.buyer_id)
                     THEN 'unknown buyer'
                   WHEN r.property_id IS NULL OR NOT EXISTS (SELECT 1 FROM homes h WHERE h.property_id = r.property_id)
                     THEN 'unknown home' END AS reason
  FROM r
), n AS (SELECT request_id, row_number() OVER (ORDER BY request_id) AS n FROM j WHERE reason IS NULL)
SELECT j.request_id, j.reason IS NULL AS accepted, j.reason,
       greatest((SELECT coalesce(max(transaction_id), 0) FROM home_sales),
                (SELECT coalesce(max(mortgage_id), 0) FROM mortgages)) + n.n AS transaction_id,
       CASE WHEN j.reason IS NULL THEN CAST(j.submitted_at AS DATE) END AS sale_date,
       CASE WHEN j.reason IS NULL THEN j.amount END AS amount,
       CASE WHEN j.reason IS NULL THEN 0.8::DOUBLE * j.amount END AS loan_amount,
       CASE WHEN j.reason IS NULL THEN coalesce(j.interest_rate, 4.5::DOUBLE) END AS interest_rate,
       CASE WHEN j.reason IS NULL THEN coalesce(j.term_years, 30) END AS term_years
FROM j LEFT JOIN n ON n.request_id = j.request_id
"""


def sale_audit_log(db: Tables, folder: str | None = None) -> DataFrame:
    """The audit rows the request feed's accepted sales write (the audit starting from ``db``'s)."""
    if folder is not None:
        process_sale_requests(db, folder)
        audit = published(db["homes"].sparkSession, folder)["transaction_audit"]
        return audit.join(audit_table(db).select("id"), "id", "left_anti")
    judged = judge_sales(db)
    return audit_rows(db, judged.where(F.col("accepted")))


SALE_AUDIT_LOG_SQL = """
WITH r AS (SELECT DISTINCT * FROM desk_requests WHERE kind = 'sale'),
ok AS (
  SELECT * FROM r
  WHERE r.buyer_id IN (SELECT buyer_id FROM buyers) AND r.property_id IN (SELECT property_id FROM homes)
)
SELECT row_number() OVER (ORDER BY request_id) AS id,
       greatest((SELECT coalesce(max(transaction_id), 0) FROM home_sales),
                (SELECT coalesce(max(mortgage_id), 0) FROM mortgages)) + row_number() OVER (ORDER BY request_id) AS tx_id,
       'Sale recorded for property ' || CAST(property_id AS VARCHAR) AS note,
       received_at AS logged_at
FROM ok
"""


def latest_audit(db: Tables, k: int = 1) -> DataFrame:
    """The k newest audit rows written by the request feed."""
    return sale_audit_log(db).orderBy(F.desc("id")).limit(k)


LATEST_AUDIT_SQL = f"""
SELECT * FROM ({SALE_AUDIT_LOG_SQL.strip()}) a ORDER BY id DESC LIMIT 1
"""


# --------------------------------------------------------------------------- apply_request_batch

def apply_request_batch(db: Tables, batch_day: dt.date = dt.date(2025, 6, 15), on_error: str = "abort",
                        folder: str | None = None, kind: str = "sale") -> DataFrame:
    """Apply one day's requests of one kind all or nothing.

    ``kind`` is 'sale' (default), 'new_home', 'relist' or 'handover'; the batch is that UTC day's
    distinct requests, judged by that kind's rules.  ``abort`` refuses the whole
    batch when any request is invalid; ``reject`` drops only the invalid ones.  A
    refused batch publishes nothing but its summary, so every table stays as it
    was; an accepted one publishes all changed tables together.
    """
    if on_error not in ("abort", "reject"):
        raise ValueError("on_error must be 'abort' or 'reject'")
    day = db["desk_requests"].where(utc_date("submitted_at") == F.lit(batch_day))
    if kind == "sale":
        judged, changes, cols = judge_sales(db, requests_of(db.replace(desk_requests=day), "sale")), sale_changes, \
            VERDICT_COLUMNS
    elif kind == "new_home":
        judged, changes, cols = judge_new_homes(db.replace(desk_requests=day)), new_home_changes, NEW_HOME_COLUMNS
    elif kind == "relist":
        judged, changes, cols = judge_relists(db.replace(desk_requests=day)), relist_changes, RELIST_COLUMNS
    elif kind == "handover":
        judged, moves, deleted = judge_handovers(db.replace(desk_requests=day))
        cols = judged.columns

        def changes(state: Tables, _: DataFrame) -> dict[str, DataFrame]:
            return handover_changes(state, moves, deleted)
    else:
        raise ValueError("kind must be 'sale', 'new_home', 'relist' or 'handover'")
    if folder is not None:
        judged = judged.checkpoint()
    summary = judged.agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(~F.col("accepted")).alias("n_rejected"))
    committed = F.lit(on_error == "reject") | (F.col("n_rejected") == 0)
    result = summary.select(
        F.lit(batch_day).alias("batch_day"), F.lit(on_error).alias("on_error"), "n_requests", "n_rejected",
        committed.alias("committed"),
        F.when(committed, F.col("n_requests") - F.col("n_rejected")).otherwise(F.lit(0)).cast("long")
        .alias("sales_written"))
    if folder is None:
        return result
    spark = db["homes"].sparkSession
    if (done := published(spark, folder)) is not None:
        return done["batch"]
    # The verdict is one row; the decision to publish is made on it.
    row = result.collect()[0]
    if row["committed"]:
        tables = changes(db, judged)
        tables["verdicts"] = judged.select(*cols)
        tables["batch"] = result
        return publish(spark, folder, tables)["batch"]
    return publish(spark, folder, {"batch": result})["batch"]


APPLY_REQUEST_BATCH_SQL = """
WITH r AS (SELECT DISTINCT * FROM desk_requests WHERE kind = 'sale' AND CAST(submitted_at AS DATE) = DATE '2025-06-15'),
j AS (
  SELECT (r.buyer_id IS NULL OR NOT EXISTS (SELECT 1 FROM buyers b WHERE b.buyer_id = r.buyer_id))
      OR (r.property_id IS NULL OR NOT EXISTS (SELECT 1 FROM homes h WHERE h.property_id = r.property_id)) AS bad
  FROM r
)
SELECT DATE '2025-06-15' AS batch_day, 'abort' AS on_error, count(*) AS n_requests,
       count(*) FILTER (WHERE bad) AS n_rejected, count(*) FILTER (WHERE bad) = 0 AS committed,
       CASE WHEN count(*) FILTER (WHERE bad) = 0 THEN count(*) ELSE 0 END AS sales_written
FROM j
"""


# --------------------------------------------------------------------------- new homes

def judge_new_homes(db: Tables) -> DataFrame:
    """Every new-home request with its verdict, new ids, neighborhood and listing date."""
    req = requests_of(db, "new_home")
    agents = _ids(db["agents"], "agent_id", "_a")
    hoods = _ids(db["neighborhoods"], "neighborhood_id", "_n_ok")
    j = req.join(agents, "agent_id", "left").join(hoods, "neighborhood_id", "left")
    reason = (F.when(F.col("_a").isNull(), F.lit("unknown agent"))
              .when(F.col("neighborhood_id").isNotNull() & F.col("_n_ok").isNull(), F.lit("unknown neighborhood")))
    judged = j.withColumn("reason", reason)
    ok = judged.where(F.col("reason").isNull())
    found = detected_neighborhoods(ok.where(F.col("neighborhood_id").isNull()), "request_id", "address",
                                   db["neighborhoods"])
    numbered = global_positions(ok.select("request_id"), [F.asc("request_id")], "_n")
    hbase = max_id(db["homes"], "property_id")
    lbase = max_id(db["listings"], "listing_id")
    out = judged.join(numbered, "request_id", "left").join(found, "request_id", "left")
    acc = F.col("reason").isNull()
    return out.select(
        "request_id", acc.alias("accepted"), "reason",
        F.when(acc, hbase + F.col("_n")).alias("property_id"),
        F.when(acc, lbase + F.col("_n")).alias("listing_id"),
        F.when(acc, F.coalesce(F.col("neighborhood_id"), F.col("match_id"))).alias("neighborhood_id"),
        F.when(acc, F.coalesce(F.col("listing_date"), utc_date("submitted_at"))).alias("listing_date"),
        "address", "price", "bedrooms", "bathrooms", "area_sqft", "agent_id")


NEW_HOME_COLUMNS = ["request_id", "accepted", "reason", "property_id", "listing_id", "neighborhood_id", "listing_date"]


def process_new_home_requests(db: Tables, folder: str | None = None) -> DataFrame:
    """Add each valid new-home request as a home with one available listing.

    Without a given neighborhood the smallest id of a neighborhood named in the
    address is used (as in the neighborhood backfill), else it stays null.
    """
    if folder is not None and (done := published(db["homes"].sparkSession, folder)) is not None:
        return done["verdicts"]
    judged = judge_new_homes(db)
    if folder is None:
        return judged.select(*NEW_HOME_COLUMNS)
    judged = judged.checkpoint()
    tables = new_home_changes(db, judged)
    tables["verdicts"] = judged.select(*NEW_HOME_COLUMNS)
    return publish(db["homes"].sparkSession, folder, tables)["verdicts"]


def new_home_changes(db: Tables, judged: DataFrame) -> dict[str, DataFrame]:
    """Homes and listings after the accepted new-home requests."""
    acc = judged.where(F.col("accepted"))
    homes = acc.select(*db["homes"].columns)
    listings = acc.select("listing_id", "property_id", "listing_date", F.lit(AVAILABLE).alias("status"))
    return {"homes": db["homes"].unionByName(homes), "listings": db["listings"].unionByName(listings)}


PROCESS_NEW_HOME_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM desk_requests WHERE kind = 'new_home'),
j AS (
  SELECT r.*, CASE WHEN r.agent_id IS NULL OR NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = r.agent_id)
                     THEN 'unknown agent'
                   WHEN r.neighborhood_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM neighborhoods n WHERE n.neighborhood_id = r.neighborhood_id)
                     THEN 'unknown neighborhood' END AS reason
  FROM r
), n AS (SELECT request_id, row_number() OVER (ORDER BY request_id) AS n FROM j WHERE reason IS NULL)
SELECT j.request_id, j.reason IS NULL AS accepted, j.reason,
       (SELECT coalesce(max(property_id), 0) FROM homes) + n.n AS property_id,
       (SELECT coalesce(max(listing_id), 0) FROM listings) + n.n AS listing_id,
       CASE WHEN j.reason IS NULL THEN coalesce(j.neighborhood_id,
         (SELECT min(x.neighborhood_id) FROM neighborhoods x WHERE x.name IS NOT NULL AND j.address IS NOT NULL
            AND lower(j.address) LIKE '%' || lower(x.name) || '%')) END AS neighborhood_id,
       CASE WHEN j.reason IS NULL THEN coalesce(j.listing_date, CAST(j.submitted_at AS DATE)) END AS listing_date
FROM j LEFT JOIN n ON n.request_id = j.request_id
"""


# --------------------------------------------------------------------------- relists

def judge_relists(db: Tables) -> DataFrame:
    """Relist requests in submission order: the first request for an unlisted known home wins."""
    req = requests_of(db, "relist")
    homes = _ids(db["homes"], "property_id", "_h")
    busy = _ids(db["listings"].where(F.col("status") == AVAILABLE), "property_id", "_busy")
    j = req.join(homes, "property_id", "left").join(busy, "property_id", "left")
    eligible = j.where(F.col("_h").isNotNull() & F.col("_busy").isNull())
    first = first_per_group(eligible, ["property_id"], [F.col("submitted_at"), F.col("request_id")], ["request_id"])
    winners = first.select("request_id").withColumn("_win", F.lit(True))
    judged = j.join(winners, "request_id", "left")
    reason = (F.when(F.col("_h").isNull(), F.lit("unknown home"))
              .when(F.col("_win").isNull(), F.lit("active listing exists")))
    judged = judged.withColumn("reason", reason)
    ok = judged.where(F.col("reason").isNull()).select("request_id", "submitted_at")
    numbered = global_positions(ok, [F.asc("submitted_at"), F.asc("request_id")], "_n").drop("submitted_at")
    base = max_id(db["listings"], "listing_id")
    out = judged.join(numbered, "request_id", "left")
    acc = F.col("reason").isNull()
    return out.select(
        "request_id", acc.alias("accepted"), "reason",
        F.when(acc, base + F.col("_n")).alias("listing_id"),
        F.when(acc, F.coalesce(F.col("listing_date"), utc_date("submitted_at"))).alias("listing_date"),
        "property_id")


RELIST_COLUMNS = ["request_id", "accepted", "reason", "listing_id", "listing_date"]


def process_relist_requests(db: Tables, folder: str | None = None) -> DataFrame:
    """Put homes back on the market, refusing a second active listing for the same home."""
    if folder is not None and (done := published(db["homes"].sparkSession, folder)) is not None:
        return done["verdicts"]
    judged = judge_relists(db)
    if folder is None:
        return judged.select(*RELIST_COLUMNS)
    judged = judged.checkpoint()
    tables = relist_changes(db, judged)
    tables["verdicts"] = judged.select(*RELIST_COLUMNS)
    return publish(db["homes"].sparkSession, folder, tables)["verdicts"]


def relist_changes(db: Tables, judged: DataFrame) -> dict[str, DataFrame]:
    """Listings after the accepted relist requests."""
    new = judged.where(F.col("accepted")).select("listing_id", "property_id", "listing_date",
                                                  F.lit(AVAILABLE).alias("status"))
    return {"listings": db["listings"].unionByName(new)}


PROCESS_RELIST_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM desk_requests WHERE kind = 'relist'),
j AS (
  SELECT r.*, CASE
      WHEN r.property_id IS NULL OR NOT EXISTS (SELECT 1 FROM homes h WHERE h.property_id = r.property_id)
        THEN 'unknown home'
      WHEN EXISTS (SELECT 1 FROM listings l WHERE l.property_id = r.property_id AND l.status = 'available')
        THEN 'active listing exists'
      WHEN row_number() OVER (PARTITION BY r.property_id ORDER BY r.submitted_at, r.request_id) > 1
        THEN 'active listing exists' END AS reason
  FROM r
), n AS (SELECT request_id, row_number() OVER (ORDER BY submitted_at, request_id) AS n FROM j WHERE reason IS NULL)
SELECT j.request_id, j.reason IS NULL AS accepted, j.reason,
       (SELECT coalesce(max(listing_id), 0) FROM listings) + n.n AS listing_id,
       CASE WHEN j.reason IS NULL THEN coalesce(j.listing_date, CAST(j.submitted_at AS DATE)) END AS listing_date
FROM j LEFT JOIN n ON n.request_id = j.request_id
"""


# --------------------------------------------------------------------------- handovers

def _handover_paths(edges: DataFrame, origins: DataFrame, max_steps: int) -> DataFrame:
    """Visits (origin, agent, arrival) of every origin agent along effective handover edges.

    ``edges`` has one row per departing agent: (agent, t, new, is_delete).  An origin
    starts at itself at time 0; each step follows its current agent's edge.  Edge
    times increase along a path, so a path cannot loop.
    """
    visits = origins.select("origin", F.col("origin").alias("agent"), F.lit(0).cast("long").alias("arrival"))
    frontier = visits
    step_edges = edges.where(~F.col("is_delete")).select(
        F.col("agent").alias("_from"), F.col("t").alias("_t"), F.col("new").alias("_to"))
    for _ in range(max_steps):
        hop = (frontier["agent"] == step_edges["_from"]) & (step_edges["_t"] > frontier["arrival"])
        nxt = frontier.join(step_edges, hop).select(
            "origin", F.col("_to").alias("agent"), F.col("_t").alias("arrival")).checkpoint()
        if nxt.isEmpty():
            return visits
        visits = visits.unionByName(nxt)
        frontier = nxt
    raise RuntimeError("handover paths did not end; edges form a loop")


def judge_handovers(db: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Verdicts of handover requests applied one after another, plus final homes-to-agent moves.

    Returns (verdicts, origin_moves, deleted_agents).  A request's verdict depends only
    on earlier requests: its new agent must still exist, and a self-handover needs no
    open listing among the homes the agent holds at that moment.  The verdicts are
    found as the fixed point of judging all requests against the deletions and home
    moves implied by the previous verdicts; each round is a few joins, and the
    number of rounds is the length of the longest chain of dependent requests.
    """
    req = requests_of(db, "handover").select("request_id", "submitted_at", "old_agent_id", "new_agent_id")
    req = global_positions(req, [F.asc("submitted_at"), F.asc("request_id")], "t").checkpoint()
    agents = _ids(db["agents"], "agent_id", "_exists")
    homes = db["homes"].where(F.col("agent_id").isNotNull()).select("property_id", "agent_id")
    open_homes = homes.join(db["listings"].where(F.col("status") == AVAILABLE).select("property_id"),
                            "property_id", "left_semi")
    active_origin = open_homes.select(F.col("agent_id").alias("origin")).distinct().withColumn(
        "_active", F.lit(True)).checkpoint()  # one row per agent, read in every round
    home_counts = homes.groupBy(F.col("agent_id").alias("origin")).agg(F.count(F.lit(1)).alias("_homes"))
    base = (req.join(agents.withColumnRenamed("agent_id", "new_agent_id").withColumnRenamed("_exists", "_new_ok"),
                     "new_agent_id", "left")
            .join(agents.withColumnRenamed("agent_id", "old_agent_id").withColumnRenamed("_exists", "_old_ok"),
                  "old_agent_id", "left")
            .withColumn("_static", F.col("_new_ok").isNotNull())
            .withColumn("_self", F.col("old_agent_id") == F.col("new_agent_id"))).checkpoint()
    acc = base.select("request_id", F.col("_static").alias("accepted")).checkpoint()
    n_req = max(1, base.count())
    # Every round settles at least the earliest open request, so this ends.
    while True:
        cur = base.join(acc, "request_id")
        edges = first_per_group(
            cur.where(F.col("accepted") & F.col("_old_ok").isNotNull()),
            ["old_agent_id"], [F.col("t")], ["t", "new_agent_id", "_self", "request_id"],
        ).select(F.col("old_agent_id").alias("agent"), "t", F.col("new_agent_id").alias("new"),
                 F.col("_self").alias("is_delete"), F.col("request_id").alias("edge_request")).checkpoint()
        origins = base.where(F.col("_old_ok").isNotNull()).select(F.col("old_agent_id").alias("origin")).distinct()
        visits = _handover_paths(edges, origins, n_req + 1)
        # A self-handover at t is blocked when an origin with open listings has reached the agent by t.
        active_visits = visits.join(active_origin, "origin").select("agent", "arrival")
        selfs = cur.where(F.col("_self")).select("request_id", F.col("old_agent_id").alias("agent"), "t")
        blocked = selfs.join(active_visits, "agent").where(F.col("arrival") <= F.col("t")).select(
            "request_id").distinct().withColumn("_blocked", F.lit(True))
        gone = edges.select(F.col("agent").alias("new_agent_id"), F.col("t").alias("_gone_at"))
        judged = base.join(gone, "new_agent_id", "left").join(blocked, "request_id", "left")
        unknown = ~F.col("_static") | (F.col("_gone_at").isNotNull() & (F.col("_gone_at") < F.col("t")))
        new_acc = judged.select("request_id", (~unknown & ~(F.col("_self") & F.col("_blocked").isNotNull()))
                                .alias("accepted")).checkpoint()
        changed = new_acc.join(acc.withColumnRenamed("accepted", "_prev"), "request_id").where(
            F.col("accepted") != F.col("_prev"))
        if changed.isEmpty():
            break
        acc = new_acc
    # Final verdicts, home moves and deletions from the settled edges.
    cur = base.join(acc, "request_id")
    gone = edges.select(F.col("agent").alias("new_agent_id"), F.col("t").alias("_gone_at"))
    blocked_reason = cur.join(gone, "new_agent_id", "left")
    unknown = ~F.col("_static") | (F.col("_gone_at").isNotNull() & (F.col("_gone_at") < F.col("t")))
    reason = (F.when(F.col("accepted"), F.lit(None).cast("string"))
              .when(unknown, F.lit("unknown new agent")).otherwise(F.lit("active listings remain")))
    held = visits.join(home_counts, "origin").groupBy("agent").agg(F.sum("_homes").alias("_held"))
    moved = edges.join(held, "agent", "left").select("edge_request", F.coalesce("_held", F.lit(0)).alias("_moved"))
    verdicts = blocked_reason.withColumn("reason", reason).join(
        moved, F.col("request_id") == F.col("edge_request"), "left").select(
        "request_id", "accepted", "reason",
        F.coalesce(F.col("_moved"), F.lit(0)).cast("long").alias("homes_moved"),
        F.col("edge_request").isNotNull().alias("agent_deleted"))
    last = first_per_group(visits, ["origin"], [-F.col("arrival")], ["agent"])
    ends = last.join(edges.where(F.col("is_delete")).select("agent", F.lit(True).alias("_del")), "agent", "left")
    moves = ends.select("origin", F.when(F.col("_del").isNull(), F.col("agent")).alias("final_agent"))
    deleted = edges.select("agent")
    return verdicts, moves, deleted


def process_agent_handovers(db: Tables, folder: str | None = None) -> DataFrame:
    """Apply handover requests in submission order; returns one verdict row per request.

    With ``folder`` the updated homes and agents tables are published with the verdicts.
    """
    if folder is not None and (done := published(db["homes"].sparkSession, folder)) is not None:
        return done["verdicts"]
    verdicts, moves, deleted = judge_handovers(db)
    if folder is None:
        return verdicts
    verdicts, moves = verdicts.checkpoint(), staged(moves, "agent-moves")
    tables = handover_changes(db, moves, deleted)
    return publish(db["homes"].sparkSession, folder, tables | {"verdicts": verdicts})["verdicts"]


def handover_changes(db: Tables, moves: DataFrame, deleted: DataFrame) -> dict[str, DataFrame]:
    """Homes and agents after the accepted handovers.

    ``moves`` is best read from storage: Spark then knows how small it is and leaves the homes where they are.
    """
    homes = db["homes"]
    has_move = moves.select(F.col("origin").alias("agent_id"), F.lit(True).alias("_m"), "final_agent")
    new_homes = homes.join(has_move, "agent_id", "left").withColumn(
        "agent_id", F.when(F.col("_m").isNotNull(), F.col("final_agent")).otherwise(F.col("agent_id"))
    ).select(*homes.columns)
    agents = db["agents"].join(deleted.withColumnRenamed("agent", "agent_id"), "agent_id", "left_anti")
    return {"homes": new_homes, "agents": agents}


# --------------------------------------------------------------------------- resolve_handover_chains

def resolve_handover_chains(db: Tables) -> DataFrame:
    """Each departing agent's final replacement along the latest handover edges, with cycles flagged.

    Pointer jumping: every round composes each agent's jump with the jump of its
    target, doubling the hops covered, so chains of any length resolve in
    log2(edges) + 1 rounds of one self-join each, and the loop stops early once
    every chain has ended.  Agents still unresolved after the last round lie on
    or lead into a cycle.
    """
    req = requests_of(db, "handover").where(
        F.col("old_agent_id").isNotNull() & F.col("new_agent_id").isNotNull()
        & (F.col("old_agent_id") != F.col("new_agent_id")))
    latest = first_per_group(req, ["old_agent_id"], [-F.unix_micros("submitted_at"), -F.col("request_id")],
                             ["new_agent_id"])
    edges = latest.select(F.col("old_agent_id").alias("agent_id"), F.col("new_agent_id").alias("nxt")).checkpoint()
    n = edges.count()
    jump = edges.select("agent_id", F.col("nxt").alias("target"), F.lit(1).alias("hops"))
    has_edge = edges.select(F.col("agent_id").alias("target"), F.lit(True).alias("_open"))
    rounds = int(math.ceil(math.log2(max(n, 1)))) + 1
    for _ in range(rounds):
        j = jump.join(has_edge, "target", "left")
        done = j.where(F.col("_open").isNull()).select("agent_id", "target", "hops")
        todo = j.where(F.col("_open").isNotNull()).select("agent_id", "target", "hops")
        step = jump.select(F.col("agent_id").alias("target"), F.col("target").alias("_t2"), F.col("hops").alias("_h2"))
        advanced = todo.join(step, "target").select("agent_id", F.col("_t2").alias("target"),
                                                    (F.col("hops") + F.col("_h2")).alias("hops"))
        jump = done.unionByName(advanced).checkpoint()
        # Stop as soon as every chain has reached an agent without an edge.
        if jump.join(has_edge, "target", "left_semi").isEmpty():
            break
    final = jump.join(has_edge, "target", "left")
    cyc = F.col("_open").isNotNull()
    return final.select(
        "agent_id", F.when(~cyc, F.col("target")).alias("final_agent_id"),
        F.when(~cyc, F.col("hops")).cast("int").alias("hops"), cyc.alias("in_cycle"))


RESOLVE_HANDOVER_CHAINS_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT request_id, submitted_at, old_agent_id, new_agent_id FROM desk_requests
  WHERE kind = 'handover' AND old_agent_id IS NOT NULL AND new_agent_id IS NOT NULL AND old_agent_id <> new_agent_id
), e AS (
  SELECT old_agent_id AS o, new_agent_id AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY old_agent_id ORDER BY submitted_at DESC, request_id DESC) AS rn FROM r)
  WHERE rn = 1
), walk(start, cur, hops, path) AS (
  SELECT o, n, 1, [o] FROM e
  UNION ALL
  SELECT w.start, e.n, w.hops + 1, list_append(w.path, w.cur)
  FROM walk w JOIN e ON e.o = w.cur WHERE NOT list_contains(w.path, w.cur)
), last AS (SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start)
SELECT last.start AS agent_id, CASE WHEN e.o IS NULL THEN last.cur END AS final_agent_id,
       CAST(CASE WHEN e.o IS NULL THEN last.hops END AS INTEGER) AS hops, e.o IS NOT NULL AS in_cycle
FROM last LEFT JOIN e ON e.o = last.cur
"""


# --------------------------------------------------------------------------- jobs

def process_sale_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return process_sale_requests(open_tables(spark, data_dir), job_folder(spark, "process_sale_requests", data_dir))


def sale_audit_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_audit_log(open_tables(spark, data_dir), job_folder(spark, "process_sale_requests", data_dir))


def latest_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = open_tables(spark, data_dir)
    audit = sale_audit_log(db, job_folder(spark, "process_sale_requests", data_dir))
    return audit.orderBy(F.desc("id")).limit(1)


def apply_request_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_request_batch(open_tables(spark, data_dir), folder=job_folder(spark, "apply_request_batch", data_dir))


def process_new_home_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return process_new_home_requests(open_tables(spark, data_dir),
                                     job_folder(spark, "process_new_home_requests", data_dir))


def process_relist_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return process_relist_requests(open_tables(spark, data_dir), job_folder(spark, "process_relist_requests", data_dir))


def process_agent_handovers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return process_agent_handovers(open_tables(spark, data_dir), job_folder(spark, "process_agent_handovers", data_dir))


def resolve_handover_chains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_handover_chains(open_tables(spark, data_dir))
