"""A feed of desk requests of every kind, applied to one shared state.

Sales come first, then new homes, relists and agent handovers.  Each kind is judged against the
tables as the kinds before it left them, so no id is given out twice and a handover sees the new
homes.  The resulting tables, the verdicts and the list of changed records are published together;
the starting tables are never touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..schema import SCHEMAS, SOLD
from ..session import job_folder
from ..sources.store import publish, published, staged
from ..sources.tables import Tables, open_tables
from . import workflows as W

KINDS = ("sale", "new_home", "relist", "handover")
CHANGING_TABLES = ["agents", "homes", "listings", "home_sales", "mortgages", "transaction_audit"]


def _records(rows: DataFrame, column: str, table: str, change: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.col(column).cast("long").alias("row_id"),
                       F.lit(change).alias("change"))


def _apply(kind: str, state: Tables, start: Tables) -> tuple[DataFrame, dict[str, DataFrame], list[DataFrame]]:
    """One kind's verdicts, the tables it changes, and the records that thereby differ from ``start``."""
    if kind == "handover":
        verdicts, moves, deleted = W.judge_handovers(state)
        moves = staged(moves, "agent-moves")
        moved = start["homes"].join(moves, F.col("agent_id") == F.col("origin")).where(
            ~F.col("agent_id").eqNullSafe(F.col("final_agent")))
        return verdicts.checkpoint(), W.handover_changes(state, moves, deleted), [
            _records(moved, "property_id", "homes", "changed"),
            _records(start["agents"].join(deleted, F.col("agent_id") == F.col("agent")), "agent_id", "agents", "deleted")]
    if kind == "sale":
        judged = W.judge_sales(state).checkpoint()
        accepted = judged.where("accepted")
        closed = state["listings"].where(~F.col("status").eqNullSafe(SOLD)).join(
            accepted.select(F.col("_home").alias("property_id")), "property_id", "left_semi")
        audit = W.audit_rows(state, accepted)
        return judged, W.sale_changes(state, judged), [
            _records(accepted, "transaction_id", "home_sales", "added"),
            _records(accepted, "transaction_id", "mortgages", "added"),
            _records(audit, "id", "sale_audit", "added"),
            _records(closed.select("listing_id").distinct(), "listing_id", "listings", "changed")]
    if kind == "new_home":
        judged = W.judge_new_homes(state).checkpoint()
        accepted = judged.where("accepted")
        return judged, W.new_home_changes(state, judged), [
            _records(accepted, "property_id", "homes", "added"), _records(accepted, "listing_id", "listings", "added")]
    judged = W.judge_relists(state).checkpoint()
    return judged, W.relist_changes(state, judged), [
        _records(judged.where("accepted"), "listing_id", "listings", "added")]


def apply_desk_requests(db: Tables, folder: str, day: dt.date | None = None, kinds: Sequence[str] = KINDS,
                        on_error: str = "reject") -> DataFrame:
    """Apply the feed, or one UTC day of it, and publish the outcome in ``folder``.

    Returns a row per record that differs from the start: table_name, row_id and change ('added',
    'deleted' or 'changed').  With ``on_error`` 'abort', one rejected request leaves every table as
    it was; only the verdicts are published then.  A rerun finds the published outcome.
    """
    if on_error not in ("abort", "reject"):
        raise ValueError("on_error must be 'abort' or 'reject'")
    if not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"kinds must be some of {KINDS}")
    spark = db["homes"].sparkSession
    if (done := published(spark, folder)) is not None:
        return done["changes"]
    requests = db["desk_requests"]
    if day is not None:
        requests = requests.where(utc_date("submitted_at") == F.lit(day))
    start = db.replace(desk_requests=requests, transaction_audit=spark.createDataFrame([], SCHEMAS["transaction_audit"]))
    state, verdicts, changes = start, [], []
    for kind in (k for k in KINDS if k in kinds):
        judged, tables, records = _apply(kind, state, start)
        state = state.replace(**tables)
        verdicts.append(judged.select("request_id", F.lit(kind).alias("kind"), "accepted", "reason"))
        changes += records
    judged, changed = reduce(DataFrame.unionByName, verdicts), reduce(DataFrame.unionByName, changes)
    if on_error == "abort" and not judged.where(~F.col("accepted")).isEmpty():
        return publish(spark, folder, {"verdicts": judged, "changes": changed.limit(0)})["changes"]
    tables = {name: state[name] for name in CHANGING_TABLES}
    return publish(spark, folder, tables | {"verdicts": judged, "changes": changed})["changes"]


def state_after(db: Tables, folder: str) -> Tables:
    """The tables as the run in ``folder`` left them, for any report; those it didn't change come from ``db``."""
    tables = published(db["homes"].sparkSession, folder)
    if tables is None:
        raise FileNotFoundError(f"no requests have been applied in {folder}")
    return db.replace(**{name: table for name, table in tables.items() if name in CHANGING_TABLES})


def apply_desk_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_desk_requests(open_tables(spark, data_dir), job_folder(spark, "apply_desk_requests", data_dir))
