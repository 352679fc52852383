"""Desk sale requests matched with the closings that settle them, as both stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import SOLD
from ..session import job_folder
from ..sources.tables import open_tables
from .feeds import _epoch_writer, _read_epochs, _run, read_stream, table_stream_path

DAY_MICROS = 86_400_000_000


def _window_start(micros: Column, length: int) -> Column:
    return micros - F.pmod(micros, F.lit(length))


def sale_request_closings(listings: DataFrame, requests_source: str, changes_source: str, out_dir: str,
                          window_days: int = 14, files_per_batch: int | None = None) -> DataFrame:
    """Each sale request with the first closing of its home within ``window_days``, or nulls if none came.

    Time is cut into windows of that length, and a closing enters its own window and the one before: every
    request then meets its possible closings by equality of home and window, so a home with very many requests is
    spread over tasks.  Both sides stay in the stream's state, as a partner may arrive however late.

    A request is written when it arrives and again with every closing found for it.  The earliest closing written
    counts, so repeated requests, changes and listings do no harm.
    """
    spark = listings.sparkSession
    length = window_days * DAY_MICROS
    requests = read_stream(spark, requests_source, "desk_requests", files_per_batch).where(F.col("kind") == "sale").select(
        "request_id", "property_id", "submitted_at")
    closings = read_stream(spark, changes_source, "listing_changes", files_per_batch).where(
        (F.col("status") == SOLD) & F.col("changed_at").isNotNull()).select("listing_id", "change_id", "changed_at")
    start = _window_start(F.unix_micros("changed_at"), length)
    offered = closings.join(listings.select("listing_id", F.col("property_id").alias("_home")), "listing_id").withColumn(
        "_window", F.explode(F.array(start, start - length)))
    waiting = requests.withColumn("_asked", _window_start(F.unix_micros("submitted_at"), length))
    wait = F.unix_micros("changed_at") - F.unix_micros("submitted_at")
    closing = F.struct("changed_at", "change_id", "listing_id")
    found = waiting.join(offered, (F.col("property_id") == F.col("_home")) & (F.col("_asked") == F.col("_window"))
                         & wait.between(0, length)).select("request_id", "property_id", "submitted_at", closing.alias("closing"))
    arrived = requests.withColumn("closing", F.lit(None).cast(found.schema["closing"].dataType))
    written = f"{out_dir}/matches"
    _run(arrived.unionByName(found), "append", _epoch_writer(written, lambda batch: batch), f"{out_dir}/checkpoint")
    matches = _read_epochs(spark, written, "request_id bigint, property_id bigint, submitted_at timestamp, "
                                           "closing struct<changed_at: timestamp, change_id: bigint, listing_id: bigint>")
    return matches.groupBy("request_id", "property_id", "submitted_at").agg(F.min("closing").alias("first")).select(
        "request_id", "property_id", "submitted_at", "first.listing_id", "first.change_id",
        F.col("first.changed_at").alias("closed_at"))


SALE_REQUEST_CLOSINGS_SQL = """
WITH r AS (SELECT DISTINCT request_id, property_id, submitted_at FROM desk_requests WHERE kind = 'sale'),
c AS (
  SELECT DISTINCT l.property_id, c.listing_id, c.change_id, c.changed_at
  FROM listing_changes c JOIN listings l ON l.listing_id = c.listing_id WHERE c.status = 'sold'
), m AS (
  SELECT r.request_id, c.*, row_number() OVER (PARTITION BY r.request_id ORDER BY c.changed_at, c.change_id) AS n
  FROM r JOIN c ON c.property_id = r.property_id AND c.changed_at BETWEEN r.submitted_at AND r.submitted_at + INTERVAL 336 HOUR
)
SELECT r.request_id, r.property_id, r.submitted_at, m.listing_id, m.change_id, m.changed_at AS closed_at
FROM r LEFT JOIN m ON m.request_id = r.request_id AND m.n = 1
"""


def sale_request_closings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_request_closings(
        open_tables(spark, data_dir)["listings"], table_stream_path(data_dir, "desk_requests"),
        table_stream_path(data_dir, "listing_changes"), job_folder(spark, "sale_request_closings", data_dir))
