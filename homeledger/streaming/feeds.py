"""Structured Streaming jobs over the sales table and the desk request feed.

Every job reads a file stream, keeps its running state in the checkpoint
folder it is given, and writes each micro-batch's output with
``foreachBatch`` into a folder named by the batch id, overwriting it: a batch
replayed after a restart replaces its own output instead of adding to it, so
results are exactly once.  Final results are read back from those folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import money
from ..operators.ranking import first_per_group
from ..plans import workflows
from ..schema import SCHEMAS
from ..session import job_folder
from ..sources.tables import Tables, open_tables


def table_stream_path(folder: str, name: str) -> str:
    """A stream source path matching exactly ``folder/<name>.parquet``.

    File streams need a pattern or folder rather than a single file; the one-letter
    class ``[t]`` turns the name into a pattern that matches only itself, whether it
    is one file or a folder of files.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _epoch_writer(path: str, shape):
    def write(batch: DataFrame, epoch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
    return write


def _run(query_df: DataFrame, mode: str, writer, checkpoint: str) -> None:
    q = (query_df.writeStream.outputMode(mode).foreachBatch(writer)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", epoch int")


# --------------------------------------------------------------------------- monthly_sales_stream

def monthly_sales_stream(spark: SparkSession, source: str, out_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep monthly sales counts and totals current as sale rows stream in.

    No watermark: a late-dated sale still updates its month.  The running
    aggregate lives in the checkpoint; each batch writes the months it changed,
    and the newest written value of each month is the result.
    """
    sales = read_stream(spark, source, "home_sales", files_per_batch)
    monthly = sales.where(F.col("date").isNotNull()).groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_cnt"), F.sum(money("amount")).alias("_total"))
    updates = f"{out_dir}/updates"
    _run(monthly, "update", _epoch_writer(updates, lambda b: b.select(
        "month", "sales_cnt", F.col("_total").cast("double").alias("total_sales"))), f"{out_dir}/checkpoint")
    written = _read_epochs(spark, updates, "month date, sales_cnt bigint, total_sales double")
    latest = first_per_group(written, ["month"], [-F.col("epoch")], ["sales_cnt", "total_sales"])
    return latest.select("month", "sales_cnt", "total_sales")


MONTHLY_SALES_STREAM_SQL = """
SELECT date_trunc('month', date)::DATE AS month, count(*) AS sales_cnt,
       sum(amount::DECIMAL(24,6))::DOUBLE AS total_sales
FROM home_sales WHERE date IS NOT NULL GROUP BY 1
"""


# --------------------------------------------------------------------------- requests_per_hour_stream

LATENESS = "4 days"


def requests_per_hour_stream(spark: SparkSession, source: str, out_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Requests per hour of submission and kind, counting each request id once.

    Duplicates are dropped by a stateful de-duplication whose state is kept for
    four days of event time, so a copy or a late request arriving up to four
    days after submission is still handled; each batch adds its new requests'
    hourly counts, and the result sums them.
    """
    req = read_stream(spark, source, "desk_requests", files_per_batch)
    fresh = req.withWatermark("submitted_at", LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    parts = f"{out_dir}/counts"
    _run(fresh, "append", _epoch_writer(parts, lambda b: b.groupBy(
        F.window("submitted_at", "1 hour").start.alias("window_start"), "kind").agg(
        F.count(F.lit(1)).alias("n"))), f"{out_dir}/checkpoint")
    written = _read_epochs(spark, parts, "window_start timestamp, kind string, n bigint")
    return written.groupBy("window_start", "kind").agg(F.sum("n").cast("long").alias("n_requests"))


REQUESTS_PER_HOUR_STREAM_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, submitted_at) AS window_start, kind, count(DISTINCT request_id) AS n_requests
FROM desk_requests GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- desk_request_stream

KINDS = ["sale", "new_home", "relist", "handover"]


def _log_batch(spark: SparkSession, log: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        new = batch.dropDuplicates(["request_id"])
        try:
            seen = spark.read.parquet(log).where(F.col("epoch") < epoch_id).select("request_id")
            new = new.join(seen, "request_id", "left_anti")
        except AnalysisException:
            pass
        new.write.mode("overwrite").parquet(f"{log}/epoch={epoch_id}")
    return write


def desk_request_stream(db: Tables, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume the request feed as a stream, then apply each kind's job to the logged requests.

    Each micro-batch appends the requests not seen before (checked against the
    log, so a resubmission is dropped even across restarts) to a request log.
    Ids and orders depend on the whole feed, so once the feed is consumed the
    four request jobs run over the log with ``db`` as the starting state and
    publish their changes and verdicts under a folder named by the last logged
    batch, so a restart that consumed more requests gets fresh results and one
    that consumed none reuses the committed ones.  Returns per-kind outcome counts.
    """
    spark = db["homes"].sparkSession
    log = f"{out_dir}/log"
    _run(read_stream(spark, source, "desk_requests", files_per_batch), "append", _log_batch(spark, log),
         f"{out_dir}/checkpoint")
    if _exists(spark, log):
        stored = spark.read.parquet(log)
        # One number: the last logged batch names the state the jobs below see.
        last = stored.agg(F.max("epoch")).collect()[0][0]
        logged = stored.select(*SCHEMAS["desk_requests"].fieldNames())
    else:
        last, logged = -1, spark.createDataFrame([], SCHEMAS["desk_requests"])
    state = db.replace(desk_requests=logged)
    results = f"{out_dir}/results/through-batch-{last}"
    runs = {
        "sale": workflows.process_sale_requests(state, f"{results}/sale"),
        "new_home": workflows.process_new_home_requests(state, f"{results}/new_home"),
        "relist": workflows.process_relist_requests(state, f"{results}/relist"),
        "handover": workflows.process_agent_handovers(state, f"{results}/handover"),
    }
    out = None
    for kind in KINDS:
        part = runs[kind].agg(
            F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("accepted")).alias("n_accepted"),
            F.count_if(~F.col("accepted")).alias("n_rejected")).select(F.lit(kind).alias("kind"), "*")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("n_requests") > 0)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


# --------------------------------------------------------------------------- current_listings_stream

def current_listings_stream(listings: DataFrame, source: str, out_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep each listing's status and asking price current as its changes stream in.

    Each batch writes the listings it changes, as of their latest change in the batch.  The latest
    written row of a listing is its current one, so late, repeated and replayed changes do no harm
    and the stream needs no state of its own.  Listings without changes keep their stored status.
    """
    spark = listings.sparkSession
    stored = listings.dropDuplicates(["listing_id"])
    latest = F.max(F.struct("changed_at", "change_id", "status", "list_price")).alias("_last")
    updates = f"{out_dir}/updates"
    _run(read_stream(spark, source, "listing_changes", files_per_batch), "append", _epoch_writer(
        updates, lambda batch: stored.select("listing_id", "property_id", "listing_date").join(
            batch.groupBy("listing_id").agg(latest), "listing_id").select(
            "listing_id", "property_id", "listing_date", "_last.*")), f"{out_dir}/checkpoint")
    written = _read_epochs(spark, updates, "listing_id bigint, property_id bigint, listing_date date, "
                                           "changed_at timestamp, change_id bigint, status string, list_price double")
    newest = written.groupBy("listing_id").agg(latest)
    return stored.join(newest, "listing_id", "left").select(
        "listing_id", "property_id", "listing_date",
        F.when(F.col("_last").isNull(), F.col("status")).otherwise(F.col("_last.status")).alias("status"),
        F.col("_last.list_price").alias("list_price"), F.col("_last.changed_at").alias("changed_at"))


CURRENT_LISTINGS_STREAM_SQL = """
WITH c AS (
  SELECT listing_id, arg_max({'s': status, 'p': list_price, 't': changed_at}, (changed_at, change_id)) AS x
  FROM listing_changes GROUP BY listing_id
)
SELECT l.listing_id, l.property_id, l.listing_date, CASE WHEN c.listing_id IS NULL THEN l.status ELSE c.x.s END AS status,
       c.x.p AS list_price, c.x.t AS changed_at
FROM (SELECT DISTINCT * FROM listings) l LEFT JOIN c ON c.listing_id = l.listing_id
"""


# --------------------------------------------------------------------------- jobs

def current_listings_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_listings_stream(open_tables(spark, data_dir)["listings"], table_stream_path(data_dir, "listing_changes"),
                                   job_folder(spark, "current_listings_stream", data_dir))


def monthly_sales_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_stream(spark, table_stream_path(data_dir, "home_sales"),
                                job_folder(spark, "monthly_sales_stream", data_dir))


def requests_per_hour_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_per_hour_stream(spark, table_stream_path(data_dir, "desk_requests"),
                                    job_folder(spark, "requests_per_hour_stream", data_dir))


def desk_request_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return desk_request_stream(open_tables(spark, data_dir), table_stream_path(data_dir, "desk_requests"),
                               job_folder(spark, "desk_request_stream", data_dir))
