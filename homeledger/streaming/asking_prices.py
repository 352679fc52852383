"""Each neighborhood's open listings and asking prices, kept current from the stream of listing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean
from ..schema import AVAILABLE
from ..session import job_folder
from ..sources.store import staged, write_parquet
from ..sources.tables import open_tables
from .feeds import _exists, _read_epochs, _run, read_stream, table_stream_path

PRICES = "neighborhood_id bigint, open_listings bigint, min_price double, max_price double, avg_price double"


def _keep_current(places: DataFrame, out_dir: str):
    """Writes the listings as they stand, then the figures, of the neighborhoods that a batch touches."""
    spark = places.sparkSession
    standing_path, prices_path = f"{out_dir}/standing", f"{out_dir}/prices"
    latest = F.max(F.struct("changed_at", "change_id", "status", "list_price")).alias("_last")

    def write(batch: DataFrame, epoch_id: int) -> None:
        changed = batch.join(places, "listing_id").select(
            "neighborhood_id", "listing_id", "changed_at", "change_id", "status", "list_price")
        rows, earlier = changed, F.col("epoch") < epoch_id
        if _exists(spark, prices_path):
            newest = spark.read.parquet(prices_path).where(earlier).groupBy("neighborhood_id").agg(F.max("epoch").alias("epoch"))
            touched = newest.join(changed.select("neighborhood_id").distinct(), "neighborhood_id")
            stored = spark.read.parquet(standing_path).where(earlier)
            rows = changed.unionByName(stored.join(touched, ["epoch", "neighborhood_id"]).drop("epoch"))
        standing = write_parquet(rows.groupBy("neighborhood_id", "listing_id").agg(latest).select(
            "neighborhood_id", "listing_id", "_last.*"), f"{standing_path}/epoch={epoch_id}", "overwrite")
        asked = F.when(F.col("status") == AVAILABLE, F.col("list_price"))
        write_parquet(standing.groupBy("neighborhood_id").agg(
            F.count(asked).alias("open_listings"), F.min(asked).alias("min_price"), F.max(asked).alias("max_price"),
            exact_mean(asked).alias("avg_price")), f"{prices_path}/epoch={epoch_id}", "overwrite")
    return write


def neighborhood_prices_stream(homes: DataFrame, listings: DataFrame, source: str, out_dir: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Open listings per neighborhood with their lowest, highest and mean asking price, as changes stream in.

    A lowest or highest price can't be taken back from a running figure when its listing closes.  So each batch
    reads how the listings of the neighborhoods it touches stood, and writes them and their figures anew; other
    neighborhoods are neither read nor written.  A listing's latest change counts, however late others arrive, and a
    neighborhood's newest row holds.
    """
    places = staged(listings.select("listing_id", "property_id").distinct().join(
        homes.where(F.col("neighborhood_id").isNotNull()).select("property_id", "neighborhood_id"), "property_id").select(
        "listing_id", "neighborhood_id"), "listing-neighborhoods")
    spark = places.sparkSession
    _run(read_stream(spark, source, "listing_changes", files_per_batch), "append", _keep_current(places, out_dir),
         f"{out_dir}/checkpoint")
    written = _read_epochs(spark, f"{out_dir}/prices", PRICES)
    figures = F.struct("epoch", "open_listings", "min_price", "max_price", "avg_price")
    return written.groupBy("neighborhood_id").agg(F.max(figures).alias("now")).where(F.col("now.open_listings") > 0).select(
        "neighborhood_id", "now.open_listings", "now.min_price", "now.max_price", "now.avg_price")


NEIGHBORHOOD_PRICES_STREAM_SQL = """
WITH c AS (
  SELECT listing_id, arg_max({'s': status, 'p': list_price}, (changed_at, change_id)) AS x FROM listing_changes GROUP BY listing_id
)
SELECT h.neighborhood_id, count(*) AS open_listings, min(c.x.p) AS min_price, max(c.x.p) AS max_price,
       avg(c.x.p::DECIMAL(24,6))::DOUBLE AS avg_price
FROM (SELECT DISTINCT * FROM listings) l JOIN c ON c.listing_id = l.listing_id JOIN homes h ON h.property_id = l.property_id
WHERE c.x.s = 'available' AND c.x.p IS NOT NULL AND h.neighborhood_id IS NOT NULL GROUP BY 1
"""


def neighborhood_prices_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = open_tables(spark, data_dir)
    return neighborhood_prices_stream(db["homes"], db["listings"], table_stream_path(data_dir, "listing_changes"),
                                      job_folder(spark, "neighborhood_prices_stream", data_dir))
