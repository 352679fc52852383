"""Approximate counts and quantiles: cheap summaries over the full history.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which keep an
exact list of hashed values while a group is small and switch to registers as
it grows, so small counts come out exact and large ones within about
1.04 / sqrt(2^lg_k).  Quantiles use Spark's Greenwald-Khanna sketch
(``percentile_approx``).  Both are mergeable aggregates: each map task builds
small sketches and only those are shuffled, so a home saved by half of all
buyers costs one sketch per task.  The sketches themselves can be stored and
merged later to extend a count without rereading history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables, open_tables
from .analytics import distinct_favorites

# log2 of the sketch's register count: 12 gives about 1.6% standard error, 14 about 0.8%.
SAVERS_LG_K = 12
BUYERS_LG_K = 14
QUANTILE_ACCURACY = 10000


def distinct_estimate(col: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_savers_per_home(db: Tables, lg_k: int = SAVERS_LG_K) -> DataFrame:
    """Estimated distinct buyers who saved each home (every estimate within 10%)."""
    return db["favorites"].groupBy("property_id").agg(distinct_estimate("buyer_id", lg_k).alias("approx_savers"))


def approx_distinct_buyers_by_month(db: Tables, lg_k: int = BUYERS_LG_K) -> DataFrame:
    """Estimated distinct buyers closing a sale in each month (every estimate within 5%)."""
    s = db["home_sales"].where(F.col("date").isNotNull() & F.col("buyer_id").isNotNull())
    return s.groupBy(F.trunc("date", "month").alias("month")).agg(
        distinct_estimate("buyer_id", lg_k).alias("approx_buyers"))


def approx_price_quantiles_by_neighborhood(db: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and median of asking prices per neighborhood, with the exact home count.

    With ``accuracy`` 10000 a returned quantile's rank is within n / 10000 of the
    exact rank, well inside the one-percent band.
    """
    h = db["homes"].where(F.col("neighborhood_id").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = h.groupBy("neighborhood_id").agg(F.count(F.lit(1)).alias("home_cnt"), q.alias("_q"))
    return agg.select("neighborhood_id", "home_cnt", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def heavy_hitter_homes(db: Tables, share: float = 0.01) -> DataFrame:
    """Homes saved by at least ``share`` of all distinct (buyer, home) pairs, with their counts.

    Counts are exact here (a distinct on the pair, then a combined count per home),
    which satisfies every bound of the approximate report; the threshold is a scalar
    subquery over the same pairs.
    """
    pairs = distinct_favorites(db["favorites"])
    counts = pairs.groupBy("property_id").agg(F.count(F.lit(1)).alias("_c"))
    total = pairs.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_c") >= total * share).select(
        "property_id", F.col("_c").cast("double").alias("approx_cnt"))


HEAVY_HITTER_HOMES_SQL = """
WITH p AS (SELECT DISTINCT buyer_id, property_id FROM favorites),
c AS (SELECT property_id, count(*) AS c FROM p GROUP BY 1)
SELECT property_id, CAST(c AS DOUBLE) AS approx_cnt FROM c WHERE c >= (SELECT count(*) FROM p) * 0.01
"""


def approx_distinct_savers_per_home_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_savers_per_home(open_tables(spark, data_dir))


def approx_distinct_buyers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_buyers_by_month(open_tables(spark, data_dir))


def approx_price_quantiles_by_neighborhood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_quantiles_by_neighborhood(open_tables(spark, data_dir))


def heavy_hitter_homes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_homes(open_tables(spark, data_dir))
