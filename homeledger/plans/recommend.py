"""'Buyers also saved' lists and home recommendations from buyer behaviour."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from ..sources.tables import Tables, open_tables
from .analytics import distinct_favorites, open_unsold_listings

# Most saves of one buyer that one join key carries; a buyer with more saves is
# split into blocks of this size, so no task handles one buyer's whole pair set.
PAIR_BLOCK = 256
# Pairs of homes that one task makes, give or take a join key.
PAIRS_PER_TASK = 4_000_000


def tasks_for(spark: SparkSession, pairs: float, pairs_per_task: int = PAIRS_PER_TASK) -> int:
    """Over how many tasks to deal rows that will make ``pairs`` pairs: few rows can make many."""
    return max(math.ceil(pairs / pairs_per_task), spark.sparkContext.defaultParallelism)


def co_saved_counts(favorites: DataFrame, block: int = PAIR_BLOCK, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """(property_id, similar_property_id, common): buyers who saved both homes, for every pair with one.

    Each buyer's saves are cut into ceil(d / block) blocks; every block pair (i, j)
    of a buyer is one join key, so a key yields at most block x block pairs and a
    buyer who saved a third of all homes is spread over many tasks.  The keys are dealt
    over as many tasks as there are pairs to count, since few saves can make many pairs.
    Pair counts are then combined per two homes, smaller id first, with map-side
    aggregation, and given both ways round at the end.
    """
    pairs = distinct_favorites(favorites)
    deg = pairs.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("_d"))
    made = deg.agg(F.sum(F.col("_d").cast("double") * F.col("_d"))).first()[0] or 0
    tasks = tasks_for(favorites.sparkSession, made, pairs_per_task)
    nb = F.greatest(F.ceil(F.col("_d") / block), F.lit(1)).cast("int")
    blocked = pairs.join(deg, "buyer_id").withColumn("_nb", nb).withColumn(
        "_blk", F.pmod(F.xxhash64("property_id"), F.col("_nb")).cast("int"))
    key = ["buyer_id", "_i", "_j"]
    left = blocked.select("buyer_id", F.col("_blk").alias("_i"),
                          F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_j"),
                          F.col("property_id").alias("a")).repartition(tasks, *key)
    right = blocked.select("buyer_id", F.col("_blk").alias("_j"),
                           F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_i"),
                           F.col("property_id").alias("b")).repartition(tasks, *key)
    counts = left.join(right, key).where(F.col("a") < F.col("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("common"))
    return counts.select(F.inline(F.array(
        F.struct(F.col("a").alias("property_id"), F.col("b").alias("similar_property_id"), "common"),
        F.struct(F.col("b").alias("property_id"), F.col("a").alias("similar_property_id"), "common"))))


def similar_homes_by_favorites(db: Tables, k: int = 5, min_common: int = 2) -> DataFrame:
    """For each home, its k most co-saved homes with at least ``min_common`` shared savers."""
    counts = co_saved_counts(db["favorites"]).where(F.col("common") >= min_common)
    ranked = top_k_per_group(counts, ["property_id"], [F.desc("common"), F.asc("similar_property_id")], k, "rank")
    return ranked.select("property_id", "similar_property_id", "common", F.col("rank").cast("int"))


SIMILAR_HOMES_BY_FAVORITES_SQL = """
WITH p AS (SELECT DISTINCT buyer_id, property_id FROM favorites),
c AS (
  SELECT x.property_id, y.property_id AS similar_property_id, count(*) AS common
  FROM p x JOIN p y ON x.buyer_id = y.buyer_id AND x.property_id <> y.property_id
  GROUP BY 1, 2 HAVING count(*) >= 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY common DESC, similar_property_id) AS rank FROM c
)
SELECT property_id, similar_property_id, common, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
"""


# Interaction strengths: saving, inspecting and buying a home.
SAVE_WEIGHT, INSPECT_WEIGHT, BUY_WEIGHT = 1.0, 2.0, 3.0


def buyer_interactions(db: Tables) -> DataFrame:
    """(buyer_id, property_id, weight): the strongest interaction of each buyer with each home."""
    f = distinct_favorites(db["favorites"]).withColumn("weight", F.lit(SAVE_WEIGHT))
    i = db["inspections"].select("buyer_id", "property_id").withColumn("weight", F.lit(INSPECT_WEIGHT))
    s = db["home_sales"].select("buyer_id", "property_id").withColumn("weight", F.lit(BUY_WEIGHT))
    u = f.unionByName(i).unionByName(s).where(F.col("buyer_id").isNotNull() & F.col("property_id").isNotNull())
    return u.groupBy("buyer_id", "property_id").agg(F.max("weight").alias("weight"))


def buyer_home_recommendations(db: Tables, k: int = 5, min_common: int = 2) -> DataFrame:
    """Up to k open, never-sold homes per buyer that others saved along with the buyer's own homes.

    score(buyer, home) is the strongest link from a home the buyer touched: weight(buyer, a) x
    common(a, home). Homes the buyer touched themself are skipped. In the list of a home's most
    co-saved open homes, everything ahead of an entry scores at least as high for the same buyer.
    So a buyer's k best lie within the first k + (homes they touched) entries of each list, and
    reading only those loses nothing. The lists stay whole until the buyers' homes are dealt over
    as many tasks as they have entries to score. ``within_budget`` tells whether the price fits; it
    is null where the budget or the price is unknown.
    """
    inter = buyer_interactions(db)
    touched = inter.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("_touched"))
    longest, entries = touched.agg(
        F.max("_touched"), F.sum(F.col("_touched").cast("double") * (F.col("_touched") + k))).first()
    longest, tasks = longest or 0, tasks_for(inter.sparkSession, entries or 0)
    homes = open_unsold_listings(db).select("property_id", "price").distinct()
    counts = co_saved_counts(db["favorites"]).where(F.col("common") >= min_common).join(
        homes.select(F.col("property_id").alias("similar_property_id")), "similar_property_id", "left_semi")
    lists = top_k_per_group(counts, ["property_id"], [F.desc("common"), F.asc("similar_property_id")],
                            k + longest, "_place").groupBy(F.col("property_id").alias("_a")).agg(
        F.collect_list(F.struct("_place", F.col("similar_property_id").alias("property_id"), "common")).alias("_list"))
    near = inter.join(touched, "buyer_id").withColumnRenamed("property_id", "_a").join(lists, "_a").select(
        "buyer_id", "_a", "weight", F.filter("_list", lambda x: x["_place"] <= F.col("_touched") + k).alias("_list")).repartition(
        tasks, "buyer_id", "_a").select("buyer_id", "weight", F.inline("_list")).select(
        "buyer_id", "property_id", (F.col("weight") * F.col("common")).alias("score"), F.lit(False).alias("_own"))
    own = inter.select("buyer_id", "property_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("_own"))
    scored = near.unionByName(own).groupBy("buyer_id", "property_id").agg(
        F.max("score").alias("score"), F.max("_own").alias("_own")).where(~F.col("_own")).drop("_own")
    best = top_k_per_group(scored, ["buyer_id"], [F.desc("score"), F.asc("property_id")], k, "rank")
    return best.join(homes, "property_id").join(db["buyers"].select("buyer_id", "budget"), "buyer_id").select(
        "buyer_id", "property_id", F.col("score").cast("double"), "price", F.col("rank").cast("int"),
        (F.col("price") <= F.col("budget")).alias("within_budget"))


def similar_homes_by_favorites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_homes_by_favorites(open_tables(spark, data_dir))


def buyer_home_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_home_recommendations(open_tables(spark, data_dir))
