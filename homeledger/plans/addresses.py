"""Neighborhood names found in addresses: backfill, ambiguity and mismatch reports.

Addresses read "number street, neighborhood, city", but the name may sit
anywhere, in any case.  Name-in-address tests use the keyed matcher of
``operators.text_match`` so that no address is compared with every name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.text_match import matching_pairs, min_matching_id
from ..session import job_folder
from ..sources.store import publish
from ..sources.tables import Tables, open_tables


def with_neighborhood_column(homes: DataFrame) -> DataFrame:
    """Homes stored before the neighborhood column existed get it, null."""
    if "neighborhood_id" in homes.columns:
        return homes
    return homes.withColumn("neighborhood_id", F.lit(None).cast("long"))


def detected_neighborhoods(texts: DataFrame, text_id: str, text: str, neighborhoods: DataFrame) -> DataFrame:
    """(text_id, match_id): the smallest neighborhood id whose name, read as a LIKE pattern, occurs in the text."""
    return min_matching_id(texts, text_id, text, neighborhoods, "neighborhood_id", "name", wildcards=True)


def backfill_home_neighborhoods(db: Tables, folder: str | None = None) -> DataFrame:
    """Set each home's neighborhood from a name found in its address; unmatched homes keep theirs.

    Names are LIKE patterns matched ignoring case, an empty name matches every
    address, and the smallest matching id wins even over a stored one.  With
    ``folder`` the updated homes table is published there and read back.
    """
    homes = with_neighborhood_column(db["homes"])
    found = detected_neighborhoods(homes, "property_id", "address", db["neighborhoods"])
    out = homes.join(found, "property_id", "left").withColumn(
        "neighborhood_id", F.coalesce(F.col("match_id"), F.col("neighborhood_id"))).drop("match_id")
    out = out.select(*homes.columns)
    if folder is None:
        return out
    return publish(homes.sparkSession, folder, {"homes": out})["homes"]


BACKFILL_HOME_NEIGHBORHOODS_SQL = """
SELECT h.property_id, h.address, h.price, h.bedrooms, h.bathrooms, h.area_sqft, h.agent_id,
       coalesce((SELECT min(n.neighborhood_id) FROM neighborhoods n
                 WHERE n.name IS NOT NULL AND h.address IS NOT NULL
                   AND lower(h.address) LIKE '%' || lower(n.name) || '%'), h.neighborhood_id) AS neighborhood_id
FROM homes h
"""


def overlapping_neighborhood_names(db: Tables) -> DataFrame:
    """Ordered pairs of neighborhoods where one name occurs in the other (plain text, any case)."""
    hoods = db["neighborhoods"].where(F.col("name").isNotNull()).select("neighborhood_id", "name")
    pairs = matching_pairs(hoods.withColumnRenamed("neighborhood_id", "other_id"), "other_id", "name",
                           hoods, "neighborhood_id", "name", wildcards=False)
    pairs = pairs.withColumnRenamed("match_id", "neighborhood_id").where(F.col("neighborhood_id") != F.col("other_id"))
    a = hoods.select("neighborhood_id", "name")
    b = hoods.select(F.col("neighborhood_id").alias("other_id"), F.col("name").alias("other_name"))
    out = pairs.join(a, "neighborhood_id").join(b, "other_id")
    return out.select("neighborhood_id", "name", "other_id", "other_name",
                      (F.lower("name") == F.lower("other_name")).alias("same_name"))


OVERLAPPING_NEIGHBORHOOD_NAMES_SQL = """
SELECT a.neighborhood_id, a.name, b.neighborhood_id AS other_id, b.name AS other_name,
       lower(a.name) = lower(b.name) AS same_name
FROM neighborhoods a JOIN neighborhoods b ON a.neighborhood_id <> b.neighborhood_id
WHERE a.name IS NOT NULL AND b.name IS NOT NULL AND contains(lower(b.name), lower(a.name))
"""


def home_address_mismatch(db: Tables) -> DataFrame:
    """Homes whose stored neighborhood's name does not occur in their address (plain text, any case)."""
    homes = db["homes"].where(F.col("address").isNotNull()).select("property_id", "neighborhood_id", "address")
    hoods = db["neighborhoods"].where(F.col("name").isNotNull()).select(
        "neighborhood_id", F.col("name").alias("neighborhood_name"))
    j = homes.join(hoods, "neighborhood_id")
    return j.where(~F.contains(F.lower("address"), F.lower("neighborhood_name"))).select(
        "property_id", "neighborhood_id", "neighborhood_name", "address")


HOME_ADDRESS_MISMATCH_SQL = """
SELECT h.property_id, h.neighborhood_id, n.name AS neighborhood_name, h.address
FROM homes h JOIN neighborhoods n ON n.neighborhood_id = h.neighborhood_id
WHERE h.address IS NOT NULL AND n.name IS NOT NULL AND NOT contains(lower(h.address), lower(n.name))
"""


def backfill_home_neighborhoods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_home_neighborhoods(open_tables(spark, data_dir),
                                       job_folder(spark, "backfill_home_neighborhoods", data_dir))


def overlapping_neighborhood_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_neighborhood_names(open_tables(spark, data_dir))


def home_address_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_address_mismatch(open_tables(spark, data_dir))
