"""Models: asking-price estimates and the chance that an open listing sells soon.

Both are Spark MLlib pipelines trained and applied as distributed jobs; the
fitted pipeline is saved so later runs can load it instead of training again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..schema import AVAILABLE
from ..session import job_folder
from ..sources.store import publish, published
from ..sources.tables import Tables, open_tables
from .analytics import AS_OF
from .listing_log import listing_status_history

HOLDOUT_MOD = 10


def saved_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model saved at ``path``, or None unless saving it was finished."""
    return PipelineModel.load(path) if published(spark, f"{path}-saved") else None


def save_model(model: PipelineModel, spark: SparkSession, path: str) -> None:
    """Save ``model``, replacing what a stopped run left, and mark it as complete."""
    model.write().overwrite().save(path)
    publish(spark, f"{path}-saved", {"done": spark.range(1)})


# --------------------------------------------------------------------------- home_price_model

def price_features(homes: DataFrame) -> DataFrame:
    """Homes that can be priced (rooms known, positive area) with model inputs."""
    h = homes.where(F.col("bedrooms").isNotNull() & F.col("bathrooms").isNotNull() & (F.col("area_sqft") > 0))
    return h.select(
        "property_id", "price",
        F.coalesce(F.col("neighborhood_id").cast("string"), F.lit("none")).alias("hood"),
        F.log("area_sqft").alias("log_area"), F.col("bedrooms").cast("double").alias("beds"),
        F.col("bathrooms").cast("double").alias("baths"))


def price_pipeline() -> Pipeline:
    """log(price) from log(area), rooms and a neighborhood indicator (a missing one is its own value)."""
    idx = StringIndexer(inputCol="hood", outputCol="hood_idx", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["hood_idx"], outputCols=["hood_vec"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=["log_area", "beds", "baths", "hood_vec"], outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[idx, enc, vec, reg])


def train_price_model(db: Tables) -> PipelineModel:
    """Fit on homes priced above 1 whose id is not held out (id mod 10 = 0 is kept back)."""
    feats = price_features(db["homes"])
    train = feats.where((F.col("price") > 1) & (F.col("property_id") % HOLDOUT_MOD != 0)).withColumn(
        "log_price", F.log("price"))
    return price_pipeline().fit(train)


def home_price_model(db: Tables, model_path: str | None = None) -> DataFrame:
    """An estimated asking price for every home with rooms and a positive area.

    With ``model_path`` a saved model is reused, or the fitted one is saved there.
    """
    spark = db["homes"].sparkSession
    model = saved_model(spark, model_path) if model_path is not None else None
    if model is None:
        model = train_price_model(db)
        if model_path is not None:
            save_model(model, spark, model_path)
    scored = model.transform(price_features(db["homes"]))
    return scored.select("property_id", F.exp("prediction").alias("predicted_price"))


def home_price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_price_model(open_tables(spark, data_dir), job_folder(spark, "home_price_model", data_dir) + "/model")


# --------------------------------------------------------------------------- sale_likelihood_model

SELL_WINDOW_DAYS = 90
# Days in the past on which the listings open then are observed, one window apart.
SNAPSHOTS = 8
FEATURES = ["days_open", "log_days_open", "log_price", "log_area", "beds", "baths"]


def _with_features(open_listings: DataFrame, homes: DataFrame) -> DataFrame:
    """Model inputs of open listings (property_id, days_open); an unknown home has zeros."""
    traits = homes.select("property_id", "price", "area_sqft", "bedrooms", "bathrooms")

    def known(column: str) -> Column:
        return F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0))

    return open_listings.join(traits, "property_id", "left").withColumns({
        "log_days_open": F.log1p("days_open"), "log_price": F.log1p(known("price")), "log_area": F.log1p(known("area_sqft")),
        "beds": known("bedrooms"), "baths": known("bathrooms")})


def observed_listings(db: Tables, as_of: dt.date) -> DataFrame:
    """Listings that were open on past days, with ``label`` 1 if they sold within the window that followed.

    Only what was known on the day goes into the inputs.
    """
    days = F.array(*(F.lit(as_of - dt.timedelta(days=SELL_WINDOW_DAYS * k)) for k in range(1, SNAPSHOTS + 1)))
    stays = listing_status_history(db["listing_changes"]).select(
        "listing_id", utc_date("available_at").alias("_opened"), utc_date("sold_at").alias("_sold"), F.explode(days).alias("day"))
    still_open = (F.col("_opened") <= F.col("day")) & (F.col("_sold").isNull() | (F.col("_sold") > F.col("day")))
    seen = stays.where(still_open).select(
        "listing_id", "day", F.date_diff("day", "_opened").cast("double").alias("days_open"),
        F.coalesce(F.col("_sold") <= F.date_add("day", SELL_WINDOW_DAYS), F.lit(False)).cast("double").alias("label"))
    return _with_features(seen.join(db["listings"].select("listing_id", "property_id").distinct(), "listing_id"), db["homes"])


def open_listings(db: Tables, as_of: dt.date) -> DataFrame:
    """Every listing whose status is exactly 'available', with the days since it last came on the market.

    The listing date counts where the log has no opening; without either, the listing counts as a year old.
    """
    opened = listing_status_history(db["listing_changes"]).groupBy("listing_id").agg(
        utc_date(F.max("available_at")).alias("_opened"))
    listings = db["listings"].where(F.col("status") == AVAILABLE).dropDuplicates(["listing_id"])
    age = F.date_diff(F.lit(as_of), F.coalesce("_opened", "listing_date"))
    return _with_features(listings.join(opened, "listing_id", "left").select(
        "listing_id", "property_id", F.greatest(F.coalesce(age, F.lit(365)), F.lit(0)).cast("double").alias("days_open")),
        db["homes"])


def sale_likelihood_model(db: Tables, as_of: dt.date = AS_OF, model_path: str | None = None) -> DataFrame:
    """Probability that each open listing sells within 90 days: listing_id, property_id, sale_probability.

    A logistic regression learns from the listings that were open on past days.  One listing in ten
    is held out of training.
    """
    spark = db["homes"].sparkSession
    model = saved_model(spark, model_path) if model_path is not None else None
    if model is None:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001)]).fit(
            observed_listings(db, as_of).where(F.col("listing_id") % HOLDOUT_MOD != 0))
        if model_path is not None:
            save_model(model, spark, model_path)
    return model.transform(open_listings(db, as_of)).select(
        "listing_id", "property_id", vector_to_array("probability")[1].alias("sale_probability"))


def sale_likelihood_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_likelihood_model(open_tables(spark, data_dir),
                                 model_path=job_folder(spark, "sale_likelihood_model", data_dir) + "/model")
