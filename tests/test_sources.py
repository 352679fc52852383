import os

from pyspark.sql import functions as F

from homeledger.plans import analytics as A
from homeledger.schema import HOMES_WITHOUT_NEIGHBORHOOD, RAW_TABLES, SCHEMAS
from homeledger.sources.csv_io import open_csv_tables, write_csv
from homeledger.sources.store import publish, published
from homeledger.sources.tables import open_tables

from .compare import assert_same_rows, spark_rows


def test_csv_folder_round_trips_every_table(spark, scratch_dir):
    src = open_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    for name in RAW_TABLES:
        write_csv(src[name], f"{scratch_dir}/{name}.csv")
    back = open_csv_tables(spark, scratch_dir, multiline=True)
    for name in RAW_TABLES:
        assert back[name].schema == SCHEMAS[name], name
        assert_same_rows(spark_rows(back[name]), spark_rows(src[name]))
    assert_same_rows(spark_rows(A.top_family_homes(back)), spark_rows(A.top_family_homes(src)), ordered=True)


def test_older_homes_get_a_null_neighborhood(spark, scratch_dir):
    old = spark.createDataFrame([(1, "1 Main St, Oak Park, Town", 10.0, 2, 1, 500.0, 7)], HOMES_WITHOUT_NEIGHBORHOOD)
    write_csv(old, f"{scratch_dir}/homes.csv")
    homes = open_csv_tables(spark, scratch_dir, ["homes"])["homes"]
    assert homes.columns == SCHEMAS["homes"].fieldNames()
    assert homes.where(F.col("neighborhood_id").isNull()).count() == 1


def test_publish_is_all_or_nothing_and_reused(spark, scratch_dir):
    a = spark.range(3).withColumnRenamed("id", "x")
    out = publish(spark, scratch_dir + "/p", {"a": a, "b": a.where("x > 0")})
    assert {k: v.count() for k, v in out.items()} == {"a": 3, "b": 2}
    # A second publish of different data finds the committed run and returns it unchanged.
    again = publish(spark, scratch_dir + "/p", {"a": a.where("x > 5")})
    assert again["a"].count() == 3
    assert published(spark, scratch_dir + "/none") is None


def test_tables_as_sql_views(spark):
    db = open_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    names = db.register_views(["homes", "neighborhoods"])
    assert names == ["homes", "neighborhoods"]
    n = spark.sql("SELECT count(*) FROM homes h JOIN neighborhoods n USING (neighborhood_id)").first()[0]
    assert n == db["homes"].join(db["neighborhoods"], "neighborhood_id").count()
