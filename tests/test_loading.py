import os

import pytest

from homeledger.plans import loading as LD
from homeledger.sources.tables import SchemaMismatch, read_table

from .compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_counts_match_sql(spark, duck, folder, scratch_dir):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = LD.load_brokerage_tables(spark, path, scratch_dir + "/load")
    assert_matches_sql(out, duck(path), LD.LOAD_BROKERAGE_TABLES_SQL)
    # A rerun finds every table committed and writes nothing new.
    again = LD.load_brokerage_tables(spark, path, scratch_dir + "/load")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    q = LD.quarantine(spark, scratch_dir + "/load", "listings")
    assert q.where("rule is null").count() == 0


def test_schema_mismatch_is_refused(spark, scratch_dir):
    bad = spark.createDataFrame([(1, "x")], "agent_id bigint, nickname string")
    bad.write.parquet(scratch_dir + "/agents.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "agents", check=True)


def test_rows_are_shuffled_once_to_find_copies_and_shared_keys(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d")], "neighborhood_id long, name string").selectExpr(
        "*", "5 AS school_rating", "1D AS air_quality_index", "1D AS crime_float")
    tagged = LD.tag_rows("neighborhoods", rows, {})
    capsys.readouterr()
    tagged.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted((r["name"], r["rule"]) for r in tagged.collect()) == [
        ("a", None), ("b", "duplicate_key"), ("c", "duplicate_key"), ("d", "null_key")]
