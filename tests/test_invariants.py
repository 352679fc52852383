import contextlib
import io
import os

from homeledger.plans import analytics as A
from homeledger.plans import integrity as I
from homeledger.plans import mutations as MU
from homeledger.plans import workflows as W
from homeledger.sources.store import published
from homeledger.sources.tables import open_tables

from .compare import spark_rows


def _path(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_results_do_not_depend_on_partition_count(spark):
    db = open_tables(spark, _path("odd"))
    runs = []
    for parts in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        runs.append((sorted(spark_rows(MU.assign_home_ids(db))), sorted(spark_rows(W.process_sale_requests(db))),
                     sorted(spark_rows(A.neighborhood_price_rank(db)))))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert runs[0] == runs[1]


def test_workflows_add_no_integrity_violations(spark, scratch_dir):
    db = open_tables(spark, _path("odd"))
    before = {tuple(r) for r in I.check_foreign_keys(db).collect()}
    W.process_sale_requests(db, scratch_dir + "/s")
    W.process_new_home_requests(db, scratch_dir + "/n")
    W.process_relist_requests(db, scratch_dir + "/r")
    changed = {}
    for run in ("s", "n", "r"):
        tables = published(spark, f"{scratch_dir}/{run}")
        changed.update({k: v for k, v in tables.items() if k in db})
    after = {tuple(r)[:3] for r in I.check_foreign_keys(db.replace(**changed)).collect()}
    assert after <= {r[:3] for r in before}
    keys = {tuple(r)[:2] for r in I.check_primary_keys(db.replace(**changed)).collect()}
    assert keys <= {tuple(r)[:2] for r in I.check_primary_keys(db).collect()}


def test_flagship_plan_pushes_filters_and_broadcasts(spark):
    db = open_tables(spark, _path("sf0.01"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        A.top_family_homes(db).explain()
    plan = buf.getvalue()
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(bedrooms,3)" in plan and "GreaterThanOrEqual(school_rating,8)" in plan
    assert "BroadcastHashJoin" in plan
