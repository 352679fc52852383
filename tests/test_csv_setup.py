import os

import pytest

from homeledger.plans.loading import load_table, quarantine, set_up_from_csv
from homeledger.schema import HOMES_WITHOUT_NEIGHBORHOOD, STATE_TABLES
from homeledger.sources.csv_io import write_csv
from homeledger.sources.store import published
from homeledger.sources.tables import open_tables

from .compare import assert_same_rows, spark_rows

# Rows made up for these tests.
HOMES = '''id,where,ask,beds,baths,area,agent
1,"7 Elm St, ""Oak"" Park,
Town",100.5,2,1,500.0,7
2,"",,,,,
3,,1.0,1,1,10.0,
'''


def _files(spark, folder):
    db = open_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    for name in STATE_TABLES:
        if name not in ("homes", "neighborhoods"):
            write_csv(db[name], f"{folder}/{name}.csv")
    with open(f"{folder}/neighborhoods.csv", "w") as out:
        out.write('a,b,c,d,e\n4,park,5,1.0,1.0\n3,"oak"" PARK",5,1.0,1.0\n9,,5,1.0,1.0\n')
    with open(f"{folder}/homes.csv", "w") as out:
        out.write(HOMES)
    return db


def test_set_up_reads_by_position_and_finds_neighborhoods(spark, scratch_dir):
    db = _files(spark, scratch_dir)
    homes = set_up_from_csv(spark, scratch_dir, scratch_dir + "/run")
    assert sorted(map(tuple, homes.collect())) == [
        (1, '7 Elm St, "Oak" Park,\nTown', 100.5, 2, 1, 500.0, 7, 3), (2, "", None, None, None, None, None, None),
        (3, None, 1.0, 1, 1, 10.0, None, None)]
    tables = published(spark, scratch_dir + "/run")
    assert set(tables) == set(STATE_TABLES)
    assert_same_rows(spark_rows(tables["inspections"]), spark_rows(db["inspections"]))
    ids = published(spark, scratch_dir + "/run/ids")["next_ids"]
    assert {r[0]: r[1] for r in ids.collect()}["homes"] == 4


@pytest.mark.parametrize("row", ["4,x,1.0,1,1,1.0", "4,x,1.0,1,1,1.0,7,8", "4,x,dear,1,1,1.0,7"])
def test_a_bad_row_refuses_its_file(spark, scratch_dir, row):
    _files(spark, scratch_dir)
    with open(f"{scratch_dir}/homes.csv", "a") as out:
        out.write(row + "\n")
    with pytest.raises(Exception, match="homes.csv"):
        set_up_from_csv(spark, scratch_dir, scratch_dir + "/run")
    assert published(spark, scratch_dir + "/run") is None


def test_loader_takes_older_homes_and_names_the_table_of_refused_rows(spark, scratch_dir):
    homes = spark.createDataFrame([(1, "1 Elm St", 10.0, 2, 1, 500.0, None), (2, "2 Elm St", 10.0, 2, 1, 500.0, 7)],
                                  HOMES_WITHOUT_NEIGHBORHOOD)
    write_csv(homes, f"{scratch_dir}/homes.csv")
    parents = {"agents": spark.createDataFrame([(5,)], "agent_id bigint"),
               "neighborhoods": spark.createDataFrame([(5,)], "neighborhood_id bigint")}
    clean, _ = load_table(spark, scratch_dir, scratch_dir + "/out", "csv", "homes", parents)
    assert [r["property_id"] for r in clean.collect()] == [1]
    refused = quarantine(spark, scratch_dir + "/out", "homes").first()
    assert (refused["table_name"], refused["rule"], refused["property_id"]) == ("homes", "foreign_key:agent_id", 2)
