import datetime as dt
import math
import os

import pytest

from homeledger.plans import notes as N
from homeledger.plans import sellers as S
from homeledger.sources.tables import from_frames, open_tables

from .compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, duck, folder, scratch_dir):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    db = open_tables(spark, path)
    index = N.write_note_index(db["inspections"], scratch_dir + "/index")
    assert_matches_sql(N.search_notes(index, N.SEARCHES), duck(path), N.INSPECTION_NOTE_SEARCH_SQL)
    assert_matches_sql(S.seller_report(db), duck(path), S.SELLER_REPORT_SQL)


def test_search_by_hand(spark, scratch_dir):
    rows = [(1, 7, "Roof, roof & ROOF!"), (2, None, "roof fine"), (3, 8, "État général: fenêtre"), (4, 8, None), (5, 9, "..."),
            (6, 9, "etat")]
    notes = spark.createDataFrame(rows, "inspection_id bigint, property_id bigint, feedback string")
    index = N.write_note_index(notes, scratch_dir + "/index")
    got = N.search_notes(index, ["Roof roof", "ÉTAT", "garage", ""], k=1).collect()
    # Five notes with nine words; "roof" stands in two of them, three times in the first.
    roof = math.log(1 + 3.5 / 2.5) * 2.2 * 3 / (3 + 0.3 + 0.9 * 3 / (9 / 5))
    state = math.log(1 + 4.5 / 1.5) * 2.2 / (1 + 0.3 + 0.9 * 3 / (9 / 5))
    assert {tuple(r) for r in got} == {("Roof roof", 1, 1, 7, round(roof, 6)), ("ÉTAT", 1, 3, 8, round(state, 6))}
    # Later searches use the index that is there.
    again = N.write_note_index(notes.limit(0), scratch_dir + "/index")
    assert N.search_notes(again, ["roof"]).count() == 2
    plan = N.search_notes(again, ["roof"])._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,roof)" in plan or "In(word, [roof])" in plan
    empty = N.write_note_index(notes.limit(0), scratch_dir + "/empty")
    assert N.search_notes(empty, ["roof"]).count() == 0


def test_seller_report_by_hand(spark):
    day = lambda d: dt.datetime(2025, 6, d, tzinfo=dt.timezone.utc)
    make = spark.createDataFrame
    db = from_frames(
        spark,
        sellers=make([(1, 10), (2, 10), (3, 11), (4, None), (5, 12)], "seller_id bigint, property_id bigint"),
        homes=make([(10, 1), (11, 1), (12, None)], "property_id bigint, neighborhood_id bigint"),
        listings=make([(100, 10, dt.date(2025, 6, 1)), (100, 10, dt.date(2025, 6, 1)), (101, 10, None), (102, 11, None), (103, 12, None)],
                      "listing_id bigint, property_id bigint, listing_date date"),
        listing_changes=make(
            [(1, 100, day(1), "available", 500.0), (2, 100, day(9), "available", 400.0), (3, 101, day(2), "available", 450.0),
             (4, 102, day(1), "available", 300.0), (5, 102, day(3), "sold", 300.0), (6, 103, day(3), "available", 90.0),
             (7, 100, dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), "sold", 400.0)],
            "change_id bigint, listing_id bigint, changed_at timestamp, status string, list_price double"),
        favorites=make([(1, 10), (1, 10), (2, 10), (2, 11)], "buyer_id bigint, property_id bigint"),
        inspections=make([(1, 10, dt.date(2025, 8, 1)), (2, 10, None)], "inspection_id bigint, property_id bigint, date date"),
        buyers=make([(1, 400.0, 1), (2, 399.0, 1), (3, 900.0, 1), (4, 900.0, None), (5, None, 1), (6, 900.0, 2)],
                    "buyer_id bigint, budget double, preferred_neighborhood_id bigint"))
    one = (10, 100, 400.0, 30, 2, 2, dt.date(2025, 8, 1), 2)
    assert sorted(map(tuple, S.seller_report(db).collect())) == [(1, *one), (2, *one), (5, 12, 103, 90.0, None, 0, 0, None, 0)]
