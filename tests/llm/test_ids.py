"""Rows without an id, and ids that occur twice, beside ids too large for a double. All texts are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from homeledger.llm import (byte_pair, credential_scan, exact_dedup, license_scan, shingle_join, suffix_tree, vector_dedup)

BIG = 1 << 60
TEXTS = [
    "Released under the MIT License.", "user = maria q7RkPz0LmVt93XwYbN4sD2", "one two three four five six seven",
    "one two three four five six seven", "some other words entirely", "and another text of six words", None,
]


def documents(spark, extra=()):
    rows = [(BIG + i, t, "en", "web", 0) for i, t in enumerate(TEXTS)] + list(extra)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").coalesce(1)


RUNS = {
    "exact": exact_dedup.mark_duplicates,
    "license": license_scan.scan_licenses,
    "credentials": credential_scan.scan_credentials,
    "similar": shingle_join.join_similar,
    "tokens": lambda docs: byte_pair.encode(docs, byte_pair.read_ranks()),
    "model": lambda docs: suffix_tree.score_texts(docs, F.col("doc_id").isNotNull()),
}


@pytest.mark.parametrize("name", RUNS)
def test_a_row_without_an_id_changes_no_other(spark, name):
    unnamed = (None, "Licensed under CC BY-NC 4.0 host https://db.example.org/x q7RkPz0LmVt93XwYbN4sD2", "en", "web", 0)
    alone = {r["doc_id"]: r for r in RUNS[name](documents(spark)).collect()}
    both = RUNS[name](documents(spark, [unnamed])).collect()
    assert len(both) == len(alone) + 1
    assert {r["doc_id"]: r for r in both if r["doc_id"] is not None} == alone


def test_rows_without_ids_get_results_of_their_own(spark):
    docs = documents(spark, [(None, "Licensed under CC BY-NC 4.0", "en", "web", 0), (None, TEXTS[1], "en", "web", 0),
                             (None, TEXTS[2], "en", "web", 0), (None, "a b c d e f g h", "en", "web", 0)])
    exact = exact_dedup.mark_duplicates(docs).filter("doc_id IS NULL").collect()
    assert sorted((r["keep_id"] or 0, r["group_size"], r["kept"]) for r in exact) == [
        (0, 1, True), (0, 1, True), (BIG + 1, 2, False), (BIG + 3, 3, False)]
    similar = shingle_join.join_similar(docs).filter("doc_id IS NULL").collect()
    assert sorted((r["component_id"] or 0) for r in similar) == [0, 0, BIG + 1, BIG + 2]
    assert exact_dedup.drop_duplicates(docs).count() == 8


def test_vectors_without_ids(spark):
    rows = [(BIG + i, "a", [1.0, i / 1000]) for i in range(5)] + [(None, "a", [1.0, 0.0015]), (None, "a", [-1.0, 0.0])]
    got = vector_dedup.find_near_vectors(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")).collect()
    found = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in got)
    assert found == [(0, 0, 0), (0, 5, BIG)] + [(BIG + i, 5, BIG) for i in range(5)]


def test_slices_of_any_size_find_the_same(spark, monkeypatch):
    texts = [" ".join(f"w{(i // 4) * 50 + k + (k == i % 4) * 7}" for k in range(40)) for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    large = sorted(map(tuple, shingle_join.join_similar(docs, 2).collect()))
    monkeypatch.setattr(shingle_join, "SLICE_BYTES", 1000)
    assert sorted(map(tuple, shingle_join.join_similar(docs, 2).collect())) == large
    assert len({r[2] for r in large}) < 200


def test_repeated_and_missing_ids_keep_their_own_texts(spark):
    # Made-up credentials and notices.
    texts = ["Released under the MIT License", "user = maria q7RkPz0LmVt93XwYbN4sD2", "plain", None]
    docs = spark.createDataFrame([(i, t) for i in (None, 5) for t in texts], "doc_id long, text string")
    labels = sorted((r["doc_id"] or 0, r["labels"]) for r in license_scan.scan_licenses(docs).collect())
    assert labels == [(0, ""), (0, ""), (0, ""), (0, "mit"), (5, ""), (5, ""), (5, ""), (5, "mit")]
    spans = sorted((r["doc_id"] or 0, r["spans"]) for r in credential_scan.scan_credentials(docs).collect())
    linked = "login:0:12,token:13:35"
    assert spans == [(0, ""), (0, ""), (0, ""), (0, linked), (5, ""), (5, ""), (5, ""), (5, linked)]
