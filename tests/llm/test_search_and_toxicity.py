"""Ranked search against scoring every document, and toxicity on held-out text. All texts are made up for these tests."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from homeledger.llm import ranked_search, toxicity

DOCUMENTS = "doc_id long, text string, score string, rank string, n string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = collections.Counter(w for _, c in counts for w in c)
    found = set()
    for item, text in items:
        scored = []
        for i, c in counts:
            if c:
                m = 50 + (50 * c.total() * n_docs) // total
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (
                    (10 ** 9 * c[w]) // (1000 * c[w] + 20 * m)) for w in set(terms(text)) if c[w])
                if score > 0:
                    scored.append((-score, i is None, i or 0, i))
        found |= {(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)}
    return found


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(12)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["É", "ß", "漢字", "K9"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=n))
    docs = [(i, text(int(rng.paretovariate(0.8)) % 3000)) for i in range(1500)]
    # A large group of copies, texts without terms, a row without an id, and a long text.
    docs += [(2000 + i, docs[7][1] + " w1 w2") for i in range(300)] + [(3000, None), (3001, " .,- "), (None, text(50)), (3002, text(40000))]
    items = [(i, text(30)) for i in range(25)] + [(30, docs[7][1]), (31, None), (32, "unheard of"), (33, "W1 w1 w2"), (34, "É 漢字")]
    monkeypatch.setattr(ranked_search, "PIECE", 5000)
    table = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in docs], DOCUMENTS).repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.rank_documents(table, asked, k=20)
    assert {tuple(r) for r in got.collect()} == plain_search(docs, items, 20)
    monkeypatch.setattr(ranked_search, "ITEMS", 8)
    assert {tuple(r) for r in ranked_search.rank_documents(table, asked, k=20).collect()} == plain_search(docs, items, 20)
    assert ranked_search.rank_documents(table.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(table, asked.limit(0)).count() == 0


def toxic_corpus(rng, n):
    plain, rude = [f"word{i}" for i in range(400)], ["gnarf", "blorp", "zwick", "fnord"]
    docs, labels = [], []
    for i in range(n):
        words, bad = rng.choices(plain, k=rng.randint(5, 200)), rng.random() < 0.15
        for _ in range(3 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        docs.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    return docs, labels


def test_toxicity_is_learnt_from_confirmed_and_unlabelled_text(spark):
    docs, truth = toxic_corpus(random.Random(2), 4000)
    # Only half of the toxic texts are confirmed; the others count as unlabelled.
    labels = [(i, t) for i, t in truth if i % 2 or not t] + [(9999, None), (None, 1)]
    docs_table = spark.createDataFrame([*docs, (None, "word1 gnarf blorp zwick"), (5000, None)], "doc_id long, text string")
    label_table = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs_table, label_table, F.col("doc_id") % 5 != 0, prior=0.15)
    scores = {r["doc_id"]: r["s"] for r in docs_table.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    held = [(scores[i] >= 0.5, t) for i, t in truth if i % 5 == 0]
    assert sum(p for p, t in held if t) >= 0.95 * sum(t for _, t in held)
    assert sum(p for p, t in held if not t) <= 0.02 * len(held)
    assert scores[None] > 0.5 > scores[5000] and all(0 <= s <= 1 for s in scores.values())


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (1, 0)]])
def test_toxicity_with_few_labels(spark, labels):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, ""), (None, None)], "doc_id long, text string")
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert [r["predicted"] for r in toxicity.score_toxicity(docs, table).collect()] == [0] * 4
    assert toxicity.score_toxicity(docs.limit(0), table).count() == 0
