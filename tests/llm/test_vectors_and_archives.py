"""Vector deduplication, archives, components and the pipeline against plain versions. Rows are made up here."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np

import corpus_pipeline
from homeledger.llm import components, vector_dedup, warc_archive


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(200)] + [(1000, 1001), (1001, 1002), (1002, 1000), (7, 7)]
    random.Random(1).shuffle(edges)
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{k: 0 for k in range(201)}, **{k: 1000 for k in (1000, 1001, 1002)}}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_links(rows, threshold):
    usable = [(i, np.array(v, dtype=float), label) for i, v, label in rows
              if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = {i: set() for i, _, _ in rows}
    for i, a, la in usable:
        for j, b, lb in usable:
            if i < j and la == lb and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                near[i].add(j)
                near[j].add(i)
    result = {}
    for i in near:
        reached, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()] - reached:
                reached.add(j)
                todo.append(j)
        result[i] = (len(near[i]), min(reached), i == min(reached))
    return result


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(9)
    rows = []
    for _ in range(60):
        centre, label = rng.standard_normal(24), int(rng.integers(3))
        for _ in range(int(rng.choice([1, 2, 5, 40], p=[0.6, 0.2, 0.15, 0.05]))):
            rows.append((len(rows), [float(np.float32(x)) for x in centre + 0.1 * rng.standard_normal(24)], label))
    for odd in (None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]):
        rows += [(len(rows), odd, 1), (len(rows) + 1, odd, 1)]
    rows += [(len(rows) + k, rows[0][1], rows[0][2] if k else None) for k in range(4)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, component string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_dedup.find_near_vectors(vectors).collect()}
    assert got == brute_links(rows, 0.93)
    assert vector_dedup.find_near_vectors(vectors.limit(0)).count() == 0


def test_passes_grow_with_the_largest_label(spark):
    # A narrow window on few vectors hides as many pairs as the usual one does on many.
    rng = np.random.default_rng(17)
    first, other = rng.standard_normal((2, 3000, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.931 * first + (1 - 0.931 ** 2) ** 0.5 * other
    rows = [(2 * i + k, v.tolist(), 1) for i, pair in enumerate(zip(first, second)) for k, v in enumerate(pair)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_dedup.find_near_vectors(vectors, window=1)
    assert got.filter("n_links > 0").count() >= 0.995 * len(rows)
    sizes = [vector_dedup.passes_needed(n, 0.93) for n in (0, 10, 10 ** 4, 10 ** 6, 10 ** 8)]
    assert sizes == sorted(sizes) and sizes[-1] > 4 * sizes[2]


def test_archives_return_what_was_written(spark, scratch_dir):
    border = warc_archive.BORDER
    pages = {5: "<p>café</p>" * 30, 2: "<p>café</p>" * 30, 9: None, 7: "", 3: "x" + border + "y", 4: border[4:] + "z",
             6: "ends" + border[:-2], 8: border * 3, 1: "\r\n\r\n", 11: "<p>café</p>" * 30}
    table = spark.createDataFrame([(i, f"http://h/{i}\r\nx", h, 0) for i, h in pages.items()], "page_id long, url string, html string, segment int")
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i] or "", i)
    for chunk in (7, 1 << 20):
        path = f"{scratch_dir}/archive-{chunk}"
        warc_archive.write_archives(table, path, chunk_chars=chunk)
        got = {r["page_id"]: r for r in warc_archive.read_records(spark, path).collect()}
        assert sorted(got) == sorted(pages)
        for i, html in pages.items():
            data, r = (html or "").encode(), got[i]
            lead = first[html or ""]
            assert r["payload_bytes"] == len(data)
            assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert (r["record_type"], r["refers_to"]) == (("response", None) if lead == i else ("revisit", lead))
        segments = warc_archive.read_segments(spark, path)
        assert segments.filter("octet_length(payload) > 28").count() == 0 or chunk > 7
        files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".gz")]
        assert all(gzip.open(f).read(10) == b"WARC/1.1\r\n" for f in files if os.path.getsize(f) > 30)
    assert warc_archive.archive_pages(table.limit(0)).count() == 0
    large_only = warc_archive.archive_pages(table, min_bytes=1000)
    assert large_only.filter("record_type = 'revisit'").count() == 0


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, sf0001).cache()
        assert after.count() > 0, name
        if name != "tokens":
            assert after.columns == docs.columns
        if name in ("quality", "exact_copies", "near_copies"):
            assert after.count() <= before.count() and after.join(before, "doc_id", "left_anti").isEmpty()
        before = after
    assert corpus_pipeline.run(spark, sf0001).count() == before.count()
