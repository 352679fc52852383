r"""The best documents for each of many searches, by the words they share.

A document's score is an integer sum over a search's distinct terms: rare terms weigh more, repeats of a term
count ever less, and long documents need more of them. A posting list holds the documents with a term.
Most of them can't be among a search's best, so they should not be scored:

* Documents are put in order of similarity, by the signs of random projections of their terms. Every posting
  list is cut into blocks of ``BLOCK`` documents that follow each other in that order.
* A block stores the largest value that each term has in any of its documents. With them a search
  bounds the score of all documents of the block.
* A block is skipped if that bound is below what the search's best documents reach for certain. What they
  reach comes from scoring one document in ``SAMPLE`` in full.

A document is looked for in the list of the rarest term that it shares with the search. So a list needs only the
maxima of terms that are at least as common as its own, and lists that only weigh little are never opened. No bound is an
estimate: the result is that of scoring every document.

Searches are dealt with in blocks of some ``ITEMS``, each in one pass over all texts. Terms are ASCII letters (A to Z
count as small), digits and all non-ASCII characters. A null or empty text has no terms and is never found. Rows
that repeat a doc_id are documents of their own; a row without an id comes after others with an equal score. Rows that repeat an
item_id are one search for the terms of all. Empty tables give an empty result; extra columns are ignored.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from .shingles import SLICE_BYTES, text_slices
from .storage import materialize, read_table
from .words import split_words

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
# Bytes of a text that are cut into terms at once.
PIECE = 1 << 22
ITEMS = 500
BLOCK = 32
SAMPLE = 16
CODE_BITS = 24
VECTOR = "doc_id long, n long, terms binary, uses binary"


def _count_terms(text: bytes) -> Counter:
    """The uses of each term; a long text is cut at a gap every ``PIECE`` bytes."""
    counts, start = Counter(), 0
    while start < len(text):
        part = text[start:start + PIECE].translate(_TERM_BYTES)
        if start + PIECE < len(text) and b" " in part:
            part = part[:part.rindex(b" ") + 1]
        elif start + PIECE < len(text):
            part = text[start:].translate(_TERM_BYTES)
        counts.update(part.split(b" "))
        start += len(part)
    counts.pop(b"", None)
    return counts


def term_vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document with terms: doc_id, n (its terms with repeats), and the places in ``vocabulary`` and uses of those in it."""
    places = docs.sparkSession.sparkContext.broadcast({w.encode(): i for i, w in enumerate(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = places.value
        for batch in text_slices(batches, SLICE_BYTES):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                counts = _count_terms((text or "").encode())
                if counts:
                    held = sorted((known[w], counts[w]) for w in counts.keys() & known.keys())
                    terms, uses = np.array(held, dtype=np.uint32).reshape(-1, 2).T
                    rows.append((doc_id, counts.total(), terms.tobytes(), uses.tobytes()))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["doc_id", "n", "terms", "uses"])

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, VECTOR), "term-vectors")


def _flat(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).astype(np.int64)


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, term and uses of every entry of a batch of vectors."""
    held = pc.binary_length(batch.column("terms")).to_numpy(zero_copy_only=False) // 4
    return np.repeat(np.arange(len(batch)), held), _flat(batch.column("terms")), _flat(batch.column("uses"))


def _per_term(vectors: DataFrame, size: int, combine: str, values) -> np.ndarray:
    """One number per term: ``values`` of the batches' entries, combined within tasks and then over all."""
    ufunc = {"sum": np.add, "max": np.maximum}[combine]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, dtype=np.int64)
        for batch in batches:
            _, terms, _ = _entries(batch)
            ufunc.at(found, terms, values(batch))
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "value"])

    out = np.zeros(size, dtype=np.int64)
    for term, value in vectors.mapInArrow(partial, "term long, value long").groupBy("term").agg(F.expr(f"{combine}(value)")).collect():
        out[term] = value
    return out


class Searches:
    """A block of searches: which terms they have, and what is needed to bound and to score documents for them.

    ``terms`` holds each search's terms; all terms are renumbered by ``order``, rarest first.
    """

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, order: np.ndarray, documents: int, all_terms: int):
        self.number = np.empty(len(order), dtype=np.int64)
        self.number[order] = np.arange(len(order))
        self.weights = weights[order]
        self.terms = [np.sort(self.number[t]) for t in terms]
        self.documents, self.all_terms = documents, all_terms
        self.least = np.ones(len(terms))
        self.largest = np.full(len(order), np.iinfo(np.int64).max >> 32)

    def values(self, batch: pa.RecordBatch) -> np.ndarray:
        """What every entry of a batch of vectors counts, before its term's weight."""
        row, _, uses = _entries(batch)
        length = 50 + (50 * batch.column("n").to_numpy() * self.documents) // self.all_terms
        return (10 ** 9 * uses) // (1000 * uses + 20 * length[row])

    def table(self, batch: pa.RecordBatch) -> np.ndarray:
        """Values by document and term."""
        row, terms, _ = _entries(batch)
        table = np.zeros((len(batch), len(self.weights)), dtype=np.float32)
        table[row, self.number[terms]] = self.values(batch)
        return table

    def rows(self) -> int:
        """Documents whose table takes a few dozen megabytes."""
        return max(BLOCK, min(2048, (1 << 23) // max(1, len(self.weights))))

    def lists(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per term whose list some search has to open: those searches, the terms that count, and their weights in each."""
        asking: dict[int, list[int]] = {}
        for i, own in enumerate(self.terms):
            best = np.cumsum((self.weights[own] * self.largest[own])[::-1].astype(np.float64))[::-1]
            for t in own[(best >= self.least[i]) & (self.weights[own] > 0)].tolist():
                asking.setdefault(t, []).append(i)
        found = {}
        for t, searches in asking.items():
            own = [self.terms[i][np.searchsorted(self.terms[i], t):] for i in searches]
            counted = np.unique(np.concatenate(own))
            weights = np.zeros((len(counted), len(searches)))
            for k, terms in enumerate(own):
                weights[np.searchsorted(counted, terms), k] = self.weights[terms]
            found[t] = np.array(searches), counted, weights
        return found


def _best_rows(scores: np.ndarray, ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, search) of each search's ``k`` best rows that reach ``least``; the smaller id goes first."""
    rows, searches = np.nonzero(scores >= least[None, :])
    order = np.lexsort((ids[rows], -scores[rows, searches], searches))
    rows, searches = rows[order], searches[order]
    first = np.searchsorted(searches, searches)
    kept = np.arange(len(rows)) - first < k
    return rows[kept], searches[kept]


def _result(batch: pa.RecordBatch, scores: np.ndarray, least: np.ndarray, k: int) -> pa.RecordBatch:
    ids = batch.column("doc_id").fill_null((1 << 63) - 1).to_numpy()
    rows, searches = _best_rows(scores, ids, least, k)
    return pa.RecordBatch.from_arrays([pa.array(searches), batch.column("doc_id").take(pa.array(rows)), pa.array(
        scores[rows, searches].astype(np.int64))], ["search", "doc_id", "score"])


FOUND = "search long, doc_id long, score long"


def _top(found: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(found, ["search"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank")


def sure_scores(vectors: DataFrame, searches: Searches, k: int) -> np.ndarray:
    """Per search a score that ``k`` documents reach for certain: those of a sample are scored in full."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(searches.weights), len(searches.terms)))
        for i, own in enumerate(searches.terms):
            weights[own, i] = searches.weights[own]
        for batch in batches:
            for start in range(0, len(batch), searches.rows()):
                part = batch.slice(start, searches.rows())
                yield _result(part, searches.table(part).astype(np.float64) @ weights, np.ones(len(searches.terms)), k)

    sample = vectors.filter(F.pmod(F.xxhash64("doc_id", "n"), F.lit(SAMPLE)) == 0)
    reached = np.ones(len(searches.terms))
    for row in _top(sample.mapInArrow(score, FOUND), k).filter(F.col("rank") == k).collect():
        reached[row["search"]] = row["score"]
    return reached


def _postings(table: np.ndarray, lists) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per list: its term, its rows in order of similarity, and where its blocks begin."""
    terms, rows = np.nonzero(table.T)
    first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else []
    for start, end in zip(first, [*first[1:], len(terms)]):
        if int(terms[start]) in lists:
            yield int(terms[start]), rows[start:end], np.arange(0, end - start, BLOCK)


def build_index(vectors: DataFrame, searches: Searches) -> DataFrame:
    """Runs of similar documents, each with its vectors and the maxima of its posting lists' blocks."""
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = np.random.default_rng(5).choice([-1.0, 1.0], (CODE_BITS, len(searches.weights)))
        for batch in batches:
            row, terms, _ = _entries(batch)
            terms, code = searches.number[terms], np.zeros(len(batch), dtype=np.int64)
            worth = searches.values(batch) * searches.weights[terms]
            for bit in range(CODE_BITS):
                code = code * 2 + (np.bincount(row, worth * signs[bit][terms], len(batch)) > 0)
            yield pa.RecordBatch.from_arrays([pa.array(code), *batch.columns], ["code", *batch.schema.names])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = searches.lists()
        for batch in batches:
            for start in range(0, len(batch), searches.rows()):
                part = batch.slice(start, searches.rows()).select(["doc_id", "n", "terms", "uses"])
                table = searches.table(part)
                largest = [np.maximum.reduceat(table[np.ix_(rows, lists[t][1])], blocks).ravel()
                           for t, rows, blocks in _postings(table, lists)]
                maxima = np.concatenate([*largest, np.zeros(0, np.float32)]).astype(np.uint32)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([maxima.tobytes()], pa.binary())], ["vectors", "maxima"])

    coded = vectors.filter(F.octet_length("terms") > 0).mapInArrow(add_codes, f"code long, {VECTOR}")
    order = ["code", "doc_id", "n"]
    return materialize(coded.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(
        summarise, "vectors binary, maxima binary"), "search-index")


def search_index(index: DataFrame, searches: Searches, k: int) -> DataFrame:
    """(search, doc_id, score) of all documents that may be among a search's ``k`` best, the best among them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = searches.lists()
        for vectors, maxima in ((v.as_py(), m.as_py()) for b in batches for v, m in zip(b.column("vectors"), b.column("maxima"))):
            part = pa.ipc.open_stream(vectors).read_next_batch()
            table, largest, at = searches.table(part), np.frombuffer(maxima, dtype=np.uint32), 0
            scores = np.zeros((len(part), len(searches.terms)))
            for t, rows, blocks in _postings(table, lists):
                asking, counted, weights = lists[t]
                size = len(blocks) * len(counted)
                bounds = largest[at:at + size].reshape(len(blocks), -1).astype(np.float64) @ weights
                at += size
                open_ = bounds >= searches.least[asking]
                wanted = np.flatnonzero(open_.any(axis=0))
                if len(wanted):
                    own = rows[np.repeat(open_.any(axis=1), BLOCK)[:len(rows)]]
                    full = table[np.ix_(own, counted)].astype(np.float64) @ weights[:, wanted]
                    place = np.ix_(own, asking[wanted])
                    # Where a document has a rarer term of the search, this is only part of its score.
                    scores[place] = np.maximum(scores[place], full)
            yield _result(part, scores, searches.least, k)

    return index.mapInArrow(search, FOUND)


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    vocabulary = sorted({w for item in items for w in item["terms"]})
    place = {w: i for i, w in enumerate(vocabulary)}
    vectors = term_vectors(docs, vocabulary)
    documents, all_terms = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = _per_term(vectors, len(vocabulary), "sum", lambda batch: 1)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
    searches = Searches([np.array([place[w] for w in item["terms"]], dtype=np.int64) for item in items],
                        weights, np.argsort(holding, kind="stable"), documents, all_terms or 1)
    searches.largest = _per_term(vectors, len(vocabulary), "max", searches.values)[np.argsort(searches.number)]
    searches.least = sure_scores(vectors, searches, k)
    names = docs.sparkSession.createDataFrame(
        [(i, item["item_id"]) for i, item in enumerate(items)], "search long, item_id long")
    best = _top(search_index(build_index(vectors, searches), searches, k), k)
    return best.join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of each of ``items`` (item_id, text): item_id, rank (from 1), doc_id and score."""
    words = split_words(F.translate("text", string.ascii_uppercase, string.ascii_lowercase), GAP)
    searches = materialize(items.groupBy(F.col("item_id").cast("long")).agg(F.array_distinct(F.flatten(
        F.collect_list(words))).alias("terms")).filter(F.size("terms") > 0), "searches")
    blocks = max(1, -(-searches.count() // ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(docs, searches.filter(block == b).sort("item_id").collect(), k) for b in range(blocks)]
    return reduce(DataFrame.union, found)


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
