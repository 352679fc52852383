r"""Scoring texts with a probabilistic suffix tree.

The tree predicts the next byte of a text from the longest suffix of what came before that is one of
its states. A context becomes a state if it occurs often enough to be worth its memory and if a
divergence test finds that what follows it differs from what follows its own longest suffix by more
than its size explains. The count asked for grows with the root of the corpus, and so does the tree:
more text gives more and longer contexts. Each state's distribution is smoothed with its suffix's.
Longest suffixes are kept track of by a table of transitions, so scoring reads every byte once.

A word's probability is what the tree makes of its spelling after the text so far, mixed in a fixed
proportion with the word's share of all training words, so the tree counts for as much in a large
corpus as in a small one. Words that no training text has are one class, as in the base score; the
tree gives it what it leaves to spellings other than the known words'. Words are counted over the
whole training corpus, each distinct word once (see ``word_blocks``).

Texts are lower-cased (A to Z) and cut at ASCII white space; every text ends with an end token. A
null text is empty: the end token alone. A row without an id keeps its null. Rows that repeat an id
are scored separately. Without any training text all scores come from equally likely bytes. An empty
table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import slices, utf8_parts, word_hashes
from .storage import materialize, read_table
from .word_blocks import ask_words, block_ids, block_rows, bucket_count, distinct_words, pack, put_back, unpack, write_blocks

# With the byte that follows it, a context fills one 64-bit number.
DEPTH = 7
END = b"\n"
# Bytes of a text that are scored side by side with those of others.
STRIDE = 256


def _stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as the tree reads them, and where each begins (the end last).

    Every word is followed by a space and every text by the end byte. ``DEPTH`` end bytes stand
    before each text, so that its first bytes have a history too.
    """
    parts = []
    for text in texts:
        words = text.lower().split()
        parts.append(END * DEPTH + (b" ".join(words) + b" " if words else b"") + END)
    starts = np.cumsum([0, *map(len, parts)])
    return np.frombuffer(b"".join(parts), dtype=np.uint8), starts


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes]]]:
    """Ranges of rows and their texts' bytes, a few megabytes at a time."""
    data, starts = utf8_parts(batch.column("text"))
    for first, end in slices(starts):
        yield first, end, [data[a:b].tobytes() for a, b in zip(starts[first:end], starts[first + 1:end + 1])]


def tell_more(level: tuple[np.ndarray, ...], shorter: tuple[np.ndarray, ...], size: int, least: int) -> np.ndarray:
    """The contexts of ``size`` bytes that pass the divergence test against their own longest suffixes.

    A level holds (context, next, n), sorted. A context passes if its own distribution fits its
    followers better than the suffix's does, by more than a distribution of that size always would.
    """
    contexts, byte, uses = level
    names, place = np.unique(contexts, return_inverse=True)
    total = np.bincount(place, weights=uses, minlength=len(names))
    suffixes, own = np.unique(shorter[0], return_inverse=True)
    share = shorter[2] / np.bincount(own, weights=shorter[2], minlength=len(suffixes))[own]
    wanted = (contexts & ((1 << 8 * (size - 1)) - 1)) << 8 | byte
    expected = share[np.searchsorted(shorter[0] << 8 | shorter[1], wanted)]
    gain = np.bincount(place, weights=uses * np.log(uses / total[place] / expected), minlength=len(names))
    followers = np.bincount(place, minlength=len(names))
    return names[(total >= least) & (gain > 0.5 * followers * np.log(total))]


def count_contexts(docs: DataFrame, least: int) -> DataFrame:
    """(length, context, next, n): how often each byte follows each context that tells more than its suffix.

    Contexts of two bytes are all there, as the shorter ones are made up of them. A context is a
    number whose bytes are its own, the latest lowest.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, uses = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for _, _, texts in _texts(batch):
                stream, starts = _stream(texts)
                found = np.zeros(len(stream) - DEPTH, dtype=np.uint64)
                for k in range(DEPTH + 1):
                    found = (found << np.uint64(8)) | stream[k:len(stream) - DEPTH + k]
                inside = np.ones(len(found), dtype=bool)
                # Windows that end in the next text's leading end bytes belong to no text.
                inside[(starts[1:-1, None] - DEPTH + np.arange(DEPTH)).ravel()] = False
                found, n = np.unique(found[inside], return_counts=True)
                kept, place = np.unique(np.concatenate([kept, found]), return_inverse=True)
                uses = np.bincount(place, weights=np.concatenate([uses, n]), minlength=len(kept)).astype(np.int64)
        # Windows whose contexts end alike go to one place, where all those contexts can be counted.
        tail = ((kept >> np.uint64(8)) & np.uint64(0xFFFF)).astype(np.int64)
        order = np.argsort(tail, kind="stable")
        tails, first = np.unique(tail[order], return_index=True)
        ends = np.append(first[1:], len(order))
        if len(tails):
            yield pa.RecordBatch.from_arrays([
                pa.array(tails), pa.array([pack(kept[order[a:b]]) for a, b in zip(first, ends)], pa.binary()),
                pa.array([pack(uses[order[a:b]]) for a, b in zip(first, ends)], pa.binary())], ["tail", "windows", "uses"])

    def add_up(table: pa.Table) -> pa.Table:
        found = np.concatenate([unpack(x, "<u8") for x in table.column("windows").to_pylist()])
        n = np.concatenate([unpack(x, "<i8") for x in table.column("uses").to_pylist()])
        levels = {}
        for length in range(DEPTH, 1, -1):
            found, place = np.unique(found & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
            n = np.bincount(place, weights=n).astype(np.int64)
            levels[length] = ((found >> np.uint64(8)).astype(np.int64), (found & np.uint64(255)).astype(np.int64), n)
        out = [(np.full(len(n), 2), *levels[2])]
        # A context's suffixes of two bytes and more end alike, so they are all here.
        for length in range(3, DEPTH + 1):
            kept = np.isin(levels[length][0], tell_more(levels[length], levels[length - 1], length, least))
            out.append((np.full(kept.sum(), length), *(x[kept] for x in levels[length])))
        return pa.table({name: pa.array(np.concatenate([o[k] for o in out]), pa.int64())
                         for k, name in enumerate(("length", "context", "next", "n"))})

    return docs.select("text").mapInArrow(windows, "tail long, windows binary, uses binary").groupBy(
        "tail").applyInArrow(add_up, "length long, context long, next long, n long")


@dataclass(frozen=True)
class SuffixTree:
    """Tables by state and byte symbol: the state that follows, and the log10 probability of the byte."""

    symbols: np.ndarray
    follows: np.ndarray
    log10_p: np.ndarray

    def byte_scores(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 probability of each byte of ``_stream`` given those before it; 0 for the leading end bytes."""
        coded, width = self.symbols[stream], self.follows.shape[1]
        follows, log10_p = self.follows.ravel(), self.log10_p.ravel()
        begins, ends = starts[:-1] + DEPTH, starts[1:]
        strides = -(-(ends - begins) // STRIDE)
        number = np.arange(strides.sum()) - np.repeat(np.cumsum(strides) - strides, strides)
        at = np.repeat(begins, strides) + number * STRIDE
        size = np.minimum(np.repeat(ends, strides) - at, STRIDE)
        order = np.argsort(-size, kind="stable")
        at, size = at[order], size[order]
        scores = np.zeros(len(stream), dtype=np.float32)
        state = np.zeros(len(at), dtype=np.int64)
        # DEPTH bytes bring every stride to the state that the whole text before it would.
        for step in range(-DEPTH, int(size[0]) if len(size) else 0):
            active = len(at) if step < 0 else int(np.searchsorted(-size, -step, side="left"))
            place = state[:active] * width + coded[at[:active] + step]
            if step >= 0:
                scores[at[:active] + step] = log10_p[place]
            state = follows[place].astype(np.int64)
        return scores


def known_share(tree: SuffixTree, words: list[bytes]) -> float:
    """The share of all spellings, at the start of a text, that the tree gives to ``words`` together."""
    total = 0.0
    for first in range(0, len(words), 1 << 15):
        some = words[first:first + (1 << 15)]
        stream, starts = _stream(some)
        scores = tree.byte_scores(stream, starts).astype(np.float64)
        # A word ends with its space: the end byte after it is another token.
        scores[starts[1:][np.array([w != END for w in some])] - 1] = 0
        total += float((10.0 ** np.add.reduceat(scores, starts[:-1])).sum())
    return total


def build_tree(rows: np.ndarray, least: int) -> SuffixTree:
    """The tree over rows (length, context, next, n) of ``count_contexts``."""
    length, context, following, n = rows.reshape(-1, 4).T
    seen = np.unique(np.append(following, list(END)))
    # Bytes never seen share one last symbol.
    symbols = np.full(256, len(seen), dtype=np.int64)
    symbols[seen] = np.arange(len(seen))
    width = len(seen) + 1
    levels: list[tuple[np.ndarray, ...]] = []
    two = length == 2
    for size in range(DEPTH + 1):
        if size < 2:
            pairs, place = np.unique((context[two] & ((1 << 8 * size) - 1)) << 8 | following[two], return_inverse=True)
            levels.append((pairs >> 8, pairs & 255, np.bincount(place, weights=n[two], minlength=len(pairs))))
        else:
            own = length == size
            order = np.argsort(context[own], kind="stable")
            levels.append(tuple(x[own][order] for x in (context, following, n)))
    # Longer contexts are only here if they passed the test.
    states = [np.zeros(1, dtype=np.int64), *(tell_more(levels[k], levels[k - 1], k, least) for k in (1, 2)),
              *(np.unique(levels[k][0]) for k in range(3, DEPTH + 1))]
    tested = list(states)
    # The transitions need every state's longest suffix and prefix. Those that didn't pass predict as their suffixes do.
    for size in range(DEPTH, 1, -1):
        states[size - 1] = np.unique(np.concatenate(
            [states[size - 1], states[size] & ((1 << 8 * (size - 1)) - 1), states[size] >> 8]))
    offsets = np.cumsum([0, *map(len, states)])
    chance = np.zeros((offsets[-1], width))
    follows = np.zeros((offsets[-1], width), dtype=np.int32)
    for size, names in enumerate(states):
        if not len(names):
            continue
        own = slice(offsets[size], offsets[size + 1])
        if size:
            suffix = offsets[size - 1] + np.searchsorted(states[size - 1], names & ((1 << 8 * (size - 1)) - 1))
            before, follows[own] = chance[suffix], follows[suffix]
        else:
            before = np.full((1, width), 1 / 256)
            before[0, -1] = (256 - len(seen)) / 256
        contexts, byte, uses = (x[np.isin(levels[size][0], tested[size])] for x in levels[size])
        place = np.minimum(np.searchsorted(names, contexts), len(names) - 1)
        known = names[place] == contexts
        counts = np.zeros((len(names), width))
        np.add.at(counts, (place[known], symbols[byte[known]]), uses[known])
        # Without counts of its own a state has its suffix's distribution.
        spread = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
        chance[own] = (counts + spread * before) / (counts.sum(axis=1, keepdims=True) + spread)
        if size < DEPTH and len(states[size + 1]):
            longer = states[size + 1]
            follows[offsets[size] + np.searchsorted(names, longer >> 8), symbols[longer & 255]] = (
                offsets[size + 1] + np.arange(len(longer)))
    # One unseen byte has its part of the shared symbol's probability.
    chance[:, -1] /= max(1, 256 - len(seen))
    return SuffixTree(symbols, follows, np.log10(np.maximum(chance, 1e-30)).astype(np.float32))


def fit_suffix_tree(docs: DataFrame, rarity: float = 0.2) -> SuffixTree:
    """A tree fitted on the whole texts of ``docs``.

    A context must occur ``rarity`` times the root of the corpus' bytes, twice at least.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = max(2, int(rarity * size ** 0.5))
    # At most DEPTH / rarity times the root of the corpus' bytes are contexts.
    rows = count_contexts(docs, least).toPandas().to_numpy("int64")
    return build_tree(rows[np.lexsort(rows.T[::-1])], least)


def score_texts(docs: DataFrame, training: Column, rarity: float = 0.2, word_share: float = 0.5) -> DataFrame:
    """Score every row of ``docs``, learning from those where ``training`` is true.

    Columns: doc_id, held_out, n_tokens, n_known (tokens that training texts have), train_tokens,
    base_score (log10 by word counts alone, each plus one) and score (log10 by the tree, with
    ``word_share`` of the probability left to the words' own counts).
    """
    marked = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("_train"))
    tree = docs.sparkSession.sparkContext.broadcast(fit_suffix_tree(marked.filter("_train"), rarity))
    buckets = bucket_count(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            train = batch.column("_train").to_numpy(zero_copy_only=False)
            for first, end, texts in _texts(batch):
                stream, starts = _stream(texts)
                scores = tree.value.byte_scores(stream, starts)
                space = (stream == 32) | (stream == END[0])
                begins = np.append(False, space[:-1]) & ~space
                begins[starts[1:] - 1] = True
                at = np.flatnonzero(begins)
                counts = np.diff(np.searchsorted(at, starts))
                stops = np.append(np.flatnonzero(space & ~begins & np.append(False, ~space[:-1])), starts[1:] - 1)
                stops = np.sort(stops)
                yield block_rows(
                    ids[first:end], counts, word_hashes(stream, at),
                    lambda i: stream[at[i]:max(at[i] + 1, stops[i])].tobytes(), buckets,
                    np.repeat(train[first:end], counts), np.add.reduceat(scores, at).astype(np.float16))

    blocks = write_blocks(marked, cut)

    def count(table: pa.Table) -> pa.Table:
        words, asked = distinct_words(table)
        uses = np.zeros(len(words), dtype=np.int64)
        for _, _, own, tallies in asked:
            uses[own] += tallies
        rows = [{"block": block, "numbers": pack(numbers), "uses": pack(uses[own]), "distinct": 0, "total": 0, "spelt": 0.0}
                for block, numbers, own, _ in asked]
        rows[0] |= {"distinct": int((uses > 0).sum()), "total": int(uses.sum()),
                    "spelt": known_share(tree.value, [w for w, n in zip(words, uses.tolist()) if n])}
        return pa.Table.from_pylist(rows, pa.schema([
            ("block", pa.int64()), ("numbers", pa.binary()), ("uses", pa.binary()),
            ("distinct", pa.int64()), ("total", pa.int64()), ("spelt", pa.float64())]))

    counted = materialize(ask_words(
        blocks, count, "block long, numbers binary, uses binary, distinct long, total long, spelt double"), "word-counts")
    distinct, total, spelt = (x or 0 for x in counted.agg(F.sum("distinct"), F.sum("total"), F.sum("spelt")).first())
    # Without any training word the tree has all of the probability.
    by_words = word_share if total else 0.0

    def add_scores(block: pa.Table, answers: pa.Table) -> pa.Table:
        numbers = np.concatenate([unpack(x, "<u4") for x in answers.column("numbers").to_pylist()])
        by_number = np.zeros(len(numbers))
        by_number[numbers] = np.concatenate([unpack(x, "<i8") for x in answers.column("uses").to_pylist()])
        # Blocks with equal contents share a name; each has a row of its own.
        return pa.concat_tables([score_block(row, by_number) for row in block.to_pylist()])

    def score_block(row: dict, by_number: np.ndarray) -> pa.Table:
        positions, counts = unpack(row["positions"], "<u4"), unpack(row["counts"], "<i8")
        uses = by_number[positions]
        spelling = 10.0 ** unpack(row["weights"], "<f2").astype(np.float64)
        spelling[uses == 0] = max(1e-6, 1 - spelt)
        blended = np.log10((1 - by_words) * spelling + by_words * uses / max(1, total))
        firsts = np.cumsum(counts) - counts
        return pa.table({
            "doc_id": block_ids(row), "n_tokens": pa.array(counts),
            "n_known": pa.array(np.add.reduceat((uses > 0).astype(np.int64), firsts)),
            "base_score": pa.array(np.add.reduceat(np.log10(uses + 1), firsts) - counts * np.log10(total + distinct + 1)),
            "score": pa.array(np.add.reduceat(blended, firsts))})

    return put_back(blocks, counted.select("block", "numbers", "uses"), add_scores,
                    "doc_id long, n_tokens long, n_known long, base_score double, score double").withColumn(
        "train_tokens", F.lit(total).cast("long"))


def suffix_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model that one document in seven is held out of."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
