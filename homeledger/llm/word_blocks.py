"""Asking something once of every distinct word of a corpus, and bringing the answers home.

Texts are cut into words in blocks. A block keeps, per document, the numbers of its words by
position; each number stands for a distinct word of the block. The distinct words themselves are
shuffled by their hash, packed per block, so that equal words of all blocks meet in one place and
are dealt with once. The answers return to the block and are put back by position.

A word that stands everywhere costs one entry a block, and what moves is the distinct words and
the compressed positions, never a row per word. A block is named by its contents. It may be cut
twice, once for its words and once for its positions, if its table yields the same batches each
time, as files do; otherwise keep the blocks with ``write_blocks`` first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from .storage import materialize

# Columns of a block's own row (bucket -1), and of its rows of distinct words.
SCHEMA = ("block long, bucket long, doc_ids binary, no_id binary, counts binary, positions binary, weights binary, "
          "numbers binary, lengths binary, words binary, tallies binary")
NAMES = [field.split()[0] for field in SCHEMA.split(", ")]


def pack(values: np.ndarray) -> bytes:
    """Compress an array of numbers, its bytes sorted by significance."""
    width = values.dtype.itemsize
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, width).T.tobytes()
    return zstandard.compress(planes, 3)


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def block_ids(row: dict) -> pa.Array:
    """The document ids of a block's own row, null where the document has none."""
    return pa.array(unpack(row["doc_ids"], "<i8"), pa.int64(), mask=unpack(row["no_id"], "?"))


def block_rows(doc_ids: pa.Array, counts: np.ndarray, hashes: np.ndarray, word: Callable[[int], bytes],
               buckets: int, tallied: np.ndarray | None = None, weights: np.ndarray | None = None,
               only: str | None = None) -> pa.RecordBatch:
    """The rows of one block; ``only`` its "words" or its "positions" if the other half isn't wanted.

    ``doc_ids`` are 64-bit integers or null, ``counts`` are words per document, ``hashes`` has one
    entry per word by position, and ``word`` gives the bytes of the word at a position. ``tallied``
    marks the positions that a word's tally counts; ``weights`` are further numbers kept by position.
    """
    distinct, first, number, uses = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    # Frequent words get small numbers, which compress best.
    by_use = np.argsort(-uses, kind="stable")
    rank = np.empty(len(by_use), dtype=np.uint32)
    rank[by_use] = np.arange(len(by_use), dtype=np.uint32)
    positions = rank[number]
    tallies = (np.bincount(positions[tallied], minlength=len(distinct)) if tallied is not None
               else np.zeros(len(distinct))).astype(np.uint32)
    distinct, first = distinct[by_use], first[by_use]
    bucket = (distinct % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    # Nulls are kept apart: an integer column that has one turns into floats in NumPy.
    no_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
    ids = doc_ids.fill_null(0).to_numpy(zero_copy_only=False)
    name = hashlib.blake2b(ids.tobytes() + no_id.tobytes() + counts.tobytes() + positions.tobytes() + distinct.tobytes(), digest_size=8)
    block = int.from_bytes(name.digest(), "little") >> 1
    rows = []
    if only != "words":
        rows.append((block, -1, pack(ids), pack(no_id), pack(counts), pack(positions),
                     b"" if weights is None else pack(weights), b"", b"", b"", b""))
    for b in np.flatnonzero(np.diff(ends)) if only != "positions" else ():
        own = order[ends[b]:ends[b + 1]]
        words = [word(i) for i in first[own].tolist()]
        rows.append((block, int(b), b"", b"", b"", b"", b"", pack(own.astype(np.uint32)),
                     pack(np.array([len(w) for w in words], dtype=np.uint32)),
                     zstandard.compress(b"".join(words), 3), pack(tallies[own])))
    kinds = [pa.int64()] * 2 + [pa.binary()] * 9
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NAMES)


def write_blocks(docs: DataFrame, cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Cut ``docs`` into blocks with ``cut``, which yields ``block_rows``, and keep them in shared storage."""
    return materialize(docs.mapInArrow(cut, SCHEMA), "word-blocks")


def bucket_count(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def distinct_words(table: pa.Table) -> tuple[list[bytes], list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The distinct words of a bucket and, per block: its id, its numbers, the words' places in the list, tallies."""
    place: dict[bytes, int] = {}
    blocks = []
    for row in table.select(["block", "numbers", "lengths", "words", "tallies"]).to_pylist():
        ends = np.cumsum(unpack(row["lengths"], "<u4"), dtype=np.int64).tolist()
        text, start, own = zstandard.decompress(row["words"]), 0, []
        for end in ends:
            own.append(place.setdefault(text[start:end], len(place)))
            start = end
        blocks.append((row["block"], unpack(row["numbers"], "<u4"), np.array(own, dtype=np.int64),
                       unpack(row["tallies"], "<u4")))
    return list(place), blocks


def ask_words(blocks: DataFrame, answer: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Answers (with a column ``block``) of ``answer`` to every bucket of distinct words."""
    return blocks.filter("bucket >= 0").select("block", "bucket", "numbers", "lengths", "words", "tallies").groupBy(
        "bucket").applyInArrow(answer, schema)


def join_answers(parts: list[np.ndarray], numbers: np.ndarray) -> np.ndarray:
    """Answers by the number of the word they are for."""
    values = np.concatenate(parts)
    found = np.zeros(int(numbers.max()) + 1 if len(numbers) else 0, dtype=values.dtype)
    found[numbers] = values
    return found


def put_back(blocks: DataFrame, answers: DataFrame, combine: Callable[[pa.Table, pa.Table], pa.Table],
             schema: str) -> DataFrame:
    """Give each block's own row and its answers to ``combine``."""
    own = blocks.filter("bucket = -1").select("block", "doc_ids", "no_id", "counts", "positions", "weights")
    return own.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(combine, schema)
