r"""Byte-level byte-pair encoding of whole corpora, each distinct word encoded once.

Texts are cut into pre-tokens by the vocabulary's rule: the English contractions, runs of letters,
of digits or of other signs, each with one space before it, and white space. Their positions stay
with the documents while the distinct pre-tokens are shuffled, encoded once each, and put back by
position (see ``word_blocks``). Decoding joins the table of every token's bytes.

The rule is applied to whole batches of characters at once: a pre-token starts where the sort of
character changes, with three exceptions for spaces and contractions.

A null text is empty and has no tokens. A row without an id keeps its null. Rows that repeat an id
are encoded separately. An empty table gives an empty result; extra columns are ignored. Special
tokens have no meaning in texts.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import mix, slices, utf8_parts
from .storage import read_table
from .word_blocks import (SCHEMA, ask_words, block_ids, block_rows, bucket_count, distinct_words, join_answers, pack,
                          put_back, unpack)

# The split pattern that the vocabularies are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, DIGIT, SPACE = range(4)
VOCABULARY = "byte_bpe_50k.tiktoken"


@functools.lru_cache(maxsize=1)
def _character_sorts() -> np.ndarray:
    """The sort of every code point."""
    sorts = np.zeros(0x110000, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for sort, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            first, last = ord(every[run.start()]), ord(every[run.end() - 1])
            sorts[first:last + 1] = sort
    return sorts


def pre_token_starts(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in ``codes``, the code points of texts that begin at ``texts`` (the end last)."""
    size = len(codes)
    if not size:
        return np.zeros(0, dtype=np.int64)
    sorts = _character_sorts()[codes]
    border = np.zeros(size + 1, dtype=bool)
    border[texts] = True
    border, ends = border[:-1], border[1:]
    changes = border.copy()
    changes[1:] |= sorts[1:] != sorts[:-1]
    space = sorts == SPACE
    # The last white space before a word is cut off from the others, and a plain space joins the word.
    last = space.copy()
    last[:-1] &= ~space[1:]
    last &= ~ends
    starts = changes | last
    starts[1:] &= ~(last[:-1] & (codes[:-1] == 32))
    # Contractions: an apostrophe that begins a run of signs by itself, and one or two letters.
    quote = np.flatnonzero(starts & (codes == 39))
    if len(quote):
        limit = texts[np.searchsorted(texts, quote, side="right")]
        one = codes[np.minimum(quote + 1, size - 1)]
        two = codes[np.minimum(quote + 2, size - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (quote + 1 < limit)
        long = (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
        long &= quote + 2 < limit
        for found, length in ((quote[short], 2), (quote[long], 3)):
            starts[found + 1] = False
            after = found + length
            after = after[after < size]
            # What follows a contraction begins anew, unless a space before it was counted already.
            starts[after[sorts[after] == LETTER]] = True
    return np.flatnonzero(starts)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A vocabulary's tokens and their ids; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _cut(buckets: int, only: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8_parts(batch.column("text"))
            doc_ids = batch.column("doc_id")
            for first, end in slices(starts):
                own = data[starts[first]:starts[end]]
                leads = np.flatnonzero((own & 0xC0) != 0x80)
                codes = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
                texts = np.searchsorted(leads, starts[first:end + 1] - starts[first])
                begins = pre_token_starts(codes, texts)
                counts = np.diff(np.searchsorted(begins, texts))
                at = np.append(leads, len(own))[np.append(begins, len(codes))]
                yield block_rows(doc_ids[first:end], counts, _hashes(codes, begins),
                                 lambda i: own[at[i]:at[i + 1]].tobytes(), buckets, only=only)
    return cut


def _hashes(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of each pre-token, the same wherever it stands."""
    if not len(begins):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(len(codes), dtype=np.uint64) - np.repeat(begins, np.diff(np.append(begins, len(codes)))).astype(np.uint64)
    return mix(np.add.reduceat(mix((codes.astype(np.uint64) << np.uint64(32)) + place), begins))


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id and token_ids, as one call of the tokenizer on the whole text gives them.

    ``docs`` is read twice and must yield the same batches both times, as files do.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    words, positions = (texts.mapInArrow(_cut(bucket_count(docs), only), SCHEMA) for only in ("words", "positions"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_words(table: pa.Table) -> pa.Table:
        words, asked = distinct_words(table)
        tokenizer = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        found = [tokenizer.encode_ordinary(w.decode()) for w in words]
        lengths = np.array([len(ids) for ids in found], dtype=np.int64)
        flat = np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(lengths.sum()))
        firsts = np.cumsum(lengths) - lengths
        rows = []
        for block, numbers, own, _ in asked:
            size = lengths[own]
            rows.append({"block": block, "numbers": pack(numbers), "sizes": pack(size.astype(np.uint32)),
                         "token_ids": pack(flat[_spans(firsts[own], size)])})
        return pa.Table.from_pylist(rows, pa.schema(
            [("block", pa.int64()), ("numbers", pa.binary()), ("sizes", pa.binary()), ("token_ids", pa.binary())]))

    def reassemble(table: pa.Table, answers: pa.Table) -> pa.Table:
        numbers, sizes, flat = ([unpack(x, "<u4") for x in answers.column(c).to_pylist()]
                                for c in ("numbers", "sizes", "token_ids"))
        if table.num_rows and not numbers and any(unpack(x, "<i8").any() for x in table.column("counts").to_pylist()):
            raise RuntimeError("the documents changed between two readings: write them to a table first")
        numbers, flat = np.concatenate([*numbers, np.zeros(0, np.uint32)]), np.concatenate([*flat, np.zeros(0, np.uint32)])
        ends = np.cumsum(np.concatenate([*sizes, np.zeros(0, np.uint32)]), dtype=np.int64)
        size = join_answers([*sizes, np.zeros(0, np.uint32)], numbers).astype(np.int64)
        first = join_answers([ends], numbers) - size
        ids, lengths, tokens = [], [], []
        for row in table.to_pylist():
            positions = unpack(row["positions"], "<u4")
            each = size[positions]
            tokens.append(flat[_spans(first[positions], each)].astype(np.int32))
            before = np.append(0, np.cumsum(unpack(row["counts"], "<i8")))
            lengths.append(np.diff(np.append(0, np.cumsum(each))[before]))
            ids.append(block_ids(row))
        if not ids:
            raise RuntimeError("the documents changed between two readings: write them to a table first")
        offsets = np.append(0, np.cumsum(np.concatenate(lengths)))
        return pa.table({"doc_id": pa.concat_arrays(ids), "token_ids": pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(np.concatenate(tokens), pa.int32()))})

    answers = ask_words(words, encode_words, "block long, numbers binary, sizes binary, token_ids binary")
    return put_back(positions, answers, reassemble, "doc_id long, token_ids array<int>")


def _spans(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each first on, as many as its size, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(firsts - (ends - sizes), sizes)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per row of ``encode``: doc_id, token_ids and ``decoded``, the bytes that the tokens stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [b"".join(map(shared.value.__getitem__, ids.values.to_pylist())) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("token_ids"), pa.array(
                text, pa.binary())], ["doc_id", "token_ids", "decoded"])

    return encoded.mapInArrow(join_bytes, "doc_id long, token_ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, n_tokens, and the digests of its token ids and of what they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal = {i: b" %d" % i for i in shared.value}
        for batch in batches:
            rows = []
            for ids in batch.column("token_ids"):
                ids = ids.values.to_pylist()
                listed, text = (b"".join(map(t.__getitem__, ids)) for t in (decimal, shared.value))
                rows.append((len(ids), hashlib.sha256(listed[1:]).hexdigest(), hashlib.sha256(text).hexdigest()))
            counts, listed, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(listed, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode(docs, ranks).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_pair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as tokens, and back."""
    return token_digests(read_table(spark, data_dir, "documents"), read_ranks())
