"""Toxicity learnt from confirmed examples and unlabelled text.

Nobody reads enough text to confirm which documents are clean, but some are confirmed as toxic. A
classifier that takes unlabelled text for clean learns to miss the toxic part of it. Here the loss is
corrected for that part: with a toxic share ``prior`` among all documents, the loss of calling clean
text toxic is its loss over the unlabelled texts, less ``prior`` times its loss over the toxic ones.
That difference can't truly be negative. When it gets so during training, the classifier has begun
to learn single texts by heart, and a step back from them is taken instead. Scores are then shifted so that
as many of the unlabelled texts are called toxic as the prior says.

The classifier is linear over the words that a text holds, hashed to ``FEATURES`` places. Only words that
confirmed texts hold clearly more often than unlabelled ones do get a weight, so that neither the length nor the
subject of a text makes it toxic. It is fitted on a bounded sample, taken by a hash of the text and
its id: at most ``confirmed_rows`` toxic and ``unlabelled_rows`` other texts. Every document is then scored whole.

Words are cut at white space and at ASCII punctuation; letters A to Z count as small. A null text is
empty and has a score like any other. Documents and labels may repeat ids; an id with both labels
counts as toxic. Rows without an id are scored, and count as unlabelled. Without any confirmed text all
scores are 0. An empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .compression_quality import in_fold
from .shingles import SLICE_BYTES, mix, text_slices, utf8_parts, word_hashes, word_starts
from .storage import materialize, read_table

FEATURES = 1 << 20
STEPS = 300


def _blank_table() -> np.ndarray:
    """Each byte as itself, ASCII control and punctuation characters as a space."""
    table = np.arange(256, dtype=np.uint8)
    kept = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
    table[np.setdiff1d(np.arange(256), kept)] = 32
    return table


_BLANKED = _blank_table()


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct features of each text, one text after another, and where each text's begin (the end last)."""
    data, starts = utf8_parts(texts)
    own = _BLANKED[data[starts[0]:starts[-1]]]
    at, before = word_starts(own, starts - starts[0])
    feature = (mix(word_hashes(own, at)) % np.uint64(FEATURES)).astype(np.int64)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(before))
    held = np.unique(row * FEATURES + feature)
    return held % FEATURES, np.searchsorted(held, np.arange(len(starts)) * FEATURES)


@dataclass(frozen=True)
class ToxicityModel:
    """The features that have a weight, in order, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if not len(self.features):
            return np.zeros(len(texts))
        feature, first = text_features(texts)
        place = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        value = np.where(self.features[place] == feature, self.weights[place], 0.0)
        total = np.diff(np.append(0.0, np.cumsum(value))[first])
        return 1 / (1 + np.exp(-np.clip(self.intercept + total, -30, 30)))

    def score(self, text: Column) -> Column:
        """Probability, from 0 to 1, that a text is toxic."""

        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
                found = [self.probabilities(part.column("text")) for part in text_slices(iter([rows]), SLICE_BYTES)]
                yield pd.Series(np.concatenate(found) if found else np.zeros(0))

        return F.pandas_udf(score, "double")(text)


def _dense(rows: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    held = np.zeros((len(rows), len(features)), dtype=np.float32)
    for i, row in enumerate(rows):
        held[i, np.searchsorted(features, np.intersect1d(row, features, assume_unique=True))] = 1
    return held


def choose_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray], most: int) -> np.ndarray:
    """The features that toxic texts hold clearly more often than chance would explain, at most ``most`` of them."""
    in_toxic = np.bincount(np.concatenate(toxic), minlength=FEATURES)
    in_others = np.bincount(np.concatenate([*unlabelled, np.zeros(0, np.int64)]), minlength=FEATURES)
    share, expected = in_toxic / len(toxic), (in_others + 0.5) / (len(unlabelled) + 1)
    surplus = (share - expected) / np.sqrt(np.maximum(expected * (1 - np.minimum(expected, 0.99)), 1e-12) / len(toxic))
    surplus[in_toxic < max(3, 0.005 * len(toxic))] = 0
    best = np.argsort(-surplus, kind="stable")[:most]
    return np.sort(best[surplus[best] > 4])


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS,
                     rate: float = 0.1, penalty: float = 1e-4) -> np.ndarray:
    """Weights, the intercept last, that minimise the risk corrected for toxic texts among the unlabelled."""
    ones = lambda x: np.column_stack([x, np.ones(len(x), dtype=np.float32)])
    toxic, unlabelled = ones(toxic), ones(unlabelled)
    weights = np.zeros(toxic.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p_toxic, p_others = sigmoid(toxic @ weights), sigmoid(unlabelled @ weights)
        # Logistic losses: of calling a toxic text toxic, and of calling it clean.
        as_clean = -np.log1p(-np.minimum(p_others, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_toxic, 1 - 1e-12)).mean()
        clean_slope = unlabelled.T @ p_others / len(unlabelled) - prior * (toxic.T @ p_toxic) / len(toxic)
        if as_clean >= 0:
            slope = clean_slope + prior * (toxic.T @ (p_toxic - 1)) / len(toxic)
        else:
            slope = -clean_slope
        slope[:-1] += penalty * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def calling_level(totals: np.ndarray, prior: float) -> float:
    """The level that a share ``prior`` of the unlabelled texts' weights is above; texts without weights never are."""
    ordered = np.sort(totals)[::-1]
    last = max(ordered[max(0, round(prior * len(ordered)) - 1)], ordered[ordered > 0].min(initial=np.inf))
    return float((last + ordered[ordered < last].max(initial=0.0)) / 2) if np.isfinite(last) else 1.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: Column, prior: float | None = None,
                 confirmed_rows: int = 3000, unlabelled_rows: int = 9000, most_features: int = 500) -> ToxicityModel:
    """Fit on the rows of ``docs`` where ``training`` is true: those confirmed in ``labels`` (doc_id, toxic), and others.

    ``prior`` is the share of toxic texts among all; by default the share of toxic rows among the labels.
    """
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter(training)
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    confirmed = known.filter("toxic = 1").orderBy(order, "doc_id").limit(confirmed_rows).select(
        "doc_id", F.lit(True).alias("toxic"))
    size = docs.count()
    # A share of all rows by hash, and then the exact bound: no sort of the whole corpus.
    share = min(1.0, 1.5 * unlabelled_rows / max(1, size))
    text_order = F.xxhash64("doc_id", F.octet_length("text"), F.lit("unlabelled"))
    others = docs.filter(F.coalesce(training, F.lit(True)) & (F.pmod(text_order, F.lit(1 << 20)) < share * (1 << 20)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            feature, first = text_features(batch.column("text"))
            rows = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())], ["toxic", "features"])

    picked = docs.select("doc_id", "text").join(F.broadcast(confirmed), "doc_id").select("toxic", "text").union(
        others.orderBy(text_order, "doc_id").limit(unlabelled_rows).select(F.lit(False), "text"))
    sample = materialize(picked.mapInArrow(features, "toxic boolean, features binary"), "toxicity-sample")
    rows = sorted((r["toxic"], bytes(r["features"])) for r in sample.collect())
    unpack = lambda wanted: [np.frombuffer(f, dtype=np.int32).astype(np.int64) for toxic, f in rows if toxic == wanted]
    toxic, unlabelled = unpack(True), unpack(False)
    chosen = choose_features(toxic, unlabelled, most_features) if toxic else np.zeros(0, np.int64)
    if not len(chosen) or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    held = _dense(unlabelled, chosen)
    weights = fit_non_negative(_dense(toxic, chosen), held, prior)[:-1]
    return ToxicityModel(chosen, weights, -calling_level(held @ weights, prior))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted, learnt from the rows not held out."""
    held_out = in_fold(F.col("doc_id"), folds)
    model = fit_toxicity(docs, labels, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
