"""Text quality by compression: which kind of text helps to compress a document?

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled bad.
A text is compressed with each, in blocks, so that the dictionaries matter over its whole length.
The difference of the two sizes over their sum tells which kind it resembles; how far it compresses
at all tells repetition. A logistic curve fitted on other labelled texts turns both into the
probability of a good label.

The labelled rows used are a bounded sample, taken by a hash of the id: at most ``dictionary_rows``
of each label and ``calibration_rows`` more. Every document is then scored whole.

A null text is empty and has a score like any other. Rows without a label, or whose label is null,
are only scored. If one of the labels is missing, all scores are the share of good labels, or 0.5
without any. Documents and labels may repeat ids. An empty table gives an empty result; extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize, read_table

DICTIONARY_BYTES = 32768
BLOCK_BYTES = 2048


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts' own end where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1, write_content_size=False,
                                    dict_data=zstandard.ZstdCompressionDict(dictionary))


def _features(texts: list[str | None], dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Per text the normalised size difference, the log of its compression, and their products."""
    good, bad = map(_compressor, dictionaries)
    rows = []
    for text in texts:
        data = (text or "").encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, max(1, len(data)), BLOCK_BYTES)]
        with_good = sum(len(good.compress(b)) for b in blocks)
        with_bad = sum(len(bad.compress(b)) for b in blocks)
        rows.append((with_good, with_bad, len(data)))
    with_good, with_bad, size = np.array(rows, dtype=np.float64).reshape(-1, 3).T
    difference = (with_bad - with_good) / (with_bad + with_good)
    ratio = np.log((with_good + with_bad + 1) / (2 * size + 20))
    return np.stack([difference, ratio, ratio * ratio, difference * ratio], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries (good, bad) and the logistic curve over their features."""

    dictionaries: tuple[bytes, bytes] | None
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        if self.dictionaries is None:
            return np.full(len(texts), self.weights[0])
        z = (_features(texts, self.dictionaries) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + z @ self.weights[1:], -30, 30)))

    def score(self, text: Column) -> Column:
        """Probability, from 0 to 1, that a text's label is good."""

        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.probabilities(list(texts)))

        return F.pandas_udf(score, "double")(text)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Intercept and weights of a slightly penalised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    shrink = penalty * len(x) * np.append(0, np.ones(x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink + 1e-6)
        weights -= np.linalg.solve(curve, x.T @ (p - y) + shrink * weights)
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, dictionary_rows: int = 1000,
                calibration_rows: int = 5000) -> QualityModel:
    """Fit on documents with a row (doc_id, quality 0 or 1) in ``labels``."""
    known = labels.filter("quality IN (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id", F.lit("quality"))
    for_dictionary = known.filter(F.pmod(order, F.lit(2)) == 0)
    picked = [for_dictionary.filter(f"quality = {q}").orderBy(order, "doc_id").limit(dictionary_rows).withColumn(
        "_use", F.lit("dictionary")) for q in (1, 0)]
    picked.append(known.filter(F.pmod(order, F.lit(2)) == 1).orderBy(order, "doc_id").limit(
        calibration_rows).withColumn("_use", F.lit("calibration")))
    sample = materialize(docs.select("doc_id", "text").join(
        F.broadcast(picked[0].union(picked[1]).union(picked[2])), "doc_id"), "quality-sample")
    # At most 2 x dictionary_rows texts.
    texts = sample.filter("_use = 'dictionary'").orderBy("doc_id", "text").select("quality", "text").collect()
    by_label = [[t for t in ((r["text"] or "").encode() for r in texts if r["quality"] == q) if t] for q in (1, 0)]
    calibration = sample.filter("_use = 'calibration'")
    if not all(by_label) or calibration.select("quality").distinct().count() < 2:
        share = known.agg(F.avg("quality")).first()[0]
        none = np.zeros(0)
        return QualityModel(None, none, none, np.array([0.5 if share is None else share]))
    dictionaries = tuple(_dictionary(t) for t in by_label)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"quality": pdf["quality"], "x": list(_features(list(pdf["text"]), dictionaries))})

    rows = calibration.select("quality", "text").mapInPandas(measure, "quality int, x array<double>").collect()
    rows = sorted((list(r["x"]), r["quality"]) for r in rows)
    x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float64)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    return QualityModel(dictionaries, mean, scale, _logistic((x - mean) / scale, y))


def in_fold(doc_id: Column, folds: int) -> Column:
    """Whether the checksum of the id as text leaves no remainder: the rows held out of training."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted, learnt from the rows not held out."""
    model = fit_quality(docs, labels.filter(~in_fold(F.col("doc_id"), folds)))
    return docs.select("doc_id", in_fold(F.col("doc_id"), folds).alias("held_out"), model.score(
        F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text the classifier accepts."""
    model = fit_quality(docs, labels.filter(~in_fold(F.col("doc_id"), folds)))
    return docs.filter(model.score(F.col("text")) >= threshold)


def compression_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
