"""Score text quality with naive Bayes support vectors.

A text becomes the set of its hashed n-grams: of characters, and of word shapes (case, marks,
repetition). Each indicator is scaled by the log ratio of its smoothed share in good and bad
texts, and a linear hinge-loss model is fitted on the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.common import documents, hashed_words, materialize, text_chunks
from velocast.llm.language import sampled
from velocast.sources.tables import read_table

HALF = 1 << 15
#: Character trigrams take the first half of the cells, trigrams of word shapes the second.
BUCKETS = 2 * HALF
#: Expected number of labelled rows of each class to learn from; fewer are all taken.
TRAIN_ROWS_PER_CLASS = 3_000

_SHAPES = np.zeros(256, np.uint8)  # of bytes: lower, upper, digit, punctuation, other mark, not ASCII
_SHAPES[ord("a"):ord("z") + 1] = 1
_SHAPES[ord("A"):ord("Z") + 1] = 2
_SHAPES[ord("0"):ord("9") + 1] = 4
_SHAPES[[i for i in range(33, 127) if not chr(i).isalnum()]] = 16
_SHAPES[[ord(c) for c in ".,;:'\"()-"]] = 8
_SHAPES[128:] = 32
_REPEATED = 64


def _own(values: np.ndarray, of: np.ndarray, steps: int, end: int) -> np.ndarray:
    """The value ``steps`` places on, or ``end`` where that is in another text; ``of`` is each place's text."""
    after = np.full(len(values), end, values.dtype)
    after[:-steps] = np.where(of[steps:] == of[:-steps], values[steps:], end)
    return after


def indicators(texts: Sequence[str | None]) -> np.ndarray:
    """A row of 0 and 1 for each text, with a column for each hashed n-gram of that text alone."""
    flags = np.zeros((len(texts), BUCKETS), np.uint8)
    c, starts, word, of = hashed_words(texts)
    if not len(c):
        return flags
    text = np.repeat(np.arange(len(texts)), [len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts])
    w = c.astype(np.uint32)
    h = (w * np.uint32(0x9E3779B1) + _own(w, text, 1, 10) * np.uint32(0x85EBCA6B) + _own(w, text, 2, 10)) * np.uint32(0xC2B2AE35)
    flags[text, (h ^ h >> 15) >> 17] = 1
    if len(starts):
        shape = np.bitwise_or.reduceat(_SHAPES[c], starts)
        shape[1:][(word[1:] == word[:-1]) & (of[1:] == of[:-1])] |= _REPEATED
        s = shape.astype(np.uint32)
        h = ((s << 14) + (_own(s, of, 1, 0) << 7) + _own(s, of, 2, 0) + np.uint32(1)) * np.uint32(0x9E3779B1)
        flags[of, HALF + ((h ^ h >> 15) >> 17)] = 1
    return flags


@dataclass
class QualityModel:
    """A text's margin is the sum of its indicators' weights and the bias."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Estimated probability that each text is good; also for empty and null texts."""
        out = [np.zeros(0)]
        for a, b in text_chunks(texts, 500_000):
            margin = np.concatenate([indicators(texts[i:min(i + 200, b)]) @ self.weights for i in range(a, b, 200)])
            out.append(1 / (1 + np.exp(-np.clip(self.slope * (margin + self.bias) + self.shift, -30, 30))))
        return np.concatenate(out)


def fit_support_vectors(rows: list[np.ndarray], good: np.ndarray, shares: tuple[float, float] = (0.5, 0.5),
                        cost: float = 0.1, passes: int = 12, seed: int = 5) -> QualityModel:
    """Fit on ``rows``, each text's indices of indicators that are 1, by dual coordinate descent.

    ``shares`` are the classes' shares (bad, good) where the model is to be used; the sigmoid from
    margin to score is fitted with them, on margins shrunk to allow for having seen the rows.
    """
    counts = [np.ones(BUCKETS), np.ones(BUCKETS)]
    for x, y in zip(rows, good):
        counts[int(y)][x] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    y, weight, bias = np.where(good, 1.0, -1.0), np.zeros(BUCKETS), 0.0
    norm = np.array([np.square(ratio[x]).sum() + 1 for x in rows])
    cost_of = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) * len(rows) * cost
    alpha, order = np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            x = rows[i]
            slack = y[i] * (weight[x] @ ratio[x] + bias) - 1
            step = np.clip(alpha[i] - slack / norm[i], 0, cost_of[i]) - alpha[i]
            if step:
                alpha[i] += step
                weight[x] += step * y[i] * ratio[x]
                bias += step * y[i]
    share = np.where(good, shares[1] / max(1, good.sum()), shares[0] / max(1, (~good).sum()))
    margin = np.clip([weight[x] @ ratio[x] + bias for x in rows], -1, 1) if rows else np.zeros(0)
    slope, shift = 2.0, 0.0
    for _ in range(25):  # Newton steps for the sigmoid
        p = 1 / (1 + np.exp(-(slope * margin + shift)))
        g = share * (good - p)
        v = share * p * (1 - p)
        hess = np.array([[v @ margin**2 + 1e-2, v @ margin], [v @ margin, v.sum() + 1e-2]])
        move = np.linalg.solve(hess, [g @ margin - 1e-2 * (slope - 2), g.sum() - 1e-2 * shift])
        slope, shift = slope + np.clip(move[0], -1, 1), shift + np.clip(move[1], -1, 1)
    return QualityModel((weight * ratio).astype(np.float32), bias, slope, shift)


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAIN_ROWS_PER_CLASS) -> QualityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    At most about ``rows_per_class`` labels of each class are used, chosen by a hash of doc_id before any text
    is read; so few rows go to every task, and no text is shuffled but theirs. Null labels are passed over.
    Tasks turn the texts into indices; the fit itself is one task over that bounded sample.
    """
    marked = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    found = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    if not found:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, 0.0)
    chosen = materialize(sampled(marked, "quality", found, rows_per_class), "labelled-sample")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                cells = [np.flatnonzero(x).astype(np.int32) for x in indicators(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.string()), part.column("quality"),
                                                  pa.array([x.tobytes() for x in cells], pa.binary())],
                                                 ["id", "quality", "cells"])

    total = sum(found.values())
    shares = found.get(0, 0) / total, found.get(1, 0) / total

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted((r["id"] or "", r["cells"], r["quality"]) for b in batches for r in b.to_pylist())
        if sample:
            m = fit_support_vectors([np.frombuffer(c, np.int32) for _, c, _ in sample],
                                    np.array([q == 1 for _, _, q in sample]), shares)
            yield pa.RecordBatch.from_arrays([pa.array([m.weights.tobytes()]), pa.array([[m.bias, m.slope, m.shift]])],
                                             ["weights", "rest"])

    fitted = (rows.mapInArrow(index, "id string, quality int, cells binary").repartition(1)
              .mapInArrow(fit, "weights binary, rest array<double>").collect())
    return (QualityModel(np.frombuffer(fitted[0]["weights"], np.float32), *fitted[0]["rest"]) if fitted
            else QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, 0.0))


def score_quality(docs: DataFrame, model: QualityModel, *keep: str) -> DataFrame:
    """``keep`` columns of ``docs`` (text and others), then score: how likely each text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    rows = docs.select(*keep, F.col("text").alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = QualityModel(**shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                batch.columns[:len(keep)] + [pa.array(held.score(batch.column(len(keep)).to_pylist()))],
                [*keep, "score"])

    return rows.mapInArrow(score, rows.drop("_text").schema.add("score", "double"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model that hasn't seen the labels of a fifth of them."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", "quality")
    model = fit_quality(docs, labels)
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model, "doc_id", "held_out")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
