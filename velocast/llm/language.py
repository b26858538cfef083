"""Tell the language of texts with multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of each language over a sample of labelled rows. The matrix of log
probabilities has a fixed size, so it is broadcast; tasks score texts in numpy by adding up
the rows of the n-grams that a text has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.common import documents, text_chunks
from velocast.llm.mixing import uniform

#: Hashed n-grams are counted in so many cells; n-grams have two and three characters.
BUCKETS = 1 << 16
#: Expected number of labelled rows of each language to learn from; fewer are all taken.
TRAIN_ROWS_PER_LANGUAGE = 5_000
UNKNOWN = "und"
#: How far below a language's usual log probability of an n-gram a text in it may lie on average, beside
#: the chance that few n-grams leave.
MARGIN, DEVIATIONS = 4.0, 5.0

_LETTERS: np.ndarray | None = None


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _LETTERS


def character_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-cased ``texts``, and each text's range.

    Returns a (2, places) array of buckets, the start of each text in it, and whether the text has a
    letter. What isn't a letter counts as one blank, and every text ends in blanks of its own.
    """
    lowered = [t.lower() for t in texts]
    points = np.frombuffer("".join(t + "\n\n" for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 2 for t in lowered])
    letter = _letters()[points]
    c = np.where(letter, points, 32).astype(np.uint32)
    c = np.concatenate((c, np.full(2, 32, np.uint32)))
    second, third = c[1:-1].copy(), c[2:].copy()
    second[ends - 1] = third[ends - 1] = third[ends - 2] = 32
    two = c[:-2] * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA6B)
    three = two * np.uint32(0xC2B2AE35) + third * np.uint32(0x27D4EB2F)
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    return np.stack(((two ^ two >> 15) >> 16, (three ^ three >> 13) >> 16)), starts, np.logical_or.reduceat(letter, starts)


@dataclass
class LanguageModel:
    """``log_prob`` has a row for each n-gram bucket and a column for each language."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray

    def score(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its posterior probability, and whether the text looks like it.

        The probability says how the known languages compare, and tends to 1 for any long text. A text
        looks like a language if its n-grams are on average about as likely as that language's own.
        """
        langs, scores, alike = [], [np.zeros(0)], [np.zeros(0, bool)]
        p = np.exp(self.log_prob.astype(np.float64))
        p -= p.min(axis=0)  # what n-grams that never occurred were given by smoothing
        p /= np.maximum(p.sum(axis=0), 1e-9)
        usual = (p * self.log_prob).sum(axis=0)
        spread = np.sqrt((p * np.square(self.log_prob - usual)).sum(axis=0))
        for a, b in text_chunks(texts):
            part = [t or "" for t in texts[a:b]]
            total, has_letter, n = self._log_likelihood(part)
            posterior = total + self.log_prior
            posterior = np.exp(posterior - posterior.max(axis=1, keepdims=True))
            posterior /= posterior.sum(axis=1, keepdims=True)
            best, rows = posterior.argmax(axis=1), np.arange(len(part))
            langs += [self.languages[k] if known else UNKNOWN for k, known in zip(best, has_letter)]
            scores.append(np.where(has_letter, posterior[rows, best], 0.0))
            least = usual[best] - MARGIN - DEVIATIONS * spread[best] / np.sqrt(n)
            alike.append(has_letter & (total[rows, best] / n >= least))
        return langs, np.concatenate(scores), np.concatenate(alike)

    def _log_likelihood(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Summed log probabilities of each text's n-grams by language, whether it has a letter, and their number."""
        if len(texts) == 1 and len(texts[0]) > 2_000_000:  # piece by piece, to bound memory
            step = 1_000_000
            parts = [self._log_likelihood([texts[0][i:i + step]]) for i in range(0, len(texts[0]), step)]
            return sum(p for p, _, _ in parts), np.logical_or.reduce([k for _, k, _ in parts]), sum(n for _, _, n in parts)
        grams, starts, has_letter = character_ngrams(texts)
        total = sum(np.add.reduceat(self.log_prob[g], starts, axis=0, dtype=np.float64) for g in grams)
        return total, has_letter, 2 * np.diff(np.append(starts, grams.shape[1]))


def sampled(rows: DataFrame, group: str, counts: dict, wanted: int) -> DataFrame:
    """About ``wanted`` of ``rows`` (doc_id, ``group``) from each group, or all of a smaller one.

    ``counts`` has the groups' numbers of rows. Rows are chosen by a hash of doc_id, so every run takes the same.
    """
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(group) == F.lit(value), min(1.0, wanted / n)).otherwise(share)
    return rows.filter(uniform("doc_id", seed=3) < share)


def fit_languages(labelled: DataFrame, rows_per_language: int = TRAIN_ROWS_PER_LANGUAGE, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a null text or lang are passed over.

    At most about ``rows_per_language`` rows of each language are read, the same on every run, so a
    language is learned however rare it is; how frequent it is comes from all rows. Only counts by
    language and bucket reach the driver. Without any labelled row every text is ``und``.
    """
    rows = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    priors = rows.groupBy("lang").count().toPandas().sort_values("lang")
    languages = priors["lang"].tolist()
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    rows = sampled(rows, "lang", dict(zip(languages, priors["count"].tolist())), rows_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for a, b in text_chunks(texts):
                grams, starts, _ = character_ngrams(texts[a:b])
                ends = np.append(starts[1:], grams.shape[1])
                for lang, i, j in zip(langs[a:b], starts, ends):
                    held.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    held[lang] += np.bincount(grams[:, i:j].ravel(), minlength=BUCKETS)
        for lang, n in held.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                              pa.array(n[at])], ["lang", "bucket", "n"])

    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    cells = np.full((BUCKETS, len(languages)), smoothing)
    np.add.at(cells, (counts["bucket"], counts["lang"].map({k: i for i, k in enumerate(languages)})), counts["n"])
    n = priors["count"].to_numpy(float)
    return LanguageModel(languages, np.log(cells / cells.sum(axis=0)).astype(np.float32), np.log(n / n.sum()))


def identify_languages(docs: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """``keep`` columns of ``docs`` (text and others), then lang_pred, score and alike of each row.

    ``alike`` is false for texts that look like none of the known languages. A null text, or one without a
    letter, is ``und`` with a score of 0. Only the text itself counts, whatever its length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    rows = docs.select(*keep, F.col("text").alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = LanguageModel(**shared.value)
        for batch in batches:
            langs, scores, alike = held.score(batch.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays(batch.columns[:len(keep)] + [pa.array(langs, pa.string()), pa.array(scores), pa.array(alike)],
                                             [*keep, "lang_pred", "score", "alike"])

    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double").add("alike", "boolean")
    return rows.mapInArrow(score, schema)


def _fold(n: int):
    return F.crc32(F.col("doc_id").cast("string")) % n


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, from a model that hasn't seen a third of the documents."""
    docs = documents(spark, data_dir)
    model = fit_languages(docs.filter(_fold(3) != 1))
    rows = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), "text")
    return identify_languages(rows, model, "doc_id", "held_out")
