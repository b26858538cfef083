"""Both classifiers against plain Python versions; every score depends on its own text alone."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast.llm.language import BUCKETS, MARGIN, fit_languages, identify_languages, sampled
from velocast.llm.quality_model import HALF, fit_quality, fit_support_vectors, indicators

M = 0xFFFFFFFF
TEXTS = ["", None, "a", "ab", "Ab, c!", "été ÉTÉ x", "one two two three 44 -- ÜB", "\n", " ", "x" * 50, "la la la la", "42"]


def made_texts(seed, n):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("abcdé.A7", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 30))) for _ in range(n)]


def grams(text):
    """Buckets of the two- and three-character n-grams of one text."""
    points = [ord(c) if c.isalpha() else 32 for c in text.lower()] + [32] * 4
    found = []
    for a, b, c in zip(points, points[1:], points[2:]):
        two = (a * 0x9E3779B1 + b * 0x85EBCA6B) & M
        three = (two * 0xC2B2AE35 + c * 0x27D4EB2F) & M
        found += [(two ^ two >> 15) >> 16, (three ^ three >> 13) >> 16]
    return found


def test_language_model_equals_plain_version(spark):
    rows = [(i, t, ["x", "y", "y"][i % 3], None) for i, t in enumerate(TEXTS + made_texts(1, 60))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = fit_languages(df)
    counts = {k: Counter(g for _, t, lang, _ in rows if lang == k and t is not None for g in grams(t)) for k in "xy"}
    shares = Counter(lang for _, t, lang, _ in rows if t is not None)
    assert model.languages == ["x", "y"]
    for r in identify_languages(df, model, "doc_id", "text").collect():
        text = r.text or ""
        if not re.search("[a-zé]", text.lower()):
            assert (r.lang_pred, r.score, r.alike) == ("und", 0.0, False)
            continue
        logs = [math.log(shares[k]) + sum(math.log((counts[k][g] + 0.5) / (counts[k].total() + 0.5 * BUCKETS)) for g in grams(text)) for k in "xy"]
        want = 1 / (1 + math.exp(min(logs) - max(logs)))
        assert r.score == pytest.approx(want, abs=1e-4)
        assert r.lang_pred == "xy"[logs[1] > logs[0]] or want < 0.5001


def shape(word, before):
    kinds = [(1, "[a-z]"), (2, "[A-Z]"), (4, "[0-9]"), (8, r"""[.,;:'"()\-]"""), (16, r"""[!#$%&*+/<=>?@\[\\\]^_`{|}~]"""), (32, r"[^\x00-\x7f]")]
    return sum(k for k, pattern in kinds if re.search(pattern, word)) + 64 * (word == before)


def plain_indicators(text):
    found = set()
    c = [*(text or "").encode(), 10, 10, 10]
    for a, b, d in zip(c, c[1:], c[2:]):
        h = (a * 0x9E3779B1 + b * 0x85EBCA6B + d) * 0xC2B2AE35 & M
        found.add((h ^ h >> 15) >> 17)
    words = re.findall(r"[^ \t-\r]+", text or "")
    s = [shape(w, b) for w, b in zip(words, [None, *words])] + [0, 0]
    for a, b, d in zip(s, s[1:], s[2:]):
        h = (a * 16384 + b * 128 + d + 1) * 0x9E3779B1 & M
        found.add(HALF + ((h ^ h >> 15) >> 17))
    return found


def test_quality_indicators_equal_plain_version():
    texts = TEXTS + made_texts(2, 40)
    for text, row in zip(texts, indicators(texts)):
        assert set(np.flatnonzero(row)) == plain_indicators(text), text


def test_quality_fit_reaches_the_best_margin():
    """Dual coordinate descent against plain gradient steps on the same loss."""
    rng = np.random.default_rng(3)
    good = rng.random(120) < 0.5
    rows = [np.unique(np.concatenate((rng.integers(0, 12, 4) + 6 * int(g), [40]))) for g in good]
    model = fit_support_vectors(rows, good, passes=200)
    counts = [1 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == k]), minlength=41) for k in (False, True)]
    ratio = np.log(counts[1] / (counts[1].sum() + 65536 - 41)) - np.log(counts[0] / (counts[0].sum() + 65536 - 41))
    x = np.zeros((len(rows), 42))
    for i, r in enumerate(rows):
        x[i, r], x[i, 41] = ratio[r], 1
    y, cost = np.where(good, 1, -1), np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum()) * len(rows) * 0.1

    def loss(w):
        return w @ w / 2 + (cost * np.maximum(0, 1 - y * (x @ w))).sum()

    w = np.zeros(42)
    for step in range(1, 20_000):
        w -= (w - ((cost * y * (y * (x @ w) < 1))[:, None] * x).sum(axis=0)) / (step + 10)
    got = np.append(np.where(ratio != 0, model.weights[:41] / np.where(ratio != 0, ratio, 1), 0), model.bias)
    assert loss(got) <= loss(w) * 1.001


def test_scores_depend_on_their_own_text_only(spark):
    texts = TEXTS + made_texts(4, 80)
    df = spark.createDataFrame([(i, t, "xy"[i % 2], i % 2) for i, t in enumerate(texts)], "doc_id long, text string, lang string, quality int")
    languages, quality = fit_languages(df), fit_quality(df.drop("quality"), df)
    together, backwards = (languages.score(t) for t in (texts, texts[::-1]))
    alone = [languages.score([t]) for t in texts]
    assert together[0] == backwards[0][::-1] == [a[0][0] for a in alone]
    assert np.allclose(together[1], backwards[1][::-1], atol=1e-9) and np.allclose(together[1], [a[1][0] for a in alone], atol=1e-9)
    scores = quality.score(texts)
    assert np.allclose(scores, quality.score(texts[::-1])[::-1], atol=1e-6)
    assert np.allclose(scores, [quality.score([t])[0] for t in texts], atol=1e-6)


def test_samples_are_drawn_at_any_size(spark):
    ids = spark.range(20_000_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("kind"))
    # As many rows as these would be chosen from 50 billion, where a share of a million falls short of one.
    assert 0 < sampled(ids, "kind", {"x": 50_000_000_000}, 20_000).count() < 40
    assert sampled(ids.limit(500), "kind", {"x": 500}, 20_000).count() == 500


def test_a_rare_language_is_learned(spark):
    rows = spark.range(100_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("balo mita lore "), F.col("id") % 7).alias("text"), F.lit("aa").alias("lang"))
    rare = spark.createDataFrame([(100_001, "schör keitzen pfüm", "bb")], "doc_id long, text string, lang string")
    model = fit_languages(rows.unionByName(rare), rows_per_language=300)
    assert model.languages == ["aa", "bb"]
    assert model.score(["schör pfüm keitzen"])[0] == ["bb"]


def test_a_long_text_in_an_unknown_language_is_told_apart(spark):
    rng = random.Random(5)
    known = [" ".join("".join(rng.choices(["ba", "lo", "mi", "tan"], k=3)) for _ in range(60)) for _ in range(50)]
    df = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(known)], "doc_id long, text string, lang string")
    model = fit_languages(df)
    foreign = "szybki brązowy lis przeskakuje nad leniwym psem " * 60_000
    langs, scores, alike = model.score([*known, foreign, foreign[:200]])
    assert alike.tolist() == [True] * 50 + [False] * 2 and scores[50] == 1 and MARGIN > 0
