"""Mixing, token ids, revisits and the whole pipeline on small made-up rows."""

from __future__ import annotations

import gc
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

import corpus_pipeline
from velocast.llm.mixing import mix_documents
from velocast.llm.pieces import PieceModel, default_model, encode_pieces
from velocast.llm.revisits import resolve_revisits


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(5000, None, "tiny"), (5001, "w", "tiny")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_documents(df)
    out = {r.doc_id: r for r in got.collect()}
    sizes, taken = {}, {}
    for i, text, source in rows:
        assert out[i].size == (text or "").count("w") and out[i].taken in [k * out[i].size for k in range(4)]
        sizes[source] = sizes.get(source, 0) + out[i].size
        taken[source] = taken.get(source, 0) + out[i].taken
    weights, target, total = dict(zip(["a", "b", "c", "tiny", None], [5, 2, 1, 5, 2])), {}, sum(sizes.values())
    while len(target) < len(sizes):  # fill sources up one by one
        rest = total - sum(target.values())
        share = {s: rest * weights[s] / sum(w for x, w in weights.items() if x not in target) for s in sizes if s not in target}
        over = [s for s in share if share[s] > 3 * sizes[s]]
        target |= {s: 3.0 * sizes[s] for s in over} or share
    for i, _, source in rows:
        assert out[i].target == pytest.approx(target[source]) and out[i].source_size == sizes[source]
    assert all(abs(taken[s] - target[s]) <= 40 for s in sizes)
    assert sorted(got.collect()) == sorted(mix_documents(df.repartition(7)).collect())
    assert mix_documents(df.limit(0)).count() == 0


def test_heavier_documents_are_likelier_in_the_mix(spark):
    rows = [(i, "w w w", "a" if i < 6000 else "b", 1.0 + i % 3) for i in range(8000)] + [(9000, "w", "a", None), (9001, "w", "a", 0.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, value double")
    out = {r.doc_id: r for r in mix_documents(df, (1.0, 3.0), document_weight=F.col("value")).collect()}
    taken = [sum(out[i].copies for i in range(k, 6000, 3)) for k in range(3)]
    assert sum(taken) == pytest.approx(2000, abs=1) and [t / 2000 for t in taken] == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.04)
    # 3 copies each is the most that a document gives, whatever its weight.
    assert {out[i].copies for i in range(6000, 8000)} == {3}
    assert out[9000].copies == out[9001].copies == 0


def small_model() -> bytes:
    """A unigram vocabulary written down by hand, with byte pieces."""
    spec = sentencepiece_model_pb2.ModelProto()
    kinds = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)] + [(f"<0x{b:02X}>", 0, 6) for b in range(256)]
    rng = random.Random(2)
    words = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "cab", "▁b", "▁▁", "aab"]
    for piece, score, kind in kinds + [(w, -rng.uniform(1, 9), 1) for w in words]:
        spec.pieces.add(piece=piece, score=score, type=kind)
    spec.trainer_spec.model_type, spec.trainer_spec.byte_fallback, spec.trainer_spec.vocab_size = 1, True, len(spec.pieces)
    spec.normalizer_spec.name, spec.normalizer_spec.add_dummy_prefix = "identity", True
    spec.normalizer_spec.remove_extra_whitespaces, spec.normalizer_spec.escape_whitespaces = False, True
    return spec.SerializeToString()


def test_ids_equal_the_library_and_decode_exactly():
    data, rng = small_model(), random.Random(3)
    model, library = PieceModel(data), SentencePieceProcessor(model_proto=data)
    for n in list(range(1, 60)) + [3000]:
        text = "".join(rng.choice("aaabbbccc é\n") for _ in range(n))
        assert model.encode(text) == library.encode(text) and model.decode(model.encode(text)) == text
    assert len(list(model.search("abc" * 400))) > 5  # given out on the way, not at the end


def test_remembered_words_cost_the_garbage_collector_nothing():
    model = PieceModel(small_model())
    model.encode("ab abc cab aab")
    gc.collect()
    assert len(model._seen) == 4 and not any(gc.is_tracked(ids) for ids in model._seen.values())


def test_encode_rows(spark):
    texts = [None, "", " ", "  two  blanks ", "a▁b ▁", "漢字 \U0001f600\n\t", "<s> <0x0A>", "x" * 5000, "x" * 5000]
    df = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in encode_pieces(df, default_model(), "doc_id").collect()}
    assert len(got) == len(texts) and all(r.exact and r.n_ids == len(r.ids) for r in got.values())
    assert got[0].ids == got[1].ids == [] and got[7].ids == got[8].ids


def test_revisits(spark):
    start, rng = datetime(2024, 1, 1), random.Random(4)
    rows = []
    for i in range(300):
        full, tag = rng.random() < 0.4, rng.choice(["one", "two"])
        headers = {"ETag" if full else "etag": tag, "Date": str(i), "Content-Type" if full else "content-length": "7"}
        rows.append((i, rng.choice(["http", "https"]) + "://h.example/" + rng.choice("aaaaab"), start + timedelta(hours=rng.randrange(90)),
                     200 if full else 304, headers, f"body {i}" if full else None))
    rows += [(900, None, start, 304, None, None), (901, "https://h.example/a", None, 304, None, None), (902, "https://h.example/a", start, 404, None, None)]
    df = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload string")
    got = {r.capture_id: r for r in resolve_revisits(df).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == 304}
    for i, url, at, status, headers, _ in rows:
        if status != 304:
            continue
        earlier = [r for r in rows if r[3] == 200 and url and at and r[1][-1] == url[-1] and r[2] < at]
        if not earlier:
            assert (got[i].state, got[i].full_id, got[i].payload) == ("missing", None, None)
            continue
        full = max(earlier, key=lambda r: (r[2], r[0]))
        same = full[4]["ETag"] == headers["etag"]
        assert (got[i].full_id, got[i].state) == (full[0], "resolved" if same else "changed")
        if same:
            assert got[i].payload == full[5]
            assert got[i].headers == {"etag": headers["etag"], "date": str(i), "content-type": "7"}


def test_pipeline_stages(spark):
    rng = random.Random(5)
    word = lambda kind: "".join(rng.choice(kind) for _ in range(3))
    kinds = {"aa": ["ba", "lo", "mi", "tan", "re"], "bb": ["schu", "ör", "keit", "zen", "pf"]}
    texts = [(i, " ".join(word(kinds[k]) for _ in range(80)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    passage = " ".join(word(kinds["aa"]) for _ in range(60))
    texts += [(100, texts[0][1], "aa"), (101, texts[2][1] + " more", "aa"), (102, None, None), (103, "12 34", None)]
    texts += [(104 + i, " ".join(word(kinds["aa"]) for _ in range(150)) + " " + passage, "aa") for i in range(2)]
    docs = spark.createDataFrame([(i, t, k, "s", len(t or "")) for i, t, k in texts], "doc_id long, text string, lang string, source string, n_chars long")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stage(spark, docs, "").cache()
    ids = {name: {r.doc_id for r in df.collect()} for name, df in results.items()}
    assert ids["language"] == {i for i, _, _ in texts} - {102, 103}
    assert ids["near copies"] == ids["language"] - {100, 101}
    assert not results["repeated passages"].filter(F.col("text").contains(passage)).count()
    assert ids["repeated passages"] == ids["near copies"]
    assert results["token ids"].filter("not exact").count() == 0
