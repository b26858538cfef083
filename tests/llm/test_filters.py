"""Line cleaning, language, quality and URL filters on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from urllib.parse import urldefrag, urljoin

from pyspark.sql import functions as F

from velocast.llm.language import fit_languages, identify_languages
from velocast.llm.quality_model import fit_quality, score_quality
from velocast.llm.quality_rules import clean_documents
from velocast.llm.url_filters import Rule, judge_urls, page_links, resolve_link

DOCS = "doc_id long, text string, lang string, n_words string"
PROSE = "The boats came back before noon, and the crew sold the catch on the quay. "


def counts(text):
    """The counts that cleaning reports, worked out one window and line at a time."""
    terms = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(terms[i:i + 3]) for i in range(len(terms) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(terms), sum(map(len, terms)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_line_cleaning_counts_and_verdicts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a b", "a b c a b c", "x x x x x", "ü\x0bé# \r\nü\x0bé# \n\n", PROSE * 9,
             "Home | News | Contact | About\n" * 30, "BUY!! NOW!! " * 60, "All rights reserved.\n" + " ".join(f"w{i}," for i in range(99))]
    # Windows whose hashes agree in their upper 40 bits, and a text of two million characters.
    texts += ["w126615 x y . w355401 x y", " ".join(f"v{i % 250_000}" for i in range(300_000))]
    texts += [" ".join(rng.choice("a b c d | $$".split()) for _ in range(rng.randrange(90))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, None, "other") for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in clean_documents(df).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert rows[11].kept and "rights" not in rows[11].clean_text
    assert not any(rows[i].kept for i in (0, 1, 2, 9, 10))
    assert clean_documents(df.limit(0)).count() == 0


def sentences(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_language_on_held_out_rows(spark):
    rng = random.Random(2)
    kinds = {"aa": ["ba", "lo", "mi", "tan"], "bb": ["schu", "ör", "keit", "zen"], "cc": ["ção", "lhe", "não", "que"]}
    rows = [(i, sentences(rng, kinds[k], rng.randint(3, 40)), k, k) for i, k in enumerate(list(kinds) * 60)]
    rows += [(900, None, "aa", None), (901, "12 34 -- !", "aa", None), (902, "balo", None, None), (902, "balo", None, None)]
    df = spark.createDataFrame(rows, DOCS)
    model = fit_languages(df.filter("doc_id % 4 <> 1 or doc_id >= 900"))
    got = identify_languages(df, model, "doc_id", "lang").collect()
    held = [r for r in got if r.doc_id < 900 and r.doc_id % 4 == 1]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)
    assert {r.doc_id: (r.lang_pred, r.score) for r in got if r.doc_id in (900, 901)} == {900: ("und", 0.0), 901: ("und", 0.0)}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert identify_languages(df.limit(0), fit_languages(df.limit(0)), "doc_id").count() == 0


def test_quality_on_held_out_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(240):
        good = i % 4 != 0
        words = sentences(rng, ["ba", "lo", "mi", "tan"], rng.randint(5, 60))
        rows.append((i, words + "." if good else words.upper().replace(" ", "!! "), int(good)))
    df = spark.createDataFrame(rows + [(900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    got = score_quality(df, fit_quality(df, df.filter("doc_id % 5 <> 0")), "doc_id", "quality").collect()
    held = [r for r in got if r.doc_id % 5 == 0 and r.quality is not None and r.doc_id < 900]
    assert all((r.score >= 0.3) == bool(r.quality) for r in held) and len(held) > 40
    assert len(got) == 242 and all(0 <= r.score <= 1 for r in got)
    assert score_quality(df, fit_quality(df, df.limit(0)), "doc_id").count() == 242


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    rules = (Rule("block", "bad.example", "/"), Rule("allow", "good.example", "/"), Rule("block", "good.example", "/x/"))
    pages = [(1, "https://a.example/1", None), (2, "http://a.example/2?utm_source=feed", None), (3, "http://A.example/3#top", None),
             (4, None, None), (5, "no address", None), (6, "https://sub.bad.example/", None), (7, "https://good.example/x/1", None),
             (8, "https://notbad.example/", '<link rel="canonical" href="https://bad.example/8">'), (1, "https://a.example/1", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    links = spark.createDataFrame([("http://a.example/1/", "https://b.example/"), ("https://b.example/", "https://bad.example/1"),
                                   ("https://a.example/3", "https://bad.example/3"), ("https://good.example/3", "http://bad.example/3"),
                                   (None, "https://bad.example/9")], "source string, target string")
    got = judge_urls(df, links.unionByName(page_links(df)), rules).collect()
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert len(got) == len(pages)
    assert verdicts == {
        1: ("a.example", "/1", None, "block"), 2: ("a.example", "/2", None, "allow"), 3: ("a.example", "/3", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("sub.bad.example", "/", "bad.example/", "block"),
        7: ("good.example", "/x/1", "good.example/x/", "block"), 8: ("notbad.example", "/", None, "block")}
    assert judge_urls(df.limit(0), links.limit(0), rules).count() == 0


def test_links_resolve_like_in_a_browser(spark):
    bases = ["https://h.example", "https://h.example/", "https://h.example/a/b/c.html?x=1#top", "https://h.example/a/b/"]
    targets = ["next.html", "./n", "../n", "../../../n?q=../1", "/r/../s", "//other.example/p", "https://o.example/p", "?page=2", "#part", "d/e#f"]
    df = spark.createDataFrame([(b, t) for b in bases for t in targets], "base string, target string")
    for r in df.withColumn("got", resolve_link(F.col("base"), F.col("target"))).collect():
        want = urldefrag(urljoin(r.base, r.target))[0]
        assert urldefrag(r.got)[0].split("://")[1].rstrip("/") == want.split("://")[1].rstrip("/"), r
    odd = spark.createDataFrame([(None, "n"), ("no address", "n")], "base string, target string")
    assert odd.filter(resolve_link(F.col("base"), F.col("target")).isNotNull()).count() == 0


def test_a_block_reaches_an_alias_with_a_relative_link(spark):
    pages = [(1, "https://a.example/x/1", '<link rel="canonical" href="2">'), (2, "https://a.example/x/2", None), (3, "https://a.example/2", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = judge_urls(df, page_links(df), (Rule("block", "a.example", "/x/2"),)).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "allow"}
