"""Line-first cleaning: drop lines that fail a rule, then texts that lose too much.

Rules look at one line at a time: how it is punctuated, whether it is a menu, and whether
it is a stock phrase found on any site. A text is rejected when too few of its words are on
lines that pass, or when its overall counts already fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.common import WORD, documents, words

SYMBOLS = "#*$%&|<>"
#: Doubled marks, which prose does not use.
ODD_MARKS = ("!!", "??", "##", "**", "$$", "%%", "&&", "==", "~~")
#: Marks between the items of a menu.
SEPARATORS = ("|", " > ", " / ")
#: Phrases of notices, as lower-case patterns.
BOILERPLATE = (r"(?i)all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)"
               r"|enable javascript|^licensed under|^released under|^this work is licensed|^copyright\b|©")

#: Longest line that can be a notice; a longer one only mentions its subject.
MAX_NOTICE_WORDS = 30

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Most marks or separators on a line, for each word on it.
MAX_MARKS_PER_WORD = 0.2
#: A line of so many words must have a comma, full stop or the like.
LONG_LINE_WORDS = 60
#: Least share of a text's characters that must be on lines that pass.
MIN_KEPT_SHARE = 0.7


def _count(text: Column, marks: tuple[str, ...] | str) -> Column:
    """How often the ASCII ``marks`` occur in ``text`` (each counted without overlaps)."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(m), F.lit("")))) / len(m)
               for m in marks)


def line_fault(line: Column) -> Column:
    """The first rule that ``line`` fails: boilerplate, navigation or punctuation; else null."""
    n = _count(line, " ") + 1
    return (F.when((n <= MAX_NOTICE_WORDS) & line.rlike(BOILERPLATE), "boilerplate")
            .when(_count(line, SEPARATORS) > MAX_MARKS_PER_WORD * n, "navigation")
            .when(_count(line, ODD_MARKS) > MAX_MARKS_PER_WORD * n, "punctuation")
            .when((n >= LONG_LINE_WORDS) & ~line.rlike(r"[.,;:!?…。、]"), "punctuation"))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _from(items: Column, start: int) -> Column:
    """``items`` from position ``start`` (from 1) on."""
    return F.slice(items, F.lit(start), F.size(items))


def _neighbours(items: Column, use) -> Column:
    """``use`` of each item and the next one; the last item has none."""
    return F.zip_with(F.slice(items, F.lit(1), F.greatest(F.size(items) - 1, F.lit(0))), _from(items, 2), use)


def repeated_window_words(terms: Column) -> Column:
    """Words of ``terms`` in a run of three words that occurs twice or more in it.

    Windows are sorted by their 64-bit hash, each with its position, which brings equal ones
    together. The words that repeated windows cover are three for each, less what a window
    shares with the next one.
    """
    def twins(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        same = _with(placed, lambda p: _neighbours(p, lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"]))))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))

    def covered(at: Column) -> Column:
        shared = _neighbours(at, lambda a, b: F.greatest(3 - (b - a), F.lit(0)))
        return 3 * F.size(at) - F.aggregate(shared, F.lit(0).cast("bigint"), lambda total, n: total + n)

    pairs = _with(F.transform(terms, lambda w: F.xxhash64(w)),
                  lambda h: F.struct(h.alias("h"), _neighbours(h, lambda a, b: F.xxhash64(a, b)).alias("ab")))
    windows = _with(pairs, lambda p: F.zip_with(
        F.slice(p["ab"], F.lit(1), F.greatest(F.size(p["h"]) - 2, F.lit(0))), _from(p["h"], 3),
        lambda ab, c: F.xxhash64(ab, c)))
    return _with(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _with(twins(h), covered))
                 .otherwise(F.lit(0).cast("bigint")))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Judge ``docs`` (doc_id, text) line by line.

    Returns a row for each row of ``docs``: doc_id; n_words, word_chars, n_symbols, n_dup_lines
    and n_repeat_words; base_failed (under 50 words, or over half of them in repeated runs);
    kept_chars, the characters on lines that pass; clean_text, those lines; and kept. A null text
    counts as empty: it has no words and is not kept.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.withColumns({"terms": words(F.col("text")), "lines": F.split("text", "\n")})
    real = F.filter("lines", lambda line: line.rlike(WORD))
    passed = F.filter("lines", lambda line: line_fault(line).isNull())
    rows = rows.select(
        "doc_id", F.size("terms").cast("long").alias("n_words"),
        F.length(F.array_join("terms", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        _with(real, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("terms")).alias("n_repeat_words"),
        F.length("text").cast("long").alias("n_chars"), F.array_join(passed, "\n").alias("clean_text"))
    rows = rows.withColumns({
        "kept_chars": F.length("clean_text").cast("long"),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))})
    return rows.withColumn("kept", ~F.col("base_failed")
                           & (F.col("kept_chars") >= MIN_KEPT_SHARE * F.col("n_chars"))).drop("n_chars")


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents keep enough of their text after line-by-line cleaning, with their counts."""
    return clean_documents(documents(spark, data_dir)).drop("clean_text")
