"""Helpers shared by the text operators: words, scratch tables and document columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.session import scratch_path
from velocast.sources.tables import read_table

#: A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Characters of text that numpy steps work on at a time, to bound a task's memory.
CHUNK_CHARS = 300_000

#: Rows of 64 bits in the filter before a join: about 20 MB in memory when all are in use.
FILTER_WORDS = 1 << 19


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source and n_chars."""
    return read_table(spark, data_dir, "documents")


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a re-run of
    every step before, and readers of the table see one and the same result.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def likely_matches(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose whole number ``column`` occurs in the one column of ``keys``, and a few others.

    Put before a join with ``keys``, it keeps most rows without a match out of the shuffle. The keys' hashes are
    marked in a table of ``FILTER_WORDS`` rows at most, whatever the number of keys, so it can be broadcast. With far
    more keys than bits, most rows pass.
    """
    def place(value: Column) -> tuple[Column, Column]:
        h = F.xxhash64(value.cast("long"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 58).cast("int"))
        return h.bitwiseAND(F.lit(FILTER_WORDS - 1)), bit

    word, bit = place(F.col(keys.columns[0]))
    marked = keys.groupBy(word.alias("filter_word")).agg(F.bit_or(bit).alias("filter_bits"))
    word, bit = place(rows[column])
    return rows.join(F.broadcast(marked), (word == marked["filter_word"]) & (bit.bitwiseAND(marked["filter_bits"]) != 0), "left_semi")


def text_chunks(texts: Sequence[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``limit`` characters together, one row at least."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if held and held + n > limit:
            yield start, i
            start, held = i, 0
        held += n + 1
    if start < len(texts):
        yield start, len(texts)


_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that every bit depends on all of them."""
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(29)


def hashed_words(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts`` as numbers, worked out for all texts together.

    Returns the texts' UTF-8 bytes (each text followed by a line end), the start of each word in them,
    each word's 64-bit hash and its text's index. ``lower`` turns A-Z into a-z first.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    c = np.frombuffer(b"".join(data), np.uint8)
    if lower:
        c = np.where((c >= 65) & (c <= 90), c + 32, c).astype(np.uint8)
    value = _BYTE_VALUES[c]
    inside = value != 0
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    if not len(starts):
        return c, starts, np.zeros(0, np.uint64), starts
    since = np.zeros(len(c), np.int64)
    since[starts] = np.diff(starts, prepend=0)
    since = np.arange(len(c)) - np.cumsum(since)
    since[:starts[0]] = 0
    power = np.cumprod(np.full(int(since.max()) + 1, _FACTOR))
    of = np.searchsorted(np.cumsum([len(d) for d in data]), starts, "right")
    return c, starts, mix(np.add.reduceat(value * power[since], starts)), of


def unique_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """doc_id (long) and ``columns`` of ``docs``, with each doc_id once and none null.

    Of rows that repeat a doc_id the greatest counts. Only ids are counted to see whether there are any,
    so a table without them, the normal case, is neither shuffled nor copied.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), *columns)
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = F.max(F.struct(*columns)).alias("row")
    return materialize(docs.groupBy("doc_id").agg(row).select("doc_id", "row.*"), "unique-documents")
