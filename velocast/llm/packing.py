"""Pack tokenized documents into training sequences that keep the sources' proportions.

Documents wait in a queue for each source. Deficit round-robin fills one window of sequences after
the other: on its turn a queue is owed its share of the window's tokens, gives the whole ones and
carries the fraction on as a deficit. What the queues up to some place have given after N tokens is
N times their share, rounded down, so the deficits before any window follow from its number alone.
Every task can therefore cut its own documents without waiting for the windows before.
"""

from __future__ import annotations

import os
from base64 import b64decode
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.common import documents, materialize, text_chunks

SEQUENCE_TOKENS = 2048
#: Sequences of a window: as many as a training step may take, so that each step sees the whole mixture
#: and a document is seldom cut where its source's share of a window ends.
WINDOW_SEQUENCES = 64
#: The id that ends a document.
END_ID = 1
#: How the byte-level vocabulary splits text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenize(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, source, part, ahead, n and ids of each row of ``docs`` (doc_id, text, source).

    ``ids`` holds a document's ids, END_ID last, as little-endian integers of 32 bits; a null text counts as
    empty. ``rank_file`` lists the vocabulary's byte strings by rank. ``part`` is the task that read the
    row, and ``ahead`` counts the tokens of its source that this task had read before.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tiktoken import Encoding

        with open(SparkFiles.get(name), "rb") as file:
            ranks = {b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        encoding = Encoding(name, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        part, read = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_chunks(texts):
                ids = [np.array([*encoding.encode_ordinary(t or ""), END_ID], "<u4") for t in texts[a:b]]
                ahead = []
                for source, i in zip(batch.column("source").slice(a, b - a).to_pylist(), ids):
                    ahead.append(read[source])
                    read[source] += len(i)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(a, b - a), batch.column("source").slice(a, b - a),
                    pa.array([part] * (b - a), pa.int32()), pa.array(ahead, pa.int64()),
                    pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["doc_id", "source", "part", "ahead", "n", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string")).mapInArrow(
        run, "doc_id long, source string, part int, ahead long, n long, ids binary")


class Mixture:
    """Where the tokens of each queue go, for queues of ``sizes`` tokens."""

    def __init__(self, sizes: list[int], sequence: int = SEQUENCE_TOKENS, window: int = SEQUENCE_TOKENS * WINDOW_SEQUENCES) -> None:
        self.sequence, self.window = sequence, window
        self.bounds = [0]
        for size in sizes:
            self.bounds.append(self.bounds[-1] + size)
        self.total = self.bounds[-1]
        # What is left over makes sequences of falling powers of two, which need no padding.
        rest = self.total % sequence
        self.tail = [self.total - rest]
        for k in reversed(range(rest.bit_length())):
            if rest >> k & 1:
                self.tail.append(self.tail[-1] + (1 << k))

    def given(self, queue: int, tokens: int) -> int:
        """How many of the first ``tokens`` tokens come from the queues before ``queue``."""
        return tokens * self.bounds[queue] // self.total

    def pieces(self, queue: int, at: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of each piece of ``n`` tokens that begin at place ``at`` of a queue."""
        size = self.bounds[queue + 1] - self.bounds[queue]
        number = at * self.total // size // self.window
        start = 0
        while start < n:
            low, high = min(number * self.window, self.total), min((number + 1) * self.window, self.total)
            before, after = self.given(queue, low), self.given(queue, high)
            first, last = self.given(queue + 1, low) - before, self.given(queue + 1, high) - after
            if not first <= at + start < last:  # the estimate is a window off at most, and then the next one is due
                number += 1 if at + start >= last else -1
                continue
            place = low + after - before + at + start - first
            if place < self.tail[0]:
                sequence, offset = divmod(place, self.sequence)
                room = self.sequence - offset
            else:
                k = bisect_right(self.tail, place) - 1
                sequence, offset, room = self.tail[0] // self.sequence + k, place - self.tail[k], self.tail[k + 1] - place
            length = min(n - start, last - at - start, room)
            yield start, length, sequence, offset
            start += length


def _queues(tokens: DataFrame, window: int) -> tuple[DataFrame, list[int]]:
    """The queue of each (part, source) and its first place there, and the queues' sizes.

    A source that can't give a token to every window waits in the first queue together with the largest
    source, so there are no more queues than tokens in a window.
    """
    spark = tokens.sparkSession
    sizes = materialize(tokens.groupBy("part", "source").agg(F.sum("n").alias("n")), "source-tokens")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    large = sizes.groupBy("source").agg(F.sum("n").cast("decimal(38,0)").alias("n")).filter(F.col("n") * window >= total)
    names = [r["source"] for r in large.orderBy(F.desc("n"), "source").collect()]
    queue = spark.createDataFrame([(s, i) for i, s in enumerate(names)], "name string, queue int")
    sizes = sizes.join(queue, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "part", "source", F.coalesce("queue", F.lit(0)).alias("queue"), "n")
    parts = sizes.groupBy("queue", "part").agg(F.sum("n").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    inside = Window.partitionBy("queue", "part").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.withColumn("within", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(parts, ["queue", "part"])
    places = places.select("part", "source", "queue", (F.col("before") + F.col("within")).alias("first"))
    found = {r["queue"]: r["n"] for r in parts.groupBy("queue").agg(F.sum("tokens").alias("n")).collect()}
    return materialize(places, "queue-places"), [found[k] for k in sorted(found)]


def pack_documents(docs: DataFrame, rank_file: str, sequence: int = SEQUENCE_TOKENS,
                   window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """Pack all ``docs`` (doc_id, text, source) into sequences of ``sequence`` tokens.

    Returns a row for each piece: doc_id, source, start (its document's ids before it), length, doc_tokens,
    sequence_id, offset (its place in the sequence) and ids (see ``tokenize``). Each id lies in one piece. In every
    window of ``window_sequences`` sequences each source has its share of all tokens, but for less than one
    token. To train on other proportions, mix the documents first. Only the last few sequences are shorter:
    their lengths are powers of two, so none needs padding. A null source is a source of its own; an empty
    or null text is one END_ID; repeated rows are packed as often as they come; no rows give no pieces.
    """
    tokens = materialize(tokenize(docs, rank_file), "tokens")
    places, sizes = _queues(tokens, sequence * window_sequences)
    mixture = Mixture(sizes, sequence, sequence * window_sequences)
    rows = tokens.alias("t").join(places.alias("p"), (F.col("t.part") == F.col("p.part"))
                                  & F.col("t.source").eqNullSafe(F.col("p.source")))
    rows = rows.select("doc_id", "t.source", "queue", (F.col("first") + F.col("ahead")).alias("at"), "n", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, ids = [], [], []
            for i, (queue, at, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("queue", "at", "n")))):
                data = batch.column("ids")[i].as_buffer()
                for piece in mixture.pieces(queue, at, n):
                    rows.append(i)
                    pieces.append((*piece, n))
                    ids.append(data[4 * piece[0]:4 * (piece[0] + piece[1])])
            of, columns = pa.array(rows, pa.int32()), np.array(pieces, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("source").take(of), *map(pa.array, columns[[0, 1, 4, 2, 3]]),
                 pa.array(map(bytes, ids), pa.binary())],
                ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return rows.mapInArrow(cut, "doc_id long, source string, start long, length long, doc_tokens long, "
                                "sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Where each part of each document lies in the packed sequences, with a checksum of its ids."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(documents(spark, data_dir), rank_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
