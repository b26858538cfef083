"""Remove passages that occur anywhere else, found with suffix arrays of shards.

A passage is a string of ``PASSAGE`` bytes. Every passage has an anchor, the least of its short
strings by hash, and equal passages have equal anchors; so all passages around one anchor are kept together as
one piece of text, and pieces are dealt into shards by their anchor. Anchors that occur once need no look, and
equal pieces are one piece with a number of copies. The different pieces of an anchor go into the shard's
suffix array (see ``suffix_sort``): a passage that occurs again stands next to its equal there. An anchor
whose pieces would fill more than a shard has its passages dealt out one by one, by hashes of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.common import documents, materialize, mix, unique_documents
from velocast.llm.suffix_sort import sort_suffixes

PASSAGE = 200
ANCHOR = 32
HALF = (PASSAGE - ANCHOR + 1) // 2
#: Texts are read in parts of so many bytes, which overlap by a passage.
PART = 1 << 20
#: Bytes of pieces that are sorted together.
SHARD_BYTES = 8 << 20

_BYTES = np.random.default_rng(4).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: tuple[np.ndarray, np.ndarray] | None = None


def _powers() -> tuple[np.ndarray, np.ndarray]:
    global _POWERS
    if _POWERS is None:
        n = 2 * PART
        _POWERS = tuple(np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, b, np.uint64))))
                        for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _POWERS


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pieces(c: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of the texts whose bytes ``c`` holds one after the other, ``sizes`` bytes each.

    Returns for each piece its text's index, start in ``c``, number of passages, the place of its anchor
    in it, and the hashes of its anchor and of all its bytes. Each passage of a text is in one piece.
    """
    up, down = _powers()
    ends = np.cumsum(sizes)
    if len(c) < PASSAGE:
        return tuple(np.zeros(0, np.uint64 if k > 3 else np.int64) for k in range(6))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[c] * up[:len(c)])))
    short = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[:len(c) - ANCHOR + 1])
    at = np.arange(len(short), dtype=np.uint64)
    # The low bits hold the place, so of equal anchors in a passage the first one counts.
    low = np.uint64(2 * PART - 1)
    anchor = (_least((short & ~low) | at, PASSAGE - ANCHOR + 1) & low).astype(np.int64)
    of = np.searchsorted(ends, np.arange(0, len(anchor)), "right")
    inside = np.arange(len(anchor)) + PASSAGE <= ends[of]
    first = inside & np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (of[1:] != of[:-1])))
    start = np.flatnonzero(first)
    inside_before = np.concatenate(([0], np.cumsum(inside)))
    count = np.diff(inside_before[np.append(start, len(inside))])
    stop = start + count - 1 + PASSAGE
    whole = mix((total[stop] - total[start]) * down[start] + count.astype(np.uint64))
    return of[start], start, count, anchor[start] - start, short[anchor[start]], whole


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def cut(docs: DataFrame) -> DataFrame:
    """The pieces of each text of ``docs`` (doc_id, text): anchor, piece, doc_id, start, count and at."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "piece", "doc_id", "start", "count", "at"]

        def rows(ids: list, offsets: list, parts: list[bytes]) -> pa.RecordBatch:
            of, start, count, place, anchor, piece = pieces(np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts]))
            begin = np.cumsum([0] + [len(p) for p in parts])[of] if len(of) else of
            return pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64)), pa.array(np.array(ids, np.int64)[of]),
                pa.array(start - begin + np.array(offsets, np.int64)[of]), pa.array(count.astype(np.int32)), pa.array(place.astype(np.int32))], names)

        for batch in batches:
            ids, offsets, parts, held = [], [], [], 0
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                data = _bytes(text)
                for at in range(0, max(1, len(data) - PASSAGE + 1), PART - PASSAGE):
                    part = data[at:at + PART - 1]
                    if len(part) < PASSAGE:
                        continue
                    if held + len(part) >= PART:
                        yield rows(ids, offsets, parts)
                        ids, offsets, parts, held = [], [], [], 0
                    ids.append(i)
                    offsets.append(at)
                    parts.append(part)
                    held += len(part)
            if parts:
                yield rows(ids, offsets, parts)

    return docs.mapInArrow(run, "anchor long, piece long, doc_id long, start long, count int, at int")


def repeated_in_shard(texts: list[bytes]) -> list[np.ndarray]:
    """For each of ``texts``, which of its passages occur again in the shard."""
    c = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])
    # Ends of pieces are 1 and come before all bytes; 0 ends the whole.
    symbols = np.zeros(len(c) + 1, np.int32)
    symbols[:-1] = c
    symbols[:-1] += 2
    symbols[begin[1:] - 1] = 1
    order = sort_suffixes(symbols)
    room = np.repeat((begin[1:] - 1).astype(np.int32), np.diff(begin))
    room -= np.arange(len(c), dtype=np.int32)
    order = order[order < len(c)]
    order = order[room[order] >= PASSAGE]  # neighbours with an equal passage stay neighbours
    again = np.zeros(len(c), bool)
    same = np.ones(max(0, len(order) - 1), bool)
    words = np.lib.stride_tricks.as_strided(c, (max(0, len(c) - 7), 8), (1, 1))
    for first in range(0, len(same), 1 << 20):  # so many neighbours at a time, to bound memory
        alive = np.arange(first, min(first + (1 << 20), len(same)))
        for k in range(0, PASSAGE, 8):  # their common prefixes, eight bytes at a time
            differ = (words[order[alive] + k] != words[order[alive + 1] + k]).any(axis=1)
            same[alive[differ]] = False
            alive = alive[~differ]
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return [again[b:b + len(t) - PASSAGE + 1] for t, b in zip(texts, begin)]


def _spans(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last + 1 of each run of true flags."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return list(zip(edge[::2].tolist(), edge[1::2].tolist()))


def _shards(different: DataFrame) -> DataFrame:
    """Repeated passages of pieces (anchor, piece, copies, skip, data), as rows (anchor, piece, first, last)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def done() -> pa.RecordBatch:
            flags = repeated_in_shard([r["data"] for r in held])
            rows = [(r["anchor"], r["piece"], r["skip"] + a, r["skip"] + b) for r, f in zip(held, flags) if r["copies"] == 1
                    for a, b in _spans(f)]  # all passages of a piece with copies are repeated anyway
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)],
                                              ["anchor", "piece", "first", "last"])

        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                # A shard ends between two anchors only, since equal passages share theirs.
                if size >= SHARD_BYTES and row["anchor"] != held[-1]["anchor"]:
                    yield done()
                    held, size = [], 0
                held.append(row)
                size += len(row["data"])
        if held:
            yield done()

    return different.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "anchor long, piece long, first long, last long")


def _one_by_one(different: DataFrame) -> DataFrame:
    """The same as ``_shards``, for anchors with more pieces than fit a shard: equal passages meet by 128-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                data = part.column("data").to_pylist()
                count = np.array([len(d) - PASSAGE + 1 for d in data])
                hashes = b"".join(hashlib.blake2b(d[i:i + PASSAGE], digest_size=16).digest() for d, n in zip(data, count) for i in range(n))
                h = np.frombuffer(hashes, np.int64).reshape(-1, 2)
                of = pa.array(np.repeat(np.arange(len(data)), count))
                first = part.column("skip").to_numpy().repeat(count) + np.concatenate([np.arange(n) for n in count])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h[:, 0].copy()), pa.array(h[:, 1].copy()), *(part.column(c).take(of) for c in ("anchor", "piece", "copies")),
                     pa.array(first.astype(np.int64))], ["h", "k", "anchor", "piece", "copies", "first"])

    passages = materialize(different.mapInArrow(run, "h long, k long, anchor long, piece long, copies long, first long"), "passages")
    again = passages.groupBy("h", "k").agg(F.count("*").alias("n")).filter("n > 1").select("h", "k")
    found = passages.filter("copies = 1").join(again, ["h", "k"])
    # Neighbouring passages of a piece are one row.
    run_of = F.col("first") - F.row_number().over(Window.partitionBy("anchor", "piece").orderBy("first"))
    return found.select("anchor", "piece", "first", run_of.alias("run")).groupBy("anchor", "piece", "run").agg(
        F.min("first").alias("first"), (F.max("first") + 1).alias("last")).drop("run")


def _fetch(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of ``wanted`` pieces (anchor, piece, copies, doc_id, start, count, at) from their texts.

    ``left`` and ``right`` are hashes of the anchor with half a passage's other bytes before or after it, null
    where there are fewer.
    """
    listed = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "piece", "copies", "start", "count", "at")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist()):
                data = _bytes(text)
                found = [data[x["start"]:x["start"] + x["count"] - 1 + PASSAGE] for x in cuts]
                left = [d[x["at"] - HALF:x["at"] + ANCHOR] if x["at"] >= HALF else None for d, x in zip(found, cuts)]
                right = [d[x["at"]:x["at"] + ANCHOR + HALF] if x["at"] + ANCHOR + HALF <= len(d) else None
                         for d, x in zip(found, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in cuts], pa.int64()) for k in ("anchor", "piece", "copies", "at")]
                    + [pa.array(c, pa.binary()) for c in (found, left, right)],
                    ["anchor", "piece", "copies", "at", "data", "left", "right"])

    found = docs.join(listed, "doc_id").select("text", "cuts").mapInArrow(
        run, "anchor long, piece long, copies long, at long, data binary, left binary, right binary")
    return found.withColumns({c: F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(c), c)) for c in ("left", "right")})


def _comparable(found: DataFrame) -> DataFrame:
    """What may be repeated of the pieces ``found``, where their copies don't settle it.

    A passage has half of its bytes outside the anchor on one side of it, or more. So two pieces that
    share one agree in ``left`` or in ``right``; and where a side agrees with no other piece's, passages reach
    less than half into it, and the rest of it is cut off (``skip`` bytes at the start).
    """
    found = materialize(found, "different")
    sides = found.select("anchor", "piece", "copies", F.explode(F.array("left", "right")).alias("side")).filter("side is not null")
    shared = sides.groupBy("side").agg(F.count("*").alias("n"), F.min("copies").alias("fewest")).filter("n > 1 and fewest = 1")
    agreed = sides.join(shared, "side").groupBy("anchor", "piece").agg(F.collect_set("side").alias("agreed"))
    both = found.join(agreed, ["anchor", "piece"])
    left, right = (F.coalesce(F.array_contains("agreed", F.col(c)), F.lit(False)) for c in ("left", "right"))
    skip = F.when(left, 0).otherwise(F.greatest(F.col("at") - HALF, F.lit(0)))
    end = F.when(right, F.length("data")).otherwise(F.least(F.length("data"), F.col("at") + ANCHOR + HALF))
    both = both.withColumns({"skip": skip.cast("int"), "end": end.cast("int")}).filter(F.col("end") - F.col("skip") >= PASSAGE)
    return both.select("anchor", "piece", "copies", "skip",
                       F.substring("data", F.col("skip") + 1, F.col("end") - F.col("skip")).alias("data"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The repeated bytes of ``docs`` (doc_id, text; ids unique) as rows of doc_id and spans (first, last + 1)."""
    cuts = materialize(cut(docs), "pieces")
    anchors = cuts.groupBy("anchor").agg(F.count("*").alias("n"), F.min("piece").alias("p"), F.max("piece").alias("q"),
                                         F.sum(F.col("count") + PASSAGE - 1).alias("bytes"))
    # Written out first, like the tables below: Spark can only split a frequent key in a join that no aggregate feeds directly.
    again = materialize(anchors.filter("n > 1").select("anchor", (F.col("p") == F.col("q")).alias("equal"), "bytes"), "anchors")
    frequent = again.filter((F.col("bytes") > SHARD_BYTES) & ~F.col("equal")).select("anchor")
    shared = materialize(cuts.join(again.drop("bytes"), "anchor"), "shared")
    different = materialize(shared.filter("not equal").groupBy("anchor", "piece").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "count", "at")).alias("first")), "pieces-apart")
    open_ = _comparable(_fetch(docs, different.select("anchor", "piece", "copies", "first.*")))
    if frequent.isEmpty():
        found = _shards(open_)
    else:
        found = _shards(open_.join(frequent, "anchor", "left_anti")).unionByName(
            _one_by_one(open_.join(frequent, "anchor", "left_semi")))
    found = materialize(found, "found")
    copied = different.filter("copies > 1").select("anchor", "piece")
    end = F.col("start") + PASSAGE - 1
    whole = shared.filter("equal").select("doc_id", "start", "count").unionByName(
        shared.filter("not equal").join(copied, ["anchor", "piece"]).select("doc_id", "start", "count"))
    spans = whole.select("doc_id", F.col("start").alias("first"), (end + F.col("count")).alias("last")).unionByName(
        shared.filter("not equal").join(found, ["anchor", "piece"]).select(
            "doc_id", (F.col("start") + F.col("first")).alias("first"), (end + F.col("last")).alias("last")))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) each byte covered by a 200-byte string that occurs anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 of the bytes that remain, and
    kept_text: those bytes as text, without characters that a removal cut apart. All strings are judged on the
    input as it is. A null text is empty. Rows without a doc_id are left out; rows that
    repeat one count as one row, that with the greatest text.
    """
    texts = unique_documents(docs, "text")
    spans = repeated_spans(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for text, found in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    data = _bytes(text)
                    edges = np.zeros(len(data) + 1, np.int64)
                    if found:
                        np.add.at(edges, [x["first"] for x in found], 1)
                        np.add.at(edges, [x["last"] for x in found], -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if found else data
                    rows.append((len(data), int(gone.sum()), len(_spans(gone)), hashlib.sha256(kept).hexdigest(),
                                 text if not found else kept.decode("utf-8", "ignore")))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return texts.join(spans, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left once passages that occur elsewhere are removed."""
    return remove_repeats(documents(spark, data_dir)).drop("kept_text")
