"""Group near-duplicate texts with SuperMinHash signatures.

In each signature, an element ranks the places by a random permutation of its own, so its values in
the places depend on each other. That lowers the variance against independent hashes, and an element can stop
as soon as its next rank can't lower any place. Bands of the signature name candidates, which are
confirmed on their full sets of shingles, and union-find joins the confirmed links into groups. Most groups
come together around the centres of their buckets; then every other pair of a bucket that can be a link is
compared, where texts that share a template are told apart by their rarer shingles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.common import documents, hashed_words, likely_matches, materialize, mix, text_chunks
from velocast.llm.components import connected_components

SHINGLE_WORDS = 5
#: Least percentage of shared shingles of two linked texts.
MIN_PERCENT = 75
PLACES = 128
#: Two texts that share 75% agree in one of 32 bands of 4 places but for 5 pairs in a million.
BAND = 4
#: A pair whose signatures agree less than this is five standard deviations from a link.
MIN_AGREEMENT = 0.55
#: Once members have met the centres of their buckets, buckets of up to so many members are compared pair by pair, larger ones by their members' rarer shingles.
SMALL_BUCKET = 8
#: Shingles are counted by so many leading bits of their hashes, to tell rare ones from frequent ones.
CELL_BITS = 20

_STEPS = np.cumsum(np.full(PLACES, 0x9E3779B97F4A7C15, np.uint64))
_RANK = np.uint64(40)  # a place's value: the rank, then 40 random bits


def shingle_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """Each text's distinct runs of five words as sorted hashes, A-Z lower-cased.

    A text of fewer words has one run, all its words; one without words has none.
    """
    _, _, word, of = hashed_words(texts, lower=True)
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    factor = np.uint64(0xD6E8FEB86659FD93)
    runs = np.zeros(max(0, len(word) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS if len(runs) else 0):
        runs = runs * factor + word[k:k + len(runs)]
    runs, sets = mix(runs), []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
        else:
            short = np.uint64(b - a)
            for w in word[a:b]:
                short = mix(np.array([short]) * factor + w)[0]
            sets.append(np.array([short] if b > a else [], np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The SuperMinHash signature of each set: a row of ``PLACES`` values."""
    sizes = np.array([len(s) for s in sets])
    item = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    of = np.repeat(np.arange(len(sets)), sizes)
    values = np.full((len(sets), PLACES), np.iinfo(np.uint64).max)
    order = np.zeros((0, PLACES), np.uint8)
    for rank in range(PLACES):
        # A set is done when the greatest of its values is below all that this rank can give.
        open_ = (values.max(axis=1, initial=0) >= np.uint64(rank) << _RANK) & (sizes > 0)
        if not open_.any():
            break
        stay = open_[of]
        if not stay.all():
            item, of, order = item[stay], of[stay], order[stay] if rank > 0 and len(order) else order
        x = mix(item + _STEPS[rank])
        pick = rank + (x % np.uint64(PLACES - rank)).astype(np.int64)
        if rank == 0:
            place, first = pick, pick
        else:
            rows = np.arange(len(item))
            if rank == 1:  # most sets of many elements never need their permutations
                first = first[stay] if len(first) != len(item) else first
                order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(item), 1))
                order[rows, first] = 0
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        value = (np.uint64(rank) << _RANK) | (x >> np.uint64(24))
        np.minimum.at(values.reshape(-1), of * PLACES + place, value)
    return values


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id, signature and bands of each row of ``docs`` (doc_id, text).

    ``set_id`` is the same for equal sets, and null for an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, PLACES // BAND + 1, dtype=np.uint64))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_chunks(texts):
                sets = shingle_sets(texts[a:b])
                rows = mix(signatures(sets))
                bands = salt
                for k in range(BAND):
                    bands = mix(bands * np.uint64(0xD6E8FEB86659FD93) + rows[:, k::BAND])
                ids = [b"%016x%016x" % (int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))) if len(s) else None
                       for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([i and i.decode() for i in ids], pa.string()),
                    pa.array([r.tobytes() for r in (rows >> np.uint64(48)).astype(np.uint16)], pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id string, signature binary, bands array<long>")


def _agreeing(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b, sa, sb) whose signatures agree well enough for a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, PLACES) for c in ("sa", "sb"))
            yield batch.select(["a", "b"]).filter(pa.array((one == two).mean(axis=1) >= MIN_AGREEMENT))

    return pairs.mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, least: int = MIN_PERCENT) -> DataFrame:
    """a, b and likeness (the share of shingles in common) of ``pairs`` (a, b, ta, tb) of texts that are alike enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likeness, keep = [], []
            for i in range(0, batch.num_rows, 50):
                part = batch.slice(i, 50)
                for x, y in zip(shingle_sets(part.column("ta").to_pylist()), shingle_sets(part.column("tb").to_pylist())):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    both = len(x) + len(y) - shared
                    likeness.append(shared / max(1, both))
                    keep.append(both > 0 and 100 * shared >= least * both)
            out = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(likeness, pa.float64())], ["a", "b", "likeness"])
            yield out.filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long, likeness double")


def _forest(links: DataFrame) -> DataFrame:
    """Fewer links (a, b) with the same groups: each batch's links through union-find."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent: dict[int, int] = {}

            def root(x: int) -> int:
                while parent.setdefault(x, x) != x:
                    parent[x] = x = parent[parent[x]]
                return x

            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
            nodes = [x for x in parent if root(x) != x]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], ["a", "b"])

    return links.mapInArrow(run, "a long, b long")


def _with_centres(members: DataFrame) -> DataFrame:
    """Pairs of each bucket's members (key, id, weight, n) with its centre.

    The centre is the member with the fullest buckets, which stands in the middle of its copies.
    """
    centres = members.groupBy("key").agg(F.max(F.struct("weight", "id", "n")).alias("c"))
    pairs = members.join(centres, "key").filter(
        (F.col("id") != F.col("c.id")) & (100 * F.least("n", "c.n") >= MIN_PERCENT * F.greatest("n", "c.n")))
    return pairs.select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct()


def _pivots(links: DataFrame) -> DataFrame:
    """The text with most links that each linked one is linked to itself, as (id, pivot, away).

    ``away`` is the share of shingles that are not in common, which is a distance: it obeys the triangle inequality.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("pivot"), "likeness").unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("pivot"), "likeness"))
    degree = both.groupBy("id").agg(F.count("*").alias("links"))
    best = both.join(degree.withColumnRenamed("id", "pivot"), "pivot").groupBy("id").agg(
        F.max(F.struct("links", "likeness", "pivot")).alias("p"))
    own = (F.col("links") > F.col("p.links")) | ((F.col("links") == F.col("p.links")) & (F.col("id") > F.col("p.pivot")))
    return best.join(degree, "id").select("id", F.when(own, F.col("id")).otherwise(F.col("p.pivot")).alias("pivot"),
                                          F.when(own, 0.0).otherwise(1 - F.col("p.likeness")).alias("away"))


def _with_each_other(members: DataFrame) -> DataFrame:
    """Pairs of a bucket's members (key, id, n, comp) that aren't in one group already."""
    one, two = (members.select("key", *(F.col(c).alias(c + k) for c in ("id", "n", "comp"))) for k in "12")
    pairs = one.join(two, "key").filter(
        "id1 < id2 and comp1 <> comp2" f" and 100 * least(n1, n2) >= {MIN_PERCENT} * greatest(n1, n2)")
    return pairs.select(F.col("id1").alias("a"), F.col("id2").alias("b"))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of ``texts`` fall into each cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            part = batch.column("text").to_pylist()
            for a, b in text_chunks(part):
                n += np.bincount(_cells(np.concatenate(shingle_sets(part[a:b]))), minlength=len(n))
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(n[at])], ["cell", "n"])

    found = texts.select("text").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[found["cell"].to_numpy(np.int64)] = found["n"]
    return counts


def _rarer_shingles(texts: DataFrame) -> DataFrame:
    """The rarer shingles of ``texts`` (id, comp, text) as rows (shingle, id, comp, n, reach).

    All texts rank their n shingles in one order, from rare to frequent. If a shingle is the first that two texts
    share, they share no more than either has from there on. ``reach`` is the size of the largest text that can
    still be linked then; shingles that leave too few for any link have no row.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("text").to_pylist()
            for a, b in text_chunks(part):
                sets = shingle_sets(part[a:b])
                sizes = np.array([len(s) for s in sets])
                first = sizes * (100 - MIN_PERCENT) // 100 + 1
                rare = [s[np.argsort(counts.value[_cells(s)], kind="stable")[:k]] for s, k in zip(sets, first)]
                of = np.repeat(np.arange(len(sets)), first)
                left = sizes[of] - np.concatenate([np.arange(k) for k in first])
                ids = pa.array(of + a)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(rare).view(np.int64)), batch.column("id").take(ids), batch.column("comp").take(ids),
                    pa.array(sizes[of]), pa.array((100 + MIN_PERCENT) * left // MIN_PERCENT - sizes[of])],
                    ["shingle", "id", "comp", "n", "reach"])

    return texts.select("id", "comp", "text").mapInArrow(run, "shingle long, id long, comp long, n long, reach long")


def _with_rare_shingles(some: DataFrame, texts: DataFrame, pivots: DataFrame) -> DataFrame:
    """Pairs of ``some`` (id, comp) of the ``texts`` (id, text) that can be links by their rarer shingles and aren't in one group already.

    Texts around the same pivot are paired as one first. Their members meet only if the pivots are as near to
    each other as a link between members allows, so large groups that share a passage never do.
    """
    rare = materialize(_rarer_shingles(texts.join(some, "id")), "rarer-shingles")
    # The smaller text of a link reaches its own size at least.
    mixed = rare.groupBy("shingle").agg(F.min("comp").alias("low"), F.max("comp").alias("high"), F.max(F.col("reach") - F.col("n")).alias("spare"))
    rare = rare.join(mixed.filter("low <> high and spare >= 0").select("shingle"), "shingle").join(pivots, "id", "left").select(
        "shingle", "id", "comp", "n", "reach", F.coalesce("pivot", "id").alias("pivot"), F.coalesce("away", F.lit(0.0)).alias("away"))
    rare = materialize(rare, "shared-shingles")
    groups = rare.groupBy("shingle", "pivot").agg(
        F.min("comp").alias("comp"), F.min("n").alias("low"), F.max("n").alias("high"), F.max("reach").alias("reach"), F.max("away").alias("away"))
    one, two = (groups.select("shingle", *(F.col(c).alias(c + k) for c in groups.columns if c != "shingle")) for k in "12")
    near = one.join(two, "shingle").filter(
        "pivot1 < pivot2 and comp1 <> comp2 and low1 <= reach2 and low2 <= reach1"
        f" and 100 * high1 >= {MIN_PERCENT} * low2 and 100 * high2 >= {MIN_PERCENT} * low1")
    meeting = materialize(near.select("shingle", "pivot1", "pivot2", "away1", F.col("away2").alias("most_away2"), F.col("low2").alias("least_n2"),
                                      F.col("reach2").alias("most_reach2")), "meeting-groups")
    near = materialize(meeting.groupBy("pivot1", "pivot2").agg(F.max(F.col("away1") + F.col("most_away2")).alias("spread")), "pivot-pairs")
    apart = _confirmed(near.filter("spread > 0").select(F.col("pivot1").alias("a"), F.col("pivot2").alias("b")).join(
        texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b"), 0)
    allowed = near.join(apart, (F.col("pivot1") == F.col("a")) & (F.col("pivot2") == F.col("b")), "left").select(
        "pivot1", "pivot2", "spread", (F.coalesce(1 - F.col("likeness"), F.lit(0.0)) - (1 - MIN_PERCENT / 100) - 1e-9).alias("least"))
    allowed = materialize(allowed.filter("spread >= least"), "near-pivots")
    one, two = (rare.select("shingle", *(F.col(c).alias(c + k) for c in ("id", "pivot", "n", "reach", "away"))) for k in "12")
    # Only members that have the shingle at which their groups meet. Those of the first group that are too near to
    # its pivot, too small or too large for all members of the second go before they meet any.
    able = meeting.drop("away1").join(allowed, ["pivot1", "pivot2"]).join(one, ["shingle", "pivot1"]).filter(
        "n1 <= most_reach2 and least_n2 <= reach1 and away1 + most_away2 >= least")
    pairs = able.join(two, ["shingle", "pivot2"]).filter("n1 <= reach2 and n2 <= reach1 and away1 + away2 >= least")
    return pairs.select(F.least("id1", "id2").alias("a"), F.greatest("id1", "id2").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose texts share 75% of their runs of five words or more.

    Returns doc_id, n_shingles, component_id (the least doc_id that links lead to) and kept (doc_id is
    component_id) for each row with a doc_id. Null texts and texts without words link to nothing; of a repeated
    doc_id with different texts, the first set found stands for the id. Equal sets are one candidate, whatever
    their number. A bucket's members are compared with its centre first, and then only with members that this
    left in other groups, so work doesn't grow with the square of a group.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    sketches = materialize(sketch(docs), "sketches")
    sets = sketches.filter("set_id is not null")
    first = materialize(sets.groupBy("set_id").agg(F.min("doc_id").alias("id")), "different-sets")
    one = sets.join(first.withColumnRenamed("set_id", "s"), (F.col("set_id") == F.col("s")) & (F.col("doc_id") == F.col("id")))
    keyed = one.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("key"))
    full = keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    members = materialize(likely_matches(keyed, "key", full.select("key")).join(full, "key").distinct(), "buckets")
    weight = members.groupBy("id").agg(F.sum("members").alias("weight"))
    marks = likely_matches(sets.select(F.col("doc_id").alias("id"), "signature"), "id", members.select("id"))
    marks = materialize(marks.join(weight, "id").dropDuplicates(["id"]), "candidates")
    members = members.join(marks.select("id", "weight"), "id")
    texts = likely_matches(docs, "doc_id", marks.select("id"))
    texts = materialize(texts.join(marks.select("id"), F.col("doc_id") == F.col("id")).groupBy("id").agg(
        F.max("text").alias("text")), "candidate-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        sign = marks.select("id", "signature")
        near = _agreeing(pairs.join(sign.toDF("a", "sa"), "a").join(sign.toDF("b", "sb"), "b"))
        return materialize(_confirmed(near.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")), "links")

    tried = materialize(_with_centres(members), "pairs")
    links = linked(tried)
    comps = materialize(connected_components(_forest(links.select("a", "b"))), "groups")
    now = members.join(comps, F.col("id") == F.col("node"), "left").select(
        "key", "id", "n", "members", F.coalesce("component", "id").alias("comp"))
    mixed = now.groupBy("key").agg(F.min("comp").alias("low"), F.max("comp").alias("high")).filter("low <> high").select("key")
    now = materialize(now.join(mixed, "key"), "mixed-buckets")
    pairs = _with_each_other(now.filter(F.col("members") <= SMALL_BUCKET))
    large = now.filter(F.col("members") > SMALL_BUCKET).select("id", "comp").distinct()
    if not large.isEmpty():
        pairs = pairs.unionByName(_with_rare_shingles(large, texts, _pivots(links)))
    more = linked(materialize(pairs.distinct().join(tried, ["a", "b"], "left_anti"), "pairs"))
    group = comps.select("node", "component")
    for end in "ab":  # links between groups join whole groups
        more = more.join(group.toDF(end, "g"), end, "left").withColumn(end, F.coalesce("g", end)).drop("g")
    joined = connected_components(more.select("a", "b")).toDF("component", "whole")
    every = comps.join(joined, "component", "full").select(F.coalesce("node", "component").alias("node"), F.coalesce("whole", "component").alias("whole"))
    groups = first.select("set_id", "id").join(every, F.col("id") == F.col("node"), "left").select(
        F.col("set_id").alias("s"), F.coalesce("whole", "id").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles", "set_id").join(groups, F.col("set_id") == F.col("s"), "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one of them to keep."""
    return group_near_duplicates(documents(spark, data_dir))
