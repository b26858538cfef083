"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius.

A text's terms are its pairs of adjacent words. Each occurrence of a term votes on the 64
bits of the fingerprint by its hash, so a frequent term has more weight, and texts that share
most terms agree in most bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.common import documents, materialize, words

BITS = 64
#: Two bits are counted in one number, each in 32 bits: enough for 4 billion terms a text.
_PAIR = (1 << 32) + 1
RADIUS = 3


def term_hashes(text: Column) -> Column:
    """A 64-bit hash of each word and the word after it; none for a text without words."""
    def pairs(h: Column) -> Column:
        return F.zip_with(h, F.slice(h, 2, (1 << 31) - 1), lambda a, b: F.xxhash64(a, b))

    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    return F.element_at(F.transform(F.array(hashes), pairs), 1)


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and fingerprint (long) of ``texts`` (keys, text), one row for each key.

    Texts without words, and null ones, have fingerprint 0. Votes are summed before the
    shuffle, so each text sends one row of 32 numbers and not its terms.
    """
    terms = texts.select(*keys, F.explode_outer(term_hashes(F.col("text"))).alias("h"))
    votes = [F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(_PAIR))).alias(f"v{j}") for j in range(BITS // 2)]
    counted = terms.groupBy(*keys).agg(F.count("h").alias("n"), *votes)
    bits = F.lit(0).cast("long")
    for j in range(BITS // 2):
        low, high = F.col(f"v{j}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"v{j}", 32)
        for count, bit in ((low, j), (high, j + 32)):
            bits = bits.bitwiseOR(F.when(2 * count > F.col("n"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(0))
    return counted.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits that two fingerprints have in common."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / float(BITS)


def block_count(n_prints: int, radius: int = RADIUS) -> int:
    """Into how many blocks to cut fingerprints to search ``n_prints`` of them.

    More blocks make longer keys and more tables. The fewest are taken, two more than ``radius`` at least, whose
    keys have as many values as there are fingerprints: then a query meets about one other by chance in a table.
    """
    blocks = radius + 2
    while blocks < BITS and 1 << (BITS * (blocks - radius) // blocks) < n_prints:
        blocks += 1
    return blocks


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS, blocks: int | None = None) -> DataFrame:
    """All fingerprints of ``prints`` within ``radius`` bits of each one of ``queries``.

    Both have a column fingerprint; returns query, found and distance, each pair once. Bits that
    differ fall into ``radius`` blocks at most, so the other blocks agree in one of the tables
    made for each choice of blocks; the blocks left over are the table's join key. Without
    ``blocks``, the number of ``prints`` decides (see ``block_count``); the result is the same.
    """
    blocks = blocks or block_count(prints.count(), radius)
    width = -(-BITS // blocks)

    def keyed(df: DataFrame, name: str) -> DataFrame:
        tables = []
        for chosen in combinations(range(blocks), blocks - radius):
            mask = sum(((1 << width) - 1) << (b * width) for b in chosen) & ((1 << BITS) - 1)
            mask -= (1 << BITS) if mask >> (BITS - 1) else 0
            tables.append(F.struct(F.lit(len(tables)).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("k")))
        return df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.inline(F.array(*tables)))

    pairs = keyed(queries, "query").join(keyed(prints, "found"), ["t", "k"])
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return pairs.select("query", "found", distance.alias("distance")).filter(F.col("distance") <= radius).distinct()


def neighbours(ids: DataFrame) -> DataFrame:
    """The rows next to each row of ``ids`` (doc_id, n) in the order of falling doc_id.

    Returns doc_id, next_id, last_id and last_n; after the last row comes the first again. The order is
    worked out within ranges of ids; only each range's first and last row meet in one place.
    """
    ranged = materialize(ids.repartitionByRange(F.col("doc_id").desc())
                         .withColumn("part", F.spark_partition_id()), "ids")
    row = F.struct("doc_id", "n")
    order = Window.partitionBy("part").orderBy(F.col("doc_id").desc())
    inner = ranged.withColumns({"next": F.lead("doc_id").over(order), "last": F.lag(row).over(order)})
    ends = ranged.groupBy("part").agg(F.max("doc_id").alias("first_id"), F.min(row).alias("end"))
    parts, ring = Window.orderBy("part"), Window.partitionBy(F.lit(0))
    ends = ends.select("part", F.coalesce(F.lead("first_id").over(parts), F.max("first_id").over(ring)).alias("after"),
                       F.coalesce(F.lag("end").over(parts), F.min("end").over(ring)).alias("before"))
    last = F.coalesce("last", "before")
    return inner.join(ends, "part").select("doc_id", F.coalesce("next", "after").alias("next_id"),
                                           last["doc_id"].alias("last_id"), last["n"].alias("last_n"))


def edited_texts(docs: DataFrame) -> DataFrame:
    """Each text of ``docs`` (doc_id, text) beside an edited one: doc_id, next_id, text and edited.

    The last third of a text's characters gives way to as many from the start of the next document.
    """
    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lengths = texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))
    # Of rows that repeat a doc_id the longest text counts, then the greatest.
    texts = texts.groupBy("doc_id").agg(F.max(F.struct(F.length("text").alias("n"), "text")).alias("row"))
    placed = texts.join(neighbours(lengths), "doc_id").select("doc_id", "row.*", "next_id", "last_id", "last_n")
    heads = placed.select(F.col("last_id").alias("doc_id"),
                          F.substring("text", F.lit(1), F.floor(F.col("last_n") / 3).cast("int")).alias("head"))
    body = F.substring("text", F.lit(1), F.col("n") - F.floor(F.col("n") / 3).cast("int"))
    return placed.join(heads, "doc_id").select("doc_id", "next_id", "text", F.concat(body, "head").alias("edited"))


def edited_fingerprints(docs: DataFrame, every: int = 50) -> DataFrame:
    """Fingerprint ``docs`` (doc_id, text) and their edited texts (see ``edited_texts``).

    Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint (16 hex digits), near_edited and
    near_next (shares of equal bits with the edited text and the next document), and n_near: for doc_ids
    that ``every`` divides, how many documents lie within 3 bits, itself included, else null. A null text
    is empty. Rows without a doc_id are left out, and a repeated doc_id gives one row.
    """
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("text").alias("text")),
                    F.struct(F.lit(1).alias("side"), F.col("edited").alias("text")))
    both = edited_texts(docs).select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.inline(sides))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    prints = materialize(fingerprints(both, *keys, "side").groupBy(*keys).agg(
        F.max(F.when(F.col("side") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("side") == 1, F.col("fingerprint"))).alias("edited_fingerprint")), "fingerprints")
    copies = prints.groupBy(F.col("fingerprint").alias("found")).agg(F.count("*").alias("n"))
    near = within_radius(prints.filter(F.col("doc_id") % every == 0), prints).join(copies, "found").groupBy(
        F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n_near"))
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    out = prints.join(following, "next_id").join(near, "fingerprint", "left")
    return out.select(
        "doc_id", "n_chars", "edited_sha256",
        *(F.lower(F.lpad(F.hex(c), 16, "0")).alias(c) for c in ("fingerprint", "edited_fingerprint")),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.when(F.col("doc_id") % every == 0, F.col("n_near")).alias("n_near"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edited text from another one."""
    return edited_fingerprints(documents(spark, data_dir))
