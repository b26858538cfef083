"""Mix sources of text to target weights by Pareto order sampling.

Every source gets a target number of words, which its documents share by their own weights. A
document's share over its size is its expected number of copies: the whole part is certain, and
the rest is an inclusion probability. Documents are ranked by their random odds divided
by their inclusion odds, and each source takes from the front of that order until its
remaining words are reached, so the sample's size is fixed and not left to chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.common import documents, materialize, words

#: Weights given to the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: A source gives at most so many times its own size.
MAX_REPEATS = 3
#: Ranks are first counted in so many steps a source; only one step needs sorting.
RANK_STEPS = 4096


def fill_up(parts: DataFrame, amount: str, max_repeats: float, *within: str) -> DataFrame:
    """Share ``amount`` among the rows of ``parts`` (size, weight) of a group ``within``, as column target.

    Shares go by weight, but none exceeds ``max_repeats`` times its row's size; what is over goes to the
    other rows by weight until none is above. Rows fill up in the order of size over weight, so
    one ordered pass over the group finds the level that the rest share. A null or zero weight gives 0.
    """
    limit = F.col("size") * F.lit(float(max_repeats))
    group = Window.partitionBy(*(within or [F.lit(0)]))
    fill = group.orderBy(F.try_divide(limit, "weight").asc_nulls_last(), "size", "weight")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    level = F.try_divide(F.col(amount) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)), F.sum("weight").over(after))
    parts = parts.withColumn("weight", F.coalesce("weight", F.lit(0.0))).withColumn("level", level)
    open_ = (F.col("weight") > 0) & (limit > F.col("level") * F.col("weight"))
    parts = parts.withColumn("level", F.max(F.when(open_, F.col("level"))).over(group))
    target = F.when(F.col("weight") > 0, F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
    return parts.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("level")


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share the total size of ``sources`` (source, source_size, weight) by weight (see ``fill_up``)."""
    everything = Window.partitionBy(F.lit(0))
    s = sources.withColumnRenamed("source_size", "size").withColumn("total", F.sum("size").over(everything))
    return fill_up(s, "total", max_repeats).select("source", F.col("size").alias("source_size"), "target")


def expected_copies(sized: DataFrame, targets: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Copies to expect of the documents of each source and weight of ``sized`` (source, size, weight).

    A source's target (``targets``: source, source_size, target) is shared among its documents by weight times
    size. Returns source, weight, source_size, target, whole and chance (the expected copies' whole part and
    the rest) and rest, the words that a source still has to draw after all certain copies.
    """
    c = sized.groupBy("source", "weight").agg(F.sum("size").alias("size")).alias("c")
    t = targets.alias("t")
    c = c.join(t, F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        "c.source", F.col("c.weight").alias("document_weight"), "c.size", (F.col("c.weight") * F.col("c.size")).alias("weight"),
        "t.source_size", F.col("t.target").alias("source_target"))
    c = fill_up(c, "source_target", max_repeats, "source")
    # Rounded, as a chance that is only a rounding error would put all of a source's ranks in one step.
    copies = F.coalesce(F.round(F.try_divide("target", "size"), 9), F.lit(0.0))
    c = c.withColumn("whole", F.floor(copies)).withColumn("chance", copies - F.col("whole"))
    rest = F.sum(F.col("chance") * F.col("size")).over(Window.partitionBy("source"))
    return c.select("source", F.col("document_weight").alias("weight"), "source_size", F.col("source_target").alias("target"),
                    "whole", "chance", rest.alias("rest"))


def uniform(*keys: Column | str, seed: int) -> Column:
    """A repeatable number in (0, 1) for each row's keys."""
    mixed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return (mixed.cast("double") + 0.5) / float(1 << 53)


def sample_copies(sized: DataFrame, expected: DataFrame, seed: int = 17) -> DataFrame:
    """Copies of each document of ``sized`` (doc_id, source, size, weight) that the mix takes.

    ``expected`` comes from ``expected_copies``. Returns doc_id, size, source_size, target, copies and taken
    (copies times size). The same rows always give the same copies. Rows that tie (repeated rows) are
    interchangeable. Each source's taken words miss its target by half a document at most.
    """
    s, e = sized.alias("s"), expected.alias("e")
    same = F.col("s.source").eqNullSafe(F.col("e.source")) & (F.col("s.weight") == F.col("e.weight"))
    d = s.join(e, same).select("s.doc_id", "s.source", "s.size", "e.source_size", "e.target", "e.whole", "e.chance", "e.rest")
    u = uniform("doc_id", seed=seed)
    # Random odds over inclusion odds, brought from (0, inf) to (0, 1).
    rank = F.when(F.col("chance") > 0, u * (1 - F.col("chance"))
                  / (u * (1 - F.col("chance")) + (1 - u) * F.col("chance"))).otherwise(F.lit(1.0))
    d = d.withColumn("rank", rank)
    d = d.withColumn("step", F.floor(F.col("rank") * RANK_STEPS))
    steps = d.groupBy("source", "step").agg(F.sum("size").alias("words"), F.max("rest").alias("rest"))
    running = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    # The one step in which a source's remaining words run out is sorted row by row.
    last = steps.filter((F.col("before") < F.col("rest"))
                        & (F.col("before") + F.col("words") >= F.col("rest"))).select(
        F.col("source").alias("last_source"), F.col("step").alias("last_step"), "before")
    d = d.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
    sure = F.coalesce(F.col("step") < F.col("last_step"), (F.col("chance") > 0) & (F.col("rest") > 0))
    near = F.coalesce(F.col("step") == F.col("last_step"), F.lit(False))
    in_step = (Window.partitionBy("source").orderBy("rank", "doc_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    edge = d.filter(near).withColumn("ahead", F.col("before") + F.coalesce(F.sum("size").over(in_step), F.lit(0)))
    edge = edge.withColumn("drawn", (F.col("ahead") + F.col("size") / 2 <= F.col("rest")).cast("long"))
    rest = d.filter(~near).withColumn("drawn", sure.cast("long"))
    keep = ["doc_id", "size", "source_size", "target", "whole", "drawn"]
    out = rest.select(*keep).unionByName(edge.select(*keep))
    copies = F.col("whole") + F.col("drawn")
    return out.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS,
                  seed: int = 17, document_weight: Column | None = None) -> DataFrame:
    """Mix ``docs`` (doc_id, text, source): see ``sample_copies`` for the columns.

    A document's size is its number of words (0 for a null or empty text, which is never taken). Sources, in
    code-point order with null last, take ``weights`` in turn. ``document_weight``, from columns of ``docs`` and
    size, says how much likelier a document is taken than others of its source; it counts in hundredths, and null
    or less than one hundredth means never. Without it, the digits of a document's size count, so that long texts,
    which fill a training window by themselves, come first. An empty table gives none.
    """
    weight = F.length(F.col("size").cast("string")) if document_weight is None else document_weight
    weight = F.greatest(F.round(F.coalesce(weight.cast("double"), F.lit(0.0)), 2), F.lit(0.0))
    sized = docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))
    sized = materialize(sized.select("doc_id", "source", "size", weight.alias("weight")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    targets = source_targets(weighted, max_repeats)
    return sample_copies(sized, materialize(expected_copies(sized, targets, max_repeats), "mix-targets"), seed)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of the sources takes."""
    return mix_documents(documents(spark, data_dir))
