"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Each stage is a function (spark, docs, data_dir) that returns a table. Its result is written to the shared
work folder and read again by the next stage, so a lost executor never costs more than one stage.
``docs`` has the columns of the documents table: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.common import documents, materialize, unique_documents
from velocast.llm.language import fit_languages, identify_languages
from velocast.llm.mixing import mix_documents
from velocast.llm.near_dedup import group_near_duplicates
from velocast.llm.pieces import default_model, encode_pieces
from velocast.llm.suffix_dedup import remove_repeats

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no known language (null ones and those without letters too); fill in null langs."""
    found = identify_languages(docs, fit_languages(docs), *COLUMNS)
    return found.filter("alike").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; rows without a doc_id go."""
    docs = unique_documents(docs, *COLUMNS[1:])
    kept = group_near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur elsewhere out of the texts; texts of which nothing is left go."""
    docs = unique_documents(docs, *COLUMNS[1:])
    left = remove_repeats(docs).filter("n_removed < n_bytes or n_bytes = 0").select(
        "doc_id", F.col("kept_text").alias("text"), F.length("kept_text").cast("long").alias("n_chars"))
    return docs.select("doc_id", "lang", "source").join(left, "doc_id").select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that the sources reach their shares of all words."""
    copies = mix_documents(docs).filter("copies > 0").select("doc_id", "copies")
    return docs.join(copies, "doc_id").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document of the mix, with its language and source."""
    return encode_pieces(docs, default_model(), "doc_id", "lang", "source")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeats),
    ("mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
