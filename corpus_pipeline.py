"""Turn a table of crawled documents into packed training sequences.

Each stage works on all that the one before it kept, and is written as a table
before the next one reads it: documents of low quality go, then those that lose
most of their text to line rules, then all but one of each group of near
duplicates; the rest is cut and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.llm.bpe import read_vocabulary
from platewise.llm.line_rules import keep_clean
from platewise.llm.packing import pack_documents
from platewise.llm.quality import keep_good
from platewise.llm.simhash import keep_one_per_group
from platewise.llm.support import stored, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels in the base folder."""
    return keep_good(docs, table(spark, base, "labels"))


def drop_unclean(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the line rules, with their whole texts."""
    return keep_clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place of every document piece in the training sequences."""
    return pack_documents(docs, read_vocabulary()).drop("token_ids")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line rules", drop_unclean),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in a base folder."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
