"""From raw documents to packed training windows, in five stages.

Each stage takes what the one before it kept.  Its result is written as Parquet in
the shared folder and read again, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consentlake.llm import language, mixing, near_duplicates, packing, quality
from consentlake.llm.common import read_table, stage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language is recognised."""
    return language.keep_identified(docs, language.train(docs, language.public_vocabulary()))


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents of good quality."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows that repeat an id stay once."""
    return near_duplicates.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mix(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into windows of 1024."""
    return packing.pack(docs, packing.public_tokenizer())


STAGES = [
    ("language ID", identify_language),
    ("quality classifier", classify_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
