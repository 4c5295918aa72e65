"""From raw documents to packed training sequences.

Documents of low quality and outliers of their language and source go, one document of each group
of near duplicates stays, and what is left is encoded and packed. Every stage reads what its
predecessor wrote, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm import packing, quality_classifier, quality_rules, simhash, tables
from moodtick.sources.tables import read_table


def carried(docs: DataFrame, *names: str) -> DataFrame:
    """The columns that an operator reads beside the whole row, whose columns may be named like the operator's own."""
    return docs.select(F.struct("*").alias("document"), *names)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels table, does not reject."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    machine = quality_classifier.train(docs, labels)
    return quality_classifier.score(carried(docs, "text", "n_chars"), machine, keep=["document"]).where("score >= 0.5").select("document.*")


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers of their language and source."""
    counted = quality_rules.with_statistics(carried(docs, "text", "lang", "source"), keep=["document"])
    estimate = quality_rules.fit(tables.written(counted.drop("document"), "statistics"))
    return quality_rules.judge(counted, estimate).where("kept").select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near duplicates", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
