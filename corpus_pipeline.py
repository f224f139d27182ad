"""From raw documents to packed training sequences, in stages that each read what the one before kept.

Stages take (spark, docs, root), where root is the folder of the tables, and return a DataFrame;
all but the last return the columns of documents, and mixing adds those that give its order. Each result is written and read again, so a
lost executor costs work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.encodings import token_lengths
from eventide.llm.graphs import one_row_each
from eventide.llm.jobs import GOOD_FROM, read_vocabulary
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.packing import pack
from eventide.llm.quality_classifier import quality_score
from eventide.llm.quality_rules import judge_quality
from eventide.llm.source_mixing import mix_sources
from eventide.sources.tables_io import materialize


def pass_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs).where("kept").select("row.*")


def pass_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return docs.where(quality_score(docs, labels) >= GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each id; rows without an id
    stay."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    docs = one_row_each(docs, "doc_id", "text")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def order_by_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write documents in an order that gives each source its target share throughout."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mixed = mix_sources(docs).repartitionByRange(partitions, "mix_slot", "mix_place")
    return mixed.sortWithinPartitions("mix_slot", "mix_place")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place documents in training sequences together with their neighbours in the mix,
    by their tokens under the default vocabulary. Sequences are numbered along the mix."""
    return pack(docs, token_lengths(docs, read_vocabulary()), order=("mix_slot", "mix_place"))


STAGES = [
    ("quality rules", pass_rules),
    ("quality classifier", pass_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", order_by_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; returns the places of documents in sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
