"""From raw documents to shuffled training shards.

``STAGES`` names the steps in order.  Each takes (spark, docs, data_dir) and
returns the documents it keeps, in the columns of ``documents``; the last adds
each row's shard and slot.  ``run`` writes every stage as Parquet and hands the
written table to the next, so a failure costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import decontaminate, jobs, mixing, near_duplicates, quality_rules, sharding
from crashlens.sources.tables import read_table, work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, read_table(spark, data_dir, "labels").select("doc_id", "quality"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, jobs.SHINGLE, jobs.MAX_BITS)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a copy of a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until languages and sources have their target shares."""
    mixed = mixing.mix(docs, ["lang", "source"], jobs.LANGUAGE_WEIGHTS).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts.  Columns that are
    named like the new ones are kept as ``own_shard`` and ``own_slot``."""
    docs = docs.withColumnsRenamed({"shard": "own_shard", "slot": "own_slot"})
    return sharding.shuffle_into_shards(docs, jobs.SHARDS).select("row.*", "shard", "slot")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table stays in the work folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
