"""From raw documents to packed training sequences, in five stages that each work on what the one before has kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm import decontamination, jaccard_join, language_id, packing, quality_rules
from partsflow.llm.texts import held_out, table
from partsflow.session import small_batches, stage

#: Documents whose language is less certain than this are rejected; in practice, a few words or none at all.
LEAST_CONFIDENCE = 0.4


def identified_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that can be told."""
    small_batches(spark)
    network = language_id.train(docs.filter(~held_out(F.col("doc_id"))))
    plain = [c if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)]
    found = language_id.identify(docs.toDF(*plain), network, plain)
    return found.filter(F.col("score") >= LEAST_CONFIDENCE).select(*plain).toDF(*docs.columns)


def passed_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules; those labelled good are the trusted ones."""
    ratios = quality_rules.likelihood_ratios(docs, table(spark, root, "labels").filter("quality = 1"))
    into = "rules" + "_" * max(map(len, docs.columns))
    return quality_rules.judge(docs, ratios, into=into).filter(F.col(into)["kept"]).select(*docs.columns)


def single_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return jaccard_join.without_near_copies(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a copy of a benchmark item."""
    found = decontamination.copies(docs, table(spark, root, "benchmark")).select("text_key").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", identified_languages),
    ("quality rules", passed_rules),
    ("near duplicates", single_copies),
    ("benchmark decontamination", clean_of_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written once and read by the next stage."""
    docs = table(spark, root, "documents")
    for _, apply in STAGES:
        docs = stage(spark, apply(spark, docs, root), "pipeline")
    return docs
