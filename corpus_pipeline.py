"""From raw documents to token ids for training, in five stages.

Each stage gets the documents that the one before it kept and returns them
with the same columns; the last returns their token ids. ``run`` writes every
stage's result below ``spark.checkpoint.dir`` before the next one starts, so a
lost executor costs no more than its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmine.llm import decontaminate, line_dedup, ngram_join, subwords, toxicity
from txmine.llm.queries import piece_model, table
from txmine.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the classifier rejects."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, table(spark, root, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has. A document with nothing else
    goes; one that was empty before stays."""
    cut = line_dedup.remove_repeated_lines(docs)
    text = cut["text"]
    left = cut.where(F.coalesce((cut["removed_bytes"] == 0) | (F.trim(text) != ""), F.lit(True)))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-identical documents, keep the one with the lowest id."""
    groups = ngram_join.similar_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = decontaminate.benchmark_leaks(docs, table(spark, root, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with digests of them and of the text that
    they decode to."""
    return subwords.encode_texts(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
