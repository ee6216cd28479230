"""The operators of this package applied to the tables below a folder, with
the parameters used in production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmine.llm import (
    decontaminate,
    hidden_secrets,
    html_extract,
    licenses,
    line_dedup,
    ngram_join,
    ngram_model,
    periodic_runs,
    phrases,
    subwords,
    toxicity,
    url_filter,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return line_dedup.remove_repeated_lines(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. A quarter of the labelled documents, by a
    checksum of their ids, is held out from learning to measure accuracy."""
    docs = table(spark, root, "documents")
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4
    network = toxicity.fit_toxicity(docs, table(spark, root, "labels").where(part != 2))
    return toxicity.score_toxicity(docs, network).select(
        "doc_id",
        (part == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        toxicity.rejected(network, F.col("lang"), F.col("score")).alias("rejected"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item that a document holds, as it is or slightly edited."""
    return decontaminate.benchmark_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def piece_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.
    ``model`` is the vocabulary file; by default piece_bpe_32k.model in the
    folder that TOKENIZER_DIR names."""
    return subwords.encode_texts(table(spark, root, "documents"), piece_model(model), keep_ids=False)


def piece_model(path: str | None = None) -> bytes:
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return ngram_join.similar_groups(table(spark, root, "documents"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document."""
    return licenses.licensed_documents(table(spark, root, "documents"))


#: Hosts and starts of paths to allow or block.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES)


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return html_extract.extract_main_text(table(spark, root, "pages"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is under a model of nine tenths of them; the
    others, by a checksum of their ids, are held out."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    model = ngram_model.fit_pair_model(docs.where(~held_out))
    scores = ngram_model.score_texts(docs, model)
    return scores.select("*", held_out.alias("held_out"), F.lit(int(model.words[1])).cast("long").alias("train_tokens"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets: counts and a digest of those that stand
    there as they are, and all spans, also of encoded ones."""
    found = hidden_secrets.find_secrets(table(spark, root, "documents"))
    plain = F.filter("secrets", lambda s: F.size(s["layers"]) == 0)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select(
        "doc_id",
        *map(count, hidden_secrets.KINDS),
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        "complete",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each document, and digests of all its runs and of its
    text with every run cut to one period."""
    found = periodic_runs.collapse_runs(docs)
    first = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("first", first).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("first.start").alias("start"),
        (-F.col("first.shorter")).alias("length"),
        F.col("first.period").alias("period"),
        F.floor(-F.col("first.shorter") * 1000 / F.col("first.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
