"""From raw documents to training batches.

Each stage takes what the one before it kept.  Toxic documents, near duplicates,
repeated passages and documents that hold benchmark items go; the rest is
packed into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, jaccard, packing, substrings, toxicity
from strata.llm.shared import sized, stored

#: Words that a passage must have in common with an earlier document to go.
REPEATED_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    column = "_".join(["toxicity", *docs.columns])  # no column of docs has this name
    return toxicity.score(docs, model, column).where(F.col(column) < 0.5).drop(column)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return jaccard.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents left without words go."""
    cut = substrings.remove_repeats(docs, REPEATED_WORDS).where("n_removed = 0 or n_removed < n_words")
    cut = cut.withColumn("rest", F.when(F.col("n_removed") > 0, substrings.without_spans(F.col("row.text"), F.col("spans"))))
    values = {"text": F.coalesce("rest", "row.text"), "n_chars": F.coalesce(F.length("rest"), "row.n_chars")}
    return cut.select(*(values.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    row = F.xxhash64(docs["doc_id"], docs["text"])  # tells rows without doc_id apart too
    leaks = decontamination.find_leaks(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaked = sized(stored(leaks.select("doc_id").distinct()))
    return docs.join(leaked, row == leaked["doc_id"], "left_anti")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign what is left to batches of similar length."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
