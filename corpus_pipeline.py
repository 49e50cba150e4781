"""From raw documents to packed training sequences, in five stages.

Each stage is a function of a session, the documents that its predecessor kept, and the
folder of the stored tables.  ``run`` applies them in order; every result is written to
the shared checkpoint folder and read back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm import decontaminate, near_duplicates, packing, repeats, tokens, toxicity
from webtally.llm.common import written
from webtally.sources.tables import table_path

# Strings of this many bytes, about 35 words, are repeated passages.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(base_dir, "labels")))
    score = "_".join(["score", *docs.columns])  # longer than every column's name, so equal to none
    return toxicity.with_score(docs, model, score).filter(F.col(f"`{score}`") < 0.5).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return near_duplicates.one_per_group(docs, threshold=0.8)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages that occur more than once; their length follows."""
    cut = F.col("spans").isNotNull()
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(cut, left).otherwise(F.col("doc.text"))
    found = repeats.without_repeats(docs, PASSAGE_BYTES).select("doc", cut.alias("cut"), text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("cut"), F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return found.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item."""
    benchmark = spark.read.parquet(table_path(base_dir, "benchmark"))
    return decontaminate.contamination(docs, benchmark).filter("n_hit = 0").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(docs, tokens.tokenizer_path(tokens.BYTE_BPE), size=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"pipeline_{name}")
    return docs
