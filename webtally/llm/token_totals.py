"""Token totals by source, language and tokenizer version, kept by adding changes.

A store is a folder of batches.  Each batch holds signed sums: inserted documents
add their counts, deleted ones take them away, and a revised one does both.  Totals
are the sum of all batches, so a batch costs as much as its own changes, never as
much as the corpus.  A batch counts once however often it is committed: every
commit writes a folder of its own, and readers use the first complete one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm.tokens import encoder

KEYS = ["source", "lang", "version"]


def token_counts(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``docs`` (doc_id, source, lang, text) with the token count of each whole text.

    A null or empty text has no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            n = pa.array([len(encode(t.as_py() or "")) // 4 for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], n], ["doc_id", "source", "lang", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
            .mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")
            .withColumn("version", F.lit(version)))


def inserted(counts: DataFrame) -> DataFrame:
    """The changes that add documents."""
    return counts.select(*KEYS, F.lit(1).alias("docs"), F.col("n_tokens").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """The changes that take documents away; ``counts`` as they were inserted."""
    return counts.select(*KEYS, F.lit(-1).alias("docs"), (-F.col("n_tokens")).alias("tokens"))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changes that replace documents' counts, source, language or version."""
    return deleted(old).unionByName(inserted(new))


def commit_batch(changes: DataFrame, store: str, batch: str) -> None:
    """Add one batch of changes to ``store``; doing so again changes nothing."""
    if batch in _complete(changes.sparkSession, store):
        return
    sums = changes.groupBy(*KEYS).agg(F.sum("docs").cast("long").alias("docs"),
                                      F.sum("tokens").cast("long").alias("tokens"))
    sums.write.parquet(f"{store}/batch={batch}/commit={uuid.uuid4().hex}")


def _complete(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that counts for each committed batch."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/batch=*/commit=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    marks = sorted((f.getModificationTime(), f.getPath().getParent().toString()) for f in found or [])
    return {path.split("/batch=")[1].split("/")[0]: path for _, path in reversed(marks)}


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and version, where any are left.

    Null sources and languages are groups of their own; an empty store has no rows.
    """
    schema = "source string, lang string, version string, docs long, tokens long"
    paths = list(_complete(spark, store).values())
    batches = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return (batches.groupBy(*KEYS).agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
            .filter("n_docs != 0 or n_tokens != 0"))
