"""Jobs over the stored tables: functions of a session and the tables' folder.

Each applies one operator of this package to a whole table with the settings meant
for production and returns one row per document, piece or query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm import (decontaminate, fill_in_middle, licenses, near_duplicates, neighbours, packing, quality,
                          repeats, sharding, token_files, token_totals, tokens, toxicity)
from webtally.llm.common import text_bytes
from webtally.session import new_work_dir
from webtally.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def held_out() -> Column:
    """Every fifth document, by a checksum of its id, is kept from all learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the licence notices that it holds."""
    places = F.col("places")
    return licenses.scan(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labels outside the held-out fifth."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, base_dir, "labels").filter(~held_out()))
    return toxicity.with_score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality, learned from labels outside the held-out fifth."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    rules = quality.fit(docs, _table(spark, base_dir, "labels").filter(~held_out()))
    return (quality.with_statistics(docs).select("doc_id", held_out().alias("held_out"), quality.score(rules).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    docs = _table(spark, base_dir, "documents")
    return packing.pack(docs, tokens.tokenizer_path(tokens.BYTE_BPE), size=2048, end_id=0)


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as flat files of token ids and read each one's place back."""
    folder = new_work_dir(spark, "token_ids")
    manifest = token_files.write_token_files(
        _table(spark, base_dir, "documents"), tokens.tokenizer_path(tokens.WORD_BPE), folder, end_id=1)
    return token_files.read_token_files(manifest, folder)


def corpus_token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token totals of the corpus by source, language and tokenizer version.

    Documents enter with an estimate of four bytes a token, which is known without
    reading ahead; a second batch replaces the estimates by exact counts.
    """
    docs, store = _table(spark, base_dir, "documents"), new_work_dir(spark, "token_totals")
    estimates = docs.select("source", "lang", F.lit("estimate").alias("version"),
                            F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).alias("n_tokens"))
    exact = token_totals.token_counts(docs, tokens.tokenizer_path(tokens.BYTE_BPE), "byte_bpe_50k")
    token_totals.commit_batch(token_totals.inserted(estimates), store, "landed")
    token_totals.commit_batch(token_totals.revised(estimates, exact), store, "counted")
    return token_totals.totals(spark, store)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), threshold=0.8).select(
        "doc_id", "class_id", "n_links", "n_texts")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the bytes of 400-byte strings that occur more than once."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return repeats.without_repeats(docs, length=400).select(
        "doc.doc_id", (F.octet_length("kept") + F.coalesce(removed, F.lit(0))).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its words that benchmark items hold as well."""
    found = decontaminate.contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), "doc_id")
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def fill_in_middle_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, with a check that it can be undone."""
    found = fill_in_middle.rearranged(_table(spark, base_dir, "documents").select("doc_id", "text"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def documents_in_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes, copies side by side."""
    text = text_bytes()
    dealt = sharding.into_shards(_table(spark, base_dir, "documents"), F.xxhash64(text), F.col("doc_id"),
                                 (F.octet_length(text) + 1).cast("long"), shards=8)
    return dealt.select("row.doc_id", "size", F.crc32(text_bytes("row.text")).alias("text_crc32"), F.lit("bytes").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
