"""Benchmark passages inside documents, found by winnowing.

Every run of ``SPAN`` words holds ``SPAN - GRAM + 1`` runs of ``GRAM`` words; the
smallest of their hashes is the span's fingerprint.  Equal spans have equal
fingerprints, so no shared span is missed, and neighbouring spans mostly share one,
so a document has far fewer fingerprints than words.  Documents and benchmark are
joined on them.  Where one meets, every span it stands for is compared as text, which
extends the hit to all words that the two have in common and rejects equal hashes of
different words.  A benchmark item of fewer words is one span, and its own
fingerprint.

Everything here is DataFrame functions.  Results depend on the text alone, so equal
texts are compared once, however many copies there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.common import MOST_SENT, of_keys, written
from webtally.operators.common import bounded_broadcast

SPAN = 10
GRAM = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order: runs of digits, A-Z, a-z and all beyond ASCII."""
    return F.filter(F.split(text, _SEPARATORS), lambda w: w != "")


def _runs(found: str, length: int, of) -> Column:
    """``of`` every run of ``length`` entries of an array column; none if it has fewer."""
    starts = F.when(F.size(found) >= length, F.sequence(F.lit(1), F.size(found) - (length - 1)))
    return F.coalesce(F.transform(starts, lambda i: of(F.slice(found, i, length))), F.array())


def _with_fingerprints(texts: DataFrame, length: int) -> DataFrame:
    """``texts`` (text) with the fingerprint of every run of ``length`` words.

    Letters are compared without case here; the later comparison as text is exact.
    A capital sigma's small form depends on what follows the word, so both are one.
    """
    found = texts.withColumn("found", words(F.replace(F.lower("text"), F.lit("ς"), F.lit("σ"))))
    if length < SPAN:
        return found.withColumn("prints", _runs("found", length, F.xxhash64))
    grams = found.withColumn("grams", _runs("found", GRAM, F.xxhash64))
    return grams.withColumn("prints", _runs("grams", SPAN - GRAM + 1, F.array_min)).drop("grams")


def _spans(texts: DataFrame, length: int) -> DataFrame:
    """``texts`` with all runs of ``length`` words as texts; only A-Z are read as a-z."""
    exact = texts.withColumn("found", words(F.translate("text", _UPPER, _LOWER)))
    return exact.withColumn("spans", _runs("found", length, lambda run: F.array_join(run, " ")))


def _hits(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """``(key, start, end, items)`` for every run of ``length`` words that an item has."""
    prints = _with_fingerprints(items, length).select(F.explode("prints").alias("print")).distinct()
    met = written(_with_fingerprints(texts, length).select("key", F.explode(F.array_distinct("prints")).alias("print"))
                  .join(prints, "print").groupBy("key").agg(F.collect_set("print").alias("met")), "benchmark_prints")
    near = of_keys(texts, met, "key").join(met, "key").dropDuplicates(["key"])
    runs = (_spans(_with_fingerprints(near, length), length)
            .select("key", "met", F.posexplode(F.arrays_zip("prints", "spans")).alias("start", "run"))
            .filter(F.array_contains("met", F.col("run.prints")))
            .select("key", "start", F.col("run.spans").alias("span")))
    wanted = (_spans(items, length).select("item_id", F.explode("spans").alias("span"))
              .groupBy("span").agg(F.collect_set("item_id").alias("items")))
    return runs.join(wanted, "span").select("key", "start", (F.col("start") + length).alias("end"), "items")


def _covered(places: str) -> Column:
    """How many words a sorted array of (start, end) covers."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(places, zero, lambda done, p: F.struct(
        (done.n + p.end - F.greatest(p.start, F.least(done.reach, p.end))).alias("n"),
        F.greatest(done.reach, p.end).alias("reach")), lambda done: done.n)


def contamination(docs: DataFrame, benchmark: DataFrame, *columns: str) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with what its text shares with ``benchmark``.

    ``doc`` holds all columns, or those named.
    ``n_hit`` counts its words inside any run of ``SPAN`` words of an item (or inside
    a whole shorter item); ``items`` lists those items' ids as sorted texts.  Null,
    empty and wordless texts share nothing, items with null ids count for ``n_hit``
    alone, and rows with equal ids are judged one by one.
    """
    key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    texts = docs.select(key.alias("key"), "text")
    sized = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text",
                             F.least(F.size(words(F.col("text"))), F.lit(SPAN)).alias("length"))
    # At most SPAN different lengths.
    lengths = [r.length for r in sized.filter("length > 0").select("length").distinct().collect()]
    counted = docs.select(F.struct(*columns or "*").alias("doc"), key.alias("key"),
                          F.size(words(F.coalesce("text", F.lit("")))).cast("long").alias("n_words"))
    if not lengths:
        return counted.select("doc", "n_words", F.lit(0).cast("long").alias("n_hit"),
                              F.array().cast("array<string>").alias("items"))
    hits = reduce(DataFrame.union, [_hits(texts, sized.filter(F.col("length") == n), n) for n in lengths])
    found = written(
        hits.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("places"),
                                F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select("key", _covered("places").cast("long").alias("n_hit"), "items"), "benchmark_hits")
    return counted.join(bounded_broadcast(found, MOST_SENT), "key", "left").select(
        "doc", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
