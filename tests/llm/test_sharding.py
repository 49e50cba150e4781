"""Shards are nearly equal, gapless and keep copies together where they can."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from webtally.llm.sharding import into_shards


def placed(rows, **kwargs):
    found = into_shards(rows, F.col("text"), F.col("doc_id"), F.length("text") + 1, **kwargs).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return found


def test_even_sizes_with_a_third_of_all_rows_equal(spark):
    rows = spark.range(30_000).repartition(7).select(
        F.col("id").alias("doc_id"), F.lit("clash").alias("shard"),
        F.when(F.col("id") % 3 == 0, "the same text again and again").otherwise(F.concat(F.lit("text "), (F.col("id") / 4).cast("int"))).alias("text"))
    found = placed(rows, shards=8)
    assert len(found) == 30_000 and {r.row.shard for r in found} == {"clash"}
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.size
    share = sum(sizes.values()) / 8
    assert all(abs(n - share) <= 0.011 * share for n in sizes.values()), sizes
    homes = defaultdict(set)
    for r in found:
        homes[r.row.text].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 7 and max(map(len, homes.values())) >= 3


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert placed(spark.createDataFrame([], schema)) == []
    assert len(placed(spark.createDataFrame([(1, "one")], schema))) == 1
    rows = [(None, None), (None, None), (5, "x" * 100_000), (5, "x" * 100_000), (6, ""), (7, None)] + [(None, "same")] * 400
    found = placed(spark.createDataFrame(rows, schema), shards=3)
    assert len(found) == len(rows)
    assert sum(r.size for r in found) == 2 * 100_001 + 1 + 400 * 5
    assert len({r.shard for r in found if r.row.doc_id == 5}) == 1
