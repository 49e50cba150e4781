"""Text quality from a sparse set of rules over simple statistics.

A forest of shallow trees is fitted to labelled documents.  Every path from a root to a
node is a rule: a conjunction of comparisons.  A logistic regression with an L1 penalty
weighs the rules and drops most of them.  The rest become one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.common import text_bytes, text_slices, word_hashes

# Shares of a text's bytes by kind, besides the statistics of its words.
KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "spaces": b" \t", "lines": b"\n",
         "stops": b".,;:?'", "signs": b"!#$%&*+/<=>@\\^_`{|}~\"()[]-"}
STATISTICS = ["bytes", *KINDS, "words", "word_length", "distinct_words", "repeated_words", "commonest_word"]

_KIND_OF = np.zeros(256, np.int64)
for _number, _members in enumerate(KINDS.values(), 1):
    _KIND_OF[list(_members)] = _number


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each of the joined texts."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(owner * (len(KINDS) + 1) + _KIND_OF[data], minlength=n * (len(KINDS) + 1)).reshape(n, -1)
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    text = np.repeat(np.arange(n), counts)
    again = np.bincount(text[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])], minlength=n)
    order = np.lexsort((words, text))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    times, of = np.diff(np.append(starts, len(words))), text[starts]
    most = np.zeros(n, np.int64)
    np.maximum.at(most, of, times)
    per_byte, per_word = np.maximum(sizes, 1), np.maximum(counts, 1)
    letters = sizes - kinds[:, 3] - kinds[:, 4] - kinds[:, 5] - kinds[:, 6]
    return np.column_stack([np.log1p(sizes), kinds[:, 1:] / per_byte[:, None], np.log1p(counts), letters / per_word,
                            np.bincount(of, minlength=n) / per_word, again / per_word, most / per_word])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text; null is an empty text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                found = _statistics(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(found)), *map(pa.array, found.T)], ["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


def tree_rules(description: str) -> list[tuple[str, ...]]:
    """Every path of a forest's printed trees as comparisons, such as ``digits <= 0.1``."""
    path, found = [], {}
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"{STATISTICS[int(m[2])]} {m[3]} {float(m[4])!r}")]
            found[tuple(sorted({condition for _, condition in path}))] = None
    return list(found)


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, trees: int = 12, depth: int = 3,
        penalty: float = 0.002) -> list[tuple[str, float]]:
    """Weighted rules from ``labels`` (doc_id, quality); the first is the constant.

    At most about ``most_rows`` labelled documents are read, chosen by a hash of their
    id.  Without labels of both kinds the constant is all there is.
    """
    known = labels.filter("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    parts = max(1, -(-known.count() // most_rows))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    # The sample has a bounded number of rows, so it may go to every task.
    chosen = docs.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    rows = with_statistics(chosen).join(F.broadcast(sample), "doc_id").coalesce(docs.sparkSession.sparkContext.defaultParallelism).cache()
    good, n = rows.agg(F.sum("label"), F.count("*")).first()
    if not n or good in (0, n):
        rows.unpersist()
        return [("true", 4.0 if good else -4.0 if n else 0.0)]
    table = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="onethird").fit(table)
    rules = [" and ".join(r) for r in tree_rules(forest.toDebugString)]
    held = rows.select("label", array_to_vector(F.array(*[F.expr(r).cast("double") for r in rules])).alias("features")).cache()
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, standardization=False).fit(held)
    rows.unpersist()
    held.unpersist()
    return [("true", float(model.intercept)), *((r, float(w)) for r, w in zip(rules, model.coefficients) if w)]


def score(rules: list[tuple[str, float]]) -> Column:
    """The rules as one column over the statistics: how likely a good text is."""
    terms = [F.when(F.expr(rule), F.lit(weight)).otherwise(0.0) for rule, weight in rules]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms)))
