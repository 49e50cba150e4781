"""Near-duplicate documents: a similarity join on sets of word runs.

Two texts are linked if the Jaccard similarity of their sets of ``NGRAM``-word runs
reaches a threshold.  The steps:

1. Texts with the same words are one class.  Each class gets a MinHash signature in
   bands; their number and rows follow from the recall asked for.
2. Classes that share a band hash are candidates.  Each is linked to the first class
   of its bucket only, so a bucket of n classes costs n rows, not n squared.
3. Connected candidates meet in one group, which holds each full set once.  A large
   group is cut into blocks and every two blocks meet in a task of their own.  There
   all pairs are compared exactly, and only counts per class leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.common import mixed, of_keys, text_bytes, text_slices, word_hashes, written
from webtally.llm.components import connected_components

NGRAM = 5
# Word runs and texts that one block of a group holds at most, on average; two blocks
# meet in a task, whose memory grows with the square of the texts.
BLOCK_NGRAMS = 250_000
BLOCK_TEXTS = 2_000


def bands_and_rows(threshold: float, recall: float, selectivity: float = 0.25) -> tuple[int, int]:
    """The cheapest banding that finds pairs at ``threshold`` with ``recall``.

    Pairs of 0.6 times the threshold become candidates with a chance of at most
    ``selectivity``.
    """
    for rows in range(1, 30):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold ** rows)))
        if 1 - (1 - (0.6 * threshold) ** rows) ** bands <= selectivity:
            return bands, rows
    raise ValueError("no banding of up to 30 rows fits")


def ngram_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word runs of joined texts, each text's first one, and the words.

    A text of fewer than ``NGRAM`` words has one run of all its words; a text
    without words has none.
    """
    found, first = word_hashes(data, offsets)
    n = len(found)
    runs = np.zeros(n, np.uint64)
    lengths = np.diff(first)
    last = np.repeat(first[1:], lengths)  # the end of each word's text
    place = np.arange(n)
    for k in range(NGRAM):
        at = place + k
        runs += np.where(at < last, mixed(found[np.minimum(at, n - 1)] + np.uint64(k)), np.uint64(0)) if n else runs
    begins = place - np.repeat(first[:-1], lengths)
    keep = (place + NGRAM <= last) | (begins == 0)
    kept_first = np.concatenate([[0], np.cumsum(keep)])[first]
    words = mixed(found + np.uint64(0x51ED27) * begins.astype(np.uint64))
    return mixed(runs[keep]), kept_first, words


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[first])


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``docs`` with a key that equal word sequences share, and band hashes.

    ``bands`` is null for texts without words, which are like no other text.
    """
    pick = np.random.default_rng(11)
    factors = pick.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                runs, first, words = ngram_hashes(data, offsets)
                word_first = word_hashes(data, offsets)[1]
                filled = np.flatnonzero(np.diff(first))
                hashes = np.zeros((len(filled), bands), np.uint64)
                for k, factor in enumerate(factors):
                    if len(filled):
                        least = np.minimum.reduceat(runs * factor, first[filled])
                        hashes[:, k // rows] = mixed(hashes[:, k // rows] + least + np.uint64(k))
                keys = np.stack([_sums(words, word_first), _sums(mixed(words), word_first)], 1).tobytes()
                signs: list = [None] * (len(offsets) - 1)
                for i, own in zip(filled, hashes.view(np.int64)):
                    signs[i] = own
                n = len(offsets) - 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(row, n), "mark": batch.column("mark").slice(row, n),
                    "words": pa.array([keys[i:i + 16] for i in range(0, 16 * n, 16)]),
                    "n_runs": pa.array(np.diff(first)), "bands": pa.array(signs, pa.list_(pa.int64()))})

    rows_in = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"), F.xxhash64("text").alias("mark"))
    return rows_in.mapInArrow(sign, "doc_id long, mark long, words binary, n_runs long, bands array<long>")


def _candidates(classes: DataFrame) -> DataFrame:
    """``(node, component)`` of classes that are linked through shared band hashes."""
    buckets = classes.filter("bands is not null").select("class", F.posexplode("bands").alias("band", "hash"))
    buckets = buckets.select("class", (F.col("hash") + F.col("band")).alias("hash"))
    heads = buckets.groupBy("hash").agg(F.min("class").alias("head"), F.count("*").alias("n")).filter("n > 1")
    return connected_components(buckets.join(heads, "hash").select(F.col("class").alias("a"), F.col("head").alias("b")))


def _compare(threshold: float):
    """Compares all texts of one block with each other or with those of another."""
    def compare(table: pa.Table) -> pa.Table:
        classes, blocks = table.column("class").to_numpy(), table.column("block").to_numpy()
        copies = table.column("n").to_numpy()
        lists = table.column("runs").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(classes)), sizes)
        _, run, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = times[run] > 1
        owner, run = owner[shared], np.unique(run[shared], return_inverse=True)[1]
        order = np.argsort(run, kind="stable")
        owner, run = owner[order], run[order]
        common = np.zeros((len(classes), len(classes)), np.float32)
        width = 2048
        for start in range(0, int(run[-1]) + 1 if len(run) else 0, width):
            a, b = np.searchsorted(run, [start, start + width])
            has = np.zeros((len(classes), width), np.float32)
            has[owner[a:b], run[a:b] - start] = 1
            common += has @ has.T
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        np.fill_diagonal(linked, False)
        if table.column("low")[0] != table.column("high")[0]:  # pairs within a block are another task's
            linked &= blocks[:, None] != blocks[None, :]
        label, before = np.arange(len(classes)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label[None, :], len(classes)).min(1))
        names = np.full(len(classes), np.iinfo(np.int64).max)
        np.minimum.at(names, label, classes)
        return pa.table({"class": classes, "texts": linked.sum(1), "docs": linked @ copies, "label": names[label]})

    return compare


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its group and number of links.

    ``class_id`` is the smallest doc_id among documents connected by links.
    ``n_links`` counts the other documents whose text is linked to this one, exact
    copies included; ``n_texts`` counts the different texts among them.  ``keep``
    marks the texts of which one row may stand for the group.  A null, empty or
    wordless text is linked to nothing.  Rows with equal ids count as documents of
    their own; a group of nothing but null ids has a null ``class_id``.
    """
    bands, rows = bands_and_rows(threshold, recall)
    signed = written(signatures(docs, bands, rows), "signatures")
    worded = signed.filter("bands is not null")
    classes = written(
        worded.groupBy("words").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"),
                                    F.min("mark").alias("mark"), F.any_value("n_runs").alias("n_runs"),
                                    F.any_value("bands").alias("bands"))
        .withColumn("class", F.monotonically_increasing_id()), "classes")
    near = written(_candidates(classes), "candidates")
    links = written(_links(docs, classes, near, threshold), "links")
    groups = connected_components(links.select(F.col("class").alias("a"), F.col("label").alias("b")))
    counts = links.groupBy("class").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    found = (classes.select("words", "class", "n", "first_id")
             .join(counts, "class", "left").join(groups.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    heads = found.groupBy("component").agg(F.min("first_id").alias("class_id"),
                                           F.min_by("class", F.struct(F.col("first_id").isNull(), "first_id", "class")).alias("head"))
    found = found.join(heads, "component").select(
        "words", "class_id", (F.col("class") == F.col("head")).alias("keep"), "first_id",
        (F.col("n") - 1 + F.coalesce("docs", F.lit(0))).alias("n_links"), F.coalesce("texts", F.lit(0)).alias("n_texts"))
    matched = worded.select("doc_id", "mark", "words").join(found, "words").select(
        "doc_id", "mark", "class_id", "n_links", "n_texts",
        (F.col("keep") & F.col("doc_id").eqNullSafe(F.col("first_id"))).alias("keep"))
    alone = signed.filter("bands is null").select(
        "doc_id", "mark", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.lit(0).cast("long").alias("n_texts"), F.lit(True).alias("keep"))
    return matched.union(alone)


def _links(docs: DataFrame, classes: DataFrame, near: DataFrame, threshold: float) -> DataFrame:
    """Exact link counts of candidate classes, by pairs of blocks."""
    wanted = classes.join(near.withColumnRenamed("node", "class"), "class").select(
        "component", "class", "n", "n_runs", "words", "mark", F.col("first_id").alias("id"))
    blocks = wanted.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_runs") / BLOCK_NGRAMS, F.count("*") / BLOCK_TEXTS)).alias("blocks"))
    wanted = written(wanted.join(blocks, "component"), "candidate_texts")

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                runs, first, _ = ngram_hashes(data, offsets)
                sets = [np.unique(runs[a:b]).view(np.int64) for a, b in zip(first, first[1:])]
                rest = batch.slice(row, len(sets)).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sets, pa.list_(pa.int64()))],
                                                 [*rest.schema.names, "runs"])

    texts = docs.select(F.xxhash64("text").alias("mark"), text_bytes().alias("text"))
    one = of_keys(texts, wanted, "mark").join(wanted.drop("words", "id", "n_runs"), "mark").dropDuplicates(["class"])
    sets = one.select("component", "class", "n", "blocks", "text").mapInArrow(
        runs_of, "component long, class long, n long, blocks long, runs array<long>")
    block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    placed = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .select("component", "low", "high", "class", "block", "n", "runs")
            .groupBy("component", "low", "high")
            .applyInArrow(_compare(threshold), "class long, texts long, docs long, label long"))


def one_per_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the smallest doc_id's.

    All texts without words stay.  Rows that repeat both id and text count once.
    """
    kept = written(near_duplicates(docs, threshold).filter("keep").groupBy("doc_id", "mark").count(), "kept_documents")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"))
    match = rows.doc_id.eqNullSafe(kept.doc_id) & (rows.mark == kept.mark)
    rows = rows.join(kept, match, "left_semi")
    if kept.filter("count > 1").limit(1).count():
        rows = rows.dropDuplicates(["doc_id", "mark"])
    return rows.select("doc.*")
