"""Passages that occur more than once in a corpus, byte for byte.

Every string of ``length`` bytes is looked at, wherever it starts:

1. Its anchor is the place of the smallest hash among its ``GRAM``-byte pieces, so
   equal strings have equal anchors.  Neighbouring strings mostly share theirs and
   travel as one block of text, named by the anchor's hash.  Equal strings are thus
   always in blocks of one name, and no string is in two blocks.
2. Names that occur once are done.  Blocks that are equal as a whole are counted.
3. Where different blocks share a name, their texts meet in one task.  A suffix array
   brings equal strings side by side, and common prefixes of neighbours tell them.
4. A name with very many different blocks is not brought together.  Its strings are
   counted by hash instead, which adds up before any rows move.

Counting and joins run on hashes of 128 bits in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.common import MOST_SENT, SpanHashes, of_keys, text_bytes, text_slices, written
from webtally.llm.suffixes import reach, suffix_array
from webtally.operators.common import bounded_broadcast

GRAM = 100
# Bytes that one suffix array holds, unless a single name has more.
SORTED_BYTES = 1 << 19
# Different blocks of one name that a single task compares (about 600 bytes each).
MOST_BLOCKS = 4000


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the smallest of the next ``width`` hashes stands.

    The low bits hold the place itself, so the first of equal hashes wins.
    """
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    values = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    full[:len(values)] = values
    rows = full.reshape(-1, width)
    onward = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return (np.minimum(back[:n], onward[width - 1:width - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _marks() -> list[Column]:
    """Two hashes that stand for a whole text in joins."""
    text = text_bytes()
    return [F.xxhash64(text).alias("mark"),
            (F.shiftleft(F.hash(text).cast("long"), 32) + F.octet_length(text)).alias("mark2")]


def text_blocks(docs: DataFrame, length: int) -> DataFrame:
    """``(mark, mark2, start, n, name, print)``: strings that start at the ``n``
    places from ``start`` on and share an anchor, with hashes of anchor and block."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [batch.column(i).to_numpy() for i in (0, 1)]
            for row, data, offsets in text_slices(batch.column("text")):
                if len(data) < length:
                    continue
                spans, places = SpanHashes(data), np.arange(len(data) - GRAM + 1)
                grams = spans.of(places, places + GRAM)
                anchor = _anchors(grams, length - GRAM + 1)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
                starts = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[owner + 1])
                if not len(starts):
                    continue
                new = np.ones(len(starts), bool)
                new[1:] = (anchor[starts[1:]] != anchor[starts[:-1]]) | (owner[starts[1:]] != owner[starts[:-1]])
                first = np.flatnonzero(new)
                begin, n = starts[first], np.diff(np.append(first, len(starts)))
                at, text = anchor[begin], owner[begin]
                prints = SpanHashes(data, seed=1).of(begin, begin + n - 1 + length) + (at - begin).astype(np.uint64)
                yield pa.RecordBatch.from_pydict({
                    "mark": marks[0][row + text], "mark2": marks[1][row + text], "start": begin - offsets[text],
                    "n": n, "name": grams[at].view(np.int64), "print": prints.view(np.int64)})

    return docs.select(*_marks(), text_bytes().alias("text")).mapInArrow(
        cut, "mark long, mark2 long, start long, n long, name long, print long")


def _equal_strings(blocks: DataFrame, length: int) -> DataFrame:
    """``(name, print, first, last)``: places in blocks whose strings are in others too."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        texts, n = rows.column("block").to_pylist(), rows.column("n").to_numpy()
        data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
        begins = ends - [len(t) for t in texts]
        order = suffix_array(data, length)
        group = np.cumsum(reach(data, order, length) < length)
        owner = np.searchsorted(ends, order, "right")
        starts = order - begins[owner] < n[owner]
        order, owner, group = order[starts], owner[starts], group[starts]
        _, group, times = np.unique(group, return_inverse=True, return_counts=True)
        same = np.sort(order[times[group] > 1])
        owner = np.searchsorted(ends, same, "right")
        edge = np.flatnonzero(np.append(True, (np.diff(same) > 1) | (np.diff(owner) > 0))) if len(same) else same
        last = np.append(edge[1:], len(same)) - 1 if len(same) else same
        own = owner[edge]
        return pa.RecordBatch.from_arrays(
            [rows.column("name").combine_chunks().take(pa.array(own)), rows.column("print").combine_chunks().take(pa.array(own)),
             pa.array(same[edge] - begins[own]), pa.array(same[last] - begins[own])], ["name", "print", "first", "last"])

    def by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            names = batch.column("name").to_numpy()
            for part in np.split(np.arange(len(names)), np.flatnonzero(np.diff(names)) + 1):
                if size > SORTED_BYTES and len(part) and names[part[0]] != held[-1].column("name")[-1].as_py():
                    yield compare(pa.Table.from_batches(held))
                    held, size = [], 0
                held.append(batch.slice(part[0] if len(part) else 0, len(part)))
                size += held[-1].column("block").nbytes
        if size:
            yield compare(pa.Table.from_batches(held))

    return (blocks.select("name", "print", "n", "block").repartition("name").sortWithinPartitions("name")
            .mapInArrow(by_name, "name long, print long, first long, last long"))


def _counted_strings(blocks: DataFrame, length: int) -> DataFrame:
    """The same for names with very many blocks, by counting each string's hashes."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, mark, n, block in zip(*(batch.column(c).to_pylist() for c in ("name", "print", "n", "block"))):
                data, at = np.frombuffer(block, np.uint8), np.arange(n)
                yield pa.RecordBatch.from_pydict({
                    "name": np.full(n, name), "print": np.full(n, mark), "first": at,
                    "a": SpanHashes(data).of(at, at + length).view(np.int64),
                    "b": SpanHashes(data, seed=1).of(at, at + length).view(np.int64)})

    strings = written(blocks.select("name", "print", "n", "block").mapInArrow(
        spell, "name long, print long, first long, a long, b long"), "strings")
    often = strings.groupBy("a", "b").count().filter("count > 1")
    return strings.join(often, ["a", "b"]).select("name", "print", "first", F.col("first").alias("last"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(mark, mark2, spans)``: for each text with repeated strings of ``length``
    bytes, the bytes that they cover as ordered, separate (start, end)."""
    if length % 8 or length <= GRAM:
        raise ValueError(f"length must be a multiple of 8 above {GRAM}")
    blocks = written(text_blocks(docs, length), "blocks")
    # Written first, so that Spark may split a common name's rows in the join.
    names = written(blocks.groupBy("name").agg(F.count("*").alias("times"), F.min("print").alias("low"),
                                               F.max("print").alias("high")).filter("times > 1"), "block_names")
    shared = written(blocks.join(names, "name").select(*blocks.columns, (F.col("low") != F.col("high")).alias("mixed")),
                     "shared_blocks")
    mixed = shared.filter("mixed")
    kinds = written(mixed.groupBy("name", "print").agg(F.count("*").alias("times"), F.min("mark").alias("mark")), "block_kinds")
    many = kinds.groupBy("name").count().select("name", (F.col("count") > MOST_BLOCKS).alias("many"))
    one_each = written(mixed.join(kinds.drop("times"), ["name", "print", "mark"]).dropDuplicates(["name", "print"])
                       .join(many, "name"), "different_blocks")
    texts = docs.select(*_marks(), text_bytes().alias("text"))
    block = F.expr(f"substring(text, cast(start + 1 as int), cast(n + {length - 1} as int))").alias("block")
    found = written(of_keys(texts, one_each, "mark", "mark2").join(one_each, ["mark", "mark2"]).select("name", "print", "n", block, "many")
                    .dropDuplicates(["name", "print"]), "block_texts")
    equal = _equal_strings(found.filter("not many"), length)
    if found.filter("many").limit(1).count():
        equal = equal.union(_counted_strings(found.filter("many"), length))
    whole = shared.join(kinds.filter("times > 1").select("name", "print", F.lit(True).alias("copied")), ["name", "print"], "left")
    runs = (whole.filter("copied or not mixed").select("mark", "mark2", F.col("start").alias("first"), (F.col("start") + F.col("n") - 1).alias("last"))
            .union(mixed.join(equal, ["name", "print"]).select(
                "mark", "mark2", F.col("start") + F.col("first"), F.col("start") + F.col("last"))).distinct())
    by_text = Window.partitionBy("mark", "mark2").orderBy("first", "last")
    before = F.max("last").over(by_text.rowsBetween(Window.unboundedPreceding, -1)) + length
    islands = (runs.withColumn("new", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
               .withColumn("island", F.sum("new").over(by_text))
               .groupBy("mark", "mark2", "island").agg(F.min("first").alias("start"), (F.max("last") + length).alias("end")))
    return islands.groupBy("mark", "mark2").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each row of ``docs`` as ``doc``, its repeated ``spans`` and the bytes ``kept``.

    A byte is removed if it lies in a string of ``length`` bytes that also starts
    anywhere else in the corpus; strings never cross texts.  Null is an empty text,
    texts shorter than ``length`` are kept whole, and of equal longer texts nothing
    is left.
    """
    spans = written(repeated_spans(docs, length), "repeated_spans")
    rows = docs.select(F.struct("*").alias("doc"), text_bytes().alias("text"), *_marks()).join(
        bounded_broadcast(spans, MOST_SENT), ["mark", "mark2"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                text, at, parts = text.as_py(), 0, []
                for s in spans or []:
                    parts.append(text[at:s["start"]])
                    at = s["end"]
                kept.append(b"".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("spans"), pa.array(kept, pa.binary())],
                                             ["doc", "spans", "kept"])

    out = rows.select("doc", "spans", "text")
    return out.mapInArrow(cut, out.drop("text").schema.add("kept", "binary"))
