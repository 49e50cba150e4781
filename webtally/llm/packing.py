"""Packing of documents into training sequences of a fixed number of tokens.

The method is minimum bin slack: fill one sequence at a time with the combination
of pieces that leaves the least room.  Only lengths matter for that, and there are
no more of them than a sequence has tokens, so the search runs over a table of
counts by length.  A combination found once is used for as many sequences as the
counts allow.  The plan therefore stays small however many documents there are, and
Spark deals the pieces out to their places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.common import written
from webtally.llm.tokens import encoder


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The multiset of available lengths with the greatest sum up to ``room``.

    Bit ``s`` of ``sums`` says that some combination adds up to ``s``.  Lengths join
    from the longest on, in steps of 1, 2, 4, ... pieces, until one fills the room.
    """
    sums, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, pieces = min(counts[length], room // length), 1
        while left > 0:
            taken = min(pieces, left)
            steps.append((sums, length, taken))
            sums |= (sums << length * taken) & within
            left, pieces = left - taken, pieces * 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, Counter()
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            chosen[length] += taken
            total -= length * taken
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Where the pieces of each length go: runs of (first piece, first sequence,
    pieces of this length in each of its sequences, offset of the first of them)."""
    counts, places = dict(counts), {length: [] for length in counts}
    used, sequence = Counter(), 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({k: n for k, n in counts.items() if n}, size - longest)
        counts[longest] += 1
        chosen[longest] += 1
        times, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            places[length].append((used[length], sequence, n, offset))
            used[length] += n * times
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return places


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Each document's tokens, cut into pieces of ``size`` if there are more.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % size + 1, n + 1, size)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), part, seen[b - a]))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES)], _PIECE_NAMES)

    return (docs.select("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                             "part int, nth long"))


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``size`` tokens.

    ``end_id`` follows each document, so an empty or null text is one token.  A
    document of more than ``size`` tokens is cut; its first piece may be shorter.
    Rows with equal or null ids are packed one by one like all others.
    """
    pieces = written(token_pieces(docs, tokenizer, size, end_id), "token_pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # One row per length: at most ``size`` of them reach the driver.
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = {k: np.array(v) for k, v in plan_sequences(counts, size).items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequences, offsets = np.zeros_like(ranks), np.zeros_like(ranks)
            for length in np.unique(lengths):
                own, runs = np.flatnonzero(lengths == length), places[length]
                run = runs[np.searchsorted(runs[:, 0], ranks[own], "right") - 1]
                nth = ranks[own] - run[:, 0]
                sequences[own] = run[:, 1] + nth // run[:, 2]
                offsets[own] = run[:, 3] + nth % run[:, 2] * length
            columns = [*batch.columns[:5], pa.array(sequences), pa.array(offsets)]
            yield pa.RecordBatch.from_arrays(columns, [*_PIECE_NAMES[:5], "sequence_id", "offset"])

    ranked = pieces.join(bases, ["part", "length"]).select(
        *_PIECE_NAMES[:5], (F.col("base") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, "
                                    "ids_crc32 long, sequence_id long, offset long")
