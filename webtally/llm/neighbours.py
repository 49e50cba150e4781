"""Nearest vectors by cosine, through multiprobe p-stable hashing.

Vectors are scaled to length one, where the largest cosine is the smallest distance.
Each table projects them on a few random directions and cuts every line into cells; a
bucket is one cell of each.  A query visits its own bucket and then its neighbours in
the order in which they are likely to hold near vectors, judged by how close the query
lies to the walls between.  All candidates are compared exactly in double precision,
each once, in the first table where it meets the query.

Of equal vectors only the few with the smallest ids can be among the results, and a
bucket with many vectors is dealt out in chunks that all its queries visit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.common import mixed, written

# Vectors of a bucket that one task compares at a time.
CHUNK = 4096

# Visits to buckets that are named at a time.
VISITS = 20_000

# Cell widths and numbers of probes to choose from.
WIDTHS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)
PROBES = (1, 3, 8, 20, 35, 50, 75, 100)


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    found = np.asarray(vectors, float).reshape(len(vectors), -1)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _buckets(unit: np.ndarray, tables: int, directions: int, width: float, probes: int) -> np.ndarray:
    """Names of the ``probes`` likeliest buckets of each vector in each table."""
    pick, found = np.random.default_rng(23 + unit.shape[1]), []
    moves = np.array(list(itertools.product((0, -1, 1), repeat=directions) if probes > 1 else [[0] * directions]))
    for table in range(tables):
        lines, shift = pick.normal(size=(unit.shape[1], directions)), pick.uniform(0, 1, directions)
        place = unit @ lines / width + shift
        cell = np.floor(place)
        inside = place - cell
        cost = inside ** 2 @ (moves == -1).T + (1 - inside) ** 2 @ (moves == 1).T
        first = np.argsort(cost, axis=1, kind="stable")[:, :probes]
        name = np.full(first.shape, table * 4096 + unit.shape[1], np.uint64)
        for cells in np.moveaxis(cell[:, None].astype(np.int64) + moves[first], 2, 0):
            name = mixed(name * np.uint64(31) + cells.astype(np.uint64))
        found.append(name.view(np.int64))
    return np.concatenate(found, 1)


def _hashed(vectors: DataFrame, **shape) -> DataFrame:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = batch.column("embedding").to_pylist(), np.array([len(v) for v in batch.column("embedding").to_pylist()])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                most = max(VISITS // (shape["tables"] * shape["probes"]), 1)
                for part in np.array_split(own, -(-len(own) // most)):
                    names = _buckets(_unit([rows[i] for i in part]), **shape)
                    taken = batch.take(pa.array(np.repeat(part, names.shape[1])))
                    before = np.arange(names.shape[1]) // shape["probes"] * shape["probes"]
                    earlier = pa.array([row[:n] for row in names for n in before], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array(names.ravel()), *taken.columns, earlier],
                                                     ["bucket", "vec_id", "embedding", "earlier"])

    return vectors.mapInArrow(name, "bucket long, vec_id long, embedding array<double>, earlier array<long>")


def _nearest_in(k: int):
    """The ``k`` nearest of a chunk's vectors for each of its queries."""
    def compare(rows: pa.Table) -> pa.Table:
        ids, asks = rows.column("vec_id").to_numpy(), rows.column("asks").to_numpy(zero_copy_only=False)
        flat = rows.column("embedding").combine_chunks().flatten().to_numpy()
        unit, out = _unit(flat.reshape(len(ids), -1)), []
        stored, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        lists = rows.column("earlier").combine_chunks()
        earlier = lists.filter(pa.array(~asks)).flatten().to_numpy()
        names, code = np.unique(earlier, return_inverse=True)
        code = code.reshape(len(stored), len(earlier) // max(len(stored), 1))
        blocks = np.array_split(queries, -(-len(queries) // 256)) if len(queries) and len(stored) else []
        for q, near in ((q, near) for block in blocks for q, near in zip(block, unit[block] @ unit[stored].T)):
            # A vector that shares an earlier table's bucket with the query was compared there.
            near[np.isin(names, lists[q].values.to_numpy())[code].any(1) | (ids[stored] == ids[q])] = -9
            least = np.partition(near, -k)[-k] if len(near) > k else -8
            best = stored[near >= max(least - 1e-9, -8)]
            score = (unit[best] * unit[q]).sum(1)
            first = np.lexsort((ids[best], -score))[:k]
            out.append((np.full(len(first), ids[q]), ids[best][first], score[first]))
        query, found, score = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query_id": query, "vec_id": found, "score": score})

    return compare


def _compared(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Candidates of every query from the buckets that it visits.

    A query has a row for each bucket, far more than its table's size lets expect, so both
    joins are by merging: neither side is ever sent whole to every task.
    """
    sizes = stored.groupBy("bucket").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")).hint("merge")
    dealt = stored.join(sizes, "bucket").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")))
    visits = asked.join(sizes, "bucket").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    columns = ["bucket", "chunk", "vec_id", "embedding", "earlier"]
    both = dealt.select(*columns, F.lit(False).alias("asks")).union(visits.select(*columns, F.lit(True)))
    return both.groupBy("bucket", "chunk").applyInArrow(_nearest_in(k), "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def fitted(sample: np.ndarray, k: int, tables: int, directions: int, recall: float) -> tuple[float, int]:
    """Cell width and number of probes that find ``recall`` of the true neighbours in a
    ``sample`` of unit vectors with the fewest comparisons, or else most of them."""
    asked = np.arange(min(len(sample), 100))
    near = sample[asked] @ sample.T
    near[asked, asked] = -9
    best, tried = np.argsort(-near, axis=1)[:, :k], []
    for width in WIDTHS:
        own = _buckets(sample, tables, directions, width, 1)
        visits = _buckets(sample[asked], tables, directions, width, PROBES[-1]).reshape(len(asked), tables, -1)
        for probes in PROBES:
            met = np.stack([np.any([np.isin(own[:, t], v[t, :probes]) for t in range(tables)], 0) for v in visits])
            found = np.take_along_axis(met, best, 1).mean()
            tried.append((max(recall - found, 0), met.sum(), width, probes))
    return min(tried)[2:]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 2, directions: int = 7,
            recall: float = 0.97, sample: int = 2000) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (vec_id, embedding).

    Cell width and probes are fitted to at most ``sample`` vectors, so that ``recall`` of
    their neighbours are found; among all vectors neighbours are nearer and easier to find.

    Results are ranked from 1 by falling cosine and rising id; a vector of the query's
    own id is no result.  Vectors that are null or zero, have null or non-finite parts
    or no id take no part, and only vectors of one length are compared.  A query for
    which hashing finds fewer than ``k`` is compared with all vectors.
    """
    def usable(rows: DataFrame) -> DataFrame:
        fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
            F.col("vec_id").isNotNull() & fine).distinct()

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    stored = written(usable(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = written(usable(queries), "queries")
    some = [r.embedding for r in stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()]
    sizes = [len(v) for v in some]
    some = [v for v in some if len(v) == max(set(sizes), key=sizes.count)]
    width, probes = fitted(_unit(some), k, tables, directions, recall) if len(some) > k else (WIDTHS[-1], PROBES[-1])
    shape = {"tables": tables, "directions": directions, "width": width}
    found = written(_best(_compared(_hashed(stored, **shape, probes=1), _hashed(asked, **shape, probes=probes), k), k), "neighbours")
    enough = found.groupBy("query_id").count().filter(F.col("count") >= k)
    few = written(asked.join(enough, asked.vec_id == enough.query_id, "left_anti"), "few_found")
    if few.limit(1).count():
        everywhere = F.size("embedding").cast("long").alias("bucket"), F.array().cast("array<long>").alias("earlier")
        found = _best(found.drop("rank").union(_compared(stored.select("*", *everywhere), few.select("*", *everywhere), k)), k)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
