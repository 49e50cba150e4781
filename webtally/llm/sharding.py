"""Rows dealt into shards of nearly equal size by a histogram sort.

Every row has a 124-bit key, a checksum of its group followed by one of its id, and a
shard is a range of keys.  To find the borders, all rows are counted into the gaps
between some probes, which gives the exact size of everything below each probe.  New
probes are then spread inside the gaps that hold a border, until every border is near
enough to its target.  Only these counts reach the driver: a few hundred rows a pass.
The rows themselves move once, when their shards are known.

Rows of one group are neighbours.  Borders fall between groups where sizes allow it, and
cut a group in two only when it is too large for that.
"""

from __future__ import annotations

from bisect import bisect_right
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.common import written

KEY = "decimal(38,0)"
HALF = 2**62
PROBES = 16


def _gap(probes: list[int], first: int = 0) -> Column:
    """How many of the sorted ``probes`` are at or below a row's key, by halving."""
    if not probes:
        return F.lit(first)
    middle = len(probes) // 2
    probe = F.lit(Decimal(probes[middle])).cast(KEY)
    return F.when(F.col("key") < probe, _gap(probes[:middle], first)).otherwise(
        _gap(probes[middle + 1:], first + middle + 1))


def _spread(low: int, high: int, n: int = PROBES) -> list[int]:
    """Probes above ``low`` and up to ``high``, between groups if there are several."""
    unit = HALF if low // HALF < high // HALF else 1
    low, high = low // unit, high // unit
    return [(low - (low - high) * i // n) * unit for i in range(1, n + 1)]


def borders(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The first key of every shard but the first, for rows of (key, size).

    Each border is within ``tolerance`` of a shard's size of its target, or else the
    nearest one that the rows allow.
    """
    found, probes = {}, _spread(0, HALF * HALF - 1, PROBES * shards)
    while len(found) < shards - 1:
        probes = sorted(set(probes))
        gaps = {r.gap: r for r in keyed.groupBy(_gap(probes).alias("gap")).agg(
            F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
        below = [0, *accumulate(gaps[g].size if g in gaps else 0 for g in range(len(probes) + 1))]
        edges, total = [0, *probes, HALF * HALF], below[-1]
        probes = []
        for shard in set(range(1, shards)) - found.keys():
            target = total * shard // shards
            gap = min(bisect_right(below, target), len(edges) - 1) - 1
            before, after = target - below[gap], below[gap + 1] - target
            low, high = (int(gaps[gap].low), int(gaps[gap].high)) if gap in gaps else (0, 0)
            if min(before, after) <= tolerance * total / shards or low == high:
                found[shard] = edges[gap] if before <= after else edges[gap + 1]
            else:
                probes += [low, *_spread(low, high), high + 1]
    return [found[shard] for shard in range(1, shards)]


def into_shards(rows: DataFrame, group: Column, row_id: Column, size: Column, shards: int = 8,
                tolerance: float = 0.005) -> DataFrame:
    """``rows`` as ``row``, each with its ``size``, ``shard`` and ``slot``, both from 0.

    Slots run without gaps inside a shard.  A row without ``size`` weighs nothing.  Rows
    that agree in ``group`` and ``row_id`` stay in one shard; rows with a null id are told
    apart.  Fewer rows than shards leave some shards empty.
    """
    part = F.shiftright(F.monotonically_increasing_id(), 33)
    code = F.pmod(F.xxhash64(group), F.lit(HALF)).cast(KEY)
    own = F.pmod(F.when(row_id.isNull(), F.xxhash64(F.monotonically_increasing_id())).otherwise(F.xxhash64(row_id)),
                 F.lit(HALF)).cast(KEY)
    keyed = written(rows.select(
        F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        (code * F.lit(Decimal(HALF)).cast(KEY) + own).cast(KEY).alias("key"), part.alias("part")), "sharding")
    placed = keyed.withColumn("shard", _gap(borders(keyed, shards, tolerance)))
    # Rows are numbered within their shard's share of one input partition, which is
    # never large; the shares' sizes, summed up, say where each begins.
    shares = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own_share = Window.partitionBy("shard", "part").orderBy("key")
    return (placed.withColumn("place", F.row_number().over(own_share) - 1).join(starts, ["shard", "part"])
            .select("row", "size", "shard", (F.col("start") + F.col("place")).alias("slot")))
