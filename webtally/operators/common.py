"""Small shared building blocks: bounded broadcast, ranking, numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.session import written

# Largest lookup table that is shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking its size.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unchanged, so the join falls back to a shuffle join planned by Spark.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    ``limit`` after ``orderBy`` plans a TakeOrderedAndProject: each task keeps
    its own n best rows, so only n rows per task move.  The numbering window
    then runs over at most n rows.
    """
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(df: DataFrame, n: int, group: list[str], order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n within the group.

    ``row_number() <= n`` lets Spark insert a WindowGroupLimit before the
    shuffle, so a large group sends only its n best rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= n)


def numbered(df: DataFrame, *order: str, out: str = "seq") -> DataFrame:
    """``df`` with its rows numbered from 1 in ``order``, in parallel.

    The rows are written once, dealt into ranges and sorted.  Spark numbers them within
    each range, and the sizes of the ranges before it, a few rows, give the rest.
    """
    place = F.monotonically_increasing_id()  # the range in the upper bits, the row in the lower 33
    ranges = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", place), "numbered")
    ranges = ranges.withColumn("__range", F.shiftright("__place", 33))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("__range").agg(F.count("*").alias("n")).select(
        "__range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    # One row for each range, and there are no more of them than shuffle partitions.
    return ranges.join(F.broadcast(starts), "__range").withColumn(
        out, F.col("__start") + F.col("__place").bitwiseAND(F.lit(2**33 - 1)) + 1).select(*df.columns, out)
