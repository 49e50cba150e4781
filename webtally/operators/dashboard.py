"""The dashboard's female and male series, decoded from result payloads.

Records are ordered by (timestamp, partition, offset).  Each payload sets
female and/or male; the series carries each value forward until a later
record replaces it.  The carry-forward runs inside hour partitions and each
hour is seeded from a small table of earlier hours' last values, so no
single task sees the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.functions import codes as K
from webtally.functions.logline import floor_time

ORDER = ["timestamp", "partition", "offset"]
# Rows per carry-forward partition: one hour of record time.
SEGMENT_SECONDS = 3600


def decoded_records(msgs: DataFrame) -> DataFrame:
    """Records whose payload is a JSON array of objects, with the counts they set."""
    text = K.message_text("value")
    objs = msgs.select(*ORDER, K.payload_objects(text).alias("__o")) \
        .filter(F.col("__o").isNotNull())
    c = K.decode_counts(F.col("__o"))
    return objs.select(*ORDER, c["female"].alias("female"), c["male"].alias("male"))


def json_to_counts(msgs: DataFrame) -> DataFrame:
    return decoded_records(msgs).select("partition", "offset", "female", "male")


def _carry_forward(df: DataFrame, cols: list[str]) -> DataFrame:
    """Last non-NULL value of each column in ORDER, starting from 0."""
    df = df.withColumn("__seg", floor_time(F.col("timestamp"), SEGMENT_SECONDS))
    inside = Window.partitionBy("__seg").orderBy(*ORDER) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in cols:
        df = df.withColumn(f"__in_{c}", F.last(c, ignorenulls=True).over(inside))
    # Each segment's final values: one row per hour of history.
    seg_last = df.groupBy("__seg").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*ORDER)))
          .alias(f"__last_{c}") for c in cols])
    earlier = Window.orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    seeds = seg_last.select("__seg", *[F.last(f"__last_{c}", ignorenulls=True).over(earlier)
                                       .alias(f"__seed_{c}") for c in cols])
    out = df.join(seeds, "__seg")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(f"__in_{c}"), F.col(f"__seed_{c}"),
                                           F.lit(0)).cast("bigint"))
    return out.drop("__seg", *[f"__in_{c}" for c in cols], *[f"__seed_{c}" for c in cols])


def dashboard_feed(msgs: DataFrame) -> DataFrame:
    """One row per parsed record with the series values after it."""
    series = _carry_forward(decoded_records(msgs), ["female", "male"])
    return series.select(*ORDER, "female", "male",
                         F.concat_ws(",", F.col("female").cast("string"),
                                     F.col("male").cast("string")).alias("display"))


def recent_points(msgs: DataFrame, latest, points: int = 20) -> DataFrame:
    """The series at each of the last ``points`` whole seconds up to ``latest``.

    ``latest`` is the newest record time truncated to the second.  Every
    record is assigned to the first tick at or after it (records older than
    the first tick go to the first tick); per tick only the last value of
    each count survives the map-side aggregation, and the ticks are then
    carried forward in order.
    """
    rec = decoded_records(msgs)
    first_tick = F.lit(latest) - F.make_interval(secs=F.lit(points - 1))
    ts = F.col("timestamp")
    ceil_tick = F.when(floor_time(ts, 1) == ts, ts).otherwise(
        floor_time(ts, 1) + F.make_interval(secs=F.lit(1)))
    tick = F.greatest(ceil_tick, first_tick)
    key = F.struct(*ORDER)
    per_tick = rec.filter(ts <= F.lit(latest)).groupBy(tick.alias("tick")).agg(
        F.max_by(F.col("female"), F.when(F.col("female").isNotNull(), key)).alias("female"),
        F.max_by(F.col("male"), F.when(F.col("male").isNotNull(), key)).alias("male"))
    ticks = rec.sparkSession.range(points).select(
        (F.lit(latest) - F.make_interval(secs=F.col("id").cast("int"))).alias("tick"))
    joined = ticks.join(per_tick, "tick", "left")
    w = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "tick",
        F.coalesce(F.last("female", ignorenulls=True).over(w), F.lit(0)).cast("bigint")
        .alias("female"),
        F.coalesce(F.last("male", ignorenulls=True).over(w), F.lit(0)).cast("bigint")
        .alias("male"))


def payload_audit(msgs: DataFrame) -> DataFrame:
    return msgs.select(K.audit_status(K.message_text("value")).alias("status")) \
        .groupBy("status").agg(F.count(F.lit(1)).alias("records"))
