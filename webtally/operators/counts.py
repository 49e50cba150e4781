"""Windowed gender-code counts and the payloads the result topic carries.

Windows are epoch-aligned intervals of record time built with Spark's
``window`` expression, so the same code runs in batch and in Structured
Streaming.  Zero retention (a code once seen reports 0 in later windows
without it) is built from a per-code spine of windows that is generated in
bounded blocks, so no code's history is ever expanded inside one row or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions import codes as K
from webtally.functions.logline import floor_time

# Windows per spine block: one block is generated, shuffled and expanded as
# one unit, so it bounds the rows any single generator call produces.
SPINE_BLOCK = 3600


def message_tokens(msgs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per token of every record, with the record timestamp.

    With ``keep_empty`` a record without tokens gives one row whose code is
    NULL, so it still marks the time span of the stream.
    """
    text = K.message_text("value")
    explode = F.explode_outer if keep_empty else F.explode
    return msgs.select("timestamp", explode(K.tokens(text)).alias("code"))


def token_counts(msgs: DataFrame) -> DataFrame:
    return message_tokens(msgs).groupBy(F.col("code").alias("token")) \
        .agg(F.count(F.lit(1)).alias("n"))


def counts_by_window(tokens: DataFrame, length: str, slide: str) -> DataFrame:
    """Counts per (window_start, code), in batch or as a stream.

    Tokens are counted once, per ``slide``.  Longer windows then add up the counts that
    they share, so no message is copied for each window that holds it.  A NULL code
    counts 0.
    """
    if seconds(length) % seconds(slide):
        raise ValueError(f"windows of {length} cannot start every {slide}")
    counts = tokens.groupBy(F.window("timestamp", slide), "code").agg(F.count("code").alias("count"))
    if seconds(length) != seconds(slide):
        longer = F.window(F.window_time("window"), length, slide)
        counts = counts.groupBy(longer, "code").agg(F.sum("count").alias("count"))
    return counts.select(F.col("window.start").alias("window_start"), "code", "count")


def window_counts(msgs: DataFrame, length: str = "1 second", slide: str | None = None) -> DataFrame:
    """Counts per (window, code) with count > 0."""
    end = F.col("window_start") + F.make_interval(secs=F.lit(seconds(length)))
    return counts_by_window(message_tokens(msgs), length, slide or length).select(
        "window_start", end.alias("window_end"), "code", "count")


def seconds(interval: str) -> int:
    n, unit = interval.split()
    mult = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
            "day": 86400, "days": 86400}[unit]
    return int(n) * mult


def _spread(df: DataFrame) -> int:
    """Tasks over which expanded blocks are spread: the cluster's cores."""
    return df.sparkSession.sparkContext.defaultParallelism


def _code_blocks(counts: DataFrame, step: int, lo: int | None, hi: int | None) -> DataFrame:
    """One row per (code, block) that the zero-retention output covers.

    ``counts`` holds (window_start, code, count); rows with a NULL code mark
    windows of records without codes, which bound the span but are not
    reported.  A code covers its windows from its first non-zero window to
    the last window of the whole span, cut to [lo, hi] (epoch seconds) when
    given.  Blocks are ``SPINE_BLOCK`` windows long.
    """
    spans = counts.groupBy("code").agg(F.min(F.unix_seconds("window_start")).alias("f"),
                                       F.max(F.unix_seconds("window_start")).alias("last"))
    newest = counts.agg(F.max(F.unix_seconds("window_start"))).scalar()
    spans = spans.withColumn("e", newest).filter(F.col("code").isNotNull())
    if lo is not None:
        spans = spans.withColumn("lo", F.greatest(F.col("f"), F.lit(lo)))
    else:
        spans = spans.withColumn("lo", F.col("f"))
    if hi is not None:
        spans = spans.withColumn("e", F.least(F.col("e"), F.lit(hi)))
    spans = spans.filter(F.col("lo") <= F.col("e"))
    block = step * SPINE_BLOCK
    return spans.select("code", "f", "lo", "e", F.explode(F.sequence(
        F.floor((F.col("lo") - F.col("f")) / block), F.floor((F.col("e") - F.col("f")) / block)))
        .alias("k"))


def _block_counts(counts: DataFrame, step: int) -> DataFrame:
    """Non-zero counts gathered per (code, block) as a map window -> count.

    A block holds at most ``SPINE_BLOCK`` windows, so each map is bounded.
    Blocks are numbered from the code's first window, like ``_code_blocks``.
    """
    block = step * SPINE_BLOCK
    nz = counts.filter(F.col("code").isNotNull()).select(
        "code", F.unix_seconds("window_start").alias("s"), "count")
    firsts = nz.groupBy("code").agg(F.min("s").alias("f"))
    keyed = nz.join(firsts, "code").withColumn("k", F.floor((F.col("s") - F.col("f")) / block))
    return keyed.groupBy("code", "k").agg(
        F.map_from_entries(F.collect_list(F.struct("s", "count"))).alias("m"))


def _block_windows(step: int):
    """Window starts of block ``k`` of a code, clipped to [lo, e]."""
    block = step * SPINE_BLOCK
    start = F.greatest(F.col("lo"), F.col("f") + F.col("k") * block)
    start = F.col("f") + F.ceil((start - F.col("f")) / step) * step
    stop = F.least(F.col("e"), F.col("f") + (F.col("k") + 1) * block - 1)
    return F.when(start <= stop, F.sequence(start, stop, F.lit(step))) \
        .otherwise(F.array().cast("array<bigint>"))


def _with_zeros(counts: DataFrame, step: int, lo: int | None = None,
                hi: int | None = None) -> DataFrame:
    """Zero-retention rows (window_start, code, count) from non-zero counts.

    Every code gets a row for each window from its first non-zero window to
    the end of the span.  The (code, block) list and the per-block count maps
    are both small; windows are expanded after their join, block by block,
    so the zero rows are never shuffled.
    """
    blocks = _code_blocks(counts, step, lo, hi)
    joined = blocks.join(_block_counts(counts, step), ["code", "k"], "left")
    # The joined rows are few and small, so adaptive execution would pack them
    # into one task; an explicit spread lets every task expand its blocks.
    joined = joined.repartition(_spread(counts), "code", "k")
    return joined.select("code", "m", F.explode(_block_windows(step)).alias("s")).select(
        F.timestamp_seconds("s").alias("window_start"), "code",
        F.coalesce(F.try_element_at("m", F.col("s")), F.lit(0)).cast("bigint").alias("count"))


def zero_payloads(counts: DataFrame, step: int, size: int, lo: int | None = None,
                   hi: int | None = None, spans: DataFrame | None = None) -> DataFrame:
    """One payload per window with zero retention, built block by block.

    ``spans`` gives each code's first and last window in epoch seconds
    (columns code, first, last; a NULL code marks windows of records without
    codes); it defaults to the spans found in ``counts``.  When it is given,
    ``counts`` need only hold the windows in [lo, hi].  Blocks are aligned to
    the span's first window, so every code's block k covers the same windows;
    per block the codes present (with their first window and count map) are
    gathered into one small row, and each window's payload lists the codes
    seen by then.
    """
    block = step * SPINE_BLOCK
    if spans is None:
        spans = counts.groupBy("code").agg(
            F.min(F.unix_seconds("window_start")).alias("first"),
            F.max(F.unix_seconds("window_start")).alias("last"))
    spans = spans.select("code", F.col("first").alias("f"), F.col("last").alias("last"))
    coded = spans.filter(F.col("code").isNotNull())
    spans = coded.withColumn("e", spans.agg(F.max("last")).scalar()) \
        .withColumn("g", coded.agg(F.min("f")).scalar())
    spans = spans.withColumn("lo", F.greatest(F.col("f"), F.lit(lo)) if lo is not None
                             else F.col("f"))
    if hi is not None:
        spans = spans.withColumn("e", F.least(F.col("e"), F.lit(hi)))
    spans = spans.filter(F.col("lo") <= F.col("e"))
    blocks = spans.select("code", "f", "lo", "e", "g", F.explode(F.sequence(
        F.floor((F.col("lo") - F.col("g")) / block),
        F.floor((F.col("e") - F.col("g")) / block))).alias("k"))
    nz = counts.filter(F.col("code").isNotNull()).select(
        "code", F.unix_seconds("window_start").alias("s"), "count")
    maps = nz.join(spans.select("code", "g"), "code") \
        .withColumn("k", F.floor((F.col("s") - F.col("g")) / block)) \
        .groupBy("code", "k").agg(F.map_from_entries(F.collect_list(F.struct("s", "count")))
                                  .alias("m"))
    per_block = blocks.join(maps, ["code", "k"], "left").groupBy("k").agg(
        F.first("g").alias("g"), F.min("lo").alias("lo"), F.max("e").alias("e"),
        F.array_sort(F.collect_list(F.struct("code", "f", "m")),
                     lambda a, b: F.when(a["code"] < b["code"], -1)
                     .when(a["code"] > b["code"], 1).otherwise(0)).alias("codes"))
    per_block = per_block.repartition(_spread(counts), "k")
    start = F.greatest(F.col("lo"), F.col("g") + F.col("k") * block)
    stop = F.least(F.col("e"), F.col("g") + (F.col("k") + 1) * block - 1)
    wins = per_block.select("codes", F.explode(F.sequence(start, stop, F.lit(step))).alias("s"))
    entries = F.transform(F.filter("codes", lambda c: c["f"] <= F.col("s")),
                          lambda c: F.create_map(c["code"], F.coalesce(
                              F.try_element_at(c["m"], F.col("s")), F.lit(0)).cast("bigint")))
    return wins.select(F.timestamp_seconds("s").alias("window_start"),
                       F.timestamp_seconds(F.col("s") + size).alias("window_end"),
                       F.to_json(entries).alias("payload"))


def _coded_tokens(msgs: DataFrame, codes: tuple[str, ...] | None) -> DataFrame:
    t = message_tokens(msgs, keep_empty=True)
    if codes:
        t = t.withColumn("code", F.when(F.col("code").isin(*codes), F.col("code")))
    return t


def raw_window_counts(msgs: DataFrame, length: str = "1 second", slide: str | None = None,
                      codes: tuple[str, ...] | None = None) -> DataFrame:
    """Counts per (window_start, code), plus NULL-code rows marking windows
    whose records carry no (accepted) code; the input of zero retention."""
    return counts_by_window(_coded_tokens(msgs, codes), length, slide or length)


def counts_with_zeros(msgs: DataFrame, length: str = "1 second",
                      codes: tuple[str, ...] | None = None) -> DataFrame:
    """Tumbling counts where a code, once seen, reports 0 in later windows.

    The windows run from the one holding the earliest record to the one
    holding the latest.  With ``codes`` only those tokens are counted; the
    other records still bound the span.
    """
    return _with_zeros(raw_window_counts(msgs, length, None, codes), seconds(length))


def sliding_counts_with_zeros(msgs: DataFrame, length: str = "7 seconds",
                              slide: str = "1 second") -> DataFrame:
    """Sliding-window counts with zero retention, by window start.

    Windows run from the first holding the earliest record to the last
    holding the latest; a code counts 0 in later windows without its tokens.
    """
    return _with_zeros(raw_window_counts(msgs, length, slide), seconds(slide))


def live_payloads(msgs: DataFrame, length: str = "1 second",
                  slide: str | None = None) -> DataFrame:
    """Every window's payload with zero retention (tumbling or sliding)."""
    step = seconds(slide or length)
    return zero_payloads(raw_window_counts(msgs, length, slide), step, seconds(length))


def window_payloads(counts: DataFrame, length: str = "1 second") -> DataFrame:
    """One JSON payload per window from (window_start, code, count) rows."""
    size = seconds(length)
    per_window = counts.groupBy("window_start").agg(
        F.collect_list(F.struct("code", "count")).alias("__c"))
    return per_window.select(
        "window_start",
        F.timestamp_seconds(F.unix_seconds("window_start") + size).alias("window_end"),
        K.payload(F.col("__c")).alias("payload"))


def dedup_token_counts(msgs: DataFrame) -> DataFrame:
    """Token counts before and after removing producer retries.

    A retry repeats an earlier record's value bytes and timestamp; such
    records are one message.  Both counts come from one aggregation over the
    distinct (value, timestamp) pairs weighted by their record counts.
    """
    per_msg = msgs.groupBy("value", "timestamp").agg(F.count(F.lit(1)).alias("copies"))
    t = per_msg.select("copies", F.explode(K.tokens(K.message_text("value"))).alias("token"))
    return t.groupBy("token").agg(F.count(F.lit(1)).alias("n"),
                                  F.sum("copies").cast("bigint").alias("raw_n"))


def gender_share_hourly(msgs: DataFrame) -> DataFrame:
    t = message_tokens(msgs).filter(F.col("code").isin(*K.VALID_CODES))
    hourly = t.groupBy(floor_time(F.col("timestamp"), 3600).alias("hour")).agg(
        F.count(F.when(F.col("code") == K.FEMALE, 1)).alias("female"),
        F.count(F.when(F.col("code") == K.MALE, 1)).alias("male"))
    return hourly.withColumn("female_share",
                             F.col("female") / (F.col("female") + F.col("male")))
