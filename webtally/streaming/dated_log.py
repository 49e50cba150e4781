"""Rows of many micro-batches, filed by date, so that a batch reads only its own dates.

A stream that must not count a line twice needs to know the lines counted so far.  Kept
in the stream's state they would stay for ever and pass through every batch.  Filed by
arrival date they can be looked up for the dates that a batch holds, which is today's
folder and, for a file read late, that of its day.

Each batch has a folder of its own under every date, and a batch that is tried again
replaces what it wrote.  When a date is over, ``close`` merges its folders into one, and
readers take that instead; the small ones may then be expired by the store.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators.weblog import LINE_KEY
from webtally.session import file_system
from webtally.sources.sinks import write_whole


@dataclass(frozen=True)
class DatedLog:
    """A log under ``path`` with rows of ``schema``."""

    path: str
    schema: str

    def add(self, rows: DataFrame, batch: int) -> None:
        """File ``rows`` by their column ``date``."""
        (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "batch").parquet(f"{self.path}/open"))

    def _batches(self, spark: SparkSession, part: str, dates: list[dt.date] | None) -> dict[str, list[int]]:
        """The batches of every date in one part of the log, in order."""
        wanted = "*" if dates is None else "{" + ",".join(map(str, dates)) + "}"
        fs, pattern = file_system(spark, f"{self.path}/{part}/date={wanted}/batch=*")
        found = defaultdict(list)
        for status in fs.globStatus(pattern) or []:
            date, batch = re.search(r"date=([^/]+)/batch=(\d+)$", status.getPath().toString()).groups()
            found[date].append(int(batch))
        return {date: sorted(batches) for date, batches in found.items()}

    def read(self, spark: SparkSession, dates: list[dt.date] | None = None, before: int | None = None) -> DataFrame | None:
        """All rows, or those of some ``dates`` from batches ``before`` one; None if there are none."""
        merged, paths = self._batches(spark, "closed", dates), []
        paths += [f"{self.path}/closed/date={date}/batch={batches[-1]}" for date, batches in merged.items()]
        for date, batches in self._batches(spark, "open", dates).items():
            since = merged.get(date, [-1])[-1]
            paths += [f"{self.path}/open/date={date}/batch={b}" for b in batches if b > since and (before is None or b < before)]
        return spark.read.schema(self.schema).parquet(*paths) if paths else None

    def close(self, spark: SparkSession, dates: list[dt.date], batch: int,
              merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Merge each date's folders from before ``batch``, if it has several new ones.

        ``merge`` may add rows up.  A date that is read late can be closed again.
        """
        merged = self._batches(spark, "closed", dates)
        for date, batches in self._batches(spark, "open", dates).items():
            done = [b for b in batches if b < batch]
            if sum(b > merged.get(date, [-1])[-1] for b in done) > 1:
                rows = self.read(spark, [dt.date.fromisoformat(date)], before=batch)
                write_whole(merge(rows) if merge else rows, f"{self.path}/closed", f"date={date}/batch={done[-1]}")


LINES = "path string, line_no int"


def take_new(landed: DataFrame, taken: DatedLog, batch: int, use: Callable[[DataFrame], None]) -> list[dt.date]:
    """Give ``use`` the landed log lines that no earlier batch has taken, each once and
    with its arrival ``date``, and note them in ``taken``.

    Returns dates that are over: lines are still expected for the newest two, and a week
    back catches up after a pause.
    """
    spark, landed = landed.sparkSession, landed.withColumn("date", F.to_date("arrived_at"))
    dates = sorted(r.date for r in landed.select("date").distinct().collect())
    if not dates:
        return []
    new, known = landed.dropDuplicates(LINE_KEY), taken.read(spark, dates, before=batch)
    new = (new if known is None else new.join(known, LINE_KEY, "left_anti")).persist()
    try:
        taken.add(new.select("date", *LINE_KEY), batch)
        use(new)
    finally:
        new.unpersist()
    over = {dates[-1] - dt.timedelta(days=n) for n in range(2, 9)}
    over = sorted(over | {d for d in dates if d <= dates[-1] - dt.timedelta(days=2)})
    taken.close(spark, over, batch)
    return over


class CountedLines:
    """What a stream has added up from landed log lines, each counted once.

    ``merge`` adds up rows of ``schema``, such as counts by key.
    """

    def __init__(self, out_dir: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.taken, self.totals, self.merge = DatedLog(f"{out_dir}/lines", LINES), DatedLog(f"{out_dir}/totals", schema), merge

    def add(self, landed: DataFrame, batch: int, count: Callable[[DataFrame], DataFrame]) -> None:
        """Add ``count`` of the new lines, which keeps their column ``date``."""
        over = take_new(landed, self.taken, batch, lambda new: self.totals.add(count(new), batch))
        self.totals.close(landed.sparkSession, over, batch, self.merge)

    def read(self, spark: SparkSession) -> DataFrame:
        """What all batches add up to."""
        rows = self.totals.read(spark)
        return self.merge(spark.createDataFrame([], self.totals.schema) if rows is None else rows)
