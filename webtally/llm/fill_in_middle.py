"""Documents rearranged so that a model learns to fill a gap from both sides.

A text is a row of units: a run of letters A-Z of either case, or any other single
character.  Two cuts between units divide it into prefix, middle and suffix.  One match
of a repeated group takes all units at once, and the regex library keeps the end of
every repetition: their number and both cuts come from that list.

Markers name the parts.  ``psm`` stands for ``<P>`` prefix ``<S>`` suffix ``<M>``
middle, ``spm`` for the suffix first.  Some documents stay ``plain``: empty ones, those
that hold a marker themselves, and a fixed share of the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = regex.compile("([A-Za-z]++|[^A-Za-z])*+")
RUN_END = regex.compile("(?![A-Za-z])")

# Code points in one match.  It holds about 150 bytes for each unit and cannot
# take more than some 4 million; a longer text is matched piece by piece.
MATCHED_AT_ONCE = 1 << 18

MARKER = "<[PSM]>"


def unit_ends(text: str) -> np.ndarray:
    """The end of every unit of ``text``, in code points."""
    ends, at = [np.zeros(0, np.int64)], 0
    while at < len(text):
        stop = RUN_END.search(text, min(at + MATCHED_AT_ONCE, len(text))).start()
        ends.append(np.array(UNITS.fullmatch(text, at, stop).ends(1), np.int64))
        at = stop
    return np.concatenate(ends)


def _cuts(texts: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Number of units, and the code points before each cut."""
    rows = []
    for text, *draws in zip(texts, a, b):
        ends = unit_ends(text)
        cuts = sorted(draw % (len(ends) + 1) for draw in draws)
        rows.append((len(ends), *(int(ends[cut - 1]) if cut else 0 for cut in cuts)))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def rearranged(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) as ``doc``, with ``n`` units, ``form``, ``output`` and the
    lengths ``prefix_chars`` and ``middle_chars``, which are null for a plain document.

    ``seed`` and the id alone decide cuts and form, so repeated rows come out alike, and
    a null id counts as an empty one.  A null text is empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    found = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"), F.array(*draws).alias("draws"))
    cuts = F.pandas_udf(_cuts, "n long, first long, second long")
    found = found.withColumn("cuts", cuts("text", F.col("draws")[0], F.col("draws")[1]))
    plain = (text == "") | text.rlike(MARKER) | (F.col("draws")[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    cut = F.col("form") != "plain"
    return found.withColumn("form", form).select(
        "doc", F.col("cuts.n").alias("n"), "form",
        F.when(cut, F.col("cuts.first")).alias("prefix_chars"),
        F.when(cut, F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
        .when(cut, F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
        .otherwise(text).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, MARKER, -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
