"""Pieces shared by the text operators: words, hashes and written tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.operators.common import bounded_broadcast
from webtally.session import new_work_dir

# A word is a run of digits, letters A-Z (read as a-z) and any bytes above 0x7F.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
LOWER_WORDS = bytes(ord(" ") if b in _SEPARATORS else b + 32 if 65 <= b <= 90 else b
                    for b in range(256))

# Rows that may be sent to every task: tens of megabytes.
MOST_SENT = 300_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text, in order."""
    return text.translate(LOWER_WORDS).split()


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Later steps then start from the files: a lost executor costs no more than
    its running tasks, and nothing upstream is computed a second time.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def of_keys(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """The ``rows`` whose ``keys`` are in ``wanted``, a written table.

    Up to ``MOST_SENT`` keys go to every task, and the rows stay where they are.
    """
    return rows.join(bounded_broadcast(wanted.select(*keys).distinct(), MOST_SENT), list(keys), "left_semi")


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal low bits mean nothing."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class SpanHashes:
    """64-bit hashes of any spans of one byte string, from a running sum.

    Byte ``i`` adds ``code * base**i``; the sum over a span, divided by
    ``base**start``, depends on the span's bytes alone.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, seed: int = 0):
        self._grow(len(data) + 1)
        codes = _BYTE_CODES if not seed else mixed(_BYTE_CODES + np.uint64(seed))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * self._powers[:len(data)], out=self.sums[1:])

    @classmethod
    def _grow(cls, n: int) -> None:
        if len(cls._powers) < n:
            n = max(n, 1 << 16)
            inverse = np.uint64(pow(int(_BASE), -1, 2**64))
            for name, base in (("_powers", _BASE), ("_inverses", inverse)):
                table = np.full(n, base, np.uint64)
                table[0] = 1
                setattr(cls, name, np.multiply.accumulate(table))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self._inverses[starts])


def text_slices(column: pa.Array, most_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of a binary column, some at a time: the first row's
    number, their joined bytes and the offsets of each text in them.

    A slice holds about ``most_bytes``, or one text if that is longer.
    """
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        own = offsets[first:last + 1].astype(np.int64)
        yield first, data[own[0]:own[-1]], own - own[0]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of joined texts, and each text's first word number.

    The second array has one more entry than there are texts, as offsets have.
    """
    lower = np.frombuffer(LOWER_WORDS, np.uint8)[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = lower != 32
    begins, follows = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    cut = edges[inside[edges] & inside[edges + 1]]  # two texts that touch without a separator
    begins[cut] = follows[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(follows)
    return SpanHashes(lower).of(starts, ends), np.searchsorted(starts, offsets)
