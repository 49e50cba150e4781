"""Fill-in-the-middle documents against a plain Python version, and back again."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from webtally.llm import fill_in_middle as M


def plain(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_plain_version_and_can_be_undone(spark):
    texts = [None, "", "a", " ", "One two, three.\nFour", "<P>", "a <S", "S> b<", "é ü\U0001F600x y", "<<P >P>", "\r\n\x00 z", "Z" * 5000]
    rows = [(i, t, "x") for i, t in enumerate(texts * 12)] + [(None, "no id at all", "x"), (4, texts[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = M.rearranged(docs).withColumn("back", M.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc.doc_id, r.doc.text), r
        assert r.back == (r.doc.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert M.rearranged(docs.limit(0)).count() == 0


def test_units_of_texts_longer_than_one_match():
    size = M.MATCHED_AT_ONCE
    for text in ("ab, " * size, "x" * (3 * size) + ".", "." * (size - 1) + "abc" + "." * size, "é" * (2 * size)):
        assert M.unit_ends(text).tolist() == [m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]
