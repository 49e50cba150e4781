"""Token ids, token files, packing and token totals against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from webtally.llm import packing, token_files, token_totals, tokens
from webtally.llm.common import written

TEXTS = ["It's  a test,\n\n we'll see 123 things…", "ÉTÉ à la PLAGE 2²", "ΣΑΣ İstanbul 日本語 x y\u001ez",
         "a" * 3000, "", None, " ", "\r\n\t ' ''s <|endoftext|> 'S", "tab\tand\u000bmore  ", "é ŉ ſ Ÿ ­"]


def rows(n: int = 60) -> list[tuple]:
    """Rows made up for the test: odd texts, repeated rows, a null id and long texts."""
    pick = random.Random(3)
    words = ["the", "Words", "of", "texts,", "12", "naïve", "(end)."]
    texts = TEXTS + [" ".join(pick.choices(words, k=pick.randint(1, 400))) for _ in range(n)]
    made = [(i, t, "s" if i % 3 else None, "en") for i, t in enumerate(texts)]
    return made + [made[0], made[12], (None, "no id here", "s", None)]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(rows(), "doc_id long, text string, source string, lang string")


@lru_cache
def library(file: str) -> Tokenizer:
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    t.encode_special_tokens = True
    return t


def ids_of(file: str, text: str | None) -> np.ndarray:
    return np.array(library(file).encode(text or "", add_special_tokens=False).ids, "<u4")


@pytest.mark.parametrize("file", [tokens.BYTE_BPE, tokens.WORD_BPE])
def test_cached_pieces_give_the_librarys_ids(file):
    encode = tokens.encoder(tokens.tokenizer_path(file)).encode
    every = [*map(chr, range(0x250)), *map(chr, range(0x2000, 0x2070))]
    pick = random.Random(5)
    texts = [t or "" for t in TEXTS] + ["".join(pick.choices(every, k=30)) for _ in range(300)] + [
        "".join(pick.choices("ab 'sS\n\t1.é€²", k=30)) for _ in range(300)]
    for text in texts:
        assert encode(text) == ids_of(file, text).tobytes(), repr(text)


def test_token_files_round_trip(docs, tmp_path):
    path = tokens.tokenizer_path(tokens.WORD_BPE)
    manifest = token_files.write_token_files(docs, path, str(tmp_path))
    got = token_files.read_token_files(manifest, str(tmp_path)).orderBy("start").collect()
    start, want = 0, []
    for doc_id, text, *_ in sorted(rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.append(ids_of(tokens.WORD_BPE, text), np.uint32(1)).astype("<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_packing_places_every_token_once_and_leaves_no_gap(docs):
    size = 128
    got = packing.pack(docs.withColumn("length", docs.doc_id), tokens.tokenizer_path(tokens.BYTE_BPE), size).collect()
    texts, seen, sequences = dict((r[0], r[1]) for r in rows()), defaultdict(int), defaultdict(list)
    for r in got:
        ids = np.append(ids_of(tokens.BYTE_BPE, texts[r.doc_id]), np.uint32(0)).astype("<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == size or r.piece == 0
        seen[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    copies = {0: 2, 12: 2}
    assert seen == {k: copies.get(k, 1) * (len(ids_of(tokens.BYTE_BPE, t)) + 1) for k, t in texts.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) == -(-sum(seen.values()) // size)


def test_fullest_combination_equals_trying_all():
    pick = random.Random(1)
    for _ in range(200):
        counts = {pick.randint(1, 30): pick.randint(1, 3) for _ in range(5)}
        room, sums = pick.randint(0, 80), {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert all(n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)


def test_totals_follow_inserts_revisions_and_deletes(spark, docs, tmp_path):
    store = str(tmp_path / "totals")
    path = tokens.tokenizer_path(tokens.BYTE_BPE)
    first = token_totals.token_counts(docs, path, "v1")
    assert token_totals.totals(spark, store).count() == 0
    token_totals.commit_batch(token_totals.inserted(first), store, "a")
    token_totals.commit_batch(token_totals.inserted(first), store, "a")  # a replay
    second = first.withColumn("version", first.version.substr(1, 1))
    token_totals.commit_batch(token_totals.revised(first.filter("doc_id < 20"), second.filter("doc_id < 20")), store, "b")
    token_totals.commit_batch(token_totals.deleted(first.filter("doc_id >= 40")), store, "c")
    want = defaultdict(lambda: [0, 0])
    for doc_id, text, source, lang in rows():
        if doc_id is None or doc_id < 40:
            key = (source, lang, "v" if doc_id is not None and doc_id < 20 else "v1")
            want[key][0] += 1
            want[key][1] += len(ids_of(tokens.BYTE_BPE, text))
    assert {tuple(r)[:3]: [*r[3:]] for r in token_totals.totals(spark, store).collect()} == want


def test_empty_tables(spark, docs, tmp_path):
    none, path = docs.filter("false"), tokens.tokenizer_path(tokens.BYTE_BPE)
    assert packing.pack(none, path).count() == 0
    manifest = token_files.write_token_files(none, path, str(tmp_path))
    assert token_files.read_token_files(manifest, str(tmp_path)).count() == 0
    token_totals.commit_batch(token_totals.inserted(token_totals.token_counts(none, path, "v")), str(tmp_path / "t"), "a")
    assert token_totals.totals(spark, str(tmp_path / "t")).count() == 0


def test_files_are_read_by_several_tasks_and_in_parts_from_a_store(spark, tmp_path):
    path = tokens.tokenizer_path(tokens.WORD_BPE)
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    parts = [docs.filter(f"doc_id DIV 50 = {i}") for i in range(8)]
    manifest = token_files.write_token_files(parts[0], path, str(tmp_path)).drop("base")
    for part in parts[1:]:
        manifest = manifest.union(token_files.write_token_files(part, path, str(tmp_path)).drop("base"))
    manifest = written(manifest.selectExpr("*", "first_id AS base"), "manifest")
    got = token_files.read_token_files(manifest, str(tmp_path))
    tasks = got.selectExpr("spark_partition_id() AS task").distinct().count()
    assert manifest.count() >= 8 and tasks >= 6 and got.count() == 400
    # A subtree of the local store is not taken for a mounted one.
    file, lengths = manifest.first(), np.array([3, 0, 5])
    read = token_files._runs(fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), f"{file['name']}.bin", file["width"], lengths)
    mapped = token_files._runs(fs.LocalFileSystem(), f"{tmp_path}/{file['name']}.bin", file["width"], lengths)
    assert [a.tolist() for a in read] == [a.tolist() for a in mapped]
