"""The jobs over stored tables against plain versions of what each returns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from webtally.llm import jobs, tokens
from webtally.llm.common import words_of

pick = random.Random(21)
WORDS = ["ka", "Lomi", "ter", "sué", "<P>", "of", "10", "plain"]
PASSAGE = " ".join(pick.choices(WORDS, k=150))
ITEM = " ".join(pick.choices(WORDS[:4], k=14))


def made_texts() -> dict[int, str | None]:
    """Texts made up for the tests: odd ones, copies, a shared passage, notices and benchmark items."""
    texts = [None, "", " ,.", PASSAGE, PASSAGE, "CC-BY, cc by; all rights reserved", "x" * 9000]
    for i in range(60):
        own = pick.choices(WORDS if i % 3 else WORDS[:4], k=pick.randint(1, 300))
        extra = [[PASSAGE], [ITEM], ["General Public License"], ["idiot moron"], [], []][i % 6]
        texts.append(" ".join(own[:20] + extra + own[20:]))
    return dict(enumerate(texts))


TEXTS = made_texts()
PLAIN = {i: (t or "") for i, t in TEXTS.items()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en", "s" if i % 2 else None) for i, t in TEXTS.items()]
    vectors = [(i, np.random.default_rng(i).normal(size=8).tolist()) for i in range(120)] + [(150, None), (200, [0.0] * 8)]
    for name, rows, schema in [
            ("documents", docs, "doc_id long, text string, lang string, source string"),
            ("benchmark", [("b", ITEM), ("a", ITEM + " end"), ("c", None)], "item_id string, text string"),
            ("labels", [(i, int("idiot" not in t), int("idiot" in t)) for i, t in PLAIN.items()], "doc_id long, quality int, toxic int"),
            ("embeddings", vectors, "vec_id long, embedding array<double>")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def token_ids(file: str, text: str) -> list[int]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return library.encode(text, add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_license_mentions(spark, tables):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for i, r in by_id(jobs.license_mentions(spark, tables)).items():
        words = [w.decode() for w in words_of(PLAIN[i].encode())]
        at = [(n, label) for p, label in phrases.items() for n in range(len(words)) if words[n:n + len(p.split())] == p.split()]
        first, last = (min(at)[0], max(at)[0]) if at else (None, None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), first, last)
        assert r.base_labels == ",".join(sorted({label for _, label in at})) and 0 <= r.score <= 1


def test_repeated_passages(spark, tables):
    data = {i: t.encode() for i, t in PLAIN.items()}
    times = Counter(t[k:k + 400] for t in data.values() for k in range(len(t) - 399))
    removed = 0
    for i, r in by_id(jobs.repeated_passages(spark, tables)).items():
        gone = np.zeros(len(data[i]) + 1, bool)
        for k in range(len(data[i]) - 399):
            if times[data[i][k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = bytes(b for b, g in zip(data[i], gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data[i]), gone.sum(), (gone[:-1] & ~gone[1:]).sum())
        assert r.kept_sha256 == sha(kept)
        removed += r.n_removed
    assert removed > 9000


def test_benchmark_leaks(spark, tables):
    items = {"b": words_of(ITEM.encode()), "a": words_of((ITEM + " end").encode())}
    for i, r in by_id(jobs.benchmark_leaks(spark, tables)).items():
        words, hit, found = words_of(PLAIN[i].encode()), set(), set()
        for name, item in items.items():
            windows = {tuple(item[k:k + 10]) for k in range(len(item) - 9)}
            for k in range(len(words) - 9):
                if tuple(words[k:k + 10]) in windows:
                    hit.update(range(k, k + 10))
                    found.add(name)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert r.items_sha256 == sha(",".join(sorted(found)))


def test_token_file_index(spark, tables):
    start, got = 0, by_id(jobs.token_file_index(spark, tables))
    for i in sorted(PLAIN):
        ids = token_ids(tokens.WORD_BPE, PLAIN[i]) + [1]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_packed_sequences(spark, tables):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, tables).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in PLAIN.items():
        ids, at = token_ids(tokens.BYTE_BPE, text) + [0], 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, crc(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids) and (len(ids) > 2048 or len(pieces[i]) == 1)
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_fill_in_middle_documents(spark, tables):
    forms = Counter()
    for i, r in by_id(jobs.fill_in_middle_documents(spark, tables)).items():
        text, digest = PLAIN[i], sha(f"1:{i}")
        h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        chars = (None, None) if plain else (len(prefix), len(middle))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(units), form, *chars)
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(text))
        forms[form] += 1
    assert len(forms) == 3


def test_documents_in_shards(spark, tables):
    shards, copies = defaultdict(list), defaultdict(set)
    for i, r in by_id(jobs.documents_in_shards(spark, tables)).items():
        data = PLAIN[i].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        shards[r.shard].append(r)
        copies[data].add(r.shard)
    assert shards.keys() <= set(range(8)) and all(max(s) - min(s) <= 1 for s in copies.values())
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert sum(r.size for rows in shards.values() for r in rows) == sum(len(t.encode()) + 1 for t in PLAIN.values())


def test_whole_documents_are_dealt_into_shards(spark, tables, monkeypatch):
    dealt = []

    def into_shards(*args, of=jobs.sharding.into_shards, **kwargs):
        dealt.append(of(*args, **kwargs))
        return dealt[-1]

    monkeypatch.setattr(jobs.sharding, "into_shards", into_shards)
    jobs.documents_in_shards(spark, tables)
    rows = [r.row.asDict() for r in dealt[0].collect()]
    assert {r["doc_id"]: r["text"] for r in rows} == TEXTS
    assert all(r["lang"] == "en" and r["source"] == ("s" if r["doc_id"] % 2 else None) for r in rows)


@pytest.mark.parametrize("job, limit", [(jobs.toxicity_scores, 0.5), (jobs.quality_scores, 0.3)])
def test_scores(spark, tables, job, limit):
    for i, r in by_id(job(spark, tables)).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= limit)


def test_near_duplicate_documents_and_token_totals(spark, tables):
    got = by_id(jobs.near_duplicate_documents(spark, tables))
    assert got[3].class_id == got[4].class_id and got[5].class_id != got[6].class_id
    totals = [r.asDict() for r in jobs.corpus_token_totals(spark, tables).collect()]
    exact = [t for t in totals if t["version"] == "byte_bpe_50k"]
    assert sum(t["n_tokens"] for t in exact) == sum(len(token_ids(tokens.BYTE_BPE, t)) for t in PLAIN.values())


def test_nearest_vectors(spark, tables):
    unit = np.array([np.random.default_rng(i).normal(size=8) for i in range(120)])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = defaultdict(list)
    for r in jobs.nearest_vectors(spark, tables).collect():
        assert r.vec_id != r.query_id and abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
        found[r.query_id].append((r["rank"], r.vec_id))
    assert found.keys() == {0, 50, 100}
    near = {q: {v for v in np.argsort(-unit @ unit[q])[:6] if v != q} for q in found}
    assert sum(len(near[q] & {v for _, v in rows}) for q, rows in found.items()) >= 13
