"""Licence scan, toxicity, quality and vector search on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from webtally.llm import licenses, neighbours, quality, toxicity
from webtally.llm.common import words_of

ODD = [None, "", " ,.", "x" * 5000]


def test_every_phrase_is_found_and_edited_notices_too(spark):
    pick = random.Random(6)
    words = ["cc", "by", "BY", "general", "Public", "license", "all", "rights", "reserved", "é"]
    texts = ODD + [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(80)]
    notice = licenses.NOTICES[2][1]
    texts += [notice.replace("charge", "charge!"), notice.replace("associated", "some"), "by cc MIT license of " + "word " * 50]
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5]), (None, "CC-BY")], "doc_id long, text string")
    got = licenses.scan(docs.selectExpr("*", "1 as places")).collect()
    assert len(got) == docs.count() and licenses.scan(docs.filter("false")).count() == 0
    for r in got:
        w = words_of((texts[r.doc_id] or "" if r.doc_id is not None else "CC-BY").encode())
        places, labels = [], set()
        for phrase, label in licenses.PHRASES.items():
            p = words_of(phrase.encode())
            found = [i for i in range(len(w)) if w[i:i + len(p)] == p]
            places += found
            labels |= {label} if found else set()
        assert (r.n_words, r.places, r.base_labels) == (len(w), sorted(places), sorted(labels))
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1
    assert all("mit" in r.labels for r in got if r.doc_id in (len(texts) - 3, len(texts) - 2))


def test_short_notices_are_found_in_any_wording(spark):
    wordings = {
        "Licensed under the MIT License": "mit", "This code has the MIT license.": "mit",
        "Available under Apache License 2.0": "apache-2.0", "See the Apache License, Version 2.0": "apache-2.0",
        "You may use it by version 3 of the GNU General Public License": "gpl-3.0", "GNU General Public License v3.0": "gpl-3.0",
        "covered by the GNU Lesser General Public License": "lgpl", "Mozilla Public License 2.0 applies": "mpl-2.0",
        "Shared as CC BY-NC 3.0": "cc-by-nc", "Photos: CC BY-SA": "cc-by-sa"}
    texts = [*wordings, *["a license under the terms of this work"] * 200]
    got = {r.doc_id: r.labels for r in licenses.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [t for i, (t, label) in enumerate(wordings.items()) if label not in got[i]] == []
    assert not any(got[i] for i in range(len(wordings), len(texts)))


def test_the_index_misses_no_place_that_counts():
    """Notices are damaged at random; a plain version lays every template over every place."""
    pick, templates = random.Random(3), licenses._templates()
    vocabulary = sorted({w for t in templates for w in t.words})
    weight = {w: pick.choice([0.01, 1.0, 3.0, 8.0]) for w in vocabulary}
    index = licenses.rare_word_index(weight, templates)
    found = 0
    for _ in range(400):
        words = [w for t in pick.choices(templates, k=3) for w in t.words if pick.random() < 0.97]
        words = [pick.choice(vocabulary) if pick.random() < 0.05 else w for w in words][pick.randint(0, 4):]
        want = []
        for t in templates:
            for start in range(-len(t.words), len(words)):
                at = [(p, start + p) for p in range(len(t.words)) if 0 <= start + p < len(words)]
                share = sum(weight[t.words[p]] for p, i in at if words[i] == t.words[p]) / sum(weight[w] for w in t.words)
                lies_over = b" ".join([b"", *(words[i] for _, i in at), b""])
                if share >= t.least - 1e-9 and all(b" ".join([b"", *key, b""]) in lies_over for key in t.keys):
                    want.append((t.label, max(start, 0), t.whole))
        got = licenses.find_notices(words, weight, templates, index)
        assert sorted((label, start, whole) for label, start, _, whole in got) == sorted(want)
        found += len(want)
    assert found > 400


def labelled(spark, bad: str, good: str):
    """Texts of random syllables; bad ones hold one word more."""
    pick = random.Random(8)
    rows = []
    for i in range(400):
        words = ["".join(pick.choices(["ba", "lo", "mi", "ter", "su"], k=3)) for _ in range(pick.randint(5, 80))]
        words.insert(pick.randrange(len(words)), bad if i % 4 == 0 else good)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000 + i, t) for i, t in enumerate(ODD)] + [(None, bad)], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(None, 1), (7, None)], "doc_id long, bad int"), rows


def test_toxicity_knows_held_out_texts_disguises_and_exceptions(spark):
    docs, labels, rows = labelled(spark, "1di0t", "trash can")
    labels = labels.withColumnRenamed("bad", "toxic")
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.with_score(docs.selectExpr("*", "'x' as score"), model).collect()}
    assert np.mean([(got[i] >= 0.5) == bad for i, _, bad in rows if i % 5 == 0]) > 0.95
    assert got[1000] == got[1001] < 0.5 and all(0 <= s <= 1 for s in got.values())
    assert toxicity.with_score(docs.filter("false"), toxicity.fit(docs, labels.filter("false"))).count() == 0


def test_long_texts_of_exception_phrases_take_time_by_length():
    lexicon = (("trash", 3.0, True),)
    assert toxicity.weight_in("trash can " * 100_000, lexicon) == 0
    assert toxicity.weight_in("trash can " * 100_000 + "trash", lexicon) > 0


def test_learned_terms_are_beginnings_of_words(spark):
    docs, labels, rows = labelled(spark, "zorgelbat", "lobami")
    lexicon, *_ = toxicity.fit(docs, labels.withColumnRenamed("bad", "toxic"))
    assert toxicity.weight_in("a zorgelfish", lexicon) > 0 == toxicity.weight_in("a bazorgel lobami", lexicon)


def test_texts_with_one_opening_all_count(spark):
    """A source may begin every document with the same header."""
    docs, labels, rows = labelled(spark, "zorgelbat", "lobami")
    header = F.concat(F.lit("From the archive of letters to the editor, all rights reserved. " * 2), "text").alias("text")
    lexicon, *_ = toxicity.fit(docs.select("doc_id", header), labels.withColumnRenamed("bad", "toxic"))
    assert toxicity.weight_in("a zorgelbat", lexicon) > 0


def test_terms_equal_a_plain_search():
    """Terms and texts are made up; a plain version looks at every place and every term."""
    lexicon = (("ba", 1.0, False), ("bado", 2.5, False), ("do", 3.0, True), ("si", 1.5, True))
    pick = random.Random(9)
    for _ in range(300):
        text = " ".join("".join(pick.choices(["ba", "do", "s1", "B4"], k=pick.randint(1, 3))) for _ in range(8)) + pick.choice(["", " clown car", "!do"])
        folded, total = toxicity.fold(text), 0.0
        for at in range(len(folded)):
            if at and folded[at - 1].isalnum():
                continue
            total += max((w for term, w, whole in lexicon if folded.startswith(term, at)
                          and not (whole and folded[at + len(term):at + len(term) + 1].isalnum())), default=0.0)
        assert np.isclose(toxicity.weight_in(text, lexicon), total / (1 + len(text) / 6) ** 0.5), text


def test_quality_rules_tell_held_out_texts(spark):
    docs, labels, rows = labelled(spark, "#$%! " * 12, "fine")
    rules = quality.fit(docs, labels.selectExpr("doc_id", "1 - bad as quality"))
    got = {r.doc_id: r.score for r in quality.with_statistics(docs).select("doc_id", quality.score(rules).alias("score")).collect()}
    assert np.mean([(got[i] < 0.5) == bad for i, _, bad in rows if i % 5 == 0]) > 0.95
    assert got[1000] == got[1001] and all(0 <= s <= 1 for s in got.values())
    only = quality.fit(docs, labels.filter("bad = 0").selectExpr("doc_id", "1 as quality"))
    assert quality.with_statistics(docs.filter("false")).select(quality.score(only)).count() == 0


def test_nearest_vectors_against_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", 50)
    pick = np.random.default_rng(4)
    found = [v.tolist() for v in pick.normal(size=(600, 16))]
    found += [found[3]] * 30 + [[0.0] * 16, None, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    vectors = spark.createDataFrame([*enumerate(found), (None, found[0]), (3, found[3])], "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors.selectExpr("*", "1 as bucket"), vectors.filter("vec_id % 50 = 0 or vec_id = 3")).collect()
    unit = np.array(found[:630])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = total = 0
    for q in [3, *range(0, 630, 50)]:
        score = (unit * unit[q]).sum(1)
        score[q] = -9
        want = np.lexsort((np.arange(630), -score))[:5].tolist()
        own = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and np.allclose([r[2] for r in own], score[[r[1] for r in own]], atol=1e-12)
        hits, total = hits + len({r[1] for r in own} & set(want)), total + 5
        assert q != 3 or [r[1] for r in own] == want
    assert hits / total >= 0.9
    few = vectors.filter("vec_id in (0, 1, 2, 631)")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(few.filter("false"), few).count() == 0


def test_visited_buckets_are_not_sent_to_every_task(spark):
    """A few queries in a small file still visit very many buckets."""
    pick = np.random.default_rng(6)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(pick.normal(size=(300, 8)))], "vec_id long, embedding array<double>")
    shape = {"tables": 2, "directions": 7, "width": 2.0}
    found = neighbours._compared(neighbours._hashed(vectors, **shape, probes=1), neighbours._hashed(vectors.limit(6), **shape, probes=100), 5)
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_clustered_vectors_need_few_comparisons():
    """Made-up vectors around 40 centres: neighbours share a bucket with the query."""
    pick = np.random.default_rng(5)
    vectors = np.repeat(pick.normal(size=(40, 32)), 50, axis=0) + 0.05 * pick.normal(size=(2000, 32))
    unit = pick.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    width, probes = neighbours.fitted(unit, 5, 2, 7, 0.98)
    own, visits = (neighbours._buckets(unit, 2, 7, width, n) for n in (1, probes))
    met = np.array([np.isin(own[:, 0], v[:probes]) | np.isin(own[:, 1], v[probes:]) for v in visits[:200]])
    near = unit[:200] @ unit.T
    near[np.arange(200), np.arange(200)] = -9
    assert np.take_along_axis(met, np.argsort(-near, axis=1)[:, :5], 1).mean() > 0.95
    assert met.sum(1).mean() < 0.15 * len(unit)
