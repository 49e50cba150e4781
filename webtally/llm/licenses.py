"""Licence notices in texts, found through their rare words and the words' places.

An index leads from each template's rarest words to the templates and the positions
where they stand.  Every such word in a text looks up its entries and so proposes how a
template would lie over the text.  Places that agree on enough of the template's weight,
word for word and position for position, count if the mandatory key phrases stand there.
No template is tried on a text that holds none of its rare words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.common import text_bytes, words_of

# Phrases that must stand whole: their words are all key words.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, notice and the key phrases that it must hold.  A short notice is the licence's
# name alone, as the words that lead up to it vary.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license", "2 0"]),
    ("mit", "MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
     ["permission is hereby granted free of charge"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted", ["permission to use copy modify"]),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3",
     ["gnu general public license", "version 3"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", ["general public license"]),
    ("lgpl", "Lesser General Public License", ["lesser general public license"]),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license"]),
    ("cc-by-nc", "CC BY-NC", ["cc by nc"]),
    ("cc-by-sa", "CC BY-SA", ["cc by sa"]),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work",
     ["waived all copyright"]),
    ("apache-2.0", "Apache License, Version 2.0", ["apache license", "2 0"]),
    ("apache-2.0", "Apache License 2.0", ["apache license 2 0"]),
    ("gpl-3.0", "GNU General Public License, version 3", ["gnu general public license version 3"]),
    ("gpl-3.0", "GNU General Public License v3", ["gnu general public license v3"]),
    ("gpl-3.0", "version 3 of the GNU General Public License", ["version 3 of the gnu general public license"]),
    ("mpl-2.0", "Mozilla Public License, v. 2.0", ["mozilla public license v 2 0"]),
    ("mpl-2.0", "Mozilla Public License, version 2.0", ["mozilla public license version 2 0"]),
    ("mpl-2.0", "Mozilla Public License 2.0", ["mozilla public license 2 0"]),
]

# Share of a notice's weight that must agree.
LEAST_SHARE = 0.7


class Template(NamedTuple):
    label: str
    words: list[bytes]
    keys: list[list[bytes]]
    least: float
    whole: bool


def _templates() -> list[Template]:
    whole = [Template(label, words_of(p.encode()), [words_of(p.encode())], 1.0, True) for p, label in PHRASES.items()]
    return whole + [Template(label, words_of(text.encode()), [words_of(k.encode()) for k in keys], LEAST_SHARE, False)
                    for label, text, keys in NOTICES]


def rarity(docs: DataFrame) -> dict[bytes, float]:
    """The inverse document frequency of every template word over all of ``docs``.

    A task returns at most one row per template word.
    """
    vocabulary = {w for t in _templates() for w in t.words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(words_of(text.as_py())))
            n += len(batch)
        found[b""] = n
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select(text_bytes()).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r.word): r.n for r in counts.collect()}
    return {w: float(np.log((found.get(b"", 0) + 2) / (found.get(w, 0) + 1))) for w in vocabulary}


def _holds(words: list[bytes], phrase: list[bytes], start: int, end: int) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(max(0, start), min(end, len(words)) - len(phrase) + 1))


def rare_word_index(weight: dict[bytes, float], templates: list[Template]) -> dict[bytes, list[tuple[int, int]]]:
    """For every rare word, the ``(template, position)`` pairs where it stands.

    A template enters with its heaviest words, as many as it takes for the others to
    weigh less than the share that must agree: no place that counts can miss them all.
    """
    index = defaultdict(list)
    for number, t in enumerate(templates):
        total = left = sum(weight[w] for w in t.words)
        for position in sorted(range(len(t.words)), key=lambda p: -weight[t.words[p]]):
            if left < (t.least - 1e-6) * total:
                break
            index[t.words[position]].append((number, position))
            left -= weight[t.words[position]]
    return dict(index)


def find_notices(words: list[bytes], weight: dict[bytes, float], templates: list[Template],
                 index: dict[bytes, list[tuple[int, int]]]) -> list[tuple[str, int, float, bool]]:
    """``(label, first word, share, whole phrase)`` for every place that counts."""
    proposed = {(number, i - position) for i, w in enumerate(words) if w in index for number, position in index[w]}
    found = []
    for number, start in sorted(proposed):
        t, begin, end = templates[number], max(start, 0), start + len(templates[number].words)
        agreed = sum(weight[w] for w, own in zip(t.words[begin - start:], words[begin:end]) if w == own)
        share = agreed / sum(weight[w] for w in t.words)
        if share >= t.least - 1e-9 and all(_holds(words, key, begin, end) for key in t.keys):
            found.append((t.label, begin, min(share, 1.0), t.whole))
    return found


def scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the licence notices in its text.

    ``places`` are the first words of all whole phrases and ``base_labels`` their
    labels; ``labels`` has those of notices too, and ``score`` is the best agreement.
    Null, empty and wordless texts have none, and repeated rows are scanned each.
    """
    weight, templates = rarity(docs), _templates()
    index = rare_word_index(weight, templates)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                found = find_notices(words, weight, templates, index)
                whole = [f for f in found if f[3]]
                rows.append((len(words), sorted(f[1] for f in whole), sorted({f[0] for f in whole}),
                             sorted({f[0] for f in found}), max((f[2] for f in found), default=0.0)))
            n, places, base, labels, score = map(list, zip(*rows)) if rows else ([],) * 5
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(places, pa.list_(pa.int64())),
                 pa.array(base, texts), pa.array(labels, texts), pa.array(score, pa.float64())],
                ["doc_id", "n_words", "places", "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        look, "doc_id long, n_words long, places array<long>, base_labels array<string>, labels array<string>, score double")
