"""Toxicity scores from a weighted lexicon.

Letters that only look different are folded first: Cyrillic and Greek lookalikes,
digits and signs in place of letters.  An Aho-Corasick automaton then finds all terms
in one pass over the text, unless they stand inside an exception phrase.  The sum of
the weights found, divided by a power of the text's length, goes through a logistic
curve.  The lexicon starts from known insults.  Labels add the beginnings of words that
toxic texts use far more often, and set all weights and the curve.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webtally.llm.common import text_bytes, written

# Insults in English, German, French and Spanish.
TERMS = """
arschloch asshole bastard bitch bullshit cabrón clown connard coward crap creep cretin crybaby cunt
degenerate dickhead dimwit disgusting douchebag dumbass dummkopf dummy dunce estúpido faggot fool freak
fuck fucker fucking garbage gilipollas hijueputa hurensohn idiot idiota idioten idiots imbécil imbecile
jackass jerk lackwit loser losers lowlife maggot merde mierda mistkerl moron moronic morons motherfucker
nitwit numbskull parasite pathetic pendejo pervert pig prick psycho puta putain retard retarded salaud
salope scheiße scoundrel scum scumbag shit shithead sleazy slut stupid swine trash twat vermin weakling
whore wichser wimp worthless wretch
""".split()

# Harmless phrases that hold a term.
EXCEPTIONS = ["trash can", "trash cans", "trash bag", "trash bin", "clown fish", "clown car", "class clown",
              "garbage collection", "garbage collector", "garbage truck", "guinea pig", "pig iron", "piggy bank",
              "crash test dummy", "dummy variable", "dummy variables", "host parasite", "pond scum", "fool proof"]

# Lookalikes and the letters they stand for; i, l, 1 and | are one letter here.
FOLDED = str.maketrans("аеорсхуіјѕԁһкмтвοανικ013457@$|l", "aeopcxyijsdhkmtboavik" + "oieast" + "asii")

# Documents may differ in length by orders of magnitude; their square root differs less.
LENGTH_POWER = 0.5

# Beginnings of words that may become terms, and the log-likelihood that they must
# gain over chance.
WORD = re.compile(r"[^\W_]+")
LENGTHS = range(3, 10)
LEAST_EVIDENCE = 12.0


def fold(text: str) -> str:
    return text.lower().translate(FOLDED)


@lru_cache(maxsize=4)
def _automaton(lexicon: tuple[tuple[str, float, bool], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight, whole in lexicon:
        found.add_word(term, (len(term), weight, whole))
    for phrase in map(fold, EXCEPTIONS):
        found.add_word(phrase, (len(phrase), 0.0, True))
    found.make_automaton()
    return found


def weight_in(text: str, lexicon: tuple[tuple[str, float, bool], ...]) -> float:
    """The lexicon's weight in ``text``, by length.  Each word counts with its
    heaviest term, and not at all inside an exception phrase."""
    folded, places, excepted = fold(text), {}, set()
    for last, (length, weight, whole) in _automaton(lexicon).iter(folded):
        start, end = last + 1 - length, last + 1
        if (start and folded[start - 1].isalnum()) or (whole and folded[end:end + 1].isalnum()):
            continue
        if weight:
            places[start] = max(weight, places.get(start, 0.0))
        else:
            excepted.update(range(start, end))
    total = sum(w for at, w in places.items() if at not in excepted)
    return total / (1 + len(text) / 6) ** LENGTH_POWER


def _learned(sample: DataFrame, most_terms: int) -> dict[str, tuple[float, float]]:
    """Log odds and evidence of word beginnings and, ending in a space, whole words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                words = set(WORD.findall(fold(text.as_py().decode())))
                times[toxic].update({w[:n] for w in words for n in LENGTHS if len(w) >= n} | {w + " " for w in words})
        terms = list(times[0].keys() | times[1].keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()),
                                          "good": pa.array([times[0][t] for t in terms], pa.int64()),
                                          "bad": pa.array([times[1][t] for t in terms], pa.int64())})

    bad, n = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not bad or bad == n:
        return {}
    share = F.lit(bad / n)
    both = F.col("good") + F.col("bad")
    evidence = (F.col("bad") * F.log(F.col("bad") / (both * share))
                + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (both * (1 - share)))).otherwise(0))
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (n - bad + 1))
    counts = (sample.select("toxic", "text").mapInArrow(count, "term string, good long, bad long").groupBy("term")
              .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).filter("bad > 0"))
    best = counts.select("term", odds.alias("odds"), evidence.alias("evidence")).filter("odds > 2").orderBy(F.desc("evidence"), "term")
    return {r.term: (r.odds, r.evidence) for r in best.limit(most_terms).collect()}


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_terms: int = 5_000) -> tuple:
    """Lexicon, slope and offset, learned from ``labels`` (doc_id, toxic).

    At most about ``most_rows`` labelled documents are read, chosen by a hash of their
    id; of several equal texts with one label, as copies are, one counts.  The lexicon holds
    at most ``most_terms`` learned terms.  Known insults that the labels do not show
    have a middling weight.
    """
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    parts = max(1, -(-known.count() // most_rows))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    # The sample has a bounded number of rows, so it may go to every task and back.
    sample = written(docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id")
                     .withColumn("mark", F.sha2("text", 256)).dropDuplicates(["mark", "toxic"]), "toxicity_sample")
    learned = _learned(sample, most_terms)
    strong = {t: odds for t, (odds, evidence) in learned.items() if evidence > LEAST_EVIDENCE and t[-1] != " "}
    lexicon = tuple({**{fold(t): (fold(t), learned.get(fold(t) + " ", (3.0,))[0], True) for t in TERMS},
                     **{t: (t, odds, False) for t, odds in strong.items()}}.values())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [weight_in(t.as_py().decode(), lexicon) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.float64())], ["toxic", "weight"])

    rows = sample.select("toxic", "text").mapInArrow(weigh, "toxic int, weight double").collect()
    return lexicon, *_logistic(np.array([r.weight for r in rows]), np.array([r.toxic for r in rows], float))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, slightly held back."""
    if not 0 < y.sum() < len(y):
        return 4.0, -2.0
    scale, design, beta = x.std() or 1.0, None, np.zeros(2)
    design = np.stack([x / scale, np.ones(len(x))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        pull = 1e-3 * len(y) * np.array([1.0, 0.0])
        step = np.linalg.solve((design * (p * (1 - p) + 1e-9)[:, None]).T @ design + np.diag(pull + 1e-9),
                               design.T @ (y - p) - pull * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0] / scale), float(beta[1])


def with_score(docs: DataFrame, model: tuple, name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 under ``name``, which replaces a column of
    that name.  A null or empty text has the score of a text without terms."""
    lexicon, slope, offset = model
    docs = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.array([weight_in(t.as_py() or "", lexicon) for t in batch.column("text")], float)
            scores = 1 / (1 + np.exp(-np.clip(slope * weights + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
