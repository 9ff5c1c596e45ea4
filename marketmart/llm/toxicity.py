"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets, accents, digits and signs that stand
for letters become plain Latin letters, so `1d10t` and `іdіot` read as the same word. The lexicon
holds word stems and whole words whose documents are labelled toxic far more often than chance
allows, each with its log odds as weight, and exception phrases that cancel the weight of a term
where labelled documents show the phrase to be harmless. An Aho-Corasick automaton finds all entries
in one pass over a text; the sum of weights is normalised by the length of the text and mapped to a
probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.llm.frames import add_struct, fold

# Letters of other alphabets, digits and signs that are read as the Latin letter before the colon.
# i and l are not told apart, since 1 stands for both.
LOOKALIKES = """
a:4@аαɑ b:8вβ c:сϲ¢ d:ԁ e:3еε€ f:ƒ g:9ɡ h:һн i:1lіιıӏ k:кκ m:мм n:пη o:0оοσ p:рρ
q:ԛ r:г s:5$ѕ t:7тτ u:υ v:ѵν w:ԝω x:хχ y:уγ z:2ʐ
"""

STEM_LENGTHS = (4, 8)
TOXIC = 0.3           # the score from which a document counts as toxic
LENGTH_POWER = 0.35
FITTED = 250_000      # labelled documents that a lexicon is learned from, about
ENTRIES = 500_000     # terms or phrases that a lexicon may hold


class Folding(dict):
    """Character folding for str.translate, worked out when a character is first met."""

    def __init__(self) -> None:
        self.letters = {ch: entry[0] for entry in LOOKALIKES.split() for ch in entry[2:]}

    def __missing__(self, code: int) -> str:
        out = ""
        for ch in unicodedata.normalize("NFKD", chr(code)):
            if unicodedata.category(ch) in ("Mn", "Me", "Cf"):
                continue
            ch = self.letters.get(ch, ch).casefold()
            out += "".join(self.letters.get(c, c) if c.isalpha() else " " for c in ch)
        self[code] = out
        return out


FOLDING = Folding()


def fold_words(text: str | None) -> list[str]:
    """The folded words of a text; none for null."""
    return (text or "").translate(FOLDING).split()


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon entries (with their surrounding spaces) to weights, and the map from density to probability."""
    weights: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self):
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        if self.weights:
            found.make_automaton()
        return found


def density(automaton, words: list[str]) -> float:
    """Sum of the weights found, divided by a power of the number of words; never below 0."""
    if not words or not len(automaton):
        return 0.0
    total = sum(w for _, w in automaton.iter(f" {' '.join(words)} "))
    return max(0.0, total) / len(words) ** LENGTH_POWER


def _evidence(t, n, toxic: float, clean: float):
    """G statistic of a term found in t toxic and n clean documents, against no connection."""
    share = toxic / (toxic + clean)
    part = lambda k, p: F.when(k > 0, k * F.log(k / ((t + n) * p))).otherwise(0.0)
    return 2 * (part(t, share) + part(n, 1 - share))


def _word_counts(labelled: DataFrame) -> DataFrame:
    """(word, t, n, t_uses, n_uses): toxic and clean documents that hold each folded word, and how often it stands in them."""
    names = ["word", "t", "n", "t_uses", "n_uses"]

    def rows(held, uses):
        for toxic in (0, 1):
            if held[toxic]:
                zero = pa.array(np.zeros(len(held[toxic]), np.int64))
                n, u = pa.array(held[toxic].values(), pa.int64()), pa.array([uses[toxic][w] for w in held[toxic]], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held[toxic].keys(), pa.string()), *((n, zero, u, zero) if toxic else (zero, n, zero, u))], names)

    def run(batches):
        held, uses = (Counter(), Counter()), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = fold_words(text)
                uses[toxic].update(words)
                held[toxic].update(set(words))
            if len(held[0]) + len(held[1]) > 400_000:
                yield from rows(held, uses)
                held, uses = (Counter(), Counter()), (Counter(), Counter())
        yield from rows(held, uses)

    return (labelled.mapInArrow(run, "word string, t long, n long, t_uses long, n_uses long")
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in names[1:]]))


def _bounded(entries: DataFrame) -> list:
    """The entries of a lexicon, which every task holds in memory; too many are an error, none is left out."""
    rows = entries.limit(ENTRIES + 1).collect()
    if len(rows) > ENTRIES:
        raise ValueError(f"more than {ENTRIES} terms or phrases pass the test; learn from fewer documents")
    return rows


def _lexicon(labelled: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Stems (space first) and whole words (spaces around) with their weights, none a prefix of another.

    A term must be held by more toxic documents than chance explains. Its weight is the log ratio of
    its uses per toxic document to its uses per clean document.
    """
    low, high = STEM_LENGTHS
    stems = F.when(F.length("word") >= low, F.transform(
        F.sequence(F.lit(low), F.least(F.length("word"), F.lit(high))),
        lambda k: F.concat(F.lit(" "), F.substring(F.col("word"), F.lit(1), k)))).otherwise(F.array().cast("array<string>"))
    sums = ["t", "n", "t_uses", "n_uses"]
    terms = (_word_counts(labelled)
             .select(F.explode(F.concat(stems, F.array(F.format_string(" %s ", "word")))).alias("term"), *sums)
             .groupBy("term").agg(*[F.sum(c).alias(c) for c in sums]))
    weight = F.log((F.col("t_uses") + 0.5) / (toxic + 1)) - F.log((F.col("n_uses") + 0.5) / (clean + 1))
    # chance alone gives the strongest of m unconnected terms a G of about 2 ln m
    bar = 2 * math.log(1000 + 60 * (toxic + clean)) + 4
    rows = _bounded(terms.filter(F.col("t") * clean > F.col("n") * toxic)
            .withColumn("g", _evidence(F.least("t", F.lit(toxic)), F.least("n", F.lit(clean)), toxic, clean)).filter(F.col("g") > bar)
            .select("term", F.least(weight, F.lit(8.0)).alias("weight"), "g").filter("weight > 1.5")
            .withColumn("g", F.round("g", 0)))
    rows.sort(key=lambda r: (-r.g, len(r.term), r.term))
    kept: dict[str, float] = {}
    starts: set[str] = set()
    for r in rows:
        if r.term not in starts and not any(r.term[:k] in kept for k in range(2, len(r.term))):
            kept[r.term] = float(r.weight)
            starts.update(r.term[:k] for k in range(2, len(r.term) + 1))
    return kept


def _exceptions(labelled: DataFrame, weights: dict[str, float]) -> dict[str, float]:
    """Two-word phrases around a term, met in at least five clean documents and no toxic one, with the weight they cancel."""
    model = _Named(weights)

    def run(batches):
        automaton = model.automaton()
        counts: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                line = f" {' '.join(fold_words(text))} "
                found = set()
                for end, (entry, weight) in automaton.iter(line):
                    start = end - len(entry) + 1
                    stop = line.index(" ", start + 1)
                    before, after = line.rfind(" ", 0, start), line.find(" ", stop + 1)
                    if before >= 0:
                        found.add((line[before:stop + 1], weight))
                    if after >= 0:
                        found.add((line[start:after + 1], weight))
                counts.update((phrase, weight, toxic) for phrase, weight in found)
        if counts:
            phrase, weight, toxic = zip(*counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrase), pa.array(weight, pa.float64()), pa.array(toxic, pa.int32()), pa.array(counts.values(), pa.int64())],
                ["phrase", "weight", "toxic", "n"])

    rows = _bounded(labelled.mapInArrow(run, "phrase string, weight double, toxic int, n long")
            .groupBy("phrase").agg(F.max("weight").alias("weight"), F.sum(F.col("toxic") * F.col("n")).alias("t"), F.sum("n").alias("n"))
            .filter("t = 0 and n >= 5"))
    return {r.phrase: -r.weight for r in rows}


class _Named(ToxicityModel):
    """The same lexicon with an automaton that tells which entry matched."""

    def automaton(self):
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (entry, weight))
        found.make_automaton()
        return found


def fit(docs: DataFrame, labels: DataFrame, fitted: int = FITTED, exceptions: tuple[str, ...] = ()) -> ToxicityModel:
    """Learn the lexicon from documents that have a label.

    docs: doc_id, text. labels: doc_id, toxic (0 or 1; null labels are left out). Repeated labels of
    a document count as often as they come. With more than `fitted` labels, about as many are taken, picked by
    a hash of doc_id; as they are few, each task holds them and no text is shuffled. `exceptions` are further
    phrases known to be harmless. Without both kinds of labels the lexicon is empty and every score is the
    share of toxic labels.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, fitted / max(known.count(), 1))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
    sums = labelled.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, clean = int(sums.t or 0), int(sums.n - (sums.t or 0))
    if not toxic or not clean:
        return ToxicityModel({}, 0.0, math.log((toxic + 0.5) / (clean + 0.5)) if toxic else -6.0)
    weights = _lexicon(labelled, toxic, clean)
    if not weights:
        return ToxicityModel({}, 0.0, math.log(toxic / clean))
    weights |= _exceptions(labelled, weights)
    for phrase in exceptions:
        line = f" {' '.join(fold_words(phrase))} "
        weights[line] = -sum(w for entry, w in weights.items() if w > 0 and entry in line)
    return _calibrated(labelled, weights)


def _calibrated(labelled: DataFrame, weights: dict[str, float]) -> ToxicityModel:
    """Fit the map from density to probability on counts of labelled documents per step of density."""
    model = ToxicityModel(weights)
    counts = (densities(labelled, model, "found")
              .groupBy(F.round(F.least("found.density", F.lit(50.0)), 2).alias("x"), "toxic").count().collect())
    x = np.array([r.x for r in counts])
    y = np.array([r.toxic for r in counts], float)
    n = np.array([r["count"] for r in counts], float)
    beta = np.zeros(2)
    design = np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):  # Newton steps with a small ridge, so that separable labels keep a finite slope
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (n * (y - p)) - 0.1 * beta
        hessian = (design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -2, 2)
    return ToxicityModel(weights, max(0.0, float(beta[0])), float(beta[1]))


def densities(docs: DataFrame, model: ToxicityModel, into: str) -> DataFrame:
    """Add the struct `into` with the length-normalised weight of each text and its number of words."""
    def make():
        automaton = model.automaton()

        def work(texts):
            words = [fold_words(t) for t in texts]
            return [pa.array([density(automaton, w) for w in words], pa.float64()), pa.array([len(w) for w in words], pa.int64())]
        return work

    fields = T.StructType([T.StructField("density", T.DoubleType()), T.StructField("n_words", T.LongType())])
    return add_struct(docs, "text", into, fields, make)


def score(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """Add the struct `into` with density, n_words and score, the probability that a text is toxic.

    A null or empty text has no terms and gets the score of a text without any. All rows and columns
    stay; a column named `into` is replaced.
    """
    chance = 1 / (1 + F.exp(-(F.col(f"`{into}`.density") * model.slope + model.offset)))
    return densities(docs, model, into).withColumn(into, F.col(f"`{into}`").withField("score", chance))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a lexicon learned from the labels of three of four folds of documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit(docs, labels.filter(fold("doc_id", 4) != 2))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= TOXIC).cast("int").alias("predicted"), F.col("toxicity.n_words").alias("n_words"))
