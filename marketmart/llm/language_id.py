"""Language identification by unigram pieces, summed over every way to cut a word into pieces.

Each language has a probability for each piece of a fixed public vocabulary. The probability of a
word is the sum, over all its segmentations, of the product of its pieces; a forward pass adds it up
without listing the segmentations. Piece probabilities are learned by expectation maximisation: the
expected uses of each piece under the current probabilities become the next ones. Pieces never span
white space, so the score of a text is the sum over its words.
"""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.llm.frames import add_struct, fold

START = "▁"
SLICE = 200          # a longer run without white space is scored in slices of this many characters
UNKNOWN = 1e-7       # probability of any single character, whether or not it is a piece
GAIN = 8.0           # factor per character that keeps products of probabilities near 1
KEPT_WORDS = 300_000


def vocabulary(path: str) -> list[str]:
    """The pieces of a sentencepiece model that can stand inside a word, a word start marked by ▁."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [p for p in pieces if START not in p[1:]]


@dataclass(frozen=True)
class LanguageModel:
    """Probability of each piece (rows) in each language (columns)."""
    pieces: list[str]
    languages: list[str]
    chances: np.ndarray


class Lattice:
    """All segmentations of many words at once: edges are the pieces found at each position."""

    def __init__(self, pieces: list[str]) -> None:
        self.found = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.found.add_word(piece, i)
        self.found.make_automaton()
        self.lengths = np.array([len(p) for p in pieces])

    def edges(self, words: list[str]):
        """The words' places in one line of text and all pieces found in it, by distance of their end from the word's start.

        A gap before each word keeps its start apart from the end of the word before it.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(lengths + 1) - lengths
        hits = self.found.iter(("\n" + START).join(["", *words]))
        ends, ids = np.fromiter(chain.from_iterable(hits), np.int64).reshape(-1, 2).T
        ends = ends + 1
        offset = (ends - np.repeat(starts, lengths + 1)[ends - 2]).astype(np.int16)
        order = np.argsort(offset, kind="stable")
        cuts = np.searchsorted(offset[order], np.arange(1, lengths.max() + 2))
        ends, ids = ends[order], ids[order]
        return starts, lengths, ends - self.lengths[ids], ends, ids, cuts

    def forward(self, edges, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled sums over all segmentations: of each word, of each prefix, and the scaled weight of each edge."""
        starts, lengths, begins, ends, ids, cuts = edges
        weight = (chances * GAIN ** self.lengths[:, None])[ids]
        reach = np.zeros((starts[-1] + lengths[-1] + 1, chances.shape[1]))
        reach[starts] = 1
        at, left = starts, lengths
        for a, b in zip(cuts[:-1], cuts[1:]):
            at, left = at[left > 0] + 1, left[left > 0] - 1
            reach[at] = reach[at - 1] * (UNKNOWN * GAIN)
            if a < b:
                heads = np.flatnonzero(np.diff(ends[a:b], prepend=-1))
                reach[ends[a:b][heads]] += np.add.reduceat(reach[begins[a:b]] * weight[a:b], heads)
        return reach[starts + lengths], reach, weight

    def log_chances(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language."""
        edges = self.edges(words)
        total, _, _ = self.forward(edges, chances)
        return np.log(np.maximum(total, 1e-300)) - edges[1][:, None] * np.log(GAIN)

    def expected(self, words: list[str], counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in each language, for words met counts[word, language] times."""
        edges = self.edges(words)
        starts, lengths, begins, ends, ids, cuts = edges
        total, reach, weight = self.forward(edges, chances)
        back = np.zeros_like(reach)
        back[starts + lengths] = counts / np.maximum(total, 1e-300)
        uses = np.zeros_like(reach, shape=(len(ids), chances.shape[1]))
        for d in range(len(cuts) - 2, -1, -1):
            a, b = cuts[d], cuts[d + 1]
            onward = back[ends[a:b]] * weight[a:b]
            uses[a:b] = onward * reach[begins[a:b]]
            np.add.at(back, begins[a:b], onward)
            at = starts[lengths > d] + d
            back[at] += back[at + 1] * (UNKNOWN * GAIN)
        return np.stack([np.bincount(ids, uses[:, i], len(chances)) for i in range(chances.shape[1])], 1)


def sliced_words(text: str | None) -> list[str]:
    """The words of a text; a run longer than SLICE characters comes in slices."""
    words = (text or "").split()
    if any(len(w) > SLICE for w in words):
        words = [w[i:i + SLICE] for w in words for i in range(0, len(w), SLICE)]
    return words


def fit(docs: DataFrame, pieces: list[str], max_docs: int = 1000, rounds: int = 2) -> LanguageModel:
    """Learn piece probabilities per language from documents with text and a non-null lang.

    About `max_docs` documents of each language are used, picked by a hash of their text, so the
    cost of learning doesn't grow with the corpus; a language with fewer documents gives all of them.
    """
    known = docs.filter("text is not null and lang is not null").select("text", "lang")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel(pieces, [], np.zeros((len(pieces), 0)))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_docs / sizes[k]))]), F.col("lang"))
    picked = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.update((lang, w) for w in sliced_words(text))
        if found:
            lang, word = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(word), pa.array(found.values(), pa.int64())], ["lang", "word", "n"])

    words = (picked.mapInArrow(count, "lang string, word string, n long")
             .groupBy("word").pivot("lang", languages).agg(F.sum("n")).na.fill(0).checkpoint())
    lengths = np.array([len(p) for p in pieces], float)
    chances = np.repeat((GAIN ** -lengths / 2)[:, None], len(languages), 1)
    for _ in range(rounds):
        chances = _next_chances(words, LanguageModel(pieces, languages, chances))
    return LanguageModel(pieces, languages, chances)


def _next_chances(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """One round of expectation maximisation; what returns to the driver is one row per piece of the vocabulary."""
    n = len(model.languages)

    def run(batches):
        lattice, uses = Lattice(model.pieces), np.zeros_like(model.chances)
        for batch in batches:
            counts = np.stack([batch.column(i + 1).to_numpy(zero_copy_only=False) for i in range(n)], 1).astype(float)
            if batch.num_rows:
                uses += lattice.expected(batch.column(0).to_pylist(), counts, model.chances)
        hit = np.flatnonzero(uses.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hit, pa.int32()), pa.array(list(uses[hit]), pa.list_(pa.float64()))], ["piece", "uses"])

    rows = (words.mapInArrow(run, "piece int, uses array<double>")
            .groupBy("piece").agg(*[F.sum(F.col("uses")[i]).alias(f"u{i}") for i in range(n)]).collect())
    uses = np.full((len(model.pieces), n), 0.01)
    for r in rows:
        uses[r.piece] += r[1:]
    return uses / uses.sum(0)


def identify(docs: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """Add the struct `into`: lang (the likeliest language) and score, its share of the probability.

    A text that is null or has no letter gets lang `und` and score 0. With equal scores the first
    language in alphabetical order wins. All rows and columns stay; a column named `into` is replaced.
    """
    def make():
        lattice, table, known = Lattice(model.pieces), [], {}

        def values(texts):
            nonlocal table, known
            words = [sliced_words(t) for t in texts]
            if len(known) > KEPT_WORDS:
                table, known = [], {}
            new = list({w for ws in words for w in ws if w not in known})
            if new:
                known.update(zip(new, range(len(known), len(known) + len(new))))
                table = [np.concatenate([*table, *[lattice.log_chances(new[i:i + 20_000], model.chances) for i in range(0, len(new), 20_000)]])]
            langs, scores = [], []
            for text, ws in zip(texts, words):
                if not ws or not model.languages or not any(map(str.isalpha, text)):
                    langs.append("und")
                    scores.append(0.0)
                    continue
                total = table[0][np.fromiter(map(known.__getitem__, ws), np.int64, len(ws))].sum(0)
                best = int(total.argmax())
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
            return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
        return values

    fields = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    return add_struct(docs, "text", into, fields, make)


def default_pieces() -> list[str]:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from two of three folds of documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs.filter(fold("doc_id", 3) != 1), default_pieces())
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
