"""Finds licence notices and identifier tags in texts and says how far they bind a reuser.

An Aho-Corasick automaton finds all notice phrases in one pass over the words of a text, and a second one
the identifier tags in the text itself. What follows a tag is a licence expression: a shunting-yard parser
brings it into postfix order (`with` binds closer than `and`, `and` closer than `or`) and it is evaluated on
a stack. Of licences joined by `or` a reuser may take the least binding, of those joined by `and` the most
binding counts, and an exception named by `with` halves what its licence demands.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.llm.frames import add_struct

# Notice phrases, as words in lower case, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAGS = ("spdx-license-identifier:", "license-expression:")

# How far a licence binds a reuser, from 0 (not at all) to 1 (no reuse); a label that is absent counts as UNKNOWN.
BINDING = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "isc": 0.1, "bsd": 0.1, "apache": 0.2, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.8, "cc-by-nc": 0.9, "cc-by-nc-sa": 0.9, "cc-by-nc-nd": 0.9, "proprietary": 1.0,
}
UNKNOWN = 0.5

# Bytes that stand between words: ASCII other than digits and letters, which are lower-cased before.
BETWEEN = bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))
TO_SPACE = bytes.maketrans(BETWEEN, b" " * len(BETWEEN))

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")


def label_of(identifier: str) -> str:
    """The label of a licence identifier: its longest known family (`gpl-3.0-only`: gpl), else the identifier."""
    parts = identifier.rstrip("+").split("-")
    for end in range(len(parts), 0, -1):
        if (family := "-".join(parts[:end])) in BINDING:
            return family
    return identifier


def postfix(text: str, start: int = 0) -> list[str]:
    """The licence expression at `start` of a lower-case text, in postfix order; it ends where no further token fits."""
    out, waiting, operand = [], [], True
    while found := TOKEN.match(text, start):
        token = found[1]
        if operand and token == "(":
            waiting.append(token)
        elif operand and token not in PRECEDENCE and token != ")":
            out.append(token.rstrip(".:"))
            operand = False
        elif not operand and token in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                out.append(operator)
        else:
            break
        start = found.end()
    while operand and waiting:   # what the text breaks off after joins nothing
        operand = waiting.pop() == "("
    return out + [token for token in reversed(waiting) if token != "("]


def evaluate(expression: list[str]) -> tuple[float, set[str]]:
    """How far a postfix licence expression binds, and the labels of its licences."""
    stack: list[tuple[float, set[str]]] = []
    for token in expression:
        if token not in PRECEDENCE:
            label = label_of(token)
            stack.append((BINDING.get(label, UNKNOWN), {label}))
            continue
        (right, more), (left, labels) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left / 2, labels))
        else:
            stack.append(((min if token == "or" else max)(left, right), labels | more))
    return stack[0] if stack else (0.0, set())


class Scanner:
    """Both automata, and the scan of one text."""

    def __init__(self) -> None:
        self.phrases, self.tags = ahocorasick.Automaton(), ahocorasick.Automaton()
        for phrase, label in {**MORE_PHRASES, **PHRASES}.items():
            self.phrases.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in PHRASES))
        for tag in TAGS:
            self.tags.add_word(tag, len(tag))
        self.phrases.make_automaton()
        self.tags.make_automaton()

    def scan(self, text: str | None) -> tuple:
        """Number of words, starts of the base phrases, their labels, all labels, and how far they bind."""
        lower = (text or "").encode().lower()   # of bytes, so only A to Z change
        words = lower.translate(TO_SPACE).split()
        line = b" %b " % b" ".join(words)
        places, base, labels, binding = [], set(), set(), 0.0
        at = word = 0
        for end, (length, label, is_base) in self.phrases.iter(line.decode("latin-1")):
            if is_base:
                start = end - length
                word += line.count(b" ", at, start) if start >= at else -line.count(b" ", start, at)
                at = start
                places.append(word)
                base.add(label)
            labels.add(label)
            binding = max(binding, BINDING[label])
        if b"license-" in lower:   # part of every tag; few texts have one
            plain = lower.decode("latin-1")
            for end, _ in self.tags.iter(plain):
                bound, named = evaluate(postfix(plain, end + 1))
                labels |= named
                binding = max(binding, bound)
        return len(words), places, sorted(base), sorted(labels), binding


FOUND = T.StructType([
    T.StructField("words", T.LongType()), T.StructField("places", T.ArrayType(T.LongType())),
    T.StructField("base_labels", T.ArrayType(T.StringType())), T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("binding", T.DoubleType())])


def scan(docs: DataFrame, into: str = "licences") -> DataFrame:
    """Add the struct `into`: what the `text` of each document says about licences.

    `words` is the number of words (runs of digits, letters and characters beyond ASCII), `places` the words
    at which a phrase of PHRASES starts, `base_labels` their labels, `labels` those of all phrases and tags,
    and `binding` how far the most binding notice goes, from 0 to 1. A null or empty text has no words and no
    labels. A column that is named `into` already is replaced.
    """
    def make():
        scanner = Scanner()
        return lambda texts: [pa.array(c) for c in zip(*map(scanner.scan, texts))]

    return add_struct(docs, "text", into, FOUND, make)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all documents: where they stand, their labels, and how far they bind a reuser."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan(docs, "found").select("doc_id", "found.*")
    return found.select("doc_id", F.col("words").alias("n_words"), F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
                        F.col("binding").alias("score"))
