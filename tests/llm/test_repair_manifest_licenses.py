"""Conversation repair, Merkle manifests and licence scans against plain versions of their rules."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from marketmart.llm import licenses
from marketmart.llm.conversation_repair import BLOCK, Edits, repair, repair_digests
from marketmart.llm.merkle import digest_of, fold, manifest

TURNS = "conv_id long, turn long, role string, text string"
SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()


def cheapest_plainly(turns: str) -> tuple[int, str]:
    """The least (cost, letters) over all edits, by trying every edit at every place."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(maxsize=None)
    def best(at, end, inserts):
        found = [(0, "")] if at == len(turns) and end in ("", "a") else []
        wanted = "a" if end == "u" else "u"
        steps = [("I", 5, at, wanted, inserts - 1)] if inserts else []
        if at < len(turns):
            rest, letters = best(at + 1, end, 3)
            found.append((rest + 2, "D" + letters))
            if turns[at] != "-":
                broken = 5 * turns[at].isupper()
                if (end, turns[at].lower()) in after:
                    steps.append(("K", broken, at + 1, turns[at].lower(), 3))
                steps.append(("R", broken + 1, at + 1, wanted, 3))
        for letter, cost, to, role, left in steps:
            rest, letters = best(to, after[end, role], left)
            found.append((rest + cost, letter + letters))
        return min(found, default=(10 ** 9, ""))

    return best(0, "", 3)


def test_edits_are_the_cheapest_and_least():
    chance = random.Random(5)
    for _ in range(1500):
        turns = "".join(chance.choice("suaSUAx-") for _ in range(chance.randrange(9)))
        edits = Edits()
        for turn in turns:
            edits.add(turn)
        assert edits.finish() == cheapest_plainly(turns), turns


def test_edits_of_a_long_conversation_do_not_depend_on_blocks(monkeypatch):
    chance = random.Random(6)
    turns = "".join(chance.choice("uauauauaUAsx-") for _ in range(BLOCK - 1))
    whole, parts = Edits(), Edits()
    for turn in turns:
        whole.add(turn)
    expected = whole.finish()
    monkeypatch.setattr("marketmart.llm.conversation_repair.BLOCK", 7)
    for turn in turns:
        parts.add(turn)
    assert parts.finish() == expected


def test_repair_of_odd_conversations(spark):
    # Turns made up for this test.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 5, "user", "Bye."),
        (2, None, None, None),
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", "A\nb! \t"),
        (4, 0, "user", "Breaks off"), (4, 1, "assistant", "Fine."),
        (None, 0, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame(rows, TURNS).withColumn("Step", F.lit("x")).withColumn("report", F.lit(1))
    listed = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in repair_digests(repair(turns, listed)).collect()}
    assert set(got) == {1, 2, 3, 4, None, 9}
    assert got[1][1:] == (3, 0, 0, 0, 0, 2, "KKD", SHA("user:Hi.\nassistant:Yes?"))
    assert got[2][1:] == (0, 1, 0, 0, 0, 2, "D", SHA(""))
    assert got[3][1:] == (0, 0, 1, 0, 1, 2, "KDK", SHA("user:Same.\nassistant:A\nb! \t"))
    assert got[4][1:] == (0, 0, 0, 1, 0, 4, "DD", SHA(""))
    assert got[None].audit == "D"
    assert got[9][1:] == (0, 0, 0, 0, 0, 0, "", SHA(""))
    edits = [(r.step, r.edit, r.role, r.text) for r in repair(turns).filter("conv_id = 1 and step > 0").collect()]
    assert edits == [(1, "K", "user", "Hi."), (2, "K", "assistant", "Yes?"), (3, "D", "user", "Bye.")]
    assert repair_digests(repair(turns.limit(0))).collect() == []


def plain_tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([SHA("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("size", [1, 8, 9, 513, 4100])
def test_manifest_equals_a_plain_tree(spark, size):
    sizes = {None: size, "b": 3, "é": 1}
    rows = [(i, lang, f"{lang}{i}") for lang, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    table = table.select("doc_id", "lang", digest_of(["doc_id", "text"]).alias("leaf"), F.lit(1).alias("Root"))
    got = manifest(table, "leaf", "lang", "doc_id")
    assert got.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    leaf = lambda i, text: SHA(f"{len(str(i))}:{i}{len(text.encode())}:{text}")
    trees = {lang: plain_tree([leaf(i, f"{lang}{i}") for i in range(n)]) for lang, n in sizes.items()}
    root = plain_tree([trees[lang][-1][0] for lang in sizes])[-1][0]
    found = got.withColumn("folded", fold("leaf", "proof")).withColumn("other", fold(F.sha2(F.lit("x"), 256), "proof")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.leaf == trees[r.lang][0][r.doc_id]
        assert r.subroot == trees[r.lang][-1][0]
        assert r.root == r.folded == root != r.other


def test_manifest_of_repeated_and_no_rows(spark):
    rows = spark.createDataFrame([(None, None)] * 20 + [(1, "a")], "doc_id long, lang string")
    leaves = rows.withColumn("leaf", digest_of(["doc_id", "lang"]))
    found = manifest(leaves, "leaf", "lang", "doc_id").withColumn("folded", fold("leaf", "proof"))
    assert found.filter("folded = root").count() == 21
    assert manifest(leaves.limit(0), "leaf", "lang", "doc_id").collect() == []


def scan_plainly(text: str | None) -> tuple[int, list[int], list[str]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
              if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), [i for i, _ in places], sorted({label for _, label in places})


def test_phrases_are_found_as_whole_words(spark):
    texts = [None, "", "…", "MIT License", "the mit-license, CC BY CC BY", "mit licenses", "émit license Kpache License",
             "x " * 5000 + "GNU\nGeneral_Public (License)! Apache  License", "CC BY-NC 4.0"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, Licences int")
    for r in licenses.scan(docs, "licences").collect():
        found = r.licences
        words, places, labels = scan_plainly(r.text)
        assert (found.words, sorted(found.places), found.base_labels) == (words, places, labels)
        assert set(labels) <= set(found.labels) and 0 <= found.binding <= 1
    assert licenses.scan(docs.limit(0)).collect() == []


@pytest.mark.parametrize("text, binding, labels", [
    ("MIT", 0.1, {"mit"}),
    ("GPL-2.0-or-later OR MIT", 0.1, {"gpl", "mit"}),
    ("MIT AND GPL-2.0-only OR Apache-2.0.", 0.2, {"gpl", "mit", "apache"}),
    ("MIT AND (GPL-2.0-only OR Apache-2.0)", 0.2, {"gpl", "mit", "apache"}),
    ("GPL-2.0+ WITH Classpath-exception-2.0 and mit\nor nothing", 0.35, {"gpl", "mit"}),
    ("LicenseRef-house", 0.5, {"licenseref-house"}),
    ("(MIT or (", 0.1, {"mit"}),
    (") or", 0.0, set()),
    ("", 0.0, set()),
])
def test_expressions_after_tags(text, binding, labels):
    found = licenses.Scanner().scan(f"// SPDX-License-Identifier: {text}")
    assert found[4] == pytest.approx(binding) and set(found[3]) == labels
