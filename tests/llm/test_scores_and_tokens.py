"""Toxicity, language identification, encoding, packing and sharding against small rows and brute force."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketmart.llm import bpe, language_id, packing, sharding, toxicity

# All texts are made up for these tests.
ODD_TEXTS = [None, "", " \t\n", "a", "don't  stop\r\n\x1cnow 　x", "<|endoftext|>end", "é" * 3000, "Word, " * 4000, "日本語の文。", "🙂👍🏽 12,345.67"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(ODD_TEXTS)] + [(1, "", "clash", None), (None, "x", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, bpe string, lang string").repartition(2)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_folding_reads_lookalikes():
    assert toxicity.fold_words("1D10T, іdіot!") == toxicity.fold_words("idiot idiot")
    assert toxicity.fold_words(None) == []


def test_toxicity_learns_terms_and_exceptions(spark):
    clean = [(i, f"you are in a calm garden and it is number {i}", 0) for i in range(300)]
    toxic = [(1000 + i, f"you are a blorgface and it is number {i}", 1) for i in range(60)]
    rows = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int")
    model = toxicity.fit(rows, rows, exceptions=("blorgface paint",))
    asked = spark.createDataFrame([(1, "what a b1orgface"), (2, "a calm garden"), (3, None), (4, "blorgface paint")], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity.score for r in toxicity.score(asked, model).collect()}
    assert scores[1] > 0.5 > scores[2] == scores[3]
    assert scores[4] < scores[1]


def test_pipeline_drops_all_that_counts_as_toxic(spark, small, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda *_: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, _, into: docs.withColumn(into, F.struct((F.col("doc_id") / 10).alias("score"))))
    assert [r.id for r in corpus_pipeline.drop_toxic(spark, spark.range(10).withColumn("doc_id", F.col("id")), small).collect()] == [0, 1, 2]


def test_toxicity_without_labels_gives_a_constant(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score(odd, toxicity.fit(odd, labels)).collect()
    assert len(scored) == len(ODD_TEXTS) + 2 and len({r.toxicity.score for r in scored}) == 1


def test_segmentations_are_summed():
    pieces = ["▁", "a", "b", "ab", "▁a", "▁ab"]
    chances = np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.2]])
    lattice = language_id.Lattice(pieces)
    by_hand = 0.2 + 0.05 * 0.3 + 0.1 * 0.15 + 0.1 * 0.2 * 0.3
    assert np.exp(lattice.log_chances(["ab", "a"], chances))[0, 0] == pytest.approx(by_hand, rel=1e-4)


def test_languages_on_held_out_documents(spark, small):
    rows = language_id.document_languages(spark, small).join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id").collect()
    held = [r for r in rows if r.held_out and r.lang]
    assert held and sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)


def test_text_without_letters_has_no_language(spark, odd, folder):
    model = language_id.fit(spark.createDataFrame([("the cat", "en"), ("le chat", "fr")], "text string, lang string"),
                            language_id.vocabulary(os.path.join(folder, "piece_bpe_32k.model")))
    found = {r.text: r.language.lang for r in language_id.identify(odd, model).collect()}
    assert found[None] == found[""] == found[" \t\n"] == "und" and found["a"] in ("en", "fr")


def test_encoding_equals_the_library_and_decodes(odd, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.encode(odd, path).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.bpe.ids == ids and r.bpe.decoded == (r.text or "")


def test_cheapest_cuts_against_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(60):
        places = np.cumsum([0, *rng.integers(1, 6, 9)]).tolist()
        penalties = [0, *rng.integers(0, 5, 9).tolist()]

        def cost(cuts):
            gaps = [places[b] - places[a] for a, b in zip(cuts[:-1], cuts[1:])]
            return sum(10 - g for g in gaps) + sum(penalties[c] for c in cuts[1:]) if max(gaps) <= 10 else float("inf")

        every = ([0, *[k + 1 for k in range(8) if bits >> k & 1], 9] for bits in range(256))
        assert cost(packing.best_cuts(places, penalties, 10)) == min(map(cost, every))


def test_packing_keeps_every_token_once(odd, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(odd, path, size=512).collect()
    pieces = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, np.uint32))
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(ODD_TEXTS):
        if i != 1:
            ids = [t for r in sorted(pieces[i], key=lambda r: r.start) for t in r.ids]
            assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512


def test_shards_stay_within_the_limit(spark, odd):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('x', 20 + cast(id % 50 as int)) as text").unionByName(odd.select("doc_id", "text"))
    found = sharding.assign(docs, 3000)
    shards = sharding.directory(found).collect()
    assert sum(s.n_docs for s in shards) == docs.count()
    assert all(s.n_bytes <= 3000 or s.n_docs == 1 for s in shards)
    names = sorted(s.shard for s in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert [s.shard for s in sharding.directory(sharding.assign(docs, 1 << 30)).collect()] == [""]
    assert sharding.assign(docs.limit(0), 10).count() == 0


def merged(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    """Byte-pair encoding as it is defined: each merge in order of rank, from left to right."""
    parts = [word[i:i + 1] for i in range(len(word))]
    for pair in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == pair:
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            i += 1
    return parts


def test_automaton_spells_words_as_the_merges_do():
    chance = random.Random(8)
    for _ in range(60):
        labels, merges = [bytes([b]) for b in range(256)], []
        while len(merges) < 25:  # made-up merges, some of which never apply
            pair = tuple(chance.choice([b"a", b"b", b"c", *labels[256:]]) for _ in range(2))
            if pair[0] + pair[1] not in labels:
                merges.append(pair)
                labels.append(pair[0] + pair[1])
        ids = {label: i for i, label in enumerate(labels)}
        automaton = bpe.MergeAutomaton(ids, [(ids[a], ids[b], ids[a + b]) for a, b in merges])
        for word in [b"", *labels, *(bytes(chance.choices(b"abcd", k=chance.randrange(1, 40))) for _ in range(100))]:
            assert [labels[i] for i in automaton.encode(word)] == merged(word, merges)


def test_written_shards_hold_all_documents_and_take_new_ones(spark, tmp_path):
    docs = spark.range(300).selectExpr("id as doc_id", "if(id = 7, null, repeat('x', 20 + cast(id % 50 as int))) as text", "id as bits", "'old' as shard")
    docs = docs.unionByName(docs.filter("doc_id < 3"))
    shards = sharding.write_shards(docs, 700, str(tmp_path / "shards"))
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(tuple(r) for r in read.select("doc_id", "bits").collect()) == sorted(tuple(r) for r in docs.select("doc_id", "bits").collect())
    assigned = {r.doc_id: "s" + r.shard for r in sharding.assign(docs, 700).collect()}
    assert {r.doc_id: r.shard for r in read.collect()} == assigned

    known = [r.shard for r in shards.collect()]
    few = spark.createDataFrame([(s, len(s)) for s in known[::3]], "shard string, depth int")   # leaves gaps
    new = spark.range(1000, 3000).selectExpr("id as doc_id", "'new' as text")
    placed = {r.shard for r in sharding.locate(new, few).collect()}
    every = sorted(placed | set(known[::3]))
    assert not any(b.startswith(a) for a, b in zip(every, every[1:]))
    assert sum(0.5 ** len(s) for s in every) == 1
    assert {r.shard for r in sharding.locate(new, few.limit(0)).collect()} == {""}
