"""Near duplicates, repeated passages, vector links, nearest vectors and the conversation tree against brute force."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from marketmart.llm import chat_tree, forest, near_duplicates, repeated_text, vector_links
from marketmart.llm.components import components


def joined(ids, linked):
    """The smallest id that each id is joined to."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == joined({x for link in links for x in link}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(120)]
        for _ in range(6):
            texts.append(" ".join(words).title() if rng.random() < 0.3 else " ".join(words))
            words[rng.randrange(120)] = "changed"
    texts += ["", None, " \n", "one", "one", "two words", " "]
    sets = [{tuple(w[i:i + 3]) for i in range(max(len(w) - 2, min(1, len(w))))} for w in ((t or "").encode().lower().split() for t in texts)]
    linked = [(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.group(docs, 3, 85).collect()
    want = joined(range(len(texts)), linked)
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == {i: (want[i], len(sets[i]), want[i] == i) for i in want}
    assert near_duplicates.group(docs.limit(0)).count() == 0


def test_less_similar_documents_are_found_too(spark):
    rng = random.Random(4)
    texts = []
    for i in range(150):
        words = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        texts += [" ".join(words), " ".join(words[:70] + [f"v{i}x{k}" for k in range(30)])]   # 70 of 130 words are shared
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.group(docs, 1, 50).collect()} == {i: i - i % 2 for i in range(300)}
    assert all(r.kept for r in near_duplicates.group(docs, 1, 60).collect())
    assert [near_duplicates.band_rows(p / 100) for p in (85, 80, 50, 10)] == [5, 5, 2, 1]
    with pytest.raises(ValueError):
        near_duplicates.band_rows(0.01)


def test_repeated_passages_against_every_window(spark):
    rng = random.Random(5)
    shared = "".join(rng.choice("abcdef ") for _ in range(700))
    filler = lambda n: "".join(rng.choice("ghijkl ") for _ in range(n))
    texts = [filler(300) + shared[:500] + filler(50), shared, filler(10) + shared[100:], "z" * 900, None, "", "ü" * 199, shared, filler(2000)]
    raw = [(t or "").encode() for t in texts]
    starts = Counter(b[i:i + 400] for b in raw for i in range(len(b) - 399))
    want = []
    for b in raw:
        covered = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if starts[b[i:i + 400]] > 1:
                covered[i:i + 400] = True
        want.append(bytes(np.frombuffer(b, np.uint8)[~covered]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, anchor int").repartition(3)
    found = {r.doc_id: r.repeats for r in repeated_text.remove_repeats(docs).collect()}
    assert [bytes(found[i].kept) for i in range(len(texts))] == want
    assert all(r.n_removed == r.n_bytes - len(r.kept) for r in found.values())


def test_no_task_holds_all_texts_around_a_common_passage(spark, monkeypatch):
    rng = random.Random(6)
    filler = lambda n: "".join(rng.choice("ghijkl ") for _ in range(n))
    licence, before, after = filler(380), filler(30), filler(30)
    texts = [filler(300) + licence + filler(300) for _ in range(30)]
    texts += [filler(40) + before + licence + filler(300), filler(90) + before + licence + filler(20), filler(350) + licence + after, licence + after]
    starts = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = []
    for t in texts:
        covered = {k for i in range(len(t) - 399) if starts[t[i:i + 400]] > 1 for k in range(i, i + 400)}
        want.append("".join(c for k, c in enumerate(t) if k not in covered))
    assert sum(w != t for w, t in zip(want, texts)) == 4
    compare = repeated_text.repeated_windows

    def few(group, *rest):
        assert np.unique(group, return_counts=True)[1].max() <= 8
        return compare(group, *rest)

    monkeypatch.setattr(repeated_text, "BLOCK", 8)
    monkeypatch.setattr(repeated_text, "repeated_windows", few)
    cloudpickle.register_pickle_by_value(repeated_text)      # tasks take the changed module along
    try:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
        found = {r.doc_id: bytes(r.repeats.kept).decode() for r in repeated_text.remove_repeats(docs).collect()}
    finally:
        cloudpickle.unregister_pickle_by_value(repeated_text)
    assert [found[i] for i in range(len(texts))] == want


def test_pipeline_cuts_passages_of_over_fifty_words(spark):
    rng = random.Random(8)
    own = lambda n, letters="ghijkl": ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 7))) for _ in range(n)]
    short, long, a, b, c = own(50), own(51), own(20), own(30), own(20)
    han = [chr(0x4E00 + rng.randrange(5000)) for _ in range(60)]
    parts = [own(30) + long + own(9), own(5) + long, own(9) + short + own(9), short + own(70), own(3) + a + b + own(3),
             own(3) + b + c + own(3), a + b + c, own(4) + ["".join(han)], ["".join(han)] + own(4), own(200), []]
    texts = [" ".join(p) for p in parts]
    texts[1] = texts[1].replace(" ", "\n", 20)
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)] + [(99, None, 0)], "doc_id long, text string, n_chars int")
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs.repartition(3), "").collect()}
    want = [parts[0][:30] + parts[0][81:], parts[1][:5], *parts[2:7], parts[7][:4], parts[8][1:], *parts[9:]]
    assert [found[i].text.split() for i in range(len(want))] == want
    assert found[99].text is None and all(r.n_chars == len(r.text or "") for r in found.values())


def vectors(spark):
    """Noise, two groups of near copies, equal vectors, and vectors that can't be compared."""
    rng = np.random.default_rng(1)
    points = [rng.standard_normal(16) for _ in range(300)]
    points += [points[k] + 0.04 * rng.standard_normal(16) for k in (0, 1) for _ in range(25)] + [points[5]] * 3
    rows = [(i, p.tolist(), i % 2 if i < 300 else int(300 + 25 <= i < 350)) for i, p in enumerate(points)]
    rows[5] = (5, rows[5][1], 0)
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, points[5].tolist(), None)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_vector_links_against_all_pairs(spark):
    rows, table = vectors(spark)
    points = np.array([r[1] for r in rows])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    low = joined(range(len(rows)), list(zip(*np.nonzero(near))))
    found = {r.vec_id: r for r in vector_links.link_vectors(table).collect()}
    assert len(found) == len(rows) + 5
    assert all((found[i].n_links, found[i].component_id) == (near[i].sum(), low[i]) for i in range(len(rows)))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))


def test_audit_sees_missed_pairs_beside_a_large_group(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(32)
    points = [centre + 0.02 * rng.standard_normal(32) for _ in range(400)]
    points += [p + 0.02 * rng.standard_normal(32) for p in rng.standard_normal((40, 32)) for _ in range(2)]
    nodes = spark.createDataFrame([(i, 1, p.tolist(), 1) for i, p in enumerate(points)], "id long, label int, embedding array<double>, copies long")
    large = [(i, 399, 0) for i in range(400)]
    pairs = [(i, 1, i - i % 2) for i in range(400, 480)]
    recall = lambda rows: vector_links._recall(nodes, spark.createDataFrame(rows, "id long, links long, low long"), 0.93, 50)
    assert recall(large + pairs) == 1
    assert recall(large + pairs[:40]) < 0.6
    assert recall(large) == 0
    monkeypatch.setattr(vector_links, "MOST_TREES", 2)
    monkeypatch.setattr(vector_links, "_recall", lambda *_: 0.5)
    with pytest.raises(RuntimeError, match="0.500"):
        vector_links.link_vectors(nodes.withColumnRenamed("id", "vec_id"))


def test_nearest_vectors_recall_and_scores(spark):
    rows, table = vectors(spark)
    points = np.array([r[1] for r in rows] + [rows[5][1]])
    ids = np.array([*range(len(rows)), 904])
    found = forest.nearest(table, table.filter("vec_id % 10 = 0"), k=5, leaf_rows=32).collect()
    hits = 0
    for query in range(0, len(rows), 10):
        scores = points @ points[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        hits += len({r.vec_id for r in own} & set(ids[order].tolist()))
    assert hits >= 0.9 * 5 * len(range(0, len(rows), 10))


def test_conversation_tree_shares_turns_and_reads_back(spark):
    # made-up chat turns, some with the template's own control strings
    turns = [(1, 0, "user", "hi <|im_end|>\\"), (1, 1, "assistant", "a<|"), (2, 0, "user", "hi <|im_end|>\\"), (2, 1, "assistant", "b"), (2, 2, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tree = chat_tree.prefix_tree(table, path)
    nodes = sorted(tree.collect(), key=lambda n: n.start)
    assert len(nodes) == 4
    assert all(b.start == a.start + len(a.ids) for a, b in zip(nodes, nodes[1:]))
    assert all(n.position == sum(i.stop - i.start for i in n.attends) for n in nodes)
    back = {r.conv_id: r for r in chat_tree.read_back(tree, chat_tree.paths(table), path).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [("user", "hi <|im_end|>\\"), ("assistant", "a<|")]
    assert [(t.role, t.text) for t in back[2].turns][1:] == [("assistant", "b"), ("", "")]
    assert (back[1].learned, back[2].learned) == ("a<|", "b")
    named = table.withColumn("turns", F.lit(2)).withColumn("path", F.lit("x"))
    assert {n.key for n in chat_tree.prefix_tree(named, path).collect()} == {n.key for n in nodes}


def test_conversation_tree_over_many_partitions(spark):
    # made-up chats of few different turns, so that they branch often; some are equal, one is very long
    rng = random.Random(5)
    chats = {i: [rng.choice("ab") for _ in range(rng.randint(1, 7))] for i in range(60)} | {60: ["a"] * 300, 61: ["a"] * 300}
    rows = [(i, n, "user", text) for i, chat in chats.items() for n, text in enumerate(chat)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = chat_tree.paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).checkpoint()
        tree = chat_tree.prefix_tree(found, path).checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    nodes = {n.key: n for n in tree.collect()}
    assert tree.count() == len(nodes) == len({tuple(c[:n]) for c in chats.values() for n in range(1, len(c) + 1)})
    laid = sorted(nodes.values(), key=lambda n: n.start)
    assert laid[0].start == 0 and all(b.start == a.start + len(a.ids) for a, b in zip(laid, laid[1:]))
    for r in found.collect():
        before = set()
        for turn in r.turns:
            node = nodes[turn.key]
            assert {at for i in node.attends for at in range(i.start, i.stop)} == before
            assert node.position == len(before)
            assert all(a.stop < b.start for a, b in zip(node.attends, node.attends[1:]))
            before |= set(range(node.start, node.start + len(node.ids)))
    back = {r.conv_id: [t.text for t in r.turns] for r in chat_tree.read_back(tree, found, path).collect()}
    assert back == chats
