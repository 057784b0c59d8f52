"""Passages that documents share, with edits. All texts are made up for the tests."""

from __future__ import annotations

import random

from hushline.llm.repeated_passages import aligned, repeated_passages

RANDOM = random.Random(21)
SCHEMA = "doc_id long, text string, words string"


def fresh(n: int) -> list[str]:
    return ["".join(RANDOM.choice("mnopqrst") for _ in range(7)) for _ in range(n)]


def documents(spark, texts: list[list[str]]):
    return spark.createDataFrame([(i, " ".join(words), "clash") for i, words in enumerate(texts)], SCHEMA).repartition(5)


def test_edited_passages_are_found(spark):
    texts = []
    for size in (60, 80):
        for _ in range(60):
            passage = fresh(size)
            changed = set(RANDOM.sample(range(size), size // 10))
            copy = [fresh(1)[0] if i in changed else word for i, word in enumerate(passage)]
            texts += [fresh(70) + passage + fresh(40), fresh(30) + copy + fresh(50)]
    found = {(r.doc_id, r.first_doc_id) for r in repeated_passages(documents(spark, texts)).collect()}
    pairs = {(i + 1, i) for i in range(0, len(texts), 2)}
    assert found <= pairs and len(found) >= 0.9 * len(pairs)


def test_passages_whose_halves_occur_elsewhere(spark):
    texts = []
    for _ in range(40):
        passage = fresh(60)
        texts += [fresh(40) + part + fresh(30) for part in (passage[:30], passage[30:], passage, passage)]
    found = {(r.doc_id, r.first_doc_id): (r.start, r.n_words) for r in repeated_passages(documents(spark, texts)).collect()}
    assert found == {(i + 3, i + 2): (40, 60) for i in range(0, len(texts), 4)}


def test_every_exact_passage_is_found(spark):
    shared = [fresh(RANDOM.choice([50, 51, 70, 300])) for _ in range(12)] + [fresh(9) * 7]
    texts = [sum(([*fresh(RANDOM.randint(0, 60)), *RANDOM.choice(shared)] for _ in range(RANDOM.randint(0, 3))), fresh(20)) for _ in range(60)]
    texts.append(fresh(150_000) + shared[0])
    windows: dict[tuple, set[int]] = {}
    for i, words in enumerate(texts):
        for k in range(len(words) - 49):
            windows.setdefault(tuple(words[k : k + 50]), set()).add(i)
    later = {i for owners in windows.values() for i in owners if len(owners) > 1 and i > min(owners)}
    docs = documents(spark, texts)
    rows = repeated_passages(docs.unionByName(docs.where("doc_id < 9"))).collect()
    assert {r.doc_id for r in rows} == later
    for r in rows:
        own, other = texts[r.doc_id][r.start :][: r.n_words], texts[r.first_doc_id][r.first_start :][: r.n_words]
        assert r.n_words >= 50 and sum(map(str.__eq__, own, other)) >= r.n_words - 2  # words at the ends can differ by chance


def test_alignment_passes_edits():
    a = bytes(range(1, 101))
    b = a[:20] + b"\xff" + a[21:50] + a[51:80] + b"\xfe" + a[80:]
    assert aligned(a, b, [(30, 30)], 0.8) == [(0, 100, 0, 98)]
    assert aligned(a, bytes(100), [(30, 30)], 0.8) == []
