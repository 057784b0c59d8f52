"""Rearranged texts against plain string slicing, and back."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import functions as F

from hushline.llm import fill_in_middle, jobs


def expected(doc_id, text):
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts_round_trip(spark, monkeypatch):
    texts = [None, "", "a", "é", "𝄞 ü<", "<P", "P>", "<P>x", "a<M>b", "<<<>>>", "x" * 70_000 + "ж" * 70_000, "\x00\n\r\t ", "日本語のテキスト " * 50]
    rows = [(i if i % 7 else None, text, "kept", 5) for i, text in enumerate(texts * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    found = fill_in_middle.restore(fill_in_middle.rearrange(fill_in_middle.cuts(docs))).collect()
    wanted = sorted(((i, *expected(i, t), t or "") for i, t, *_ in rows), key=repr)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in found), key=repr) == wanted
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore(fill_in_middle.rearrange(fill_in_middle.cuts(docs.where("false")))).count() == 0


def test_bytes_move_in_steps(spark, monkeypatch):
    import numpy as np
    monkeypatch.setattr(fill_in_middle, "STEP", 3)
    data = np.frombuffer("abcdefghij".encode(), np.uint8)
    offsets, orders = np.array([0, 0, 6, 10]), np.array([[0, 2, 1], [2, 0, 1], [-1, -1, -1]])
    out = fill_in_middle.rearranged(data, offsets, np.array([0, 1, 7]), np.array([0, 1, 7]), orders)
    assert out.to_pylist() == ["<P><S><M>", "<S>bcdef<P>a<M>", "ghij"]
    raw = np.frombuffer("".join(out.to_pylist()).encode(), np.uint8)
    assert fill_in_middle.restored(raw, np.array([0, 9, 24, 28]), orders).to_pylist() == ["", "abcdef", "ghij"]


def test_all_documents(spark):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
        wanted = sorted((r.doc_id, *(e := expected(r.doc_id, r.text))[:4], sha256(e[4].encode()).hexdigest(), sha256((r.text or "").encode()).hexdigest()) for r in docs)
        assert sorted(tuple(r) for r in jobs.fill_in_middle_documents(spark, tables).collect()) == wanted


def test_one_python_worker_makes_both_texts(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} " * i) for i in range(60)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.fill_in_middle_documents(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
    cut = fill_in_middle.cuts(docs)
    apart = fill_in_middle.restore(fill_in_middle.rearrange(cut))
    assert sorted(fill_in_middle.rearrange_and_restore(cut).collect()) == sorted(apart.collect())
