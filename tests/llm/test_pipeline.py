"""The corpus pipeline over documents made up for the test, with columns named like the operators' own."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["score", "n_words", "items", "starts", "lengths", "entities", "_text", "others", "a b.c"]


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    words = random.Random(8)
    vocabulary = ["".join(words.choice("abcdefghilmnoprstu") for _ in range(words.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(words.choice(vocabulary) for _ in range(n)).capitalize() + "."
    passage = prose(40)
    rows = [(i, prose(120) if i % 3 else " ".join(["!!BUY##NOW!!"] * 60), int(i % 3 > 0)) for i in range(240)]
    rows += [(1000, rows[1][1], 1), (1001, prose(20) + " " + passage, 1), (1002, "Write to someone@mail.example.com. " + prose(90), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = docs.withColumn("lang", F.lit("en")).withColumn("n_chars", F.length("text").cast("long"))
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} "), "doc_id"))
    docs.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.drop("quality").write.parquet(str(tmp_path / "documents.parquet"))

    now = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = now.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path)).checkpoint()
        assert now.columns == columns
    kept = {r.doc_id: r for r in now.collect()}
    assert set(kept) == {i for i, _, good in rows if good} - {1000, 1001}
    assert all(r[name] == f"{name} {i}" for i, r in kept.items() for name in CLASHING)
    assert "someone@" not in kept[1002].text and all(kept[i].text == text for i, text, good in rows[:240] if good)
    pieces = corpus_pipeline.STAGES[-1][1](spark, now, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(kept)
