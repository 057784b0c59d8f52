"""Token alignment against encoding every document as a whole."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from hushline.llm import jobs, segments, token_alignment


def tokens(text, pair):
    """(ids, byte ranges) of both tokenizers for a whole text, or None if bytes get lost."""
    out = []
    raw = (" " + text).encode()
    for ids, known in ((pair.a.whole.encode(" " + text, add_special_tokens=False).ids, pair.a_bytes), (pair.b.encode(text), pair.b_bytes)):
        if known.of(np.array(ids, int)).tobytes() != raw:
            return None
        ends = [0]
        for i in ids:
            ends.append(ends[-1] + int(known.sizes[i]))
        out.append((ids, ends))
    return out


def brute_force(docs, first, second):
    pair = token_alignment.Pair(first, second)
    found, documents = [], Counter()
    for doc_id, text in docs:
        both = tokens(text, pair) if text else None
        links = []
        if both:
            (a, a_ends), (b, b_ends) = both
            links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if max(a_ends[i], b_ends[j]) < min(a_ends[i + 1], b_ends[j + 1])] if len(a) < 300 else None
            if links is None:
                links, j = [], 0
                for i in range(len(a)):
                    while b_ends[j + 1] <= a_ends[i]:
                        j += 1
                    m = j
                    while m < len(b) and b_ends[m] < a_ends[i + 1]:
                        links.append((a[i], b[m]))
                        m += 1
        documents.update(set(links))
        found.append((doc_id, both, links))
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    rows = []
    for doc_id, both, links in found:
        if not both:
            rows.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        (a, a_ends), (b, b_ends) = both
        shared = sorted(set(a_ends) & set(b_ends))
        groups = [",".join(str(t) for t, e in zip(a, a_ends) if x <= e < y) + "|" + ",".join(str(t) for t, e in zip(b, b_ends) if x <= e < y)
                  for x, y in zip(shared, shared[1:])] if len(a) < 3000 else None
        digest = sha256(";".join(groups).encode()).hexdigest() if groups is not None else None
        rows.append((doc_id, len(a), len(b), len(shared) - 1, len(links), sum(documents[x] == highest[x[0]] for x in links), sum(documents[x] for x in links), digest))
    return rows


ODD = ["", None, "a", " ", "  ", "a ", " a", "a  b", "a   b\n\n  c \n d\t e", "it's we'll 'tis", "<|endoftext|> a<|endoftext|>b <s> </s>", "x▁y is odd", "Ünïcödé 日本語 𝄞𝄞 Привет, мир!",
       "\x00\x1c \x1d a", "a b   c 　 d", "é ﬁ ½", "=== ---- ....", "    def f(x):\n        return x  # done\n", "1234567 89,000.50", " " * 5000 + "x", "a" * 5000, "\r\n\r\n \r\n", "trailing  \n"]


def test_documents_match_whole_encodings(spark):
    first, second = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    odd = [(i, t) for i, t in enumerate(ODD * 2)] + [(3, "repeated id"), (None, "no id")]
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = table.where(F.length("text") < 4000).union(spark.createDataFrame([(None if i is None else i + 100_000, t) for i, t in odd], "doc_id long, text string"))
    wanted = brute_force([tuple(r) for r in docs.collect()], first, second)
    found = [tuple(r) for r in token_alignment.align_tokens(docs.withColumn("n_a", F.lit("x")), first, second).collect()]
    skipped = {repr(w[0]) for w in wanted if w[7] is None}
    assert sorted((r for r in found if repr(r[0]) not in skipped), key=repr) == sorted((w for w in wanted if w[7] is not None), key=repr)
    assert sorted((r[:7] for r in found), key=repr) == sorted((w[:7] for w in wanted), key=repr)
    assert token_alignment.align_tokens(docs.where("false"), first, second).count() == 0


def test_blocks_share_counts(spark, monkeypatch):
    first, second = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    monkeypatch.setattr(token_alignment, "BLOCK", 30)
    monkeypatch.setattr(segments, "PART", 7)
    rows = [(i, ("the cat sat on the mat " * (i % 5 + 1)) + "x" * (i % 3)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, token_alignment.align_tokens(docs, first, second).collect())) == sorted(brute_force(rows, first, second))
