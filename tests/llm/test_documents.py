"""Jobs on documents against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from hushline.llm import decontamination, language_id, language_model, near_duplicates, packing, personal_data
from hushline.llm import quality_classifier, quality_rules, repeated_passages
from hushline.llm.fm_index import FMIndex

RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choice("abcdeéß") for _ in range(RANDOM.randint(1, 12))) for _ in range(400)]
SCHEMA = "doc_id long, text string, lang string, words string"


def prose(n: int) -> str:
    return "".join(RANDOM.choice(WORDS) + RANDOM.choice([" ", "  ", ". ", "\n"]) for _ in range(n))


def odd_texts() -> list[str | None]:
    base = prose(120)
    near = [base.replace(w, "other", 1) for w in WORDS[:40] if w in base]
    return [None, "", " \n ", "one", "Two words", base, base, base.upper(), *near, prose(30_000), "x" * 20_000, "a b " * 60, *(prose(60) for _ in range(40))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None)], SCHEMA).repartition(3).cache()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_near_duplicates_match_all_pairs(spark, documents):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents, "0.85", block=7).collect()}
    sets = {}
    for doc_id, text, *_ in documents.where("doc_id is not null").collect():
        w = words_of(text)
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items() if i is not None} == {i: (len(sets[i]), group[i]) for i in sets}


def test_fm_index_finds_every_occurrence():
    text = np.array([RANDOM.randint(1, 3) for _ in range(300)])
    phrases = np.array([[RANDOM.randint(1, 4) for _ in range(3)] for _ in range(40)])
    lengths = np.array([RANDOM.randint(1, 3) for _ in range(40)])
    expected = {(i, k) for i, (p, n) in enumerate(zip(phrases, lengths)) for k in range(len(text) - n + 1) if (text[k:k + n] == p[:n]).all()}
    assert set(zip(*map(np.ndarray.tolist, FMIndex(text).find(phrases, lengths)))) == expected


@pytest.mark.parametrize("block", [10, 1 << 20])
def test_benchmark_spans_match_a_scan(spark, documents, block):
    texts = [r.text for r in documents.collect() if r.text]
    items = [("a", texts[5][:400]), ("b", "two WORDS!"), ("c", None), ("d", "..."), ("b2", "words")]
    found = decontamination.contamination(decontamination.benchmark_spans(
        documents, spark.createDataFrame(items, "item_id string, text string"), block_bytes=block)).collect()
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: [w.decode() for w in (" ".join(pattern.findall((t or "").encode().lower().decode()))).encode().split()]
    phrases = defaultdict(set)
    for name, text in items:
        w = split(text)
        for k in range(max(len(w) - 12, 1) if w else 0):
            phrases[tuple(w[k:k + 13])].add(name)
    expected = Counter()
    for doc_id, text, *_ in documents.collect():
        w, hit, names = split(text), set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in phrases:
                    hit |= set(range(k, k + n))
                    names |= phrases[tuple(w[k:k + n])]
        expected[doc_id, len(w), len(hit), tuple(sorted(names))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected


def test_rule_measures_and_ablations(spark, documents):
    ledger = quality_rules.ledger(quality_rules.measure(documents)).cache()
    rows = {r.doc_id: r for r in ledger.collect()}
    for doc_id, text, *_ in documents.collect():
        w = (text or "").encode().split()
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (rows[doc_id].n_words, rows[doc_id].word_chars, rows[doc_id].n_repeat_words) == (len(w), sum(len(x.decode()) for x in w), len(again))
    failed = ledger.where("failures & 1 != 0").count()
    assert {r.rule: r.n_failed for r in quality_rules.ablations(ledger, "base", 1).collect()}["too_few_words"] == failed


def test_languages_held_out(spark):
    alphabets = {"xx": "abcdef ", "yy": "defghi ", "zz": "жзийкл "}
    text = lambda lang: "".join(RANDOM.choice(alphabets[lang]) for _ in range(80))
    learned = spark.createDataFrame([(i, text(lang), lang) for i in range(30) for lang in alphabets], "doc_id long, text string, lang string")
    asked = [(i, text(lang), lang) for i in range(10) for lang in alphabets]
    model = language_id.train(learned)
    found = language_id.predict(spark.createDataFrame([*asked, (0, None, "und"), (0, "12 !", "und")], "doc_id long, text string, lang string"), model, keep=("lang",))
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found.collect())
    assert {r.lang_pred for r in language_id.predict(learned, language_id.train(learned.where("false"))).collect()} == {"und"}


def test_language_model_probabilities(spark, documents):
    counts = language_model.saved(language_model.count_words(documents))
    words = language_model.vocabulary(counts, most_sent=50)
    weights = language_model.train(documents, words)
    rows = language_model.score(documents, counts, words, weights).collect()
    known = Counter(w for r in documents.collect() for w in [*words_of(r.text), None])
    total = sum(known.values()) + len(known) + 1
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in rows:
        expected = sum(np.log10((known[w] + 1) / total) for w in [*words_of(texts[r.doc_id]), None])
        assert r.base_score == pytest.approx(expected) and r.n_known == r.n_tokens == len(words_of(texts[r.doc_id])) + 1
    one = weights["one"] @ weights["word"].T + weights["bias"]
    two = weights["two"] @ weights["word"].T
    share = words.share / words.share.sum()
    each = np.exp(one[3] + two[5]) * share
    assert (each / (np.exp(one[3]) * share @ np.exp(two[5]))).sum() == pytest.approx(1, abs=1e-4)


def test_quality_of_held_out_documents(spark):
    bad = lambda: " ".join(w.upper() + "!!" for w in prose(90).split())
    rows = [(i, bad() if i % 3 == 0 else prose(90), int(i % 3 != 0)) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_classifier.train(docs.drop("label"), docs.where("doc_id < 90").select("doc_id", "label"))
    assert all((r.score >= 0.5) == r.label for r in quality_classifier.score(docs.where("doc_id >= 90"), model).collect())
    assert quality_classifier.train(docs.drop("label"), docs.where("false").select("doc_id", "label")) is None


def test_surrogates_keep_type_and_identity():
    text = 'Anna Smith (a.smith@mail.example.com, 10.0.0.7) and Mr. Jones; Smith: +1 (743) 555-3824, 4111111111111111, a.smith@mail.example.com'
    new, entities = personal_data.replace(text, personal_data.Surrogates(b"key"))
    assert not re.search(r"Anna|Smith|Jones|smith@|10\.0\.0\.7|555-3824|4111111111111111", new)
    mails = re.findall(r"\w\.\w{5}@\w{4}\.\w{7}\.com", new)
    assert len(mails) == 2 and len(set(mails)) == 1
    assert len(entities) == 9 and personal_data.replace(text, personal_data.Surrogates(b"key"))[0] == new
    surrogates = personal_data.Surrogates(b"key")
    assert {surrogates.permuted("x", i, 777) for i in range(777)} == set(range(777))


def test_long_secrets_are_replaced_to_their_end():
    # Secrets made up for the test.
    symbols = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    run = lambda n: "".join(RANDOM.choice(symbols) for _ in range(n))
    surrogates = personal_data.Surrogates(b"key")
    for secret in (run(300), run(20_000), f"{run(36)}.{run(120)}.{run(43)}", f"{run(30)}~{run(9)}=="):
        new, entities = personal_data.replace(f'token="{secret}". More text.', surrogates)
        assert entities == [("secret", 7, len(secret))] and new.endswith('". More text.')
        assert not any(secret[i:i + 8] in new for i in range(len(secret) - 7) if secret[i:i + 8].isalnum())
        other = personal_data.replace(f'token="{secret[:-3]}x{secret[-2:]}". More text.', surrogates)[0]
        assert other != new or secret[-3] == "x"
    assert personal_data.replace("password: abcdefgh12. Next", surrogates)[1] == [("secret", 10, 10)]


def test_people_of_many_names():
    # People made up for the test.
    surrogates = personal_data.Surrogates(b"key")
    text = ("John Smith met Jennifer Brown, Dr. Miller, Mary O'Brien, Ludwig van Houten, Karen P. Lindgren and Pablo Ruiz Campo. Then John left. "
            "My name is Zuri Okafor. Светлана Белова. I saw Anna. The end, smith@mail.example.com")
    new, entities = personal_data.replace(text, surrogates)
    assert not re.search("John|Smith|Jennifer|Brown|Miller|Mary|Brien|Ludwig|Houten|Karen|Lindgren|Pablo|Ruiz|Campo|Zuri|Okafor|Светлана|Белов|smith@", new)
    assert "Dr. " in new and " I saw Anna. The end, " in new and len(entities) == 20


@pytest.mark.parametrize("kind", [("latin", "f"), ("cyrillic", "m")])
def test_given_names_stay_distinct_beyond_the_list(kind):
    names = personal_data.GIVEN[kind]
    surname = "Quandt" if kind[0] == "latin" else "Щукин"
    new = personal_data.replace(", ".join(f"{name} {surname}" for name in names), personal_data.Surrogates(b"key"))[0]
    found = [person.rpartition(" ")[0] for person in new.split(", ")]
    assert len(set(found)) == len(names) and not set(found) & set(names)


def test_every_short_address_gets_another():
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    for key in range(10):
        surrogates = personal_data.Surrogates(b"%d" % key)
        for name, host in zip(letters * 36, [y for y in letters for _ in letters]):
            address = f"{name}@{host}.co"
            new, entities = personal_data.replace(address, surrogates)
            assert new != address and new.endswith(".co") and len(entities) == 1
    # A document with all addresses of one format, made up for the test.
    every = [f"{a}@{b}.co" for a in letters[:26] for b in letters[:26]]
    new = personal_data.replace(" ".join(every), personal_data.Surrogates(b"key"))[0].split()
    assert len(set(new)) == len(every) and not set(new) & set(every)


@pytest.mark.parametrize("title, letters", [("Mr.", "abcdefghij"), ("Господин", "абвгдежзик")])
def test_thousands_of_surnames_stay_distinct(title, letters):
    names = ["".join(letters[int(d)] for d in f"{i:05}").capitalize() for i in range(5000)]
    title = title.rstrip(".")
    new = personal_data.replace(", ".join(f"{title} {name}" for name in names), personal_data.Surrogates(b"key"))[0]
    found = [x.removeprefix(f"{title} ") for x in new.split(", ")]
    assert len(set(found)) == len(names) and not set(found) & set(names)


def test_pieces_match_the_whole_tokenizer(spark):
    from zlib import crc32

    from tokenizers import Tokenizer

    from hushline.llm import jobs

    file = jobs.tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_str(file.decode())
    texts = [None, "", "a<|endoftext|> b", " " * 1_000_000 + "x", "\n" * 3000, "a" * 3000, "it's 12345 ---- ümlaut 日本語 " * 40, prose(3000), "x" * 999 + " y"]
    rows = packing.pack(packing.pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file, 256), 256).collect()
    filled = defaultdict(list)
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
            filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert packing.pack(packing.pieces(spark.createDataFrame([], "doc_id long, text string"), file)).count() == 0


def test_layout_places_every_piece_once():
    for counts in (np.zeros(65, int), np.bincount([RANDOM.randint(1, 64) for _ in range(5000)], minlength=65)):
        used, filled = defaultdict(set), defaultdict(int)
        for length, first, count, sequence, offset in packing.layout(counts).tolist():
            used[length] |= set(range(first, first + count))
            for s in range(sequence, sequence + count):
                assert offset + length <= 64
                filled[s] += length
        assert all(used[i] == set(range(n)) for i, n in enumerate(counts) if i)
        assert sum(filled.values()) == (np.arange(65) * counts).sum() and len(filled) <= 1.02 * sum(filled.values()) / 64 + 1


@pytest.mark.parametrize("pieces, fewest", [
    ({1000: 3000, 520: 6000}, 3000), ({1030: 900, 600: 300, 330: 2100}, 900), ({1500: 700, 1100: 500}, 1200),
    ({1000: 3000, 520: 6000} | {n: 3 for n in range(1, 9)}, 3000)])
def test_few_frequent_lengths_need_the_fewest_sequences(pieces, fewest):
    counts = np.zeros(2049, int)
    counts[list(pieces)] = list(pieces.values())
    used, filled = Counter(), Counter()
    for length, first, count, sequence, offset in packing.layout(counts).tolist():
        assert first == used[length] and offset + length <= 2048
        used[length] += count
        filled.update({s: length for s in range(sequence, sequence + count)})
    assert used == pieces and max(filled.values()) <= 2048
    assert len(filled) <= 1.002 * fewest + 1


def test_repeated_passages_survive_edits(spark):
    fresh = lambda n: ["".join(RANDOM.choice("mnopqrst") for _ in range(7)) for _ in range(n)]
    passage = fresh(60)
    edited = [*passage[:20], "changed", *passage[21:40], "added", *passage[40:]]
    rows = [(1, fresh(90) + passage + fresh(50)), (2, fresh(30) + passage), (3, fresh(40) + edited + fresh(9)), (4, fresh(200)), (5, fresh(80) + passage[:30])]
    docs = spark.createDataFrame([*((i, " ".join(w)) for i, w in rows), (6, None), (None, " ".join(passage))], "doc_id long, text string")
    found = {(r.doc_id, r.first_doc_id): (r.start, r.n_words) for r in repeated_passages.repeated_passages(docs).collect()}
    assert found == {(2, 1): (30, 60), (3, 1): (40, 61)}


def test_empty_tables(spark, documents):
    none = documents.where("false")
    items = spark.createDataFrame([], "item_id string, text string")
    for frame in (near_duplicates.near_duplicates(none), decontamination.benchmark_spans(none, items), repeated_passages.repeated_passages(none),
                  quality_rules.measure(none), personal_data.replace_personal_data(none, "key")):
        assert frame.count() == 0
    assert decontamination.benchmark_spans(documents, items).count() == documents.count()
