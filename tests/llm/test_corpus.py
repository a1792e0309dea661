"""Duplicates, leaks, URLs and quality over small corpora, against brute-force versions."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from scour.llm import decontamination, passages, quality_classifier, simhash, url_filter
from scour.llm.components import connected_components

pick = random.Random(5)
WORDS = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3000)]


def text(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_links_join_all_fingerprints_within_three_bits(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 16)  # so that buckets are split
    x = [pick.getrandbits(64) for _ in range(300)]
    x += [x[0] ^ sum(1 << b for b in pick.sample(range(64), 3)) for _ in range(100)] + [x[1] ^ 1, x[1] ^ 0b1111, x[2] ^ 0b1111, 0, 7]
    x = sorted(set(x))
    signed = np.array(x, np.uint64).view(np.int64).tolist()
    got = {r.node: r.root for r in connected_components(simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))).collect()}
    root = list(range(len(x)))
    for i in range(len(x)):
        for j in range(i):
            if (x[i] ^ x[j]).bit_count() <= 3 and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    for i in range(len(x)):
        for j in range(i):
            assert (root[i] == root[j]) == (got.get(signed[i], signed[i]) == got.get(signed[j], signed[j]))


def test_near_duplicates_keep_one(spark):
    long = text(900, 1)
    df = docs(spark, [long, long, None, "", text(200, 2), long.upper()]).union(docs(spark, [long]))
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert got == {(0, 0), (1, 0), (2, 2), (3, 2), (4, 4), (5, 0)}
    assert sorted(r.doc_id for r in simhash.without_near_duplicates(df).collect()) == [0, 2, 4]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_passages_are_found_and_placed(spark):
    shared = text(60, 3)
    near = shared.split()
    near[30] = "changed"
    texts = [text(80, 4) + " " + shared + " " + text(90, 5), shared + " " + text(70, 6), text(40, 7) + " " + " ".join(near), text(500, 8), None, "", "same " * 3000]
    rows = passages.repeated_passages(docs(spark, texts)).collect()
    assert {r.doc_id for r in rows} | {r.other_id for r in rows} == {0, 1, 2}
    assert all(abs(r.first_word - 80) <= 2 and abs(r.last_word - 139) <= 2 for r in rows if r.doc_id == 0)
    assert passages.repeated_passages(docs(spark, texts).limit(0)).count() == 0


def test_a_word_may_be_changed_at_any_place_of_a_passage():
    for size in (50, 55, 60):
        for place in range(size):
            held = np.zeros(300, bool)
            held[100:100 + size - 4] = True
            held[max(100, 100 + place - 4):min(100 + size - 4, 101 + place)] = False
            (first, last, share), = passages.shared_stretches(held, 46, 0.8)
            assert last - first + 1 >= 46 and share >= 0.8 and 95 <= first and last <= 100 + size, (size, place)
    held = np.zeros(300, bool)
    held[100:136] = True
    assert not list(passages.shared_stretches(held, 46, 0.8))


def test_passages_with_a_changed_word_are_found(spark):
    texts = []
    for size in (50, 60):
        for place in range(size):
            shared = text(size, 10_000 + 100 * size + place).split()
            near = [*shared[:place], "changed", *shared[place + 1:]]
            for part in (shared, near):
                texts.append(text(80, 50_000 + len(texts)) + " " + " ".join(part) + " " + text(80, 60_000 + len(texts)))
    found = {r.doc_id // 2 for r in passages.repeated_passages(docs(spark, texts)).collect()}
    assert found == set(range(110))


def test_short_documents_with_the_same_shingles_hide_no_passage(spark):
    # Made up: short documents have the first, middle and last words of the 60 that two long documents share, but others between.
    texts, whole = [], set()
    for i in range(40):
        shared = text(60, 170_000 + i).split()
        for _ in range(2):
            whole.add(len(texts))
            texts.append(" ".join([text(120, 180_000 + len(texts)), *shared, text(120, 190_000 + len(texts))]))
        for _ in range(8):
            other = [f"other{len(texts)}x{place}" for place in range(60)]
            texts.append(" ".join([*shared[:15], *other[15:23], *shared[23:38], *other[38:45], *shared[45:]]))
    assert {r.doc_id for r in passages.repeated_passages(docs(spark, texts)).collect()} == whole


def test_short_documents_with_parts_hide_no_passage(spark):
    texts, whole = [], set()
    for size in (50, 60, 90):
        for i in range(12):
            shared = text(size, 70_000 + 100 * size + i).split()
            for _ in range(2):  # two long documents with the whole passage
                whole.add(len(texts))
                texts.append(" ".join([text(120, 80_000 + len(texts)), *shared, text(120, 90_000 + len(texts))]))
            for _ in range(8):  # short ones with parts of it
                part, at = pick.randint(30, 46), pick.randint(0, size - 46)
                texts.append(" ".join([*shared[at:at + part], text(5, 95_000 + len(texts))]))
    words = [[*t.split()] for t in texts]
    held = [{tuple(w[i:i + 50]) for i in range(len(w) - 49)} for w in words]
    want = {i for i, own in enumerate(held) if any(own & other for j, other in enumerate(held) if j != i)}
    rows = passages.repeated_passages(docs(spark, texts)).collect()
    assert whole <= want <= {r.doc_id for r in rows}


def test_a_common_line_costs_few_comparisons_and_hides_no_passage(spark, monkeypatch):
    line = text(34, 210_000)
    texts = [" ".join([text(60, 220_000 + i), line, text(60, 230_000 + i)]) for i in range(200)]
    whole = set()
    for i in range(8):  # pairs that also share what stands around the line, but for a changed word
        around = [*text(14, 240_000 + i).split(), *line.split(), *text(12, 250_000 + i).split()]
        for part in (around, [*around[:5 * i], "changed", *around[5 * i + 1:]]):
            whole.add(len(texts))
            texts.append(" ".join([text(90, 260_000 + len(texts)), *part, text(90, 270_000 + len(texts))]))
    compared, made = passages._compared, []
    monkeypatch.setattr(passages, "_compared", lambda pairs, *rest: made.append(pairs.count()) or compared(pairs, *rest))
    assert {r.doc_id for r in passages.repeated_passages(docs(spark, texts)).collect()} == whole
    assert sum(made) < 6 * len(texts)


def test_many_versions_of_a_text_give_few_rows_and_one_component(spark):
    line = text(55, 280_000)
    long = [*text(500, 280_001).split(), *line.split()]
    texts = []
    for i in range(60):  # versions of a long text, each with other words changed
        changed = random.Random(i)
        texts.append(" ".join(f"new{i}" if changed.random() < 0.02 else word for word in long[:500]) + " " + line)
    texts += [texts[0].upper(), texts[0], text(70, 280_002) + " " + line, text(400, 280_003)]
    rows = passages.repeated_passages(docs(spark, texts)).collect()
    assert {r.doc_id for r in rows} == set(range(63))
    assert {r.component_id for r in rows} == {0}
    assert len(rows) < 2 * len(texts)
    spans = {(r.doc_id, r.first_word, r.last_word) for r in rows}
    assert len(spans) == len(rows)
    assert not [x for x in spans for y in spans if x != y and x[0] == y[0] and y[1] <= x[1] and x[2] <= y[2]]
    assert {(r.first_word, r.last_word, r.share) for r in rows if r.doc_id in (0, 60, 61)} == {(0, 554, 1.0)}


def test_compact_windows_equal_their_definition():
    values = np.random.default_rng(1).permutation(200).astype(np.uint64)
    got = sorted(zip(*(x.tolist() for x in passages.compact_windows(values, np.array([0, 120, 200]), 10))))
    want = []
    for a, b in ((0, 120), (120, 200)):
        for c in range(a, b):
            left = next((i + 1 for i in range(c - 1, a - 1, -1) if values[i] < values[c]), a)
            right = next((i - 1 for i in range(c + 1, b) if values[i] < values[c]), b - 1)
            if right - left + 1 >= 10:
                want.append((left, c, right))
    assert got == sorted(want)


def test_leaks_are_found_in_other_words_too(spark):
    items = [text(40, 100 + i) + ". " + text(6, 200 + i) for i in range(20)]
    changed = items[3].split()
    changed[5], changed[17], changed[28] = "other", "words", "here"
    texts = [text(300, i) for i in range(300, 340)] + [text(90, 9) + " " + items[0] + " " + text(90, 10), " ".join(changed), None, ""]
    bench = spark.createDataFrame([*enumerate(items), (99, None), (None, "x")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find(docs(spark, texts), bench).collect()}
    assert got == {(40, 0), (41, 3)}
    assert decontamination.find(docs(spark, texts), bench.limit(0)).count() == 0
    assert decontamination.find(docs(spark, texts).limit(0), bench).count() == 0


def leaks(spark, texts, items):
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find(docs(spark, texts), bench).collect()}


def test_every_copy_of_a_large_benchmark_is_found(spark):
    items = [text(40, 1000 + i) for i in range(3000)]
    texts = [text(30, 5000 + i) + " " + item + " " + text(30, 9000 + i) for i, item in enumerate(items)]
    assert {(i, i) for i in range(3000)} <= leaks(spark, texts, items)


def test_a_passage_that_many_documents_hold_is_found(spark):
    item = " ".join(f"held{i}" for i in range(30))
    texts = [text(50, i) + (" " + item + " " if i % 3 == 0 else " ") + text(50, 500 + i) for i in range(300)]
    assert leaks(spark, texts, [item, text(40, 999)]) == {(i, 0) for i in range(0, 300, 3)}
    assert leaks(spark, [item] * 3, [item]) == {(0, 0), (1, 0), (2, 0)}


def test_the_answer_is_the_last_sentence_with_a_word(spark):
    items = [text(30, 20 + i) + ". " + text(6, 60 + i) + end for i, end in enumerate(['."', "...", "?!", ".)", ":\n-", ""])]
    texts = [text(60, 90 + i) + " " + item for i, item in enumerate(items)] + [text(100, i) for i in range(200, 220)]
    assert leaks(spark, texts, [*items, "...", "?"]) == {(i, i) for i in range(len(items))}


def test_long_passages_are_found_in_other_words_too(spark):
    items = [text(n, n) for n in (150, 500, 1200)]
    changed = [" ".join(f"new{i}" if i % 10 in (2, 5, 8) else word for i, word in enumerate(item.split())) for item in items]
    texts = [text(70, 7 + i) + " " + item + " " + text(80, 17 + i) for i, item in enumerate(items + changed)] + [text(900, i) for i in range(300, 320)]
    assert leaks(spark, texts, items) == {(i, i % 3) for i in range(6)}


def test_longest_rule_then_listed_urls(spark):
    urls = ["http://A.org/x", "http://a.org/bad/1", "https://b.com/p/?utm_source=q#z", "http://b.com/p2", None, "no url", "http://xorg/bad/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    listed = spark.createDataFrame([("http://b.com:80/p",), (None,), ("http://a.org/x",)], "url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge(pages, listed, [("allow", "org/"), ("block", "a.org/bad")]).collect()}
    assert got == {0: ("a.org", "org/", "allow"), 1: ("a.org", "a.org/bad", "block"), 2: ("b.com", None, "block"), 3: ("b.com", None, "allow"),
                   4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("xorg", None, "allow")}


def test_classifier_on_held_out_labels(spark, sf001):
    table = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    held = quality_classifier.held_out()
    model = quality_classifier.fit(table("documents"), table("labels").where(~held))
    right = quality_classifier.classify(table("documents"), model).join(table("labels"), "doc_id").where(held).agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.93
    odd = quality_classifier.classify(docs(spark, [None, "", "x" * 100_000]), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    unlearnt = quality_classifier.fit(table("documents"), table("labels").limit(0))
    assert {r.score for r in quality_classifier.classify(docs(spark, ["a"]), unlearnt).collect()} == {0.5}


def test_classifier_tells_wordings_of_the_same_form_apart(spark):
    # Made up: both kinds of text have seven-letter words, but other ones.
    rng = np.random.default_rng(3)
    kinds = ["".join(map(chr, word)) for word in rng.integers(97, 123, (400, 7))]
    texts = [" ".join(rng.choice(kinds[:200] if i % 2 else kinds[200:], 60)) for i in range(300)]
    rows = docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    found = quality_classifier.classify(rows.union(rows), quality_classifier.fit(rows, labels)).where("doc_id >= 200").collect()
    assert len(found) == 200 and sum(r.predicted == r.doc_id % 2 for r in found) >= 196


def test_fitting_holds_no_whole_matrix(spark):
    texts = docs(spark, [text(40, 300_000 + i) for i in range(2000)])
    labels = texts.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    tracemalloc.start()
    try:
        model = quality_classifier.fit(texts, labels)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.vectors.shape == (2000, quality_classifier.DIMENSIONS)
    assert most < 2000 * quality_classifier.FEATURES * 4 * 0.7
