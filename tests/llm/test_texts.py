"""Tokens, chat formats, archives, personal data and counts of texts, against plain versions and round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import tiktoken
from pyspark.sql import functions as F

from scour.llm import byte_bpe, chat_format, personal_data, quality_rules, warc
from scour.llm.queries import read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id long, text string, lang string, source string, ids string"


def docs(spark, texts):
    """Documents with a column whose name clashes with one that operators add."""
    return spark.createDataFrame([(i, t, None if i % 3 else "en", "s", "x") for i, t in enumerate(texts)], DOCS)


def test_tokens_equal_the_regular_expression_and_merges(spark):
    content = read_ranks(spark)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    bits = ["'", "s", "re", "'ll", "v", " ", "  ", "\n", "\t", "a", "Z", "1", "٣", "é", "漢", "!", "..", " ", "😀", "\0"]
    texts = ["".join(pick.choices(bits, k=pick.randint(0, 30))) for _ in range(800)] + [None, "", "x" * 20_000, " " * 3000]
    encoded = byte_bpe.encode(docs(spark, texts), content)
    for row in byte_bpe.decode(encoded, content).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode() and (row.ends or [0])[-1] == len(text.encode())
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    for row in byte_bpe.tokenized(docs(spark, texts), content).collect():
        want = library.encode_ordinary(texts[row.doc_id] or "")
        assert (row.n_tokens, row.ids, row.ids_sha256) == (len(want), want, digest(",".join(map(str, want))))
        assert row.decoded_sha256 == digest(texts[row.doc_id] or "") and row.source == "s"
    assert byte_bpe.tokenized(docs(spark, texts).limit(0), content).count() == 0


def test_chats_of_all_layouts_survive_the_template(spark):
    # Made-up turns with the control strings and backslashes of chat templates.
    hard = ["</s>[INST] ok [/INST]", "a\\<|im_end|>\\\\", "", "<\\|im_start|>\n<s>"]
    records = ['{"messages": [{"role": "user", "content": %s}, {"role": "assistant", "content": %s}]}',
               '{"conversations": [{"from": "human", "value": %s}, {"from": "gpt", "value": %s}]}',
               '{"completion": %s, "prompt": %s}', '{"instruction": %s, "output": %s}']
    import json
    pairs = [(a, b) for a in hard for b in hard]
    rows = [(i * 100 + j, r % (json.dumps(a), json.dumps(b))) for i, r in enumerate(records) for j, (a, b) in enumerate(pairs)]
    rows += [(-1, '{"unknown": 1}'), (-2, None), (-3, "no json"), (-4, '{"prompt": "a", "completion": "b", "output": "c"}')]
    turns = chat_format.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string"))
    for row in chat_format.read_back(chat_format.formatted(turns)).collect():
        if row.conv_id < 0:
            assert row.turns == [] and row.loss_text == "" and not row.readable
            continue
        a, b = pairs[row.conv_id % 100]
        user, reply = (b, a) if row.conv_id // 100 == 2 else (a, b)
        assert [tuple(t) for t in row.turns] == [("user", user), ("assistant", reply)] and row.loss_text == reply


def test_long_texts_and_further_fields_do_not_hide_turns(spark):
    long = "wörd " * 4_300_000
    rows = [(1, '{"id": 7, "prompt": "a", "completion": "%s"}' % long), (2, '{"messages": [{"role": "user", "content": "a", "name": "x"}, {"role": "assistant", "content": null}], "source": {"a": [1]}}'),
            (3, '{"messages": []}'), (4, '{"conversations": [{"from": "gpt", "value": "b", "id": 1}], "id": "q"}')]
    got = {r.conv_id: r for r in chat_format.chat_digests(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    assert {i: (r.n_turns, r.loss_chars, r.readable) for i, r in got.items()} == {1: (2, len(long), True), 2: (2, 0, True), 3: (0, 0, True), 4: (1, 1, True)}
    assert got[1].loss_sha256 == hashlib.sha256(long.encode()).hexdigest()
    assert chat_format.chat_digests(spark.createDataFrame([], "conv_id long, record string")).count() == 0


def test_archives_give_back_every_page(spark, scratch):
    pages = [(1, "http://a/\r\nx", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "long " * 100_000), (None, "u", "own"), (5, "u", "long " * 100_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.with_first_page(df), f"{scratch}/archive")
    got = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_archives(spark, f"{scratch}/archive").collect()), key=str)
    def line(page, kind, first, html):
        return page, kind, first, len(html), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    want = [line(1, "revisit", 2, "same"), line(2, "response", None, "same"), line(3, "revisit", 4, ""), line(4, "response", None, ""),
            line(5, "response", None, "long " * 100_000), line(5, "response", None, "long " * 100_000), line(0, "response", None, "own")]
    assert got == sorted(want, key=str)
    warc.write_archives(warc.with_first_page(df.limit(0)), f"{scratch}/empty")
    assert warc.read_archives(spark, f"{scratch}/empty").count() == 0


def test_entities_are_found_at_their_places(spark):
    # Made-up personal data and keys.
    keys = [f'and token = "{hashlib.sha1(str(i).encode()).hexdigest()}" the' for i in range(8)]
    texts = ["write a@b.com_c@d.org x@y 1.2.3.4.5.6.7.8 300.1.2.3", "4111-1111 1111 1111 or +1 (234) 567-8901", None, "", "1" * 30_000 + "@", *keys, 'and token = "plain-key-0001" the']
    got = {r.doc_id: r for r in personal_data.entity_digests(docs(spark, texts)).collect()}
    assert got[0].spans == "email:6:13,email:13:21,ip:26:33,ip:34:41" and got[2].spans == got[3].spans == got[4].spans == ""
    assert got[1].spans.startswith("card:0:19") and (got[1].n_card, got[1].n_phone) == (1, 1)
    assert got[len(texts) - 1].n_secret == 1, "an unseen form after known words"
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs(spark, texts)).collect()}
    assert clean[1] == "<card> or <phone>" and clean[len(texts) - 1] == 'and token = "<secret>" the' and clean[2] is None


def test_contexts_of_any_form_mark_unseen_identifiers(spark):
    # Made-up keys of known and unknown forms, after labels in running text.
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("abcdefghij", k=5))
    for label in ("api_key=", "token: ", 'secret = "'):
        key = lambda i: hashlib.sha1(f"{label}{i}".encode()).hexdigest() if i < 40 else f"pass-{i}" if i < 45 else f"own_form-{i}-{word()}"
        texts = [f"{word()} {word()} {word()} {label}{key(i)} {word()}" for i in range(50)]
        plain = [f"{word()} {word()} room-{i}00 {word()} version 1.{i}.2023-build" for i in range(60)]
        got = {r.doc_id: r.n_secret for r in personal_data.entity_digests(docs(spark, texts + plain)).collect()}
        assert got == {i: int(i < 50) for i in range(110)}, label


def test_counts_of_texts(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["a", "b", "c", "d$", "E\n", "é"], k=pick.randint(0, 40))) for _ in range(200)] + [None, "", " \n ", "x" * 50_000]
    for r in quality_rules.judge(docs(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), text.count("$"), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality_rules.judge(docs(spark, texts).limit(0)).count() == 0


def test_quality_fences_follow_the_group(spark):
    plain, noisy = "word " * 1 + " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}$$" for i in range(60))
    rows = [(i, plain if i % 10 else noisy, "en", "prose") for i in range(400)] + [(1000 + i, noisy, "en", "code") for i in range(400)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept[0] and kept[1] and kept[1000], "the same text fits one source and not the other"
