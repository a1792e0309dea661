"""Token counts and alignments of two tokenizers, against their libraries and plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from scour.llm import byte_bpe, token_alignment, token_counts
from scour.llm.queries import tokenizer_file

BITS = ["'", "s", "re", "'ll", " ", "  ", "\n", "\t", "a", "Z", "12", "٣", "é", "é", "漢字", "!", "..", "😀", "\0", "the ", "ing", " and", "<|endof", "<|endoftext|>", "</s>", "﻿"]


def texts(count):
    pick = random.Random(4)
    return ["".join(pick.choices(BITS, k=pick.randint(0, 40))) for _ in range(count)]


def docs(spark, rows):
    """Documents with columns whose names clash with those that the functions add."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n_tokens string, a int")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer


def test_every_code_point_has_the_class_that_the_libraries_give_it():
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    single = {bytes([i]): i for i in range(256)}
    known = byte_bpe._classes()
    for pattern, kind in ((r"\p{L}", byte_bpe.LETTER), (r"\p{N}", byte_bpe.NUMBER), (r"\s", byte_bpe.SPACE)):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary("".join(map(chr, points)))
        assert {ord(c) for c in bytes(found).decode()} == {c for c in points if known[c] == kind}


def test_counts_equal_those_of_the_library(spark, library):
    file = tokenizer_file(spark, "byte_bpe_50k.json")
    made = [*texts(1500), "", None, "a" * 5000, "ab" * 3000, " " * 4000 + "x", "word " * 20_000, "<|endoftext|>", "x  <|endoftext|>  y"]
    rows = [*enumerate(made), (0, made[0]), (None, "no id")]
    got = token_counts.token_budgets(docs(spark, rows), file, 30).collect()
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 30) for i, t in rows]
    assert Counter(map(tuple, got)) == Counter(want)
    assert token_counts.token_budgets(docs(spark, rows).limit(0), file, 30).count() == 0


def test_other_kinds_of_tokenizers_are_refused(spark):
    with pytest.raises(ValueError, match="pre_tokenizer"):
        token_counts.vocabulary(tokenizer_file(spark, "word_bpe_49k.json"))


def aligned_plainly(made, a_library, b_library):
    """Per text: ids, groups and linked id pairs, token by token."""
    a_bytes = {ord(c): b for b, c in enumerate(token_counts.byte_characters())}
    out = []
    for text in made:
        text = text or ""
        a = a_library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        a_tokens = [bytes(a_bytes[ord(c)] for c in a_library.id_to_token(i)) for i in a]
        b_tokens = [bytes([int(b_library.id_to_piece(i)[3:5], 16)]) if b_library.is_byte(i) else b_library.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(b_tokens) != (" " + text).encode():
            out.append(([], [], [], []))
            continue
        assert b"".join(a_tokens) == (" " + text).encode()
        a_ends, b_ends = np.cumsum([len(t) for t in a_tokens]).tolist(), np.cumsum([len(t) for t in b_tokens]).tolist()
        groups, start = [], 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            groups.append(tuple([i for i, end in zip(ids, ends) if start < end <= cut] for ids, ends in ((a, a_ends), (b, b_ends))))
            start = cut
        out.append((a, b, groups, [(x, y) for x, i in zip(a, a_ends) for y, j in zip(b, b_ends) if i == j]))
    return out


@pytest.mark.parametrize("shared_pairs", [0, 50, 1 << 20])
def test_alignments_equal_a_plain_version(spark, library, shared_pairs):
    library.encode_special_tokens = True
    files = [tokenizer_file(spark, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    model = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    made = [*texts(400), "", None, "changed ▁ text", "the the the", "x" * 3000]
    rows = [*enumerate(made), (0, made[0]), (None, "no id")]
    plain = aligned_plainly([t for _, t in rows], library, model)
    times = Counter(pair for *_, links in plain for pair in links)
    highest = Counter()
    for (_, b), n in times.items():
        highest[b] = max(highest[b], n)
    want = Counter()
    for (i, _), (a, b, groups, links) in zip(rows, plain):
        printed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        want[i, len(a), len(b), len(groups), len(links), hashlib.sha256(printed.encode()).hexdigest() if a else "",
             sum(times[p] == highest[p[1]] for p in links), sum(times[p] for p in links)] += 1
    got = token_alignment.align(docs(spark, rows), *files, shared_pairs)
    assert Counter(map(tuple, got.collect())) == want
    assert token_alignment.align(docs(spark, rows).limit(0), *files).count() == 0
    library.encode_special_tokens = False


def test_links_by_bytes_and_by_groups():
    a, b = np.array([2, 5, 6, 9]), np.array([1, 5, 8, 9])
    spans = lambda ends: [*zip([0, *ends[:-1].tolist()], ends.tolist())]
    shared = {(i, j): min(y, v) - max(x, u) for i, (x, y) in enumerate(spans(a)) for j, (u, v) in enumerate(spans(b)) if min(y, v) > max(x, u)}
    assert {(i, j): n for i, j, n in zip(*(x.tolist() for x in token_alignment.overlaps(a, b)))} == shared
    assert set(zip(*(x.tolist() for x in token_alignment.group_mates(a, b)))) == {(i, j) for g in ((0, 1), (2, 3)) for i in g for j in g}
    none = np.zeros(0, np.int64)
    assert all(len(x) == 0 for x in (*token_alignment.overlaps(none, none), *token_alignment.group_mates(none, none)))
    dense = np.random.default_rng(2).random((2, 6, 6)) < 0.4
    sparse = [token_alignment.Incidence(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1], 6) for m in dense]
    full = np.zeros((6, 6), int)
    row, column, value = token_alignment.product(*sparse)
    full[row, column] = value
    assert (full == dense[0].astype(int) @ dense[1].astype(int)).all()
