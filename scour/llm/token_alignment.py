"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text.

The tokens of both sides are rows of sparse matrices whose columns are the bytes of the
texts. The product of one with the other's transpose, built row by row, links tokens that
overlap. Where tokens of both sides end together, the text falls into groups; tokens by
groups are matrices too, whose product links the tokens of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.llm.staging import stage
from scour.llm.text_arrays import Run, runs
from scour.llm.token_counts import ByteLevelVocabulary, distinct_pieces, merged, vocabulary

#: Bytes and rows of a run of texts.
RUN_BYTES, RUN_ROWS = 1 << 21, 2048
#: Pairs of ids whose counts are sent to every task: the most frequent ones, at most so many. Others are joined.
SHARED_PAIRS = 1 << 20

DIGESTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
PAIRS = "a array<int>, b array<int>, times array<int>"


class Incidence(NamedTuple):
    """A sparse 0/1 matrix by compressed rows: row ``i`` has ones at ``columns[starts[i]:starts[i + 1]]``, in rising order."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Incidence(np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width))), rows[order], len(self.starts) - 1)


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count[i]`` numbers from ``first[i]`` on, for every ``i`` in turn."""
    total = np.cumsum(count)
    return np.repeat(first - total + count, count) + np.arange(total[-1] if len(total) else 0)


def product(a: Incidence, b: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every non-zero entry of ``a`` times ``b``.

    Each row gathers the rows of ``b`` that its ones name, and adds up equal columns; all
    rows are gathered together.
    """
    count = np.diff(b.starts)[a.columns]
    row = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), count)
    column = b.columns[_ranges(b.starts[a.columns], count)]
    key = row * b.width + column
    if len(key) and (key[1:] < key[:-1]).any():
        key.sort()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return key[first] // b.width, key[first] % b.width, np.diff(np.append(first, len(key)))


def by_bytes(ends: np.ndarray, size: int) -> Incidence:
    """Tokens by bytes, of tokens that follow each other and end at ``ends``."""
    return Incidence(np.append(0, ends), np.arange(size), size)


def by_groups(ends: np.ndarray, cuts: np.ndarray) -> Incidence:
    """Tokens by groups, of tokens that end at ``ends``; ``cuts`` has the end of every group."""
    return Incidence(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), len(cuts))


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of both sides that overlap, and by how many bytes; the sides are given by where their tokens end in one text."""
    size = int(a[-1]) if len(a) else 0
    return product(by_bytes(a, size), by_bytes(b, size).transposed())


def group_mates(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of both sides that stand in one group, given like those of :func:`overlaps`."""
    cuts = np.intersect1d(a, b)
    return product(by_groups(a, cuts), by_groups(b, cuts).transposed())[:2]


@lru_cache(maxsize=2)
def _piece_model(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """A sentencepiece model, the bytes that each of its ids stands for, and their number."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    names = map(model.id_to_piece, range(model.vocab_size()))
    tokens = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)]
    return model, tokens, np.array([len(t) for t in tokens])


@lru_cache(maxsize=2)
def _byte_level(content: bytes) -> tuple[ByteLevelVocabulary, np.ndarray]:
    """A byte-level vocabulary, and the number of bytes of each id."""
    vocab = vocabulary(content)
    return vocab, np.array([len(t) for t in vocab.tokens])


def _both_sides(run: Run, a_file: bytes, b_file: bytes) -> tuple[Run, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of both tokenizers and where they end, for the texts of a run that both give back; others are emptied."""
    model, tokens, b_sizes = _piece_model(b_file)
    raw, found, texts = run.data.tobytes(), [], []
    for first, last in zip(run.starts.tolist(), run.starts[1:].tolist()):
        text = raw[first:last]
        ids = model.encode_as_numpy(text[1:]) if text else np.zeros(0, np.int32)
        if b"".join(map(tokens.__getitem__, ids.tolist())) != text:
            text, ids = b"", ids[:0]
        texts.append(text)
        found.append(ids)
    data = np.frombuffer(b"".join(texts), np.uint8)
    run = Run(run.first, run.rows, data, np.append(0, np.cumsum([len(t) for t in texts])))
    b = np.concatenate(found)
    if not len(data):
        return run, b, b.astype(np.int64), b, b.astype(np.int64)
    vocab, a_sizes = _byte_level(a_file)
    parts, starts, which, _ = distinct_pieces(run)
    ids, first = merged(vocab, parts, starts)
    count = np.diff(first)[which]
    a = ids[_ranges(first[which], count)]
    return run, a, np.cumsum(a_sizes[a]), b, np.cumsum(b_sizes[b])


def _printed(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3;``: the ids of every group as text, and the bytes of each token, of both sides in turn."""
    width = len(str(max(int(a.max()), int(b.max()))))
    ids, last = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
    for side, place, group, end in ((a, np.arange(len(a)) + np.searchsorted(b_group, a_group), a_group, "|"),
                                    (b, np.arange(len(b)) + np.searchsorted(a_group, b_group, "right"), b_group, ";")):
        ids[place] = side
        last[place] = np.where(np.append(group[1:] != group[:-1], True), ord(end), ord(","))
    lines = np.empty((len(ids), width + 1), np.uint8)
    lines[:, width] = last
    for i in range(width):
        lines[:, width - 1 - i] = np.where((ids > 0) | (i == 0), ids % 10 + 48, 0)
        ids //= 10
    return lines[lines > 0], (lines > 0).sum(1)


def _aligned(run: Run, a_file: bytes, b_file: bytes) -> list[pa.Array]:
    """The columns of ``DIGESTS`` but the first, and of ``PAIRS``, for a run of texts after a space each."""
    run, a, a_ends, b, b_ends = _both_sides(run, a_file, b_file)
    a_rows, b_rows = (np.searchsorted(ends, run.starts, "right") for ends in (a_ends, b_ends))
    left, right, _ = product(by_bytes(a_ends, len(run.data)), by_bytes(b_ends, len(run.data)).transposed())
    linked = a_ends[left] == b_ends[right]
    left, right = left[linked], right[linked]
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    digests = [""] * run.rows
    if len(a):
        text, sizes = _printed(a, by_groups(a_ends, cuts).columns, b, by_groups(b_ends, cuts).columns)
        stops, raw = np.append(0, np.cumsum(sizes))[a_rows + b_rows].tolist(), text.tobytes()
        digests = [hashlib.sha256(raw[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(stops, stops[1:])]
    row = np.searchsorted(a_rows, left, "right") - 1
    key, times = np.unique((row << 40) | (a[left].astype(np.int64) << 20) | b[right], return_counts=True)
    offsets = pa.array(np.searchsorted(key >> 40, np.arange(run.rows + 1)), pa.int32())
    numbers = [np.diff(a_rows), np.diff(b_rows), np.diff(np.searchsorted(cuts, run.starts, "right")), np.bincount(row, minlength=run.rows)]
    mask = (1 << 20) - 1
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in ((key >> 20) & mask, key & mask, times)]
    return [*(pa.array(x.astype(np.int64)) for x in numbers), pa.array(digests), *lists]


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def alignments(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """Counts and a digest of the alignment of every text, and its distinct pairs of linked ids with how often each occurs.

    ``a_file`` is a byte-level BPE tokenizer (JSON), which reads each text after a space,
    ``b_file`` a sentencepiece model, which adds that space itself. Tokens are linked if they
    overlap and end together. A text that is null, empty or changed by the model has no tokens.
    """
    files = docs.sparkSession.sparkContext.broadcast((a_file, b_file))  # vocabulary files, whose size does not grow with the data

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1), RUN_BYTES, RUN_ROWS):
                ids = batch.column(0).slice(run.first, run.rows)
                yield pa.RecordBatch.from_arrays([ids, *_aligned(run, *files.value)], names=_names(f"{DIGESTS}, {PAIRS}"))

    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    return docs.select("doc_id", spaced.alias("text")).mapInArrow(aligned, f"{DIGESTS}, {PAIRS}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n, best``: how many links hold each pair of ids, and whether no pair with the same ``b`` has more."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, times = (batch.column(c).flatten().to_numpy() for c in ("a", "b", "times"))
            key, where = np.unique((a.astype(np.int64) << 20) | b, return_inverse=True)
            sums = np.bincount(where, times, len(key)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((key >> 20).astype(np.int32)), pa.array((key & ((1 << 20) - 1)).astype(np.int32)), pa.array(sums)], names=["a", "b", "n"])

    sums = stage(aligned.select("a", "b", "times").mapInArrow(counted, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "pairs")
    highest = sums.groupBy("b").agg(F.max("n").alias("highest"))  # as many rows as the vocabulary has ids
    return sums.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def align(docs: DataFrame, a_file: bytes, b_file: bytes, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """A row for each document: tokens and groups of its alignment, and how usual its links are in the whole corpus.

    ``count_sum`` adds up, over its links, how many links of all documents hold the same pair
    of ids; ``n_best`` counts the links whose pair is the most frequent one of its ``b`` id.
    See :func:`alignments` for the other columns. The counts of frequent pairs, up to
    ``shared_pairs`` of them, are sent to every task; links of rarer pairs are joined with theirs.
    Repeated rows stay, a null ``doc_id`` is kept, an empty table gives an empty result.
    """
    spark = docs.sparkSession
    # A number for each row, since ids may repeat; it is written with the row, so it stays the same.
    found = stage(alignments(docs, a_file, b_file).withColumn("row", F.monotonically_increasing_id()), "alignments")
    pairs = stage(pair_counts(found), "pairs")
    power = F.floor(F.log2("n")).cast("int")
    least, total = 64, 0
    for step in pairs.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():  # at most 64 rows
        total += step["count"]
        if total > shared_pairs:
            break
        least = step.power
    frequent = pairs.where(power >= least).select(F.expr("a * 1048576L + b").alias("key"), "n", "best").toArrow()
    order = np.argsort(frequent["key"].to_numpy())
    shared = spark.sparkContext.broadcast([frequent[c].to_numpy()[order] for c in ("key", "n", "best")])  # at most shared_pairs entries
    kept = [*_names(DIGESTS), "row"]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in batches:
            a, b, times = (batch.column(c).flatten().to_numpy() for c in ("a", "b", "times"))
            wanted = (a.astype(np.int64) << 20) | b
            at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
            known = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
            sizes = pc.list_value_length(batch.column("a")).to_numpy()
            limits = np.append(0, np.cumsum(sizes))
            total = lambda x: np.diff(np.append(0, np.cumsum(x))[limits])
            value = np.where(known, n[at], 0) if len(keys) else np.zeros(len(wanted), np.int64)
            top = known & best[at] if len(keys) else known
            rare = np.append(0, np.cumsum(~known))[limits]
            lists = [pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(x[~known])) for x in (a, b, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(total(np.where(top, times, 0))), pa.array(total(value * times)), *lists],
                                             names=[*kept, "n_best", "count_sum", "a", "b", "times"])

    sums = stage(found.mapInArrow(looked_up, f"{DIGESTS}, row long, n_best long, count_sum long, {PAIRS}"), "alignments")
    rare = sums.select("row", F.inline(F.arrays_zip("a", "b", "times"))).join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("int")).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum"))
    return sums.join(rare, "row", "left").select(
        *_names(DIGESTS), (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))
