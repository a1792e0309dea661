"""Benchmark decontamination: find documents that hold a benchmark passage, also in other words.

TF-IDF vectors of the passages are reduced by randomised singular value decompositions,
each of so few passages that its directions span them all. Windows over every document
are held against all passages in these spaces, and a candidate is confirmed by its longest
common subsequence with the passage and by the words of the passage's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.llm.staging import stage
from scour.llm.text_arrays import AT_PUNCTUATION, Run, Words, runs, words

#: Terms are words hashed to this many buckets.
TERMS = 1 << 18
#: Passages searched at once; a larger benchmark takes several passes over the documents.
PASSAGES = 4000
#: Passages that share a latent space, which has a dimension for each; and rounds of the decomposition.
DIMENSIONS, ROUNDS = 256, 3
#: Words between windows, and the words in a window: the stride times powers of two. Short passages fill the small one, long ones the large.
STRIDE, WIDTHS = 16, (32, 64)
#: Blocks of ``STRIDE`` words that are projected together.
BLOCKS = 1 << 13
#: Least likeness of a candidate, and least shares of passage and answer words found in order.
LEAST_COSINE, LEAST_COMMON, LEAST_ANSWER = 0.4, 0.6, 0.5
#: Terms in more than this share of the documents say little, and weigh this much. Not 0: a passage that many documents hold has no others.
COMMON_TERM, COMMON_WEIGHT = 0.05, 0.1

#: Signs that end a sentence, if words follow.
SENTENCE_ENDS = np.frombuffer(b".?!:\n", np.uint8)

RESULT = "doc_id long, item_id long, first_word int, cosine double, common double, answer double"


def _terms(found: Words) -> np.ndarray:
    return (found.hash & np.uint64(TERMS - 1)).astype(np.int64)


def term_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of every bucket over all documents; small for common terms."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS, np.int64)
        rows = 0
        for batch in batches:
            for run in runs(batch.column(0)):
                found = words(run, AT_PUNCTUATION)
                row = np.repeat(np.arange(run.rows), np.diff(found.rows))
                total += np.bincount(np.unique(row * TERMS + _terms(found)) & (TERMS - 1), minlength=TERMS)
                rows += run.rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], rows))], names=["term", "n"])

    sums = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    term, n = sums["term"].to_numpy(), sums["n"].to_numpy()
    total = max(1, int(n[term < 0].sum()))
    weights = np.full(TERMS, np.log(1 + total), np.float32)
    weights[term[term >= 0]] = np.maximum(COMMON_WEIGHT, np.log((1 + total) / (1 + n[term >= 0])))
    weights[term[(term >= 0) & (n > max(10, COMMON_TERM * total))]] = COMMON_WEIGHT
    return weights


@dataclass
class Space:
    """Parts of passages in a latent space of their own: a passage longer than the widest window has several."""

    item: np.ndarray  # passage of each part
    first: np.ndarray  # words of the passage before the part
    size: np.ndarray  # words of the part
    length: np.ndarray  # root of the words' squared weights
    terms: np.ndarray  # sorted
    directions: np.ndarray  # a row for each term
    vectors: np.ndarray  # a row of length 1 for each part


@dataclass
class Passages:
    """Benchmark passages: word hashes, the part that is the answer, term weights, and latent spaces."""

    ids: list[int]
    hashes: list[np.ndarray]
    answers: list[slice]
    weights: np.ndarray
    spaces: list[Space]


def latent_directions(rows: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """The leading right singular vectors, one for each row, of a matrix given by columns and weights, by randomised power rounds."""
    basis = np.random.default_rng(7).standard_normal((size, min(len(rows), size)), np.float32)
    for _ in range(ROUNDS):
        total = np.zeros_like(basis)
        for at, weight in rows:
            np.add.at(total, at, weight[:, None] * (weight @ basis[at]))
        basis, _ = np.linalg.qr(total)
    return basis


def _space(parts: list[tuple[int, int, np.ndarray]], weights: np.ndarray) -> Space:
    """The latent space of some parts: passage, first word and terms of each."""
    item, first, found = zip(*parts)
    terms = np.unique(np.concatenate(found))
    rows, length = [], []
    for part in found:
        length.append(np.sqrt((weights[part] ** 2).sum()))
        rows.append((np.searchsorted(terms, part), weights[part] / length[-1]))
    directions = latent_directions(rows, len(terms))
    vectors = np.array([weight @ directions[at] for at, weight in rows], np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return Space(np.array(item), np.array(first), np.array([len(part) for part in found]), np.array(length, np.float32), terms, directions, vectors)


def _answer(run: Run, found: Words, a: int, b: int) -> int:
    """Words before the last sentence, of the text with the words ``a`` to ``b - 1``; signs that no word follows end nothing."""
    for i in range(b - 1, a, -1):
        if np.isin(run.data[found.end[i - 1]:found.start[i]], SENTENCE_ENDS).any():
            return i - a
    return 0


def prepare(items: DataFrame, weights: np.ndarray) -> Passages:
    """Vectors and word sequences of at most ``PASSAGES`` passages ``item_id, text``.

    The answer of a passage is its last sentence, as benchmarks that carry question
    and answer in one text have it. Each latent space is computed by a task of its own.
    """
    rows = items.select("item_id", "text").toArrow()
    ids, hashes, answers, parts = [], [], [], []
    for run in runs(pa.array(rows["text"].to_pylist(), pa.string())):
        found = words(run, AT_PUNCTUATION)
        terms = _terms(found)
        for i, (a, b) in enumerate(zip(found.rows.tolist(), found.rows[1:].tolist())):
            if a == b:
                continue
            cuts = np.linspace(a, b, -(-(b - a) // max(WIDTHS)) + 1).astype(int).tolist()
            parts += [(len(ids), first - a, terms[first:last]) for first, last in zip(cuts, cuts[1:])]
            ids.append(rows["item_id"][run.first + i].as_py())
            hashes.append(found.hash[a:b])
            answers.append(slice(_answer(run, found, a, b), b - a))
    count = -(-len(parts) // DIMENSIONS)
    context = items.sparkSession.sparkContext
    shared = context.broadcast(weights)
    spaces = context.parallelize([parts[i::count] for i in range(count)], count).map(lambda p: _space(p, shared.value)).collect() if count else []
    return Passages(ids, hashes, answers, weights, spaces)


def common_words(passage: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which words of ``passage`` a longest common subsequence with ``other`` uses, by rows of bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = state = (1 << len(passage)) - 1
    for word in other.tolist():
        if hit := state & places.get(word, 0):
            state = ((state + hit) | (state - hit)) & every
    return np.array([not state >> i & 1 for i in range(len(passage))], bool)


def _candidates(found: Words, weights: np.ndarray, space: Space) -> Iterator[tuple[np.ndarray, ...]]:
    """First word, last word, row and part of windows that are enough like the part, and their cosine.

    The product of both vectors is held against the shorter one, so the words around a
    passage in its window do not hide it. It is no longer than the window's weight in terms
    of the space, so most windows are ruled out by two running sums. The others are
    projected block by block, since windows share most of their blocks.
    """
    terms = _terms(found)
    column = np.full(TERMS, -1, np.int32)
    column[space.terms] = np.arange(len(space.terms))
    column, weight = column[terms], weights[terms]
    square = np.append(0, np.cumsum(weight.astype(np.float64) ** 2))
    held = np.append(0, np.cumsum(np.where(column >= 0, weight.astype(np.float64) ** 2, 0)))
    size = np.diff(found.rows)
    row = np.repeat(np.arange(len(size)), -(-size // STRIDE))
    block = np.arange(len(row))
    first = found.rows[row] + (block - np.searchsorted(row, row)) * STRIDE
    stop = np.minimum(first + STRIDE, found.rows[row + 1])
    after = np.searchsorted(row, row, "right")  # the first block of the next row
    least = float(space.length.min())
    widest = max(WIDTHS) // STRIDE
    for start in range(0, len(row), BLOCKS):
        own = block[start:start + BLOCKS]
        reach = min(len(row), start + BLOCKS + widest) - start
        windows, used = [], np.zeros(reach + 1, np.int64)
        for width in WIDTHS:
            end = np.minimum(own + width // STRIDE, after[own])
            begin, last = first[own], stop[end - 1]
            length = np.sqrt(np.maximum(square[last] - square[begin], 1e-9))
            inside = held[last] - held[begin]
            near = np.flatnonzero((inside > 0) & (np.sqrt(np.maximum(inside, 0)) >= LEAST_COSINE * np.minimum(length, least)))
            np.add.at(used, near, 1)
            np.add.at(used, end[near] - start, -1)
            windows.append((near, last[near], length[near]))
        blocks = np.flatnonzero(np.cumsum(used)[:-1] > 0)
        if not len(blocks):
            continue
        sums = np.zeros((reach + widest, space.vectors.shape[1]), np.float32)
        known = np.flatnonzero(column[first[start]:stop[start + reach - 1]] >= 0) + first[start]
        a, b = np.searchsorted(known, first[blocks + start]), np.searchsorted(known, stop[blocks + start])
        for i in range(STRIDE):  # the words of all blocks that stand at the same place among those known
            blocks, a, b = (x[b > a + i] for x in (blocks, a, b))
            word = known[a + i]
            sums[blocks] += space.directions[column[word]] * weight[word, None]
        joined = 1
        for width, (near, last, length) in zip(WIDTHS, windows):
            while joined < width // STRIDE:  # twice as many blocks in each sum, as far as the row goes
                further = np.flatnonzero(block[start:start + reach] + joined < after[start:start + reach])
                more = sums[further + joined]
                sums[further] += more
                joined *= 2
            product = sums[near] @ space.vectors.T
            window, part = np.nonzero(product >= LEAST_COSINE * np.minimum(length[:, None], space.length))
            at = near[window] + start
            yield first[at], last[window], row[at], part, np.minimum(1, product[window, part] / length[window])


def _reach(first: int, last: int, before: int, size: int, whole: int) -> tuple[int, int]:
    """The words that may hold a passage of ``whole`` words, if the window does a part of ``size`` words with ``before`` others before it.

    For a passage of several parts, the places are rounded, so that its parts lead to the same few stretches.
    """
    spare = max(STRIDE, size - (last - first) // 2)
    if size == whole:
        return first - spare, last + spare
    step, after = max(WIDTHS), whole - before - size
    return (first - before - before // 4 - spare) // step * step, -(-(last + after + after // 4 + spare) // step) * step


def find(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark passage that it holds: where, and how alike they are.

    ``common`` is the share of the passage's words found in order in the document's
    window, ``answer`` the same for the words of its answer. Null or empty texts on
    either side match nothing, and neither do rows without an id.
    """
    weights = term_weights(docs)
    texts = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    slices = -(-texts.count() // PASSAGES)
    out = docs.sparkSession.createDataFrame([], RESULT)
    for i in range(slices):  # one after another, so that a single slice is held at a time
        passages = prepare(texts.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == i), weights)
        shared = docs.sparkSession.sparkContext.broadcast(passages)  # bounded by PASSAGES
        out = out.union(stage(_search(docs, shared), "leaks"))
        shared.destroy()
    return out


def _search(docs: DataFrame, shared: Broadcast) -> DataFrame:

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in batches:
            ids = batch.column("doc_id")
            for run in runs(batch.column("text")):
                found = words(run, AT_PUNCTUATION)
                best: dict[tuple[int, int], tuple] = {}
                tried = set()
                for space in passages.spaces:
                    for windows in _candidates(found, passages.weights, space):
                        for first, last, row, part, cosine in zip(*(x.tolist() for x in windows)):
                            item = int(space.item[part])
                            start, stop = _reach(first, last, int(space.first[part]), int(space.size[part]), len(passages.hashes[item]))
                            start, stop = max(int(found.rows[row]), start), min(int(found.rows[row + 1]), stop)
                            if (start, stop, item) in tried or best.get((row, item), (0, 0))[:2] == (1, 1):
                                continue
                            tried.add((start, stop, item))
                            used = common_words(passages.hashes[item], found.hash[start:stop])
                            common, answer = float(used.mean()), float(used[passages.answers[item]].mean())
                            if common >= LEAST_COMMON and answer >= LEAST_ANSWER:
                                best[row, item] = max(best.get((row, item), (0,)), (common, answer, cosine, max(start, first - int(space.first[part])) - int(found.rows[row])))
                if best:
                    rows = [(ids[run.first + row].as_py(), passages.ids[item], at, cosine, common, answer) for (row, item), (common, answer, cosine, at) in best.items()]
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in RESULT.split(", ")])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(searched, RESULT)
