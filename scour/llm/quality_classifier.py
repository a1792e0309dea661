"""Quality classifier: labelled texts vote on every document by their likeness in a latent space.

A text is described by counts of its words, of three-character shapes (kinds of characters,
not letters) and of words repeated at once. A randomised singular value decomposition of
the TF-IDF matrix of labelled texts gives the latent space. The labelled vectors, whose
number is bounded, are broadcast; every document is compared with all of them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.llm.text_arrays import AT_PUNCTUATION, AT_SPACE, Run, runs, words

#: Labelled texts that the classifier is fitted on at most, taken evenly by a hash of their ids.
MOST_LABELLED = 3000
#: Latent dimensions, neighbours that vote, and the power of the likeness that weighs a vote.
DIMENSIONS, NEIGHBOURS, SHARPNESS = 48, 25, 8

#: Kinds of characters: 0 for other ASCII signs, then letters, digits, space, newline, and signs of their own.
_KINDS = [(b"abcdefghijklmnopqrstuvwxyz", 1), (bytes(range(128, 256)), 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 3), (b" \t", 4), (b"\r\n", 5), (b".", 6), (b",", 7), (b"!", 8), (b"|", 9), (b"#", 10), (b"*", 11), (b"$", 12), (b"%", 13), (b"&", 14), (b"<>", 15)]
_KIND = np.zeros(256, np.int64)
for _bytes, _kind in _KINDS:
    _KIND[list(_bytes)] = _kind
SHAPES = 16 ** 3
#: Words are hashed to this many terms.
TERMS = 1 << 12
#: Columns that describe the form of a text, and its wording. Both weigh the same, however many of them a text has.
PARTS = (slice(0, SHAPES + 2), slice(SHAPES + 2, SHAPES + 2 + TERMS))
FEATURES = PARTS[-1].stop


def _form(run: Run) -> np.ndarray:
    """Counts of shapes and of repeated words."""
    size = PARTS[0].stop
    kind = _KIND[run.data]
    row = np.repeat(np.arange(run.rows), np.diff(run.starts))
    shape = kind[:-2] * 256 + kind[1:-1] * 16 + kind[2:]
    whole = row[:-2] == row[2:]  # not across two texts
    counts = np.bincount(row[:-2][whole] * size + shape[whole], minlength=run.rows * size).reshape(run.rows, size)
    found = words(run, AT_SPACE)
    row = np.repeat(np.arange(run.rows), np.diff(found.rows))
    for back in (1, 2):
        again = (found.hash[back:] == found.hash[:-back]) & (row[back:] == row[:-back])
        counts[:, SHAPES + back - 1] = np.bincount(row[back:][again], minlength=run.rows)
    return counts


def _wording(run: Run) -> np.ndarray:
    """Counts of words by their hash."""
    found = words(run, AT_PUNCTUATION)
    row = np.repeat(np.arange(run.rows), np.diff(found.rows))
    return np.bincount(row * TERMS + (found.hash & np.uint64(TERMS - 1)).astype(np.int64), minlength=run.rows * TERMS).reshape(run.rows, TERMS)


def features(run: Run) -> np.ndarray:
    """A line of logarithmic counts for every text of a run."""
    counts = np.hstack([_form(run), _wording(run)]).astype(np.float32)
    return np.log1p(counts, out=counts)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def weighted(x: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Features by their rarity, form and wording each scaled to the same length."""
    return np.hstack([_unit(x[:, part] * rarity[part]) for part in PARTS])


@dataclass
class Model:
    """Weights of the features, latent directions, and the vectors and labels of the labelled texts."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest labelled texts; 0.5 where nothing is alike."""
        if not len(self.labels):
            return np.full(len(x), 0.5)
        likeness = _unit(weighted(x, self.rarity) @ self.directions) @ self.vectors.T
        near = np.argpartition(-likeness, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(likeness, near, 1), 0).astype(np.float64) ** SHARPNESS
        return ((weight * self.labels[near]).sum(1) + 0.5e-6) / (weight.sum(1) + 1e-6)


def _described(docs: DataFrame, kept: list[str], to: str) -> DataFrame:
    """``kept`` and the features of ``text`` that are not 0: their columns as 16-bit numbers, then their values as 16-bit floats."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                lines = [(line, np.flatnonzero(line)) for line in features(run)]
                packed = [at.astype(np.uint16).tobytes() + line[at].astype(np.float16).tobytes() for line, at in lines]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(run.first, run.rows) for c in kept), pa.array(packed, pa.binary())], names=[*kept, to])

    return docs.select(*kept, "text").mapInArrow(described, docs.select(*kept).schema.add(to, "binary"))


def _blocks(lines: list[bytes], rarity: np.ndarray) -> Iterator[np.ndarray]:
    """The weighted features of described texts, 256 texts at a time, since the whole matrix would fill the driver's memory."""
    for first in range(0, len(lines), 256):
        part = lines[first:first + 256]
        x = np.zeros((len(part), FEATURES), np.float32)
        for row, line in zip(x, part):
            row[np.frombuffer(line, np.uint16, len(line) // 4)] = np.frombuffer(line, np.float16, offset=len(line) // 2)
        yield weighted(x, rarity)


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """Fit on the texts that ``labels(doc_id, quality)`` marks; at most ``most`` of them reach the driver.

    Rows without an id or a label are ignored. Without any labelled text every score is 0.5.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    rows = _described(docs.join(F.broadcast(chosen), "doc_id"), ["doc_id", "quality"], "features").orderBy("doc_id", "quality").limit(most).toArrow()
    lines, labelled = rows["features"].to_pylist(), rows["quality"].to_numpy().astype(np.float64)
    having = np.zeros(FEATURES, np.int64)
    for line in lines:
        having[np.frombuffer(line, np.uint16, len(line) // 4)] += 1
    rarity = np.log((1 + len(lines)) / (1 + having)).astype(np.float32) + np.float32(0.1)
    basis = np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS), np.float32)
    for _ in range(4 if lines else 0):  # randomised range finder with power rounds
        basis, _ = np.linalg.qr(sum(x.T @ (x @ basis) for x in _blocks(lines, rarity)))
    vectors = np.vstack([np.zeros((0, DIMENSIONS), np.float32), *(x @ basis for x in _blocks(lines, rarity))])
    return Model(rarity, basis, _unit(vectors), labelled)


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier of quality) and ``predicted`` (1 from 0.5 up) for every whole text.

    A null or empty text is described by no features and gets a score too. Columns
    named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MOST_LABELLED vectors

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                score = np.clip(shared.value.score(features(run)), 0, 1)
                part = batch.slice(run.first, run.rows)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=[*kept, "score", "predicted"])

    return docs.select(*kept).mapInArrow(scored, docs.select(*kept).schema.add("score", "double").add("predicted", "integer"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept back to measure the classifier: a third of all ids, by their CRC."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
