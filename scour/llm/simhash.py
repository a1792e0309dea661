"""SimHash near-duplicate classes: documents whose fingerprints differ in a few bits, directly or by a chain.

Distances of random fingerprints to any reference lie close together, so a pivot
table alone cannot say which of billions of fingerprints to compare. Pairs
therefore come from fingerprints that agree in enough blocks of bits: of ``n``
blocks, ``max_bits`` differing bits leave at least ``n - max_bits`` untouched.
Within such a bucket the pivot table discards pairs, and the rest are verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.llm.components import connected_components
from scour.llm.staging import stage

#: Reference fingerprints: the distances to them fit a 64-bit column, a byte each.
PIVOTS = [0, 0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF, 0x0000FFFF0000FFFF,
          0x00000000FFFFFFFF, 0x6996966996696996]
#: Fingerprints of one bucket that meet in one place; larger buckets are split into squares of this side.
BUCKET_ROWS = 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a whole text; 0 for a text without words.

    Words end at ASCII white space, A-Z count as a-z, and a text of fewer words
    than ``shingle`` is one shingle. A bit is set where over half of the shingle
    hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.array(list(map(xxhash.xxh64_intdigest, joined, repeat(42))), "<u8")
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, shingle: int = 3, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Replace ``text`` by its fingerprint as a signed 64-bit integer; other columns stay."""
    kept = [c for c in df.columns if c not in (text, to)]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(text)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found.view(np.int64))], names=[*kept, to])

    return df.select(*kept, text).mapInArrow(hashed, df.select(*kept).schema.add(to, "long"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _pivot_distances(fp: str) -> Column:
    """The distances to all pivots, a byte each."""
    packed = F.lit(0).cast("long")
    for i, pivot in enumerate(PIVOTS):
        distance = F.bit_count(F.col(fp).bitwiseXOR(F.lit(_signed(pivot)).cast("long"))).cast("long")
        packed = packed.bitwiseOR(F.shiftleft(distance, 8 * i))
    return packed


def block_masks(count: int, max_bits: int) -> list[int]:
    """Masks such that any two fingerprints within ``max_bits`` agree under one of them.

    More blocks give longer keys but more of them. The fewest are taken whose keys
    are longer than needed to tell ``count`` random fingerprints apart, so buckets
    stay small at any size.
    """
    blocks = max_bits + 2
    while blocks < 16 and 64 * (blocks - max_bits) / blocks < math.log2(max(count, 2)) + 4:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _linked(x: np.ndarray, pivots: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint of a bucket that has links in it, with the first one that it reaches there."""
    own, other = [], []
    for first in range(0, len(x), 128):
        rows = slice(first, first + 128)
        near = np.abs(pivots[rows, None, :] - pivots[None, :, :]).max(2) <= max_bits
        i, j = np.nonzero(near)
        i += first
        close = (i < j) & (np.bitwise_count(x[i] ^ x[j]) <= max_bits)
        own.append(i[close])
        other.append(j[close])
    i, j = np.concatenate(own), np.concatenate(other)
    label = np.arange(len(x))
    while len(i):
        before = label.copy()
        np.minimum.at(label, j, label[i])
        np.minimum.at(label, i, label[j])
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(len(x)))
    return x[moved], x[label[moved]]


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b``: enough links to join all distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct values in ``fingerprint``. A bucket gives at most one
    link for each of its fingerprints, not all of its pairs. Buckets above
    ``BUCKET_ROWS`` are cut into parts, and every two parts meet in a task of their own.
    """
    masks = block_masks(prints.count(), max_bits)
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)).cast("long")).alias("bits")) for i, m in enumerate(masks))))
    keyed = prints.select("fingerprint", _pivot_distances("fingerprint").alias("pivots"), keys.alias("k")).select("fingerprint", "pivots", "k.*")
    shared = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BUCKET_ROWS)
    squares = (keyed.join(shared, ["mask", "bits"])
               .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts))
               .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
               .withColumn("low", F.least("own", "met")).withColumn("high", F.greatest("own", "met")))
    order = ["mask", "bits", "low", "high"]

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            table = batch if rest is None else pa.concat_batches([rest, batch]) if batch is not None else rest
            if table is None or not table.num_rows:
                continue
            cols = [table.column(c).to_numpy(zero_copy_only=False) for c in order]
            new = np.zeros(table.num_rows, bool)
            new[0] = True
            for c in cols:
                new[1:] |= c[1:] != c[:-1]
            cuts = np.flatnonzero(new).tolist()
            if batch is None:
                cuts.append(table.num_rows)  # no more rows: the last group is whole
            else:
                rest = table.slice(cuts[-1])
            x = table.column("fingerprint").to_numpy().view(np.uint64)
            pivots = np.ascontiguousarray(table.column("pivots").to_numpy()).view(np.int8).reshape(-1, len(PIVOTS))
            found = [_linked(x[a:b], pivots[a:b], max_bits) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    dealt = squares.select(*order, "fingerprint", "pivots").repartition(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(verified, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document ``doc_id, fingerprint, component_id``: 16 hex digits, and the smallest id of its class.

    A class holds all documents that can be reached over fingerprints ``max_bits``
    or fewer bits apart. Texts without words share fingerprint 0. Every input row
    gives a row, repeated rows too; null ids are never the smallest.
    """
    prints = stage(fingerprints(docs.select("doc_id", "text"), shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(links(distinct.select("fingerprint"), max_bits))
    classed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = classed.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classed.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate class: that with the smallest id, once even if its row is repeated.

    Documents without an id stay only where no member of their class has one.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    first = near_duplicates(docs, shingle, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    kept = docs.join(first, docs.doc_id.eqNullSafe(first.kept_id), "left_semi")
    return kept.withColumn("text_hash", text_hash).dropDuplicates(["doc_id", "text_hash"]).select(docs.columns)
