"""Substring deduplication: long passages that documents share, copied or nearly so.

A document is the sequence of its five-word shingles. Under a hash function, the
sequence falls into compact windows: all stretches for which the same shingle has the
least hash. These windows are the nodes of a Cartesian tree over the hashes; only those
long enough to hold a passage matter, about two for every passage length. Documents
that share a passage have windows with the same least shingle. Each such window is
joined to two short documents that have it too, and the texts are then compared. Of
documents with the same words, one stands for all. Where
this does not confirm a window that more documents have, all stretches of the least length
around it are looked up whole, but for a changed word. Documents that meet there do share a
passage, so each is compared with one of them only, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scour.llm.components import connected_components
from scour.llm.staging import stage
from scour.llm.text_arrays import AT_PUNCTUATION, Run, mixed, runs, stretch_hashes, words

SHINGLE = 5
#: Words of the shortest passage, and the least share of its shingles that the other text has.
LEAST_WORDS, LEAST_SHARE = 50, 0.8
#: Hash functions. A copied passage meets under each of them, one with a changed word under most.
HASHES = 3

RESULT = "doc_id long, first_word int, last_word int, share double, other_id long"


def shingles(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles of a run, and the first shingle of each row (one more entry than rows)."""
    found = words(run, AT_PUNCTUATION)
    count = np.maximum(np.diff(found.rows) - SHINGLE + 1, 0)
    rows = np.append(0, np.cumsum(count))
    first = np.repeat(found.rows[:-1] - rows[:-1], count) + np.arange(rows[-1])
    total = np.zeros(len(first), np.uint64)
    for i in range(SHINGLE):
        total = total * np.uint64(0x100000001B3) + found.hash[first + i]
    return mixed(total), rows


def _spread(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every stretch of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _nearest_smaller(values: np.ndarray, row: np.ndarray, equal: bool) -> np.ndarray:
    """Place of the next smaller value in the same row (or ``equal`` one), or the number of values if there is none.

    All values between a place and its candidate are known to be too large. If the
    candidate is too large itself, so are those up to its own candidate, which comes next.
    """
    found = np.arange(1, len(values) + 1)
    found[np.append(row[1:] != row[:-1], True)[:len(found)]] = len(values)
    open_ = np.flatnonzero(found < len(values))
    while len(open_):
        there = values[found[open_]]
        open_ = open_[(there > values[open_]) if equal else (there >= values[open_])]
        found[open_] = found[found[open_]]
        open_ = open_[found[open_] < len(values)]
    return found


def compact_windows(hashes: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``left, centre, right`` (inclusive) of all compact windows of at least ``least`` values within a row.

    A value heads such a window exactly if it is the least of some stretch of ``least``
    values, which sliding minima show. Among those few, the nearest smaller ones on both
    sides end the window: its parents in a Cartesian tree, found for all values at once.
    """
    if len(hashes) < least:
        return (np.zeros(0, np.int64),) * 3
    minima = _spread(hashes, least, np.minimum)
    ends = np.repeat(rows[1:], np.diff(rows))[:len(minima)]
    whole = np.arange(len(minima)) + least <= ends
    pad = np.zeros(least - 1, hashes.dtype)
    reach = _spread(np.concatenate([pad, np.where(whole, minima, 0), pad]), least, np.maximum)
    centre = np.flatnonzero((reach == hashes) & (np.repeat(np.diff(rows), np.diff(rows)) >= least))
    row = np.searchsorted(rows, centre, "right") - 1
    values = hashes[centre]
    before = len(values) - 1 - _nearest_smaller(values[::-1], row[::-1], True)[::-1]
    after = _nearest_smaller(values, row, False)
    left = np.where(before >= 0, centre[before] + 1, rows[row])
    right = np.where(after < len(values), centre[np.minimum(after, len(values) - 1)] - 1, rows[row + 1] - 1)
    return left, centre, right


def _text_ids(found: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A number for each row's text, lower for short texts; those with the same words have the same."""
    length = np.minimum(8 * np.log2(np.maximum(np.diff(rows), 1)), 127).astype(np.int64)
    return length << 56 | (mixed(stretch_hashes(found, rows[:-1], rows[1:])) >> np.uint64(8)).view(np.int64)


def long_texts(docs: DataFrame, least_words: int) -> DataFrame:
    """``text_id, doc_id, size``: the text of each document that is long enough for a passage, and its number of shingles."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                found, rows = shingles(run)
                long = np.flatnonzero(np.diff(rows) >= least_words - SHINGLE + 1)
                ids = batch.column("doc_id").slice(run.first, run.rows).take(pa.array(long))
                yield pa.RecordBatch.from_arrays([pa.array(_text_ids(found, rows)[long]), ids, pa.array(np.diff(rows)[long].astype(np.int32))], names=["text_id", "doc_id", "size"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(listed, "text_id long, doc_id long, size int")


def anchors(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``key, text_id, at``: the compact windows of all documents, by what they have in common with others.

    A passage reaches half of its length to one side of its least shingle at least. The
    key joins that shingle with the one that far away, on either side where the window
    goes so far: documents meet there only if they share a stretch of that length, which
    begins at shingle ``at``.
    """
    least = least_words - SHINGLE + 1
    half = least // 2

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                found, rows = shingles(run)
                after, before = [], []
                for seed in range(1, HASHES + 1):
                    left, centre, right = compact_windows(mixed(found ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)), rows, least)
                    after.append(centre[right - centre >= half])
                    before.append(centre[centre - left >= half])
                after, before = (np.unique(np.concatenate(x)) for x in (after, before))  # several functions often pick the same shingle
                keys = np.concatenate([mixed(found[after] * np.uint64(3) + found[after + half]), mixed(found[before] * np.uint64(5) + found[before - half])])
                at = np.concatenate([after, before - half])
                row = np.searchsorted(rows, at, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.view(np.int64), _text_ids(found, rows)[row], (at - rows[row]).astype(np.int32))], names=["key", "text_id", "at"])

    return docs.where("doc_id is not null").select("text").mapInArrow(anchored, "key long, text_id long, at int")


def longest_stretch(held: np.ndarray, least: int, share: float) -> tuple[int, int]:
    """First and end of the longest stretch with at least ``share`` true, without false values at its ends beyond ``least``."""
    sums = np.append(0, np.cumsum(np.where(held, 1 - share, -share)))
    highest = np.maximum.accumulate(sums[::-1])[::-1]  # from each place on
    ends = np.searchsorted(-highest, -sums + 1e-9, "right") - 1
    first = int(np.argmax(ends - np.arange(len(sums))))
    last = int(ends[first])
    if last - first < least:
        return first, last
    true = first + np.flatnonzero(held[first:last])
    end = min(last, max(int(true[-1]) + 1, int(true[0]) + least))
    return min(int(true[0]), end - least), end


def shared_stretches(held: np.ndarray, least: int, share: float) -> Iterator[tuple[int, int, float]]:
    """Stretches of ``held`` (first, last, share of true values), apart from each other, with at least ``share`` true.

    A true value counts ``1 - share`` and a false one ``-share``; the stretch with the
    highest sum is taken, then those left and right of it. Where that one is too short, as
    on one side of a changed word, the longest stretch with enough true values is taken.
    """
    waiting = [(0, len(held))]
    while waiting:
        a, b = waiting.pop()
        if b - a < least or held[a:b].sum() < least * share - 1e-9:
            continue
        sums = np.append(0, np.cumsum(np.where(held[a:b], 1 - share, -share)))
        low = np.minimum.accumulate(sums)
        last = int(np.argmax(sums - low))
        first = int(np.argmin(sums[:last + 1]))
        if last - first < least:
            first, last = longest_stretch(held[a:b], least, share)
            if last - first < least:
                continue
        yield a + first, a + last - 1, float(held[a + first:a + last].mean())
        waiting += [(a, a + first), (a + last, b)]


def _around(members: DataFrame, held: DataFrame, docs: DataFrame) -> DataFrame:
    """``text_id, text, places`` of the texts among ``members``, with their places ``at``."""
    places = members.groupBy("text_id").agg(F.collect_set("at").alias("places"))
    return docs.select("doc_id", "text").join(places.join(held, "text_id"), F.col("doc_id") == F.col("first_id")).select("text_id", "text", "places")


def _first_shingles(places: pa.Scalar, count: int, least: int) -> np.ndarray:
    """Where the stretches of ``least`` shingles begin that hold one of the half stretches at ``places``."""
    first = np.unique(places.values.to_numpy()[:, None] + np.arange(least // 2 - least + 1, 1))
    return first[(first >= 0) & (first + least <= count)]


def shared_shingles(around: DataFrame, least_words: int) -> DataFrame:
    """``text_id, shared``: the shingles near a text's places that another text has near its own."""
    least = least_words - SHINGLE + 1

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                found, rows = shingles(run)
                near = np.zeros(len(found) + 1, np.int64)
                for i in range(run.rows):
                    first = rows[i] + _first_shingles(batch.column("places")[run.first + i], rows[i + 1] - rows[i], least)
                    near[first] += 1
                    near[first + least] -= 1
                at = np.flatnonzero(np.cumsum(near)[:-1])
                ids = batch.column("text_id").slice(run.first, run.rows).take(pa.array(np.searchsorted(rows, at, "right") - 1))
                yield pa.RecordBatch.from_arrays([pa.array(found[at].view(np.int64)), ids], names=["shingle", "text_id"])

    near = stage(around.mapInArrow(listed, "shingle long, text_id long"), "shingles")
    several = stage(near.groupBy("shingle").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a != b").select("shingle"), "several")
    return near.join(several, "shingle").groupBy("text_id").agg(F.collect_set("shingle").alias("shared"))


def shared_stretches_around(around: DataFrame, least_words: int, share: float) -> DataFrame:
    """``key, text_id``: stretches of the least length near the places of a text, by all that has to be the same in them.

    A stretch may differ in a run of shingles, as long as ``share`` of it is left. Its keys
    leave out one such run each, at places so close that any changed word falls into one.
    So texts with the same key do share a passage, and those that share one meet.
    Only stretches are listed whose other shingles all occur in further texts.
    """
    least = least_words - SHINGLE + 1
    gap = int(least * (1 - share) + 1e-9)
    gap = gap if gap >= SHINGLE else 0
    skipped = np.unique(np.append(np.arange(0, least - gap, gap - SHINGLE + 1), least - gap)) if gap else np.zeros(1, np.int64)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                found, rows = shingles(run)
                for i in range(run.rows):
                    own = found[rows[i]:rows[i + 1]]
                    first = _first_shingles(batch.column("places")[run.first + i], len(own), least)
                    shared = np.sort(batch.column("shared")[run.first + i].values.to_numpy().view(np.uint64))
                    sums = np.append(0, np.cumsum(_held(own, shared)))
                    first = first[sums[first + least] - sums[first] >= least - gap]
                    start, skip = (x.ravel() for x in np.broadcast_arrays(first[:, None], first[:, None] + skipped))
                    whole = sums[skip] - sums[start] + sums[start + least] - sums[skip + gap] == least - gap
                    start, skip = start[whole], skip[whole]
                    if len(start):
                        before, after = stretch_hashes(own, np.stack([start, skip + gap]), np.stack([skip, start + least]))
                        keys = np.unique(mixed(before * np.uint64(3) + mixed(after) + (skip - start).astype(np.uint64)))
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.repeat(batch.column("text_id")[run.first + i], len(keys))], names=["key", "text_id"])

    return around.join(shared_shingles(around, least_words), "text_id").mapInArrow(keyed, "key long, text_id long")


def _asked(found: DataFrame, sure: bool = False) -> DataFrame:
    """``key, n, ids``: of each key that several texts have, two short ones to compare the others with.

    One is enough where the key makes ``sure`` that all of them share a passage.
    """
    odd = F.col("text_id") % 2 == 1  # the shortest of either half of all texts
    shortest = [F.min("text_id")] if sure else [F.min(F.when(of, F.col("text_id"))) for of in (odd, ~odd)]
    several = found.groupBy("key").agg(F.array_compact(F.array(*shortest)).alias("ids"), F.count("*").alias("n"), F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a != b")
    # Written first, so that Spark can split the partition of a very common key in the join.
    return stage(several.select("key", "ids", "n"), "asked")


def _pairs(met: DataFrame) -> DataFrame:
    """Each pair of a text and one that it is compared with, once."""
    both = met.select("text_id", F.explode("ids").alias("other_id")).where("text_id != other_id")
    return both.select(F.least("text_id", "other_id").alias("a_id"), F.greatest("text_id", "other_id").alias("b_id")).distinct()


def _of_documents(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """Pairs of texts as pairs of different documents that have them."""
    a, b = (held.select(F.col("text_id").alias(f"{x}_id"), F.struct("first_id", "last_id").alias(x)) for x in "ab")
    a_id = F.when(F.col("a.first_id") == F.col("b.first_id"), F.col("a.last_id")).otherwise(F.col("a.first_id"))
    b_id = F.when(F.col("b.first_id") == a_id, F.col("b.last_id")).otherwise(F.col("b.first_id"))
    both = pairs.join(a, "a_id").join(b, "b_id").select(a_id.alias("a_id"), b_id.alias("b_id")).where("a_id != b_id")
    return both.select(F.least("a_id", "b_id").alias("a_id"), F.greatest("a_id", "b_id").alias("b_id")).distinct()


def _copies(texts: DataFrame, held: DataFrame) -> DataFrame:
    """Texts that several documents have: the whole of each is a passage."""
    other = F.when(F.col("doc_id") == F.col("first_id"), F.col("last_id")).otherwise(F.col("first_id"))
    last = (F.col("size") + SHINGLE - 2).cast("int")
    return texts.join(held.where("first_id != last_id"), "text_id").select("doc_id", F.lit(0).alias("first_word"), last.alias("last_word"), F.lit(1.0).alias("share"), other.alias("other_id"))


def _shingles_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingles of each text, as they stand and sorted; found once for texts that occur several times."""
    distinct = texts.dictionary_encode()
    found = [s[i:j] for s, rows in map(shingles, runs(distinct.dictionary)) for i, j in zip(rows, rows[1:])]
    both = [(s, np.sort(s)) for s in found]
    none = (np.zeros(0, np.uint64),) * 2
    return (none if i is None else both[i] for i in distinct.indices.to_pylist())


def _held(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which shingles are among the sorted ones of another text."""
    if not len(other):
        return np.zeros(len(own), bool)
    return other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own


def _compared(pairs: DataFrame, docs: DataFrame, least_words: int, share: float) -> DataFrame:
    """The passages that either document of a pair has from the other."""
    texts = docs.select("doc_id", "text")
    # Both joins deal the texts out in the same way, so Spark shuffles them once.
    half = pairs.join(texts, F.col("b_id") == F.col("doc_id")).select("a_id", "b_id", F.col("text").alias("b_text"))
    both = half.join(texts, F.col("a_id") == F.col("doc_id")).select("a_id", F.col("text").alias("a_text"), "b_id", "b_text")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = [c.split()[0] for c in RESULT.split(", ")], [pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int64()]
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                a, b = _shingles_of(part.column("a_text")), _shingles_of(part.column("b_text"))
                rows = [(doc, i, j + SHINGLE - 1, s, other)
                        for a_id, b_id, x, y in zip(part.column("a_id").to_pylist(), part.column("b_id").to_pylist(), a, b)
                        for doc, other, (own, _), (_, their) in ((a_id, b_id, x, y), (b_id, a_id, y, x))
                        for i, j, s in shared_stretches(_held(own, their), least_words - SHINGLE + 1, share)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return both.mapInArrow(compared, RESULT)


def _outside(windows: DataFrame, passages: DataFrame, held: DataFrame, least_words: int) -> DataFrame:
    """Windows ``key, text_id, at`` that lie in no passage found so far."""
    half = (least_words - SHINGLE + 1) // 2
    spans = passages.groupBy(F.col("doc_id").alias("first_id")).agg(F.collect_set(F.struct("first_word", "last_word")).alias("spans")).join(held, "first_id").select("text_id", "spans")
    inside = F.exists("spans", lambda s: (s.first_word <= F.col("at")) & (F.col("at") + half + SHINGLE - 1 <= s.last_word))
    return windows.join(spans, "text_id", "left").where(~F.coalesce(inside, F.lit(False))).select("key", "text_id", "at")


def _longest(passages: DataFrame) -> DataFrame:
    """The passages that do not lie within another one of their document; there are no more of them than words."""
    ending = passages.groupBy("doc_id", "first_word").agg(F.max(F.struct("last_word", "share", "other_id")).alias("best")).select("doc_id", "first_word", "best.*")
    before = Window.partitionBy("doc_id").orderBy("first_word").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last_word").over(before), F.lit(-1))
    return ending.withColumn("reached", reached).where("last_word > reached").drop("reached")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, share: float = LEAST_SHARE) -> DataFrame:
    """A row for each passage of a document that another document has too, or nearly so.

    ``first_word`` and ``last_word`` delimit it in the document; ``other_id`` is a document
    that has it, and ``share`` says how many of the passage's shingles it has. A passage within
    a longer one has no row of its own, so rows grow with the texts and not with the number of
    documents that share them. ``component_id`` links all of those, also through such shorter
    passages: it is the smallest id that can be reached from one document to the next. Every
    document that has 50 words in a row from another gives a row. So does one
    with a changed word among them, if the half next to a window's least shingle is unchanged;
    with more changes it depends on the documents that it is compared with. Passages within
    one document, null texts and rows without an id give nothing; repeated rows give their
    passages once.
    """
    texts = stage(long_texts(docs, least_words), "texts")
    held = stage(texts.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")), "held")
    found = anchors(docs, least_words)
    met = stage(found.join(_asked(found).hint("shuffle_hash"), "key").select("key", "text_id", "at", "ids", (F.col("n") > 2).alias("crowded")), "met")
    pairs = stage(_of_documents(_pairs(met), held), "pairs")
    passages = stage(_compared(pairs, docs, least_words, share), "passages")

    # Windows of more than two documents that lie in no passage found so far: by what a whole passage there has in common.
    crowded = met.where("crowded").select("key", "text_id", "at")
    unsure = stage(_outside(crowded, passages, held, least_words).select("key").distinct(), "unsure")
    around = stage(_around(crowded.join(unsure, "key"), held, docs), "around")
    stretches = stage(shared_stretches_around(around, least_words, share), "stretches")
    further = _of_documents(_pairs(stretches.join(_asked(stretches, sure=True).hint("shuffle_hash"), "key")), held).join(pairs, ["a_id", "b_id"], "left_anti")
    every = stage(passages.union(_compared(stage(further, "further"), docs, least_words, share)).union(_copies(texts, held)), "every")
    groups = connected_components(every.select(F.col("doc_id").alias("a"), F.col("other_id").alias("b")))
    of = groups.select(F.col("node").alias("doc_id"), F.col("root").alias("component_id"))  # without the smallest document of each
    return _longest(every).join(of, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
