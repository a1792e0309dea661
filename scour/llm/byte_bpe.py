"""Byte-level BPE encoding and decoding by a file of merge ranks.

Texts are cut into pieces without a regular expression. Every code point gets a
class; the class, the next class and a possible contraction select a transition
function over eight states of a small automaton. Composition of such functions
is associative, so blocks of a text are summarised side by side, the summaries
are joined, and the states of all positions follow. A piece begins wherever the
automaton has just left the one before. Pieces are merged pair by pair in rank
order, and each distinct piece is kept in a cache.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from scour.llm.text_arrays import Run, runs

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
#: Letters and numbers that Unicode 16 added, as first and last code points. Tokenizer libraries know them, Python may not yet.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
               (0x1E5F1, 0x1E5FA)]
#: Endings that an apostrophe at the start of a piece keeps to itself.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]

LETTER, NUMBER, OTHER, SPACE = range(4)
# Symbols: what stands at a position, seen together with what follows.
S_LETTER, S_NUMBER, S_OTHER, S_SHORT, S_LONG, S_BLANK, S_LAST_SPACE, S_LAST_BLANK = range(8)
# States: the piece in progress after a position.
DONE, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_BLANKS, ONE_MORE, TWO_MORE = range(8)

#: Pieces kept in a worker's cache before it starts afresh.
CACHE_PIECES = 150_000
_BLOCK = 256


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece begins here", both by 16 symbols (8 more for the first place of a text) x 8 states."""
    fresh = {S_LETTER: IN_LETTERS, S_NUMBER: IN_NUMBERS, S_OTHER: IN_OTHER, S_SHORT: ONE_MORE, S_LONG: TWO_MORE,
             S_BLANK: IN_BLANKS, S_LAST_SPACE: AFTER_SPACE, S_LAST_BLANK: DONE}
    onward = {(S_LETTER, IN_LETTERS): IN_LETTERS, (S_LETTER, ONE_MORE): DONE, (S_LETTER, TWO_MORE): ONE_MORE,
              (S_LETTER, AFTER_SPACE): IN_LETTERS, (S_NUMBER, IN_NUMBERS): IN_NUMBERS,
              (S_NUMBER, AFTER_SPACE): IN_NUMBERS, (S_BLANK, IN_BLANKS): IN_BLANKS}
    onward |= {(s, state): IN_OTHER for s in (S_OTHER, S_SHORT, S_LONG) for state in (IN_OTHER, AFTER_SPACE)}
    after, begins = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    for symbol, state in fresh.items():
        after[symbol] = after[symbol + 8] = state
    for at, state in onward.items():
        after[at], begins[at] = state, False
    return after, begins


AFTER, BEGINS = _automaton()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            table[first:last + 1] = kind
    table[WHITE_SPACE] = SPACE
    return table


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol at every code point; ``first`` marks where texts begin."""
    kind = _classes()[points]
    follows = np.append(kind[1:] != SPACE, False) & ~np.append(first[1:], True)  # text goes on with no white space
    symbol = np.array([S_LETTER, S_NUMBER, S_OTHER, S_BLANK], np.uint8)[kind]
    last = (kind == SPACE) & follows
    symbol[last] = np.where(points[last] == 0x20, S_LAST_SPACE, S_LAST_BLANK)
    marks = np.flatnonzero(points == 0x27)
    padded, ends = np.append(points, [0, 0]), np.append(first, [True, True])
    for ending in CONTRACTIONS:
        fits = np.ones(len(marks), bool)
        for i, letter in enumerate(ending, 1):
            fits &= (padded[marks + i] == ord(letter)) & ~ends[marks + i]
            if i < len(ending):
                fits &= marks + i + 1 < len(padded)
        symbol[marks[fits]] = S_SHORT if len(ending) == 1 else S_LONG
    symbol[first] += 8
    return symbol


def _piece_starts(symbol: np.ndarray) -> np.ndarray:
    """Where pieces begin, by a scan over blocks of symbols."""
    blocks = -(-len(symbol) // _BLOCK)
    lines = np.zeros((blocks, _BLOCK), np.uint8)
    lines.reshape(-1)[:len(symbol)] = symbol
    lines = np.ascontiguousarray(lines.T)  # lines[i] has place i of every block
    flat = AFTER.reshape(-1)
    through = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))  # each block as a function of the state before it
    for line in lines:
        through = flat.take((line << 3)[:, None] | through)
    step, total = 1, through.copy()
    while step < blocks:  # joined functions of blocks 0 to i
        total[step:] = np.take_along_axis(total[step:], total[:-step].copy(), 1)
        step *= 2
    state = np.append(DONE, total[:-1, DONE]).astype(np.uint8)
    begins = np.empty((_BLOCK, blocks), bool)
    for i, line in enumerate(lines):
        at = (line << 3) | state
        begins[i] = BEGINS.reshape(-1).take(at)
        state = flat.take(at)
    return np.flatnonzero(begins.T.reshape(-1)[:len(symbol)])


def pieces(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where pieces begin, and the first piece of each row (one more entry than rows)."""
    if not len(run.data):
        return np.zeros(0, np.int64), np.zeros(run.rows + 1, np.int64)
    lead = np.flatnonzero((run.data & 0xC0) != 0x80)
    points = np.frombuffer(run.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first = np.zeros(len(points), bool)
    filled = run.starts[:-1][np.diff(run.starts) > 0]
    first[np.searchsorted(lead, filled)] = True
    at = lead[_piece_starts(_symbols(points, first))]
    return at, np.searchsorted(at, run.starts)


class Merges(dict):
    """Cache from a piece to its ids, as the bytes of 32-bit integers; a new piece is merged on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHE_PIECES:
            self.clear()
        known = self.ranks.get(piece)
        ids = [known] if known is not None else self.merge(piece)
        self[piece] = out = np.array(ids, np.int32).tobytes()
        return out

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbouring pair of lowest rank, leftmost first, until no pair has a rank.

        Waiting pairs stand in a heap, so a piece of n bytes takes about n log n steps.
        """
        ranks, size = self.ranks, len(piece)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(r, i, i + 2) for i in range(size - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, end = heapq.heappop(waiting)
            j = after[i]
            if j < 0 or j >= size or after[j] != end:
                continue  # one of the two has been merged meanwhile
            after[i], after[j] = end, -1
            if end < size:
                before[end] = i
                if (r := ranks.get(piece[i:after[end]])) is not None:
                    heapq.heappush(waiting, (r, i, after[end]))
            if (p := before[i]) >= 0 and (r := ranks.get(piece[p:end])) is not None:
                heapq.heappush(waiting, (r, p, end))
        out, i = [], 0
        while i < size:
            out.append(ranks[piece[i:after[i]]])
            i = after[i]
        return out


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's content: one base64 token and its rank a line. Any path that Spark can read."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> tuple[Merges, list[bytes], np.ndarray]:
    """The merge cache, the bytes of every id, and their lengths."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Merges(ranks), tokens, np.array([len(t) for t in tokens])


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def _encoded(batches: Iterator[pa.RecordBatch], ranks: bytes, kept: list[str], text: str, ids: str, ends: str) -> Iterator[pa.RecordBatch]:
    """Batches of the columns ``kept``, the tokens of ``text`` and the byte offset after each."""
    cache, _, sizes = _vocabulary(ranks)
    for batch in batches:
        for run in runs(batch.column(text)):
            raw = run.data.tobytes()
            at, rows = pieces(run)
            cuts = [*at.tolist(), len(raw)]
            found = [cache[raw[a:b]] for a, b in zip(cuts, cuts[1:])]
            counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
            tokens = np.frombuffer(b"".join(found), np.int32)
            offsets = np.append(0, np.cumsum(counts))[rows]
            stops = np.append(0, np.cumsum(sizes[tokens]))
            within = stops[1:] - np.repeat(run.starts[:-1], np.diff(offsets))
            part = batch.slice(run.first, run.rows)
            yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [_lists(tokens, offsets), _lists(within, offsets)], names=[*kept, ids, ends])


def _decoded(batches: Iterator[pa.RecordBatch], ranks: bytes, kept: list[str], ids: str, decoded: str) -> Iterator[pa.RecordBatch]:
    """Batches of the columns ``kept`` and the bytes that the tokens in ``ids`` stand for."""
    _, tokens, _ = _vocabulary(ranks)
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            texts = [b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in part.column(ids)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.binary())], names=[*kept, decoded])


def encode(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", ends: str = "ends") -> DataFrame:
    """Add ``ids``, the tokens of each whole text, and ``ends``, the byte offset in the text after each token.

    A null or empty text has no tokens. Special tokens are not recognised: their
    strings are ordinary text. Existing columns named like the new ones are replaced.
    """
    kept = [c for c in df.columns if c not in (ids, ends)]
    shared = df.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, whose size does not grow with the data
    schema = df.select(*kept).schema.add(ids, ArrayType(IntegerType())).add(ends, ArrayType(IntegerType()))
    return df.select(*kept).mapInArrow(lambda batches: _encoded(batches, shared.value, kept, text, ids, ends), schema)


def decode(df: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the bytes that the tokens in ``ids`` stand for; null ids give empty bytes."""
    kept = [c for c in df.columns if c != decoded]
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    return df.select(*kept).mapInArrow(lambda batches: _decoded(batches, shared.value, kept, ids, decoded), df.select(*kept).schema.add(decoded, "binary"))


def tokenized(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Replace ``text`` by its tokens ``ids``, their number, and digests of the ids and of the text decoded from them.

    Texts are encoded and decoded in one pass, so a task needs one Python worker.
    Existing columns named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "ids", "ends", "decoded", "n_tokens", "ids_sha256", "decoded_sha256")]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoded(batches, shared.value, kept, "text", "ids", "ends")
        return _decoded(encoded, shared.value, [*kept, "ids"], "ids", "decoded")

    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("decoded", "binary")
    return docs.select(*kept, "text").mapInArrow(both, schema).select(
        *kept, "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
