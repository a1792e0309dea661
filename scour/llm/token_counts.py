"""Token counts by byte-level BPE, without building the tokens of any text.

The pre-tokens of many texts are held together as one ragged array of symbols. Each round
finds the pair of lowest rank in every pre-token and joins all its occurrences at once;
pre-tokens without a known pair leave the array. What survives is counted, once for each
distinct pre-token of a run of texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.llm.byte_bpe import pieces
from scour.llm.text_arrays import Run, runs

#: Bytes and rows of a run. Large runs repeat more pre-tokens, small ones take less memory.
RUN_BYTES, RUN_ROWS = 1 << 22, 4096
#: Rank of a pair that is never joined.
NEVER = np.int32(2**31 - 1)


def byte_characters() -> str:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes with a visible Latin-1 character keep it; the others take the code points from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


@dataclass
class ByteLevelVocabulary:
    """A byte-level BPE vocabulary as arrays."""

    size: int  # above every id
    first: np.ndarray  # id of each byte
    pairs: np.ndarray  # left * size + right of all pairs, sorted
    rank: np.ndarray  # of each pair
    joined: np.ndarray  # id that each rank gives
    special: dict[bytes, int]  # strings that are tokens wherever they stand
    tokens: list[bytes]  # bytes of each id

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or ``NEVER``."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.rank[at], NEVER)


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> ByteLevelVocabulary:
    """The vocabulary in a tokenizer file (JSON). A tokenizer that works in another way fails here."""
    file = json.loads(content)
    model, before = file["model"], file["pre_tokenizer"] or {}
    usual = {"type": "BPE", "dropout": None, "continuing_subword_prefix": None, "end_of_word_suffix": None, "ignore_merges": False}
    odd = [k for k, v in usual.items() if (model.get(k) or None) != (v or None)]
    odd += ["normalizer"] if file["normalizer"] else []
    odd += ["pre_tokenizer"] if (before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True)) != ("ByteLevel", False, True) else []
    odd += ["added_tokens"] if any(t[k] for t in file["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")) else []
    if odd:
        raise ValueError(f"not a plain byte-level BPE tokenizer: {', '.join(odd)}")
    vocab, shown = model["vocab"], byte_characters()
    special = {t["content"].encode(): t["id"] for t in file["added_tokens"]}
    size = 1 + max([*vocab.values(), *special.values()])
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    pairs = np.array([vocab[a] * size + vocab[b] for a, b in merges] or [-1], np.int64)
    order = np.argsort(pairs)
    tokens = [b""] * size
    value = {ord(c): b for b, c in enumerate(shown)}
    for token, i in vocab.items():
        tokens[i] = bytes(value[ord(c)] for c in token)
    for token, i in special.items():
        tokens[i] = token
    return ByteLevelVocabulary(size, np.array([vocab[c] for c in shown], np.int32), pairs[order], order.astype(np.int32),
                               np.array([vocab[a + b] for a, b in merges] or [0], np.int32), special, tokens)


def merged(vocab: ByteLevelVocabulary, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of byte sequences that are not empty, and where each sequence begins among them (one more entry).

    ``starts`` (one entry more than sequences) delimits them in ``data``. In a round, each
    sequence joins all occurrences of its pair of lowest rank, from the left where they
    overlap. A later join never has a lower rank, so this is the order of single joins.
    """
    symbol, place = vocab.first[data], np.arange(len(data))
    size, whole = np.diff(starts), np.arange(len(starts) - 1)
    kept, done = np.zeros(len(data), bool), np.zeros(len(data), np.int32)
    last = np.cumsum(size) - 1
    rank = vocab.ranks(symbol, np.append(symbol[1:], 0)) if len(symbol) else np.zeros(0, np.int32)
    rank[last] = NEVER
    while len(size):
        least = np.minimum.reduceat(rank, np.append(0, last[:-1] + 1))
        over = least == NEVER
        if over.any():
            out = np.repeat(over, size)
            kept[place[out]], done[place[out]] = True, symbol[out]
            symbol, place, rank = symbol[~out], place[~out], rank[~out]
            size, whole, least = size[~over], whole[~over], least[~over]
            if not len(size):
                break
        hit = np.flatnonzero(rank == np.repeat(least, size))
        # Of pairs that overlap (a symbol with its like), every second one is joined.
        run = np.maximum.accumulate(np.where(np.append(True, np.diff(hit) > 1), np.arange(len(hit)), 0))
        hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
        symbol[hit] = vocab.joined[rank[hit]]
        stays = np.ones(len(symbol), bool)
        stays[hit + 1] = False
        rank[hit] = rank[hit + 1]  # NEVER at the end of a sequence, else found anew below
        row = np.searchsorted(np.cumsum(size), hit, "right")
        size = size - np.bincount(row, minlength=len(size))
        symbol, place, rank = symbol[stays], place[stays], rank[stays]
        last = np.cumsum(size) - 1
        new = hit - np.arange(len(hit))
        new = np.concatenate([new, new[new > 0] - 1])
        ends = np.zeros(len(symbol), bool)
        ends[last] = True
        new = new[~ends[new]]
        rank[new] = vocab.ranks(symbol[new], symbol[new + 1])
    return done[kept], np.append(0, np.cumsum(kept))[starts]


def sections(run: Run, special: list[bytes]) -> tuple[Run, np.ndarray]:
    """The run cut at special strings, as rows of their own, and which rows these are."""
    raw = run.data.tobytes()
    pattern = re.compile(b"|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)))
    cuts = []
    if special and pattern.search(raw):
        for a, b in zip(run.starts.tolist(), run.starts[1:].tolist()):
            cuts += [m.span() for m in pattern.finditer(raw, a, b)]
    spans = np.array(cuts, np.int64).reshape(-1, 2)
    starts = np.sort(np.concatenate([run.starts, spans.ravel()]))
    found = np.zeros(len(starts) - 1, bool)
    found[np.searchsorted(starts, spans[:, 0], "right") - 1] = True
    return Run(run.first, len(starts) - 1, run.data, starts), found


def distinct_pieces(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and limits of all distinct pre-tokens of a run, which one stands at each place, and where these begin."""
    at, _ = pieces(run)
    limits = pa.py_buffer(np.append(at, len(run.data)).astype(np.int64))
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, limits, pa.py_buffer(run.data)]).dictionary_encode()
    starts = np.frombuffer(found.dictionary.buffers()[1], np.int64)[:len(found.dictionary) + 1]
    return np.frombuffer(found.dictionary.buffers()[2] or b"", np.uint8)[:starts[-1]], starts, found.indices.to_numpy(), at


def token_counts(run: Run, vocab: ByteLevelVocabulary) -> np.ndarray:
    """The number of tokens of each row of a run."""
    if not len(run.data):
        return np.zeros(run.rows, np.int64)
    parts, special = sections(run, list(vocab.special))
    data, starts, which, at = distinct_pieces(parts)
    count = np.diff(merged(vocab, data, starts)[1])[which]
    row = np.searchsorted(parts.starts, at, "right") - 1
    count[special[row]] = 0
    total = np.append(0, np.cumsum(count))[np.searchsorted(at, run.starts)]
    return np.diff(total) + np.diff(np.searchsorted(parts.starts[:-1][special], run.starts))


def with_token_counts(df: DataFrame, tokenizer: bytes, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add ``name``, the number of tokens of each whole ``text`` under a tokenizer file (JSON, byte-level BPE).

    Special strings of the tokenizer count as one token wherever they stand in a text; none are
    added at its ends. A null or empty text has no tokens. An existing column ``name`` is replaced.
    """
    kept = [c for c in df.columns if c != name]
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary file, whose size does not grow with the data

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for batch in batches:
            counts = [token_counts(run, vocab) for run in runs(batch.column(text), RUN_BYTES, RUN_ROWS)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]))], names=[*kept, name])

    return df.select(*kept).mapInArrow(counted, df.select(*kept).schema.add(name, "long"))


def token_budgets(docs: DataFrame, tokenizer: bytes, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document: does it fit a context of ``limit`` tokens?"""
    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return with_token_counts(texts, tokenizer).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
