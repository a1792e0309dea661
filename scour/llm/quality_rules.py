"""Quality rules whose thresholds follow the data: quantile sketches per language and source replace fixed cutoffs.

Every text is measured once. Mergeable KLL sketches of the measures, reduced in
each task before the shuffle, give a fence for each (language, source) group; a
document beyond a fence of its own group is rejected. Groups too small to speak
for themselves use the merged sketches of their language.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.llm.staging import stage

#: Java patterns: a run of ASCII white space, and the symbols that count as noise.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Shares that sketches are kept of, and the least spread (in the share's own unit) taken for a group.
SHARES = {"symbol_share": 0.02, "upper_share": 0.05, "duplicate_line_share": 0.1, "repeated_word_share": 0.1}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it, also within lambdas."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words within 3-word windows that occur at least twice in the text.

    Most texts repeat no window, which a count of distinct window hashes shows. In
    others, sorting (hash, position) brings equal windows together, and each window
    found adds the words between its start and the start of the next one, three at most.
    """
    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = lambda ps: F.filter(ps, lambda p, i: (p.h == F.get(ps, i - 1).h) | (p.h == F.get(ps, i + 1).h))
        found = F.sort_array(F.transform(let(pairs, lambda ps: F.transform(equal(F.coalesce(ps, F.array())), lambda p: p.i)), lambda i: i))
        none = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(found, none, lambda a, i: F.struct(i.alias("last"), (a.n + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a.n)

    windows = lambda ws: F.transform(F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))
    return let(let(words, windows), lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("long")).otherwise(covered(hs)))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of every whole text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    worded = docs.select("doc_id", "lang", "source", F.array_remove(F.split(text, SPACES), "").alias("words"),
                         F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                         F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
                         let(lines, lambda ls: F.struct(F.size(ls).cast("long").alias("n"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("dup"))).alias("lines"))
    return worded.select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
                         F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                         F.col("lines.dup").alias("n_dup_lines"), _repeated_words(F.col("words")).alias("n_repeat_words"),
                         "n_upper", F.col("lines.n").alias("n_lines"))


def fences(shares: DataFrame, reach: float = 3.0, least_rows: int = 200) -> DataFrame:
    """``lang, source`` and the highest share of each kind that a document of the group may have.

    A fence lies ``reach`` times the distance between the quartiles above the upper
    one. Groups below ``least_rows`` documents take the merged sketches of their language.
    """
    own = stage(shares.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(s).alias(s) for s in SHARES)), "sketches")
    whole = own.groupBy("lang").agg(*(F.kll_merge_agg_double(s).alias(f"all_{s}") for s in SHARES))

    def fence(name: str, spread: float) -> Column:
        sketch = F.when(F.col("n") >= least_rows, F.col(name)).otherwise(F.col(f"all_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + reach * F.greatest(high - low, F.lit(spread))).alias(f"most_{name}")

    return own.join(whole, "lang").select("lang", "source", *(fence(s, spread) for s, spread in SHARES.items()))


def judge(docs: DataFrame, reach: float = 3.0, least_rows: int = 200) -> DataFrame:
    """Per document the counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated windows.
    ``kept``: neither that nor beyond a fence of the document's language and source.
    Null languages and sources form groups of their own; repeated rows are judged alike.
    """
    share = lambda n, of: F.coalesce(F.col(n) / F.nullif(F.col(of), F.lit(0)), F.lit(0.0))
    measured = stage(measures(docs).fillna("", ["lang", "source"]), "measures")
    shares = measured.select("*", share("n_symbols", "word_chars").alias("symbol_share"), share("n_upper", "word_chars").alias("upper_share"),
                             share("n_dup_lines", "n_lines").alias("duplicate_line_share"), share("n_repeat_words", "n_words").alias("repeated_word_share"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for s in SHARES:
        within &= F.col(s) <= F.col(f"most_{s}")
    return (shares.join(fences(shares, reach, least_rows), ["lang", "source"])
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & within).alias("kept"), *SHARES))
