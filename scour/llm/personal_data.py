"""Personal data: entities of known form, and identifiers that are found by the words around them.

Emails, addresses, card and phone numbers have patterns of their own. Other
identifiers, such as access tokens, have not. Here, seeds of a known form show which
words precede an identifier. Contexts of one to three words and values form a graph, in
which contexts are scored by their values and values by their contexts, in turns. Contexts
with a high score then mark every identifier-like value that follows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.llm.quality_rules import let
from scour.llm.staging import stage

#: Java patterns equal to the plain ones in the comments, but in linear time on long runs and with no deep recursion.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"  # name@host.domain
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"  # four numbers joined by dots
CARD = r"[0-9](?:[\x20-]?[0-9])++"  # digits, single spaces or hyphens between them
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"  # a plus sign and digits with usual separators
KINDS = ["email", "ip", "card", "phone", "secret"]

#: Values that may be identifiers: at least 6 letters, digits, hyphens and underscores, a digit among them.
VALUE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
#: Known forms of access keys and tokens, from which contexts are learnt.
SEEDS = r"^(AKIA[0-9A-Z]{16}|[0-9a-f]{40}|gh[pousr]_[0-9A-Za-z]{36})$"
#: What of the text before a value may be its context: the last word with the signs after it, and up to two pieces before that.
LABEL = r"[\p{L}\p{N}_-]*\p{L}[\p{L}\p{N}_-]*[^\p{L}\p{N}]*$"
CONTEXTS, CONTEXT_CHARS = [f"({before}{LABEL})" for before in ("", r"\S+\s+", r"\S+\s+\S+\s+")], 60

SPAN = "array<struct<start:int,end:int,value:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """``start, end, value`` of all matches from left to right, in code points, the end exclusive.

    The pieces between the matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def placed(found: Column, gaps: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state.at + F.length(F.get(gaps, i))
            end = start + F.length(F.get(found, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"))
            return F.struct(end.alias("at"), F.array_append(state.spans, span).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), none, step, lambda s: s.spans)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, F.array().cast(SPAN))
               .otherwise(let(F.split(text, pattern, -1), lambda gaps: placed(found, gaps))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second one from the right counts double, less 9 if over 9."""
    def counted(d: Column, i: Column) -> Column:
        d = F.coalesce(d.try_cast("int"), F.lit(0))
        return F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), counted), F.lit(0), lambda a, d: a + d) % 10 == 0


def base_spans(text: Column) -> Column:
    """``start, kind, end`` of all emails, addresses, card and phone numbers; a match that fails its check is dropped."""
    holding = lambda sign, pattern: F.when(F.contains(text, F.lit(sign)), _matches(text, pattern)).otherwise(F.array().cast(SPAN))
    in_byte = lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    length = lambda s, low, high: F.length(_digits(s.value)).between(low, high)

    def of_kind(kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(s.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s.end.alias("end")))

    return F.flatten(F.array(of_kind("email", holding("@", EMAIL)),
                             of_kind("ip", F.filter(_matches(text, IP), lambda s: F.forall(F.split(s.value, r"\."), in_byte))),
                             of_kind("card", F.filter(_matches(text, CARD), lambda s: length(s, 12, 19) & _luhn(_digits(s.value)))),
                             of_kind("phone", F.filter(holding("+", PHONE), lambda s: length(s, 9, 15)))))


def _candidates(text: Column) -> Column:
    """``start, end, value, before`` of all values that may be identifiers, with the text before them."""
    def before(s: Column) -> Column:
        return F.substring(text, F.greatest(s.start - CONTEXT_CHARS + 1, F.lit(1)), F.least(s.start, F.lit(CONTEXT_CHARS)))

    return F.transform(_matches(text, VALUE), lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.value.alias("value"), before(s).alias("before")))


def _contexts(before: Column) -> Column:
    """The contexts that a text before a value gives, from short to long; numbers count as one."""
    plain = F.lower(F.regexp_replace(before, "[0-9]+", "0"))
    return F.array_distinct(F.array(*(F.regexp_extract(plain, c, 1) for c in CONTEXTS)))


def learnt_contexts(occurrences: DataFrame, rounds: int = 3, least_values: int = 3, least_score: float = 0.5) -> DataFrame:
    """``context`` of those that mark identifiers, from ``context, value``.

    Seeds have score 1. In each round a context gets the mean score of its distinct
    values, lowered where they are few, and a value the best score of its contexts.
    Contexts with ``least_values`` values and ``least_score`` at the end are returned.
    """
    edges = stage(occurrences.where("context != ''").select("context", "value").distinct().withColumn("seed", F.col("value").rlike(SEEDS)), "contexts")
    scored = edges.select("context", "value", "seed", F.col("seed").cast("double").alias("score"))
    for _ in range(rounds):
        contexts = scored.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("worth"), F.count("*").alias("n"))
        values = edges.join(contexts, "context").groupBy("value").agg(F.max("worth").alias("best"))
        scored = stage(edges.join(values, "value").select("context", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("score")), "scores")
    return (scored.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("worth"), F.count("*").alias("n"))
            .where((F.col("n") >= least_values) & (F.col("worth") >= least_score)).select("context"))


def find(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, base, learnt``: spans of known form, and of identifiers found by their context or form.

    Spans are ``start, kind, end`` in code points, ``kind`` being a place in ``KINDS``.
    A null or empty text has none. Every row gives a row; equal rows have equal spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = stage(docs.select("doc_id", F.xxhash64("doc_id", text).alias("text_hash"), base_spans(text).alias("base"), _candidates(text).alias("values")), "entities")
    each = found.where("size(values) > 0").select("text_hash", F.explode("values").alias("v")).select("text_hash", "v.*")
    each = each.select("text_hash", "start", "end", "value", F.explode(_contexts(F.col("before"))).alias("context"))
    marked = each.join(learnt_contexts(each).withColumn("known", F.lit(True)), "context", "left").where(F.col("known") | F.col("value").rlike(SEEDS))
    learnt = marked.groupBy("text_hash").agg(F.array_sort(F.collect_set(F.struct("start", F.lit(KINDS.index("secret")).alias("kind"), "end"))).alias("learnt"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return found.join(learnt, "text_hash", "left").select("doc_id", "text_hash", F.array_sort("base").alias("base"), F.coalesce("learnt", none).alias("learnt"))


def _written(spans: Column) -> Column:
    name = lambda kind: F.get(F.array(*map(F.lit, KINDS)), kind)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s.kind), s.start, s.end)), ",")


def entity_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of entities of each known form, a digest of their places, and all spans in writing."""
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return find(docs).select("doc_id", *map(count, KINDS[:4]), F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                             _written(F.array_sort(F.concat("base", "learnt"))).alias("spans"), F.size("learnt").cast("long").alias("n_secret"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced by its kind in angle brackets, and ``n_chars`` to match.

    Spans that overlap are replaced together, under the kind of the first. A null text stays null.
    """
    spans = find(docs).select("text_hash", F.array_sort(F.concat("base", "learnt")).alias("spans")).where("size(spans) > 0").dropDuplicates(["text_hash"])
    text = F.coalesce("text", F.lit(""))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        mask = F.concat(F.lit("<"), F.get(F.array(*map(F.lit, KINDS)), s.kind), F.lit(">"))
        before = F.substring(text, state.at + 1, s.start - state.at)
        parts = F.when(s.start >= state.at, F.concat(state.parts, F.array(before, mask))).otherwise(state.parts)
        return F.struct(F.greatest(state.at, s.end).alias("at"), parts.alias("parts"))

    clean = F.aggregate("spans", none, step, lambda s: F.concat(F.array_join(s.parts, ""), F.substring(text, s.at + 1, F.length(text))))
    joined = docs.withColumn("text_hash", F.xxhash64("doc_id", text)).join(spans, "text_hash", "left")
    changed = F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean)
    out = joined.select(*(changed.alias("text") if c == "text" else F.col(c) for c in docs.columns))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
