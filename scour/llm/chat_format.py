"""Chat formatting: records of any known layout become canonical turns, and turns a template with a loss mask.

The nested field paths of a record, as far as any layout uses them, are hashed. This
fingerprint selects a declared mapping from the record's fields to turns. The template marks
turns by control strings; such strings inside texts are escaped and can be restored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of common chat templates, as a Java pattern: first character, then the rest.
CONTROL = r"(<)(?=\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|<SYS>>|</SYS>>)|(\[)(?=/?INST\])"
TURNS = "array<struct<role:string,text:string>>"


#: Records may hold longer strings than JSON parsers allow by default.
LONG_STRINGS = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are.

    Either ``turns`` names an array with a ``role`` and a ``text`` field, or ``fields``
    pairs roles with fields in the order of the turns. ``roles`` renames roles.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """The field paths that the layout needs."""
        return [self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"] if self.turns else [at for _, at in self.fields]


LAYOUTS = [
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value", roles={"human": "user", "gpt": "assistant"}),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
]


def fingerprint(paths: Column) -> Column:
    """A hash of field paths, whatever their order."""
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"))


def _turns(layout: Layout) -> Column:
    """The turns of a record whose top-level fields are in ``fields`` and whose arrays of turns are in columns of their name."""
    empty = lambda c: F.coalesce(c, F.lit(""))
    if layout.fields:
        return F.array(*(F.struct(F.lit(role).alias("role"), empty(F.col("fields")[at]).alias("text")) for role, at in layout.fields))

    def turn(item: Column) -> Column:
        role = named = empty(item[layout.role])
        for other, name in layout.roles.items():
            named = F.when(role == other, name).otherwise(named)
        return F.struct(named.alias("role"), empty(item[layout.text]).alias("text"))

    return F.transform(f"_{layout.turns}", turn)


def canonical_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """``conv_id, turns`` from ``conv_id`` and JSON texts in ``record``; ``turns`` is null where no layout fits.

    A layout fits a record that has all of its paths and none that only other layouts
    use; further fields do no harm. An array without turns gives none. A null role or text
    counts as empty. Texts may be of any length that a row can hold.
    """
    arrays = sorted({layout.turns for layout in layouts if layout.turns})
    known = F.array(*(F.lit(path) for path in sorted({path for layout in layouts for path in layout.paths()})))
    parsed = records.select("conv_id", F.from_json("record", "map<string,string>", LONG_STRINGS).alias("fields"))
    parsed = parsed.select("*", *(F.from_json(F.col("fields")[name], "array<map<string,string>>", LONG_STRINGS).alias(f"_{name}") for name in arrays))

    def below(name: str) -> Column:
        """Paths of the fields of an array's objects."""
        keys = F.flatten(F.transform(F.filter(f"_{name}", lambda item: item.isNotNull()), F.map_keys))
        return F.coalesce(F.transform(keys, lambda key: F.concat(F.lit(f"{name}[]."), key)), F.array().cast("array<string>"))

    paths = F.concat(F.map_keys("fields"), *map(below, arrays))
    prints = parsed.select("*", fingerprint(F.array_intersect(paths, known)).alias("layout"))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        fits = F.col("layout") == fingerprint(F.array(*map(F.lit, layout.paths())))
        if layout.turns:
            fits |= (F.col("layout") == fingerprint(F.array(F.lit(layout.turns)))) & (F.size(f"_{layout.turns}") == 0)
        turns = F.when(fits, _turns(layout)).otherwise(turns)
    return prints.select("conv_id", turns.alias("turns"))


def escaped(text: Column) -> Column:
    """Double every backslash, then put one after the first character of each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1$2\\")


def unescaped(text: Column) -> Column:
    """The text before :func:`escaped`: of two backslashes one stays, a single one goes."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def formatted(turns: DataFrame, learnt: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans, readable`` from ``conv_id, turns``.

    ``loss_spans`` has start and end, in code points of ``formatted``, of the texts
    by ``learnt``, on which a model is trained. No turns give an empty text; null ones, from
    a record that fits no layout, do too and are not ``readable``.
    """
    heads = F.transform("turns", lambda t: F.struct(t.role.alias("role"), F.concat(F.lit(START), escaped(t.role), F.lit(MIDDLE)).alias("head"), escaped(t.text).alias("body")))
    marked = turns.select("conv_id", F.col("turns").isNotNull().alias("readable"),
                          F.coalesce(heads, F.array().cast("array<struct<role:string,head:string,body:string>>")).alias("parts"))

    def step(state: Column, part: Column) -> Column:
        start = state.at + F.length(part.head)
        end = start + F.length(part.body)
        spans = F.when(part.role == learnt, F.array_append(state.spans, F.struct(start.alias("start"), end.alias("end")))).otherwise(state.spans)
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return marked.select("conv_id", F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.body, F.lit(END))), "").alias("formatted"),
                         F.aggregate("parts", none, step, lambda s: s.spans).alias("loss_spans"), "readable")


def read_back(chats: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars, readable`` recovered from formatted texts alone and their loss spans."""
    pattern = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>"
    role, text = (F.regexp_extract_all("formatted", F.lit(pattern), F.lit(i)) for i in (1, 2))
    turns = F.zip_with(role, text, lambda r, t: F.struct(unescaped(r).alias("role"), unescaped(t).alias("text")))
    loss = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s.start + 1, s.end - s.start)))
    return chats.select("conv_id", turns.alias("turns"), F.array_join(loss, "").alias("loss_text"), F.length("formatted").cast("long").alias("formatted_chars"), "readable")


def chat_digests(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Format all records and describe what reading the result back gives: turns and loss text, counted and hashed.

    Records that fit no layout have no turns, and false in ``readable``.
    """
    back = read_back(formatted(canonical_turns(records, layouts)))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), "formatted_chars", "readable")
