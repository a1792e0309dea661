"""Personal data in fixed forms, against a plain search of every text."""

from __future__ import annotations

import hashlib
import re

from scour.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def holds(kind, found):
    """Whether a match is a value of its kind."""
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    spans = [(m.start(), i, m.end(), kind) for i, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text or "") if holds(kind, m[0])]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
    return [sum(s[3] == kind for s in spans) for kind in FORMS], hashlib.sha256(listed.encode()).hexdigest()


def test_fixed_forms_equal_a_plain_search(spark, sf0001):
    # Made-up addresses and numbers, valid and not, next to the texts of the table.
    odd = [None, "", "a@b.c, a@b, 𝒳x@y.example. é@b.org", "1.2.3.4 1.2.3.256 1.2.3.4.5.6.7.8 0001.2.3.4", "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 1111 1111",
           "+49 (30) 123-4567 +1 2 +4930123456789012345", "x" * 50_000 + " a@b.example 4111111111111111", "a@b.example\n" * 300]
    made = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(odd)], "doc_id long, text string")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").union(made)
    want = {r.doc_id: plain(r.text) for r in docs.collect()}
    got = {r.doc_id: ([r.n_email, r.n_ip, r.n_card, r.n_phone], r.base_sha256) for r in personal_data.entity_digests(docs).collect()}
    assert any(sum(counts) for counts, _ in want.values())
    assert got == want
