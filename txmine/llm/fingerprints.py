"""Fingerprints of documents that add up over their paragraphs.

A paragraph (a line, or a sentence of it, without the line feed or space after
it) hashes to a vector of 120 bits; empty lines are no paragraphs. A
document's fingerprint is the sum of its paragraphs' vectors, each entry modulo
2^20. So the order of paragraphs does not matter, documents with the same
paragraphs have the same fingerprint, and a paragraph can be added or taken out
without reading the rest. As entries are counts, two fingerprints also tell how
many paragraphs their documents share.

Three entries are kept in one bigint, so a fingerprint has 40 of them. All
steps are column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARAGRAPH_END = r"\r?\n|(?<=[.!?]) "
_ENTRY_BITS, _ENTRY = 20, (1 << 20) - 1
_BITS = 1 | 1 << 20 | 1 << 40
_ALL = (1 << 60) - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sum_of(hashes: Column) -> Column:
    def entry(k: Column) -> Column:
        def add(total: Column, h: Column) -> Column:
            return (total + F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(_BITS))).bitwiseAND(F.lit(_ALL))

        return F.aggregate(hashes, F.lit(0).cast("long"), add)

    return F.transform(F.array(*map(F.lit, range(_ENTRY_BITS))), entry)


def _paragraphs(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _PARAGRAPH_END, -1), "")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text. A null text counts as empty, and an empty
    text has no paragraphs."""
    paragraphs = _paragraphs(text)
    halves = F.struct(*(F.transform(paragraphs, lambda p: F.xxhash64(p, F.lit(seed))).alias(f"h{seed}") for seed in (1, 2)))
    return _once(halves, lambda h: F.concat(_sum_of(h["h1"]), _sum_of(h["h2"])))


def added(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(_ALL)))


def taken_out(a: Column, b: Column) -> Column:
    """The fingerprint of what is left of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(_ALL)))


def as_text(a: Column) -> Column:
    """Hexadecimal, entries joined by dots."""
    return F.array_join(F.transform(a, F.hex), ".")


def _balances(a: Column, paragraphs: Column) -> Column:
    """For each of the 120 entries, the paragraphs with that bit less those
    without it."""

    def entries(x: Column) -> Column:
        return F.array(*(F.shiftright(x, s).bitwiseAND(F.lit(_ENTRY)).cast("double") for s in (0, 20, 40)))

    both = F.struct(F.flatten(F.transform(a, entries)).alias("counts"), paragraphs.alias("n"))
    return _once(both, lambda v: F.transform(v["counts"], lambda c: 2 * c - v["n"]))


def likeness(a: Column, b: Column, paragraphs_a: Column, paragraphs_b: Column) -> Column:
    """From 0 (nothing in common) to 1 (the same paragraphs), estimated with an
    error of about 0.1. The last two are the documents' paragraph counts."""

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    def cosine(v: Column) -> Column:
        scale = F.sqrt(product(v["a"], v["a"]) * product(v["b"], v["b"]))
        return F.coalesce(product(v["a"], v["b"]) / F.when(scale > 0, scale), F.lit(0.0))

    both = F.struct(_balances(a, paragraphs_a).alias("a"), _balances(b, paragraphs_b).alias("b"))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), _once(both, cosine))))


def paragraph_count(text: Column) -> Column:
    return F.size(_paragraphs(text)).cast("double")
