"""Fingerprints of texts by winnowing.

A text's grams are all its runs of ``GRAM`` bytes.  Of every ``WINDOW``
neighbouring grams the one with the smallest hash is marked, the rightmost of
equal ones.  Marks are chosen by what stands around them alone, so two texts
that share a passage of ``GRAM + WINDOW - 1`` bytes share a mark in it, wherever
it stands in either.

Everything is an expression of built-in functions on one row's text.  Long texts
are winnowed in parts that overlap by a window, which changes no mark and keeps
the arrays in between small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 12
WINDOW = 32
PART = 4096
LOW = (1 << 32) - 1


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def window_minima(values: Column, width: int) -> Column:
    """The minimum from each place on over ``width`` values, fewer at the end.

    The minima of twice as many values come from two neighbouring minima, so the
    number of steps grows with the logarithm of the width."""
    known = 1
    while known < width:
        step = min(known, width - known)
        values = let(values, _lesser_of_neighbours(step))
        known += step
    return values


def _lesser_of_neighbours(step: int):
    return lambda v: F.zip_with(v, F.slice(v, step + 1, F.greatest(F.size(v), F.lit(1))), lambda a, b: F.least(a, b))


def winnow(text: Column) -> Column:
    """The marks of a text in order, as numbers that hold hash and position.

    A text with fewer bytes than a gram is one gram; one with fewer grams than a
    window is one window.  A null or empty text has no marks."""

    def part(data: Column, grams: Column, start: Column) -> Column:
        count = F.least(grams - start, F.lit(PART + WINDOW - 1))
        # The hash in the upper half, so that the smallest wins; of equal ones the rightmost.
        key = lambda i: F.xxhash64(F.substring(data, i, GRAM)).bitwiseOR(LOW) - i
        keys = F.transform(F.sequence(start + 1, start + count), key)
        return F.array_distinct(F.slice(window_minima(keys, WINDOW), 1, F.greatest(count - WINDOW + 1, F.lit(1))))

    def parts(data: Column) -> Column:
        grams = F.greatest(F.length(data) - GRAM + 1, F.lit(1))
        last = F.greatest(grams - WINDOW, F.lit(0))
        return F.flatten(F.transform(F.sequence(F.lit(0), last, F.lit(PART)), lambda start: part(data, grams, start)))

    marks = F.array_distinct(let(text.cast("binary"), parts))
    return F.when(F.octet_length(text) > 0, marks).otherwise(F.array().cast("array<long>"))


def hashes(marks: Column) -> Column:
    """The hashes of marks, in the order of the text."""
    return F.transform(marks, lambda m: F.shiftright(m, 32).cast("int"))


def positions(marks: Column) -> Column:
    """Where the marked grams start, in bytes."""
    return F.transform(marks, lambda m: (LOW - 1 - m.bitwiseAND(LOW)).cast("int"))


def as_text(hashes: Column) -> Column:
    """Hashes as hexadecimal text, eight digits each."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(LOW)), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of two fingerprints' different hashes that the other has too, from 0 to
    1, which is about the share of text in common; two without any are alike."""
    both, all_ = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(all_ == 0, 1.0).otherwise(2 * both / (all_ + both))
