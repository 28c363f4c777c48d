"""Places of regular-expression matches, in code points, with Spark functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256  # elements of an array that are totalled together
PIECE = 1024  # characters of a text that are kept together


def matches(text: Column, pattern: Column) -> Column:
    """The strings that ``pattern`` matches in ``text``, leftmost first and without overlap."""
    return F.regexp_extract_all(text, pattern, F.lit(0))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``values``, all up to it combined, from 0.

    Growing an array copies it, so totals grow in blocks: the first ones of
    whole blocks, then those inside each block.
    """
    def grow(numbers: Column, first: Column) -> Column:
        return F.aggregate(numbers, F.array(first), lambda out, n: F.concat(
            out, F.array(combine(F.element_at(out, -1), n))))

    def in_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda i: F.slice(numbers, i, BLOCK))

    def joined(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), combine))
        firsts = F.slice(grow(whole, F.lit(0)), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, firsts, lambda b, first: F.slice(grow(b, first), F.lit(2), F.size(b))))

    return bound(values, lambda numbers: bound(in_blocks(numbers), joined))


def places(text: Column, pattern: Column, found: Column) -> Column:
    """For each match in ``found``: ``start``, ``end`` and ``match``."""
    def placed(between: Column) -> Column:
        sizes = F.zip_with(found, between, lambda m, b: F.coalesce(F.length(m), F.lit(0)) + F.length(b))
        return bound(running(sizes, lambda a, b: a + b), lambda ends: F.transform(found, lambda m, i: F.struct(
            (ends[i] - F.length(m)).alias("start"), ends[i].alias("end"), m.alias("match"))))

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return F.when(F.size(found) > 0, bound(F.split(text, pattern, -1), placed)).otherwise(none)


def pieces(text: Column) -> Column:
    """``text`` in pieces of PIECE characters, for ``around``."""
    return matches(text, F.lit(f"(?s).{{1,{PIECE}}}+"))


def around(cut: Column, place: Column, reach: int) -> Column:
    """Up to ``reach`` characters, at most PIECE, on either side of a place in a text cut into ``pieces``.

    Counting characters from the start of a long text for each of its places would take the square of its length.
    """
    def part(first: Column, size: Column) -> Column:
        i = F.floor(first / PIECE).cast("int")
        return F.substring(F.array_join(F.slice(cut, i + 1, F.lit(2)), ""), first - i * PIECE + 1, size)

    first = F.greatest(place["start"] - reach, F.lit(0))
    return F.concat_ws(" ", part(first, place["start"] - first), part(place["end"], F.lit(reach)))


def shared(marks: Column, placed: Column, gap: int) -> Column:
    """For each place, whether it or another of its list has a mark; places up to ``gap`` characters apart are one list."""
    def reached(marked: Column, apart: Column) -> Column:
        # Odd at a mark, even at a gap without one; the latest of them decides.
        codes = bound(apart, lambda gaps: F.transform(
            marked, lambda m, i: F.when(m, 2 * i + 3).when(gaps[i], 2 * i + 2).otherwise(0)))
        return F.transform(running(codes, lambda a, b: F.greatest(a, b)), lambda code: code % 2 == 1)

    def both_ways(marked: Column, apart: Column) -> Column:
        after = F.concat(F.slice(apart, F.lit(2), F.size(apart)), F.array(F.lit(False)))
        back = F.reverse(reached(F.reverse(marked), F.reverse(after)))
        return F.zip_with(reached(marked, apart), back, lambda a, b: a | b)

    apart = F.transform(placed, lambda p, i: (i > 0) & (p["start"] - placed[F.greatest(i - 1, F.lit(0))]["end"] > gap))
    return F.when(F.exists(marks, lambda m: m), bound(marks, lambda m: bound(apart, lambda a: both_ways(m, a)))).otherwise(marks)
