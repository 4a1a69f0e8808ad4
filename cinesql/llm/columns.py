"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often the body uses it.

    Higher-order functions evaluate their lambda for each element, so an
    expression written inside one is computed again every time; a bound
    variable isn't.
    """
    return F.transform(F.array(value), body)[0]


RUN = 256


def running(values: Column, combine: Callable[[Column, Column], Column], zero: int = 0) -> Column:
    """Each entry of an array of whole numbers combined with all before it, such as running totals.

    Results gather in short arrays first: appending to an array copies it, so
    one that grew with the text would take time with its square.
    """
    none = F.array().cast("array<int>")

    def entry(acc: Column, value: Column) -> Column:
        return let(combine(acc["last"], value), lambda v: F.struct(
            v.alias("last"), F.concat(acc["done"], F.array(v)).alias("done")))

    def part(acc: Column, i: Column) -> Column:
        start = F.struct(acc["last"].alias("last"), none.alias("done"))
        return let(F.aggregate(F.slice(values, i * RUN + 1, F.lit(RUN)), start, entry), lambda p: F.struct(
            p["last"].alias("last"), F.concat(acc["done"], F.array(p["done"])).alias("done")))

    zeroth = F.struct(F.lit(zero).alias("last"), F.array().cast("array<array<int>>").alias("done"))
    parts = F.sequence(F.lit(0), F.floor(F.size(values) / RUN).cast("int"))
    return F.aggregate(parts, zeroth, part, lambda acc: F.flatten(acc["done"]))


def word_hashes(words: Column) -> Column:
    """A 64-bit hash of each word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def rolling_hashes(hashes: Column, k: int, width: int = 1) -> Column:
    """A hash of every run of ``k`` consecutive entries, by start position.

    Runs of 2, 4, 8, ... are hashed from two runs of half the length, so the
    work per position grows with the logarithm of ``k``; ``k`` is a power of
    two. ``hashes`` may already be of runs of ``width``. Arrays shorter than
    ``k`` give an empty array.
    """
    if k < 1 or k & (k - 1):
        raise ValueError("k must be a power of two")
    while width < k:
        hashes = _paired(hashes, width)
        width *= 2
    return hashes


def _paired(hashes: Column, width: int) -> Column:
    """A hash of each entry with the one ``width`` places on."""
    return let(hashes, lambda all_of: F.transform(
        F.slice(all_of, F.lit(1), F.greatest(F.size(all_of) - width, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(all_of, i + width)),
    ))
