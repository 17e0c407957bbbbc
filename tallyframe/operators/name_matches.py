"""Names that are probably one person, written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _places(name: str, fewer: int = 0) -> Column:
    """Positions in a name, from 1, but for the last ``fewer``."""
    count = F.length(name) - fewer
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _cut(name: str, place: Column, count: int = 1, between: Column | None = None) -> Column:
    """A name without ``count`` characters from ``place`` on, ``between`` in their stead."""
    head, tail = F.substring(name, F.lit(1), place - 1), F.substring(name, place + count, F.length(name))
    return F.concat(head, tail) if between is None else F.concat(head, between, tail)


def one_slip_apart(names: DataFrame) -> DataFrame:
    """``(a, b)``: pairs of different ``names(name)`` that one typing slip turns into each other, in both orders.

    A slip inserts, leaves out or replaces one character, or swaps two neighbours. Every
    name is filed under each form a slip can give it, so only true pairs meet.
    """
    a, b = names.select(F.col("name").alias("a")), names.select(F.col("name").alias("b"))
    holes = lambda df, c: df.select(c, F.explode(F.transform(_places(c), lambda i: F.struct(i.alias("place"), _cut(c, i).alias("rest")))).alias("hole"))
    replaced = holes(a, "a").join(holes(b, "b"), "hole").where("a <> b").select("a", "b")
    shorter = a.select("a", F.explode(F.transform(_places("a"), lambda i: _cut("a", i))).alias("b")).join(b, "b").select("a", "b")
    turned = lambda i: _cut("a", i, 2, F.reverse(F.substring("a", i, F.lit(2))))
    swapped = a.select("a", F.explode(F.transform(_places("a", 1), turned)).alias("b")).join(b, "b").where("a <> b").select("a", "b")
    return replaced.union(shorter).union(shorter.select(F.col("b").alias("a"), F.col("a").alias("b"))).union(swapped).distinct()


def visitor_name_matches(visits: DataFrame) -> DataFrame:
    """``(visitor_a, visitor_b, visits_a, visits_b)``: visitors whose names differ by letter case, a middle name left out or one slip.

    ``visits`` holds one row per visit: ``visitor``, ``name`` (last and first name) and
    ``middle``. Middle names have to be equal unless one is empty. Matches are not chained.
    """
    written = visits.groupBy("visitor", F.upper("name").alias("name"), F.upper("middle").alias("middle")).agg(F.count("*").alias("visits"))
    names = written.select("name").distinct()
    pairs = one_slip_apart(names).union(names.select(F.col("name").alias("a"), F.col("name").alias("b")))
    side = lambda s: written.select(F.col("name").alias(s), F.col("middle").alias(f"middle_{s}"), F.col("visitor").alias(f"visitor_{s}"))
    met = pairs.join(side("a"), "a").join(side("b"), "b").where("visitor_a < visitor_b AND (middle_a = middle_b OR middle_a = '' OR middle_b = '')")
    totals = written.groupBy("visitor").agg(F.sum("visits").alias("visits"))
    total = lambda s: totals.select(F.col("visitor").alias(f"visitor_{s}"), F.col("visits").alias(f"visits_{s}"))
    found = met.select("visitor_a", "visitor_b").distinct()
    return found.join(total("a"), "visitor_a").join(total("b"), "visitor_b").select("visitor_a", "visitor_b", "visits_a", "visits_b")
