"""Visitor-log rankings and counts.

A visit is one record: ``visitor`` is "LAST, FIRST, MID" and ``visitee`` is
"last, first", with empty parts keeping their separator ("DOE, JO, "). Names
compare exactly. Every count is a hash aggregate with a map-side partial step,
so a very frequent visitor collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import trim_control

from tallyframe.sources.visitor_log import (
    NAME_COLUMNS,
    VISITEE_PARTS,
    VISITOR_PARTS,
    clean_names,
    drop_header_rows,
)

SEPARATOR = ", "
TOP_K = 10


def without_headers(records: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every record that is not a repeated header row.

    A header row needs every cell equal to its column name, so a record whose
    first name column differs cannot be one. Those records are read for
    ``columns`` only; the full-width header test (which reads every
    column, free text included) runs only on records whose first column is its
    own name, a filter the Parquet reader uses to skip row groups.
    """
    first = NAME_COLUMNS[0]
    plain = records.where(~F.col(first).eqNullSafe(F.lit(first)))
    maybe_header = drop_header_rows(records.where(F.col(first) == F.lit(first)))
    return plain.select(*columns).unionByName(maybe_header.select(*columns))


def to_visits(records: DataFrame) -> DataFrame:
    """``(visitor, visitee)`` for every record that is not a repeated header row."""
    return names_to_visits(clean_names(without_headers(records, *NAME_COLUMNS)))


def names_to_visits(names: DataFrame) -> DataFrame:
    """``(visitor, visitee)`` from the five cleaned name columns."""
    return names.select(
        F.concat_ws(SEPARATOR, *VISITOR_PARTS).alias("visitor"),
        F.concat_ws(SEPARATOR, *VISITEE_PARTS).alias("visitee"),
    )


def count_by(visits: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, visits)``: the number of visits per distinct key."""
    return visits.groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"))


def visitor_counts(visits: DataFrame) -> DataFrame:
    return count_by(visits, "visitor")


def visitee_counts(visits: DataFrame) -> DataFrame:
    return count_by(visits, "visitee")


def pair_counts(visits: DataFrame) -> DataFrame:
    return count_by(visits, "visitor", "visitee")


def top_by_visits(counts: DataFrame, keys: list[str], k: int = TOP_K) -> DataFrame:
    """The ``k`` groups with most visits, ties by key ascending, with ``rank`` from 1.

    ``orderBy`` next to ``limit`` plans as a per-task top-k merged on one task
    (``TakeOrderedAndProject``); only ``k`` rows per task move. The rank is
    numbered over those ``k`` rows alone.
    """
    order = [F.col("visits").desc(), *[F.col(c).asc() for c in keys]]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *keys, "visits"
    )


def top_visitors(visits: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_by_visits(visitor_counts(visits), ["visitor"], k)


def top_visitees(visits: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_by_visits(visitee_counts(visits), ["visitee"], k)


def top_pairs(visits: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_by_visits(pair_counts(visits), ["visitor", "visitee"], k)


def distinct_visitor_count(visits: DataFrame) -> DataFrame:
    """One row: distinct ``visitors``, ``visitees`` and ``pairs``.

    The pair table is built first (one partially aggregated shuffle); the
    three distinct counts are then taken over pairs, not over raw visits.
    """
    pairs = visits.select("visitor", "visitee").distinct()
    return pairs.agg(
        F.count_distinct("visitor").alias("visitors"),
        F.count_distinct("visitee").alias("visitees"),
        F.count(F.lit(1)).alias("pairs"),
    )


def visitors_per_visitee(visits: DataFrame) -> DataFrame:
    """``(visitee, visits, visitors)``: visits and distinct visitors per visitee.

    Visits are first counted per (visitee, visitor) pair, which spreads a hot
    visitee over many tasks; the per-visitee step then adds pre-summed rows.
    """
    pairs = visits.groupBy("visitee", "visitor").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("visitee").agg(
        F.sum("n").alias("visits"), F.count(F.lit(1)).alias("visitors")
    )


def approx_distinct_visitors(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimates of distinct visitors and visitees.

    One pass with a fixed-size sketch per task; ``rsd`` is the relative
    standard deviation (1% keeps results well inside 5%).
    """
    return visits.agg(
        F.approx_count_distinct("visitor", rsd).cast("double").alias("visitors_estimate"),
        F.approx_count_distinct("visitee", rsd).cast("double").alias("visitees_estimate"),
    )


def approx_top_visitees(visits: DataFrame, k: int = TOP_K, max_items_tracked: int = 10_000) -> DataFrame:
    """The ``k`` most visited people from one pass of a frequent-items sketch.

    Each task keeps a bounded sketch of at most ``max_items_tracked`` counters
    and the sketches merge; counts are exact until a task sees more distinct
    visitees than that, and the error stays bounded by the sketch size after.
    """
    top = visits.agg(
        F.expr(f"approx_top_k(visitee, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return top.select(F.inline("top")).select(
        F.col("item").alias("visitee"), F.col("count").cast("double").alias("visits_estimate")
    )


# Members of an appointment that one task pairs with each other.
PAIRING_BLOCK = 1_000


def co_visitors(attendance: DataFrame, block: int = PAIRING_BLOCK) -> DataFrame:
    """``(visitor_a, visitor_b, appointments)``: visitors who share two appointments or more, a before b.

    ``attendance`` holds ``appointment`` and ``visitor``; repeated rows count once.

    Take the appointments in order of size. The smallest one that a pair shares
    is not the last of either visitor, since they share a later one. So nobody
    is paired with others at the largest of their appointments, and a reception
    of thousands, the largest for nearly all its guests, makes hardly any
    pairs. Where a large appointment remains, its members are dealt into blocks,
    and each pairing of blocks can go to another task.

    Each pair met in this way is counted once per such appointment. It can share no
    others but the largest of either visitor, and these two are looked up. So a
    guest of thousands of appointments is not compared at all of them with everyone met.
    """
    once = attendance.select("appointment", "visitor").distinct()
    often = once.groupBy("visitor").agg(F.count("*").alias("visits")).where("visits > 1").select("visitor")
    regular = once.join(often, "visitor")
    sizes = regular.groupBy("appointment").agg(F.count("*").alias("size")).where("size > 1")
    sized = regular.join(sizes, "appointment")
    largest = sized.groupBy("visitor").agg(F.max(F.struct("size", "appointment")).alias("largest"))
    smaller = sized.join(largest, "visitor").where(F.struct("size", "appointment") < F.col("largest"))
    members = smaller.select("appointment", "visitor", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("visitor"), "blocks").cast("int")
    first = members.select("appointment", F.col("visitor").alias("visitor_a"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    second = members.select("appointment", F.col("visitor").alias("visitor_b"), own.alias("block"))
    met = first.join(second, ["appointment", "block"]).where("visitor_a < visitor_b").groupBy("visitor_a", "visitor_b").agg(F.count("*").alias("met"))
    for side in ("a", "b"):
        met = met.join(largest.select(F.col("visitor").alias(f"visitor_{side}"), F.col("largest.appointment").alias(f"largest_{side}")), f"visitor_{side}")
    for side, other in (("a", "b"), ("b", "a")):
        guests = sized.select(F.col("visitor").alias(f"visitor_{other}"), F.col("appointment").alias(f"largest_{side}"), F.lit(1).alias(f"at_{side}"))
        met = met.join(guests, [f"visitor_{other}", f"largest_{side}"], "left")
    at_b = F.when(F.col("largest_a") != F.col("largest_b"), F.col("at_b"))
    shared = F.col("met") + F.coalesce("at_a", F.lit(0)) + F.coalesce(at_b, F.lit(0))
    return met.select("visitor_a", "visitor_b", shared.alias("appointments")).where("appointments > 1")


def visitor_daily_counts(records: DataFrame) -> DataFrame:
    """``(day, visits)`` by ``APPT_START_DATE``, written ``M/D/YYYY H:MM``; any other text has day NULL."""
    text = trim_control("APPT_START_DATE")
    valid = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]$")
    day = F.when(valid, F.try_to_date(F.substring_index(text, " ", 1), "M/d/yyyy"))
    return records.groupBy(day.alias("day")).agg(F.count("*").alias("visits"))
