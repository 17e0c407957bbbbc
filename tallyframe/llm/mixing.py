"""Mixing corpus sources to target weights by Poisson replication.

Every document is repeated a random number of times, drawn from a Poisson
distribution whose mean is its source's target repetition rate, and all copies
are shuffled together. Each draw depends only on the document and a seed, so a
source of any size is mixed without moving its rows together, and a lost task
repeats the same draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import stored

# The distributions of all sources go to every executor while they have this many
# steps at most (16 MB); more are joined by source like any other table.
BROADCAST_STEPS = 2_000_000


def tempered_weights(docs: DataFrame, exponent: float = 0.5, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(source, weight)`` with weights in proportion to each source's size in characters to the power ``exponent``.

    An exponent of 1 keeps the corpus as it is, 0 gives all sources the same weight.
    """
    size = F.sum(F.length(F.coalesce(F.col(text_col), F.lit(""))) + 1.0)
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(size, F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, scale: float, source_col: str, text_col: str) -> DataFrame:
    """``(source, rate)``: how often to repeat each source's documents so that shares of characters match ``weights``."""
    size = F.sum(F.length(F.coalesce(F.col(text_col), F.lit(""))) + 1.0)
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(size.alias("size"))
    wanted = weights.groupBy(F.col("source").alias("wanted")).agg(F.sum("weight").alias("weight")).where("weight > 0")
    met = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted")))
    totals = met.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    first = totals.first()
    if not first["all_size"]:
        return met.select("source", F.lit(0.0).alias("rate"))
    return met.select("source", (F.col("weight") / first["all_weight"] * (scale * first["all_size"]) / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repeat and shuffle ``docs`` so that each source's share of characters meets ``weights(source, weight)``.

    The mixture has about ``scale`` times the characters of the sources it
    draws on. Returns the columns of ``docs`` and ``copy``, counted from 0 for
    each document, in random order; a column of that name in the input is
    replaced. Sources without a positive weight are left out. A null source is
    a source of its own. Rows that are equal share one draw, and so does a
    document whose id is null with others of the same text.
    """
    docs = docs.drop("copy")
    rate = F.col("rate")
    # All but one in 10**12 draws lie within this distance of the mean.
    reach = 8 * F.sqrt(rate) + 20
    least, most = F.greatest(F.floor(rate - reach), F.lit(0)), F.ceil(rate + reach)
    rates = repetition_rates(docs, weights, scale, source_col, text_col).where("rate > 0")
    rates = rates.select(F.col("source").alias("_source"), "rate", least.alias("least"), most.alias("most"))
    # A count's chance is that of the one before times rate / count; the first may have any weight.
    start = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("sum"), F.array(F.lit(1.0)).alias("sums"))

    def add(state: Column, count: Column) -> Column:
        weight = state["weight"] * rate / count
        total = state["sum"] + weight
        return F.struct(weight.alias("weight"), total.alias("sum"), F.concat(state["sums"], F.array(total)).alias("sums"))

    sums = F.aggregate(F.sequence(F.col("least") + 1, F.col("most")), start, add, lambda state: F.transform(state["sums"], lambda s: s / state["sum"]))
    rates = stored(rates.select("_source", F.col("least").alias("_least"), sums.alias("_sums")))
    steps = rates.agg(F.sum(F.size("_sums"))).first()[0] or 0
    if steps <= BROADCAST_STEPS:
        rates = F.broadcast(rates)
    draw = (F.xxhash64(F.lit(seed), id_col, F.when(F.col(id_col).isNull(), F.col(text_col))).bitwiseAND(F.lit((1 << 53) - 1)) + 0.5) / float(1 << 53)
    repeats = F.col("_least") + F.size(F.filter("_sums", lambda below: below < F.col("_draw")))
    return (
        docs.join(rates, F.col(source_col).eqNullSafe(F.col("_source")))
        .withColumn("_draw", draw)
        .withColumn("_repeats", repeats)
        .where("_repeats > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_repeats") - 1)))
        .orderBy(F.xxhash64(F.lit(seed + 1), id_col, F.when(F.col(id_col).isNull(), F.col(text_col)), "copy"))
        .select(*docs.columns, "copy")
    )
