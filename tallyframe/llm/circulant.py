"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

A signature needs many random orders of all shingles, and keeps the first
shingle of the document in each. Here two fixed permutations of the 32-bit
numbers make all of them: the first scatters the shingles, the second is read
from one place further on for every coordinate.

Documents that agree in a whole band of coordinates are candidates. In most
bands a document meets copies of one text, so it is first compared only with
the most typical member of each band, the hub. Documents that this leaves in
different groups are then compared with each other.

Around some hubs there are thousands of such documents, too many to compare all
pairs. They are told apart by what they do not share with the hub: if one of two
similar documents is unlike the hub, they have more than half of the other's
differences in common. So only pairs that meet in the rarer half are looked at, and only
those compared that meet there often enough to be similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import saved, stored, text_slices
from tallyframe.llm.components import connected_components
from tallyframe.llm.minhash import shingle_hashes

COORDINATES = 192
# Share of pairs, exactly as similar as asked for, that may fail to meet in any band.
MISSED = 1e-6
SLICE_BYTES = 1 << 20  # shingles of one slice stay in the processor's cache
SKETCH = ("sketch_0", "sketch_1", "sketch_2")  # one bit of every coordinate
PARTNERS_PER_TASK = 500
# Hubs with more entries than this that are unlike them are searched by differences, with the same result.
CROWDED = 20


def ascii_words(texts: pa.Array) -> pa.Array:
    """The words of each text in lower case, for the letters A-Z, split at ASCII white space."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))


def _scattered(values: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    values = values ^ (values >> np.uint32(16))
    values *= np.uint32(first)
    values ^= values >> np.uint32(15)
    values *= np.uint32(second)
    return values


def signatures(hashes: np.ndarray, counts: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` minima per text; ``hashes`` holds the shingles of all texts in a row."""
    out = np.full((len(counts), coordinates), 0xFFFFFFFF, dtype=np.uint32)
    some = np.flatnonzero(counts)
    if len(some):
        starts = (np.cumsum(counts) - counts)[some]
        places = _scattered((hashes >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
        for shift in range(coordinates):
            out[some, shift] = np.minimum.reduceat(_scattered(places + np.uint32(shift), 0x9E3779B1, 0x85EBCA77), starts)
    return out


def band_rows(similarity: float) -> int:
    """The longest band in which at most ``MISSED`` of the pairs with this similarity never meet."""
    fits = [r for r in range(1, COORDINATES + 1) if (1 - similarity**r) ** (COORDINATES // r) <= MISSED]
    return max(fits, default=1)


def band_keys(signed: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key per text and band, different for each band."""
    bands = signed.shape[1] // rows
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signed), bands)).copy()
    for row in range(rows):
        keys = (keys ^ signed[:, row : bands * rows : rows]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _read(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def _sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], pa.Array]:
    """Shingle hashes of all texts, their counts, and each text's distinct ones with a hash of that set."""
    hashes, counts = shingle_hashes(texts, shingle_words, ascii_words)
    sets = [np.unique(h) for h in np.split(hashes, np.cumsum(counts)[:-1])]
    return hashes, counts, sets, pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64())


def signed_sets(rows: DataFrame, shingle_words: int, rows_per_band: int) -> DataFrame:
    """For every row of ``rows(id, text)`` the size of its shingle set, a hash of the set, its band keys and its sketch."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, most=SLICE_BYTES):
            hashes, counts, sets, named = _sets(part.column("text"), shingle_words)
            signed = signatures(hashes, counts)
            sketch = np.packbits((signed & 1).astype(bool), axis=1).view(np.int64)
            keys = pa.array(list(band_keys(signed, rows_per_band)), pa.list_(pa.int64()))
            columns = {"id": part.column("id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "shingle_set": named, "bands": keys}
            yield pa.RecordBatch.from_pydict(columns | {name: pa.array(sketch[:, i]) for i, name in enumerate(SKETCH)})

    schema = ["id long", "n_shingles long", "shingle_set long", "bands array<long>", *(f"{name} long" for name in SKETCH)]
    return rows.mapInArrow(per_batch, ", ".join(schema))


def _sketches_allow(left: str, right: str, percent: int) -> Column:
    """False for pairs whose sketches differ in more bits than all but ``MISSED`` of the ``percent`` similar pairs do."""
    share = (1 - percent / 100) / 2
    most, beyond = -1, 1.0
    while beyond > MISSED:
        most += 1
        beyond -= comb(COORDINATES, most) * share**most * (1 - share) ** (COORDINATES - most)
    differing = [F.bit_count(F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))) for name in SKETCH]
    return sum(differing[1:], differing[0]) <= most


def _with_shingles(pairs: DataFrame, rows: DataFrame, distinct: DataFrame, shingle_words: int) -> DataFrame:
    """``pairs(a, b)`` of shingle sets with the shingles of either, ``left`` and ``right``.

    Each set is made again from the first document that has it. ``a`` may be in very
    many pairs: its set then goes to several tasks, each with some of its partners.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, most=SLICE_BYTES):
            _, _, sets, named = _sets(part.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([named, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["shingle_set", "shingles"])

    members = pairs.select(F.explode(F.array("a", "b")).alias("shingle_set")).distinct()
    wanted = stored(distinct.select("shingle_set", "first").join(members, "shingle_set").select("first").distinct())
    texts = rows.join(wanted, F.col("id").eqNullSafe(F.col("first")), "left_semi")
    sets = texts.mapInArrow(per_batch, "shingle_set long, shingles array<long>").join(members, "shingle_set", "left_semi")
    sets = stored(sets.dropDuplicates(["shingle_set"]))
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS_PER_TASK).cast("int").alias("parts"))
    dealt = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"))
    left = dealt.select("a", "part").distinct().join(sets.select(F.col("shingle_set").alias("a"), F.col("shingles").alias("left")), "a")
    right = dealt.join(sets.select(F.col("shingle_set").alias("b"), F.col("shingles").alias("right")), "b")
    return right.join(left, ["a", "part"]).drop("part")


def _similar(percent: int) -> Column:
    common = F.size(F.array_intersect("left", "right"))
    return 100 * common >= percent * (F.size("left") + F.size("right") - common)


def _sharing_differences(family: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` around one hub that can be ``percent`` similar, ``a`` being unlike the hub.

    ``family`` holds ``hub``, ``member``, ``grouped`` (whether it is in the hub's
    group) and the shingles of both, ``left`` and ``right``. With D for a member's differences
    from the hub, two similar members differ in at most s * (their sizes), s = (100 - percent) /
    (100 + percent), and a's D is larger than s * (a's size + the hub's). So a shares more than
    half of (b's D - s * (b's size - the hub's)), and one of any larger part of b's D.

    The rarest of b's D are such a part, and pairs meet there. They share no more than what they
    meet in and all the rest of b's D. If that is less than half of (a's D + b's D - s * their
    sizes), they are not similar and are dropped.
    """
    apart = F.concat(F.array_except("left", "right"), F.array_except("right", "left"))
    shingles, size = F.size("right"), F.size("differences")
    counted = family.select("hub", "member", "grouped", shingles.alias("shingles"), (shingles - F.size("left")).alias("longer"), apart.alias("differences"))
    rest = F.floor((size - F.col("longer") * (100 - percent) / (100 + percent)) / 2)
    needed = (100 + percent) * size - (100 - percent) * F.col("shingles")
    each = counted.select("hub", "member", "grouped", (size - rest).alias("indexed"), rest.alias("rest"), needed.alias("needed"), F.explode("differences").alias("difference"))
    each = stored(each)
    common = each.groupBy("hub", "difference").agg(F.count("*").alias("holders"))
    rarest_first = Window.partitionBy("hub", "member").orderBy("holders", "difference")
    index = each.join(common.where("holders > 1"), ["hub", "difference"], "left").withColumn("holders", F.coalesce("holders", F.lit(1)))
    index = index.withColumn("place", F.row_number().over(rarest_first)).where("place <= indexed AND holders > 1")
    unlike = each.where("NOT grouped").select("hub", "difference", F.col("member").alias("a"), F.col("needed").alias("a_needed"))
    met = unlike.join(index.select("hub", "difference", F.col("member").alias("b"), "needed", "rest"), ["hub", "difference"]).where("a <> b")
    shared = met.groupBy("hub", "a", "b", "rest", (F.col("a_needed") + F.col("needed")).alias("needed")).agg(F.count("*").alias("places"))
    able = shared.where(2 * (100 + percent) * (F.col("places") + F.col("rest")) >= F.col("needed"))
    return able.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_group(df: DataFrame, groups: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with the group of its shingle set ``key`` in column ``name``; a set without links is its own group."""
    known = groups.select(F.col("node").alias(key), F.col("component").alias(name))
    return df.join(known, key, "left").withColumn(name, F.coalesce(name, key))


def near_duplicate_groups(
    docs: DataFrame, min_percent: int = 85, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text", crowded: int = CROWDED
) -> DataFrame:
    """Group documents whose sets of word shingles are ``min_percent`` similar (Jaccard), directly or through others.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id in the group) and ``kept``, true for the row that names
    its group. A text with fewer words than a shingle has one shingle of all
    its words. Null, empty and blank texts have none and stand alone. Equal
    rows are all kept or all not. Rows with a null id take part; a group of
    such rows only has a null ``component_id``, and they are kept. Other
    columns are ignored. Sets are told apart, and compared, by 64-bit hashes.
    """
    rows = _read(docs, id_col, text_col)
    marked = stored(signed_sets(rows, shingle_words, band_rows(min_percent / 100)))
    same = [F.first(c).alias(c) for c in ("bands", *SKETCH)]
    distinct = stored(marked.where("n_shingles > 0").groupBy("shingle_set").agg(F.min("id").alias("first"), *same))
    sketched = lambda df, key: df.join(distinct.select(F.col("shingle_set").alias(key), F.struct(*SKETCH).alias(f"{key}_sketch")), key)
    near = lambda df: sketched(sketched(df, "a"), "b").where(_sketches_allow("a_sketch", "b_sketch", min_percent)).select("a", "b")
    compared = lambda pairs: _with_shingles(pairs, rows, distinct, shingle_words)
    confirmed = lambda pairs: compared(stored(pairs)).where(_similar(min_percent)).select("a", "b")
    filed = distinct.select("shingle_set", F.explode("bands").alias("band"))
    met = stored(filed.join(filed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "band"))

    # The most typical member of a band is the one that meets most others over all bands.
    company = met.groupBy("shingle_set").agg(F.sum("members").alias("company"))
    rank = F.shiftleft("company", 20) + F.pmod("shingle_set", F.lit(1 << 20))
    typical = stored(met.join(company, "shingle_set").groupBy("band").agg(F.max_by("shingle_set", rank).alias("hub")))
    stars = met.join(typical, "band").where("shingle_set <> hub").select(F.col("hub").alias("a"), F.col("shingle_set").alias("b")).distinct()
    links = saved(confirmed(near(stars)))

    # Members of a band that are not in the group of its hub may still be like others there.
    groups = connected_components(links)
    placed = _with_group(_with_group(met.drop("members").join(typical, "band"), groups, "shingle_set", "group"), groups, "hub", "hub_group")
    apart = stored(placed.where("group <> hub_group").select("hub", "band", F.col("shingle_set").alias("a"), F.col("group").alias("a_group")))
    crowds = stored(apart.groupBy("hub").agg((F.count("*") > crowded).alias("crowd")))
    members = stored(placed.join(crowds, "hub").select("hub", "crowd", "band", F.col("shingle_set").alias("b"), F.col("group").alias("b_group"), "hub_group"))
    alike = (F.col("a_group") != F.col("b_group")) & _sketches_allow("a_sketch", "b_sketch", min_percent)
    left, right = sketched(apart.drop("hub").withColumnRenamed("band", "a_band"), "a"), sketched(members.where("NOT crowd"), "b")
    few = left.join(right, (F.col("a_band") == F.col("band")) & alike).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    family = stored(members.where("crowd AND hub <> b").select(F.col("hub").alias("a"), "b", (F.col("b_group") == F.col("hub_group")).alias("grouped")).distinct())
    family = compared(family.select("a", "b")).join(family, ["a", "b"]).withColumnsRenamed({"a": "hub", "b": "member"})
    groups = connected_components(links.union(confirmed(few.union(near(_sharing_differences(family, min_percent))).distinct())))

    grouped = _with_group(distinct.select("shingle_set", "first"), groups, "shingle_set", "group")
    named = grouped.join(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("shingle_set", "component_id")
    sized = marked.select("id", "n_shingles", "shingle_set")
    result = sized.where("n_shingles > 0").join(named, "shingle_set").select("id", "n_shingles", "component_id")
    result = result.union(sized.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
