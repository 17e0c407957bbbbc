"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits; each bit is the majority vote of that bit over the
hashes of the document's word shingles. Documents whose fingerprints differ in
few bits are linked, and linked documents form groups.

Comparing every pair is out of the question, so fingerprints are filed in
``2 ** (max_bits + 1) - 1`` tables, each under the bits that one mask keeps.
The masks come from a linear code: every bit position has a non-zero code word
of ``max_bits + 1`` bits, and table ``v`` keeps the positions whose code word
has an odd overlap with ``v``. For any ``max_bits`` positions some ``v`` has an
even overlap with all their code words, so two fingerprints that differ only
there share an entry in that table. No pair within the distance is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import saved, text_slices
from tallyframe.llm.components import connected_components

BITS = 64
HASH_SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

# Table entries with more fingerprints than this are linked through shared
# neighbours instead of pair by pair, so that work stays linear in their size.
PAIRWISE_LIMIT = 200


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority bits of the shingle hashes of one text, ASCII letters in lower case; 0 without words."""
    words = WORD.findall(text.lower())
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, 1 << 16):
        stop = min(start + (1 << 16), count)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(start, stop)),
            dtype="<u8",
            count=stop - start,
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, bits)``: the fingerprint of every row as a signed 64-bit number."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            bits = [fingerprint((t or "").encode(), shingle_words) for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(bits, pa.int64())], ["id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(per_batch, "id long, bits long")


def covering_masks(max_bits: int) -> list[int]:
    """One mask per table; any two values within ``max_bits`` bits agree under at least one."""
    codes = [position % (2 ** (max_bits + 1) - 1) + 1 for position in range(BITS)]
    return [
        sum(1 << position for position, code in enumerate(codes) if (code & table).bit_count() % 2)
        for table in range(1, 2 ** (max_bits + 1))
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _balls(value: str, radius: int) -> Column:
    """All values within ``radius`` bits of column ``value``."""
    flips = [_signed(sum(1 << b for b in bits)) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return F.transform(F.lit(np.array(flips, dtype=np.int64)), lambda flip: F.col(value).bitwiseXOR(flip))


def close_links(distinct_bits: DataFrame, max_bits: int, pairwise_limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``bits``, enough to join all that lie within ``max_bits``."""
    masks = [_signed(mask) for mask in covering_masks(max_bits)]
    filed = distinct_bits.select(
        "bits",
        F.posexplode(F.transform(F.lit(np.array(masks, dtype=np.int64)), lambda m: F.col("bits").bitwiseAND(m))).alias("table", "kept"),
    )
    sizes = filed.groupBy("table", "kept").count().where("count > 1")
    shared = filed.join(sizes, ["table", "kept"])
    near = lambda other: F.bit_count(other.bitwiseXOR(F.col("a"))) <= max_bits
    pairs = (
        shared.where(F.col("count") <= pairwise_limit)
        .groupBy("table", "kept")
        .agg(F.collect_list("bits").alias("members"))
        .select("members", F.explode("members").alias("a"))
        .select("a", F.explode(F.filter("members", lambda b: (b > F.col("a")) & near(b))).alias("b"))
    )
    # In a crowded entry, two fingerprints within max_bits have a value within
    # half that distance of the one and the rest of it of the other. All that
    # meet at such a value are within max_bits of the smallest one there.
    crowded = shared.where(F.col("count") > pairwise_limit).select("bits").distinct()
    centres = (
        crowded.select("bits", F.explode(_balls("bits", max_bits // 2)).alias("meeting"))
        .groupBy("meeting")
        .agg(F.min("bits").alias("a"))
    )
    reached = crowded.select(F.col("bits").alias("b"), F.explode(_balls("bits", max_bits - max_bits // 2)).alias("meeting"))
    return pairs.union(reached.join(centres, "meeting").where("a <> b").select("a", "b")).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    pairwise_limit: int = PAIRWISE_LIMIT,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lower-case
    hexadecimal digits) and ``component_id``, the smallest id in the group. A
    null, empty or blank text has fingerprint zero and is linked like any
    other. A text with fewer words than a shingle counts as one shingle. Rows
    with a null id take part, but never name a group unless it has no other
    ids. Other columns are ignored.
    """
    marked = saved(fingerprints(docs, shingle_words, id_col, text_col))
    distinct_bits = saved(marked.groupBy("bits").agg(F.min("id").alias("first_id")))
    groups = connected_components(close_links(distinct_bits, max_bits, pairwise_limit))
    joined = distinct_bits.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    named = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_bits = joined.join(named, "component").select("bits", "component_id")
    return marked.join(by_bits, "bits").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
