"""Document fingerprints by MinHash, and near-duplicate pairs found with them.

A fingerprint holds, for each of many universal hash functions, the smallest
value over the document's word shingles. Two documents agree in about as many
places as their shingle sets overlap (their Jaccard similarity).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import saved, text_slices

PERMUTATIONS = 128
SHINGLE_WORDS = 5
BAND_ROWS = 5  # pairs of similarity 0.8 share one of 25 bands in all but one of 20,000 cases
EMPTY = np.uint32(0xFFFFFFFF)


def split_words(texts: pa.Array) -> pa.Array:
    """The words of each text, split at any white space."""
    return pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))


def shingle_hashes(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS, split: Callable[[pa.Array], pa.Array] = split_words
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of ``texts``, and how many each text has.

    ``split`` finds the words. A text with fewer words than a shingle has one
    shingle of all its words; one without words has none.
    """
    words = split(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    distinct = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), dtype=np.uint64)
    blank = distinct == xxhash.xxh64_intdigest("")
    hashed = distinct[coded.indices.to_numpy()] if len(distinct) else np.zeros(0, dtype=np.uint64)
    counts = pc.list_value_length(words).to_numpy().astype(np.int64)
    ends = np.cumsum(counts)
    if blank.any():  # a text without words splits into one empty word
        empty = blank[coded.indices.to_numpy()]
        hashed, counts = hashed[~empty], counts - np.bincount(np.repeat(np.arange(len(counts)), counts)[empty], minlength=len(counts))
        ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(hashed))  # words from here to the end of the text
    mixed = np.zeros(len(hashed), dtype=np.uint64)
    for step in range(shingle_words):
        later = np.zeros_like(mixed)
        later[: max(len(hashed) - step, 0)] = hashed[step:]
        later[left <= step] = 0
        mixed = (mixed ^ later) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    begins = np.repeat(ends - counts, counts) == np.arange(len(hashed))
    kept = (left >= shingle_words) | begins
    return mixed[kept], np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)


def signatures(texts: pa.Array, permutations: int = PERMUTATIONS, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of ``permutations`` 32-bit minima per text; all ones for a text without words."""
    hashes, counts = shingle_hashes(texts, shingle_words)
    out = np.full((len(counts), permutations), EMPTY, dtype="<u4")
    some = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[some]
    draw = np.random.default_rng(1)
    factors = draw.integers(0, 1 << 63, permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 1 << 63, permutations, dtype=np.uint64)
    if len(some):
        for k in range(permutations):
            out[some, k] = np.minimum.reduceat(((hashes * factors[k] + shifts[k]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal places of paired signatures, an estimate of the Jaccard similarity."""
    return (left == right).mean(axis=1)


def fingerprint_texts(docs: DataFrame, text_cols: list[str], compare: dict[str, tuple[str, str]]) -> DataFrame:
    """Fingerprint several text columns of every row and compare them.

    Replaces each of ``text_cols`` by its fingerprint in hexadecimal, and adds
    one likeness column per entry of ``compare``, which names two of them. A
    null text is fingerprinted as an empty one.
    """
    others = [c for c in docs.columns if c not in text_cols]
    rows = docs.select(*others, F.concat_ws("", *text_cols).alias("_size"), *text_cols)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_size"):
            signed = {c: signatures(part.column(c)) for c in text_cols}
            columns = [part.column(c) for c in others]
            columns += [pa.array([row.tobytes().hex() for row in signed[c]]) for c in text_cols]
            columns += [pa.array(likeness(signed[a], signed[b])) for a, b in compare.values()]
            yield pa.RecordBatch.from_arrays(columns, [*others, *text_cols, *compare])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in others]
    schema = kept + [f"`{c}` string" for c in text_cols] + [f"`{c}` double" for c in compare]
    return rows.mapInArrow(per_batch, ", ".join(schema))


def near_duplicate_pairs(
    docs: DataFrame, min_similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Different texts that are alike, and which documents hold each text.

    Returns ``members(id_col, text_id)``, where ``text_id`` is the smallest id
    with the very same text, and ``pairs(a, b, similarity)`` between such text
    ids: all that share a band of their fingerprints and whose shingle sets
    have a Jaccard similarity of ``min_similarity`` or more. Null and empty
    texts are copies of each other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, counts = shingle_hashes(part.column("text"))
            sets = [np.unique(h).view(np.int64) for h in np.split(hashes, np.cumsum(counts)[:-1])]
            signed = signatures(part.column("text"))
            used = PERMUTATIONS // BAND_ROWS * BAND_ROWS
            bands = signed[:, :used].reshape(len(signed), -1, BAND_ROWS)
            keys = [[xxhash.xxh64_intdigest(band.tobytes()) >> 1 for band in row] for row in bands]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sets, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))], ["id", "shingles", "bands"]
            )

    digests = saved(rows.select("id", F.sha2("text", 256).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("text_id"))
    members = digests.join(firsts, "digest").select(F.col("id").alias(id_col), "text_id")
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, shingles array<bigint>, bands array<bigint>"
    distinct = rows.join(firsts, F.col("id") == F.col("text_id"), "left_semi").dropDuplicates(["id"])
    signed = saved(distinct.mapInArrow(per_batch, schema).where(F.size("shingles") > 0))
    filed = signed.select("id", F.posexplode("bands").alias("band", "key"))
    other = filed.select(F.col("id").alias("b"), "band", "key")
    met = filed.withColumnRenamed("id", "a").join(other, ["band", "key"]).where("a < b").select("a", "b").distinct()
    shared = F.size(F.array_intersect("left", "right"))
    pairs = (
        met.join(signed.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(signed.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", (shared / (F.size("left") + F.size("right") - shared)).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    return members, pairs
