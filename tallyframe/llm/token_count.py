"""Token counts of whole texts, with every distinct pre-token counted once.

A byte-level tokenizer first cuts a text into pre-tokens and never joins
tokens across them. The distinct pre-tokens of the corpus are gathered, each
is tokenised once, and a document's count is the sum over its pre-tokens'
frequencies. No token ids are kept.

Frequent pre-tokens would pile up in a join, so a bounded number of them goes
to every executor, and only the rare ones are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm.common import checkpoint_folder, text_slices

FREQUENT = 300_000  # pre-tokens sent to every executor, at most

WHITE_SPACE = r"([\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+)"
CUT = "﷐"  # a code point that Unicode reserves for such marks
CLOSING_MARKS = f"([A-Za-z0-9À-ÖØ-öø-ɏ])([!-&(-/:-@\\[-`{{-~]+){CUT}"


@cache
def tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


def pre_tokens(texts: pa.Array) -> pa.ListArray:
    """Each text as words led by their white space, punctuation at a word's end by itself.

    All cuts are places where the tokenizer's own split pattern cuts too. Texts
    holding the mark used for cutting stay whole. How a text is cut never
    depends on the texts beside it.
    """
    texts = texts.fill_null("")
    marked = pc.replace_substring_regex(texts, WHITE_SPACE, CUT + r"\1")
    marked = pc.binary_join_element_wise(marked, "", CUT)
    special = pc.match_substring(texts, "<|")  # may begin a special token
    marked = pc.if_else(special, marked, pc.replace_substring_regex(marked, CLOSING_MARKS, rf"\1{CUT}\2{CUT}"))
    cut = pc.split_pattern(marked, CUT)
    if pc.any(pc.match_substring(texts, CUT)).as_py():
        cut = pa.array([[t] if CUT in t else c for t, c in zip(texts.to_pylist(), cut.to_pylist())], cut.type)
    return cut


def vocabulary(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``(word, uses, tokens)`` for every distinct pre-token of ``docs``."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            counted = pc.value_counts(pre_tokens(rows.column("text")).flatten())
            yield pa.RecordBatch.from_arrays([counted.field("values"), counted.field("counts")], ["word", "uses"])

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in batches:
            encoded = tokenizer(tokenizer_path).encode_batch_fast(words.column("word").to_pylist(), add_special_tokens=False)
            tokens = pa.array([len(e) for e in encoded], pa.int64())
            yield pa.RecordBatch.from_arrays([*words.columns, tokens], ["word", "uses", "tokens"])

    words = docs.select(F.col(text_col).alias("text")).mapInArrow(distinct, "word string, uses long")
    return words.groupBy("word").agg(F.sum("uses").alias("uses")).mapInArrow(tokenised, "word string, uses long, tokens long")


def most_used(words: DataFrame, limit: int) -> DataFrame:
    """The most used words of a vocabulary: all above some number of uses, ``limit`` of them or fewer."""
    step = F.floor(F.log2("uses") * 8)
    kept, lowest = 0, None
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        kept += row["count"]
        if kept > limit:
            break
        lowest = row["step"]
    return words.where(F.lit(False) if lowest is None else step >= lowest)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = FREQUENT,
) -> DataFrame:
    """``(id_col, n_bytes, n_tokens)`` for every row of ``docs``.

    ``tokenizer_path`` is the path of a byte-level tokenizer file on the
    executors, by default ``byte_bpe_50k.json`` in the folder
    ``TOKENIZER_DIR``. No tokens are added for begin or end. A null text counts
    as empty. Repeated rows are counted one by one. Other columns are ignored.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    path = f"{checkpoint_folder(spark)}/vocabulary-{uuid4().hex}"
    vocabulary(docs, tokenizer_path, text_col).write.parquet(path)
    words = spark.read.parquet(path)
    common = most_used(words, frequent).select("word", "tokens").toPandas()
    known = spark.sparkContext.broadcast(dict(zip(common["word"], common["tokens"].tolist())))

    def split_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text a row with the tokens of its frequent words, and rows for the rare ones."""
        for rows in text_slices(batches):
            listed = pre_tokens(rows.column("text"))
            coded = listed.flatten().dictionary_encode()
            tokens = np.array([known.value.get(w, -1) for w in coded.dictionary.to_pylist()], dtype=np.int64)
            text = np.repeat(np.arange(rows.num_rows), pc.list_value_length(listed).to_numpy())
            order = coded.indices.to_numpy()
            rare = tokens[order] < 0
            found = np.bincount(text[~rare], weights=tokens[order[~rare]], minlength=rows.num_rows).astype(np.int64)
            size = pc.binary_length(rows.column("text").cast(pa.binary())).fill_null(0).cast(pa.int64())
            # A word that is in no vocabulary keeps these rows apart in the join; its zero uses add nothing.
            alone = pa.array([f"{CUT}{number}" for number in rows.column("row").to_pylist()])
            zeros = pa.array(np.zeros(rows.num_rows, dtype=np.int64))
            names = ["row", "id", "word", "uses", "found", "n_bytes"]
            yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("id"), alone, zeros, pa.array(found), size], names)
            places, uses = np.unique(text[rare] * len(tokens) + order[rare], return_counts=True)
            at = pa.array(places // max(len(tokens), 1))
            none = pa.array(np.zeros(len(places), dtype=np.int64))
            word = coded.dictionary.take(pa.array(places % max(len(tokens), 1)))
            ids = pa.nulls(len(places), rows.column("id").type)
            yield pa.RecordBatch.from_arrays([rows.column("row").take(at), ids, word, pa.array(uses), none, none], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    parts = rows.mapInArrow(split_counts, f"row long, id {id_type}, word string, uses long, found long, n_bytes long")
    missing = F.raise_error(F.concat(F.lit("not in the vocabulary: "), "word"))
    tokens = F.when(F.col("uses") == 0, F.lit(0)).when(F.col("tokens").isNull(), missing).otherwise(F.col("uses") * F.col("tokens"))
    counted = parts.join(words.select("word", "tokens"), "word", "left").withColumn("tokens", tokens)
    return (
        counted.groupBy("row")
        .agg(
            F.max("id").alias(id_col),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(F.col("found") + F.col("tokens")).alias("n_tokens"),
        )
        .drop("row")
    )
