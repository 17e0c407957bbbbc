"""Finding secrets in text: known credential shapes, and strings that tokenise too badly to be words.

A tokenizer's vocabulary is made of the pieces that texts repeat, so ordinary
words take few tokens and random strings take many. A long string mixing
letters and digits that yields few characters per token is reported as
``random``, unless its shape says that it is a digest or an identifier.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyframe.llm.common import text_slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ADDED_COLUMNS = "secrets array<struct<kind: string, start: bigint, end: bigint>>, clean_text string"
KINDS = ("assign", "access", "hex", "random")

# Strings judged by their tokens: 20 or more characters of the usual encodings. An equals sign
# is part of a string only as padding at its end; otherwise it parts a name from its value.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
# Digests of 32, 40, 56, 64, 96 or 128 hexadecimal digits, UUIDs, and names made of words and short numbers.
HARMLESS = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?:[A-Za-z][a-z]*|[A-Z]+|[0-9]{1,8})(?:[/_-](?:[A-Za-z][a-z]*|[A-Z]+|[0-9]{1,8}))+)"
)
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MIN_CHARS_PER_TOKEN = 2.2


@cache
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The byte-pair vocabulary in a file of base64 pieces and ranks."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def is_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    if not MIXED.match(string) or HARMLESS.fullmatch(string):
        return False
    return len(string) / len(vocabulary.encode_ordinary(string)) < MIN_CHARS_PER_TOKEN


def secret_spans(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, in order; kind is a position in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    # Candidates come in order and so do known spans; each step passes those that end before the candidate.
    known = iter(sorted(found))
    ahead, reached = next(known, None), 0
    for match in CANDIDATE.finditer(text):
        while ahead and ahead[0] < match.end():
            reached, ahead = max(reached, ahead[2]), next(known, None)
        if reached <= match.start() and is_random(match[0], vocabulary):
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def redacted(text: str, spans: list[tuple[int, int, int]], placeholder: str) -> str:
    """``text`` with every run of overlapping spans replaced by ``placeholder``."""
    parts, position = [], 0
    for start, _, end in spans:
        if start >= position:
            parts += [text[position:start], placeholder]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def find_secrets(
    docs: DataFrame, ranks_path: str | None = None, placeholder: str = "[secret]", text_col: str = "text"
) -> DataFrame:
    """Secrets of every document, and its text without them.

    Adds two columns to ``docs``, replacing any of the same name: ``secrets``
    (an array of ``kind``, ``start``, ``end`` in characters, end exclusive,
    ordered by start and then as ``KINDS`` lists the kinds) and ``clean_text``,
    in which ``placeholder`` stands for each secret. A null text has no secrets
    and stays null; repeated rows each keep their own. ``ranks_path`` is the path of ``byte_bpe_50k.tiktoken`` on
    the executors, by default in the folder ``TOKENIZER_DIR``.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = docs.drop("secrets", "clean_text")
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoding(ranks_path)
        for rows in text_slices(batches, text_col):
            texts = rows.column(text_col).to_pylist()
            spans = [secret_spans(text or "", vocabulary) for text in texts]
            clean = [redacted(text, found, placeholder) if found else text for text, found in zip(texts, spans)]
            listed = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found] for found in spans]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(listed, span_type), pa.array(clean, pa.string())],
                [*rows.schema.names, "secrets", "clean_text"],
            )

    schema = StructType(docs.schema.fields + StructType.fromDDL(ADDED_COLUMNS).fields)
    return docs.mapInArrow(per_batch, schema)
