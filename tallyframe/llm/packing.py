"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents are spread at random over groups of a bounded number of tokens, and
each group is packed in one task: best-fit by falling length, then a local
search among the sequences that are not full. With thousands of sequences in a
group, the one that stays partly filled at its end hardly counts.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import text_slices
from tallyframe.llm.word_encoder import word_encoder

GROUP_BYTES = 20_000_000  # of text, about seven million tokens
PARTNERS = 12  # neighbours in order of fill, and emptiest sequences, that each one trades with in a round
PAIRED_ITEMS = 12  # items of a sequence that are also tried two at a time
SEARCH_ROUNDS = 20


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put items, longest first, each into the fullest bin that still has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has exactly r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if left := room - length:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def _parts(items: list[int], lengths: list[int]) -> list[tuple[int, tuple[int, ...]]]:
    """One or two items of a bin, with their length; of several equally long ones the first."""
    found: dict[int, tuple[int, ...]] = {}
    for item in items:
        found.setdefault(lengths[item], (item,))
    for pair in combinations(items[-PAIRED_ITEMS:], 2):
        found.setdefault(lengths[pair[0]] + lengths[pair[1]], pair)
    return sorted(found.items())


def _exchange(source: list[int], target: list[int], room: int, lengths: list[int]) -> int:
    """Make ``target`` fuller by up to ``room`` at the cost of ``source``; return by how much.

    The best move of one or two items, or exchange of one or two for one or two.
    Two bins that would only trade places are left as they are.
    """
    best, choice = 0, None
    given = _parts(source, lengths)
    sizes = [size for size, _ in given]
    for back_length, back in [(0, ()), *_parts(target, lengths)]:
        place = bisect_right(sizes, back_length + room) - 1
        if place >= 0 and len(given[place][1]) == len(source) and len(back) == len(target):
            place -= 1
        if place >= 0 and sizes[place] - back_length > best:
            best, choice = sizes[place] - back_length, (given[place][1], back)
    if choice:
        source[:] = [i for i in source if i not in choice[0]] + list(choice[1])
        target[:] = [i for i in target if i not in choice[1]] + list(choice[0])
    return best


def pack(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item positions; none holds more than ``capacity``.

    After the best-fit start, underfull bins exchange items, the fuller one of two always
    gaining. That raises the sum of squared fills until bins run empty, all are as
    few as the total length allows, or no exchange is left. Each bin trades with those
    that are next to it in order of fill and with the emptiest ones.
    """
    bins = best_fit(lengths, capacity)
    fewest, sizes = -(-int(lengths.sum()) // capacity), lengths.tolist()
    fills = [sum(sizes[i] for i in b) for b in bins]
    if len(bins) == fewest:
        return bins
    for _ in range(SEARCH_ROUNDS):
        order = sorted((b for b in range(len(bins)) if 0 < fills[b] < capacity), key=lambda b: -fills[b])
        gained = 0
        for place, target in enumerate(order):
            partners = [*reversed(order[-PARTNERS:]), *order[place + 1 : place + 1 + PARTNERS]]
            for source in partners:
                if fills[target] == capacity:
                    break
                if source == target or not 0 < fills[source] <= fills[target]:
                    continue
                moved = _exchange(bins[source], bins[target], capacity - fills[target], sizes)
                fills[target] += moved
                fills[source] -= moved
                gained += moved
        if not gained or sum(fill > 0 for fill in fills) <= fewest:
            break
    return [b for b in bins if b]


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, piece, start, length, ids)``: each document's ids and ``end_id``, cut where longer than ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers, as training data files do.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for rows in text_slices(batches):
            ids, sizes = encoder.encode(rows.column("text"))
            stops = np.cumsum(sizes)
            cut: dict[str, list] = {"row": [], "piece": [], "start": [], "length": [], "ids": []}
            for row, (stop, size) in enumerate(zip(stops.tolist(), sizes.tolist())):
                whole = np.append(ids[stop - size : stop], np.uint32(end_id)).astype("<u4").tobytes()
                for piece, start in enumerate(range(0, size + 1, capacity)):
                    part = whole[start * 4 : (start + capacity) * 4]
                    for name, value in zip(cut, (row, piece, start, len(part) // 4, part)):
                        cut[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id").take(pa.array(cut["row"], pa.int64())),
                    pa.array(cut["piece"], pa.int32()),
                    pa.array(cut["start"], pa.int64()),
                    pa.array(cut["length"], pa.int64()),
                    pa.array(cut["ids"], pa.binary()),
                ],
                [id_col, "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(per_batch, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary")


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise every document and place its pieces in sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of ``word_bpe_49k.json`` on the executors, by
    default in the folder ``TOKENIZER_DIR``. Returns ``token_pieces`` with
    ``sequence_id`` and ``offset``, the piece's place there; offsets of a
    sequence leave no gap. A null or empty text is one piece holding only
    ``end_id``. Repeated rows are packed once each. Other columns are ignored.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    pieces = token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col)
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(id_col, "piece", F.crc32("ids")), F.lit(groups)))

    def pack_group(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset = np.zeros((2, len(lengths)), dtype=np.int64)
        for number, members in enumerate(pack(lengths, capacity)):
            sequence[members] = number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        sequence += table.column("group")[0].as_py() << 32
        return table.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return grouped.groupBy("group").applyInArrow(pack_group, f"{schema}, sequence_id long, offset long")
