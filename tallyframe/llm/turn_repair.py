"""Repair conversations to alternating turns with the fewest edits.

A training conversation has an optional system turn and then user and assistant
turns in turn, ending with a reply. Turns can be lost, repeated, cut off or given
the wrong role on their way into a corpus. The cheapest edits that restore
the order are found by dynamic programming over four states: nothing kept yet,
or the last kept turn was by the system, the user or the assistant.

Every conversation is read once, in order, as a stream. For each state only
the cheapest way there is carried on, with its cost and a running digest
of the repaired text. The edits themselves are noted as one byte a turn and state,
on disk beyond a few megabytes, and read back once the end is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; keeping a turn is free

START, SYSTEM, USER, ASSISTANT = range(4)  # states
AFTER = {(START, "s"): SYSTEM, **{(state, "u"): USER for state in (START, SYSTEM, ASSISTANT)}, (USER, "a"): ASSISTANT}
MISSING_AT_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
NOTES_IN_MEMORY = 4 << 20
REPAIRED_ROWS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

Ways = tuple[tuple[int, int], ...]  # (state, cost) of each way carried on, in the order of their edits' initials


def expected_role(state: int) -> str:
    return "assistant" if state == USER else "user"


@cache
def next_ways(ways: Ways, initial: str, unusable: bool, cut_off: bool) -> tuple[int, Ways, tuple[tuple[int, int, str], ...]]:
    """Carry ``ways`` over one turn.

    Returns the cost that all new ways share, the new ways and, for each, the
    way it continues, the turns inserted before this one and the edit of this one.

    Ways of equal cost are ordered by their edits' initials. All have edited
    the same turns, and none ends with an insertion, so none begins another:
    their order never depends on what follows.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for place, (state, cost) in enumerate(ways):
        for inserted in range(3):
            edits = [("D", state, DELETE)]
            if not unusable:
                edits += [("R", AFTER[state, expected_role(state)[0]], REROLE + cut_off)]
                if (state, initial) in AFTER:
                    edits += [("K", AFTER[state, initial], cut_off)]
            for edit, reached, price in edits:
                found = (cost + inserted * INSERT + price, place, "I" * inserted + edit)
                best[reached] = min(best.get(reached, found), found)
            state = AFTER[state, expected_role(state)[0]]
    # Drop ways that another one reaches more cheaply by inserting turns.
    for state, (cost, _, _) in list(best.items()):
        for inserted in (1, 2):
            state = AFTER[state, expected_role(state)[0]]
            if state in best and best[state][0] > cost + inserted * INSERT:
                del best[state]
    order = sorted(best, key=lambda state: best[state][1:])
    least = min(cost for cost, _, _ in best.values())
    moves = tuple((best[s][1], len(best[s][2]) - 1, best[s][2][-1]) for s in order)
    return least, tuple((s, best[s][0] - least) for s in order), moves


class Conversation:
    """The repair of one conversation, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.cost, self.ways = 0, ((START, 0),)
        self.digests = [None]  # of the repaired turns of each way; None before the first
        self.notes = SpooledTemporaryFile(NOTES_IN_MEMORY)
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first_turn = self.last_turn = self.last_initial = None
        self.distinct_turns = 0

    @staticmethod
    def _extended(digest, turns: list[bytes]):
        digest, joint = (digest.copy(), b"\n") if digest else (hashlib.sha256(), b"")
        digest.update(joint + b"\n".join(turns))
        return digest

    @staticmethod
    def _inserted(state: int, count: int) -> tuple[list[bytes], int]:
        turns = []
        for _ in range(count):
            turns.append(expected_role(state).encode() + b":")
            state = AFTER[state, expected_role(state)[0]]
        return turns, state

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_initial = initial
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct_turns += 1
        least, ways, moves = next_ways(self.ways, initial, fault in ("blank", "duplicate"), fault == "truncated")
        digests, body = [], text.encode()
        for place, inserted, edit in moves:
            turns, state = self._inserted(self.ways[place][0], inserted)
            if edit != "D":
                turns.append((role if edit == "K" else expected_role(state)).encode() + b":" + body)
            digests.append(self._extended(self.digests[place], turns) if turns else self.digests[place])
        notes = [place | inserted << 2 | "DKR".index(edit) << 4 for place, inserted, edit in moves]
        self.notes.write(bytes(notes + [0] * (4 - len(notes))))
        self.cost, self.ways, self.digests = self.cost + least, ways, digests

    def _audit(self, place: int) -> str:
        """The initials of all edits that led to way ``place``, read back from the last turn."""
        found, end = bytearray(), self.notes.tell()
        while end:
            begin = max(end - (1 << 16), 0)
            self.notes.seek(begin)
            chunk = self.notes.read(end - begin)
            for at in range(len(chunk) - 4, -1, -4):
                note = chunk[at + place]
                found += b"DKR"[note >> 4 : (note >> 4) + 1] + b"I" * (note >> 2 & 3)
                place = note & 3
            end = begin
        return found[::-1].decode()

    def result(self) -> dict:
        total = lambda place: self.ways[place][1] + INSERT * MISSING_AT_END[self.ways[place][0]]
        place = min(range(len(self.ways)), key=total)
        missing = MISSING_AT_END[self.ways[place][0]]
        turns, _ = self._inserted(self.ways[place][0], missing)
        digest = self._extended(self.digests[place], turns) if turns else self.digests[place]
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns
        audit = self._audit(place) + "I" * missing
        self.notes.close()
        return {
            "conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": self.cost + total(place), "audit": audit,
            "repaired_sha256": (digest or hashlib.sha256()).hexdigest(),
        }


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of one partition, whose turns come in order and may span batches."""
    current, schema = None, None
    for batch in batches:
        done = []
        for conv_id, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.result())
                current = Conversation(conv_id)
            current.add(turn, role, text, fault)
        if done:
            yield pa.RecordBatch.from_pylist(done, RESULT_SCHEMA)
    if current:
        yield pa.RecordBatch.from_pylist([current.result()], RESULT_SCHEMA)


RESULT_SCHEMA = pa.schema(
    [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in REPAIRED_ROWS.split(", "))]
)


def _turns(turns: DataFrame, id_col: str) -> DataFrame:
    """``(conv_id, turn, role, text)``; null roles and texts become one space."""
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *filled)


def _fault(place_among_equals: Column) -> Column:
    ending = F.rtrim(F.col("text"), F.lit(BLANKS))
    return (
        F.when(ending == "", "blank")
        .when(place_among_equals > 1, "duplicate")
        .when(~F.right(ending, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    )


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The faults of every conversation of ``turns(id_col, turn, role, text)`` and the cheapest edits that mend it.

    One row per conversation: ``gaps`` (missing turn numbers), the numbers of
    ``blank``, ``duplicate`` (role and text seen before) and ``truncated`` turns
    (not ending a sentence), each turn having one fault at most, ``illegal``
    (neighbours whose roles do not follow each other), the ``cost`` of the edits,
    their initials in order (``audit``: Keep, Rerole, Delete, Insert) and
    ``repaired_sha256``, the digest of all repaired ``role:text`` lines.

    Blank and duplicate turns have to go; truncated ones may stay at a small
    cost. Turns without a number come first, and turns of equal number in the
    order of role and text, so repeated rows stand side by side. Null roles and
    texts count as one space, rows with a null id as one conversation. Other
    columns are ignored; without rows there is no result.

    All turns of a conversation go to one task, sorted, since a digest needs
    them in order. The task streams them.
    """
    order = ["turn", "role", "text"]
    together = _turns(turns, id_col).repartition("conv_id")
    equals = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.sha2("text", 256)).orderBy(*order)
    marked = together.withColumn("fault", _fault(F.row_number().over(equals))).sortWithinPartitions("conv_id", *order)
    return marked.mapInArrow(_repairs, REPAIRED_ROWS).withColumnRenamed("conv_id", id_col)


def repaired_turns(turns: DataFrame, repairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The mended conversations, ``(id_col, turn, role, text)``, turns numbered from 0.

    ``repairs`` is the result of ``repair_conversations`` for the same ``turns``.
    Inserted turns have an empty text, for a writer or a model to fill in.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = _turns(turns, id_col).withColumn("at", F.row_number().over(in_order) - 1)
    edits = repairs.select(
        F.col(id_col).alias("edited_id"), F.posexplode(F.regexp_extract_all("audit", F.lit("I*[KRD]|I+$"), F.lit(0))).alias("edited_at", "edits")
    )
    same = F.col("conv_id").eqNullSafe(F.col("edited_id")) & (F.col("at") == F.col("edited_at"))
    steps = edits.join(rows, same, "left").select("edited_id", "edited_at", "role", "text", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    kept = steps.where("edit IN ('I', 'K', 'R')")
    placed = Window.partitionBy("edited_id").orderBy("edited_at", "step")
    numbered = kept.withColumns({"turn": F.row_number().over(placed) - 1, "opening": F.first(F.when(F.col("edit") == "K", F.col("role"))).over(placed)})
    after_system = F.coalesce(F.startswith("opening", F.lit("s")), F.lit(False)).cast("int")
    role = F.when(F.col("edit") == "K", F.col("role")).when((F.col("turn") - after_system) % 2 == 0, "user").otherwise("assistant")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return numbered.select(F.col("edited_id").alias(id_col), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
