"""Conversation repairs against a search over all edits. All turns are made up for the test."""

import hashlib
import random
import re
from heapq import heappop, heappush

from tallyframe.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        ending = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cheapest edits, ASCII-least among equals, by trying all in order of cost and initials."""
    found = faults(rows)
    queue = [(0, "", 0, ())]
    most = 2 * len(rows) + 6
    done = set()
    while queue:
        cost, audit, at, kept = heappop(queue)
        initials = "".join(role[:1] for role, _ in kept)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in kept)
        if (at, audit) in done or not re.fullmatch("s?(ua)*u?", initials) or len(kept) > most:
            continue
        done.add((at, audit))
        for role in ("user", "assistant"):
            heappush(queue, (cost + 2, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            heappush(queue, (cost + 3, audit + "D", at + 1, kept))
            if found[at] not in ("blank", "duplicate"):
                more = found[at] == "truncated"
                heappush(queue, (cost + more, audit + "K", at + 1, (*kept, rows[at])))
                for role in ("user", "assistant"):
                    heappush(queue, (cost + 2 + more, audit + "R", at + 1, (*kept, (role, rows[at][1]))))


def made_up_conversations():
    draw = random.Random(2)
    talks = {}
    for conv in range(250):
        roles = draw.choices(["user", "assistant", "system", " ", "tool"], [6, 5, 2, 1, 1], k=draw.randint(1, 6))
        talks[conv] = [(draw.choice([None, 0, 1, 2, 5, 9]), role, draw.choice(["Yes.", "No", "  ", "", "Why?\n", "é!"])) for role in roles]
    return talks


def test_edits_equal_a_full_search(spark):
    talks = made_up_conversations()
    table = spark.createDataFrame([(conv, *row, "x") for conv, rows in talks.items() for row in rows], SCHEMA)
    repairs = turn_repair.repair_conversations(table)
    results = {r.conv_id: r for r in repairs.collect()}
    repaired = {}
    for row in turn_repair.repaired_turns(table, repairs).orderBy("conv_id", "turn").collect():
        repaired.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert set(results) == set(talks)
    for conv, rows in talks.items():
        rows = sorted(rows, key=lambda r: (r[0] is not None, r))
        plain = [(role, text) for _, role, text in rows]
        got, (cost, audit, text) = results[conv], cheapest(plain)
        assert (got.cost, got.audit) == (cost, audit), plain
        assert got.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(repaired.get(conv, [])) == text
        found, turns = faults(plain), {t for t, _, _ in rows if t is not None}
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        initials = [role[:1] for role, _ in plain]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def long_talk():
    return [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000) if i != 20_001]


LONG_AUDIT = "K" * 20_001 + "I" + "K" * 9_998


def test_long_conversation_spans_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        (got,) = turn_repair.repair_conversations(spark.createDataFrame(long_talk(), "conv_id long, turn long, role string, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (got.cost, got.gaps, got.illegal, got.audit) == (2, 1, 1, LONG_AUDIT)


def test_notes_on_disk(monkeypatch):
    monkeypatch.setattr(turn_repair, "NOTES_IN_MEMORY", 1000)
    talk = turn_repair.Conversation(1)
    for _, turn, role, text in long_talk():
        talk.add(turn, role, text, None)
    assert talk.result()["audit"] == LONG_AUDIT


def test_null_cells_repeated_rows_and_no_rows(spark):
    rows = [(None, None, None, None, None), (3, 1, "user", "Hi.", None), (3, 1, "user", "Hi.", None), (3, 2, "assistant", "Yes.", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: (r.cost, r.audit) for r in turn_repair.repair_conversations(table).collect()}
    assert found == {None: (3, "D"), 3: (3, "KDK")}
    assert turn_repair.repair_conversations(table.limit(0)).collect() == []
