"""Conversation repair against a search through all edits, on made-up turns."""

import random
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaar.llm import conversations
from bazaar.llm.conversations import repair_conversations, summarise_repairs

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Made-up turns: sound ones, blank ones, cut-off ones and copies of each other.
TEXTS = ["Hello.", "Well?", "Cut off", "", " \n", "Yes! ", "Hello."]


def sorted_turns(rows):
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "", row[2] or ""))


def judged(rows):
    """Role, text and first fault of each turn, in order."""
    seen, found = set(), []
    for _, role, text in sorted_turns(rows):
        role, text = role or "", text or ""
        body = text.strip(" \t\n\v\f\r")
        found.append((role, text, "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, letters and lines of the cheapest edits, by trying every edit at every turn."""

    @lru_cache(None)
    def best(at, last, inserts):
        options = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def add(cost, letter, lines, rest):
            options.append((cost + rest[0], letter + rest[1], lines + rest[2]))

        if inserts < 2:
            for role in ("user", "assistant"):
                if role[0] in FOLLOWS[last]:
                    add(3, "I", (f"{role}:",), best(at, role[0], inserts + 1))
        if at < len(turns):
            role, text, fault = turns[at]
            add(4, "D", (), best(at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role and role[0] in FOLLOWS[last]:
                    add(extra, "K", (f"{role}:{text}",), best(at + 1, role[0], 0))
                for other in ("user", "assistant"):
                    if other[0] in FOLLOWS[last]:
                        add(extra + 3, "R", (f"{other}:{text}",), best(at + 1, other[0], 0))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 0)


def expected(rows):
    turns = judged(rows)
    numbers = {row[0] for row in rows} - {None}
    cost, letters, lines = cheapest(tuple(turns))
    faults = [sum(turn[2] == name for turn in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *faults, illegal, cost, letters, sha256("\n".join(lines).encode()).hexdigest())


def made_up(count, seed=3):
    pick = random.Random(seed)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    return {key: [(pick.choice([None, *range(9)]), pick.choice(roles), pick.choice([*TEXTS, None])) for _ in range(pick.randint(1, 9))] for key in [None, *range(count)]}


@pytest.mark.parametrize("records", ["3", "10000"])
def test_matches_a_search_through_all_edits(spark, records):
    chats = made_up(300)
    rows = [(key, *turn, "old", 1) for key, turns in chats.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, cost int")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", records)
    try:
        found = summarise_repairs(repair_conversations(frame)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {row[0]: tuple(row[1:]) for row in found} == {key: expected(turns) for key, turns in chats.items()}


def test_edits_and_removed_rows(spark):
    rows = [(1, 5, "user", "Hi.", False), (1, 6, "user", "Hm", False), (1, 9, "user", "Bye.", True), (2, 1, "user", "Gone.", True)]
    frame = spark.createDataFrame(rows, "chat long, turn long, role string, text string, hidden boolean")
    edits = repair_conversations(frame, key="chat", removed=F.col("hidden"))
    first = edits.where("chat = 1").orderBy("place").collect()
    assert [(r.place, r.turn, r.edit, r.role, r.text, r.fault, r.cost) for r in first] == [
        (0, 5, "K", "user", "Hi.", None, 0), (1, 6, "R", "assistant", "Hm", "truncated", 6), (2, 9, None, None, None, None, 0)]
    gone = summarise_repairs(edits, key="chat").where("chat = 2").first()
    assert tuple(gone) == (2, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert summarise_repairs(repair_conversations(frame.where("false"), key="chat"), key="chat").count() == 0


def test_a_long_conversation_moves_to_disk(monkeypatch):
    monkeypatch.setattr(conversations, "SPILL_BYTES", 100)
    size, part = 40_000, 1_000
    columns = {"key": pa.array([1] * size), "turn": pa.array(range(size)), "role": pa.array(["user", "user"] * (size // 2)), "text": pa.array(["Made up."] * size),
               "fault": pa.array([0] * size, pa.int32()), "gap": pa.array([0] * size), "illegal": pa.array([True] * size), "turn_code": pa.array([2] * size, pa.int32())}
    whole = pa.RecordBatch.from_pydict(columns)
    found = pa.Table.from_batches(conversations.repair_batches(whole.slice(at, part) for at in range(0, size, part)))
    assert found["place"].to_pylist() == list(range(size))
    assert "".join(found["edit"].to_pylist()) == "KR" * (size // 2) and found["role"].to_pylist() == ["user", "assistant"] * (size // 2)
