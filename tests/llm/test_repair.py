import hashlib
import heapq
import random

import pytest

from topicmix.llm import repair

# All conversations here are made up for the tests.


def repaired_by_hand(rows):
    """Search edits by cost, then alphabet, from the first row on."""
    rows = sorted(((t, r or " ", x or ("" if x == "" else " ")) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    done, queue = set(), [(0, "", 0, "", ())]
    while queue:
        cost, edits, i, last, turns = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            break
        for role in ("user", "assistant"):
            if role[0] in follows[last]:
                heapq.heappush(queue, (cost + 2, edits + "I", i, role[0], (*turns, f"{role}:")))
        if i < len(rows):
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, last, turns))
            if faults[i] in ("", "truncated"):
                for edit, role, price in (("K", rows[i][1], 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if role[0] in follows[last]:
                        price += faults[i] == "truncated"
                        heapq.heappush(queue, (cost + price, edits + edit, i + 1, role[0], (*turns, f"{role}:{rows[i][2]}")))
    turns_known = [t for t, _, _ in rows if t is not None]
    gaps = max(turns_known) - min(turns_known) + 1 - len(set(turns_known)) if turns_known else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = tuple(map(faults.count, ("blank", "duplicate", "truncated")))
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(turns).encode()).hexdigest()


@pytest.mark.parametrize("part_rows", [256, 3])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, part_rows):
    monkeypatch.setattr(repair, "PART_ROWS", part_rows)
    draw = random.Random(part_rows)
    texts = ["Yes.", "No!", "Why?", "", None, " \n", "cut off", "Fine.\n", "One more thing."]
    rows = []
    for conv in range(150):
        for _ in range(draw.choice([1, 2, 5, 12])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv, draw.choice([None, *range(14)]), role, draw.choice(texts) if draw.random() < 0.5 else f"Line {draw.random()}."))
    frame = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, part int")
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    got = {row.conv_id: tuple(row[name] for name in names) for row in repair.repair_report(frame).collect()}
    want = {conv: repaired_by_hand([row[1:] for row in rows if row[0] == conv]) for conv in range(150)}
    assert got == want


def test_a_long_conversation_is_solved_in_parts(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000) if i != 1501]
    frame = spark.createDataFrame(rows + [(None, 1, "user", "Lost.")], "conv_id long, turn long, role string, text string")
    parts = repair.repair_conversations(frame).orderBy("part").collect()
    assert len(parts) > 10 and sum(part.cost for part in parts) == 2
    turns = [(turn.role, turn.text) for part in parts for turn in part.turns]
    assert len(turns) == 3000 and turns[1501] == ("assistant", "") and turns[1500] == ("user", "Turn 1500.")
    assert repair.repair_report(frame.limit(0)).count() == 0
