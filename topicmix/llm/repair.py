"""Repair the turn structure of conversations with the fewest edits.

A good conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.  Turns
can be kept (cost 0), given the role of user or assistant (2), deleted (3) and inserted without text (2).
Blank and repeated turns must go, and a truncated one that stays costs 1 more.  Of the cheapest repairs, the
one whose edits come first in the alphabet is taken: D, I, K, R for delete, insert, keep, new role.

The best repair is a shortest path through the rows.  Rows are sorted over the whole cluster and cut into
parts, so a conversation of any length is solved in parallel: each part computes the cost that is left before
its first row from a guess of the costs behind its last row.  Then parts run again with what the next part
found, until those costs differ from the guess only by a constant, which changes no decision.  Costs forget
what lies far behind, so few parts run more than twice.  Each part then traces the edits from every state that
it can be entered in, and the entries are chained.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmix.llm.common import settle, slices

PART_ROWS = 256

# What has been said: nothing, a system turn, a user's turn last, an assistant's turn last.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The turn that an inserted or renamed row becomes in each state, and the state after it.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
# Costs behind the last row: what it takes to finish in each state.
END = (0, 4, 2, 0)

# Rows as letters: the role's initial, or x for any other; in capitals if truncated; a dash if it must go.
GONE = "-"

_SPACE = "\t\n\v\f\r "
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")


def kept_state(state: int, row: str) -> int | None:
    """The state after keeping a row, None if it can't stand there."""
    role = row.lower()
    if role == "s":
        return SYSTEM if state == NOTHING else None
    after = NEXT[state]
    return after if role == NAMES[after][0] else None


def costs_before(row: str, behind: tuple) -> tuple:
    """The least cost to finish from each state in front of ``row``, given the costs behind it."""
    found = []
    for state in STATES:
        ways = [DELETE + behind[state]]
        if row != GONE:
            extra = TRUNCATED if row.isupper() else 0
            ways.append(RENAME + extra + behind[NEXT[state]])
            if (after := kept_state(state, row)) is not None:
                ways.append(extra + behind[after])
        found.append(min(ways))
    for _ in STATES:  # rows inserted in front of this one
        found = [min(found[state], INSERT + found[NEXT[state]]) for state in STATES]
    return tuple(found)


def level(costs: tuple) -> tuple:
    """Costs less their smallest, so that vectors which differ by a constant are equal."""
    return tuple(cost - min(costs) for cost in costs)


class Solver:
    """Backward steps over rows; each step between levelled costs is computed once."""

    def __init__(self):
        self.known: dict[tuple, tuple] = {}

    def step(self, row: str, behind: tuple) -> tuple:
        key = (row, behind)
        if key not in self.known:
            self.known[key] = level(costs_before(row, behind))
        return self.known[key]

    def front(self, rows: str, behind: tuple, old: tuple | None = None, old_front: tuple | None = None) -> tuple:
        """Levelled costs in front of ``rows``.  ``old_front`` is the result for ``old`` costs behind them: from
        where both agree, nothing needs to be computed again."""
        for row in reversed(rows):
            if behind == old:
                return old_front
            behind = self.step(row, behind)
            old = old and self.step(row, old)
        return behind

    def trace(self, rows: str, behind: tuple, state: int, last: bool) -> tuple[str, int]:
        """The edits of ``rows`` entered in ``state``, and the state after them."""
        costs = [behind]
        for row in reversed(rows):
            costs.append(costs_before(row, level(costs[-1])))
        edits = []
        for row in rows:
            left = costs.pop()
            after = level(costs[-1])
            extra = TRUNCATED if row.isupper() else 0
            while True:
                if left[state] == DELETE + after[state]:
                    edits.append("D")
                    break
                if left[state] == INSERT + left[NEXT[state]]:
                    edits.append("I")
                    state = NEXT[state]
                    continue
                kept = kept_state(state, row)
                if kept is not None and left[state] == extra + after[kept]:
                    edits.append("K")
                    state = kept
                else:
                    edits.append("R")
                    state = NEXT[state]
                break
        while last and END[state]:
            edits.append("I")
            state = NEXT[state]
        return "".join(edits), state


def row_letter(role: str, text: str) -> str:
    """How the solver sees a row; repeated rows are found elsewhere."""
    end = _LAST.search(text[-256:]) or _LAST.search(text)
    if not end:
        return GONE
    letter = role[0] if role[:1] in ("s", "u", "a") else "x"
    return letter if end[0] in ".!?" else letter.upper()


_PARTS = pa.schema(
    [
        ("conv_id", pa.int64()), ("part", pa.int64()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())),
        ("letters", pa.string()), ("digests", pa.list_(pa.binary())),
    ]
)


def cut_parts(rows: DataFrame) -> DataFrame:
    """Conversations in parts of at most PART_ROWS rows: ``conv_id, part, roles, texts, letters, digests``.

    ``part`` numbers the parts of the whole table in order.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text"))
    ordered = (
        rows.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
        .withColumn("start", F.substring("text", 1, 32))
        .repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "role", "start")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
        .select("conv_id", "role", "text", F.spark_partition_id().cast("long").alias("place"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = 0, []

        def part() -> dict:
            conv, place = held[0][0], held[0][3]
            return {
                "conv_id": conv, "part": place << 32 | number, "roles": [row[1] for row in held], "texts": [row[2] for row in held],
                "letters": "".join(row_letter(row[1], row[2]) for row in held),
                "digests": [xxhash.xxh3_128_digest(f"{len(row[1])}:{row[1]}{row[2]}".encode()) for row in held],
            }

        for batch in slices(batches):
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (held[0][0] != row[0] or len(held) == PART_ROWS):
                    done.append(part())
                    number, held = number + 1, []
                held.append(row)
            yield pa.RecordBatch.from_pylist(done, _PARTS)
        if held:
            yield pa.RecordBatch.from_pylist([part()], _PARTS)

    return ordered.mapInArrow(
        run, "conv_id long, part long, roles array<string>, texts array<string>, letters string, digests array<binary>"
    )


def mark_repeats(parts: DataFrame) -> DataFrame:
    """``conv_id, part, letters, repeats``: rows whose role and text an earlier row has are marked as gone;
    ``repeats`` counts those that aren't blank."""
    rows = parts.select("conv_id", "part", F.posexplode("digests").alias("place", "digest"))
    first = rows.groupBy("conv_id", "digest").agg(F.count("*").alias("n"), F.min(F.struct("part", "place")).alias("first"))
    later = (
        rows.join(first.where("n > 1"), ["conv_id", "digest"])
        .where(F.struct("part", "place") != F.col("first"))
        .groupBy("part").agg(F.collect_list("place").alias("later"))
    )
    joined = parts.select("conv_id", "part", F.col("letters").alias("seen")).join(later, "part", "left")
    letter_at = lambda i: F.substring("seen", i + 1, F.lit(1))
    marked = F.transform(
        F.sequence(F.lit(0), F.length("seen") - 1), lambda i: F.when(F.array_contains("later", i), F.lit(GONE)).otherwise(letter_at(i))
    )
    repeats = F.size(F.filter(F.transform("later", letter_at), lambda letter: letter != GONE))
    return joined.select(
        "conv_id", "part",
        F.when(F.col("later").isNull(), F.col("seen")).otherwise(F.array_join(marked, "")).alias("letters"),
        F.when(F.col("later").isNull(), 0).otherwise(repeats).alias("repeats"),
    )


def solve_parts(parts: DataFrame) -> DataFrame:
    """Add ``behind``, the levelled costs behind each part's last row, and ``last`` to ``parts(conv_id, part, letters)``."""
    costs = "array<int>"
    follows = parts.select("conv_id", F.col("part").alias("next"))
    # The next part of the same conversation: parts are numbered in order, but not without gaps between tasks.
    order = parts.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    chained = link_parts(follows.join(order, "conv_id"))
    state = parts.join(chained, "part", "left").select(
        "*", F.lit(list(END)).cast(costs).alias("behind"), F.lit(None).cast(costs).alias("old"), F.lit(None).cast(costs).alias("front")
    )
    names = state.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = Solver()
        for batch in slices(batches):
            rows = zip(*(batch.column(name).to_pylist() for name in ("letters", "behind", "old", "front")))
            fronts = [
                solver.front(letters, tuple(behind), old and tuple(old), front and tuple(front)) for letters, behind, old, front in rows
            ]
            place = batch.schema.get_field_index("front")
            yield batch.set_column(place, "front", pa.array(fronts, pa.list_(pa.int32())))

    solved = settle(state.mapInArrow(run, state.schema), "solved-parts")
    while True:
        following = solved.where("next is not null").join(
            solved.select(F.col("part").alias("next"), F.col("front").alias("found")), "next"
        )
        changed = following.where("behind != found").withColumn("old", F.col("behind")).withColumn("behind", F.col("found"))
        changed = settle(changed.select(names), "open-parts")
        if changed.isEmpty():
            return solved.select("conv_id", "part", "letters", "repeats", "behind", F.col("next").isNull().alias("last"))
        same = solved.join(changed.select("part"), "part", "left_anti").select(names)
        solved = settle(same.union(changed.mapInArrow(run, state.schema)), "solved-parts")


def link_parts(parts: DataFrame) -> DataFrame:
    """``part, next`` for consecutive parts of the same conversation; ``parts(conv_id, next)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = before = None
        for batch in batches:
            found = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] == conv:
                    found.append((before, row[1]))
                conv, before = row
            ends = list(zip(*found)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["part", "next"])

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "next").mapInArrow(run, "part long, next long")


def trace_edits(solved: DataFrame) -> DataFrame:
    """``part, edits, entry`` of every solved part: its edits, and the state in which it is entered."""

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = Solver()
        for batch in slices(batches):
            rows = zip(*(batch.column(name).to_pylist() for name in ("letters", "behind", "last")))
            ways = [
                [dict(zip(("edits", "after"), solver.trace(letters, tuple(behind), state, last))) for state in STATES]
                for letters, behind, last in rows
            ]
            kind = pa.list_(pa.struct([("edits", pa.string()), ("after", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(ways, kind)], ["conv_id", "part", "ways"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, NOTHING
        for batch in slices(batches):
            edits, entries = [], []
            for next_conv, ways in zip(batch["conv_id"].to_pylist(), batch["ways"].to_pylist()):
                if next_conv != conv:
                    conv, state = next_conv, NOTHING
                edits.append(ways[state]["edits"])
                entries.append(state)
                state = ways[state]["after"]
            yield pa.RecordBatch.from_arrays([batch["part"], pa.array(edits), pa.array(entries, pa.int32())], ["part", "edits", "entry"])

    ways = solved.mapInArrow(trace, "conv_id long, part long, ways array<struct<edits string, after int>>")
    return ways.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(chain, "part long, edits string, entry int")


def apply_edits(edits: str, state: int, roles: list[str], texts: list[str]) -> list[dict]:
    """The turns of a part after its edits."""
    turns, rows = [], iter(zip(roles, texts))
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
        turns.append({"role": role if edit == "K" else NAMES[state], "text": text})
    return turns


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair every conversation of ``rows(conv_id, turn, role, text)``, in parts of at most 256 rows.

    Returns ``conv_id``, ``part`` (increasing along a conversation), ``edits``, the repaired ``turns`` (``role,
    text``), the ``roles`` before the repair, how many rows are ``blank``, ``duplicate`` (role and text stand in an
    earlier row) or ``truncated`` (not ending in a full stop, exclamation or question mark), each row counted
    once and in this order, and the ``cost``.

    Rows are taken by turn, those without one first; rows of the same turn by role, then text.  A null role or
    text counts as one space.  A role counts by its initial; rows of other roles need a new one or go.
    Rows without a ``conv_id`` are left out.
    """
    parts = settle(cut_parts(rows), "conversation-parts")
    solved = solve_parts(settle(mark_repeats(parts), "marked-parts"))
    traced = trace_edits(solved).join(solved.select("part", F.col("letters").alias("judged"), "repeats"), "part")
    joined = parts.drop("digests", "letters").join(traced, "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for row in batch.to_pylist():
                letters, edits = row["judged"], row["edits"]
                stay = [edit for edit in edits if edit != "I"]
                cost = DELETE * edits.count("D") + INSERT * edits.count("I") + RENAME * edits.count("R")
                cost += sum(TRUNCATED for letter, edit in zip(letters, stay) if letter.isupper() and edit != "D")
                turns = apply_edits(edits, row["entry"], row["roles"], row["texts"])
                faults = letters.count(GONE) - row["repeats"], row["repeats"], sum(map(str.isupper, letters))
                found.append((row["conv_id"], row["part"], edits, turns, row["roles"], *faults, cost))
            columns = list(zip(*found)) or [[]] * len(_REPAIRED)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _REPAIRED.types)], _REPAIRED.names)

    return joined.mapInArrow(
        run,
        "conv_id long, part long, edits string, turns array<struct<role string, text string>>, roles array<string>, "
        "blank long, duplicate long, truncated long, cost long",
    )


_REPAIRED = pa.schema(
    [
        ("conv_id", pa.int64()), ("part", pa.int64()), ("edits", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("roles", pa.list_(pa.string())),
        ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("cost", pa.int64()),
    ]
)

_SUMS = ("blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows``: what was wrong, the edits, and a checksum of the repaired turns.

    Beside the counts of ``repair_conversations``: ``gaps`` (turn numbers missing between the first and the last)
    and ``illegal`` (neighbours whose roles don't follow each other).  ``audit`` holds all edits, and
    ``repaired_sha256`` is over the lines ``role:text``.
    """
    repaired = repair_conversations(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A conversation's parts pass by in order, so its text is never held whole.
        conv = counts = audit = digest = first = before = None

        def report() -> tuple:
            return conv, *(counts[name] for name in _SUMS), "".join(audit), digest.hexdigest()

        def batch_of(found: list) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[]] * 8
            kinds = [pa.int64()] * 6 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", *_SUMS, "audit", "repaired_sha256"])

        for batch in slices(batches):
            found = []
            for row in batch.to_pylist():
                if counts is None or row["conv_id"] != conv:
                    if counts is not None:
                        found.append(report())
                    conv, counts = row["conv_id"], dict.fromkeys(_SUMS, 0)
                    audit, digest, first, before = [], hashlib.sha256(), True, None
                for name in ("blank", "duplicate", "truncated", "cost"):
                    counts[name] += row[name]
                for role in row["roles"]:
                    counts["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
                    before = role[:1]
                for turn in row["turns"]:
                    digest.update(f"{'' if first else chr(10)}{turn['role']}:{turn['text']}".encode())
                    first = False
                audit.append(row["edits"])
            yield batch_of(found)
        if counts is not None:
            yield batch_of([report()])

    schema = ", ".join(["conv_id long", *(f"{name} long" for name in _SUMS), "audit string", "repaired_sha256 string"])
    turns = rows.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long")).distinct()
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    return gaps.join(repaired.mapInArrow(run, schema), "conv_id")
