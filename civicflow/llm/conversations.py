"""Repair of damaged conversations with the fewest edits.

A good conversation is empty, or an optional system turn and then user and assistant by turns. What
is left of a damaged one is kept, given another role, deleted or filled up with empty turns. The
cheapest edits are found in linear space by divide and conquer: the costs of reaching each of four
states from the front and from the back meet at the middle turn, which fixes the state there, and
both halves are solved in the same way. A conversation is held as two characters a turn, never as
its texts; those are joined back turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import materialize

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: What has to be inserted at the end of a conversation in each state.
_CLOSING = ("", "ua", "a", "")
_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: Edits by the letters used here: keep, delete, make a turn the user's or the assistant's, insert one of theirs.
_EDITS = str.maketrans("KDUAua", "KDRRII")
#: Bits of a turn's place that count turns within a segment, of which one task holds the marks.
_SEGMENT_BITS = 12

_SPACE = r"\x20\x09-\x0D"


def _next_role(state: int) -> str:
    return "a" if state == USER else "u"


@lru_cache(maxsize=None)
def _steps(turn: str) -> tuple[dict[int, tuple[int, str, str]], ...]:
    """For each state before a turn (role initial and fault), the best way into each state behind it.

    A way is its cost, its edits and its letters: insertions, then what becomes of the turn.
    """
    role, fault = turn
    ways: list[dict[int, tuple[int, str, str]]] = []
    for start in range(4):
        best: dict[int, tuple[int, str, str]] = {}
        state, inserted = start, ""
        for _ in range(3):
            options = [("D", state)]
            if fault not in "bd":
                other = _next_role(state)
                options.append((other.upper(), _AFTER[other, state]))
                if (role, state) in _AFTER:
                    options.append(("K", _AFTER[role, state]))
            for letter, after in options:
                edits = (inserted + letter).translate(_EDITS)
                cost = sum(map(_COSTS.__getitem__, edits)) + (fault == "t" and letter != "D")
                best[after] = min(best.get(after, (inf, "", "")), (cost, edits, inserted + letter))
            inserted += _next_role(state)
            state = _AFTER[_next_role(state), state]
        ways.append(best)
    return tuple(ways)


@lru_cache(maxsize=None)
def _forward(costs: tuple, ranks: tuple, turn: str) -> tuple[tuple, tuple]:
    """Costs of the four states after one more turn, and how their least edits compare.

    Edits so far end with the same turn, so none begins with another, and their order stays when more follow.
    """
    found: dict[int, tuple] = {}
    for before, ways in enumerate(_steps(turn)):
        if costs[before] < inf:
            for after, (cost, edits, _) in ways.items():
                found[after] = min(found.get(after, (inf,)), (costs[before] + cost, ranks[before], edits))
    order = sorted(found, key=lambda state: found[state][1:])
    least = min(way[0] for way in found.values())
    return tuple(found[s][0] - least if s in found else inf for s in range(4)), tuple(order.index(s) if s in found else 4 for s in range(4))


@lru_cache(maxsize=None)
def _backward(costs: tuple, turn: str) -> tuple:
    """Costs from the four states before a turn to the end, given those behind it."""
    found = [min(cost + costs[after] for after, (cost, _, _) in ways.items()) for ways in _steps(turn)]
    return tuple(c - min(found) for c in found)


def _only(state: int) -> tuple:
    return tuple(0 if s == state else inf for s in range(4))


def _solve(marks: str, low: int, high: int, start: int, goal: tuple, letters: list[str]) -> int:
    """Append the letters of the best edits of turns low to high; returns the state they end in."""
    if high - low == 1:
        ways = _steps(marks[2 * low : 2 * high])[start]
        end = min(ways, key=lambda after: (ways[after][0] + goal[after], ways[after][1]))
        letters.append(ways[end][2])
        return end
    middle = (low + high) // 2
    costs, ranks, rest = _only(start), (0, 0, 0, 0), goal
    for at in range(2 * low, 2 * middle, 2):
        costs, ranks = _forward(costs, ranks, marks[at : at + 2])
    for at in range(2 * high - 2, 2 * middle - 2, -2):
        rest = _backward(rest, marks[at : at + 2])
    crossing = min(range(4), key=lambda state: (costs[state] + rest[state], ranks[state]))
    _solve(marks, low, middle, start, _only(crossing), letters)
    return _solve(marks, middle, high, crossing, goal, letters)


def cheapest_edits(marks: str) -> list[str]:
    """For each turn, given as its role's initial and its fault, the letters of what is done at it.

    Faults are b (blank), d (duplicate), t (truncated) and ``-``. Of equally cheap edits the least
    in ASCII order are taken. What is inserted at the end counts to the last turn.
    """
    letters: list[str] = []
    if marks:
        end = _solve(marks, 0, len(marks) // 2, START, tuple(2 * len(c) for c in _CLOSING), letters)
        letters[-1] += _CLOSING[end]
    return letters


_REPAIR = "illegal long, cost long, audit string, letters array<array<string>>"


def _repairs(conversations: pa.Array) -> pa.Array:
    """Repairs of conversations, each given as the marks of its segments in a row."""
    found = []
    for segments in conversations.to_pylist():
        marks = "".join(segments)
        roles, letters = marks[::2], cheapest_edits(marks)
        audit = "".join(letters).translate(_EDITS)
        cut = sum(mark == "t" and "D" not in done for mark, done in zip(marks[1::2], letters, strict=True))
        ends, parts = 0, []
        for segment in segments:
            parts.append(letters[ends : ends + len(segment) // 2])
            ends += len(segment) // 2
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        found.append({"illegal": illegal, "cost": sum(map(_COSTS.__getitem__, audit)) + cut, "audit": audit, "letters": parts})
    return pa.array(found, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("letters", pa.list_(pa.list_(pa.string())))]))


def place_turns(turns: DataFrame) -> DataFrame:
    """Write turns in the order of their conversations, numbered by ``place``.

    Turns of one number (or none, which come first) are ordered by role and text. The rows are
    spread over tasks by range, so several share a long conversation.
    """
    filled = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role"]
    ranged = filled.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
    return materialize(ranged.withColumn("place", F.monotonically_increasing_id()), "conversation-turns")


def plan_repairs(placed: DataFrame) -> DataFrame:
    """One row per conversation: its faults, its cheapest edits (``audit``), and their letters by place."""
    text = F.col("text")
    firsts = placed.groupBy("conv_id", "role", F.md5(text)).agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("is_first"))
    fault = F.when(~text.rlike(f"[^{_SPACE}]"), "b").when(text.rlike(rf"[^{_SPACE}.!?][{_SPACE}]*\z"), "t").otherwise("-")
    role = F.substring("role", 1, 1)
    marks = placed.select("conv_id", "place", F.when(role.isin("s", "u", "a"), role).otherwise("?").alias("role"), fault.alias("fault"))
    repeated = F.col("is_first").isNull() & (F.col("fault") != "b")
    marks = marks.join(firsts, ["conv_id", "place"], "left").withColumn("fault", F.when(repeated, "d").otherwise(F.col("fault")))

    counts = {"blank": "b", "duplicate": "d", "truncated": "t"}
    in_order = F.array_sort(F.collect_list(F.struct("place", F.concat("role", "fault").alias("mark"))))
    segments = marks.groupBy("conv_id", F.shiftright("place", _SEGMENT_BITS)).agg(
        F.min("place").alias("first"), F.array_join(F.transform(in_order, lambda x: x["mark"]), "").alias("marks"), *[F.count_if(F.col("fault") == f).alias(c) for c, f in counts.items()]
    )
    whole = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "marks"))).alias("segments"), *[F.sum(c).alias(c) for c in counts])
    planned = whole.withColumn("repair", F.arrow_udf(_repairs, _REPAIR)(F.transform("segments", lambda x: x["marks"])))
    by_place = F.arrays_zip(F.transform("segments", lambda x: x["first"]).alias("first"), F.col("repair.letters").alias("letters"))
    return materialize(planned.select("conv_id", *counts, "repair.illegal", "repair.cost", "repair.audit", by_place.alias("edits")), "conversation-repairs")


def repaired_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """Every edit in order: ``conv_id``, ``place``, ``step`` at that place, ``edit``, ``role``, ``text``.

    ``edit`` is K (kept), R (given another role), D (deleted: no role and text) or I (inserted, with
    an empty text).
    """
    segments = plans.select("conv_id", F.explode("edits").alias("segment")).select("conv_id", "segment.first", F.posexplode("segment.letters").alias("at", "letters"))
    at_places = segments.select("conv_id", (F.col("first") + F.col("at")).alias("place"), "letters")
    steps = at_places.join(placed, ["conv_id", "place"]).select("conv_id", "place", "role", "text", F.posexplode(F.split("letters", "")).alias("step", "letter"))
    letter = F.col("letter")
    role = F.when(letter == "K", F.col("role")).when(F.lower(letter) == "u", "user").when(F.lower(letter) == "a", "assistant")
    text = F.when(letter.isin("u", "a"), "").when(letter != "D", F.col("text"))
    return steps.select("conv_id", "place", "step", F.translate(letter, "UAua", "RRII").alias("edit"), role.alias("role"), text.alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive together and in order."""
    current, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], ids), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    for batch in batches:
        ids = batch.column(0).type
        for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if digest is not None and conversation == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    yield done()
                current, digest = conversation, hashlib.sha256()
            digest.update(line.as_py().encode())
    if digest is not None:
        yield done()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair, and the result's SHA-256.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left behind, and so
    are rows without a conv_id. A null role or text counts as one space. Each turn's first fault
    counts: blank, duplicate (role and text seen earlier) or truncated (no closing ``.!?``). ``gaps``
    are missing turn numbers, ``illegal`` pairs of neighbours whose roles can't follow each other.
    ``repaired_sha256`` is that of the lines ``role:text``. An empty table gives an empty report.
    """
    placed = place_turns(turns)
    plans = plan_repairs(placed)
    numbers = F.count_distinct("turn")
    missing = F.coalesce((F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1 - numbers).try_cast("long"), F.lit(0).cast("long"))
    gaps = placed.groupBy("conv_id").agg(missing.alias("gaps"))
    lines = repaired_turns(placed, plans).where("edit != 'D'").select("conv_id", F.concat_ws(":", "role", "text").alias("line"), "place", "step")
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
    digests = ordered.mapInArrow(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
    sha256 = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return plans.join(gaps, "conv_id").join(digests, "conv_id", "left").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", sha256)
