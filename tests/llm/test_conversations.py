"""Cheapest edits against all edits there are, and reports against a plain statement of the rules."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from civicflow.llm import conversations

INSERTS = ["", "u", "a", "ua", "au"]


def every_repair(turns):
    """(cost, edits, letters) of every way to make a good conversation of a few turns."""
    for plan in itertools.product(INSERTS, *itertools.chain.from_iterable(("KDUA", INSERTS) for _ in turns)):
        if any(turn[1] in "bd" and letter != "D" for turn, letter in zip(turns, plan[1::2], strict=True)):
            continue
        roles = plan[0] + "".join({"K": turn[0], "D": ""}.get(letter, letter.lower()) + after for turn, letter, after in zip(turns, plan[1::2], plan[2::2], strict=True))
        if re.fullmatch("(s?(ua)+)?", roles):
            letters = "".join(plan)
            edits = letters.translate(str.maketrans("UAua", "RRII"))
            cut = sum(turn[1] == "t" and letter != "D" for turn, letter in zip(turns, plan[1::2], strict=True))
            yield 3 * edits.count("D") + 2 * (edits.count("R") + edits.count("I")) + cut, edits, letters


def test_cheapest_edits_against_all_edits():
    marks = [r + f for r in "sua?" for f in "-tb"]
    cases = [(), *itertools.product(marks, repeat=1), *itertools.product(marks, repeat=2)]
    cases += random.Random(1).sample(list(itertools.product(marks, repeat=3)), 40)
    for turns in cases:
        assert "".join(conversations.cheapest_edits("".join(turns))) == min(every_repair(turns))[2], turns


def test_least_edits_of_long_conversations():
    """One table over all states that keeps whole strings, instead of dividing."""
    draw = random.Random(2)
    for size in (7, 30, 101):
        marks = [draw.choice("suuaa?") + draw.choice("---tbd") for _ in range(size)]
        best = {conversations.START: (0, "", "")}
        for mark in marks:
            found = {}
            for state, (cost, edits, letters) in best.items():
                for after, (more, edit, letter) in conversations._steps(mark)[state].items():
                    found[after] = min(found.get(after, (10**9,)), (cost + more, edits + edit, letters + letter))
            best = found
        ends = [(c + 2 * len(tail), e + "I" * len(tail), w + tail) for s, (c, e, w) in best.items() for tail in [("", "ua", "a", "")[s]]]
        assert "".join(conversations.cheapest_edits("".join(marks))) == min(ends)[2]


def plain_report(rows):
    """Faults of one conversation's rows (turn, role, text), and its roles and faults."""
    rows = sorted(((t is not None, t or 0), " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    numbers = {t[1] for t, _, _ in rows if t[0]}
    counts = {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "b": 0, "d": 0, "t": 0, "-": 0}
    seen, marks = set(), []
    for _, role, text in rows:
        told = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "b" if not told else "d" if (role, text) in seen else "t" if told[-1] not in ".!?" else "-"
        seen.add((role, text))
        counts[fault] += 1
        marks.append((role[:1] if role[:1] in tuple("sua") else "?") + fault)
    initials = [r[:1] for _, r, _ in rows]
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return rows, counts, marks


def test_reports_of_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_SEGMENT_BITS", 2)  # long conversations span several segments
    draw = random.Random(6)
    texts = ["Made up.", "Made up", "Why?", "", " \n", None, "Zoë said: no!\n", "\x1c", "a" * 5000 + ".", "x:y"]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]), draw.choice(texts)) for c in range(60) for _ in range(draw.randrange(1, 4))]
    rows += [(100, t, draw.choice(["user", "assistant"]), f"Line {t}{draw.choice(['.', ''])}") for t in range(150)] + [(None, 1, "user", "Lost.")]
    rows += [(101, t, "user", "Again.") for t in (-(2**63), 2**63 - 1, 5)] + [(102, None, None, None)]
    table = spark.createDataFrame([(*r, "kept out") for r in rows], "conv_id long, turn long, role string, text string, place string")
    found = {r["conv_id"]: r for r in conversations.repair_report(table.repartition(5)).collect()}
    assert set(found) == {r[0] for r in rows} - {None}
    for conversation, result in found.items():
        ordered, counts, marks = plain_report([r[1:] for r in rows if r[0] == conversation])
        letters = conversations.cheapest_edits("".join(marks))
        lines = []
        for (_, role, text), done in zip(ordered, letters, strict=True):
            names = {"K": f"{role}:{text}", "U": f"user:{text}", "A": f"assistant:{text}", "u": "user:", "a": "assistant:"}
            lines += [names[letter] for letter in done if letter != "D"]
        audit = "".join(letters).translate(str.maketrans("UAua", "RRII"))
        gaps = counts["gaps"] if counts["gaps"] < 2**63 else 0
        assert tuple(result) == (conversation, gaps, counts["b"], counts["d"], counts["t"], counts["illegal"], result["cost"], audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_empty_table(spark):
    assert conversations.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
