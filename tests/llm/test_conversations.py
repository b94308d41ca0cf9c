"""Repairs of made-up conversations against a plain search for the cheapest edits."""

import hashlib
import heapq
import random

from helpers_llm import in_order

from crema.llm import conversations as cv

GIVEN = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """Cost, letters and turns of the best repair; turns are role, text and fault."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    ways, done = [(0, "", 0, "", ())], set()
    while ways:
        cost, letters, i, last, kept = heapq.heappop(ways)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, letters, kept
        for role in follows[last]:
            if role in GIVEN:
                heapq.heappush(ways, (cost + 5, letters + "I", i, role, (*kept, (GIVEN[role], ""))))
            if i < len(turns) and turns[i][2] not in ("blank", "duplicate"):
                own, text, fault = turns[i]
                late = 5 if fault else 0
                if own[0] == role:
                    heapq.heappush(ways, (cost + late, letters + "K", i + 1, role, (*kept, (own, text))))
                elif role in GIVEN:
                    heapq.heappush(ways, (cost + late + 1, letters + "R", i + 1, role, (*kept, (GIVEN[role], text))))
        if i < len(turns):
            heapq.heappush(ways, (cost + 2, letters + "D", i + 1, last, kept))


def first_faults(turns):
    seen, found = set(), []
    for role, text in turns:
        shown = text.strip(cv.WHITE_SPACE)
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for key in [None, *range(150)]:
        turns = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]),
                  rng.choice(["Yes.", "No!  \n", "", " \t", "cut off", f"So {rng.random()}?", "漢字."]))
                 for _ in range(rng.randrange(1, 14))]
        rows += [(key, 2 * i, role, text, "x") for i, (role, text) in enumerate(turns)]
        judged = first_faults(turns)
        cost, letters, kept = plain_repair(judged)
        expected.append((key, cost, letters, "\n".join(f"{r}:{t}" for r, t in kept), len(turns) - 1,
                         *(sum(t[2] == f for t in judged) for f in cv.FAULTS)))
    rng.shuffle(rows)
    numbered = cv.numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"))
    plans = cv.plan_repairs(numbered)
    repaired = cv.repaired_turns(numbered, plans)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    found = [(p.conv_id, p.cost, p.letters, "\n".join(lines.get(p.conv_id, [])), p.gaps, p.blank, p.duplicate, p.truncated)
             for p in plans.collect()]
    assert in_order(found) == in_order(expected)
    digests = {r.conv_id: r.sha256 for r in cv.conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_long_conversation_comes_in_parts(spark):
    turns = spark.range(25_001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    numbered = cv.numbered_turns(turns)
    plans = cv.plan_repairs(numbered).orderBy("part").collect()
    letters = "".join(p.letters for p in plans)
    assert [len(p.letters) for p in plans] == [10_000, 10_000, 5_000 + 1] and plans[0].cost == 2
    assert letters == "K" * 25_000 + "D"
    assert cv.repaired_turns(numbered, cv.plan_repairs(numbered)).count() == 25_000


def test_missing_values_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    numbered = cv.numbered_turns(spark.createDataFrame([(1, None, None, "a."), (1, None, "user", None), (1, 4, "user", "b.")], schema))
    plan = cv.plan_repairs(numbered).collect()
    assert [(p.letters, p.cost, p.gaps, p.blank, p.illegal) for p in plan] == [("RDR", 4, 0, 1, 2)]
    nothing = cv.numbered_turns(spark.createDataFrame([], schema))
    assert cv.plan_repairs(nothing).count() == 0
    assert cv.conversation_digests(cv.repaired_turns(nothing, cv.plan_repairs(nothing))).count() == 0
