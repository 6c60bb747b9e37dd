import hashlib
import random
import re
from itertools import groupby, product

import pytest
from chartlake.llm.conversation_repair import cheapest_edits, repair_turns, summarise_repairs

MOST_TURNS = 6
COST = {"D": 4, "I": 3, "K": 0, "R": 3}


def all_edits(turns, state="", cost=0):
    """Every way to edit a few turns that costs no more than deleting all of them."""
    if cost + 4 * len(turns) > 4 * MOST_TURNS:
        return
    fits = "a" if state[-1:] == "u" else "u"
    yield from (("I" + e, c) for e, c in all_edits(turns, state + fits, cost + 3))
    if not turns:
        if re.fullmatch("(s?(ua)+)?", state):
            yield "", cost
        return
    (role, fault), rest = turns[0], turns[1:]
    yield from (("D" + e, c) for e, c in all_edits(rest, state, cost + 4))
    if fault not in ("blank", "duplicate"):
        more = 3 if fault else 0
        if re.fullmatch("s?(ua)*u?", state + role) and role:
            yield from (("K" + e, c) for e, c in all_edits(rest, state + role, cost + more))
        yield from (("R" + e, c) for e, c in all_edits(rest, state + fits, cost + more + 3))


def brute_force(turns):
    return min(all_edits(turns), key=lambda x: (x[1], x[0]))[0]


def runs(turns):
    return [(t, len(list(same))) for t, same in groupby(turns)]


def test_edits_equal_trying_all():
    kinds = [("s", None), ("u", None), ("a", None), ("x", None), ("u", "blank"), ("a", "truncated"), ("u", "truncated"), ("s", "truncated")]
    for n in range(4):
        for turns in product(kinds, repeat=n):
            assert cheapest_edits(runs(turns)) == brute_force(turns), turns
    rng = random.Random(3)
    for _ in range(60):
        turns = [t for _ in range(3) for t in [rng.choice(kinds)] * rng.randint(1, 2)]
        assert cheapest_edits(runs(turns)) == brute_force(turns), turns


def test_long_runs_equal_single_turns():
    turns = [("u", None)] * 70 + [("a", "truncated")] * 33 + [("s", None)] * 5
    assert cheapest_edits(runs(turns)) == cheapest_edits([(t, 1) for t in turns])


def plain_summary(turns):
    """The summary of made-up turns (turn, role, text), by plain rules."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t))
    seen, faults, found = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        if fault:
            found[fault] += 1
    initials = [r[:1] for _, r, _ in turns]
    audit = cheapest_edits([(t, 1) for t in zip(initials, faults, strict=True)])
    lines, rest, cost = [], list(zip(turns, faults, strict=True)), sum(COST[e] for e in audit)
    for edit in audit:
        fits = "assistant" if lines and lines[-1].startswith("u") else "user"
        if edit == "I":
            lines.append(f"{fits}:")
            continue
        (_, role, text), fault = rest.pop(0)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else fits}:{text}")
            cost += 3 * (fault == "truncated")
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *found.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("memory", [64 << 20, 100])
def test_conversations_equal_plain_rules(spark, memory):
    rng, rows = random.Random(8), []
    for conv in [None, *range(60)]:  # made-up conversations with every fault
        for _ in range(rng.randint(1, 12)):
            role, text = rng.choice(["user", "user", "assistant", "assistant", "system", "", "tool", None]), rng.choice(["Yes.", "No", " \n", "", None, "Wait! ", "é?", f"{rng.random()}."])
            rows.append((conv, rng.choice([None, *range(9)]), role, text, "x"))
    rows += [(100, i, ["user", "assistant"][i % 2], f"{i}.", "x") for i in range(3000)] + [(101, 0, "user", "long " * 300_000, "x")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, edit string")
    own = lambda c: [r[1:4] for r in rows if r[0] == c]
    got = {r[0]: tuple(r[1:]) for r in summarise_repairs(repair_turns(turns, memory)).collect()}
    assert got == {c: plain_summary(own(c)) for c in {r[0] for r in rows}}
    assert summarise_repairs(repair_turns(turns.limit(0))).count() == 0
