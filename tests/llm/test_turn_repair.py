"""Repairs against a plain search through all edits."""

from __future__ import annotations

import hashlib
import random

import pytest

from meridian.llm.turn_repair import repair_conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def faults(turns: list[tuple[str, str]]) -> list[str]:
    out, seen = [], set()
    for turn in turns:
        text = turn[1].strip(" \t\n\x0b\f\r")
        out.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return out


def cheapest(turns: list[tuple[str, str]]) -> tuple:
    """cost, audit and repaired turns, from the last turn back."""
    worst = (10**9, "", ())
    def inserted(best: dict) -> dict:
        for _ in range(2):
            for state in best:
                for role in ("user", "assistant"):
                    cost, audit, rest = best.get(NEXT.get((state, role[0])), worst)
                    best[state] = min(best[state], (cost + 3, "I" + audit, (f"{role}:", *rest)))
        return best
    best = inserted({"": (0, "", ()), "s": worst, "u": worst, "a": (0, "", ())})
    for (role, text), fault in reversed(list(zip(turns, faults(turns), strict=True))):
        extra, earlier = 3 * (fault == "truncated"), {}
        for state, (cost, audit, rest) in best.items():
            options = [(cost + 4, "D" + audit, rest)]
            for given, letter, price in ([] if fault in ("blank", "duplicate") else [(role, "K", 0), ("user", "R", 3), ("assistant", "R", 3)]):
                cost, audit, rest = best.get(NEXT.get((state, given[:1])), worst)
                options.append((cost + price + extra, letter + audit, (f"{given}:{text}", *rest)))
            earlier[state] = min(options)
        best = inserted(earlier)
    return best[""]


def report(turns: list[tuple[str, str]], numbers: list[int | None]) -> tuple:
    known, kinds = [n for n in numbers if n is not None], faults(turns)
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum((a[0][:1] or " ") + (b[0][:1] or " ") not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, rest = cheapest(turns)
    return gaps, *(kinds.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(rest).encode()).hexdigest()


def made_up_turns(n: int, rng: random.Random) -> list[tuple[str, str]]:
    """Chat turns made up for the test, many of them damaged."""
    roles = ["system", "user", "assistant"] if rng.random() < 0.5 else ["user", "assistant"]
    turns = [((["system"] + ["user", "assistant"] * n)[i + (roles[0] == "user")], f"text {i}.") for i in range(n)]
    for i in range(n):
        match rng.randrange(9):
            case 0: turns[i] = turns[i][0], rng.choice(["", " \n\t", "\x0b"])
            case 1: turns[i] = turns[i][0], rng.choice(["cut off", "cut. off \n", "é"])
            case 2: turns[i] = turns[rng.randrange(n)]
            case 3: turns[i] = rng.choice(["user", "assistant", "system", "tool", "", "User"]), turns[i][1]
    return turns


def check(spark, conversations: dict[int | None, tuple[list, list]]) -> None:
    rows = [(conv, number, *turn, "x") for conv, (turns, numbers) in conversations.items() for turn, number in zip(turns, numbers, strict=True)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, _conv string").repartition(3)
    repaired, got = repair_conversations(df)
    assert {r["conv_id"]: tuple(r)[1:] for r in got.collect()} == {c: report(*both) for c, both in conversations.items()}
    lines: dict[int | None, list[str]] = {c: [] for c in conversations}
    for r in sorted(repaired.collect(), key=lambda r: (r["_place"], r["_nth"])):
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert lines == {c: list(cheapest(turns)[2]) for c, (turns, _) in conversations.items()}


def test_matches_plain_search(spark):
    rng = random.Random(5)
    conversations: dict = {}
    for conv in [None, *range(400)]:
        n = rng.randint(1, 9)
        conversations[conv] = made_up_turns(n, rng), sorted(rng.sample(range(n + 3), n))
    check(spark, conversations)


def test_long_conversation_spans_many_blocks(spark):
    rng = random.Random(6)
    check(spark, {1: (made_up_turns(1500, rng), list(range(1500))), 2: (made_up_turns(3, rng), [None, 4, 9])})


def test_no_turns_and_nulls(spark):
    schema = "conv_id long, turn int, role string, text string"
    df = spark.createDataFrame([(1, 1, None, None), (1, None, "user", "a.")], schema)
    ids = spark.createDataFrame([(1,), (None,), (7,), (7,)], "conv_id long")
    got = {r["conv_id"]: r for r in repair_conversations(df, ids)[1].collect()}
    assert set(got) == {1, 7, None} and got[1]["audit"] == "KDI" and got[1]["blank"] == 1
    assert tuple(got[7])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair_conversations(df.limit(0))[1].count() == 0


@pytest.mark.parametrize("roles, cost, audit", [("ua", 0, "KK"), ("au", 6, "IKKI"), ("uu", 3, "KR"), ("sua", 0, "KKK"), ("s", 4, "D")])
def test_known_repairs(roles, cost, audit):
    turns = [({"s": "system", "u": "user", "a": "assistant"}[r], f"{i}.") for i, r in enumerate(roles)]
    assert cheapest(turns)[:2] == (cost, audit)
