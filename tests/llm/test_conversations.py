"""Conversation repair against a plain search over whole edit texts, on made-up chat turns."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from onramp.llm.conversations import repair_conversations, repaired_digests, repaired_turns

SPACE = " \t\n\x0b\x0c\r"
NEXT = {"0": {"s": "S", "u": "U"}, "S": {"u": "U"}, "U": {"a": "A"}, "A": {"u": "U"}}
SCHEMA = "conv_id long, turn long, role string, text string, cost int, conv string"


def cheapest(turns):
    """(cost, edits) of the best repair; ``turns`` holds (role initial, cut off, must go)."""
    def with_inserts(found):
        for _ in range(3):
            for state, (cost, edits) in list(found.items()):
                for role, target in NEXT[state].items():
                    if role != "s":
                        found[target] = min(found.get(target, (9 ** 9,)), (cost + 5, edits + "I"))
        return found

    best = with_inserts({"0": (0, "")})
    for initial, cut_off, must_go in turns:
        options = [(state, cost + 2, edits + "D") for state, (cost, edits) in best.items()]
        if not must_go:
            for state, (cost, edits) in best.items():
                for role, target in NEXT[state].items():
                    options += [(target, cost + 5 * cut_off, edits + "K")] * (role == initial)
                    options += [(target, cost + 5 * cut_off + 1, edits + "R")] * (role != "s")
        best = {}
        for state, *option in options:
            best[state] = min(best.get(state, (9 ** 9,)), tuple(option))
        best = with_inserts(best)
    return min(best[state] for state in "0A" if state in best)


def expected(turns):
    seen, marked, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        core = text.strip(SPACE)
        fault = ("blank" if not core else "duplicate" if (role, text) in seen
                 else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marked.append((role[:1], fault == "truncated", fault in ("blank", "duplicate")))
    return *counts.values(), *cheapest(marked)


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up chats: random ones, one of 3,000 user turns, one of copies of one turn, and odd rows."""
    rng = random.Random(11)
    rows = [(c, t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(
        ["Yes.", "No!", "cut off", " ", "", "Why?\n", f"Turn {t}."])) for c in range(150) for t in range(rng.randint(1, 12))]
    rows += [(500, t, "user", f"Question {t}?") for t in range(3000)]
    rows += [(501, 1, "user", "Again.")] * 400 + [(501, 2, "assistant", "Stop.")]
    rows += [(502, None, "user", "No turn number."), (502, 4, None, "No role."), (502, 7, "user", None),
             (None, 0, "user", "No id."), (None, 1, "assistant", "None either.")]
    return rows, spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(7)


def test_repairs_are_the_cheapest(chats):
    rows, turns = chats
    got = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    known = [(c, t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows]
    assert got.keys() == {r[0] for r in rows}
    for conv, own in groupby(known, key=lambda r: r[0]):
        own = [r[2:] for r in own]
        r = got[conv]
        assert (r["blank"], r["duplicate"], r["truncated"], r["cost"], r["audit"]) == expected(own), conv
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
    assert (got[502]["gaps"], got[None]["gaps"], got[501]["gaps"]) == (2, 0, 0)


def test_repaired_turns_alternate_and_keep_their_texts(chats):
    rows, turns = chats
    repairs = repair_conversations(turns)
    texts = {(c, x) for c, _, _, x in rows}
    left = sorted(repaired_turns(turns, repairs).collect(), key=lambda r: (r["conv_id"] is None, r["conv_id"] or 0, r["place"]))
    for conv, own in groupby(left, key=lambda r: r["conv_id"]):
        own = list(own)
        roles = "".join(r["role"][:1] for r in own).removeprefix("s")
        assert roles and roles == "ua" * (len(roles) // 2)
        assert all((r["edit"] == "I" and not r["text"]) or (conv, r["text"]) in texts for r in own)
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repaired_digests(turns, repairs).collect()}
    assert len(digests) == repairs.count()


def test_a_long_conversation_is_repaired_in_parts(spark, chats):
    _, turns = chats
    long_one = turns.where("conv_id = 500")
    whole = repair_conversations(long_one.coalesce(1)).first()
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert repair_conversations(long_one).first() == whole
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_no_turns_give_no_conversations(chats):
    empty = chats[1].where(F.lit(False))
    repairs = repair_conversations(empty)
    assert repairs.count() == repaired_turns(empty, repairs).count() == repaired_digests(empty, repairs).count() == 0
