"""Repairs of made-up conversations against a search through all edits."""

import hashlib
import heapq
import random

import pytest

from brewchain.llm.conversation_repair import apply_repairs, cheapest_edits, conversation_digests, plan_repairs

SCHEMA = "conv_id long, turn long, role string, text string, digest string, part int, audit string"


def search(shape):
    """The cheapest edits by trying all, cheapest and then alphabetically first ones before others."""
    todo, done = [(0, "", 0, "")], set()
    while todo:
        cost, audit, at, roles = heapq.heappop(todo)
        core = roles[roles.startswith("s"):]
        if core != ("ua" * len(core))[: len(core)]:
            continue
        if at == len(shape) and (not roles or (core and len(core) % 2 == 0)):
            return cost, audit
        if (at, roles, audit) in done or len(audit) > 2 * len(shape) + 2:
            continue
        done.add((at, roles, audit))
        for role in "ua":
            heapq.heappush(todo, (cost + 3, audit + "I", at, roles + role))
        if at < len(shape):
            turn = shape[at]
            heapq.heappush(todo, (cost + 4, audit + "D", at + 1, roles))
            if turn != "x":
                extra = 3 * turn.isupper()
                heapq.heappush(todo, (cost + extra, audit + "K", at + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(todo, (cost + 3 + extra, audit + "R", at + 1, roles + role))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4])
def test_edits_equal_a_full_search(length):
    draw = random.Random(length)
    shapes = {"".join(draw.choice("suaoSUAOx") for _ in range(length)) for _ in range(60)}
    for shape in shapes:
        assert cheapest_edits(shape) == search(shape), shape


def test_edits_of_long_conversations():
    assert cheapest_edits("ua" * 2000) == (0, "K" * 4000)
    assert cheapest_edits("s" + "ua" * 300 + "x") == (4, "K" * 601 + "D")
    assert cheapest_edits("u" * 300) == (3 * 300 // 2, "KR" * 150)  # a new role for each second turn


@pytest.fixture(scope="module")
def repaired(spark):
    # made-up conversations: a sound one, one with every fault, one without any turn worth keeping, odd values
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, None, "system", "Be kind."), (2, 1, "user", "How?"), (2, 1, "user", "How?"), (2, 4, "assistant", " \t"), (2, 6, "assistant", "so, and so "),
        (3, 5, "user", ""), (3, 7, "tool", None),
        (4, 2, None, "Why?"), (4, 1, "assistant", "Because."),
        (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "clashing", 7, "name") for r in rows], SCHEMA).repartition(3)
    plans = plan_repairs(turns).cache()
    return plans, apply_repairs(turns, plans)


def test_faults_and_edits(repaired):
    found = {r["conv_id"]: tuple(r)[1:] for r in repaired[0].collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 1, 1, 1, 2, 11, "KKDDK"),
        3: (1, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 1, *search("ao")),
    }


def test_repaired_turns_and_digests(repaired):
    plans, turns = repaired
    rows = {}
    for r in turns.collect():
        rows.setdefault(r["conv_id"], []).append(r)
    texts = {k: [(r["role"], r["text"]) for r in sorted(v, key=lambda r: r["position"])] for k, v in rows.items()}
    assert texts[1] == [("user", "Hi."), ("assistant", "Hello!")]
    assert texts[2] == [("system", "Be kind."), ("user", "How?"), ("assistant", "so, and so ")]
    assert 3 not in texts
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(turns).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in v).encode()).hexdigest() for k, v in texts.items()}


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = plan_repairs(turns)
    assert plans.count() == 0 and apply_repairs(turns, plans).count() == 0
