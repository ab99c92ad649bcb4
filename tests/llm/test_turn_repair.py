"""Conversation repair against a search of all edits, on made-up turns."""

from __future__ import annotations

import functools
import random

from vellum.llm.turn_repair import cheapest_edits, find_edits, repaired_turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def by_all_edits(turns):
    """The cheapest edits by plain recursion over every place and last initial."""

    @functools.cache
    def rest(k, last, inserts):
        ways = [(0, "")] if k == len(turns) and last in ("", "a") else []
        if inserts < 3:
            ways += [(2 + cost, "I" + edits) for new in FOLLOWS[last].replace("s", "") for cost, edits in rest(k, new, inserts + 1)]
        if k < len(turns):
            initial, must_go, cut = turns[k]
            ways += [(3 + cost, "D" + edits) for cost, edits in rest(k + 1, last, 0)]
            if not must_go:
                ways += [(2 + cut + cost, "R" + edits) for new in FOLLOWS[last].replace("s", "") for cost, edits in rest(k + 1, new, 0)]
                if initial and initial in FOLLOWS[last]:
                    ways += [(cut + cost, "K" + edits) for cost, edits in rest(k + 1, initial, 0)]
        return [min(ways)] if ways else []

    for k in range(len(turns), 0, -1):
        for last in FOLLOWS:
            rest(k, last, 0)
    return rest(0, "", 0)[0]


def made_up(draw, n):
    return [(draw.choice(["s", "u", "u", "a", "a", "x", ""]), draw.random() < 0.2, draw.random() < 0.2) for _ in range(n)]


def test_edits_equal_those_of_a_full_search():
    draw = random.Random(3)
    for _ in range(1500):
        turns = made_up(draw, draw.randint(0, 9))
        assert cheapest_edits(turns) == by_all_edits(tuple(turns)), turns


def test_long_conversations_are_searched_in_spans():
    draw = random.Random(4)
    for n in (127, 128, 129, 300):
        turns = made_up(draw, n)
        assert cheapest_edits(turns) == by_all_edits(tuple(turns))


def test_every_fault_is_found_and_mended(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 3, "user", "And then?"),
        (1, 4, "assistant", " \t\n"),
        (1, 5, "assistant", "Yes  "),
        (2, None, None, None),
        (None, 7, "user", "Who am I?"),
        (None, None, "assistant", "Nobody."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, copies string, place int")
    edits = find_edits(turns).checkpoint()
    found = {r["conv_id"]: tuple(r)[1:8] for r in edits.collect()}
    assert found == {
        1: (1, 1, 1, 1, 3, 9, "KKDIKDK"),
        2: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 4, "IKKI"),
    }
    left = [tuple(r)[1:] for r in repaired_turns(turns, edits).where("conv_id = 1").orderBy("place").collect()]
    assert left == [
        (0, "K", "system", "Be kind."),
        (1, "K", "user", "Hello?"),
        (2, "I", "assistant", ""),
        (3, "K", "user", "And then?"),
        (4, "K", "assistant", "Yes  "),
    ]
    assert find_edits(turns.where("false")).count() == 0


