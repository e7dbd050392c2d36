"""Conversation repair against a plain search for the cheapest edits. All turns are made up."""

import heapq
import random

from ledgerlake.llm import conversations

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(turns):
    """Tries edits one by one, cheapest first, keeping track of the last role alone."""
    waiting = [(0, "", 0, "")]
    done = set()
    while waiting:
        cost, audit, at, last = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in done or cost > 60:
            continue
        done.add((at, last))
        for role, state in NEXT[last].items():
            if role != "s":
                heapq.heappush(waiting, (cost + 2, audit + "I", at, state))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                for role, state in NEXT[last].items():
                    if role == initial:
                        heapq.heappush(waiting, (cost + (fault == "truncated"), audit + "K", at + 1, state))
                    if role != "s":
                        heapq.heappush(waiting, (cost + 2 + (fault == "truncated"), audit + "R", at + 1, state))


def test_cheapest_edits_match_a_plain_search():
    pick = random.Random(7)
    for _ in range(1500):
        turns = [(pick.choice("ssuuuaaax "), pick.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(pick.randint(0, 9))]
        assert conversations.cheapest_edits(turns) == cheapest(turns), turns


def test_edits_leave_a_sound_conversation():
    turns = [("user", "Hi."), ("user", "Hi."), ("user", "So?"), ("bot", "Well"), ("system", "Be brief."), ("assistant", "")]
    report = conversations.repair([(i * 2, *turn) for i, turn in enumerate(turns)])
    assert report[:7] == (5, 1, 1, 1, 5, 13, "KDIKDRD")
    assert [tuple(t.values()) for t in report[7]] == [("user", "Hi."), ("assistant", ""), ("user", "So?"), ("assistant", "Be brief.")]


def test_odd_rows(spark):
    rows = [(1, None, None, None, 0), (1, 3, "user", "A question?", 0), (1, 3, "user", "A question?", 0), (1, 4, "assistant", "An answer.", 0),
            (None, 1, "system", "Be kind.", 0), (3, 1, "", "\t\n ", 0), *((9, i, "ua"[i % 2], f"Turn {i}.", 0) for i in range(3000))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int").repartition(5)
    got = {r.conv_id: r for r in conversations.repaired(table).collect()}
    assert {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items() if i != 9} == {
        1: (0, 1, 1, 0, 2, 6, "DKDK"), None: (0, 0, 0, 0, 0, 3, "D"), 3: (0, 1, 0, 0, 0, 3, "D")}
    assert got[9].audit == "K" * 3000 and len(got[9].turns) == 3000 and got[1].turns[1].text == "An answer."
    assert conversations.repaired(table.limit(0)).count() == 0
