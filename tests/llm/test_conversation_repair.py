"""Repairing conversations. All turns are made up for the tests, some of them broken on purpose."""

import random
from functools import cache
from itertools import product

from vaultweave.llm import conversation_repair as repair


def plain_edits(initials, faults):
    """The cheapest edits, alphabetically first among equals, by trying everything."""
    @cache
    def best(at, last, inserted):
        found = [(0, "")] if at == len(initials) and last in ("", "a") else []
        given = "a" if last == "u" else "u"
        steps = [("I", 2, at, given, inserted + 1)] if inserted < 2 else []
        if at < len(initials):
            steps.append(("D", 3, at + 1, last, 0))
            if faults[at] not in "bd":
                more = faults[at] == "t"
                steps.append(("R", 2 + more, at + 1, given, 0))
                if last + initials[at] in ("s", "u", "su", "ua", "au"):
                    steps.append(("K", more, at + 1, initials[at], 0))
        for letter, cost, *after in steps:
            rest = best(*after)
            if rest is not None:
                found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=None)

    return best(0, "", 0)


def test_edits_equal_those_of_a_full_search():
    for n in range(5):
        for initials in product("sua?", repeat=n):
            for faults in product("-tb", repeat=n):
                assert repair.cheapest_edits("".join(initials), "".join(faults)) == plain_edits("".join(initials), "".join(faults))
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randrange(5, 60)
        initials, faults = "".join(rng.choices("suuuaaa?", k=n)), "".join(rng.choices("------tbd", k=n))
        assert repair.cheapest_edits(initials, faults) == plain_edits(initials, faults)


def test_long_conversations_take_time_in_proportion():
    cost, edits = repair.cheapest_edits("ua" * 20_000 + "u" * 20_000, "-" * 60_000)
    assert (cost, len(edits)) == (20_000, 60_000)


CONVERSATION = "conv_id long, turn long, role string, text string"


def test_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Rules."), (1, 1, "user", "Why?"), (1, 3, "assistant", "So."), (1, 3, "assistant", "So."), (1, 4, "user", " \n"),
        (2, 5, "assistant", "One. Two"), (2, None, "user", "Hm!\n"), (3, 1, None, None), (4, 1, "tool", "Ok."), (4, 9, "user", "And?"),
    ]
    every = spark.createDataFrame([(n,) for n in (1, 1, 5)], "conv_id long")
    table = spark.createDataFrame(turns, CONVERSATION).selectExpr("*", "'mine' AS fault", "'mine' AS nth", "'mine' AS there")
    found = {r.conv_id: (*r[1:-1], [tuple(t) for t in r.repaired]) for r in repair.repair_conversations(table, every).collect()}
    # conversation: gaps, blank, duplicate, truncated, illegal, cost, edits, repaired turns
    assert found == {
        1: (1, 1, 1, 0, 1, 6, "KKKDD", [("system", "Rules."), ("user", "Why?"), ("assistant", "So.")]),
        2: (0, 0, 0, 1, 0, 1, "KK", [("user", "Hm!\n"), ("assistant", "One. Two")]),
        3: (0, 1, 0, 0, 0, 3, "D", []),
        4: (7, 0, 0, 0, 1, 4, "RR", [("user", "Ok."), ("assistant", "And?")]),
        5: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert repair.repair_conversations(table.limit(0)).count() == 0


def test_long_texts_and_one_large_conversation(spark):
    rows = spark.range(4_000).selectExpr("IF(id % 3 = 0, -1, id) AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                         "concat(id, IF(id = 2, repeat(' x', 2000000), ''), '.') AS text")
    found = {r.conv_id: r for r in repair.repair_conversations(rows).drop("repaired").collect()}
    assert (found[-1].cost, found[-1].audit, found[2].audit) == (0, "K" * 1_334, "KI") and len(found) == 2_667
