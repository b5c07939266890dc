"""The cheapest repair against a search of all edits, and whole conversations with odd rows."""

import itertools
import random
import re

import pytest

from txrisk.llm.conversation_repair import cheapest_edits, repair

COMPLETE = re.compile(r"(s?(ua)+)?")


def every_repair(roles, faults):
    """Cost and audit of all ways to edit the turns, with up to two inserted turns in each gap."""
    ways = []
    for role, fault in zip(roles, faults):
        more = 3 if fault == "t" else 0
        kept = [] if fault in "bd" else [(more, "K", role), (3 + more, "R", "u"), (3 + more, "R", "a")]
        ways += [[(0, "", ""), *((3 * len(new), "I" * len(new), new) for new in ("u", "a", "ua", "au"))], [(4, "D", ""), *kept]]
    ways.append([(0, "", ""), (3, "I", "u"), (3, "I", "a"), (6, "II", "ua")])
    for choice in itertools.product(*ways):
        if COMPLETE.fullmatch("".join(new for _, _, new in choice)):
            yield sum(cost for cost, _, _ in choice), "".join(edit for _, edit, _ in choice)


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_edits_equal_a_search_of_all(seed):
    pick = random.Random(seed)
    turns = pick.randint(0, 4)
    roles, faults = "".join(pick.choice("suua a-".replace(" ", "")) for _ in range(turns)), "".join(pick.choice("...tbd") for _ in range(turns))
    assert cheapest_edits(roles, faults) == min(every_repair(roles, faults))


def test_long_conversations_are_searched_in_little_time():
    cost, audit = cheapest_edits("suua-" * 4000, "..t.d" * 4000)
    assert len(audit.replace("I", "")) == 20_000 and cost > 0


def test_whole_conversations(spark):
    # Made-up turns with a gap, a repeated turn, a cut one, a blank one and nulls.
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day."), (1, 1, "assistant", "Good day."), (1, 4, "user", "And now"),
        (2, 0, "user", "What?"), (2, 1, "assistant", " \n"),
        (3, None, None, "Who am I?"), (3, 5, "assistant", None),
        (None, 2, "system", "Rules."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = repair(spark, turns)
    found = {row["conv_id"]: tuple(row)[1:] for row in report.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 8, "KKDD"),
        2: (0, 1, 0, 0, 0, 7, "KDI"),
        3: (0, 1, 0, 0, 1, 8, "DD"),
        None: (0, 0, 0, 0, 0, 4, "D"),
    }
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day."), (2, 0, "user", "What?"), (2, 1, "assistant", ""),
    ]
    assert repair(spark, turns.limit(0))[0].count() == 0
