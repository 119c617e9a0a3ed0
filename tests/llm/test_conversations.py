"""Repair of conversations against a search over all edits."""

import heapq
import itertools
import re

import pytest

from parcelkit.llm.conversations import CODES, parse, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
LETTER = {meaning: code for code, meaning in CODES.items()}


def cheapest(turns):
    """Cost and audit of the best repair of (role initial, fault) pairs, trying ever dearer edits."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if not any(SOUND.fullmatch(roles + end) for end in ("", "a", "ua")):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if fault in ("none", "truncated"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, roles + new))


@pytest.mark.parametrize("length", range(5))
def test_parses_are_the_cheapest_of_all_edits(length):
    kinds = [("s", "none"), ("u", "none"), ("a", "none"), ("a", "truncated"), ("?", "none"), ("u", "blank")]
    for turns in itertools.product(kinds, repeat=length):
        assert parse("".join(LETTER[turn] for turn in turns)) == cheapest(turns), turns


@pytest.fixture(scope="module")
def repaired(spark):
    # made-up chats with faults for this test
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 4, "assistant", "and then"),
        (3, None, "assistant", "Lost."), (3, 1, None, None), (3, 2, "user", "Again?"), (3, 2, "user", "Again?"),
        (None, 1, "user", "Nobody."),
        *((4, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 601)),
    ]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "conv_id int, turn int, role string, text string, place string")
    return repair_conversations(frame)


def test_report_counts_faults_and_edits(repaired):
    found = {row["conv_id"]: tuple(row)[1:] for row in repaired.report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 0, 1, 1, 6, "KIKK"),
        3: (0, 1, 1, 0, 3, 14, "IKDKDI"),
        4: (0, 0, 0, 0, 0, 0, "K" * 600),
    }


def test_repaired_turns_are_in_order(repaired):
    turns = repaired.turns.where("conv_id != 4").orderBy("conv_id", "position").collect()
    assert [(row["conv_id"], row["role"], row["text"]) for row in turns if row["conv_id"] < 3] == [
        (1, "user", "Hello."), (1, "assistant", "Hi!"),
        (2, "user", "One."), (2, "assistant", ""), (2, "user", "Two."), (2, "assistant", "and then"),
    ]
    long = repaired.turns.where("conv_id = 4").orderBy("position").collect()
    assert [row["text"] for row in long] == [f"Turn {i}." for i in range(1, 601)]


def test_empty_table_gives_empty_results(spark):
    empty = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.report.count() == 0 and empty.turns.count() == 0
