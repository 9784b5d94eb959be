"""Conversation repair against a search over all edits that keeps whole edit strings."""

import hashlib
import random

from forumlens.llm.conversations import _Race, conversation_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def with_inserts(ways):
    ways = dict(ways)
    for _ in range(3):
        for state, (cost, edits) in list(ways.items()):
            for role, then in FOLLOWS[state].items():
                if role in "ua":
                    ways[then] = min(ways.get(then, (10**9, "")), (cost + 3, edits + "I"))
    return ways


def cheapest(turns):
    """(cost, edits) over (role initial, fault) pairs."""
    ways = with_inserts({0: (0, "")})
    for initial, fault in turns:
        after = {}
        for state, (cost, edits) in ways.items():
            found = [(state, cost + 4, "D")]
            if fault not in ("blank", "duplicate"):
                kept = cost + 3 * (fault == "truncated")
                found += [(then, kept, "K") if role == initial else (then, kept + 3, "R")
                          for role, then in FOLLOWS[state].items() if role == initial or role in "ua"]
            for then, price, edit in found:
                after[then] = min(after.get(then, (10**9, "")), (price, edits + edit))
        ways = with_inserts(after)
    return min(way for state, way in ways.items() if state in (0, 3))


def test_random_conversations_get_the_cheapest_first_edits():
    chance = random.Random(5)
    for _ in range(4000):
        turns = [(chance.choice("suax"), chance.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(chance.randint(0, 12))]
        race = _Race()
        edits = "".join(part for turn in turns for part in race.advance(*turn)) + race.finish()
        assert edits == cheapest(turns)[1], turns


def test_settled_turns_leave_memory():
    race, open_edits = _Race(), 0
    for place in range(50_000):
        open_edits += 1 - sum(len(edits.replace("I", "")) for edits in race.advance("ua"[place % 2], "truncated" if place % 5 else None))
        assert open_edits <= 4


def test_faults_report_and_repaired_turns(spark):
    # Made-up chat turns, damaged by hand.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"),
             (1, 5, "tool", " \t"), (1, 6, "user", "Bye."),
             (2, None, "assistant", "Alone."), (3, 0, None, None), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]
    table = spark.createDataFrame([(*turn, "extra") for turn in turns], SCHEMA + ", cost string")
    report = {row.conv_id: row for row in conversation_report(table).collect()}
    text = "system:Be kind.\nuser:Hi!\nassistant:Hello\nuser:Bye.\nassistant:"
    assert tuple(report[1])[1:] == (2, 1, 1, 1, 3, 14, "KKDKDKI", hashlib.sha256(text.encode()).hexdigest())
    assert tuple(report[2])[1:] == (0, 0, 0, 0, 0, 3, "IK", hashlib.sha256(b"user:\nassistant:Alone.").hexdigest())
    assert tuple(report[3])[1:] == (0, 1, 0, 0, 0, 4, "D", hashlib.sha256(b"").hexdigest())
    assert report[None].audit == "KK"
    edits = [row for row in repaired_turns(table).collect() if row.conv_id == 2]
    assert [(row.turn, row.role, row.text, row.edit, row.old_role) for row in edits] == [
        (None, "user", "", "I", None), (None, "assistant", "Alone.", "K", "assistant")]
    assert repaired_turns(table.limit(0)).count() == conversation_report(table.limit(0)).count() == 0
