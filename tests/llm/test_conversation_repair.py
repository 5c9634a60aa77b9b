"""Conversation repair against trying all edits. All conversations are made up for the test."""

import itertools
import random
import re

import pytest

from bayledger.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, place int"
INITIALS = re.compile("(s?(ua)+)?")


def by_hand(turns):
    """(cost, audit, repaired turns) of the cheapest edits, by trying all that insert at most two turns at each place."""
    seen, rows = set(), []
    for role, text in turns:
        blank, again = not text.strip(cr.BLANKS), (role, text) in seen
        seen.add((role, text))
        rows.append((role, text, blank or again, text.strip(cr.BLANKS)[-1:] not in (".", "!", "?")))
    # (letters, initials) -> cost and turns; a beginning that no repaired conversation has is dropped.
    begins = re.compile("(s?(ua)*u?)")
    ways = {("", ""): (0, ())}

    def extended(ways):
        more = dict(ways)
        for (letters, initials), (cost, made) in ways.items():
            for new in itertools.chain(itertools.product(("user", "assistant"), repeat=1), itertools.product(("user", "assistant"), repeat=2)):
                more.setdefault((letters + "I" * len(new), initials + "".join(r[0] for r in new)), (cost + 5 * len(new), made + tuple((r, "") for r in new)))
        return {k: v for k, v in more.items() if begins.fullmatch(k[1])}

    for role, text, gone, cut in rows:
        found = {}
        for (letters, initials), (cost, made) in extended(ways).items():
            found[letters + "D", initials] = (cost + 2, made)
            if not gone:
                for letter, new, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    key, value = (letters + letter, initials + (new[:1] or "-")), (cost + price + 5 * cut, made + ((new, text),))
                    if begins.fullmatch(key[1]):
                        found[key] = min(found.get(key, value), value)
        # No cheapest way is dearer than deleting all turns.
        ways = {k: v for k, v in found.items() if v[0] <= 2 * len(rows)}
    cost, audit, made = min((c, letters, m) for (letters, initials), (c, m) in extended(ways).items() if INITIALS.fullmatch(initials))
    return cost, audit, list(made)


def test_repairs_cost_as_little_as_any_edits(spark):
    draw = random.Random(5)
    texts = ["One.", "Two!", "Three?", "Cut off", "", " \n", None, "Four. "]
    talks = {i: [(draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), draw.choice(texts[:4] if i % 2 else texts) if draw.random() < .4
                  else f"Sentence {n}.") for n in range(draw.randrange(1, 6))] for i in range(120)}
    rows = [(i, n, role, text, 0) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    faulty = cr.faulty_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    repairs = cr.conversation_repairs(faulty)
    found = {r.conv_id: r for r in repairs.collect()}
    made = {}
    for r in sorted(cr.repaired_turns(faulty, repairs).collect(), key=lambda r: (r.conv_id, r.turn)):
        made.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(found) == set(talks)
    for i, talk in talks.items():
        cost, audit, turns = by_hand([(role or "", text or "") for role, text in talk])
        assert (found[i].cost, found[i].audit, made.get(i, [])) == (cost, audit, turns), talk


def test_faults_and_gaps_are_counted(spark):
    rows = [(1, None, "user", "No number.", 0), (1, 2, "system", "Be kind.", 0), (1, 3, "user", "Hi.", 0), (1, 3, "user", "Hi.", 0),
            (1, 7, "assistant", "  ", 0), (1, 8, "assistant", "And then", 0), (2, None, None, None, 0)]
    faulty = cr.faulty_turns(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in cr.conversation_repairs(faulty).collect()}
    assert tuple(found[1][1:6]) == (3, 1, 1, 1, 3)
    assert tuple(found[2][1:8]) == (0, 1, 0, 0, 0, 2, "D")


def test_no_conversations_need_no_repair(spark):
    faulty = cr.faulty_turns(spark.createDataFrame([], SCHEMA))
    assert cr.conversation_repairs(faulty).collect() == []


def test_a_very_long_conversation_is_repaired(spark):
    rows = [(1, n, "user" if n % 2 else "assistant", f"Sentence {n}.", 0) for n in range(60_001)]
    [found] = cr.conversation_repairs(cr.faulty_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert found.audit == "D" + "K" * 60_000 and found.cost == 2


def test_ropes_compare_as_their_texts_do():
    draw = random.Random(1)

    def rope(text):
        if len(text) < 2 or draw.random() < .2:
            return cr.Rope(text)
        cut = draw.randrange(1, len(text))
        return cr.Rope((rope(text[:cut]), rope(text[cut:])))

    texts = ["".join(draw.choice("DK") for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    for a, b in itertools.product(texts, texts):
        assert (rope(a) < rope(b)) == (a < b) and str(rope(a)) == a
