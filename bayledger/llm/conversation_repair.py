"""Repairs the structure of conversations at the least cost.

A repaired conversation has an optional system turn and then user and assistant
turns in alternation. Its turns may be kept (K), given another role (R) or
deleted (D), and empty turns inserted (I). What an edit costs depends only on a
turn's role and fault, so each turn becomes one symbol. Re-Pair replaces pairs
of symbols that occur often by rules of a grammar. Each rule has one matrix: the
cheapest edits of its turns from each state to each other. Matrices are
multiplied bottom-up, once for the whole corpus, and not again for each
conversation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from bayledger.llm.common import saved

BLANKS = " \t\n\x0b\x0c\r"
#: Symbols of turns: by role, in capitals where the text is cut off, and one for turns that must go.
ROLES, OTHER, GONE = ("s", "u", "a"), "o", "x"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
FIRST_RULE = 0xE000
PLAN = "symbols string, cost long, audit string, plan array<struct<place: int, role: string>>"


class Rope:
    """Text made of shared parts. Equal parts are known by length and hash, so two long ropes compare quickly."""

    __slots__ = ("parts", "length", "hash")
    BASE, PRIME = 1_000_003, (1 << 61) - 1

    def __init__(self, parts: str | tuple[Rope, Rope]):
        self.parts = parts
        if isinstance(parts, str):
            self.length, self.hash = len(parts), reduce(lambda h, c: (h * self.BASE + ord(c)) % self.PRIME, parts, 0)
        else:
            one, other = parts
            self.length = one.length + other.length
            self.hash = (one.hash * pow(self.BASE, other.length, self.PRIME) + other.hash) % self.PRIME

    def __add__(self, other: Rope) -> Rope:
        return other if not self.length else self if not other.length else Rope((self, other))

    def __str__(self) -> str:
        found, left = [], [self]
        while left:
            rope = left.pop()
            if isinstance(rope.parts, str):
                found.append(rope.parts)
            else:
                left += rope.parts[::-1]
        return "".join(found)

    def __lt__(self, other: Rope) -> bool:
        one, two = [self], [other]
        while one and two:
            a, b = one.pop(), two.pop()
            if (a.length, a.hash) == (b.length, b.hash):
                continue
            if isinstance(a.parts, str) and isinstance(b.parts, str):
                size = min(a.length, b.length)
                if a.parts[:size] != b.parts[:size]:
                    return a.parts < b.parts
                one += [Rope(a.parts[size:])] if a.length > size else []
                two += [Rope(b.parts[size:])] if b.length > size else []
            elif isinstance(b.parts, str) or not isinstance(a.parts, str) and a.length >= b.length:
                one += a.parts[::-1]
                two.append(b)
            else:
                one.append(a)
                two += b.parts[::-1]
        return bool(two)


#: matrix[a][b]: cost and letters of the cheapest edits that lead from state a to state b, the least letters of several.
Matrix = list[list[tuple[int, Rope] | None]]


def times(one: Matrix, other: Matrix) -> Matrix:
    """The edits of one stretch of turns followed by those of another."""
    def cheapest(a: int, b: int) -> tuple[int, Rope] | None:
        ways = [(x[0] + y[0], x[1], y[1]) for x, y in zip(one[a], (row[b] for row in other)) if x and y]
        least = min((w[0] for w in ways), default=None)
        return None if least is None else (least, min(x + y for cost, x, y in ways if cost == least))

    return [[cheapest(a, b) for b in range(4)] for a in range(4)]


def product(matrices: list[Matrix]) -> Matrix:
    """All matrices in order, multiplied in pairs, so that ropes stay shallow."""
    while len(matrices) > 1:
        matrices = [times(*matrices[i:i + 2]) if i + 1 < len(matrices) else matrices[i] for i in range(0, len(matrices), 2)]
    return matrices[0]


def inserts() -> Matrix:
    """Any number of inserted turns."""
    found: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        at, count = state, 0
        while found[state][at] is None:
            found[state][at] = (INSERT * count, Rope("I" * count))
            at, count = NEXT[at], count + 1
    return found


def turn(symbol: str) -> Matrix:
    """One turn, after any inserted turns."""
    found: Matrix = [[None] * 4 for _ in range(4)]
    extra = CUT_OFF if symbol.isupper() else 0
    for state in range(4):
        found[state][state] = (DELETE, Rope("D"))
        if symbol != GONE:
            keeps = symbol.lower() == {USER: "u", ASSISTANT: "a"}[NEXT[state]]
            found[state][NEXT[state]] = (extra, Rope("K")) if keeps else (extra + REROLE, Rope("R"))
    if symbol.lower() == "s":
        found[NOTHING][SYSTEM] = (extra, Rope("K"))
    return times(inserts(), found)


def faulty_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, fault, illegal, new_turn): the turns of each conversation in order, from 0.

    `fault` is the first that applies: blank (no text but blanks), duplicate (an
    earlier turn has the same role and text) or truncated (the text doesn't end
    with . ! or ?), else null. `illegal` marks a role that may not follow the one
    before. Turns are ordered by number, null first, then role and text. A null
    role or text counts as empty.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumns({
        "place": F.row_number().over(order) - 1, "before": F.lag(F.substring("role", 1, 1)).over(order),
        "new_turn": F.coalesce(F.col("turn") != F.lag("turn").over(order), F.col("turn").isNotNull())})
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    words = F.btrim("text", F.lit(BLANKS))
    fault = F.when(words == "", "blank").when(again, "duplicate").when(~F.right(words, F.lit(1)).isin(*".!?"), "truncated")
    legal = F.concat("before", F.substring("role", 1, 1)).isin("su", "ua", "au")
    return placed.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"), F.coalesce(~legal, F.lit(False)).alias("illegal"), "new_turn")


def grammar(sequences: DataFrame, gain: float = 0.01) -> tuple[list[str], DataFrame]:
    """Re-Pair: (rules, sequences with `short`, the symbols after all rules).

    Each round counts all pairs of neighbours and replaces the most frequent
    ones that share no symbol. It ends when no pair makes up `gain` of what is
    left, so the number of rules doesn't grow with the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                pairs.update(map("".join, zip(text, text[1:])))
        yield pa.RecordBatch.from_pydict({"pair": pa.array(list(pairs), pa.string()), "n": pa.array(list(pairs.values()), pa.int64())})

    rules: list[str] = []
    sequences = sequences.select("symbols", F.col("symbols").alias("short"))
    while True:
        found = sequences.select("short").mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
        least, taken, chosen = gain * sum(r.n for r in found), set(), []
        for pair, n in sorted(found, key=lambda r: (-r.n, r.pair)):
            if n >= max(2, least) and not taken.intersection(pair):
                taken.update(pair)
                chosen.append(pair)
        if not chosen:
            return rules, sequences
        for pair in chosen:
            sequences = sequences.withColumn("short", F.replace("short", F.lit(pair), F.lit(chr(FIRST_RULE + len(rules)))))
            rules.append(pair)
        sequences = saved(sequences)


def cheapest_edits(sequences: DataFrame) -> DataFrame:
    """(symbols, cost, audit, plan) for each of the distinct `symbols` of conversations.

    `audit` has the letters of the cheapest edits in order, the least in code
    point order of several. `plan` lists the turns of the repaired conversation:
    the place of the old turn, null for an inserted one, and the new role, null
    for the old one.
    """
    rules, sequences = grammar(sequences)
    matrices = {symbol: turn(symbol) for role in (*ROLES, OTHER) for symbol in (role, role.upper())} | {GONE: turn(GONE)}
    for number, (one, other) in enumerate(rules):
        matrices[chr(FIRST_RULE + number)] = times(matrices[one], matrices[other])
    ending = inserts()

    def planned(symbols: str, audit: str) -> list[tuple[int | None, str | None]]:
        state, place, plan = NOTHING, 0, []
        for letter in audit:
            if letter == "K" and state == NOTHING and symbols[place].lower() == "s":
                state = SYSTEM
                plan.append((place, None))
            elif letter != "D":
                state = NEXT[state]
                role = "user" if state == USER else "assistant"
                plan.append((None if letter == "I" else place, None if letter == "K" else role))
            place += letter != "I"
        return plan

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for symbols, short in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ways = product([*map(matrices.__getitem__, short), ending])[NOTHING]
                cost, rope = min(way for way in (ways[NOTHING], ways[ASSISTANT]) if way)
                audit = str(rope)
                rows.append({"symbols": symbols, "cost": cost, "audit": audit,
                             "plan": [{"place": place, "role": role} for place, role in planned(symbols, audit)]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("symbols", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                ("plan", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))]))

    return sequences.mapInArrow(repair, PLAN)


def conversation_repairs(faulty: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, plan) for the conversations of `faulty_turns`.

    `gaps` counts missing turn numbers and the next four columns faults. Only
    one symbol for each turn is gathered by conversation, never its texts.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin(*ROLES), initial).otherwise(OTHER)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    conversations = saved(faulty.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol")))), lambda x: x["symbol"]), "").alias("symbols")))
    return conversations.join(cheapest_edits(conversations.select("symbols").distinct()), "symbols").drop("symbols")


def repaired_turns(faulty: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the repaired conversations, turns numbered from 0. Inserted turns have empty texts."""
    plans = repairs.select("conv_id", F.posexplode("plan").alias("turn", "step")).select(
        "conv_id", F.col("turn").alias("new"), "step.place", F.col("step.role").alias("changed"))
    return plans.join(faulty.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", F.col("new").cast("long").alias("turn"), F.coalesce("changed", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
