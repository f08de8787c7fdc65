"""Repair the order of speakers in dialogues at least cost.

A sound dialogue is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. Every turn can be kept, given another role or deleted, and empty turns
can be inserted. All ways to do so form a lattice; the cheapest is found by a search from
both ends. The search needs one letter a turn, so texts stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwise.llm.common import saved

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACES = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}

# What may follow at each place: 0 nothing yet, 1 a system turn, 2 a user's, 3 an assistant's.
_NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_SPOKEN = ["u", "u", "a", "u"]  # the role that a new or changed turn takes there
_SOUND = (0, 3)

Way = tuple[int, str]


def _steps(codes: str, at: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Edits possible at a node of the lattice: cost, letter, and the node reached."""
    spoken = _NEXT[state][_SPOKEN[state]]
    yield INSERT, "I", at, spoken
    if at < len(codes):
        code = codes[at]
        yield DELETE, "D", at + 1, state
        if code != "d":
            more = TRUNCATED if code.isupper() else 0
            yield REROLE + more, "R", at + 1, spoken
            if code.lower() in _NEXT[state]:
                yield more, "K", at + 1, _NEXT[state][code.lower()]


@lru_cache(1 << 14)
def cheapest(codes: str, start: int, end: int) -> Way | None:
    """Cheapest edits that lead from state ``start`` to state ``end``; of equal ones the first in ASCII order.

    ``codes`` has a letter for each turn: the role's initial (``x`` for others), a capital
    if the text breaks off, ``d`` if the turn has to go. Edits that consume the same turns
    at the same cost never begin with one another, so the least beginning of a node and
    its least rest make the least whole.
    """
    back: dict[tuple[int, int], list[tuple[int, str, tuple[int, int]]]] = {}
    for at in range(len(codes) + 1):
        for state in range(4):
            for cost, letter, *node in _steps(codes, at, state):
                back.setdefault(tuple(node), []).append((cost, letter, (at, state)))
    first, last = (0, start), (len(codes), end)
    # Steps without cost always go one turn on, so nodes of equal cost are settled in that order.
    known = [{first: (0, "")}, {last: (0, "")}]
    heaps = [[(0, 0, first)], [(0, 0, last)]]
    done: list[dict[tuple[int, int], Way]] = [{}, {}]
    least = None
    while heaps[0] and heaps[1] and (least is None or heaps[0][0][0] + heaps[1][0][0] <= least):
        side = 0 if heaps[0][0] <= heaps[1][0] else 1
        _, _, node = heappop(heaps[side])
        if node in done[side]:
            continue
        cost, letters = done[side][node] = known[side][node]
        if node in known[1 - side]:
            total = cost + known[1 - side][node][0]
            least = total if least is None else min(least, total)
        edges = ((c, x, (a, s)) for c, x, a, s in _steps(codes, *node)) if side == 0 else back.get(node, ())
        for more, letter, other in edges:
            way = cost + more, letters + letter if side == 0 else letter + letters
            if other not in known[side] or way < known[side][other]:
                known[side][other] = way
                heappush(heaps[side], (way[0], abs(other[0] - (first if side == 0 else last)[0]), other))
    whole = [done[0][last]] if last in done[0] else []
    whole += [done[1][first]] if first in done[1] else []
    for node, (cost, letters) in done[0].items():
        for more, letter, *other in _steps(codes, *node):
            rest = done[1].get(tuple(other))
            if rest and cost + more + rest[0] <= least:
                whole.append((cost + more + rest[0], letters + letter + rest[1]))
    return min(whole) if whole else None


def audit(stretches: Iterable[str]) -> list[str]:
    """Cheapest edits of a whole dialogue, given as the codes of its stretches; one string for each."""
    stretches = list(stretches)
    ways = {0: (0, "", ())}
    for k, codes in enumerate(stretches):
        found: dict[int, tuple[int, str, tuple[int, ...]]] = {}
        for start, (cost, letters, cuts) in ways.items():
            for end in _SOUND if k == len(stretches) - 1 else range(4):
                way = cheapest(codes, start, end)
                if way:
                    new = cost + way[0], letters + way[1], (*cuts, len(letters) + len(way[1]))
                    found[end] = min(found.get(end, new), new)
        ways = found
    _, letters, cuts = min(ways[end] for end in _SOUND if end in ways)
    return [letters[a:b] for a, b in zip((0, *cuts), cuts)]


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for conv, parts in zip(batch["key"], batch["parts"]):
            state = step = 0
            for part, letters in zip(parts, audit(p["codes"] for p in parts)):
                place = 0
                for letter in letters:
                    place += letter != "I"
                    step += 1
                    code = part["codes"][place - 1].lower() if letter == "K" else _SPOKEN[state]
                    if letter != "D":
                        state = _NEXT[state][code]
                    out.append((conv, part["stretch"], place if letter != "I" else None, step, letter, ROLES[code] if letter in "RI" else None))
        yield pd.DataFrame(out, columns=["key", "stretch", "place", "step", "edit", "new_role"]).astype({"place": "Int64", "stretch": "Int64", "step": "int64"})


def _key(conv_id: Column) -> Column:
    """An id that can be joined on; empty for null."""
    return F.coalesce(F.concat(F.lit("="), conv_id.cast("string")), F.lit(""))


def repaired(turns: DataFrame, stretch: int = 128) -> DataFrame:
    """All turns of all dialogues with the edit that each gets, and the turns that are added.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, ``step`` (order after repair), ``turn``, ``old_role``, ``role``, ``text``, ``fault``
    (``blank``, ``duplicate``: role and text stood earlier, ``truncated``: the text ends in none of
    ``.!?``; the first that applies) and ``edit``: ``K`` kept, ``R`` given another role, ``D`` to be
    deleted, ``I`` inserted. Leave out ``D`` to get the sound dialogue.

    Null roles and texts count as a space. Turns without a number come first, those of
    equal number are ordered by role and text; rows without ``conv_id`` are one dialogue. A
    dialogue is cut into stretches of turn numbers that are grouped apart; one letter a
    turn is all that is put together again.
    """
    spaced = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(_key(F.col("conv_id")).alias("key"), "turn", *spaced, F.coalesce(F.floor(F.col("turn") / stretch), F.lit(-(1 << 62))).alias("stretch"))
    rows = rows.withColumn("said", F.unhex(F.sha2(F.concat_ws("\0", "role", "text"), 256)))
    # Texts that a dialogue has more than once, with the first turn that has them.
    again = rows.groupBy("key", "said").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1").drop("n")
    inside = Window.partitionBy("key", "stretch").orderBy("turn", "role", "text")
    same = F.struct("turn", "said").eqNullSafe(F.lag(F.struct("turn", "said")).over(inside))
    end = F.rtrim("text", F.lit(SPACES))
    earlier = F.col("same") | (F.struct("turn") > F.col("first"))
    fault = F.when(end == "", "blank").when(earlier, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*ROLES), initial).otherwise("x")
    rows = rows.join(again, ["key", "said"], "left").select("*", F.row_number().over(inside).alias("place"), same.alias("same")).withColumn("fault", fault)
    rows = saved(rows.select("key", "stretch", "place", "turn", "role", "text", "fault", F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial).alias("code")), "turns")
    codes = rows.groupBy("key", "stretch").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "").alias("codes"))
    parts = codes.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("stretch", "codes"))).alias("parts"))
    edits = parts.mapInPandas(_edits, "key string, stretch long, place long, step long, edit string, new_role string")
    joined = edits.join(rows, ["key", "stretch", "place"], "left")
    conv = F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(turns.schema["conv_id"].dataType)
    return joined.select(conv.alias("conv_id"), "step", "turn", F.col("role").alias("old_role"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault", "edit")


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Report:
    """Figures of one dialogue, taken turn by turn."""

    def __init__(self) -> None:
        self.turns, self.low, self.high, self.before = 0, 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.text, self.empty = hashlib.sha256(), True

    def add(self, turn: int | None, old_role: str | None, role: str, text: str, fault: str | None, edit: str) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            if turn is not None and turn != self.high:
                self.low = turn if self.high is None else self.low
                self.high, self.turns = turn, self.turns + 1
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.high is None else self.high - self.low + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What :func:`repaired` did, one row for each distinct ``conv_id`` of ``conversations``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each
    other before the repair, ``cost`` and ``audit`` describe the edits, and ``repaired_sha256``
    is taken of the sound dialogue's ``role:text`` lines. A dialogue without turns has zeros
    and empty texts. Turns are read in order and not held, whatever a dialogue's length.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, now = None, None
        for batch in batches:
            out = []
            turn = (None if t is pd.NA else int(t) for t in batch["turn"].astype("Int64"))
            for conv, *row in zip(batch["key"], turn, *(batch[c] for c in ("old_role", "role", "text", "fault", "edit"))):
                if conv != key:
                    if now:
                        out.append((key, *now.row()))
                    key, now = conv, _Report()
                now.add(*row)
            yield pd.DataFrame(out, columns=columns)
        if now:
            yield pd.DataFrame([(key, *now.row())], columns=columns)

    columns = ["key", *(c.split()[0] for c in _REPORT.split(", "))]
    key = _key(F.col("conv_id"))
    told = turns.withColumn("key", key).repartition("key").sortWithinPartitions("key", "step").select("key", "turn", "old_role", "role", "text", "fault", "edit").mapInPandas(run, f"key string, {_REPORT}")
    nothing = {c: 0 for c in columns[1:7]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    every = conversations.select("conv_id").distinct().withColumn("key", key)
    return every.join(told, "key", "left").fillna(nothing).select("conv_id", *columns[1:])
