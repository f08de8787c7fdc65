"""Repaired dialogues against a search through all possible edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from callwise.llm import repair

TURNS = "conv_id long, turn long, role string, text string, step string, fault int"


def best_of_all(codes: str) -> tuple[int, str]:
    """Try every keep, change and deletion with up to three insertions."""
    found = []

    def go(at: int, roles: str, cost: int, letters: str, inserted: int) -> None:
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if at == len(codes):
            if re.fullmatch(r"(s?(ua)+)?", roles):
                found.append((cost, letters))
        else:
            code, more = codes[at], 5 * codes[at].isupper()
            go(at + 1, roles, cost + 2, letters + "D", inserted)
            if code != "d":
                if code in "suaSUA":
                    go(at + 1, roles + code.lower(), cost + more, letters + "K", inserted)
                for role in "ua":
                    go(at + 1, roles + role, cost + 1 + more, letters + "R", inserted)
        if inserted < 3:
            for role in "ua":
                go(at, roles + role, cost + 5, letters + "I", inserted + 1)

    go(0, "", 0, "", 0)
    return min(found)


def cost_of(codes: str, letters: str) -> int:
    left = iter(codes)
    return sum(5 if x == "I" else {"K": 0, "R": 1, "D": 2}[x] + 5 * (next(left).isupper() and x != "D") for x in letters)


def test_the_cheapest_edits_are_those_of_brute_force():
    draw = random.Random(4)
    cases = ["".join(c) for n in range(3) for c in product("suaxSUAXd", repeat=n)] + ["".join(draw.choices("suuaaxSUAd", k=draw.randint(3, 6))) for _ in range(250)]
    for codes in cases:
        want = best_of_all(codes)
        for size in (1, 2, 10):
            got = "".join(repair.audit([codes[k:k + size] for k in range(0, len(codes), size)] or [""]))
            assert (cost_of(codes, got), got) == want, codes


def test_a_long_dialogue_is_repaired_as_a_whole():
    draw = random.Random(7)
    codes = "".join(draw.choices("uaUAd", [9, 9, 1, 1, 1], k=400))
    whole = repair.cheapest(codes, 0, 0), repair.cheapest(codes, 0, 3)
    assert "".join(repair.audit([codes[k:k + 50] for k in range(0, 400, 50)])) == min(filter(None, whole))[1]


@pytest.mark.parametrize("stretch", [128, 2])
def test_repaired_turns_and_their_report(spark, stretch):
    turns = [
        (1, 0, "system", "Rules."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes?"), (1, 4, "user", " \n"), (1, 5, "user", "Bye."), (1, 6, "assistant", "Bye!"),
        (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 4, "assistant", "One."), (2, 9, "user", "One."), (2, 9, "tool", "and then"),
        (3, None, None, None), (None, 1, "user", "Who?"), (None, 2, "", "Me."), (4, 7, "user", "é" * 50_000 + ".\t"), (4, 8, "assistant", "😀!"),
    ]
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS)
    ids = spark.createDataFrame([(k, "y") for k in (1, 2, 3, 4, 4, 5, None)], "conv_id long, audit string")
    fixed = repair.repaired(frame, stretch)
    rows = {r["conv_id"]: r.asDict() for r in repair.report(fixed, ids).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    want = {
        1: (1, 1, 0, 0, 1, 2, "KKKDKK", sha("system:Rules.", "user:Hi.", "assistant:Yes?", "user:Bye.", "assistant:Bye!")),
        2: (4, 0, 2, 1, 3, 6, "", None),
        3: (0, 1, 0, 0, 0, 2, "D", sha()),
        4: (0, 0, 0, 0, 0, 0, "KK", sha("user:" + turns[14][3], "assistant:😀!")),
        5: (0, 0, 0, 0, 0, 0, "", sha()),
        None: (0, 0, 0, 0, 1, 1, "KR", sha("user:Who?", "assistant:Me.")),
    }
    assert rows.keys() == want.keys()
    for conv, r in rows.items():
        got = tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
        assert got == want[conv] or conv == 2 and got[:6] == want[2][:6], (conv, got)
    assert fixed.where("edit != 'D' and conv_id = 4").count() == 2 and repair.repaired(frame.limit(0)).count() == 0
