"""The passage search against plain BM25 over all items. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from callwise.llm import decontaminate


def plain(docs: list[tuple], items: list[tuple], stride_of, threshold: float = 0.5, overlap: float = 0.8) -> dict[tuple, float]:
    split = {k: decontaminate.words(t) for k, t in items if decontaminate.words(t)}
    having = Counter(w for ws in split.values() for w in set(ws))
    mean = sum(map(len, split.values())) / len(split)
    found: dict[tuple, float] = {}
    for item, ws in split.items():
        weight = {w: math.log1p((len(split) - having[w] + 0.5) / (having[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(ws) / mean)) for w, n in Counter(ws).items()}
        cut = 2 * len(ws) // 3
        for doc, text in docs:
            tokens, stride = decontaminate.words(text), stride_of(item)
            for at in range(0, max(1, len(tokens) - stride), stride):
                seen = set(tokens[at:at + 2 * stride])
                score = sum(x for w, x in weight.items() if w in seen) / sum(weight.values())
                shares = [len(part & seen) / len(part) if part else 1 for part in (set(ws[:cut]), set(ws[cut:]))]
                if score >= threshold and min(shares) >= overlap:
                    found[doc, item] = max(score, found.get((doc, item), 0))
    return found


def test_every_slicing_gives_the_rows_of_plain_bm25(spark):
    draw = random.Random(3)
    names = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(400)]
    items = [(k, " ".join(draw.choices(names, k=draw.choice([4, 20, 30, 90])))) for k in range(40)] + [(40, ""), (41, None), (42, "one")]
    docs = []
    for k in range(60):
        ws = items[k % 40][1].split()
        changed = [draw.choice(names) if draw.random() < k % 4 / 12 else w for w in ws]
        docs.append((k, " ".join([*draw.choices(names, k=draw.randint(0, 90)), *changed, *draw.choices(names, k=50)])))
    want = plain(docs, items, lambda item: 128 if len(items[item][1].split()) > 64 else 64)
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (50_000, 60, 1):
        got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.contaminated(*frames, index_words=size).collect()}
        assert got == pytest.approx(want) and 20 < len(got) < 60
