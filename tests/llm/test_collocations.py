"""Collocations against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from callwise.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase string, n int"


def plain(docs: list[tuple], top: int, least: int) -> list[tuple]:
    seen: dict[str, Counter] = {}
    for _, text, lang, *_ in docs:
        counts = seen.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            ws = re.findall(r"[^\x20\x09]+", piece)
            counts.update(" ".join(ws[k:k + n]) for n in range(1, 6) for k in range(len(ws) - n + 1))
    out = []
    for lang, f in seen.items():
        n = sum(c for p, c in f.items() if " " not in p)
        found = []
        for p, a in f.items():
            ws = p.split(" ")
            if len(ws) > 1 and a >= least:
                cuts = [(1000 * a * n // (f[x] * f[y]), k, f[x], f[y]) for k in range(1, len(ws)) for x, y in [(" ".join(ws[:k]), " ".join(ws[k:]))]]
                if not any(c >= a and len(q.split(" ")) > len(ws) and f" {p} " in f" {q} " for q, c in f.items() if c >= least):
                    score, _, l, r = min(cuts)
                    found.append((-score, -a, p.encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    draw = random.Random(2)
    names = ["".join(draw.choices("abéß😀x", k=draw.randint(1, 3))) for _ in range(60)]
    weights = [1 / (k + 1) for k in range(60)]
    texts = [" ".join(w + draw.choice(["", "", "", "", ".", ",", "\n", "\t "]) for w in draw.choices(names, weights, k=draw.randint(0, 80))) for _ in range(160)]
    copies = [texts[3]] * 8 + [f"New {names[40]} {names[41]} {names[42]} York {names[43]} {names[44]}! {k}" for k in range(12)]
    rows = [(k, t, draw.choice(["en", "en", "de", None]), "x", 1) for k, t in enumerate(texts + copies)]
    return rows + [(900, None, "fr", "", 2), (901, "", None, None, None), (901, "a\x1fb a\x1fb " * 3000, "es", None, None), (None, "  ..", "it", None, None)]


@pytest.mark.parametrize(("top", "share"), [(2000, 1.0), (15, 0.05), (200, 0.001)])
def test_best_phrases_are_those_of_plain_counting(spark, docs, top, share):
    frame = spark.createDataFrame(docs, DOCS).repartition(3)
    got = sorted(map(tuple, collocations.collocations(frame, top=top, least=6, bits=16, share=share).collect()))
    assert got == plain(docs, top, 6) and len(got) > 30


def test_a_filter_that_lets_all_through_changes_nothing(spark, docs):
    frame = spark.createDataFrame(docs, DOCS)
    got = sorted(map(tuple, collocations.collocations(frame, top=20, least=6, bits=4, share=0.1).collect()))
    assert got == plain(docs, 20, 6)


def test_texts_without_frequent_words(spark):
    assert collocations.collocations(spark.createDataFrame([(1, "a b", "en", "", 1)], DOCS)).collect() == []
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
