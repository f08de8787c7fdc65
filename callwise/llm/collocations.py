"""Phrases whose words stand together far more often than by chance, per language.

A phrase of f occurrences scores 1000 * f * n / (l * r), where n counts the language's
words and l and r the occurrences of its two parts, at the cut where that is least. Cutting
off a phrase's first or last word w shows that it can't score more than 1000 * n / f(w). So
phrases grow from the words with the best bound, and growth ends as soon as the best
phrases found score more than any phrase not looked at could.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwise.llm.common import saved

_END = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
_PIECES = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + _END * 10 + b" ")
_PAGE = 32_768  # bits in one row of a filter


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, with an end mark after every piece."""
    return ((text or "").encode().translate(_PIECES) + _END).replace(_END, b" \xff ").split()


def _hash(lang: bytes, phrase: bytes) -> int:
    """The same as Spark's ``xxhash64(lang, phrase)``, unsigned."""
    return xxhash.xxh64_intdigest(phrase, xxhash.xxh64_intdigest(lang, 42))


class Filter:
    """A set of phrases of each language in ``2 ** bits`` bits, whatever their number.

    It may hold phrases that were never put in, which costs time but changes no count.
    """

    def __init__(self, phrases: DataFrame, bits: int):
        self.bits = bits
        place = F.xxhash64("lang", "phrase").bitwiseAND(F.lit((1 << bits) - 1)).alias("place")
        pages = phrases.select(place).groupBy((F.col("place") / _PAGE).cast("long").alias("page")).agg(F.bitmap_construct_agg((F.col("place") % _PAGE).cast("long")).alias("bits"))
        self.map = np.zeros((max(1, (1 << bits) // _PAGE), _PAGE // 8), np.uint8)
        for page, found in pages.toLocalIterator():
            self.map[page] = np.frombuffer(found, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64((1 << self.bits) - 1)
        return (self.map.reshape(-1)[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _groups(columns: list[np.ndarray], below: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, group number and size of all distinct rows of numbers below ``below``."""
    width = max(below, len(columns[0])).bit_length()
    at_once = max(2, 63 // width)
    while True:
        key = columns[0]
        for column in columns[1:at_once]:
            key = key << width | column
        _, first, group, size = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        if len(columns) <= at_once:
            return first, group, size
        columns = [group, *columns[at_once:]]


class _Counter:
    """Counts the phrases of some lengths in many texts at once."""

    def __init__(self, lengths: range, grown: Filter | None, edges: Filter | None):
        self.lengths, self.grown, self.edges = lengths, grown, edges
        self.reset()

    def reset(self) -> None:
        number = count()
        self.ids: dict[str, defaultdict[bytes, int]] = defaultdict(lambda: defaultdict(number.__next__))
        self.parts: list[np.ndarray] = []
        self.held = 0

    def add(self, lang: str, text: str | None) -> None:
        found = words(text)
        self.parts.append(np.fromiter(map(self.ids[lang].__getitem__, found), np.int64, len(found)))
        self.held += len(found)

    def counts(self) -> pd.DataFrame:
        """``lang``, ``phrase`` and ``n`` of the texts so far."""
        size = sum(map(len, self.ids.values()))
        names: list[bytes] = [b""] * size
        langs = np.zeros(size, np.int64)
        for k, ids in enumerate(self.ids.values()):
            rows = np.fromiter(ids.values(), np.int64, len(ids))
            langs[rows] = k
            for word, row in ids.items():
                names[row] = word
        of = [lang.encode() for lang in self.ids]
        tokens = np.concatenate([np.empty(0, np.int64), *self.parts])

        def phrases(columns: list[np.ndarray]) -> list[bytes]:
            return list(map(b" ".join, zip(*(map(names.__getitem__, c.tolist()) for c in columns))))

        def hashes(columns: list[np.ndarray]) -> np.ndarray:
            return np.fromiter((_hash(of[k], p) for k, p in zip(langs[columns[0]].tolist(), phrases(columns))), np.uint64, len(columns[0]))

        spoken = list(self.ids)

        def table(at: np.ndarray, n: int) -> pd.DataFrame:
            columns = [tokens[at + k] for k in range(n)]
            first, _, seen = _groups(columns, size) if len(at) else (at, at, at)
            columns = [c[first] for c in columns]
            texts = {"lang": [spoken[k] for k in langs[columns[0]]], "phrase": [p.decode() for p in phrases(columns)]}
            return pd.DataFrame(texts, dtype=object).assign(n=seen)

        alive = np.array([name != _END for name in names], bool)
        if self.lengths[0] == 1:
            return table(np.flatnonzero(alive[tokens]), 1)
        known = hashes([np.arange(size)])
        alive &= self.grown.has(known)
        edge = alive & self.edges.has(known)
        may = alive[tokens]  # whether the phrase that begins here can be frequent
        out = []
        for n in range(2, self.lengths[-1] + 1):
            may = may[:-1] & may[1:]
            at = np.flatnonzero(may & (edge[tokens[:len(may)]] | edge[tokens[n - 1:]]))
            if n in self.lengths:
                out.append(table(at, n))
            elif len(at):
                columns = [tokens[at + k] for k in range(n)]
                first, group, _ = _groups(columns, size)
                may[at] = self.grown.has(hashes([c[first] for c in columns]))[group]
        return pd.concat(out)


def occurrences(docs: DataFrame, lengths: range, grown: Filter | None = None, edges: Filter | None = None, at_once: int = 1_000_000) -> DataFrame:
    """Count phrases of ``lengths`` words (1 alone, or more): ``lang``, ``phrase``, ``n``.

    Of phrases of several words only those count that begin or end with a word in
    ``edges`` and whose words, and shorter phrases that were counted, are in ``grown``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((grown, edges))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _Counter(lengths, *shared.value)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counter.add(lang, text)
                if counter.held >= at_once:
                    yield counter.counts()
                    counter.reset()
        yield counter.counts()

    counted = docs.mapInPandas(run, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _exact(number: Column) -> Column:
    return number.cast("decimal(19,0)")


def scored(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """``a``, ``l``, ``r``, ``n`` and ``score`` of all phrases of several words whose parts are counted too.

    The least score over all cuts counts, of equal ones that of the first cut. ``same`` tells
    that a phrase one word longer, which holds this one, occurs as often; ``edge`` is the
    frequency of the first or last word, whichever is larger.
    """
    split = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).where(F.size("w") > 1)
    piece = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    k = F.col("k")
    cuts = split.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", piece(F.lit(1), k).alias("left"), piece(k + 1, F.size("w")).alias("right"))
    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(sizes, "lang")
    score = F.call_function("div", _exact(1000 * F.col("a")) * _exact(F.col("n")), _exact(F.col("l")) * _exact(F.col("r")))
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("s"), F.max(F.struct(-k, "l")).alias("first"), F.max(F.struct(k, "r")).alias("last"))
    inner = split.where(F.size("w") > 2).select("lang", "a", F.explode(F.array(piece(F.lit(1), F.size("w") - 1), piece(F.lit(2), F.size("w")))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return best.join(longer, ["lang", "phrase"], "left").select("lang", "phrase", "s.a", "s.l", "s.r", "s.n", "s.score", F.greatest("first.l", "last.r").alias("edge"), F.coalesce(F.col("longer") >= F.col("s.a"), F.lit(False)).alias("same"))


def collocations(docs: DataFrame, top: int = 2000, least: int = 100, longest: int = 5, bits: int = 26, share: float = 0.2) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Takes ``text`` and ``lang``; other columns are ignored. A null text is empty, a null
    language is ``und``. A-Z become small letters, texts are split into pieces at
    ``.,;:!?`` and line ends, and pieces into words at spaces and tabs. Phrases have 2 to
    ``longest`` words and at least ``least`` occurrences (``a``); one that only occurs inside
    one longer phrase is left out. Equal scores are ordered by occurrences, then by phrase.

    The search begins with each language's rarest words, up to ``share`` of all its words. If
    that doesn't settle the best ``top`` phrases, it takes in as many more as the score of the
    last one asks for, or ten times as many. What tasks are sent are two filters of
    ``2 ** bits`` bits.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    every = saved(occurrences(docs, range(1, 2)), "words")
    sizes = saved(every.groupBy("lang").agg(F.sum("n").alias("n")), "languages")
    frequent = saved(every.where(F.col("n") >= least), "frequent-words")
    total = {r["lang"]: r["n"] for r in sizes.collect()}
    # How many words of the texts have about which frequency; eight bins for each power of two.
    bins = frequent.groupBy("lang", F.ceil(8 * F.log2("n")).alias("bin")).agg(F.max("n").alias("most"), F.sum("n").alias("n")).orderBy("bin").collect()
    steps = {lang: [(r["most"], r["n"]) for r in bins if r["lang"] == lang] for lang in total}
    limits = {lang: _limit(steps[lang], share * n) for lang, n in total.items() if steps[lang]}
    done = []
    while limits:
        limit = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("lang"))
        here = F.col("lang").isin(list(limits))
        counted = frequent.where(here)
        edges = Filter(counted.where(F.col("n") <= limit), bits)
        # Few pairs are frequent, so longer phrases made of them are counted together.
        for lengths in filter(None, (range(2, 3), range(3, longest + 1))):
            found = occurrences(docs.where(here), lengths, Filter(counted, bits), edges).where(F.col("n") >= least)
            counted = counted.union(saved(found, "phrases"))
        # Of phrases with both ends within the limit, all parts and all longer phrases are counted.
        whole = scored(counted, sizes).where(~F.col("same") & (F.col("edge") <= limit)).drop("same", "edge")
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = saved(whole.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "collocations")
        last = {r["lang"]: r["score"] for r in ranked.where(F.col("rank") == top).collect()}
        settled = [lang for lang, most in limits.items() if most >= steps[lang][-1][0] or 1000 * total[lang] // (most + 1) < last.get(lang, 0)]
        done.append(ranked.where(F.col("lang").isin(settled)))
        limits = {lang: 1000 * total[lang] // last[lang] if lang in last else _limit(steps[lang], 10 * sum(n for m, n in steps[lang] if m <= most))
                  for lang, most in limits.items() if lang not in settled}
    columns = ["lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"]
    none = scored(frequent.limit(0), sizes).withColumn("rank", F.lit(0))
    return reduce(DataFrame.union, [x.select(*columns) for x in done or [none]])


def _limit(steps: list[tuple[int, int]], size: float) -> int:
    """The frequency up to which words make up ``size`` words of the texts; at least that of the first step."""
    held = np.cumsum([n for _, n in steps])
    return steps[max(0, int(np.searchsorted(held, size, "right")) - 1)][0]
