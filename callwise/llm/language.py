"""Language identification: known words first, character n-grams for the rest."""

from __future__ import annotations

import math
import re
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Number signs such as fractions count as word characters, but they are no letters.
_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
_WORDS = re.compile(rf"[^\W\d_{_SIGNS}]+")
_WORDS_AND_SIGNS = re.compile(r"[^\W\d_]+")
_CACHED = 100_000


def words_of(text: str) -> list[str]:
    """The words of a text in lower case: unbroken runs of letters.

    Few texts hold number signs, and looking for so many signs at each letter is slow.
    """
    found = _WORDS_AND_SIGNS.findall(text.lower())
    return found if "".join(found).isalpha() else [word for part in found for word in _WORDS.findall(part)]


@dataclass
class LanguageModel:
    """Log frequencies per language, of words and of character n-grams by length."""

    langs: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray
    longest: int

    def unseen(self, word: str) -> np.ndarray:
        """Score a word by the longest known n-gram at each position, shorter ones failing that."""
        marked, found = f"^{word}$", []
        for at in range(len(marked)):
            for n in range(min(self.longest, len(marked) - at), 0, -1):
                row = self.grams.get(marked[at:at + n])
                if row is not None:
                    found.append(row)
                    break
        return self.gram_scores.take(found, axis=0).sum(axis=0) / len(found) if found else np.zeros(len(self.langs), np.float32)


class _Scores(dict):
    """Row numbers of words in one score table, filled in as unseen words turn up."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.update(self.model.words)
        self.table = np.concatenate((self.model.word_scores, np.zeros((_CACHED, len(self.model.langs)), np.float32)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate((self.table, np.zeros_like(self.table)))
        self.table[row] = self.model.unseen(word)
        self[word] = row
        return row


def _table(counts: pd.DataFrame, key: str, langs: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Smoothed log frequency of each key in each language."""
    keys = sorted(set(counts[key]))
    rows = {k: i for i, k in enumerate(keys)}
    seen = np.zeros((len(keys), len(langs)))
    np.add.at(seen, (counts[key].map(rows).to_numpy(int), counts["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(int)), counts["n"].to_numpy(float))
    smooth = 0.5
    return rows, np.log((seen + smooth) / (seen.sum(axis=0) + smooth * max(1, len(keys)))).astype(np.float32)


def _grams(marked: Column, longest: int) -> Column:
    """All character n-grams of a string, from single characters up to ``longest``."""
    def of_length(n: int) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.length(marked)), lambda at: marked.substr(at, F.lit(n)))
        return F.filter(cut, lambda gram: F.length(gram) == n)

    return F.flatten(F.array(*map(of_length, range(1, longest + 1))))


def fit(labelled: DataFrame, sample_rows: int = 20_000, max_entries: int = 100_000, longest: int = 4) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    The model is fitted on about ``sample_rows`` rows per language, drawn by a hash
    of the row. It knows ``max_entries`` words and as many n-grams: the most frequent of
    each language, in equal numbers, with their counts in all languages. These bounds also
    bound what is sent to the tasks. Without labelled rows the model
    knows no language and :func:`predict` answers ``und``.
    """
    rows = labelled.select("text", "lang", F.xxhash64(*[F.col(f"`{c}`") for c, kind in labelled.dtypes if "map" not in kind]).alias("h")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, np.zeros((0, 0), np.float32), {}, np.zeros((0, 0), np.float32), longest)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_rows / n))])
    drawn = rows.where(F.pmod("h", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    words = drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    words = words.persist()
    grams = words.select("lang", "n", F.explode(_grams(F.concat(F.lit("^"), F.col("word"), F.lit("$")), longest)).alias("gram"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))

    def most_frequent(counts: DataFrame, key: str) -> pd.DataFrame:
        counts = counts.withColumnRenamed(key, "key")
        chosen = counts.withColumn("place", place).where(F.col("place") <= max(1, max_entries // len(sizes))).select("key").distinct()
        return counts.join(chosen, "key").select("lang", F.col("key").alias(key), "n").toPandas()

    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    kept = [most_frequent(words, "word"), most_frequent(grams, "gram")]
    words.unpersist()
    grams.unpersist()
    langs = sorted(sizes)
    (by_word, word_scores), (by_gram, gram_scores) = _table(kept[0], "word", langs), _table(kept[1], "gram", langs)
    return LanguageModel(langs, by_word, word_scores, by_gram, gram_scores, longest)


def predict(text: Column, model: LanguageModel, spark, evidence: int = 20) -> Column:
    """Language of whole texts, as a struct of ``lang_pred`` and ``score``.

    ``score`` is the language's probability if the text's mean word were seen
    ``evidence`` times (or as often as there are words, if fewer), so long texts
    don't all score 1. Null texts and texts without a letter give ``und`` and 0. Of
    languages that score alike the first in alphabetical order wins.
    """
    shared = spark.sparkContext.broadcast(model)
    state: dict[str, _Scores] = {}

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        scores = state.get("scores") or state.setdefault("scores", _Scores(shared.value))
        langs, out = scores.model.langs, []
        for text in texts:
            words = words_of(text) if text and langs else []
            if not words:
                out.append((UNKNOWN, 0.0))
                continue
            if len(scores) > len(scores.model.words) + _CACHED:
                scores.reset()
            rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
            mean = scores.table[rows].mean(axis=0, dtype=np.float64)
            best = int(mean.argmax())
            out.append((langs[best], 1 / math.fsum(np.exp((mean - mean[best]) * min(evidence, len(words))))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return of(text)
