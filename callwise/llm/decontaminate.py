"""Find benchmark items inside training texts.

Every passage of every text is a query against a BM25 index of the items. The
items are indexed in small blocks that know the largest weight each term has in
them; a block is scored only if those maxima could reach the threshold. What is
found is then checked word for word.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.common import saved

_APART = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_BLOCK = 8
_ROUNDING = 1e-9
_FIELDS = ("item_id", "score", "shingle_overlap", "question_overlap", "answer_overlap")
_FOUND = "array<struct<item_id:bigint,score:double,shingle_overlap:double,question_overlap:double,answer_overlap:double>>"


def words(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation and white space lie between them."""
    return (text or "").lower().encode().translate(_APART).split()


@dataclass
class Item:
    """A benchmark item: its words, and of each how many items of the whole benchmark have it."""

    id: int
    words: list[bytes]
    items_with: dict[bytes, int]


@dataclass
class Index:
    """Items as word numbers, and posting lists with each term's share of an item's full BM25 score.

    The items that hold a term lie together, block by block; ``starts`` has the beginning
    of each term's part of each block.
    """

    ids: list[int]
    items: list[np.ndarray]
    terms: dict[bytes, int]
    starts: np.ndarray
    columns: np.ndarray
    shares: np.ndarray
    maxima: np.ndarray  # term x block
    stride: int


def build_index(rows: list[Item], stride: int, n_items: int, mean: float, k1: float = 1.2, b: float = 0.75) -> Index:
    """Index some of a benchmark's ``n_items`` items, which have ``mean`` words on average.

    Passages of two strides are searched, one beginning at every stride.
    """
    terms: dict[bytes, int] = {}
    items = [np.array([terms.setdefault(w, len(terms)) for w in row.words]) for row in rows]
    term, column, share = [], [], []
    for k, (row, item) in enumerate(zip(rows, items)):
        own = Counter(row.words)
        n_with, tf = (np.array([c[w] for w in own], float) for c in (row.items_with, own))
        weight = np.log1p((n_items - n_with + 0.5) / (n_with + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(item) / mean))
        term.append([terms[w] for w in own])
        column.append(np.full(len(own), k))
        share.append(weight / weight.sum())
    term, column, share = (np.concatenate(x) for x in (term, column, share))
    blocks = -(-len(rows) // _BLOCK)
    place = term * blocks + column // _BLOCK
    order = np.lexsort((column, place))
    maxima = np.zeros(len(terms) * blocks)
    np.maximum.at(maxima, place, share)
    starts = np.searchsorted(place[order], np.arange(len(maxima) + 1))
    return Index([row.id for row in rows], items, terms, starts, column[order] % _BLOCK, share[order], maxima.reshape(-1, blocks), stride)


def _shingles(x: np.ndarray, size: int) -> set[tuple[int, ...]]:
    size = min(size, len(x))
    return set(zip(*(x[k:len(x) - size + 1 + k].tolist() for k in range(size))))


def _share(part: set, whole: set) -> float:
    return len(part & whole) / len(part) if part else 1.0


class _Searcher:
    """Looks for the items of one index in batches of texts."""

    def __init__(self, index: Index, threshold: float, overlap: float, shingle: int):
        self.index, self.threshold, self.overlap = index, threshold, overlap
        self.shingle = shingle
        self.parts = [(_shingles(x, shingle), set(x[:2 * len(x) // 3].tolist()), set(x[2 * len(x) // 3:].tolist())) for x in index.items]

    def search(self, tokens: np.ndarray, doc: np.ndarray) -> dict[tuple[int, int], tuple[float, ...]]:
        """``tokens``: term numbers, -1 for words of no item; ``doc``: the text of each."""
        index, stride, n_terms = self.index, self.index.stride, len(self.index.terms)
        edge = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        lengths = np.diff(np.r_[edge, len(doc)])
        # A text of k strides has k - 1 passages of two strides each, at least one.
        per = np.maximum(1, -(-lengths // stride) - 1)
        base = np.cumsum(per) - per
        place = np.arange(len(doc)) - np.repeat(edge, lengths)
        late = np.minimum(place // stride, np.repeat(per, lengths) - 1)
        early = np.maximum(place // stride - 1, 0)
        known = tokens >= 0
        first = np.repeat(base, lengths)
        twice = known & (early != late)
        # Each passage counts a term once.
        pairs = np.unique(np.concatenate(((first + late)[known] * n_terms + tokens[known], (first + early)[twice] * n_terms + tokens[twice])))
        if not len(pairs):
            return {}
        passage, term = pairs // n_terms, pairs % n_terms
        begin = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        size = np.diff(np.r_[begin, len(passage)])
        bounds = np.add.reduceat(index.maxima[term], begin, axis=0)
        found: dict[tuple[int, int], tuple[float, ...]] = {}
        for block in np.flatnonzero((bounds >= self.threshold - _ROUNDING).any(axis=0)):
            open_ = bounds[:, block] >= self.threshold - _ROUNDING
            terms = term[np.repeat(open_, size)] * index.maxima.shape[1] + block
            count = index.starts[terms + 1] - index.starts[terms]
            posting = np.arange(count.sum()) + np.repeat(index.starts[terms] - np.cumsum(count) + count, count)
            row = np.repeat(np.repeat(np.arange(open_.sum()), size[open_]), count)
            scores = np.bincount(row * _BLOCK + index.columns[posting], index.shares[posting], open_.sum() * _BLOCK).reshape(-1, _BLOCK)
            for hit, col in zip(*np.nonzero(scores >= self.threshold - _ROUNDING)):
                at = int(passage[begin[open_][hit]])
                d = int(np.searchsorted(base, at, "right")) - 1
                start = int(edge[d] + (at - base[d]) * stride)
                window = tokens[start:min(start + 2 * stride, int(edge[d] + lengths[d]))]
                item = int(block * _BLOCK + col)
                shingles, question, answer = self.parts[item]
                seen = set(window.tolist())
                got = (float(scores[hit, col]), _share(shingles, _shingles_like(window, shingles)), _share(question, seen), _share(answer, seen))
                if min(got[2:]) >= self.overlap:
                    key = int(doc[edge[d]]), item
                    found[key] = max(found.get(key, got), got)
        return found


def _shingles_like(window: np.ndarray, shingles: set[tuple[int, ...]]) -> set[tuple[int, ...]]:
    return _shingles(window, len(next(iter(shingles)))) if shingles else set()


def matches(text: Column, index: Index, spark: SparkSession, threshold: float = 0.5, overlap: float = 0.8, shingle: int = 5, batch_words: int = 250_000) -> Column:
    """The items of one index that a text holds, as an array of structs; see :func:`contaminated`."""
    shared = spark.sparkContext.broadcast(index)
    state: dict[str, _Searcher] = {}

    @F.pandas_udf(_FOUND)
    def of(texts: pd.Series) -> pd.Series:
        if "searcher" not in state:
            state["searcher"] = _Searcher(shared.value, threshold, overlap, shingle)
        searcher, get = state["searcher"], shared.value.terms.get
        out: list[list[dict]] = [[] for _ in texts]
        first, parts, held = 0, [], 0
        for k, text in enumerate(texts, 1):
            ws = words(text)
            parts.append(np.fromiter(map(get, ws, repeat(-1)), np.int64, len(ws)))
            held += len(ws)
            if held and (held >= batch_words or k == len(out)):
                doc = np.repeat(np.arange(first, k), [len(p) for p in parts])
                for (d, item), got in sorted(searcher.search(np.concatenate(parts), doc).items()):
                    out[d].append(dict(zip(_FIELDS, (shared.value.ids[item], *got))))
                first, parts, held = k, [], 0
        return pd.Series(out)

    return of(text)


def _indexes(items: DataFrame, max_words: int, max_items: int = 1024) -> Iterator[Index]:
    """Indexes of items small enough to send to every task.

    Term counts and the mean length are those of the whole benchmark, and items of an index
    have about the same length, so what is found doesn't depend on the index an item lies in.
    """
    split = F.pandas_udf(lambda texts: pd.Series([[w.decode() for w in words(t)] for t in texts]), "array<string>")
    rows = items.select("item_id", split("text").alias("words")).where(F.size("words") > 0)
    stride = F.greatest(F.lit(64), F.pow(2, F.ceil(F.log2(F.size("words"))))).cast("int")
    rows = saved(rows.select("*", F.monotonically_increasing_id().alias("row"), stride.alias("stride")), "items")
    n_items, mean = rows.agg(F.count("*"), F.avg(F.size("words"))).first()
    terms = rows.select("row", F.explode(F.array_distinct("words")).alias("word"))
    counted = terms.join(terms.groupBy("word").count(), "word").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("with"))
    group, held, stride = [], 0, 0
    for row in rows.join(counted, "row").orderBy("stride", "row").select("item_id", "words", "with", "stride").toLocalIterator():
        if group and (held + len(row["words"]) > max_words or len(group) == max_items or row["stride"] != stride):
            yield build_index(group, stride, n_items, mean)
            group, held = [], 0
        stride = row["stride"]
        group.append(Item(row["item_id"], [w.encode() for w in row["words"]], {w.encode(): n for w, n in row["with"].items()}))
        held += len(row["words"])
    if group:
        yield build_index(group, stride, n_items, mean)


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8, shingle: int = 5, index_words: int = 50_000) -> DataFrame:
    """Pairs of a text and a benchmark item that it holds, one row each.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. A passage is retrieved if it reaches ``threshold`` of the
    score that the item gives itself. It counts if it holds at least ``overlap`` of the
    distinct words of the item's question (the first two thirds) and of its answer (the
    rest). ``shingle_overlap`` tells how much of the item stands there word for word: the
    share of its ``shingle``-word shingles; an item of fewer words is one shingle. Null texts and texts without words match nothing; repeated rows give
    repeated results.

    One index holds at most ``index_words`` words or one item; more items are searched
    in further passes over the texts.
    """
    out = None
    for index in _indexes(items, index_words):
        found = docs.select("doc_id", F.inline(matches(F.col("text"), index, docs.sparkSession, threshold, overlap, shingle)))
        out = found if out is None else out.union(found)
    return docs.select("doc_id", F.inline(F.array().cast(_FOUND))) if out is None else out


def without_contaminated(docs: DataFrame, items: DataFrame, index_words: int = 50_000, **limits) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no item; all their columns stay."""
    for k, index in enumerate(_indexes(items, index_words)):
        docs = saved(docs, "clean") if k else docs
        docs = docs.where(F.size(matches(F.col("text"), index, docs.sparkSession, **limits)) == 0)
    return docs
