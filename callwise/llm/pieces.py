"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

A forward Viterbi pass scores the best way to reach every position. Those scores
are an exact estimate of what remains for an A* search that walks back from the
end, so complete segmentations come out in order of score.
"""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain, filterfalse
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.llm.lattice import Lattices

SPACE = "▁"  # stands for a space inside pieces
_UNIT = 250  # bytes that one remembered unit takes besides its text and ids
_TOGETHER = 1 << 18  # characters of the texts whose new units are searched together


def _items(table: dict[str, int], keys: list[str]) -> np.ndarray:
    """The numbers that a table has for some keys."""
    return np.array(itemgetter(*keys)(table), np.int64, ndmin=1)


class _Found(dict):
    """Row numbers of units seen before; the rows hold their ids, score and what the second-best way loses."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.others: dict[str, list[tuple[float, list[int]]]] = {}
        self.flat, self.starts = array("i"), array("q", [0])
        self.scores, self.losses = array("d"), array("d")
        self.held = 0

    def trim(self) -> None:
        """Start anew when full; called between groups of texts, so memory has a bound."""
        if self.held > self.vocabulary.cached:
            self.reset()

    def learn(self, units: Iterable[str]) -> None:
        """Search all new units at once, but for those that need :meth:`__missing__`."""
        for group, scores, losses, sizes, ids in self.vocabulary.lattices.best_two(list(filterfalse(self.__contains__, set(units)))):
            self.update(zip(group, range(len(self.scores), len(self.scores) + len(group))))
            self.starts.frombytes((np.cumsum(sizes) + len(self.flat)).astype(np.int64).tobytes())
            self.flat.frombytes(ids.astype(np.int32).tobytes())
            self.scores.frombytes(scores.tobytes())
            self.losses.frombytes(losses.tobytes())
            self.held += _UNIT * len(group) + 4 * sum(map(len, group))

    def __missing__(self, unit: str) -> int:
        row = self[unit] = len(self.scores)
        score, ids, loss = self.vocabulary.best_two(unit)
        self.flat.extend(ids)
        self.starts.append(len(self.flat))
        self.scores.append(score)
        self.losses.append(loss)
        self.held += _UNIT + 4 * len(unit)
        return row

    def ways(self, unit: str) -> list[tuple[float, list[int]]]:
        """All n best segmentations of a unit, the one in use first; kept only for units that some text changes."""
        if unit not in self.others:
            row = self[unit]
            used = self.flat[self.starts[row]:self.starts[row + 1]].tolist()
            self.others[unit] = sorted(self.vocabulary.segment(unit), key=lambda way: way[1] != used)
            self.held += self.vocabulary.best * (_UNIT + 40 * len(used))
        return self.others[unit]

    def ids(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the rows' best segmentations, one after the other, and where those of each row begin; last, where all end."""
        starts = np.frombuffer(self.starts, np.int64)
        first = starts[rows]
        sizes = starts[rows + 1] - first
        begin = np.zeros(len(rows) + 1, np.int64)
        np.cumsum(sizes, out=begin[1:])
        at = np.arange(begin[-1]) + np.repeat(first - begin[:-1], sizes)
        return np.frombuffer(self.flat, np.int32)[at] if len(at) else np.empty(0, np.int32), begin


class Vocabulary:
    """Pieces with log-probabilities, and the n-best search over them.

    The scores of a merge-based vocabulary are merge ranks, not probabilities. They
    become log-probabilities by Zipf's law: the piece of rank r has a share in
    proportion to 1 / (r + 1). A unigram vocabulary's scores are used as they are.
    """

    def __init__(self, path: str, best: int = 3, cached: int = 64 << 20):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ranked = all(float(model.get_score(i)).is_integer() for i in plain)
        norm = math.log(sum(1 / (r + 1) for r in range(len(plain))))
        score = (lambda i, r: -math.log(r + 1) - norm) if ranked else (lambda i, r: model.get_score(i))
        by_rank = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.pieces = {model.id_to_piece(i): (i, score(i, r)) for r, i in enumerate(by_rank)}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(model.is_byte(i) for i in self.bytes):
            raise ValueError("the vocabulary has no byte pieces, so not every text can be encoded")
        self.byte_score = min((s for _, s in self.pieces.values()), default=0.0) - 1
        self.text_of = [b""] * len(size)
        for piece, (i, _) in self.pieces.items():
            self.text_of[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.text_of[i] = bytes([b])
        # Every beginning of a piece; those that are no piece themselves have id -1.
        self.starts = {p[:k]: (-1, 0.0) for p in self.pieces for k in range(1, len(p))} | self.pieces
        self.lattices = Lattices(self.pieces)
        self.best, self.cached = best, cached
        self.units = self._units()
        self.found = _Found(self)

    def _units(self) -> re.Pattern:
        """Split texts only where no piece can lie across, so units can be searched alone."""
        mixed = "_"
        while True:
            word = rf"[^\W{re.escape(mixed)}{SPACE}]"
            units = re.compile(rf"{SPACE}*(?:{word}+|(?:(?!{word})[^{SPACE}])+)|{SPACE}+")
            across = {c for p in self.pieces if not units.fullmatch(p) for c in p if c.isalnum()} - set(mixed)
            if not across:
                return units
            if len(mixed) > 100:
                return re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
            mixed += "".join(sorted(across))

    def best_two(self, unit: str) -> tuple[float, list[int], float]:
        """Score and piece ids of the best segmentation, and how much less the second best scores.

        The forward pass of :meth:`segment` alone, with the two best scores at every position. For
        long units and those with characters that are no piece; the others are searched together.
        """
        get, n = self.starts.get, len(unit)
        first, second = [-math.inf] * (n + 1), [-math.inf] * (n + 1)
        into: list = [None] * (n + 1)
        first[0] = 0.0
        for start in range(n):
            so_far, other, whole = first[start], second[start], False
            for end in range(start + 1, n + 1):
                found = get(unit[start:end])
                if found is None:
                    break
                piece, score = found
                if piece >= 0:
                    if end == start + 1:
                        whole = True
                    total, before = so_far + score, first[end]
                    if total >= before:
                        after = other + score
                        second[end] = before if before > after else after
                        first[end], into[end] = total, (start, piece)
                    elif total > second[end]:
                        second[end] = total
            if not whole:
                spelled = [self.bytes[b] for b in unit[start].replace(SPACE, " ").encode()]
                total, other = (x + self.byte_score * len(spelled) for x in (so_far, other))
                if total >= first[start + 1]:
                    second[start + 1] = max(first[start + 1], other)
                    first[start + 1], into[start + 1] = total, (start, spelled)
                else:
                    second[start + 1] = max(second[start + 1], total)
        ids: list[int] = []
        end = n
        while end:
            end, piece = into[end]
            ids.extend(reversed(piece)) if isinstance(piece, list) else ids.append(piece)
        return first[n], ids[::-1], first[n] - second[n]

    def segment(self, unit: str, best: int | None = None) -> list[tuple[float, list[int]]]:
        """The best segmentations of one string, as (score, piece ids), best first.

        Of equal scores, the one with the shorter last piece comes first. A character that is
        no piece is spelled in bytes.
        """
        n, get, best = len(unit), self.starts.get, best or self.best
        into: list[list[tuple[float, int, float, object]]] = [[] for _ in range(n + 1)]
        reach = [0.0]
        for start in range(n + 1):
            if start:
                # The score of an edge is an exact estimate, so the n best ways through a
                # position need only its n best edges.
                edges = into[start]
                if len(edges) > 1:
                    edges.sort(reverse=True)
                    del edges[best:]
                reach.append(edges[0][0])
            so_far = reach[start]
            for end in range(start + 1, n + 1):
                found = get(unit[start:end])
                if found is None:
                    break
                piece, score = found
                if piece >= 0:
                    into[end].append((so_far + score, start, score, piece))
            if start < n and unit[start] not in self.pieces:
                spelled = [self.bytes[b] for b in unit[start].replace(SPACE, " ").encode()]
                cost = self.byte_score * len(spelled)
                into[start + 1].append((so_far + cost, start, cost, spelled))
        out = []
        heap, tick = [(-reach[n], 0, n, 0.0, None)], 0
        while heap:
            cost, _, end, behind, path = heappop(heap)
            if end:
                for total, start, score, piece in into[end]:
                    tick += 1
                    heappush(heap, (-behind - total, tick, start, behind + score, (piece, path)))
                continue
            ids: list[int] = []
            while path:
                piece, path = path
                ids.extend(piece) if isinstance(piece, list) else ids.append(piece)
            out.append((-cost, ids))
            if len(out) == best:
                break
        return out

    def encode(self, text: str) -> tuple[np.ndarray, list[float], list[np.ndarray]]:
        """Ids of the best segmentation of a whole text, the n best scores, and the ids of the other n - 1."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[tuple]:
        """:meth:`encode` for many texts; a null text gives nulls."""
        waiting: list[list[list[str]] | None] = []
        size = 0
        for text in texts:
            waiting.append(self._split(text) if text is not None else None)
            size += len(text or "")
            if size >= _TOGETHER:
                yield from self._encoded(waiting)
                waiting, size = [], 0
        yield from self._encoded(waiting)

    def _split(self, text: str) -> list[list[str]]:
        """Units of a text's parts, cut where it has the space mark itself; none for an empty text."""
        if not text:
            return []
        first, *others = text.split(SPACE)
        return [self.units.findall(SPACE + first.replace(" ", SPACE)), *(self.units.findall(part.replace(" ", SPACE)) for part in others)]

    def _encoded(self, texts: list[list[list[str]] | None]) -> Iterator[tuple]:
        """Encode split texts."""
        self.found.learn(chain.from_iterable(units for text in texts if text for units in text))
        for text in texts:
            yield self._encode(text) if text is not None else (None, None, None)
        self.found.trim()

    def _encode(self, text: list[list[str]]) -> tuple[np.ndarray, list[float], list[np.ndarray]]:
        if not text:
            return np.empty(0, np.int32), [0.0], []
        mark = [self.bytes[b] for b in SPACE.encode()]
        ids, total, size = [], 0.0, 0
        parts, firsts, n_units = [], [], 0
        for k, units in enumerate(text):
            if k:  # the space mark itself, as text, is spelled in bytes
                ids.append(np.array(mark, np.int32))
                total += len(mark) * self.byte_score
                size += len(mark)
            if units:
                rows = _items(self.found, units)
                found, begin = self.found.ids(rows)
                parts.append((units, rows, size + begin))
                firsts.append(n_units)
                n_units += len(units)
                ids.append(found)
                size += len(found)
                total += float(np.frombuffer(self.found.scores)[rows].sum())
        best = np.concatenate(ids)
        # The other segmentations of a text change few units: those that lose least.
        ways: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        if self.best > 1 and parts:
            loss = np.frombuffer(self.found.losses)[np.concatenate([rows for _, rows, _ in parts])]
            least = np.argsort(loss, kind="stable")[:self.best - 1] if len(loss) < 64 else np.argpartition(loss, self.best - 2)[:self.best - 1]
            for unit in least[loss[least] < math.inf].tolist():
                part = bisect_right(firsts, unit) - 1
                found = self.found.ways(parts[part][0][unit - firsts[part]])
                changed = [(w + max(0.0, found[0][0] - score), (*c, (unit, k))) for w, c in ways for k, (score, _) in enumerate(found[1:], 1)]
                ways = sorted(ways + changed, key=lambda way: way[0])[:self.best]
        others = [self._changed(best, parts, firsts, changes) for _, changes in ways[1:]]
        return best, [total - w for w, _ in ways], others

    def _changed(self, ids: np.ndarray, parts: list[tuple[list[str], np.ndarray, np.ndarray]], firsts: list[int], changes: tuple[tuple[int, int], ...]) -> np.ndarray:
        """``ids`` with some units segmented otherwise: ``changes`` has each unit's number and which way it takes."""
        out, at = [], 0
        for unit, way in sorted(changes):
            part = bisect_right(firsts, unit) - 1
            (units, _, begin), k = parts[part], unit - firsts[part]
            out += [ids[at:begin[k]], np.array(self.found.ways(units[k])[way][1], np.int32)]
            at = begin[k + 1]
        return np.concatenate([*out, ids[at:]])

    def decode(self, ids) -> str:
        """The text that the ids spell, without the space that encoding puts first."""
        pieces = itemgetter(*ids)(self.text_of) if len(ids) > 1 else map(self.text_of.__getitem__, ids)
        return b"".join(pieces).decode(errors="replace").removeprefix(" ")


_LOADED: dict[tuple[str, int], Vocabulary] = {}


def _vocabulary(path: str, best: int) -> Vocabulary:
    """One vocabulary and cache per Python process, however many tasks it runs."""
    if (path, best) not in _LOADED:
        _LOADED[path, best] = Vocabulary(path, best)
    return _LOADED[path, best]


def encode(text: Column, path: str, best: int = 3) -> Column:
    """Encode whole texts: a struct of ``ids`` (best segmentation), ``scores`` (n best) and ``others`` (ids of the rest).

    ``path`` is a vocabulary file that every executor can open. A null text gives
    nulls, an empty one no ids; a text with fewer ways to segment it has fewer
    scores and others.
    """
    @F.pandas_udf("ids array<int>, scores array<double>, others array<array<int>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        vocabulary = _vocabulary(path, best)
        return pd.DataFrame(list(vocabulary.encode_all(texts)), columns=["ids", "scores", "others"])

    return of(text)


def encoded(docs: DataFrame, path: str, rows: int = 500, best: int = 3) -> DataFrame:
    """``doc_id`` and the ``ids``, ``scores`` and ``others`` of every text, ``rows`` at a time to bound memory.

    The same as from :func:`encode`, for whole corpora.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(path, best)
        vocabulary.cached = 32 << 20  # the process may hold the caches of other stages too
        for batch in batches:
            for k in range(0, len(batch), rows):
                part = batch.iloc[k:k + rows]
                out = pd.DataFrame(list(vocabulary.encode_all(part["text"])), columns=["ids", "scores", "others"])
                out.insert(0, "doc_id", part["doc_id"].astype("Int64").array)
                yield out
        vocabulary.found.reset()  # Spark keeps the process for later jobs

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids array<int>, scores array<double>, others array<array<int>>")


def summary(text: Column, path: str, best: int = 3) -> Column:
    """Encode whole texts, decode them again, and describe the result.

    A struct of ``n_pieces``, ``ids_sha256`` (of the little-endian 32-bit ids), ``scores``
    (n best), ``round_trip`` (the ids spell the text again), ``ids`` (best segmentation)
    and ``others`` (ids of the rest). Null for a null text.
    """
    @F.pandas_udf("n_pieces long, ids_sha256 string, scores array<double>, round_trip boolean, ids array<int>, others array<array<int>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        vocabulary, out = _vocabulary(path, best), []
        for text, (ids, scores, others) in zip(texts, vocabulary.encode_all(texts)):
            if text is None:
                out.append((None,) * 6)
                continue
            out.append((len(ids), sha256(ids.astype("<i4").tobytes()).hexdigest(), scores, vocabulary.decode(ids.tolist()) == text, ids, others))
        return pd.DataFrame(out, columns=["n_pieces", "ids_sha256", "scores", "round_trip", "ids", "others"]).astype({"n_pieces": "Int64"})

    return of(text)


def decode(ids: Column, path: str) -> Column:
    """Texts that lists of ids spell; null for null."""
    @F.pandas_udf("string")
    def of(lists: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(path, 1)
        return pd.Series([None if x is None else vocabulary.decode(x.tolist()) for x in lists], dtype=object)

    return of(ids)
