"""Forward Viterbi pass over the piece lattices of many short strings at once.

New words make up most of the work of encoding a corpus. Their lattices are small
and alike, so one NumPy step takes the same place of thousands of them together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np

LONGEST = 48  # characters of the longest string taken here
_TOGETHER = 4096  # strings at a time, which bounds memory


class Lattices:
    """The pieces as a tree of characters in flat arrays.

    The children of a node lie at its base plus the number of their character; ``parent``
    tells whether a place belongs to the node that asks.
    """

    def __init__(self, pieces: Mapping[str, tuple[int, float]]):
        children: dict[str, list[str]] = {}
        for start in {piece[:k] for piece in pieces for k in range(1, len(piece) + 1)}:
            children.setdefault(start[:-1], []).append(start)
        letters = sorted({c for piece in pieces for c in piece})
        number = {c: k for k, c in enumerate(letters, 1)}
        self.number = np.zeros(0x110000, np.int32)
        self.number[[ord(c) for c in letters]] = range(1, len(letters) + 1)
        self.whole = np.array([False] + [c in pieces for c in letters])  # characters that are pieces
        room = 1 << (8 * sum(map(len, children.values())) + 1).bit_length()
        self.parent = np.full(room + len(letters) + 1, -1, np.int32)
        base: dict[str, int] = {}
        place = {"": 0}
        self.parent[0] = -2  # the root
        draw = np.random.default_rng(0)
        for node in sorted(children, key=lambda node: (-len(children[node]), node)):
            at = np.array([number[start[-1]] for start in children[node]])
            base[node] = int(draw.integers(room))
            while (self.parent[base[node] + at] != -1).any():
                base[node] = int(draw.integers(room))
            self.parent[base[node] + at] = -3  # taken; the parents' own places follow
            place.update((start, base[node] + number[start[-1]]) for start in children[node])
        self.base = np.zeros(len(self.parent), np.int32)
        self.piece = np.full(len(self.parent), -1, np.int32)
        self.score = np.zeros(len(self.parent))
        for node, starts in children.items():
            self.base[place[node]] = base[node]
            self.parent[[place[start] for start in starts]] = place[node]
        for piece, (k, score) in pieces.items():
            self.piece[place[piece]], self.score[place[piece]] = k, score

    def best_two(self, units: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Groups of ``units`` with their best segmentations.

        Each group has its units, their scores, how much less the second best scores, how many ids
        each has, and all ids. Of equal scores, the one with the shorter last piece counts. Units of
        over :data:`LONGEST` characters or with a character that is no piece are left out.
        """
        units = sorted((u for u in units if 0 < len(u) <= LONGEST), key=len, reverse=True)
        for k in range(0, len(units), _TOGETHER):
            group = units[k:k + _TOGETHER]
            sizes = np.fromiter(map(len, group), np.int64, len(group))
            letters = self.number[np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), np.uint32)]
            fit = np.logical_and.reduceat(self.whole[letters], np.cumsum(sizes) - sizes)
            if not fit.all():
                letters, sizes = letters[np.repeat(fit, sizes)], sizes[fit]
                group = [u for u, f in zip(group, fit.tolist()) if f]
            if group:
                yield group, *self._pass(letters, sizes)

    def _pass(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scores, losses, numbers of ids and ids of strings that lie one after the other, longest first."""
        n, longest = len(sizes), int(sizes[0])
        string = np.repeat(np.arange(n), sizes)
        within = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        grid = np.zeros((longest + 1, n), np.int32)  # a row for each place; 0 ends a string
        grid[within, string] = letters
        first, second = np.full((2, longest + 1, n), -np.inf)
        first[0] = 0.0
        length, piece = np.zeros((2, longest + 1, n), np.int32)
        for start in range(longest):
            on = np.arange(np.count_nonzero(sizes > start))
            node = np.zeros(len(on), np.int32)
            for end in range(start + 1, longest + 1):
                below = self.base[node] + grid[end - 1, on]
                found = np.flatnonzero(self.parent[below] == node)
                if not len(found):
                    break
                on, node = on[found], below[found]
                whole = np.flatnonzero(self.piece[node] >= 0)
                here, last = on[whole], node[whole]
                score, before = self.score[last], first[end, here]
                total = first[start, here] + score
                better = total >= before
                second[end, here] = np.maximum(np.minimum(total, before), np.where(better, second[start, here] + score, second[end, here]))
                here, last = here[better], last[better]
                first[end, here], length[end, here], piece[end, here] = total[better], end - start, self.piece[last]
        # Walk back from the ends, all strings together.
        at, on, steps = sizes.copy(), np.arange(n), []
        while len(on):
            steps.append((on, piece[at[on], on]))
            at[on] -= length[at[on], on]
            on = on[at[on] > 0]
        owner = np.concatenate([on for on, _ in reversed(steps)])
        ids = np.concatenate([ids for _, ids in reversed(steps)])[np.argsort(owner, kind="stable")]
        ends = sizes, np.arange(n)
        return first[ends], first[ends] - second[ends], np.bincount(owner, minlength=n), ids
