"""Near-duplicate vectors by product quantisation.

Vectors lie in cells around coarse centres. Within a cell each one is stored as a short code
of what separates it from the centre. A query looks its distances to all codes up in a
table and compares only the near ones exactly. It visits every cell that can hold a near
vector, and the lookup allows for the error of each code, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.llm.common import saved
from callwise.llm.components import components

_ROUNDING = 1e-4  # room for single precision in codes and tables


@dataclass
class Quantiser:
    """Centres of cells, and for each part of a vector the words its codes choose from."""

    centres: np.ndarray  # cell x dimension
    books: np.ndarray  # part x word x dimension of the part

    @property
    def width(self) -> int:
        """Dimensions after padding to a whole number of parts."""
        return self.books.shape[0] * self.books.shape[2]

    def unit(self, vectors) -> np.ndarray:
        """Vectors of length 1 in double precision, padded with zeros."""
        out = np.zeros((len(vectors), self.width))
        for row, v in zip(out, vectors):
            row[:len(v)] = v
        out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
        return out / np.linalg.norm(out, axis=1, keepdims=True)

    def encode(self, x: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of unit vectors in their cells, and how far each code is off."""
        rest = (x - self.centres[cells]).reshape(len(x), len(self.books), -1)
        codes = np.stack([_nearest(rest[:, k], book)[0] for k, book in enumerate(self.books)], axis=1).astype(np.uint8)
        off = rest - np.stack([book[codes[:, k]] for k, book in enumerate(self.books)], axis=1)
        return codes, np.sqrt((off ** 2).sum(axis=(1, 2)))

    def probes(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Own cell of each vector, and all cells that hold points within ``reach`` of it.

        Points nearer to another centre lie beyond the plane halfway between both centres.
        """
        far = ((x[:, None, :] - self.centres) ** 2).sum(axis=2) if len(self.centres) < 8 else _squares(x, self.centres)
        own = far.argmin(axis=1)
        apart = np.sqrt(np.maximum(_squares(self.centres, self.centres), 0))[own]
        open_ = far - far[np.arange(len(x)), own][:, None] <= 2 * reach * apart + _ROUNDING
        return own, [np.flatnonzero(row) for row in open_]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1)


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    far = _squares(x, centres)
    best = far.argmin(axis=1)
    return best, far[np.arange(len(x)), best]


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Means of ``k`` clusters of the rows; fewer rows than that are their own centres."""
    if len(x) <= k:
        return x.copy()
    draw = np.random.default_rng(0)
    centres = x[draw.choice(len(x), k, replace=False)].copy()
    for _ in range(rounds):
        own, far = _nearest(x, centres)
        size = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = sums / np.maximum(size, 1)[:, None]
        centres[size == 0] = x[np.argsort(-far, kind="stable")[:(size == 0).sum()]]
    return centres


def fit(sample: list, cells: int, parts: int = 8, words: int = 256) -> Quantiser:
    """Learn centres and code words from a sample of vectors."""
    width = -(-max(map(len, sample)) // parts) * parts
    x = Quantiser(np.zeros((1, width)), np.zeros((parts, 1, width // parts))).unit(sample)
    centres = _centres(x, cells)
    rest = (x - centres[_nearest(x, centres)[0]]).reshape(len(x), parts, -1)
    books = [_centres(rest[:, k], words) for k in range(parts)]
    return Quantiser(centres, np.stack(books))


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest number that each of ``n`` nodes reaches over the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


class _Cell:
    """Stored vectors of one cell, or of a share of it."""

    def __init__(self, quantiser: Quantiser, rows: pd.DataFrame, least: float):
        self.q, self.least, self.reach = quantiser, least, np.sqrt(2 - 2 * least)
        self.node, self.copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        self.x = quantiser.unit(rows["embedding"])
        self.centre = int(rows["cell"].iloc[0])
        self.codes, self.off = quantiser.encode(self.x, np.full(len(rows), self.centre))

    def search(self, rows: pd.DataFrame, at_once: int = 256) -> Iterator[pd.DataFrame]:
        """For each query how many vectors it links with, and links that connect all that are linked."""
        for k in range(0, len(rows), at_once):
            part = rows.iloc[k:k + at_once]
            node, x = part["node"].to_numpy(), self.q.unit(part["embedding"])
            rest = (x - self.q.centres[self.centre]).reshape(len(x), len(self.q.books), -1)
            far = np.zeros((len(x), len(self.codes)), np.float32)
            for m, book in enumerate(self.q.books):
                far += _squares(rest[:, m], book).astype(np.float32)[:, self.codes[:, m]]
            near = np.sqrt(np.maximum(far, 0)) <= self.reach + self.off + _ROUNDING
            i, j = np.nonzero(near)
            linked = np.concatenate([np.einsum("ij,ij->i", x[i[s:s + 65_536]], self.x[j[s:s + 65_536]]) >= self.least for s in range(0, len(i), 65_536)] or [np.empty(0, bool)])
            i, j = i[linked], j[linked]
            yield pd.DataFrame({"node": node, "other": node, "links": np.bincount(i, self.copies[j], len(x)).astype(np.int64)})
            names, number = np.unique(np.concatenate((node, self.node)), return_inverse=True)
            root = _roots(len(names), number[i], number[len(node) + j])
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"node": names[tied], "other": names[root[tied]], "links": np.zeros(len(tied), np.int64)})


def _usable(vector: Column) -> Column:
    """True for vectors with a direction: all components are finite numbers, not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked(vectors: DataFrame, least: float = 0.98, sample_rows: int = 20_000, cell_rows: int = 4096, most_cells: int = 1024) -> DataFrame:
    """Links among distinct vectors: ``node``, ``other``, ``links``.

    ``vectors`` has ``node`` (a unique number), ``label``, ``embedding`` and ``copies``. Vectors of
    equal label and length are compared. Rows whose ``other`` is the node itself add up to the
    number of vectors within ``least``, copies counted, itself included; the others connect all
    vectors that are linked directly or over others.

    The quantiser learns from ``sample_rows`` vectors drawn by hash. There are as many cells as
    the largest label needs to have about ``cell_rows`` vectors in each, ``most_cells`` at most.
    Fuller cells are searched as several, and so are cells with very many queries.
    """
    spark = vectors.sparkSession
    sample = [r["embedding"] for r in vectors.orderBy(F.xxhash64("embedding"), "node").select("embedding").limit(sample_rows).toLocalIterator()]
    if not sample:
        return vectors.select("node", F.col("node").alias("other"), F.lit(0).cast("long").alias("links"))
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    shared = spark.sparkContext.broadcast(fit(sample, min(most_cells, -(-largest // cell_rows))))
    reach = float(np.sqrt(2 - 2 * least))

    @F.pandas_udf("cell int, probes array<int>")
    def placed(embedding: pd.Series) -> pd.DataFrame:
        own, probes = shared.value.probes(shared.value.unit(embedding), reach)
        return pd.DataFrame({"cell": own, "probes": probes})

    group = ["label", "size", "cell"]
    rows = saved(vectors.select("*", F.size("embedding").alias("size"), placed("embedding").alias("p")).select("node", "label", "size", "copies", "embedding", "p.*"), "cells")
    asked = rows.select("label", "size", F.explode("probes").alias("cell"), F.lit(0).alias("stored"))
    sizes = asked.union(rows.select(*group, F.lit(1))).groupBy(*group).agg(
        F.ceil(F.sum("stored") / cell_rows).alias("shares"), F.ceil(F.sum(1 - F.col("stored")) / (16 * cell_rows)).alias("turns")).where("shares > 0")
    mine = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    stored = rows.drop("probes").join(sizes, group).select("node", "embedding", "copies", *group, mine("shares").alias("share"), every("turns").alias("turn"), F.lit(False).alias("asks"))
    asking = rows.withColumn("cell", F.explode("probes")).join(sizes, group).select("node", "embedding", "copies", *group, every("shares").alias("share"), mine("turns").alias("turn"), F.lit(True).alias("asks"))
    task = F.xxhash64(*group, "share", "turn").alias("task")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, cell, stored = None, None, []
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch["task"].to_numpy())) + 1
            for a, b in zip([0, *edges], [*edges, len(batch)]):
                part = batch.iloc[a:b]
                if part["task"].iloc[0] != task:
                    task, cell, stored = part["task"].iloc[0], None, []
                asks = part["asks"].to_numpy(bool)
                if not asks.all():
                    stored.append(part[~asks])
                if asks.any() and stored:  # a share may have got no vector
                    cell = cell or _Cell(shared.value, pd.concat(stored), least)
                    yield from cell.search(part[asks])

    both = stored.union(asking).select(task, "asks", "cell", "node", "copies", "embedding")
    return both.repartition("task").sortWithinPartitions("task", "asks").mapInPandas(run, "node long, other long, links long")


def near_duplicates(vectors: DataFrame, least: float = 0.98, **index) -> DataFrame:
    """Group vectors that point nearly the same way: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Vectors are linked
    if their labels are equal and their cosine, in double precision, is at least ``least``.
    ``n_links`` counts the rows linked directly, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the rows with that id. Rows without label or direction (null, zero,
    empty, or with null or non-finite components) link with nothing, nor do vectors of different length.
    Equal vectors are compared once, however many there are.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    usable = F.col("label").isNotNull() & _usable(F.col("embedding"))
    distinct = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    links = saved(linked(distinct.select("node", "label", "embedding", "copies"), least, **index), "links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(links.where("node != other").select("node", "other")).withColumnRenamed("node", "member")
    known = distinct.join(counts, "node").join(roots, F.col("node") == F.col("member"), "left").withColumn("root", F.coalesce("root", "node"))
    known = saved(known.drop("member", "copies"), "groups")
    least_id = known.groupBy("root").agg(F.min("first").alias("component"))
    found = known.join(least_id, "root").select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), (F.col("links") - 1).alias("n_links"), "component")
    joined = rows.join(found, usable & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
