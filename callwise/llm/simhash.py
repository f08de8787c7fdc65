"""Near-duplicate texts by 64-bit similarity fingerprints.

Texts whose fingerprints differ in few bits are linked. Candidates share some
pieces of their fingerprints; they are compared in bit-sliced form: 64 stored
fingerprints lie side by side in one machine word per bit, carry-save counters
add up 64 distances at a time, and a comparison is given up as soon as all of
them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.llm.common import saved
from callwise.llm.components import components

BITS = 64
_LANES = np.uint64(0x0101010101010101)
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes; eight counters share one word."""
    out = 0
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & _LANES
        parts = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))  # a lane holds at most 255
        counts = parts.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            out |= 1 << (8 * int(byte) + bit)
    return out


def fingerprint_of(text: str | None, words_per_shingle: int = 4) -> int:
    """Unsigned fingerprint of one text; 0 if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    k = min(words_per_shingle, len(words))
    starts = np.concatenate(([0], spaces + 1))[: len(words) - k + 1]
    ends = np.concatenate((spaces, [len(joined)]))[k - 1:]
    digest = xxhash.xxh64_intdigest
    return _majority(np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64))


def fingerprint(text: Column, words_per_shingle: int = 4) -> Column:
    """Fingerprint column, as a signed long with the same 64 bits.

    ASCII letters are lower-cased, words are split at ASCII white space, and every
    shingle counts as often as it occurs. Shorter texts are one shingle; null and
    empty texts give 0.
    """
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, words_per_shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    as_bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64, 64)
    planes = np.ascontiguousarray(np.packbits(as_bits.transpose(2, 0, 1), axis=2, bitorder="little")).view(np.uint64)[:, :, 0]
    # One comparison is a query and a word of 64 stored fingerprints, of which some lie in its range.
    first, last = np.arange(1, n + 1) // 64, (ends - 1) // 64
    count = np.where(ends > np.arange(1, n + 1), last - first + 1, 0)
    query = np.repeat(np.arange(n), count)
    word = first[query] + np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
    from_bit = np.clip(query + 1 - 64 * word, 0, 63).astype(np.uint64)
    to_bit = np.clip(64 * (word + 1) - ends[query], 0, 63).astype(np.uint64)
    over = ~((_ONES << from_bit) & (_ONES >> to_bit))
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius  # so the counters overflow just beyond the radius
    counters = [np.full(len(query), _ONES if start >> k & 1 else np.uint64(0)) for k in range(width)]
    for bit in range(BITS):
        carry = planes[bit][word] ^ (np.uint64(0) - ((prints[query] >> np.uint64(bit)) & np.uint64(1)))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            alive = over != _ONES
            query, word, over, counters = query[alive], word[alive], over[alive], [c[alive] for c in counters]
    hit = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
    row, lane = np.nonzero(hit)
    return query[row], 64 * word[row] + lane


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` rows reaches over the pairs."""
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


def _links(radius: int):
    def compare(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        edge = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.repeat(np.r_[edge[1:], len(keys)], np.diff(np.r_[edge, len(keys)]))
        root = _roots(len(keys), *close_pairs(prints.view(np.uint64), ends, radius))
        far = root != np.arange(len(root))
        return pd.DataFrame({"a": prints[far], "b": prints[root[far]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate((keys, batch["bucket"].to_numpy()))
            prints = np.concatenate((prints, batch["print"].to_numpy()))
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            if done:
                yield compare(keys[:done], prints[:done])
                keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield compare(keys, prints)

    return run


def linked_fingerprints(prints: DataFrame, radius: int = 4, pieces: int = 6, block_rows: int = 2048) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column ``print`` of distinct fingerprints. Cut into
    ``pieces`` pieces, two fingerprints within the radius agree on at least
    ``pieces - radius`` of them, so each choice of that many pieces is a bucket key
    and no link is lost. ``pieces`` changes only the speed: more of them give
    smaller buckets and more copies. Of the pairs in a bucket only a spanning
    forest is returned. A bucket above ``block_rows`` is compared as pairs of
    blocks, in tasks of their own.
    """
    if not 0 < radius < pieces:
        raise ValueError("pieces must exceed radius, and radius must be at least 1")
    cuts = [BITS * k // pieces for k in range(pieces + 1)]
    masks = []
    for chosen in combinations(range(pieces), pieces - radius):
        mask = sum(((1 << (cuts[k + 1] - cuts[k])) - 1) << cuts[k] for k in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = prints.select("print", F.explode(F.array([F.lit(m) for m in masks])).alias("mask")).select(
        "print", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > block_rows).select(
        "key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    blocks = keyed.join(large, "key", "left").select(
        "print", "key", F.when(F.col("blocks").isNull(), F.array(F.lit(-1))).otherwise(
            F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
        ).alias("pairs"))
    dealt = blocks.select("print", "key", F.explode("pairs").alias("pair")).select("print", F.xxhash64("key", "pair").alias("bucket"))
    return (dealt.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "print")
            .mapInPandas(_links(radius), "a long, b long").distinct())


def _placed(prints: DataFrame, radius: int) -> DataFrame:
    """Per distinct ``print`` its smallest document and the ``root`` print of its group."""
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = saved(components(linked_fingerprints(first.select("print"), radius)), "roots")
    return first.join(roots, first["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of the group (null only if all its ids are null). Null and
    empty texts share fingerprint zero and are linked like any other.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("print")), "fingerprints")
    placed = _placed(prints, radius)
    groups = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    component = placed.join(groups, "root").select("print", "component_id")
    return prints.join(component, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated(docs: DataFrame, words_per_shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep one row of every near-duplicate group, with all its columns.

    It is the row with the smallest ``doc_id``; a row without id stays only where no
    other row of its group has one.
    """
    # The documents are written with their fingerprint, so it is computed once.
    marked = saved(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", fingerprint(F.col("text"), words_per_shingle).alias("print")), "fingerprints")
    placed = _placed(marked.select("doc_id", "print"), radius)
    kept = placed.groupBy("root").agg(F.min(F.struct(F.col("first").isNull().alias("unnamed"), "first", "print")).alias("kept")).select("kept.first", "kept.print")
    chosen = (marked["print"] == kept["print"]) & marked["doc_id"].eqNullSafe(kept["first"])
    return marked.join(kept, chosen, "left_semi").dropDuplicates(["print", "doc_id"]).select("row.*")
