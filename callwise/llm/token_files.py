"""Flat token files, and token counts from a scan for their separators.

A flat file holds token ids only, each text followed by an end-of-text id; nothing
says where a text begins. Blocks of a file are searched at the same time, and a
running total over the blocks joins the texts that lie across their borders.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.llm.common import saved
from callwise.llm.files import located, new_file, spread
from callwise.session import work_path

#: How the byte-level vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per process."""
    if path not in _ENCODINGS:
        store, name = located(path)
        with store.open_input_stream(name) as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f.read().splitlines())}
        _ENCODINGS[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _ENCODINGS[path]


def write_flat(docs: DataFrame, ranks: str, separator: int, dtype: str = "<u2") -> DataFrame:
    """Encode ``text`` into flat files; returns ``doc_id``, ``path`` and ``place`` in the file.

    A null or empty text is a lone separator. ``separator`` must be an id that no text
    can give.
    """
    folder = work_path(docs.sparkSession, "tokens")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, place, out, sink = encoding(ranks).encode_ordinary, 0, None, None
        try:
            for batch in batches:
                if sink is None:
                    out = new_file(folder, ".bin")
                    store, name = located(out)
                    sink = store.open_output_stream(name, compression=None)
                for text in batch["text"]:
                    sink.write(np.array([*encode(text or ""), separator], dtype).tobytes())
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "path": out, "place": np.arange(place, place + len(batch))})
                place += len(batch)
        finally:
            if sink is not None:
                sink.close()

    return saved(docs.select("doc_id", "text").mapInPandas(run, "doc_id long, path string, place long"), "token-places")


def token_counts(files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22) -> DataFrame:
    """Tokens of every text in the flat files in ``path``: ``path``, ``place``, ``n_tokens``.

    Separators aren't counted. Tokens after the last separator are one more text.
    """
    width = np.dtype(dtype).itemsize

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(tokens=[s.get_file_info(p).size // width for s, p in map(located, batch["path"])])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, tokens, start in batch.itertuples(index=False):
                store, name = located(path)
                with store.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(width * min(block_tokens, tokens - start), width * start), dtype)
                ends = np.flatnonzero(ids == separator) + start
                if start + len(ids) == tokens and len(ids) and ids[-1] != separator:
                    ends = np.append(ends, tokens)
                yield pd.DataFrame({"path": [path], "start": [start], "ends": [ends]})

    blocks = files.select("path").distinct().mapInPandas(sizes, "path string, tokens long").where("tokens > 0").select(
        "path", "tokens", F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))).alias("start"))
    found = saved(spread(blocks).mapInPandas(scan, "path string, start long, ends array<long>"), "separators")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select("path", "start", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("texts"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last"))
    return found.join(before, ["path", "start"]).select("path", "texts", "last", "ends", F.posexplode("ends").alias("k", "end")).select(
        "path", (F.col("texts") + F.col("k")).alias("place"), (F.col("end") - F.when(F.col("k") > 0, F.get("ends", F.col("k") - 1)).otherwise(F.col("last")) - 1).alias("n_tokens"))
