"""Tolerant, duplicate-aware comparison of two messy tables.

Rows match on a *normalised key* built from the columns both tables share
(after header normalisation). Matching is a multiset operation: for a key held
``nA`` times by A and ``nB`` times by B, the first ``min(nA, nB)`` rows of each
side in file order are matched ("both"), the rest are left over. The original
rows are returned, including columns only one side has.

The plan is a single tagged union of both sides: rows are counted per
``(key, side, row-number bucket)``, running counts across buckets give each
row's occurrence number, and every row is tagged in one pass. A key held by a
third of all rows is spread across its buckets, so no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.core import c, strip_ws
from callwise.functions.text import NUMBER_PATTERN, is_blank, normalize_header, snap_to_tolerance, with_cell_keys
from callwise.operators.ordinal import range_bucket


@dataclass(frozen=True)
class Alignment:
    """Which columns two tables compare on, and the output layout."""

    key_a: list[str]      # A's spelling of each compared column, in A's order
    key_b: list[str]      # B's spelling of the same columns
    normalised: list[str]  # their normalised names
    only_a: list[str]
    only_b: list[str]
    output: list[str]     # A's columns, then B's new ones


def align(a: DataFrame, b: DataFrame, id_col: str = "row_no") -> Alignment:
    """Shared normalised headers (A's order), excluding the row id column."""
    def names(df):
        out = {}
        for n in df.columns:
            k = normalize_header(n)
            if k in out:
                raise ValueError(f"headers {out[k]!r} and {n!r} normalise to the same name {k!r}")
            out[k] = n
        return out
    na, nb = names(a), names(b)
    idn = normalize_header(id_col)
    shared = [k for k in na if k in nb and k != idn]
    if not shared:
        raise ValueError("the tables share no column to compare on")
    only_a = [na[k] for k in na if k not in nb]
    only_b = [nb[k] for k in nb if k not in na]
    output = list(a.columns) + only_b
    return Alignment([na[k] for k in shared], [nb[k] for k in shared], shared, only_a, only_b, output)


def keyed(df: DataFrame, key_cols: Sequence[str], names: Sequence[str], id_col: str = "row_no",
          ignore_case: bool = True, tolerance: str | None = None) -> DataFrame:
    """Add normalised key columns ``_k_{name}`` computed from ``key_cols``.

    With a ``tolerance``, numeric cells are also snapped to its multiples, so
    close numbers share a key (bucketing, not a distance test).
    """
    knames = [f"_k_{n}" for n in names]
    out = with_cell_keys(df, list(key_cols), knames, ignore_case)
    if tolerance:
        snapped = {k: F.when(strip_ws(c(src)).rlike(NUMBER_PATTERN), snap_to_tolerance(F.col(k), tolerance))
                   .otherwise(F.col(k)) for src, k in zip(key_cols, knames)}
        out = out.withColumns(snapped)
    return out


def not_blank_row(df: DataFrame, id_col: str = "row_no"):
    """True unless every cell other than the id is null or blank."""
    cells = [is_blank(c(n)) for n in df.columns if n != id_col]
    allblank = F.lit(True)
    for x in cells:
        allblank = allblank & x
    return ~allblank


def match_rows(a: DataFrame, b: DataFrame, al: Alignment, id_col: str = "row_no",
               ignore_case: bool = True, tolerance: str | None = None,
               bucket_width: int = 1 << 20) -> DataFrame:
    """Tag every non-blank row of both sides as 'both', 'left_only' or 'right_only'.

    Returns ``side, row_no, result, occurrence, n_a, n_b`` plus the key columns.
    """
    kcols = [f"_k_{n}" for n in al.normalised]
    ka = keyed(a.where(not_blank_row(a, id_col)), al.key_a, al.normalised, id_col, ignore_case, tolerance)
    kb = keyed(b.where(not_blank_row(b, id_col)), al.key_b, al.normalised, id_col, ignore_case, tolerance)
    u = (ka.select(F.lit("a").alias("side"), c(id_col).alias("row_no"), *kcols)
         .unionByName(kb.select(F.lit("b").alias("side"), c(id_col).alias("row_no"), *kcols)))
    u = u.withColumn("_bucket", range_bucket(F.col("row_no"), bucket_width))
    sizes = u.groupBy(*kcols, "side", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*kcols, "side").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_key = Window.partitionBy(*kcols)
    offsets = sizes.select(
        *kcols, "side", "_bucket",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum(F.when(F.col("side") == "a", F.col("_rows")).otherwise(0)).over(per_key).alias("n_a"),
        F.sum(F.when(F.col("side") == "b", F.col("_rows")).otherwise(0)).over(per_key).alias("n_b"))
    within = Window.partitionBy(*kcols, "side", "_bucket").orderBy("row_no")
    t = u.join(offsets, on=[*kcols, "side", "_bucket"], how="inner")
    t = t.withColumn("occurrence", F.row_number().over(within) + F.col("_offset"))
    matched = F.col("occurrence") <= F.least("n_a", "n_b")
    result = F.when(matched, "both").when(F.col("side") == "a", "left_only").otherwise("right_only")
    return t.select("side", "row_no", result.alias("result"), F.col("occurrence").cast("long"),
                    F.col("n_a").cast("long"), F.col("n_b").cast("long"), *kcols)


def rows_as_output(df: DataFrame, al: Alignment, side: str, id_col: str = "row_no",
                   null_as_empty: bool = False) -> DataFrame:
    """One side's rows under the output header: A's spelling for shared columns."""
    if side == "a":
        mapping = {n: n for n in al.output if n not in al.only_b}
    else:
        shared = dict(zip(al.key_a, al.key_b))
        shared[id_col] = id_col
        mapping = {n: shared.get(n, n if n in al.only_b else None) for n in al.output}
    cols = []
    for out in al.output:
        src = mapping.get(out)
        if out == id_col:
            cols.append(c(src).alias(out))
            continue
        val = c(src).cast("string") if src is not None and src in df.columns else F.lit("")
        if null_as_empty:
            val = F.coalesce(val, F.lit(""))
        cols.append(val.alias(out))
    return df.select(*cols)


def tagged_rows(a: DataFrame, b: DataFrame, al: Alignment, tags: DataFrame, id_col: str = "row_no") -> DataFrame:
    """Original rows of both sides under the output header, with ``side`` and ``result``."""
    ra = rows_as_output(a, al, "a", id_col).withColumn("side", F.lit("a"))
    rb = rows_as_output(b, al, "b", id_col).withColumn("side", F.lit("b"))
    rows = ra.unionByName(rb)
    return rows.join(tags.select("side", F.col("row_no").alias(id_col), "result"), on=["side", id_col])


def similarity(tags: DataFrame, n_shared: int) -> DataFrame:
    """matched = sum of min(nA, nB), both totals and matched percent of each side."""
    both_a = F.count_if((F.col("side") == "a") & (F.col("result") == "both"))
    total_a = F.count_if(F.col("side") == "a")
    total_b = F.count_if(F.col("side") == "b")
    agg = tags.agg(both_a.alias("matched"), total_a.alias("total_a"), total_b.alias("total_b"))

    def pct(tot):
        return F.coalesce(F.try_divide(100.0 * F.col("matched"), F.col(tot)), F.lit(0.0))

    return agg.select("matched", "total_a", "total_b", pct("total_a").alias("pct_a"),
                      pct("total_b").alias("pct_b"), F.lit(n_shared).alias("shared_columns"))
