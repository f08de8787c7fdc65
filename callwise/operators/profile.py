"""Profiling operators: exact rank statistics, moments, bins and densities.

Exact quantiles never gather a column into one task. Values are first counted
per distinct value (a partial aggregate, so a value held by a third of the rows
is a single row), cut into buckets at approximate quantiles of the distinct
values, and given running counts bucket by bucket; a requested rank then only
looks inside the one bucket that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwise.core import c


def values_at_ranks(values: DataFrame, group_cols: Sequence[str], ranks: DataFrame,
                    buckets: int = 128) -> DataFrame:
    """Value at each requested 0-based rank of the sorted non-null ``value`` column.

    ``values``: ``(*group_cols, value)``; ``ranks``: ``(*group_cols, tag, rank)``.
    Returns ``(*group_cols, tag, rank, value)`` for ranks inside ``[0, n)``.
    """
    g = list(group_cols)
    if not g:
        raise ValueError("values_at_ranks needs at least one group column")
    counts = (values.where(F.col("value").isNotNull())
              .groupBy(*g, "value").agg(F.count(F.lit(1)).alias("_n")))
    probs = [i / buckets for i in range(1, buckets)]
    splits = counts.groupBy(*g).agg(F.percentile_approx("value", probs, 10000).alias("_splits"))
    with_splits = counts.join(splits, on=g, how="inner")
    bucketed = with_splits.select(
        *g, "value", "_n",
        F.size(F.array_distinct(F.filter("_splits", lambda s: s < F.col("value")))).alias("_b"))
    totals = bucketed.groupBy(*g, "_b").agg(F.sum("_n").alias("_bn"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    # Which bucket holds each requested rank: a small join on the bucket table.
    hit = ranks.join(totals, on=g, how="inner").where(
        (F.col("rank") >= F.col("_off")) & (F.col("rank") < F.col("_off") + F.col("_bn")))
    inside = Window.partitionBy(*g, "_b").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    cum = bucketed.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    j = hit.select(*g, "tag", "rank", "_b", "_off").join(cum, on=[*g, "_b"], how="inner")
    start = F.col("_off") + F.col("_before")
    return j.where((F.col("rank") >= start) & (F.col("rank") < start + F.col("_n"))).select(
        *g, "tag", "rank", "value")


def quantiles(values: DataFrame, group_cols: Sequence[str], qs: dict[str, float],
              method: str = "linear") -> DataFrame:
    """Per group: ``n`` and each named quantile as a column.

    ``method='linear'`` interpolates between the values at ``floor`` and
    ``ceil`` of ``q*(n-1)``; ``'nearest_even'`` takes the value at rank
    ``q*(n-1)`` rounded half to even.
    """
    g = list(group_cols)
    if not g:
        out = quantiles(values.withColumn("_all", F.lit(0)), ["_all"], qs, method)
        return out.drop("_all")
    nn = values.where(F.col("value").isNotNull()).groupBy(*g).agg(F.count(F.lit(1)).alias("n"))
    reqs = []
    for tag, qv in qs.items():
        pos = F.lit(qv) * (F.col("n") - 1)
        if method == "linear":
            reqs.append(F.struct(F.lit(tag).alias("tag"), F.floor(pos).cast("long").alias("rank"),
                                 (pos - F.floor(pos)).alias("w"), F.lit(0).alias("side")))
            reqs.append(F.struct(F.lit(tag).alias("tag"), F.ceil(pos).cast("long").alias("rank"),
                                 (pos - F.floor(pos)).alias("w"), F.lit(1).alias("side")))
        else:
            reqs.append(F.struct(F.lit(tag).alias("tag"), F.bround(pos, 0).cast("long").alias("rank"),
                                 F.lit(0.0).alias("w"), F.lit(0).alias("side")))
    wanted = nn.select(*g, F.inline(F.array(*reqs)))
    got = values_at_ranks(values, g, wanted.select(*g, "tag", "rank").distinct())
    j = wanted.join(got, on=[*g, "tag", "rank"], how="left")
    part = F.when(F.col("side") == 0, F.col("value") * (1 - F.col("w"))).otherwise(F.col("value") * F.col("w"))
    if method != "linear":
        part = F.col("value")
    per = j.groupBy(*g, "tag").agg(F.sum(part.cast("double")).alias("q"))
    wide = per.groupBy(*g).pivot("tag", list(qs)).agg(F.first("q"))
    return nn.join(wide, on=g, how="left")


def unpivot_numeric(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Long form ``(*ids, column, value double)`` of numeric columns."""
    return df.select(*ids, F.inline(F.array(*[
        F.struct(F.lit(name).alias("column"), c(name).cast("double").alias("value")) for name in cols])))


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: count, nulls, mean, sample std, min, max per column (``{col}__stat``)."""
    aggs = []
    for name in cols:
        x = c(name).cast("double")
        aggs += [F.count(x).alias(f"{name}__count"), F.count_if(x.isNull()).alias(f"{name}__nulls"),
                 F.avg(x).alias(f"{name}__mean"), F.stddev_samp(x).alias(f"{name}__std"),
                 F.min(x).alias(f"{name}__min"), F.max(x).alias(f"{name}__max")]
    return df.agg(*aggs)


def describe_columns(df: DataFrame, cols: Sequence[str], approx_error: float | None = None) -> DataFrame:
    """Per column: count, nulls, mean, std, min, q25, q50, q75, max.

    Quartiles are the sorted value at rank ``round(q*(count-1))``, halves to
    even, found exactly by :func:`values_at_ranks`. With ``approx_error`` they
    come from ``percentile_approx`` instead, within that relative rank error.
    """
    long = unpivot_numeric(df, cols)
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    if approx_error is None:
        qs = quantiles(long, ["column"], {"q25": 0.25, "q50": 0.5, "q75": 0.75}, method="nearest_even")
        qs = qs.drop("n")
    else:
        accuracy = max(int(1.0 / approx_error), 1)
        qs = long.groupBy("column").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
            "column", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    return stats.join(qs, on="column", how="left").select(
        "column", "count", "nulls", "mean", "std", "min", "q25", "q50", "q75", "max")


def right_closed_bin(x: Column, breaks: Sequence[float]) -> Column:
    """Index of the right-closed bin ``(b[i-1], b[i]]`` holding x; 0 is ``(-inf, b[0]]``."""
    arr = F.array(*[F.lit(float(b)) for b in breaks])
    return F.size(F.filter(arr, lambda b: b < x)).cast("int")


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 0..bins-1 of x in ``bins`` equal ``[a, b)`` bins over [lo, hi], the last closed."""
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((x - lo) / width).cast("int")
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
