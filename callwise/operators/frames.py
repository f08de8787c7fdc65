"""General table operators used across the jobs, as plain DataFrame plans.

Column selection and filters, value recoding, weighted scores, column
alignment to a training layout, dictionary lookups, positional alignment of
several tables, top-k and best-row picks, and first-seen dummy encoding.
Each is a composition of built-in expressions, so Catalyst can push the
filters and column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwise.core import c
from callwise.operators.encode import MAX_LEVELS
from callwise.operators.ordinal import ordinal_within, range_bucket
from callwise.session import checkpointed

# Lookup tables built from a literal mapping are broadcast up to this many entries.
LOOKUP_BROADCAST_ENTRIES = 100_000


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the named columns (all when ``keep`` is None), then drop names in ``drop``; absent drops are ignored."""
    out = df.select(*[c(n) for n in keep]) if keep is not None else df
    gone = [n for n in drop if n in out.columns]
    return out.select(*[c(n) for n in out.columns if n not in gone])


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows where every named column equals its value (conditions are ANDed)."""
    cond = F.lit(True)
    for name, value in conditions.items():
        cond = cond & (c(name) == F.lit(value))
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Rows whose value is one of ``values``."""
    return df.where(c(col).isin(list(values)))


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= value <= hi``."""
    return df.where(c(col).between(lo, hi))


def drop_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``cols`` (all columns by default); NaN counts as a value and is kept."""
    cond = F.lit(True)
    for name in (cols if cols is not None else df.columns):
        cond = cond & c(name).isNotNull()
    return df.where(cond)


def flag_equals(df: DataFrame, col: str, value, out: str | None = None) -> DataFrame:
    """Boolean column: the value equals ``value``."""
    return df.withColumn(out or col, c(col) == F.lit(value))


def sentinel_flag(df: DataFrame, col: str, sentinel=999, out: str | None = None) -> DataFrame:
    """Replace ``col`` by a 0/1 flag that is 1 where it equals the sentinel (null stays 0)."""
    name = out or f"{col}_{sentinel}"
    flag = F.coalesce((c(col) == F.lit(sentinel)).cast("int"), F.lit(0))
    return df.select(*[flag.alias(name) if n == col else c(n) for n in df.columns])


def recode(col: Column, groups: Sequence[tuple[Sequence[object], object]], default: Column | None = None) -> Column:
    """Label of the first group whose values contain the value; else ``default`` (null when None)."""
    out = None
    for values, label in groups:
        cond = col.isin(list(values))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return default if default is not None else F.lit(None)
    return out.otherwise(default) if default is not None else out


def weighted_score(weights: Mapping[str, float], caps: Mapping[str, float] | None = None) -> Column:
    """``sum(weight * column)`` in the given order; a capped term uses ``least(column, cap)``."""
    caps = caps or {}
    total = None
    for name, w in weights.items():
        x = c(name).cast("double")
        if name in caps:
            x = F.when(x.isNotNull(), F.least(x, F.lit(float(caps[name]))))
        term = x * F.lit(float(w))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def ratio_score(numerators: Sequence[str], denominator: str) -> Column:
    """``(a + b + ...) / d`` with IEEE results for a zero denominator: +-inf, or NaN for 0/0."""
    num = None
    for n in numerators:
        num = c(n).cast("double") if num is None else num + c(n).cast("double")
    den = c(denominator).cast("double")
    return (F.when(den != 0, num / den)
            .when(num > 0, F.lit(float("inf"))).when(num < 0, F.lit(float("-inf")))
            .when(num == 0, F.lit(float("nan"))))


def align_columns(df: DataFrame, columns: Sequence[str], fill=0) -> DataFrame:
    """Impose a column layout: reorder, drop extra columns, add missing ones filled with ``fill``."""
    have = set(df.columns)
    return df.select(*[c(n) if n in have else F.lit(fill).alias(n) for n in columns])


def lookup_join(df: DataFrame, mapping: Mapping[object, object], on: str, value_name: str) -> DataFrame:
    """Left-join a literal ``{key: value}`` table on ``on``; unmatched keys get null.

    The table comes from the mapping itself, so its size is known before the
    join: it is broadcast up to :data:`LOOKUP_BROADCAST_ENTRIES` entries.
    """
    spark = df.sparkSession
    key_type = df.schema[on].dataType.simpleString()
    sample = next(iter(mapping.values()), "")
    value_type = "double" if isinstance(sample, float) else "bigint" if isinstance(sample, int) else "string"
    table = spark.createDataFrame(list(mapping.items()), f"`{on}` {key_type}, `{value_name}` {value_type}")
    if len(mapping) <= LOOKUP_BROADCAST_ENTRIES:
        table = F.broadcast(table)
    return df.join(table, on=on, how="left")


def positional_join(frames: Mapping[str, DataFrame], order_col: str, value_col: str,
                    bucket_width: int = 1 << 20) -> DataFrame:
    """Align several tables by row position: ``(row_id, <name>...)`` with each table's ``value_col``.

    Each table is numbered 1..n by ``order_col`` (a dense integer key such as a
    line number) with distributed ordinals, then all are joined on that number;
    a shorter table leaves nulls.
    """
    out = None
    for name, df in frames.items():
        numbered = ordinal_within(df, [], [c(order_col)], range_bucket(c(order_col), bucket_width), out="row_id")
        side = numbered.select("row_id", c(value_col).alias(name))
        out = side if out is None else out.join(side, on="row_id", how="full")
    return out


def top_k(df: DataFrame, col: str, k: int, largest: bool = True, tie: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``col``, ties by ``tie`` ascending, with ``rank`` 1..k."""
    order = [c(col).desc_nulls_last() if largest else c(col).asc_nulls_last()]
    if tie:
        order.append(c(tie).asc())
    picked = df.orderBy(*order).limit(k)
    return picked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked(df: DataFrame, order: Sequence[Column], by: str, out: str = "position") -> DataFrame:
    """Number the rows of every ``by`` group 1, 2, ... in ``order``, however large a group is.

    Rows are sorted over the whole cluster; each part then counts on from where the
    parts before it end. The sorted rows are written once, since a repeated sort may cut
    its parts elsewhere.
    """
    parts = checkpointed(df.repartitionByRange(c(by), *order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(c(by)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(c(by), "_part").agg(F.count("*").alias("_rows"))
    starts = sizes.select(c(by), "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"), F.sum("_rows").over(Window.partitionBy(c(by))).alias(f"{out}s"))
    within = F.row_number().over(Window.partitionBy(c(by), "_part").orderBy(*order))
    return parts.withColumn("_at", within).join(starts, [by, "_part"]).withColumn(out, F.col("_at") + F.col("_start")).drop("_part", "_at", "_start")


def best_by(df: DataFrame, metric: str, key: str, by: Sequence[str] = ()) -> DataFrame:
    """The row with the highest ``metric`` (per ``by`` group); the smallest ``key`` wins a tie."""
    row = F.struct(*[c(n) for n in df.columns])
    rank = F.struct(F.coalesce(-c(metric).cast("double"), F.lit(float("inf"))), c(key))
    picked = df.groupBy(*[c(n) for n in by]).agg(F.min_by(row, rank).alias("_best"))
    return picked.select("_best.*")


def dummy_encode_first_seen(df: DataFrame, cols: Sequence[str], order_by: str) -> DataFrame:
    """0/1 indicators per level in order of first appearance, first-seen level dropped; null is a level.

    Columns are ``{col}_{level}`` (``{col}_null`` for null). Vocabularies come
    from one grouped pass; the indicator select is a single projection.
    """
    long = df.select(c(order_by).alias("_o"), F.inline(F.array(*[
        F.struct(F.lit(n).alias("column"), c(n).cast("string").alias("level")) for n in cols])))
    first = long.groupBy("column", "level").agg(F.min("_o").alias("_first"))
    vocab = first.groupBy("column").agg(F.count(F.lit(1)).alias("k"),
                                        F.sort_array(F.collect_list(F.struct("_first", "level"))).alias("v"))
    too_many = vocab.where(F.col("k") > MAX_LEVELS).select("column").limit(1).collect()
    if too_many:
        raise ValueError(f"column {too_many[0][0]!r} has more than {MAX_LEVELS} levels")
    levels = {r["column"]: [e["level"] for e in r["v"]] for r in vocab.collect()}
    out = [c(n) for n in df.columns if n not in cols]
    for n in cols:
        for lv in levels.get(n, [])[1:]:
            hit = c(n).isNull() if lv is None else c(n).cast("string").eqNullSafe(F.lit(lv))
            out.append(hit.cast("int").alias(f"{n}_{'null' if lv is None else lv}"))
    return df.select(*out)
