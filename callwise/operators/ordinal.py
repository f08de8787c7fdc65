"""Row positions without a single-task window.

Spark rows have no position. ``row_number()`` over a whole table, or over a
partition key with few values (a batch name, a binary label, one hot item
key), runs in one task. These operators number rows in two steps instead:

1. rows are cut into *buckets* of a coarse sort key that is monotone in the
   ordering (a range of ``row_no``, the top bits of a hash); bucket sizes are
   counted with a partial aggregate, and the running count of earlier buckets
   becomes an offset;
2. rows are numbered inside each ``(group, bucket)`` and shifted by the offset.

A group that holds a third of all rows is spread over many buckets, so no task
sees more than one bucket's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordinal_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                   bucket: Column, out: str = "ordinal") -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group by ``order_cols``.

    ``bucket`` must be non-decreasing in the ordering (for example
    ``floor(row_no / 1048576)``); ``order_cols`` must break all ties inside a
    group so the numbering is deterministic.
    """
    group_cols = list(group_cols)
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_bucket",
                           F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    return (b.join(offsets, on=[*group_cols, "_bucket"], how="inner")
            .withColumn(out, (F.row_number().over(within) + F.col("_offset")).cast("long"))
            .drop("_bucket", "_offset"))


def hash_bucket(h: Column, bits: int = 12) -> Column:
    """Top ``bits`` bits of a 32-bit :func:`callwise.core.stable_hash` value."""
    return F.shiftright(h, 32 - bits)


def range_bucket(key: Column, width: int = 1 << 20) -> Column:
    """``floor(key / width)`` for a dense integer key such as a file line number."""
    return F.floor(key / F.lit(width)).cast("long")
