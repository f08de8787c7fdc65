"""Summaries of numeric columns by day, stored so that no day is read twice.

A summary holds counts and a quantile sketch. Sketches of several days merge into
that of all their rows, so figures of any stretch of days come from the store alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.operators.profile import unpivot_numeric

#: Size of the sketches: a quartile stands within about 0.5% of the rows of its place.
SKETCH_SIZE = 1000


def add_days(rows: DataFrame, day: Column, cols: Sequence[str], store: str) -> None:
    """Summarise ``rows`` by ``day`` and put the summaries into the folder ``store``.

    The days that the rows hold replace those of an earlier call; other stored days stay. To add a
    day, pass all of its rows and no others. Copies must have been dropped.
    """
    long = unpivot_numeric(rows.withColumn("_day", day), cols, ids=["_day"])
    days = long.groupBy(F.col("_day").alias("day"), "column").agg(
        F.count("value").alias("count"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    (days.repartitionByRange("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store))


def rolling_quartiles(spark: SparkSession, store: str, days: int = 30) -> DataFrame:
    """Per stored day and column: counts and quartiles of that day and the ``days - 1`` before it.

    Columns: ``day, column, count, nulls, q25, q50, q75``; quartiles are values that occur, null if
    there are none.
    """
    stored = spark.read.schema("column string, count long, nulls long, sketch binary, day date").parquet(store)
    # A day counts in the windows that end on it or up to days - 1 later, where those days exist.
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    within = stored.withColumn("day", ends).join(stored.select("day").distinct(), "day", "left_semi")
    merged = within.groupBy("day", "column").agg(
        F.sum("count").alias("count"), F.sum("nulls").alias("nulls"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quartiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100))).alias(f"q{q}") for q in (25, 50, 75)]
    return merged.select("day", "column", "count", "nulls", *quartiles)
