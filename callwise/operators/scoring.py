"""Prediction files as one long table, and the checks and counts on them.

A prediction file is a set of lines ``(file_name, holdout_id, line_no,
predicted[, score])``. Every file of every model and batch lives in one table,
so each measure below is a single join and a grouped aggregate rather than a
loop over files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.core import yes_no_flag

_NAME = r"^(.*)-([^-]*)\.csv$"


def file_name_parts(files: DataFrame) -> DataFrame:
    """Add ``model_key`` and ``batch`` parsed from ``{model}-{batch}.csv`` (null otherwise)."""
    ok = F.col("file_name").rlike(_NAME)
    return files.select(
        "*",
        F.when(ok, F.regexp_extract("file_name", _NAME, 1)).alias("model_key"),
        F.when(ok, F.regexp_extract("file_name", _NAME, 2)).alias("batch"))


def prediction_lines(predictions: DataFrame) -> DataFrame:
    """Add ``model_key``, ``batch`` (from ``{model}-{batch}.csv``) and ``call`` (1/0/null)."""
    return file_name_parts(predictions).withColumn("call", yes_no_flag(F.col("predicted")))


def mini_lines(predictions: DataFrame, suffix: str = "-mini.csv") -> DataFrame:
    """Lines of files whose name ends with ``suffix``; ``model`` is the name without it."""
    lines = prediction_lines(predictions).where(F.col("file_name").endswith(suffix))
    return lines.withColumn("model", F.expr(f"substring(file_name, 1, length(file_name) - {len(suffix)})"))


def file_checks(lines: DataFrame, expected: DataFrame) -> DataFrame:
    """Check each file against the ids it should answer.

    ``lines`` has ``file_name, batch, holdout_id, call``; ``expected`` has
    ``batch, holdout_id`` (unique). Returns per file: ``expected, lines,
    missing, repeated, foreign, bad_values, valid``. Lines are first counted per
    ``(file, id)`` so that no distinct count over a whole file is needed.
    """
    per_id = lines.groupBy("file_name", "batch", "holdout_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("call").isNull()).alias("bad"))
    tagged = per_id.join(expected.select("batch", "holdout_id", F.lit(True).alias("_in")),
                         on=["batch", "holdout_id"], how="left")
    per_file = tagged.groupBy("file_name", "batch").agg(
        F.sum("n").alias("lines"),
        F.count_if(F.col("_in").isNotNull()).alias("covered"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.sum(F.when(F.col("_in").isNull(), F.col("n")).otherwise(0)).alias("foreign"),
        F.sum("bad").alias("bad_values"))
    sizes = expected.groupBy("batch").agg(F.count(F.lit(1)).alias("expected"))
    out = per_file.join(sizes, on="batch", how="left").withColumn(
        "expected", F.coalesce(F.col("expected"), F.lit(0)).cast("long"))
    out = out.withColumn("missing", (F.col("expected") - F.col("covered")).cast("long"))
    return out.withColumn(
        "valid", (F.col("missing") == 0) & (F.col("repeated") == 0) & (F.col("foreign") == 0)
        & (F.col("bad_values") == 0)).drop("covered")


def call_counts(lines: DataFrame, truth: DataFrame, keys=("file_name",)) -> DataFrame:
    """calls, tp, fp per ``keys`` over lines joined to the answer key (``holdout_id, y``).

    Lines for ids the key lacks, and unrecognised values, are not counted; every
    group present in ``lines`` appears, with zeros when nothing counts.
    """
    j = lines.join(truth.select("holdout_id", F.col("y").alias("_y")), on="holdout_id", how="left")
    counted = F.col("_y").isNotNull() & F.col("call").isNotNull()
    return j.groupBy(*keys).agg(
        F.count_if(counted & (F.col("call") == 1)).alias("calls"),
        F.count_if(counted & (F.col("call") == 1) & (F.col("_y") == 1)).alias("tp"),
        F.count_if(counted & (F.col("call") == 1) & (F.col("_y") == 0)).alias("fp"),
        F.count_if(counted).alias("rows"),
        F.count_if(counted & (F.col("call") == F.col("_y"))).alias("correct"),
    )


def call_words(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Calls as bits, 64 ids to a row: ``(*keys, word, seen, calls)``.

    ``lines`` has ``keys, holdout_id, line_no, call``. An id's first line counts. ``seen`` has the
    bits of ids with a recognised value, ``calls`` those to be called. Comparing many files with each
    other then joins a 64th of the rows (less is saved where ids lie far apart).
    """
    first = lines.groupBy(*keys, "holdout_id").agg(F.min_by("call", "line_no").alias("call")).where("call is not null")
    return id_words(first, keys)


def id_words(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """As :func:`call_words`, for rows with one ``call`` for each id."""
    bit = F.expr("shiftleft(1L, cast(holdout_id & 63 as int))")
    return rows.groupBy(*keys, F.shiftright("holdout_id", 6).alias("word")).agg(
        F.bit_or(bit).alias("seen"), F.bit_or(F.when(F.col("call") == 1, bit).otherwise(F.lit(0).cast("long"))).alias("calls"))


def bits(words: Column) -> Column:
    """Number of ids in a group's words."""
    return F.coalesce(F.sum(F.bit_count(words)), F.lit(0)).cast("long")


def resampled_range(rows: Column, counts: Sequence[Column], values: Sequence[float], draws: int = 20_000, seed: int = 5) -> Column:
    """95% range of a sum over ``rows`` contacts when as many are drawn from them with replacement.

    ``counts`` says how many contacts add each of ``values``; the others add 0. Drawing contacts is
    the same as drawing how many of each value come up, so the work doesn't grow with the contacts.
    """
    worth = np.array([*values, 0.0])

    @F.pandas_udf("lower double, upper double")
    def of(rows: pd.Series, *counts: pd.Series) -> pd.DataFrame:
        out = []
        for n, *some in zip(rows, *counts):
            drawn = np.random.default_rng(seed).multinomial(n, np.array([*some, n - sum(some)]) / n, draws)
            out.append(np.quantile(drawn @ worth, [0.025, 0.975]))
        return pd.DataFrame(out, columns=["lower", "upper"])

    return of(rows, *counts)
