"""Jobs over a table of raw CSV files: find delimiters, grade prediction rounds, compare sheets.

The table has one row per file: ``file_id``, ``folder_id``, ``file_name`` and its whole ``content``.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.core import campaign_value, strip_ws, yes_no_flag
from callwise.functions.text import is_blank, with_row_key
from callwise.plans.campaign import value_grade
from callwise.plans.ledgers import write_comparison
from callwise.sources import load
from callwise.sources import files as csv_sources

# In order of preference when two split the lines alike.
DELIMITERS = [",", ";", "\t", "|"]
_FILLED = r"(?U)\S"
_PREDICTIONS, _ANSWERS = "-predictions.csv", "answers.csv"


def _body(content: Column) -> Column:
    """A file's text without a byte-order mark at its start."""
    return F.regexp_replace(content, "^" + csv_sources.BOM, "")


def _times(text: Column, sign: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))


def with_delimiter(files: DataFrame, looked_at: int = 8192) -> DataFrame:
    """Add ``delimiter``: the one that splits most lines into as many cells as the header.

    Only the first ``looked_at`` characters count, and nothing inside double quotes.
    """
    body = files.withColumn("_body", _body(F.col("content"))).withColumn("_head", F.substring("_body", 1, looked_at))
    after = F.substring("_body", looked_at + 1, 2)
    cut = (after != "") & ((_times(F.col("_head"), '"') % 2 == 1) | ~after.rlike(r"^\r?\n"))
    lines = body.select("*", cut.alias("_cut"), F.split(F.regexp_replace("_head", r'"[^"]*+(?:"|\z)', '"'), r"\r?\n").alias("_all"))
    # A last line that was cut off can't be compared with the header, unless it is the header.
    whole = F.when(F.col("_cut"), F.slice("_all", F.lit(1), F.size("_all") - 1)).otherwise(F.col("_all"))
    filled = lines.withColumn("_whole", F.filter(whole, lambda x: x.rlike(_FILLED))).withColumn(
        "_lines", F.when(F.size("_whole") > 0, F.col("_whole")).otherwise(F.filter("_all", lambda x: x.rlike(_FILLED))))

    def candidate(rank: int, sign: str) -> Column:
        often = _times(F.get("_lines", F.lit(0)), sign)
        alike = F.size(F.filter("_lines", lambda x: _times(x, sign) == often))
        return F.struct(alike.alias("alike"), often.alias("often"), F.lit(-rank).alias("rank"), F.lit(sign).alias("delimiter"))

    candidates = F.array(*[candidate(k, sign) for k, sign in enumerate(DELIMITERS)])
    best = F.array_max(F.filter(candidates, lambda x: x["often"] > 0))["delimiter"]
    return filled.select(*files.columns, F.coalesce(best, F.lit(",")).alias("delimiter"))


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delimiter of every file: comma, semicolon, tab or pipe."""
    return with_delimiter(load(spark, data_dir, "csv_files")).select("file_id", "folder_id", "file_name", "delimiter")


def first_cells(files: DataFrame) -> DataFrame:
    """First cell of every line below the header, numbered from 1; blank lines don't count."""
    lines = F.filter(F.split(_body(F.col("content")), r"\r?\n"), lambda x: x.rlike(_FILLED))
    numbered = files.select("file_id", "folder_id", "file_name", F.posexplode(lines).alias("line_no", "_line")).where("line_no > 0")
    quoted = r'^"((?:[^"]++|"")*+)"'
    cell = F.when(F.col("_line").rlike(quoted), F.replace(F.regexp_extract("_line", quoted, 1), F.lit('""'), F.lit('"'))).otherwise(
        F.regexp_extract("_line", "^[^,]*", 0))
    return numbered.select("file_id", "folder_id", "file_name", F.col("line_no").cast("long").alias("line_no"), F.nullif(cell, F.lit("")).alias("value"))


def read_prediction_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First column of every prediction file, by file and line."""
    return first_cells(load(spark, data_dir, "csv_files").where(F.col("file_name").endswith(_PREDICTIONS)))


def grade_csv_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every folder's prediction files against its answers, and say which are left out and why.

    A file is left out for its ``length`` if it has not one line per answer, or for a
    ``value`` that is neither yes nor no.
    """
    files = load(spark, data_dir, "csv_files")
    answer_files, rounds = files.where(F.col("file_name") == _ANSWERS), files.where(F.col("file_name").endswith(_PREDICTIONS))
    answers = first_cells(answer_files).select("folder_id", "line_no", yes_no_flag(F.col("value")).alias("answer"))
    expected = answer_files.select("folder_id").distinct().join(answers.groupBy("folder_id").count(), "folder_id", "left").select(
        "folder_id", F.coalesce("count", F.lit(0)).alias("expected"))
    calls = first_cells(rounds).withColumn("call", yes_no_flag(F.col("value"))).join(answers, ["folder_id", "line_no"], "left")
    counts = calls.groupBy("file_id").agg(
        F.count("*").alias("lines"), F.count_if(F.col("call").isNull()).alias("unread"),
        F.count_if(F.expr("call = 1 and answer = 1")).alias("tp"), F.count_if(F.expr("call = 1 and answer = 0")).alias("fp"))
    graded = rounds.select("file_id", "folder_id", "file_name").join(expected, "folder_id").join(counts, "file_id", "left").fillna(0, ["lines", "unread", "tp", "fp"])
    excluded = F.when(F.col("lines") != F.col("expected"), "length").when(F.col("unread") > 0, "value")
    graded = graded.withColumn("excluded", excluded).withColumn(
        "value", F.when(F.col("excluded").isNull(), F.round(campaign_value(F.col("tp"), F.col("tp") + F.col("fp")), 2)))

    def if_kept(column: Column) -> Column:
        return F.when(F.col("excluded").isNull(), column)

    place = F.rank().over(Window.partitionBy("folder_id").orderBy(F.desc_nulls_last("value")))
    return graded.select(
        "folder_id", F.expr(f"left(file_name, length(file_name) - {len(_PREDICTIONS)})").alias("model"), "lines", "expected", "excluded",
        if_kept(F.col("tp")).alias("tp"), if_kept(F.col("fp")).alias("fp"), "value", if_kept(F.round(value_grade(F.col("value")), 1)).alias("grade"),
        if_kept(place).cast("int").alias("rank"))


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _cells(content: pd.Series, delimiter: pd.Series) -> pd.Series:
    """Rows of cells of CSV texts; quoted cells may hold delimiters and line ends."""
    csv.field_size_limit(1 << 30)
    return pd.Series([list(csv.reader(io.StringIO(text, newline=""), delimiter=sign)) for text, sign in zip(content, delimiter)], dtype=object)


def sheet_overlap(files: DataFrame, first: str = "sheet_a.csv", second: str = "sheet_b.csv", ignore_case: bool = True, tolerance: str | None = None) -> DataFrame:
    """How many rows the two sheets of every folder share, copies counted, on the columns both have.

    Headers match whatever their case, white space and order. Sheets without a common
    header have 0 ``shared_columns`` and match in no row. A header that a sheet repeats
    stands for its first column.
    """
    named = with_delimiter(files.where(F.col("file_name").isin(first, second)))
    parsed = named.select("folder_id", (F.col("file_name") == first).alias("is_first"), _cells(_body(F.col("content")), F.col("delimiter")).alias("rows"))
    rows = parsed.withColumn("rows", F.filter("rows", lambda row: F.exists(row, lambda cell: ~is_blank(cell))))
    names = F.transform(F.get("rows", F.lit(0)), lambda name: F.regexp_replace(F.lower(strip_ws(name)), r"(?U)\s+", "_"))
    sheets = rows.select("folder_id", "is_first", F.coalesce(names, F.array().cast("array<string>")).alias("names"), F.slice("rows", 2, 2 ** 31 - 1).alias("rows"))
    pairs = sheets.groupBy("folder_id").agg(F.max(F.when(F.col("is_first"), F.col("names"))).alias("a"), F.max(F.when(~F.col("is_first"), F.col("names"))).alias("b"))
    pairs = pairs.where("a is not null and b is not null").select("folder_id", F.array_sort(F.array_intersect("a", "b")).alias("shared"))

    places = F.transform("shared", lambda name: F.array_position("names", name).cast("int") - 1)
    # A plain explode would first drop sheets without rows, and parse every file once more to find them.
    rows = sheets.join(pairs, "folder_id").select("folder_id", "is_first", places.alias("places"), F.explode_outer("rows").alias("row")).where("row is not null")
    compared = rows.select("folder_id", "is_first", F.transform("places", lambda place: F.get("row", place)).alias("cells"))
    keyed = with_row_key(compared, "cells", "key", ignore_case, tolerance)
    counts = keyed.groupBy("folder_id", "key").agg(F.count_if("is_first").alias("a"), F.count_if(~F.col("is_first")).alias("b"))
    totals = counts.groupBy("folder_id").agg(F.sum("a").alias("rows_a"), F.sum("b").alias("rows_b"), F.sum(F.least("a", "b")).alias("matched"))
    found = pairs.join(totals, "folder_id", "left").fillna(0).withColumn("matched", F.when(F.size("shared") > 0, F.col("matched")).otherwise(0))

    def percent(total: str) -> Column:
        return F.coalesce(F.try_divide(100.0 * F.col("matched"), F.col(total)), F.lit(0.0))

    return found.select("folder_id", F.size("shared").alias("shared_columns"), "rows_a", "rows_b", "matched", percent("rows_a").alias("pct_a"), percent("rows_b").alias("pct_b"))


def compare_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the two sheets of every folder share."""
    return sheet_overlap(load(spark, data_dir, "csv_files"))


def compare_csv(spark: SparkSession, first: str, second: str, out_dir: str, out_sep: str = ",", ignore_case: bool = True, tolerance: str | None = None) -> dict[str, str]:
    """Compare two CSV files and write their union, common and left-over rows as CSV under ``out_dir``.

    Delimiters are found by themselves. ``row_no`` orders each file's rows, so neither may
    have a column of that name. Files that share no header raise ``ValueError``. Returns the
    folder of every result.
    """
    def sheet(path: str) -> DataFrame:
        text = spark.read.text(path, wholetext=True).select(F.col("value").alias("content"))
        sign = with_delimiter(text).first()
        rows = csv_sources.read_csv_lenient(spark, path, sign["delimiter"] if sign else ",")
        if "row_no" in rows.columns:
            raise ValueError(f"{path} has a column row_no")
        return rows.select(F.monotonically_increasing_id().alias("row_no"), "*")

    return write_comparison(sheet(first), sheet(second), out_dir, out_sep, ignore_case, tolerance)
