"""CSV sheets, prediction files and experiment logs on any Spark file system.

Readers:

* :func:`read_csv` - headered CSV with inferred types, optional forced types
  for named columns, and a UTF-8 byte-order mark removed from the first header;
* :func:`read_csv_lenient` - every cell as text, all-blank rows dropped, short
  rows padded with ``''``;
* :func:`read_prediction_csvs` - the first column of every prediction file,
  whatever its header, tagged with the file name and its line number;
* :func:`scan_experiments` - an experiment log kept as a JSON array or as a
  JSON object keyed by run.

Writers: :func:`write_predictions` (one column in id order),
:func:`write_aligned_csv` (cells under given headers matched by normalised
name) and :func:`append_experiments` (append-only JSON log).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.core import c, strip_ws
from callwise.functions.text import normalize_header

BOM = "﻿"

# Per-split offset tables up to this many splits are broadcast; beyond it they are joined by shuffle.
_OFFSET_BROADCAST_ROWS = 100_000


def _strip_bom(df: DataFrame) -> DataFrame:
    names = df.columns
    if names and names[0].startswith(BOM):
        return df.toDF(names[0][len(BOM):], *names[1:])
    return df


def read_csv(spark: SparkSession, path: str | Sequence[str], overrides: Mapping[str, str] | None = None,
             sep: str = ",", multiline: bool = False) -> DataFrame:
    """Headered CSV with inferred types; ``overrides`` forces ``{column: type}`` for named columns.

    A byte-order mark on the first header is removed. ``multiline`` allows
    quoted line breaks, at the cost of reading each file in one task.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("escape", '"')
              .option("multiLine", multiline))
    inferred = _strip_bom(reader.option("inferSchema", True).csv(path))
    if not overrides:
        return inferred
    fields = [T.StructField(f.name, T._parse_datatype_string(overrides[f.name]) if f.name in overrides
                            else f.dataType, True) for f in inferred.schema.fields]
    missing = set(overrides) - set(inferred.columns)
    if missing:
        raise ValueError(f"override for absent columns: {sorted(missing)}")
    return _strip_bom(reader.option("enforceSchema", True).schema(T.StructType(fields)).csv(path))


def read_csv_lenient(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Every cell as text; all-blank rows dropped, short rows padded with ``''``.

    Quoted cells may hold delimiters, doubled quotes and line ends (which become ``\\n``), so
    each file is read in one task. The header is required: a file without one (an empty file) is an error.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    head = reader.csv(path)
    names = [n[len(BOM):] if i == 0 and n.startswith(BOM) else n for i, n in enumerate(head.columns)]
    if not names:
        raise ValueError(f"no header row in {path}")
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    df = reader.option("mode", "PERMISSIVE").schema(schema).csv(path)
    cells = [F.coalesce(c(n), F.lit("")) for n in names]
    not_blank = F.exists(F.array(*cells), lambda v: strip_ws(v) != "")
    return df.where(not_blank).select(*[cl.alias(n) for cl, n in zip(cells, names)])


def _line_numbers(df: DataFrame, file_col: str = "_file", out: str = "line_no") -> DataFrame:
    """Number the rows of each file in file order, without reading a file in one task.

    Rows of one file split keep their order inside the task that reads it, so
    ``monotonically_increasing_id`` is increasing and gap-free within a split;
    per-split counts give each split its offset in the file.
    """
    d = df.withColumn("_split", F.col("_metadata.file_block_start")).withColumn(
        "_mid", F.monotonically_increasing_id())
    splits = d.groupBy(file_col, "_split").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(file_col).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(file_col, "_split", "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    if offsets.count() <= _OFFSET_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    return (d.join(offsets, [file_col, "_split"])
            .withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_split", "_mid", "_first", "_offset"))


def read_prediction_csvs(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """``(file_name, line_no, predicted)``: the first column of every file, lines numbered from 1.

    Each file's own header line is skipped, whatever it says; cells are kept
    as text (``0``/``1``, ``yes``/``no`` or stray values) for the checks that
    follow.
    """
    schema = T.StructType([T.StructField("predicted", T.StringType(), True)])
    raw = (spark.read.option("header", True).option("enforceSchema", True).option("sep", sep)
           .option("mode", "PERMISSIVE").schema(schema).csv(path))
    tagged = raw.select(F.col("_metadata.file_name").alias("_file"), "predicted", "_metadata")
    numbered = _line_numbers(tagged).drop("_metadata")
    return numbered.select(F.col("_file").alias("file_name"), "line_no", "predicted")


def write_predictions(df: DataFrame, path: str, id_col: str, column: str = "predicted_y",
                      value_col: str = "predicted", keep_id: bool = True) -> str:
    """One headed CSV of ``value_col`` (renamed ``column``) in ``id_col`` order, no index."""
    cols = [c(id_col)] if keep_id else []
    out = df.repartitionByRange(c(id_col)).sortWithinPartitions(c(id_col))
    out.select(*cols, c(value_col).alias(column)).write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_aligned_csv(df: DataFrame, path: str, headers: Sequence[str], sep: str = ",",
                      order_by: str | None = None) -> str:
    """Write ``df`` under ``headers``; each header takes the column with the same normalised name.

    Headers with no such column are written as empty cells; cell text is
    written as it is, white space included.
    """
    by_norm: dict[str, str] = {}
    for n in df.columns:
        by_norm.setdefault(normalize_header(n), n)
    cols = [F.coalesce(c(by_norm[normalize_header(h)]).cast("string"), F.lit("")).alias(h)
            if normalize_header(h) in by_norm else F.lit("").alias(h) for h in headers]
    out = df
    if order_by:
        out = out.repartitionByRange(c(order_by)).sortWithinPartitions(c(order_by))
    (out.select(*cols).write.mode("errorifexists").option("header", True).option("sep", sep)
     .option("emptyValue", "").option("nullValue", "").option("quoteAll", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def append_experiments(records: DataFrame, path: str) -> str:
    """Append result records to a JSON-lines experiment log (one folder, one file per append)."""
    records.write.mode("append").json(path)
    return path


def scan_experiments(spark: SparkSession, path: str, schema: T.StructType | str,
                     layout: str = "lines") -> DataFrame:
    """Load an experiment log as rows of ``schema``.

    ``layout`` is ``lines`` (JSON lines, as :func:`append_experiments` writes),
    ``array`` (one JSON array of records per file) or ``keyed`` (one JSON object
    per file mapping a run key to its record; returned with a ``run_key`` column).
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if layout == "lines":
        return spark.read.schema(schema).json(path)
    if layout == "array":
        return spark.read.schema(schema).option("multiLine", True).json(path)
    if layout == "keyed":
        text = spark.read.text(path, wholetext=True)
        runs = F.from_json(F.col("value"), T.MapType(T.StringType(), schema))
        return text.select(F.explode(runs).alias("run_key", "r")).select("run_key", "r.*")
    raise ValueError(f"unknown log layout {layout!r}")
