"""Compare two messy stock sheets as multisets of normalised rows.

The sheets spell their headers differently and format cells inconsistently
(case, padding, no-break spaces, ``1`` / ``1.00`` / ``+1`` / ``1e0``). Rows
match on the shared columns' normalised keys, duplicates counted, and every
job returns original rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.core import c, strip_ws
from callwise.functions.text import NUMBER_PATTERN, normalize_header, snap_to_tolerance
from callwise.functions.text import normalize_cell as cell_key, with_cell_keys
from callwise.operators import compare
from callwise.operators.ordinal import ordinal_within, range_bucket
from callwise.session import work_path
from callwise.sources import load


def _sheets(spark, data_dir):
    a = load(spark, data_dir, "ledger_a")
    b = load(spark, data_dir, "ledger_b")
    return a, b, compare.align(a, b)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised header names of both sheets and which ones they share."""
    a, b = (spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet") for name in ("ledger_a", "ledger_b"))
    na = [normalize_header(n) for n in a.columns]
    nb = [normalize_header(n) for n in b.columns]
    rows = [("a", i + 1, n, k, k in nb) for i, (n, k) in enumerate(zip(a.columns, na))]
    rows += [("b", i + 1, n, k, k in na) for i, (n, k) in enumerate(zip(b.columns, nb))]
    return spark.createDataFrame(rows, "side string, position int, original string, normalised string, shared boolean")


NORMALIZE_HEADERS_SQL = """
SELECT * FROM (VALUES ('a', 1, 'row_no', 'row_no', true), ('a', 2, 'Item_Name', 'item_name', true),
  ('a', 3, 'Qty', 'qty', true), ('a', 4, 'Unit_Price', 'unit_price', true), ('a', 5, 'Note', 'note', false),
  ('b', 1, 'row_no', 'row_no', true), ('b', 2, 'item_name', 'item_name', true), ('b', 3, 'QTY', 'qty', true),
  ('b', 4, 'UNIT_PRICE', 'unit_price', true), ('b', 5, 'Bin', 'bin', false))
  t(side, position, original, normalised, shared)
"""


def normalize_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison key of every compared ledger_a cell."""
    a, _, al = _sheets(spark, data_dir)
    keys = [f"_k{i}" for i in range(len(al.key_a))]
    k = with_cell_keys(a, al.key_a, keys)
    return k.select("row_no", F.inline(F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(kn).alias("key")) for n, kn in zip(al.key_a, keys)])))


def _canon_sql(t: str) -> str:
    """DuckDB expression: canonical decimal text of the trimmed number text ``t``."""
    p = "'^([+-]?)([0-9]*)\\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$'"
    ip = f"regexp_extract({t}, {p}, 2)"
    fp = f"regexp_extract({t}, {p}, 3)"
    ex = f"coalesce(TRY_CAST(nullif(regexp_extract({t}, {p}, 4), '') AS INTEGER), 0)"
    digits = f"({ip} || {fp})"
    stripped = f"ltrim({digits}, '0')"
    point = f"(length({ip}) + {ex} - (length({digits}) - length({stripped})))"
    sig = f"rtrim({stripped}, '0')"
    n = f"length({sig})"
    body = (f"CASE WHEN {point} <= 0 THEN '0.' || repeat('0', -{point}) || {sig} "
            f"WHEN {point} >= {n} THEN {sig} || repeat('0', {point} - {n}) "
            f"ELSE substr({sig}, 1, {point}) || '.' || substr({sig}, {point} + 1) END")
    sign = f"CASE WHEN regexp_extract({t}, {p}, 1) = '-' THEN '-' ELSE '' END"
    return f"CASE WHEN {sig} = '' THEN '0' ELSE {sign} || {body} END"


_TRIM = "regexp_replace({x}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"
_NUM = "regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _key_sql(x: str) -> str:
    t = _TRIM.format(x=x)
    return (f"CASE WHEN {x} IS NULL OR {t} = '' THEN '' WHEN {_NUM.format(t=t)} THEN {_canon_sql(t)} "
            f"ELSE lower({t}) END")


NORMALIZE_CELL_SQL = " UNION ALL ".join(
    f"SELECT row_no, '{n}' AS \"column\", {_key_sql(n)} AS key FROM ledger_a"
    for n in ("Item_Name", "Qty", "Unit_Price"))


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_TRIM.format(x=x)} = '')"


_KEYS_SQL = f"""
ka AS (SELECT *, {_key_sql('Item_Name')} AS k1, {_key_sql('Qty')} AS k2, {_key_sql('Unit_Price')} AS k3
       FROM ledger_a WHERE NOT ({_blank('Item_Name')} AND {_blank('Qty')} AND {_blank('Unit_Price')}
                                AND {_blank('Note')})),
kb AS (SELECT *, {_key_sql('item_name')} AS k1, {_key_sql('QTY')} AS k2, {_key_sql('UNIT_PRICE')} AS k3
       FROM ledger_b WHERE NOT ({_blank('item_name')} AND {_blank('QTY')} AND {_blank('UNIT_PRICE')}
                                AND {_blank('Bin')})),
oa AS (SELECT *, row_number() OVER (PARTITION BY k1, k2, k3 ORDER BY row_no) AS occ,
              count(*) OVER (PARTITION BY k1, k2, k3) AS n_self FROM ka),
ob AS (SELECT *, row_number() OVER (PARTITION BY k1, k2, k3 ORDER BY row_no) AS occ,
              count(*) OVER (PARTITION BY k1, k2, k3) AS n_self FROM kb),
ca AS (SELECT k1, k2, k3, count(*) AS n FROM ka GROUP BY ALL),
cb AS (SELECT k1, k2, k3, count(*) AS n FROM kb GROUP BY ALL),
ta AS (SELECT oa.*, CASE WHEN occ <= least(n_self, coalesce(cb.n, 0)) THEN 'both' ELSE 'left_only' END AS result
       FROM oa LEFT JOIN cb USING (k1, k2, k3)),
tb AS (SELECT ob.*, CASE WHEN occ <= least(n_self, coalesce(ca.n, 0)) THEN 'both' ELSE 'right_only' END AS result
       FROM ob LEFT JOIN ca USING (k1, k2, k3))
"""


def canonical_number_tolerance(spark: SparkSession, data_dir: str, tolerance: str = "0.1") -> DataFrame:
    """Numeric Qty and Unit_Price cells snapped to multiples of ``tolerance``."""
    a = load(spark, data_dir, "ledger_a")
    long = a.select("row_no", F.inline(F.array(*[
        F.struct(F.lit(n).alias("column"), strip_ws(c(n)).alias("t")) for n in ("Qty", "Unit_Price")])))
    num = long.where(F.col("t").rlike(NUMBER_PATTERN))
    return num.select("row_no", "column", snap_to_tolerance(cell_key(F.col("t")), tolerance).alias("snapped"))


def row_keys(spark: SparkSession, data_dir: str):
    a, b, al = _sheets(spark, data_dir)
    ka = compare.keyed(a.where(compare.not_blank_row(a)), al.key_a, al.normalised)
    return a, b, al, ka


def row_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ledger_a rows per normalised row key (wholly blank rows dropped)."""
    _, _, al, ka = row_keys(spark, data_dir)
    return ka.groupBy(*[F.col(f"_k_{n}").alias(n) for n in al.normalised]).agg(F.count(F.lit(1)).alias("n"))


ROW_KEY_COUNTS_SQL = "WITH " + _KEYS_SQL + """
SELECT k1 AS item_name, k2 AS qty, k3 AS unit_price, count(*) AS n FROM ka GROUP BY ALL
"""


def occurrence_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the repeats of each normalised row key of ledger_a in file order."""
    _, _, al, ka = row_keys(spark, data_dir)
    keys = [f"_k_{n}" for n in al.normalised]
    o = ordinal_within(ka, keys, [F.col("row_no")], range_bucket(F.col("row_no")), "occurrence")
    return o.select("row_no", "occurrence")


OCCURRENCE_NUMBER_SQL = "WITH " + _KEYS_SQL + " SELECT row_no, occ AS occurrence FROM oa"


def _tags(spark, data_dir):
    a, b, al = _sheets(spark, data_dir)
    return a, b, al, compare.match_rows(a, b, al)


def _rows(spark, data_dir, side: str, result: str, with_side: bool = False) -> DataFrame:
    a, b, al, tags = _tags(spark, data_dir)
    src = a if side == "a" else b
    rows = compare.rows_as_output(src, al, side)
    keep = tags.where((F.col("side") == side) & (F.col("result") == result)).select("row_no")
    out = rows.join(keep, on="row_no", how="left_semi")
    return out.select(F.lit(side).alias("side"), *out.columns) if with_side else out


def table_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """ledger_a rows matched by an equal-keyed ledger_b row, duplicates counted."""
    return _rows(spark, data_dir, "a", "both")


def table_left_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """ledger_a rows left over after multiset matching."""
    return _rows(spark, data_dir, "a", "left_only")


def table_right_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """ledger_b rows left over after multiset matching, under ledger_a's spelling."""
    return _rows(spark, data_dir, "b", "right_only")


def table_xor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-only rows followed by right-only rows, tagged by side."""
    return (_rows(spark, data_dir, "a", "left_only", True)
            .unionByName(_rows(spark, data_dir, "b", "right_only", True)))


def table_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of both sheets under one aligned header; absent and null cells ''."""
    a, b, al = _sheets(spark, data_dir)
    ra = compare.rows_as_output(a, al, "a", null_as_empty=True)
    rb = compare.rows_as_output(b, al, "b", null_as_empty=True)
    return (ra.select(F.lit("a").alias("side"), *ra.columns)
            .unionByName(rb.select(F.lit("b").alias("side"), *rb.columns)))


_A_OUT = "row_no, Item_Name, Qty, Unit_Price, Note, '' AS Bin"
_B_OUT = "row_no, item_name AS Item_Name, QTY AS Qty, UNIT_PRICE AS Unit_Price, '' AS Note, Bin"

TABLE_INTERSECT_SQL = "WITH " + _KEYS_SQL + f" SELECT {_A_OUT} FROM ta WHERE result = 'both'"
TABLE_LEFT_ONLY_SQL = "WITH " + _KEYS_SQL + f" SELECT {_A_OUT} FROM ta WHERE result = 'left_only'"
TABLE_RIGHT_ONLY_SQL = "WITH " + _KEYS_SQL + f" SELECT {_B_OUT} FROM tb WHERE result = 'right_only'"
TABLE_XOR_SQL = "WITH " + _KEYS_SQL + f"""
SELECT 'a' AS side, {_A_OUT} FROM ta WHERE result = 'left_only'
UNION ALL SELECT 'b', {_B_OUT} FROM tb WHERE result = 'right_only'
"""
TABLE_UNION_SQL = """
SELECT 'a' AS side, row_no, coalesce(Item_Name, '') AS Item_Name, coalesce(Qty, '') AS Qty,
       coalesce(Unit_Price, '') AS Unit_Price, coalesce(Note, '') AS Note, '' AS Bin FROM ledger_a
UNION ALL
SELECT 'b', row_no, coalesce(item_name, ''), coalesce(QTY, ''), coalesce(UNIT_PRICE, ''), '', coalesce(Bin, '')
FROM ledger_b
"""


def table_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched rows, totals, matched percent of each sheet and shared-column count."""
    _, _, al, tags = _tags(spark, data_dir)
    return compare.similarity(tags, len(al.normalised))


TABLE_SIMILARITY_SQL = "WITH " + _KEYS_SQL + """
SELECT (SELECT count(*) FROM ta WHERE result = 'both') AS matched, (SELECT count(*) FROM ka) AS total_a,
       (SELECT count(*) FROM kb) AS total_b,
       coalesce(100.0 * (SELECT count(*) FROM ta WHERE result = 'both') / nullif((SELECT count(*) FROM ka), 0), 0)
         ::DOUBLE AS pct_a,
       coalesce(100.0 * (SELECT count(*) FROM ta WHERE result = 'both') / nullif((SELECT count(*) FROM kb), 0), 0)
         ::DOUBLE AS pct_b,
       3 AS shared_columns
"""


def write_comparison(a: DataFrame, b: DataFrame, out_dir: str, sep: str = ",", ignore_case: bool = True,
                     tolerance: str | None = None) -> dict[str, str]:
    """Write intersect, left-only, right-only, xor and union files plus the summary.

    Every file is a headed CSV under the aligned header; blank cells are written
    as empty fields (not quoted, whitespace kept).
    """
    al = compare.align(a, b)
    tags = compare.match_rows(a, b, al, ignore_case=ignore_case, tolerance=tolerance).persist()
    ra = compare.rows_as_output(a, al, "a", null_as_empty=True)
    rb = compare.rows_as_output(b, al, "b", null_as_empty=True)
    ta = tags.select("side", "row_no", "result")

    def pick(rows, side, result):
        keep = ta.where((F.col("side") == side) & (F.col("result") == result)).select("row_no")
        return rows.join(keep, on="row_no", how="left_semi").orderBy("row_no")

    outputs = {
        "intersect": pick(ra, "a", "both"),
        "left_only": pick(ra, "a", "left_only"),
        "right_only": pick(rb, "b", "right_only"),
        "xor": pick(ra, "a", "left_only").withColumn("_o", F.lit(0)).unionByName(
            pick(rb, "b", "right_only").withColumn("_o", F.lit(1))).orderBy("_o", "row_no").drop("_o"),
        "union": ra.withColumn("_o", F.lit(0)).unionByName(rb.withColumn("_o", F.lit(1)))
        .orderBy("_o", "row_no").drop("_o"),
    }
    paths = {}
    for name, df in outputs.items():
        path = f"{out_dir}/{name}"
        (df.write.mode("errorifexists").option("header", True).option("sep", sep)
         .option("emptyValue", "").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
        paths[name] = path
    paths["similarity"] = f"{out_dir}/similarity"
    compare.similarity(tags, len(al.normalised)).write.mode("errorifexists").json(paths["similarity"])
    tags.unpersist()
    return paths


def ledger_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank row of both sheets tagged both / left_only / right_only, no files written."""
    return _tags(spark, data_dir)[3].select("side", "row_no", "result")


def compare_ledgers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every non-blank row of both sheets as both / left_only / right_only.

    Also writes the five comparison files and the similarity summary under
    ``out_dir`` (a fresh folder under the shared checkpoint folder by default).
    """
    a, b, _ = _sheets(spark, data_dir)
    write_comparison(a, b, out_dir or work_path(spark, "compare"))
    al = compare.align(a, b)
    return compare.match_rows(a, b, al).select("side", "row_no", "result")


COMPARE_LEDGERS_SQL = "WITH " + _KEYS_SQL + """
SELECT 'a' AS side, row_no, result FROM ta UNION ALL SELECT 'b', row_no, result FROM tb
"""


def canonical_tolerance_sql(t: str = "0.1") -> str:
    """DuckDB reference for :func:`canonical_number_tolerance`."""
    cells = " UNION ALL ".join(
        f"SELECT row_no, '{n}' AS \"column\", {_TRIM.format(x=n)} AS t FROM ledger_a" for n in ("Qty", "Unit_Price"))
    inv = round(1 / float(t))
    snapped = (f"(CAST(round(CAST({_canon_sql('t')} AS DECIMAL(38, 18)) * {inv}, 0) AS DECIMAL(38, 0))"
               f" * CAST('{t}' AS DECIMAL(38, {len(t.split('.')[-1])})))::VARCHAR")
    return f"""
WITH c AS ({cells}), n AS (SELECT * FROM c WHERE {_NUM.format(t='t')}),
s AS (SELECT row_no, "column", {snapped} AS sv FROM n)
SELECT row_no, "column", {_canon_sql('sv')} AS snapped FROM s
"""


CANONICAL_NUMBER_TOLERANCE_SQL = canonical_tolerance_sql("0.1")

