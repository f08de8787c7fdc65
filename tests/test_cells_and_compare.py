"""Cell normalisation and multiset comparison on hand-worked examples."""

from __future__ import annotations

from pyspark.sql import functions as F

from callwise.functions.text import normalize_cell, normalize_header, snap_to_tolerance, with_cell_keys
from callwise.operators import compare
from callwise.operators.ordinal import ordinal_within, range_bucket

CELL_CASES = [
    (None, ""), ("   ", ""), ("  ", ""), (" Ann  Lee ", "ann  lee"),
    ("1.50", "1.5"), ("+1.5", "1.5"), ("15e-1", "1.5"), ("007", "7"), ("7.", "7"),
    ("1e2", "100"), ("100.0", "100"), ("-0.0", "0"), ("1,000", "1,000"), ("NaN", "nan"),
    (".5", "0.5"), ("-0.00120", "-0.0012"), ("12345678901234567890123456789012345678901234.5",
                                           "12345678901234567890123456789012345678901234.5"),
    ("1.000000e+00", "1"), ("2.5E-3", "0.0025"),
]


def test_normalize_cell_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CELL_CASES)], "i int, v string")
    got = {r.i: r.k for r in df.select("i", normalize_cell(F.col("v")).alias("k")).collect()}
    staged = {r.i: r.k for r in with_cell_keys(df, ["v"], ["k"]).collect()}
    for i, (_, want) in enumerate(CELL_CASES):
        assert got[i] == want, CELL_CASES[i]
        assert staged[i] == want, CELL_CASES[i]


def test_snap_to_tolerance_halves_away_from_zero(spark):
    df = spark.createDataFrame([("1.04",), ("1.05",), ("-1.05",), ("-0.04",), ("2",)], "v string")
    got = [r[0] for r in df.select(snap_to_tolerance(normalize_cell(F.col("v")), "0.1")).collect()]
    assert got == ["1", "1.1", "-1.1", "0", "2"]


def test_normalize_header():
    assert normalize_header("  Item   Name ") == "item_name"
    assert normalize_header("UNIT_PRICE") == "unit_price"


def _sheets(spark):
    a = spark.createDataFrame([(1, "Bolt", "1.0", "a1"), (2, "bolt", "1", "a2"), (3, "BOLT", "1", "a3"),
                               (4, "Nut", "2", "a4"), (5, None, " ", None)],
                              "row_no long, `Item Name` string, Qty string, Note string")
    b = spark.createDataFrame([(1, "bolt", "1.00", "b1"), (2, "bolt", "1", "b2"), (3, "Gear", "3", "b3")],
                              "row_no long, item_name string, QTY string, Bin string")
    return a, b


def test_multiset_comparison_example(spark):
    a, b = _sheets(spark)
    al = compare.align(a, b)
    assert al.output == ["row_no", "Item Name", "Qty", "Note", "Bin"]
    tags = {(r.side, r.row_no): r.result for r in compare.match_rows(a, b, al).collect()}
    assert tags == {("a", 1): "both", ("a", 2): "both", ("a", 3): "left_only", ("a", 4): "left_only",
                    ("b", 1): "both", ("b", 2): "both", ("b", 3): "right_only"}
    sim = compare.similarity(compare.match_rows(a, b, al), len(al.normalised)).first()
    assert (sim.matched, sim.total_a, sim.total_b) == (2, 4, 3)
    assert round(sim.pct_a, 2) == 50.0 and round(sim.pct_b, 2) == 66.67


def test_left_and_matched_rows_partition_a_for_any_bucket_width(spark):
    rows_a = [(i, "hot" if i % 3 else f"item{i % 7}", str(i % 2)) for i in range(1, 400)]
    rows_b = [(i, "HOT " if i % 2 else f"Item{i % 5}", f"{i % 2}.0") for i in range(1, 300)]
    a = spark.createDataFrame(rows_a, "row_no long, name string, qty string")
    b = spark.createDataFrame(rows_b, "row_no long, Name string, QTY string")
    al = compare.align(a, b)
    wide = {(r.side, r.row_no): r.result for r in compare.match_rows(a, b, al).collect()}
    narrow = {(r.side, r.row_no): r.result for r in compare.match_rows(a, b, al, bucket_width=16).collect()}
    assert wide == narrow
    a_tags = [v for (s, _), v in wide.items() if s == "a"]
    assert len(a_tags) == len(rows_a) and set(a_tags) <= {"both", "left_only"}
    both_a = sum(1 for (s, _), v in wide.items() if s == "a" and v == "both")
    both_b = sum(1 for (s, _), v in wide.items() if s == "b" and v == "both")
    assert both_a == both_b


def test_ordinal_within_matches_row_number(spark):
    df = spark.range(1, 5001).select(F.col("id").alias("row_no"), (F.col("id") % 3 == 0).cast("int").alias("g"))
    o = ordinal_within(df, ["g"], [F.col("row_no")], range_bucket(F.col("row_no"), 64), "ord")
    got = {r.row_no: r.ord for r in o.collect()}
    counters = {0: 0, 1: 0}
    for rn in range(1, 5001):
        g = int(rn % 3 == 0)
        counters[g] += 1
        assert got[rn] == counters[g]
