"""Values worked out by hand: long numbers, halves, missing fibre, levels, weights, far-off coordinates."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from callwise.functions.text import normalize_cell, snap_to_tolerance, with_cell_keys
from callwise.plans import call_records, exploration, ledgers

NUMBERS = {  # cell: (key, nearest multiple of 0.1)
    "123456789012345678901.04": ("123456789012345678901.04", "123456789012345678901"),
    "1.0499999999999999999": ("1.0499999999999999999", "1"),
    "-1.05": ("-1.05", "-1.1"),
    "1999999999999999999.95": ("1999999999999999999.95", "2000000000000000000"),
    "12e9999999999": ("12e9999999999", "12e9999999999"),
    "120e9999999998": ("12e9999999999", "12e9999999999"),
    "1e2147483647": ("1e2147483647", "1e2147483647"),
    "1e-3000": ("1e-3000", "0"),
    "-0.00": ("0", "0"),
    "+15e-1": ("1.5", "1.5"),
}


def test_long_numbers_and_exponents_stay_exact(spark):
    cells = spark.createDataFrame([(x,) for x in NUMBERS], "cell string")
    rows = with_cell_keys(cells, ["cell"], ["staged"]).select("cell", "staged", normalize_cell(F.col("cell")).alias("key")).select(
        "*", snap_to_tolerance(F.col("key"), "0.1").alias("near")).collect()
    assert {r["cell"]: (r["key"], r["near"]) for r in rows} == NUMBERS
    assert all(r["staged"] == r["key"] for r in rows)


def test_points_of_a_cereal_without_fibre(spark, tmp_path, small_dir):
    cereals = spark.read.parquet(f"{small_dir}/cereals.parquet")
    cereals.withColumn("fiber", F.lit(None).cast(cereals.schema["fiber"].dataType)).write.parquet(str(tmp_path / "cereals.parquet"))
    assert exploration.weighted_points(spark, str(tmp_path)).where("old_points is not null").count() == 0


def test_levels_and_weights_when_values_are_missing(spark, tmp_path, small_dir):
    calls = spark.read.parquet(f"{small_dir}/prospects.parquet")
    calls.where("education in ('basic.4y', 'unknown') or education is null").where("lower(trim(y)) in ('yes', '1')").withColumn(
        "education", F.when(F.col("education") == "unknown", "art").otherwise(F.col("education"))).write.parquet(str(tmp_path / "prospects.parquet"))
    ranks = {r["education"]: r["rank"] for r in call_records.order_by_levels(spark, str(tmp_path)).collect()}
    assert ranks["basic.4y"] == 2 and ranks["art"] == 9 and ranks.get(None, 10) == 10
    assert [(r["label"], r["weight"]) for r in call_records.class_weights(spark, str(tmp_path)).collect()] == [(1, 0.5)]


def test_headers_come_from_the_sheets(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "`My  Item` int, x int").write.parquet(str(tmp_path / "ledger_a.parquet"))
    spark.createDataFrame([(1,)], "`my item ` int").write.parquet(str(tmp_path / "ledger_b.parquet"))
    rows = {tuple(r) for r in ledgers.normalize_headers(spark, str(tmp_path)).collect()}
    assert rows == {("a", 1, "My  Item", "my_item", True), ("a", 2, "x", "x", False), ("b", 1, "my item ", "my_item", True)}
