"""CSV and experiment-log sources and sinks: exact round trips on small files the tests write."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.plans import csv_files
from callwise.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_read_csv_strips_bom_and_forces_types(spark, tmp_path):
    p = _write(str(tmp_path / "s.csv"), "﻿id,amount,code\n1,2.5,007\n2,,010\n3,1e3,\"a,b\"\n")
    df = files.read_csv(spark, p)
    assert df.columns == ["id", "amount", "code"]
    assert dict(df.dtypes)["amount"] == "double"
    forced = files.read_csv(spark, p, overrides={"code": "string", "id": "long"})
    assert forced.dtypes == [("id", "bigint"), ("amount", "double"), ("code", "string")]
    assert sorted(forced.collect()) == [(1, 2.5, "007"), (2, None, "010"), (3, 1000.0, "a,b")]


def test_lenient_read_pads_short_rows_and_drops_blank_ones(spark, tmp_path):
    p = _write(str(tmp_path / "l.csv"), "a;b;c\n1;2;3\n;;\n4\n  ; ;\n5; x ;\n")
    rows = files.read_csv_lenient(spark, p, sep=";").collect()
    assert [tuple(r) for r in rows] == [("1", "2", "3"), ("4", "", ""), ("5", " x ", "")]


def test_lenient_read_keeps_quoted_line_ends_and_quotes(spark, tmp_path):
    p = _write(str(tmp_path / "q.csv"), '\ufeffa,b\r\n"bolt ""M8""","x\r\ny, z"\r\n"",1\r\n')
    rows = files.read_csv_lenient(spark, p).collect()
    assert [tuple(r) for r in rows] == [('bolt "M8"', "x\ny, z"), ("", "1")] and list(rows[0].asDict()) == ["a", "b"]


def test_delimiters_of_files_in_a_folder(spark, tmp_path):
    d = tmp_path / "sheets"
    _write(str(d / "comma.csv"), "a,b,c\n1,2,3\n4,5,6\n")
    _write(str(d / "semi.csv"), 'a;b;c\n"x,y,z";2;3\n"p,q";5;6\n')
    _write(str(d / "tab.tsv"), "a\tb\n1\t2\n")
    _write(str(d / "pipe.txt"), "a|b|c|d\n1|2|3|4\n")
    _write(str(d / "none.txt"), "alpha\nbeta\n")
    text = spark.read.text(str(d), wholetext=True).select(F.col("_metadata.file_name").alias("name"), F.col("value").alias("content"))
    got = {r["name"]: r["delimiter"] for r in csv_files.with_delimiter(text).collect()}
    assert got == {"comma.csv": ",", "semi.csv": ";", "tab.tsv": "\t", "pipe.txt": "|", "none.txt": ","}


def test_prediction_csvs_numbered_in_file_order_across_splits(spark, tmp_path):
    d = tmp_path / "preds"
    big = ["predicted_y"] + [("yes" if i % 3 else "no") + f"{i}" for i in range(3000)]
    _write(str(d / "model_a-mini.csv"), "\n".join(big) + "\n")
    _write(str(d / "model_b-mini.csv"), "predictions,extra\n1,z\n0,z\n,z\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = files.read_prediction_csvs(spark, str(d)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    a = sorted((r["line_no"], r["predicted"]) for r in rows if r["file_name"] == "model_a-mini.csv")
    assert a == [(i + 1, v) for i, v in enumerate(big[1:])]
    b = sorted((r["line_no"], r["predicted"]) for r in rows if r["file_name"] == "model_b-mini.csv")
    assert b == [(1, "1"), (2, "0"), (3, None)]


def test_write_predictions_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(i, str(i % 2)) for i in range(500, 0, -1)], "holdout_id long, predicted string")
    out = files.write_predictions(df.repartition(7), str(tmp_path / "out"), "holdout_id")
    lines = []
    for part in sorted(glob.glob(f"{out}/part-*.csv")):
        with open(part) as fh:
            body = fh.read().splitlines()
        if body:
            assert body[0] == "holdout_id,predicted_y"
            lines += body[1:]
    assert lines == [f"{i},{i % 2}" for i in range(1, 501)]


def test_write_aligned_csv_keeps_cells_and_fills_absent(spark, tmp_path):
    df = spark.createDataFrame([(1, " Bolt ", None), (2, "nut", "3")], "row_no long, item_name string, QTY string")
    out = files.write_aligned_csv(df, str(tmp_path / "al"), ["Item_Name", "Qty", "Note"], order_by="row_no")
    text = []
    for part in sorted(glob.glob(f"{out}/part-*.csv")):
        with open(part) as fh:
            body = fh.read().splitlines()
        if body:
            assert body[0] == "Item_Name,Qty,Note"
            text += body[1:]
    assert text == [" Bolt ,,", "nut,3,"]


def test_experiment_log_append_and_scan_every_layout(spark, tmp_path):
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("v", T.DoubleType())])
    log = str(tmp_path / "log")
    files.append_experiments(spark.createDataFrame([("a", 1.0)], schema), log)
    files.append_experiments(spark.createDataFrame([("b", 2.5), ("a", 3.0)], schema), log)
    assert sorted(files.scan_experiments(spark, log, schema).collect()) == [("a", 1.0), ("a", 3.0), ("b", 2.5)]
    arr = _write(str(tmp_path / "arr" / "runs.json"), json.dumps([{"label": "x", "v": 1.5}, {"label": "y", "v": None}],
                                                                 indent=2))
    got = files.scan_experiments(spark, arr, schema, layout="array").collect()
    assert sorted(got, key=str) == sorted([("x", 1.5), ("y", None)], key=str)
    keyed = _write(str(tmp_path / "keyed" / "runs.json"),
                   json.dumps({"baseline__seed1": {"label": "baseline", "v": 9.0},
                               "drop_age__seed1": {"label": "drop_age", "v": -1.0}}, indent=2))
    got = files.scan_experiments(spark, keyed, schema, layout="keyed").collect()
    assert sorted(tuple(r) for r in got) == [("baseline__seed1", "baseline", 9.0), ("drop_age__seed1", "drop_age", -1.0)]
