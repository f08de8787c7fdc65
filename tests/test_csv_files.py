"""Jobs over raw CSV files and new distributions, against rows worked out by hand or plain Python.

All file contents are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from callwise.plans import call_records, csv_files

BOM = "﻿"
FILES = [
    (1, 1, "answers.csv", "y\n1\n0\nyes\nno\n"),
    (2, 1, "good-predictions.csv", BOM + 'call,score\r\n"Yes",0.9\r\n\r\n NO ,0.1\r\n1,0.8\r\n0,0.2'),
    (3, 1, "short-predictions.csv", "call\n1\n"),
    (4, 1, "odd-predictions.csv", 'call\n1\n0\n"",3\nmaybe\n'),
    (5, 1, "all-predictions.csv", "call\n1\n1\n1\n1\n"),
    (6, 2, "sheet_a.csv", BOM + 'Item Name;Qty;Note\nBolt;1,50;"a;\nb"\nnut;2.0\n;;\nNut;2\n'),
    (7, 2, "sheet_b.csv", "QTY|item  name|x\n2|NUT|q\n1,50| bolt |\n9|bolt|\n"),
    (8, 3, "sheet_a.csv", "p\n1\n"),
    (9, 3, "sheet_b.csv", ""),
    (10, 4, "lone.csv", '"a,b,c"\tx\n1\t2\n'),
    (11, 4, "long.csv", "a;b\n" + "1;2\n" * 3000 + ",,,"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv")
    spark.createDataFrame(FILES, "file_id long, folder_id long, file_name string, content string").write.parquet(f"{path}/csv_files.parquet")
    return str(path)


def test_delimiters(spark, folder):
    found = {r["file_id"]: r["delimiter"] for r in csv_files.detect_delimiters(spark, folder).collect()}
    assert found == {1: ",", 2: ",", 3: ",", 4: ",", 5: ",", 6: ";", 7: "|", 8: ",", 9: ",", 10: "\t", 11: ";"}


def test_first_cells(spark, folder):
    rows = csv_files.read_prediction_csvs(spark, folder).where("file_id in (2, 4)").orderBy("file_id", "line_no").collect()
    assert [(r["line_no"], r["value"]) for r in rows] == [(1, "Yes"), (2, " NO "), (3, "1"), (4, "0"), (1, "1"), (2, "0"), (3, None), (4, "maybe")]


def test_rounds_are_graded_and_bad_files_named(spark, folder):
    rows = {r["model"]: tuple(r)[2:] for r in csv_files.grade_csv_rounds(spark, folder).collect()}
    assert rows == {
        "good": (4, 4, None, 2, 0, 78.28, 0.0, 1),
        "all": (4, 4, None, 2, 2, 67.28, 0.0, 2),
        "short": (1, 4, "length", None, None, None, None, None),
        "odd": (4, 4, "value", None, None, None, None, None),
    }


def test_sheets_match_whatever_their_layout(spark, folder):
    rows = {r["folder_id"]: tuple(r)[1:] for r in csv_files.compare_csv_files(spark, folder).collect()}
    assert rows == {2: (2, 3, 3, 2, pytest.approx(200 / 3), pytest.approx(200 / 3)), 3: (0, 1, 0, 0, 0.0, 0.0)}
    strict = csv_files.sheet_overlap(spark.read.parquet(f"{folder}/csv_files.parquet"), ignore_case=False).where("folder_id = 2").first()
    assert strict["matched"] == 0


def test_sheets_are_not_parsed_again_to_drop_empty_ones(spark, folder):
    plan = csv_files.compare_csv_files(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the rows, and once in each of two joins for the headers that both sheets have.
    assert plan.count("ArrowEvalPython") == 3


def test_two_files_are_compared_in_one_call(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Item;Qty\nbolt;1.02\nnut;2\nNut;2\n")
    (tmp_path / "b.csv").write_text("qty,item,bin\n2,NUT,x\n1,Bolt,y\n7,cog,z\n")
    paths = csv_files.compare_csv(spark, f"{tmp_path}/a.csv", f"{tmp_path}/b.csv", f"{tmp_path}/out", out_sep="|", tolerance="0.1")

    def items(name):
        return [r["Item"] for r in spark.read.option("header", True).option("sep", "|").csv(paths[name]).collect()]

    assert items("intersect") == ["bolt", "nut"] and items("left_only") == ["Nut"] and items("right_only") == ["cog"]
    assert items("xor") == ["Nut", "cog"] and len(items("union")) == 6
    (tmp_path / "c.csv").write_text("other\n1\n")
    with pytest.raises(ValueError, match="share no column"):
        csv_files.compare_csv(spark, f"{tmp_path}/a.csv", f"{tmp_path}/c.csv", f"{tmp_path}/none")


def test_quoted_cells_survive_a_comparison(spark, tmp_path):
    cell = 'bolt "M8",\nlong; '
    quoted = '"' + cell.replace('"', '""') + '"'
    (tmp_path / "a.csv").write_text(f"Item,Qty\n{quoted},1\n{quoted},2\n")
    (tmp_path / "b.csv").write_text(f"Qty;Item\n1;{quoted}\n3;{quoted}\n")
    paths = csv_files.compare_csv(spark, f"{tmp_path}/a.csv", f"{tmp_path}/b.csv", f"{tmp_path}/out")
    for name, quantities in {"intersect": "1", "left_only": "2", "right_only": "3", "xor": "23", "union": "1213"}.items():
        rows = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(paths[name]).collect()
        assert [(r["Item"], r["Qty"]) for r in rows] == [(cell, q) for q in quantities], name


def test_histograms_follow_the_data(spark, small_dir):
    found = call_records.column_histograms(spark, small_dir).toPandas()
    table = pd.read_parquet(f"{small_dir}/prospects.parquet")
    for name, bins in found.sort_values("bin").groupby("column"):
        x = table[name].dropna().to_numpy(float)
        spread, (low, high) = np.ptp(x), np.quantile(x, [0.25, 0.75])
        n = max(np.log2(len(x)) + 1, spread * len(x) ** (1 / 3) / (2 * (high - low)) if high > low else 0)
        n = 1 if not spread else min(np.ceil(n), spread) if name in ("age", "campaign", "pdays", "previous") else np.ceil(n)
        at = np.minimum(np.floor((x - x.min()) / (spread or 1) * n + n * 1e-9), n - 1).astype(int)
        assert bins["n"].tolist() == np.bincount(at, minlength=int(n)).tolist()
        assert bins["lower"].iloc[0] == x.min() and bins["upper"].iloc[-1] == x.max()


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
def test_drift_is_that_of_plain_python(spark, request, folder_name):
    data_dir = request.getfixturevalue(folder_name)
    found = {(r["batch"], r["feature"]): r for r in call_records.holdout_drift(spark, data_dir).collect()}
    trained = call_records.labelled_contacts(spark.read.parquet(f"{data_dir}/prospects.parquet")).toPandas()
    for batch, rows in pd.read_parquet(f"{data_dir}/holdout_rows.parquet").groupby("batch"):
        for name in ("age", "euribor3m", "job", "poutcome"):
            x, y, got = trained[name].dropna(), rows[name].dropna(), found[batch, name]
            if name in ("age", "euribor3m"):
                at = np.union1d(x, y)
                distance = max(abs(np.searchsorted(np.sort(x), at, "right") / len(x) - np.searchsorted(np.sort(y), at, "right") / len(y)))
                unseen = int((~y.between(x.min(), x.max())).sum())
            else:
                distance = x.value_counts(normalize=True).sub(y.value_counts(normalize=True), fill_value=0).abs().sum() / 2
                unseen = int((~y.isin(x)).sum())
            assert (got["rows"], got["nulls"], got["unseen"]) == (len(rows), len(rows) - len(y), unseen)
            assert got["distance"] == pytest.approx(distance)
