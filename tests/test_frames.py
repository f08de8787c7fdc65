"""General table operators against pandas versions on small made-up tables with odd rows."""

from __future__ import annotations

import math

import pandas as pd

from callwise.operators import frames


def _people(spark):
    rows = [(1, "S", 22.0, 7.25, 1, 0), (2, "C", None, 71.3, 1, 1), (3, None, 26.0, 0.0, 3, 0),
            (4, "S", float("nan"), 0.0, 0, 0), (5, "Q", 35.0, 8.05, 1, 1), (6, "S", 35.0, 8.05, 1, 1)]
    return spark.createDataFrame(rows, "id long, port string, age double, fare double, a long, b long")


def test_projection_and_filters(spark):
    df = _people(spark)
    assert frames.project(df, ["id", "port"], drop=["port", "absent"]).columns == ["id"]
    assert sorted(r.id for r in frames.filter_equals(df, {"port": "S", "a": 1}).collect()) == [1, 6]
    assert sorted(r.id for r in frames.filter_in(df, "port", ["C", "Q"]).collect()) == [2, 5]
    assert sorted(r.id for r in frames.filter_between(df, "fare", 7.25, 8.05).collect()) == [1, 5, 6]
    kept = sorted(r.id for r in frames.drop_nulls(df, ["port", "age"]).collect())
    assert kept == [1, 4, 5, 6]  # NaN is a value, not a null
    flags = {r.id: r.port for r in frames.flag_equals(df, "port", "S").collect()}
    assert flags == {1: True, 2: False, 3: None, 4: True, 5: False, 6: True}


def test_sentinel_recode_and_scores(spark):
    df = spark.createDataFrame([(1, 999, 3.0, 1.0), (2, 5, 0.0, 0.0), (3, None, -2.0, 0.0), (4, 999, 1.0, 4.0)],
                               "id long, pdays long, x double, y double")
    out = frames.sentinel_flag(df, "pdays", out="never")
    assert out.columns == ["id", "never", "x", "y"]
    assert [r.never for r in out.orderBy("id").collect()] == [1, 0, 0, 1]
    lab = frames.recode(df["pdays"], [([999], "never"), ([5, 999], "recent")])
    assert [r[0] for r in df.orderBy("id").select(lab).collect()] == ["never", "recent", None, "never"]
    kept = frames.recode(df["id"].cast("string"), [(["1"], "one")], default=df["id"].cast("string"))
    assert [r[0] for r in df.orderBy("id").select(kept).collect()] == ["one", "2", "3", "4"]
    score = frames.weighted_score({"x": 0.5, "y": 2.0}, caps={"y": 3.0})
    assert [r[0] for r in df.orderBy("id").select(score).collect()] == [3.5, 0.0, -1.0, 6.5]
    ratio = [r[0] for r in df.orderBy("id").select(frames.ratio_score(["x"], "y")).collect()]
    assert ratio[0] == 3.0 and ratio[1] != ratio[1] and ratio[2] == -math.inf and ratio[3] == 0.25


def test_align_lookup_and_positions(spark):
    df = _people(spark)
    al = frames.align_columns(df, ["fare", "id", "missing"])
    assert al.columns == ["fare", "id", "missing"] and {r.missing for r in al.collect()} == {0}
    names = {r.id: r.port_name for r in frames.lookup_join(df, {"S": "Southampton", "C": "Cherbourg"}, "port",
                                                            "port_name").collect()}
    assert names == {1: "Southampton", 2: "Cherbourg", 3: None, 4: "Southampton", 5: None, 6: "Southampton"}
    truth = spark.createDataFrame([(i, i % 2) for i in range(1, 8)], "line long, v long")
    model = spark.createDataFrame([(i * 10, 1) for i in range(1, 6)], "line long, v long")
    got = sorted(tuple(r) for r in frames.positional_join({"truth": truth, "model": model}, "line", "v").collect())
    assert got == [(i, i % 2, 1 if i <= 5 else None) for i in range(1, 8)]


def test_top_k_best_by_and_first_seen_dummies(spark):
    df = _people(spark)
    top = frames.top_k(df, "fare", 3, tie="id").orderBy("rank").collect()
    assert [(r.id, r.rank) for r in top] == [(2, 1), (5, 2), (6, 3)]
    low = frames.top_k(df, "fare", 2, largest=False, tie="id").orderBy("rank").collect()
    assert [r.id for r in low] == [3, 4]
    best = frames.best_by(df, "fare", "id", by=["a"]).collect()
    assert sorted((r.a, r.id) for r in best) == [(0, 4), (1, 2), (3, 3)]
    enc = frames.dummy_encode_first_seen(df.select("id", "port"), ["port"], "id").orderBy("id")
    assert enc.columns == ["id", "port_C", "port_null", "port_Q"]
    pdf = df.select("id", "port").toPandas()
    expect = pd.get_dummies(pdf["port"], dummy_na=True)
    got = enc.toPandas()
    assert list(got["port_C"]) == list(expect["C"].astype(int))
    assert list(got["port_null"]) == list(pdf["port"].isna().astype(int))
    assert list(got["port_Q"]) == list(expect["Q"].astype(int))
