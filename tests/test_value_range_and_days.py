"""Ranges of value differences, calls as bits, and daily summaries, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from callwise.operators import daily
from callwise.operators.scoring import call_words, resampled_range
from callwise.plans.campaign import value_difference_range
from callwise.session import work_path


def test_words_hold_the_first_call_of_each_id(spark):
    lines = [("f", -1, 0, 1), ("f", 63, 0, 0), ("f", 64, 0, 1), ("f", 64, 1, 0), ("f", 65, 0, None), ("f", 65, 1, 1), ("g", 0, 0, 1)]
    words = call_words(spark.createDataFrame(lines, "file string, holdout_id long, line_no long, call int"), ["file"]).collect()
    assert {tuple(w) for w in words} == {("f", -1, -2**63, -2**63), ("f", 0, -2**63, 0), ("f", 1, 1, 1), ("g", 0, 1, 1)}


def test_range_is_that_of_drawing_contacts(spark):
    each = np.repeat([39.14, -39.14, -5.5, 5.5, 0.0], [12, 5, 40, 21, 122])
    rng = np.random.default_rng(1)
    want = np.quantile(rng.choice(each, (20_000, len(each))).sum(axis=1), [0.025, 0.975])
    counts = spark.createDataFrame([(200, 12, 5, 40, 21), (9, 0, 0, 0, 0)], "n long, a long, b long, c long, d long")
    some, none = counts.select(resampled_range(F.col("n"), [F.col(x) for x in "abcd"], [39.14, -39.14, -5.5, 5.5]).alias("r")).select("r.*").collect()
    assert tuple(some) == pytest.approx(want, abs=0.03 * (want[1] - want[0]))
    assert tuple(none) == (0, 0)


def test_models_with_equal_calls_do_not_differ(spark, tmp_path):
    answers = [(i, int(i % 4 == 0)) for i in range(200)]
    calls = {"a-mini.csv": lambda i: "yes", "b-mini.csv": lambda i: "1 " if i % 4 == 0 else "No"}
    lines = [(name, i, i, call(i), None) for name, call in calls.items() for i in range(220)]
    spark.createDataFrame(answers, "holdout_id long, y int").write.parquet(f"{tmp_path}/answer_key.parquet")
    spark.createDataFrame(lines, "file_name string, holdout_id long, line_no long, predicted string, score double").write.parquet(f"{tmp_path}/predictions.parquet")
    rows = {(r["model_a"], r["model_b"]): r for r in value_difference_range(spark, str(tmp_path)).collect()}
    assert set(rows) == {("a", "b"), ("a", "everyone"), ("b", "everyone")}
    assert tuple(rows["a", "everyone"])[2:] == (200, 0, 0, 0, False)
    better = rows["b", "everyone"]
    assert better["difference"] == 150 * 5.5 and better["clear"] and 0 < better["lower"] < better["difference"] < better["upper"]


def test_days_are_added_without_reading_old_ones(spark):
    draw, first = random.Random(4), dt.date(2024, 1, 30)
    days = [first + dt.timedelta(k) for k in (0, 1, 2, 40, 41)]
    rows = [(day, draw.choice([None, 1.0, draw.random()]), None) for day in days for _ in range(300)]
    store = work_path(spark, "test-days")
    for some in (days[:2], days[2:4], days[4:]):
        new = spark.createDataFrame([r for r in rows if r[0] in some], "d date, x double, `none.at all` double")
        daily.add_days(new, F.col("d"), ["x", "none.at all"], store)
    got = {(r["day"], r["column"]): r for r in daily.rolling_quartiles(spark, store, 3).collect()}
    assert len(got) == 2 * len(days)
    for day in days:
        window = [x for d, x, _ in rows if dt.timedelta(0) <= day - d < dt.timedelta(3)]
        values = sorted(x for x in window if x is not None)
        r, empty = got[day, "x"], got[day, "none.at all"]
        assert (r["count"], r["nulls"]) == (len(values), len(window) - len(values))
        assert tuple(empty)[2:] == (0, len(window), None, None, None)
        for q in (25, 50, 75):
            want = q / 100 * (len(values) - 1)
            places = [i for i, x in enumerate(values) if x == r[f"q{q}"]]
            assert min(abs(i - want) for i in places) <= 0.01 * len(values) + 1
