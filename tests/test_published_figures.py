"""Scoring arithmetic reproduces the published campaign and cross-validation figures.

The prediction lines are generated from the published confusion counts (made up
for the test; no real customer rows).
"""

from __future__ import annotations

from callwise.plans.campaign import per_call, scorecard

COUNTS = {"model_1": (31, 98, 16, 265), "model_2": (28, 54, 19, 309), "model_3": (25, 28, 22, 335)}


def _files(spark):
    truth, lines = [], []
    n = 410
    y = [1] * 47 + [0] * 363
    truth = [(i, y[i]) for i in range(n)]
    for model, (tp, fp, fn, tn) in COUNTS.items():
        pos = [i for i in range(n) if y[i] == 1]
        neg = [i for i in range(n) if y[i] == 0]
        calls = set(pos[:tp]) | set(neg[:fp])
        for line, i in enumerate(range(n)):
            lines.append((f"{model}-mini.csv", i, line + 1, "yes" if i in calls else "no", None))
    preds = spark.createDataFrame(lines, "file_name string, holdout_id long, line_no long, predicted string, score double")
    key = spark.createDataFrame(truth, "holdout_id long, y int")
    return preds, key


def test_scorecard_values_and_lift(spark):
    preds, key = _files(spark)
    card = {r.model: r for r in per_call(scorecard(preds, key)).collect()}
    assert round(card["everyone"].value, 2) == -156.92
    assert [round(card[m].value, 2) for m in ("model_1", "model_2", "model_3")] == [674.34, 798.92, 824.50]
    assert [round(card[m].value_per_call, 2) for m in ("everyone", "model_1", "model_2", "model_3")] == \
        [-0.38, 5.23, 9.74, 15.56]
    assert [card[m].lift for m in ("model_1", "model_2", "model_3")] == [5.61, 10.13, 15.94]
