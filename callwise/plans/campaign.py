"""Campaign economics over prediction files: what each call list is worth.

Every prediction file of every model lives in the ``predictions`` table; the
answer key labels the ``mini`` batch. Each job is one join of lines to the
answer key and a grouped aggregate per file, plus tiny per-model arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwise.core import DEFAULT_COSTS, Costs, campaign_value as value_of, safe_ratio
from callwise.operators import frames
from callwise.operators.scoring import (bits, call_counts, call_words, file_checks, id_words, mini_lines, prediction_lines,
                                         resampled_range)
from callwise.sources import load

# ---------------------------------------------------------------- helpers


def _truth(spark, data_dir):
    return load(spark, data_dir, "answer_key").select("holdout_id", "y")


def _valid_mini(lines: DataFrame, truth: DataFrame) -> DataFrame:
    """Mini files that answer each answer-key id exactly once with recognised values."""
    expected = truth.select(F.lit("mini").alias("batch"), "holdout_id")
    checks = file_checks(lines.withColumn("batch", F.lit("mini")), expected)
    return checks.where("valid").select("file_name")


def scorecard(predictions: DataFrame, truth: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Per valid mini model and for calling everyone: calls, tp, fp, precision, value."""
    lines = mini_lines(predictions)
    valid = lines.join(_valid_mini(lines, truth), on="file_name", how="left_semi")
    models = call_counts(valid, truth, keys=("model",)).select("model", "calls", "tp", "fp")
    everyone = truth.agg(
        F.lit("everyone").alias("model"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("y") == 1).alias("tp"),
        F.count_if(F.col("y") == 0).alias("fp"))
    out = models.unionByName(everyone)
    return out.select(
        "model", "calls", "tp", "fp",
        safe_ratio(F.col("tp"), F.col("calls")).alias("precision"),
        value_of(F.col("tp"), F.col("calls"), costs).alias("value"))


# ---------------------------------------------------------------- jobs


def campaign_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of each mini file's call list: true calls, wasted calls and net value."""
    lines = mini_lines(load(spark, data_dir, "predictions"))
    counts = call_counts(lines, _truth(spark, data_dir))
    return counts.select("file_name", "tp", "fp", value_of(F.col("tp"), F.col("calls")).alias("value"))


CAMPAIGN_VALUE_SQL = """
WITH l AS (
  SELECT p.file_name, a.y,
         CASE WHEN lower(trim(p.predicted)) IN ('1','yes') THEN 1
              WHEN lower(trim(p.predicted)) IN ('0','no') THEN 0 END AS call
  FROM predictions p LEFT JOIN answer_key a USING (holdout_id)
  WHERE p.file_name LIKE '%-mini.csv')
SELECT file_name,
       count(*) FILTER (WHERE call = 1 AND y = 1) AS tp,
       count(*) FILTER (WHERE call = 1 AND y = 0) AS fp,
       CAST(count(*) FILTER (WHERE call = 1 AND y = 1) * 44.64
            - count(*) FILTER (WHERE call = 1 AND y IS NOT NULL) * 5.50 AS DOUBLE) AS value
FROM l GROUP BY file_name
"""


def campaign_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What calling every labelled contact is worth: calls, conversions, rate, value."""
    from callwise.plans.call_records import labelled_contacts
    rows = labelled_contacts(load(spark, data_dir, "prospects"))
    agg = rows.agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("label") == 1).alias("conversions"))
    return agg.select("calls", "conversions",
                      safe_ratio(F.col("conversions"), F.col("calls")).alias("rate"),
                      value_of(F.col("conversions"), F.col("calls")).alias("value"))


CAMPAIGN_BASELINE_SQL = """
WITH d AS (SELECT DISTINCT ON (contact_id) contact_id, lower(trim(y)) AS y FROM prospects),
     l AS (SELECT * FROM d WHERE y IN ('yes','no'))
SELECT count(*) AS calls, count(*) FILTER (WHERE y = 'yes') AS conversions,
       coalesce(count(*) FILTER (WHERE y = 'yes') / nullif(count(*), 0), 0)::DOUBLE AS rate,
       CAST(count(*) FILTER (WHERE y = 'yes') * 44.64 - count(*) * 5.50 AS DOUBLE) AS value
FROM l
"""


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid mini file and for calling everyone: calls, tp, fp, precision, value."""
    return scorecard(load(spark, data_dir, "predictions"), _truth(spark, data_dir))


_VALID_MINI_SQL = """
lines AS (
  SELECT file_name, substr(file_name, 1, length(file_name) - 9) AS model, holdout_id, line_no,
         CASE WHEN lower(trim(predicted)) IN ('1','yes') THEN 1
              WHEN lower(trim(predicted)) IN ('0','no') THEN 0 END AS call
  FROM predictions WHERE file_name LIKE '%-mini.csv'),
per_id AS (SELECT file_name, holdout_id, count(*) AS n, count(*) FILTER (WHERE call IS NULL) AS bad
           FROM lines GROUP BY ALL),
checks AS (
  SELECT file_name, sum(n) AS nlines, count(a.holdout_id) AS covered, sum(n - 1) AS repeated,
         sum(CASE WHEN a.holdout_id IS NULL THEN n ELSE 0 END) AS foreign_, sum(bad) AS bad
  FROM per_id LEFT JOIN answer_key a USING (holdout_id) GROUP BY file_name),
valid AS (SELECT file_name FROM checks
          WHERE covered = (SELECT count(*) FROM answer_key) AND repeated = 0 AND foreign_ = 0 AND bad = 0),
card AS (
  SELECT l.model, count(*) FILTER (WHERE call = 1) AS calls,
         count(*) FILTER (WHERE call = 1 AND a.y = 1) AS tp,
         count(*) FILTER (WHERE call = 1 AND a.y = 0) AS fp
  FROM lines l JOIN valid USING (file_name) JOIN answer_key a USING (holdout_id) GROUP BY l.model
  UNION ALL
  SELECT 'everyone', count(*), count(*) FILTER (WHERE y = 1), count(*) FILTER (WHERE y = 0) FROM answer_key),
scored AS (
  SELECT model, calls, tp, fp, coalesce(tp / nullif(calls, 0), 0)::DOUBLE AS precision,
         CAST(tp * 44.64 - calls * 5.50 AS DOUBLE) AS value FROM card)
"""

MODEL_SCORECARD_SQL = "WITH " + _VALID_MINI_SQL + " SELECT * FROM scored"


def value_per_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value per call of each scorecard row, and its lift over calling everyone."""
    return per_call(model_scorecard(spark, data_dir)).select("model", "value_per_call", "lift")


def per_call(card: DataFrame) -> DataFrame:
    """Add ``value_per_call`` and ``lift`` (rounded after subtracting) to a scorecard."""
    vpc = safe_ratio(F.col("value"), F.col("calls"))
    card = card.withColumn("value_per_call", vpc)
    base = F.max(F.when(F.col("model") == "everyone", F.col("value_per_call"))).over(Window.partitionBy())
    return card.withColumn("lift", F.round(F.col("value_per_call") - base, 2))


VALUE_PER_CALL_SQL = "WITH " + _VALID_MINI_SQL + """,
v AS (SELECT model, coalesce(value / nullif(calls, 0), 0)::DOUBLE AS value_per_call FROM scored)
SELECT model, value_per_call,
       round(value_per_call - (SELECT value_per_call FROM v WHERE model = 'everyone'), 2) AS lift
FROM v
"""


def _large_calls(predictions: DataFrame) -> DataFrame:
    """Distinct holdout ids each large file calls, per model key."""
    large = prediction_lines(predictions).where(F.col("file_name").endswith("-large.csv"))
    large = large.withColumn("model", F.expr("substring(file_name, 1, length(file_name) - 10)"))
    called = large.where(F.col("call") == 1).select("model", "holdout_id").distinct()
    files = large.select("model").distinct()
    counts = called.groupBy("model").agg(F.count(F.lit(1)).alias("large_calls"))
    return files.join(counts, on="model", how="left").select(
        "model", F.coalesce("large_calls", F.lit(0)).cast("long").alias("large_calls"))


def _projection(card: DataFrame, large: DataFrame, holdout: DataFrame, costs: Costs) -> DataFrame:
    """Scorecard rows with projected calls/value on the large batch (null when no large file)."""
    large_rows = holdout.where(F.col("batch") == "large").agg(
        F.lit("everyone").alias("model"), F.count(F.lit(1)).alias("large_calls"))
    calls = large.unionByName(large_rows)
    out = card.join(calls, on="model", how="left")
    tp = F.col("large_calls") * F.col("precision")
    return (out.withColumn("projected_tp", tp)
            .withColumn("projected_fp", F.col("large_calls") - F.col("projected_tp"))
            .withColumn("projected_value",
                        F.col("projected_tp") * F.lit(float(costs.benefit))
                        - F.col("large_calls") * F.lit(float(costs.call_cost))))


def project_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each model's labelled precision onto its large-batch call list."""
    preds = load(spark, data_dir, "predictions")
    card = scorecard(preds, _truth(spark, data_dir))
    proj = _projection(card, _large_calls(preds), load(spark, data_dir, "holdout_rows"), DEFAULT_COSTS)
    return proj.where(F.col("large_calls").isNotNull()).select(
        "model", "precision", "large_calls", "projected_tp", "projected_fp", "projected_value")


def unmatched_large_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large files whose model has no valid mini file (they cannot be projected)."""
    preds = load(spark, data_dir, "predictions")
    card = scorecard(preds, _truth(spark, data_dir))
    return _large_calls(preds).join(card, on="model", how="left_anti").select("model")


_LARGE_SQL = """
large AS (
  SELECT substr(file_name, 1, length(file_name) - 10) AS model,
         count(DISTINCT CASE WHEN lower(trim(predicted)) IN ('1','yes') THEN holdout_id END) AS large_calls
  FROM predictions WHERE file_name LIKE '%-large.csv' GROUP BY 1
  UNION ALL SELECT 'everyone', count(*) FROM holdout_rows WHERE batch = 'large'),
proj AS (
  SELECT s.*, l.large_calls, l.large_calls * s.precision AS projected_tp,
         l.large_calls - l.large_calls * s.precision AS projected_fp,
         l.large_calls * s.precision * 44.64 - l.large_calls * 5.50 AS projected_value
  FROM scored s LEFT JOIN large l USING (model))
"""

PROJECT_CAMPAIGN_SQL = "WITH " + _VALID_MINI_SQL + "," + _LARGE_SQL + """
SELECT model, precision, large_calls, projected_tp, projected_fp, projected_value
FROM proj WHERE large_calls IS NOT NULL
"""


def projection_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best labelled value, mean/min/max projection across models, gain over everyone."""
    preds = load(spark, data_dir, "predictions")
    card = scorecard(preds, _truth(spark, data_dir))
    proj = _projection(card, _large_calls(preds), load(spark, data_dir, "holdout_rows"), DEFAULT_COSTS)
    proj = proj.where(F.col("large_calls").isNotNull())
    model = F.col("model") != "everyone"
    pv = F.when(model, F.col("projected_value"))
    agg = proj.agg(
        F.min_by(F.when(model, F.col("model")),
                 F.when(model, F.struct((-F.col("value")).alias("v"), F.col("model").alias("m")))
                 ).alias("best_model"),
        F.max(F.when(model, F.col("value"))).alias("best_value"),
        F.avg(pv).alias("mean_projection"),
        F.min(pv).alias("min_projection"),
        F.max(pv).alias("max_projection"),
        F.max(F.when(~model, F.col("projected_value"))).alias("_everyone"))
    return agg.select("best_model", "best_value", "mean_projection", "min_projection", "max_projection",
                      (F.col("mean_projection") - F.col("_everyone")).alias("gain"))


PROJECTION_RANGE_SQL = "WITH " + _VALID_MINI_SQL + "," + _LARGE_SQL + """,
m AS (SELECT * FROM proj WHERE large_calls IS NOT NULL AND model <> 'everyone')
SELECT (SELECT model FROM m ORDER BY value DESC, model LIMIT 1) AS best_model,
       (SELECT max(value) FROM m) AS best_value,
       (SELECT avg(projected_value) FROM m) AS mean_projection,
       (SELECT min(projected_value) FROM m) AS min_projection,
       (SELECT max(projected_value) FROM m) AS max_projection,
       (SELECT avg(projected_value) FROM m) - (SELECT projected_value FROM proj WHERE model = 'everyone') AS gain
"""


def value_grade(value, lo: float = 300.0, hi: float = 650.0):
    """Linear 0-100 grade of a value between ``lo`` and ``hi``, clamped at both ends."""
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), (value - F.lit(lo)) / F.lit(hi - lo) * 100.0))


def value_band(value, lo: float = 300.0, hi: float = 650.0):
    """Colour band tested in order: blue >= hi, red < 0, orange < lo, else grey."""
    return (F.when(value >= hi, "blue").when(value < 0, "red").when(value < lo, "orange")
            .otherwise("grey"))


def value_grade_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each mini file's value on 0..100 and give its colour band."""
    v = campaign_value(spark, data_dir)
    return v.select("file_name", "value", value_grade(F.col("value")).alias("grade"),
                    value_band(F.col("value")).alias("band"))


VALUE_GRADE_BAND_SQL = "WITH v AS (" + CAMPAIGN_VALUE_SQL + """)
SELECT file_name, value, greatest(0.0, least(100.0, (value - 300.0) / 350.0 * 100.0)) AS grade,
       CASE WHEN value >= 650 THEN 'blue' WHEN value < 0 THEN 'red' WHEN value < 300 THEN 'orange'
            ELSE 'grey' END AS band
FROM v
"""


def grade_mini_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every valid mini file: tp, fp, value, grade and rank (1 is best)."""
    card = model_scorecard(spark, data_dir).where(F.col("model") != "everyone")
    value = F.round(F.col("value"), 2)
    out = card.select("model", "tp", "fp", value.alias("value"))
    out = out.withColumn("grade", F.round(value_grade(F.col("value")), 1))
    return out.withColumn("rank", F.rank().over(Window.partitionBy().orderBy(F.desc("value"))).cast("int"))


GRADE_MINI_HOLDOUT_SQL = "WITH " + _VALID_MINI_SQL + """
SELECT model, tp, fp, round(value, 2) AS value,
       round(greatest(0.0, least(100.0, (round(value, 2) - 300.0) / 350.0 * 100.0)), 1) AS grade,
       CAST(rank() OVER (ORDER BY round(value, 2) DESC) AS INTEGER) AS rank
FROM scored WHERE model <> 'everyone'
"""


def excluded_mini_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mini files left out of grading, with the reason."""
    truth = _truth(spark, data_dir)
    lines = mini_lines(load(spark, data_dir, "predictions")).withColumn("batch", F.lit("mini"))
    checks = file_checks(lines, truth.select(F.lit("mini").alias("batch"), "holdout_id"))
    reason = F.concat_ws("; ",
                         F.when(F.col("missing") > 0, F.format_string("%d ids missing", "missing")),
                         F.when(F.col("repeated") > 0, F.format_string("%d repeated lines", "repeated")),
                         F.when(F.col("foreign") > 0, F.format_string("%d unknown ids", "foreign")),
                         F.when(F.col("bad_values") > 0, F.format_string("%d unrecognised values", "bad_values")))
    return checks.where(~F.col("valid")).select("file_name", reason.alias("reason"))


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard as text: thousands separators, one-decimal percent, '$-156.92' money."""
    card = model_scorecard(spark, data_dir)
    return card.select(
        "model",
        F.format_number(F.col("calls"), 0).alias("calls_text"),
        F.concat(F.format_number(F.col("precision") * 100, 1), F.lit("%")).alias("precision_text"),
        F.concat(F.lit("$"), F.format_number(F.col("value"), 2)).alias("value_text"))


FORMAT_METRICS_SQL = "WITH " + _VALID_MINI_SQL + """
SELECT model, format('{:,}', calls) AS calls_text, printf('%.1f%%', precision * 100) AS precision_text,
       '$' || format('{:,.2f}', value) AS value_text
FROM scored
"""


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and for everyone: calls, tp, value, value per call, lift and projection."""
    preds = load(spark, data_dir, "predictions")
    card = per_call(scorecard(preds, _truth(spark, data_dir)))
    proj = _projection(card, _large_calls(preds), load(spark, data_dir, "holdout_rows"), DEFAULT_COSTS)
    return proj.select("model", "calls", "tp", "fp", "precision", "value", "value_per_call", "lift",
                       "large_calls", "projected_tp", "projected_fp", "projected_value")


def best_model(report: DataFrame) -> DataFrame:
    """The model with the highest labelled value (ties: smallest name)."""
    m = report.where(F.col("model") != "everyone")
    return m.agg(F.min_by("model", F.struct((-F.col("value")).alias("v"), F.col("model").alias("m")))
                 .alias("best_model"))


CAMPAIGN_REPORT_SQL = "WITH " + _VALID_MINI_SQL + "," + _LARGE_SQL + """,
v AS (SELECT *, coalesce(value / nullif(calls, 0), 0)::DOUBLE AS value_per_call FROM proj)
SELECT model, calls, tp, fp, precision, value, value_per_call,
       round(value_per_call - (SELECT value_per_call FROM v WHERE model = 'everyone'), 2) AS lift,
       large_calls, projected_tp, projected_fp, projected_value
FROM v
"""


def accuracy_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of recognised mini-batch lines each file gets right."""
    counts = call_counts(mini_lines(load(spark, data_dir, "predictions")), _truth(spark, data_dir))
    return counts.select("file_name", "rows", safe_ratio(F.col("correct"), F.col("rows"), None).alias("accuracy"))


ACCURACY_BY_FILE_SQL = """
WITH l AS (
  SELECT p.file_name, a.y,
         CASE WHEN lower(trim(p.predicted)) IN ('1','yes') THEN 1
              WHEN lower(trim(p.predicted)) IN ('0','no') THEN 0 END AS call
  FROM predictions p LEFT JOIN answer_key a USING (holdout_id) WHERE p.file_name LIKE '%-mini.csv')
SELECT file_name, count(*) FILTER (WHERE call IS NOT NULL AND y IS NOT NULL) AS rows,
       (count(*) FILTER (WHERE call = y) / nullif(count(*) FILTER (WHERE call IS NOT NULL AND y IS NOT NULL), 0))::DOUBLE
         AS accuracy
FROM l GROUP BY file_name
"""


def confusion_counts(lines: DataFrame, truth: DataFrame) -> DataFrame:
    """(file, actual, predicted, n) for all four 0/1 pairs, zeros included."""
    j = lines.where(F.col("call").isNotNull()).join(truth, on="holdout_id", how="inner")
    counts = j.groupBy("file_name", F.col("y").alias("actual"), F.col("call").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in (0, 1) for p in (0, 1)])
    grid = lines.select("file_name").distinct().select("file_name", F.inline(pairs))
    return grid.join(counts, on=["file_name", "actual", "predicted"], how="left").select(
        "file_name", F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every (actual, predicted) pair per mini file, zeros included."""
    return confusion_counts(mini_lines(load(spark, data_dir, "predictions")), _truth(spark, data_dir))


CONFUSION_MATRIX_SQL = """
WITH l AS (
  SELECT p.file_name, a.y,
         CASE WHEN lower(trim(p.predicted)) IN ('1','yes') THEN 1
              WHEN lower(trim(p.predicted)) IN ('0','no') THEN 0 END AS call
  FROM predictions p LEFT JOIN answer_key a USING (holdout_id) WHERE p.file_name LIKE '%-mini.csv'),
f AS (SELECT DISTINCT file_name FROM l),
g AS (SELECT file_name, a.actual, b.predicted FROM f, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT g.file_name, g.actual::INTEGER AS actual, g.predicted::INTEGER AS predicted,
       count(l.file_name) AS n
FROM g LEFT JOIN l ON l.file_name = g.file_name AND l.y = g.actual AND l.call = g.predicted
GROUP BY ALL
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, support per class, accuracy, macro and weighted means, per file."""
    cm = confusion_matrix(spark, data_dir)
    wide = cm.groupBy("file_name").agg(*[
        F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(f"n{a}{p}")
        for a in (0, 1) for p in (0, 1)])
    total = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    acc = safe_ratio(F.col("n00") + F.col("n11"), total)
    rows = []
    for k in (0, 1):
        tp = F.col(f"n{k}{k}")
        predicted = F.col(f"n0{k}") + F.col(f"n1{k}")
        actual = F.col(f"n{k}0") + F.col(f"n{k}1")
        p = safe_ratio(tp, predicted)
        r = safe_ratio(tp, actual)
        rows.append((str(k), p, r, safe_ratio(2 * p * r, p + r), actual))
    structs = [F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support")) for name, p, r, f, s in rows]
    (_, p0, r0, f0, s0), (_, p1, r1, f1, s1) = rows

    def w(a, b):
        return safe_ratio(a * s0 + b * s1, total)

    structs.append(F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                            acc.alias("f1"), total.cast("long").alias("support")))
    structs.append(F.struct(F.lit("macro avg").alias("class"), ((p0 + p1) / 2).alias("precision"),
                            ((r0 + r1) / 2).alias("recall"), ((f0 + f1) / 2).alias("f1"),
                            total.cast("long").alias("support")))
    structs.append(F.struct(F.lit("weighted avg").alias("class"), w(p0, p1).alias("precision"),
                            w(r0, r1).alias("recall"), w(f0, f1).alias("f1"),
                            total.cast("long").alias("support")))
    return wide.select("file_name", F.inline(F.array(*structs)))


CLASSIFICATION_REPORT_SQL = "WITH cm AS (" + CONFUSION_MATRIX_SQL + """),
w AS (SELECT file_name,
             sum(CASE WHEN actual = 0 AND predicted = 0 THEN n ELSE 0 END) AS n00,
             sum(CASE WHEN actual = 0 AND predicted = 1 THEN n ELSE 0 END) AS n01,
             sum(CASE WHEN actual = 1 AND predicted = 0 THEN n ELSE 0 END) AS n10,
             sum(CASE WHEN actual = 1 AND predicted = 1 THEN n ELSE 0 END) AS n11
      FROM cm GROUP BY file_name),
k AS (SELECT file_name, '0' AS class, n00 AS tp, n00 + n10 AS pred, n00 + n01 AS act, n00 + n01 + n10 + n11 AS total FROM w
      UNION ALL
      SELECT file_name, '1', n11, n01 + n11, n10 + n11, n00 + n01 + n10 + n11 FROM w),
m AS (SELECT file_name, class, act, total,
             coalesce(tp::DOUBLE / nullif(pred, 0), 0) AS p, coalesce(tp::DOUBLE / nullif(act, 0), 0) AS r FROM k),
m2 AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM m)
SELECT file_name, class, p AS precision, r AS recall, f AS f1, act::BIGINT AS support FROM m2
UNION ALL
SELECT file_name, 'accuracy', a, a, a, t FROM (
  SELECT file_name, coalesce((n00 + n11)::DOUBLE / nullif(n00 + n01 + n10 + n11, 0), 0) AS a,
         (n00 + n01 + n10 + n11)::BIGINT AS t FROM w)
UNION ALL
SELECT file_name, 'macro avg', avg(p), avg(r), avg(f), max(total)::BIGINT FROM m2 GROUP BY file_name
UNION ALL
SELECT file_name, 'weighted avg', coalesce(sum(p * act) / nullif(max(total), 0), 0),
       coalesce(sum(r * act) / nullif(max(total), 0), 0), coalesce(sum(f * act) / nullif(max(total), 0), 0),
       max(total)::BIGINT FROM m2 GROUP BY file_name
"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two files of the same batch disagree, in total and in each direction."""
    lines = prediction_lines(load(spark, data_dir, "predictions")).where(F.col("batch").isNotNull())
    words = call_words(lines, ["file_name", "batch"])
    a, b = (words.select(F.col("file_name").alias(f"file_{x}"), "batch", "word", F.col("seen").alias(f"seen_{x}"),
                         F.col("calls").alias(f"calls_{x}")) for x in "ab")
    pairs = a.join(b, on=["batch", "word"]).where(F.col("file_a") < F.col("file_b"))
    both, calls_a, calls_b = F.col("seen_a").bitwiseAND(F.col("seen_b")), F.col("calls_a"), F.col("calls_b")
    shared = pairs.groupBy("file_a", "file_b").agg(
        bits(both).alias("shared"),
        bits(both.bitwiseAND(calls_a.bitwiseXOR(calls_b))).alias("differ"),
        bits(both.bitwiseAND(calls_a).bitwiseAND(F.bitwise_not(calls_b))).alias("a_only_calls"),
        bits(both.bitwiseAND(calls_b).bitwiseAND(F.bitwise_not(calls_a))).alias("b_only_calls"))
    files = lines.select("file_name", "batch").distinct()
    fp = (files.select(F.col("file_name").alias("file_a"), "batch")
          .join(files.select(F.col("file_name").alias("file_b"), "batch"), on="batch")
          .where(F.col("file_a") < F.col("file_b")).drop("batch"))
    out = fp.join(shared, on=["file_a", "file_b"], how="left")
    return out.select("file_a", "file_b", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                            for c in ("shared", "differ", "a_only_calls", "b_only_calls")])


MODEL_DISAGREEMENT_SQL = """
WITH l AS (
  SELECT file_name, regexp_extract(file_name, '^(.*)-([^-]*)\\.csv$', 2) AS batch, holdout_id,
         arg_min(CASE WHEN lower(trim(predicted)) IN ('1','yes') THEN 1
                      WHEN lower(trim(predicted)) IN ('0','no') THEN 0 END, line_no) AS call
  FROM predictions WHERE regexp_matches(file_name, '^(.*)-([^-]*)\\.csv$') GROUP BY ALL),
f AS (SELECT DISTINCT file_name, batch FROM l),
fp AS (SELECT a.file_name AS file_a, b.file_name AS file_b FROM f a JOIN f b ON a.batch = b.batch
       AND a.file_name < b.file_name),
s AS (
  SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared,
         count(*) FILTER (WHERE a.call <> b.call) AS differ,
         count(*) FILTER (WHERE a.call = 1 AND b.call = 0) AS a_only_calls,
         count(*) FILTER (WHERE a.call = 0 AND b.call = 1) AS b_only_calls
  FROM l a JOIN l b ON a.batch = b.batch AND a.holdout_id = b.holdout_id AND a.file_name < b.file_name
  WHERE a.call IS NOT NULL AND b.call IS NOT NULL GROUP BY ALL)
SELECT fp.file_a, fp.file_b, coalesce(shared, 0) AS shared, coalesce(differ, 0) AS differ,
       coalesce(a_only_calls, 0) AS a_only_calls, coalesce(b_only_calls, 0) AS b_only_calls
FROM fp LEFT JOIN s USING (file_a, file_b)
"""


def value_difference_range(spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Whether one model earns more than another or was lucky with the contacts tested.

    For every two models, and for calling everyone: the difference in value over the contacts that
    both answer, and the range that 95% of equally many contacts drawn at random from them give.
    """
    truth = _truth(spark, data_dir).withColumnRenamed("y", "call")
    answers = id_words(truth).select("word", F.col("seen").alias("known"), F.col("calls").alias("yes"))
    models = call_words(mini_lines(load(spark, data_dir, "predictions")), ["model"])
    everyone = answers.select(F.lit("everyone").alias("model"), "word", F.col("known").alias("seen"), F.col("known").alias("calls"))
    words = models.union(everyone)
    a, b = (words.select(F.col("model").alias(f"model_{x}"), "word", F.col("seen").alias(f"seen_{x}"),
                         F.col("calls").alias(f"calls_{x}")) for x in "ab")
    pairs = a.join(b, "word").where(F.col("model_a") < F.col("model_b")).join(answers, "word")
    both = F.col("seen_a").bitwiseAND(F.col("seen_b")).bitwiseAND(F.col("known"))
    only_a = both.bitwiseAND(F.col("calls_a")).bitwiseAND(F.bitwise_not("calls_b"))
    only_b = both.bitwiseAND(F.col("calls_b")).bitwiseAND(F.bitwise_not("calls_a"))
    yes, no = F.col("yes"), F.bitwise_not("yes")
    counts = pairs.groupBy("model_a", "model_b").agg(
        bits(both).alias("contacts"),
        bits(only_a.bitwiseAND(yes)).alias("won_a"), bits(only_b.bitwiseAND(yes)).alias("won_b"),
        bits(only_a.bitwiseAND(no)).alias("lost_a"), bits(only_b.bitwiseAND(no)).alias("lost_b")).where("contacts > 0")
    hit, miss = float(costs.benefit - costs.call_cost), float(costs.call_cost)
    kinds = [F.col(name) for name in ("won_a", "won_b", "lost_a", "lost_b")]
    drawn = resampled_range(F.col("contacts"), kinds, [hit, -hit, -miss, miss])
    difference = value_of(F.col("won_a") - F.col("won_b"),
                          F.col("won_a") + F.col("lost_a") - F.col("won_b") - F.col("lost_b"), costs)
    return counts.withColumn("r", drawn).select(
        "model_a", "model_b", "contacts", F.round(difference, 2).alias("difference"),
        F.round("r.lower", 2).alias("lower"), F.round("r.upper", 2).alias("upper"),
        ((F.col("r.lower") > 0) | (F.col("r.upper") < 0)).alias("clear"))

THRESHOLDS = [round(0.50 + i / 100, 2) for i in range(21)]


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=THRESHOLDS) -> DataFrame:
    """Calls, tp, fp and value at each cutoff of every scored mini file.

    Each line is counted once into the bucket of thresholds it clears; a running
    sum over the (file x threshold) grid then gives every cutoff at once.
    """
    thresholds = sorted(thresholds)
    lines = mini_lines(load(spark, data_dir, "predictions")).where(F.col("score").isNotNull())
    first = lines.groupBy("file_name", "holdout_id").agg(F.min_by("score", "line_no").alias("score"))
    j = first.join(_truth(spark, data_dir), on="holdout_id", how="inner")
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    cleared = F.size(F.filter(arr, lambda t: t <= F.col("score")))
    per = j.groupBy("file_name", cleared.alias("cleared")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("n1"),
        F.count_if(F.col("y") == 0).alias("n0"))
    grid = per.select("file_name").distinct().select(
        "file_name", F.posexplode(arr).alias("idx", "threshold"))
    grid = grid.withColumn("cleared", F.col("idx") + 1)
    g = grid.join(per, on=["file_name", "cleared"], how="left").fillna(0, ["n", "n1", "n0"])
    down = Window.partitionBy("file_name").orderBy(F.desc("cleared")).rowsBetween(Window.unboundedPreceding, 0)
    g = g.select("file_name", "threshold", F.sum("n").over(down).alias("calls"),
                 F.sum("n1").over(down).alias("tp"), F.sum("n0").over(down).alias("fp"))
    return g.select("file_name", "threshold", F.col("calls").cast("long"), F.col("tp").cast("long"),
                    F.col("fp").cast("long"), value_of(F.col("tp"), F.col("calls")).alias("value"))


THRESHOLD_SWEEP_SQL = """
WITH l AS (SELECT file_name, holdout_id, arg_min(score, line_no) AS score FROM predictions
           WHERE file_name LIKE '%-mini.csv' AND score IS NOT NULL GROUP BY ALL),
j AS (SELECT l.*, a.y FROM l JOIN answer_key a USING (holdout_id)),
t AS (SELECT round(0.5 + i / 100.0, 2)::DOUBLE AS threshold FROM range(21) r(i)),
f AS (SELECT DISTINCT file_name FROM j)
SELECT f.file_name, t.threshold,
       count(j.holdout_id) AS calls, count(j.holdout_id) FILTER (WHERE j.y = 1) AS tp,
       count(j.holdout_id) FILTER (WHERE j.y = 0) AS fp,
       CAST(count(j.holdout_id) FILTER (WHERE j.y = 1) * 44.64 - count(j.holdout_id) * 5.50 AS DOUBLE) AS value
FROM f CROSS JOIN t LEFT JOIN j ON j.file_name = f.file_name AND j.score >= t.threshold
GROUP BY ALL
"""


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.61) -> DataFrame:
    """Each scored line as a 0/1 call at probability ``threshold`` or more (inclusive)."""
    p = load(spark, data_dir, "predictions").where(F.col("score").isNotNull())
    return p.select("file_name", "line_no", "holdout_id",
                    (F.col("score") >= F.lit(threshold)).cast("int").alias("called"))


APPLY_THRESHOLD_SQL = """
SELECT file_name, line_no, holdout_id, (score >= 0.61)::INTEGER AS called
FROM predictions WHERE score IS NOT NULL
"""


def parse_model_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model key, batch and display name of each prediction file."""
    from callwise.functions.text import model_display
    from callwise.operators.scoring import file_name_parts
    files = load(spark, data_dir, "predictions").select("file_name").distinct()
    lines = file_name_parts(files)
    return lines.select("file_name", "model_key", "batch", model_display(F.col("model_key")).alias("display"))


PARSE_MODEL_NAME_SQL = """
WITH f AS (SELECT DISTINCT file_name FROM predictions),
k AS (SELECT file_name,
             CASE WHEN regexp_matches(file_name, '^(.*)-([^-]*)\\.csv$')
                  THEN regexp_extract(file_name, '^(.*)-([^-]*)\\.csv$', 1) END AS model_key,
             CASE WHEN regexp_matches(file_name, '^(.*)-([^-]*)\\.csv$')
                  THEN regexp_extract(file_name, '^(.*)-([^-]*)\\.csv$', 2) END AS batch FROM f),
p AS (SELECT *, CASE WHEN starts_with(model_key, 'model_') THEN substr(model_key, 7) END AS rest FROM k),
s AS (SELECT *, CASE WHEN rest IS NOT NULL AND length(rest) - length(replace(rest, '_', '')) >= 2 THEN [
        split_part(rest, '_', 1), split_part(rest, '_', 2),
        substr(rest, length(split_part(rest, '_', 1)) + length(split_part(rest, '_', 2)) + 3)] END AS parts FROM p)
SELECT file_name, model_key, batch,
       CASE WHEN parts IS NOT NULL THEN parts[1] || ' ' || parts[2] || ' (' || parts[3] || ')'
            ELSE model_key END AS display
FROM s
"""


def match_model_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each model's mini and large files; unmatched keys show a null partner."""
    files = load(spark, data_dir, "predictions").select("file_name").distinct()
    mini = F.col("file_name").endswith("-mini.csv")
    large = F.col("file_name").endswith("-large.csv")
    keyed = files.where(mini | large).withColumn(
        "model_key", F.when(mini, F.expr("substring(file_name, 1, length(file_name) - 9)"))
        .otherwise(F.expr("substring(file_name, 1, length(file_name) - 10)")))
    out = keyed.groupBy("model_key").agg(
        F.max(F.when(mini, F.col("file_name"))).alias("mini_file"),
        F.max(F.when(large, F.col("file_name"))).alias("large_file"))
    return out.withColumn("matched", F.col("mini_file").isNotNull() & F.col("large_file").isNotNull())


MATCH_MODEL_BATCHES_SQL = """
WITH f AS (SELECT DISTINCT file_name FROM predictions
           WHERE file_name LIKE '%-mini.csv' OR file_name LIKE '%-large.csv'),
k AS (SELECT file_name, CASE WHEN file_name LIKE '%-mini.csv' THEN substr(file_name, 1, length(file_name) - 9)
                             ELSE substr(file_name, 1, length(file_name) - 10) END AS model_key FROM f)
SELECT model_key, max(file_name) FILTER (WHERE file_name LIKE '%-mini.csv') AS mini_file,
       max(file_name) FILTER (WHERE file_name LIKE '%-large.csv') AS large_file,
       (max(file_name) FILTER (WHERE file_name LIKE '%-mini.csv') IS NOT NULL
        AND max(file_name) FILTER (WHERE file_name LIKE '%-large.csv') IS NOT NULL) AS matched
FROM k GROUP BY model_key
"""


def validate_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every file against its batch: counts, missing, repeated, foreign, bad values."""
    lines = prediction_lines(load(spark, data_dir, "predictions"))
    expected = load(spark, data_dir, "holdout_rows").select("batch", "holdout_id")
    checks = file_checks(lines, expected)
    return checks.select("file_name", "batch", "expected", F.col("lines").cast("long"), "missing",
                         F.col("repeated").cast("long"), F.col("foreign").cast("long"),
                         F.col("bad_values").cast("long"), "valid")


VALIDATE_PREDICTION_FILES_SQL = """
WITH l AS (
  SELECT file_name, regexp_extract(file_name, '^(.*)-([^-]*)\\.csv$', 2) AS batch0, holdout_id,
         CASE WHEN lower(trim(predicted)) IN ('1','yes','0','no') THEN 0 ELSE 1 END AS bad
  FROM predictions),
l2 AS (SELECT *, CASE WHEN regexp_matches(file_name, '^(.*)-([^-]*)\\.csv$') THEN batch0 END AS batch FROM l),
per_id AS (SELECT file_name, batch, holdout_id, count(*) AS n, sum(bad) AS bad FROM l2 GROUP BY ALL),
t AS (SELECT p.*, h.holdout_id IS NOT NULL AS inb FROM per_id p
      LEFT JOIN holdout_rows h ON h.batch = p.batch AND h.holdout_id = p.holdout_id),
e AS (SELECT batch, count(*) AS expected FROM holdout_rows GROUP BY batch),
pf AS (SELECT file_name, batch, sum(n) AS lines, count(*) FILTER (WHERE inb) AS covered,
              sum(n - 1) AS repeated, sum(CASE WHEN inb THEN 0 ELSE n END) AS foreign_, sum(bad) AS bad_values
       FROM t GROUP BY ALL)
SELECT file_name, batch, coalesce(e.expected, 0) AS expected, lines::BIGINT AS lines,
       (coalesce(e.expected, 0) - covered) AS missing, repeated::BIGINT AS repeated,
       foreign_::BIGINT AS foreign, bad_values::BIGINT AS bad_values,
       (coalesce(e.expected, 0) - covered) = 0 AND repeated = 0 AND foreign_ = 0 AND bad_values = 0 AS valid
FROM pf LEFT JOIN e USING (batch)
"""


def call_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored contact of each prediction file, likeliest customer first.

    A contact on several lines counts once, with its highest score; of equal scores the
    smaller id comes first. ``share`` is how far down the list a position is.
    """
    scored = load(spark, data_dir, "predictions").where("score is not null").groupBy("file_name", "holdout_id").agg(F.max("score").alias("score"))
    placed = frames.ranked(scored, [F.desc("score"), F.asc("holdout_id")], by="file_name")
    return placed.select("file_name", "position", "holdout_id", "score", (F.col("position") / F.col("positions")).alias("share"))


CALL_ORDER_SQL = """
WITH s AS (SELECT file_name, holdout_id, max(score) AS score FROM predictions WHERE score IS NOT NULL GROUP BY ALL)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, holdout_id) AS position, holdout_id, score,
       row_number() OVER (PARTITION BY file_name ORDER BY score DESC, holdout_id) / count(*) OVER (PARTITION BY file_name) AS share
FROM s
"""
