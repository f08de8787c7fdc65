"""Jobs over the call-record feed: cleaning, profiling, segments, encodings, splits.

The feed resends some rows as exact copies and carries messy labels. Every job
that counts contacts starts from :func:`distinct_contacts` (one row per
``contact_id``) and, when it needs the outcome, :func:`labelled_contacts`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwise.core import c, safe_ratio, yes_no_label
from callwise.functions import text
from callwise.operators import daily, encode, profile, sampling
from callwise.session import work_path
from callwise.sources import SCHEMAS, load
from callwise.sources.tables import NUMERIC_FEATURES, SEGMENT_FEATURES, TEXT_FEATURES

# ---------------------------------------------------------------- cleaning


def distinct_contacts(prospects: DataFrame) -> DataFrame:
    """One row per contact: resent copies are exact copies, so any one is kept.

    Copies are rare. Rows are dealt by contact first, so that they are sorted once, in small
    parts, and not also before the shuffle, where whole input files would spill.
    """
    return prospects.repartition("contact_id").dropDuplicates(["contact_id"])


def with_label(prospects: DataFrame) -> DataFrame:
    """Replace ``y`` by ``label`` (1 yes, 0 no, null otherwise) in the column order."""
    cols = [yes_no_label(F.col("y")).alias("label") if n == "y" else c(n) for n in prospects.columns]
    return prospects.select(*cols)


def labelled_contacts(prospects: DataFrame) -> DataFrame:
    """Distinct contacts with a recognised yes/no label, ``y`` replaced by ``label``."""
    return with_label(distinct_contacts(prospects)).where(F.col("label").isNotNull())


def quarantined_contacts(prospects: DataFrame) -> DataFrame:
    """Distinct contacts whose label is not recognised, with their raw ``y``."""
    d = distinct_contacts(prospects)
    return d.where(yes_no_label(F.col("y")).isNull())


def ingest(prospects: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the clean labelled table and the quarantine table under ``out_dir``."""
    paths = {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine"}
    # Copies of a contact have the same label, so each row is shuffled for one of the tables only.
    known = yes_no_label(F.col("y")).isNotNull()
    labelled_contacts(prospects.where(known)).write.mode("errorifexists").parquet(paths["clean"])
    quarantined_contacts(prospects.where(~known)).write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def ingest_call_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed into a clean labelled table (one row per contact) plus a quarantine."""
    out_dir = out_dir or work_path(spark, "ingest")
    paths = ingest(load(spark, data_dir, "prospects"), out_dir)
    return spark.read.parquet(paths["clean"])


INGEST_CALL_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT ON (contact_id) * FROM prospects)
SELECT contact_id, branch_code, age, job, marital, education, credit_default, housing, loan, contact, month,
       day_of_week, campaign, pdays, previous, poutcome, emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m,
       nr_employed, CASE lower(trim(y)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END::INTEGER AS label, loaded_at, remarks
FROM d WHERE lower(trim(y)) IN ('yes', 'no')
"""

_LABELLED_SQL = """
d AS (SELECT DISTINCT ON (contact_id) * FROM prospects),
lab AS (SELECT *, CASE lower(trim(y)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END::INTEGER AS label FROM d
        WHERE lower(trim(y)) IN ('yes', 'no'))
"""

# ---------------------------------------------------------------- segments


def segment_table(labelled: DataFrame, features=SEGMENT_FEATURES) -> DataFrame:
    """(feature, value, n, yes) for every observed value of each feature, null included."""
    long = labelled.select("label", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), c(f).cast("string").alias("value")) for f in features])))
    return long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("yes"))


def segment_rates(spark: SparkSession, data_dir: str, min_n: int = 30) -> DataFrame:
    """Conversion rate and size of every feature value; groups under ``min_n`` left out."""
    seg = segment_table(labelled_contacts(load(spark, data_dir, "prospects")))
    return seg.where(F.col("n") >= min_n).select(
        "feature", "value", "n", (F.col("yes") / F.col("n")).alias("rate"))


SEGMENT_RATES_SQL = "WITH " + _LABELLED_SQL + """,
long AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS value, label FROM lab" for f in SEGMENT_FEATURES) + """)
SELECT feature, value, count(*) AS n, avg(label)::DOUBLE AS rate FROM long GROUP BY ALL HAVING count(*) >= 30
"""


def extreme_segments(seg: DataFrame, k: int = 3, min_n: int = 30) -> DataFrame:
    """Top and bottom ``k`` segments by rate across all features, with the overall rate.

    ``seg`` is :func:`segment_table` output. Each side is an ``orderBy().limit``
    (a per-partition top-k then a merge), so the result has at most ``2k`` rows.
    """
    feat = Window.partitionBy("feature")
    seg = seg.withColumn("overall_rate", F.sum("yes").over(feat) / F.sum("n").over(feat))
    seg = seg.where(F.col("n") >= min_n).withColumn("rate", F.col("yes") / F.col("n"))
    top = seg.orderBy(F.desc("rate"), F.desc("n"), "feature", F.asc_nulls_first("value")).limit(k)
    bottom = seg.orderBy(F.asc("rate"), F.desc("n"), "feature", F.asc_nulls_first("value")).limit(k)
    rank_top = Window.orderBy(F.desc("rate"), F.desc("n"), "feature", F.asc_nulls_first("value"))
    rank_bottom = Window.orderBy(F.asc("rate"), F.desc("n"), "feature", F.asc_nulls_first("value"))
    t = top.withColumn("side", F.lit("top")).withColumn("rank", F.row_number().over(rank_top))
    b = bottom.withColumn("side", F.lit("bottom")).withColumn("rank", F.row_number().over(rank_bottom))
    return t.unionByName(b).select("side", F.col("rank").cast("int"), "feature", "value", "n", "rate",
                                   "overall_rate")


def best_worst_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest- and three lowest-converting segments across all features."""
    return extreme_segments(segment_table(labelled_contacts(load(spark, data_dir, "prospects"))))


BEST_WORST_SEGMENTS_SQL = "WITH " + _LABELLED_SQL + """,
long AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS value, label FROM lab" for f in SEGMENT_FEATURES) + """),
s AS (SELECT feature, value, count(*) AS n, avg(label)::DOUBLE AS rate FROM long GROUP BY ALL HAVING count(*) >= 30),
o AS (SELECT avg(label)::DOUBLE AS overall_rate FROM lab),
r AS (SELECT *, row_number() OVER (ORDER BY rate DESC, n DESC, feature, value NULLS FIRST) AS rt,
                row_number() OVER (ORDER BY rate ASC, n DESC, feature, value NULLS FIRST) AS rb FROM s)
SELECT 'top' AS side, rt::INTEGER AS rank, feature, value, n, rate, overall_rate FROM r, o WHERE rt <= 3
UNION ALL
SELECT 'bottom', rb::INTEGER, feature, value, n, rate, overall_rate FROM r, o WHERE rb <= 3
"""


def call_list_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extreme segment's share of the mini batch and of each model's call list.

    The extreme segments are at most six rows by construction; they are brought
    to the driver and applied as literals, so no join against them is needed.
    """
    from callwise.plans.campaign import _truth, _valid_mini
    from callwise.operators.scoring import mini_lines
    segs = [(r["side"], r["feature"], r["value"])
            for r in best_worst_segments(spark, data_dir).select("side", "feature", "value").collect()]
    seg_array = F.array(*[F.struct(F.lit(sd).alias("side"), F.lit(f).alias("feature"),
                                   F.lit(v).cast("string").alias("value")) for sd, f, v in segs]) if segs else \
        F.array().cast("array<struct<side:string,feature:string,value:string>>")
    holdout = load(spark, data_dir, "holdout_rows").where(F.col("batch") == "mini")
    n_mini = holdout.count()

    def in_segment(row_feature_value):
        conds = [(F.lit(f) == F.col("feature")) & F.col("value").eqNullSafe(F.lit(v)) for _, f, v in segs]
        out = F.lit(False)
        for cnd in conds:
            out = out | cnd
        return out

    member = holdout.select("holdout_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), c(f).cast("string").alias("value")) for f in SEGMENT_FEATURES])))
    member = member.where(in_segment(None))
    everyone = member.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_seg"))
    lines = mini_lines(load(spark, data_dir, "predictions"))
    valid = lines.join(_valid_mini(lines, _truth(spark, data_dir)), on="file_name", how="left_semi")
    called = valid.where(F.col("call") == 1).select("model", "holdout_id").distinct()
    list_size = valid.groupBy("model").agg(F.count_if(F.col("call") == 1).alias("n_list"))
    in_list = called.join(member, on="holdout_id").groupBy("model", "feature", "value").agg(
        F.count(F.lit(1)).alias("n_in"))
    grid = list_size.select("model", "n_list", F.inline(seg_array))
    keys = ["feature", "value"]
    out = (grid.join(in_list, on=[grid.model == in_list.model, grid.feature == in_list.feature,
                                  grid.value.eqNullSafe(in_list.value)], how="left")
           .select(grid.model, grid.side, grid.feature, grid.value, grid.n_list,
                   F.coalesce(in_list.n_in, F.lit(0)).alias("n_in")))
    out = (out.join(everyone, on=[out.feature == everyone.feature, out.value.eqNullSafe(everyone.value)],
                    how="left")
           .select(*[out[k] for k in ["model", "side", *keys, "n_list", "n_in"]],
                   F.coalesce(everyone.n_seg, F.lit(0)).alias("n_seg")))
    everyone_pct = safe_ratio(100.0 * F.col("n_seg"), F.lit(n_mini))
    list_pct = safe_ratio(100.0 * F.col("n_in"), F.col("n_list"))
    shift = list_pct - everyone_pct
    fav = F.when(F.col("side") == "top", shift > 0).otherwise(shift < 0)
    return out.select("model", "side", "feature", "value", everyone_pct.alias("everyone_pct"),
                      list_pct.alias("list_pct"), shift.alias("shift"), fav.alias("favourable"))


def _call_list_mix_sql() -> str:
    from callwise.plans.campaign import _VALID_MINI_SQL
    seg_long = " UNION ALL ".join(f"SELECT '{f}' AS feature, {f} AS value, label FROM lab" for f in SEGMENT_FEATURES)
    mini_long = " UNION ALL ".join(
        f"SELECT holdout_id, '{f}' AS feature, {f}::VARCHAR AS value FROM mini" for f in SEGMENT_FEATURES)
    return "WITH " + _VALID_MINI_SQL + "," + _LABELLED_SQL + f""",
long AS ({seg_long}),
s AS (SELECT feature, value, count(*) AS n, avg(label)::DOUBLE AS rate FROM long GROUP BY ALL HAVING count(*) >= 30),
r AS (SELECT *, row_number() OVER (ORDER BY rate DESC, n DESC, feature, value NULLS FIRST) AS rt,
                row_number() OVER (ORDER BY rate ASC, n DESC, feature, value NULLS FIRST) AS rb FROM s),
seg AS (SELECT 'top' AS side, feature, value FROM r WHERE rt <= 3
        UNION ALL SELECT 'bottom', feature, value FROM r WHERE rb <= 3),
mini AS (SELECT * FROM holdout_rows WHERE batch = 'mini'),
mlong AS ({mini_long}),
everyone AS (SELECT s.feature, s.value, count(m.holdout_id) AS n_seg
             FROM (SELECT DISTINCT feature, value FROM seg) s
             LEFT JOIN mlong m ON m.feature = s.feature AND m.value IS NOT DISTINCT FROM s.value GROUP BY ALL),
vl AS (SELECT l.model, l.holdout_id, l.call FROM lines l JOIN valid USING (file_name)),
lists AS (SELECT model, count(*) FILTER (WHERE call = 1) AS n_list FROM vl GROUP BY model),
inl AS (SELECT v.model, m.feature, m.value, count(*) AS n_in
        FROM (SELECT DISTINCT model, holdout_id FROM vl WHERE call = 1) v JOIN mlong m USING (holdout_id) GROUP BY ALL),
pct AS (
  SELECT g.model, s.side, s.feature, s.value,
         coalesce((100.0 * e.n_seg)::DOUBLE / nullif((SELECT count(*) FROM mini), 0), 0) AS everyone_pct,
         coalesce((100.0 * coalesce(i.n_in, 0))::DOUBLE / nullif(g.n_list, 0), 0) AS list_pct
  FROM lists g CROSS JOIN seg s
  LEFT JOIN inl i ON i.model = g.model AND i.feature = s.feature AND i.value IS NOT DISTINCT FROM s.value
  LEFT JOIN everyone e ON e.feature = s.feature AND e.value IS NOT DISTINCT FROM s.value)
SELECT model, side, feature, value, everyone_pct, list_pct, list_pct - everyone_pct AS shift,
       CASE WHEN side = 'top' THEN list_pct - everyone_pct > 0 ELSE list_pct - everyone_pct < 0 END AS favourable
FROM pct
"""


CALL_LIST_MIX_SQL = _call_list_mix_sql()


# ---------------------------------------------------------------- profiling


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column types of the call-record table."""
    df = load(spark, data_dir, "prospects")
    fields = df.schema.fields
    info = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                              F.lit(f.dataType.simpleString().lower()).alias("type"))
                     for i, f in enumerate(fields)])
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    return rows.select(F.inline(info), "rows", F.lit(len(fields)).alias("columns_total"))


TABLE_SHAPE_SQL = """
SELECT c.position::INTEGER AS position, c.column, c.type, (SELECT count(*) FROM prospects) AS rows,
       24::INTEGER AS columns_total
FROM (VALUES """ + ", ".join(
    f"({i + 1}, '{f.name}', '{f.dataType.simpleString()}')"
    for i, f in enumerate(SCHEMAS["prospects"].fields)) + """) c(position, "column", type)
"""


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: count, nulls, mean, std, min, exact quartiles, max."""
    return profile.describe_columns(load(spark, data_dir, "prospects"), NUMERIC_FEATURES)


DESCRIBE_TABLE_SQL = " UNION ALL ".join(f"""
SELECT '{n}' AS "column", count({n}) AS count, count(*) - count({n}) AS nulls, avg({n})::DOUBLE AS mean,
       stddev_samp({n})::DOUBLE AS std, min({n})::DOUBLE AS min,
       list_sort(list({n}::DOUBLE))[round_even(0.25 * (count({n}) - 1), 0)::BIGINT + 1] AS q25,
       list_sort(list({n}::DOUBLE))[round_even(0.5 * (count({n}) - 1), 0)::BIGINT + 1] AS q50,
       list_sort(list({n}::DOUBLE))[round_even(0.75 * (count({n}) - 1), 0)::BIGINT + 1] AS q75,
       max({n})::DOUBLE AS max
FROM prospects""" for n in NUMERIC_FEATURES)


def rolling_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of every numeric column over the last 30 days, for each day on which contacts were loaded."""
    contacts = load(spark, data_dir, "prospects").select("contact_id", "loaded_at", *NUMERIC_FEATURES).distinct()
    store = work_path(spark, "daily-summaries")
    daily.add_days(contacts, F.to_date("loaded_at"), NUMERIC_FEATURES, store)
    return daily.rolling_quartiles(spark, store)


def approx_describe(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    """As describe_table, with quartiles from ``percentile_approx`` within ``rank_error``."""
    return profile.describe_columns(load(spark, data_dir, "prospects"), NUMERIC_FEATURES,
                                    approx_error=rank_error / 4)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records per job, null kept as its own group."""
    return load(spark, data_dir, "prospects").groupBy("job").agg(F.count(F.lit(1)).alias("n"))


VALUE_COUNTS_SQL = "SELECT job, count(*) AS n FROM prospects GROUP BY job"

EDUCATION_LEVELS = ["illiterate", "basic.4y", "basic.6y", "basic.9y", "high.school",
                    "professional.course", "university.degree", "unknown"]


def order_by_levels(spark: SparkSession, data_dir: str, levels=EDUCATION_LEVELS) -> DataFrame:
    """Call records per education level, ranked by the given level order, others after."""
    counts = load(spark, data_dir, "prospects").groupBy("education").agg(F.count(F.lit(1)).alias("n"))
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col("education"))
    listed = F.coalesce(pos > 0, F.lit(False))
    other = F.row_number().over(Window.partitionBy(listed).orderBy(F.asc_nulls_last("education")))
    return counts.select("education", "n", F.when(listed, pos).otherwise(len(levels) + other).cast("int").alias("rank"))


ORDER_BY_LEVELS_SQL = """
WITH c AS (SELECT education, count(*) AS n FROM prospects GROUP BY education)
SELECT education, n, (CASE WHEN place > 0 THEN place
  ELSE 8 + row_number() OVER (PARTITION BY place > 0 ORDER BY education NULLS LAST) END)::INTEGER AS rank
FROM (SELECT *, coalesce(list_position(
  ['illiterate','basic.4y','basic.6y','basic.9y','high.school','professional.course','university.degree','unknown'],
  education), 0) AS place FROM c)
"""


def sentinel_flag(spark: SparkSession, data_dir: str, sentinel: int = 999) -> DataFrame:
    """Replace the never-contacted sentinel in pdays by a 0/1 flag, per contact."""
    d = distinct_contacts(load(spark, data_dir, "prospects"))
    flag = F.coalesce((F.col("pdays") == sentinel).cast("int"), F.lit(0))
    return d.select("contact_id", flag.alias("never_contacted"), "previous", "campaign")


SENTINEL_FLAG_SQL = """
SELECT DISTINCT ON (contact_id) contact_id, coalesce((pdays = 999)::INTEGER, 0) AS never_contacted, previous, campaign
FROM prospects
"""

def friendly_label(spark: SparkSession, data_dir: str, labels: Mapping[tuple[str, str], str] | None = None) -> DataFrame:
    """Readable labels for every segment, falling back to 'feature: value'.

    ``labels`` maps (feature, value) to a label. By default it names the segments of
    contacts whose value isn't known.
    """
    if labels is None:
        labels = {(f, "unknown"): f"{f.replace('_', ' ')} not known" for f in SEGMENT_FEATURES}
    seg = segment_rates(spark, data_dir)
    return seg.select("feature", "value", text.friendly_label(F.col("feature"), F.col("value"), labels).alias("label"),
                      "n", "rate")


# ---------------------------------------------------------------- encodings and splits


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights ``total / (2 n)`` of the labelled contacts."""
    lab = labelled_contacts(load(spark, data_dir, "prospects"))
    counts = lab.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.col("label").cast("int"), "n", (total / (2 * F.col("n"))).alias("weight"))


CLASS_WEIGHTS_SQL = "WITH " + _LABELLED_SQL + """
SELECT label, count(*) AS n, (sum(count(*)) OVER () / (2 * count(*)))::DOUBLE AS weight FROM lab GROUP BY label
"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code each job level by its position among the sorted levels, and decode back."""
    d = distinct_contacts(load(spark, data_dir, "prospects"))
    levels = encode.fit_levels(d, ["job"])["job"]
    code = encode.label_code(F.col("job"), levels)
    return d.select("contact_id", "job", code.alias("code"))


LABEL_ENCODE_SQL = """
WITH d AS (SELECT DISTINCT ON (contact_id) contact_id, job FROM prospects),
l AS (SELECT job, (row_number() OVER (ORDER BY job COLLATE "C") - 1)::INTEGER AS code
      FROM (SELECT DISTINCT job FROM d WHERE job IS NOT NULL))
SELECT d.contact_id, d.job, l.code FROM d LEFT JOIN l USING (job)
"""


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text feature as 0/1 indicator columns, sorted levels with the first dropped."""
    prospects = load(spark, data_dir, "prospects")
    levels = encode.fit_levels(prospects, SEGMENT_FEATURES)
    # Level numbers are shuffled in place of texts; resent copies add no level.
    codes = distinct_contacts(prospects.select("contact_id", *[encode.label_code(c(f), levels[f]).alias(f) for f in SEGMENT_FEATURES]))
    return codes.select("contact_id", *[F.coalesce((F.col(f) == i).cast("int"), F.lit(0)).alias(f"{f}_{level}")
                                        for f in SEGMENT_FEATURES for i, level in enumerate(levels[f]) if i])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout numerics standardised by the labelled contacts' mean and population std."""
    lab = labelled_contacts(load(spark, data_dir, "prospects"))
    scaler = encode.Scaler.fit(lab, NUMERIC_FEATURES)
    h = load(spark, data_dir, "holdout_rows")
    return h.select("holdout_id", *[scaler.column(n).alias(f"z_{n}") for n in NUMERIC_FEATURES])


STANDARD_SCALE_SQL = "WITH " + _LABELLED_SQL + """,
m AS (SELECT """ + ", ".join(
    f"avg({n}) AS m_{n}, coalesce(nullif(stddev_pop({n}), 0), 1) AS s_{n}" for n in NUMERIC_FEATURES) + """ FROM lab)
SELECT holdout_id, """ + ", ".join(f"(({n} - m_{n}) / s_{n})::DOUBLE AS z_{n}" for n in NUMERIC_FEATURES) + """
FROM holdout_rows, m
"""


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed=42) -> DataFrame:
    """Seeded unstratified split of labelled contacts with exactly ceil(0.2 n) test rows."""
    lab = labelled_contacts(load(spark, data_dir, "prospects")).select("contact_id")
    return sampling.train_test_split(lab, "contact_id", test_size, seed).select("contact_id", "split")


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 8000, seed=12345) -> DataFrame:
    """Exactly n labelled contacts keeping class proportions."""
    lab = labelled_contacts(load(spark, data_dir, "prospects")).select("contact_id", "label")
    return sampling.stratified_sample(lab, "contact_id", "label", n, seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed=2024) -> DataFrame:
    """Labelled contacts in k class-balanced folds."""
    lab = labelled_contacts(load(spark, data_dir, "prospects")).select("contact_id", "label")
    return sampling.stratified_folds(lab, "contact_id", "label", k, seed).select("contact_id", "label", "fold")


def expected_test_rows(n: int, test_size: float = 0.2) -> int:
    return math.ceil(n * test_size)

# ---------------------------------------------------------------- distributions


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of every numeric column, with as many bins as its size and spread call for.

    The number of bins is the larger of Sturges' and the Freedman-Diaconis rule, at most
    one per whole number of an integer column. Empty bins are listed too.
    """
    prospects = load(spark, data_dir, "prospects")
    whole = [n for n, kind in prospects.dtypes if kind == "bigint"]
    values = profile.unpivot_numeric(prospects, NUMERIC_FEATURES).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n"))
    spread = values.groupBy("column").agg(F.sum("n").alias("rows"), F.min("value").alias("low"), F.max("value").alias("high"))
    quartiles = profile.quantiles(profile.unpivot_numeric(prospects, NUMERIC_FEATURES), ["column"], {"q25": 0.25, "q75": 0.75}).drop("n")
    stats = spread.join(quartiles, "column").withColumn("range", F.col("high") - F.col("low"))
    rounding = 1e-9
    by_size = F.log2("rows") + 1
    by_spread = F.try_divide(F.col("range") * F.pow("rows", F.lit(1 / 3)), 2 * (F.col("q75") - F.col("q25")))
    bins = F.ceil(F.greatest(by_size, by_spread) - rounding)
    bins = F.when(F.col("range") == 0, 1).when(F.col("column").isin(whole), F.least(bins, F.col("range").cast("long"))).otherwise(bins)
    stats = stats.select("column", "low", "high", "range", bins.cast("int").alias("bins"))
    at = F.floor(F.try_divide(F.col("value") - F.col("low"), F.col("range")) * F.col("bins") + F.col("bins") * rounding) + 1
    counts = values.join(stats, "column").groupBy("column", F.coalesce(F.least(at, "bins"), F.lit(1)).cast("int").alias("bin")).agg(F.sum("n").alias("n"))
    edges = stats.select("*", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))

    def edge(k):
        return F.when(k == F.col("bins"), F.col("high")).otherwise(F.col("low") + F.col("range") * k / F.col("bins"))

    return edges.join(counts, ["column", "bin"], "left").select(
        "column", "bin", (F.col("low") + F.col("range") * (F.col("bin") - 1) / F.col("bins")).alias("lower"), edge(F.col("bin")).alias("upper"), F.coalesce("n", F.lit(0)).alias("n"))


def holdout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch to be scored and feature: how far its values lie from those trained on.

    ``distance`` is the total variation distance for text and the Kolmogorov-Smirnov
    distance for numbers; ``unseen`` rows hold a value, or lie outside the range, of training.
    """
    features = [n for n in NUMERIC_FEATURES + SEGMENT_FEATURES if n != "month"]

    def counted(df: DataFrame, *by: str) -> DataFrame:
        cells = [F.struct(F.lit(n).alias("feature"), (F.lit(None) if n in NUMERIC_FEATURES else c(n)).cast("string").alias("text"),
                          (c(n) if n in NUMERIC_FEATURES else F.lit(None)).cast("double").alias("number")) for n in features]
        return df.select(*by, F.inline(F.array(*cells))).groupBy(*by, "feature", "text", "number").agg(F.count("*").alias("n"))

    value = ["feature", "text", "number"]
    filled = F.coalesce("text", F.col("number").cast("string")).isNotNull()
    trained = counted(labelled_contacts(load(spark, data_dir, "prospects"))).where(filled).withColumnRenamed("n", "trained")
    batches = counted(load(spark, data_dir, "holdout_rows"), "batch")
    # Both distances are reached at values of the batch, so only those need both shares.
    known = trained.unionByName(batches.where(filled).select(*value, F.lit(0).cast("long").alias("trained"))).groupBy(*value).agg(F.sum("trained").alias("trained"))
    all_values, upto = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    known = known.select(*value, "trained", F.sum("trained").over(all_values).alias("total"), F.sum("trained").over(upto).alias("upto"),
                         F.min(F.when(F.col("trained") > 0, F.col("number"))).over(all_values).alias("low"), F.max(F.when(F.col("trained") > 0, F.col("number"))).over(all_values).alias("high"))
    here = Window.partitionBy("batch", "feature")
    shares = batches.where(filled).withColumn("rows", F.sum("n").over(here)).withColumn("below", F.sum("n").over(here.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)))
    shares = shares.withColumnRenamed("feature", "_f").withColumnRenamed("text", "_t").withColumnRenamed("number", "_n").join(
        known, F.col("_f").eqNullSafe(F.col("feature")) & F.col("_t").eqNullSafe(F.col("text")) & F.col("_n").eqNullSafe(F.col("number")))
    there, now = F.try_divide(F.col("trained"), F.col("total")), F.col("n") / F.col("rows")
    gap = F.abs(F.try_divide(F.col("upto"), F.col("total")) - F.col("below") / F.col("rows"))
    gap_before = F.abs(F.try_divide(F.col("upto") - F.col("trained"), F.col("total")) - (F.col("below") - F.col("n")) / F.col("rows"))
    outside = F.when(F.col("number").isNull(), F.col("trained") == 0).otherwise(F.coalesce(~F.col("number").between(F.col("low"), F.col("high")), F.lit(True)))
    found = shares.groupBy("batch", "feature").agg(
        F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("unseen"),
        F.when(F.max("number").isNotNull(), F.max(F.greatest(gap, gap_before))).otherwise((F.sum(F.abs(there - now)) + 1 - F.sum(there)) / 2).alias("distance"))
    sizes = batches.groupBy("batch", "feature").agg(F.sum("n").alias("rows"), F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("nulls"))
    return sizes.join(found, ["batch", "feature"], "left").select("batch", "feature", "rows", "nulls", F.coalesce("unseen", F.lit(0)).alias("unseen"), "distance")
