"""Exploration jobs over the small reference tables: passengers, cereals, titles, flowers.

These are the statistics behind exploratory charts, returned as tables:
counts, shares, bins, densities, quantiles, simple fits, recodes and lookups.
Every job is a handful of native expressions and at most a couple of
aggregations, so each scales with its table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwise.core import c
from callwise.functions.text import initial_group as initial_of, label_by_pattern
from callwise.operators import profile, sampling
from callwise.sources import load

# ---------------------------------------------------------------- passengers


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Fare histogram split by survival: ``bins`` equal-width bins over the observed range."""
    p = load(spark, data_dir, "passengers").select("Fare", "Survived")
    rng = p.agg(F.min("Fare").alias("lo"), F.max("Fare").alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, Survived string, lower double, upper double, n bigint")
    nb = 1 if lo == hi else bins
    b = profile.equal_width_bin(F.col("Fare"), F.lit(lo), F.lit(hi), nb)
    counts = p.where(F.col("Fare").isNotNull()).groupBy(b.alias("bin"), "Survived").agg(F.count(F.lit(1)).alias("n"))
    classes = p.select("Survived").distinct()
    width = (hi - lo) / nb
    edges = F.array(*[F.struct(F.lit(i).alias("bin"), F.lit(lo + i * width).alias("lower"),
                               F.lit(hi if i == nb - 1 else lo + (i + 1) * width).alias("upper"))
                      for i in range(nb)])
    grid = classes.select("Survived", F.inline(edges))
    return grid.join(counts, on=["bin", "Survived"], how="left").select(
        "bin", "Survived", "lower", "upper", F.coalesce("n", F.lit(0)).alias("n"))


HISTOGRAM_SQL = """
WITH r AS (SELECT min(Fare) AS lo, max(Fare) AS hi FROM passengers),
b AS (SELECT range::INTEGER AS bin FROM range(20)),
s AS (SELECT DISTINCT Survived FROM passengers),
p AS (SELECT Survived, least(greatest(floor((Fare - lo) / ((hi - lo) / 20)), 0), 19)::INTEGER AS bin
      FROM passengers, r WHERE Fare IS NOT NULL)
SELECT b.bin, s.Survived, lo + b.bin * (hi - lo) / 20 AS lower,
       CASE WHEN b.bin = 19 THEN hi ELSE lo + (b.bin + 1) * (hi - lo) / 20 END AS upper,
       (SELECT count(*) FROM p WHERE p.bin = b.bin AND p.Survived IS NOT DISTINCT FROM s.Survived) AS n
FROM b, s, r
"""


def percent_histogram(spark: SparkSession, data_dir: str, start: float = 0.0, size: float = 5.0) -> DataFrame:
    """Age bins of width ``size`` from ``start`` with each class's count and percent of the bin."""
    p = load(spark, data_dir, "passengers").where(F.col("Age").isNotNull())
    b = F.floor((F.col("Age") - F.lit(start)) / F.lit(size))
    counts = p.groupBy(b.alias("bin"), "Survived").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("bin"))
    return counts.select((F.lit(start) + F.col("bin") * F.lit(size)).cast("double").alias("bin_start"),
                         "Survived", "n", (100.0 * F.col("n") / total).alias("pct"))


PERCENT_HISTOGRAM_SQL = """
WITH c AS (SELECT floor(Age / 5) AS bin, Survived, count(*) AS n FROM passengers WHERE Age IS NOT NULL GROUP BY ALL)
SELECT (5 * bin)::DOUBLE AS bin_start, Survived, n, 100.0 * n / sum(n) OVER (PARTITION BY bin) AS pct FROM c
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct embarkation codes, null last."""
    d = load(spark, data_dir, "passengers").select("Embarked").distinct()
    return d.select("Embarked", F.row_number().over(Window.orderBy(F.asc_nulls_last("Embarked"))).cast("int")
                    .alias("rank"))


DISTINCT_VALUES_SQL = """
SELECT Embarked, row_number() OVER (ORDER BY Embarked NULLS LAST)::INTEGER AS rank
FROM (SELECT DISTINCT Embarked FROM passengers)
"""


def share_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival split as a percent within each passenger class."""
    counts = load(spark, data_dir, "passengers").groupBy("Pclass", "Survived").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("Pclass")))


SHARE_WITHIN_GROUP_SQL = """
SELECT Pclass, Survived, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY Pclass) AS pct
FROM passengers GROUP BY Pclass, Survived
"""


def cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger counts for every observed (class, sex, survival) combination."""
    return load(spark, data_dir, "passengers").groupBy("Pclass", "Sex", "Survived").agg(
        F.count(F.lit(1)).alias("n"))


CROSS_COUNTS_SQL = "SELECT Pclass, Sex, Survived, count(*) AS n FROM passengers GROUP BY ALL"


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent who survived and who did not, per sex."""
    p = load(spark, data_dir, "passengers")
    agg = p.groupBy("Sex").agg(F.count(F.lit(1)).alias("n"),
                               F.avg((F.col("Survived") == "Yes").cast("double")).alias("_r"))
    return agg.select("Sex", "n", (100.0 * F.col("_r")).alias("pct_survived"),
                      (100.0 - 100.0 * F.col("_r")).alias("pct_died"))


OUTCOME_RATES_SQL = """
SELECT Sex, count(*) AS n, 100.0 * avg((Survived = 'Yes')::DOUBLE) AS pct_survived,
       100.0 - 100.0 * avg((Survived = 'Yes')::DOUBLE) AS pct_died FROM passengers GROUP BY Sex
"""

AGE_BREAKS = [0, 10, 20, 30, 40, 50, 60, 70, 80]


def cut_counts(spark: SparkSession, data_dir: str, breaks=AGE_BREAKS) -> DataFrame:
    """Ages counted in right-closed bins with open outer bins, empty bins included."""
    p = load(spark, data_dir, "passengers").where(F.col("Age").isNotNull())
    counts = p.groupBy(profile.right_closed_bin(F.col("Age"), breaks).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    edges = [None] + [float(b) for b in breaks] + [None]
    grid = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("bin"), F.lit(edges[i]).cast("double").alias("lower"),
                 F.lit(edges[i + 1]).cast("double").alias("upper")) for i in range(len(breaks) + 1)])))
    return grid.join(counts, on="bin", how="left").select(
        "bin", "lower", "upper", F.coalesce("n", F.lit(0)).alias("n"))


CUT_COUNTS_SQL = """
WITH e AS (SELECT * FROM (VALUES (0, NULL, 0.0), (1, 0.0, 10.0), (2, 10.0, 20.0), (3, 20.0, 30.0), (4, 30.0, 40.0),
  (5, 40.0, 50.0), (6, 50.0, 60.0), (7, 60.0, 70.0), (8, 70.0, 80.0), (9, 80.0, NULL)) t(bin, lower, upper))
SELECT e.bin::INTEGER AS bin, e.lower::DOUBLE AS lower, e.upper::DOUBLE AS upper,
       (SELECT count(*) FROM passengers p WHERE p.Age IS NOT NULL
          AND (e.lower IS NULL OR p.Age > e.lower) AND (e.upper IS NULL OR p.Age <= e.upper)) AS n
FROM e
"""


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with a known age and port (NaN kept), a few columns."""
    p = load(spark, data_dir, "passengers")
    return p.where(F.col("Age").isNotNull() & F.col("Embarked").isNotNull()).select(
        "PassengerId", "Pclass", "Age", "Fare", "Embarked")


DROP_NULLS_SQL = """
SELECT PassengerId, Pclass, Age, Fare, Embarked FROM passengers WHERE Age IS NOT NULL AND Embarked IS NOT NULL
"""

# Title patterns in the order they are tried, each matched anywhere in the name
# including its dot, and the class each title belongs to.
TITLE_PATTERNS = ["Mrs.", "Miss.", "Master.", "Mme.", "Mlle.", "Ms.", "Mr.", "Dr.", "Rev.", "Col.", "Don.",
                  "Capt.", "Jonkheer.", "Countess.", "Major.", "Lady.", "Sir."]
TITLE_CLASSES = {
    "Common": ["Mr.", "Mrs.", "Miss.", "Master.", "Ms.", "Mme.", "Mlle."],
    "Military": ["Col.", "Major.", "Capt."],
    "Professional": ["Dr.", "Rev."],
    "Nobility": ["Jonkheer.", "Countess.", "Lady.", "Sir.", "Don."],
}


def title_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger title by ordered patterns, and its title class."""
    p = load(spark, data_dir, "passengers")
    rules = [(t.replace(".", r"\."), t) for t in TITLE_PATTERNS]
    title = label_by_pattern(F.col("Name"), rules, "Other")
    out = p.select("PassengerId", title.alias("title"))
    cls = None
    for name, members in TITLE_CLASSES.items():
        cond = F.col("title").isin(members)
        cls = F.when(cond, F.lit(name)) if cls is None else cls.when(cond, F.lit(name))
    return out.withColumn("title_class", cls.otherwise(F.col("title")))


TITLE_FROM_NAME_SQL = """
WITH t AS (SELECT PassengerId, CASE """ + " ".join(
    f"WHEN contains(Name, '{t}') THEN '{t}'" for t in TITLE_PATTERNS) + """ ELSE 'Other' END AS title
  FROM passengers)
SELECT PassengerId, title, CASE """ + " ".join(
    f"WHEN title IN ({', '.join(repr(m) for m in ms)}) THEN '{k}'" for k, ms in TITLE_CLASSES.items()) + """
  ELSE title END AS title_class FROM t
"""


def initial_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers grouped by the first letter of the lower-cased name, with survival rate."""
    p = load(spark, data_dir, "passengers")
    return p.groupBy(initial_of(F.col("Name")).alias("initial")).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("Survived") == "Yes").cast("double")).alias("survival_rate"))


INITIAL_GROUP_SQL = """
SELECT substr(lower(Name), 1, 1) AS initial, count(*) AS n, avg((Survived = 'Yes')::DOUBLE) AS survival_rate
FROM passengers GROUP BY 1
"""

# Embarkation code -> port label.
PORTS = {"S": "Southport", "C": "Cove", "Q": "Quayside"}


def recode_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embarkation codes recoded to port labels; other values kept as they are."""
    p = load(spark, data_dir, "passengers")
    port = None
    for code, label in PORTS.items():
        cond = F.col("Embarked") == code
        port = F.when(cond, F.lit(label)) if port is None else port.when(cond, F.lit(label))
    return p.select("PassengerId", port.otherwise(F.col("Embarked")).alias("port"))


RECODE_EMBARKED_SQL = """
SELECT PassengerId, CASE Embarked WHEN 'S' THEN 'Southport' WHEN 'C' THEN 'Cove' WHEN 'Q' THEN 'Quayside'
  ELSE Embarked END AS port FROM passengers
"""


def top_k_fares(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest fares (ties by PassengerId), ranked."""
    p = load(spark, data_dir, "passengers").select("PassengerId", "Fare")
    order = [F.desc_nulls_last("Fare"), F.asc("PassengerId")]
    top = p.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "PassengerId", "Fare")


TOP_K_FARES_SQL = """
SELECT row_number() OVER (ORDER BY Fare DESC NULLS LAST, PassengerId)::INTEGER AS rank, PassengerId, Fare
FROM passengers ORDER BY Fare DESC NULLS LAST, PassengerId LIMIT 10
"""


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embarkation port coded by order of first appearance (null is a value too)."""
    p = load(spark, data_dir, "passengers")
    first = p.groupBy("Embarked").agg(F.min("PassengerId").alias("_first"))
    vocab = first.select(F.col("Embarked").alias("_level"),
                         (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("code"))
    return p.join(vocab, on=F.col("Embarked").eqNullSafe(F.col("_level")), how="left").select(
        "PassengerId", "Embarked", "code")


ORDINAL_ENCODE_SQL = """
WITH v AS (SELECT Embarked, (row_number() OVER (ORDER BY min(PassengerId)) - 1)::INTEGER AS code
           FROM passengers GROUP BY Embarked)
SELECT p.PassengerId, p.Embarked, v.code FROM passengers p LEFT JOIN v ON p.Embarked IS NOT DISTINCT FROM v.Embarked
"""

# ---------------------------------------------------------------- titles


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title type's count and share of all titles."""
    counts = load(spark, data_dir, "show_titles").groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


SHARE_OF_TOTAL_SQL = "SELECT type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM show_titles GROUP BY type"

# Two alternative groupings of movie ratings into child and adult groups.
RATING_SCHEMES = {
    "pg13_adult": {"Child Movies": ["G", "PG"], "Adult Movies": ["PG-13", "R", "NC-17"]},
    "pg13_child": {"Child Movies": ["PG-13", "G", "PG"], "Adult Movies": ["R", "NC-17"]},
}


def regroup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie counts by rating summed into child/adult groups under two schemes."""
    movies = load(spark, data_dir, "show_titles").where(F.col("type") == "Movie")
    counts = movies.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    per = []
    for scheme, groups in RATING_SCHEMES.items():
        g = None
        for name, ratings in groups.items():
            cond = F.col("rating").isin(ratings)
            g = F.when(cond, F.lit(name)) if g is None else g.when(cond, F.lit(name))
        per.append(F.struct(F.lit(scheme).alias("scheme"), g.alias("category_group")))
    long = counts.select("n", F.inline(F.array(*per)))
    out = long.groupBy("scheme", "category_group").agg(F.sum("n").alias("n"))
    return out.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("scheme")))


REGROUP_COUNTS_SQL = """
WITH m AS (SELECT rating FROM show_titles WHERE type = 'Movie'),
g AS (SELECT 'pg13_adult' AS scheme, CASE WHEN rating IN ('G','PG') THEN 'Child Movies'
        WHEN rating IN ('PG-13','R','NC-17') THEN 'Adult Movies' END AS category_group FROM m
      UNION ALL
      SELECT 'pg13_child', CASE WHEN rating IN ('PG-13','G','PG') THEN 'Child Movies'
        WHEN rating IN ('R','NC-17') THEN 'Adult Movies' END FROM m)
SELECT scheme, category_group, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY scheme) AS share
FROM g GROUP BY scheme, category_group
"""


def filtered_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median release year of movies, and of TV shows released 2010-2020."""
    t = load(spark, data_dir, "show_titles")
    subset = (F.when(F.col("type") == "Movie", F.array(F.lit("movies")))
              .when((F.col("type") == "TV Show") & F.col("release_year").between(2010, 2020),
                    F.array(F.lit("tv_2010_2020"))).otherwise(F.array().cast("array<string>")))
    long = t.select(F.explode(subset).alias("subset"), F.col("release_year").cast("double").alias("value"))
    med = profile.quantiles(long, ["subset"], {"median": 0.5})
    names = spark.range(1).select(F.explode(F.array(F.lit("movies"), F.lit("tv_2010_2020"))).alias("subset"))
    return names.join(med, on="subset", how="left").select("subset", "median")


FILTERED_MEDIAN_SQL = """
SELECT 'movies' AS subset, median(release_year)::DOUBLE AS median FROM show_titles WHERE type = 'Movie'
UNION ALL
SELECT 'tv_2010_2020', median(release_year)::DOUBLE FROM show_titles
WHERE type = 'TV Show' AND release_year BETWEEN 2010 AND 2020
"""

FILTER_RATINGS = ["PG", "PG-13", "R"]


def filter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies released 2000-2010 with a rating among PG, PG-13 and R."""
    t = load(spark, data_dir, "show_titles")
    return t.where((F.col("type") == "Movie") & F.col("release_year").between(2000, 2010)
                   & F.col("rating").isin(FILTER_RATINGS)).select("show_id", "rating", "release_year")


FILTER_TITLES_SQL = """
SELECT show_id, rating, release_year FROM show_titles
WHERE type = 'Movie' AND release_year BETWEEN 2000 AND 2010 AND rating IN ('PG', 'PG-13', 'R')
"""

# ---------------------------------------------------------------- cereals

NUTRIENTS = ["calories", "protein", "fat", "sugars", "fiber"]


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, sample std, min and max of each nutrition column, in one row."""
    long = profile.unpivot_numeric(load(spark, data_dir, "cereals"), NUTRIENTS)
    stats = long.groupBy("column").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    med = profile.quantiles(long, ["column"], {"median": 0.5}).select("column", "median")
    per = stats.join(med, on="column", how="left")
    return per.agg(*[F.max(F.when(F.col("column") == n, F.col(s))).alias(f"{n}_{s}")
                     for n in NUTRIENTS for s in ("mean", "median", "std", "min", "max")])


SUMMARY_STATS_SQL = "SELECT " + ", ".join(
    f"avg({n})::DOUBLE AS {n}_mean, median({n})::DOUBLE AS {n}_median, stddev_samp({n})::DOUBLE AS {n}_std, "
    f"min({n})::DOUBLE AS {n}_min, max({n})::DOUBLE AS {n}_max" for n in NUTRIENTS) + " FROM cereals"


def density_curve(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of sugars on a grid (Scott's bandwidth ``s * n^(-1/5)``).

    Values are first counted per distinct value; each distinct value then meets
    the fixed-size grid, so the work is (distinct values x points).
    """
    cer = load(spark, data_dir, "cereals").where(F.col("sugars").isNotNull())
    st = cer.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("sugars").alias("s"),
                 F.min("sugars").alias("lo"), F.max("sugars").alias("hi")).first()
    n, s = st["n"], st["s"]
    if not n or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-0.2)
    lo, hi = st["lo"] - 3 * h, st["hi"] + 3 * h
    step = (hi - lo) / (points - 1)
    counts = cer.groupBy(F.col("sugars").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("m"))
    grid = F.array(*[F.struct(F.lit(i).alias("point"), F.lit(lo + i * step).alias("x")) for i in range(points)])
    z = (F.col("x") - F.col("v")) / F.lit(h)
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    out = counts.select("v", "m", F.inline(grid)).groupBy("point", "x").agg(
        (F.sum(F.col("m") * phi) / F.lit(n * h)).alias("density"))
    return out.select("point", "x", "density")


DENSITY_CURVE_SQL = """
WITH s AS (SELECT count(sugars) AS n, stddev_samp(sugars) AS sd, min(sugars) AS lo, max(sugars) AS hi FROM cereals),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s),
g AS (SELECT range::INTEGER AS point, lo - 3 * bw + range * ((hi + 3 * bw) - (lo - 3 * bw)) / 199 AS x
      FROM range(200), h)
SELECT g.point, g.x, sum(exp(-0.5 * pow((g.x - c.sugars) / h.bw, 2)) / sqrt(2 * pi())) / (h.n * h.bw) AS density
FROM g, h, cereals c WHERE c.sugars IS NOT NULL GROUP BY g.point, g.x, h.n, h.bw
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier count per maker."""
    cer = load(spark, data_dir, "cereals").select("mfr", F.col("calories").cast("double").alias("value"))
    q = profile.quantiles(cer, ["mfr"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = cer.join(q, on="mfr")
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy("mfr", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo_f, F.col("value"))).alias("low_whisker"),
        F.max(F.when(F.col("value") <= hi_f, F.col("value"))).alias("high_whisker"),
        F.count_if((F.col("value") < lo_f) | (F.col("value") > hi_f)).alias("outliers"))
    return w.select("mfr", "n", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")


BOX_STATS_SQL = """
WITH q AS (SELECT mfr, count(calories) AS n, quantile_cont(calories, 0.25) AS q1, quantile_cont(calories, 0.5) AS median,
                  quantile_cont(calories, 0.75) AS q3 FROM cereals GROUP BY mfr)
SELECT q.mfr, q.n, q.q1, q.median, q.q3,
       min(c.calories) FILTER (WHERE c.calories >= q.q1 - 1.5 * (q.q3 - q.q1))::DOUBLE AS low_whisker,
       max(c.calories) FILTER (WHERE c.calories <= q.q3 + 1.5 * (q.q3 - q.q1))::DOUBLE AS high_whisker,
       count(*) FILTER (WHERE c.calories < q.q1 - 1.5 * (q.q3 - q.q1) OR c.calories > q.q3 + 1.5 * (q.q3 - q.q1))
         AS outliers
FROM q JOIN cereals c USING (mfr) GROUP BY ALL
"""


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of calories on sugars with r2 and the slope's standard error."""
    cer = load(spark, data_dir, "cereals")
    y, x = F.col("calories").cast("double"), F.col("sugars").cast("double")
    agg = cer.agg(F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("slope"),
                  F.regr_intercept(y, x).alias("intercept"), F.regr_r2(y, x).alias("r2"),
                  F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"))
    rss = F.col("syy") * (F.lit(1.0) - F.col("r2"))
    se = F.sqrt(rss / (F.col("n") - 2) / F.col("sxx"))
    return agg.select("n", "slope", "intercept", "r2", se.alias("se_slope"))


LINEAR_FIT_SQL = """
SELECT regr_count(calories, sugars) AS n, regr_slope(calories, sugars) AS slope,
       regr_intercept(calories, sugars) AS intercept, regr_r2(calories, sugars) AS r2,
       sqrt(regr_syy(calories, sugars) * (1 - regr_r2(calories, sugars)) / (regr_count(calories, sugars) - 2)
            / regr_sxx(calories, sugars)) AS se_slope
FROM cereals
"""


def weighted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points from weighted nutrients, old capped-fibre points, and a ratio score."""
    cer = load(spark, data_dir, "cereals")
    pts = (c("calories") * 0.0305 + c("fat") * 0.275 + c("sugars") * 0.12 + c("protein") * 0.098)
    old = c("calories") / 50.0 + c("fat") / 12.0 + F.when(c("fiber").isNotNull(), F.least(c("fiber"), F.lit(4.0))) / 5.0
    num = (c("protein") + c("fat")).cast("double")
    den = c("sugars").cast("double")
    ratio = (F.when(den != 0, num / den)
             .when(num > 0, F.lit(float("inf"))).when(num < 0, F.lit(float("-inf")))
             .otherwise(F.lit(float("nan"))))
    return cer.select("name", F.bround(pts, 0).cast("long").alias("points"),
                      F.bround(old, 0).cast("long").alias("old_points"), ratio.alias("ratio"))


WEIGHTED_POINTS_SQL = """
SELECT name, round_even(calories * 0.0305 + fat * 0.275 + sugars * 0.12 + protein * 0.098, 0)::BIGINT AS points,
       round_even(calories / 50.0 + fat / 12.0 + CASE WHEN fiber IS NOT NULL THEN least(fiber, 4) END / 5.0, 0)::BIGINT AS old_points,
       (protein + fat)::DOUBLE / sugars::DOUBLE AS ratio
FROM cereals
"""

# Manufacturer code -> manufacturer name.
MANUFACTURERS = {"A": "American Home Food Products", "G": "General Mills", "K": "Kelloggs", "N": "Nabisco",
                 "P": "Post", "Q": "Quaker Oats", "R": "Ralston Purina"}


def manufacturer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturer name attached from a fixed code table; unknown codes get null.

    The code table is a literal map (seven entries), applied per row without a join.
    """
    cer = load(spark, data_dir, "cereals")
    m = F.create_map(*[x for k, v in MANUFACTURERS.items() for x in (F.lit(k), F.lit(v))])
    return cer.select("name", "mfr", F.try_element_at(m, F.col("mfr")).alias("manufacturer_name"))


MANUFACTURER_LOOKUP_SQL = """
SELECT name, mfr, CASE mfr """ + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MANUFACTURERS.items()) + """
  END AS manufacturer_name FROM cereals
"""

# ---------------------------------------------------------------- flowers

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def pairwise_profile(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """2-D bin counts for every pair of flower measurements, per species."""
    f = load(spark, data_dir, "flowers")
    rng = f.agg(*[x for m in MEASUREMENTS for x in (F.min(m).alias(f"{m}_lo"), F.max(m).alias(f"{m}_hi"))]).first()
    binned = f.select("species", *[profile.equal_width_bin(
        F.col(m), F.lit(rng[f"{m}_lo"]), F.lit(rng[f"{m}_hi"]), bins).alias(m) for m in MEASUREMENTS])
    pairs = [(a, b) for i, a in enumerate(MEASUREMENTS) for b in MEASUREMENTS[i + 1:]]
    long = binned.select("species", F.inline(F.array(*[
        F.struct(F.lit(a).alias("x_column"), F.lit(b).alias("y_column"), F.col(a).alias("bin_x"),
                 F.col(b).alias("bin_y")) for a, b in pairs])))
    return long.groupBy("x_column", "y_column", "species", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("n"))


def _pairwise_sql() -> str:
    rng = ", ".join(f"min({m}) AS {m}_lo, max({m}) AS {m}_hi" for m in MEASUREMENTS)
    binned = ", ".join(
        f"CASE WHEN {m}_hi = {m}_lo THEN 0 ELSE least(greatest(floor(({m} - {m}_lo) / (({m}_hi - {m}_lo) / 10)), 0), 9) "
        f"END::INTEGER AS {m}" for m in MEASUREMENTS)
    pairs = [(a, b) for i, a in enumerate(MEASUREMENTS) for b in MEASUREMENTS[i + 1:]]
    union = " UNION ALL ".join(
        f"SELECT '{a}' AS x_column, '{b}' AS y_column, species, {a} AS bin_x, {b} AS bin_y FROM b" for a, b in pairs)
    return (f"WITH r AS (SELECT {rng} FROM flowers), b AS (SELECT species, {binned} FROM flowers, r), "
            f"l AS ({union}) SELECT x_column, y_column, species, bin_x, bin_y, count(*) AS n FROM l GROUP BY ALL")


PAIRWISE_PROFILE_SQL = _pairwise_sql()


def sample_rows(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 7) -> DataFrame:
    """Exactly ``n`` flowers (all when fewer) chosen by a seeded hash order."""
    f = load(spark, data_dir, "flowers")
    return sampling.sample_rows(f, "flower_id", n, seed).select("flower_id", "species")

