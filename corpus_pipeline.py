"""Clean a document corpus for training: language, copies, test leaks, personal data, pieces.

``STAGES`` lists the steps in order. Each takes the documents that the step before
left and returns those that stay, with the same columns; the last one returns the
piece ids of every text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm import decontaminate, language, pieces, pii, simhash
from callwise.llm.common import saved, small_batches
from callwise.llm.queries import piece_vocabulary, table

#: A document whose language is less certain than this is rejected.
LEAST_SCORE = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told."""
    small_batches(spark)
    found = language.predict(F.col("text"), language.fit(docs), spark)
    told = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), found.alias("found"))
    return told.where((F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") >= LEAST_SCORE)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    small_batches(spark)
    return simhash.deduplicated(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` follows."""
    clean = pii.find(docs).withColumn("text", pii.sanitised(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as piece ids."""
    small_batches(spark)
    return pieces.encoded(docs, piece_vocabulary())


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaks),
    ("personal data", sanitise),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
