"""The corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm import archives, collocations, decontaminate, dialogues, language, pieces, pii, quality, simhash, syncmers, token_files, vectors
from callwise.llm.common import held_out, saved, small_batches


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open a table for a corpus job; its rows go to Python in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def piece_vocabulary() -> str:
    """The SentencePiece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held = held_out(F.col("doc_id"), 3, 1)
    model = language.fit(docs.where(~held))
    return docs.select("doc_id", held.alias("held_out"), language.predict(F.col("text"), model, spark).alias("p")).select("doc_id", "held_out", "p.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def converted_pages(legacy: DataFrame) -> DataFrame:
    """Convert legacy archives of pages to WARC and describe the records read back.

    ``legacy`` has the ``path`` of each ARC file. Its HTTP headers carry ``X-Page-Id``;
    of equal payloads the record with the largest one is the response.
    """
    page_id = F.regexp_extract("http", r"(?i)\nX-Page-Id: *(-?\d+)", 1).try_cast("long")
    records = saved(archives.converted(legacy, page_id), "records").withColumn("page_id", page_id)
    responses = records.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("response"))
    repeats = records.where("record_type = 'revisit'").join(responses, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return records.where("record_type != 'revisit'").select(*columns, F.lit(None).cast("long").alias("refers_to"), "url").union(repeats.select(*columns, "response", "url"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, counted in flat files of its encoded text."""
    end_of_text = 50_256
    places = token_files.write_flat(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), end_of_text)
    return places.join(token_files.token_counts(places.select("path"), end_of_text), ["path", "place"]).select("doc_id", "n_tokens")


def speaker_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered for each of its speakers."""
    return dialogues.perspectives(table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    return docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), quality.score(F.col("text"), model, spark).alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each pair."""
    return decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last third is foreign."""
    return syncmers.edited_copies(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the personal data in every document."""
    found = pii.find(table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(rank: int) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["rank"] == rank)).cast("long").alias(f"n_{pii.KINDS[rank]}")

    return found.select("doc_id", *map(count, range(4)), F.sha2(pii.described(F.col("base_spans")), 256).alias("base_sha256"), pii.described(F.col("spans")).alias("spans"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: piece ids and scores of the three best ways, and whether the text came back."""
    return table(spark, data_dir, "documents").select("doc_id", pieces.summary(F.col("text"), piece_vocabulary()).alias("s")).select("doc_id", "s.*")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest word combinations of every language."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"))
