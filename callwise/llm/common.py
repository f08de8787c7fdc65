"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and the planner knows the table's real size.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 2000, size: str = "4m") -> None:
    """Let the session send at most ``rows`` rows or ``size`` bytes at a time to Python.

    Spark's own 10,000 rows are too many for whole texts: each batch is held by the
    executor and by its Python worker at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows kept away from fitting: ``crc32(id as text) mod folds = fold``.

    A null id is never held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
