"""Session helpers: a sane local session, and the shared work folder.

Jobs that write intermediate tables or streaming checkpoints put them under the
cluster's ``spark.checkpoint.dir``, a shared folder every executor can reach.
Only a local session, whose executors are this machine, gets a temporary folder
if it names none.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(app: str = "callwise", cores: str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "16g") -> SparkSession:
    """A local session configured like the cluster one: AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the session (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callwise-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that cut lineage or keep "
            "streaming state need a shared folder")
    return d


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage: write the rows to the shared folder and go on from there."""
    checkpoint_dir(df.sparkSession)
    rows = df.checkpoint()
    if block := _scratch.get():
        block.append(rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get())
    return rows


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a side of a join that grows with the tables, so that it is never collected and broadcast.

    Before rows are shuffled their size is only guessed: an array counts as one number, exploded
    rows as one row, and the file's compression as if it lasted. Millions of rows can pass for small.
    """
    return df.hint("merge")


# What the current block of :func:`scratch` removes: its folder, then the rows checkpointed in it.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    block = _scratch.get()
    base = block[0] if block else f"{checkpoint_dir(spark).rstrip('/')}/callwise"
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Folders that :func:`work_path` names and rows that :func:`checkpointed` writes inside this block are removed at its end.

    For steps whose result needs none of the rows written on the way, such as a fitted model.
    The block gets a function that checkpoints rows to outlast it.
    """
    outer = _scratch.get()
    block = [work_path(spark, "scratch")]

    def kept(df: DataFrame) -> DataFrame:
        inside = _scratch.set(outer)
        try:
            return checkpointed(df)
        finally:
            _scratch.reset(inside)

    before = _scratch.set(block)
    try:
        yield kept
    finally:
        _scratch.reset(before)
        for path in block:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a fresh work folder as Parquet, and go on from there.

    They take a fraction of the space that :func:`checkpointed` rows need, but may change their order. Files are
    kept small in rows, as few bytes can hold millions and would be read by a few tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", 100_000).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def log_path(spark: SparkSession, name: str, *tables: DataFrame) -> str:
    """The folder where studies of these rows keep their log, the same in every session.

    It depends on what the tables hold, not on where they lie or in which order: changed rows
    get a new log. Without ``spark.checkpoint.dir`` the log lasts as long as the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    rows = [tuple(t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first()) for t in tables]
    return f"{base.rstrip('/')}/callwise/{name}-{hashlib.sha256(repr(rows).encode()).hexdigest()[:12]}"
