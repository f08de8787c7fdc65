"""Open files of any store that Spark's shared folder may lie in, from inside tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; plain paths and Spark's ``file:/x`` are local files."""
    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A name in ``folder`` that no other attempt of any task uses; the folder is made.

    A task that fails or runs twice leaves a file that no table names.
    """
    store, path = located(folder)
    store.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"


def spread(work: DataFrame, most: int = 20_000) -> DataFrame:
    """Give rows that stand for much work, such as files, a task each (up to ``most`` tasks).

    Rows as small as paths would else be packed into few tasks.
    """
    return work.repartition(max(1, min(most, work.count())))
