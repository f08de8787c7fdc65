"""Studies go on from their log: a second call gives the same result and fits nothing."""

from __future__ import annotations

import pytest
from callwise.session import log_path


def _no_fit(*args, **kwargs):
    raise AssertionError("a logged run was fitted again")


def test_changed_rows_get_a_log_of_their_own(spark):
    rows = spark.createDataFrame([(1, "yes", None), (2, None, 0.5), (2, None, 0.5)], "id long, y string, score double")
    changed = rows.withColumn("y", rows["id"].cast("string"))
    path = log_path(spark, "log", rows)
    assert path == log_path(spark, "log", rows.orderBy("id", ascending=False).repartition(3))
    assert len({path, log_path(spark, "log", changed), log_path(spark, "log", rows.distinct()), log_path(spark, "log", rows, rows)}) == 4
