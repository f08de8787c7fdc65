"""Every model job keeps its laws: money, one row per contact, stored models score alike."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException
from callwise.plans.call_records import labelled_contacts
from callwise.session import checkpoint_dir, scratch, work_path, written
from callwise.sources import load
from tests.conftest import data_root

GAIN, CALL = 44.64, 5.5


@pytest.fixture(scope="module")
def contacts(spark, small_dir):
    return labelled_contacts(load(spark, small_dir, "prospects")).cache()


@pytest.fixture(scope="module")
def campaign_dir() -> str:
    """Large enough for the value of a batch to mean something."""
    return f"{data_root()}/sf0.01"


def _earned(spark, data_dir, scored) -> tuple[float, float]:
    """Value of the calls on the labelled batch, and of calling all of it."""
    rows = scored.join(load(spark, data_dir, "answer_key"), "holdout_id").select("predicted", "y").collect()
    value = lambda called: GAIN * sum(r["y"] for r in called) - CALL * len(called)
    return value([r for r in rows if r["predicted"] == 1]), value(rows)


def test_fitting_leaves_no_rows_behind(spark):
    """What a fit writes on the way is removed; folders of others stay."""
    kept = written(spark.range(5), "kept")
    with scratch(spark):
        inner = work_path(spark, "inner")
        spark.range(5).write.parquet(inner)
        assert spark.read.parquet(inner).count() == 5
    with pytest.raises(AnalysisException):
        spark.read.parquet(inner)
    assert kept.count() == 5


def _checkpoints(spark) -> set[str]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint_dir(spark))
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return {f.getPath().getName() for f in found if f.getPath().getName().startswith("rdd-")}
