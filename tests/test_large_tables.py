"""Steps over whole tables: what they sort, shuffle and hold in memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
from callwise.plans import call_records
from callwise.sources import SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _contacts(spark):
    # Made up for the test: three contacts, one of them sent twice.
    names = SCHEMAS["prospects"].fieldNames()
    rows = [{"contact_id": k, "job": job, "y": y} for k, job, y in [(1, "clerk", "yes"), (2, "nurse", " No"), (2, "nurse", " No"), (3, None, "maybe")]]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS["prospects"])


def test_contacts_are_sorted_once(spark):
    distinct = call_records.distinct_contacts(_contacts(spark))
    assert _plan(distinct).count("Sort [") == 1
    assert sorted(r["contact_id"] for r in distinct.collect()) == [1, 2, 3]


def test_each_contact_is_written_to_one_table(spark, tmp_path):
    paths = call_records.ingest(_contacts(spark), str(tmp_path))
    assert sorted((r["contact_id"], r["label"]) for r in spark.read.parquet(paths["clean"]).collect()) == [(1, 1), (2, 0)]
    assert [(r["contact_id"], r["y"]) for r in spark.read.parquet(paths["quarantine"]).collect()] == [(3, "maybe")]


def test_indicators_shuffle_numbers_instead_of_texts(spark, tmp_path):
    _contacts(spark).write.parquet(str(tmp_path / "prospects.parquet"))
    found = call_records.dummy_encode(spark, str(tmp_path))
    assert "SortAggregate" not in _plan(found)  # texts can't be aggregated without a sort
    assert sorted(map(tuple, found.collect())) == [(1, 0), (2, 1), (3, 0)] and found.columns == ["contact_id", "job_nurse"]
