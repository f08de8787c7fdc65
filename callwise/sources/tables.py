"""Declared schemas of the campaign tables, and their loader.

Reading with a declared schema (rather than inferring) keeps types stable,
lets Catalyst prune columns and push filters into the Parquet scan, and makes
the same reader usable by ``readStream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Feature columns shared by call records and holdout rows.
CALL_FEATURES = [
    ("age", _L), ("job", _S), ("marital", _S), ("education", _S), ("credit_default", _S),
    ("housing", _S), ("loan", _S), ("contact", _S), ("month", _S), ("day_of_week", _S),
    ("campaign", _L), ("pdays", _L), ("previous", _L), ("poutcome", _S),
    ("emp_var_rate", _D), ("cons_price_idx", _D), ("cons_conf_idx", _D), ("euribor3m", _D),
    ("nr_employed", _D),
]

NUMERIC_FEATURES = ["age", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
                    "cons_conf_idx", "euribor3m", "nr_employed"]
TEXT_FEATURES = ["job", "marital", "education", "credit_default", "housing", "loan", "contact",
                 "month", "day_of_week"]
SEGMENT_FEATURES = TEXT_FEATURES + ["poutcome"]

SCHEMAS: dict[str, T.StructType] = {
    "prospects": _schema(("contact_id", _L), ("branch_code", _S), *CALL_FEATURES, ("y", _S),
                         ("loaded_at", _TS), ("remarks", _S)),
    "holdout_rows": _schema(("holdout_id", _L), ("batch", _S), *CALL_FEATURES),
    "answer_key": _schema(("holdout_id", _L), ("y", _I)),
    "predictions": _schema(("file_name", _S), ("holdout_id", _L), ("line_no", _L),
                           ("predicted", _S), ("score", _D)),
    "cv_runs": _schema(("model", _S), ("drops", T.ArrayType(_S)), ("n_splits", _I),
                       ("seeds", T.ArrayType(_I)), ("n_total", _L),
                       ("per_seed_total_value", T.ArrayType(_D)),
                       ("per_seed_correct", T.ArrayType(_L)), ("per_seed_wasted", T.ArrayType(_L)),
                       ("label", _S), ("logged_at", _TS)),
    "ablation_runs": _schema(("run_key", _S), ("result", _schema(
        ("v", _D), ("tp", _L), ("fp", _L), ("drop", T.ArrayType(_S)), ("time", _D)))),
    "ledger_a": _schema(("row_no", _L), ("Item_Name", _S), ("Qty", _S), ("Unit_Price", _S),
                        ("Note", _S)),
    "ledger_b": _schema(("row_no", _L), ("item_name", _S), ("QTY", _S), ("UNIT_PRICE", _S),
                        ("Bin", _S)),
    "passengers": _schema(("PassengerId", _L), ("Survived", _S), ("Pclass", _L), ("Name", _S),
                          ("Sex", _S), ("Age", _D), ("SibSp", _L), ("Parch", _L), ("Fare", _D),
                          ("Embarked", _S)),
    "cereals": _schema(("name", _S), ("mfr", _S), ("calories", _L), ("protein", _L), ("fat", _L),
                       ("sugars", _L), ("fiber", _D)),
    "show_titles": _schema(("show_id", _L), ("type", _S), ("rating", _S), ("release_year", _L)),
    "flowers": _schema(("flower_id", _L), ("sepal_length", _D), ("sepal_width", _D),
                       ("petal_length", _D), ("petal_width", _D), ("species", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
