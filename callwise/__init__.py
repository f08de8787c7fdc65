"""callwise: campaign analytics on Spark.

Decides whom a term-deposit campaign should call and what that call list is
worth. Everything is a DataFrame operator or an MLlib estimator:

* ``sources``    - table loading with declared schemas, CSV and experiment-log IO
* ``functions``  - Column-level helpers (cell normalisation, name parsing, ...)
* ``operators``  - reusable DataFrame -> DataFrame operators (profiling, multiset
                   comparison, ordinals, encoders, neighbours, SMOTE, models)
* ``plans``      - the named jobs built from those operators
* ``streaming``  - Structured Streaming ingestion and scoring of the call feed
"""

__all__ = ["core", "session"]
