"""Short-term-rental market analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` and
``models`` transform DataFrames, ``distributed`` provides the skew-safe building blocks they
share, ``plans`` and ``streaming`` contain the jobs that write results, and ``queries`` runs any
of them against a folder of Parquet tables.
"""

from staylens.session import build_session

__all__ = ["build_session"]
