"""Extracting straight from the ERP database over JDBC.

The source query is pushed down as a subquery, and the read is split into
``num_partitions`` parallel range scans on a numeric column (document entry
numbers work well), each fetching ``fetchsize`` rows per round trip.  Settings
may be overridden from the environment so that a scheduler can point the same
job at another server without code changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str | None = None, user: str | None = None, password: str | None = None,
                 driver: str | None = None, env_prefix: str = "ERP_DB_") -> dict[str, str]:
    """Connection options, each taken from the argument or else ``<env_prefix>URL`` etc."""
    values = {"url": url, "user": user, "password": password, "driver": driver}
    out = {}
    for key, value in values.items():
        value = value if value is not None else os.environ.get(f"{env_prefix}{key.upper()}")
        if value is not None:
            out[key] = value
    if "url" not in out:
        raise ValueError("no JDBC url given")
    return out


def jdbc_scan(spark: SparkSession, query: str, options: dict[str, str], partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              fetchsize: int = 10000, session_init: str | None = None) -> DataFrame:
    """Run ``query`` on the source database as a pushed-down subquery.

    With ``partition_column`` and bounds the read is split into parallel
    range scans; rows outside the bounds are still read, by the first and last
    partitions.  ``session_init`` runs once per connection (e.g. to set the
    isolation level for dirty reads on a busy ERP).
    """
    reader = (spark.read.format("jdbc").options(**options)
              .option("dbtable", f"({query}) src").option("fetchsize", str(fetchsize)))
    if session_init:
        reader = reader.option("sessionInitStatement", session_init)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
