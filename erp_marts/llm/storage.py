"""Tables that an operator reads more than once, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from erp_marts.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once and read back.

    The files lie under ``spark.checkpoint.dir``, so lost executors cost no work done
    before, and later steps do not compute the rows again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
