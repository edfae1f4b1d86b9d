"""Writing marts and staging tables.

Writes go through Spark's file commit protocol, so a lost executor or a
failed task never leaves a half-written table behind: a job either commits
all its files or none.  Stored tables are Parquet; the window refresh keeps a
partitioned catalog table so that single months can be replaced or dropped
with Spark's own partition commands.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erp_marts.session import shared_root


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh of the Parquet table at ``path``: partitions absent from ``df`` go too."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to the Parquet table at ``path``; nothing is de-duplicated here."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there.  Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def nonempty_guard(df: DataFrame) -> bool:
    """True when the extract has at least one row (reads at most one row)."""
    return not df.isEmpty()


def stage_copy(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` in the shared state folder and read it back.

    Used to cut lineage before a job overwrites a table that the plan reads
    from, and to keep the computed input of a multi-step write until all steps
    have finished.  The copy survives executor loss, unlike a local checkpoint.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_root(spark), "erp_marts", "staging", purpose, uuid.uuid4().hex)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_partitioned_table(spark: SparkSession, name: str, schema, partition_col: str) -> None:
    """Create the partitioned Parquet catalog table ``name`` if it does not exist."""
    if spark.catalog.tableExists(name):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {quoted(name)} ({cols}) USING parquet PARTITIONED BY (`{partition_col}`)")


def replace_window(fresh: DataFrame, table: str, date_col: str, cutoff_col: F.Column,
                   partition_col: str = "doc_month") -> None:
    """Replace the trailing window of a month-partitioned catalog table.

    Afterwards the table holds its previous rows dated before the cutoff or
    with a NULL date, plus exactly the ``fresh`` rows.  Steps:

    1. stage the fresh rows together with the target's rows of the cutoff's
       month that lie before the cutoff (so a mid-month cutoff keeps them);
    2. overwrite the months present in the staged set (dynamic partition
       overwrite);
    3. drop the window months left without rows.

    Every step can be repeated: a rerun after a stop recomputes the same
    staged set and reaches the same table.  ``fresh`` must not read ``table``.
    Fresh rows dated before the cutoff (or undated) are rejected before the
    table is touched, since they would land in months that must stay as they
    are.
    """
    spark = fresh.sparkSession
    cutoff_month = F.trunc(F.to_date(cutoff_col), "month")
    target = spark.table(table)
    cols = [c for c in target.columns if c != partition_col]
    keep_boundary = (target.filter((F.col(partition_col) == cutoff_month)
                                   & (F.col(date_col) < cutoff_col))
                     .select(*cols, F.lit(False).alias("_fresh")))
    staged = stage_copy(fresh.select(*cols, F.lit(True).alias("_fresh")).unionByName(keep_boundary),
                        "replace_window")
    outside = staged.filter(F.col("_fresh") & ~F.coalesce(F.col(date_col) >= cutoff_col, F.lit(False)))
    if not outside.isEmpty():
        raise ValueError(f"fresh rows for {table} lie outside the refreshed window")
    staged = staged.drop("_fresh").withColumn(partition_col, F.trunc(F.to_date(F.col(date_col)), "month"))
    (staged.select(*target.columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").insertInto(table))

    window_months = (spark.table(table).select(partition_col).distinct()
                     .filter(F.col(partition_col) >= cutoff_month))
    emptied = window_months.join(staged.select(partition_col).distinct(), partition_col, "left_anti")
    for row in emptied.collect():
        spark.sql(f"ALTER TABLE {quoted(table)} DROP IF EXISTS PARTITION "
                  f"(`{partition_col}` = DATE'{row[partition_col].isoformat()}')")
