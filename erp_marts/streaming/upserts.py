"""Structured Streaming jobs that keep keyed tables current as extracts arrive.

All three jobs share one shape:

* the arriving extract is read with ``readStream`` and its declared schema;
* a streaming aggregation keyed by the table key holds, in Spark's state
  store, the current answer per key (first/last punch, latest version, daily
  sums), so late rows of any age still update their own key;
* each micro-batch's changed keys are merged by ``foreachBatch`` into the table, which
  is partitioned by the key: only partitions that the batch touches are rewritten;
* the table holds one row per key after every batch, so it can simply be read.

A batch that is replayed after a restart merges the same rows again, which changes nothing.
Progress and state live in the checkpoint folder under the cluster's shared
state folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erp_marts.functions.scalar import day, sum_total
from erp_marts.operators.documents import HEADER_KEY, VERSION_ORDER, latest_version
from erp_marts.operators.lookups import partner_regions
from erp_marts.plans.workforce import ATTENDANCE_COLUMNS
from erp_marts.schemas import SCHEMAS
from erp_marts.plans.staging import ENTRY_BLOCK
from erp_marts.session import new_work_dir
from erp_marts.sources.sinks import read_if_exists, stage_copy
from erp_marts.sources.tables import Tables, table_path


def stream_source(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of an extract folder, or of a single extract file.

    A single file is read through a glob that matches only that file, since
    the file source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if path.endswith(".parquet"):
        head, tail = posixpath.split(path)
        path = posixpath.join(head, "{" + tail + "}")
    return reader.parquet(path)


def _merge_into(table: str, keys: list[str], partitions: dict[str, F.Column], enrich=None):
    """Writer of micro-batches that replaces rows of equal ``keys`` in the Parquet table.

    ``partitions`` are columns worked out from the keys, so that a key stays in its partition.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(batch) if enrich is not None else batch
        fresh = stage_copy(rows.withColumns(partitions), "stream_batch")
        if fresh.isEmpty():
            return
        stored = read_if_exists(batch.sparkSession, table, fresh.schema)
        if stored is not None:
            # As structs, missing values are equal to each other.
            same = lambda names: F.struct(*names).alias("_same")
            touched, renewed = (fresh.select(same(names)).distinct() for names in (partitions, keys))
            others = (stored.withColumn("_same", same(partitions)).join(touched, "_same", "left_semi")
                      .withColumn("_same", same(keys)).join(renewed, "_same", "left_anti").drop("_same"))
            fresh = stage_copy(others.unionByName(fresh), "stream_merge")
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(table))
    return write


def current_rows(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The rows of a stream's table."""
    return spark.read.parquet(table).select(*columns)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------


def daily_attendance_stream(spark: SparkSession, punches: DataFrame, employees: DataFrame,
                            table: str, checkpoint: str, available_now: bool = True):
    """Start the streaming daily-attendance upsert; returns the running query."""
    days = (punches.groupBy("badge_id", "punch_date")
            .agg(F.min("punch_time").alias("checkin"), F.max("punch_time").alias("last")))
    names = employees.select(F.col("emp_id").alias("badge_id"), "full_name", "badge_name")

    def enrich(batch: DataFrame) -> DataFrame:
        return (batch.join(names, "badge_id", "left")
                .withColumn("checkout", F.when(F.col("last") != F.col("checkin"), F.col("last")))
                .select(*ATTENDANCE_COLUMNS))

    writer = (days.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_into(table, ["badge_id", "punch_date"],
                                        {"punch_month": F.trunc("punch_date", "month")}, enrich)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_daily_attendance(spark: SparkSession, base: str, root: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Stream the punches into the daily attendance table and return its current rows."""
    root = root or new_work_dir(spark, "stream_daily_attendance")
    table, ckpt = posixpath.join(root, "table"), posixpath.join(root, "_checkpoint")
    t = Tables(spark, base)
    src = stream_source(spark, table_path(base, "punches"), "punches", files_per_trigger)
    run_to_end(daily_attendance_stream(spark, src, t.employees, table, ckpt))
    return current_rows(spark, table, ATTENDANCE_COLUMNS)


# ---------------------------------------------------------------------------

SALES_BOARD_COLUMNS = ["day", "region_name", "net", "lines"]


def sales_board_stream(spark: SparkSession, lines: DataFrame, t: Tables, table: str, checkpoint: str,
                       available_now: bool = True):
    """Start the streaming daily net sales per region; returns the running query.

    Exact repeated lines are dropped with streaming de-duplication on the
    line key plus two independent 64/32-bit hashes of the whole row, so the
    state keeps a few numbers per line instead of the full row.
    """
    # Hashes skip NULLs, so each value goes with a mark of whether it is there.
    cols = [c for name in lines.columns for c in (F.col(name), F.col(name).isNull())]
    unique = (lines.withColumn("_h1", F.xxhash64(*cols)).withColumn("_h2", F.hash(*cols))
              .dropDuplicates(["family", "doc_entry", "line_num", "_h1", "_h2"]))
    heads = (t.current_headers().filter(F.col("canceled") == "N")
             .select("family", "doc_entry", F.col("u_card_code").alias("customer_code")))
    regions = partner_regions(t.partners, t.territories, key="customer_code").select("customer_code", "region_name")
    fam = F.col("family")
    value = F.when(fam == "invoice", F.col("line_total")).when(fam == "credit", -F.col("line_total")).otherwise(0)
    board = (unique.join(heads, ["family", "doc_entry"], "inner")
             .join(regions, "customer_code", "left")
             .groupBy(day("doc_date").alias("day"), "region_name")
             .agg(sum_total(value).alias("net"), F.count(F.lit(1)).alias("lines")))
    writer = (board.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_into(table, ["day", "region_name"], {"month": F.trunc("day", "month")})))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_sales_by_day_region(spark: SparkSession, base: str, root: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Stream document lines into the intraday sales board and return its current rows."""
    root = root or new_work_dir(spark, "stream_sales_by_day_region")
    table, ckpt = posixpath.join(root, "table"), posixpath.join(root, "_checkpoint")
    t = Tables(spark, base)
    src = stream_source(spark, table_path(base, "doc_lines"), "doc_lines", files_per_trigger)
    run_to_end(sales_board_stream(spark, src, t, table, ckpt))
    return current_rows(spark, table, SALES_BOARD_COLUMNS)


# ---------------------------------------------------------------------------

HEADER_UPSERT_COLUMNS = ["family", "doc_entry", "doc_num", "card_code", "u_card_code", "canceled", "doc_status",
                         "doc_date", "update_date", "doc_total", "paid_sum", "extracted_at"]


def header_upsert_stream(spark: SparkSession, headers: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True):
    """Start the streaming header upsert; returns the running query."""
    latest = latest_version(headers, HEADER_KEY, VERSION_ORDER)
    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_into(table, list(HEADER_KEY), {
                  "document_family": F.col("family"), "entry_block": F.floor(F.col("doc_entry") / ENTRY_BLOCK)},
                  lambda b: b.select(*HEADER_UPSERT_COLUMNS))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_header_upsert(spark: SparkSession, base: str, root: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Stream the header change feed into the keyed current-document table."""
    root = root or new_work_dir(spark, "stream_header_upsert")
    table, ckpt = posixpath.join(root, "table"), posixpath.join(root, "_checkpoint")
    src = stream_source(spark, table_path(base, "doc_headers"), "doc_headers", files_per_trigger)
    run_to_end(header_upsert_stream(spark, src, table, ckpt))
    return current_rows(spark, table, HEADER_UPSERT_COLUMNS)
