"""Incremental and streaming jobs: same result however the input is split, replayed or restarted."""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from erp_marts.operators.documents import current_headers
from erp_marts.plans import staging, workforce
from erp_marts.sources.tables import Tables
from erp_marts.streaming import upserts
from tests.oracle import spark_rows, _sort_key


def rows(df):
    return sorted(spark_rows(df), key=_sort_key)


def split_into_files(df, folder: str, order_col: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files ordered by ``order_col``; returns the file folders in order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    out = []
    for p in range(1, parts + 1):
        path = posixpath.join(folder, f"part{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def feed(spark, parts: list[str], into: str, upto: int) -> None:
    """Copy the first ``upto`` part files into the watched folder (as new files)."""
    for i, part in enumerate(parts[:upto]):
        target = posixpath.join(into, f"batch{i}")
        if not _exists(spark, target):
            spark.read.parquet(part).write.parquet(target)


def _exists(spark, path) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except Exception:
        return False


def test_stream_attendance_survives_restart(spark, sf0001):
    t = Tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-att-")
    parts = split_into_files(t.punches, posixpath.join(work, "parts"), "uploaded_at", 3)
    watched = posixpath.join(work, "incoming")
    table, ckpt = posixpath.join(work, "table"), posixpath.join(work, "ckpt")
    for upto in (2, 3, 3):                      # run, restart with new files, rerun with nothing new
        feed(spark, parts, watched, upto)
        src = upserts.stream_source(spark, watched + "/*", "punches", files_per_trigger=1)
        upserts.run_to_end(upserts.daily_attendance_stream(spark, src, t.employees, table, ckpt))
    got = spark.read.parquet(table).select(*workforce.ATTENDANCE_COLUMNS)
    assert rows(got) == rows(workforce.daily_attendance(t))


def test_stream_header_upsert_matches_current_versions(spark, sf0001):
    t = Tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-hdr-")
    parts = split_into_files(t.doc_headers, posixpath.join(work, "parts"), "extracted_at", 3)
    watched = posixpath.join(work, "incoming")
    table, ckpt = posixpath.join(work, "table"), posixpath.join(work, "ckpt")
    for upto in (1, 3):
        feed(spark, parts, watched, upto)
        src = upserts.stream_source(spark, watched + "/*", "doc_headers", files_per_trigger=1)
        upserts.run_to_end(upserts.header_upsert_stream(spark, src, table, ckpt))
    got = spark.read.parquet(table).select(*upserts.HEADER_UPSERT_COLUMNS)
    want = current_headers(t.doc_headers).select(*upserts.HEADER_UPSERT_COLUMNS)
    assert rows(got) == rows(want)


def test_stream_sales_board_counts_repeated_lines_once(spark, sf0001):
    t = Tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-board-")
    lines = t.doc_lines
    # The last part repeats some earlier lines, as an overlapping extract would.
    parts = split_into_files(lines, posixpath.join(work, "parts"), "doc_date", 2)
    repeat = posixpath.join(work, "parts", "repeat")
    lines.limit(200).write.parquet(repeat)
    parts.append(repeat)
    watched = posixpath.join(work, "incoming")
    table, ckpt = posixpath.join(work, "table"), posixpath.join(work, "ckpt")
    for upto in (2, 3):
        feed(spark, parts, watched, upto)
        src = upserts.stream_source(spark, watched + "/*", "doc_lines", files_per_trigger=1)
        upserts.run_to_end(upserts.sales_board_stream(spark, src, t, table, ckpt))
    got = spark.read.parquet(table).select(*upserts.SALES_BOARD_COLUMNS)
    batch = upserts.stream_sales_by_day_region(spark, sf0001, tempfile.mkdtemp(prefix="stream-board-1-"))
    assert rows(got) == rows(batch)


def test_header_upsert_ignores_batch_split_and_replay(spark, sf0001):
    t = Tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="upsert-")
    yearly = staging.upsert_doc_headers(t, root, "year")
    replayed = staging.upsert_doc_headers(t, root, "year")
    monthly = staging.upsert_doc_headers(t, tempfile.mkdtemp(prefix="upsert-m-"), "month")
    want = rows(current_headers(t.doc_headers))
    assert rows(yearly) == want and rows(replayed) == want and rows(monthly) == want


def test_punch_store_ignores_run_split_and_restart(spark, sf0001):
    t = Tables(spark, sf0001)
    store = tempfile.mkdtemp(prefix="punch-")
    yearly = rows(staging.load_punches_incremental(t, store, "year"))
    again = rows(staging.load_punches_incremental(t, store, "year"))
    monthly = rows(staging.load_punches_incremental(t, tempfile.mkdtemp(prefix="punch-m-"), "month"))
    want = rows(t.punches.groupBy("badge_id", "punch_date", "punch_time", "device_id")
                .agg(F.min("uploaded_at").alias("uploaded_at")))
    assert yearly == want and again == want and monthly == want


def test_sales_refresh_is_idempotent(spark, sf0001):
    t = Tables(spark, sf0001)
    table = "refresh_idempotent_case"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    once = rows(staging.sales_detail_refresh(t, ("2024-07-01", "2025-01-01"), table))
    twice = rows(staging.sales_detail_refresh(t, ("2025-01-01",), table))
    assert once == twice
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_marts_on_staged_tables_match_raw_extract(spark, sf0001):
    raw = Tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="staged-")
    heads, lines = posixpath.join(root, "headers"), posixpath.join(root, "lines")
    staging.stage_doc_headers(raw, "2025-07-01", target=heads)
    staging.stage_doc_lines(raw, "2025-07-01", target=lines)
    staged = Tables.from_staging(spark, sf0001, heads, lines)
    assert staged.prepared
    from erp_marts.plans import finance, sales

    assert rows(sales.sales_detail(staged)) == rows(sales.sales_detail(raw))
    assert rows(finance.vat_reconciliation(staged)) == rows(finance.vat_reconciliation(raw))
    # Family folders are pruned when a mart reads one family.
    plan = sales.open_order_backlog(staged)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(family" in plan


def test_bucketed_staging_joins_lines_to_headers_without_shuffle(spark, sf0001):
    raw = Tables(spark, sf0001)
    heads, lines = "staged_headers_case", "staged_lines_case"
    staging.stage_documents_bucketed(raw, heads, lines, buckets=8)
    staged = Tables.from_staged_tables(spark, sf0001, heads, lines)
    from erp_marts.plans import sales

    df = sales.open_order_backlog(staged)
    assert rows(df) == rows(sales.open_order_backlog(raw))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sales.salesperson_monthly_sales(staged)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines_of_plan = plan.splitlines()
    join = next(i for i, ln in enumerate(lines_of_plan) if "SortMergeJoin [family" in ln)
    scan = next(i for i, ln in enumerate(lines_of_plan) if f"default.{heads}" in ln)
    assert "Bucketed: true" in lines_of_plan[scan]
    assert not any("Exchange" in ln for ln in lines_of_plan[join:scan + 1])
    spark.sql(f"DROP TABLE IF EXISTS {heads}")
    spark.sql(f"DROP TABLE IF EXISTS {lines}")


def test_empty_extract_leaves_the_staged_table_alone(spark, sf0001):
    t = Tables(spark, sf0001)
    target = posixpath.join(tempfile.mkdtemp(prefix="guard-"), "punches")
    day = t.punches.select(F.to_date("punch_date").alias("d")).first().d
    first = staging.skip_empty_extract(t, day, target).first()
    assert first.replaced and first.rows > 0
    before = rows(spark.read.parquet(target))
    empty = staging.skip_empty_extract(t, "2030-01-01", target).first()
    assert (empty.rows, empty.replaced) == (0, False)
    assert rows(spark.read.parquet(target)) == before
