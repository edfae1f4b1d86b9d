"""Staging and load jobs: typed copies of the extracts and incremental loads.

Staging reads every extract with its declared schema, applies only the
cleaning its consumers rely on, stamps the load time and replaces the
previous copy.  The incremental jobs keep their progress (applied batches,
upload watermark) in small tables next to the data they maintain, so a rerun
after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erp_marts.functions.scalar import (
    add_months, blank_to_null, clean_email, date_lit, squeeze_name, strip_controls, trim_ws, ts_lit,
)
from erp_marts.operators.documents import HEADER_KEY, VERSION_ORDER, WIDE_HEADER_COLUMNS, latest_version
from erp_marts.plans.sales import sales_detail, trailing_year_cutoff
from erp_marts.schemas import MONEY, PUNCHES
from erp_marts.session import new_work_dir
from erp_marts.sources.sinks import (
    append_table, ensure_partitioned_table, nonempty_guard, overwrite_table, quoted, read_if_exists, replace_window, stage_copy,
)
from erp_marts.sources.tables import Tables, as_date, as_timestamp

LOG = logging.getLogger(__name__)
DEFAULT_RUN_TS = "2025-07-01 00:00:00"
STAGING_MONTHS = 48


def _stamp(df: DataFrame, run_ts) -> DataFrame:
    return df.withColumn("loaded_at", ts_lit(as_timestamp(run_ts)))


def publish(df: DataFrame, target: str | None, purpose: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``target`` (or a fresh work folder) with ``df`` and read it back.

    With ``partition_by`` the table is stored in one folder per value, so
    readers filtering on those columns skip the other folders.
    """
    spark = df.sparkSession
    path = target or new_work_dir(spark, purpose)
    overwrite_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------------------
# Documents


def staged_headers(t: Tables, as_of="2025-07-01", run_ts=DEFAULT_RUN_TS,
                   months: int = STAGING_MONTHS) -> DataFrame:
    """Current version of each header of the trailing ``months``, cleaned and stamped."""
    cutoff = ts_lit(add_months(as_date(as_of), -months))
    current = t.current_headers(keep_wide=WIDE_HEADER_COLUMNS)
    cols = [strip_controls("comments").alias("comments") if c == "comments" else F.col(c)
            for c in t.doc_headers.columns]
    return _stamp(current.filter(F.col("doc_date") >= cutoff).select(*cols), run_ts)


def stage_doc_headers(t: Tables, as_of="2025-07-01", run_ts=DEFAULT_RUN_TS,
                      target: str | None = None) -> DataFrame:
    """Replace the header staging table with the current trailing-window headers.

    The table is stored by document family, so marts reading one family
    prune the others.
    """
    return publish(staged_headers(t, as_of, run_ts), target, "stage_doc_headers", ["family"])


def staged_lines(t: Tables, as_of="2025-07-01", run_ts=DEFAULT_RUN_TS,
                 months: int = STAGING_MONTHS) -> DataFrame:
    """Repeat-free lines of the trailing ``months`` by their own date, stamped."""
    cutoff = ts_lit(add_months(as_date(as_of), -months))
    lines = t.doc_lines.filter(F.col("doc_date") >= cutoff)
    return _stamp(lines if t.prepared else lines.distinct(), run_ts)


def stage_doc_lines(t: Tables, as_of="2025-07-01", run_ts=DEFAULT_RUN_TS,
                    target: str | None = None) -> DataFrame:
    """Replace the line staging table with the trailing-window lines, stored by family."""
    return publish(staged_lines(t, as_of, run_ts), target, "stage_doc_lines", ["family"])


def stage_documents_bucketed(t: Tables, headers_table: str, lines_table: str, as_of="2025-07-01",
                             run_ts=DEFAULT_RUN_TS, buckets: int = 64) -> None:
    """Stage headers and lines as catalog tables bucketed and sorted on the document key.

    Both tables use the same bucket count on ``(family, doc_entry)``, so the
    marts' header-line joins read matching buckets side by side without
    shuffling either table; see :meth:`Tables.from_staged_tables`.
    """
    _save_bucketed(staged_headers(t, as_of, run_ts).repartition(buckets, *HEADER_KEY), headers_table, buckets)
    _save_bucketed(staged_lines(t, as_of, run_ts).repartition(buckets, *HEADER_KEY), lines_table, buckets)


def _save_bucketed(df: DataFrame, name: str, buckets: int) -> None:
    """Save rows that are dealt out by document key already, so each bucket is one file."""
    df.write.mode("overwrite").bucketBy(buckets, *HEADER_KEY).sortBy(*HEADER_KEY).saveAsTable(name)


def clean_documents(t: Tables, headers_table: str, lines_table: str, buckets: int = 64) -> None:
    """Save the current headers and distinct lines of all dates, bucketed on the document key.

    Jobs that build many marts clean the documents once this way: marts over
    :meth:`Tables.with_clean_documents` shuffle neither table again for the header-line joins.
    """
    headers = t.doc_headers.repartition(buckets, *HEADER_KEY)
    _save_bucketed(latest_version(headers, HEADER_KEY, VERSION_ORDER), headers_table, buckets)
    _save_bucketed(t.doc_lines.repartition(buckets, *HEADER_KEY).distinct(), lines_table, buckets)


MASTER_TABLES = ("partners", "products", "item_groups", "employees", "code_lookups")


def staged_master(t: Tables, name: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """All rows of a master table, stamped."""
    if name not in MASTER_TABLES:
        raise ValueError(f"not a master table: {name}")
    return _stamp(t[name], run_ts)


def stage_master(t: Tables, name: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Full typed copy of a master table with a load stamp."""
    return publish(staged_master(t, name, run_ts), target, f"stage_{name}")


def stage_partners(t: Tables, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Full copy of the partner master; leads stay, nothing is trimmed."""
    return stage_master(t, "partners", run_ts, target)


def stage_masters(t: Tables, run_ts=DEFAULT_RUN_TS, root: str | None = None) -> dict[str, DataFrame]:
    """Stage every master table under ``root/<name>``; returns the staged copies by name."""
    root = root or new_work_dir(t.spark, "stage_masters")
    return {name: stage_master(t, name, run_ts, posixpath.join(root, name)) for name in MASTER_TABLES}


# ---------------------------------------------------------------------------
# Hand-kept sheets


def _whole_number(c: F.Column) -> F.Column:
    """Digits with optional comma thousands separators as money; NULL when unreadable."""
    ok = c.rlike(r"^[0-9]{1,3}(,[0-9]{3})+$") | c.rlike(r"^[0-9]+$")
    return F.when(ok, F.regexp_replace(c, ",", "")).try_cast(MONEY)


def _year_month(c: F.Column) -> F.Column:
    """First day of the month from ``YYYY-MM-DD`` or ``M/YYYY``; NULL when unreadable."""
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    slash = F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{4}$"),
                   F.try_to_date(F.concat(F.lit("1/"), c), "d/M/yyyy"))
    return F.trunc(F.coalesce(iso, slash), "month")


def typed_sales_targets(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Typed target rows and the quarantined rows with a reason.

    Every value is trimmed first.  A row whose sales code, month or target is
    empty or unreadable is quarantined with its raw values and the first
    failing column as reason.
    """
    raw = t.sales_targets
    trimmed = raw.select(*[trim_ws(c).alias(c) for c in raw.columns])
    slp = F.col("slp_code").try_cast("int")
    ym = _year_month(F.col("year_month"))
    target = _whole_number(F.col("target"))
    dealer = F.when(F.col("dealer_target") != "", _whole_number(F.col("dealer_target")))
    typed = trimmed.select(
        "dealer_code", "dealer_name", "salesman",
        slp.alias("slp_code"), ym.alias("year_month"), target.alias("target"),
        dealer.alias("dealer_target"),
        F.struct(*[F.col(c) for c in raw.columns]).alias("_raw"))
    reason = (F.when(F.col("slp_code").isNull(), F.lit("slp_code empty or not an integer"))
              .when(F.col("year_month").isNull(), F.lit("year_month empty or not YYYY-MM-DD / M/YYYY"))
              .when(F.col("target").isNull(), F.lit("target empty, too large or not a whole number")))
    flagged = typed.withColumn("reason", reason)
    good = (flagged.filter(F.col("reason").isNull())
            .select("dealer_code", "dealer_name", "salesman", "slp_code", "year_month", "target",
                    "dealer_target").distinct())
    bad = flagged.filter(F.col("reason").isNotNull()).select("_raw.*", "reason")
    return good, bad


def stage_sales_targets(t: Tables, target: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Replace the staged target table; untypable rows go to the quarantine table."""
    good, bad = typed_sales_targets(t)
    stored = publish(good, target, "stage_sales_targets")
    publish(bad, quarantine, "stage_sales_targets_quarantine")
    return stored


def staff_directory(t: Tables) -> DataFrame:
    """Staff with cleaned names and usable company addresses."""
    return t.employees.select(
        "emp_id", squeeze_name("full_name").alias("full_name"), "badge_name", "department",
        clean_email("company_email").alias("company_email"), "slp_code", "is_active")


def stage_staff_directory(t: Tables, target: str | None = None) -> DataFrame:
    """Replace the staged staff directory (cleaned names, usable company addresses)."""
    return publish(staff_directory(t), target, "stage_staff_directory")


def customer_classes(t: Tables, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Typed customer classification sheet, one row per sheet row.

    Values are trimmed and blanks become NULL; customer codes are upper-cased
    to match partner codes; class keys keep their leading zeros.
    """
    raw = t.customer_classes
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    v = {c: blank_to_null(c) for c in raw.columns}
    updated = F.when(v["updated_time"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                     F.try_to_date(F.substring(v["updated_time"], 1, 10), "yyyy-MM-dd"))
    return _stamp(raw.select(
        F.upper(v["cust_code"]).alias("cust_code"),
        v["cust_type"].alias("cust_type"), v["channel"].alias("channel"),
        v["cust_group"].alias("cust_group"), v["class_key"].alias("class_key"),
        updated.alias("updated_time"),
        v["check_unique"].try_cast("int").alias("check_unique")), run_ts)


def stage_customer_classes(t: Tables, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the staged customer class table with the typed, load-stamped sheet."""
    return publish(customer_classes(t, run_ts), target, "stage_customer_classes")


def import_sales_adjustments(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS,
                             target: str | None = None) -> DataFrame:
    """Replace the staged time-adjustment table with the sheet's CSV export at ``path``.

    Columns are found by name, so the sheet may have more of them, in any order.
    """
    sheet = read_sheet(spark, path)
    return stage_sales_adjust_time(Tables.from_frames(spark, sales_time_adjustments=sheet), run_ts, target)


def typed_sales_adjustments(t: Tables) -> DataFrame:
    """The sales time-adjustment sheet with clean customer codes, dates and numbers; NULL where unreadable.

    Dates are ``YYYY-MM-DD`` or ``D/M/YYYY``.
    """
    number = lambda c: F.trim(c).try_cast("int").alias(c)
    text = F.trim("from_date")
    iso = F.regexp_replace(text, "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$2-$1")
    return t.sales_time_adjustments.select(
        number("slp_code"), F.upper(blank_to_null("cust_code")).alias("cust_code"),
        F.when(iso.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), iso).try_cast("date").alias("from_date"),
        number("new_slp_code"))


def stage_sales_adjust_time(t: Tables, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the typed staging copy of the sales time-adjustment sheet."""
    return publish(_stamp(typed_sales_adjustments(t), run_ts), target, "stage_sales_adjust_time")


def stage_master_tables(t: Tables, run_ts=DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    """Stage products, item groups, employees and code lookups, and return all their rows.

    ``table_name`` tells the tables apart; columns that a table lacks are NULL.
    """
    root = root or new_work_dir(t.spark, "stage_master_tables")
    names = ("products", "item_groups", "employees", "code_lookups")
    staged = [stage_master(t, name, run_ts, posixpath.join(root, name)).withColumn("table_name", F.lit(name))
              for name in names]
    whole = staged[0]
    for part in staged[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    first = [c for c in whole.columns if c not in ("table_name", "loaded_at")]
    return whole.select("table_name", *first, "loaded_at")


def read_sheet(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a sheet export with every column as text and trimmed column names."""
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    elif fmt == "json":
        df = spark.read.option("primitivesAsString", True).json(path)
    else:
        raise ValueError(fmt)
    return df.toDF(*[c.strip() for c in df.columns])


def stage_sheet(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS, target: str | None = None,
                fmt: str = "csv") -> DataFrame:
    """Copy a hand-kept sheet export (e.g. sales time adjustments) with a load stamp."""
    df = read_sheet(spark, path, fmt)
    df = df.select(*[blank_to_null(c).alias(c) for c in df.columns])
    return publish(_stamp(df, run_ts), target, "stage_sheet")


# ---------------------------------------------------------------------------
# Checks and guarded loads


def line_problems(t: Tables) -> DataFrame:
    """Failed rules per distinct line: ``(family, doc_entry, line_num, reason)``.

    Reasons: ``no_header``, ``unknown_item``, ``unknown_warehouse`` and
    ``bad_quantity``.  A line may fail several; NULL item or warehouse is not
    a failure.
    """
    lines = t.doc_lines.distinct()
    heads = t.doc_headers.select("family", "doc_entry").distinct().withColumn("_h", F.lit(True))
    items = t.products.select("item_code").distinct().withColumn("_i", F.lit(True))
    whs = (t.code_lookups.filter(F.col("kind") == "warehouse")
           .select(F.col("code").alias("whs_code")).distinct().withColumn("_w", F.lit(True)))
    checked = (lines.join(heads, ["family", "doc_entry"], "left")
               .join(items, "item_code", "left")
               .join(whs, "whs_code", "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("_h").isNull(), F.lit("no_header")),
        F.when(F.col("item_code").isNotNull() & F.col("_i").isNull(), F.lit("unknown_item")),
        F.when(F.col("whs_code").isNotNull() & F.col("_w").isNull(), F.lit("unknown_warehouse")),
        F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))))
    return checked.withColumn("reasons", reasons)


def validate_doc_lines(t: Tables, clean_target: str | None = None,
                       quarantine_target: str | None = None) -> DataFrame:
    """Write passing lines to the clean table and failing ones, with reasons, to quarantine.

    Returns one row per failed rule of a line.
    """
    checked = stage_copy(line_problems(t), "validate_doc_lines")  # checked once for both tables
    cols = t.doc_lines.columns
    clean = checked.filter(F.size("reasons") == 0).select(*cols)
    failed = checked.filter(F.size("reasons") > 0).select(*cols, "reasons")
    publish(clean, clean_target, "validate_doc_lines_clean")
    stored = publish(failed, quarantine_target, "validate_doc_lines_quarantine")
    return (stored.select("family", "doc_entry", "line_num", F.explode("reasons").alias("reason"))
            .distinct())


def skip_empty_extract(t: Tables, day: str | dt.date = "2024-11-15",
                       target: str | None = None) -> DataFrame:
    """Replace the staged punch table with one day's extract unless it is empty.

    Returns one row ``(day, rows, replaced)``; an empty extract writes nothing
    and leaves the target as it was, so an outage never wipes the table.
    """
    d = as_date(day)
    spark = t.spark
    extract = t.punches.filter(F.to_date("punch_date") == date_lit(d))
    path = target or new_work_dir(spark, "skip_empty_extract")
    if nonempty_guard(extract):
        overwrite_table(extract, path)
        rows = spark.read.schema(PUNCHES).parquet(path).count()
        replaced = True
    else:
        LOG.warning("punch extract for %s is empty; the staged table at %s was left as it was", d, path)
        rows, replaced = 0, False
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("rows", T.LongType()),
                           T.StructField("replaced", T.BooleanType())])
    return spark.createDataFrame([(d, rows, replaced)], schema)


# ---------------------------------------------------------------------------
# Incremental loads with recorded progress


def merge_header_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current table after one batch: per key the greatest ``(update_date, extracted_at)``."""
    both = batch if current is None else current.unionByName(batch)
    return latest_version(both, HEADER_KEY, VERSION_ORDER)


#: Documents per storage block of the keyed header table.  Numbers are handed out in order,
#: so a block holds documents of similar age and a day's batch touches few blocks.
ENTRY_BLOCK = 100_000


def upsert_doc_headers(t: Tables, root: str | None = None, batch_unit: str = "year",
                       block_size: int = ENTRY_BLOCK) -> DataFrame:
    """Merge header extract batches into the keyed table of current documents.

    Batches are the extract's rows grouped by ``batch_unit`` of
    ``extracted_at`` and applied in order.  The keyed table is stored by
    family and block of document numbers; a document never changes block, so
    a merge reads and rewrites only the blocks its batch touches (dynamic
    partition overwrite), after staging the merged rows.  The greatest
    extraction time merged so far is recorded after each batch.  The next run
    merges the rows from that time on, inclusive, and those without a time:
    merging is idempotent, so rows merged twice change nothing, and a merge
    that stopped before it was recorded is simply redone.  Returns the table.
    """
    spark = t.spark
    root = root or new_work_dir(spark, "upsert_doc_headers")
    log_path, table_path = posixpath.join(root, "_merged"), posixpath.join(root, "current")
    stored_schema = T.StructType(t.doc_headers.schema.fields + [T.StructField("entry_block", T.LongType(), True)])
    log_schema = "merged_to timestamp_ntz, merged_at timestamp"
    log = read_if_exists(spark, log_path, log_schema)
    mark = log.agg(F.max("merged_to")).first()[0] if log is not None else None

    extracted = F.col("extracted_at")
    block = F.floor(F.col("doc_entry") / F.lit(block_size)).cast("long")
    extract = t.doc_headers.withColumn("entry_block", block)
    if mark is not None:
        extract = extract.filter(extracted.isNull() | (extracted >= ts_lit(mark)))
    batches = (extract.groupBy(F.date_trunc(batch_unit, extracted).alias("unit"))
               .agg(F.min(extracted).alias("first"), F.max(extracted).alias("last"))
               .orderBy(F.col("unit").asc_nulls_last()).collect())
    for b in batches:
        mine = extracted.isNull() if b["last"] is None else extracted.between(ts_lit(b["first"]), ts_lit(b["last"]))
        batch = extract.filter(mine)
        current = read_if_exists(spark, table_path, stored_schema)
        if current is not None:
            touched = batch.select("family", "entry_block").distinct()
            current = current.join(touched, ["family", "entry_block"], "left_semi").select(*batch.columns)
        merged = stage_copy(merge_header_batch(current, batch), "upsert_doc_headers")
        # What comes again from the last run rewrites nothing unless it brings something new.
        again = mark is not None and (b["last"] is None or b["first"] == mark)
        if again and current is not None and merged.exceptAll(current.select(*merged.columns)).isEmpty():
            continue
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("family", "entry_block").parquet(table_path))
        if b["last"] is not None:
            append_table(spark.createDataFrame([(b["last"], dt.datetime.now())], log_schema), log_path)
    stored = read_if_exists(spark, table_path, stored_schema)
    if stored is None:
        return spark.createDataFrame([], t.doc_headers.schema)
    return stored.select(*t.doc_headers.columns)


PUNCH_KEY = ["badge_id", "punch_date", "punch_time", "device_id"]
STORE_SCHEMA = T.StructType(PUNCHES.fields + [T.StructField("punch_month", T.DateType(), True)])


def load_punch_run(spark: SparkSession, punches: DataFrame, store: str, upto) -> None:
    """One run of the incremental punch load, up to upload time ``upto``.

    Loads the punches uploaded from the stored watermark on and up to
    ``upto``.  The watermark's own time is included, as punches may arrive
    later with the same upload time.  Of each punch the earliest upload
    counts, and punches that the store already holds are skipped; only the
    punch months of the run are read for that.  Then the rows are appended and
    the watermark advances, so a run that stopped in between can be repeated.
    """
    mark_path = posixpath.join(store, "_watermark")
    data_path = posixpath.join(store, "punches")
    mark_schema = "watermark timestamp_ntz, run_at timestamp"
    marks = read_if_exists(spark, mark_path, mark_schema)
    last = marks.agg(F.max("watermark")).first()[0] if marks is not None else None
    new = punches.filter(F.col("uploaded_at") <= ts_lit(as_timestamp(upto)))
    if last is not None:
        new = new.filter(F.col("uploaded_at") >= ts_lit(last))
    new = (new.groupBy(*PUNCH_KEY).agg(F.min("uploaded_at").alias("uploaded_at"))
           .withColumn("punch_month", F.trunc(F.to_date("punch_date"), "month")))
    stored = read_if_exists(spark, data_path, STORE_SCHEMA)
    if stored is not None:
        new = new.join(stored_punches(stored, new), [new[c].eqNullSafe(F.col(f"stored_{c}")) for c in PUNCH_KEY],
                       "left_anti")
    append_table(new.select(*PUNCHES.fieldNames(), "punch_month"), data_path, ["punch_month"])
    append_table(spark.createDataFrame([(as_timestamp(upto), dt.datetime.now())], mark_schema), mark_path)


def stored_punches(store: DataFrame, new: DataFrame) -> DataFrame:
    """Keys of the stored punches of the months in ``new``, which prune the store's partitions."""
    months = [row[0] for row in new.select("punch_month").distinct().collect()]
    wanted = F.col("punch_month").isNull() | F.col("punch_month").isin([m for m in months if m is not None])
    return store.filter(wanted).select(*[F.col(c).alias(f"stored_{c}") for c in PUNCH_KEY])


def load_punches_incremental(t: Tables, store: str | None = None, run_unit: str = "year") -> DataFrame:
    """Append newly uploaded punches to the punch store, run after run.

    The extract is replayed as successive runs, one per ``run_unit`` of
    ``uploaded_at``; returns the store after the last run.
    """
    spark = t.spark
    store = store or new_work_dir(spark, "load_punches_incremental")
    punches = t.punches
    fmt = {"year": "yyyy", "month": "yyyy-MM"}[run_unit]
    ends = (punches.groupBy(F.date_format("uploaded_at", fmt).alias("run"))
            .agg(F.max("uploaded_at").alias("upto")).orderBy("run").collect())
    for r in ends:
        load_punch_run(spark, punches, store, r["upto"])
    return read_punch_store(spark, store)


def read_punch_store(spark: SparkSession, store: str) -> DataFrame:
    stored = read_if_exists(spark, posixpath.join(store, "punches"), STORE_SCHEMA)
    return spark.createDataFrame([], PUNCHES) if stored is None else stored.select(*PUNCHES.fieldNames())


# ---------------------------------------------------------------------------
# Window refresh of the stored sales fact


def refresh_sales_detail(t: Tables, table: str, as_of) -> None:
    """Replace the stored sales fact's trailing window with a fresh extract.

    The fresh window is computed from the sources and staged before the
    stored table is touched; older months are left as they are.
    """
    as_of = as_date(as_of)
    fresh = sales_detail(t, as_of)
    schema = T.StructType(fresh.schema.fields + [T.StructField("doc_month", T.DateType(), True)])
    ensure_partitioned_table(t.spark, table, schema, "doc_month")
    replace_window(fresh, table, "doc_date", ts_lit(trailing_year_cutoff(as_of)), "doc_month")


def sales_detail_refresh(t: Tables, runs=("2024-07-01", "2025-01-01"),
                         table: str | None = None) -> DataFrame:
    """Run the daily refresh for each ``as_of`` in ``runs`` and return the stored fact."""
    table = table or f"sales_fact_{uuid.uuid4().hex[:12]}"
    for as_of in runs:
        refresh_sales_detail(t, table, as_of)
    return t.spark.table(quoted(table)).drop("doc_month")
