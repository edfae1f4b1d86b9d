"""The nightly load of staging, dimension, fact and mart tables, and its release to readers."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erp_marts.plans import dimensions, inventory, sales, staging
from erp_marts.session import new_work_dir
from erp_marts.sources.sinks import overwrite_table, quoted, stage_copy
from erp_marts.sources.tables import Tables, as_date, as_timestamp


def build_tables(t: Tables, as_of, run_ts, keep: Callable[[DataFrame, str], DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """The warehouse tables by layer and name, each written once by ``keep``, which returns the copy.

    Marts are built from the copies of the facts that they sum up.
    """
    built: dict[tuple[str, str], DataFrame] = {}

    def add(layer: str, name: str, df: DataFrame) -> DataFrame:
        built[layer, name] = keep(df, name)
        return built[layer, name]

    add("staging", "stage_doc_headers", staging.staged_headers(t, as_of, run_ts))
    add("staging", "stage_doc_lines", staging.staged_lines(t, as_of, run_ts))
    add("staging", "stage_partners", staging.staged_master(t, "partners", run_ts))
    add("common", "dim_product", dimensions.dim_product(t))
    add("common", "dim_merchant", dimensions.dim_merchant(t))
    add("common", "dim_salesperson", dimensions.dim_salesperson(t))
    add("common", "dim_warehouse", dimensions.dim_warehouse(t))
    fact = add("warehouse", "sales_detail", sales.sales_detail(t, as_of))
    add("warehouse", "purchase_detail", inventory.purchase_detail(t))
    movements = add("warehouse", "inventory_movements", inventory.inventory_movements(t))
    add("mart", "sales_by_region_month", sales.sales_by_region_month(t, as_of, fact))
    add("mart", "inventory_on_hand", inventory.inventory_on_hand(t, movements))
    add("mart", "open_order_backlog", sales.open_order_backlog(t))
    return built


def nightly_warehouse_load(t: Tables, as_of="2025-01-01", run_ts="2025-01-01 12:00:00",
                           root: str | None = None) -> DataFrame:
    """Rebuild the warehouse under ``root/<layer>/<table>`` and report each table's rows and line total.

    All tables are computed before the first one is replaced, so a run that fails on the way
    leaves the last night's tables, and can be repeated.  A table without new rows stays.
    """
    root = root or new_work_dir(t.spark, "nightly_warehouse_load")
    fresh = build_tables(t, as_of, run_ts, lambda df, name: stage_copy(df, "nightly_warehouse_load"))
    report = []
    for (layer, name), df in fresh.items():
        total = F.sum("line_total") if "line_total" in df.columns else F.lit(None)
        rows, control = df.agg(F.count(F.lit(1)), total.cast("decimal(38,6)")).first()
        if rows:
            overwrite_table(df, posixpath.join(root, layer, name))
        report.append((layer, name, rows, control, rows > 0))
    return t.spark.createDataFrame(
        report, "layer string, table_name string, rows bigint, control_total decimal(38,6), replaced boolean")


#: One row per night and table: the order of the nights, and the set of tables, NULL if refused.
RELEASES = "number int, as_of date, table_name string, rows bigint, table_set string"


def _set_table(store: str, table_set: str, name: str) -> str:
    return f"{store}_set_{table_set}_{name}"


def _releases(spark: SparkSession, store: str) -> list:
    """What has been released so far, the newest first; a night that was tried again counts once."""
    if not spark.catalog.tableExists(f"{store}_releases"):
        return []
    latest = F.max(F.struct("number", "rows", "table_set")).alias("r")
    return (spark.table(f"{store}_releases").groupBy("as_of", "table_name").agg(latest)
            .select("as_of", "table_name", "r.*").orderBy(F.desc("number"), "table_name").collect())


def _stored_sets(releases: list, keep: int) -> list[str]:
    """The newest published sets, live one first."""
    return list(dict.fromkeys(r.table_set for r in releases if r.table_set))[:keep]


def released_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Table ``name`` of the set that readers see now."""
    live = _stored_sets(_releases(spark, store), 1)
    if not live:
        raise LookupError(f"nothing has been released in {store}")
    return spark.table(_set_table(store, live[0], name))


def _drop_sets(spark: SparkSession, store: str, but: list[str]) -> None:
    """Drop the tables of all sets of ``store`` but some."""
    for row in spark.sql(f"SHOW TABLES LIKE '{store}_set_*'").collect():
        if not any(row.tableName.startswith(_set_table(store, s, "")) for s in but):
            spark.sql(f"DROP TABLE {quoted(row.tableName)}")


def _with_clean_documents(t: Tables, store: str, table_set: str) -> Tables:
    """The same tables over the clean documents of a set, which are stored when first asked for."""
    headers, lines = (_set_table(store, table_set, name) for name in ("doc_headers", "doc_lines"))
    if not t.spark.catalog.tableExists(lines):
        staging.clean_documents(t, headers, lines)
    return t.with_clean_documents(t.spark.table(headers), t.spark.table(lines))


def release_night(t: Tables, as_of: str | dt.date, store: str, keep: int = 2, clean_set: str | None = None) -> None:
    """Build all tables of a night as a new set and let readers see it, then drop old sets.

    The set becomes the live one when its rows are appended to ``<store>_releases``, which is a
    single file and so a single step.  A night with an empty table is refused, and one that
    stops on the way leaves no row: readers keep the set they had.  The next night drops what
    was left behind.  A night that is live already is not built again.

    All tables are built from documents that are cleaned once.  Nights over the same extracts
    share them if they name one ``clean_set``; it stays until a night without it.
    """
    spark, as_of = t.spark, as_date(as_of)
    before = _releases(spark, store)
    live = _stored_sets(before, 1)
    if any(r.as_of == as_of and r.table_set in live for r in before):
        return
    table_set = uuid.uuid4().hex[:12]

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.saveAsTable(_set_table(store, table_set, name))
        return spark.table(_set_table(store, table_set, name))

    clean = _with_clean_documents(t, store, clean_set or uuid.uuid4().hex[:12])
    built = build_tables(clean, as_of, as_timestamp(as_of), save)
    rows = {name: df.count() for (_, name), df in built.items()}
    number = max((r.number for r in before), default=0) + 1
    published = table_set if all(rows.values()) else None
    (spark.createDataFrame([(number, as_of, name, n, published) for name, n in rows.items()], RELEASES)
     .coalesce(1).write.mode("append").saveAsTable(f"{store}_releases"))
    stored = _stored_sets(_releases(spark, store), keep)
    _drop_sets(spark, store, [*stored, clean_set] if clean_set else stored)


def warehouse_release(t: Tables, nights: Iterable[str | dt.date], store: str | None = None, keep: int = 2) -> DataFrame:
    """Release each night in turn, and report every night's tables with their rows and state.

    ``live`` is the set that readers see, ``kept`` and ``removed`` are older ones, and a night
    was ``refused`` if one of its tables had no rows.
    """
    store = store or f"warehouse_{uuid.uuid4().hex[:12]}"
    clean_set = uuid.uuid4().hex[:12]
    for night in nights:
        release_night(t, night, store, keep, clean_set)
    releases = _releases(t.spark, store)
    stored = _stored_sets(releases, keep)
    _drop_sets(t.spark, store, stored)

    def state(table_set: str | None) -> str:
        if table_set is None:
            return "refused"
        return "removed" if table_set not in stored else "kept" if stored.index(table_set) else "live"

    return t.spark.createDataFrame([(r.as_of, r.table_name, r.rows, state(r.table_set)) for r in releases],
                                   "as_of date, table_name string, rows bigint, state string")
