"""Job entry points: one function per mart or load job.

Each takes a Spark session and the folder that holds the raw extracts
(``<base>/<table>.parquet``) plus the job's business parameters with their
defaults, and returns the result as a lazy DataFrame.  Jobs that maintain a
stored table also take the table's location; when it is omitted they work in
a fresh folder under the session's shared state folder and return what they
stored.  A scheduler calls these with its own ``as_of`` / ``run_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erp_marts.plans import (
    analytics, closing, corrections, dimensions, finance, history, inventory, nightly, quality, reports, sales, staging, supply, targets,
    valuation, workforce,
)
from erp_marts.session import new_work_dir
from erp_marts.streaming import upserts
from erp_marts.plans.staging import publish
from erp_marts.sources.tables import Tables


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# -- sales -------------------------------------------------------------------

def sales_detail(spark: SparkSession, base: str, as_of="2025-01-01") -> DataFrame:
    return sales.sales_detail(_t(spark, base), as_of)


def sales_detail_signed(spark: SparkSession, base: str, as_of="2025-01-01", doc_nums=()) -> DataFrame:
    return sales.sales_detail_signed(_t(spark, base), as_of, [int(n) for n in doc_nums] or None)


def sales_reassignment(spark: SparkSession, base: str, as_of="2025-01-01",
                       rules=sales.DEFAULT_REASSIGNMENT_RULES) -> DataFrame:
    return sales.sales_reassignment(_t(spark, base), as_of, rules)


def sales_by_region_month(spark: SparkSession, base: str, as_of="2025-01-01") -> DataFrame:
    return sales.sales_by_region_month(_t(spark, base), as_of)


def sales_margin(spark: SparkSession, base: str, since="2024-01-01") -> DataFrame:
    return sales.sales_margin(_t(spark, base), since)


def gross_margin_by_group_brand(spark: SparkSession, base: str, since="2024-01-01") -> DataFrame:
    return sales.gross_margin_by_group_brand(_t(spark, base), since)


def sales_out(spark: SparkSession, base: str, since="2024-01-01") -> DataFrame:
    return sales.sales_out(_t(spark, base), since)


def quiet_customers(spark: SparkSession, base: str, as_of="2025-01-01", quiet_days=90) -> DataFrame:
    return sales.quiet_customers(_t(spark, base), as_of, int(quiet_days))


def salesperson_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    return sales.salesperson_monthly_sales(_t(spark, base))


def top_customers_by_region(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return sales.top_customers_by_region(_t(spark, base), int(k))


def open_order_backlog(spark: SparkSession, base: str) -> DataFrame:
    return sales.open_order_backlog(_t(spark, base))


def items_bought_together(spark: SparkSession, base: str, min_invoices: int = 2) -> DataFrame:
    return sales.items_bought_together(_t(spark, base), int(min_invoices))


def sales_allocation(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sales.sales_allocation(t, staging.typed_sales_adjustments(t))


def sales_corrections(spark: SparkSession, base: str, table: str | None = None, upto: str | None = None) -> DataFrame:
    """Post what new extracts change in reported sales (monthly job)."""
    return corrections.sales_corrections(_t(spark, base), table or new_work_dir(spark, "sales_corrections"), upto)


def document_status_history(spark: SparkSession, base: str) -> DataFrame:
    return history.document_status_history(_t(spark, base))


def rebate_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Settle the rebate agreements read off the order book."""
    t = _t(spark, base)
    return sales.rebate_settlement(t, sales.order_agreements(t))


def order_fulfilment(spark: SparkSession, base: str) -> DataFrame:
    return supply.order_fulfilment(_t(spark, base))


def return_rate_by_item(spark: SparkSession, base: str) -> DataFrame:
    return sales.return_rate_by_item(_t(spark, base))


def approx_active_customers(spark: SparkSession, base: str) -> DataFrame:
    return sales.approx_active_customers(_t(spark, base))


def approx_line_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sales.approx_line_value_quantiles(_t(spark, base))


def sales_detail_refresh(spark: SparkSession, base: str, runs=("2024-07-01", "2025-01-01"),
                         table: str | None = None, as_of=None) -> DataFrame:
    """Refresh the stored fact for ``as_of``, or for each date in ``runs``."""
    return staging.sales_detail_refresh(_t(spark, base), runs if as_of is None else (as_of,), table)


def sales_by_customer_class(spark: SparkSession, base: str) -> DataFrame:
    return targets.sales_by_customer_class(_t(spark, base))


# -- targets -----------------------------------------------------------------

def sales_vs_target_base(spark: SparkSession, base: str) -> DataFrame:
    return targets.sales_vs_target_base(_t(spark, base))


def target_attainment(spark: SparkSession, base: str, as_of="2024-11-15", excluded=()) -> DataFrame:
    return targets.target_attainment(_t(spark, base), as_of, excluded)


def quarter_progress(spark: SparkSession, base: str, month="2024-11-01", allowed_emails=None,
                     excluded=()) -> DataFrame:
    return targets.quarter_progress(_t(spark, base), month, allowed_emails, excluded)


def dealer_attainment_monthly(spark: SparkSession, base: str) -> DataFrame:
    return targets.dealer_attainment_monthly(_t(spark, base))


# -- dimensions --------------------------------------------------------------

def dim_product(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.dim_product(_t(spark, base))


def product_departments(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.product_departments(_t(spark, base))


def dim_merchant(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.dim_merchant(_t(spark, base))


def dim_salesperson(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.dim_salesperson(_t(spark, base))


def dim_warehouse(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.dim_warehouse(_t(spark, base))


def dim_calendar(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.dim_calendar(_t(spark, base))


# -- finance -----------------------------------------------------------------

def partner_aging(spark: SparkSession, base: str, as_of="2024-06-30") -> DataFrame:
    return finance.partner_aging(_t(spark, base), as_of)


def overdue_balances(spark: SparkSession, base: str, as_of="2025-01-01") -> DataFrame:
    return finance.overdue_balances(_t(spark, base), as_of)


def partner_balances(spark: SparkSession, base: str, mode: str = "nonzero") -> DataFrame:
    return finance.partner_balances(_t(spark, base), mode)


def partner_balance_check(spark: SparkSession, base: str) -> DataFrame:
    return finance.partner_balance_check(_t(spark, base))


def journal_entry_balance_check(spark: SparkSession, base: str) -> DataFrame:
    return finance.journal_entry_balance_check(_t(spark, base))


def customer_payment_days(spark: SparkSession, base: str) -> DataFrame:
    return finance.customer_payment_days(_t(spark, base))


def journal_detail(spark: SparkSession, base: str) -> DataFrame:
    return finance.journal_detail(_t(spark, base))


def trial_balance(spark: SparkSession, base: str, prefix="1", lo="2024-01-01", hi="2024-12-31") -> DataFrame:
    return finance.trial_balance(_t(spark, base), str(prefix), lo, hi)


def receivable_rollforward(spark: SparkSession, base: str) -> DataFrame:
    return finance.receivable_rollforward(_t(spark, base))


def vat_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return finance.vat_reconciliation(_t(spark, base))


def period_kpis(spark: SparkSession, base: str, year: int = 2024, target: str | None = None) -> DataFrame:
    """Write the period KPI table of ``year`` (monthly job) and return it."""
    return publish(finance.period_kpis(_t(spark, base), int(year)), target, "period_kpis")


def fiscal_year_kpis(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    return finance.fiscal_year_kpis(_t(spark, base), int(year))


def balance_sheet(spark: SparkSession, base: str) -> DataFrame:
    return finance.balance_sheet(_t(spark, base))


def income_statement(spark: SparkSession, base: str) -> DataFrame:
    return finance.income_statement(_t(spark, base))


def cash_flow(spark: SparkSession, base: str) -> DataFrame:
    return finance.cash_flow(_t(spark, base))


def month_end_close(spark: SparkSession, base: str, month: str = "2024-12", table: str | None = None) -> DataFrame:
    """Run and store the closing checks of a month (monthly job)."""
    return closing.month_end_close(_t(spark, base), month, table or new_work_dir(spark, "month_end_close"))


def warehouse_journal(spark: SparkSession, base: str) -> DataFrame:
    return finance.warehouse_journal(_t(spark, base))


# -- purchasing and inventory ------------------------------------------------

def purchase_detail(spark: SparkSession, base: str) -> DataFrame:
    return inventory.purchase_detail(_t(spark, base))


def landed_cost(spark: SparkSession, base: str, lo="2024-01-01", hi="2024-12-31") -> DataFrame:
    return inventory.landed_cost(_t(spark, base), lo, hi)


def inventory_movements(spark: SparkSession, base: str) -> DataFrame:
    return inventory.inventory_movements(_t(spark, base))


def inventory_on_hand(spark: SparkSession, base: str) -> DataFrame:
    return inventory.inventory_on_hand(_t(spark, base))


def inventory_valuation(spark: SparkSession, base: str) -> DataFrame:
    return inventory.inventory_valuation(_t(spark, base))


def stock_turnover(spark: SparkSession, base: str) -> DataFrame:
    return inventory.stock_turnover(_t(spark, base))


def goods_received_not_invoiced(spark: SparkSession, base: str, as_of="2024-12-31") -> DataFrame:
    return supply.goods_received_not_invoiced(_t(spark, base), as_of)


def replenishment_proposal(spark: SparkSession, base: str, as_of="2024-12-31", window_days: int = 90,
                           cover_days: int = 30) -> DataFrame:
    return supply.replenishment_proposal(_t(spark, base), as_of, int(window_days), int(cover_days))


def fifo_cost_of_sales(spark: SparkSession, base: str) -> DataFrame:
    return valuation.fifo_cost_of_sales(_t(spark, base))


def stock_age(spark: SparkSession, base: str, run_ts="2025-01-01 12:00:00") -> DataFrame:
    return inventory.stock_age(_t(spark, base), run_ts)


def serial_movements(spark: SparkSession, base: str, as_of="2025-01-01") -> DataFrame:
    return inventory.serial_movements(_t(spark, base), as_of)


def serial_current_location(spark: SparkSession, base: str) -> DataFrame:
    return inventory.serial_current_location(_t(spark, base))


def document_chain_root(spark: SparkSession, base: str) -> DataFrame:
    return inventory.document_chain_root(_t(spark, base))


# -- workforce ---------------------------------------------------------------

def daily_attendance(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Overwrite the daily attendance table (daily job) and return it."""
    return publish(workforce.daily_attendance(_t(spark, base)), target, "daily_attendance")


def monthly_timesheet(spark: SparkSession, base: str, as_of="2024-11-16") -> DataFrame:
    return workforce.monthly_timesheet(_t(spark, base), as_of)


def attendance_exceptions(spark: SparkSession, base: str) -> DataFrame:
    return workforce.attendance_exceptions(_t(spark, base))


def earliest_attendance_rows(spark: SparkSession, base: str) -> DataFrame:
    return workforce.earliest_attendance_rows(_t(spark, base))


def login_activity(spark: SparkSession, base: str) -> DataFrame:
    return workforce.login_activity(_t(spark, base))


# -- staging and loads -------------------------------------------------------

def stage_doc_headers(spark: SparkSession, base: str, as_of="2025-07-01", run_ts=staging.DEFAULT_RUN_TS,
                      target: str | None = None) -> DataFrame:
    return staging.stage_doc_headers(_t(spark, base), as_of, run_ts, target)


def stage_doc_lines(spark: SparkSession, base: str, as_of="2025-07-01", run_ts=staging.DEFAULT_RUN_TS,
                    target: str | None = None) -> DataFrame:
    return staging.stage_doc_lines(_t(spark, base), as_of, run_ts, target)


def stage_partners(spark: SparkSession, base: str, run_ts=staging.DEFAULT_RUN_TS,
                   root: str | None = None) -> DataFrame:
    """Stage all master tables (partners, products, item groups, employees, code lists); return partners."""
    return staging.stage_masters(_t(spark, base), run_ts, root)["partners"]


def stage_master(spark: SparkSession, base: str, name: str, run_ts=staging.DEFAULT_RUN_TS,
                 target: str | None = None) -> DataFrame:
    return staging.stage_master(_t(spark, base), name, run_ts, target)


def stage_sales_targets(spark: SparkSession, base: str, target: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    return staging.stage_sales_targets(_t(spark, base), target, quarantine)


def stage_staff_directory(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return staging.stage_staff_directory(_t(spark, base), target)


def stage_customer_classes(spark: SparkSession, base: str, run_ts=staging.DEFAULT_RUN_TS,
                           target: str | None = None) -> DataFrame:
    return staging.stage_customer_classes(_t(spark, base), run_ts, target)


def validate_doc_lines(spark: SparkSession, base: str, clean_target: str | None = None,
                       quarantine_target: str | None = None) -> DataFrame:
    return staging.validate_doc_lines(_t(spark, base), clean_target, quarantine_target)


def stage_sales_adjust_time(spark: SparkSession, base: str, run_ts=staging.DEFAULT_RUN_TS,
                            target: str | None = None) -> DataFrame:
    return staging.stage_sales_adjust_time(_t(spark, base), run_ts, target)


def stage_master_tables(spark: SparkSession, base: str, run_ts="2025-01-01 12:00:00",
                        root: str | None = None) -> DataFrame:
    return staging.stage_master_tables(_t(spark, base), run_ts, root)


def warehouse_release(spark: SparkSession, base: str, nights=("2024-11-01", "2024-12-01", "2025-01-01", "2026-06-01"),
                      store: str | None = None, keep: int = 2) -> DataFrame:
    """Release the tables of each night to readers; a scheduler passes one night and the ``store``."""
    return nightly.warehouse_release(_t(spark, base), nights, store, int(keep))


def nightly_warehouse_load(spark: SparkSession, base: str, as_of="2025-01-01", run_ts="2025-01-01 12:00:00",
                           root: str | None = None) -> DataFrame:
    return nightly.nightly_warehouse_load(_t(spark, base), as_of, run_ts, root)


def skip_empty_extract(spark: SparkSession, base: str, day="2024-11-15", target: str | None = None) -> DataFrame:
    return staging.skip_empty_extract(_t(spark, base), day, target)


def upsert_doc_headers(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return staging.upsert_doc_headers(_t(spark, base), root)


def load_punches_incremental(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    return staging.load_punches_incremental(_t(spark, base), store)


# -- checks, outboxes, streams, forecasts ------------------------------------

def document_total_check(spark: SparkSession, base: str, since="2022-01-01", tolerance=1.5,
                         store: str | None = None, buckets=64) -> DataFrame:
    return quality.document_total_check(_t(spark, base), since, float(tolerance), store, int(buckets))


def reconcile_doc_headers(spark: SparkSession, base: str, lo="2024-01-01", hi="2024-06-30",
                          cut="2024-06-30 23:59:59") -> DataFrame:
    return quality.reconcile_doc_headers(_t(spark, base), lo, hi, cut)


def reconcile_attendance(spark: SparkSession, base: str, lo="2024-01-01", hi="2024-06-30",
                         cut="2024-06-30 23:59:59") -> DataFrame:
    return quality.reconcile_attendance(_t(spark, base), lo, hi, cut)


def timesheet_outbox(spark: SparkSession, base: str, as_of="2024-11-16", target: str | None = None) -> DataFrame:
    """Write the timesheet outbox (nothing is sent) and return it."""
    return publish(reports.timesheet_outbox(_t(spark, base), as_of), target, "timesheet_outbox")


def sales_report_outbox(spark: SparkSession, base: str, fallback=reports.DEFAULT_FALLBACK_ADDRESS,
                        target: str | None = None, as_of="2024-11-15") -> DataFrame:
    """Write the attainment report outbox (nothing is sent) and return it."""
    return publish(reports.sales_report_outbox(_t(spark, base), fallback, as_of), target, "sales_report_outbox")


def quarter_alert_outbox(spark: SparkSession, base: str, month="2024-11-01", target: str | None = None) -> DataFrame:
    """Write the quarterly alert outbox (nothing is sent) and return it."""
    return publish(reports.quarter_alert_outbox(_t(spark, base), month), target, "quarter_alert_outbox")


def stream_daily_attendance(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return upserts.stream_daily_attendance(spark, base, root)


def stream_sales_by_day_region(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return upserts.stream_sales_by_day_region(spark, base, root)


def stream_header_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return upserts.stream_header_upsert(spark, base, root)


def sales_forecast_next_quarter(spark: SparkSession, base: str, as_of="2025-01-01") -> DataFrame:
    return analytics.sales_forecast_next_quarter(_t(spark, base), as_of)


def payment_delay_prediction(spark: SparkSession, base: str) -> DataFrame:
    return analytics.payment_delay_prediction(_t(spark, base))
