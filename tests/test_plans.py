"""Physical plans: filters reach the scans, columns are pruned, no Python or nested-loop operators."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from erp_marts import jobs

#: Jobs whose plan can be inspected without running them (the others write as they go).
PURE_JOBS = [
    "sales_detail", "sales_detail_signed", "sales_reassignment", "sales_by_region_month", "sales_margin",
    "gross_margin_by_group_brand", "sales_out", "salesperson_monthly_sales", "top_customers_by_region",
    "open_order_backlog", "quiet_customers", "return_rate_by_item", "approx_active_customers", "approx_line_value_quantiles",
    "sales_by_customer_class", "sales_vs_target_base", "target_attainment", "quarter_progress",
    "dealer_attainment_monthly", "dim_product", "dim_merchant", "dim_salesperson", "dim_warehouse",
    "dim_calendar", "partner_aging", "overdue_balances", "partner_balances", "partner_balance_check",
    "customer_payment_days", "journal_detail", "trial_balance", "receivable_rollforward",
    "vat_reconciliation", "period_kpis", "balance_sheet", "income_statement", "cash_flow",
    "warehouse_journal", "purchase_detail", "landed_cost", "inventory_movements", "inventory_on_hand",
    "stock_age", "serial_movements", "serial_current_location", "inventory_valuation", "daily_attendance",
    "monthly_timesheet", "journal_entry_balance_check", "stock_turnover",
    "attendance_exceptions", "earliest_attendance_rows", "login_activity", "reconcile_doc_headers",
    "reconcile_attendance", "timesheet_outbox", "sales_report_outbox", "quarter_alert_outbox",
    "sales_forecast_next_quarter", "payment_delay_prediction", "items_bought_together", "sales_allocation",
    "fiscal_year_kpis", "product_departments", "rebate_settlement", "fifo_cost_of_sales",
    "order_fulfilment", "goods_received_not_invoiced", "replenishment_proposal", "document_status_history",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_or_nested_loops(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in text]


def _scan_lines(df, table: str) -> list[str]:
    """The formatted explain sections of the Parquet scans of ``table``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    sections = re.split(r"\n(?=\(\d+\) )", buf.getvalue())
    return [s for s in sections if s.split("\n", 1)[0].strip().endswith("Scan parquet") and f"/{table}.parquet" in s]


def test_sales_fact_date_filter_reaches_line_scan(spark, sf0001):
    scans = _scan_lines(jobs.sales_detail(spark, sf0001), "doc_lines")
    assert any("GreaterThanOrEqual(doc_date" in s for s in scans)
    assert any("In(family" in s for s in scans)


def test_lookups_read_only_needed_columns(spark, sf0001):
    partner_scans = _scan_lines(jobs.sales_detail(spark, sf0001), "partners")
    assert partner_scans
    for scan in partner_scans:
        schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
        assert "balance" not in schema and "phone" not in schema


def test_timesheet_reads_only_its_month_of_punches(spark, sf0001):
    scans = _scan_lines(jobs.monthly_timesheet(spark, sf0001), "punches")
    assert any("GreaterThanOrEqual(punch_date" in s and "LessThanOrEqual(punch_date" in s for s in scans)


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf0001):
    lines = plan_text(jobs.top_customers_by_region(spark, sf0001)).splitlines()
    final = next(i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln and ln.rstrip().endswith("Final"))
    partial = next(i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln and ln.rstrip().endswith("Partial"))
    assert any("Exchange" in ln for ln in lines[final:partial])


def test_marts_do_not_read_header_comments(spark, sf0001):
    for name in ("sales_detail", "sales_margin", "period_kpis", "overdue_balances"):
        for scan in _scan_lines(getattr(jobs, name)(spark, sf0001), "doc_headers"):
            schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
            assert "comments" not in schema and "landed_costs" not in schema, name
