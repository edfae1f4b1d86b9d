"""Outbox tables for the per-person mails: one row per message, nothing is sent.

Each body is assembled with built-in functions per recipient group:
``collect_list`` of pre-rendered table rows, sorted inside the group by the
row's own order key so the body does not depend on partitioning, then joined
into one string.  Groups are one person's rows (a month of days, a quarter of
months), so no group grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erp_marts.functions.scalar import (
    attainment_band, clean_email, compact_number, first_of_month, html_escape, thousands,
)
from erp_marts.plans.targets import quarter_progress, target_attainment
from erp_marts.plans.workforce import monthly_timesheet
from erp_marts.sources.tables import Tables, as_date

DEFAULT_FALLBACK_ADDRESS = "sales-report@example.com"
SUNDAY_STYLE = ' style="background-color:#f2f2f2"'


def _cell(c) -> F.Column:
    return F.concat(F.lit("<td>"), html_escape(c), F.lit("</td>"))


def _table(header: list[str], rows_sorted: F.Column) -> F.Column:
    head = "".join(f"<th>{h}</th>" for h in header)
    return F.concat(F.lit(f"<table border=\"1\"><tr>{head}</tr>"), F.array_join(rows_sorted, ""), F.lit("</table>"))


def timesheet_outbox(t: Tables, as_of: str | dt.date = "2024-11-16") -> DataFrame:
    """One timesheet message per employee with a company address."""
    y = as_date(as_of) - dt.timedelta(days=1)
    sheet = monthly_timesheet(t, as_of)
    sunday = F.dayofweek("dates") == 1
    row = F.concat(F.lit("<tr"), F.when(sunday, F.lit(SUNDAY_STYLE)).otherwise(F.lit("")), F.lit(">"),
                   _cell(F.date_format("dates", "yyyy-MM-dd")), _cell("day_label"), _cell("checkin"),
                   _cell("checkout"), F.lit("</tr>"))
    recipients = (t.employees.select("emp_id", clean_email("company_email").alias("recipient"))
                  .filter(F.col("recipient").isNotNull()))
    per_person = (sheet.select("emp_id", F.struct("dates", row.alias("html")).alias("r"))
                  .groupBy("emp_id")
                  .agg(F.count(F.lit(1)).alias("days"), F.array_sort(F.collect_list("r")).alias("rows")))
    body = _table(["Date", "Day", "In", "Out"], F.transform("rows", lambda r: r["html"]))
    return (recipients.join(per_person, "emp_id", "inner")
            .select("emp_id", "recipient", F.lit(first_of_month(y).strftime("%Y-%m")).alias("month"), "days",
                    body.alias("html_body")))


def sales_report_outbox(t: Tables, fallback: str = DEFAULT_FALLBACK_ADDRESS, as_of="2024-11-15") -> DataFrame:
    """One attainment message per row of the daily target report."""
    att = target_attainment(t, as_of)

    def pct_text(c: str) -> F.Column:
        return F.when(F.col(c).isNotNull(), F.format_string("%.1f", F.round(F.col(c), 1)))

    row = F.concat(F.lit("<tr>"), _cell("department"), _cell(thousands("month_target")),
                   _cell(thousands("month_actual")), _cell(pct_text("month_pct")),
                   _cell(thousands("quarter_target")), _cell(thousands("quarter_actual")),
                   _cell(pct_text("quarter_pct")), F.lit("</tr>"))
    keyed = F.struct(F.coalesce("department", F.lit("")), F.coalesce("email", F.lit("")), row.alias("html"))
    bodies = (att.groupBy("salesperson").agg(F.array_sort(F.collect_list(keyed)).alias("rows"))
              .select(F.col("salesperson").alias("_sp"),
                      _table(["Department", "Month target", "Month actual", "Month %", "Quarter target",
                              "Quarter actual", "Quarter %"],
                             F.transform("rows", lambda r: r["html"])).alias("html_body")))
    return (att.join(bodies, F.col("salesperson").eqNullSafe(F.col("_sp")), "left")
            .select("department", "salesperson", F.coalesce("email", F.lit(fallback)).alias("recipient"),
                    "month_target", "month_actual", "month_pct", "quarter_target", "quarter_actual",
                    "quarter_pct", "html_body"))


def quarter_alert_outbox(t: Tables, month: str | dt.date = "2024-11-01",
                         progress: DataFrame | None = None) -> DataFrame:
    """Quarter-to-date tier, message kind and chart series per salesperson.

    ``progress`` defaults to :func:`quarter_progress` of ``t`` for ``month``.
    """
    prog = quarter_progress(t, month) if progress is None else progress
    keys = ["department", "salesperson", "email"]
    point = F.struct("year_month", "target", "actual", "rate",
                     compact_number("target").alias("target_label"),
                     attainment_band("rate").alias("band"))
    per_person = (prog.groupBy(*keys)
                  .agg(F.array_sort(F.collect_list(point)).alias("series"),
                       F.max(F.when(F.col("is_report_month"), F.col("cum_rate"))).alias("report_rate"),
                       F.max(F.col("is_report_month").cast("int")).alias("has_report")))
    m = first_of_month(as_date(month))
    finished = m.month % 3 == 0
    rate = F.bround("report_rate", 0).cast("int")
    level = F.when(rate >= 100, "high").when(rate >= 60, "mid").otherwise("low")
    return (per_person.filter(F.col("has_report") == 1)
            .select(*keys, rate.alias("rate"), attainment_band(rate).alias("tier"),
                    F.concat(F.lit("finished_" if finished else "running_"), level).alias("message"),
                    "series"))
