"""Targets against actuals: the inputs and results of the attainment reports.

Targets come from the hand-kept sheet typed by staging; actuals are the
invoiced-minus-credited line values of the sales documents.  Both sides are
aggregated to one row per salesperson (or dealer) and month before they meet,
so the joins here only ever see monthly summaries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erp_marts.functions.scalar import (
    add_months, clean_email, date_lit, first_of_month, first_of_quarter, month_start, pct,
    squeeze_name, sum_total,
)
from erp_marts.plans.sales import invoiced_lines, net_value, salesperson_monthly_sales
from erp_marts.plans.staging import customer_classes, typed_sales_targets
from erp_marts.schemas import TOTAL
from erp_marts.sources.tables import Tables, as_date


def sales_vs_target_base(t: Tables) -> DataFrame:
    """Monthly target and actual per salesperson with department and company address."""
    good, _ = typed_sales_targets(t)
    targets = good.groupBy("slp_code", "year_month").agg(sum_total("target").alias("target"))
    actuals = (salesperson_monthly_sales(t)
               .select("slp_code", F.col("month").alias("year_month"), "actual"))
    staff = (t.employees.filter(F.col("slp_code").isNotNull())
             .groupBy("slp_code")
             .agg(F.min_by(F.struct(squeeze_name("full_name").alias("salesperson"), "department",
                                    clean_email("company_email").alias("email")),
                           F.col("emp_id")).alias("e"))
             .select("slp_code", "e.*"))
    zero = F.lit(0).cast(TOTAL)
    return (targets.join(actuals, ["slp_code", "year_month"], "full")
            .join(staff, "slp_code", "left")
            .select("slp_code", "salesperson", "department", "email", "year_month",
                    F.coalesce("target", zero).alias("target"), F.coalesce("actual", zero).alias("actual")))


def _not_excluded(excluded: Iterable[str]) -> F.Column:
    names = list(excluded)
    if not names:
        return F.lit(True)
    return F.col("salesperson").isNull() | ~F.col("salesperson").isin(names)


def target_attainment(t: Tables, as_of: str | dt.date = "2024-11-15",
                      excluded: Iterable[str] = (), base: DataFrame | None = None) -> DataFrame:
    """Month- and quarter-to-date actual against target per salesperson.

    ``base`` defaults to :func:`sales_vs_target_base` of ``t``.
    """
    d = as_date(as_of)
    m, q = date_lit(first_of_month(d)), date_lit(first_of_quarter(d))
    q_end = date_lit(add_months(first_of_quarter(d), 3))
    ym = F.col("year_month")
    base = sales_vs_target_base(t) if base is None else base
    rows = base.filter(ym >= q)
    out = (rows.groupBy("department", "salesperson", "email")
           .agg(sum_total(F.when(ym == m, F.col("target"))).alias("month_target"),
                sum_total(F.when(ym == m, F.col("actual"))).alias("month_actual"),
                sum_total(F.when((ym >= q) & (ym < q_end), F.col("target"))).alias("quarter_target"),
                sum_total("actual").alias("quarter_actual"))
           .withColumn("month_pct", pct("month_actual", "month_target"))
           .withColumn("quarter_pct", pct("quarter_actual", "quarter_target")))
    return (out.filter((F.col("month_target") > 0) & _not_excluded(excluded))
            .select("department", "salesperson", "email", "month_target", "month_actual", "month_pct",
                    "quarter_target", "quarter_actual", "quarter_pct"))


def quarter_progress(t: Tables, month: str | dt.date = "2024-11-01",
                     allowed_emails: Iterable[str] | None = None,
                     excluded: Iterable[str] = (), base: DataFrame | None = None) -> DataFrame:
    """Monthly and cumulative attainment within the quarter, report month flagged.

    ``base`` defaults to :func:`sales_vs_target_base` of ``t``.
    Months without an address or a positive target are dropped before the
    running sums, so they add nothing to the cumulative figures.
    """
    m_d = first_of_month(as_date(month))
    m, q = date_lit(m_d), date_lit(first_of_quarter(m_d))
    ym = F.col("year_month")
    keys = ["department", "salesperson", "email"]
    base = sales_vs_target_base(t) if base is None else base
    monthly = (base.filter((ym >= q) & (ym <= m))
               .groupBy(*keys, "year_month")
               .agg(sum_total("target").alias("target"), sum_total("actual").alias("actual")))
    keep = F.col("email").isNotNull() & (F.col("target") > 0) & _not_excluded(excluded)
    if allowed_emails is not None:
        keep = keep & F.col("email").isin(list(allowed_emails))
    w = Window.partitionBy(*keys).orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)

    def rate(a: str, b: str) -> F.Column:
        return F.coalesce(pct(a, b), F.lit(0.0))

    return (monthly.filter(keep)
            .withColumn("cum_target", F.sum("target").over(w).cast(TOTAL))
            .withColumn("cum_actual", F.sum("actual").over(w).cast(TOTAL))
            .select(*keys, "year_month", "target", "actual", "cum_target", "cum_actual",
                    rate("actual", "target").alias("rate"),
                    rate("cum_actual", "cum_target").alias("cum_rate"),
                    (ym == m).alias("is_report_month")))


def dealer_attainment_monthly(t: Tables) -> DataFrame:
    """Monthly dealer target from the sheet against the dealer's invoiced net value."""
    good, _ = typed_sales_targets(t)
    targets = good.groupBy("dealer_code", "year_month").agg(
        F.sum("dealer_target").cast(TOTAL).alias("dealer_target"))
    actuals = (invoiced_lines(t, ["doc_date", "u_card_code"])
               .groupBy(F.col("h_u_card_code").alias("dealer_code"),
                        month_start("h_doc_date").alias("year_month"))
               .agg(sum_total(net_value()).alias("actual")))
    return (targets.join(actuals, ["dealer_code", "year_month"], "left")
            .select("dealer_code", "year_month", "dealer_target",
                    F.coalesce("actual", F.lit(0).cast(TOTAL)).alias("actual"))
            .withColumn("attainment_pct", pct("actual", "dealer_target")))


def sales_by_customer_class(t: Tables) -> DataFrame:
    """Yearly net invoiced value, customers and documents per customer type and channel.

    Lines are first summed per document, so the class lookup (which may list
    a customer under several classes) multiplies documents, not lines.
    """
    classes = (customer_classes(t).select(F.col("cust_code").alias("h_card_code"), "cust_type", "channel")
               .filter(F.col("h_card_code").isNotNull()).distinct())
    docs = (invoiced_lines(t, ["doc_date", "card_code"])
            .groupBy("family", "doc_entry", "h_card_code", F.year("h_doc_date").alias("year"))
            .agg(F.sum(net_value()).alias("value")))
    return (docs.join(classes, "h_card_code", "left")
            .groupBy("year", "cust_type", "channel")
            .agg(sum_total("value").alias("net_value"),
                 F.countDistinct("h_card_code").alias("customers"),
                 F.countDistinct("family", "doc_entry").alias("documents")))
