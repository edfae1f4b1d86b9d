"""Forecasts over the sales and ledger history.

Both models are fitted with grouped aggregates only (sums of products for a
least-squares line, counts and means for shrunken averages), so fitting is
one shuffle of already-reduced rows per salesperson or customer, whatever the
size of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erp_marts.functions.scalar import add_months, date_lit, first_of_month, first_of_quarter, sum_total
from erp_marts.plans.sales import salesperson_monthly_sales
from erp_marts.plans.staging import typed_sales_targets
from erp_marts.schemas import TOTAL
from erp_marts.sources.tables import Tables, as_date


def _month_index(c: str) -> F.Column:
    return (F.year(c) * 12 + F.month(c) - 1).cast("double")


def sales_forecast_next_quarter(t: Tables, as_of: str | dt.date = "2025-01-01", history_months: int = 24) -> DataFrame:
    """Next quarter's net sales per salesperson from monthly history.

    The quarter after the one containing the day before ``as_of`` is
    forecast.  ``trend_forecast`` extends a least-squares line through the
    salesperson's monthly actuals of the last ``history_months`` complete
    months (months without sales count as zero); ``seasonal_forecast`` repeats
    the same quarter of the previous year.  ``target`` is the sheet's target
    for that quarter when one exists.
    """
    last_day = as_date(as_of) - dt.timedelta(days=1)
    next_q = add_months(first_of_quarter(last_day), 3)
    hist_hi = first_of_month(as_date(as_of))
    hist_lo = add_months(hist_hi, -history_months)
    actual = (salesperson_monthly_sales(t)
              .filter((F.col("month") >= date_lit(hist_lo)) & (F.col("month") < date_lit(hist_hi))))
    n = float(history_months)
    x0 = hist_lo.year * 12 + hist_lo.month - 1
    xs = [float(x0 + i) for i in range(history_months)]
    sx, sxx = sum(xs), sum(x * x for x in xs)
    x = _month_index("month")
    y = F.col("actual").cast("double")
    fit = (actual.groupBy("slp_code")
           .agg(F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"), F.count(F.lit(1)).alias("months_with_sales"),
                F.max("name").alias("name")))
    denom = n * sxx - sx * sx
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(denom)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    future = [float(next_q.year * 12 + next_q.month - 1 + i) for i in range(3)]
    trend = sum(intercept + slope * F.lit(v) for v in future)

    last_year_lo, last_year_hi = add_months(next_q, -12), add_months(next_q, -9)
    seasonal = (salesperson_monthly_sales(t)
                .filter((F.col("month") >= date_lit(last_year_lo)) & (F.col("month") < date_lit(last_year_hi)))
                .groupBy("slp_code").agg(sum_total("actual").alias("seasonal_forecast")))
    good, _ = typed_sales_targets(t)
    target = (good.filter((F.col("year_month") >= date_lit(next_q)) & (F.col("year_month") < date_lit(add_months(next_q, 3))))
              .groupBy("slp_code").agg(sum_total("target").alias("target")))
    return (fit.select("slp_code", "name", "months_with_sales",
                       F.greatest(trend, F.lit(0.0)).alias("trend_forecast"))
            .join(seasonal, "slp_code", "left")
            .join(target, "slp_code", "left")
            .select("slp_code", "name", date_lit(next_q).alias("quarter_start"), "months_with_sales",
                    "trend_forecast",
                    F.coalesce("seasonal_forecast", F.lit(0).cast(TOTAL)).alias("seasonal_forecast"),
                    "target"))


def settled_invoice_delays(t: Tables) -> DataFrame:
    """Settled customer invoice lines with the days between due date and final settlement."""
    invoices = (t.journal_lines.filter((F.col("trans_type") == 13) & F.col("due_date").isNotNull())
                .join(t.partners.filter(F.col("card_type") == "C").select(F.col("card_code").alias("short_name")),
                      "short_name", "left_semi"))
    settled = (t.reconciliations.distinct()
               .groupBy("trans_id", F.col("trans_row_id").alias("line_id"))
               .agg(F.max("recon_date").alias("settled_on")))
    return (invoices.filter(F.col("bal_due_deb") == 0)
            .join(settled, ["trans_id", "line_id"], "inner")
            .select("trans_id", "line_id", F.col("short_name").alias("card_code"), "due_date", "settled_on",
                    F.datediff(F.to_date("settled_on"), F.to_date("due_date")).alias("days_late")))


def fit_delay_model(training: DataFrame, prior_weight: float = 5.0) -> tuple[DataFrame, float]:
    """Per-customer mean delay shrunk toward the overall mean (empirical Bayes).

    Returns the per-customer estimates and the overall mean (a single number
    computed by a global aggregate).
    """
    overall = training.agg(F.avg("days_late")).first()[0]
    overall = float(overall) if overall is not None else 0.0
    per_customer = training.groupBy("card_code").agg(F.sum("days_late").alias("s"), F.count(F.lit(1)).alias("n"))
    model = per_customer.select(
        "card_code", "n",
        ((F.col("s") + F.lit(prior_weight * overall)) / (F.col("n") + F.lit(prior_weight))).alias("expected_days_late"))
    return model, overall


def payment_delay_prediction(t: Tables, prior_weight: float = 5.0) -> DataFrame:
    """Predicted days late for each open customer receivable line.

    Trained on settled invoice lines: a customer's history is its mean delay
    shrunk toward the overall mean by ``prior_weight`` pseudo-invoices, so new
    customers get the overall mean.
    """
    model, overall = fit_delay_model(settled_invoice_delays(t), prior_weight)
    open_items = (t.journal_lines.filter((F.col("trans_type") == 13) & (F.col("bal_due_deb") > 0))
                  .join(t.partners.filter(F.col("card_type") == "C").select(F.col("card_code").alias("short_name")),
                        "short_name", "left_semi")
                  .select("trans_id", "line_id", F.col("short_name").alias("card_code"), "due_date",
                          F.col("bal_due_deb").alias("open_amount")))
    predicted = F.coalesce(F.col("expected_days_late"), F.lit(overall))
    return (open_items.join(model, "card_code", "left")
            .select("trans_id", "line_id", "card_code", "due_date", "open_amount",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("history"),
                    predicted.alias("predicted_days_late"),
                    F.date_add(F.to_date("due_date"), F.round(predicted).cast("int")).alias("expected_payment")))
