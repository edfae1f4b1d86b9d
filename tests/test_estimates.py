"""Jobs whose result is an estimate or free text, checked against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from erp_marts.functions.scalar import month_start
from erp_marts.plans import analytics, reports, sales
from erp_marts.sources.tables import Tables


def test_active_customer_estimates_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    est = {(r.month, r.region_name): r.customers_est for r in sales.approx_active_customers(t).collect()}
    heads = t.current_headers(("invoice",)).filter((F.col("canceled") == "N") & F.col("u_card_code").isNotNull())
    regions = (t.partners.select(F.col("card_code").alias("u_card_code"), "terr_id")
               .join(t.territories.select(F.col("territory").alias("terr_id"), "region_name"), "terr_id", "left"))
    exact = {(r.month, r.region_name): r.n for r in
             heads.join(regions, "u_card_code", "left")
             .groupBy(month_start("doc_date").alias("month"), "region_name")
             .agg(F.countDistinct("u_card_code").alias("n")).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, (key, est[key], n)


def test_line_value_quantiles_are_actual_values_near_the_exact_rank(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r.group_name, r.year): r for r in sales.approx_line_value_quantiles(t).collect()}
    rows = sales.invoiced_lines(t, ["doc_date"], ("invoice",)).filter(F.col("line_total").isNotNull())
    groups = (t.products.select("item_code", "group_code")
              .join(t.item_groups.select("group_code", "group_name"), "group_code", "left"))
    values: dict = {}
    for r in (rows.join(groups, "item_code", "left")
              .select("group_name", F.year("h_doc_date").alias("year"), F.col("line_total").cast("double").alias("v"))
              .collect()):
        values.setdefault((r.group_name, r.year), []).append(r.v)
    assert set(got) == set(values)
    for key, vs in values.items():
        vs = np.sort(np.array(vs))
        n = len(vs)
        assert got[key].lines == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[key], field)
            assert v in vs
            exact_rank = int(np.ceil(q * n))
            lo, hi = np.searchsorted(vs, v, "left") + 1, np.searchsorted(vs, v, "right")
            assert lo - max(1, 0.01 * n) <= exact_rank <= hi + max(1, 0.01 * n)


def test_trend_forecast_matches_least_squares(spark, sf001):
    t = Tables(spark, sf001)
    as_of = dt.date(2025, 1, 1)
    got = {r.slp_code: r for r in analytics.sales_forecast_next_quarter(t, as_of, history_months=24).collect()}
    monthly = sales.salesperson_monthly_sales(t).collect()
    months = [dt.date(2023 + (i // 12), i % 12 + 1, 1) for i in range(24)]
    index = {m: i for i, m in enumerate(months)}
    series: dict = {}
    for r in monthly:
        if r.month in index:
            series.setdefault(r.slp_code, np.zeros(24))[index[r.month]] += float(r.actual)
    assert set(got) == set(series)
    x = np.array([m.year * 12 + m.month - 1 for m in months], dtype=float)
    future = np.array([2025 * 12 + i for i in range(3)], dtype=float)      # January to March 2025
    for code, y in series.items():
        slope, intercept = np.polyfit(x, y, 1)
        expected = max(0.0, float(np.sum(intercept + slope * future)))
        assert got[code].trend_forecast == pytest.approx(expected, rel=1e-6, abs=1e-3)
        assert got[code].quarter_start == dt.date(2025, 1, 1)


def test_payment_delay_model_beats_overall_mean_on_held_out_invoices(spark, sf001):
    t = Tables(spark, sf001)
    delays = analytics.settled_invoice_delays(t)
    cut = dt.datetime(2024, 1, 1)
    train = delays.filter(F.col("settled_on") < F.lit(cut))
    test = delays.filter(F.col("settled_on") >= F.lit(cut))
    model, overall = analytics.fit_delay_model(train)
    scored = (test.join(model, "card_code", "left")
              .withColumn("pred", F.coalesce("expected_days_late", F.lit(overall))))
    err = scored.agg(F.avg(F.abs(F.col("pred") - F.col("days_late"))).alias("model"),
                     F.avg(F.abs(F.lit(overall) - F.col("days_late"))).alias("base"),
                     F.count(F.lit(1)).alias("n")).first()
    assert err.n > 0
    assert err.model <= err.base * 1.02


def test_timesheet_outbox_bodies(spark, sf001):
    t = Tables(spark, sf001)
    out = reports.timesheet_outbox(t, "2024-11-16").collect()
    assert out and all(r.days == 15 and r.month == "2024-11" for r in out)
    body = out[0].html_body
    assert body.count("<tr") == 16                        # header row plus one row per day
    sundays = re.findall(r'<tr style="[^"]*"><td>(\d{4}-\d{2}-\d{2})', body)
    assert sundays == ["2024-11-03", "2024-11-10"]
    assert all(r.recipient == r.recipient.strip().lower() for r in out)


def test_sales_report_outbox_formats_numbers(spark, sf001):
    out = reports.sales_report_outbox(Tables(spark, sf001)).collect()
    assert out
    for r in out:
        assert r.recipient
        assert f"{round(float(r.month_target)):,}" in r.html_body
