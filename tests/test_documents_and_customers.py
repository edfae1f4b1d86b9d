"""Document totals, quiet customers and contra partners on made-up documents."""

from __future__ import annotations

import datetime as dt
import uuid

from erp_marts.plans import finance, quality, sales
from tests.builders import tables


def head(family, entry, day, **more):
    return {"family": family, "doc_entry": entry, "doc_num": entry, "canceled": "N", "doc_date": day, "card_code": "C1",
            "update_date": day, "extracted_at": day} | more


def line(family, entry, number, day="2024-06-01", **more):
    return {"family": family, "doc_entry": entry, "line_num": number, "doc_date": day} | more


def test_document_totals_follow_from_their_lines(spark):
    t = tables(spark, doc_headers=[
        head("invoice", 1, "2024-06-01", doc_total=190, disc_prcnt=10, total_expns=20, dpm_amnt=10),
        head("invoice", 2, "2024-06-01", doc_total=101), head("invoice", 3, "2024-06-01", doc_total=105),
        head("order", 3, "2024-06-01", doc_total=50), head("order", 4, "2021-12-31", doc_total=50)],
        doc_lines=[line("invoice", 1, 0, gtotal=100), line("invoice", 1, 1, gtotal=100), line("invoice", 1, 1, gtotal=100),
                   line("invoice", 2, 0, gtotal=100), line("invoice", 3, 0, gtotal=100)])
    got = quality.document_total_check(t, store=f"totals_{uuid.uuid4().hex[:8]}", buckets=4)
    assert {(r.family, r.doc_entry): r.difference for r in got.collect()} == {("invoice", 3): 5.0, ("order", 3): 50.0}
    assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()


def test_quiet_customers_bought_this_year_but_not_lately(spark):
    days = {1: ("C1", "2024-03-01"), 2: ("C1", "2024-05-01"), 3: ("C2", "2024-12-30"), 4: ("C3", "2023-12-31"),
            5: ("C4", "2024-10-03"), 6: ("C5", "2024-10-04")}
    t = tables(spark, partners=[{"card_code": "C1", "card_name": "One"}],
               doc_headers=[head("invoice", i, day, card_code=c) for i, (c, day) in days.items()]
               + [head("credit", 9, "2024-12-01")],
               doc_lines=[line("invoice", i, 0, line_total=10) for i in days] + [line("credit", 9, 0, line_total=4)])
    got = {r.card_code: r for r in sales.quiet_customers(t).collect()}
    assert set(got) == {"C1", "C4"}
    assert (got["C1"].card_name, got["C1"].last_invoice, got["C1"].invoices, got["C1"].net_sales) == (
        "One", dt.date(2024, 5, 1), 2, 16)
    assert got["C4"].days_since == 90


def test_contra_partners_are_found_whatever_their_code(spark):
    t = tables(spark, partners=[{"card_code": "C1", "card_name": "One"}, {"card_code": "700", "card_name": "Seven"}],
               journal_lines=[{"trans_id": i, "line_id": 0, "trans_type": 13, "contra_act": c}
                              for i, c in enumerate(["C1", "511100", None, "C9"] + ["700"] * 50)])
    rows = finance.journal_detail(t).collect()
    assert len(rows) == 54
    assert {(r.contra_act, r.contra_name) for r in rows} == {
        ("C1", "One"), ("511100", None), (None, None), ("C9", None), ("700", "Seven")}
