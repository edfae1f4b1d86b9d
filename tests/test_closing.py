"""Stock valuation against a walk through the stock, corrections month by month, and closing checks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from erp_marts import jobs
from erp_marts.plans import closing, corrections, inventory, valuation
from erp_marts.sources.tables import Tables
from tests.builders import tables


def walked(moves):
    """Issue and receipt lines with quantities, taking the oldest units of an item one issue at a time."""
    stock, out = defaultdict(deque), []
    by_day = sorted(moves, key=lambda m: (m.move_date, m.direction != "in", m.family, m.doc_entry, m.line_num))
    for m in by_day:
        line, qty = (m.family, m.doc_entry, m.line_num), (m.in_qty or 0) + (m.out_qty or 0)
        if m.direction == "in":
            stock[m.item_code].append([line, qty, m.move_date])
            continue
        while qty and stock[m.item_code]:
            oldest = stock[m.item_code][0]
            used = min(qty, oldest[1])
            out.append((*line, *oldest[0], used, (m.move_date - oldest[2]).days))
            qty, oldest[1] = qty - used, oldest[1] - used
            if not oldest[1]:
                stock[m.item_code].popleft()
        if qty:
            out.append((*line, None, None, None, qty, None))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_issues_take_the_oldest_units(spark, data_dir, folder):
    t = Tables(spark, str(data_dir / folder))
    lines = t.with_frames(doc_lines=valuation._one_row_per_line(t.doc_lines))
    moves = inventory.movement_rows(lines).where("coalesce(in_qty, 0) + coalesce(out_qty, 0) > 0").collect()
    got = [(r.family, r.doc_entry, r.line_num, r.receipt_family, r.receipt_entry, r.receipt_line,
            r.quantity, r.days_in_stock) for r in valuation.fifo_cost_of_sales(t).collect()]
    plain = lambda rows: sorted(((*r[:6], float(r[6]), r[7]) for r in rows), key=str)
    assert plain(got) == plain(walked(moves)) and got


def test_corrections_post_each_month_once(spark, sf0001, tmp_path):
    whole = sorted(map(tuple, jobs.sales_corrections(spark, sf0001, str(tmp_path / "whole")).collect()), key=str)
    store = str(tmp_path / "monthly")
    for upto in ("2022-06-30", "2022-06-30", "2024-02-01", None, None):
        last = jobs.sales_corrections(spark, sf0001, store, upto)
    assert sorted(map(tuple, last.collect()), key=str) == whole


def test_a_moved_document_is_taken_back_where_it_stood(spark):
    version = lambda day, seller, total, extracted: {
        "family": "invoice", "doc_entry": 1, "canceled": "N", "doc_date": day, "slp_code": seller, "doc_total": total,
        "vat_sum": 0, "update_date": extracted, "extracted_at": extracted}
    t = tables(spark, doc_headers=[version("2024-01-05", 1, 100, "2024-01-10"), version("2024-01-05", 1, 100, "2024-02-10"),
                                   version("2024-02-01", 2, 80, "2024-03-10")])
    got = {(r.run_month.month, r.sales_month.month, r.slp_code): (r.added, r.taken_back)
           for r in corrections.corrections(t.doc_headers).collect()}
    assert got == {(1, 1, 1): (100, 0), (3, 1, 1): (0, 100), (3, 2, 2): (80, 0)}


def test_closing_checks_find_what_was_planted(spark, tmp_path):
    ledger = lambda trans, line, debit, credit, day="2024-12-05": {
        "trans_id": trans, "line_id": line, "ref_date": day, "account": "111", "short_name": "111", "debit": debit, "credit": credit}
    t = tables(spark,
               journal_lines=[ledger(1, 0, 10, 0), ledger(1, 1, 0, 7, "2024-11-30"), ledger(2, 0, 5, 0, "2024-11-05"),
                              ledger(3, 0, 4, 4)],
               partners=[{"card_code": "C1", "card_type": "C", "balance": -3}],
               doc_headers=[{"family": "draft", "doc_entry": 1, "doc_status": "O", "canceled": "N", "doc_date": "2024-12-31 10:00:00",
                             "doc_total": 50, "update_date": "2024-12-31", "extracted_at": "2024-12-31"}])
    got = {r.check_name: (r.findings, r.amount, r.passed) for r in closing.month_end_close(t, "2024-12", str(tmp_path)).collect()}
    none = (0, Decimal(0), True)
    assert got == {"unbalanced_entries": (1, 3, False), "vat_difference": none, "partner_balances": (1, 3, False),
                   "open_drafts": (1, 50, False), "negative_stock": none}
    again = closing.month_end_close(t, "2024-12", str(tmp_path))
    assert {r.check_name: r.findings for r in again.collect()} == {name: n for name, (n, _, _) in got.items()}
    assert spark.read.parquet(str(tmp_path)).select("month").distinct().collect()[0][0] == dt.date(2024, 12, 1)
