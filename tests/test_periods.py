"""Fiscal years, rebates over overlapping agreements, warranty stages and releases, on made-up rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from erp_marts.operators.lookups import product_lookup
from erp_marts.plans import finance, nightly, sales, service, staging
from erp_marts.sources.tables import Tables
from tests.builders import LOOKUPS, tables

HEADER = {"family": "invoice", "canceled": "N", "card_code": "C1", "update_date": "2024-01-01",
          "extracted_at": "2024-01-01", "doc_rate": 1, "disc_prcnt": 0}


def invoice(entry, day, total, **other):
    return HEADER | {"doc_entry": entry, "doc_date": day, "doc_total": total, "gros_profit": total / 10} | other


def test_fiscal_years_change_on_the_first_of_april(spark):
    t = tables(spark,
               fiscal_periods=[{"fiscal_year": f"FY{y}", "period": f"FY{y}-{m}", "start_date": f"{y}-{m:02}-01"}
                               for y in (2022, 2023) for m in (4, 5)],
               doc_headers=[invoice(1, "2023-03-31 23:00:00", 100), invoice(2, "2023-04-01", 10),
                            invoice(3, "2022-04-01", 1000), invoice(4, "2023-02-28", 5000, canceled="C"),
                            invoice(5, "2023-04-30", 7, family="credit")],
               doc_lines=[{"family": "credit", "doc_entry": 5, "line_num": 0, "base_type": 203}])
    got = {r.period_end.month: r for r in finance.fiscal_year_kpis(t, 2023).collect()}
    assert (got[3].fiscal_year, got[3].ytd_sales, got[3].ytd_invoices, got[3].pytd_invoices) == ("FY2022", -3900, 3, 0)
    assert (got[4].fiscal_year, got[4].ytd_sales, got[4].ytd_credits, got[4].pytd_sales) == ("FY2023", 10, 1, 1000)
    assert [r.fiscal_year for r in finance.fiscal_year_kpis(t, 2021).collect()] == [None] * 12


def test_sales_count_under_every_agreement_that_runs(spark):
    order = lambda entry, day, pct, least: invoice(entry, day, least, family="order", disc_prcnt=pct)
    line = lambda family, entry, value, rate=0: {"family": family, "doc_entry": entry, "line_num": 0,
                                                 "line_total": value, "rate": rate}
    t = tables(spark, doc_headers=[
        order(1, "2023-01-01", 10, 100), order(2, "2023-06-01", 5, 9999), order(3, "2023-01-02", 0, 1),
        invoice(11, "2023-12-31", 1), invoice(12, "2024-01-01", 1), invoice(13, "2023-07-01", 1, card_code="C2"),
        invoice(14, "2023-12-31", 1, family="credit")],
        doc_lines=[line("invoice", 11, 100, 2), line("invoice", 12, 50), line("invoice", 13, 7), line("credit", 14, 30)])
    got = {r.agreement_id: r for r in sales.rebate_settlement(t, sales.order_agreements(t)).collect()}
    assert {i: (r.net_sales, r.reached, r.rebate) for i, r in got.items()} == {1: (170, True, 17), 2: (220, False, 0)}


def test_reopened_ticket_adds_up_its_repairs(spark):
    tickets = spark.createDataFrame(
        [(1, "BH1", dt.datetime(2024, 1, 1), "I1", "H", 5, "An", ""), (2, "BH2", dt.datetime(2024, 1, 1), "I2", "L", 5, "An", "")],
        "call_id long, voucher_no string, ticket_date timestamp_ntz, item_code string, priority string, "
        "technician_id int, employee_name string, return_date string")
    steps = [(1001, 1, 2), (1004, 3, 1), (1006, 6, 2), (1010, 8, 2), (1005, 20, 1), (1012, 25, 2)]
    acts = spark.createDataFrame(
        [(1, i, dt.datetime(2024, 1, day), solution, status, 9, "Chi", None, None)
         for i, (solution, day, status) in enumerate(steps)],
        "call_id long, clg_code long, activity_date timestamp_ntz, solution_id int, status_id int, technician_id int, "
        "tech_first string, tech_middle string, tech_last string")
    t = tables(spark, products=[{"item_code": "I1", "item_name": "Pump", "group_code": 1, "brand_code": 3}],
               item_groups=[{"group_code": 1, "group_name": "Pumps"}], code_lookups=LOOKUPS)
    found = service.warranty_turnaround(service.warranty_history(tickets, acts),
                                        product_lookup(t.products, t.item_groups, t.code_lookups))
    one, two = found.orderBy("call_id").collect()
    assert one[4:] == ("Pump", "Pumps", "Brand three", 2, 10, 12, 24, 2, True)
    assert (two.repairs, two.finished, two.repair_days, two.item_name) == (0, False, None, None)


def test_readers_see_whole_sets_only(spark, sf0001, monkeypatch):
    store = f"release_case_{uuid.uuid4().hex[:8]}"
    t = Tables(spark, sf0001)
    states = lambda df: {str(r.as_of): r.state for r in df.collect()}
    nights = ["2024-11-01", "2024-12-01", "2025-01-01"]
    assert states(nightly.warehouse_release(t, nights, store)) == dict(zip(nights, ["removed", "kept", "live"]))
    seen = nightly.released_table(spark, store, "sales_detail").count()
    sets = spark.sql(f"SHOW TABLES LIKE '{store}_set_*'").count()
    assert sets == 2 * 13

    # A night with an empty table is refused; one that stops on the way leaves no trace for readers.
    empty = t.with_frames(partners=t.partners.limit(0))
    assert states(nightly.warehouse_release(empty, ["2025-01-02"], store))["2025-01-02"] == "refused"
    monkeypatch.setattr(nightly.sales, "open_order_backlog", lambda t: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        nightly.release_night(t, "2025-01-03", store)
    assert nightly.released_table(spark, store, "sales_detail").count() == seen
    monkeypatch.undo()

    again = nightly.warehouse_release(t, ["2025-01-04"], store)
    assert states(again)["2025-01-04"] == "live" and states(again)["2025-01-01"] == "kept"
    assert spark.sql(f"SHOW TABLES LIKE '{store}_set_*'").count() == sets
    assert nightly.warehouse_release(t, ["2025-01-04"], store).collect() == again.collect()


def test_nights_share_documents_that_are_cleaned_once(spark, sf0001, monkeypatch):
    store, seen = f"release_case_{uuid.uuid4().hex[:8]}", []

    def build(t, as_of, run_ts, keep):
        seen.append((t.doc_headers.inputFiles(), t.doc_lines.inputFiles()))
        for df in (staging.staged_headers(t, as_of), staging.staged_lines(t, as_of)):
            assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        return {}

    monkeypatch.setattr(nightly, "build_tables", build)
    nightly.warehouse_release(Tables(spark, sf0001), ["2024-11-01", "2024-12-01"], store)
    assert len(seen) == 2 and seen[0] == seen[1]
    assert spark.sql(f"SHOW TABLES LIKE '{store}_set_*'").count() == 0
