"""Small made-up cases with known answers: fulfilment, accruals, replenishment, allocation, pairs and status."""

from __future__ import annotations

import datetime as dt

from erp_marts.plans import history, sales, supply
from tests.builders import tables

D = dt.date


def head(family, entry, day, **more):
    return {"family": family, "doc_entry": entry, "doc_num": entry, "canceled": "N", "doc_status": "O", "doc_date": day,
            "update_date": day, "extracted_at": day, "card_code": "C1"} | more


def line(family, entry, number, item="A", quantity=1, **more):
    return {"family": family, "doc_entry": entry, "line_num": number, "item_code": item, "quantity": quantity,
            "line_status": "O", "whs_code": "W1"} | more


def test_order_is_complete_when_copies_reach_its_quantity(spark):
    of = lambda number: {"base_type": 17, "base_entry": 1, "base_line": number}
    t = tables(spark, doc_headers=[head("order", 1, "2024-01-01"), head("delivery", 2, "2024-01-03"),
                                   head("invoice", 3, "2024-01-05"), head("delivery", 4, "2024-01-02", canceled="Y")],
               doc_lines=[line("order", 1, 0, quantity=10, ship_date="2024-01-05"),
                          line("order", 1, 1, quantity=10, ship_date="2024-01-04"), line("order", 1, 2, quantity=5),
                          line("delivery", 2, 0, quantity=6, **of(0)), line("delivery", 2, 0, quantity=6, **of(0)),
                          line("invoice", 3, 0, quantity=4, **of(0)), line("invoice", 3, 1, quantity=12, **of(1)),
                          line("delivery", 4, 0, quantity=5, **of(2))])
    got = {r.line_num: r for r in supply.order_fulfilment(t).collect()}
    assert (got[0].delivered, got[0].invoiced, got[0].open_quantity, got[0].on_time) == (6, 4, 0, True)
    assert (got[0].first_on, got[0].completed_on) == (D(2024, 1, 3), D(2024, 1, 5))
    assert (got[1].open_quantity, got[1].on_time) == (0, False)
    assert (got[2].delivered, got[2].open_quantity, got[2].completed_on, got[2].on_time) == (0, 5, None, None)


def test_receipts_are_open_until_invoiced_by_the_closing_day(spark):
    of = lambda number: {"base_type": 20, "base_entry": 1, "base_line": number}
    t = tables(spark, partners=[{"card_code": "C1", "card_name": "Vendor"}],
               doc_headers=[head("goods_receipt", 1, "2024-12-01"), head("purchase_invoice", 2, "2024-12-20"),
                            head("purchase_invoice", 3, "2025-01-02"), head("goods_receipt", 4, "2025-01-01")],
               doc_lines=[line("goods_receipt", 1, 0, quantity=10, price=2, rate=25000),
                          line("goods_receipt", 1, 1, quantity=5, price=3, rate=0), line("goods_receipt", 4, 0, quantity=9),
                          line("purchase_invoice", 2, 0, quantity=4, **of(0)), line("purchase_invoice", 2, 1, quantity=5, **of(1)),
                          line("purchase_invoice", 3, 0, quantity=6, **of(0))])
    (row,) = supply.goods_received_not_invoiced(t).collect()
    assert (row.line_num, row.vendor_name, row.open_quantity, row.open_value, row.age_days) == (0, "Vendor", 6, 300000.0, 30)


def test_replenishment_covers_orders_and_demand(spark):
    moved = lambda day: {"doc_date": day, "no_invtry_mv": "N"}
    t = tables(spark, products=[{"item_code": i, "inventory_item": "Y"} for i in "AB"],
               doc_headers=[head("goods_receipt", 1, "2024-06-01"), head("delivery", 2, "2024-12-01"),
                                   head("order", 3, "2024-12-20")],
               doc_lines=[line("goods_receipt", 1, 0, quantity=100, **moved("2024-06-01")),
                          line("delivery", 2, 0, quantity=91, **moved("2024-12-01")), line("order", 3, 0, quantity=4),
                          line("goods_receipt", 1, 1, item="B", quantity=7, **moved("2024-06-01"))])
    got = {r.item_code: r for r in supply.replenishment_proposal(t).collect()}
    # 91 units in 90 days are 30.33 in 30 days; with 4 waiting and 9 on hand, 25.33 are short.
    assert (got["A"].on_hand, got["A"].waiting, got["A"].demand, got["A"].proposed) == (9, 4, 91, 26)
    assert (got["B"].on_hand, got["B"].days_cover, got["B"].proposed) == (7, None, 0)


def test_sales_move_to_the_owner_of_their_day(spark):
    move = lambda day, new: (1, "C1", D.fromisoformat(day), new)
    adjustments = spark.createDataFrame([move("2024-01-10", 2), move("2024-01-20", 3)],
                                        "slp_code int, cust_code string, from_date date, new_slp_code int")
    days = {1: "2024-01-05", 2: "2024-01-10", 3: "2024-01-25"}
    t = tables(spark, doc_headers=[head("invoice", i, day, slp_code=1, u_card_code=" c1") for i, day in days.items()],
               doc_lines=[line("invoice", i, 0, line_total=10 ** i) for i in days])
    got = {r.slp_code: (r.booked, r.moved_in, r.moved_out, r.allocated) for r in sales.sales_allocation(t, adjustments).collect()}
    assert got == {1: (1110, 0, 1100, 10), 2: (0, 100, 0, 100), 3: (0, 1000, 0, 1000)}


def test_pairs_on_two_invoices(spark):
    baskets = {1: "AB", 2: "ABC", 3: "A", 4: "C"}
    t = tables(spark, doc_headers=[head("invoice", i, "2024-01-01") for i in baskets],
               doc_lines=[line("invoice", i, n, item) for i, items in baskets.items() for n, item in enumerate(items)])
    (row,) = sales.items_bought_together(t).collect()
    assert tuple(row) == ("A", "B", 2, 3, 2, 2 / 3, 2 * 4 / 6)


def test_status_periods_join_equal_versions(spark):
    versions = [("2024-01-01", "O", 0), ("2024-01-05", "O", 0), ("2024-01-09", "C", 5), ("2024-01-12", "O", 0)]
    t = tables(spark, doc_headers=[head("invoice", 1, day, doc_status=s, paid_sum=paid) for day, s, paid in versions])
    got = sorted(history.document_status_history(t).collect(), key=lambda r: r.valid_from)
    at = lambda day: dt.datetime(2024, 1, day)
    assert [(r.valid_from, r.valid_to, r.doc_status, r.paid_sum, r.is_current) for r in got] == [
        (at(1), at(9), "O", 0, False), (at(9), at(12), "C", 5, False), (at(12), None, "O", 0, True)]
