"""Business rules checked on small hand-made rows, including odd ones.

All codes, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erp_marts.plans import finance, inventory, reports, sales, service, staging, targets, workforce
from erp_marts.sources.sinks import ensure_partitioned_table, replace_window
from erp_marts.functions.scalar import compact_number, ts_lit
from tests.builders import LOOKUPS, frame, tables

D = Decimal


def head(family, entry, **kw):
    obj = {"invoice": 13, "credit": 14, "return": 16, "order": 17, "draft": 112}.get(family)
    row = {"family": family, "doc_entry": entry, "doc_num": 1000 + entry, "obj_type": obj,
           "card_code": "C000000100", "u_card_code": "C000000100", "doc_type": "I", "canceled": "N",
           "doc_status": "O", "doc_date": "2024-06-01", "update_date": "2024-06-02 10:00:00",
           "extracted_at": "2024-06-03 10:00:00", "slp_code": 1, "doc_total": 1000, "vat_sum": 0,
           "paid_sum": 0, "gros_profit": 0, "dpm_amnt": 0, "total_expns": 0, "round_dif": 0}
    row.update(kw)
    return row


def line(family, entry, num, **kw):
    row = {"family": family, "doc_entry": entry, "line_num": num, "line_status": "O", "item_code": "IT1",
           "quantity": 1, "price": 100, "line_total": 100, "grss_profit": 0, "doc_date": "2024-06-01",
           "whs_code": "WH01", "no_invtry_mv": "N", "currency": "VND", "rate": 0, "slp_code": 1,
           "disc_prcnt": 0, "total_frgn": 0, "gtotal": 100, "inm_price": 100}
    row.update(kw)
    return row


ITEMS = [{"item_code": "IT1", "item_name": "Item one", "group_code": 1, "brand_code": 3, "inventory_item": "Y",
          "serial_managed": "N", "batch_managed": "N", "created_at": "2020-01-01", "properties": ["N", "Y"]}]
GROUPS = [{"group_code": 1, "group_name": "Group one", "report_group": "R1"}]
STAFF = [{"emp_id": 10, "full_name": "  Le   Van  A ", "badge_name": "A", "department": "Sales",
          "company_email": " A@Example.COM ", "slp_code": 1, "is_active": "Y", "hired_on": "2020-01-01"},
         {"emp_id": 11, "full_name": "Tran B", "badge_name": "B", "department": "Sales",
          "company_email": "  ", "slp_code": 12, "is_active": "Y", "hired_on": "2020-01-01"}]


def base_tables(spark, headers, lines, **more):
    return tables(spark, doc_headers=headers, doc_lines=lines, products=ITEMS, item_groups=GROUPS,
                  code_lookups=LOOKUPS, employees=STAFF,
                  partners=[{"card_code": "C000000100", "card_name": "Shop", "card_type": "C", "terr_id": 1,
                             "balance": 0, "balance_fc": 0, "balance_sys": 0, "group_code": 1,
                             "created_at": "2020-01-01", "updated_at": "2020-01-01"}],
                  territories=[{"territory": 1, "province": "P", "area_code": 1, "area": "A",
                                "region_code": 1, "region_name": "North"}], **more)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


# -- sales fact ---------------------------------------------------------------

def test_sales_detail_signs_lookups_and_versions(spark):
    headers = [
        head("return", 1), head("invoice", 2), head("invoice", 3, obj_type=999),
        # An older version of invoice 2 (earlier update) and an exact repeat of the current one.
        head("invoice", 2, update_date="2024-06-01 09:00:00", canceled="Y"),
        head("invoice", 2),
    ]
    lines = [line("return", 1, 0, quantity=2, line_total=100, grss_profit=30),
             line("invoice", 2, 0, whs_code="WH42"), line("invoice", 2, 0, whs_code="WH42"),
             line("invoice", 3, 0)]
    out = by_key(sales.sales_detail(base_tables(spark, headers, lines)), "family", "doc_entry")
    assert set(out) == {("return", 1), ("invoice", 2)}          # unknown object type dropped
    r = out[("return", 1)]
    assert (r.quantity, r.line_total, r.grss_profit) == (D(-2), D(-100), D(30))
    assert r.voucher_type == "Sale Return" and r.region_name == "North" and r.brand_name == "Brand three"
    i = out[("invoice", 2)]
    assert i.whs_name is None and i.canceled == "N"             # unknown warehouse kept, current version


def test_signed_credit_follows_copy_status(spark):
    headers = [head("credit", 5, canceled="Y"), head("credit", 6)]
    lines = [line("credit", 5, 0, target_type=14, line_total=100, grss_profit=10),
             line("credit", 6, 0, target_type=None, line_total=100, grss_profit=10)]
    out = by_key(sales.sales_detail_signed(base_tables(spark, headers, lines)), "doc_entry")
    assert (out[(5,)].line_total, out[(5,)].grss_profit, out[(5,)].doc_total) == (D(100), D(10), D(1000))
    assert (out[(6,)].line_total, out[(6,)].grss_profit, out[(6,)].doc_total) == (D(-100), D(-10), D(-1000))
    assert out[(6,)].price == D(100)


def test_reassignment_tests_original_values_in_order(spark):
    headers = [head("invoice", 1, slp_code=7, u_card_code="C000000000", doc_date="2024-07-01"),
               head("invoice", 2, slp_code=7, u_card_code="C000000000", doc_date="2024-04-01"),
               head("invoice", 3, slp_code=7, u_card_code="C000000000 ", doc_date="2024-07-01")]
    lines = [line("invoice", e, 0, doc_date=d) for e, d in ((1, "2024-07-01"), (2, "2024-04-01"), (3, "2024-07-01"))]
    out = by_key(sales.sales_reassignment(base_tables(spark, headers, lines)), "doc_entry")
    assert (out[(1,)].slp_code, out[(1,)].salesperson_name) == (12, "Tran B")
    assert (out[(2,)].slp_code, out[(2,)].salesperson_name) == (15, None)
    assert out[(3,)].slp_code == 7                              # customer code compared exactly


def test_sales_out_merges_identical_lines_and_applies_header_discount(spark):
    headers = [head("invoice", 1, disc_prcnt=10), head("order", 2)]
    lines = [line("invoice", 1, 0, line_total=200), line("invoice", 1, 1, line_total=200)]
    out = sales.sales_out(base_tables(spark, headers, lines)).collect()
    inv = [r for r in out if r.family == "invoice"]
    assert len(inv) == 1 and inv[0].net_total == D(180)
    order = [r for r in out if r.family == "order"]
    assert len(order) == 1 and order[0].item_code is None       # header without lines keeps a row


# -- targets ------------------------------------------------------------------

def test_quarter_progress_drops_months_without_target(spark):
    schema = "slp_code int, salesperson string, department string, email string, year_month date, target decimal(38,6), actual decimal(38,6)"
    rows = [(1, "A", "S", "a@x", dt.date(2024, m, 1), D(t), D(a)) for m, t, a in ((4, 100, 50), (5, 0, 40), (6, 100, 130))]
    base = spark.createDataFrame(rows, schema)
    out = by_key(targets.quarter_progress(None, "2024-06-01", base=base), "year_month")
    assert set(out) == {(dt.date(2024, 4, 1),), (dt.date(2024, 6, 1),)}
    june = out[(dt.date(2024, 6, 1),)]
    assert june.cum_rate == pytest.approx(90.0) and june.is_report_month


@pytest.mark.parametrize("cum_rate,rate,tier,message", [(60.5, 60, "bottom", "finished_mid"),
                                                       (99.5, 100, "top", "finished_high")])
def test_quarter_alert_tiers(spark, cum_rate, rate, tier, message):
    schema = ("department string, salesperson string, email string, year_month date, target decimal(38,6), "
              "actual decimal(38,6), cum_target decimal(38,6), cum_actual decimal(38,6), rate double, "
              "cum_rate double, is_report_month boolean")
    prog = spark.createDataFrame([("S", "A", "a@x", dt.date(2024, 6, 1), D(2_500_000_000), D(1), D(1), D(1),
                                   cum_rate, cum_rate, True)], schema)
    r = reports.quarter_alert_outbox(None, "2024-06-01", progress=prog).first()
    assert (r.rate, r.tier, r.message) == (rate, tier, message)
    assert r.series[0].target_label == "2.50 B"


def test_sales_targets_typing_and_quarantine(spark):
    rows = [{"dealer_code": " D1 ", "dealer_name": "Dealer", "salesman": "Ann ", "slp_code": " 7 ",
             "year_month": "4/2024", "target": "269,000,000", "dealer_target": ""},
            {"dealer_code": "D1", "dealer_name": "Dealer", "salesman": "Ann", "slp_code": "7",
             "year_month": "2024-04-15", "target": "269000000", "dealer_target": "1,000"},
            {"dealer_code": "D2", "dealer_name": "Dealer", "salesman": "Ann", "slp_code": "7",
             "year_month": "2024-04-01", "target": "n/a", "dealer_target": ""},
            {"dealer_code": "D3", "dealer_name": "Dealer", "salesman": "Ann", "slp_code": "",
             "year_month": "", "target": "5", "dealer_target": ""}]
    good, bad = staging.typed_sales_targets(tables(spark, sales_targets=rows))
    g = sorted(good.collect(), key=lambda r: (r.dealer_target is not None))
    assert [(r.dealer_code, r.slp_code, r.year_month, r.target, r.dealer_target) for r in g] == [
        ("D1", 7, dt.date(2024, 4, 1), D(269000000), None), ("D1", 7, dt.date(2024, 4, 1), D(269000000), D(1000))]
    assert sorted(r.dealer_code for r in bad.collect()) == ["D2", "D3"]


# -- finance ------------------------------------------------------------------

PARTNER = [{"card_code": "C1", "card_name": "Shop", "card_type": "C", "balance": 0, "balance_fc": 0,
            "balance_sys": 0, "group_code": 1, "created_at": "2020-01-01", "updated_at": "2020-01-01"}]


def jl(tid, line_id=0, **kw):
    row = {"trans_id": tid, "line_id": line_id, "trans_type": 13, "ref_date": "2024-05-01", "account": "131100",
           "short_name": "C1", "contra_act": "511100", "debit": 0, "credit": 0, "bal_due_deb": 0,
           "bal_due_cred": 0, "bal_fc_deb": 0, "bal_fc_cred": 0, "user_sign": 1}
    row.update(kw)
    return row


def test_aging_bands(spark):
    as_of = dt.date(2024, 6, 30)
    lines = [jl(i, due_date=(as_of - dt.timedelta(days=age)).isoformat(), bal_due_deb=10, bal_fc_deb=10)
             for i, age in enumerate((-1, 0, 8, 9, 30, 31))]
    r = finance.partner_aging(tables(spark, journal_lines=lines, partners=PARTNER), as_of).first()
    assert (r.total, r.not_due, r.d0_8, r.d9_30, r.over_30) == (D(60), D(10), D(20), D(20), D(10))


@pytest.mark.parametrize("recon_date,expected", [("2024-07-05", D(70)), ("2024-06-30", None)])
def test_aging_adds_back_later_reconciliations(spark, recon_date, expected):
    lines = [jl(1, due_date="2024-06-01")]
    recons = [{"recon_num": 1, "recon_date": recon_date, "trans_id": 1, "trans_row_id": 0, "is_credit": "D",
               "recon_sum": 70, "recon_sum_fc": 70}]
    rows = finance.partner_aging(tables(spark, journal_lines=lines, reconciliations=recons, partners=PARTNER),
                                 "2024-06-30").collect()
    assert (rows[0].total if rows else None) == expected


def test_trial_balance_ties_opening_to_closing(spark):
    lines = [jl(1, account="156100", ref_date="2023-12-15", debit=100),
             jl(2, account="156100", ref_date="2024-03-01", debit=30),
             jl(3, account="156100", ref_date="2024-03-02", credit=50),
             jl(4, account="511100", ref_date="2024-03-02", credit=50)]
    r = finance.trial_balance(tables(spark, journal_lines=lines)).collect()
    assert [(x.account, x.opening, x.debit, x.credit, x.closing) for x in r] == [("156100", D(100), D(30), D(50), D(80))]


def test_period_kpis_last_month_window_ends_a_month_back(spark):
    headers = [head("invoice", 1, doc_date="2024-03-31", doc_total=500)]
    t = tables(spark, doc_headers=headers)
    rows = by_key(finance.period_kpis(t, 2024), "period_end")
    april = rows[(dt.date(2024, 4, 30),)]
    assert april.ytd_sales == D(500) and april.ytd_invoices == 1
    assert april.pm_sales == D(0) and april.pm_invoices == 0
    assert rows[(dt.date(2024, 3, 31),)].mtd_sales == D(500)
    assert len(rows) == 12


# -- purchasing and inventory ------------------------------------------------

def test_landed_cost_uses_last_revision(spark):
    headers = [head("goods_receipt", 1, doc_total=1100, vat_sum=100),
               head("landed_cost", 7, landed_costs=[{"alc_code": "FR", "cost_sum": 80}]),
               head("landed_cost", 8, landed_costs=[{"alc_code": "FR", "cost_sum": 120}])]
    lines = [line("goods_receipt", 1, 0),
             line("landed_cost", 7, 0, base_type=20, base_entry=1, fob_value=250),
             line("landed_cost", 8, 0, base_type=69, base_entry=7, fob_value=250)]
    rows = inventory.landed_cost(base_tables(spark, headers, lines)).collect()
    assert len(rows) == 1
    assert (rows[0].hop, rows[0].lc_doc_entry, rows[0].freight) == (2, 8, pytest.approx(30.0))


@pytest.mark.parametrize("run_ts,age", [("2025-01-03 12:00:00", 2), ("2025-01-03 13:00:00", 3)])
def test_stock_age_rounds_half_to_even(spark, run_ts, age):
    headers = [head("goods_receipt", 1, doc_date="2025-01-01")]
    lines = [line("goods_receipt", 1, 0, doc_date="2025-01-01", serials=["S1"])]
    items = [dict(ITEMS[0], serial_managed="Y")]
    t = base_tables(spark, headers, lines).with_frames(products=frame(spark, "products", items))
    r = inventory.stock_age(t, run_ts).collect()
    assert [(x.kind, x.received, x.age_days) for x in r] == [("serial", dt.date(2025, 1, 1), age)]


def test_serial_cost_falls_back_to_average_purchase_price(spark):
    headers = [head("goods_receipt", 1, doc_date="2024-01-01"), head("goods_receipt", 2, doc_date="2024-01-01"),
               head("delivery", 3, doc_date="2024-12-20")]
    lines = [line("goods_receipt", 1, 0, quantity=1, price=47000, currency="VND", doc_date="2024-01-01"),
             line("goods_receipt", 2, 0, quantity=3, price=6, currency="USD", doc_date="2024-01-01"),
             line("delivery", 3, 0, doc_date="2024-12-20", serials=["S9"])]
    rows = inventory.serial_movements(base_tables(spark, headers, lines), "2025-01-01").collect()
    assert [(r.serial, r.direction, r.unit_cost) for r in rows] == [("S9", "out", pytest.approx(5.0))]


def test_serial_location_ranks_out_after_in_on_ties(spark):
    headers = [head("goods_receipt", 4), head("delivery", 4)]
    lines = [line("goods_receipt", 4, 0, serials=["S1"]), line("delivery", 4, 0, serials=["S1"])]
    r = inventory.serial_current_location(base_tables(spark, headers, lines)).collect()
    assert [(x.serial, x.direction, x.in_stock) for x in r] == [("S1", "out", False)]


def test_chain_root_depth_and_cycle(spark):
    lines = [line("order", 1, 0),
             line("delivery", 2, 0, base_type=17, base_entry=1, base_line=0),
             line("invoice", 3, 0, base_type=15, base_entry=2, base_line=0),
             line("invoice", 4, 0, base_type=17, base_entry=99, base_line=0),        # parent missing
             line("invoice", 5, 0, base_type=13, base_entry=6, base_line=0),         # 5 -> 6 -> 5
             line("invoice", 6, 0, base_type=13, base_entry=5, base_line=0)]
    out = by_key(inventory.document_chain_root(tables(spark, doc_lines=lines)), "family", "doc_entry")
    assert (out[("invoice", 3)].root_family, out[("invoice", 3)].root_doc_entry, out[("invoice", 3)].depth) == ("order", 1, 2)
    assert (out[("invoice", 4)].depth, out[("invoice", 4)].cycle) == (0, False)
    c = out[("invoice", 5)]
    assert (c.root_doc_entry, c.depth, c.cycle) == (6, 1, True)


def test_line_checks_report_every_failed_rule(spark):
    headers = [head("invoice", 1)]
    lines = [line("invoice", 1, 0), line("invoice", 1, 1, item_code="ZZ", whs_code="WH42", quantity=0),
             line("invoice", 2, 0, item_code=None, whs_code=None), line("invoice", 2, 0, item_code=None, whs_code=None)]
    t = base_tables(spark, headers, lines)
    got = sorted(tuple(r) for r in staging.line_problems(t).select("doc_entry", "line_num", F.explode("reasons")).collect())
    assert got == [(1, 1, "bad_quantity"), (1, 1, "unknown_item"), (1, 1, "unknown_warehouse"), (2, 0, "no_header")]


# -- workforce, service and helpers -------------------------------------------

def test_attendance_and_working_hours(spark):
    punches = [{"badge_id": 10, "punch_date": "2024-11-04", "punch_time": "2024-11-04 08:00:59", "device_id": 1,
                "uploaded_at": "2024-11-04 18:00:00"},
               {"badge_id": 10, "punch_date": "2024-11-04", "punch_time": "2024-11-04 17:30:00", "device_id": 1,
                "uploaded_at": "2024-11-04 18:00:00"},
               {"badge_id": 10, "punch_date": "2024-11-05", "punch_time": "2024-11-05 08:00:00", "device_id": 1,
                "uploaded_at": "2024-11-05 18:00:00"},
               {"badge_id": 10, "punch_date": "2024-11-05", "punch_time": "2024-11-05 08:30:00", "device_id": 1,
                "uploaded_at": "2024-11-05 18:00:00"},
               {"badge_id": 9001, "punch_date": "2024-11-06", "punch_time": "2024-11-06 08:00:00", "device_id": 1,
                "uploaded_at": "2024-11-06 18:00:00"},
               {"badge_id": 9001, "punch_date": "2024-11-06", "punch_time": "2024-11-06 08:00:00", "device_id": 2,
                "uploaded_at": "2024-11-06 18:00:00"}]
    t = tables(spark, punches=punches, employees=STAFF)
    daily = by_key(workforce.daily_attendance(t), "badge_id", "punch_date")
    odd = daily[(9001, dt.datetime(2024, 11, 6))]
    assert odd.checkout is None and odd.full_name is None
    sheet = by_key(workforce.monthly_timesheet(t, "2024-11-07"), "emp_id", "dates")
    assert len(sheet) == 2 * 6
    assert sheet[(10, dt.date(2024, 11, 4))].working_hour == pytest.approx(8.5)
    assert sheet[(10, dt.date(2024, 11, 5))].working_hour == pytest.approx(-0.5)
    empty = sheet[(11, dt.date(2024, 11, 4))]
    assert empty.checkin is None and empty.working_hour is None and empty.day_label == "Hai"


def test_warranty_classification(spark):
    tickets = spark.createDataFrame(
        [(1, "BH1", dt.datetime(2024, 1, 1), "IT1", "H", 5, "Nobody", "dd/mm/yyyy")],
        "call_id long, voucher_no string, ticket_date timestamp_ntz, item_code string, priority string, "
        "technician_id int, employee_name string, return_date string")
    acts = spark.createDataFrame(
        [(1, i, dt.datetime(2024, 1, i), s, st, 9, "Tech", None, "One")
         for i, (s, st) in enumerate([(1001, 2), (1001, 2), (1012, 1), (1012, 2)], start=1)],
        "call_id long, clg_code long, activity_date timestamp_ntz, solution_id int, status_id int, "
        "technician_id int, tech_first string, tech_middle string, tech_last string")
    rows = sorted(service.warranty_history(tickets, acts).collect(), key=lambda r: r.seq)
    assert [r.bh_staff for r in rows] == ["CS(nhan)", "KT", "KT", "CS(tra)"]
    assert [r.bh_status for r in rows] == ["done CS(nhan)", "not done", "done KT", "done CS(tra)"]
    assert rows[0].return_date == "" and rows[0].priority_colour == "red"


def test_compact_number_labels(spark):
    df = spark.createDataFrame([(D("2500000000"),), (D("1234567"),), (D("500000"),), (D("-3000000"),)],
                               "v decimal(38,6)")
    assert [r[0] for r in df.select(compact_number("v")).collect()] == ["2.50 B", "1.23 M", "500000", "-3000000"]


# -- stored-table refresh -----------------------------------------------------

def test_replace_window_keeps_old_months_and_drops_emptied_ones(spark):
    schema = "id int, doc_date timestamp_ntz"
    table = "refresh_case_table"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ensure_partitioned_table(spark, table, spark.createDataFrame([], schema + ", doc_month date").schema, "doc_month")
    old = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 10)), (2, dt.datetime(2024, 1, 20)), (3, dt.datetime(2024, 2, 5)), (4, None)], schema)
    (old.withColumn("doc_month", F.trunc(F.to_date("doc_date"), "month")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").insertInto(table))
    fresh = spark.createDataFrame([(5, dt.datetime(2024, 1, 25))], schema)
    for _ in range(2):                                   # a rerun changes nothing
        replace_window(fresh, table, "doc_date", ts_lit(dt.date(2024, 1, 15)))
        got = sorted(r.id for r in spark.table(table).collect())
        assert got == [1, 4, 5]
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_calendar_weeks_start_on_sunday(spark):
    from erp_marts.plans.dimensions import calendar

    rows = {r.dates: r for r in calendar("2020-01-01", "2020-01-06", spark).collect()}
    assert rows["2020-01-01"].week == 0 and rows["2020-01-01"].dayweek_number == 4
    assert rows["2020-01-05"].week == 1 and rows["2020-01-05"].week_mon == "2020-01-06"
    assert rows["2020-01-06"].quarter_num == "2020Q1" and rows["2020-01-06"].days_ofmonth == 31


def test_category_overrides_fall_back_field_by_field(spark):
    from erp_marts.plans.dimensions import product_departments

    # Made-up products and rules: a NULL in an item's rule falls through, a mistyped key applies to nothing.
    t = tables(spark,
               products=[{"item_code": c, "group_code": g} for c, g in (("I1", 1), ("I2", 1), ("I3", 2), ("I4", 9))],
               item_groups=[{"group_code": 1, "group_name": "Pumps "}, {"group_code": 2, "group_name": "Hoses"}],
               category_overrides=[
                   {"level": "item", "match_key": "I1", "department": "Own"},
                   {"level": "group", "match_key": "Pumps ", "department": "Group", "new_group": "Wet"},
                   {"level": "group", "match_key": "hoses", "department": "Typo"},
                   {"level": "item", "match_key": "Hoses", "department": "Wrong level"},
                   {"level": "item", "match_key": "I1", "department": "Own"}])
    got = {r.item_code: (r.department, r.new_group) for r in product_departments(t).collect()}
    assert got == {"I1": ("Own", "Wet"), "I2": ("Group", "Wet"), "I3": (None, None), "I4": (None, None)}


def test_sql_file_query_binds_parameters(spark, tmp_path):
    from erp_marts.sources.files import date_series, sql_file_query

    date_series(spark, "2024-02-27", "2024-03-01").createOrReplaceTempView("days_case")
    path = tmp_path / "count_days.sql"
    path.write_text("SELECT count(*) AS n FROM days_case WHERE d >= :since", encoding="utf-8")
    assert sql_file_query(spark, str(path), {"since": dt.date(2024, 2, 29)}).first().n == 2


def test_replace_window_rejects_rows_outside_the_window(spark):
    schema = "id int, doc_date timestamp_ntz"
    table = "refresh_reject_case"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ensure_partitioned_table(spark, table, spark.createDataFrame([], schema + ", doc_month date").schema, "doc_month")
    stale = spark.createDataFrame([(1, dt.datetime(2023, 12, 1))], schema)
    with pytest.raises(ValueError):
        replace_window(stale, table, "doc_date", ts_lit(dt.date(2024, 1, 15)))
    assert spark.table(table).count() == 0
    spark.sql(f"DROP TABLE IF EXISTS {table}")
