"""Loads that run again on newer extracts, full refreshes, and exact working hours."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from erp_marts import jobs
from erp_marts.__main__ import main
from erp_marts.operators.documents import lines_with_headers
from erp_marts.plans import finance, service, staging, workforce
from erp_marts.sources.tables import Tables


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("cut", ["2024-06-30 00:00:00", "2024-09-10 11:30:00"])
def test_header_merge_of_a_later_extract_equals_one_run(spark, sf0001, cut, tmp_path):
    whole = Tables(spark, sf0001)
    part = whole.with_frames(doc_headers=whole.doc_headers.filter(F.col("extracted_at") < F.lit(cut).cast("timestamp_ntz")))
    staging.upsert_doc_headers(part, str(tmp_path / "twice"))
    twice = staging.upsert_doc_headers(whole, str(tmp_path / "twice"))
    assert rows(twice) == rows(staging.upsert_doc_headers(whole, str(tmp_path / "once")))


def test_refresh_drops_families_that_are_gone(spark, sf0001, tmp_path):
    whole = Tables(spark, sf0001)
    target = str(tmp_path / "headers")
    staging.stage_doc_headers(whole, target=target)
    rest = whole.with_frames(doc_headers=whole.doc_headers.filter("family <> 'draft'"))
    assert staging.stage_doc_headers(rest, target=target).filter("family = 'draft'").isEmpty()


def test_punches_with_the_upload_time_of_the_last_run_are_stored_once(spark, tmp_path):
    day, store = dt.datetime(2024, 5, 2), str(tmp_path)
    punch = lambda badge, hour: (badge, day, day.replace(hour=hour), 1, dt.datetime(2024, 5, 3))
    frame = lambda *punches: spark.createDataFrame(list(punches), staging.PUNCHES)
    staging.load_punch_run(spark, frame(punch(1, 8)), store, "2024-05-03")
    staging.load_punch_run(spark, frame(punch(1, 8), punch(2, 9), punch(None, 9)), store, "2024-05-04")
    staging.load_punch_run(spark, frame(punch(1, 8), punch(2, 9), punch(None, 9)), store, "2024-05-05")
    kept = spark.read.parquet(f"{store}/punches")
    assert sorted(kept.select("badge_id").collect(), key=str) == [(1,), (2,), (None,)]
    months = staging.stored_punches(kept, kept)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in months and "punch_month" in months.split("PartitionFilters: [")[1].split("]")[0]


def test_working_hours_round_exactly(spark):
    start = dt.datetime(2024, 5, 2)
    times = spark.range(1440).select("id", F.lit(start).cast("timestamp_ntz").alias("checkin"),
                                     (F.lit(start) + F.make_dt_interval(mins=F.col("id").cast("int")))
                                     .cast("timestamp_ntz").alias("checkout"))
    for minutes, hours in times.select("id", workforce.working_hours()).collect():
        assert hours == float((Decimal(minutes - 60) / 60).quantize(Decimal("0.1"), ROUND_HALF_UP)), minutes


def test_activities_are_numbered_by_code_not_date(spark):
    tickets = spark.createDataFrame([(1, "V", None, "I", "H", 9, "A", "")], "call_id long, voucher_no string, ticket_date "
                                    "date, item_code string, priority string, technician_id int, employee_name string, return_date string")
    late, early = dt.date(2024, 2, 1), dt.date(2024, 1, 1)
    acts = spark.createDataFrame([(1, 10, late, 1001, 2, 3, "B", None, None), (1, 11, early, 1001, 2, 3, "B", None, None)],
                                 "call_id long, clg_code long, activity_date date, solution_id int, status_id int, "
                                 "technician_id int, tech_first string, tech_middle string, tech_last string")
    got = {r.clg_code: (r.seq, r.bh_staff) for r in service.warranty_history(tickets, acts).collect()}
    assert got == {10: (1, service.INTAKE), 11: (2, service.TECHNICIANS)}


def test_every_balance_sheet_adds_up_and_keeps_quiet_accounts(spark, sf0001):
    t = Tables(spark, sf0001)
    sheet = finance.balance_sheet(t)
    assert sheet.groupBy("to_date").agg(F.sum("balance").alias("s")).filter("s <> 0").isEmpty()
    per_account = sheet.groupBy("account").agg(F.count("*").alias("n"), F.min("to_date").alias("a"), F.max("to_date").alias("b"))
    assert per_account.filter("n <> cast(months_between(b, a) as int) + 1").isEmpty()
    assert per_account.select("b").distinct().count() == 1


def test_warehouse_journal_names_users_from_their_table(spark, sf0001):
    users = spark.range(1, 10).select(F.col("id").cast("int").alias("user_sign"),
                                      F.concat(F.lit("user "), "id").alias("user_name"))
    named = finance.warehouse_journal(Tables(spark, sf0001), users=users)
    assert named.filter("user_sign between 1 and 9 and user_name <> concat('user ', user_sign)").isEmpty()
    assert not named.filter("user_name is not null").isEmpty()


def test_a_target_too_large_for_its_column_is_quarantined(spark, tmp_path):
    raw = [("D", "n", "s", "1", "2024-01-01", "9" * 14, "")]
    sheet = spark.createDataFrame(raw, "dealer_code string, dealer_name string, salesman string, "
                                  "slp_code string, year_month string, target string, dealer_target string")
    good, bad = staging.typed_sales_targets(Tables.from_frames(spark, sales_targets=sheet))
    assert good.isEmpty() and "too large" in bad.first().reason


def test_sheet_copy_keeps_text_and_stamps_the_load(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(" slp_code ,from_date\n007,\n8, 2024-01-01 \n", encoding="utf-8")
    got = staging.stage_sheet(spark, str(tmp_path / "sheet.csv"), target=str(tmp_path / "copy"))
    assert sorted((r.slp_code, r.from_date) for r in got.collect()) == [("007", None), ("8", "2024-01-01")]
    assert got.filter("loaded_at is null").isEmpty()


def test_command_line_takes_dates_and_lists(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["sales_report_outbox", "--base", sf0001, "--output", out, "as_of=2024-05-15"]) == 0
    some = [r[0] for r in jobs.sales_detail_signed(spark, sf0001).select("doc_num").distinct().limit(2).collect()]
    assert main(["sales_detail_signed", "--base", sf0001, "--output", out, f"doc_nums={some[0]},{some[1]}"]) == 0
    assert {r[0] for r in spark.read.parquet(out).select("doc_num").distinct().collect()} == set(some)
    assert main(["sales_detail_refresh", "--base", sf0001, "--output", out, "as_of=2024-05-15"]) == 0


def test_lines_are_dealt_out_once_for_repeats_and_headers(spark, sf0001):
    t = Tables(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = lines_with_headers(t.distinct_lines(), t.current_headers(), ["doc_num"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum("hashpartitioning" in line and "line_num" in line for line in plan.splitlines()) == 0
