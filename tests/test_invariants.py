"""Invariants that must hold on the whole sf0.01 tables, whatever the values."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from erp_marts.plans import finance, inventory, sales, workforce
from erp_marts.sources.tables import Tables


def test_trial_balance_closing_ties_out(spark, sf001):
    df = finance.trial_balance(Tables(spark, sf001))
    assert df.filter(F.col("closing") != F.col("opening") + F.col("debit") - F.col("credit")).count() == 0


def test_rollforward_opening_is_previous_closing(spark, sf001):
    df = finance.receivable_rollforward(Tables(spark, sf001))
    prev = F.lag("closing").over(Window.partitionBy("customer").orderBy("month"))
    checked = df.withColumn("prev", prev)
    assert checked.filter(F.col("closing") != F.col("opening") + F.col("debit") - F.col("credit")).count() == 0
    assert checked.filter(F.col("prev").isNotNull() & (F.col("prev") != F.col("opening"))).count() == 0
    assert checked.filter(F.col("prev").isNull() & (F.col("opening") != 0)).count() == 0


def test_aging_bands_add_up_for_partners_with_due_dates(spark, sf001):
    t = Tables(spark, sf001)
    no_due = (t.journal_lines.filter(F.col("due_date").isNull())
              .select(F.col("short_name").alias("card_code")).distinct())
    aging = finance.partner_aging(t).join(no_due, "card_code", "left_anti")
    bands = F.col("not_due") + F.col("d0_8") + F.col("d9_30") + F.col("over_30")
    assert aging.count() > 0
    assert aging.filter(F.col("total") != bands).count() == 0


def test_lookups_keep_the_fact_row_count(spark, sf001):
    t = Tables(spark, sf001)
    fact = sales.sales_detail(t)
    assert fact.count() == fact.select("family", "doc_entry", "line_num", "quantity", "line_total", "whs_code",
                                        "item_code", "line_status").count()
    keys = fact.groupBy("family", "doc_entry", "line_num").count()
    lines = (t.distinct_lines().groupBy("family", "doc_entry", "line_num").count()
             .withColumnRenamed("count", "line_rows"))
    # A fact key never has more rows than the repeat-free line rows it comes from.
    assert keys.join(lines, ["family", "doc_entry", "line_num"]).filter(F.col("count") > F.col("line_rows")).count() == 0


def test_on_hand_is_in_minus_out(spark, sf001):
    t = Tables(spark, sf001)
    moves = inventory.inventory_movements(t).agg(F.sum("in_qty"), F.sum("out_qty")).first()
    total = inventory.inventory_on_hand(t).agg(F.sum("on_hand")).first()[0]
    assert total == moves[0] - moves[1]


def test_timesheet_has_every_person_every_day(spark, sf001):
    t = Tables(spark, sf001)
    sheet = workforce.monthly_timesheet(t, "2024-11-16")
    assert sheet.count() == t.employees.count() * 15
    assert sheet.select("emp_id", "dates").distinct().count() == sheet.count()


def test_hours_and_ages_do_not_depend_on_the_session_time_zone(spark, sf001):
    t = Tables(spark, sf001)

    def snapshot():
        hours = sorted((r.emp_id, str(r.dates), r.working_hour)
                       for r in workforce.monthly_timesheet(t, "2024-03-12").collect() if r.working_hour is not None)
        ages = sorted((r.item_code, r.whs_code, r.kind, str(r.received), r.age_days)
                      for r in inventory.stock_age(t, "2024-11-03 12:00:00").collect())
        return hours, ages

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")     # a zone with daylight saving
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
