"""The nightly load: all tables, the same on a second night, and no filled table lost to an empty one."""

from __future__ import annotations

import tempfile

from erp_marts import jobs
from erp_marts.plans.nightly import nightly_warehouse_load
from erp_marts.plans.staging import typed_sales_adjustments
from erp_marts.sources.tables import Tables


def test_nightly_load_repeats_and_keeps_filled_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="nightly-")
    first = jobs.nightly_warehouse_load(spark, sf0001, root=root).collect()
    assert len(first) == 13 and all(r.replaced == (r.rows > 0) for r in first)
    assert jobs.nightly_warehouse_load(spark, sf0001, root=root).collect() == first
    t = Tables(spark, sf0001)
    empty = t.with_frames(partners=t.partners.limit(0))
    again = {r.table_name: r for r in nightly_warehouse_load(empty, root=root).collect()}
    assert not again["stage_partners"].replaced and again["stage_partners"].control_total is None
    assert spark.read.parquet(f"{root}/staging/stage_partners").count() == t.partners.count()


def test_adjustment_sheet_is_typed(spark):
    # Made-up sheet rows with the slips that hand-kept sheets have.
    sheet = spark.createDataFrame(
        [("7", "c1 ", "2024-02-01", " 9"), ("7", "C2", "3/11/2024", "9"), ("x", "", "31/2/2024", "")],
        "slp_code string, cust_code string, from_date string, new_slp_code string")
    rows = typed_sales_adjustments(Tables.from_frames(spark, sales_time_adjustments=sheet)).collect()
    assert [(r.slp_code, r.cust_code, str(r.from_date), r.new_slp_code) for r in rows] == [
        (7, "C1", "2024-02-01", 9), (7, "C2", "2024-11-03", 9), (None, None, "None", None)]
