"""Source-to-target checks of staged copies.

A stale copy is modelled by the extract as it stood at a cut-off time (rows
extracted or uploaded up to then); the check lists what a refresh would add,
remove or change within a date range.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erp_marts.functions.scalar import date_lit, day, ts_lit
from erp_marts.operators.documents import HEADER_KEY, VERSION_ORDER, latest_version
from erp_marts.operators.reconcile import reconcile
from erp_marts.plans.staging import stage_documents_bucketed
from erp_marts.plans.workforce import attendance_from_punches
from erp_marts.sources.tables import Tables, as_date, as_timestamp


def _in_range(c: str, lo, hi) -> F.Column:
    return (day(c) >= date_lit(as_date(lo))) & (day(c) <= date_lit(as_date(hi)))


def document_total_check(t: Tables, since="2022-01-01", tolerance: float = 1.5,
                         store: str | None = None, buckets: int = 64) -> DataFrame:
    """Documents since ``since`` whose total does not follow from their lines.

    The total should be the lines' gross value after the document's discount, plus expenses and
    rounding, less down payments; up to ``tolerance`` may be lost in rounding.  Documents are
    staged as the catalog tables ``<store>_headers`` and ``<store>_lines``, both bucketed by
    document, so lines are summed and joined where they lie.
    """
    store = store or f"documents_{uuid.uuid4().hex[:12]}"
    stage_documents_bucketed(t, f"{store}_headers", f"{store}_lines", buckets=buckets)
    staged = Tables.from_staged_tables(t.spark, t.base, f"{store}_headers", f"{store}_lines")
    amount = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    lines = staged.distinct_lines().groupBy(*HEADER_KEY).agg(F.sum("gtotal").alias("gross"))
    expected = (amount("gross") * (1 - amount("disc_prcnt") / 100) + amount("total_expns") + amount("round_dif")
                - amount("dpm_amnt"))
    return (staged.current_headers().filter(day("doc_date") >= date_lit(as_date(since)))
            .join(lines, list(HEADER_KEY), "left")
            .select(*HEADER_KEY, day("doc_date").alias("doc_date"), amount("doc_total").alias("doc_total"),
                    expected.alias("expected"))
            .withColumn("difference", F.col("doc_total") - F.col("expected"))
            .filter(F.abs("difference") > tolerance))


def reconcile_doc_headers(t: Tables, lo="2024-01-01", hi="2024-06-30",
                          cut="2024-06-30 23:59:59") -> DataFrame:
    """Documents missing, extra or changed in the header copy as extracted up to ``cut``."""
    heads = t.doc_headers
    source = latest_version(heads, HEADER_KEY, VERSION_ORDER).filter(_in_range("doc_date", lo, hi))
    target = (latest_version(heads.filter(F.col("extracted_at") <= ts_lit(as_timestamp(cut))),
                             HEADER_KEY, VERSION_ORDER)
              .filter(_in_range("doc_date", lo, hi)))
    return reconcile(source, target, list(HEADER_KEY),
                     ["doc_status", "canceled", "doc_total", "paid_sum", "update_date"],
                     ["doc_status", "doc_total", "paid_sum"])


def reconcile_attendance(t: Tables, lo="2024-01-01", hi="2024-06-30",
                         cut="2024-06-30 23:59:59") -> DataFrame:
    """Person-days missing, extra or changed in the attendance copy as uploaded up to ``cut``."""
    punches = t.punches.filter(_in_range("punch_date", lo, hi))
    source = attendance_from_punches(punches, t.employees)
    target = attendance_from_punches(punches.filter(F.col("uploaded_at") <= ts_lit(as_timestamp(cut))),
                                     t.employees)
    out = reconcile(source, target, ["badge_id", "punch_date"], ["checkin", "checkout"], ["checkin", "checkout"])
    return out.select("badge_id", "punch_date", "status", "source_checkin", "source_checkout",
                      "target_checkin", "target_checkout")
