"""The checks that accounting runs before it locks a month."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erp_marts.functions.scalar import date_lit
from erp_marts.plans import finance, inventory
from erp_marts.schemas import TOTAL
from erp_marts.sources.sinks import overwrite_table
from erp_marts.sources.tables import Tables

CHECKS = ("unbalanced_entries", "vat_difference", "partner_balances", "open_drafts", "negative_stock")


def findings(t: Tables, month: dt.date) -> DataFrame:
    """Everything that the checks find in a month: ``check_name``, ``subject`` and ``amount``."""
    first, last = date_lit(month), F.last_day(date_lit(month))
    inside = lambda c: F.to_date(c).between(first, last)
    entries = t.journal_lines.where(inside("ref_date")).select("trans_id").distinct()
    stock = (inventory.movement_rows(t).where(F.col("move_date") <= last).groupBy("item_code", "whs_code")
             .agg(F.sum(F.coalesce("in_qty", F.lit(0)) - F.coalesce("out_qty", F.lit(0))).alias("left")).where("left < 0"))
    drafts = t.current_headers(("draft",)).where(
        (F.col("doc_status") == "O") & (F.col("canceled") == "N") & inside("doc_date"))
    found = {
        "unbalanced_entries": (finance.journal_entry_balance_check(t).join(entries, "trans_id", "left_semi"),
                               ["trans_id"], F.abs("difference")),
        "vat_difference": (finance.vat_reconciliation(t).where((F.col("month") == first) & (F.col("difference") != 0)),
                           ["month"], F.abs("difference")),
        "partner_balances": (finance.partner_balance_check(t), ["card_code"], F.abs("difference")),
        "open_drafts": (drafts, ["doc_entry"], F.col("doc_total")),
        "negative_stock": (stock, ["item_code", "whs_code"], -F.col("left")),
    }
    parts = [df.select(F.lit(name).alias("check_name"), F.concat_ws(" ", *subject).alias("subject"),
                       amount.cast(TOTAL).alias("amount")) for name, (df, subject, amount) in found.items()]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def month_end_close(t: Tables, month: str, table: str) -> DataFrame:
    """Store a month's findings, in place of earlier ones of that month, and sum them up by check.

    The month can be locked when all checks have ``passed``.
    """
    first = dt.date.fromisoformat(f"{month[:7]}-01")
    path = posixpath.join(table, f"month={first.isoformat()}")
    overwrite_table(findings(t, first), path)
    stored = t.spark.read.schema("check_name string, subject string, amount decimal(38,6)").parquet(path)
    checks = t.spark.createDataFrame([(name,) for name in CHECKS], "check_name string")
    found = stored.groupBy("check_name").agg(F.count("*").alias("n"), F.sum("amount").alias("sum"))
    n = F.coalesce("n", F.lit(0))
    return checks.join(found, "check_name", "left").select(
        "check_name", n.alias("findings"), F.coalesce("sum", F.lit(0)).cast(TOTAL).alias("amount"), (n == 0).alias("passed"))
