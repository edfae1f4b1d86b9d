"""Order fulfilment, uninvoiced receipts and replenishment.

Document lines are matched with the lines copied from them.  The copies are summed per
base line first, so a base line copied into many documents stays one row in the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erp_marts.functions.scalar import date_lit, day, sum_total
from erp_marts.plans.inventory import movement_rows
from erp_marts.plans.sales import open_order_backlog
from erp_marts.schemas import TOTAL
from erp_marts.sources.tables import Tables, as_date

_LINE = ["family", "doc_entry", "line_num"]
_BASE = ["base_entry", "base_line"]


def _dated_lines(t: Tables, families: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per line of current, uncancelled documents, with the header's ``day`` and ``card_code``.

    Extracts may hold a line several times; each column takes its greatest value.
    """
    heads = (t.current_headers(families).filter(F.col("canceled") == "N")
             .select("family", "doc_entry", day("doc_date").alias("day"), "card_code"))
    lines = (t.doc_lines.filter(F.col("family").isin(list(families))).repartition("family", "doc_entry")
             .groupBy(*_LINE).agg(*[F.max(c).alias(c) for c in columns]))
    return lines.join(heads, ["family", "doc_entry"])


def _on_base(copies: DataFrame) -> DataFrame:
    """``copies`` named so that they join to the lines they were copied from."""
    return copies.withColumnsRenamed({"base_entry": "doc_entry", "base_line": "line_num"})


def order_fulfilment(t: Tables) -> DataFrame:
    """Delivered and invoiced quantity of every order line, and whether it was complete on time.

    Deliveries and invoices copied from the order line count; the line is complete on the first
    day by whose end they reach the ordered quantity.
    """
    rows = _dated_lines(t, ("order", "delivery", "invoice"),
                        ["item_code", "quantity", "ship_date", "base_type", *_BASE])
    orders = rows.filter(F.col("family") == "order").select(
        "doc_entry", "line_num", "item_code", F.col("quantity").cast(TOTAL).alias("ordered"),
        day("ship_date").alias("due"))
    by_family = lambda name: sum_total(F.when(F.col("family") == name, F.col("quantity")))
    daily = (rows.filter((F.col("family") != "order") & (F.col("base_type") == 17))
             .groupBy(*_BASE, "day").agg(by_family("delivery").alias("d"), by_family("invoice").alias("i")))
    so_far = Window.partitionBy(*_BASE).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = daily.withColumn("reached", F.sum(F.col("d") + F.col("i")).over(so_far))
    done = F.min(F.when(F.col("reached") >= F.col("ordered"), F.col("day")))
    open_quantity = F.col("ordered") - F.col("delivered") - F.col("invoiced")
    return (orders.join(_on_base(daily), ["doc_entry", "line_num"], "left")
            .groupBy("doc_entry", "line_num", "item_code", "ordered", "due")
            .agg(sum_total("d").alias("delivered"), sum_total("i").alias("invoiced"),
                 F.min("day").alias("first_on"), done.alias("completed_on"))
            .select("doc_entry", "line_num", "item_code", "ordered", "delivered", "invoiced",
                    F.greatest(open_quantity, F.lit(0)).cast(TOTAL).alias("open_quantity"),
                    "first_on", "completed_on",
                    F.when(F.col("due").isNotNull(), F.coalesce(F.col("completed_on") <= F.col("due"), F.lit(False)))
                    .alias("on_time")))


def goods_received_not_invoiced(t: Tables, as_of: str | dt.date = "2024-12-31") -> DataFrame:
    """Receipt lines that vendors have not invoiced in full by ``as_of``, valued in local currency."""
    closing = date_lit(as_date(as_of))
    rows = _dated_lines(t, ("goods_receipt", "purchase_invoice"),
                        ["item_code", "quantity", "price", "rate", "base_type", *_BASE]).filter(F.col("day") <= closing)
    invoiced = (rows.filter((F.col("family") == "purchase_invoice") & (F.col("base_type") == 20))
                .groupBy(*_BASE).agg(sum_total("quantity").alias("invoiced")))
    vendors = t.partners.select("card_code", F.col("card_name").alias("vendor_name"))
    rate = F.when(F.col("rate") == 0, 1.0).otherwise(F.col("rate").cast("double"))
    return (rows.filter(F.col("family") == "goods_receipt").drop(*_BASE)
            .join(_on_base(invoiced), ["doc_entry", "line_num"], "left")
            .withColumn("received", F.col("quantity").cast(TOTAL))
            .withColumn("invoiced", F.coalesce("invoiced", F.lit(0)).cast(TOTAL))
            .filter(F.col("received") > F.col("invoiced"))
            .withColumn("open_quantity", (F.col("received") - F.col("invoiced")).cast(TOTAL))
            .join(vendors, "card_code", "left")
            .select("doc_entry", "line_num", "card_code", "vendor_name", "item_code", F.col("day").alias("received_on"),
                    "received", "invoiced", "open_quantity",
                    (F.col("open_quantity").cast("double") * F.col("price").cast("double") * rate).alias("open_value"),
                    F.datediff(closing, "day").alias("age_days")))


def replenishment_proposal(t: Tables, as_of: str | dt.date = "2024-12-31", window_days: int = 90,
                           cover_days: int = 30) -> DataFrame:
    """Whole units to order per warehouse and item, to serve waiting orders and ``cover_days`` of demand.

    Demand is what left the warehouse in the ``window_days`` up to ``as_of``.
    """
    last = as_date(as_of)
    zero = F.lit(0).cast(TOTAL)
    recent = F.col("move_date") > date_lit(last - dt.timedelta(days=window_days))
    moves = movement_rows(t).filter(F.col("move_date") <= date_lit(last)).select(
        "whs_code", "item_code", (F.col("in_qty") - F.col("out_qty")).cast(TOTAL).alias("on_hand"),
        zero.alias("waiting"), F.when(recent, F.col("out_qty")).otherwise(0).cast(TOTAL).alias("demand"))
    orders = open_order_backlog(t).filter(F.col("item_code").isNotNull()).select(
        "whs_code", "item_code", zero.alias("on_hand"), F.col("open_quantity").alias("waiting"), zero.alias("demand"))
    # The shortage is kept as a multiple of the window, so that nothing is rounded before the last step.
    short = (F.col("demand") * cover_days + (F.col("waiting") - F.col("on_hand")) * window_days).cast(TOTAL)
    whole = F.expr(f"short div {window_days}")
    return (moves.unionByName(orders).groupBy("whs_code", "item_code")
            .agg(*[sum_total(c).alias(c) for c in ("on_hand", "waiting", "demand")])
            .withColumn("short", short)
            .select("whs_code", "item_code", "on_hand", "waiting", "demand",
                    F.when(F.col("demand") != 0, (F.col("on_hand") - F.col("waiting")).cast("double") * window_days
                           / F.col("demand").cast("double")).alias("days_cover"),
                    F.when(F.col("short") <= 0, 0)
                    .otherwise(whole + F.when(whole * window_days < F.col("short"), 1).otherwise(0))
                    .cast("decimal(38,0)").alias("proposed")))
