"""Purchasing and inventory marts: purchases, landed cost, stock movements and serials.

Serial numbers travel as arrays on the stock lines; a serial's movements are
the exploded array elements, and "latest movement per serial" is a grouped
``max`` over a struct ordered by date, document, line and direction, so the
choice is made with map-side partial aggregation instead of a sort of every
movement of a serial.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erp_marts.functions.scalar import date_lit, day, sum_total
from erp_marts.operators.chains import follow_to_root
from erp_marts.operators.documents import lines_with_headers
from erp_marts.operators.lookups import brand_names, code_names, salesperson_names, warehouse_names
from erp_marts.schemas import MONEY
from erp_marts.sources.tables import Tables, as_date, as_timestamp

IN_FAMILIES = ("goods_receipt", "return", "purchase_invoice")
OUT_FAMILIES = ("delivery", "invoice")
PURCHASE_FAMILIES = ("goods_receipt", "purchase_invoice")
#: Source object codes of the families a document line can be copied from.
BASE_TYPE_FAMILIES = {13: "invoice", 15: "delivery", 17: "order", 18: "purchase_invoice",
                      20: "goods_receipt", 69: "landed_cost"}
#: Fixed VND per USD rate used to value purchases in USD.
DEFAULT_FX = 23500.0


def purchase_detail(t: Tables) -> DataFrame:
    """Line fact of all non-cancelled purchase invoices with seven name lookups."""
    heads = t.current_headers(("purchase_invoice",)).filter(F.col("canceled") == "N")
    lines = t.distinct_lines(("purchase_invoice",))
    rows = lines_with_headers(lines, heads, ["doc_num", "doc_date", "card_code", "u_card_code",
                                             "slp_code", "voucher_type_id"])
    vendors = t.partners.select(F.col("card_code").alias("h_u_card_code"), F.col("card_name").alias("vendor_name"))
    items = (t.products.select("item_code", "item_name", "group_code", "brand_code")
             .join(t.item_groups.select("group_code", "group_name"), "group_code", "left")
             .join(brand_names(t.code_lookups), F.col("brand_code").cast("string") == F.col("brand_text"), "left")
             .select("item_code", "item_name", "group_name", "brand_name"))
    vouchers = code_names(t.code_lookups, "voucher_type", "h_voucher_type_id", "voucher_type_name")
    buyers = salesperson_names(t.employees).withColumnRenamed("slp_code", "h_slp_code")
    return (rows.join(vendors, "h_u_card_code", "left")
            .join(items, "item_code", "left")
            .join(warehouse_names(t.code_lookups), "whs_code", "left")
            .join(buyers, "h_slp_code", "left")
            .join(vouchers, "h_voucher_type_id", "left")
            .select("doc_entry", "line_num", F.col("h_doc_num").alias("doc_num"),
                    F.col("h_doc_date").alias("doc_date"), F.col("h_card_code").alias("card_code"),
                    "vendor_name", "item_code", "item_name", "group_name", "brand_name",
                    "whs_code", "whs_name", F.col("h_slp_code").alias("slp_code"), "salesperson_name",
                    "voucher_type_name", "quantity", "price", "line_total", "rate", "currency"))


# ---------------------------------------------------------------------------
# Stock movements


def _movement_lines(t: Tables) -> DataFrame:
    fams = IN_FAMILIES + OUT_FAMILIES
    heads = t.current_headers(fams).filter(F.col("canceled") == "N")
    stocked = t.products.filter(F.col("inventory_item") == "Y").select("item_code")
    lines = (t.distinct_lines(fams)
             .filter(F.col("item_code").isNotNull() & (F.col("no_invtry_mv") == "N"))
             .join(stocked, "item_code", "left_semi"))
    return lines.join(heads.select("family", "doc_entry"), ["family", "doc_entry"], "left_semi")


def movement_rows(t: Tables) -> DataFrame:
    """Stock lines with direction, before the warehouse-name lookup (serials kept)."""
    fam = F.col("family")
    is_in = fam.isin("goods_receipt", "return") | ((fam == "purchase_invoice") & F.col("base_type").isNull())
    is_out = fam.isin(*OUT_FAMILIES)
    zero = F.lit(0).cast(MONEY)
    return (_movement_lines(t).filter(is_in | is_out)
            .select("family", "doc_entry", "line_num", day("doc_date").alias("move_date"), "item_code",
                    "whs_code", F.when(is_in, F.col("quantity")).otherwise(zero).alias("in_qty"),
                    F.when(is_out, F.col("quantity")).otherwise(zero).alias("out_qty"),
                    "price", "stock_price", "rate", F.when(is_in, "in").otherwise("out").alias("direction"), "serials"))


def inventory_movements(t: Tables) -> DataFrame:
    """Dated in and out quantities per stock line with price and warehouse name."""
    return (movement_rows(t).join(warehouse_names(t.code_lookups), "whs_code", "left")
            .select("family", "doc_entry", "line_num", "move_date", "item_code", "whs_code", "whs_name",
                    "in_qty", "out_qty", "price"))


def inventory_on_hand(t: Tables, movements: DataFrame | None = None) -> DataFrame:
    """Total in, total out and net quantity per item, from a copy of the ``movements`` if there is one."""
    return ((movement_rows(t) if movements is None else movements).groupBy("item_code")
            .agg(sum_total("in_qty").alias("total_in"), sum_total("out_qty").alias("total_out"))
            .withColumn("on_hand", (F.col("total_in") - F.col("total_out")).cast("decimal(38,6)")))


def serial_moves(t: Tables) -> DataFrame:
    """One row per serial listed on a stock movement line."""
    return (movement_rows(t).filter(F.col("serials").isNotNull())
            .select("family", "doc_entry", "line_num", "move_date", "item_code", "whs_code", "direction",
                    "price", F.explode("serials").alias("serial")))


def latest_serial_moves(t: Tables) -> DataFrame:
    """Each serial's latest movement: greatest date, document, line; out after in on a tie."""
    moves = serial_moves(t).withColumn("dir_rank", F.when(F.col("direction") == "in", 0).otherwise(1))
    best = F.max(F.struct("move_date", "doc_entry", "line_num", "dir_rank", "direction", "family",
                          "item_code", "whs_code")).alias("m")
    return moves.groupBy("serial").agg(best).select("serial", "m.*").drop("dir_rank")


def serial_current_location(t: Tables) -> DataFrame:
    """Where each serial is now: warehouse and direction of its latest movement."""
    return latest_serial_moves(t).select(
        "serial", "item_code", "whs_code", "move_date", "direction", "family", "doc_entry",
        (F.col("direction") == "in").alias("in_stock"))


def stock_age(t: Tables, run_ts: str | dt.datetime = "2025-01-01 12:00:00") -> DataFrame:
    """Current stock by item, warehouse, kind and receipt date, with its age in days.

    Serial stock is one unit per serial whose latest movement is in, received
    on that movement's date.  Other stock is in minus out per item and
    warehouse for items managed by neither serial nor batch, received on the
    last purchase date, else the creation date.  Age is the elapsed time from
    the receipt day's midnight to ``run_ts`` in days, rounded half to even.
    """
    serial_stock = (latest_serial_moves(t).filter(F.col("direction") == "in")
                    .select("item_code", "whs_code", F.lit("serial").alias("kind"),
                            F.col("move_date").alias("received"), F.lit(1).cast(MONEY).alias("qty")))
    plain = (t.products.filter((F.col("serial_managed") == "N") & (F.col("batch_managed") == "N"))
             .select("item_code", F.to_date(F.coalesce("last_purchase_date", "created_at")).alias("received")))
    balances = (movement_rows(t).groupBy("item_code", "whs_code")
                .agg(F.sum(F.col("in_qty") - F.col("out_qty")).alias("qty"))
                .filter(F.col("qty") > 0)
                .join(plain, "item_code", "inner")
                .select("item_code", "whs_code", F.lit("stock").alias("kind"), "received", "qty"))
    stock = (serial_stock.unionByName(balances)
             .groupBy("item_code", "whs_code", "kind", "received")
             .agg(sum_total("qty").alias("quantity")))
    items = (t.products.select("item_code", "item_name", "group_code", "brand_code")
             .join(t.item_groups.select("group_code", "group_name"), "group_code", "inner")
             .join(brand_names(t.code_lookups), F.col("brand_code").cast("string") == F.col("brand_text"), "inner"))
    run = as_timestamp(run_ts)
    # Whole days to the run date plus the run's time of day, from calendar fields (no time zone involved).
    day_part = (run - dt.datetime(run.year, run.month, run.day)).total_seconds() / 86400.0
    elapsed = F.datediff(date_lit(run.date()), F.col("received")) + F.lit(day_part)
    return (stock.join(warehouse_names(t.code_lookups), "whs_code", "inner")
            .join(items, "item_code", "inner")
            .select("item_code", "item_name", "group_name", "brand_name", "whs_code", "whs_name", "kind",
                    "received", "quantity", F.bround(elapsed, 0).cast("int").alias("age_days")))


def average_purchase_price(t: Tables, fx: float = DEFAULT_FX) -> DataFrame:
    """Quantity-weighted average purchase price per item in USD, over all history.

    Lines of current, non-cancelled goods receipts and purchase invoices with a
    positive quantity count; VND prices are converted at ``fx``.
    """
    heads = t.current_headers(PURCHASE_FAMILIES).filter(F.col("canceled") == "N")
    purchases = t.distinct_lines(PURCHASE_FAMILIES).join(
        heads.select("family", "doc_entry"), ["family", "doc_entry"], "left_semi")
    p = F.when(F.col("currency") == "VND", F.col("price").cast("double") / F.lit(fx)).otherwise(F.col("price").cast("double"))
    return (purchases.filter(F.col("quantity") > 0)
            .groupBy("item_code")
            .agg((F.sum(p * F.col("quantity").cast("double")) / F.sum(F.col("quantity").cast("double")))
                 .alias("avg_price")))


def inventory_valuation(t: Tables, fx: float = DEFAULT_FX) -> DataFrame:
    """Net quantity on hand per item valued at its average USD purchase price.

    Items never purchased keep a NULL price and value.
    """
    return (inventory_on_hand(t).join(average_purchase_price(t, fx), "item_code", "left")
            .select("item_code", "on_hand", F.col("avg_price").alias("unit_cost_usd"),
                    (F.col("on_hand").cast("double") * F.col("avg_price")).alias("value_usd")))


def stock_turnover(t: Tables, fx: float = DEFAULT_FX) -> DataFrame:
    """Monthly stock turnover per item: quantity out against average quantity on hand.

    Movements are first summed per item and month; the running on-hand
    quantity is a window over those monthly rows only.  ``turnover`` is the
    month's out quantity over the mean of opening and closing quantity, NULL
    when that mean is not positive; ``cogs_usd`` values the out quantity at
    the item's average USD purchase price.
    """
    monthly = (movement_rows(t)
               .groupBy("item_code", F.trunc("move_date", "month").alias("month"))
               .agg(sum_total("in_qty").alias("in_qty"), sum_total("out_qty").alias("out_qty")))
    upto = Window.partitionBy("item_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("in_qty") - F.col("out_qty")).over(upto).cast("decimal(38,6)")
    rows = (monthly.withColumn("closing_qty", closing)
            .withColumn("opening_qty", (F.col("closing_qty") - F.col("in_qty") + F.col("out_qty")).cast("decimal(38,6)")))
    mean = (F.col("opening_qty").cast("double") + F.col("closing_qty").cast("double")) / 2
    return (rows.join(average_purchase_price(t, fx), "item_code", "left")
            .select("item_code", "month", "opening_qty", "in_qty", "out_qty", "closing_qty",
                    F.when(mean > 0, F.col("out_qty").cast("double") / mean).alias("turnover"),
                    (F.col("out_qty").cast("double") * F.col("avg_price")).alias("cogs_usd")))


def serial_movements(t: Tables, as_of: str | dt.date = "2025-01-01", days: int = 30,
                     fx: float = DEFAULT_FX) -> DataFrame:
    """Serial movements of the last ``days`` valued at the serial's USD purchase price.

    A serial listed on several USD purchase lines gets one row per line.  Without
    such a line the item's quantity-weighted average purchase price is used,
    VND prices converted at ``fx``; prices look at all history.
    """
    since = date_lit(as_date(as_of) - dt.timedelta(days=days))
    moves = serial_moves(t).filter(F.col("move_date") >= since)
    heads = t.current_headers(PURCHASE_FAMILIES).filter(F.col("canceled") == "N")
    purchases = t.distinct_lines(PURCHASE_FAMILIES).join(
        heads.select("family", "doc_entry"), ["family", "doc_entry"], "left_semi")
    serial_price = (purchases.filter((F.col("currency") == "USD") & F.col("serials").isNotNull())
                    .select(F.explode("serials").alias("serial"), F.col("price").cast("double").alias("serial_price")))
    avg_price = average_purchase_price(t, fx)
    return (moves.join(serial_price, "serial", "left")
            .join(avg_price, "item_code", "left")
            .select("serial", "item_code", "family", "doc_entry", "line_num", "move_date", "whs_code",
                    "direction", F.coalesce("serial_price", "avg_price").alias("unit_cost")))


# ---------------------------------------------------------------------------
# Landed cost


def landed_cost(t: Tables, lo: str | dt.date = "2024-01-01", hi: str | dt.date = "2024-12-31",
                max_hops: int = 5) -> DataFrame:
    """Allocate the last landed-cost revision's costs to purchased items.

    Each purchased item of a goods receipt or purchase invoice dated in
    ``[lo, hi]`` is followed through up to ``max_hops`` landed-cost documents
    (bounded self-joins on base document and item).  The hop whose document is
    the last revision is chosen first and its cost rows are joined once, so
    costs are never multiplied across hops.  Freight is the item's FOB value
    over the purchase's net total times the cost amount.
    """
    heads = t.current_headers(keep_wide=("landed_costs",))
    lines = t.distinct_lines()
    lo_d, hi_d = date_lit(as_date(lo)), date_lit(as_date(hi))
    start = (heads.filter(F.col("family").isin(*PURCHASE_FAMILIES)
                          & (day("doc_date") >= lo_d) & (day("doc_date") <= hi_d))
             .select(F.col("family").alias("start_family"), F.col("doc_entry").alias("start_doc_entry"),
                     (F.col("doc_total") - F.col("vat_sum")).alias("net_total")))
    start_items = (lines.filter(F.col("family").isin(*PURCHASE_FAMILIES))
                   .select(F.col("family").alias("start_family"), F.col("doc_entry").alias("start_doc_entry"),
                           "item_code").distinct()
                   .join(start, ["start_family", "start_doc_entry"], "inner"))

    cost_types = code_names(t.code_lookups, "cost_type", "alc_code", "alc_name")
    lc_heads = heads.filter(F.col("family") == "landed_cost").select("doc_entry", "landed_costs")
    known_docs = (lc_heads.select("doc_entry", F.explode("landed_costs").alias("c"))
                  .select("doc_entry", F.col("c.alc_code").alias("alc_code"))
                  .join(cost_types.select("alc_code"), "alc_code", "left_semi")
                  .select("doc_entry").distinct())
    lc_lines = lines.filter(F.col("family") == "landed_cost").select(
        "doc_entry", "base_type", "base_entry", "item_code", "trget_entry", "fob_value")

    def hop(k: int) -> DataFrame:
        return lc_lines.select(*[F.col(c).alias(f"{c}_{k}") for c in lc_lines.columns])

    start_code = F.when(F.col("start_family") == "goods_receipt", 20).otherwise(18)
    h1 = hop(1).join(known_docs.withColumnRenamed("doc_entry", "doc_entry_1"), "doc_entry_1", "left_semi")
    chain = start_items.join(
        h1, (F.col("base_type_1") == start_code) & (F.col("base_entry_1") == F.col("start_doc_entry"))
        & (F.col("item_code_1") == F.col("item_code")), "inner")
    for k in range(2, max_hops + 1):
        chain = chain.join(
            hop(k), (F.col(f"base_type_{k}") == 69) & (F.col(f"base_entry_{k}") == F.col(f"doc_entry_{k - 1}"))
            & (F.col(f"item_code_{k}") == F.col("item_code")), "left")

    # Chosen hop: the deepest hop whose predecessor was copied on, else 2 if it exists, else 1.
    chosen = F.lit(1)
    chosen = F.when(F.col("doc_entry_2").isNotNull(), 2).otherwise(chosen)
    for k in range(3, max_hops + 1):
        chosen = F.when(F.col(f"trget_entry_{k - 1}").isNotNull(), k).otherwise(chosen)
    picked = chain.withColumn("hop", chosen)
    pick = {c: F.lit(None) for c in ("doc_entry", "fob_value")}
    for c in pick:
        expr = F.col(f"{c}_1")
        for k in range(2, max_hops + 1):
            expr = F.when(F.col("hop") == k, F.col(f"{c}_{k}")).otherwise(expr)
        pick[c] = expr
    allocated = picked.select("start_family", "start_doc_entry", "item_code", F.col("hop").cast("int"),
                              pick["doc_entry"].alias("lc_doc_entry"), pick["fob_value"].alias("fob_value"),
                              "net_total")
    costs = (lc_heads.select(F.col("doc_entry").alias("lc_doc_entry"), F.explode("landed_costs").alias("c"))
             .select("lc_doc_entry", F.col("c.alc_code").alias("alc_code"), F.col("c.cost_sum").alias("cost_sum"))
             .join(cost_types, "alc_code", "inner"))
    net = F.col("net_total").cast("double")
    freight = F.when(net != 0, F.col("fob_value").cast("double") / net * F.col("cost_sum").cast("double"))
    return (allocated.join(costs, "lc_doc_entry", "inner")
            .select("start_family", "start_doc_entry", "item_code", "hop", "lc_doc_entry", "alc_code",
                    "alc_name", "fob_value", "cost_sum", freight.alias("freight"))
            .distinct())


# ---------------------------------------------------------------------------
# Document chains


def document_chain_root(t: Tables) -> DataFrame:
    """Trace every line through its copied-from links to the original line."""
    lines = t.doc_lines
    mapping = F.create_map(*[x for code, fam in BASE_TYPE_FAMILIES.items() for x in (F.lit(code), F.lit(fam))])
    keys = lines.select("family", "doc_entry", "line_num").distinct()
    links = (lines.filter(F.col("base_type").isNotNull() & F.col("base_entry").isNotNull()
                          & F.col("base_line").isNotNull())
             .select("family", "doc_entry", "line_num",
                     F.element_at(mapping, F.col("base_type")).alias("p_family"),
                     F.col("base_entry").alias("p_doc_entry"), F.col("base_line").alias("p_line_num"))
             .filter(F.col("p_family").isNotNull()))
    return follow_to_root(keys, links, ["family", "doc_entry", "line_num"])
