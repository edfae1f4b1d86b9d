"""Sales marts: the order-to-cash line fact and the reports built on it.

Every function takes a :class:`~erp_marts.sources.tables.Tables` and business
parameters and returns a lazy DataFrame; nothing is collected.  The shape of
each plan is the same: pick current headers and repeat-free lines of the
families needed (family filters reach the Parquet scan), join lines to
headers on the document key, derive signed measures with ``when``
expressions, then enrich once with left lookups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erp_marts.functions.scalar import (
    add_months, first_of_month, month_start, pct, safe_ratio, sum_total, to_total, ts_lit,
)
from erp_marts.operators.documents import (
    SALES_FAMILIES, lines_with_headers, signed,
)
from erp_marts.operators.lookups import (
    brand_names, code_names, partner_regions, product_lookup, salesperson_names, warehouse_names,
)
from erp_marts.operators.periods import join_windows
from erp_marts.schemas import MONEY, TOTAL
from erp_marts.sources.files import sql_file_query
from erp_marts.sources.tables import Tables, as_date

QUIET_CUSTOMERS_SQL = Path(__file__).resolve().parents[1] / "sql" / "quiet_customers.sql"

#: House accounts that are not real customers: internal transfer and showroom
#: accounts.  Orders leave out the first two, drafts all three.
HOUSE_ACCOUNTS = ("C000000001", "C000000002", "C000000003")

#: Voucher-type labels of the sales fact, per document family.
VOUCHER_TYPES = {
    "order": "Pending_kho",
    "draft": "Pending_ketoan",
    "invoice": "Sale Order",
    "return": "Sale Return",
    "credit": "Sale Order",
}

SALES_DETAIL_COLUMNS = [
    "family", "doc_entry", "line_num", "voucher_type", "doc_date", "doc_num", "card_code",
    "customer_code", "customer_name", "region_name", "province", "slp_code", "salesperson_name",
    "item_code", "item_name", "group_name", "brand_name", "whs_code", "whs_name", "line_status",
    "canceled", "quantity", "price", "line_total", "grss_profit", "doc_total", "gros_profit",
]

#: Default reassignment rules: (from_date, current slp_code, customer_code, new slp_code),
#: tested in order.  Walk-in sales of salesperson 7 moved to 15 from March 2024
#: and to 12 from June 2024.
DEFAULT_REASSIGNMENT_RULES = (
    (dt.date(2024, 6, 1), 7, "C000000000", 12),
    (dt.date(2024, 3, 1), 7, "C000000000", 15),
)


def trailing_year_cutoff(as_of: dt.date) -> dt.date:
    """First day of ``as_of``'s month minus twelve months."""
    return add_months(first_of_month(as_of), -12)


def _billing(t: Tables, families: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Current non-cancelled headers and their distinct lines for ``families``."""
    heads = t.current_headers(families).filter(F.col("canceled") == "N")
    lines = t.distinct_lines(families)
    return heads, lines


def invoiced_lines(t: Tables, header_cols: Sequence[str],
                   families: Sequence[str] = ("invoice", "credit")) -> DataFrame:
    """Distinct lines of current, non-cancelled documents with header columns ``h_*``."""
    heads, lines = _billing(t, families)
    return lines_with_headers(lines, heads, header_cols)


def net_value(c: str = "line_total") -> F.Column:
    """Line value signed for billing: credits and returns count negative."""
    return F.when(F.col("family").isin("credit", "return"), -F.col(c)).otherwise(F.col(c))


# ---------------------------------------------------------------------------
# The sales fact


def sales_detail(t: Tables, as_of: str | dt.date = "2025-01-01",
                 house_accounts: Sequence[str] = HOUSE_ACCOUNTS,
                 signed_credits: bool = False,
                 doc_nums: Iterable[int] | None = None) -> DataFrame:
    """Order-to-cash line fact of the trailing year.

    Open order lines, open drafts, invoices, returns and credit notes whose
    header and line are both dated on or after the first of ``as_of``'s month
    minus twelve months.  Returns and credits negate quantity and line total.
    Invoice lines report the status of the order line they were copied from
    (found by the base document and the invoice's own line number), else their
    own.  Documents of an unknown object type are dropped; cancelled documents
    stay.  With ``signed_credits`` the credit family follows the corrected
    sign policy of :func:`sales_detail_signed`.
    """
    as_of = as_date(as_of)
    cut = ts_lit(trailing_year_cutoff(as_of))
    house = list(house_accounts)

    heads = (t.current_headers(SALES_FAMILIES)
             .filter(F.col("doc_date") >= cut))
    all_lines = t.distinct_lines(SALES_FAMILIES)
    lines = all_lines.filter(F.col("doc_date") >= cut)

    # Status of the order line an invoice line was copied from; order lines of
    # any date count.  One status per order line key.
    order_status = (all_lines.filter(F.col("family") == "order")
                    .groupBy(F.col("doc_entry").alias("o_entry"), F.col("line_num").alias("o_line"))
                    .agg(F.max("line_status").alias("order_line_status")))

    fam = F.col("family")
    joined = lines_with_headers(
        lines, heads,
        ["doc_num", "obj_type", "card_code", "u_card_code", "doc_status", "slp_code",
         "canceled", "doc_total", "gros_profit"])
    # Lines without an order to look up get a key of their own that matches none, so that
    # they spread over all tasks instead of meeting on NULL.
    copied = F.when((fam == "invoice") & F.col("base_entry").isNotNull(), F.col("base_entry"))
    joined = joined.withColumn("_order", F.coalesce(copied, -1 - F.abs("doc_entry"))).join(
        order_status, (F.col("_order") == F.col("o_entry")) & (F.col("line_num") == F.col("o_line")), "left")

    keep = (
        ((fam == "order") & (F.col("line_status") == "O") & ~F.col("h_card_code").isin(house[:2]))
        | ((fam == "draft")
           & (F.col("base_type").isNull() | (F.col("base_type") != 17))
           & (F.col("h_doc_status") == "O")
           & ~F.col("h_card_code").isin(house)
           & (F.col("h_obj_type").isNull() | (F.col("h_obj_type") != 15)))
        | fam.isin("invoice", "return", "credit")
    )
    voucher = F.lit(None).cast("string")
    for family, label in VOUCHER_TYPES.items():
        voucher = F.when(fam == family, F.lit(label)).otherwise(voucher)

    returns = fam.isin("return", "credit")
    if signed_credits:
        credit = fam == "credit"
        line_neg = (fam == "return") | (credit & (F.col("target_type").isNull() | (F.col("target_type") != 14)))
        head_neg = credit & (F.col("h_canceled") != "Y")
        measures = {
            "quantity": signed("quantity", line_neg),
            "line_total": signed("line_total", line_neg),
            "grss_profit": signed("grss_profit", credit & line_neg),
            "doc_total": signed("h_doc_total", head_neg),
            "gros_profit": signed("h_gros_profit", head_neg),
        }
    else:
        measures = {
            "quantity": signed("quantity", returns),
            "line_total": signed("line_total", returns),
            "grss_profit": F.col("grss_profit"),
            "doc_total": F.col("h_doc_total"),
            "gros_profit": F.col("h_gros_profit"),
        }

    fact = joined.filter(keep).select(
        "family", "doc_entry", "line_num",
        voucher.alias("voucher_type"),
        "doc_date",
        F.col("h_doc_num").alias("doc_num"),
        F.col("h_card_code").alias("card_code"),
        F.col("h_u_card_code").alias("customer_code"),
        F.col("h_slp_code").alias("slp_code"),
        F.col("h_obj_type").cast("string").alias("obj_type_code"),
        "item_code", "whs_code",
        F.when(fam == "invoice", F.coalesce("order_line_status", "line_status"))
         .otherwise(F.col("line_status")).alias("line_status"),
        F.col("h_canceled").alias("canceled"),
        measures["quantity"].alias("quantity"),
        "price",
        measures["line_total"].alias("line_total"),
        measures["grss_profit"].alias("grss_profit"),
        measures["doc_total"].alias("doc_total"),
        measures["gros_profit"].alias("gros_profit"),
    )
    if doc_nums is not None:
        fact = fact.filter(F.col("doc_num").isin([int(n) for n in doc_nums]))

    object_types = code_names(t.code_lookups, "object_type", "obj_type_code", "obj_type_name")
    partners = partner_regions(t.partners, t.territories, key="customer_code").select(
        "customer_code", F.col("card_name").alias("customer_name"), "region_name", "province")
    enriched = (fact
                .join(object_types.select("obj_type_code"), "obj_type_code", "inner")
                .join(partners, "customer_code", "left")
                .join(product_lookup(t.products, t.item_groups, t.code_lookups), "item_code", "left")
                .join(warehouse_names(t.code_lookups), "whs_code", "left")
                .join(salesperson_names(t.employees), "slp_code", "left"))
    return enriched.select(*SALES_DETAIL_COLUMNS)


def sales_detail_signed(t: Tables, as_of: str | dt.date = "2025-01-01",
                        doc_nums: Iterable[int] | None = None) -> DataFrame:
    """Sales fact with credit-note signs corrected by cancellation and copy status.

    Credit lines negate quantity, line total and gross profit unless the line
    was copied on to another credit (target type 14); price never changes
    sign.  Credit headers negate document total and gross profit unless the
    document is cancelled.  ``doc_nums`` optionally keeps only those documents.
    """
    return sales_detail(t, as_of, signed_credits=True, doc_nums=doc_nums)


def sales_reassignment(t: Tables, as_of: str | dt.date = "2025-01-01",
                       rules: Sequence[tuple] = DEFAULT_REASSIGNMENT_RULES,
                       fact: DataFrame | None = None) -> DataFrame:
    """Move sales rows to another salesperson by date, salesperson and customer.

    ``rules`` are ``(from_date, slp_code, customer_code, new_slp_code)``,
    tested in order on the original values; the first match sets the sales
    code and the salesperson's name (NULL when the code has no employee).
    """
    fact = sales_detail(t, as_of) if fact is None else fact
    new_code = F.lit(None).cast("int")
    for from_date, slp, customer, target in reversed(list(rules)):
        match = ((F.col("doc_date") >= ts_lit(as_date(from_date)))
                 & (F.col("slp_code") == int(slp))
                 & (F.col("customer_code") == customer))
        new_code = F.when(match, F.lit(int(target))).otherwise(new_code)
    names = salesperson_names(t.employees, "new_name").withColumnRenamed("slp_code", "new_code")
    moved = (fact.withColumn("new_code", new_code)
             .join(names, "new_code", "left")
             .withColumn("salesperson_name",
                         F.when(F.col("new_code").isNotNull(), F.col("new_name"))
                          .otherwise(F.col("salesperson_name")))
             .withColumn("slp_code", F.coalesce("new_code", "slp_code")))
    return moved.select(*fact.columns)


def sales_by_region_month(t: Tables, as_of: str | dt.date = "2025-01-01", fact: DataFrame | None = None) -> DataFrame:
    """Net sales and line count by customer region, month and voucher type.

    ``fact`` is the sales fact of ``as_of``, if there is a copy already.
    """
    return ((sales_detail(t, as_of) if fact is None else fact)
            .groupBy("region_name", month_start("doc_date").alias("month"), "voucher_type")
            .agg(sum_total("line_total").alias("net_sales"), F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------------------
# Margin and billed/pending lines


def sales_margin(t: Tables, since: str | dt.date = "2024-01-01") -> DataFrame:
    """Per-line net sales, cost, discount and margin of invoices and credit notes.

    Lines whose item, group, brand, salesperson or partner is unknown drop
    out (inner lookups).  Credits negate every measure except discount and
    freight; freight is the header amount repeated on each line.
    """
    since_ts = ts_lit(as_date(since))
    heads = (t.current_headers(("invoice", "credit"))
             .filter((F.col("canceled") == "N") & (F.col("doc_date") >= since_ts)))
    lines = t.distinct_lines(("invoice", "credit"))
    joined = lines_with_headers(lines, heads,
                                ["doc_date", "card_code", "slp_code", "disc_prcnt", "total_expns"])

    items = t.products.select("item_code", "group_code", "brand_code")
    groups = t.item_groups.select("group_code", "group_name")
    brands = brand_names(t.code_lookups)
    staff = t.employees.filter(F.col("slp_code").isNotNull()).select(F.col("slp_code").alias("h_slp_code")).distinct()
    partners = t.partners.select(F.col("card_code").alias("h_card_code"))

    base = (joined.join(items, "item_code", "inner")
            .join(groups, "group_code", "inner")
            .join(brands, F.col("brand_code").cast("string") == F.col("brand_text"), "inner")
            .join(staff, "h_slp_code", "left_semi")
            .join(partners, "h_card_code", "left_semi"))

    credit = F.col("family") == "credit"
    qty, lt = F.col("quantity"), F.col("line_total")
    cost = F.col("stock_price") * qty
    gross = F.col("inm_price") * qty
    equivalent = F.when(F.col("rate") == 0, lt).otherwise(lt / F.col("rate"))
    net_sales = F.when((qty == 0) & (cost == 0), lt).otherwise(gross)
    discount = F.when(F.col("h_disc_prcnt").isNotNull() & (F.col("h_disc_prcnt") != 0),
                      F.col("h_disc_prcnt")).otherwise(F.col("disc_prcnt"))
    margin = F.when(gross == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("grss_profit").cast("double") / gross.cast("double"))

    def neg(c: F.Column) -> F.Column:
        return F.when(credit, -c).otherwise(c)

    return base.select(
        "family", "doc_entry", "line_num",
        F.col("h_doc_date").alias("doc_date"),
        F.col("h_card_code").alias("card_code"),
        F.col("h_slp_code").alias("slp_code"),
        "item_code", "group_name", "brand_name",
        to_total(neg(qty)).alias("quantity"),
        to_total(neg(lt)).alias("line_total"),
        to_total(neg(equivalent)).alias("equivalent_value"),
        to_total(neg(net_sales)).alias("net_sales"),
        to_total(neg(cost)).alias("cost"),
        to_total(neg(F.col("grss_profit"))).alias("grss_profit"),
        to_total(discount).alias("discount_pct"),
        neg(margin).alias("margin_pct"),
        to_total("h_total_expns").alias("freight"),
    )


def gross_margin_by_group_brand(t: Tables, since: str | dt.date = "2024-01-01") -> DataFrame:
    """Yearly net sales, cost, profit and margin per item group and brand."""
    return (sales_margin(t, since)
            .groupBy(F.year("doc_date").alias("year"), "group_name", "brand_name")
            .agg(F.sum("net_sales").cast("decimal(38,6)").alias("net_sales"),
                 F.sum("cost").cast("decimal(38,6)").alias("cost"),
                 F.sum("grss_profit").cast("decimal(38,6)").alias("grss_profit"))
            .withColumn("margin_pct", pct("grss_profit", "net_sales")))


def sales_out(t: Tables, since: str | dt.date = "2024-01-01", distinct: bool = True) -> DataFrame:
    """Billed and pending sales lines net of the header discount.

    Invoices and credits that are not cancelled, orders and drafts that are
    open, dated on or after ``since``.  A header without lines still gives a
    row.  The result is a set unless ``distinct`` is False.
    """
    since_ts = ts_lit(as_date(since))
    fams = ("invoice", "credit", "order", "draft")
    heads = t.current_headers(fams).filter(
        (F.col("doc_date") >= since_ts)
        & ((F.col("family").isin("invoice", "credit") & (F.col("canceled") == "N"))
           | (F.col("family").isin("order", "draft") & (F.col("doc_status") == "O"))))
    lines = t.distinct_lines(fams).select(
        "family", "doc_entry", "item_code", "dscription", "quantity", "disc_prcnt", "line_total",
        "total_frgn", "grss_profit", "slp_code", "no_invtry_mv")
    lines = lines.select("family", "doc_entry", *[F.col(c).alias("l_" + c) for c in lines.columns[2:]])
    rows = (heads.select("family", "doc_entry", "doc_num", "doc_date", "card_code", "doc_type",
                         "disc_prcnt", "slp_code")
            .join(lines, ["family", "doc_entry"], "left"))

    names = salesperson_names(t.employees, "sp_name").withColumnRenamed("slp_code", "sp_code")
    items = t.products.select(F.col("item_code").alias("l_item_code"), F.col("item_name").alias("p_item_name"))
    rows = (rows.withColumn("sp_code", F.when(F.col("l_slp_code") == -1, F.col("slp_code"))
                            .otherwise(F.col("l_slp_code")))
            .join(names, "sp_code", "left")
            .join(items, "l_item_code", "left"))

    credit = F.col("family") == "credit"
    factor = F.lit(1) - F.coalesce(F.col("disc_prcnt"), F.lit(0).cast(MONEY)) / F.lit(100)

    def neg(c: F.Column) -> F.Column:
        return F.when(credit, -c).otherwise(c)

    quantity = F.when(credit & (F.col("l_no_invtry_mv") == "Y"), F.lit(0).cast(MONEY)).otherwise(neg(F.col("l_quantity")))
    out = rows.select(
        "family", "doc_entry", "doc_num", "doc_date", "card_code",
        F.col("l_item_code").alias("item_code"),
        F.when(F.col("doc_type") == "I", F.col("p_item_name")).otherwise(F.col("l_dscription")).alias("item_name"),
        to_total(quantity).alias("quantity"),
        F.round(F.col("l_disc_prcnt"), 0).cast("int").alias("disc_pct"),
        to_total(neg(F.col("l_line_total") * factor)).alias("net_total"),
        to_total(neg(F.col("l_total_frgn") * factor)).alias("net_total_fc"),
        to_total(neg(F.col("l_grss_profit"))).alias("grss_profit"),
        F.when(F.col("sp_code") == -1, F.lit("")).otherwise(F.col("sp_name")).alias("salesperson_name"),
    )
    return out.distinct() if distinct else out


# ---------------------------------------------------------------------------
# Invoiced value reports


def salesperson_monthly_sales(t: Tables) -> DataFrame:
    """Invoiced minus credited line value per header salesperson and month."""
    rows = invoiced_lines(t, ["doc_date", "slp_code"])
    names = salesperson_names(t.employees, "name").withColumnRenamed("slp_code", "h_slp_code")
    return (rows.groupBy("h_slp_code", month_start("h_doc_date").alias("month"))
            .agg(sum_total(net_value()).alias("actual"))
            .join(names, "h_slp_code", "left")
            .select(F.col("h_slp_code").alias("slp_code"), "name", "month", "actual"))


def top_customers_by_region(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net invoiced value per region and year.

    Values are first summed per customer (map-side partial aggregation), so
    the ranking window only sees one row per customer, region and year.
    """
    rows = invoiced_lines(t, ["doc_date", "u_card_code"]).filter(F.col("h_u_card_code").isNotNull())
    per_customer = (rows.groupBy(F.col("h_u_card_code").alias("customer_code"),
                                 F.year("h_doc_date").alias("year"))
                    .agg(sum_total(net_value()).alias("net")))
    regions = partner_regions(t.partners, t.territories, key="customer_code").select("customer_code", "region_name")
    ranked = per_customer.join(regions, "customer_code", "left").withColumn(
        "rank", F.row_number().over(Window.partitionBy("region_name", "year")
                                    .orderBy(F.col("net").desc(), F.col("customer_code").asc())))
    return (ranked.filter(F.col("rank") <= k)
            .select("region_name", "year", F.col("rank").cast("int"), "customer_code", "net"))


def quiet_customers(t: Tables, as_of: str | dt.date = "2025-01-01", quiet_days: int = 90) -> DataFrame:
    """Customers of the past year without an invoice in its last ``quiet_days`` days, to be called.

    The report itself is kept as SQL, for those who maintain it without Python.
    """
    lines = invoiced_lines(t, ["card_code", "doc_date"]).select(
        "family", "doc_entry", F.col("h_card_code").alias("card_code"), F.to_date("h_doc_date").alias("day"),
        net_value().alias("net"))
    names = t.partners.groupBy("card_code").agg(F.max("card_name").alias("card_name"))
    return sql_file_query(t.spark, str(QUIET_CUSTOMERS_SQL), {"as_of": as_date(as_of), "quiet_days": quiet_days},
                          lines=lines, partners=names)


def open_order_backlog(t: Tables) -> DataFrame:
    """Open sales-order quantity, value, order count and oldest date per warehouse and item."""
    heads = t.current_headers(("order",)).filter(
        (F.col("doc_status") == "O") & (F.col("canceled") == "N"))
    lines = t.distinct_lines(("order",)).filter(F.col("line_status") == "O")
    rows = lines_with_headers(lines, heads, ["doc_date"])
    return (rows.groupBy("whs_code", "item_code")
            .agg(sum_total("quantity").alias("open_quantity"),
                 sum_total("line_total").alias("open_value"),
                 F.countDistinct("doc_entry").alias("orders"),
                 F.min("h_doc_date").alias("oldest")))


def return_rate_by_item(t: Tables) -> DataFrame:
    """Yearly returned against invoiced quantity per item."""
    rows = invoiced_lines(t, ["doc_date"], ("invoice", "return")).filter(F.col("item_code").isNotNull())
    fam = F.col("family")
    return (rows.groupBy("item_code", F.year("h_doc_date").alias("year"))
            .agg(sum_total(F.when(fam == "invoice", F.col("quantity"))).alias("invoiced"),
                 sum_total(F.when(fam == "return", F.col("quantity"))).alias("returned"))
            .withColumn("return_rate", safe_ratio("returned", "invoiced")))


def approx_active_customers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month and region (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the sketch; 1% keeps the
    estimate well inside 5% of the exact count while each group's state stays
    a few kilobytes, whatever the number of invoices.
    """
    heads = t.current_headers(("invoice",)).filter(
        (F.col("canceled") == "N") & F.col("u_card_code").isNotNull())
    regions = partner_regions(t.partners, t.territories, key="u_card_code").select("u_card_code", "region_name")
    return (heads.select("u_card_code", month_start("doc_date").alias("month"))
            .join(regions, "u_card_code", "left")
            .groupBy("month", "region_name")
            .agg(F.approx_count_distinct("u_card_code", rsd).cast("double").alias("customers_est")))


def approx_line_value_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of invoice line value per item group and year.

    ``percentile_approx`` keeps a bounded summary per group and returns actual
    values whose rank is within ``1/accuracy`` of the exact rank.
    """
    rows = invoiced_lines(t, ["doc_date"], ("invoice",)).filter(F.col("line_total").isNotNull())
    groups = (t.products.select("item_code", "group_code")
              .join(t.item_groups.select("group_code", "group_name"), "group_code", "left")
              .select("item_code", "group_name"))
    q = F.percentile_approx(F.col("line_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.join(groups, "item_code", "left")
            .groupBy("group_name", F.year("h_doc_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("group_name", "year", "lines",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def items_bought_together(t: Tables, min_invoices: int = 2) -> DataFrame:
    """Pairs of items on at least ``min_invoices`` common invoices, with confidence and lift.

    Items on fewer invoices cannot be part of such a pair and leave before pairs are formed.
    """
    baskets = (invoiced_lines(t, [], ("invoice",)).filter(F.col("item_code").isNotNull())
               .select("doc_entry", "item_code").distinct())
    total = baskets.agg(F.countDistinct("doc_entry")).scalar()
    counts = baskets.groupBy("item_code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_invoices)
    usual = baskets.join(counts, "item_code", "left_semi")
    pairs = (usual.withColumnRenamed("item_code", "item_a")
             .join(usual.withColumnRenamed("item_code", "item_b"), "doc_entry")
             .filter(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
             .filter(F.col("together") >= min_invoices))
    a, b, both = F.col("invoices_a"), F.col("invoices_b"), F.col("together").cast("double")
    return (pairs.join(counts.toDF("item_a", "invoices_a"), "item_a").join(counts.toDF("item_b", "invoices_b"), "item_b")
            .select("item_a", "item_b", "together", "invoices_a", "invoices_b", (both / a).alias("confidence"),
                    (both * total / (a.cast("double") * b)).alias("lift")))


def sales_allocation(t: Tables, adjustments: DataFrame) -> DataFrame:
    """Monthly net sales per salesperson before and after customers move to their new owners.

    ``adjustments`` says from which day on a customer's sales by ``slp_code`` belong to
    ``new_slp_code``; the latest day that has come decides, and an owner is not moved again.
    """
    moves = (adjustments.dropna(subset=["slp_code", "cust_code", "from_date", "new_slp_code"])
             .groupBy(F.col("slp_code").alias("h_slp_code"), F.col("cust_code").alias("customer"))
             .agg(F.collect_set(F.struct("from_date", "new_slp_code")).alias("moves")))
    documents = (invoiced_lines(t, ["slp_code", "u_card_code", "doc_date"])
                 .groupBy("family", "doc_entry", "h_slp_code", F.upper(F.trim("h_u_card_code")).alias("customer"),
                          F.to_date("h_doc_date").alias("day"))
                 .agg(F.sum(net_value()).alias("net")))
    due = F.array_max(F.filter("moves", lambda m: m.from_date <= F.col("day")))
    owned = (documents.join(moves, ["h_slp_code", "customer"], "left")
             .groupBy("h_slp_code", F.coalesce(due.new_slp_code, F.col("h_slp_code")).alias("owner"),
                      F.trunc("day", "month").alias("month"))
             .agg(F.sum("net").cast(TOTAL).alias("net")))
    net, none = F.col("net"), F.lit(0).cast(TOTAL)
    side = lambda code, *sums: F.struct(code.alias("slp_code"), *[
        s.alias(n) for s, n in zip(sums, ("booked", "moved_in", "moved_out", "allocated"), strict=True)])
    code, owner = F.col("h_slp_code"), F.col("owner")
    sides = (F.when(code.eqNullSafe(owner), F.array(side(code, net, none, none, net)))
             .otherwise(F.array(side(code, net, none, net, none), side(owner, none, net, none, net))))
    return (owned.select("month", F.explode(sides).alias("s")).groupBy("s.slp_code", "month")
            .agg(*[sum_total(f"s.{c}").alias(c) for c in ("booked", "moved_in", "moved_out", "allocated")])
            .select("slp_code", "month", ((F.month("month") - 1) % 3 + 1).alias("month_of_quarter"),
                    "booked", "moved_in", "moved_out", "allocated"))


def rebate_settlement(t: Tables, agreements: DataFrame) -> DataFrame:
    """What customers have earned under their rebate agreements.

    ``agreements`` has ``agreement_id``, ``card_code``, ``rebate_pct``, ``min_sales`` and the
    days ``starts`` and ``ends``.  A customer's invoiced less credited sales count under every
    agreement that runs on their day, also where agreements overlap.  The rebate is due once
    sales reach the minimum.  Agreements without any sales line are left out.
    """
    rate = F.when(F.coalesce("rate", F.lit(0)) == 0, F.lit(1)).otherwise(F.col("rate"))
    value = F.coalesce("line_total", F.lit(0)) * rate
    daily = (invoiced_lines(t, ["card_code", "doc_date"])
             .groupBy(F.col("h_card_code").alias("card_code"), F.to_date("h_doc_date").alias("day"))
             .agg(F.sum(F.when(F.col("family") == "credit", -value).otherwise(value)).alias("net")))
    settled = (join_windows(daily, agreements, ["card_code"], "day", "starts", "ends")
               .groupBy("agreement_id", "card_code", "rebate_pct", "min_sales").agg(F.sum("net").alias("net")))
    reached = F.coalesce(F.col("net") >= F.col("min_sales"), F.lit(False))
    net = F.col("net").cast("double")
    due = F.when(reached & (F.col("net") > 0), net * F.col("rebate_pct").cast("double") / 100).otherwise(0.0)
    return settled.select("agreement_id", "card_code", net.alias("net_sales"), reached.alias("reached"),
                          due.alias("rebate"))


def order_agreements(t: Tables, days: int = 365) -> DataFrame:
    """Rebate agreements read off sales orders: a discounted order grants its discount for a year.

    They stand in where no agreements are kept: the order's total in local currency is the
    minimum, and the order's day is the first.
    """
    orders = t.current_headers(("order",)).where((F.col("canceled") == "N") & (F.col("disc_prcnt") > 0))
    first = F.to_date("doc_date")
    return orders.select(F.col("doc_entry").alias("agreement_id"), "card_code", F.col("disc_prcnt").alias("rebate_pct"),
                         (F.col("doc_total") * F.col("doc_rate")).alias("min_sales"),
                         first.alias("starts"), F.date_add(first, days - 1).alias("ends"))
