"""Finance marts over the general ledger, settlements and partner master.

The ledger is large and grows with every posting, so each report is one pass
over it: conditional sums in a single ``groupBy`` (age bands, trial balance
windows, KPI windows) rather than one aggregate per measure.  Reports that
need a running balance first reduce the ledger to one row per account or
customer and month, so the ordering window only sees that small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erp_marts.functions.scalar import (
    add_months, date_lit, day, first_of_month, month_end, month_start, strip_controls,
    sum_total, ts_lit,
)

from erp_marts.operators.lookups import code_names, warehouse_names
from erp_marts.operators.periods import join_windows, latest_started, period_starts
from erp_marts.schemas import TOTAL
from erp_marts.sources.tables import Tables, as_date

RECEIVABLE_ACCOUNT = "131100"
PAYABLE_ACCOUNT = "331100"
BANK_ACCOUNT = "112100"
INVENTORY_ACCOUNT = "156100"
OUTPUT_VAT_ACCOUNT = "333110"


def _z(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def _partners_of(t: Tables, types=("C", "S")) -> DataFrame:
    return t.partners.filter(F.col("card_type").isin(list(types))).select("card_code", "card_name", "card_type")


# ---------------------------------------------------------------------------
# Open items


def partner_aging(t: Tables, as_of: str | dt.date = "2024-06-30") -> DataFrame:
    """Receivables and payables per partner as of a date in four due-date bands.

    An item's open amount as of ``as_of`` adds back the reconciliations made
    after that date, per side of the line.  Items with no later reconciliation
    use their remaining balance.  Zero amounts are dropped before summing, so
    a partner can total zero.  Bands: not yet due, 0-8, 9-30 and over 30 days.
    """
    as_of = as_date(as_of)
    cut = ts_lit(as_of)
    # Account lines name the account itself and can't match a partner.
    lines = (t.journal_lines.filter((F.col("ref_date") <= cut) & (F.col("short_name") != F.col("account")))
             .join(_partners_of(t), F.col("short_name") == F.col("card_code"), "inner"))
    later = (t.reconciliations.filter(F.col("recon_date") > cut)
             .groupBy("trans_id", F.col("trans_row_id").alias("line_id"), "is_credit")
             .agg(F.sum("recon_sum").alias("r"), F.sum("recon_sum_fc").alias("rf")))
    items = lines.join(later, ["trans_id", "line_id"], "left")
    side = F.col("is_credit")
    r, rf = F.col("r"), F.col("rf")
    amount = (F.when(side == "C", r - F.col("bal_due_cred"))
              .when(side == "D", r + F.col("bal_due_deb"))
              .otherwise(F.col("bal_due_deb") - F.col("bal_due_cred")))
    kept = (F.when(side == "C", (F.col("bal_fc_cred") != -rf) | (F.col("bal_due_cred") != -r))
            .when(side == "D", (F.col("bal_fc_deb") != -rf) | (F.col("bal_due_deb") != -r))
            .otherwise((F.col("bal_due_deb") != F.col("bal_due_cred"))
                       | (F.col("bal_fc_deb") != F.col("bal_fc_cred"))))
    age = F.datediff(date_lit(as_of), F.to_date("due_date"))
    open_items = (items.filter(kept).withColumn("amount", amount)
                  .filter(F.col("amount") != 0).withColumn("age", age))

    def band(cond: F.Column) -> F.Column:
        return sum_total(F.when(cond, F.col("amount")))

    a = F.col("age")
    return (open_items.groupBy("card_code", "card_name", "card_type")
            .agg(sum_total("amount").alias("total"),
                 band(a < 0).alias("not_due"),
                 band((a >= 0) & (a <= 8)).alias("d0_8"),
                 band((a >= 9) & (a <= 30)).alias("d9_30"),
                 band(a > 30).alias("over_30")))


def overdue_balances(t: Tables, as_of: str | dt.date = "2025-01-01") -> DataFrame:
    """Balance and overdue open-invoice amount per partner with a non-zero balance.

    Sales and purchase invoices are summed separately and combined as a set,
    so a partner has two rows only when the two sums differ.
    """
    cut = ts_lit(as_date(as_of))
    partners = t.partners.filter(F.col("balance") != 0).select("card_code", "card_name", "balance")
    heads = t.current_headers(("invoice", "purchase_invoice")).filter(
        (F.col("doc_status") == "O") & (F.col("doc_due_date") < cut))
    per_branch = (heads.groupBy("family", "card_code")
                  .agg(F.sum(F.col("doc_total") - F.col("paid_sum")).cast(TOTAL).alias("overdue")))
    return (per_branch.join(partners, "card_code", "inner")
            .select("card_code", "card_name", "balance", "overdue")
            .distinct())


def partner_balances(t: Tables, mode: str = "nonzero") -> DataFrame:
    """Local, foreign and system-currency balances of partners.

    ``nonzero``: every partner with a non-zero balance, ordered by type, then
    balance descending, then code.  ``customers``: every customer, unordered.
    """
    cols = ["card_code", "card_name", "card_type", "balance", "balance_fc", "balance_sys"]
    p = t.partners.select(*cols)
    if mode == "customers":
        return p.filter(F.col("card_type") == "C")
    if mode != "nonzero":
        raise ValueError(f"unknown mode {mode!r}")
    return (p.filter(F.col("balance") != 0)
            .orderBy(F.col("card_type").asc(), F.col("balance").desc(), F.col("card_code").asc()))


def partner_balance_check(t: Tables) -> DataFrame:
    """Customers and vendors whose master balance differs from their ledger open items."""
    ledger = (t.journal_lines.groupBy(F.col("short_name").alias("card_code"))
              .agg(F.sum(_z("bal_due_deb") - _z("bal_due_cred")).alias("open")))
    return (t.partners.filter(F.col("card_type").isin("C", "S"))
            .select("card_code", "card_type", "balance")
            .join(ledger, "card_code", "left")
            .withColumn("ledger_open", F.coalesce("open", F.lit(0)).cast(TOTAL))
            .filter(F.col("balance") != F.col("ledger_open"))
            .select("card_code", "card_type", "balance", "ledger_open",
                    (F.col("balance") - F.col("ledger_open")).cast(TOTAL).alias("difference")))


def journal_entry_balance_check(t: Tables) -> DataFrame:
    """Ledger entries whose lines do not balance: debit total against credit total per entry.

    A well-formed ledger returns no rows; any row points at an entry broken in
    the extract (missing or duplicated lines) before it reaches the marts.
    """
    return (t.journal_lines.groupBy("trans_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum_total(_z("debit")).alias("debit"), sum_total(_z("credit")).alias("credit"))
            .withColumn("difference", (F.col("debit") - F.col("credit")).cast(TOTAL))
            .filter(F.col("difference") != 0))


def customer_payment_days(t: Tables) -> DataFrame:
    """Amount-weighted and longest days from invoice posting to settlement per customer."""
    invoices = (t.journal_lines.filter(F.col("trans_type") == 13)
                .join(_partners_of(t, ("C",)).select("card_code"),
                      F.col("short_name") == F.col("card_code"), "inner")
                .select("trans_id", "line_id", "card_code", "ref_date"))
    settled = (t.reconciliations.distinct()
               .select("trans_id", F.col("trans_row_id").alias("line_id"), "recon_date", "recon_sum")
               .join(invoices, ["trans_id", "line_id"], "inner")
               .withColumn("days", F.datediff(F.to_date("recon_date"), F.to_date("ref_date"))))
    total = F.sum("recon_sum")
    weighted = F.sum(F.col("recon_sum") * F.col("days"))
    return (settled.groupBy("card_code")
            .agg(F.count(F.lit(1)).alias("settlements"),
                 total.cast(TOTAL).alias("settled"),
                 F.when(total != 0, weighted.cast("double") / total.cast("double")).alias("avg_days"),
                 F.max("days").cast("int").alias("max_days")))


# ---------------------------------------------------------------------------
# Ledger reports


#: Parts into which the lines of one contra account are dealt.
CONTRA_PARTS = 64


def _digits_only(code: str) -> F.Column:
    return F.col(code).rlike("^[0-9]+$")


def journal_detail(t: Tables) -> DataFrame:
    """Ledger lines with cleaned memos, cost dimensions, location, voucher label and contra name.

    A few contra accounts are on most lines.  They name no partner, so their lines are dealt
    evenly in the partner join; a partner whose code has digits only is still found.
    """
    types = code_names(t.code_lookups, "object_type", "type_code", "type_name")
    locations = warehouse_names(t.code_lookups).withColumnRenamed("whs_code", "profit_code")
    every_part = F.sequence(F.lit(0), F.lit(CONTRA_PARTS - 1))
    contra = t.partners.select(F.col("card_code").alias("contra_act"), F.col("card_name").alias("contra_name"),
                               F.explode(F.when(_digits_only("card_code"), every_part).otherwise(F.array(F.lit(0)))).alias("part"))
    line_part = F.pmod(F.xxhash64("trans_id", "line_id"), F.lit(CONTRA_PARTS)).cast("int")
    jl = (t.journal_lines.withColumn("type_code", F.col("trans_type").cast("string"))
          .withColumn("part", F.when(_digits_only("contra_act"), line_part).otherwise(0)))
    return (jl.join(types, "type_code", "left")
            .join(locations, "profit_code", "left")
            .join(contra, ["contra_act", "part"], "left")
            .select("trans_id", "line_id", "ref_date", "account", "short_name", "contra_act", "contra_name",
                    F.coalesce("debit", F.lit(0).cast("decimal(19,6)")).alias("debit"),
                    F.coalesce("credit", F.lit(0).cast("decimal(19,6)")).alias("credit"),
                    strip_controls("line_memo").alias("line_memo"),
                    F.coalesce("ocr_code2", F.lit("")).alias("ocr_code2"),
                    F.coalesce("ocr_code3", F.lit("")).alias("ocr_code3"),
                    F.coalesce("whs_name", F.lit("")).alias("location_name"),
                    F.concat(F.col("type_code"), F.lit(" "), F.col("type_name")).alias("so_ct")))


def trial_balance(t: Tables, prefix: str = "1", lo: str | dt.date = "2024-01-01",
                  hi: str | dt.date = "2024-12-31") -> DataFrame:
    """Opening, period debit and credit, and closing balance per account of a class.

    One pass over the ledger; days are compared on the posting date.
    """
    lo_d, hi_d = date_lit(as_date(lo)), date_lit(as_date(hi))
    d = day("ref_date")
    net = _z("debit") - _z("credit")
    inside = (d >= lo_d) & (d <= hi_d)
    return (t.journal_lines.filter(F.col("account").startswith(prefix))
            .groupBy("account")
            .agg(sum_total(F.when(d < lo_d, net)).alias("opening"),
                 sum_total(F.when(inside, _z("debit"))).alias("debit"),
                 sum_total(F.when(inside, _z("credit"))).alias("credit"),
                 sum_total(F.when(d <= hi_d, net)).alias("closing"),
                 F.count(F.when(inside, 1)).alias("_n"))
            .filter(F.col("_n") > 0).drop("_n"))


def receivable_rollforward(t: Tables, account: str = RECEIVABLE_ACCOUNT) -> DataFrame:
    """Monthly opening, debit, credit and closing receivable per customer."""
    monthly = (t.journal_lines.filter(F.col("account") == account)
               .groupBy(F.col("short_name").alias("customer"), month_start("ref_date").alias("month"))
               .agg(sum_total(_z("debit")).alias("debit"), sum_total(_z("credit")).alias("credit")))
    before = Window.partitionBy("customer").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("debit") - F.col("credit")).over(before), F.lit(0)).cast(TOTAL)
    return (monthly.withColumn("opening", opening)
            .select("customer", "month", "opening", "debit", "credit",
                    (F.col("opening") + F.col("debit") - F.col("credit")).cast(TOTAL).alias("closing")))


def vat_reconciliation(t: Tables, account: str = OUTPUT_VAT_ACCOUNT) -> DataFrame:
    """Monthly output VAT of sales documents against the VAT account, with the difference."""
    heads = t.current_headers(("invoice", "credit")).filter(F.col("canceled") == "N")
    docs = (heads.groupBy(month_start("doc_date").alias("month"))
            .agg(sum_total(F.when(F.col("family") == "credit", -_z("vat_sum")).otherwise(_z("vat_sum")))
                 .alias("document_vat")))
    ledger = (t.journal_lines.filter(F.col("account") == account)
              .groupBy(month_start("ref_date").alias("month"))
              .agg(sum_total(_z("credit") - _z("debit")).alias("ledger_vat")))
    zero = F.lit(0).cast(TOTAL)
    return (docs.join(ledger, "month", "full")
            .select("month",
                    F.coalesce("document_vat", zero).alias("document_vat"),
                    F.coalesce("ledger_vat", zero).alias("ledger_vat"))
            .withColumn("difference", (F.col("document_vat") - F.col("ledger_vat")).cast(TOTAL)))


# ---------------------------------------------------------------------------
# Period KPIs


def _daily_documents(t: Tables) -> DataFrame:
    """Sales, profit, and numbers of invoices and credit notes of each day ``d``.

    Credit notes with a down-payment line count, but leave sales and profit as they are.
    """
    heads = t.current_headers(("invoice", "credit"))
    excluded = (t.distinct_lines(("credit",)).filter(F.col("base_type") == 203)
                .select("family", "doc_entry").distinct())
    value = _z("doc_total") - _z("vat_sum") + _z("dpm_amnt") - _z("total_expns") - _z("round_dif")
    sign = F.when(F.col("canceled") == "C", -1).otherwise(1)
    docs = (heads.join(excluded.withColumn("_excluded", F.lit(True)), ["family", "doc_entry"], "left")
            .withColumn("value", value * sign)
            .withColumn("profit", _z("gros_profit") * sign))
    inv = F.col("family") == "invoice"
    counted = F.col("_excluded").isNull()
    return (docs.groupBy(day("doc_date").alias("d"))
            .agg(F.sum(F.when(inv, F.col("value")).when(counted, -F.col("value")).otherwise(0)).alias("sales"),
                 F.sum(F.when(inv, F.col("profit")).when(counted, -F.col("profit")).otherwise(0)).alias("profit"),
                 F.count(F.when(inv, 1)).alias("invoices"),
                 F.count(F.when(~inv, 1)).alias("credits")))


def period_kpis(t: Tables, year: int = 2024) -> DataFrame:
    """Per month end of ``year``: sales, profit, invoice and credit counts in four windows.

    Windows are closed and compared by day: year to date, the prior year to
    the same day, month to date, and the prior month from its first day to the
    same day one month back (clamped to month end).  The documents are reduced
    to one row per day first; each day row is then matched to the twelve month
    ends by a generator, so no join against the documents is needed.
    """
    daily = _daily_documents(t)
    ends = [month_end(dt.date(year, m, 1)) for m in range(1, 13)]
    spans = []
    for end in ends:
        spans.append(F.struct(
            date_lit(end).alias("period_end"),
            date_lit(dt.date(end.year, 1, 1)).alias("ytd_lo"), date_lit(end).alias("ytd_hi"),
            date_lit(dt.date(end.year - 1, 1, 1)).alias("pytd_lo"), date_lit(add_months(end, -12)).alias("pytd_hi"),
            date_lit(first_of_month(end)).alias("mtd_lo"), date_lit(end).alias("mtd_hi"),
            date_lit(add_months(first_of_month(end), -1)).alias("pm_lo"), date_lit(add_months(end, -1)).alias("pm_hi")))
    lo_all = date_lit(dt.date(year - 1, 1, 1))
    per_end = (daily.filter((F.col("d") >= lo_all) & (F.col("d") <= date_lit(ends[-1])))
               .select("*", F.explode(F.array(*spans)).alias("p"))
               .select("d", "sales", "profit", "invoices", "credits", "p.*"))

    aggs = []
    for w in ("ytd", "pytd", "mtd", "pm"):
        inside = (F.col("d") >= F.col(f"{w}_lo")) & (F.col("d") <= F.col(f"{w}_hi"))
        aggs += [sum_total(F.when(inside, F.col("sales"))).alias(f"{w}_sales"),
                 sum_total(F.when(inside, F.col("profit"))).alias(f"{w}_profit"),
                 F.coalesce(F.sum(F.when(inside, F.col("invoices"))), F.lit(0)).cast("bigint").alias(f"{w}_invoices"),
                 F.coalesce(F.sum(F.when(inside, F.col("credits"))), F.lit(0)).cast("bigint").alias(f"{w}_credits")]
    measured = per_end.groupBy("period_end").agg(*aggs)
    spine = t.spark.range(1).select(F.explode(F.array(*[date_lit(e) for e in ends])).alias("period_end"))
    filled = spine.join(measured, "period_end", "left")
    zeros = {c: (F.coalesce(F.col(c), F.lit(0).cast(TOTAL)) if c.endswith(("_sales", "_profit"))
                 else F.coalesce(F.col(c), F.lit(0).cast("bigint")))
             for c in measured.columns if c != "period_end"}
    return filled.select("period_end", *[zeros[c].alias(c) for c in measured.columns if c != "period_end"])


def fiscal_year_kpis(t: Tables, year: int = 2024) -> DataFrame:
    """Per month end of the calendar year ``year``: the fiscal year to date against the previous one.

    The fiscal year is the one that started latest on or before the month end.  The previous
    one counts from its own start to the same day a year earlier.  Days without documents,
    and month ends without a fiscal year, give 0.
    """
    starts = period_starts(t.fiscal_periods, "fiscal_year", "start_date")
    ends = t.spark.range(1, 13).select(F.last_day(F.make_date(F.lit(year), "id", F.lit(1))).alias("period_end"))
    spans = (ends.withColumn("starts", starts)
             .withColumn("now", latest_started(F.col("period_end"), F.col("starts")))
             .withColumn("last", latest_started(F.col("now.start"), F.col("starts"), before=True))
             .select("period_end", F.col("now.name").alias("fiscal_year"), F.col("now.start").alias("ytd_lo"),
                     F.col("period_end").alias("ytd_hi"), F.col("last.start").alias("pytd_lo"),
                     F.add_months("period_end", -12).alias("pytd_hi")))
    # Days meet their windows as rows of one small table each.
    windows = spans.select("period_end", F.explode(F.array(*[
        F.struct(F.lit(w).alias("window"), F.col(f"{w}_lo").alias("lo"), F.col(f"{w}_hi").alias("hi"))
        for w in ("ytd", "pytd")])).alias("w")).select("period_end", "w.*")
    days = join_windows(_daily_documents(t), windows, [], "d", "lo", "hi")
    measures = []
    for w in ("ytd", "pytd"):
        inside = F.col("window") == w
        measures += [sum_total(F.when(inside, F.col(c))).alias(f"{w}_{c}") for c in ("sales", "profit")]
        measures += [F.sum(F.when(inside, F.col(c))).alias(f"{w}_{c}") for c in ("invoices", "credits")]
    found = days.groupBy("period_end").agg(*measures)
    filled = [F.coalesce(c, F.lit(0)).cast("bigint" if c.endswith(("invoices", "credits")) else TOTAL).alias(c)
              for c in found.columns[1:]]
    return spans.select("period_end", "fiscal_year").join(found, "period_end", "left").select(
        "period_end", "fiscal_year", *filled)


# ---------------------------------------------------------------------------
# Statements derived from the ledger


def _monthly_by_account(t: Tables) -> DataFrame:
    return (t.journal_lines.groupBy("account", month_start("ref_date").alias("month"))
            .agg(F.sum(_z("debit") - _z("credit")).alias("net")))


#: Account of the line that carries what the income accounts have added up to.
RESULT_ACCOUNT = "accumulated_result"


def balance_sheet(t: Tables) -> DataFrame:
    """Balance-sheet lines per statement date (month end) and account.

    Balance-sheet accounts are classes 1 to 4; each line is the account's
    cumulative debit-minus-credit balance at the statement date, with the
    month and year of that date.  An account stays on every later statement,
    also after months without postings.  The other accounts' balances are one
    line, the accumulated result, so the lines of a date add up to zero.
    """
    own = F.substring("account", 1, 1).isin("1", "2", "3", "4")
    monthly = (_monthly_by_account(t)
               .groupBy(F.when(own, F.col("account")).otherwise(RESULT_ACCOUNT).alias("account"), "month")
               .agg(F.sum("net").alias("net")))
    by_month = Window.partitionBy("account").orderBy("month")
    last = monthly.agg(F.max("month")).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last)
    return (monthly
            .withColumn("balance", F.sum("net").over(by_month).cast(TOTAL))
            .withColumn("until", until)
            .withColumn("to_date", F.explode(F.expr("sequence(month, until, interval 1 month)")))
            .select(F.last_day("to_date").alias("to_date"), "account",
                    F.when(own, F.substring("account", 1, 1)).alias("account_class"), "balance")
            .withColumn("month", F.month("to_date"))
            .withColumn("year", F.year("to_date")))


def income_statement(t: Tables) -> DataFrame:
    """Income-statement lines per period text ``M-YYYY`` and account (classes 5 to 8).

    Revenue is shown positive (credit minus debit).  Month and year are cut
    back out of the period text: the month is the first two characters without
    the dash, the year the last four.
    """
    monthly = _monthly_by_account(t).filter(F.substring("account", 1, 1).isin("5", "6", "7", "8"))
    period = F.concat(F.month("month").cast("string"), F.lit("-"), F.year("month").cast("string"))
    return (monthly.select(period.alias("period"), "account", (-F.col("net")).cast(TOTAL).alias("cur_period"))
            .withColumn("month", F.replace(F.substring("period", 1, 2), F.lit("-"), F.lit("")).cast("int"))
            .withColumn("year", F.substring("period", -4, 4).cast("int")))


def cash_flow(t: Tables, account: str = BANK_ACCOUNT) -> DataFrame:
    """Cash-flow lines per period end: bank movements by kind of posting.

    Kinds follow the posting type: incoming payments, outgoing payments and
    other entries.  Missing amounts count as zero.
    """
    kind = (F.when(F.col("trans_type") == 24, "incoming_payments")
            .when(F.col("trans_type") == 46, "outgoing_payments")
            .otherwise("other"))
    return (t.journal_lines.filter(F.col("account") == account)
            .groupBy(F.last_day(F.to_date("ref_date")).alias("period_end"), kind.alias("category"))
            .agg(F.sum(_z("debit") - _z("credit")).alias("in_period"))
            .withColumn("in_period", F.coalesce("in_period", F.lit(0)).cast(TOTAL))
            .withColumn("month", F.month("period_end"))
            .withColumn("year", F.year("period_end")))


def warehouse_journal(t: Tables, account: str = INVENTORY_ACCOUNT, users: DataFrame | None = None) -> DataFrame:
    """Stock postings with a derived offset account, cleaned memo and user name.

    The offset account is the line's contra account when it has one; else the
    inventory account itself for stock transfers (type 67) and the entry's
    partner code for other postings.  ``users`` names the system's users by
    ``user_sign`` (column ``user_name``); without it names are NULL.
    """
    jl = t.journal_lines
    stock = jl.filter(F.col("account") == account)
    no_contra = F.length(F.coalesce(F.col("contra_act"), F.lit(""))) == 0
    open_entries = stock.filter(no_contra & (F.col("trans_type") != 67)).select("trans_id").distinct()
    partner_of_entry = (jl.filter(F.col("short_name") != F.col("account"))
                        .join(open_entries, "trans_id", "left_semi")
                        .groupBy("trans_id").agg(F.min("short_name").alias("entry_partner")))
    if users is None:
        named = stock.withColumn("user_name", F.lit(None).cast("string"))
    else:
        names = users.groupBy("user_sign").agg(F.min("user_name").alias("user_name"))
        named = stock.join(names, "user_sign", "left")
    offset = (F.when(~no_contra, F.col("contra_act")).when(F.col("trans_type") == 67, F.col("account"))
              .otherwise(F.col("entry_partner")))
    return (named.join(partner_of_entry, "trans_id", "left")
            .select("trans_id", "line_id", F.to_date("ref_date").alias("doc_date"), "trans_type",
                    "account", offset.alias("offset_account"),
                    F.coalesce("debit", F.lit(0)).cast(TOTAL).alias("debit"),
                    F.coalesce("credit", F.lit(0)).cast(TOTAL).alias("credit"),
                    strip_controls("line_memo").alias("memo"), "user_sign", "user_name"))
