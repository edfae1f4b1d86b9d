"""Declared schemas of the raw extracts.

Extracts are always read with these schemas, never inferred, so that a column
that changes type at the source fails the read instead of silently changing the
marts.  Money is ``decimal(19,6)``; times are ``timestamp_ntz`` (local business
time without a zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 6)
#: Type of summed money columns in every mart.
TOTAL = T.DecimalType(38, 6)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CODE_LOOKUPS = _schema(("kind", STR), ("code", STR), ("name", STR))

TERRITORIES = _schema(
    ("territory", INT), ("province", STR), ("area_code", INT), ("area", STR),
    ("region_code", INT), ("region_name", STR))

ITEM_GROUPS = _schema(
    ("group_code", INT), ("group_name", STR), ("cost_account", STR), ("report_group", STR))

PRODUCTS = _schema(
    ("item_code", STR), ("item_name", STR), ("group_code", INT), ("brand_code", INT),
    ("inventory_item", STR), ("serial_managed", STR), ("batch_managed", STR),
    ("last_purchase_date", TS), ("created_at", TS), ("properties", T.ArrayType(STR)))

EMPLOYEES = _schema(
    ("emp_id", INT), ("full_name", STR), ("badge_name", STR), ("department", STR),
    ("company_email", STR), ("personal_email", STR), ("slp_code", INT),
    ("is_active", STR), ("hired_on", TS))

PARTNERS = _schema(
    ("card_code", STR), ("card_name", STR), ("card_type", STR), ("group_code", INT),
    ("terr_id", INT), ("channel", STR), ("address", STR), ("phone", STR),
    ("balance", MONEY), ("balance_fc", MONEY), ("balance_sys", MONEY),
    ("created_at", TS), ("updated_at", TS))

LANDED_COST_ENTRY = T.StructType([
    T.StructField("alc_code", STR, True), T.StructField("cost_sum", MONEY, True)])

DOC_HEADERS = _schema(
    ("family", STR), ("doc_entry", LONG), ("doc_num", LONG), ("obj_type", INT),
    ("card_code", STR), ("u_card_code", STR), ("doc_type", STR), ("canceled", STR),
    ("doc_status", STR), ("doc_date", TS), ("doc_due_date", TS), ("tax_date", TS),
    ("create_date", TS), ("update_date", TS), ("slp_code", INT), ("doc_cur", STR),
    ("doc_rate", MONEY), ("disc_prcnt", MONEY), ("doc_total", MONEY), ("vat_sum", MONEY),
    ("total_expns", MONEY), ("dpm_amnt", MONEY), ("round_dif", MONEY), ("paid_sum", MONEY),
    ("gros_profit", MONEY), ("doc_total_sy", MONEY), ("paid_sys", MONEY),
    ("gros_prof_sy", MONEY), ("voucher_type_id", STR), ("status_id", INT),
    ("comments", STR), ("landed_costs", T.ArrayType(LANDED_COST_ENTRY)),
    ("extracted_at", TS))

DOC_LINES = _schema(
    ("family", STR), ("doc_entry", LONG), ("line_num", INT), ("line_status", STR),
    ("item_code", STR), ("dscription", STR), ("quantity", MONEY), ("price", MONEY),
    ("line_total", MONEY), ("total_frgn", MONEY), ("gtotal", MONEY), ("grss_profit", MONEY),
    ("stock_price", MONEY), ("inm_price", MONEY), ("disc_prcnt", MONEY), ("rate", MONEY),
    ("currency", STR), ("whs_code", STR), ("slp_code", INT), ("base_type", INT),
    ("base_entry", LONG), ("base_line", INT), ("target_type", INT), ("trget_entry", LONG),
    ("no_invtry_mv", STR), ("ship_date", TS), ("doc_date", TS), ("fob_value", MONEY),
    ("serials", T.ArrayType(STR)))

JOURNAL_LINES = _schema(
    ("trans_id", LONG), ("line_id", INT), ("trans_type", INT), ("base_ref", LONG),
    ("ref_date", TS), ("due_date", TS), ("account", STR), ("short_name", STR),
    ("contra_act", STR), ("debit", MONEY), ("credit", MONEY), ("bal_due_deb", MONEY),
    ("bal_due_cred", MONEY), ("bal_fc_deb", MONEY), ("bal_fc_cred", MONEY),
    ("line_memo", STR), ("profit_code", STR), ("ocr_code2", STR), ("ocr_code3", STR),
    ("user_sign", INT))

RECONCILIATIONS = _schema(
    ("recon_num", LONG), ("recon_date", TS), ("trans_id", LONG), ("trans_row_id", INT),
    ("is_credit", STR), ("recon_sum", MONEY), ("recon_sum_fc", MONEY))

PUNCHES = _schema(
    ("badge_id", INT), ("punch_date", TS), ("punch_time", TS), ("device_id", INT),
    ("uploaded_at", TS))

#: Spreadsheet exports arrive as text in every column and are typed by staging.
SALES_TARGETS = _schema(
    ("dealer_code", STR), ("dealer_name", STR), ("salesman", STR), ("slp_code", STR),
    ("year_month", STR), ("target", STR), ("dealer_target", STR))

CUSTOMER_CLASSES = _schema(
    ("cust_code", STR), ("cust_type", STR), ("channel", STR), ("cust_group", STR),
    ("class_key", STR), ("updated_time", STR), ("check_unique", STR))

SALES_TIME_ADJUSTMENTS = _schema(
    ("slp_code", STR), ("cust_code", STR), ("from_date", STR), ("new_slp_code", STR))

CATEGORY_OVERRIDES = _schema(
    ("level", STR), ("match_key", STR), ("department", STR), ("new_group", STR))

FISCAL_PERIODS = _schema(
    ("period", STR), ("fiscal_year", STR), ("start_date", TS), ("end_date", TS))

#: Web/app activity log; used as the login log of the ERP clients.
EVENTS = _schema(
    ("event_id", LONG), ("ts", TS), ("user_id", LONG), ("event_type", STR),
    ("value", T.DoubleType()), ("props", STR))

#: Order book used by the service-ticket history (tickets and activities).
ORDERS = _schema(
    ("o_orderkey", LONG), ("o_custkey", LONG), ("o_orderstatus", STR),
    ("o_totalprice", T.DoubleType()), ("o_orderdate", TS), ("o_orderpriority", STR))

LINEITEM = _schema(
    ("l_orderkey", LONG), ("l_partkey", LONG), ("l_suppkey", LONG), ("l_linenumber", INT),
    ("l_quantity", T.DoubleType()), ("l_extendedprice", T.DoubleType()),
    ("l_discount", T.DoubleType()), ("l_tax", T.DoubleType()), ("l_returnflag", STR),
    ("l_linestatus", STR), ("l_shipdate", TS))

SCHEMAS: dict[str, T.StructType] = {
    "code_lookups": CODE_LOOKUPS,
    "territories": TERRITORIES,
    "item_groups": ITEM_GROUPS,
    "products": PRODUCTS,
    "employees": EMPLOYEES,
    "partners": PARTNERS,
    "doc_headers": DOC_HEADERS,
    "doc_lines": DOC_LINES,
    "journal_lines": JOURNAL_LINES,
    "reconciliations": RECONCILIATIONS,
    "punches": PUNCHES,
    "sales_targets": SALES_TARGETS,
    "customer_classes": CUSTOMER_CLASSES,
    "sales_time_adjustments": SALES_TIME_ADJUSTMENTS,
    "category_overrides": CATEGORY_OVERRIDES,
    "fiscal_periods": FISCAL_PERIODS,
    "events": EVENTS,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}
