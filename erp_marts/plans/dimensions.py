"""Conformed dimensions: product, partner (merchant), salesperson, warehouse, calendar."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erp_marts.functions.scalar import (
    clean_email, date_lit, first_flag, quarter_label, squeeze_name, sunday_week,
)
from erp_marts.operators.lookups import brand_names
from erp_marts.sources.tables import Tables, as_date


def dim_product(t: Tables) -> DataFrame:
    """Each item with its group, cost account, reporting group, brand and first property flag."""
    groups = t.item_groups.select("group_code", "group_name", "cost_account", "report_group")
    return (t.products
            .join(groups, "group_code", "left")
            .join(brand_names(t.code_lookups), F.col("brand_code").cast("string") == F.col("brand_text"), "left")
            .select("item_code", "item_name", "group_code", "group_name", "cost_account", "report_group",
                    "brand_code", "brand_name", "inventory_item", "serial_managed", "batch_managed",
                    first_flag("properties").alias("first_property")))


def dim_merchant(t: Tables) -> DataFrame:
    """Every partner with an address, with its territory's province, area and region."""
    terr = t.territories.select(F.col("territory").alias("terr_id"), "province", "area", "region_name")
    return (t.partners.filter(F.col("address").isNotNull())
            .join(terr, "terr_id", "left")
            .select("card_code", "card_name", "card_type", "group_code", "channel", "address",
                    "terr_id", "province", "area", "region_name"))


def dim_salesperson(t: Tables) -> DataFrame:
    """Each sales code with the person's cleaned name, company address, department, active flag."""
    return (t.employees.filter(F.col("slp_code").isNotNull())
            .select("slp_code", squeeze_name("full_name").alias("name"),
                    clean_email("company_email").alias("email"), "department", "is_active"))


def with_overrides(products: DataFrame, rules: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The products with ``fields`` from hand-kept rules at two levels, taken field by field.

    A rule of ``level`` ``item`` holds for the item whose code is its ``match_key``, one of level
    ``group`` for all items of the group with that name, both compared exactly.  The item's own
    value comes first; where it has none, its group's.  ``products`` has ``item_code`` and
    ``group_name``.  Rules are reduced to one row per key first, so products are never repeated.
    """
    best = rules.groupBy("level", "match_key").agg(*[F.max(f).alias(f) for f in fields])
    for level, key in (("item", "item_code"), ("group", "group_name")):
        own = best.where(F.col("level") == level)
        products = products.join(
            own.select(F.col("match_key").alias(key), *[F.col(f).alias(f"{level}_{f}") for f in fields]), key, "left")
    return products.withColumns({f: F.coalesce(f"item_{f}", f"group_{f}") for f in fields}).drop(
        *[f"{level}_{f}" for level in ("item", "group") for f in fields])


def product_departments(t: Tables) -> DataFrame:
    """Department and reporting group of every product, from the hand-kept overrides."""
    items = t.products.select("item_code", "group_code").join(
        t.item_groups.select("group_code", "group_name"), "group_code", "left")
    fields = ["department", "new_group"]
    return with_overrides(items, t.category_overrides, fields).select("item_code", *fields)


def dim_warehouse(t: Tables) -> DataFrame:
    """Each warehouse code with its name."""
    return (t.code_lookups.filter(F.col("kind") == "warehouse")
            .select(F.col("code").alias("whs_code"), F.col("name").alias("whs_name")))


def calendar(start: str | dt.date | F.Column, end: str | dt.date | F.Column, spark) -> DataFrame:
    """Day dimension from ``start`` to ``end`` inclusive.

    Weeks start on Sunday (week 0 is the part before the first Sunday).
    ``week_mon`` is the Monday after that Sunday, so on a Sunday it is the
    next day.
    """
    lo = start if isinstance(start, F.Column) else date_lit(as_date(start))
    hi = end if isinstance(end, F.Column) else date_lit(as_date(end))
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("d"))
    return calendar_columns(days, "d")


def calendar_columns(days: DataFrame, c: str = "d") -> DataFrame:
    d = F.col(c)
    week_sun = F.date_sub(d, F.dayofweek(d) - 1)
    return days.select(
        F.date_format(d, "yyyy-MM-dd").alias("dates"),
        F.year(d).alias("year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).alias("month_num"),
        F.dayofmonth(F.last_day(d)).alias("days_ofmonth"),
        F.dayofmonth(d).alias("day"),
        sunday_week(d).alias("week"),
        F.dayofweek(d).alias("dayweek_number"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.date_format(d, "yyyy-MM").alias("yearmonth"),
        F.date_format(week_sun, "yyyy-MM-dd").alias("week_sun"),
        F.date_format(F.date_add(week_sun, 1), "yyyy-MM-dd").alias("week_mon"),
        F.date_format(F.add_months(F.trunc(d, "month"), 1), "yyyy-MM-dd").alias("nextmonth"),
        F.date_format(F.add_months(F.trunc(d, "month"), -1), "yyyy-MM-dd").alias("lastmonth"),
        sunday_week(d).alias("weeknum_year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        quarter_label(d).alias("quarter_num"),
    )


def dim_calendar(t: Tables) -> DataFrame:
    """Day dimension spanning the document dates of the extract (whole years)."""
    span = t.doc_headers.agg(F.min("doc_date").alias("lo"), F.max("doc_date").alias("hi"))
    days = span.select(F.explode(F.sequence(F.trunc(F.to_date("lo"), "year"),
                                            F.last_day(F.add_months(F.trunc(F.to_date("hi"), "year"), 11)))).alias("d"))
    return calendar_columns(days, "d")
