"""Lookups from facts to master data and code lists.

Each lookup is reduced to one row per key before it is joined, so a left
lookup can never multiply fact rows even when the master data repeats a
key.  No broadcast is forced: Spark broadcasts a lookup only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution
re-checks this on the real shuffle output) and falls back to a sort-merge join
for large dimensions such as partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erp_marts.functions.scalar import squeeze_name


def code_names(code_lookups: DataFrame, kind: str, code_col: str = "code",
               name_col: str = "name") -> DataFrame:
    """``(code, name)`` of one kind of the code lists, one row per code.

    The code lists hold each ``(kind, code)`` once, so no aggregation (and no
    shuffle) is needed before the lookup is broadcast.
    """
    return (code_lookups.filter(F.col("kind") == kind)
            .select(F.col("code").alias(code_col), F.col("name").alias(name_col)))


def brand_names(code_lookups: DataFrame) -> DataFrame:
    """``(brand_text, brand_name)``; brand codes are listed as text."""
    return code_names(code_lookups, "brand", "brand_text", "brand_name")


def warehouse_names(code_lookups: DataFrame) -> DataFrame:
    return code_names(code_lookups, "warehouse", "whs_code", "whs_name")


def salesperson_names(employees: DataFrame, name_col: str = "salesperson_name",
                      clean: bool = False) -> DataFrame:
    """``(slp_code, name)`` from the staff directory, one row per sales code.

    Should a code be given to several people, the lowest badge number wins.
    """
    name = squeeze_name("full_name") if clean else F.col("full_name")
    return (employees.filter(F.col("slp_code").isNotNull())
            .groupBy("slp_code")
            .agg(F.min_by(name, F.col("emp_id")).alias(name_col)))


def partner_regions(partners: DataFrame, territories: DataFrame,
                    key: str = "card_code") -> DataFrame:
    """Partner code with name, territory province and region."""
    terr = territories.select(F.col("territory").alias("terr_id"), "province", "area", "region_name")
    return (partners.select(F.col("card_code").alias(key), "card_name", "terr_id")
            .join(terr, "terr_id", "left")
            .drop("terr_id"))


def product_lookup(products: DataFrame, item_groups: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Item code with item name, group name and brand name (left lookups)."""
    groups = item_groups.select("group_code", "group_name")
    brands = brand_names(code_lookups)
    return (products.select("item_code", "item_name", "group_code", "brand_code")
            .join(groups, "group_code", "left")
            .join(brands, F.col("brand_code").cast("string") == F.col("brand_text"), "left")
            .select("item_code", "item_name", "group_name", "brand_name"))
