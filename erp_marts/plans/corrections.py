"""Reported monthly sales that stay as they were, with later changes posted as corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erp_marts.schemas import TOTAL
from erp_marts.sources.sinks import append_table, read_if_exists
from erp_marts.sources.tables import Tables, as_date

POSTINGS = ("run_month date, sales_month date, slp_code int, added decimal(38,6), taken_back decimal(38,6), "
            "change decimal(38,6)")


def corrections(headers: DataFrame, after: dt.date | None = None, upto: dt.date | None = None) -> DataFrame:
    """What each month's extracts change in the sales of any month.

    The runs are the calendar months in which documents were extracted, here those later than
    ``after`` and up to ``upto``.  A run knows each document by its latest version extracted by
    the end of the month.  Where its amount, month or salesperson changed since the run before,
    the old amount is taken back where it stood and the new one added where it belongs now.
    """
    documents = headers.where(F.col("family").isin("invoice", "credit"))
    month = F.trunc("extracted_at", "month")
    if upto is not None:
        documents = documents.where(month <= F.lit(upto))
    if after is not None:
        # Documents without a new version change nothing, so their history is not read further.
        new = documents.where(month > F.lit(after)).select("family", "doc_entry").distinct()
        documents = documents.join(new, ["family", "doc_entry"], "left_semi")
    net = F.coalesce("doc_total", F.lit(0)) - F.coalesce("vat_sum", F.lit(0))
    amount = (F.when(F.col("canceled") != "N", 0).when(F.col("family") == "invoice", net).otherwise(-net)).cast(TOTAL)
    place = F.struct(F.trunc("doc_date", "month").alias("sales_month"), "slp_code", amount.alias("amount"))
    version = F.struct("update_date", "extracted_at", place.alias("place"))
    by_run = Window.partitionBy("family", "doc_entry").orderBy("run_month")
    known = (documents.groupBy("family", "doc_entry", month.alias("run_month")).agg(F.max(version).alias("v"))
             .withColumn("now", F.max("v").over(by_run)["place"]))
    changed = (known.withColumn("before", F.lag("now").over(by_run))
               .where(~F.col("now").eqNullSafe(F.col("before"))))
    if after is not None:
        changed = changed.where(F.col("run_month") > F.lit(after))
    none = F.lit(0).cast(TOTAL)
    side = lambda c, added, back: F.struct(f"{c}.sales_month", f"{c}.slp_code", added.alias("added"), back.alias("taken_back"))
    sides = F.filter(F.array(
        F.when(F.col("now").isNotNull(), side("now", F.col("now.amount"), none)),
        F.when(F.col("before").isNotNull(), side("before", none, F.col("before.amount")))), lambda s: s.isNotNull())
    return (changed.select("run_month", F.explode(sides).alias("s")).groupBy("run_month", "s.sales_month", "s.slp_code")
            .agg(F.sum("s.added").cast(TOTAL).alias("added"), F.sum("s.taken_back").cast(TOTAL).alias("taken_back"))
            .where("added <> 0 OR taken_back <> 0")
            .withColumn("change", (F.col("added") - F.col("taken_back")).cast(TOTAL)))


def sales_corrections(t: Tables, table: str, upto: str | dt.date | None = None) -> DataFrame:
    """Post the corrections of all months that ``table`` lacks, up to ``upto``, and return the table.

    Months are posted once and in one step, so a repeated run adds nothing and posted rows stay
    as they are.  Run it after a month's last extract.
    """
    posted = read_if_exists(t.spark, table, POSTINGS)
    after = posted.agg(F.max("run_month")).first()[0] if posted is not None else None
    last = None if upto is None else as_date(upto).replace(day=1)
    append_table(corrections(t.doc_headers, after, last), table)
    return t.spark.read.schema(POSTINGS).parquet(table)
