"""What documents looked like on past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erp_marts.sources.tables import Tables


def document_status_history(t: Tables) -> DataFrame:
    """Periods of unchanged status, cancellation and paid amount of every document.

    All extracted versions count.  Of those with the same update time, the one extracted last
    decides, so the periods do not depend on the order in which extracts arrive.
    """
    state = ["doc_status", "canceled", "paid_sum"]
    last = F.max(F.struct("extracted_at", "paid_sum", "doc_status", "canceled")).alias("v")
    versions = t.doc_headers.groupBy("family", "doc_entry", "update_date").agg(last)
    by_time = Window.partitionBy("family", "doc_entry").orderBy("update_date")
    now = F.struct(*[F.col(f"v.{c}") for c in state])
    return (versions.select("family", "doc_entry", F.col("update_date").alias("valid_from"), now.alias("now"),
                            F.lag(now).over(by_time).alias("before"))
            .filter(~F.col("now").eqNullSafe(F.col("before")))
            .withColumn("valid_to", F.lead("valid_from").over(
                Window.partitionBy("family", "doc_entry").orderBy("valid_from")))
            .select("family", "doc_entry", "valid_from", "valid_to", "now.*",
                    F.col("valid_to").isNull().alias("is_current")))
