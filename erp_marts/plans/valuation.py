"""Cost of issued stock when the oldest units leave first.

Units of an item are numbered in the order in which they were received.  Each issue then
takes the next numbers, as far as units had come in by its day, so matching issues with
receipts is a join of number ranges and needs no walk through the stock.

Running totals are built from day totals of each item and then within a day, so an item with
a large part of all movements is no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erp_marts.plans.inventory import movement_rows
from erp_marts.schemas import TOTAL
from erp_marts.sources.tables import Tables

LINE = ("family", "doc_entry", "line_num")


def _one_row_per_line(lines: DataFrame) -> DataFrame:
    """Lines that were extracted more than once as one, each column at its greatest value."""
    return lines.groupBy(*LINE).agg(*[F.max(c).alias(c) for c in lines.columns if c not in LINE]).select(*lines.columns)


def _ranges(moves: DataFrame) -> DataFrame:
    """Movements with the numbers of their units: after ``lo``, up to ``hi``."""
    incoming, outgoing = (F.when(F.col("direction") == d, F.col("qty")).otherwise(0) for d in ("in", "out"))
    by_day = Window.partitionBy("item_code").orderBy("move_date")
    past = by_day.rowsBetween(Window.unboundedPreceding, -1)
    daily = (moves.groupBy("item_code", "move_date").agg(F.sum(incoming).alias("came"), F.sum(outgoing).alias("left"))
             .withColumns({"in_before": F.coalesce(F.sum("came").over(past), F.lit(0)),
                           "out_before": F.coalesce(F.sum("left").over(past), F.lit(0))})
             .withColumn("in_stock", F.col("in_before") + F.col("came"))
             # The largest shortage on an earlier day: so many issued units never came from stock.
             .withColumn("short", F.least(F.lit(0), F.min(F.col("in_stock") - F.col("out_before") - F.col("left")).over(past))))
    in_day = (Window.partitionBy("item_code", "move_date", "direction").orderBy(*LINE)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = moves.join(daily, ["item_code", "move_date"]).withColumn("running", F.sum("qty").over(in_day))
    is_in = F.col("direction") == "in"
    issued = F.col("out_before") + F.col("running")
    taken = lambda number: number + F.least(F.coalesce("short", F.lit(0)), F.col("in_stock") - number)
    received = F.col("in_before") + F.col("running")
    return rows.withColumns({
        "lo": F.when(is_in, received - F.col("qty")).otherwise(taken(issued - F.col("qty"))).cast(TOTAL),
        "hi": F.when(is_in, received).otherwise(taken(issued)).cast(TOTAL)})


def fifo_cost_of_sales(t: Tables) -> DataFrame:
    """Every issue line with the receipt lines that its units came from, their cost and days in stock.

    Units that were not in stock on the day form a row without a receipt.
    """
    lines = _one_row_per_line(t.doc_lines)
    moves = (movement_rows(t.with_frames(doc_lines=lines))
             .withColumn("qty", F.coalesce("in_qty", F.lit(0)) + F.coalesce("out_qty", F.lit(0))).where("qty > 0"))
    ranges = _ranges(moves.select(*LINE, "item_code", "move_date", "direction", "qty", "price", "stock_price", "rate"))
    # Ranges meet in bins as wide as an item's usual movement, so each lies in about two.
    width = F.greatest(*[F.avg(F.when(F.col("direction") == d, F.col("qty").cast("double"))) for d in ("in", "out")])
    widths = ranges.groupBy("item_code").agg(width.alias("width"))
    at = lambda number: F.floor(number.cast("double") / F.col("width"))
    binned = (ranges.where("hi > lo").join(widths, "item_code")
              .withColumn("bin", F.explode(F.sequence(at(F.col("lo")), at(F.col("hi"))))))
    price = F.when(F.col("family") == "return", F.col("stock_price")).otherwise(F.col("price")).cast("double")
    rate = F.when(F.coalesce("rate", F.lit(0)) == 0, 1).otherwise(F.col("rate")).cast("double")
    receipts = binned.where("direction = 'in'").select(
        "item_code", "bin", *[F.col(c).alias(n) for c, n in zip(LINE, ("receipt_family", "receipt_entry", "receipt_line"))],
        (price * rate).alias("unit_cost"), F.col("move_date").alias("received"), F.col("lo").alias("r_lo"), F.col("hi").alias("r_hi"))
    issues = binned.where("direction = 'out'")
    start, end = F.greatest("lo", "r_lo"), F.least("hi", "r_hi")
    taken = (issues.join(receipts, ["item_code", "bin"]).where((start < end) & (F.col("bin") == at(start)))
             .select(*LINE, "receipt_family", "receipt_entry", "receipt_line", "item_code", (end - start).cast(TOTAL).alias("quantity"),
                     "unit_cost", F.datediff("move_date", "received").alias("days_in_stock")))
    missing = (ranges.where("direction = 'out' AND qty > hi - lo")
               .select(*LINE, "item_code", (F.col("qty") - F.col("hi") + F.col("lo")).cast(TOTAL).alias("quantity")))
    return taken.unionByName(missing, allowMissingColumns=True).select(
        *LINE, "receipt_family", "receipt_entry", "receipt_line", "item_code", "quantity", "unit_cost",
        (F.col("quantity").cast("double") * F.col("unit_cost")).alias("cost"), "days_in_stock")
