"""Warranty service history: ticket activities sequenced and classified.

Activities are numbered within their ticket, which holds a few of them, then
two ``when`` chains assign the responsible team and the completion
status; the first matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Solution codes of the service desk, as used by the classification rules.
INTAKE_SOLUTIONS = (1002, 1003, 1007)
TECHNICIAN_SOLUTIONS = (1004, 1005, 1006, 1009, 1011, 1013, 1014, 1015, 1020)
HANDBACK_SOLUTIONS = (1008, 1010, 1012, 1016, 1017, 1018, 1019)
DONE_BY_TECHNICIAN = (1006, 1013, 1015)
DONE_AT_HANDBACK = (1010, 1012, 1016, 1017, 1018)
DONE_AT_HANDBACK_ANY_STATUS = (1008, 1019)
INTAKE_WITH_NAME = (1001, 1002, 1003, 1007)
#: Team labels: customer service at intake, technicians, customer service at hand-back.
INTAKE, TECHNICIANS, HANDBACK = "CS(nhan)", "KT", "CS(tra)"
#: Placeholder the ticket form leaves in an empty return-date field.
RETURN_DATE_PLACEHOLDER = "dd/mm/yyyy"
#: Row colours of high and medium priority tickets.
PRIORITY_COLOURS = {"H": "red", "M": "orange"}
VOUCHER_TYPE = "Bao hanh"


def warranty_history(tickets: DataFrame, activities: DataFrame) -> DataFrame:
    """Ticket activities with sequence number, responsible team and completion status.

    ``tickets``: call_id, voucher_no, ticket_date, item_code, priority,
    technician_id, employee_name, return_date (text).  ``activities``:
    call_id, clg_code, activity_date, solution_id, status_id, technician_id,
    tech_first, tech_middle, tech_last.  Tickets without activities keep one
    row with NULL activity columns.
    """
    acts = activities.select(
        "call_id", "clg_code", "activity_date", "solution_id", "status_id",
        F.col("technician_id").alias("act_technician_id"),
        F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in ("tech_first", "tech_middle", "tech_last")])
        .alias("technician_name"))
    # By activity code; the remaining columns only break ties so the numbering is repeatable.
    in_ticket = Window.partitionBy("call_id").orderBy("clg_code", "activity_date", "solution_id", "status_id",
                                                      "act_technician_id", "technician_name")
    acts = acts.withColumn("seq", F.row_number().over(in_ticket))
    acts = acts.withColumn("seq", F.when(F.col("clg_code").isNotNull(), F.col("seq")))
    rows = tickets.join(acts, "call_id", "left")

    s, st, n = F.col("solution_id"), F.col("status_id"), F.col("seq")
    same_name = F.col("employee_name") == F.col("technician_name")
    same_tech = F.col("technician_id") == F.col("act_technician_id")
    team = (F.when((s == 1001) & (n == 1), INTAKE)
            .when((s == 1001) & (n > 1) & (st == 2), TECHNICIANS)
            .when(s.isin(*INTAKE_SOLUTIONS) | ((s == 1001) & same_name), INTAKE)
            .when(s.isin(*TECHNICIAN_SOLUTIONS) | ((s == 1012) & (st == 1)) | same_tech, TECHNICIANS)
            .when(s.isin(*HANDBACK_SOLUTIONS), HANDBACK))
    status = (F.when((s == 1001) & (n == 1) & (st == 2), f"done {INTAKE}")
              .when((s.isin(*DONE_BY_TECHNICIAN) & (st == 2)) | ((s == 1012) & (st == 1)) | (s == 1011),
                    f"done {TECHNICIANS}")
              .when((s.isin(*DONE_AT_HANDBACK) & (st == 2)) | s.isin(*DONE_AT_HANDBACK_ANY_STATUS),
                    f"done {HANDBACK}")
              .when(s.isin(*INTAKE_WITH_NAME) & same_name, f"done {INTAKE}")
              .otherwise("not done"))
    colour = F.lit(None).cast("string")
    for prio, name in PRIORITY_COLOURS.items():
        colour = F.when(F.col("priority") == prio, F.lit(name)).otherwise(colour)
    return rows.select(
        "call_id", "voucher_no", F.lit(VOUCHER_TYPE).alias("voucher_type"), "ticket_date", "item_code",
        "priority", colour.alias("priority_colour"), "employee_name",
        F.when(F.lower(F.col("return_date")) == RETURN_DATE_PLACEHOLDER, F.lit("")).otherwise(F.col("return_date"))
        .alias("return_date"),
        "clg_code", "activity_date", "seq", "solution_id", "status_id", "technician_name",
        team.alias("bh_staff"), status.alias("bh_status"))


def warranty_turnaround(history: DataFrame, items: DataFrame) -> DataFrame:
    """Per ticket, how long intake, repair and hand-back took, with the device's item, group and brand.

    ``history`` is the result of :func:`warranty_history`; ``items`` names each ``item_code``.
    Activities in a row of the same team are one stay there.  A stay lasts until another team's
    next activity, the last one until its own last activity.  A reopened ticket goes through a
    stage more than once: its days add up, and ``repairs`` counts the stays with technicians.
    ``finished`` says whether the last activity completed the hand-back.
    """
    by_day = Window.partitionBy("call_id").orderBy("activity_date", "seq")
    events = (history.where("bh_staff IS NOT NULL AND activity_date IS NOT NULL")
              .select("call_id", "activity_date", "seq", "bh_staff", "bh_status",
                      (~F.col("bh_staff").eqNullSafe(F.lag("bh_staff").over(by_day))).cast("int").alias("enters"))
              .withColumn("stay", F.sum("enters").over(by_day)))
    stays = events.groupBy("call_id", "stay", "bh_staff").agg(
        F.min("activity_date").alias("since"), F.max("activity_date").alias("last"),
        F.max_by("bh_status", F.struct("activity_date", "seq")).alias("status"))
    in_order = Window.partitionBy("call_id").orderBy("stay")
    until = F.coalesce(F.lead("since").over(in_order), F.col("last"))
    days = F.datediff("until", "since")
    stage = lambda team: F.sum(F.when(F.col("bh_staff") == team, days))
    times = stays.withColumn("until", until).groupBy("call_id").agg(
        stage(INTAKE).alias("intake_days"), stage(TECHNICIANS).alias("repair_days"), stage(HANDBACK).alias("handback_days"),
        F.datediff(F.max("until"), F.min("since")).alias("total_days"),
        F.count(F.when(F.col("bh_staff") == TECHNICIANS, 1)).alias("repairs"),
        (F.max_by("status", "stay") == f"done {HANDBACK}").alias("finished"))
    tickets = history.select("call_id", "voucher_no", "ticket_date", "item_code").distinct()
    return (tickets.join(times, "call_id", "left").join(items, "item_code", "left")
            .select("call_id", "voucher_no", "ticket_date", "item_code", "item_name", "group_name", "brand_name",
                    "intake_days", "repair_days", "handback_days", "total_days",
                    F.coalesce("repairs", F.lit(0)).alias("repairs"), F.coalesce("finished", F.lit(False)).alias("finished")))
