"""Attendance and login marts from the time clock and the login log.

Punches are reduced to one row per badge and day with a grouped
``min``/``max`` (partial aggregation map-side, so repeated or bursty punches
from one badge cost nothing extra in the shuffle), and only then joined to the
staff directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erp_marts.functions.scalar import date_lit, first_of_month, month_start, ts_lit, weekday_label
from erp_marts.sources.tables import Tables, as_date

ATTENDANCE_COLUMNS = ["badge_id", "full_name", "badge_name", "punch_date", "checkin", "checkout"]


def punch_days(punches: DataFrame) -> DataFrame:
    """First and last punch per badge and day; checkout NULL for one distinct time."""
    return (punches.groupBy("badge_id", "punch_date")
            .agg(F.min("punch_time").alias("checkin"), F.max("punch_time").alias("last"))
            .withColumn("checkout", F.when(F.col("last") != F.col("checkin"), F.col("last")))
            .drop("last"))


def attendance_from_punches(punches: DataFrame, employees: DataFrame) -> DataFrame:
    """First and last punch per badge and day, with the employee's names.

    Unknown badges stay with NULL names.
    """
    names = employees.select(F.col("emp_id").alias("badge_id"), "full_name", "badge_name")
    return punch_days(punches).join(names, "badge_id", "left").select(*ATTENDANCE_COLUMNS)


def daily_attendance(t: Tables) -> DataFrame:
    """Daily first and last punch per person over all punches."""
    return attendance_from_punches(t.punches, t.employees)


def minute_of_day(c: str) -> F.Column:
    return F.hour(c) * 60 + F.minute(c)


def working_hours(checkin: str = "checkin", checkout: str = "checkout",
                  break_minutes: int = 60) -> F.Column:
    """Hours between minute-truncated punches less the break, to one decimal.

    Minutes are counted between the punch times truncated to the minute, so
    08:00:59 to 17:30:00 is 570 minutes.  The count uses calendar fields of
    the zone-free timestamps, so it does not depend on the session time zone.
    The division is exact, so half-way values round away from zero.  NULL
    without a checkout.
    """
    minutes = (F.datediff(F.to_date(checkout), F.to_date(checkin)) * 1440
               + minute_of_day(checkout) - minute_of_day(checkin))
    return F.round((minutes - break_minutes).cast("decimal(12,0)") / F.lit(60), 1).cast("double")


def monthly_timesheet(t: Tables, as_of: str | dt.date = "2024-11-16") -> DataFrame:
    """Gap-filled timesheet of the month so far for every staff member.

    The month is the one containing the day before ``as_of``, from its first
    day up to that day.  Each employee gets one row per day, generated with
    ``sequence``/``explode`` per employee rather than a cross join.
    """
    y = as_date(as_of) - dt.timedelta(days=1)
    lo, hi = first_of_month(y), y
    punches = t.punches.filter((F.col("punch_date") >= ts_lit(lo)) & (F.col("punch_date") <= ts_lit(hi)))
    att = (punch_days(punches)
           .select(F.col("badge_id").alias("emp_id"), F.to_date("punch_date").alias("dates"),
                   "checkin", "checkout"))
    staff = (t.employees.select("emp_id", "full_name", "badge_name")
             .withColumn("dates", F.explode(F.sequence(date_lit(lo), date_lit(hi)))))
    return (staff.join(att, ["emp_id", "dates"], "left")
            .select("emp_id", "full_name", "badge_name", "dates",
                    weekday_label("dates").alias("day_label"),
                    F.date_format("checkin", "HH:mm").alias("checkin"),
                    F.date_format("checkout", "HH:mm").alias("checkout"),
                    F.when(F.col("checkout").isNotNull(), working_hours()).alias("working_hour")))


def attendance_exceptions(t: Tables, min_hours: float = 8.0) -> DataFrame:
    """Per person and month: days present, days without checkout, short days."""
    att = daily_attendance(t).withColumn("hours", working_hours())
    return (att.groupBy("badge_id", month_start("punch_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("present"),
                 F.count(F.when(F.col("checkout").isNull(), 1)).alias("no_checkout"),
                 F.count(F.when(F.col("checkout").isNotNull() & (F.col("hours") < min_hours), 1)).alias("short")))


def earliest_attendance_rows(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` earliest daily attendance rows, ties broken by badge."""
    return daily_attendance(t).orderBy("punch_date", "badge_id").limit(n)


def login_activity(t: Tables) -> DataFrame:
    """First and last login per client and day, newest day first.

    The activity log stands in for the ERP login log: each row is a login of
    client ``user_id`` at ``ts``.  The last login is NULL when it equals the
    first.
    """
    logins = (t.events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select(F.col("user_id").cast("string").alias("client"), "ts"))
    return (logins.groupBy("client", F.to_date("ts").alias("day"))
            .agg(F.min("ts").alias("first_login"), F.max("ts").alias("last"))
            .withColumn("last_login", F.when(F.col("last") != F.col("first_login"), F.col("last")))
            .select("client", "day", "first_login", "last_login")
            .orderBy(F.col("day").desc(), F.col("client").asc()))
